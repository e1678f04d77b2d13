"""Licence notices in documents, by MinHash over overlapping windows and exact containment.

A text's five-word shingles are hashed by as many functions as bands. The
smallest value of a band over a window equals a template's with a probability
of their similarity, and enough bands are taken that a window over a notice
misses its template once in a thousand at most. What is retrieved is then
checked: the shingles around the window must contain most of the template's.
Templates under five words are looked for word for word.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lapsekit.llm.frames import id_and_bytes, record, schema
from lapsekit.llm.license_texts import TEMPLATES
from lapsekit.llm.words import run_starts, word_hashes

SHINGLE = 5


def shingles(words: np.ndarray) -> np.ndarray:
    """A hash of every run of five words; none for fewer words."""
    count = max(len(words) - SHINGLE + 1, 0)
    out = np.zeros(count, np.uint32)
    for i in range(SHINGLE):
        out = (out ^ words[i:i + count]) * np.uint32(0x01000193)
        out ^= out >> np.uint32(15)
    return out


def bands_needed(containment: float, miss: float = 0.001) -> int:
    """Bands of one row that find a window at least as similar as a notice's nearest window, but for ``miss``.

    Windows are as long as the template to within a factor of two and start
    every eighth of that, so one holds the notice but for a sixteenth.
    """
    shared = containment - 1 / 16
    return math.ceil(math.log(miss) / math.log(1 - shared / (3 - shared)))


def shortest_cover(places: list[int], values: list[int]) -> tuple[int, int]:
    """First and last place of the shortest stretch with all different values, so that one notice doesn't take in the next."""
    different, latest, best = len(set(values)), {}, (places[0], places[-1])
    for place, value in zip(places, values):
        latest.pop(value, None)
        latest[value] = place
        begin = next(iter(latest.values()))
        if len(latest) == different and place - begin < best[1] - best[0]:
            best = begin, place
    return best


class Scanner:
    """The templates' shingles and window widths, and the shingle with the smallest value per band."""

    def __init__(self, templates: list[tuple[str, str]], containment: float):
        self.containment = containment
        hashed = [(name, word_hashes(text.encode())[0]) for name, text in templates]
        self.short = [(name, words) for name, words in hashed if 0 < len(words) < SHINGLE]
        self.names = [name for name, words in hashed if len(words) >= SHINGLE]
        self.sets = [np.unique(shingles(words)) for _, words in hashed if len(words) >= SHINGLE]
        self.widths = [1 << max(len(s) - 1, 0).bit_length() for s in self.sets]
        rng = np.random.default_rng(7)
        self.factors = rng.integers(1, 1 << 31, bands_needed(containment), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
        self.least: dict[int, list[tuple[np.uint32, int]]] = {}
        for factor in self.factors:
            for k, s in enumerate(self.sets):
                self.least.setdefault(int(s[self._band(s, factor).argmin()]), []).append((factor, k))
        self.marks = np.array(sorted(self.least), np.uint32)

    @staticmethod
    def _band(hashes: np.ndarray, factor: np.uint32) -> np.ndarray:
        mixed = hashes * factor
        return mixed ^ (mixed >> np.uint32(16))

    def find(self, text: bytes | None) -> list[tuple[str, float, int, int]]:
        """(licence, containment, first word, last word) of every notice; where some overlap, that which explains most of the text."""
        words = word_hashes(text)[0]
        found = [(1.0, 1, name, at, at + len(run) - 1) for name, run in self.short for at in run_starts(words, run).tolist()]
        hashes = shingles(words)
        # a window has a template's smallest value only if it holds the very shingle
        marked = np.flatnonzero(self.marks[np.searchsorted(self.marks[:-1], hashes)] == hashes) if len(self.marks) else np.zeros(0, int)
        near = set()
        for place, mark in zip(marked.tolist(), hashes[marked].tolist()):
            for factor, k in self.least[mark]:
                width, step = self.widths[k], max(self.widths[k] // 8, 1)
                for at in range(max(-(-(place - width + 1) // step), 0) * step, place + 1, step):
                    if (k, at) not in near and self._band(hashes[at:at + width], factor).min() == self._band(np.uint32([mark]), factor)[0]:
                        near.add((k, at))
        for k, at in near:
            first = max(at - self.widths[k] // 2, 0)
            hit = np.flatnonzero(np.isin(hashes[first:at + self.widths[k] * 3 // 2 + 1], self.sets[k]))
            shared = len(np.unique(hashes[first + hit]))
            share = shared / len(self.sets[k])
            if share >= self.containment:
                begin, end = shortest_cover((first + hit).tolist(), hashes[first + hit].tolist())
                found.append((share, shared, self.names[k], begin, end + SHINGLE - 1))
        kept = []
        for share, _, name, a, b in sorted(found, key=lambda x: (-x[1], -x[0], x[4] - x[3], x[2:])):
            if all(b < c or a > d for _, _, c, d in kept):
                kept.append((name, share, a, b))
        return sorted(kept, key=lambda x: x[2])


def scan(
    docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, id_col: str = "doc_id", text_col: str = "text", containment: float = 0.8
) -> DataFrame:
    """One row per notice found: ``doc_id``, ``license``, ``containment``, ``first_word`` and ``last_word``.

    Documents without a notice, null and empty texts give no row; repeated
    rows give their notices each.
    """
    scanner = Scanner(templates, containment)
    source = id_and_bytes(docs, id_col, text_col)
    out = schema(source.schema["id"].dataType, id_col, "license string, containment double, first_word int, last_word int")

    def run(batches):
        for batch in batches:
            rows = [(i, *hit) for i, text in enumerate(batch.column(1).to_pylist()) for hit in scanner.find(text)]
            if rows:
                at, names, shares, first, last = zip(*rows)
                yield record(out.names, batch.column(0).take(pa.array(at)), names, shares, np.array(first, np.int32), np.array(last, np.int32))

    return source.mapInArrow(run, out)
