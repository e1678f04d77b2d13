"""Languages of a text: script ranges, character n-gram scores per word, and Viterbi over the words.

The script of a word's first letter narrows its language to those learned with
that script. Every remaining language scores the word by its letter triples.
Viterbi then labels the words, paying ``switch_cost`` to change language, so
that spans of another language stand out and single odd words do not.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsekit.llm.frames import record, schema

# First code point of each range of scripts, in order; the next entry ends it.
SCRIPT_STARTS = {
    0x0000: "Latin", 0x0370: "Greek", 0x0400: "Cyrillic", 0x0530: "Armenian", 0x0590: "Hebrew", 0x0600: "Arabic",
    0x0780: "Thaana", 0x0900: "Devanagari", 0x0980: "Bengali", 0x0A00: "Gurmukhi", 0x0A80: "Gujarati", 0x0B00: "Oriya",
    0x0B80: "Tamil", 0x0C00: "Telugu", 0x0C80: "Kannada", 0x0D00: "Malayalam", 0x0D80: "Sinhala", 0x0E00: "Thai",
    0x0E80: "Lao", 0x0F00: "Tibetan", 0x1000: "Myanmar", 0x10A0: "Georgian", 0x1100: "Hangul", 0x1200: "Ethiopic",
    0x1780: "Khmer", 0x1800: "Mongolian", 0x1E00: "Latin", 0x1F00: "Greek", 0x2000: "Symbols", 0x3040: "Kana",
    0x3100: "Han", 0xAC00: "Hangul", 0xD7B0: "Han", 0xFB00: "Latin", 0xFB1D: "Hebrew", 0xFB50: "Arabic",
    0xFE70: "Arabic", 0xFF00: "Latin", 0xFF66: "Kana", 0x10000: "Other", 0x10330: "Gothic", 0x10350: "Other", 0x1AFF0: "Kana", 0x1B170: "Other",
    0x1D400: "Latin", 0x1D6A8: "Greek", 0x1D7CC: "Other", 0x1E900: "Adlam", 0x1E960: "Other", 0x20000: "Han",
}
BUCKETS = 1 << 16


# Up to the last plane with letters; its last code point is none and stands for all above.
LETTERS = np.fromiter((chr(c).isalpha() for c in range(0x40000)), bool, 0x40000)
STARTS = np.array(list(SCRIPT_STARTS), np.uint32)
SCRIPTS = sorted(set(SCRIPT_STARTS.values()))
SCRIPT_NUMBERS = np.array([SCRIPTS.index(s) for s in SCRIPT_STARTS.values()])


def letter_words(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased code points with 0 for what is no letter; starts and ends of the words; a script number for each."""
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)
    points = np.where(LETTERS[np.minimum(points, 0x3FFFF)], points, 0)
    edges = np.flatnonzero((points[1:] > 0) != (points[:-1] > 0)) + 1
    first = points[edges[0::2]]
    return points, edges[0::2], edges[1::2], SCRIPT_NUMBERS[np.searchsorted(STARTS, first, side="right") - 1]


def triples(points: np.ndarray) -> np.ndarray:
    """A bucket for each position: the hash of the letters before, at and after it."""
    wide = points.astype(np.uint64)
    packed = (wide[:-2] << np.uint64(42)) | (wide[1:-1] << np.uint64(21)) | wide[2:]
    return ((packed * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)).astype(np.int64)


class Profile:
    """Learned languages: log-likelihood of each triple, and which scripts each is written in."""

    def __init__(self, langs: list[str], scores: np.ndarray, scripts: np.ndarray):
        self.langs, self.scores, self.scripts = langs, scores, scripts

    def word_scores(self, points, starts, ends, scripts) -> np.ndarray:
        """One row a word: the score of every language relative to their mean; -50 where the script rules it out."""
        gathered = np.zeros((len(points), len(self.langs)), np.float32)
        gathered[1:-1] = self.scores[triples(points)]
        rows = np.add.reduceat(gathered, np.stack([starts, ends], 1).ravel(), axis=0)[::2]
        allowed = self.scripts[scripts]
        return np.where(allowed | ~allowed.any(axis=1, keepdims=True), rows, np.float32(-50))


def viterbi(scores: np.ndarray, switch_cost: float) -> np.ndarray:
    """The best language of each word when a change of language costs ``switch_cost``."""
    best = int(scores.sum(axis=0).argmax())
    # If stretches in two languages together gain no more than one change costs, the text stays in its best language.
    gain = np.cumsum(scores - scores[:, best:best + 1], axis=0, dtype=np.float64)
    lowest = np.minimum(np.minimum.accumulate(gain, axis=0), 0)
    most = (gain - np.vstack([np.zeros((1, gain.shape[1])), lowest[:-1]])).max(axis=0)
    if np.sort(most)[-2:].sum() <= switch_cost:
        return np.full(len(scores), best)
    # Plain lists are several times faster than arrays for a few languages; blocks bound what they hold.
    totals, last = np.empty(scores.shape), [0.0] * scores.shape[1]
    for begin in range(0, len(scores), 4096):
        block = []
        for row in scores[begin:begin + 4096].tolist():
            least = max(last) - switch_cost
            last = [(t if t >= least else least) + s for t, s in zip(last, row)]
            block.append(last)
        totals[begin:begin + 4096] = block
    top = totals.argmax(axis=1)
    moved = totals.max(axis=1, keepdims=True) - switch_cost > totals
    path = np.empty(len(scores), np.int64)
    path[-1] = at = top[-1]
    for i in range(len(scores) - 2, -1, -1):
        if moved[i, at]:
            at = top[i]
        path[i] = at
    return path


def learn(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> Profile:
    """Counts letter triples and scripts per language over all rows with a text and a language.

    Each task adds its counts up first; what reaches the driver is bounded by
    the number of languages times 65,536 buckets.
    """

    def count(batches):
        triple_counts, script_counts = {}, {}
        for batch in batches:
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                points, starts, _, scripts = letter_words(text)
                if len(starts):
                    found = np.bincount(triples(points)[points[1:-1] > 0], minlength=BUCKETS)
                    triple_counts[lang] = triple_counts.get(lang, 0) + found
                    script_counts[lang] = script_counts.get(lang, 0) + np.bincount(scripts, minlength=len(SCRIPTS))
        for kind, counts in enumerate((triple_counts, script_counts)):
            for lang, found in counts.items():
                at = np.flatnonzero(found)
                yield record(["kind", "lang", "at", "n"], np.full(len(at), kind, np.int32), [lang] * len(at), at, found[at])

    labelled = docs.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull()).select(text_col, lang_col)
    counts = labelled.mapInArrow(count, "kind int, lang string, at long, n long").groupBy("kind", "lang", "at").agg(F.sum("n").alias("n"))
    rows = counts.toPandas()
    langs = sorted(rows["lang"].unique())
    found = [np.zeros((BUCKETS, len(langs))), np.zeros((len(SCRIPTS), len(langs)))]
    for kind in (0, 1):
        part = rows[rows["kind"] == kind]
        found[kind][part["at"], np.searchsorted(langs, part["lang"])] = part["n"]
    likely = np.log((found[0] + 0.5) / (found[0].sum(axis=0) + 0.5 * BUCKETS))
    share = found[1] / np.maximum(found[1].sum(axis=0), 1)
    return Profile(langs, (likely - likely.mean(axis=1, keepdims=True)).astype(np.float32) if langs else likely, share >= 0.01)


def describe(text: str | None, profile: Profile, switch_cost: float = 12.0) -> tuple[str, float, float, list[tuple[int, int, str]]]:
    """Main language, shares of the letters in it and in any, and spans (first word, last word, language) of a text."""
    points, starts, ends, scripts = letter_words(text or "")
    if not len(starts) or not profile.langs:
        return "und", 0.0, 0.0, []
    scores = profile.word_scores(points, starts, ends, scripts)
    path = viterbi(scores, switch_cost)
    letters = np.bincount(path, weights=ends - starts, minlength=len(profile.langs))
    known = (ends - starts) * profile.scripts[scripts, path]
    main = int(letters.argmax())
    cuts = np.flatnonzero(np.diff(path, prepend=-1))
    spans = [(int(a), int(b) - 1, profile.langs[path[a]]) for a, b in zip(cuts, [*cuts[1:], len(path)])]
    total = (ends - starts).sum()
    return profile.langs[main], float(known[path == main].sum() / total), float(known.sum() / total), spans


def label(text: str | None, profile: Profile, switch_cost: float = 12.0) -> tuple[str, float, list[tuple[int, int, str]]]:
    """Main language, share of the letters in it, and spans (first word, last word, language) of a text."""
    lang, score, _, spans = describe(text, profile, switch_cost)
    return lang, score, spans


def identify(
    docs: DataFrame, profile: Profile, id_col: str = "doc_id", text_col: str = "text", switch_cost: float = 12.0
) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score``, ``known`` and ``spans`` of every document, whole texts.

    ``score`` is the share of letters that stand in words of ``lang_pred``,
    ``known`` that of letters in words of any learned language; words in a
    script that no learned language uses count for none. A null text, or one
    without a letter, is ``und`` with both 0. Repeated rows are each returned.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    span = "spans array<struct<first_word: int, last_word: int, lang: string>>"
    out = schema(source.schema["id"].dataType, id_col, f"lang_pred string, score double, known double, {span}")

    def run(batches):
        for batch in batches:
            langs, scores, known, spans = [], [], [], []
            for text in batch.column(1).to_pylist():
                lang, score, share, found = describe(text, profile, switch_cost)
                langs.append(lang)
                scores.append(score)
                known.append(share)
                spans.append([dict(zip(("first_word", "last_word", "lang"), s)) for s in found])
            yield record(out.names, batch.column(0), langs, scores, known, pa.array(spans, span_type))

    span_type = pa.list_(pa.struct([("first_word", pa.int32()), ("last_word", pa.int32()), ("lang", pa.string())]))
    return source.mapInArrow(run, out)
