"""Fast word hashes of a text, for operators that compare runs of words."""

from __future__ import annotations

import unicodedata

import numpy as np

# Each byte's stand-in: ASCII letters in lower case, digits and bytes of longer characters as they are, else 0.
FOLD = np.array([c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or 48 <= c <= 57 or c > 127 else 0 for c in range(256)], np.uint32)

# Scripts written without spaces, by first and last code point: Thai, Lao, Myanmar, Khmer, Tai and Javanese letters, kana, Han, Yi.
UNSPACED = [
    (0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x1950, 0x19FF), (0x1A20, 0x1AAF), (0x1B00, 0x1B7F), (0x3005, 0x3007),
    (0x3021, 0x312F), (0x31A0, 0x31FF), (0x3400, 0xA4CF), (0xA980, 0xA9FF), (0xAA60, 0xAADF), (0xF900, 0xFAFF), (0xFF66, 0xFF9F),
    (0x1AFF0, 0x1B16F), (0x20000, 0x3FFFF),
]
JOINERS = "\u00ad\u200c\u200d"
APART, PART, WHOLE = 0, 1, 2


def _kinds() -> np.ndarray:
    """What each code point is: between words, part of a word, or a word of its own. The last entry stands for all above."""
    kinds = np.full(0x40001, PART, np.uint8)
    for c in range(0x80, 0x20000):
        category = unicodedata.category(chr(c))
        if (category[0] in "PSZ" or category in ("Cc", "Cf")) and chr(c) not in JOINERS:
            kinds[c] = APART
    for first, last in UNSPACED:
        kinds[first:last + 1][kinds[first:last + 1] == PART] = WHOLE
    return kinds


KINDS = _kinds()


def _part_long_characters(raw: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Sets the bytes of signs between words to 0 in ``data``; returns where words of one character start and end."""
    at = np.flatnonzero(raw >= 0xC0)
    lead = raw[at].astype(np.int32)
    size = 2 + (lead >= 0xE0) + (lead >= 0xF0)
    point = lead & (0x7F >> size)
    for i in (1, 2, 3):
        point = np.where(size > i, point << 6 | raw[at + i] & 0x3F, point)
    kind = KINDS[np.minimum(point, len(KINDS) - 1)]
    apart, whole = kind == APART, kind == WHOLE
    for i in range(4):
        data[at[apart & (size > i)] + i] = 0
    return np.union1d(at[whole], at[whole] + size[whole])


def word_hashes(text: bytes | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A 32-bit hash per word of a UTF-8 text, and where each word starts and ends.

    In scripts without spaces every character is a word.
    """
    raw = np.frombuffer(b" " + (text or b"") + b"    ", np.uint8)
    data = FOLD[raw]
    cuts = _part_long_characters(raw, data) if text and not text.isascii() else np.zeros(0, np.int64)
    edges = np.flatnonzero((data[1:] > 0) != (data[:-1] > 0)) + 1
    if not len(edges):
        return np.zeros(0, np.uint32), edges, edges
    starts, ends = edges[0::2], edges[1::2]
    if len(cuts):
        cuts = cuts[(data[cuts] > 0) & (data[cuts - 1] > 0)]
        starts, ends = np.sort(np.r_[starts, cuts]), np.sort(np.r_[ends, cuts])
    place = np.arange(len(data), dtype=np.uint32)
    place[starts[0]:] -= np.repeat(starts, np.diff(starts, append=len(data))).astype(np.uint32)
    weight = (place * np.uint32(2) + np.uint32(1)) * np.uint32(0x85EBCA6B)
    mixed = (data + np.uint32(1)) * (weight ^ (weight >> np.uint32(15)))
    mixed[data == 0] = 0
    sums = np.add.reduceat(mixed, starts, dtype=np.uint32)
    sums ^= sums >> np.uint32(15)
    sums *= np.uint32(0x2C1B3C6D)
    return sums ^ (sums >> np.uint32(12)), starts - 1, ends - 1


def run_starts(words: np.ndarray, run: np.ndarray) -> np.ndarray:
    """Where the words of ``run``, one at least, stand in ``words`` one after the other."""
    at = np.flatnonzero(words[:max(len(words) - len(run) + 1, 0)] == run[0])
    for i in range(1, len(run)):
        at = at[words[at + i] == run[i]]
    return at
