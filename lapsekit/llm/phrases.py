"""Phrases whose words stand together more often than chance would have it.

Toivonen's method finds all frequent phrases with exact counts. Part of the
texts proposes: words and pairs that are not rare there. A pass over all texts
then counts the proposed phrases and their negative border, the phrases of
which all shorter parts are proposed though they are not themselves. As a part is
at least as frequent as the whole, nothing frequent can be missed unless a
phrase that wasn't proposed turns out frequent. Such failures join the
proposal, and a further pass counts what they let in, until none is left.

Proposals are kept as a bit table of fixed size. A phrase that is let in by
chance is counted like any other, so results don't depend on it.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsekit.llm.frames import record, stored

# Signs that end a piece of text, and a byte that UTF-8 never holds in their place.
ENDS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r", b"\xff" * 10)
END = b"\xff"
LONGEST = 3
WORDS_AT_ONCE = 1_000_000
TABLE_BITS = 1 << 26
SPREAD = np.uint64(0x9E3779B97F4A7C15)


def _pair_hash(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = (left ^ (left >> np.uint64(29))) * SPREAD + right
    return (mixed ^ (mixed >> np.uint64(32))) * SPREAD


def holds(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the bit of each hash is set."""
    place = (hashes >> np.uint64(7)) % np.uint64(len(table) * 8)
    return table[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1 > 0


def _word_hashes(lang: str, words: list[bytes]) -> np.ndarray:
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    return _pair_hash(hashes, np.uint64(xxhash.xxh3_64_intdigest(lang.encode())))


def phrase_hashes(lang: str, phrases: list[list[bytes]]) -> np.ndarray:
    """The hashes under which words and pairs of a language stand in the table."""
    first, last = _word_hashes(lang, [p[0] for p in phrases]), _word_hashes(lang, [p[-1] for p in phrases])
    return np.where([len(p) > 1 for p in phrases], _pair_hash(first, last), first)


def _distinct(names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct name stands once, and how often it occurs."""
    order = np.argsort(names)
    names = names[order]
    edges = np.flatnonzero(np.r_[True, names[1:] != names[:-1]][:len(names)])
    return order[edges], np.diff(edges, append=len(names))


def count_phrases(at: np.ndarray, words: list[bytes], lang: str, proposed: np.ndarray | None, before: np.ndarray | None, longest: int):
    """Counts the phrases in a row of word numbers, with 0 between pieces: yields lists of phrases and their counts.

    With no table, all phrases up to ``longest`` words are counted. Otherwise
    those whose parts are all ``proposed``, but not what was already let in ``before``.
    """
    if before is None:
        counts = np.bincount(at, minlength=len(words))
        counts[0] = 0
        seen = np.flatnonzero(counts)
        yield [b"", *(words[i] for i in seen)], np.r_[counts.sum(), counts[seen]]
    parts = _word_hashes(lang, words)[at]
    whole, bits = at > 0, 21 if len(words) < 1 << 21 else 32
    names = at
    for size in range(2, longest + 1):
        if size > 2 and bits > 21:
            names = np.unique(names, return_inverse=True)[1]
        names = (names[:-1] << bits) | at[size - 1:]
        left, right = parts[:-1], parts[1:]
        whole = let_in = whole[:-1] & whole[1:]
        if proposed is not None:
            let_in = whole & holds(proposed, left) & holds(proposed, right)
        if before is not None:
            let_in &= ~(holds(before, left) & holds(before, right))
        starts = np.flatnonzero(let_in)
        first, counts = _distinct(names[starts])
        for i in range(0, len(first), 50_000):
            columns = at[starts[first[i:i + 50_000]][:, None] + np.arange(size)].T.tolist()
            yield [b" ".join(p) for p in zip(*([words[c] for c in column] for column in columns))], counts[i:i + 50_000]
        parts = _pair_hash(left, right)


def phrase_counts(docs: DataFrame, longest: int, least: int, proposed: np.ndarray | None = None, before: np.ndarray | None = None) -> DataFrame:
    """Exact counts of phrases in all ``docs`` (``lang``, ``bytes``), if ``least`` at least: ``lang``, ``phrase``, ``words`` and ``f``.

    An empty phrase stands for all words of a language, unless some were counted ``before``.
    """

    def run(batches):
        numbers: dict[bytes, int] = defaultdict(lambda: len(numbers))
        waiting: dict[str, list[np.ndarray]] = {}
        held = 0

        def flush():
            words = list(numbers)
            for lang, texts in waiting.items():
                name = lang.encode() + b"\n"
                for found, counts in count_phrases(np.concatenate(texts), words, lang, proposed, before, longest):
                    yield record(["name", "f"], pa.array([name + p for p in found], pa.binary()), counts)
            waiting.clear()
            numbers.clear()

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                numbers[END]
                tokens = text.lower().translate(ENDS).replace(END, b" " + END + b" ").split()
                tokens.append(END)
                waiting.setdefault(lang, []).append(np.fromiter(map(numbers.__getitem__, tokens), np.int64, len(tokens)))
                held += len(tokens)
                if held > WORDS_AT_ONCE:
                    yield from flush()
                    held = 0
        yield from flush()

    # One column names the language and the phrase, which holds no line end, as very many rows are grouped by it.
    counted = docs.select("lang", "bytes").mapInArrow(run, "name binary, f long").groupBy("name").agg(F.sum("f").alias("f"))
    counted = counted.withColumn("name", F.col("name").cast("string")).where((F.col("f") >= least) | F.col("name").endswith("\n"))
    phrase = F.substring_index("name", "\n", -1)
    counted = counted.withColumns({"phrase": phrase, "lang": F.expr("left(name, length(name) - length(substring_index(name, '\n', -1)) - 1)")})
    return counted.select("lang", "phrase", F.when(F.col("phrase") == "", 0).otherwise(F.size(F.split("phrase", " "))).alias("words"), "f")


def bit_table(phrases: DataFrame, known: np.ndarray | None = None) -> tuple[np.ndarray, int]:
    """The table of some words and pairs, and how many of them were not yet in ``known``."""

    def mark(batches):
        table, new = np.zeros(TABLE_BITS // 8, np.uint8), 0
        for batch in batches:
            langs = np.array(batch.column(0).to_pylist(), object)
            split = [p.split(b" ") for p in batch.column(1).to_pylist()]
            for lang in set(langs):
                hashes = phrase_hashes(lang, [split[i] for i in np.flatnonzero(langs == lang)])
                new += len(hashes) if known is None else int((~holds(known, hashes)).sum())
                place = (hashes >> np.uint64(7)) % np.uint64(TABLE_BITS)
                np.bitwise_or.at(table, place >> np.uint64(3), np.uint8(1) << (place & np.uint64(7)).astype(np.uint8))
        if new or known is None:
            yield pa.RecordBatch.from_arrays([pa.array([table.tobytes()]), pa.array([new])], names=["bits", "fresh"])

    # Few tasks, as each returns a whole table.
    rows = phrases.where("words IN (1, 2)").select("lang", F.col("phrase").cast("binary")).coalesce(4)
    parts = rows.mapInArrow(mark, "bits binary, fresh long").collect()
    empty = np.zeros(TABLE_BITS // 8, np.uint8) if known is None else known
    return reduce(np.bitwise_or, (np.frombuffer(r.bits, np.uint8) for r in parts), empty), sum(r.fresh for r in parts)


def frequent_phrases(docs: DataFrame, least: int, sample_parts: int = 8, sample_least: int = 2) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to three words that occur ``least`` times in their language, with exact counts, and each language's number of words.

    One text in ``sample_parts`` proposes what occurs ``sample_least`` times in
    them. Both only decide how much a pass counts, not what is found.
    """
    sample = docs.where(F.pmod(F.xxhash64("bytes"), F.lit(sample_parts)) == 0)
    proposed, _ = bit_table(phrase_counts(sample, 2, sample_least))
    counts = stored(phrase_counts(docs, LONGEST, least, proposed))
    totals, frequent = counts.where("words = 0").select("lang", F.col("f").alias("n")), counts.where("words > 0")
    newest = frequent
    while True:
        wider, failures = bit_table(newest, proposed)
        if not failures:
            return frequent, totals
        newest = stored(phrase_counts(docs, LONGEST, least, wider, proposed))
        frequent, proposed = frequent.union(newest), wider


def _cut(phrase: str, first: int | None = None, last: int | None = None):
    """The first or last words of a phrase."""
    return F.substring_index(phrase, " ", first if first else -last)


def collocations(
    docs: DataFrame, least: int = 10, covered_percent: int = 50, top: int = 2000, lang_col: str = "lang", text_col: str = "text",
) -> DataFrame:
    """The ``top`` phrases of two or three words in each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    ``a``, ``l`` and ``r`` count the phrase and the two parts of its weakest
    cut, ``n`` all words, and ``score`` is a million times a * a / (l * r),
    rounded down. Phrases that occur fewer than ``least`` times don't count, and
    phrases that stand inside one longer phrase at least ``covered_percent`` per
    cent of the time are left out for it. Only A-Z are lower-cased. A null
    language is ``und``, a null text empty. Repeated rows count each time; an
    empty table gives an empty result.
    """
    docs = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("bytes"))
    frequent, totals = frequent_phrases(docs, least)
    frequent = stored(frequent)

    part = frequent.select("lang", F.col("phrase").alias("part"), F.col("f").alias("of_part"))
    phrases = frequent.where("words > 1").select("lang", "phrase", "words", F.col("f").alias("a"))
    first = phrases.select("*", F.lit(1).alias("k"), _cut("phrase", first=1).alias("left"), F.expr("substring(phrase, locate(' ', phrase) + 1)").alias("right"))
    second = phrases.where("words = 3").select("*", F.lit(2).alias("k"), _cut("phrase", first=2).alias("left"), _cut("phrase", last=1).alias("right"))
    cuts = first.union(second)
    cuts = cuts.join(part.select("lang", F.col("part").alias("left"), F.col("of_part").alias("l")), ["lang", "left"])
    cuts = cuts.join(part.select("lang", F.col("part").alias("right"), F.col("of_part").alias("r")), ["lang", "right"])
    wide = {c: F.col(c).cast("decimal(16,0)") for c in ("a", "l", "r")}
    cuts = cuts.withColumns({"above": wide["a"] * wide["a"] * F.lit(1_000_000).cast("decimal(7,0)"), "below": wide["l"] * wide["r"]})
    cuts = cuts.withColumn("score", F.expr("above div below"))
    weakest = cuts.groupBy("lang", "phrase", "words", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    longer = phrases.where("words = 3")
    inside = longer.select("lang", _cut("phrase", first=2).alias("phrase"), "a").union(longer.select("lang", _cut("phrase", last=2).alias("phrase"), "a"))
    inside = inside.groupBy("lang", "phrase").agg(F.max("a").alias("in_longer"))
    covered = 100 * F.coalesce("in_longer", F.lit(0)) >= covered_percent * F.col("a")
    left = weakest.join(inside, ["lang", "phrase"], "left").where((F.col("words") == 3) | ~covered)
    ranked = left.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score").withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
