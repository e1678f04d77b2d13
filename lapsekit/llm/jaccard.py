"""Documents grouped by the exact Jaccard similarity of their sets of word shingles.

Equal sets are one set from the start, and sets that share a least hash are
compared with one of their number, which joins most groups of copies. What is
left are links between groups. If two sets are similar enough, each has a
shingle of the other among its rarest ones; these shingles part the sets into
tiles, which are banded by size, as similar sets are nearly as large. In a tile,
hashed bitmaps of two sets are compared: every differing bit is a shingle that
only one of them has, which bounds their overlap from above. Pairs that
can still be similar are settled by intersecting their sorted shingles.
"""

from __future__ import annotations

import math
import re
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsekit.llm.components import components
from lapsekit.llm.decontaminate import merge_totals
from lapsekit.llm.frames import record, schema, stored
from lapsekit.session import broadcast_if_small

SPREAD = np.uint64(0x9E3779B97F4A7C15)
LEAST_HASHES = 3
BITS = 1024
COUNTERS = 1 << 20
TILE_ROWS = 16_384
PAIRS_AT_ONCE = 1 << 16
NEAREST = 4


PART = 1 << 20
SPACE = re.compile(rb"[\t-\r ]")
IN_WORD = (~np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])).astype(np.uint8)
# A random number for each byte, 0 for white space; powers of an odd number, and of its inverse, for the places.
BYTES = np.random.default_rng(20).integers(0, 1 << 64, 256, np.uint64) * IN_WORD
POWERS, INVERSES = (np.cumprod(np.full(PART, base, np.uint64)) for base in (SPREAD, np.uint64(pow(int(SPREAD), -1, 1 << 64))))


def _one_code(word: bytes) -> int:
    """The sum that ``word_codes`` forms for a word, for words of any length."""
    total = 0
    for at in range(0, len(word), PART):
        data = np.frombuffer(word, np.uint8, min(PART, len(word) - at), at)
        total += int((BYTES[data] * POWERS[:len(data)]).sum()) * pow(int(SPREAD), at - 1, 1 << 64)
    return total % (1 << 64)


def word_codes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word; only ASCII white space parts words. Reads long texts in parts that end between words."""
    out, end = [np.zeros(0, np.uint64)], 0
    while end < len(text):
        begin, gap = end, SPACE.search(text, end + PART // 2)
        end = gap.start() if gap else len(text)
        if end - begin > PART:
            out.append(np.array([_one_code(w) for w in text[begin:end].split()], np.uint64))
            continue
        data = np.frombuffer(text, np.uint8, end - begin, begin)
        inside = np.zeros(len(data) + 1, np.uint8)
        inside[1:] = IN_WORD[data]
        starts = np.flatnonzero(inside[1:] > inside[:-1])
        if len(starts):
            out.append(np.add.reduceat(BYTES[data] * POWERS[:len(data)], starts) * INVERSES[starts])
    codes = np.concatenate(out)
    return (codes ^ (codes >> np.uint64(32))) * SPREAD


def shingle_set(text: bytes | None, words: int) -> np.ndarray:
    """The distinct shingles of a UTF-8 text as sorted hashes. A text with fewer words is one shingle, one without any has none.

    Only A-Z are lower-cased.
    """
    codes = word_codes((text or b"").lower())
    if not len(codes):
        return codes
    width = min(words, len(codes))
    runs = np.zeros(len(codes) - width + 1, np.uint64)
    for i in range(width):
        runs = runs * SPREAD + codes[i:i + len(runs)]
    runs = np.sort((runs ^ (runs >> np.uint64(31))) * SPREAD)
    return runs[np.r_[True, runs[1:] != runs[:-1]]]


def bitmap(shingles: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Bit i tells whether an odd number of the shingles hash to it; ``bits`` is a power of two."""
    counts = np.bincount((shingles >> np.uint64(36)).astype(np.int64) % bits, minlength=bits)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.uint64)


def _places(shingles: np.ndarray) -> np.ndarray:
    return ((shingles >> np.uint64(20)) % np.uint64(COUNTERS)).astype(np.int64)


def shingle_levels(texts: DataFrame, words: int) -> np.ndarray:
    """How often shingles occur in all texts, as powers of two, for each of a fixed number of hash values."""

    def count(batches):
        total, waiting, held = np.zeros(COUNTERS), [], 0
        for text in chain.from_iterable(batch.column(0).to_pylist() for batch in batches):
            waiting.append(_places(shingle_set(text, words)))
            held += len(waiting[-1])
            if held > COUNTERS:
                total += np.bincount(np.concatenate(waiting), minlength=COUNTERS)
                waiting, held = [], 0
        total += np.bincount(np.concatenate([np.zeros(0, np.int64), *waiting]), minlength=COUNTERS)
        yield record(["total"], [total.tobytes()])

    parts = texts.mapInArrow(count, "total binary").withColumn("part", F.spark_partition_id())
    for _ in range(4):
        parts = merge_totals(parts)
    total = sum((np.frombuffer(r.total) for r in parts.collect()), np.zeros(COUNTERS))
    return np.ceil(np.log2(total + 1)).astype(np.uint8)


def _signatures(docs: DataFrame, words: int, percent: int, levels: np.ndarray) -> DataFrame:
    """Per row: its ``id``, a hash of the ``text``, and of its set the digest ``ref``, size ``n``, least hashes, rarest shingles, a bitmap and one as wide as the set is large."""
    factors = [SPREAD ** np.uint64(2 * i + 1) for i in range(1, LEAST_HASHES + 1)]

    def sign(batches):
        for batch in batches:
            refs, sizes, least, rare, bits, wide = [], [], [], [], [], []
            for text in batch.column(2).to_pylist():
                found = shingle_set(text, words)
                refs.append(xxhash.xxh3_64_intdigest(found.tobytes()))
                sizes.append(len(found))
                least.append([int((found * f).min()) for f in factors] if len(found) else [])
                # Similar sets share at least this many shingles, so one of the others and one more can't all be missing.
                shared = -(-percent * len(found) // 100)
                order = np.lexsort((found, levels[_places(found)]))[:len(found) - shared + 1]
                rare.append(found[order].view(np.int64))
                bits.append(bitmap(found).tobytes())
                wide.append(bitmap(found, max(BITS, 1 << (2 * len(found)).bit_length())).tobytes())
            yield record(["id", "text", "ref", "n", "least", "rare", "bits", "wide"], batch.column(0), batch.column(1), np.array(refs, np.uint64).view(np.int64),
                         np.array(sizes, np.int64), pa.array([np.array(x, np.uint64).view(np.int64) for x in least], pa.list_(pa.int64())),
                         pa.array(rare, pa.list_(pa.int64())), pa.array(bits, pa.binary()), pa.array(wide, pa.binary()))

    columns = "text long, ref long, n long, least array<long>, rare array<long>, bits binary, wide binary"
    return docs.mapInArrow(sign, schema(docs.schema["id"].dataType, "id", columns))


def can_be_similar(n_a: np.ndarray, n_b: np.ndarray, bits_a: np.ndarray, bits_b: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets of these sizes and bitmaps can share enough: each differing bit is a shingle that only one has."""
    total = n_a + n_b
    overlap = np.minimum((total - np.bitwise_count(bits_a ^ bits_b).sum(axis=1, dtype=np.int64)) // 2, np.minimum(n_a, n_b))
    return (100 + percent) * overlap >= percent * total


def _bitmaps(column) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.uint64).reshape(-1, BITS // 64)


def differing(a: bytes, b: bytes) -> int:
    """How many bits of two bitmaps differ; the wider one is folded to the other's width."""
    a, b = sorted((np.frombuffer(x, np.uint64) for x in (a, b)), key=len)
    while len(b) > len(a):
        b = b[:len(b) // 2] ^ b[len(b) // 2:]
    return int(np.bitwise_count(a ^ b).sum())


def _possible(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the ``pairs`` that sizes and wide bitmaps, far smaller than the sets, don't rule out."""
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("ref").alias(side), F.col("n").alias(f"n_{side}"), F.col("wide").alias(f"wide_{side}")), side)

    def sift(batches):
        for batch in batches:
            a, b, *rest = batch.columns
            good = []
            for n_a, n_b, wide_a, wide_b in zip(*(c.to_pylist() for c in rest)):
                overlap = min((n_a + n_b - differing(wide_a, wide_b)) // 2, n_a, n_b)
                good.append((100 + percent) * overlap >= percent * (n_a + n_b))
            yield record(["a", "b"], *(c.filter(pa.array(good, pa.bool_())) for c in (a, b)))

    return pairs.select("a", "b", "n_a", "n_b", "wide_a", "wide_b").mapInArrow(sift, "a long, b long")


def _similar(docs: DataFrame, sets: DataFrame, pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of the ``pairs`` (``a``, ``b``) of sets whose intersection is large enough, from the texts."""
    pairs = stored(_possible(pairs.distinct(), sets, percent))
    asked = pairs.select(F.col("a").alias("ref")).union(pairs.select("b")).distinct()
    texts = broadcast_if_small(sets.select("ref", F.col("text").alias("hash")).join(asked, "ref", "left_semi").select("hash"))

    def read(batches):
        for batch in batches:
            found = [shingle_set(text, words).tobytes() for text in batch.column(0).to_pylist()]
            refs = np.array([xxhash.xxh3_64_intdigest(x) for x in found], np.uint64)
            yield record(["ref", "shingles"], refs.view(np.int64), pa.array(found, pa.binary()))

    shingles = docs.join(texts, "hash", "left_semi").select("bytes").mapInArrow(read, "ref long, shingles binary").dropDuplicates(["ref"])
    shingles = stored(shingles)

    def compare(batches):
        for batch in batches:
            good = []
            for a, b in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
                both = len(np.intersect1d(a, b, assume_unique=True))
                good.append(100 * both >= percent * (len(a) + len(b) - both))
            yield pa.RecordBatch.from_arrays([batch.column(i).filter(pa.array(good, pa.bool_())) for i in (0, 1)], names=["a", "b"])

    full = pairs.join(shingles.select(F.col("ref").alias("a"), F.col("shingles").alias("of_a")), "a")
    full = full.join(shingles.select(F.col("ref").alias("b"), F.col("shingles").alias("of_b")), "b")
    return stored(full.select("a", "b", "of_a", "of_b").mapInArrow(compare, "a long, b long"))


def pairs_in_tile(rows: pd.DataFrame, percent: int, nearest: int | None = None) -> pd.DataFrame:
    """Pairs of sets of different groups with a common ``key`` that can be
    similar by size and bitmap: those of side 0 with smaller ones of side 1.
    ``nearest`` leaves each larger set only so many partners, those with the fewest differing bits."""
    code = np.unique(rows["key"].to_numpy(), return_inverse=True)[1] << 32
    rows = rows.assign(place=code + rows["n"].to_numpy(), low=code - (-percent * rows["n"].to_numpy() // 100)).sort_values("place")
    left, right = rows[rows["side"] == 0], rows[rows["side"] == 1]
    first = np.searchsorted(right["place"], left["low"])
    count = np.searchsorted(right["place"], left["place"], side="right") - first
    bits = [_bitmaps(x["bits"]) for x in (left, right)]
    n, ref, group = ([x[c].to_numpy() for x in (left, right)] for c in ("n", "ref", "group"))
    found = [np.zeros((0, 2), np.int64)]
    ends = np.cumsum(count)
    for at in range(0, int(count.sum()), PAIRS_AT_ONCE):
        pair = np.arange(at, min(at + PAIRS_AT_ONCE, ends[-1]))
        x = np.searchsorted(ends, pair, side="right")
        y = first[x] + pair - (ends[x] - count[x])
        keep = (group[0][x] != group[1][y]) & ((n[0][x] > n[1][y]) | (ref[0][x] > ref[1][y]))
        x, y = x[keep], y[keep]
        keep = can_be_similar(n[0][x], n[1][y], bits[0][x], bits[1][y], percent)
        x, y = x[keep], y[keep]
        if nearest:
            order = np.lexsort((np.bitwise_count(bits[0][x] ^ bits[1][y]).sum(axis=1), x))
            order = order[np.arange(len(x)) - np.searchsorted(x[order], x[order]) < nearest]
            x, y = x[order], y[order]
        found.append(np.unique(np.stack([ref[0][x], ref[1][y]], axis=1), axis=0))
    pairs = np.concatenate(found)
    return pd.DataFrame({"a": pairs[:, 0], "b": pairs[:, 1]})


def _joining(keys: DataFrame) -> DataFrame:
    """The shingles that sets of different groups share."""
    return keys.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high").select("key")


def _shared(sets: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """The sets (``ref``) that share one of their rarest shingles (``key``) with one of another group and of similar size."""
    keys = sets.select("ref", "n", "rare").join(groups, "ref").select(F.explode("rare").alias("key"), "ref", "n", "group")
    by_size = Window.partitionBy("key").orderBy("n", "ref")
    held = keys.drop("group").join(_joining(keys), "key").withColumns({"below": F.lag("n").over(by_size), "above": F.lead("n").over(by_size)})
    held = stored(held.where((100 * F.col("below") >= percent * F.col("n")) | (percent * F.col("above") <= 100 * F.col("n"))).select("key", "ref"))
    # Of shingles that the same sets share, one is enough.
    members = held.groupBy("key").agg(F.bit_xor("ref").alias("x"), F.bit_xor(F.xxhash64("ref")).alias("y"), F.count("*").alias("size"))
    return stored(held.join(members.groupBy("x", "y", "size").agg(F.min("key").alias("key")).select("key"), "key"))


def _candidates(held: DataFrame, sets: DataFrame, groups: DataFrame, percent: int, nearest: int | None = None) -> DataFrame:
    """Pairs of sets of different groups that share a shingle and pass their tile."""
    rows = held.join(groups, "ref")
    rows = stored(rows.join(_joining(rows), "key").select("key", "ref", "group").join(sets.select("ref", "n", "bits"), "ref"))
    buckets = rows.count() // TILE_ROWS + 1
    rows = rows.withColumn("bucket", F.pmod(F.xxhash64("key"), F.lit(buckets)))
    # Sets that are similar enough lie in the same band or in neighbouring ones.
    rows = rows.withColumn("band", F.floor(F.log("n") / math.log(100.1 / percent)))
    larger = rows.withColumn("side", F.lit(0))
    smaller = rows.withColumns({"side": F.lit(1), "band": F.explode(F.array("band", F.col("band") + 1))})
    both = larger.unionByName(smaller)
    # A tile with very many rows is cut both ways, and all its parts meet.
    counts = both.groupBy("bucket", "band").agg(*(
        F.ceil(F.count_if(F.col("side") == s) / TILE_ROWS).alias(f"parts{s}") for s in (0, 1))).where("parts0 > 0 AND parts1 > 0")
    cut = both.join(counts, ["bucket", "band"])
    for side in (0, 1):
        own, every = F.array(F.pmod(F.xxhash64("ref"), f"parts{side}")), F.sequence(F.lit(0).cast("long"), F.col(f"parts{side}") - 1)
        cut = cut.withColumn(f"part{side}", F.explode(F.when(F.col("side") == side, own).otherwise(every)))
    return cut.groupBy("bucket", "band", "part0", "part1").applyInPandas(lambda rows: pairs_in_tile(rows, percent, nearest), "a long, b long")


def _groups(sets: DataFrame, links: DataFrame) -> DataFrame:
    """Each set's ``group``, the smallest set that it can reach over ``links``."""
    roots = components(links).select(F.col("node").alias("ref"), "root")
    return stored(sets.select("ref").join(roots, "ref", "left").select("ref", F.coalesce("root", "ref").alias("group")))


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 4, percent: int = 85) -> DataFrame:
    """One row per document: its id, ``n_shingles`` and ``component_id``.

    Documents link if their sets share at least ``percent`` per cent of all
    shingles that either has. ``component_id`` is the smallest id reachable
    over links, the document's own included. Null, empty and blank texts have
    no shingles and link with nothing. A row without an id takes part, and gets
    the component of its set (null if no member has an id). Repeated rows are
    all returned; an empty table gives an empty result. Shingles and sets are
    told apart by 64-bit hashes.
    """
    text = F.col(text_col).cast("binary")
    docs = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("hash"), text.alias("bytes"))
    levels = shingle_levels(docs.select("bytes"), words)
    rows = stored(_signatures(docs, words, percent, levels))
    sets = stored(rows.where("n > 0").groupBy("ref").agg(
        F.min("id").alias("id"), *(F.first(c).alias(c) for c in ("text", "n", "least", "rare", "bits", "wide"))))

    least = sets.select("ref", F.posexplode("least").alias("which", "key"))
    heads = least.groupBy("which", "key").agg(F.min("ref").alias("b"))
    copies = least.join(heads, ["which", "key"]).where("ref != b").select(F.col("ref").alias("a"), "b")
    links = _similar(docs, sets, copies, words, percent)
    # Most links of a large group join what other links join too: first a few for each set, then all between groups that are left.
    groups = _groups(sets, links)
    held = _shared(sets, groups, percent)
    links = links.union(_similar(docs, sets, _candidates(held, sets, groups, percent, NEAREST), words, percent))
    groups = _groups(sets, links)
    links = links.union(_similar(docs, sets, _candidates(held, sets, groups, percent), words, percent))

    rooted = sets.select("ref", "id").join(_groups(sets, links), "ref").withColumnRenamed("group", "root")
    members = rooted.join(rooted.groupBy("root").agg(F.min("id").alias("component_id")), "root").select("ref", "component_id")
    return rows.join(members, "ref", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"))
