"""Byte strings of a given length that occur more than once in a collection of documents.

Every window of ``length`` bytes has an anchor: the position in its first half
whose next eight bytes have the smallest hash. Equal windows have equal
anchors, so neighbouring windows with one anchor form a tile, and only tiles
that agree in the bytes after their anchors can share a window.

Such tiles, lined up at their anchors, form small collections. A collection's
positional Burrows-Wheeler transform is built column by column from the right:
each round inserts one symbol per tile and updates the sorted order and the
common prefixes of neighbours. A window whose common prefix with a neighbour
reaches ``length`` occurs twice.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsekit.llm.frames import record, stored

SIGNED = 1 << 63


def tiles(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First window start, number of windows and anchor of each tile."""
    half = length // 2
    windows = len(data) - length + 1
    if windows < 1:
        return (np.zeros(0, np.int64),) * 3
    packed = np.frombuffer(data, np.uint8)[: windows + half + 6].astype(np.uint64)
    for shift in (1, 2, 4):
        packed = packed[:-shift] | (packed[shift:] << np.uint64(8 * shift))
    key = (packed * np.uint64(0x9E3779B97F4A7C15)) & np.uint64(0xFFFFFFFF00000000) | np.arange(len(packed), dtype=np.uint64)
    width = 1
    while width * 2 <= half:
        key, width = np.minimum(key[:-width], key[width:]), width * 2
    if width < half:
        key = np.minimum(key[: len(key) - (half - width)], key[half - width:])
    anchor = (key[:windows] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    start = np.flatnonzero(np.diff(anchor, prepend=-1))
    return start, np.diff(start, append=windows), anchor[start]


def repeated_starts(texts: list[bytes], lead: np.ndarray, count: np.ndarray, length: int) -> np.ndarray:
    """Which windows of tiles occur in another tile too: one row a tile, one column a start.

    Tile ``i`` has ``count[i]`` windows; its anchor is ``lead[i]`` bytes after
    its start. Columns are relative to the earliest start any tile can have.
    """
    half, n = length // 2, len(texts)
    columns = np.zeros((half - 1 + length, n), np.uint16)  # 0: the tile has no byte in this column
    for i, text in enumerate(texts):
        at = half - 1 - lead[i]
        columns[at:at + len(text), i] = np.frombuffer(text, np.uint8).astype(np.uint16) + 1
    found = np.zeros((n, half), bool)
    order, common = np.arange(n), np.zeros(n + 1, np.int32)
    for k in range(len(columns) - 1, -1, -1):
        symbol = columns[k][order]
        move = np.argsort(symbol, kind="stable")
        symbol, order = symbol[move], order[move]
        same = np.flatnonzero((symbol[1:] == symbol[:-1]) & (symbol[1:] > 0))
        updated = np.zeros(n + 1, np.int32)
        if len(same):
            between = np.stack([move[same] + 1, move[same + 1] + 1], 1).ravel()
            updated[same + 1] = np.minimum.reduceat(common, between)[::2] + 1
        common = updated
        if k < half:
            found[order, k] = np.maximum(common[:-1], common[1:]) >= length
    return found


def _ranges(flags: np.ndarray) -> list[tuple[int, int]]:
    edges = np.flatnonzero(np.diff(np.r_[0, flags.astype(np.int8), 0]))
    return list(zip(edges[0::2].tolist(), edges[1::2].tolist()))


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``k``, a 64-bit key equal only for repeated rows, and ``text`` as bytes."""
    text = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    return docs.select(F.xxhash64(F.col(id_col), text).alias("k"), text.alias("text"))


def repeated_windows(
    docs: DataFrame, length: int, id_col: str = "doc_id", text_col: str = "text", max_group: int = 256, collection: int = 16_384
) -> DataFrame:
    """Ranges of window starts that occur elsewhere: ``k`` (document key), ``first``, ``last`` (exclusive).

    Copies of a tile are counted before any text moves, so each tile's text is
    sorted once. Where more than ``max_group`` different tiles agree around
    their anchor, their windows are counted one by one instead, which partial
    counts combine in every task.
    """
    keyed = _keyed(docs, id_col, text_col)

    def cut(batches):
        names = ["k", "first", "n", "lead", "block", "tile"]
        rows = []

        def flush():
            columns = np.array(rows, np.int64).T
            rows.clear()
            return record(names, columns[0], *(c.astype(np.int32) for c in columns[1:4]), *columns[4:])

        for batch in batches:
            for key, text in zip(batch.column(0), batch.column(1)):
                key, text = key.as_py(), text.as_py()
                for first, count, anchor in zip(*(x.tolist() for x in tiles(text, length))):
                    block = xxhash.xxh3_64_intdigest(text[anchor:anchor + length - length // 2 + 1])
                    tile = xxhash.xxh3_64_intdigest(text[first:first + count - 1 + length], 1)
                    rows.append((key, first, count, anchor - first, block - SIGNED, tile - SIGNED))
                if len(rows) > 50_000:
                    yield flush()
        if rows:
            yield flush()

    # a tile is known by both hashes, 128 bits, together
    occurrences = keyed.mapInArrow(cut, "k long, first int, n int, lead int, block long, tile long")
    shared = stored(occurrences.groupBy("block").count().where("count > 1").select("block"))
    occurrences = stored(occurrences.join(shared, "block"))
    distinct = stored(occurrences.groupBy("block", "tile", "n", "lead").agg(
        F.count("*").alias("copies"), F.min("k").alias("k"), F.min_by("first", "k").alias("first")
    ))
    sizes = distinct.groupBy("block").agg(F.count("*").alias("group"))
    compared = distinct.where("copies = 1").join(sizes.where("group > 1"), "block")
    # a tile with copies is repeated throughout; it is compared for the sake of the others
    partners = distinct.where("copies > 1").join(sizes.where("group > 1"), "block")
    wanted = compared.union(partners).groupBy("k").agg(
        F.collect_list(F.struct("block", "tile", "n", "lead", "copies", "first", "group")).alias("found")
    )
    part = F.expr(f"substring(text, f.first + 1, f.n - 1 + {length})")
    texts = stored(keyed.join(wanted, "k").select("text", F.explode("found").alias("f")).select("f.*", part.alias("text")))

    buckets = -(-texts.count() // collection) or 1

    def sort_columns(frame):
        frame = frame.drop_duplicates(["block", "tile"])
        lead, half = frame["lead"].to_numpy(), length // 2
        found = repeated_starts(list(frame["text"]), lead, frame["n"].to_numpy(), length)
        rows = [
            (block, tile, a, b) for block, tile, n, skip, copies, flags in zip(frame["block"], frame["tile"], frame["n"], lead, frame["copies"], found)
            if copies == 1 for a, b in _ranges(flags[half - 1 - skip:half - 1 - skip + n])
        ]
        return pd.DataFrame(rows, columns=["block", "tile", "a", "b"])

    ranges = "block long, tile long, a int, b int"
    small = texts.where(F.col("group") <= max_group).groupBy(F.pmod("block", F.lit(buckets))).applyInPandas(sort_columns, ranges)

    def cut_windows(batches):
        for batch in batches:
            for row in batch.to_pylist():
                whole = [xxhash.xxh3_128_digest(row["text"][i:i + length]) for i in range(row["n"])]
                w = np.frombuffer(b"".join(whole), np.int64).reshape(-1, 2)
                one = np.ones(len(w), np.int64)
                yield record(["block", "tile", "a", "copies", "w1", "w2"], one * row["block"], one * row["tile"], np.arange(len(w), dtype=np.int32), one * row["copies"], w[:, 0], w[:, 1])

    large = texts.where(F.col("group") > max_group).dropDuplicates(["block", "tile"]).select("block", "tile", "n", "copies", "text")
    windows = large.mapInArrow(cut_windows, "block long, tile long, a int, copies long, w1 long, w2 long")
    often = windows.groupBy("w1", "w2").agg(F.sum("copies").alias("total")).where("total > 1").select("w1", "w2")
    single = windows.where("copies = 1").join(often, ["w1", "w2"]).select("block", "tile", "a", (F.col("a") + 1).alias("b"))

    partly = occurrences.join(small.union(single), ["block", "tile"]).select("k", (F.col("first") + F.col("a")).alias("first"), (F.col("first") + F.col("b")).alias("last"))
    copied = occurrences.join(distinct.where("copies > 1").select("block", "tile"), ["block", "tile"])
    return copied.select("k", "first", (F.col("first") + F.col("n")).alias("last")).union(partly)


def removed_runs(firsts, lasts, length: int) -> list[tuple[int, int]]:
    """Maximal byte ranges covered by the windows that start in the given ranges."""
    runs = []
    for first, last in sorted(zip(firsts, lasts)):
        end = last - 1 + length
        if runs and first <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], end)
        else:
            runs.append([first, end])
    return [tuple(r) for r in runs]


def kept_bytes(text: bytes, runs: list[tuple[int, int]]) -> bytes:
    return b"".join(text[a:b] for a, b in zip([0, *(r[1] for r in runs)], [*(r[0] for r in runs), len(text)]))


def _with_ranges(docs: DataFrame, length: int, id_col: str, text_col: str) -> DataFrame:
    """The documents with their text as bytes in ``_text`` and ``_first`` and ``_last``, arrays of ranges."""
    found = repeated_windows(docs, length, id_col, text_col).distinct()
    per_text = found.groupBy("k").agg(F.collect_list(F.struct("first", "last")).alias("r"))
    per_text = per_text.select(F.col("k").alias("_key"), F.col("r.first").alias("_first"), F.col("r.last").alias("_last"))
    text = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    return docs.withColumns({"_key": F.xxhash64(F.col(id_col), text), "_text": text}).join(per_text, "_key", "left")


def remove_repeats(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All columns of ``docs``; the text loses every byte covered by a repeated string of ``length`` bytes.

    A character cut in two is dropped whole. Null texts stay null and texts
    without repeats stay as they are. Repeated rows count as copies of each
    other. Column names starting with an underscore are reserved.
    """

    @F.pandas_udf("string")
    def kept(texts: pd.Series, firsts: pd.Series, lasts: pd.Series) -> pd.Series:
        return pd.Series([
            None if f is None else kept_bytes(t, removed_runs(f, e, length)).decode("utf-8", "ignore") for t, f, e in zip(texts, firsts, lasts)
        ], dtype=object)

    joined = _with_ranges(docs, length, id_col, text_col)
    shorter = joined.withColumn("_kept", kept("_text", "_first", "_last"))
    return shorter.select(*(F.coalesce("_kept", text_col).alias(c) if c == text_col else F.col(c) for c in docs.columns))


def repeat_digests(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept_sha256``.

    Null texts count as empty; texts shorter than ``length`` lose nothing.
    """

    @F.pandas_udf("n_removed long, n_spans long, kept_sha256 string")
    def digest(texts: pd.Series, firsts: pd.Series, lasts: pd.Series) -> pd.DataFrame:
        rows = []
        for text, first, last in zip(texts, firsts, lasts):
            runs = [] if first is None else removed_runs(first, last, length)
            rows.append((sum(b - a for a, b in runs), len(runs), hashlib.sha256(kept_bytes(text, runs)).hexdigest()))
        return pd.DataFrame(rows, columns=["n_removed", "n_spans", "kept_sha256"])

    joined = _with_ranges(docs.select(id_col, text_col), length, id_col, text_col)
    return joined.select(id_col, F.octet_length("_text").cast("long").alias("n_bytes"), digest("_text", "_first", "_last").alias("d")).select(
        id_col, "n_bytes", "d.*"
    )
