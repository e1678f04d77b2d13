"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

A fingerprint is 64 bits voted by the hashes of a text's word shingles. Two
fingerprints link when at most ``max_bits`` bits differ. If so, at most
``max_bits // 2`` bits differ in one of their halves, so two trees, one for
each half, find every link: each node splits its fingerprints by Hamming
distance from a vantage point into an inner and an outer part, and those
within the search radius of the boundary go to both.

The upper levels of a tree are fitted on a bounded sample and deal the
fingerprints out to shards; each shard continues the tree in memory.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsekit.llm.components import components
from lapsekit.llm.frames import id_and_bytes, record, schema, stored

HALVES = (np.uint64(0xFFFFFFFF00000000), np.uint64(0x00000000FFFFFFFF))
WHOLE = np.uint64(0xFFFFFFFFFFFFFFFF)
LEAF = 128


def fingerprint(text: bytes | None, words: int = 3, seed: int = 42) -> int:
    """The fingerprint of a UTF-8 text; 0 if it is null or has no word.

    Only A-Z are lower-cased and only ASCII white space parts words, which is
    what ``bytes.lower`` and ``bytes.split`` do.
    """
    tokens = (text or b"").lower().split()
    if not tokens:
        return 0
    shingles = map(b" ".join, zip(*(tokens[i:] for i in range(words)))) if len(tokens) > words else [b" ".join(tokens)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(seed)), np.uint64)
    votes = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 4096):
        bits = np.unpackbits(hashes[i:i + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.uint16)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3) -> DataFrame:
    """``id`` and ``fp``, the fingerprint's bits as a signed long, for every row."""
    source = id_and_bytes(docs, id_col, text_col)

    def run(batches):
        for batch in batches:
            fps = np.array([fingerprint(t, words) for t in batch.column(1).to_pylist()], np.uint64)
            yield record(["id", "fp"], batch.column(0), fps.view(np.int64))

    return source.mapInArrow(run, schema(source.schema["id"].dataType, "id", "fp long"))


def _distance(points: np.ndarray, vantage: np.uint64, mask: np.uint64) -> np.ndarray:
    return np.bitwise_count((points ^ vantage) & mask)


def choose_split(points: np.ndarray, mask: np.uint64, radius: int) -> tuple | None:
    """The vantage point and boundary that leave the least work, or None if none helps.

    The inner part holds distances up to ``boundary + radius``, the outer part
    those above ``boundary``: a pair within ``radius`` is together in one.
    """
    best, n = None, len(points)
    for vantage in points[np.linspace(0, n - 1, 4).astype(int)]:
        below = np.cumsum(np.bincount(_distance(points, vantage, mask), minlength=65 + radius)).astype(float)
        cost = below[radius:radius + 64] ** 2 + (n - below[:64]) ** 2
        boundary = int(cost.argmin())
        if cost[boundary] < 0.9 * n * n and (best is None or cost[boundary] < best[0]):
            best = (cost[boundary], vantage, mask, radius, boundary)
    return best and best[1:]


def _halves(points: np.ndarray, split: tuple) -> tuple[np.ndarray, np.ndarray]:
    vantage, mask, radius, boundary = split
    d = _distance(points, vantage, mask)
    return d <= boundary + radius, d > boundary


def _split_or_widen(points: np.ndarray, metrics: list[tuple]) -> tuple[tuple | None, list[tuple]]:
    """Splits by the first metric that can; one that can't is given up below this node."""
    while metrics:
        if split := choose_split(points, *metrics[0]):
            return split, metrics
        metrics = metrics[1:]
    return None, metrics


def _linked(points: np.ndarray, max_bits: int) -> np.ndarray:
    """Star links (point, root) of one leaf; distances are computed in bounded blocks."""
    root = np.arange(len(points))
    while True:
        new = root.copy()
        for i in range(0, len(points), LEAF):
            near = np.bitwise_count(points[i:i + LEAF, None] ^ points[None, :]) <= max_bits
            new[i:i + LEAF] = np.where(near, root[None, :], len(points)).min(axis=1)
        if (new == root).all():
            break
        root = new
    moved = root != np.arange(len(points))
    return np.stack([points[moved], points[root[moved]]], axis=1)


def shard_links(points: np.ndarray, half: int, max_bits: int) -> np.ndarray:
    """Links that join all points of a shard with a neighbour within ``max_bits``."""
    found, todo = [np.zeros((0, 2), np.uint64)], [(points, [(HALVES[half], max_bits // 2), (WHOLE, max_bits)])]
    while todo:
        part, metrics = todo.pop()
        split = None
        if len(part) > LEAF:
            split, metrics = _split_or_widen(part, metrics)
        if split:
            todo += [(part[side], metrics) for side in _halves(part, split)]
        else:
            found.append(_linked(part, max_bits))
    return np.concatenate(found)


def _fit_shards(sample: np.ndarray, half: int, max_bits: int, leaves: int) -> list:
    """The upper tree as nested lists [split, inner, outer]; a leaf is its shard's number."""
    count = iter(range(1 << 30))
    smallest = max(2 * LEAF, len(sample) // max(leaves, 1))

    def grow(points, metrics):
        split = None
        if len(points) > smallest:
            split, metrics = _split_or_widen(points, metrics)
        if not split:
            return next(count)
        inner, outer = _halves(points, split)
        return [split, grow(points[inner], metrics), grow(points[outer], metrics)]

    return grow(sample, [(HALVES[half], max_bits // 2), (WHOLE, max_bits)])


def _deal(points: np.ndarray, node) -> list[tuple[int, np.ndarray]]:
    """The points of each shard below ``node``."""
    if not isinstance(node, list):
        return [(node, points)] if len(points) else []
    inner, outer = _halves(points, node[0])
    return _deal(points[inner], node[1]) + _deal(points[outer], node[2])


def fingerprint_links(fps: DataFrame, max_bits: int = 3, shard_rows: int = 4096, sample_rows: int = 65_536) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct fingerprints within ``max_bits`` of each other.

    ``fps`` has one column of distinct fingerprints. ``sample_rows`` bounds the
    fingerprints that place the shard boundaries; every one is then dealt out.
    """
    spark, name = fps.sparkSession, fps.columns[0]
    total = fps.count()
    picked = fps.orderBy(F.xxhash64(name), name).limit(sample_rows).toPandas()[name]
    sample = picked.to_numpy(np.int64).view(np.uint64)
    trees = [_fit_shards(sample, half, max_bits, -(-total // shard_rows)) for half in (0, 1)]

    def deal(frames):
        for frame in frames:
            points = frame[name].to_numpy(np.int64).view(np.uint64)
            for half, tree in enumerate(trees):
                for shard, part in _deal(points, tree):
                    yield pd.DataFrame({"half": half, "shard": shard, "fp": part.view(np.int64)})

    def link(frame):
        points = np.sort(frame["fp"].to_numpy(np.int64).view(np.uint64))
        found = shard_links(points, int(frame["half"].iloc[0]), max_bits).view(np.int64)
        return pd.DataFrame({"a": found[:, 0], "b": found[:, 1]})

    dealt = fps.mapInPandas(deal, "half int, shard int, fp long")
    return dealt.groupBy("half", "shard").applyInPandas(link, "a long, b long")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3, max_bits: int = 3
) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest id reachable over links, the document's
    own included. Equal texts share a fingerprint and are linked through it,
    so copies never form pairs. Null, empty and blank texts have fingerprint 0
    and are linked like any other. A row without an id takes part and gets the
    component of its fingerprint (null if no member has an id). Repeated rows
    are all returned; an empty table gives an empty result.
    """
    prints = stored(fingerprints(docs, id_col, text_col, words))
    classes = stored(prints.groupBy("fp").agg(F.min("id").alias("least")))
    roots = components(fingerprint_links(classes.select("fp"), max_bits))
    rooted = classes.join(roots, classes.fp == roots.node, "left").select("fp", "least", F.coalesce("root", "fp").alias("root"))
    groups = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    members = stored(rooted.select("fp", "root").join(groups, "root").select("fp", "component_id"))
    return prints.join(members, "fp").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )
