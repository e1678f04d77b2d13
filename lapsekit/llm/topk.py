"""Exact top-k search by inner product, one term at a time.

Vectors are dealt out to blocks of bounded size, and each block of queries
meets each block of candidates once. Within a pair of blocks, a term's
postings (the candidates where it is not zero) are scattered, weighted by the
queries, into dense score arrays; the k best of every block are then merged.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsekit.llm.frames import schema, stored


def _matrix(rows: pd.Series, terms: int) -> np.ndarray:
    out = np.zeros((len(rows), terms), np.int64)
    for i, row in enumerate(rows):
        out[i, :len(row)] = row
    return out


def block_scores(queries: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Inner products of all queries with all items, accumulated by term."""
    bound = int(np.abs(queries).max(initial=0)) * int(np.abs(items).max(initial=0)) * queries.shape[1]
    kind = np.int32 if bound < 2**31 else np.int64
    scores = np.zeros((len(queries), len(items)), kind)
    for term in range(queries.shape[1]):
        asking, posting = np.flatnonzero(queries[:, term]), np.flatnonzero(items[:, term])
        weights = items[posting, term].astype(kind)
        for q in asking:
            if len(posting) == len(items):
                scores[q] += queries[q, term].astype(kind) * weights
            else:
                scores[q, posting] += queries[q, term].astype(kind) * weights
    return scores


def top_k(
    vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "vector",
    block_items: int = 4096, block_queries: int = 512,
) -> DataFrame:
    """Each query's ``k`` best other vectors: ``query_id``, ``rank`` (from 1), the item's id and ``score``.

    Both tables have an id and an array of whole numbers; a shorter array
    counts as filled up with zeros. Ties go to the smaller id. Rows whose id
    or array is null, or whose array holds a null, take no part; of rows with
    one id, one takes part. Fewer than ``k`` other rows give fewer results.
    """

    def usable(df, kind, blocks):
        rows = df.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<long>").alias("v"))
        rows = rows.where(F.col("id").isNotNull() & F.col("v").isNotNull() & ~F.exists("v", lambda x: x.isNull()))
        return rows.withColumns({"kind": F.lit(kind), "own": F.pmod(F.xxhash64("id"), F.lit(blocks))})

    item_blocks = -(-vectors.count() // block_items) or 1
    query_blocks = -(-queries.count() // block_queries) or 1
    met = usable(vectors, 0, item_blocks).select(
        "id", "v", "kind", F.col("own").alias("items"), F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("asking")
    ).union(usable(queries, 1, query_blocks).select(
        "id", "v", "kind", F.explode(F.sequence(F.lit(0), F.lit(item_blocks - 1))).alias("items"), F.col("own").alias("asking")
    ))
    out = schema(vectors.schema[id_col].dataType, "id", "score long")
    out.add("query_id", queries.schema[id_col].dataType)

    def search(frame):
        frame = frame.drop_duplicates(["kind", "id"]).sort_values("id")
        items, asking = frame[frame["kind"] == 0], frame[frame["kind"] == 1]
        if items.empty or asking.empty:
            return pd.DataFrame(columns=out.names)
        terms = int(frame["v"].map(len).max())
        ids, query_ids = items["id"].to_numpy(), asking["id"].to_numpy()
        scores = block_scores(_matrix(asking["v"], terms), _matrix(items["v"], terms)).astype(np.int64)
        # one number orders by score, then by smaller id; the query's own row comes last
        order = scores * len(ids) + np.arange(len(ids))[::-1]
        order[query_ids[:, None] == ids[None, :]] = np.iinfo(np.int64).min
        best = min(k, len(ids))
        picked = np.argpartition(-(order + 1), best - 1, axis=1)[:, :best]
        rows = np.arange(len(query_ids))[:, None]
        keep = order[rows, picked] != np.iinfo(np.int64).min
        return pd.DataFrame({
            "id": ids[picked][keep], "score": scores[rows, picked][keep], "query_id": np.broadcast_to(query_ids[:, None], picked.shape)[keep],
        })

    found = stored(met.groupBy("items", "asking").applyInPandas(search, out))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")


def whole_numbers(vector_col: str, scale: int = 256) -> Column:
    """Every component times ``scale``, rounded down. Null if a component is not finite."""
    x = F.col(vector_col).cast("array<double>")
    finite = ~F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return F.when(finite, F.transform(x, lambda v: F.floor(v * scale)))


def whole_vectors(rows: DataFrame, id_col: str, vector_col: str, scale: int = 256) -> DataFrame:
    """The id and ``vector``, the components as whole numbers."""
    return rows.select(id_col, whole_numbers(vector_col, scale).alias("vector"))
