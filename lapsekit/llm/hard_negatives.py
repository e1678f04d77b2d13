"""Hard negatives of anchors: rows of another label that score almost as high as the anchor's own kind.

A threshold join finds what can still enter an anchor's windows, the ranges
of scores that it collects from. Each batch of rows gets an inverted index
that leaves out the last components of a row as long as no anchor could reach
the threshold over them alone. Partial scores are summed up over the index,
pairs whose remaining norms can't make up for what is missing are dropped, and
the others are completed. Thresholds start high and are lowered until all
windows are full or nothing more can enter.

The rows stay where they lie. Anchors are sent to them in slices of bounded
size, and each task returns no more than it takes to fill the windows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsekit.llm.frames import record, stored

TERMS = 16
ROWS = 1024
LOWEST = -(2.0 ** 62)


def suffix_norms(rows: np.ndarray) -> np.ndarray:
    """Column j holds the norm of each row's components from j on."""
    return np.sqrt(np.cumsum((rows ** 2)[:, ::-1], axis=1)[:, ::-1])


def pairs_above(asking: np.ndarray, rows: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All pairs (query, row, inner product) with a product of at least ``least[query]``."""
    width = rows.shape[1]
    ask_rest, row_rest = (np.hstack([suffix_norms(x), np.zeros((len(x), 1))]) for x in (asking, rows))
    # A row's index ends where even the longest query couldn't reach the lowest threshold over the rest.
    needed = row_rest * ask_rest[:, 0].max(initial=0) >= least.min(initial=0)
    ends = np.minimum(-(-needed.sum(axis=1) // TERMS) * TERMS, width)
    scores = np.zeros((len(asking), len(rows)))
    live = np.ones(len(rows), bool)
    for start in range(0, width, TERMS):
        posting = np.flatnonzero(live & (ends > start))
        if not len(posting):
            break
        stop = min(start + TERMS, width)
        scores[:, posting] += asking[:, start:stop] @ rows[posting, start:stop].T
        reach = scores[:, posting] + ask_rest[:, [stop]] * row_rest[posting, stop]
        live[posting] = (reach >= least[:, None] - 1).any(axis=0)
    rest = ask_rest[:, ends] * row_rest[np.arange(len(rows)), ends]
    query, row = np.nonzero((scores + rest >= least[:, None] - 1) & live)
    total = scores[query, row]
    for start in range(0, width, TERMS):
        left = np.flatnonzero(ends[row] <= start)
        stop = min(start + TERMS, width)
        total[left] += np.einsum("ij,ij->i", asking[query[left], start:stop], rows[row[left], start:stop])
    good = total >= least[query]
    return query[good], row[good], total[good]


class Windows:
    """What a task has found so far: for each query and each of its score ranges, the ``k`` best rows.

    ``low`` and ``high`` have a row per query and a column per range; a range
    with ``low > high`` takes nothing. ``same`` tells whether rows of the
    query's own label are wanted, or those of others.
    """

    def __init__(self, ids, labels, vectors, low, high, same: bool, k: int):
        self.ids, self.labels, self.vectors, self.low, self.high, self.same, self.k = ids, labels, vectors, low, high, same, k
        self.window, self.score, self.item = np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)

    def floor(self) -> np.ndarray:
        """The score from which a row can still enter a window of each query."""
        floor = np.where(self.low <= self.high, self.low, np.inf).ravel()
        sizes = np.bincount(self.window, minlength=len(floor))
        full = np.flatnonzero(sizes >= self.k)
        floor[full] = self.score[np.cumsum(sizes)[full] - 1]
        return floor.reshape(self.low.shape).min(axis=1, initial=np.inf)

    def add(self, query: np.ndarray, item: np.ndarray, score: np.ndarray) -> None:
        parts = [(self.window, self.score, self.item)]
        for i in range(self.low.shape[1]):
            fits = (self.low[query, i] <= score) & (score <= self.high[query, i])
            parts.append((query[fits] * self.low.shape[1] + i, score[fits], item[fits]))
        window, score, item = (np.concatenate(x) for x in zip(*parts))
        order = np.lexsort((item, -score, window))
        window, score, item = window[order], score[order], item[order]
        again = np.r_[False, (np.diff(window) == 0) & (np.diff(score) == 0) & (np.diff(item) == 0)][:len(window)]
        window, score, item = window[~again], score[~again], item[~again]
        keep = np.arange(len(window)) - np.searchsorted(window, window) < self.k
        self.window, self.score, self.item = window[keep], score[keep], item[keep]

    def search(self, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray) -> None:
        """Takes in what these rows can add."""
        floor = self.floor()
        longest = np.sqrt((rows ** 2).sum(axis=1).max(initial=0))
        above = np.sqrt((self.vectors ** 2).sum(axis=1)) * longest + 1
        above = np.minimum(above, np.where(self.low <= self.high, self.high, -np.inf).max(axis=1, initial=-np.inf) + 1)
        step = np.maximum(above, 1) / 4
        todo = np.flatnonzero(floor < above)
        while len(todo):
            # Full windows state the threshold; others begin high, and give up lowering after a few steps.
            least = np.maximum(floor[todo], np.where(above[todo] - step[todo] > 0, above[todo] - step[todo], LOWEST))
            query, row, score = pairs_above(self.vectors[todo], rows, least)
            query = todo[query]
            good = (score < above[query]) & ((labels[row] == self.labels[query]) == self.same) & (ids[row] != self.ids[query])
            self.add(query[good], ids[row[good]], score[good])
            above[todo] = least
            floor = self.floor()
            todo = todo[floor[todo] < above[todo]]


def _best(rows: DataFrame, anchors, low, high, same: bool, k: int) -> DataFrame:
    """The ``k`` best rows in each of the anchors' score ranges: ``anchor``, ``range``, ``rank``, ``id`` and ``score``."""
    ids, labels = anchors["id"].to_numpy(), anchors["label"].to_numpy()
    vectors = np.array(anchors["vector"].tolist(), np.float64)

    def run(batches):
        found = Windows(ids, labels, vectors, low, high, same, k)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                flat = part.column(2).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
                found.search(part.column(0).to_numpy(), part.column(1).to_numpy(), flat.reshape(part.num_rows, -1))
        query, part = np.divmod(found.window, low.shape[1])
        yield record(["anchor", "range", "id", "score"], ids[query], part.astype(np.int32), found.item, found.score.astype(np.int64))

    found = rows.mapInArrow(run, "anchor long, range int, id long, score long").distinct()
    rank = F.row_number().over(Window.partitionBy("anchor", "range").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, least_percent: int = 80,
    id_col: str = "vec_id", label_col: str = "label", vector_col: str = "vector", slice_rows: int = 2048,
) -> DataFrame:
    """The best negatives for each anchor and each of its best positives.

    Positives are the other rows of the anchor's label with the highest inner
    products. Negatives have another label and score at most as high as the
    positive, but at least ``least_percent`` per cent of it; a positive that
    scores below zero therefore has none. Ties go to the smaller id. Both
    tables hold an id, a label, both whole numbers, and an array of whole
    numbers, as long in every row. Rows with a null in any of these take no
    part, and equal rows count once. Returns ``anchor_id``, ``positive_id``,
    ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``; an empty table gives an empty result.

    ``slice_rows`` bounds, on average, the anchors that are sent out at once.
    """

    def usable(df):
        named = df.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                          F.col(vector_col).cast("array<double>").alias("vector"))
        return named.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull()
                           & ~F.exists("vector", lambda x: x.isNull()))

    rows, asking = usable(vectors), stored(usable(anchors))
    slices = -(-asking.count() // slice_rows)
    out = None
    for number in range(slices):
        part = asking.where(F.pmod(F.xxhash64("id"), F.lit(slices)) == number).toPandas().drop_duplicates("id")
        if part.empty:
            continue
        everything = np.full((len(part), 1), LOWEST), np.full((len(part), 1), -LOWEST)
        liked = stored(_best(rows, part, *everything, True, positives))
        high = np.full((len(part), positives), LOWEST)
        place = {key: i for i, key in enumerate(part["id"])}
        for r in liked.select("anchor", "rank", "score").collect():
            high[place[r["anchor"]], r["rank"] - 1] = r["score"]
        low = np.where(high >= 0, np.ceil(high * least_percent / 100), -LOWEST)
        near = _best(rows, part, low, high, False, negatives).select(
            "anchor", (F.col("range") + 1).alias("liked"), "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
        both = liked.select("anchor", F.col("rank").alias("liked"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
        found = stored(both.join(near, ["anchor", "liked"]))
        out = found if out is None else out.union(found)
    columns = [F.col("anchor").alias("anchor_id"), "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    if out is None:
        names = "anchor long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
        out = vectors.sparkSession.createDataFrame([], names)
    return out.select(*columns)
