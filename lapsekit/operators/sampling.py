"""Reproducible sampling: hashed day sample, exact hash-ordered selection."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsekit.functions import crc32_text


def sample_period(days: DataFrame, as_of: dt.date, history_months: int, horizon_days: int) -> DataFrame:
    """Days with as_of - months (clamped to month end) <= day < as_of - horizon."""
    floor = F.add_months(F.lit(as_of), -history_months)
    ceiling = F.date_sub(F.lit(as_of), horizon_days)
    return days.filter((F.col("day") >= floor) & (F.col("day") < ceiling))


def sample_days_by_hash(days: DataFrame, n_days: int) -> DataFrame:
    """The ``n_days`` days with the smallest CRC-32 of their 'yyyy-MM-dd' text.

    Ties go to the earlier day. The input holds one row per calendar day, so
    the ordered limit (a top-k, planned as TakeOrderedAndProject) is bounded
    by the length of the history; the rank is numbered on those n rows only.
    """
    hashed = days.withColumn("day_crc", crc32_text(F.date_format("day", "yyyy-MM-dd")))
    top = hashed.orderBy("day_crc", "day").limit(n_days)
    w = Window.orderBy("day_crc", "day")
    return top.select("day", "day_crc", F.row_number().over(w).cast("int").alias("crc_rank"))


HASH_BUCKET_BITS = 16


def smallest_by_hash(df: DataFrame, hash_col: Column, tiebreak: list[str], n: int) -> DataFrame:
    """Exactly the ``n`` rows with the smallest ``(hash_col, *tiebreak)``.

    Distributed and exact, with no global sort or single-task window: rows
    are counted per hash bucket (top 16 bits, at most 65,536 counts reach the
    driver), buckets wholly below the cut are kept, and only the one boundary
    bucket is ranked. With a well-mixed 64-bit hash that bucket holds about
    1/65,536 of the rows. Result does not depend on partitioning.
    """
    if n <= 0:
        return df.limit(0)
    h = df.withColumn("_h", hash_col).withColumn(
        "_bucket", F.shiftright(F.col("_h"), 64 - HASH_BUCKET_BITS)
    )
    counts = sorted(
        (r["_bucket"], r["count"]) for r in h.groupBy("_bucket").count().collect()
    )
    total = sum(c for _, c in counts)
    if total <= n:
        return h.drop("_h", "_bucket")
    running = 0
    boundary, remaining = None, 0
    for bucket, c in counts:
        if running + c >= n:
            boundary, remaining = bucket, n - running
            break
        running += c
    below = h.filter(F.col("_bucket") < boundary)
    edge = h.filter(F.col("_bucket") == boundary)
    w = Window.partitionBy("_bucket").orderBy("_h", *tiebreak)
    edge = edge.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= remaining)
    return below.unionByName(edge.drop("_rn")).drop("_h", "_bucket")


def seeded_hash(seed: int, *cols: Column | str) -> Column:
    """64-bit hash of the seed and the given columns."""
    return F.xxhash64(F.lit(seed), *[F.col(c) if isinstance(c, str) else c for c in cols])


def cap_training_users(cohort: DataFrame, cap: int | None, seed: int = 0) -> DataFrame:
    """Every 'predict' user, and ``min(cap, #train)`` 'train' users chosen by
    a seeded hash of the id; ``cap=None`` keeps all users."""
    users = cohort.select("user_primaryid", "user_type")
    if cap is None:
        return users
    predict = users.filter(F.col("user_type") == "predict")
    train = users.filter(F.col("user_type") == "train")
    kept = smallest_by_hash(train, seeded_hash(seed, "user_primaryid"), ["user_primaryid"], cap)
    return predict.unionByName(kept)
