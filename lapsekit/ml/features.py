"""Feature preparation: cyclic codes, usable rows, long form and row ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsekit.config import CONTINUOUS_FEATURES, FEATURES, LABEL
from lapsekit.functions import cos_hour, cos_month

ROW_ID = "row_id"


def encode_cyclic(df: DataFrame) -> DataFrame:
    """Replaces the mean hour and the month by cosine codes (2 dp, halves to
    even) so that late hours and months sit apart from early ones."""
    return df.withColumns({
        "avg_hour_L60D": cos_hour("avg_hour_L60D"),
        "month_access_date": cos_month("month_access_date").cast("double"),
    })


def usable_training_rows(df: DataFrame) -> DataFrame:
    """'train' rows with a month: rows of users without events have none and
    cannot be resampled."""
    return df.filter((F.col("user_type") == "train") & F.col("month_access_date").isNotNull())


def scoring_rows(df: DataFrame) -> DataFrame:
    return df.filter(F.col("user_type") == "predict")


def long_form(df: DataFrame, cols: list[str] = CONTINUOUS_FEATURES, keep: tuple[str, ...] = ()) -> DataFrame:
    """(feature, value) rows: one per input row and feature, value as double.
    Lets one grouped aggregate fit every feature in a single pass."""
    doubles = df.select(*keep, *[F.col(c).cast("double").alias(c) for c in cols])
    return doubles.unpivot(list(keep), cols, "feature", "value")


# Rows of one repeated content handled by one task when numbering copies.
COPIES_PER_TASK = 100_000


def with_row_ids(df: DataFrame, cols: list[str] | None = None, seed: int = 0) -> DataFrame:
    """Gives a keyless table a ``row_id`` that does not depend on partitioning
    or row order: a hash of the row's content and of its copy number.

    Identical rows are interchangeable, so the table is first reduced to its
    distinct contents with a copy count (map-side combined, so a content
    repeated a billion times costs one partial row per task); copies are then
    numbered in chunks spread over tasks, so no task expands a hot content.
    """
    cols = cols or df.columns
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    chunk = F.explode(F.sequence(F.lit(0), F.floor((F.col("_copies") - 1) / COPIES_PER_TASK))).alias("_chunk")
    chunks = counted.select("*", chunk).withColumn("_content", F.xxhash64(F.lit(seed), *cols))
    chunks = chunks.repartition("_content", "_chunk")
    first = F.col("_chunk") * COPIES_PER_TASK
    last = F.least(F.col("_copies"), first + COPIES_PER_TASK) - 1
    copies = chunks.select("*", F.explode(F.sequence(first, last)).alias("_copy"))
    return copies.withColumn(ROW_ID, F.xxhash64(F.col("_content"), F.col("_copy"))).drop(
        "_copies", "_chunk", "_content", "_copy"
    )


def feature_matrix(df: DataFrame, features: list[str] = FEATURES, label: str = LABEL) -> DataFrame:
    return df.select(*features, label)


def assemble(cols: list[str], out: str = "features") -> Column:
    """Feature columns as one double array (for Python workers)."""
    return F.array(*[F.col(c).cast("double") for c in cols]).alias(out)
