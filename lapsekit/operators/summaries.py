"""Quantiles of any span of days, from one small summary per day and measure."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def summarise_days(values: DataFrame, measures: list[str], relative_error: float) -> DataFrame:
    """A quantile sketch of each measure for every ``day``.

    Sketches are built where the rows lie and merged after the exchange, so a
    busy day costs no more than others. Their size is chosen so that, merged
    over any number of days, ranks are off by far less than ``relative_error``.
    """
    size = min(math.ceil(16 / relative_error), 65_535)
    sketches = values.groupBy("day").agg(*[F.kll_sketch_agg_double(F.col(m).cast("double"), size).alias(m) for m in measures])
    return sketches.select("day", F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("sketch")) for m in measures])))


def quantiles_by_period(
    spark: SparkSession, summaries: DataFrame, periods: list[tuple[dt.date, dt.date]], levels: list[float]
) -> DataFrame:
    """``visits`` and ``value`` per period (first and last day, both included), measure and level.

    Only the stored summaries are read. Periods may overlap; one without a summarised day has no rows.
    """
    asked = spark.createDataFrame(sorted(set(periods)), "period_start date, period_end date").filter("period_start <= period_end")
    days = asked.withColumn("day", F.explode(F.sequence("period_start", "period_end")))
    merged = summaries.join(days, "day").groupBy("period_start", "period_end", "measure").agg(F.kll_merge_agg_double("sketch").alias("sketch"))
    ranks = F.array(*[F.lit(float(level)) for level in levels])
    found = merged.withColumns({"visits": F.kll_sketch_get_n_double("sketch"), "value": F.kll_sketch_get_quantile_double("sketch", ranks)})
    return found.select(
        "period_start", "period_end", "measure", "visits", F.inline(F.arrays_zip(ranks.alias("level"), F.col("value")))
    ).select("period_start", "period_end", "measure", "level", "visits", "value")
