"""Activity over time, from summaries that are stored once per day."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsekit.config import SMALL_CATALOGUE, Settings
from lapsekit.operators import activity, events, summaries
from lapsekit.plans import features as plan
from lapsekit.session import job_dir, path_exists
from lapsekit.sources import Inputs

WINDOW = 60
TRAILING = ["plays", "brands_played", "days_accessed"]
MEASURES = ["plays", "actions", *[f"{name}_L{WINDOW}D" for name in TRAILING]]
LEVELS = [0.05, 0.25, 0.5, 0.75, 0.95]


def months(first: dt.date, last: dt.date) -> list[tuple[dt.date, dt.date]]:
    """First and last day of every calendar month from that of ``first`` to that of ``last``."""
    numbers = range(first.year * 12 + first.month - 1, last.year * 12 + last.month)
    starts = [dt.date(n // 12, n % 12 + 1, 1) for n in [*numbers, numbers.stop]]
    return [(a, b - dt.timedelta(days=1)) for a, b in zip(starts, starts[1:])]


def store_new_days(spark: SparkSession, inputs: Inputs, settings: Settings, relative_error: float, path: str) -> None:
    """Adds summaries of the days before ``settings.as_of`` that ``path`` lacks; stored ones are left as they are.

    Events are read from one window before the first new day on.
    """
    days = events.complete_valid_events(inputs.beacon, settings.as_of).select("day").distinct()
    if path_exists(spark, path):
        days = days.join(spark.read.parquet(path).select("day").distinct(), "day", "left_anti")
    first = days.agg(F.min("day")).first()[0]
    if first is None:
        return
    since = (first - dt.timedelta(days=WINDOW)).isoformat()
    recent = replace(inputs, beacon=inputs.beacon.filter(F.col("datepartition") >= since))
    visits = activity.trailing_features(plan.daily_activity(recent, settings, popular=False), {WINDOW: TRAILING})
    summaries.summarise_days(visits.join(days, "day", "left_semi"), MEASURES, relative_error).write.mode("append").parquet(path)


def activity_quantiles_by_period(
    spark: SparkSession, tables_dir: str, settings: Settings = SMALL_CATALOGUE,
    periods: list[tuple[dt.date, dt.date]] | None = None, levels: list[float] = LEVELS,
    relative_error: float = 0.01, work_dir: str | None = None,
) -> DataFrame:
    """How a typical visit changes over time: quantiles of a user-day's activity per period, by default per month."""
    inputs = Inputs.from_dir(spark, tables_dir)
    path = work_dir or job_dir(spark, "activity_summaries", inputs.source, relative_error, settings.play_action)
    store_new_days(spark, inputs, settings, relative_error, path)
    if not path_exists(spark, path):
        stored = spark.createDataFrame([], "day date, measure string, sketch binary")
    else:
        stored = spark.read.parquet(path).filter(F.col("day") < F.lit(settings.as_of))
    periods = months(dt.date(2022, 10, 1), dt.date(2024, 5, 31)) if periods is None else periods
    return summaries.quantiles_by_period(spark, stored, periods, levels)
