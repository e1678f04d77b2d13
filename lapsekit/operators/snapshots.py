"""Users' recent activity as of given days, on which they need not have been active."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsekit.operators.activity import DAY_NUMBER, USER, trailing_features, with_day_number


def trailing_features_at(daily: DataFrame, anchors: DataFrame, spec: dict[int, list[str]]) -> DataFrame:
    """Adds trailing measures to ``anchors``, which have a user and an ``anchor_day``.

    Gives what a range join of the anchors with the user's earlier days would,
    but no pair is built: anchors are sorted in among the days of the rollup and
    each measure is a range frame that ends the day before. An anchor holds no
    activity of its own, so anchors never count for each other. A user without
    days in the rollup gets empty windows.
    """
    points = anchors.select(USER, F.struct(*anchors.columns).alias("_anchor"), F.unix_date("anchor_day").alias(DAY_NUMBER))
    merged = with_day_number(daily).unionByName(points, allowMissingColumns=True)
    measures = [f"{name}_L{days}D" for days, names in spec.items() for name in names]
    found = trailing_features(merged, spec).filter(F.col("_anchor").isNotNull())
    return found.select("_anchor.*", *measures)


def weeks_since_last_activity(user_days: DataFrame, as_of: dt.date, horizon: int) -> DataFrame:
    """One row per user and Monday (``anchor_day``) up to ``as_of`` that comes less than ``horizon`` days after
    ``last_day``, the user's latest active day before it; ``lapsed`` tells what followed.

    ``user_days`` holds distinct user-days before ``as_of``. ``lapsed`` is 0 if the user was active again within
    ``horizon`` days of ``last_day``, 1 if not, and NULL where that isn't known yet.
    """
    next_day = F.lead("day").over(Window.partitionBy(USER).orderBy("day"))
    first = F.next_day("day", "Mon")
    last = F.least("next_day", F.date_add("day", horizon - 1), F.lit(as_of))
    mondays = F.when(first <= last, F.sequence(first, last, F.expr("INTERVAL 7 DAYS")))
    returned = F.datediff("next_day", "day") < horizon
    lapsed = F.when(returned, 0).when(F.date_add("day", horizon) <= F.lit(as_of), 1)
    return user_days.withColumn("next_day", next_day).select(
        USER, F.explode(mondays).alias("anchor_day"), F.col("day").alias("last_day"), lapsed.alias("lapsed"))
