"""Weekly snapshots of users, active or not: training rows for early warnings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsekit.config import SMALL_CATALOGUE, Settings
from lapsekit.operators.snapshots import trailing_features_at, weeks_since_last_activity
from lapsekit.plans import features as plan
from lapsekit.sources import Inputs

USER = "user_primaryid"
WINDOWS = {7: ["plays"], 60: ["plays", "actions", "recs", "days_accessed", "brands_played", "mean_hour"]}


def weekly_user_snapshots(spark: SparkSession, tables_dir: str, settings: Settings = SMALL_CATALOGUE) -> DataFrame:
    """Every user's activity as of each Monday since they were last active, for as long as they have not lapsed,
    and whether they then did. Only ``lapsed`` depends on what happened from that Monday on."""
    daily = plan.daily_activity(Inputs.from_dir(spark, tables_dir), settings, popular=False)
    weeks = weeks_since_last_activity(daily.select(USER, "day"), settings.as_of, settings.horizon_days)
    found = trailing_features_at(daily, weeks, WINDOWS)
    return found.select(
        USER, F.col("anchor_day").alias("week"), F.datediff("anchor_day", "last_day").alias("days_idle"),
        *[f"{name}_L{days}D" for days, names in WINDOWS.items() for name in names], "lapsed")
