"""Jobs of the feature pipeline, from the raw event and user tables."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsekit.config import AS_OF, SMALL_CATALOGUE, Settings
from lapsekit.operators import activity, events, sampling
from lapsekit.plans import features as plan
from lapsekit.session import full_path, job_dir
from lapsekit.sources import Inputs

USER = "user_primaryid"


def _key():
    return [USER, F.col("day").alias("access_date")]


def clean_beacon_events(spark: SparkSession, tables_dir: str, settings: Settings = SMALL_CATALOGUE) -> DataFrame:
    """Valid, complete events with item brand and subcategory, hour, and the
    popularity of the brand on the event's day."""
    inputs = Inputs.from_dir(spark, tables_dir)
    clean = plan.clean_events(inputs, settings)
    out = events.attach_brand_popularity(clean, plan.popularity(clean, settings))
    return out.select(
        USER, "thing_id", "day", "timestamp_initiated", "action", "custom_rule_id",
        "custom_platform", "brand", "subcat", F.col("hour").cast("int").alias("hour"),
        F.coalesce(F.col("daily_brand_plays"), F.lit(0)).alias("daily_brand_plays"), "top_flag",
    )


def invalid_id_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per partition day: rows, NULL ids, blank ids, 'null' ids, valid rows."""
    return events.invalid_id_counts(Inputs.from_dir(spark, tables_dir).beacon)


def daily_brand_popularity(spark: SparkSession, tables_dir: str, settings: Settings = SMALL_CATALOGUE) -> DataFrame:
    """Plays per brand per day, dense rank and top-N flag."""
    inputs = Inputs.from_dir(spark, tables_dir)
    return plan.popularity(plan.clean_events(inputs, settings), settings)


def distinct_event_days(spark: SparkSession, tables_dir: str, settings: Settings = SMALL_CATALOGUE) -> DataFrame:
    """Days with at least one valid event before as_of."""
    inputs = Inputs.from_dir(spark, tables_dir)
    valid = events.complete_valid_events(inputs.beacon, settings.as_of)
    return events.distinct_event_days(valid)


def sample_days_by_hash(spark: SparkSession, tables_dir: str, settings: Settings = SMALL_CATALOGUE) -> DataFrame:
    """At most n_days eligible days with the smallest CRC-32 of their text."""
    inputs = Inputs.from_dir(spark, tables_dir)
    days = events.distinct_event_days(events.complete_valid_events(inputs.beacon, settings.as_of))
    eligible = sampling.sample_period(days, settings.as_of, settings.history_months, settings.horizon_days)
    return sampling.sample_days_by_hash(eligible, settings.n_days)


def user_cohort(spark: SparkSession, tables_dir: str, settings: Settings = SMALL_CATALOGUE) -> DataFrame:
    """Users eligible for modelling, their role and first-brand indicator."""
    return plan.cohort(Inputs.from_dir(spark, tables_dir), settings)


def first_brand_popularity(spark: SparkSession, tables_dir: str, settings: Settings = SMALL_CATALOGUE) -> DataFrame:
    """Cohort users per (first-login day, first brand), rank and indicator."""
    from lapsekit.operators import cohort as ops

    inputs = Inputs.from_dir(spark, tables_dir)
    users = ops.eligible_users(
        ops.user_profiles(inputs.user_firsts, inputs.user_sub_stats), settings.as_of,
        settings.history_months, settings.min_idle_days, settings.horizon_days,
    )
    return ops.first_brand_popularity(users, settings.first_top_n)


TRAINING_USER_CAP = 1000


def cap_training_users(
    spark: SparkSession, tables_dir: str, settings: Settings = SMALL_CATALOGUE, cap: int | None = TRAINING_USER_CAP
) -> DataFrame:
    """Every 'predict' cohort user and at most ``cap`` 'train' users."""
    return sampling.cap_training_users(plan.cohort(Inputs.from_dir(spark, tables_dir), settings), cap)


def user_access_days(spark: SparkSession, tables_dir: str, settings: Settings = SMALL_CATALOGUE) -> DataFrame:
    """One row per cohort user and active day (NULL day for users without events)."""
    inputs = Inputs.from_dir(spark, tables_dir)
    valid = events.complete_valid_events(inputs.beacon, settings.as_of)
    user_days = valid.select(USER, "day").distinct()
    users = plan.cohort(inputs, settings).select(USER, "date_first_login", "first_brand_ranking_indicator")
    return users.join(user_days, USER, "left").select(
        USER, F.col("day").alias("access_date"), "date_first_login", "first_brand_ranking_indicator"
    )


def _daily(spark: SparkSession, tables_dir: str, settings: Settings, popular: bool = True) -> DataFrame:
    return plan.daily_activity(Inputs.from_dir(spark, tables_dir), settings, popular)


def _trailing(spark, tables_dir, settings, names: list[str], longest_only: bool = False) -> DataFrame:
    daily = _daily(spark, tables_dir, settings, popular="t20_plays" in names)
    windows = settings.windows[-1:] if longest_only else settings.windows
    out = activity.trailing_features(daily, {n: names for n in windows})
    cols = [f"{m}_L{n}D" for m in names for n in windows]
    return out.select(*_key(), *cols)


def same_day_activity(spark: SparkSession, tables_dir: str, settings: Settings = SMALL_CATALOGUE) -> DataFrame:
    """Plays, all events and popular-play share on each user's active day."""
    out = activity.same_day_activity(_daily(spark, tables_dir, settings))
    return out.select(*_key(), "plays", "actions", "t20_plays")


def trailing_play_counts(spark: SparkSession, tables_dir: str, settings: Settings = SMALL_CATALOGUE) -> DataFrame:
    """Plays in the previous 7, 14 and 60 days."""
    return _trailing(spark, tables_dir, settings, ["plays"])


def trailing_action_counts(spark: SparkSession, tables_dir: str, settings: Settings = SMALL_CATALOGUE) -> DataFrame:
    """All events in the previous 7, 14 and 60 days."""
    return _trailing(spark, tables_dir, settings, ["actions"])


def trailing_rec_counts(spark: SparkSession, tables_dir: str, settings: Settings = SMALL_CATALOGUE) -> DataFrame:
    """Events with a recommendation rule in the previous 7, 14 and 60 days."""
    return _trailing(spark, tables_dir, settings, ["recs"])


def trailing_popular_share(spark: SparkSession, tables_dir: str, settings: Settings = SMALL_CATALOGUE) -> DataFrame:
    """Share of plays on popular brands in the previous 7, 14 and 60 days."""
    return _trailing(spark, tables_dir, settings, ["t20_plays"])


def trailing_play_day_rate(spark: SparkSession, tables_dir: str, settings: Settings = SMALL_CATALOGUE) -> DataFrame:
    """Share of active days with a play in the previous 7, 14 and 60 days."""
    return _trailing(spark, tables_dir, settings, ["day_bounce_rate"])


def trailing_brand_counts(spark: SparkSession, tables_dir: str, settings: Settings = SMALL_CATALOGUE) -> DataFrame:
    """Distinct brands played in the previous 7, 14 and 60 days."""
    return _trailing(spark, tables_dir, settings, ["brands_played"])


def trailing_subcat_counts(spark: SparkSession, tables_dir: str, settings: Settings = SMALL_CATALOGUE) -> DataFrame:
    """Distinct subcategories played in the previous 7, 14 and 60 days."""
    return _trailing(spark, tables_dir, settings, ["subcats_played"])


def trailing_active_days(spark: SparkSession, tables_dir: str, settings: Settings = SMALL_CATALOGUE) -> DataFrame:
    """Distinct active days in the previous 7, 14 and 60 days."""
    return _trailing(spark, tables_dir, settings, ["days_accessed"])


def trailing_unique_recs(spark: SparkSession, tables_dir: str, settings: Settings = SMALL_CATALOGUE) -> DataFrame:
    """Distinct recommendation rules in the previous 60 days."""
    return _trailing(spark, tables_dir, settings, ["unq_recs"], longest_only=True)


def trailing_platform_counts(spark: SparkSession, tables_dir: str, settings: Settings = SMALL_CATALOGUE) -> DataFrame:
    """Distinct client platforms in the previous 60 days."""
    return _trailing(spark, tables_dir, settings, ["platforms"], longest_only=True)


def trailing_active_weeks(spark: SparkSession, tables_dir: str, settings: Settings = SMALL_CATALOGUE) -> DataFrame:
    """Distinct Monday weeks with activity in the previous 60 days."""
    return _trailing(spark, tables_dir, settings, ["weeks_accessed"], longest_only=True)


def trailing_mean_hour(spark: SparkSession, tables_dir: str, settings: Settings = SMALL_CATALOGUE) -> DataFrame:
    """Mean event hour over the previous 60 days."""
    return _trailing(spark, tables_dir, settings, ["avg_hour"], longest_only=True)


# Look-back lengths for the by-window job: a short, a monthly and a quarterly window.
CUSTOM_WINDOWS = (3, 30, 90)

_BY_WINDOW = {
    "plays": "plays", "actions": "actions", "recs": "recs", "active_days": "days_accessed",
    "brands_played": "brands_played", "platforms": "platforms", "mean_hour": "avg_hour",
}


def trailing_features_by_window(
    spark: SparkSession, tables_dir: str, settings: Settings = SMALL_CATALOGUE,
    windows: tuple[int, ...] = CUSTOM_WINDOWS,
) -> DataFrame:
    """The main trailing measures for any list of window lengths, one row per
    (user, day, window)."""
    daily = _daily(spark, tables_dir, settings, popular=False)
    wide = activity.trailing_features(daily, {n: list(_BY_WINDOW.values()) for n in windows})
    per_window = F.array(*[
        F.struct(
            F.lit(n).cast("int").alias("window_days"),
            *[F.col(f"{m}_L{n}D").alias(out) for out, m in _BY_WINDOW.items()],
        )
        for n in windows
    ])
    return wide.select(*_key(), F.explode(per_window).alias("w")).select(
        USER, "access_date", "w.window_days", *[f"w.{c}" for c in _BY_WINDOW]
    )


def activity_trends(spark: SparkSession, tables_dir: str, settings: Settings = SMALL_CATALOGUE) -> DataFrame:
    """Seven 7-day against 14-day trends per user and active day."""
    daily = _daily(spark, tables_dir, settings)
    names = ["plays", "t20_plays", "recs", "actions", "day_bounce_rate", "brands_played", "subcats_played"]
    out = activity.activity_trends(activity.trailing_features(daily, {7: names, 14: names}))
    return out.select(
        *_key(), "plays_delta", "t20_plays_delta", "recs_delta", "actions_delta",
        "day_bounce_rate_delta", "brands_played_delta", "subcats_played_delta",
    )


def inactivity_labels(spark: SparkSession, tables_dir: str, settings: Settings = SMALL_CATALOGUE) -> DataFrame:
    """Gap, tenure, month, role and lapse label per cohort user-day."""
    from lapsekit.operators.labels import inactivity_labels as label

    inputs = Inputs.from_dir(spark, tables_dir)
    valid = events.complete_valid_events(inputs.beacon, settings.as_of)
    user_days = valid.select(USER, "day").distinct()
    users = plan.cohort(inputs, settings).select(USER, "date_first_login")
    out = label(users.join(user_days, USER, "left"), settings.as_of, settings.horizon_days)
    return out.select(
        *_key(), "max_access", "days_last_access", "churn_status", "user_type",
        "month_access_date", "days_first_access",
    )


def user_day_features(spark: SparkSession, tables_dir: str, settings: Settings = SMALL_CATALOGUE) -> DataFrame:
    """Feature and label table of every cohort user-day, before sampling."""
    return plan.user_day_features(Inputs.from_dir(spark, tables_dir), settings)


def build_scoring_rows(spark: SparkSession, tables_dir: str, settings: Settings = SMALL_CATALOGUE) -> DataFrame:
    """Latest feature row of each recently active cohort user, stored under its run date."""
    rows = plan.build_scoring_rows(Inputs.from_dir(spark, tables_dir), settings)
    path = f"{job_dir(spark, 'scoring_rows', full_path(tables_dir), settings.with_as_of(AS_OF))}/as_of={settings.as_of}"
    rows.write.mode("overwrite").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
