"""The feature job: raw tables to the user-day feature table and the
modelling table."""

from __future__ import annotations

import dataclasses
import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsekit.config import FEATURES, ID_COLUMNS, Settings
from lapsekit.functions import parse_day
from lapsekit.operators import activity, events, labels, sampling
from lapsekit.operators.cohort import user_cohort
from lapsekit.session import ensure_checkpoint_dir
from lapsekit.sources import Inputs

USER = "user_primaryid"

SHARE_COLUMNS = ["t20_plays", "t20_plays_L60D", "t20_plays_L7D", "day_bounce_rate_L7D"]

# Window measures the feature table needs, per window length.
FEATURE_WINDOWS = {
    7: ["plays", "t20_plays", "recs", "actions", "day_bounce_rate", "brands_played",
        "subcats_played", "days_accessed"],
    14: ["plays", "t20_plays", "recs", "actions", "day_bounce_rate", "brands_played",
         "subcats_played"],
    60: ["plays", "t20_plays", "recs", "actions", "brands_played", "subcats_played",
         "platforms", "weeks_accessed", "unq_recs", "avg_hour"],
}

USER_DAY_COLUMNS = [USER, "access_date", "churn_status", "user_type"] + [
    c for c in FEATURES
]


def clean_events(inputs: Inputs, s: Settings) -> DataFrame:
    return events.clean_events(inputs.beacon, inputs.thing_metadata, s.as_of)


def popularity(clean: DataFrame, s: Settings) -> DataFrame:
    return events.daily_brand_popularity(clean, s.top_n, s.play_action)


def flagged_events(inputs: Inputs, s: Settings) -> DataFrame:
    """Clean events with the popular-brand flag of their own day; popularity is that of all valid users."""
    clean = clean_events(inputs, s)
    return events.flag_popular_plays(clean, popularity(clean, s))


def daily_activity(inputs: Inputs, s: Settings, popular: bool = True) -> DataFrame:
    """The (user, day) rollup over all valid users. Without ``popular``, plays
    of popular brands aren't told apart, which saves a second pass over the events."""
    flagged = flagged_events(inputs, s) if popular else clean_events(inputs, s).withColumn("top_flag", F.lit(None).cast("int"))
    return activity.user_day_rollup(flagged, s.play_action)


def cohort(inputs: Inputs, s: Settings) -> DataFrame:
    return user_cohort(
        inputs.user_firsts, inputs.user_sub_stats, s.as_of, s.history_months,
        s.min_idle_days, s.horizon_days, s.first_top_n,
    )


def cohort_activity(
    inputs: Inputs, s: Settings, daily: DataFrame | None = None, members: DataFrame | None = None
) -> DataFrame:
    """Each cohort user's daily rows, or those of some ``members``; a user
    without events keeps one row with a NULL day. The join shuffles by user, which is also the partitioning
    every later window needs."""
    daily = daily_activity(inputs, s) if daily is None else daily
    members = cohort(inputs, s) if members is None else members
    members = members.select(USER, "date_first_login", "first_brand_ranking_indicator")
    return members.join(daily, USER, "left")


def sampled_days(inputs: Inputs, s: Settings, daily: DataFrame | None = None) -> DataFrame:
    daily = daily_activity(inputs, s) if daily is None else daily
    days = events.distinct_event_days(daily)
    eligible = sampling.sample_period(days, s.as_of, s.history_months, s.horizon_days)
    return sampling.sample_days_by_hash(eligible, s.n_days)


def measures(rows: DataFrame, s: Settings) -> DataFrame:
    """All measures and trends of (user, day) rollup rows. They look back only, so they hold for every later run date."""
    out = activity.trailing_features(rows, FEATURE_WINDOWS)
    out = activity.same_day_activity(out)
    return activity.activity_trends(out, 7, 14, s.trend_centre)


def user_day_table(rows: DataFrame, s: Settings) -> DataFrame:
    """All measures, trends and labels for (user, day) rollup rows, before
    the fills. Keeps the intermediate window columns."""
    return labels.inactivity_labels(measures(rows, s), s.as_of, s.horizon_days)


def fill_undefined(df: DataFrame, s: Settings) -> DataFrame:
    """Undefined shares and rates become 0; an undefined mean hour becomes
    the default hour."""
    fills = {c: F.coalesce(F.col(c), F.lit(0.0)) for c in SHARE_COLUMNS}
    fills["avg_hour_L60D"] = F.coalesce(F.col("avg_hour_L60D"), F.lit(float(s.default_hour)))
    return df.withColumns(fills)


def user_day_features_with_state(inputs: Inputs, s: Settings, daily: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(feature rows with ``day`` and ``max_access``, the daily rollup); a stored rollup saves reading the events."""
    daily = daily_activity(inputs, s) if daily is None else daily
    return fill_undefined(user_day_table(cohort_activity(inputs, s, daily), s), s), daily


def user_day_features(inputs: Inputs, s: Settings) -> DataFrame:
    """The full feature and label table for every cohort user-day."""
    feats, _ = user_day_features_with_state(inputs, s)
    return feats.withColumnRenamed("day", "access_date").select(*USER_DAY_COLUMNS)


def build_training_set(inputs: Inputs, s: Settings, daily: DataFrame | None = None) -> DataFrame:
    """The 34-column modelling table: 'train' rows on sampled days, every
    lapse row, and each 'predict' user's latest row; ids blanked on 'train'."""
    feats, daily = user_day_features_with_state(inputs, s, daily)
    return _modelling_rows(feats, sampled_days(inputs, s, daily)).select(*ID_COLUMNS, *FEATURES)


def _modelling_rows(feats: DataFrame, sampled: DataFrame) -> DataFrame:
    return labels.mask_training_ids(labels.select_training_rows(labels.mark_sampled_days(feats, sampled)))


def build_training_sets(inputs: Inputs, s: Settings, as_of_dates: list[dt.date], daily: DataFrame) -> DataFrame:
    """The rows of ``build_training_set`` for every run date, with their ``as_of``.

    Measures look back only, so they are worked out once for all dates; cohort,
    labels and sampled days are each run's own. ``daily`` is the rollup of all
    days before the last date."""
    ensure_checkpoint_dir(daily.sparkSession)
    days = events.distinct_event_days(daily).checkpoint()
    cohorts, samples = [], []
    for as_of in as_of_dates:
        run, tag = s.with_as_of(as_of), F.lit(as_of).alias("as_of")
        cohorts.append(cohort(inputs, run).select(USER, "date_first_login", tag, "first_brand_ranking_indicator"))
        samples.append(sampled_days(inputs, run, days.filter(F.col("day") < F.lit(as_of))).select(tag, "day"))
    members = reduce(DataFrame.unionByName, cohorts).groupBy(USER, "date_first_login").agg(
        F.collect_list(F.struct("as_of", "first_brand_ranking_indicator")).alias("runs")).checkpoint()
    # One row without a day for every user, for the runs before the user's first day.
    rows = members.join(daily.unionByName(members.select(USER), allowMissingColumns=True), USER)
    feats = fill_undefined(labels.labels_by_run(measures(rows, s), s.horizon_days), s)
    return _modelling_rows(feats, reduce(DataFrame.unionByName, samples)).select("as_of", *ID_COLUMNS, *FEATURES)


def recent_activity(inputs: Inputs, s: Settings) -> DataFrame:
    """The (user, day) rollup as far as rows of the last ``horizon_days`` need it: every day that their windows reach.
    Of a user's earlier days only the last is kept, without its activity, since the next row counts the days since then."""
    first = F.lit(s.as_of - dt.timedelta(days=s.horizon_days + max(FEATURE_WINDOWS)))
    recent = dataclasses.replace(inputs, beacon=inputs.beacon.filter(parse_day("datepartition") >= first))
    earlier = events.complete_valid_events(inputs.beacon, s.as_of).filter(F.col("day") < first)
    return daily_activity(recent, s).unionByName(earlier.groupBy(USER).agg(F.max("day").alias("day")), allowMissingColumns=True)


def build_scoring_rows(inputs: Inputs, s: Settings) -> DataFrame:
    """Each recently active cohort user's latest feature row, with id and day."""
    feats, _ = user_day_features_with_state(inputs, s, recent_activity(inputs, s))
    rows = feats.filter((F.col("user_type") == "predict") & (F.col("day") == F.col("max_access")))
    return rows.select(*ID_COLUMNS, *FEATURES, F.col("day").alias("access_date"))
