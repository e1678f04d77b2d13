"""Daily incremental jobs: keep the user-day feature table and the label
table current by merging one partition day at a time."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from lapsekit.config import SMALL_CATALOGUE, Settings
from lapsekit.operators.labels import inactivity_labels as label_rows
from lapsekit.plans import features as plan
from lapsekit.plans.incremental import RollupTable, UserTable, run_days
from lapsekit.session import job_dir
from lapsekit.sources import Inputs

USER = "user_primaryid"

# The daily runs cover the last week before the run date; earlier history is
# bootstrapped in one batch run.
FIRST_DAILY_RUN = dt.date(2024, 5, 25)
LAST_DAILY_RUN = dt.date(2024, 5, 31)

LABEL_COLUMNS = [USER, "access_date", "max_access", "days_last_access", "churn_status", "user_type",
                 "month_access_date", "days_first_access"]


def _feature_rows(inputs: Inputs, s: Settings, daily: DataFrame, members: DataFrame) -> DataFrame:
    rows = plan.user_day_table(plan.cohort_activity(inputs, s, daily, members), s)
    return plan.fill_undefined(rows, s).withColumnRenamed("day", "access_date").select(*plan.USER_DAY_COLUMNS)


def _label_rows(inputs: Inputs, s: Settings, daily: DataFrame, members: DataFrame) -> DataFrame:
    out = label_rows(members.select(USER, "date_first_login").join(daily.select(USER, "day"), USER, "left"), s.as_of, s.horizon_days)
    return out.withColumnRenamed("day", "access_date").select(*LABEL_COLUMNS)


def stored_rollup(spark: SparkSession, inputs: Inputs, settings: Settings, work_dir: str | None = None) -> RollupTable:
    """The stored (user, day) rollup of these tables, which all jobs with the same popularity rule share."""
    shared = job_dir(spark, "user_day_rollup", inputs.source, settings.top_n, settings.play_action)
    return RollupTable(spark, os.path.join(work_dir, "rollup") if work_dir else shared)


def _run(spark, tables_dir, settings, name, rows_fn, columns, start, end, work_dir, lookback=None) -> DataFrame:
    inputs = Inputs.from_dir(spark, tables_dir)
    table = UserTable(spark, work_dir or job_dir(spark, name, inputs.source, settings, start))
    run_days(inputs, settings, table, stored_rollup(spark, inputs, settings, work_dir), rows_fn, start, end, lookback)
    return table.merged().select(*columns)


def incremental_user_day_features(
    spark: SparkSession, tables_dir: str, settings: Settings = SMALL_CATALOGUE,
    start: dt.date = FIRST_DAILY_RUN, end: dt.date = LAST_DAILY_RUN, work_dir: str | None = None,
) -> DataFrame:
    """The user-day feature table after daily runs up to ``end`` (as_of end + 1)."""
    return _run(spark, tables_dir, settings, "incremental_user_day_features", _feature_rows,
                plan.USER_DAY_COLUMNS, start, end, work_dir, max(plan.FEATURE_WINDOWS))


def upsert_inactivity_labels(
    spark: SparkSession, tables_dir: str, settings: Settings = SMALL_CATALOGUE,
    start: dt.date = FIRST_DAILY_RUN, end: dt.date = LAST_DAILY_RUN, work_dir: str | None = None,
) -> DataFrame:
    """The lapse-label table after daily upserts up to ``end`` (as_of end + 1)."""
    return _run(spark, tables_dir, settings, "upsert_inactivity_labels", _label_rows,
                LABEL_COLUMNS, start, end, work_dir)
