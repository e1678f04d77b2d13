"""Streaming jobs: each drains the beacon stream that is available now, then
returns the current result read back from its sink. Re-running resumes from
the checkpoint, so rows already processed are not counted again."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from lapsekit.config import SMALL_CATALOGUE, Settings
from lapsekit.session import full_path, job_dir
from lapsekit.sources.tables import read_thing_metadata, table_path
from lapsekit.streaming import beacons as st
from lapsekit.streaming import lapses

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _dirs(spark: SparkSession, job: str, tables_dir: str, work_dir: str | None, *params) -> tuple[str, str]:
    base = work_dir or job_dir(spark, job, full_path(tables_dir), *params)
    return os.path.join(base, "output"), os.path.join(base, "checkpoint")


def _source(spark: SparkSession, tables_dir: str, files_per_batch: int | None) -> DataFrame:
    return st.read_beacon_stream(spark, table_path(tables_dir, "beacon"), files_per_batch)


def stream_clean_beacons(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Valid beacon rows with day and hour, appended exactly once."""
    out, ck = _dirs(spark, "stream_clean_beacons", tables_dir, work_dir)
    st.append_to_table(st.clean_beacon_stream(_source(spark, tables_dir, files_per_batch)), out, ck)
    return spark.read.parquet(out)


def stream_user_day_activity(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Per user and day: plays, events, recommended events, platforms."""
    out, ck = _dirs(spark, "stream_user_day_activity", tables_dir, work_dir)
    agg = st.user_day_activity(st.clean_beacon_stream(_source(spark, tables_dir, files_per_batch)))
    st.publish_updates(agg, out, ck)
    return st.latest_versions(spark, out, ["user_primaryid", "day"], agg)


def stream_daily_brand_plays(
    spark: SparkSession, tables_dir: str, settings: Settings = SMALL_CATALOGUE,
    work_dir: str | None = None, files_per_batch: int | None = None,
) -> DataFrame:
    """Plays per brand and day with rank and top-N flag, over all days."""
    out, ck = _dirs(spark, "stream_daily_brand_plays", tables_dir, work_dir)
    items = read_thing_metadata(spark, table_path(tables_dir, "thing_metadata"))
    agg = st.brand_day_plays(st.clean_beacon_stream(_source(spark, tables_dir, files_per_batch)), items)
    st.publish_updates(agg, out, ck)
    return st.ranked_brand_days(st.latest_versions(spark, out, ["day", "brand"], agg), settings.top_n)


def stream_invalid_id_counts(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Running counts of unusable user ids per partition day."""
    out, ck = _dirs(spark, "stream_invalid_id_counts", tables_dir, work_dir)
    agg = st.id_quality_counts(_source(spark, tables_dir, files_per_batch))
    st.publish_updates(agg, out, ck)
    return st.latest_versions(spark, out, ["datepartition"], agg)


def stream_lapse_alerts(
    spark: SparkSession, tables_dir: str, settings: Settings = SMALL_CATALOGUE,
    work_dir: str | None = None, files_per_batch: int | None = None,
) -> DataFrame:
    """Users who went a whole horizon without an event, each with the day they came back, if they did."""
    horizon = settings.horizon_days
    out, ck = _dirs(spark, "stream_lapse_alerts", tables_dir, work_dir, horizon)
    own = spark.newSession()  # timers need this state store; the caller's session keeps its own
    own.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    own.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    updates = lapses.lapse_updates(_source(own, tables_dir, files_per_batch), horizon)
    st.publish_updates(updates, out, ck)
    return lapses.lapse_alerts(st.latest_versions(spark, out, ["user_primaryid"], updates), horizon)
