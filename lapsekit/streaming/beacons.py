"""Streaming operators over the beacon log.

Sources are file streams with the declared beacon schema. Stateless cleaning
goes to a file sink, whose metadata log makes every input row appear exactly
once even across restarts. Aggregations keep their state in the checkpoint
and publish each micro-batch's updated keys, with their full current values,
into a change log partitioned by batch id: a replayed batch rewrites the same
partition with the same values, so restarts neither lose nor double counts,
and readers take the latest version of each key.

No watermark is set because late rows must count however late they come;
the state therefore grows with the keys (user-days, brand-days, days). On a
cluster, use the RocksDB state store provider for state of that size.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lapsekit import schemas
from lapsekit.functions import event_hour, id_kind, parse_day, valid_id
from lapsekit.operators.events import item_categories, rank_daily_brands
from lapsekit.session import broadcast_if_small, path_exists

USER = "user_primaryid"


def _stream_path(path: str) -> str:
    """A file stream needs a directory or a glob; a single file becomes a
    glob that matches only itself."""
    if os.path.isdir(path):
        return path
    head, tail = os.path.split(path)
    return os.path.join(head, f"{tail[:-1]}[{tail[-1]}]")


def read_beacon_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schemas.BEACON)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(_stream_path(path))


def clean_beacon_stream(beacon: DataFrame) -> DataFrame:
    """Valid rows with the partition day and the event hour; no day cut."""
    return beacon.filter(valid_id(USER)).withColumns({
        "day": parse_day("datepartition"),
        "hour": event_hour("timestamp_initiated").cast("int"),
    })


def run_to_completion(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def append_to_table(stream: DataFrame, table_dir: str, checkpoint_dir: str) -> None:
    """Processes everything available into a Parquet file sink and stops."""
    query = (
        stream.writeStream.format("parquet").option("path", table_dir)
        .option("checkpointLocation", checkpoint_dir).outputMode("append")
        .trigger(availableNow=True).start()
    )
    run_to_completion(query)


def publish_updates(aggregated: DataFrame, log_dir: str, checkpoint_dir: str) -> None:
    """Runs a stateful aggregation to completion, writing each batch's
    updated rows into ``log_dir/batch_id=<n>`` (replaced if replayed)."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(log_dir, f"batch_id={batch_id}"))

    query = (
        aggregated.writeStream.outputMode("update").foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    )
    run_to_completion(query)


def latest_versions(spark: SparkSession, log_dir: str, key: list[str], schema_of: DataFrame) -> DataFrame:
    """The newest row of each key in a change log."""
    cols = [c for c in schema_of.columns]
    if not path_exists(spark, log_dir):
        return spark.createDataFrame([], schema_of.schema)
    log = spark.read.parquet(log_dir)
    values = [c for c in cols if c not in key]
    latest = log.groupBy(*key).agg(F.max_by(F.struct(*values), "batch_id").alias("v"))
    return latest.select(*key, *[F.col(f"v.{c}").alias(c) for c in values])


def user_day_activity(clean: DataFrame, play_action: str = "play") -> DataFrame:
    return clean.groupBy(USER, "day").agg(
        F.count_if(F.col("action") == play_action).alias("plays"),
        F.count(F.lit(1)).alias("actions"),
        F.count("custom_rule_id").alias("recs"),
        F.size(F.collect_set("custom_platform")).cast("long").alias("platforms"),
    )


def brand_day_plays(clean: DataFrame, thing_metadata: DataFrame, play_action: str = "play") -> DataFrame:
    """Stream-static join to the catalogue, then plays per (day, brand). The
    catalogue is broadcast once its row count is checked."""
    items = broadcast_if_small(item_categories(thing_metadata))
    enriched = clean.join(items, "thing_id", "left")
    return enriched.groupBy("day", "brand").agg(F.count_if(F.col("action") == play_action).alias("plays"))


def ranked_brand_days(plays: DataFrame, top_n: int) -> DataFrame:
    return rank_daily_brands(plays, top_n).select("day", "brand", "plays", "brand_rank", "top_flag")


def id_quality_counts(beacon: DataFrame) -> DataFrame:
    kind = id_kind(USER)
    return beacon.groupBy("datepartition").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(kind == "null").alias("null_ids"),
        F.count_if(kind == "blank").alias("blank_ids"),
        F.count_if(kind == "null_text").alias("null_text_ids"),
        F.count_if(kind == "valid").alias("valid_rows"),
    )
