"""Landing raw beacon rows in a day-partitioned table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsekit import schemas
from lapsekit.session import path_exists


def partition_is_valid() -> F.Column:
    """datepartition is a real calendar date written as yyyy-MM-dd."""
    day = F.col("datepartition").try_cast("date")
    return day.isNotNull() & (F.date_format(day, "yyyy-MM-dd") == F.col("datepartition"))


def months_of(days: list[str]) -> dict[str, list[str]]:
    out: dict[str, list[str]] = {}
    for d in sorted(days):
        out.setdefault(d[:7], []).append(d)
    return out


def load_partitions(
    spark: SparkSession, beacon: DataFrame, table_dir: str, days: list[str] | None = None, resume: bool = True,
) -> None:
    """Writes the beacon rows of ``days`` (default: every day) into
    ``table_dir/rows`` partitioned by datepartition.

    Each month of days is one job with dynamic partition overwrite, so a
    loaded day is replaced, never appended to, and other days are untouched; a
    day without source rows is emptied. A load of every day records finished
    days; with ``resume`` a rerun after a stop skips those of the unfinished
    load. Days passed by name are always replaced. Rows whose datepartition is
    not a valid date go to ``table_dir/quarantine`` instead.
    """
    rows_dir = os.path.join(table_dir, "rows")
    loads_dir = os.path.join(table_dir, "loads")
    valid = partition_is_valid()
    present = {r[0] for r in beacon.filter(valid).select("datepartition").distinct().collect()}
    landed = set()
    if path_exists(spark, rows_dir):
        landed = {r[0] for r in spark.read.schema(schemas.BEACON).parquet(rows_dir).select("datepartition").distinct().collect()}
    done: set[str] = set()
    load = 0
    if days is None and path_exists(spark, loads_dir):
        marks = spark.read.schema("load int, day string").parquet(loads_dir).collect()
        load = max((m.load for m in marks), default=0)
        if not resume or any(m.load == load and m.day is None for m in marks):
            load += 1
        done = {m.day for m in marks if m.load == load}

    def mark(finished: list[str | None]) -> None:
        if days is None:
            spark.createDataFrame([(load, d) for d in finished], "load int, day string").write.mode("append").parquet(loads_dir)

    bad = beacon.filter(~valid | F.col("datepartition").isNull())
    bad.write.mode("overwrite").parquet(os.path.join(table_dir, "quarantine"))
    wanted = present | landed if days is None else set(days)
    for _, month_days in months_of([d for d in wanted & present if d not in done]).items():
        chunk = beacon.filter(F.col("datepartition").isin(*month_days) & valid)
        (chunk.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("datepartition").parquet(rows_dir))
        mark(month_days)
    for day in sorted((wanted & landed) - present):
        empty = beacon.limit(0).drop("datepartition")
        empty.write.mode("overwrite").parquet(os.path.join(rows_dir, f"datepartition={day}"))
    mark([None])


def read_landed(spark: SparkSession, table_dir: str, days: list[str] | None = None) -> DataFrame:
    """The landed table with its declared schema; day filters prune partitions."""
    out = spark.read.schema(schemas.BEACON).parquet(os.path.join(table_dir, "rows"))
    if days is not None:
        out = out.filter(F.col("datepartition").isin(*days))
    return out.select(*schemas.BEACON.fieldNames())
