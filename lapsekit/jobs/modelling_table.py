"""Jobs that write the modelling table: one run date, or a series of them."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsekit import schemas
from lapsekit.config import SMALL_CATALOGUE, Settings
from lapsekit.jobs.incremental import stored_rollup
from lapsekit.plans import features as plan
from lapsekit.session import job_dir
from lapsekit.sources import Inputs
from lapsekit.sources.files import read_csv, write_csv


def training_set_path(spark: SparkSession, inputs: Inputs, settings: Settings) -> str:
    return job_dir(spark, "training_set", inputs.source, settings)


def build_training_set(
    spark: SparkSession, tables_dir: str, settings: Settings = SMALL_CATALOGUE, output_dir: str | None = None
) -> DataFrame:
    """Builds the 34-column modelling table, writes it as CSV with a header
    (replacing this run's earlier output) and returns it read back from the
    file, which also cuts the long feature lineage."""
    inputs = Inputs.from_dir(spark, tables_dir)
    path = output_dir or training_set_path(spark, inputs, settings)
    write_csv(plan.build_training_set(inputs, settings), path)
    return read_csv(spark, path, schemas.MODEL_TABLE)


def month_starts(first: dt.date, last: dt.date) -> list[dt.date]:
    out, d = [], first.replace(day=1)
    while d <= last:
        out.append(d)
        d = (d.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return out


BACKFILL_DATES = month_starts(dt.date(2023, 12, 1), dt.date(2024, 6, 1))


def backfill_training_sets(
    spark: SparkSession,
    tables_dir: str,
    settings: Settings = SMALL_CATALOGUE,
    as_of_dates: list[dt.date] | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Rebuilds the modelling table for each past run date.

    All dates share one stored (user, day) rollup, so the events are read once,
    and one pass over it. Each date is one ``as_of=`` partition of a Parquet
    table with dynamic partition overwrite, so rerunning a date replaces only
    that partition. The user tables are one current snapshot, used as they are
    for every date.
    """
    dates = as_of_dates or BACKFILL_DATES
    inputs = Inputs.from_dir(spark, tables_dir)
    path = output_dir or job_dir(spark, "training_set_backfill", inputs.source, settings)
    rollup = stored_rollup(spark, inputs, settings, output_dir and f"{output_dir}_work")
    rollup.add_days(inputs, settings, max(dates) - dt.timedelta(days=1))
    table = plan.build_training_sets(inputs, settings, sorted(set(dates)), rollup.before(max(dates)))
    (table.withColumn("as_of", F.col("as_of").cast("string")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("as_of").parquet(path))
    wanted = {d.isoformat() for d in dates}
    stored = spark.read.parquet(path).filter(F.col("as_of").isin(*sorted(wanted)))
    return stored.select(F.col("as_of").cast("date").alias("as_of"), *schemas.MODEL_TABLE.fieldNames())
