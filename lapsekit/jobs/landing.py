"""Job that lands the raw beacon log in a day-partitioned table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapsekit.session import full_path, job_dir
from lapsekit.sources.landing import load_partitions, read_landed
from lapsekit.sources.tables import read_beacon, table_path


def load_beacon_partitions(
    spark: SparkSession, tables_dir: str, days: list[str] | None = None,
    table_dir: str | None = None, resume: bool = True,
) -> DataFrame:
    """Lands the beacon rows of ``days`` (default all) and reads them back."""
    beacon = read_beacon(spark, table_path(tables_dir, "beacon"))
    target = table_dir or job_dir(spark, "beacon_landing", full_path(tables_dir))
    load_partitions(spark, beacon, target, days, resume)
    return read_landed(spark, target, days)
