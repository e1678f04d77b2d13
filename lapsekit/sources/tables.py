"""Readers of the four raw tables and the modelling table, with declared schemas.

Every reader takes the table's location as an argument. A folder of
``<name>.parquet`` tables is the usual layout; ``Inputs.from_dir`` binds one.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lapsekit import schemas
from lapsekit.session import full_path


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Reads Parquet with a declared schema, so drift fails loudly and no
    footer sampling is needed to plan the scan."""
    return spark.read.schema(schema).parquet(path)


def read_beacon(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.BEACON)


def read_thing_metadata(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.THING_METADATA)


def read_user_firsts(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.USER_FIRSTS)


def read_user_sub_stats(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.USER_SUB_STATS)


def read_feature_rows(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.MODEL_TABLE)


@dataclass(frozen=True)
class Inputs:
    """The raw tables of one feature run."""

    beacon: DataFrame
    thing_metadata: DataFrame
    user_firsts: DataFrame
    user_sub_stats: DataFrame
    source: str = ""

    @classmethod
    def from_dir(cls, spark: SparkSession, tables_dir: str) -> "Inputs":
        return cls(
            beacon=read_beacon(spark, table_path(tables_dir, "beacon")),
            thing_metadata=read_thing_metadata(spark, table_path(tables_dir, "thing_metadata")),
            user_firsts=read_user_firsts(spark, table_path(tables_dir, "user_table_firsts")),
            user_sub_stats=read_user_sub_stats(spark, table_path(tables_dir, "user_table_sub_stats")),
            source=full_path(tables_dir),
        )
