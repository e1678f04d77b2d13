"""Readers and writers for the raw tables and the modelling table."""

from lapsekit.sources.tables import (
    Inputs,
    read_beacon,
    read_feature_rows,
    read_table,
    read_thing_metadata,
    read_user_firsts,
    read_user_sub_stats,
)

__all__ = [
    "Inputs", "read_beacon", "read_feature_rows", "read_table", "read_thing_metadata",
    "read_user_firsts", "read_user_sub_stats",
]
