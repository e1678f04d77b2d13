"""Event cleaning, item enrichment and daily brand popularity."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsekit.functions import event_hour, first_element, id_kind, parse_day, valid_id
from lapsekit.session import broadcast_if_small

USER = "user_primaryid"


def complete_valid_events(beacon: DataFrame, as_of: dt.date | None) -> DataFrame:
    """Beacon rows with a valid user id and a partition day before ``as_of``.

    Adds ``day`` (the partition as a date). The text comparison on
    ``datepartition`` is what lets the scan prune partitions and row groups;
    the date comparison states the rule exactly. ``as_of=None`` keeps all days.
    """
    out = beacon.filter(valid_id(USER)).withColumn("day", parse_day("datepartition"))
    if as_of is not None:
        out = out.filter(
            (F.col("datepartition") < F.lit(as_of.isoformat())) & (F.col("day") < F.lit(as_of))
        )
    return out


def item_categories(thing_metadata: DataFrame) -> DataFrame:
    """thing_id with its main brand and main subcategory (first array elements).

    Repeated catalogue rows are kept: an event pairs with each copy."""
    return thing_metadata.select(
        "thing_id",
        first_element("thing_custom_brand_id").alias("brand"),
        first_element("thing_custom_subcategory_id").alias("subcat"),
    )


def enrich_events(events: DataFrame, thing_metadata: DataFrame) -> DataFrame:
    """Left-joins events to the catalogue and adds the event hour.

    The catalogue does not grow with event volume, so it is broadcast when
    its row count is proven small; that also keeps a hot item (a tenth of all
    events) from landing in one shuffle partition.
    """
    items = broadcast_if_small(item_categories(thing_metadata))
    return (
        events.join(items, "thing_id", "left")
        .withColumn("hour", event_hour("timestamp_initiated"))
    )


def clean_events(beacon: DataFrame, thing_metadata: DataFrame, as_of: dt.date | None) -> DataFrame:
    """Valid, complete events with brand, subcategory and hour."""
    return enrich_events(complete_valid_events(beacon, as_of), thing_metadata)


def daily_brand_plays(events: DataFrame, play_action: str = "play") -> DataFrame:
    """Plays per (day, brand) over all valid users; the NULL brand is a group.

    A grouped count with map-side partial aggregation: a hot brand costs one
    partial row per task, not a skewed partition.
    """
    return events.groupBy("day", "brand").agg(
        F.count_if(F.col("action") == F.lit(play_action)).alias("plays")
    )


def rank_daily_brands(brand_plays: DataFrame, top_n: int) -> DataFrame:
    """Dense rank of brands within a day, most plays first, and the top-N flag
    (1, else NULL). Runs on the (day, brand) table, whose days hold at most
    one row per brand, never on events."""
    w = Window.partitionBy("day").orderBy(F.col("plays").desc())
    ranked = brand_plays.withColumn("brand_rank", F.dense_rank().over(w).cast("int"))
    return ranked.withColumn(
        "top_flag", F.when(F.col("brand_rank") <= F.lit(top_n), F.lit(1)).cast("int")
    )


def daily_brand_popularity(events: DataFrame, top_n: int, play_action: str = "play") -> DataFrame:
    return rank_daily_brands(daily_brand_plays(events, play_action), top_n).select(
        "day", "brand", "plays", "brand_rank", "top_flag"
    )


def _join_on_day_brand(events: DataFrame, table: DataFrame, how: str = "left") -> DataFrame:
    t = table.withColumnRenamed("day", "_p_day").withColumnRenamed("brand", "_p_brand")
    cond = (events["day"] == t["_p_day"]) & events["brand"].eqNullSafe(t["_p_brand"])
    return events.join(t, cond, how).drop("_p_day", "_p_brand")


def flag_popular_plays(events: DataFrame, popularity: DataFrame) -> DataFrame:
    """Adds ``top_flag`` (1 or NULL) to events.

    Only the flagged (day, brand) pairs are joined: about top_n per day, so
    the table is bounded by days x top_n (ties aside) and is broadcast after
    a size check. The NULL brand is matched null-safely.
    """
    popular = popularity.filter(F.col("top_flag") == 1).select("day", "brand", "top_flag")
    return _join_on_day_brand(events, broadcast_if_small(popular))


def attach_brand_popularity(events: DataFrame, popularity: DataFrame) -> DataFrame:
    """Adds ``daily_brand_plays`` and ``top_flag`` to every event."""
    table = popularity.select(
        "day", "brand", F.col("plays").alias("daily_brand_plays"), "top_flag"
    )
    return _join_on_day_brand(events, broadcast_if_small(table))


def invalid_id_counts(beacon: DataFrame) -> DataFrame:
    """Per partition day: all rows, and rows by kind of unusable id."""
    kind = id_kind(USER)
    return beacon.groupBy("datepartition").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(kind == "null").alias("null_ids"),
        F.count_if(kind == "blank").alias("blank_ids"),
        F.count_if(kind == "null_text").alias("null_text_ids"),
        F.count_if(kind == "valid").alias("valid_rows"),
    )


def distinct_event_days(events: DataFrame) -> DataFrame:
    """Days with at least one valid, complete event."""
    return events.select("day").distinct()
