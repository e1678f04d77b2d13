"""User-day activity: the daily rollup and trailing-window measures.

The trailing measures are not computed with a range self-join of events.
Events are rolled up once per (user, day) into counts, sums and small sets;
every trailing measure is a merge of those daily rows over a range frame
``[d - n, d - 1]`` of the user's own days. A frame holds at most n rows
however busy the user is, and all frames of one user share one exchange and
one sort. Hot users are cut down by the rollup's map-side partial aggregation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsekit.functions import calendar_week, ratio_trend, round_half_up, share

USER = "user_primaryid"
DAY_NUMBER = "_day_number"


def user_day_rollup(events: DataFrame, play_action: str = "play") -> DataFrame:
    """One row per (user, day) with the counts, sums and sets the trailing
    measures merge. Expects ``top_flag`` on the events (1 for a popular brand
    of that day, else NULL)."""
    play = F.col("action") == F.lit(play_action)
    return events.groupBy(USER, "day").agg(
        F.count_if(play).alias("plays"),
        F.count(F.lit(1)).alias("actions"),
        F.count("custom_rule_id").alias("recs"),
        F.count_if(play & (F.col("top_flag") == 1)).alias("top_plays"),
        F.sum("hour").alias("hour_sum"),
        F.count("hour").alias("hour_count"),
        F.collect_set(F.when(play, F.col("brand"))).alias("brand_set"),
        F.collect_set(F.when(play, F.col("subcat"))).alias("subcat_set"),
        F.collect_set("custom_rule_id").alias("rule_set"),
        F.collect_set("custom_platform").alias("platform_set"),
    )


@dataclass(frozen=True)
class Measure:
    """A trailing measure: ``name`` is suffixed with ``_L{n}D``.

    kinds: ``sum`` of a daily count; ``share`` of two daily counts (3 dp);
    ``day_share``: days with a positive count over active days (3 dp);
    ``distinct``: distinct elements of daily sets; ``days``: active days;
    ``weeks``: distinct Monday weeks; ``mean``: daily sum over daily count
    (1 dp); ``exact_mean``: the same unrounded.
    """

    name: str
    kind: str
    inputs: tuple[str, ...] = ()


MEASURES = {
    "plays": Measure("plays", "sum", ("plays",)),
    "actions": Measure("actions", "sum", ("actions",)),
    "recs": Measure("recs", "sum", ("recs",)),
    "t20_plays": Measure("t20_plays", "share", ("top_plays", "plays")),
    "day_bounce_rate": Measure("day_bounce_rate", "day_share", ("plays",)),
    "brands_played": Measure("brands_played", "distinct", ("brand_set",)),
    "subcats_played": Measure("subcats_played", "distinct", ("subcat_set",)),
    "days_accessed": Measure("days_accessed", "days"),
    "unq_recs": Measure("unq_recs", "distinct", ("rule_set",)),
    "platforms": Measure("platforms", "distinct", ("platform_set",)),
    "weeks_accessed": Measure("weeks_accessed", "weeks"),
    "avg_hour": Measure("avg_hour", "mean", ("hour_sum", "hour_count")),
    "mean_hour": Measure("mean_hour", "exact_mean", ("hour_sum", "hour_count")),
}


def trailing_window(days: int, entity: str = USER) -> Window:
    """The user's rows from ``d - days`` to ``d - 1`` (the day itself excluded)."""
    return Window.partitionBy(entity).orderBy(DAY_NUMBER).rangeBetween(-days, -1)


def _measure_column(m: Measure, w: Window) -> Column:
    if m.kind == "sum":
        return F.coalesce(F.sum(m.inputs[0]).over(w), F.lit(0)).cast("long")
    if m.kind == "share":
        return share(F.sum(m.inputs[0]).over(w), F.sum(m.inputs[1]).over(w))
    if m.kind == "day_share":
        active_with = F.sum(F.when(F.col(m.inputs[0]) > 0, 1).otherwise(0)).over(w)
        return share(active_with, F.count("day").over(w))
    if m.kind == "distinct":
        merged = F.flatten(F.collect_list(m.inputs[0]).over(w))
        return F.size(F.array_distinct(merged)).cast("long")
    if m.kind == "days":
        return F.count("day").over(w).cast("long")
    if m.kind == "weeks":
        return F.size(F.collect_set(calendar_week("day")).over(w)).cast("long")
    if m.kind in ("mean", "exact_mean"):
        mean = F.try_divide(F.sum(m.inputs[0]).over(w), F.sum(m.inputs[1]).over(w))
        return round_half_up(mean, 1) if m.kind == "mean" else mean
    raise ValueError(f"unknown measure kind {m.kind}")


def with_day_number(df: DataFrame) -> DataFrame:
    return df.withColumn(DAY_NUMBER, F.unix_date("day"))


def trailing_features(
    daily: DataFrame,
    spec: dict[int, list[str]],
    entity: str = USER,
) -> DataFrame:
    """Adds ``{measure}_L{n}D`` for each window length n and measure name in
    ``spec``. ``daily`` is a user-day rollup; rows with a NULL day (users
    without events) get empty windows."""
    out = daily if DAY_NUMBER in daily.columns else with_day_number(daily)
    cols = []
    for n, names in spec.items():
        w = trailing_window(n, entity)
        for name in names:
            cols.append(_measure_column(MEASURES[name], w).alias(f"{name}_L{n}D"))
    return out.select("*", *cols)


def same_day_activity(daily: DataFrame) -> DataFrame:
    """Plays, all events and the popular-play share on the day itself."""
    return daily.select(
        "*",
        F.coalesce(F.col("plays"), F.lit(0)).alias("_plays"),
        F.coalesce(F.col("actions"), F.lit(0)).alias("_actions"),
        share(F.col("top_plays"), F.col("plays")).alias("t20_plays"),
    ).drop("plays", "actions").withColumnRenamed("_plays", "plays").withColumnRenamed("_actions", "actions")


TREND_COUNTS = ["plays", "recs", "actions", "brands_played", "subcats_played"]


def activity_trends(df: DataFrame, short: int = 7, long: int = 14, centre: float = 0.5) -> DataFrame:
    """Seven trends of the short window against the long one, computed from
    the unfilled window values: count ratios minus ``centre`` (0 if the long
    count is 0), the share ratio (0 if either share is undefined), and the
    difference of play-day rates (0 if the short rate is undefined)."""
    s, lg = f"_L{short}D", f"_L{long}D"
    cols = {f"{m}_delta": ratio_trend(F.col(m + s), F.col(m + lg), centre) for m in TREND_COUNTS}
    cols["t20_plays_delta"] = ratio_trend(F.col("t20_plays" + s), F.col("t20_plays" + lg), centre)
    cols["day_bounce_rate_delta"] = F.coalesce(
        round_half_up(F.col("day_bounce_rate" + s) - F.col("day_bounce_rate" + lg), 3), F.lit(0.0)
    )
    return df.withColumns(cols)
