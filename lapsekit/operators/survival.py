"""How long users stay before they lapse, and what they play when they return."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

USER = "user_primaryid"


def time_to_lapse(users: DataFrame, user_days: DataFrame, as_of: dt.date, horizon: int) -> DataFrame:
    """Each user's days from sign-up to the first lapse (``lapsed`` 1), or to
    the last day on which a lapse could be known (0: the user is censored).

    ``users`` has an id and ``first_day``, ``user_days`` distinct user-days
    before ``as_of``. A lapse is an active day with no other within ``horizon`` days.
    """
    settled = F.date_sub(F.lit(as_of), horizon)
    later = user_days.join(users.select(USER, "first_day"), USER).filter(F.col("day") > F.col("first_day")).select(USER, "day")
    days = users.select(USER, F.col("first_day").alias("day")).unionByName(later)
    gap = F.datediff(F.lead("day").over(Window.partitionBy(USER).orderBy("day")), F.col("day"))
    lapses = days.withColumn("gap", gap).filter((F.col("day") < settled) & (F.coalesce("gap", F.lit(horizon)) >= horizon))
    first = lapses.groupBy(USER).agg(F.min("day").alias("lapse_day"))
    end = F.coalesce("lapse_day", F.date_sub(settled, 1))
    return users.join(first, USER, "left").withColumns({
        "tenure_days": F.datediff(end, F.col("first_day")), "lapsed": F.col("lapse_day").isNotNull().cast("int")})


def survival_curves(users: DataFrame, group: str) -> DataFrame:
    """Kaplan-Meier curves: per ``group`` and each ``tenure_days`` at which
    someone lapsed, the users at risk, those who lapsed and the share not yet lapsed.

    Users are first counted by group and day, so the running sums go over as
    many rows as a history has days, however many users there are."""
    counts = users.groupBy(group, "tenure_days").agg(F.count("*").alias("users"), F.sum("lapsed").alias("lapses"))
    longest = Window.partitionBy(group).orderBy(F.desc("tenure_days"))
    so_far = Window.partitionBy(group).orderBy("tenure_days").rowsBetween(Window.unboundedPreceding, 0)
    at_risk = counts.withColumn("at_risk", F.sum("users").over(longest)).filter("lapses > 0")
    return at_risk.withColumn("survival", F.product(1 - F.col("lapses") / F.col("at_risk")).over(so_far)).drop("users")


def brands_by_return(clean: DataFrame, horizon: int, play_action: str) -> tuple[DataFrame, DataFrame]:
    """Brands played on days of return after ``horizon`` days away, against ordinary days.

    Returns counts of user-days per brand, and one row with the user-days that
    have any play. A user's first day is neither. A NULL brand is one brand.
    """
    played = F.collect_set(F.when(F.col("action") == play_action, F.struct("brand")))
    days = clean.groupBy(USER, "day").agg(played.alias("brands"))
    away = F.datediff(F.col("day"), F.lag("day").over(Window.partitionBy(USER).orderBy("day")))
    days = days.withColumn("returned", away >= horizon).filter(F.col("returned").isNotNull() & (F.size("brands") > 0))
    kinds = F.count_if("returned").alias("return_days"), F.count_if(~F.col("returned")).alias("ordinary_days")
    return days.select("returned", F.inline("brands")).groupBy("brand").agg(*kinds), days.agg(*kinds)
