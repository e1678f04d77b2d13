"""Tables kept current by daily runs.

The (user, day) rollup of the event log is stored by day: a daily run reads
the events of one new day, adds their rollup and never reads them again. User
tables are then worked out from the stored rollup, for users whose rows can
change when the run date moves on by day t:

* users with an event on day t (new row; the previous last day's label and
  the user's latest day move),
* users with a row on day t - horizon, whose role turns from 'predict' to
  'train',
* users entering or leaving the cohort, or whose first-brand indicator
  changes.

Every other user's rows are provably unchanged: their trailing windows only
look back, their next access day has not moved, and past days are complete.
Of the first two kinds of users, rows older than the horizon stay as they are
too, unless the table tells each row of the user's latest day. So a run works
on the days that the windows of the other rows reach.
Batches are merged once there are many, so readers never face a long log.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsekit.config import Settings
from lapsekit.plans import features as plan
from lapsekit.session import broadcast_if_small, ensure_checkpoint_dir, path_exists
from lapsekit.sources import Inputs

USER = "user_primaryid"
ONE_DAY = dt.timedelta(days=1)

# Batches in a generation before they are merged into the next.
MERGE_AFTER = 30

RowsFn = Callable[[Inputs, Settings, DataFrame, DataFrame], DataFrame]


class BatchTable:
    """A table that grows by one batch a day, in generations.

    A batch counts once the progress log names it, so a stopped run leaves
    nothing behind that is read, and a rerun replaces its own batch. Merging
    writes all current rows as the first batch of a new generation; the files
    of earlier generations are no longer read and can be dropped at any time.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self.progress_path = os.path.join(path, "progress")

    def _log(self) -> list[tuple[int, str]]:
        if not path_exists(self.spark, self.progress_path):
            return []
        return sorted({(r["generation"], r["day"]) for r in self.spark.read.parquet(self.progress_path).collect()})

    def completed(self) -> set[str]:
        return {day for _, day in self._log()}

    def _write(self, rows: DataFrame, generation: int, day: str) -> None:
        rows.write.mode("overwrite").parquet(self._batch(generation, day))
        mark = self.spark.createDataFrame([(generation, day)], "generation int, day string").coalesce(1)
        mark.write.mode("append").parquet(self.progress_path)

    def _batch(self, generation: int, day: str) -> str:
        return os.path.join(self.path, f"rows/generation={generation}/day={day}")

    def write(self, rows: DataFrame, day: dt.date) -> None:
        log = self._log()
        generation = log[-1][0] if log else 0
        self._write(rows.withColumn("_day", F.lit(day.isoformat())), generation, day.isoformat())
        if sum(g == generation for g, _ in log) >= MERGE_AFTER:
            self._write(self.merged().repartition(USER).sortWithinPartitions(USER), generation + 1, day.isoformat())

    def batches(self) -> DataFrame:
        """All rows of the current generation, with the ``_day`` of their run."""
        log = self._log()
        return self.spark.read.parquet(*[self._batch(g, day) for g, day in log if g == log[-1][0]])

    def merged(self) -> DataFrame:
        return self.batches()


class RollupTable(BatchTable):
    """The (user, day) rollup of the event log; every event day is read once."""

    def add_days(self, inputs: Inputs, s: Settings, last: dt.date) -> None:
        """Adds what is missing up to ``last``: all earlier days at first, afterwards those since the latest."""
        done = self.completed()
        if done and max(done) >= last.isoformat():
            return
        day = F.col("datepartition")
        new = inputs.beacon.filter(day <= last.isoformat())
        new = new.filter(day > max(done)) if done else new
        upto = s.with_as_of(last + ONE_DAY)
        self.write(plan.daily_activity(dataclasses.replace(inputs, beacon=new), upto), last)

    def before(self, as_of: dt.date) -> DataFrame:
        return self.batches().drop("_day").filter(F.col("day") < F.lit(as_of))


class UserTable(BatchTable):
    """A table whose rows are replaced a user at a time, all of them or those since a day."""

    def replace(self, rows: DataFrame, users: DataFrame, day: dt.date) -> None:
        """Replaces the rows of ``users`` from their day ``_since`` on; all, and any row without a day, where it is NULL.
        Each user gets a mark that says so, with or without new rows."""
        marks = users.select(USER, "_since", F.lit(True).alias("_mark"))
        self.write(rows.withColumn("_mark", F.lit(False)).unionByName(marks, allowMissingColumns=True), day)

    def merged(self) -> DataFrame:
        """The rows that no later run has replaced."""
        rows = self.batches()
        marks = rows.filter("_mark").groupBy(USER).agg(F.collect_list(F.struct("_day", "_since")).alias("_marks"))
        replaced = F.exists("_marks", lambda m: (m["_day"] > F.col("_day")) & F.coalesce(F.col("access_date") >= m["_since"], F.lit(True)))
        return rows.filter(~F.col("_mark")).join(marks, USER, "left").filter(~F.coalesce(replaced, F.lit(False))).drop("_marks")


def changed_users(before: DataFrame, after: DataFrame, s: Settings, day: dt.date, daily: DataFrame, recent: bool = False) -> DataFrame:
    """Users whose rows can change when as_of moves from ``day`` to the next
    day, and the cohort from ``before`` to ``after``, with the day ``_since``
    which they can; NULL if all can. It is always NULL unless ``recent``."""
    since = day - dt.timedelta(days=s.horizon_days)
    seen = daily.filter(F.col("day").isin(day, since)).select(USER, F.lit(not recent).alias("_all"))
    old = before.select(USER, F.col("first_brand_ranking_indicator").alias("_old"))
    new = after.select(USER, F.col("first_brand_ranking_indicator").alias("_new"))
    moved = old.join(new, USER, "full").filter(~F.col("_old").eqNullSafe(F.col("_new"))).select(USER, F.lit(True).alias("_all"))
    return seen.unionByName(moved).groupBy(USER).agg(F.when(~F.bool_or("_all"), F.lit(since)).alias("_since"))


def needed_days(daily: DataFrame, users: DataFrame, first: dt.date) -> DataFrame:
    """The rollup of ``users`` as far as their changed rows need it: every day
    for those who change altogether, else the days from ``first`` on and the
    last one before, without its activity, since the next row counts the days since then."""
    late, early = daily.filter(F.col("day") >= F.lit(first)), daily.filter(F.col("day") < F.lit(first))
    last = early.select(USER, "day").join(users.filter("_since IS NOT NULL"), USER, "left_semi").groupBy(USER).agg(F.max("day").alias("day"))
    whole = early.join(users.filter("_since IS NULL"), USER, "left_semi")
    return late.join(users, USER, "left_semi").unionByName(whole).unionByName(last, allowMissingColumns=True)


def run_days(
    inputs: Inputs, s: Settings, table: UserTable, rollup: RollupTable, rows_fn: RowsFn, start: dt.date, end: dt.date,
    lookback: int | None = None,
) -> None:
    """Builds the table as of ``start`` (all users), then runs each day from
    ``start`` to ``end``; days already completed are skipped. Rows that need no
    more than ``lookback`` earlier days, and nothing of later ones but the next,
    are only replaced where they can change; without it, all rows of a user are."""
    done = table.completed()
    cohorts: dict[dt.date, DataFrame] = {}

    def cohort(as_of: dt.date) -> DataFrame:
        """Stored, since two runs and all steps of each need it."""
        if as_of not in cohorts:
            ensure_checkpoint_dir(table.spark)
            cohorts[as_of] = plan.cohort(inputs, s.with_as_of(as_of)).checkpoint()
        return cohorts[as_of]

    if (start - ONE_DAY).isoformat() not in done:
        base = s.with_as_of(start)
        rollup.add_days(inputs, s, start - ONE_DAY)
        nobody = inputs.user_firsts.select(USER, F.lit(None).cast("date").alias("_since")).limit(0)
        table.replace(rows_fn(inputs, base, rollup.before(start), cohort(start)), nobody, start - ONE_DAY)
    day = start
    while day <= end:
        if day.isoformat() not in done:
            rollup.add_days(inputs, s, day)
            daily = rollup.before(day + ONE_DAY)
            users = broadcast_if_small(changed_users(cohort(day), cohort(day + ONE_DAY), s, day, daily, lookback is not None))
            if lookback is None:
                daily = daily.join(users, USER, "left_semi")
            else:
                daily = needed_days(daily, users, day - dt.timedelta(days=s.horizon_days + lookback))
            rows = rows_fn(inputs, s.with_as_of(day + ONE_DAY), daily, cohort(day + ONE_DAY).join(users, USER, "left_semi"))
            if lookback is not None:
                changed = F.coalesce(F.col("access_date") >= F.col("_since"), F.lit(True))
                rows = rows.join(users, USER).filter(changed).drop("_since")
            table.replace(rows, users, day)
        day += ONE_DAY
