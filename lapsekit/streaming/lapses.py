"""Lapse alerts from a stream of events.

A user's history is held as spells: runs of active days with less than the
horizon between one and the next. Between two spells lies a lapse that ended
with a return; after the last one a lapse begins once the clock, the latest
active day of any user, is a horizon further on. A timer reports that without
waiting for the user. A late event may extend or join spells, which moves or
withdraws alerts; so every change publishes all alerts of the user anew.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from lapsekit.functions import parse_day, valid_id

USER = "user_primaryid"
ALERTS = f"{USER} string, last_days array<int>, return_days array<int>"
DAY_MS = 86_400_000

# Rows that a task gathers before it passes them on, a row per user.
HELD_DAYS = 500_000


def join_spells(spells: list[int], days: Iterable[int], horizon: int) -> list[int]:
    """Adds active days to spells, given as first day, last day, first day, ... in order."""
    runs = sorted([*zip(spells[::2], spells[1::2]), *((d, d) for d in days)])
    out: list[int] = []
    for first, last in runs:
        if out and first - out[-1] < horizon:
            out[-1] = max(out[-1], last)
        else:
            out += [first, last]
    return out


class LapseAlerts(StatefulProcessor):
    """Per user: the spells as state, and one timer for the day on which the last one becomes a lapse."""

    def __init__(self, horizon: int):
        self.horizon = horizon

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.state = handle.getValueState("spells", "days array<int>")

    def _alerts(self, user: str, spells: list[int], lapsed: bool) -> Row:
        last_days, return_days = spells[1::2], [*spells[2::2], None]
        known = len(last_days) if lapsed else len(last_days) - 1
        return Row(**{USER: user, "last_days": last_days[:known], "return_days": return_days[:known]})

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        # Every question to the state store is a round trip, so a user's first days ask only once.
        held = self.state.get()
        before = list(held[0]) if held else []
        spells = join_spells(before, {day for row in rows for day in row["days"]}, self.horizon)
        if spells == before:
            return
        self.state.update((spells,))
        if before:
            for timer in list(self.handle.listTimers()):
                self.handle.deleteTimer(timer)
        due = (spells[-1] + self.horizon) * DAY_MS
        lapsed = timerValues.getCurrentWatermarkInMs() >= due
        if not lapsed:
            self.handle.registerTimer(due - 1)  # so that it expires when the clock reaches that day
        yield self._alerts(key[0], spells, lapsed)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        yield self._alerts(key[0], list(self.state.get()[0]), True)

    def close(self) -> None:
        pass


def days_by_user(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each user's distinct days as one row, or a few where a task meets very many of them."""
    held: list[pd.DataFrame] = []

    def packed() -> pd.DataFrame:
        return pd.concat(held).drop_duplicates().groupby(USER, sort=False)["day"].agg(list).rename("days").reset_index()

    for frame in frames:
        held.append(frame.drop_duplicates())
        if sum(map(len, held)) >= HELD_DAYS:
            yield packed()
            held.clear()
    if held:
        yield packed()


def lapse_updates(beacon: DataFrame, horizon: int) -> DataFrame:
    """All alerts of each user for whom a micro-batch changes any.

    The watermark is only the clock: the day goes on as a plain number, so that
    late events are not dropped. Needs the RocksDB state store.
    """
    days = beacon.filter(valid_id(USER)).select(USER, F.unix_date(parse_day("datepartition")).alias("day")).filter("day IS NOT NULL")
    clocked = days.withColumn("at", F.timestamp_seconds(F.col("day").cast("long") * 86400)).withWatermark("at", "0 seconds")
    # few rows are left of a user before the exchange, since the state takes them one by one
    packed = clocked.select(USER, "day").mapInPandas(days_by_user, f"{USER} string, days array<int>")
    return packed.groupBy(USER).transformWithState(LapseAlerts(horizon), ALERTS, "Update", "EventTime")


def lapse_alerts(latest: DataFrame, horizon: int) -> DataFrame:
    """One row per alert, from the latest update of each user."""
    last_day = F.date_from_unix_date("last_days")
    return latest.select(USER, F.inline(F.arrays_zip("last_days", "return_days"))).select(
        USER, last_day.alias("last_active_day"), F.date_add(last_day, horizon).alias("lapse_day"),
        F.date_from_unix_date("return_days").alias("return_day"))
