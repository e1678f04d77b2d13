"""Weekly snapshots against plain range joins, and against what later events may change."""

import datetime as dt

import pytest

from lapsekit.config import SMALL_CATALOGUE
from lapsekit.jobs.snapshots import weekly_user_snapshots
from lapsekit.jobs.snapshots_sql import WEEKLY_USER_SNAPSHOTS
from lapsekit.operators.snapshots import trailing_features_at
from tests.helpers import assert_same_rows, duck, rows_of_duck, rows_of_spark


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_snapshots_match_range_joins(spark, request, which):
    tables = request.getfixturevalue(which)
    assert_same_rows(rows_of_spark(weekly_user_snapshots(spark, tables)), rows_of_duck(duck(tables), WEEKLY_USER_SNAPSHOTS))


def test_later_events_change_only_the_outcome(spark, sf0001):
    day = dt.date(2024, 1, 1)
    now = weekly_user_snapshots(spark, sf0001).filter(f"week <= DATE '{day}'").drop("lapsed")
    then = weekly_user_snapshots(spark, sf0001, SMALL_CATALOGUE.with_as_of(day)).drop("lapsed")
    assert_same_rows(rows_of_spark(then), rows_of_spark(now))


def test_anchors_on_any_day_without_a_pairwise_join(spark):
    day = dt.date(2024, 3, 1)
    daily = spark.createDataFrame([("a", day, 2), ("a", day + dt.timedelta(3), 5)], "user_primaryid string, day date, plays long")
    asked = [("a", 0), ("a", 1), ("a", 3), ("a", 4), ("a", 4), ("a", 8), ("a", 11), ("b", 1)]
    anchors = spark.createDataFrame([(u, day + dt.timedelta(n), n) for u, n in asked], "user_primaryid string, anchor_day date, n int")
    found = trailing_features_at(daily, anchors, {7: ["plays", "days_accessed"]})
    assert sorted((r.user_primaryid, r.n, r.plays_L7D, r.days_accessed_L7D) for r in found.collect()) == [
        ("a", 0, 0, 0), ("a", 1, 2, 1), ("a", 3, 2, 1), ("a", 4, 7, 2), ("a", 4, 7, 2), ("a", 8, 5, 1), ("a", 11, 0, 0), ("b", 1, 0, 0)]
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()
