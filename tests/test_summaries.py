"""Quantiles from daily summaries against exact ranks, and how the stored summaries grow."""

import datetime as dt
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from lapsekit.config import SMALL_CATALOGUE
from lapsekit.jobs import features
from lapsekit.jobs.summaries import MEASURES, activity_quantiles_by_period, months


def exact_visits(spark, tables):
    keys = ["user_primaryid", "access_date"]
    visits = features.same_day_activity(spark, tables)
    for job in (features.trailing_play_counts, features.trailing_brand_counts, features.trailing_active_days):
        visits = visits.join(job(spark, tables), keys)
    return visits.select("access_date", *MEASURES).collect()


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_ranks_are_within_the_stated_error(spark, request, tmp_path, which):
    tables = request.getfixturevalue(which)
    whole = (dt.date(2022, 12, 15), dt.date(2024, 3, 2))
    periods = [*months(dt.date(2023, 1, 5), dt.date(2024, 2, 1)), whole, (dt.date(1999, 1, 1), dt.date(1999, 1, 2))]
    found = activity_quantiles_by_period(spark, tables, periods=periods, work_dir=str(tmp_path / "days")).collect()
    visits, last = exact_visits(spark, tables), defaultdict(lambda: float("-inf"))
    for row in sorted(found, key=lambda r: r.level):
        values = sorted(v[row.measure] for v in visits if row.period_start <= v.access_date <= row.period_end)
        n, target = len(values), row.level * (len(values) - 1)
        low, high = bisect_left(values, row.value), bisect_right(values, row.value) - 1
        assert row.visits == n and low <= high
        assert max(low - target, target - high, 0) <= max(1, 0.01 * n)
        assert row.value >= last[key := (row.period_start, row.period_end, row.measure)]
        last[key] = row.value
    with_visits = [p for p in periods if any(p[0] <= v.access_date <= p[1] for v in visits)]
    assert len(found) == len(with_visits) * len(MEASURES) * 5 and whole in with_visits


def test_a_later_run_only_adds_days(spark, sf0001, tmp_path):
    path = str(tmp_path / "days")
    activity_quantiles_by_period(spark, sf0001, SMALL_CATALOGUE.with_as_of(dt.date(2024, 5, 20)), work_dir=path)
    before = {(r.day, r.measure): bytes(r.sketch) for r in spark.read.parquet(path).collect()}
    after_one_run = activity_quantiles_by_period(spark, sf0001, work_dir=path)
    stored = spark.read.parquet(path).collect()
    after = {(r.day, r.measure): bytes(r.sketch) for r in stored}
    assert len(stored) == len(after) > len(before) and before.items() <= after.items()
    fresh = activity_quantiles_by_period(spark, sf0001, work_dir=str(tmp_path / "fresh"))
    assert sorted(after_one_run.collect()) == sorted(fresh.collect())
