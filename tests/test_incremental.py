"""Daily incremental runs equal a full rebuild; a stopped series resumes."""

import datetime as dt

from lapsekit.jobs import features_sql as sql
from lapsekit.jobs import incremental as jobs
from lapsekit.config import SMALL_CATALOGUE
from lapsekit.plans import incremental
from lapsekit.sources import Inputs
from tests.helpers import assert_same_rows, duck, rows_of_duck, rows_of_spark


def test_features_resume_and_match_full_build(spark, sf0001, tmp_path, monkeypatch):
    work = str(tmp_path / "features")
    start = dt.date(2024, 5, 29)
    monkeypatch.setattr(incremental, "MERGE_AFTER", 2)
    jobs.incremental_user_day_features(spark, sf0001, start=start, end=dt.date(2024, 5, 30), work_dir=work)
    got = jobs.incremental_user_day_features(spark, sf0001, start=start, end=dt.date(2024, 5, 31), work_dir=work)
    assert_same_rows(rows_of_spark(got), rows_of_duck(duck(sf0001), sql.USER_DAY_FEATURES))


def test_labels_match_full_build_and_rerun_is_noop(spark, sf0001, tmp_path):
    work = str(tmp_path / "labels")
    start = dt.date(2024, 5, 30)
    first = jobs.upsert_inactivity_labels(spark, sf0001, start=start, work_dir=work)
    want = rows_of_duck(duck(sf0001), sql.INACTIVITY_LABELS)
    assert_same_rows(rows_of_spark(first), want)
    again = jobs.upsert_inactivity_labels(spark, sf0001, start=start, work_dir=work)
    assert_same_rows(rows_of_spark(again), want)


def test_a_daily_run_reads_one_event_day(spark, sf0001, tmp_path, monkeypatch):
    inputs, rollup = Inputs.from_dir(spark, sf0001), incremental.RollupTable(spark, str(tmp_path))
    rollup.add_days(inputs, SMALL_CATALOGUE, dt.date(2024, 5, 20))
    read = []
    plain = incremental.plan.daily_activity
    monkeypatch.setattr(incremental.plan, "daily_activity", lambda i, s: read.append(i.beacon) or plain(i, s))
    for _ in range(2):
        rollup.add_days(inputs, SMALL_CATALOGUE, dt.date(2024, 5, 21))
    assert [{r[0] for r in b.select("datepartition").distinct().collect()} for b in read] == [{"2024-05-21"}]
    want = plain(inputs, SMALL_CATALOGUE.with_as_of(dt.date(2024, 5, 22))).select("user_primaryid", "day", "plays", "top_plays", "hour_sum")
    got = rollup.before(dt.date(2024, 5, 22)).select(*want.columns)
    assert_same_rows(rows_of_spark(got), rows_of_spark(want))


def test_a_daily_run_leaves_old_rows_alone(spark, sf0001, tmp_path):
    day = dt.date(2024, 5, 31)
    jobs.incremental_user_day_features(spark, sf0001, start=day, work_dir=str(tmp_path))
    table = incremental.UserTable(spark, str(tmp_path))
    new = table.batches().filter(f"_day = '{day}'")
    whole = new.filter("_mark AND _since IS NULL").select("user_primaryid")
    rows = new.filter("NOT _mark").join(whole, "user_primaryid", "left_anti")
    assert rows.count() > 0
    assert rows.filter(f"access_date < DATE'{day}' - INTERVAL 60 DAYS").count() == 0


def test_daily_runs_share_each_dates_cohort(spark, sf0001, tmp_path, monkeypatch):
    dates = []
    plain = incremental.plan.cohort
    monkeypatch.setattr(incremental.plan, "cohort", lambda i, s: dates.append(s.as_of) or plain(i, s))
    jobs.upsert_inactivity_labels(spark, sf0001, start=dt.date(2024, 5, 30), work_dir=str(tmp_path))
    assert dates == [dt.date(2024, 5, 30), dt.date(2024, 5, 31), dt.date(2024, 6, 1)]
