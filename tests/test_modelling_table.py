"""The modelling table job and its backfill against reference SQL."""

import datetime as dt

from lapsekit.jobs import features_sql as sql
from lapsekit.jobs import modelling_table as jobs
from lapsekit.operators import activity
from tests.helpers import assert_same_rows, duck, rows_of_duck, rows_of_spark


def test_build_training_set_matches_reference(spark, sf001, tmp_path):
    got = jobs.build_training_set(spark, sf001, output_dir=str(tmp_path / "out"))
    assert got.columns[:3] == ["user_primaryid", "churn_status", "user_type"]
    assert len(got.columns) == 34
    assert_same_rows(rows_of_spark(got), rows_of_duck(duck(sf001), sql.BUILD_TRAINING_SET))


def test_build_training_set_odd_tables(spark, odd_dir, tmp_path):
    got = jobs.build_training_set(spark, odd_dir, output_dir=str(tmp_path / "out"))
    assert_same_rows(rows_of_spark(got), rows_of_duck(duck(odd_dir), sql.BUILD_TRAINING_SET))


def test_backfill_replaces_only_rerun_dates(spark, sf0001, tmp_path):
    out = str(tmp_path / "backfill")
    dates = [dt.date(2024, 3, 1), dt.date(2024, 6, 1)]
    first = jobs.backfill_training_sets(spark, sf0001, as_of_dates=dates, output_dir=out)
    want = rows_of_duck(duck(sf0001), sql.backfill_sql([d.isoformat() for d in dates]))
    assert_same_rows(rows_of_spark(first), want)
    again = jobs.backfill_training_sets(spark, sf0001, as_of_dates=dates[1:], output_dir=out)
    assert_same_rows(rows_of_spark(jobs.backfill_training_sets(spark, sf0001, as_of_dates=dates[:1], output_dir=out).unionByName(again)), want)


def test_backfill_works_out_measures_once_for_all_dates(spark, sf0001, tmp_path, monkeypatch):
    calls = []
    plain = activity.trailing_features
    monkeypatch.setattr(activity, "trailing_features", lambda *args: calls.append(1) or plain(*args))
    dates = [dt.date(2023, 2, 1), dt.date(2024, 1, 1), dt.date(2024, 5, 1)]
    got = jobs.backfill_training_sets(spark, sf0001, as_of_dates=dates, output_dir=str(tmp_path / "backfill"))
    assert_same_rows(rows_of_spark(got), rows_of_duck(duck(sf0001), sql.backfill_sql([d.isoformat() for d in dates])))
    assert len(calls) == 1
