"""Physical-plan properties of the feature job that matter at scale."""

from pyspark.sql import functions as F

from lapsekit.config import SMALL_CATALOGUE
from lapsekit.plans import features as plan
from lapsekit.sources import Inputs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_job_plan(spark, sf0001):
    text = _plan(plan.build_training_set(Inputs.from_dir(spark, sf0001), SMALL_CATALOGUE))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "Expand", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in text, bad
    assert "PushedFilters" in text


def test_column_pruning_on_scan(spark, sf0001):
    from lapsekit.jobs import features

    text = _plan(features.invalid_id_counts(spark, sf0001))
    assert "ReadSchema: struct<user_primaryid:string,datepartition:string>" in text


def test_scoring_rows_use_only_the_days_their_windows_reach(spark, sf0001, monkeypatch):
    seen = []
    table = plan.user_day_table
    monkeypatch.setattr(plan, "user_day_table", lambda rows, s: seen.append(rows) or table(rows, s))
    plan.build_scoring_rows(Inputs.from_dir(spark, sf0001), SMALL_CATALOGUE)
    older = seen[0].filter(F.col("day") < F.date_sub(F.lit(SMALL_CATALOGUE.as_of), 120))
    rows, users, active = older.agg(F.count("*"), F.count_distinct("user_primaryid"), F.count("actions")).first()
    assert rows == users > 0 and active == 0
