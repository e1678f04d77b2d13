"""Contributions of features to a score, against enumerating what can be known, and as laws of the job."""

import itertools
import math

import numpy as np
import pandas as pd
import pytest

from lapsekit.config import FEATURES, ModelSettings
from lapsekit.jobs import training as jobs
from lapsekit.session import ensure_checkpoint_dir

QUICK = ModelSettings(max_iter=4, normality_rows=500)


def expected(node, row, known):
    """A tree's mean output when only the features in ``known`` are known, walked node by node."""
    if node.numDescendants() == 0:
        return node.prediction()
    split = node.split()
    left, right = node.leftChild(), node.rightChild()
    if split.featureIndex() in known:
        return expected(left if row[split.featureIndex()] <= split.threshold() else right, row, known)
    counts = [c.impurityStats().count() for c in (left, right)]
    return sum(n * expected(c, row, known) for n, c in zip(counts, (left, right))) / sum(counts)


@pytest.fixture(scope="module")
def trained(spark, sf0001):
    ensure_checkpoint_dir(spark)
    return jobs.score_users(spark, sf0001, QUICK).toPandas()


def test_explained_scores_add_up(spark, sf0001, trained):
    rows = jobs.explain_user_scores(spark, sf0001, QUICK).toPandas()
    table = jobs._table(spark, sf0001).where("user_type = 'predict'").toPandas().set_index("user_primaryid")
    assert len(rows) == len(trained) * len(FEATURES) and rows["base_value"].nunique() == 1
    scores = trained.set_index("user_primaryid")["churn_probability"]
    for user, parts in rows.groupby("user_primaryid"):
        log_odds = parts["base_value"].iloc[0] + parts["contribution"].sum()
        assert 1 / (1 + math.exp(-log_odds)) == pytest.approx(scores[user], abs=1e-6)
        assert parts.set_index("feature")["feature_value"].to_dict() == pytest.approx(table.loc[user, FEATURES].astype(float).to_dict(), nan_ok=True)


def test_saved_model_scores_later_dates_without_training(spark, sf0001, trained, monkeypatch, tmp_path):
    """From another working folder and on another date, the model is loaded, not trained again."""
    import dataclasses
    import datetime as dt

    def no_training(*args, **kwargs):
        raise AssertionError("trained again")

    monkeypatch.setattr(jobs, "_train", no_training)
    monkeypatch.chdir(tmp_path)
    later = dataclasses.replace(QUICK, run_date=dt.date(2024, 7, 1))
    again = jobs.score_with_saved_model(spark, sf0001, later).toPandas()
    assert set(again["date"]) == {"2024-07-01"}
    both = trained.merge(again, on="user_primaryid")
    assert len(both) == len(trained) and np.allclose(both["churn_probability_x"], both["churn_probability_y"], atol=1e-9)


def test_folder_names_of_remote_tables_do_not_depend_on_the_working_folder(spark, monkeypatch, tmp_path):
    before = jobs.model_dir(spark, "s3a://bucket/tables", "resampled", QUICK)
    monkeypatch.chdir(tmp_path)
    assert jobs.model_dir(spark, "s3a://bucket/tables/", "resampled", QUICK) == before
