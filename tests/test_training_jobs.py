"""Training-side jobs: reference SQL, brute force, bounds and laws."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from lapsekit.config import CONTINUOUS_FEATURES, FEATURES
from lapsekit.jobs import training as jobs
from lapsekit.jobs import training_sql as sql
from tests.helpers import assert_same_rows, duck, rows_of_duck, rows_of_spark

SQL_CASES = [
    ("encode_cyclic_features", sql.ENCODE_CYCLIC_FEATURES),
    ("label_balance", sql.LABEL_BALANCE),
    ("fit_feature_quantiles", sql.FIT_FEATURE_QUANTILES),
    ("standard_scaler_stats", sql.STANDARD_SCALER_STATS),
    ("hard_class_metrics", sql.HARD_CLASS_METRICS),
    ("roc_auc_by_score", sql.ROC_AUC_BY_SCORE),
]


@pytest.mark.parametrize("name,reference", SQL_CASES, ids=[c[0] for c in SQL_CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, which, name, reference):
    tables = request.getfixturevalue(which)
    got = rows_of_spark(getattr(jobs, name)(spark, tables))
    assert_same_rows(got, rows_of_duck(duck(tables), reference))


def test_csv_hand_off_round_trips(spark, odd_dir, tmp_path):
    got = jobs.feature_csv_to_parquet(spark, odd_dir, work_dir=str(tmp_path))
    assert got.schema == jobs._table(spark, odd_dir).schema
    assert_same_rows(rows_of_spark(got, 12), rows_of_duck(duck(odd_dir), sql.FEATURE_CSV_TO_PARQUET, 12))


def test_knn_join_matches_brute_force(spark, sf001):
    got = rows_of_spark(jobs.knn_join(spark, sf001))
    assert_same_rows(got, rows_of_duck(duck(sf001), sql.KNN_JOIN))


def test_approx_knn_recall(spark, sf001):
    exact = {r[:32]: r[32] for r in jobs.knn_join(spark, sf001).collect()}
    approx = jobs.approx_knn_join(spark, sf001).collect()
    good = total = 0
    for r in approx:
        truth = exact[tuple(r[:32])]
        assert len(r[32]) == 5
        assert all(d >= truth[0] - 1e-9 for d in r[32])
        good += sum(d <= truth[-1] + 1e-9 for d in r[32])
        total += len(r[32])
    assert good / total >= 0.95


def test_approx_quantiles_rank_error(spark, sf001):
    usable = jobs._usable(spark, sf001)
    approx = jobs.approx_feature_quantiles(spark, sf001).collect()
    cols = {c: np.sort(np.array([r[c] for r in usable.select(*CONTINUOUS_FEATURES).collect()], dtype=float))
            for c in CONTINUOUS_FEATURES}
    for r in approx:
        x = cols[r["feature"]]
        n = len(x)
        lo, hi = np.searchsorted(x, r["value"], "left"), np.searchsorted(x, r["value"], "right") - 1
        target = r["level"] * (n - 1)
        assert lo <= hi, "value must be a value of the feature"
        gap = 0 if lo <= target <= hi else min(abs(lo - target), abs(hi - target))
        assert gap <= 0.001 * n + 1e-9


def test_approx_auc_within_bound(spark, sf001, odd_dir):
    for tables in (sf001, odd_dir):
        exact = jobs.roc_auc_by_score(spark, tables).first()
        approx = jobs.approx_roc_auc(spark, tables).first()
        assert (approx["positives"], approx["negatives"]) == (exact["positives"], exact["negatives"])
        assert abs(approx["roc_auc"] - exact["roc_auc"]) <= 0.002


def test_train_test_split_counts(spark, odd_dir):
    out = jobs.train_test_split(spark, odd_dir)
    n = out.count()
    assert out.filter(F.col("split") == "test").count() == math.ceil(0.2 * n)
    usable = jobs._usable(spark, odd_dir).select(*out.columns[:-1])
    assert_same_rows(rows_of_spark(out.drop("split")), rows_of_spark(usable))
    again = jobs.train_test_split(spark, odd_dir)
    assert rows_of_spark(again) == rows_of_spark(out)


def test_quantile_mapping_is_monotone(spark, sf001):
    rows = jobs.quantile_transform_values(spark, sf001).collect()
    by_feature = {}
    for r in rows:
        by_feature.setdefault(r["feature"], []).append((r["value"], r["mapped"]))
    for values in by_feature.values():
        mapped = [m for _, m in sorted(values)]
        assert all(0.0 <= m <= 1.0 for m in mapped)
        assert all(a <= b + 1e-12 for a, b in zip(mapped, mapped[1:]))


def test_shapiro_routes_every_feature(spark, sf001):
    rows = jobs.shapiro_wilk_by_feature(spark, sf001).collect()
    assert sorted(r["feature"] for r in rows) == sorted(CONTINUOUS_FEATURES)
    for r in rows:
        assert 0 < r["w"] <= 1 and 0 <= r["p_value"] <= 1
        assert r["is_gaussian"] == (r["p_value"] >= 0.05)


def test_smote_balances_and_stays_in_range(spark, sf001):
    out = jobs.smote_oversample(spark, sf001)
    counts = {(r[0], r[1]): r[2] for r in out.groupBy("churn_status", "synthetic").count().collect()}
    assert counts[(1, False)] + counts[(1, True)] == counts[(0, False)]
    synth = out.filter("synthetic")
    assert synth.filter(~F.col("first_brand_ranking_indicator").isin(0, 1)).count() == 0
    minority = jobs._usable(spark, sf001).filter("churn_status = 1")
    bounds = minority.agg(*[F.min(c).alias(f"lo_{c}") for c in FEATURES],
                          *[F.max(c).alias(f"hi_{c}") for c in FEATURES]).first()
    for c in FEATURES:
        lo, hi = synth.agg(F.min(c), F.max(c)).first()
        assert bounds[f"lo_{c}"] - 1 <= lo and hi <= bounds[f"hi_{c}"] + 1e-9
    assert rows_of_spark(jobs.smote_oversample(spark, sf001)) == rows_of_spark(out)


def test_enn_keeps_only_agreeing_rows(spark, sf001):
    usable = jobs._usable(spark, sf001)
    x = np.array(usable.select(*FEATURES).collect(), dtype=float)
    y = np.array([r[0] for r in usable.select("churn_status").collect()])
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))
    np.fill_diagonal(d, np.inf)
    order = np.argsort(d, axis=1, kind="stable")[:, :3]
    kept_ref = {}
    for i in range(len(x)):
        if d[i, order[i, 2]] == d[i, np.argsort(d[i])[3]]:
            continue  # ambiguous neighbour set: either outcome is allowed
        key = tuple(x[i]) + (y[i],)
        kept_ref[key] = kept_ref.get(key, True) and bool(np.all(y[order[i]] == y[i]))
    kept = {tuple(float(v) for v in r[:31]) + (r[31],) for r in jobs.edited_nearest_neighbours(spark, sf001).collect()}
    for key, keep in kept_ref.items():
        assert (key in kept) == keep


def test_neighbour_search_groups_equal_rows_once(spark, sf0001, monkeypatch):
    given = []
    plain = jobs.neighbors.exact_knn
    monkeypatch.setattr(jobs.neighbors, "exact_knn", lambda points, *args: given.append(points) or plain(points, *args))
    jobs.knn_join(spark, sf0001)
    assert "Aggregate" not in given[0]._jdf.queryExecution().optimizedPlan().toString()
