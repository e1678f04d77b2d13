"""Jobs that prepare training rows: known answers, laws and plain recounts."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from lapsekit.config import CONTINUOUS_FEATURES, FEATURES
from lapsekit.functions import cos_hour, cos_month
from lapsekit.jobs import features, training
from tests.helpers import rows_of_spark


@pytest.mark.parametrize("cap", [0, 7, 10**9, None])
def test_user_cap_spares_predicted_users(spark, sf001, cap):
    cohort = features.user_cohort(spark, sf001).select("user_primaryid", "user_type")
    whole, kept = rows_of_spark(cohort), rows_of_spark(features.cap_training_users(spark, sf001, cap=cap))
    of = lambda rows, kind: {r for r in rows if r[1] == kind}
    assert kept <= whole and of(kept, "predict") == of(whole, "predict")
    assert len(of(kept, "train")) == min(len(of(whole, "train")), 10**9 if cap is None else cap)
    again = spark.newSession()  # other partitions, same choice
    again.conf.set("spark.sql.shuffle.partitions", "3")
    assert cap != 7 or rows_of_spark(features.cap_training_users(again, sf001, cap=cap)) == kept


def test_normalised_matrix_follows_the_routing(spark, odd_dir):
    table = training._table(spark, odd_dir).filter("month_access_date IS NOT NULL")
    coded = table.withColumns({"month_access_date": cos_month("month_access_date"), "avg_hour_L60D": cos_hour("avg_hour_L60D")})
    raw = coded.collect()
    fitted = [r for r in raw if r.user_type == "train"]
    found = training.normalize_feature_matrix(spark, odd_dir).collect()
    gaussian = {r.feature: r.is_gaussian for r in training.shapiro_wilk_by_feature(spark, odd_dir).collect()}
    assert len(found) == len(raw)
    for name in CONTINUOUS_FEATURES:
        got, source = np.sort([r[name] for r in found]), np.sort([float(r[name]) for r in raw])
        if gaussian[name]:
            train = np.array([r[name] for r in fitted], float)
            want = (source - train.mean()) / (train.std() or 1.0)
            np.testing.assert_allclose(got, want, atol=1e-6)
        else:
            # a monotone mapping keeps ranks: equal values stay equal, and none leaves [0, 1]
            assert got[0] >= 0 and got[-1] <= 1
            assert len(np.unique(got.round(12))) <= len(np.unique(source))
    assert sorted(r.first_brand_ranking_indicator for r in found) == sorted(r.first_brand_ranking_indicator for r in raw)


def test_resampled_rows_agree_with_their_neighbours(spark, odd_dir):
    over = training.smote_oversample(spark, odd_dir).select(*FEATURES, "churn_status", "synthetic").collect()
    kept = rows_of_spark(training.smote_enn_resample(spark, odd_dir).select(*FEATURES, "churn_status", "synthetic"), 9)
    points = np.array([[float(v) for v in r[:-2]] for r in over])
    labels = np.array([r.churn_status for r in over])
    everything = rows_of_spark(spark.createDataFrame(over), 9)
    assert kept <= everything and {r[-2] for r in kept} == {0, 1}
    agreeing = 0
    for i, point in enumerate(points):
        away = ((points - point) ** 2).sum(axis=1)
        away[i] = np.inf
        third = np.sort(away)[2]
        agreeing += bool((labels[away <= third + 1e-9] == labels[i]).all())
        if i % 50 == 0 and (labels[away < third - 1e-9] != labels[i]).any():
            assert rows_of_spark(spark.createDataFrame([over[i]], spark.createDataFrame(over).schema), 9).keys().isdisjoint(kept)
    # ties may keep some rows more
    assert agreeing <= sum(kept.values()) <= len(over)
