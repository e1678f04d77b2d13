"""Feature jobs against reference SQL (range-join form) on the bundled tables."""

import pytest

from lapsekit.jobs import features as jobs
from lapsekit.jobs import features_sql as sql
from tests.helpers import assert_same_rows, duck, rows_of_duck, rows_of_spark

CASES = [
    ("clean_beacon_events", sql.CLEAN_BEACON_EVENTS),
    ("invalid_id_counts", sql.INVALID_ID_COUNTS),
    ("daily_brand_popularity", sql.DAILY_BRAND_POPULARITY),
    ("distinct_event_days", sql.DISTINCT_EVENT_DAYS),
    ("sample_days_by_hash", sql.SAMPLE_DAYS_BY_HASH),
    ("user_cohort", sql.USER_COHORT),
    ("first_brand_popularity", sql.FIRST_BRAND_POPULARITY),
    ("user_access_days", sql.USER_ACCESS_DAYS),
    ("same_day_activity", sql.SAME_DAY_ACTIVITY),
    ("trailing_play_counts", sql.TRAILING_PLAY_COUNTS),
    ("trailing_action_counts", sql.TRAILING_ACTION_COUNTS),
    ("trailing_rec_counts", sql.TRAILING_REC_COUNTS),
    ("trailing_popular_share", sql.TRAILING_POPULAR_SHARE),
    ("trailing_play_day_rate", sql.TRAILING_PLAY_DAY_RATE),
    ("trailing_brand_counts", sql.TRAILING_BRAND_COUNTS),
    ("trailing_subcat_counts", sql.TRAILING_SUBCAT_COUNTS),
    ("trailing_active_days", sql.TRAILING_ACTIVE_DAYS),
    ("trailing_unique_recs", sql.TRAILING_UNIQUE_RECS),
    ("trailing_platform_counts", sql.TRAILING_PLATFORM_COUNTS),
    ("trailing_active_weeks", sql.TRAILING_ACTIVE_WEEKS),
    ("trailing_mean_hour", sql.TRAILING_MEAN_HOUR),
    ("trailing_features_by_window", sql.TRAILING_FEATURES_BY_WINDOW),
    ("activity_trends", sql.ACTIVITY_TRENDS),
    ("inactivity_labels", sql.INACTIVITY_LABELS),
    ("user_day_features", sql.USER_DAY_FEATURES),
    ("build_scoring_rows", sql.BUILD_SCORING_ROWS),
]


@pytest.mark.parametrize("name,reference", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, which, name, reference):
    tables = request.getfixturevalue(which)
    got = rows_of_spark(getattr(jobs, name)(spark, tables))
    want = rows_of_duck(duck(tables), reference)
    assert_same_rows(got, want)
