"""A hand-worked case for the modelling table: window edges, gaps of exactly
59 and 60 days, invalid ids, a NULL brand, popularity counted over users
outside the cohort, and a cohort user without events."""

from lapsekit import schemas
from lapsekit.config import Settings
from lapsekit.plans import features as plan
from lapsekit.sources import Inputs
from tests.helpers import assert_same_rows, rows_of_spark
from collections import Counter

# Every id, item and time below is made up for the test.
ITEMS = [("t1", ["A"], ["s1"]), ("t2", ["B", "A"], ["s2"])]
FIRSTS = [
    ("u1", "2024-01-01T08:00:00Z", "A"), ("u2", "2024-01-01T08:00:00Z", "A"),
    ("u3", "2024-01-01T08:00:00Z", "B"), ("u4", "2024-01-01T08:00:00Z", "B"),
    ("u5", "2023-01-31T08:00:00Z", "A"),
]
LAST = [("u1", "2024-03-15T08:00:00Z"), ("u2", "2024-05-25T08:00:00Z"), ("u3", "2024-01-01T08:00:00Z"),
        ("u4", "2024-05-26T08:00:00Z"), ("u5", "2024-01-01T08:00:00Z")]
EVENTS = [
    ("u1", "2024-01-01", 10, "play", "t1", None, "tv"),
    ("u1", "2024-01-01", 12, "play", "t1", "r1", "tv"),
    ("u1", "2024-01-01", 14, "play", "t2", "r1", "web"),
    (None, "2024-01-01", 1, "play", "t2", None, "tv"),
    ("null", "2024-01-01", 1, "play", "t2", None, "tv"),
    (" ", "2024-01-01", 1, "play", "t2", None, "tv"),
    ("u1", "2024-01-08", 21, "view", "t1", "r2", "tv"),
    ("u1", "2024-01-15", 9, "play", "t2", None, "tv"),
    ("u4", "2024-01-15", 9, "play", "t1", None, "tv"),
    ("u4", "2024-01-15", 10, "play", "t1", None, "tv"),
    ("u1", "2024-03-15", 8, "play", "t1", None, "tv"),
    ("u2", "2024-02-03", 20, "play", "t9", None, "web"),
    ("u2", "2024-04-02", 18, "play", "t9", None, "web"),
    ("u2", "2024-05-10", 7, "view", "t1", None, "web"),
    ("u2", "2024-06-01", 7, "play", "t1", None, "web"),
]

# One row per expected output row, columns in modelling-table order.
EXPECTED = [
    (None, 0, "train", 0, 1, 0, 1, 3, 0.667, 3, 0, 0, 0, 0, 0, 0, 0, 0, 0, 12, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0),
    (None, 0, "train", 7, 1, 7, 1, 0, 0, 1, 3, 0.667, 2, 3, 2, 2, 2, 1, 1, 12, 3, 0.667, 2, 1, 2, 3, 1,
     0.5, 0.5, 0.5, 0.5, 0, 0.5, 0.5),
    (None, 1, "train", 7, 1, 14, 1, 1, 0, 1, 3, 0.667, 3, 4, 2, 2, 2, 2, 2, 14.3, 0, 0, 1, 0, 0, 1, 1,
     -0.5, 0, -0.167, -0.25, -0.5, -0.5, -0.5),
    (None, 1, "train", 60, 3, 74, 1, 1, 1, 1, 1, 0, 0, 1, 1, 1, 1, 1, 0, 9, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0),
    (None, 0, "train", 0, 2, 33, 1, 1, 1, 1, 0, 0, 0, 0, 0, 0, 0, 0, 0, 12, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0),
    ("u2", 1, "predict", 38, 5, 130, 1, 0, 0, 1, 1, 1, 0, 1, 0, 0, 1, 1, 0, 18, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0),
    (None, 1, "train", 0, None, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 12, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0),
]


def golden_inputs(spark) -> Inputs:
    beacon = spark.createDataFrame(
        [(u, item, day, f"{day}T{hour:02d}:30:00.000Z", action, rule, platform)
         for u, day, hour, action, item, rule, platform in EVENTS],
        schemas.BEACON,
    )
    return Inputs(
        beacon=beacon,
        thing_metadata=spark.createDataFrame(ITEMS, schemas.THING_METADATA),
        user_firsts=spark.createDataFrame(FIRSTS, schemas.USER_FIRSTS),
        user_sub_stats=spark.createDataFrame(LAST, schemas.USER_SUB_STATS),
    )


def test_golden_modelling_table(spark):
    got = plan.build_training_set(golden_inputs(spark), Settings(top_n=1, first_top_n=1))
    assert got.columns == schemas.MODEL_TABLE.fieldNames()
    want = Counter()
    for row in EXPECTED:
        want[tuple(None if v is None else (v if isinstance(v, str) else float(v)) for v in row)] += 1
    assert_same_rows(rows_of_spark(got), want)
