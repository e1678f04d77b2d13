"""Known answers of the scalar functions and the day sample."""

import datetime as dt

from pyspark.sql import functions as F

from lapsekit.functions import cos_hour, cos_month, crc32_text, event_hour, share, valid_id
from lapsekit.operators.sampling import sample_days_by_hash


def test_scalars(spark):
    row = spark.range(1).select(
        event_hour(F.lit("2024-01-01T23:10:05.123+05:00")).alias("h"),
        share(F.lit(201), F.lit(400)).alias("r"),
        share(F.lit(0), F.lit(0)).alias("undefined"),
        crc32_text(F.lit("2024-01-01")).alias("crc"),
    ).first()
    assert (row.h, row.r, row.undefined, row.crc) == (23, 0.502, None, 3606117680)


def test_cosine_codes(spark):
    hours = spark.createDataFrame([(float(h),) for h in (0, 11, 12, 23)], "h double")
    assert [r[0] for r in hours.select(cos_hour("h")).collect()] == [0.99, 0.0, -0.13, -1.0]
    months = spark.createDataFrame([(m,) for m in (1, 4, 6, 12)], "m long")
    assert [r[0] for r in months.select(cos_month("m")).collect()] == [0.97, 0.5, 0.0, -1.0]


def test_valid_ids(spark):
    # Made-up ids covering each kind of unusable value.
    ids = [None, "", " ", "\t", "null", "NULL", "u1 ", "u1"]
    df = spark.createDataFrame([(i,) for i in ids], "u string")
    assert [r[0] for r in df.select(valid_id("u")).collect()] == [False, False, False, False, False, True, True, True]


def test_event_columns_are_cheap_and_read_odd_texts(spark):
    # Made-up ids and times: outer white space, a control character, a no-break space; times with and without 'T'.
    rows = [(" u1", "2024-01-01T23:10:05.123+05:00"), ("\x01", "2024-01-01 07:30:00"), ("\u00a0", "2024-01-01T00:00:00"), ("\r\n\x0b\f ", None)]
    got = spark.createDataFrame(rows, "u string, t string").select(valid_id("u"), event_hour("t"))
    assert [tuple(r) for r in got.collect()] == [(True, 23), (True, 7), (True, 0), (False, None)]
    # A mapping of single characters takes longer than all else that is read from an event.
    assert "translate(" not in got._jdf.queryExecution().analyzed().toString()


def test_day_sample_order(spark):
    days = spark.createDataFrame([(dt.date(2024, 1, d),) for d in range(1, 6)], "day date")
    got = [r.day for r in sample_days_by_hash(days, 2).orderBy("crc_rank").collect()]
    assert got == [dt.date(2024, 1, 3), dt.date(2024, 1, 2)]
