"""Streaming jobs: final results equal the batch answer, with late rows,
several micro-batches, and a stop and restart midway."""

import os

import duckdb
import pandas as pd
import pytest

from lapsekit.jobs import streams as jobs
from lapsekit.jobs import streams_sql as sql
from lapsekit.streaming.lapses import days_by_user, join_spells
from tests.helpers import assert_same_rows, duck, rows_of_duck, rows_of_spark

CASES = [
    ("stream_clean_beacons", sql.STREAM_CLEAN_BEACONS),
    ("stream_user_day_activity", sql.STREAM_USER_DAY_ACTIVITY),
    ("stream_daily_brand_plays", sql.STREAM_DAILY_BRAND_PLAYS),
    ("stream_invalid_id_counts", sql.STREAM_INVALID_ID_COUNTS),
    ("stream_lapse_alerts", sql.STREAM_LAPSE_ALERTS),
]


@pytest.mark.parametrize("name,reference", CASES, ids=[c[0] for c in CASES])
def test_single_table_stream(spark, odd_dir, tmp_path, name, reference):
    got = getattr(jobs, name)(spark, odd_dir, work_dir=str(tmp_path))
    assert_same_rows(rows_of_spark(got), rows_of_duck(duck(odd_dir), reference))


def _split_source(src: str, dst: str) -> list[str]:
    """Copies the small tables and splits beacon into three arrival files;
    the last one holds rows of early days (late arrivals)."""
    os.makedirs(os.path.join(dst, "beacon.parquet"))
    con = duckdb.connect()
    for t in ["thing_metadata", "user_table_firsts", "user_table_sub_stats"]:
        con.execute(f"COPY (SELECT * FROM '{src}/{t}.parquet') TO '{dst}/{t}.parquet' (FORMAT parquet)")
    parts = [
        "datepartition < '2023-06-01' AND hash(timestamp_initiated) % 5 <> 0",
        "datepartition >= '2023-06-01'",
        "datepartition < '2023-06-01' AND hash(timestamp_initiated) % 5 = 0",
    ]
    files = []
    for i, cond in enumerate(parts):
        f = os.path.join(dst, "beacon.parquet", f"part-{i}.parquet")
        con.execute(f"COPY (SELECT * FROM '{src}/beacon.parquet' WHERE {cond}) TO '{f}' (FORMAT parquet)")
        files.append(f)
    return files


@pytest.mark.parametrize("name,reference", CASES, ids=[c[0] for c in CASES])
def test_late_rows_and_restart(spark, sf0001, tmp_path, name, reference):
    source = str(tmp_path / "source")
    files = _split_source(sf0001, source)
    hidden = str(tmp_path / "held-back.parquet")
    os.rename(files[2], hidden)
    work = str(tmp_path / "work")
    getattr(jobs, name)(spark, source, work_dir=work, files_per_batch=1)
    os.rename(hidden, files[2])
    got = getattr(jobs, name)(spark, source, work_dir=work, files_per_batch=1)
    want = rows_of_duck(duck(sf0001), reference)
    assert_same_rows(rows_of_spark(got), want)
    again = getattr(jobs, name)(spark, source, work_dir=work, files_per_batch=1)
    assert_same_rows(rows_of_spark(again), want)


def test_spells_do_not_depend_on_the_order_of_arrival():
    days = [5, 64, 65, 130, 190, 249, 400]
    want = [5, 65, 130, 130, 190, 249, 400, 400]
    for order in (days, days[::-1], days[::2] + days[1::2], days * 2):
        spells = []
        for day in order:
            spells = join_spells(spells, [day], 60)
        assert spells == join_spells([], order, 60) == want


def test_a_users_days_travel_as_one_row():
    frames = [pd.DataFrame({"user_primaryid": ["a", "b", "a", "a"], "day": days}) for days in ([1, 1, 2, 2], [2, 5, 9, 1])]
    packed = pd.concat(days_by_user(iter(frames)))
    assert {u: sorted(d) for u, d in zip(packed["user_primaryid"], packed["days"], strict=True)} == {"a": [1, 2, 9], "b": [1, 5]}
    assert len(packed) == 2
