"""Landing beacon partitions: reloads replace days, never append."""

from lapsekit.jobs import landing
from tests.helpers import assert_same_rows, duck, rows_of_duck, rows_of_spark


def test_load_reload_and_partial_days(spark, sf0001, tmp_path):
    table = str(tmp_path / "landed")
    want = rows_of_duck(duck(sf0001), "SELECT * FROM beacon")
    assert_same_rows(rows_of_spark(landing.load_beacon_partitions(spark, sf0001, table_dir=table)), want)
    days = ["2023-01-05", "2024-02-29"]
    again = landing.load_beacon_partitions(spark, sf0001, days=days, table_dir=table, resume=False)
    want_days = rows_of_duck(duck(sf0001), "SELECT * FROM beacon WHERE datepartition IN ('2023-01-05', '2024-02-29')")
    assert_same_rows(rows_of_spark(again), want_days)
    everything = landing.load_beacon_partitions(spark, sf0001, table_dir=table)
    assert_same_rows(rows_of_spark(everything), want)


def test_changed_source_replaces_and_empties_days(spark, tmp_path):
    from lapsekit import schemas
    from lapsekit.sources.landing import load_partitions, read_landed

    def beacon(*days):  # rows made up for the test
        return spark.createDataFrame([{"user_primaryid": str(i), "datepartition": d} for i, d in enumerate(days)], schemas.BEACON)

    table = str(tmp_path / "changing")
    load_partitions(spark, beacon("2024-01-01", "2024-01-02"), table)
    load_partitions(spark, beacon("2024-01-01", "2024-01-01", "2024-01-03"), table)
    assert sorted(r.datepartition for r in read_landed(spark, table).collect()) == ["2024-01-01", "2024-01-01", "2024-01-03"]
    load_partitions(spark, beacon("2024-01-01"), table, days=["2024-01-01", "2024-01-03"])
    assert [r.datepartition for r in read_landed(spark, table).collect()] == ["2024-01-01"]


def test_partition_validity(spark):
    from lapsekit.sources.landing import partition_is_valid

    # Made-up partition texts, two of them malformed.
    df = spark.createDataFrame([("2024-01-31",), ("2024-02-30",), ("2024-1-5",)], "datepartition string")
    assert [r[0] for r in df.select(partition_is_valid()).collect()] == [True, False, False]
