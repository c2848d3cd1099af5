"""Column functions, CSV reading and column operators on small hand-built rows."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from paddock.functions.racing import full_name, lap_time_ms, position_score, start_timestamp, stop_number
from paddock.operators.columns import move_column_last, rename_columns
from paddock.sources.raw import RAW_SCHEMAS, read_csv, read_raw
from tests.sqlcheck import spark_rows


def test_start_timestamp_cases(spark):
    rows = [("2020-07-05", "13:10:00"), ("2020-07-05", "14:00"), ("2020-07-05", "24:00:00"),
            ("2020-07-05", "\\N"), (None, "13:10:00"), ("2020-02-30", "10:00:00"), ("2020-7-5", "13:10:00")]
    df = spark.createDataFrame(rows, "d string, t string")
    got = [r[0] for r in df.select(start_timestamp("d", "t")).collect()]
    assert got == [dt.datetime(2020, 7, 5, 13, 10), None, None, None, None, None, None]


def test_strict_timestamp_fails_on_bad_text(spark):
    df = spark.createDataFrame([("2020-07-05", "24:00:00")], "d string, t string")
    with pytest.raises(Exception):
        df.select(start_timestamp("d", "t", strict=True)).collect()


def test_full_name_keeps_spaces_and_nulls(spark):
    # Made-up names for the test.
    df = spark.createDataFrame([("Ann", "Lee "), ("Bo", None), (None, "X")], "f string, s string")
    assert [r[0] for r in df.select(full_name("f", "s")).collect()] == ["Ann Lee ", None, None]


def test_lap_time_text(spark):
    df = spark.createDataFrame([("1:26.572",), ("", ), ("\\N",), (None,), ("86.572",), ("1:2.572",),
                                ("12:05.001",)], "t string")
    assert [r[0] for r in df.select(lap_time_ms("t")).collect()] == [86572, None, None, None, None, None, 725001]


def test_scores_and_stops(spark):
    df = spark.createDataFrame([(1, "1"), (10, "01"), (11, "x"), (None, None), (0, "2")], "p int, s string")
    rows = df.select(position_score("p"), stop_number(F.col("s"))).collect()
    assert [tuple(r) for r in rows] == [(10, 1), (1, 1), (0, None), (None, None), (11, 2)]


def test_points_truncate_toward_zero(spark):
    df = spark.createDataFrame([(0.5,), (1.5,), (7.5,)], "p double")
    assert [r[0] for r in df.select(F.col("p").cast("int")).collect()] == [0, 1, 7]


def test_csv_edge_rows(spark, scratch_dir):
    path = os.path.join(scratch_dir, "edge.csv")
    with open(path, "w") as f:
        f.write("k,n,t,d\n1,\\N,\\N,2001-02-03\n2,,,\n\\N,4,ok,\\N\n4,5\n5,6,long,2001-02-03,extra\n"
                '6,bad,"a,b",1896-12-28\n')
    df = read_csv(spark, path, "k INT, n INT, t STRING, d DATE")
    assert [tuple(r) for r in df.collect()] == [
        (1, None, "\\N", dt.date(2001, 2, 3)), (2, None, None, None), (None, 4, "ok", None),
        (4, 5, None, None), (5, 6, "long", dt.date(2001, 2, 3)), (6, None, "a,b", dt.date(1896, 12, 28))]


def test_csv_round_trip_of_a_feed(spark, raw_dir, scratch_dir):
    results = read_raw(spark, raw_dir, "results")
    path = os.path.join(scratch_dir, "results.csv")
    results.write.option("header", "true").csv(path)
    back = read_csv(spark, path, RAW_SCHEMAS["results"])
    assert spark_rows(back) == spark_rows(results)


def test_rename_rejects_unknown_columns(spark):
    df = spark.createDataFrame([(1, 2)], "circuitId int, b int")
    assert rename_columns(df, {"circuitId": "circuit_id"}).columns == ["circuit_id", "b"]
    with pytest.raises(KeyError):
        rename_columns(df, {"circuitID": "circuit_id"})


def test_move_column_last(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, p int, c int")
    assert move_column_last(df, "p").columns == ["a", "c", "p"]
