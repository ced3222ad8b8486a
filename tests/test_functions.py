"""Column functions on small rows built here, odd values included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera import functions as fn


def test_city_from_location(spark):
    df = spark.createDataFrame([("Kraków, North",), ("Gdansk",), (" Lead, x",), ("a,b,c",), (None,), ("",)], "loc string")
    got = [r[0] for r in df.select(fn.city_from_location("loc")).collect()]
    assert got == ["Kraków", "Gdansk", " Lead", "a", None, ""]


def test_parse_local_time_keeps_the_local_date(spark):
    df = spark.createDataFrame([("2024-02-01T00:30:00+01:00",), ("2024-01-31T23:30:00-05:00",), (None,)], "t string")
    got = [r[0] for r in df.select(fn.parse_local_time("t")).collect()]
    assert got == [dt.datetime(2024, 2, 1, 0, 30), dt.datetime(2024, 1, 31, 23, 30), None]


def test_parse_local_time_rejects_other_text(spark):
    df = spark.createDataFrame([("yesterday",)], "t string")
    with pytest.raises(Exception):
        df.select(fn.parse_local_time("t")).collect()


def test_calendar_parts_are_zero_padded_text(spark):
    df = spark.createDataFrame([("2024-02-01T00:30:00+01:00",)], "datetime string")
    r = fn.calendar_parts(df).first()
    assert (r.date, r.date_year, r.date_month, r.date_day, r.date_year_month) == (
        "2024-02-01", "2024", "02", "01", "2024-02")


@pytest.mark.parametrize("zone", ["UTC", "Asia/Kolkata", "America/St_Johns"])
def test_hour_and_day_are_utc_in_any_session_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        ts = dt.datetime(2024, 1, 1, 23, 0, 0, tzinfo=dt.timezone.utc)
        late = dt.datetime(2024, 1, 1, 23, 59, 59, 999999, tzinfo=dt.timezone.utc)
        df = spark.createDataFrame([(ts,), (late,)], "ts timestamp")
        rows = df.select(F.unix_seconds(fn.hour_bucket("ts")).alias("h"), fn.utc_day("ts").alias("d")).collect()
        assert [r.h for r in rows] == [int(ts.timestamp())] * 2
        assert [r.d for r in rows] == [dt.date(2024, 1, 1)] * 2
        parsed = spark.createDataFrame([("2024-01-01T00:00:27",)], "t string").select(
            F.unix_seconds(fn.parse_archive_time("t"))).first()[0]
        assert parsed == int(dt.datetime(2024, 1, 1, 0, 0, 27, tzinfo=dt.timezone.utc).timestamp())
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_archive_time_rejects_other_shapes(spark):
    df = spark.createDataFrame([("2024-01-01 00:00:27",)], "t string")
    with pytest.raises(Exception):
        df.select(fn.parse_archive_time("t")).collect()


def test_strict_number(spark):
    df = spark.createDataFrame([(" 50.1 ",), ("-1e3",), (".5",), ("+7",), (None,)], "t string")
    assert [r[0] for r in df.select(fn.strict_number("t")).collect()] == [50.1, -1000.0, 0.5, 7.0, None]
    bad = spark.createDataFrame([("50,1",), ("",)], "t string")
    assert [r[0] for r in bad.select(fn.strict_number("t", strict=False)).collect()] == [None, None]
    with pytest.raises(Exception):
        bad.select(fn.strict_number("t")).collect()


def test_sensor_key(spark):
    df = spark.createDataFrame([("SDS011", 7), ("Pmd011", 999), (None, 3)], "name string, id bigint")
    got = [r[0] for r in df.select(fn.sensor_key("name", "id")).collect()]
    assert got == ["sds011_sensor_7", "pmd011_sensor_999", "none_sensor_3"]


def test_qualified_name_doubles_backticks(spark):
    df = spark.createDataFrame([("sales", "my`table"), ("déjà vu", "T 1")], "s string, t string")
    rows = df.select(fn.qualified_name("s", "t"), fn.qualified_name("s", "t", quoted=True)).collect()
    assert [tuple(r) for r in rows] == [("sales.my`table", "`sales`.`my``table`"),
                                        ("déjà vu.T 1", "`déjà vu`.`T 1`")]


def test_node_class_order(spark):
    df = spark.createDataFrame([("a.{env}", True), ("a.{env}", False), ("db.t", False), ("v", False)],
                               "n string, c boolean")
    assert [r[0] for r in df.select(fn.node_class("n", "c")).collect()] == ["cached", "templated", "table", "view"]


def test_day_sequence_reversed_range_is_empty(spark):
    assert fn.date_spine(spark, "2024-01-03", "2024-01-01").count() == 0
    assert [r.day for r in fn.date_spine(spark, "2024-01-01", "2024-01-03").collect()] == [
        dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3)]


def test_without_nan(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (None,)], "x float")
    assert df.select(F.avg(fn.without_nan("x"))).first()[0] == 1.0
