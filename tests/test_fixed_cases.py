"""Cases at the edge of the jobs' inputs. All rows here are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from tessera.functions import parse_local_time
from tessera.operators import lineage, measurements, sensors
from tessera.plans import sensors as jobs
from tessera.plans import streams
from tessera.sources import archive


def test_bad_numbers_fail_even_where_a_filter_drops_the_row(spark):
    rows = [("PL", "50.1", "19.9", "1"), ("DE", "x", "19.9", "1")]
    typed = sensors.cast_numeric(spark.createDataFrame(rows, "country string, latitude string, longitude string, value string"))
    with pytest.raises(Exception, match="not a number"):
        sensors.require_numbers(typed).where("country = 'PL'").collect()


def test_pollutant_names_with_dots_and_in_two_cases(spark):
    rows = [(p, "2024-01", "2024-01-01", "A", v) for p, v in (("pm2.5", 1.0), ("PM10", 2.0), ("pm10", 3.0))]
    calendar = spark.createDataFrame(rows, "parameter string, date_year_month string, date string, city string, value double")
    wide = measurements.wide_means(calendar, "date")
    assert wide.columns == ["date", "city", "PM10", "pm10", "pm2.5"]
    assert tuple(wide.first()) == ("2024-01-01", "A", 2.0, 3.0, 1.0)
    assert tuple(measurements.city_series(wide, "A", "pm2.5").first()) == ("2024-01-01", 1.0, 3.0)


def test_header_names_in_two_cases(spark):
    files = spark.createDataFrame([(1, "u", 200, None, dt.datetime(2024, 1, 1), "P1;p1\n5;6\n;7")],
                                  "file_id long, url string, status int, error string, fetched_at timestamp, body string")
    both = archive.union_by_name(files)
    assert both.columns == ["url", "P1", "p1"]
    assert sorted(map(tuple, both.collect()), key=str) == [("u", "5", "6"), ("u", None, "7")]


@pytest.mark.parametrize("text", ["2024", "2024-02", "2024-02-01"])
def test_a_date_alone_is_no_local_time(spark, text):
    with pytest.raises(Exception, match="not an ISO date-time"):
        spark.createDataFrame([(text,)], "t string").select(parse_local_time("t")).collect()


def test_clean_reads(spark):
    block = 'from a.b import c\n  import x from y\nspark.sql("SELECT 1 FROM core.a"), JOIN core.b\'),\nFROM (SELECT 1) FROM ",'
    blocks = spark.createDataFrame([("s", 1, block)], "script_id string, block_no int, block string")
    assert sorted(r.source for r in lineage.extract_reads(blocks, clean=True).collect()) == ["core.a", "core.b"]


def test_hourly_stream_reads_a_folder_and_resumes(spark, data_root, tmp_path):
    raw = spark.read.parquet(f"{data_root}/sf0.001/raw_readings.parquet")
    folder = f"{tmp_path}/tables/raw_readings.parquet"
    raw.where("city = 'Krakow' and timestamp < '2024-01-05'").repartition(2).write.parquet(folder)
    root = f"{tmp_path}/run"
    first = streams.stream_hourly_means(spark, f"{tmp_path}/tables", root=root).count()
    assert first > 0
    raw.where("city = 'Krakow' and timestamp between '2024-01-05' and '2024-01-07'").write.mode("append").parquet(folder)
    again = sorted(map(str, streams.stream_hourly_means(spark, f"{tmp_path}/tables", root=root).collect()))
    assert len(again) > first
    assert again == sorted(map(str, jobs.city_hourly_mean(spark, f"{tmp_path}/tables").select(
        "country_id", "city", "datetime", "sensor_id", "location", "lat", "lon", "p1", "p2").collect()))
