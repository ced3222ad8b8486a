"""Scheduled loads on a small made-up archive: two runs over tables that already hold rows."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tessera.operators import tables as t
from tessera.plans.scheduled import load_areas
from tessera.plans.sensors import SensorTables
from tessera.schemas import HOURLY_SCHEMA, RAW_SCHEMA
from tessera.session import job_dir, unique_table_name
from tessera.sources.archive import ARCHIVE_BASE_URL
from tessera.sources.fetch import fetch_urls

REPORT = ("id bigint, sampling_rate string, timestamp string, location struct<id:bigint,latitude:string,longitude:string,"
          "altitude:string,country:string,exact_location:int,indoor:int>, sensor struct<id:bigint,pin:string,"
          "sensor_type:struct<name:string,manufacturer:string>>, sensordatavalues array<struct<id:bigint,value:string,value_type:string>>")


def body(sensor: int, *times: str) -> str:
    lines = [f"{sensor};SDS011;1;50.05;19.9;{at};{10 * sensor};1" for at in times]
    return "\n".join(["sensor_id;sensor_type;location;lat;lon;timestamp;P1;P2", *lines, ""])


def file_name(day: str, sensor: int) -> str:
    return f"{ARCHIVE_BASE_URL}/{day}/{day}_sds011_sensor_{sensor}.csv"


@pytest.fixture
def database(spark):
    name = unique_table_name("scheduled_test")
    spark.sql(f"CREATE DATABASE {name} LOCATION '{job_dir(spark, name)}'")
    yield name
    spark.sql(f"DROP DATABASE {name} CASCADE")


def test_runs_update_existing_tables(spark, database, tmp_path):
    areas = spark.createDataFrame(
        [(1, "PL", "Krakow", 50.0, 50.1, 19.8, 20.0), (2, "PL", "Krakow", 50.0, 50.1, 19.8, 20.0), (3, "PL", "Gdansk", 54.0, 55.0, 18.0, 19.0)],
        "area_id int, country_id string, city string, lat_min double, lat_max double, lon_min double, lon_max double")
    report = lambda sensor, lat, lon: (sensor, None, "2024-02-29 00:00:00", (1, lat, lon, "", "PL", 0, 0), (sensor, "1", ("SDS011", "m")),
                                       [(1, "5.0", "P1")])
    reports = spark.createDataFrame([report(1, "50.05", "19.9"), report(2, "50.05", "19.9"), report(3, "54.5", "18.5")], REPORT)
    raw, hourly = f"{database}.air_raw", f"{database}.air_aggr"
    t.ensure_table(spark, raw, RAW_SCHEMA)
    t.ensure_table(spark, hourly, HOURLY_SCHEMA)
    old = lambda city, day: ("PL", city, 9, "SDS011", 1, 50.0, 19.5, dt.datetime(2024, 1, day, 5), 7.0, 7.0)
    t.append_rows(spark, spark.createDataFrame([old("Krakow", 1), old("Krakow", 2), old("Krakow", 5), old("Gdansk", 1)], RAW_SCHEMA), raw, RAW_SCHEMA)
    files = lambda: {path: os.stat(path).st_mtime_ns for path in spark.table(raw).inputFiles() for path in [path.removeprefix("file://")]}
    before, asked = files(), str(tmp_path / "asked")

    web = {file_name("2024-01-01", 1): (200, body(1, "2024-01-01T00:10:00", "2024-01-01T00:20:00", "2023-12-31T23:59:59")),
           file_name("2024-01-02", 1): (503, "busy"), file_name("2024-01-02", 2): (200, None)}

    def transport(url: str):
        with open(asked, "a") as log:
            log.write(url + "\n")
        return web.get(url, (404, None))

    fetch = lambda requests: fetch_urls(requests, transport, partitions=2)
    run = lambda name, begin, end: load_areas(spark, areas, reports, SensorTables(raw, hourly, f"{tmp_path}/{name}"), begin, end, fetch)
    done = run("one", "2024-01-01", "2024-01-02").collect()
    assert [(r.city, r.deleted, r.added) for r in done] == [("Krakow", 2, 2)]
    assert len(open(asked).readlines()) == 6, "each file is requested once"
    left = lambda: sorted((r.city, r.sensor_id, r.timestamp.day) for r in spark.table(raw).collect())
    assert left() == [("Gdansk", 9, 1), ("Krakow", 1, 1), ("Krakow", 1, 1), ("Krakow", 9, 5)]
    kept = {path: at for path, at in before.items() if "Gdansk" in path or "day=2024-01-05" in path}
    assert len(kept) == 2 and kept.items() <= files().items(), "files of other slices are not touched"
    skipped = {(r.path.rsplit("_", 1)[1], r.path[:10], r.status) for r in spark.read.parquet(f"{tmp_path}/one/skipped").collect()}
    assert skipped == {("1.csv", "2024-01-02", 503), ("2.csv", "2024-01-01", 404), ("2.csv", "2024-01-02", 200),
                       ("3.csv", "2024-01-01", 404), ("3.csv", "2024-01-02", 404)}
    assert [r.city for r in spark.read.parquet(f"{tmp_path}/one/cities_without_files").collect()] == ["Gdansk"]
    assert spark.read.parquet(f"{tmp_path}/one/raw_load/rejected").count() == 1

    run("one", "2024-01-01", "2024-01-02")  # started again: the same tables, and nothing is requested anew
    assert len(open(asked).readlines()) == 6 and len(left()) == 4
    web[file_name("2024-01-02", 2)] = (200, body(2, "2024-01-02T03:00:00"))
    web[file_name("2024-01-02", 3)] = (200, body(3, "2024-01-01T23:00:00"))
    run("two", "2024-01-02", "2024-01-03")
    assert left() == [("Gdansk", 9, 1), ("Krakow", 1, 1), ("Krakow", 1, 1), ("Krakow", 2, 2), ("Krakow", 9, 5)]
    means = sorted((r.city, r.sensor_id, r.datetime.day, r.p1) for r in t.table_rows(spark, hourly, HOURLY_SCHEMA).collect())
    assert means == [("Krakow", 1, 1, 10.0), ("Krakow", 2, 2, 20.0)]
