"""Sensor means, archive parsing and slice reloads on rows built here."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from tessera.operators import measurements as m
from tessera.operators import sensors as s
from tessera.operators import tables as t
from tessera.schemas import RAW_SCHEMA
from tessera.session import job_dir
from tessera.sources import archive

UTC = dt.timezone.utc


def _ts(*a):
    return dt.datetime(*a, tzinfo=UTC)


def _raw(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)


def _row(city, sensor, ts, p1=1.0, p2=2.0, location=10, country="PL"):
    return (country, city, sensor, "SDS011", location, 50.0, 19.9, ts, p1, p2)


def test_location_mean_is_cut_to_int(spark):
    raw = _raw(spark, [_row("Krakow", 1, _ts(2024, 1, 1, 5, 1), location=10),
                       _row("Krakow", 1, _ts(2024, 1, 1, 5, 59), location=11)])
    r = s.city_hourly_mean(raw).first()
    assert r.location == 10 and r.datetime.replace(tzinfo=None) == dt.datetime(2024, 1, 1, 5, 0)


def test_means_of_means_are_unweighted(spark):
    raw = _raw(spark, [
        _row("Krakow", 1, _ts(2024, 1, 1, 1, 0), p1=10.0), _row("Krakow", 1, _ts(2024, 1, 1, 1, 30), p1=20.0),
        _row("Krakow", 1, _ts(2024, 1, 1, 2, 0), p1=60.0), _row("Krakow", 2, _ts(2024, 1, 1, 1, 0), p1=100.0)])
    per_sensor = {r.sensor_id: r.p1 for r in s.sensor_period_mean(s.sensor_hourly_mean(raw)).collect()}
    assert per_sensor == {1: 37.5, 2: 100.0}
    level = s.network_mean(s.sensor_period_mean(s.sensor_hourly_mean(raw))).first()
    assert (level.sensors, level.p1) == (2, 68.75)


def test_nan_and_null_are_skipped(spark):
    raw = _raw(spark, [_row("Krakow", 1, _ts(2024, 1, 1, 1, 0), p1=1.0),
                       _row("Krakow", 1, _ts(2024, 1, 1, 1, 1), p1=float("nan")),
                       _row("Krakow", 1, _ts(2024, 1, 1, 1, 2), p1=None)])
    assert s.sensor_hourly_mean(raw).first().p1 == 1.0


def test_pivot_drops_all_null_pollutants_unless_listed(spark):
    means = spark.createDataFrame([("pm10", "2024-01-01", "A", 1.0), ("o3", "2024-01-01", "A", None),
                                   ("pm10", "2024-01-02", "B", None)],
                                  "parameter string, date string, city string, value double")
    wide = m.daily_pivot(means)
    assert wide.columns == ["date", "city", "pm10"] and wide.count() == 1
    fixed = m.daily_pivot(means, ["o3", "pm10"])
    assert fixed.columns == ["date", "city", "o3", "pm10"]
    assert [tuple(r) for r in fixed.collect()] == [("2024-01-01", "A", None, 1.0)]


def test_city_series_for_pm10_repeats_the_column(spark):
    wide = spark.createDataFrame([("2024-01-02", "A", 2.0), ("2024-01-01", "A", 1.0)],
                                 "date string, city string, pm10 double")
    assert [tuple(r) for r in m.city_series(wide, "A", "pm10").collect()] == [
        ("2024-01-01", 1.0, 1.0), ("2024-01-02", 2.0, 2.0)]
    assert [r.value for r in m.city_series(wide, "A", "so2").collect()] == [None, None]


def test_archive_binds_fields_by_header(spark):
    # made-up archive files: same readings with P1/P2 swapped, one with CRLF and a thermometer file
    files = spark.createDataFrame([
        (1, "u1", 200, "sensor_id;timestamp;P1;P2\n7;2024-01-01T00:00:01;1.5;2.5\n", None, _ts(2024, 1, 2)),
        (2, "u2", 200, "sensor_id;timestamp;P2;P1\r\n7;2024-01-01T00:00:01;2.5;1.5\r\n\r\n", None, _ts(2024, 1, 2)),
        (3, "u3", 200, "sensor_id;timestamp;temperature\n8;2024-01-01T00:00:02;-3\n", None, _ts(2024, 1, 2)),
        (4, "u4", 200, "sensor_id;timestamp;P1;P2\n9;2024-01-01T00:00:03;;4\n", None, _ts(2024, 1, 2)),
    ], "file_id long, url string, status int, body string, error string, fetched_at timestamp")
    got = {r.url: (r.sensor_id, r.p1, r.p2) for r in archive.read_sensor_archive(files).collect()}
    assert got == {"u1": (7, 1.5, 2.5), "u2": (7, 1.5, 2.5), "u3": (8, None, None), "u4": (9, None, 4.0)}
    stacked = archive.union_by_name(files)
    assert stacked.columns == ["url", "sensor_id", "timestamp", "P1", "P2", "temperature"]


def test_latest_fetch_wins(spark):
    files = spark.createDataFrame([
        (1, "u", 404, None, "not found", _ts(2024, 1, 2)),
        (2, "u", 200, "sensor_id;timestamp\n1;2024-01-01T00:00:00\n", None, _ts(2024, 1, 3)),
        (3, "v", 200, "sensor_id;timestamp\n1;2024-01-01T00:00:00\n", None, _ts(2024, 1, 2)),
        (4, "v", 404, None, "gone", _ts(2024, 1, 3)),
        (4, "v", 404, None, "gone", _ts(2024, 1, 3)),
    ], "file_id long, url string, status int, body string, error string, fetched_at timestamp")
    assert [r.url for r in archive.failed_fetches(files).collect()] == ["v"]
    assert [r.url for r in archive.read_sensor_archive(files).collect()] == ["u"]


def test_manifest_covers_each_day_and_reversed_is_empty(spark):
    keys = spark.createDataFrame([("sds011_sensor_1",)], "sensor_key string")
    urls = [r.url for r in archive.archive_manifest(keys, "2024-01-01", "2024-01-02").orderBy("day").collect()]
    assert urls == ["https://archive.airdata.example/2024-01-01/2024-01-01_sds011_sensor_1.csv",
                    "https://archive.airdata.example/2024-01-02/2024-01-02_sds011_sensor_1.csv"]
    assert archive.archive_manifest(keys, "2024-01-03", "2024-01-01").count() == 0


def test_slice_bounds(spark):
    raw = _raw(spark, [_row("Krakow", 1, _ts(2024, 1, 2, 0, 0, 0)), _row("Krakow", 1, _ts(2024, 1, 2, 0, 0, 1)),
                       _row("Kraków", 1, _ts(2024, 1, 1, 12))])
    day = t.Slice("PL", "Krakow", "2024-01-01", "2024-01-02")
    midnight = t.Slice("PL", "Krakow", "2024-01-01", "2024-01-02", "midnight")
    assert t.scan_slice(raw, day).count() == 2
    assert t.scan_slice(raw, midnight).count() == 1


def _table(spark, rows):
    folder = job_dir(spark, "test")
    name = f"raw_{uuid.uuid4().hex[:8]}"
    t.ensure_table(spark, name, RAW_SCHEMA, f"{folder}/raw")
    t.import_rows(spark, _raw(spark, rows), name, RAW_SCHEMA, "timestamp")
    return name, folder


def _rows(spark, name):
    return sorted((r.city, r.sensor_id, r.timestamp, r.p1) for r in t.table_rows(spark, name, RAW_SCHEMA).collect())


def test_reload_empties_days_without_rows_and_keeps_other_slices(spark):
    old = [_row("Krakow", 1, _ts(2024, 1, 1, 5)), _row("Krakow", 1, _ts(2024, 1, 2, 5)),
           _row("Krakow", 1, _ts(2024, 1, 3, 5)), _row("Warszawa", 2, _ts(2024, 1, 1, 5)),
           _row("Warszawa", 2, _ts(2024, 1, 1, 5))]
    name, folder = _table(spark, old)
    sl = t.Slice("PL", "Krakow", "2024-01-01", "2024-01-02")
    incoming = _raw(spark, [_row("Krakow", 1, _ts(2024, 1, 1, 6), p1=9.0), _row("Krakow", 1, _ts(2024, 1, 5), p1=8.0)])
    report = t.replace_slice(spark, incoming, name, RAW_SCHEMA, sl, f"{folder}/r1")
    assert (report.deleted, report.added, report.rejected) == (2, 1, 1)
    after = _rows(spark, name)
    assert [r for r in after if r[0] == "Krakow"] == [
        ("Krakow", 1, dt.datetime(2024, 1, 1, 6), 9.0), ("Krakow", 1, dt.datetime(2024, 1, 3, 5), 1.0)]
    assert len([r for r in after if r[0] == "Warszawa"]) == 2
    again = t.replace_slice(spark, incoming, name, RAW_SCHEMA, sl, f"{folder}/r2")
    assert _rows(spark, name) == after and again.deleted == 1


def test_delete_slice_of_nothing_changes_nothing(spark):
    name, _ = _table(spark, [_row("Krakow", 1, _ts(2024, 1, 1, 5))])
    before = _rows(spark, name)
    assert t.delete_slice(spark, name, RAW_SCHEMA, t.Slice("PL", "Gdansk", "2024-01-01", "2024-01-02")) == 0
    assert _rows(spark, name) == before


def test_append_binds_by_name_and_narrows(spark):
    name, _ = _table(spark, [_row("Krakow", 1, _ts(2024, 1, 1, 5))])
    extra = _raw(spark, [_row("Krakow", 1, _ts(2024, 1, 1, 5), p1=1.0)]).select(
        F.col("p2").cast("double"), F.col("p1").cast("double"), "timestamp", F.col("lon").cast("double"),
        F.col("lat").cast("double"), "location", "sensor_type", "sensor_id", "city", "country_id")
    t.append_rows(spark, extra, name, RAW_SCHEMA)
    rows = t.table_rows(spark, name, RAW_SCHEMA)
    assert rows.schema == RAW_SCHEMA
    assert rows.count() == 2 and rows.distinct().count() == 1


def test_load_counts_without_writing(spark):
    existing = _raw(spark, [_row("Krakow", 1, _ts(2024, 1, 1, 5)), _row("Krakow", 1, _ts(2024, 1, 1, 5))])
    incoming = _raw(spark, [_row("Krakow", 1, _ts(2024, 1, 2, 5)), _row("Krakow", 1, _ts(2024, 1, 9))])
    r = t.load_counts(existing, incoming, t.Slice("PL", "Krakow", "2024-01-01", "2024-01-02")).first()
    assert (r.deleted, r.added, r.rejected) == (2, 1, 1)


def test_filters_are_exact(spark):
    # made-up snapshot entries covering country case, value type case and the box corner
    entries = spark.createDataFrame([
        (1, "50.0", "19.8", "PL", 0, 0, "P1"), (2, "50.12", "20.1", "pl", 0, 0, "P1"),
        (3, "50.05", "19.9", "PL", 0, 0, "p1"), (-4, "50.05", "19.9", "PL", 0, 0, "P1"),
        (5, None, "19.9", "PL", 0, 0, "P1"), (6, "50.05", "19.9", "PL", 1, 0, "P1")],
        "report_id long, latitude string, longitude string, country string, exact_location int, indoor int, "
        "value_type string")
    typed = s.cast_numeric(entries, ("latitude", "longitude"))
    boxed = s.filter_bbox(typed, 50.0, 50.12, 19.8, 20.1)
    assert sorted(r.report_id for r in boxed.collect()) == [-4, 1, 2, 3, 6]
    kept = s.filter_sensors(boxed, "PL", "P1", True)
    assert [r.report_id for r in kept.collect()] == [1]
    assert sorted(r.report_id for r in s.filter_sensors(boxed, "PL", "P1", False).collect()) == [-4, 1]


def test_discovery_fails_on_text_that_is_not_a_number(spark):
    from tessera.plans.sensors import RegionConfig, discover
    from tessera.schemas import SNAPSHOT_SCHEMA

    # made-up report inside the default box whose value uses a decimal comma
    report = (1, None, "2024-02-29 00:00:00", (1, "50.05", "19.9", "", "PL", 0, 0), (5, "A", ("SDS011", "x")),
              [(1, "12,5", "P1")])
    with pytest.raises(Exception, match="not a number"):
        discover(spark.createDataFrame([report], SNAPSHOT_SCHEMA), RegionConfig()).collect()
    fine = (1, None, "2024-02-29 00:00:00", (1, "50.05", "19.9", "", "PL", 0, 0), (5, "A", ("SDS011", "x")),
            [(1, "12.5", "P1")])
    assert [r.sensor_key for r in discover(spark.createDataFrame([fine], SNAPSHOT_SCHEMA), RegionConfig()).collect()] \
        == ["sds011_sensor_5"]


def test_one_pass_wide_means_equal_mean_then_pivot(spark):
    calendar = spark.createDataFrame([
        ("pm10", "2024-01-01", "A", 1.0), ("pm10", "2024-01-01", "A", 3.0), ("o3", "2024-01-01", "A", None),
        ("o3", "2024-01-02", "A", float("nan")), ("no2", None, "A", 5.0), (None, "2024-01-01", "A", 7.0),
        ("pm10", "2024-01-02", "B", 4.0), ("pm10", "2024-01-02", None, 9.0)],
        "parameter string, date string, city string, value double")
    two_pass = m.daily_pivot(m.daily_mean(calendar))
    one_pass = m.wide_means(calendar, "date")
    assert one_pass.columns == two_pass.columns == ["date", "city", "pm10"]
    assert sorted(map(tuple, one_pass.collect())) == sorted(map(tuple, two_pass.collect())) == [
        ("2024-01-01", "A", 2.0), ("2024-01-02", "B", 4.0)]


def _one_report(spark):
    from tessera.schemas import SNAPSHOT_SCHEMA

    report = (1, None, "2024-02-29 00:00:00", (1, "50.05", "19.9", "", "PL", 0, 0), (5, "SDS011", ("SDS011", "x")),
              [(1, "12.5", "P1")])
    return spark.createDataFrame([report], SNAPSHOT_SCHEMA)


def _fetch_log(spark, rows):
    return spark.createDataFrame(rows, "file_id long, url string, status int, body string, error string, "
                                       "fetched_at timestamp")


def test_load_skips_missing_files_but_stops_on_other_failures(spark):
    from tessera.plans.sensors import FetchFailed, NoFilesLoaded, RegionConfig, archive_readings

    url = "https://archive.airdata.example/2024-01-01/2024-01-01_sds011_sensor_5.csv"
    body = "sensor_id;timestamp;P1;P2\n5;2024-01-01T10:00:00;1.0;2.0\n"
    ok = _fetch_log(spark, [(1, url, 200, body, None, _ts(2024, 1, 2))])
    readings = archive_readings(_one_report(spark), ok, RegionConfig())
    assert [(r.country_id, r.city, r.p1) for r in readings.collect()] == [("PL", "Krakow", 1.0)]
    missing = _fetch_log(spark, [(1, url, 404, None, "not found", _ts(2024, 1, 2))])
    with pytest.raises(NoFilesLoaded):
        archive_readings(_one_report(spark), missing, RegionConfig())
    broken = _fetch_log(spark, [(1, url, 500, None, "server error", _ts(2024, 1, 2))])
    with pytest.raises(FetchFailed):
        archive_readings(_one_report(spark), broken, RegionConfig())


def test_replacement_writes_its_report(spark):
    name, folder = _table(spark, [_row("Krakow", 1, _ts(2024, 1, 1, 5))])
    sl = t.Slice("PL", "Krakow", "2024-01-01", "2024-01-01")
    t.replace_slice(spark, _raw(spark, [_row("Krakow", 1, _ts(2024, 1, 1, 7))]), name, RAW_SCHEMA, sl, f"{folder}/r")
    r = spark.read.parquet(f"{folder}/r/report").first()
    assert (r.table, r.slices, r.deleted, r.added, r.rejected) == (name, "PL/Krakow 2024-01-01..2024-01-01", 1, 1, 0)


def test_region_run_without_files_writes_nothing(spark, data_root):
    import os

    from tessera.plans.sensors import NoFilesLoaded, RegionConfig, sensor_region_run

    before = {t.name for t in spark.catalog.listTables()}
    empty_box = RegionConfig(lat_min=0.0, lat_max=0.1, lon_min=0.0, lon_max=0.1)
    with pytest.raises(NoFilesLoaded):
        sensor_region_run(spark, os.path.join(data_root, "sf0.001"), empty_box)
    assert {t.name for t in spark.catalog.listTables()} == before


def test_boxes_of_any_size_have_few_cells(spark):
    boxes = [(1, "W", "World", -90.0, 90.0, -180.0, 180.0), (2, "PL", "Street", 50.0001, 50.0009, 19.9999, 20.0001),
             (3, "PL", "Point", 50.0, 50.0, 20.0, 20.0), (4, "PL", "Turned", 51.0, 50.0, 19.0, 20.0), (5, "AU", "South", -38.5, -37.5, 144.5, 145.5)]
    areas = spark.createDataFrame(boxes, "area_id int, country_id string, city string, lat_min double, lat_max double, lon_min double, lon_max double")
    assert max(r["count"] for r in s.area_cells(areas).groupBy("area_id").count().collect()) <= 4
    at = [(50.0005, 20.0), (50.0, 20.0), (-90.0, 180.0), (90.0, -180.0), (-37.5, 144.5), (50.0009, 20.0001), (0.0, 0.0), (None, 20.0)]
    points = spark.createDataFrame(at, "lat double, lon double")
    got = {(r.lat, r.lon, r.area_id) for r in s.in_area_boxes(points, areas, "lat", "lon").collect()}
    assert got == {(lat, lon, box[0]) for lat, lon in at if lat is not None for box in boxes
                   if box[3] <= lat <= box[4] and box[5] <= lon <= box[6]}
