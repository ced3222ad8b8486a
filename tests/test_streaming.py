"""Streaming jobs give the same final rows whether they run once or stop and restart."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq

from tessera.operators import sensors as s
from tessera.operators import tables as t
from tessera.plans.streams import STREAM_ARCHIVE_INGEST_SQL
from tessera.schemas import HOURLY_SCHEMA, RAW_SCHEMA
from tessera.session import job_dir, unique_table_name
from tessera.streaming import read_parquet_stream
from tessera.streaming.archive_ingest import ArchiveIngest
from tessera.streaming.hourly import HourlyUpdater
from tests.compare import diff, duck, duck_rows, spark_rows


def _split(path: str, parts: int) -> list[str]:
    """Write the rows of one Parquet file as ``parts`` files in a new folder; returns their paths."""
    table = pq.read_table(path)
    folder = tempfile.mkdtemp(prefix="run-src-", dir="/tmp")
    step = -(-table.num_rows // parts)
    out = []
    for i in range(parts):
        p = os.path.join(folder, f"part-{i:03d}.parquet.pending")
        pq.write_table(table.slice(i * step, step), p)
        out.append(p)
    return out


def _land(paths):
    for p in paths:
        os.rename(p, p[: -len(".pending")])


LOG = "file_id bigint, url string, status int, error string, fetched_at timestamp, body string"


def _file(sensor: int, *readings: tuple[str, int]) -> str:
    """A made-up archive file."""
    return "\n".join(["sensor_id;sensor_type;location;lat;lon;timestamp;P1;P2",
                      *(f"{sensor};SDS011;1;50.05;19.9;{at};{value};1" for at, value in readings), ""])


def test_refetched_files_replace_their_own_rows_only(spark, data_root):
    root, table = job_dir(spark, "test_ingest"), unique_table_name("raw_ingest")
    t.ensure_table(spark, table, RAW_SCHEMA, f"{root}/raw")
    areas = spark.read.parquet(os.path.join(data_root, "sf0.001", "city_areas.parquet"))
    at = lambda day, hour=0: dt.datetime(2024, 1, day, hour)
    reading = lambda sensor, day, value: ("PL", "Krakow", sensor, "SDS011", 1, 50.05, 19.9, at(day, 5), float(value), 1.0)
    held = [reading(1, 1, 10), reading(77, 1, 3), reading(77, 4, 3)]  # the first equals a reading of the file
    t.append_rows(spark, spark.createDataFrame(held, RAW_SCHEMA), table, RAW_SCHEMA)

    first = [(1, "a", 200, None, at(5), _file(1, ("2024-01-01T05:00:00", 10), ("2024-01-02T05:00:00", 11))),
             (1, "a", 200, None, at(5), _file(1, ("2024-01-01T05:00:00", 10), ("2024-01-02T05:00:00", 11))),
             (2, "b", 404, "missing", at(5), None), (3, "c", 200, None, at(5), _file(3, ("2024-01-01T05:00:00", 30)))]
    second = [first[0], (4, "a", 200, None, at(6), _file(1, ("2024-01-01T05:00:00", 12))), (5, "a", 200, None, at(4), _file(1, ("2024-01-03T05:00:00", 9))),
              (6, "b", 200, None, at(6), _file(2, ("2024-01-01T05:00:00", 20))), (7, "c", 404, "gone", at(7), None)]
    ingest = ArchiveIngest(spark, f"{root}/stream", areas, table)
    rows = lambda: sorted((r.sensor_id, r.timestamp.day, r.p1) for r in t.table_rows(spark, table, RAW_SCHEMA).collect())
    for _ in range(2):  # a repeated batch changes nothing
        ingest._write_batch(spark.createDataFrame(first, LOG), 0)
        assert rows() == [(1, 1, 10.0), (1, 1, 10.0), (1, 2, 11.0), (3, 1, 30.0), (77, 1, 3.0), (77, 4, 3.0)]
    for _ in range(2):
        ingest._write_batch(spark.createDataFrame(second, LOG), 1)
        assert rows() == [(1, 1, 10.0), (1, 1, 12.0), (2, 1, 20.0), (3, 1, 30.0), (77, 1, 3.0), (77, 4, 3.0)]
    assert [(r.url, r.error) for r in ingest.failed_fetches().collect()] == [("c", "gone")]


def test_archive_ingest_restart_gives_same_rows(spark, data_root):
    data = os.path.join(data_root, "sf0.001")
    areas = spark.read.parquet(f"{data}/city_areas.parquet")
    schema = spark.read.parquet(f"{data}/archive_files.parquet").schema
    parts, root, table = _split(f"{data}/archive_files.parquet", 3), job_dir(spark, "test_restart"), unique_table_name("raw_restart")
    t.ensure_table(spark, table, RAW_SCHEMA, f"{root}/raw")
    for landed in (parts[:1], parts[1:]):
        _land(landed)
        source = read_parquet_stream(spark, os.path.dirname(parts[0]), schema, files_per_trigger=1)
        ArchiveIngest(spark, f"{root}/stream", areas, table).start(source).awaitTermination()
    want = duck_rows(duck(data), STREAM_ARCHIVE_INGEST_SQL)
    assert want and not diff(spark_rows(t.table_rows(spark, table, RAW_SCHEMA)), want)


def test_hourly_stream_matches_batch_means_with_late_rows(spark, data_root):
    data = os.path.join(data_root, "sf0.001")
    raw = spark.read.parquet(f"{data}/raw_readings.parquet")
    # newest rows first, so later files carry earlier (late) hours
    ordered = pq.read_table(f"{data}/raw_readings.parquet").sort_by([("timestamp", "descending")])
    folder = tempfile.mkdtemp(prefix="run-raw-", dir="/tmp")
    chunk = -(-ordered.num_rows // 3)
    for i in range(3):
        pq.write_table(ordered.slice(i * chunk, chunk), os.path.join(folder, f"part-{i}.parquet"))
    table = unique_table_name("hourly_test")
    root = job_dir(spark, "test_hourly_stream")
    t.ensure_table(spark, table, HOURLY_SCHEMA, f"{root}/hourly")
    updater = HourlyUpdater(spark, table, f"{root}/stream")
    updater.start(read_parquet_stream(spark, folder, raw.schema, files_per_trigger=1)).awaitTermination()
    got = spark_rows(t.table_rows(spark, table, HOURLY_SCHEMA))
    want = spark_rows(s.city_hourly_mean(raw))
    assert not diff(got, want)
    last = spark.read.parquet(os.path.join(folder, "part-2.parquet"))
    updater._merge_batch(last, 2)  # the last batch once more, as after a stop
    assert not diff(spark_rows(t.table_rows(spark, table, HOURLY_SCHEMA)), want)
