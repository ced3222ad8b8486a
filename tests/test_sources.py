"""Fetching with an injected transport, snapshot parsing from JSON, and unions."""

from __future__ import annotations

import json
import os
import tempfile

from pyspark.sql import types as T

from tessera.operators.sets import union_all, union_by_name
from tessera.sources.fetch import fetch_urls
from tessera.sources.snapshot import flatten_snapshot, parse_sensor_snapshot


def _file_transport(folder):
    """Serve urls from files named after the url's last path part; missing files are 404."""

    def get(url):
        path = os.path.join(folder, url.rsplit("/", 1)[-1])
        if not os.path.exists(path):
            return 404, None
        with open(path, encoding="utf-8") as fh:
            return 200, fh.read()

    return get


def test_fetch_urls_keeps_404_rows(spark):
    folder = tempfile.mkdtemp(prefix="run-fetch-", dir="/tmp")
    with open(os.path.join(folder, "a.csv"), "w", encoding="utf-8") as fh:
        fh.write("sensor_id;P1\n1;2.5\n")
    requests = spark.createDataFrame([("https://archive.example/a.csv",), ("https://archive.example/b.csv",)],
                                     "url string")
    got = {r.url: (r.status, r.body, r.error) for r in fetch_urls(requests, _file_transport(folder), 2).collect()}
    assert got == {"https://archive.example/a.csv": (200, "sensor_id;P1\n1;2.5\n", None),
                   "https://archive.example/b.csv": (404, None, "HTTP 404")}


def test_snapshot_from_json_body(spark):
    # made-up snapshot body: two reports, one with an empty value list
    body = json.dumps([
        {"id": 1, "timestamp": "2024-02-29 10:00:00",
         "location": {"id": 5, "latitude": "50.06", "longitude": "19.93", "country": "PL",
                      "exact_location": 0, "indoor": 0},
         "sensor": {"id": 7, "pin": "1", "sensor_type": {"name": "SDS011", "manufacturer": "Nova"}},
         "sensordatavalues": [{"id": 11, "value": "12.5", "value_type": "P1"},
                              {"id": 12, "value": "8.0", "value_type": "P2"}]},
        {"id": 2, "timestamp": "2024-02-29 10:00:00", "location": {"id": 6}, "sensor": {"id": 8},
         "sensordatavalues": []},
    ])
    reports = parse_sensor_snapshot(spark.createDataFrame([(body,)], "body string"))
    assert reports.count() == 2
    flat = flatten_snapshot(reports)
    assert sorted((r.report_id, r.value_type, r.value) for r in flat.collect()) == [(1, "P1", "12.5"), (1, "P2", "8.0")]


def test_unions(spark):
    a = spark.createDataFrame([("s", "t")], "database string, tableName string")
    b = spark.createDataFrame([("s", "t")], "namespace string, tableName string")
    schema = T.StructType([T.StructField("table_schema", T.StringType()), T.StructField("table_name", T.StringType())])
    assert union_all(spark, [a, b], schema).count() == 2
    assert union_all(spark, [], schema).schema == schema
    c = spark.createDataFrame([(1, 2)], "x int, y int")
    d = spark.createDataFrame([(3,)], "y int")
    assert sorted(map(tuple, union_by_name([c, d]).collect()), key=str) == [(1, 2), (None, 3)]


def test_script_files_are_read_whole(spark):
    from tessera.sources.scripts import read_script_files

    folder = tempfile.mkdtemp(prefix="run-scripts-", dir="/tmp")
    texts = {"a.py": "spark.table('x')\n# COMMAND ----------\n" + "y" * 70000, "b.sql": "SELECT 1\n-- note\n"}
    for name, text in texts.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write(text)
    got = {os.path.basename(r.script_id): r.text for r in read_script_files(spark, folder).collect()}
    assert got == texts


def test_show_tables_output_is_accepted(spark):
    from tessera.sources.catalog import list_schemas, list_tables

    listing = spark.createDataFrame([("sales", "t1", False), ("sales", "t2", False), ("", "tmp", True),
                                     ("hr", "t3", False)], "namespace string, tableName string, isTemporary boolean")
    assert sorted(r.table_schema for r in list_schemas(listing).collect()) == ["hr", "sales"]
    assert sorted(tuple(r) for r in list_tables(listing, ["sales"]).collect()) == [("sales", "t1"), ("sales", "t2")]
    assert list_tables(listing, []).count() == 0
