"""Scheduled loads: download the archive files of all areas and bring existing tables up to date, run after run.

A run keeps what it did in its own folder: the responses of the archive, the
files it skipped, the cities that loaded nothing, readings that lie outside the
period, and the rows deleted and added for each city. A run that was stopped is
started again with the same folder; it goes on with the responses it has.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import as_date
from tessera.operators import tables as t
from tessera.plans.sensors import SensorTables, area_sensor_keys, rollup
from tessera.schemas import RAW_SCHEMA
from tessera.session import checkpoint, finished_output
from tessera.sources import archive
from tessera.sources.fetch import fetch_urls

#: Takes requests with a ``url`` and returns ``url, status, body, error`` for each.
Fetch = Callable[[DataFrame], DataFrame]


def stored_responses(requests: DataFrame, fetch: Fetch, folder: str) -> DataFrame:
    """The response to each distinct url, downloaded once and kept in ``folder``.

    Task retries may ask for a url again, but later steps and later attempts
    of the run read what was stored.
    """
    spark = requests.sparkSession
    path = finished_output(spark, f"{folder}/responses-*")
    if path is None:
        path = f"{folder}/responses-{uuid.uuid4().hex[:12]}"
        fetch(requests.select("url").distinct()).write.parquet(path)
    return spark.read.parquet(path)


def load_areas(spark: SparkSession, areas: DataFrame, reports: DataFrame, tables: SensorTables, begin: str, end: str,
               fetch: Fetch = fetch_urls, value_type: str = "P1", positive_id: bool = True,
               base_url: str = archive.ARCHIVE_BASE_URL) -> DataFrame:
    """Load the days ``begin`` to ``end`` of every city of ``areas`` into the raw and the hourly table of ``tables``.

    The sensors of a city are those that ``reports`` place in one of its
    boxes. Each of their daily files is requested; files without a 200 and a
    body are skipped. A city's days are replaced in both tables if any of its
    files loads, else they stay as they were. All other partitions of the
    tables keep their files. Returns ``country_id, city, begin, end, deleted,
    added`` of the raw table for each city that loaded.
    """
    folder, period = tables.folder, [F.lit(as_date(begin)).alias("begin"), F.lit(as_date(end)).alias("end")]
    boxes = areas.withColumnsRenamed({"country_id": "area_country", "city": "area_city"})
    keys = area_sensor_keys(reports, boxes, value_type, positive_id).select("country_id", "city", "sensor_key").distinct()
    requests = checkpoint(archive.archive_manifest(keys, begin, end, base_url))
    answered = requests.join(stored_responses(requests, fetch, folder), "url", "left")
    loads = F.coalesce((F.col("status") == 200) & F.col("body").isNotNull(), F.lit(False))
    answered.where(~loads).select("country_id", "city", F.replace("url", F.lit(f"{base_url}/"), F.lit("")).alias("path"), "status") \
        .write.mode("overwrite").parquet(f"{folder}/skipped")
    loaded = answered.where(loads)
    slices = checkpoint(loaded.select("country_id", "city", *period).distinct())
    areas.select("country_id", "city").distinct().join(slices, ["country_id", "city"], "left_anti") \
        .write.mode("overwrite").parquet(f"{folder}/cities_without_files")
    readings = archive.parse_archive_files(loaded, keep=("country_id", "city"))
    t.replace_slices(spark, readings, tables.raw, RAW_SCHEMA, slices, f"{folder}/raw_load")
    rollup(spark, spark.table(tables.raw), tables, slices)
    return spark.read.parquet(f"{folder}/raw_load/slices")
