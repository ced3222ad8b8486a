"""Streaming jobs run to completion over the tables of a folder.

Both run with an available-now trigger: they process everything present,
record their progress below ``root``, and stop. Running them again with the
same ``root`` goes on from there; without one, each run starts afresh.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import tables as t
from tessera.plans.common import log
from tessera.plans.sensors import CITY_HOURLY_MEAN_SQL, archive_readings_sql
from tessera.schemas import HOURLY_SCHEMA, RAW_SCHEMA
from tessera.session import job_dir, read_table
from tessera.streaming import read_parquet_stream
from tessera.streaming.archive_ingest import ArchiveIngest
from tessera.streaming.hourly import HourlyUpdater


def _schema(spark: SparkSession, data_dir: str, name: str):
    return spark.read.parquet(f"{data_dir}/{name}.parquet").schema


def _whole_table(data_dir: str, name: str) -> str:
    """A pattern that streams read all files of, whether the table is one file or a folder of them."""
    return f"{data_dir}/{name}.parque[t]"


def _table_of(folder: str, kind: str) -> str:
    """A table name that a later run with the same folder finds again."""
    return f"{kind}_{hashlib.sha256(folder.encode()).hexdigest()[:12]}"


def stream_archive_ingest(spark: SparkSession, data_dir: str, files_per_trigger: int | None = None,
                          root: str | None = None, table: str | None = None) -> DataFrame:
    """Stream the archive fetch log into the raw table ``table``; returns the table once caught up.

    Without a table, a new one is made for the folder. Failed fetches are
    listed under ``<folder>/failed_fetches``.
    """
    folder = root or job_dir(spark, "stream_archive_ingest")
    if table is None:
        table = _table_of(folder, "raw")
        t.ensure_table(spark, table, RAW_SCHEMA, f"{folder}/raw")
    ingest = ArchiveIngest(spark, f"{folder}/stream", read_table(spark, data_dir, "city_areas"), table)
    source = read_parquet_stream(spark, _whole_table(data_dir, "archive_files"),
                                 _schema(spark, data_dir, "archive_files"), files_per_trigger=files_per_trigger)
    ingest.start(source).awaitTermination()
    ingest.failed_fetches().write.mode("overwrite").parquet(f"{folder}/failed_fetches")
    log.info("archive ingest caught up in %s", folder)
    return t.table_rows(spark, table, RAW_SCHEMA)


def stream_hourly_means(spark: SparkSession, data_dir: str, files_per_trigger: int | None = None,
                          root: str | None = None) -> DataFrame:
    """Stream raw readings into a fresh hourly table; returns the table once caught up."""
    folder = root or job_dir(spark, "stream_hourly_means")
    table = _table_of(folder, "hourly")
    t.ensure_table(spark, table, HOURLY_SCHEMA, f"{folder}/hourly")
    updater = HourlyUpdater(spark, table, f"{folder}/stream")
    source = read_parquet_stream(spark, _whole_table(data_dir, "raw_readings"),
                                 _schema(spark, data_dir, "raw_readings"), files_per_trigger=files_per_trigger)
    updater.start(source).awaitTermination()
    return t.table_rows(spark, table, HOURLY_SCHEMA)


# ---------------------------------------------------------------- reference SQL (DuckDB)
# What each streaming job holds once it has caught up, stated as batch SQL.

_LATEST_OK_SQL = ("SELECT * FROM archive_files WHERE status = 200 QUALIFY row_number() OVER "
                  "(PARTITION BY url ORDER BY fetched_at DESC, file_id DESC) = 1")


def _area_sql(field: str) -> str:
    return (f"(SELECT a.{field} FROM city_areas a WHERE r.lat BETWEEN a.lat_min AND a.lat_max "
            f"AND r.lon BETWEEN a.lon_min AND a.lon_max ORDER BY a.area_id LIMIT 1)")


STREAM_ARCHIVE_INGEST_SQL = f"""
SELECT {_area_sql('country_id')} AS country_id, {_area_sql('city')} AS city, sensor_id, sensor_type, location,
  CAST(lat AS FLOAT) AS lat, CAST(lon AS FLOAT) AS lon, timestamp, CAST(p1 AS FLOAT) AS p1, CAST(p2 AS FLOAT) AS p2
FROM ({archive_readings_sql(_LATEST_OK_SQL)}) r"""
STREAM_HOURLY_MEANS_SQL = CITY_HOURLY_MEAN_SQL
