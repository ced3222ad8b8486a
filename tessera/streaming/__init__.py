"""Incremental jobs on Structured Streaming.

* :mod:`tessera.streaming.archive_ingest` appends parsed archive files to
  the raw store as fetches land, restartable from its checkpoint.
* :mod:`tessera.streaming.hourly` keeps the hourly table current as raw
  readings arrive, late readings included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_parquet_stream(spark: SparkSession, folder: str, schema: T.StructType, pattern: str = "*.parquet",
                        files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``folder`` whose names match ``pattern``, oldest first."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern).option("latestFirst", False)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)
