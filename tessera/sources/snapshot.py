"""The 24-hour sensor network snapshot: one nested row per report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.schemas import SNAPSHOT_SCHEMA


def read_sensor_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read stored snapshot reports against the declared nested schema.

    No inference: a field missing from the files reads as null, and
    repeated reports stay as separate rows.
    """
    return spark.read.schema(SNAPSHOT_SCHEMA).parquet(path)


def parse_sensor_snapshot(responses: DataFrame, body_col: str = "body") -> DataFrame:
    """Parse snapshot bodies (a JSON array of reports) into one row per report."""
    reports = F.from_json(F.col(body_col), T.ArrayType(SNAPSHOT_SCHEMA), {"mode": "FAILFAST"})
    return responses.select(F.inline(reports))


def flatten_snapshot(reports: DataFrame) -> DataFrame:
    """One flat row per entry of each report's value list; empty lists give none."""
    entries = reports.select("*", F.explode("sensordatavalues").alias("v"))
    return entries.select(
        F.col("id").alias("report_id"),
        "sampling_rate",
        "timestamp",
        F.col("location.id").alias("location_id"),
        F.col("location.latitude").alias("latitude"),
        F.col("location.longitude").alias("longitude"),
        F.col("location.altitude").alias("altitude"),
        F.col("location.country").alias("country"),
        F.col("location.exact_location").alias("exact_location"),
        F.col("location.indoor").alias("indoor"),
        F.col("sensor.id").alias("sensor_id"),
        F.col("sensor.pin").alias("pin"),
        F.col("sensor.sensor_type.name").alias("sensor_type_name"),
        F.col("sensor.sensor_type.manufacturer").alias("sensor_type_manufacturer"),
        F.col("v.id").alias("value_id"),
        F.col("v.value").alias("value"),
        F.col("v.value_type").alias("value_type"),
    )
