"""Keep the hourly table current as raw readings stream in.

Means can't be merged, but sums and counts can. Beside the hourly table lies a
store of the sums and counts behind each of its means. A micro-batch adds its
own to those of the hours it touches, however late its readings are, so the
stream itself keeps no state. Only days with new readings are read and written
in the store, and only their ``(country, city, day)`` partitions in the table.

What the days will hold is written in full before the store is touched.
A batch that is repeated after a stop goes on from there and adds nothing twice.
"""

from __future__ import annotations

import dataclasses
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import hour_bucket, utc_day, without_nan
from tessera.operators import tables as t
from tessera.operators.sensors import MEAN_COLUMNS
from tessera.schemas import HOURLY_SCHEMA
from tessera.session import checkpoint, finished_output

GROUP_KEYS = ("country_id", "city", "sensor_id", "datetime")
TOTALS = [f"{name}_{kind}" for name in MEAN_COLUMNS for kind in ("sum", "count")]
STORE_SCHEMA = ", ".join(["sensor_id int", "datetime timestamp", *(f"{name} double" for name in TOTALS),
                          "country_id string", "city string", "fresh boolean", "day date"])


def hourly_totals(raw: DataFrame) -> DataFrame:
    """Sums and counts of each reading column per country, city, sensor and UTC hour; rows without these have no hour."""
    rows = raw.select("country_id", "city", "sensor_id", hour_bucket("timestamp").alias("datetime"), *MEAN_COLUMNS)
    value = lambda name: without_nan(name).cast("double")
    return rows.dropna(subset=list(GROUP_KEYS)).groupBy(*GROUP_KEYS).agg(
        *[total for name in MEAN_COLUMNS for total in (
            F.coalesce(F.sum(value(name)), F.lit(0.0)).alias(f"{name}_sum"), F.count(value(name)).cast("double").alias(f"{name}_count"))])


def means_of(totals: DataFrame) -> DataFrame:
    """Hourly-table rows, with their ``day``, from sums and counts."""
    mean = lambda name: F.try_divide(F.col(f"{name}_sum"), F.col(f"{name}_count"))
    return totals.select("country_id", "city", "datetime", "sensor_id", mean("location").cast("int").alias("location"),
                         *[mean(name).cast("float").alias(name) for name in ("lat", "lon", "p1", "p2")], "day")


@dataclasses.dataclass
class HourlyUpdater:
    """Streams raw readings into the hourly table ``table`` (see :func:`tables.ensure_table`); ``root`` keeps progress and sums."""

    spark: SparkSession
    table: str
    root: str

    def stored_totals(self) -> DataFrame:
        try:
            return self.spark.read.schema(STORE_SCHEMA).parquet(f"{self.root}/totals")
        except AnalysisException:  # nothing written yet
            return self.spark.createDataFrame([], STORE_SCHEMA)

    def _merge_batch(self, batch: DataFrame, batch_id: int) -> None:
        plan = finished_output(self.spark, f"{self.root}/planned/{batch_id}-*")
        if plan is None:
            plan = f"{self.root}/planned/{batch_id}-{uuid.uuid4().hex[:12]}"
            added = checkpoint(hourly_totals(batch).withColumns({"fresh": F.lit(True), "day": utc_day("datetime")}))
            # A plain range of days prunes the store's folders before the join.
            first, last = added.agg(F.min("day"), F.max("day")).first()
            held = self.stored_totals().withColumn("fresh", F.lit(False)).where(
                F.col("day").between(F.lit(first), F.lit(last))).join(added.select("day").distinct(), "day", "left_semi")
            held.unionByName(added).groupBy(*GROUP_KEYS, "day").agg(
                *[F.sum(name).alias(name) for name in TOTALS], F.max("fresh").alias("fresh")).write.parquet(plan)
        merged, key = self.spark.read.parquet(plan), list(t.PARTITION_COLUMNS)
        merged.hint("rebalance", "day").write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy("day").parquet(f"{self.root}/totals")
        touched = merged.where("fresh").select(*key).distinct()
        t.overwrite_partitions(self.spark, means_of(merged.join(touched, key, "left_semi")), self.table, HOURLY_SCHEMA)

    def start(self, raw_stream: DataFrame, available_now: bool = True):
        """Start the stream over raw readings in any order."""
        writer = raw_stream.writeStream.foreachBatch(self._merge_batch).option("checkpointLocation", f"{self.root}/checkpoint")
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start()
