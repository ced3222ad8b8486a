"""Ingest archive fetches into a raw table as they land.

The table may hold rows of other loads already; they stay. A file that was
fetched again replaces just its own rows, so the ingest remembers which
readings it took from which fetch. Every micro-batch:

* drops fetch rows that an earlier batch has seen, by the log of fetches,
* takes each url's latest successful fetch, if it is newer than the one loaded,
* parses it and stamps each reading with the first area whose box holds it,
* works out what the partitions it changes will hold: their rows, less those
  of fetches that are replaced, plus the new ones; and then overwrites them.

What the partitions will hold is written in full before the table is touched.
A batch that is repeated after a stop goes on from there, so nothing is lost
or doubled. Other loads must not write to the same partitions meanwhile.
"""

from __future__ import annotations

import dataclasses
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions import utc_day
from tessera.operators import tables as t
from tessera.operators.sensors import first_area_by_box
from tessera.schemas import RAW_SCHEMA
from tessera.session import checkpoint, finished_output
from tessera.sources import archive

LOG_SCHEMA = "file_id bigint, url string, status int, error string, fetched_at timestamp, loaded boolean"
FETCH = ("url", "fetched_at", "file_id")


@dataclasses.dataclass
class ArchiveIngest:
    """Streaming ingest of archive fetches into the raw table ``table`` (see :func:`tables.ensure_table`).

    ``root`` keeps the stream's progress. ``areas`` is the area configuration
    (``area_id``, ``country_id``, ``city`` and the box bounds) used to stamp readings.
    """

    spark: SparkSession
    root: str
    areas: DataFrame
    table: str

    def fetch_log(self, before: int | None = None) -> DataFrame:
        """Every fetch seen, and whether its readings were taken; with ``before``, of earlier batches only."""
        log = self._stored("fetches", LOG_SCHEMA)
        return log if before is None else log.where(F.col("batch_id") < before)

    def failed_fetches(self) -> DataFrame:
        """Urls whose latest fetch failed, with the error."""
        return archive.failed_fetches(self.fetch_log())

    def _stored(self, name: str, schema: str) -> DataFrame:
        full = T.StructType([*T._parse_datatype_string(schema).fields, T.StructField("batch_id", T.LongType())])
        try:
            return self.spark.read.schema(full).parquet(f"{self.root}/{name}")
        except AnalysisException:  # nothing written yet
            return self.spark.createDataFrame([], full)

    def _store(self, df: DataFrame, name: str, batch_id: int) -> None:
        """Write a batch's rows in place of those of an earlier attempt at the same batch."""
        df.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(f"{self.root}/{name}")

    def _write_batch(self, batch: DataFrame, batch_id: int) -> None:
        plan = finished_output(self.spark, f"{self.root}/planned/{batch_id}-*")
        if plan is None:
            plan = f"{self.root}/planned/{batch_id}-{uuid.uuid4().hex[:12]}"
            self._plan(batch, batch_id, plan)
        planned = self.spark.read.parquet(plan)
        t.overwrite_partitions(self.spark, planned.where("kept").drop("kept"), self.table, RAW_SCHEMA)
        key = list(t.PARTITION_COLUMNS)
        emptied = planned.groupBy(*key).agg(F.max("kept").alias("kept")).where("not kept").select(*key)
        t.empty_partitions(self.spark, self.table, RAW_SCHEMA, [tuple(row) for row in emptied.collect()])

    def _plan(self, batch: DataFrame, batch_id: int, path: str) -> None:
        """Write the rows that the changed partitions will hold, and one row with ``kept`` false for each partition."""
        seen = self.fetch_log(before=batch_id)
        narrow = checkpoint(batch.select("file_id", "url", "status", "error", "fetched_at", F.col("body").isNotNull().alias("filled"))
                            .distinct().join(seen.select("file_id"), "file_id", "left_anti"))
        order = F.struct("fetched_at", "file_id")
        latest = narrow.where("status = 200 and filled").groupBy("url").agg(F.max(order).alias("new"))
        held = seen.where("loaded").groupBy("url").agg(F.max(order).alias("old"))
        fetches = checkpoint(latest.join(held, "url", "left").where("old is null or new > old"))
        taken = fetches.select("url", "new.*")
        self._store(narrow.join(taken.withColumn("loaded", F.lit(True)), list(FETCH), "left").select(
            "file_id", "url", "status", "error", "fetched_at", F.coalesce("loaded", F.lit(False)).alias("loaded")), "fetches", batch_id)

        files = batch.join(taken, list(FETCH), "left_semi").dropDuplicates(["file_id"])
        readings = first_area_by_box(archive.parse_archive_files(files, keep=("fetched_at", "file_id")), self.areas)
        shaped = readings.select(*FETCH, *[F.col(f.name).cast(f.dataType) for f in RAW_SCHEMA.fields]).withColumn("day", utc_day("timestamp"))
        self._store(shaped, "readings", batch_id)

        kind = f"url string, fetched_at timestamp, file_id bigint, {', '.join(f'{f.name} {f.dataType.simpleString()}' for f in RAW_SCHEMA.fields)}, day date"
        stored = self._stored("readings", kind)
        columns = [*RAW_SCHEMA.fieldNames(), "day"]
        new = stored.where(F.col("batch_id") == batch_id).select(*columns)
        replaced = fetches.where("old is not null").select("url", "old.*")
        old = stored.where(F.col("batch_id") < batch_id).join(replaced, list(FETCH), "left_semi").select(*columns)
        changed = checkpoint(new.union(old).select(*t.PARTITION_COLUMNS).distinct())
        same = None
        existing = self.spark.table(self.table).select(*columns)
        for name in t.PARTITION_COLUMNS:
            match = existing[name].eqNullSafe(changed[name])
            same = match if same is None else same & match
        rows = existing.join(changed, same, "left_semi").exceptAll(old).unionAll(new).withColumn("kept", F.lit(True))
        rows.unionByName(changed.withColumn("kept", F.lit(False)), allowMissingColumns=True).write.parquet(path)

    def start(self, fetches: DataFrame, available_now: bool = True):
        """Start the stream over ``fetches`` (a streaming DataFrame of the fetch log)."""
        writer = fetches.writeStream.foreachBatch(self._write_batch).option("checkpointLocation", f"{self.root}/checkpoint")
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start()
