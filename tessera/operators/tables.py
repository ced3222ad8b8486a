"""Raw and hourly reading tables, partitioned by country, city and UTC day.

A slice is one country, one city and a range of whole UTC days. Because a
slice is a set of partitions, replacing it never rewrites other data:

1. new rows are staged once (so a recomputed source cannot change them),
2. partitions that get new rows are overwritten dynamically,
3. days of the slice that held rows but got none are emptied.

Any number of slices are replaced together. They are a table too, which the
rows are joined with, so plans don't grow with the number of slices.

Each step is idempotent, so a rerun after a stop gives the same table.
Rows outside the slice are never written to it; they are counted and kept
in a quarantine folder.
"""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions import as_date, utc_day, utc_instant
from tessera.operators.sensors import conform_to_schema
from tessera.session import checkpoint

PARTITION_COLUMNS = ("country_id", "city", "day")


@dataclasses.dataclass(frozen=True)
class Slice:
    """One country and city over the UTC days ``begin`` to ``end``.

    ``end_mode='day'`` covers the whole end day, ``[begin, end + 1 day)``;
    ``'midnight'`` stops at ``end 00:00:00`` inclusive (for reads only).
    """

    country_id: str
    city: str
    begin: dt.date
    end: dt.date
    end_mode: str = "day"

    def __post_init__(self):
        object.__setattr__(self, "begin", as_date(self.begin))
        object.__setattr__(self, "end", as_date(self.end))
        if self.end_mode not in ("day", "midnight"):
            raise ValueError(f"end_mode must be 'day' or 'midnight', not {self.end_mode!r}")

    @property
    def days(self) -> list[dt.date]:
        n = (self.end - self.begin).days
        return [self.begin + dt.timedelta(days=i) for i in range(n + 1)] if n >= 0 else []

    def time_condition(self, time_col: str = "timestamp") -> Column:
        ts = F.col(time_col)
        lower = ts >= utc_instant(self.begin)
        if self.end_mode == "day":
            return lower & (ts < utc_instant(self.end + dt.timedelta(days=1)))
        return lower & (ts <= utc_instant(self.end))

    def condition(self, time_col: str = "timestamp", columns: list[str] | None = None) -> Column:
        """Rows of the slice; adds a ``day`` predicate for partition pruning when present."""
        cond = (F.col("country_id") == self.country_id) & (F.col("city") == self.city) & self.time_condition(time_col)
        if columns is not None and "day" in columns:
            cond = cond & F.col("day").between(F.lit(self.begin), F.lit(self.end))
        return cond


@dataclasses.dataclass
class LoadReport:
    """Rows a slice replacement removed, added and rejected."""

    deleted: int
    added: int
    rejected: int


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def ensure_table(spark: SparkSession, name: str, schema: T.StructType, location: str | None = None) -> None:
    """Create the table when missing: Parquet, partitioned by country, city and day.

    Without a location its files lie with those of its database.

    The table overwrites partitions dynamically, so an overwrite only
    replaces the partitions its rows fall in.
    """
    cols = T.StructType([*schema.fields, T.StructField("day", T.DateType())])
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({_ddl(cols)}) USING parquet "
        f"PARTITIONED BY ({', '.join(PARTITION_COLUMNS)}) {f'LOCATION {_sql_text(location)}' if location else ''} "
        "OPTIONS (partitionOverwriteMode 'dynamic')"
    )


def table_rows(spark: SparkSession, name: str, schema: T.StructType) -> DataFrame:
    """The table's rows with the columns of ``schema`` in its order (no ``day``)."""
    return spark.table(name).select(*[f.name for f in schema.fields])


def with_day(df: DataFrame, time_col: str) -> DataFrame:
    return df.withColumn("day", utc_day(time_col))


def _ordered_for_insert(spark: SparkSession, df: DataFrame, table: str, schema: T.StructType) -> DataFrame:
    """Rows conformed to the table's types and put in its own column order (partition columns last)."""
    target = spark.table(table).schema
    conformed = conform_to_schema(df, T.StructType([*schema.fields, T.StructField("day", T.DateType())]))
    return conformed.select(*[F.col(f.name).cast(f.dataType) for f in target.fields])


def import_rows(spark: SparkSession, df: DataFrame, table: str, schema: T.StructType, time_col: str) -> None:
    """Append rows to a table, partitioned by their UTC day.

    The rebalance hint lets adaptive execution split a hot partition (one
    city holding much of the data) over several tasks and files.
    """
    rows = _ordered_for_insert(spark, with_day(df, time_col), table, schema)
    rows.hint("rebalance", *PARTITION_COLUMNS).write.insertInto(table)


def append_rows(spark: SparkSession, df: DataFrame, table: str, schema: T.StructType,
                time_col: str = "timestamp") -> None:
    """Append rows by the table's own column names and order, narrowing types to the table's."""
    import_rows(spark, df, table, schema, time_col)


def overwrite_partitions(spark: SparkSession, df: DataFrame, table: str, schema: T.StructType) -> None:
    """Replace exactly the partitions the rows of ``df`` (which carry ``day``) fall in."""
    rows = _ordered_for_insert(spark, df, table, schema)
    rows.hint("rebalance", *PARTITION_COLUMNS).write.insertInto(table, overwrite=True)


def scan_slice(df: DataFrame, sl: Slice, time_col: str = "timestamp") -> DataFrame:
    """Rows of one slice; on a partitioned table only the slice's partitions are read."""
    return df.where(sl.condition(time_col, df.columns))


def empty_partitions(spark: SparkSession, table: str, schema: T.StructType, partitions: list[tuple]) -> None:
    """Remove the rows of ``(country_id, city, day)`` partitions.

    Partitions of a table that Spark manages are dropped with their files in
    one statement. Elsewhere files would stay behind, so nothing is written
    over each partition.
    """
    specs = [f"PARTITION (country_id = {_sql_text(country)}, city = {_sql_text(city)}, day = DATE'{day.isoformat()}')"
             for country, city, day in sorted(partitions)]
    if not specs:
        return
    if spark.catalog.getTable(table).tableType == "MANAGED":
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {', '.join(specs)}")
        return
    empty = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`"
                      for f in schema.fields if f.name not in PARTITION_COLUMNS)
    for spec in specs:
        spark.sql(f"INSERT OVERWRITE TABLE {table} {spec} SELECT {empty} WHERE false")


def slice_table(spark: SparkSession, slices: list[Slice]) -> DataFrame:
    """Slices as rows: ``country_id, city, begin, end``."""
    return spark.createDataFrame([(sl.country_id, sl.city, sl.begin, sl.end) for sl in slices],
                                 "country_id string, city string, begin date, end date")


def slice_days(slices: DataFrame) -> DataFrame:
    """Each ``country_id, city, day`` that lies in one of ``slices``, once."""
    return slices.where("begin <= end").select(
        "country_id", "city", F.explode(F.sequence("begin", "end")).alias("day")).distinct()


def rows_in_slices(rows: DataFrame, slices: DataFrame) -> DataFrame:
    """The rows, with their ``day``, that lie in one of ``slices``; on a partitioned table only the slices' days are read."""
    first, last = slices.where("begin <= end").agg(F.min("begin"), F.max("end")).first()
    return rows.where(F.col("day").between(F.lit(first), F.lit(last))).join(
        slice_days(slices), list(PARTITION_COLUMNS), "left_semi")


def replace_slices(spark: SparkSession, incoming: DataFrame, table: str, schema: T.StructType,
                   slices: DataFrame, staging: str, time_col: str = "timestamp") -> LoadReport:
    """Replace the slices of a table with the incoming rows that fall inside them.

    ``slices`` are rows of ``country_id, city, begin, end``. Incoming rows
    outside every slice, or without a time, are rejected and kept under
    ``<staging>/rejected``. Returns the counts removed, added and rejected;
    ``<staging>/slices`` holds the rows deleted and added for each slice.
    """
    key = list(PARTITION_COLUMNS)
    days = checkpoint(slice_days(slices))
    held = checkpoint(rows_in_slices(spark.table(table), slices).groupBy(*key).agg(F.count("*").alias("deleted")))

    with_day(conform_to_schema(incoming, schema), time_col).join(days.withColumn("_inside", F.lit(True)), key, "left") \
        .write.mode("overwrite").parquet(f"{staging}/incoming")
    staged = spark.read.parquet(f"{staging}/incoming")
    accepted = staged.where("_inside").drop("_inside")
    rejected = staged.where("_inside is null").drop("_inside")
    rejected.write.mode("overwrite").parquet(f"{staging}/rejected")

    added = accepted.groupBy(*key).agg(F.count("*").alias("added"))
    changed = checkpoint(held.join(added, key, "full"))
    overwrite_partitions(spark, accepted, table, schema)
    empty_partitions(spark, table, schema, [tuple(row) for row in changed.where("added is null").select(*key).collect()])

    count = lambda name: F.coalesce(F.sum(name), F.lit(0)).alias(name)
    inside = (F.col("s.country_id") == F.col("c.country_id")) & (F.col("s.city") == F.col("c.city")) & \
        F.col("c.day").between(F.col("s.begin"), F.col("s.end"))
    slices.alias("s").join(changed.alias("c"), inside, "left").groupBy("s.country_id", "s.city", "s.begin", "s.end").agg(
        count("deleted"), count("added")).write.mode("overwrite").parquet(f"{staging}/slices")
    total = changed.agg(count("deleted"), count("added")).first()
    return LoadReport(total["deleted"], total["added"], rejected.count())


def write_report(spark: SparkSession, report: LoadReport, table: str, slices: list[Slice], path: str) -> None:
    """Record a replacement's counts as a one-row table: which table and slices, rows deleted, added, rejected."""
    described = "; ".join(f"{sl.country_id}/{sl.city} {sl.begin}..{sl.end}" for sl in slices)
    spark.createDataFrame(
        [(table, described, report.deleted, report.added, report.rejected)],
        "table string, slices string, deleted bigint, added bigint, rejected bigint",
    ).write.mode("overwrite").parquet(path)


def replace_slice(spark: SparkSession, incoming: DataFrame, table: str, schema: T.StructType, sl: Slice,
                  staging: str, time_col: str = "timestamp") -> LoadReport:
    """Replace one slice; see :func:`replace_slices`. The counts are also written to ``<staging>/report``."""
    report = replace_slices(spark, incoming, table, schema, slice_table(spark, [sl]), staging, time_col)
    write_report(spark, report, table, [sl], f"{staging}/report")
    return report


def delete_slice(spark: SparkSession, table: str, schema: T.StructType, sl: Slice) -> int:
    """Remove one slice (every partition of its days that holds rows); returns the rows removed."""
    existing = spark.table(table)
    time_col = "timestamp" if "timestamp" in existing.columns else "datetime"
    held = existing.where(sl.condition(time_col, existing.columns)).groupBy("day").agg(
        F.count(F.lit(1)).alias("n")).collect()
    empty_partitions(spark, table, schema, [(sl.country_id, sl.city, r["day"]) for r in held])
    return sum(r["n"] for r in held)


def load_counts(existing: DataFrame, incoming: DataFrame, sl: Slice, time_col: str = "timestamp") -> DataFrame:
    """One row: rows a reload of the slice would delete, add, and reject; no write.

    Both inputs are tagged and counted in a single aggregation.
    """
    old = existing.where(sl.condition(time_col, existing.columns)).select(F.lit("deleted").alias("k"))
    new = incoming.select(F.when(sl.condition(time_col), F.lit("added")).otherwise(F.lit("rejected")).alias("k"))
    both = old.unionByName(new)
    return both.agg(*[F.count(F.when(F.col("k") == k, 1)).cast("bigint").alias(k)
                      for k in ("deleted", "added", "rejected")])
