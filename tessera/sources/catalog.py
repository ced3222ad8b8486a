"""Catalog snapshots: table listings with owners, and grant listings."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Column names of SHOW TABLES / SHOW DATABASES output and their snapshot names.
INVENTORY_ALIASES = {
    "database": "table_schema",
    "namespace": "table_schema",
    "tableName": "table_name",
    "isTemporary": "is_temporary",
}


def normalize_inventory(tables: DataFrame) -> DataFrame:
    """Accept ``SHOW TABLES`` output as well as an information-schema style snapshot."""
    out = tables
    for src, dst in INVENTORY_ALIASES.items():
        if src in out.columns and dst not in out.columns:
            out = out.withColumnRenamed(src, dst)
    if "is_temporary" not in out.columns:
        out = out.withColumn("is_temporary", F.lit(False))
    return out


def listed_tables(tables: DataFrame) -> DataFrame:
    """Tables of the listing without temporary views."""
    return normalize_inventory(tables).where(~F.col("is_temporary"))


def list_schemas(tables: DataFrame) -> DataFrame:
    """Schemas holding at least one listed table."""
    return listed_tables(tables).select("table_schema").distinct()


def _in_schemas(df: DataFrame, schemas: Iterable[str] | None) -> DataFrame:
    if schemas is None:
        return df
    chosen = list(schemas)
    if not chosen:
        return df.where(F.lit(False))
    return df.where(F.col("table_schema").isin(chosen))


def list_tables(tables: DataFrame, schemas: Iterable[str] | None = None) -> DataFrame:
    """Tables of all schemas, or of the chosen ones; an empty choice gives no rows."""
    return _in_schemas(listed_tables(tables), schemas).select("table_schema", "table_name")


def scan_table_metadata(tables: DataFrame, schemas: Iterable[str] | None = None) -> DataFrame:
    """Schema, table and owner of the listed tables of the chosen schemas."""
    return _in_schemas(listed_tables(tables), schemas).select("table_schema", "table_name", "table_owner")
