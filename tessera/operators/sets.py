"""Unions of several frames."""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def union_all(spark: SparkSession, frames: Sequence[DataFrame], schema: T.StructType) -> DataFrame:
    """Stack frames by column position, keeping duplicates; no frames give an empty typed frame."""
    if not frames:
        return spark.createDataFrame([], schema)
    cols = [f.name for f in schema.fields]
    shaped = [df.toDF(*cols) for df in frames]
    return functools.reduce(DataFrame.union, shaped).select(
        *[shaped[0][f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def union_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack frames by column name; a column missing from a frame is null there."""
    if not frames:
        raise ValueError("union_by_name needs at least one frame")
    return functools.reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
