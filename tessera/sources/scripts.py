"""Script corpora: one row per script with its whole text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_scripts(scripts: DataFrame) -> DataFrame:
    """Script id and whole text of a script table."""
    return scripts.select("script_id", "text")


def read_script_files(spark: SparkSession, path: str) -> DataFrame:
    """Load script files as one row each, keyed by file path, text whole."""
    return (
        spark.read.text(path, wholetext=True)
        .select(F.col("_metadata.file_path").alias("script_id"), F.col("value").alias("text"))
    )
