"""Raw documents to packed training sequences, in five steps.

    spark-submit corpus_pipeline.py <tables> <steps> <output>

Each step reads what the one before wrote into the folder <steps>, so every
step's decisions can be looked at. A run that was stopped goes on after its last
finished step when it is started again with the same folder; use a new folder
for other tables. An empty table of documents goes through all steps.
"""

from __future__ import annotations

import sys
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import contamination, line_quality, packing, repeated_passages, similar_documents
from tessera.llm.tokens import vocabulary_path
from tessera.session import finished_output, job_dir, read_table


def drop_bad(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the line model, learned from the labelled ones, takes for good."""
    return line_quality.keep_good(docs, read_table(spark, sf_dir, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: those that share 80 % of their five-word shingles."""
    return similar_documents.one_of_each(docs, length=5, percent=80)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that stand in an earlier one; those left without a word go."""
    return repeated_passages.remove_repeated(docs).where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return contamination.without_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document's tokens in sequences of 4,096."""
    return packing.pack_documents(docs, vocabulary_path())


STAGES = [
    ("quality classifier", drop_bad),
    ("near-copy join", drop_near_copies),
    ("repeated passages", cut_repeats),
    ("benchmark decontamination", drop_contaminated),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``, writing and rereading Parquet between them.

    Steps that an earlier run finished in ``folder`` are read, not done again.
    Without a folder, all steps are done in a new one.
    """
    folder, docs = folder or job_dir(spark, "corpus"), read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = finished_output(spark, f"{folder}/{number}-*")
        if path is None:
            path = f"{folder}/{number}-{uuid.uuid4().hex[:12]}"
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    session = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    run(session, sys.argv[1], sys.argv[2]).write.parquet(sys.argv[3])
