"""Removing passages that already stand in an earlier document.

A passage is a window of 50 consecutive words. Every window of every document
gets a Rabin-Karp hash, and Spark counts in which documents each occurs; a
word goes if it lies in any window that also stands in a document with a
smaller id, so overlapping windows merge into the longest repeated stretches.

Most windows occur once, and few of their hashes need to travel. Each window
has an anchor: the smallest hash of the ten-word phrases inside it. Equal
windows have equal anchors, and neighbouring windows mostly share one, so a
first, small count of anchors by document finds those that stand in two or
more documents; only windows under such an anchor are counted one by one.

Two different windows are taken for equal if their 64-bit hashes collide. With
n counted windows about n^2 / 3.7e19 pairs are expected to.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.text import byte_texts, covered, free_name, in_batches, rolling_hashes, sliding_min, word_hashes
from tessera.session import job_dir, read_table

WINDOW_WORDS = 50
ANCHOR_WORDS = 10

_WORD_ENDS = bytes(0x20 if b in b"\t\n\v\f\r" else b for b in range(256))


def _hashed(words: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray]:
    """The anchor and the hash of every window of a text."""
    hashes, phrase = word_hashes(words), min(ANCHOR_WORDS, window)
    anchors = sliding_min(rolling_hashes(hashes, phrase), window - phrase + 1)
    return anchors.view(np.int64), rolling_hashes(hashes, window).view(np.int64)


def document_anchors(docs: DataFrame, window: int) -> DataFrame:
    """``doc_id, anchor`` for each distinct anchor of each document's windows."""

    def anchored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            schema = pa.schema([batch.schema.field("doc_id"), ("anchor", pa.int64())])
            yield from in_batches(((doc, anchor) for doc, text in zip(batch.column("doc_id").to_pylist(), byte_texts(batch))
                                   for anchor in np.unique(_hashed(text.split(), window)[0]).tolist()), schema, size=20_000)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").where("doc_id is not null").mapInArrow(anchored, f"doc_id {kind}, anchor long")


def anchored_windows(docs: DataFrame, window: int, shared: str, earlier: str) -> DataFrame:
    """``doc_id, window, later`` for the distinct windows of each row under an anchor listed in column ``shared``.

    ``later`` tells whether the anchor is also in ``earlier``, the anchors that
    an earlier document has too. Rows with null in ``shared`` give nothing.
    """

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch.column(shared).is_valid())
            schema = pa.schema([batch.schema.field("doc_id"), ("window", pa.int64()), ("later", pa.bool_())])
            columns = (batch.column(name) for name in ("doc_id", shared, earlier))
            for text, doc, wanted, before in zip(byte_texts(batch), *columns):
                anchors, windows = _hashed(text.split(), window)
                found, first = np.unique(windows, return_index=True)
                listed = np.isin(anchors[first], wanted.values.to_numpy())
                later = np.isin(anchors[first][listed], before.values.to_numpy())
                if len(later):
                    yield pa.RecordBatch.from_arrays([pa.array([doc.as_py()] * len(later), schema[0].type),
                                                      pa.array(found[listed]), pa.array(later)], schema=schema)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(placed, f"doc_id {kind}, window long, later boolean")


def repeated_windows(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``doc_id, windows``: hashes of the windows that also stand in a document with a smaller id.

    ``docs`` is joined by id with all its columns and rows. A caller that joins
    the result back in the same way has its texts shuffled once, not twice:
    Spark sees that both joins need the same exchange.
    """
    spark, folder = docs.sparkSession, job_dir(docs.sparkSession, "anchors")
    document_anchors(docs, window).write.parquet(folder)
    anchors = spark.read.parquet(folder)
    shared = (anchors.groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
              .where("low < high").select("anchor", "low"))
    key, *names = (free_name(docs, name) for name in ("anchored_doc", "anchors", "earlier"))
    wanted = anchors.join(shared, "anchor").groupBy(F.col("doc_id").alias(key)).agg(
        F.collect_set("anchor").alias(names[0]),
        F.collect_set(F.when(F.col("low") < F.col("doc_id"), F.col("anchor"))).alias(names[1]))
    placed = anchored_windows(docs.join(wanted, F.col("doc_id") == F.col(key), "left"), window, *names)
    first = placed.groupBy("window").agg(F.min("doc_id").alias("first_doc"))
    return (placed.where("later").select("doc_id", "window").join(first, "window").where("doc_id > first_doc")
            .groupBy("doc_id").agg(F.collect_set("window").alias("windows")))


def removed_words(words: list[bytes], windows: np.ndarray, window: int) -> np.ndarray:
    """Which words lie in a window whose hash is among ``windows``."""
    own = rolling_hashes(word_hashes(words), window).view(np.int64)
    return covered(np.flatnonzero(np.isin(own, windows)), window, len(words))


def without_removed(text: bytes, gone: np.ndarray) -> bytes:
    """``text`` without the words marked in ``gone``; the white space after a removed word goes with it."""
    plain = np.frombuffer(b" " + text.translate(_WORD_ENDS), np.uint8) != 0x20
    starts = np.flatnonzero(plain[1:] & ~plain[:-1])
    keep = np.ones(len(text), np.int64)
    edges = np.append(starts, len(text))
    keep[: starts[0]] = 1
    keep[starts[0] :] = np.repeat(~gone, np.diff(edges))
    return np.frombuffer(text, np.uint8)[keep.astype(bool)].tobytes()


def _with_windows(docs: DataFrame, window: int, name: str) -> DataFrame:
    """``docs`` with the hashes of each row's repeated windows as column ``name``."""
    key = free_name(docs, "found_doc")
    found = repeated_windows(docs, window).select(F.col("doc_id").alias(key), F.col("windows").alias(name))
    return docs.join(found, F.col("doc_id") == F.col(key), "left").drop(key)


def removal_digest(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_sha256`` for each row of ``docs``.

    The digest is that of the kept words with single spaces between them. Null
    and empty texts have no words. Rows without an id lose nothing and take
    nothing from others; rows that share an id never count as each other's
    earlier copy.
    """

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            schema = pa.schema([batch.schema.field("doc_id"), ("n_words", pa.int64()), ("n_removed", pa.int64()),
                                ("kept_sha256", pa.string())])
            yield from in_batches(rows(batch), schema)

    def rows(batch: pa.RecordBatch) -> Iterator[tuple]:
        for doc, text, windows in zip(batch.column("doc_id").to_pylist(), byte_texts(batch), batch.column("windows")):
            words, n_removed = text.split(), 0
            n_words = len(words)
            if windows.is_valid:
                gone = removed_words(words, windows.values.to_numpy(), window)
                n_removed = int(gone.sum())
                words = [word for word, out in zip(words, gone.tolist()) if not out]
            yield doc, n_words, n_removed, hashlib.sha256(b" ".join(words)).hexdigest()

    kind = docs.schema["doc_id"].dataType.simpleString()
    return _with_windows(docs.select("doc_id", "text"), window, "windows").mapInArrow(
        digested, f"doc_id {kind}, n_words long, n_removed long, kept_sha256 string")


def remove_repeated(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``; all other columns stay as they are.

    Line breaks and spacing between kept words stay. Documents that consist of
    repeated passages only stay as rows with an empty text.
    """
    columns, found = docs.columns, free_name(docs, "windows")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, windows in zip(batch.column("text").cast(pa.binary()), batch.column(found)):
                value = text.as_py()
                if value and windows.is_valid:
                    gone = removed_words(value.split(), windows.values.to_numpy(), window)
                    value = without_removed(value, gone) if gone.any() else value
                texts.append(value)
            at = batch.schema.get_field_index("text")
            field = batch.schema.field(at)
            yield batch.set_column(at, field, pa.array(texts, pa.binary()).cast(field.type)).select(columns)

    return _with_windows(docs, window, found).mapInArrow(cut, docs.schema)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once passages of earlier documents are gone."""
    return removal_digest(read_table(spark, data_dir, "documents"))
