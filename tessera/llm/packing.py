"""Packing tokenized documents into sequences of a fixed length, with a certificate.

Each document becomes its token ids and an end mark. Documents longer than a
sequence are cut; all others stay whole. Pieces are packed by best-fit
decreasing inside partitions. For each partition a lower bound on the number
of sequences is worked out from dual-feasible functions: functions ``f`` with
``sum f(x_i) <= 1`` for any items that fit one sequence together, so that
``sum f`` over all pieces can't exceed the number of sequences. A partition
that meets its bound is done. The others keep their full sequences and pool
the pieces of the rest with other such partitions, and pack those again.

Only (id, length) rows take part in the packing; texts and tokens never move.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.text import byte_texts, in_batches
from tessera.llm.tokens import vocabulary_path, word_tokenizer
from tessera.session import checkpoint, read_table

SEQUENCE_TOKENS = 4096
END_OF_TEXT = 1
#: Pieces that one packing task holds: a few MB, and enough for the waste per task to vanish.
PIECES_PER_TASK = 50_000
#: A sequence's number holds the round above these bits, and the task and the place in it below.
ROUND_BITS = 48

_PIECES = pa.schema([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row for each piece of each document: ``doc_id, piece, start, length, ids_crc32``.

    An empty or null text still has its end mark, so it is one piece of one
    token. Ids stay with the text; the checksum lets a later writer prove
    that it cut the same tokens.
    """
    end, step = END_OF_TEXT.to_bytes(4, "little"), 4 * capacity

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_tokenizer(tokenizer_path)
        for batch in batches:
            schema = pa.schema([batch.schema.field("doc_id"), *_PIECES])
            rows = (
                (doc, k, at // 4, len(ids[at : at + step]) // 4, zlib.crc32(ids[at : at + step]))
                for doc, ids in zip(
                    batch.column("doc_id").to_pylist(), (encode(text) + end for text in byte_texts(batch))
                )
                for k, at in enumerate(range(0, len(ids), step))
            )
            yield from in_batches(rows, schema)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        pieces, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long"
    )


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin number and offset of each piece; longest first, each into the fullest bin with room.

    Bins are looked up by their free space, of which there are at most
    ``capacity`` values, so a task's time doesn't depend on how many bins are open.
    """
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    by_space: dict[int, list[int]] = {}
    spaces: list[int] = []
    opened = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        at = bisect_left(spaces, length)
        if at == len(spaces):
            number, space, opened = opened, capacity, opened + 1
        else:
            space = spaces[at]
            number = by_space[space].pop()
            if not by_space[space]:
                del by_space[space], spaces[at]
        bins[i], offsets[i] = number, capacity - space
        if space > length:
            if space - length not in by_space:
                by_space[space - length] = []
                insort(spaces, space - length)
            by_space[space - length].append(number)
    return bins, offsets


def least_bins(lengths: np.ndarray, capacity: int, times: np.ndarray | None = None) -> int:
    """A number of bins that no packing can go below; ``times`` tells how often each length occurs, once if not given.

    Takes the best of the total length and a family of dual-feasible
    functions: for a limit ``t``, pieces over ``capacity - t`` count as a
    whole bin, pieces under ``t`` as nothing, and others as they are.
    """
    if not len(lengths):
        return 0
    counts = np.zeros(capacity + 1, np.int64)
    np.add.at(counts, lengths, 1 if times is None else times)
    count, total = np.cumsum(counts), np.cumsum(counts * np.arange(capacity + 1))
    limits = np.arange(capacity // 2 + 1)
    whole = count[capacity] - count[capacity - limits]
    kept = total[capacity - limits] - np.where(limits > 0, total[np.maximum(limits - 1, 0)], 0)
    return int(np.max(whole + -(-kept // capacity)))


def least_sequences(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> int:
    """A number of sequences that no packing of all ``pieces`` can go below, from their count by length."""
    counts = pieces.where(F.col("length") <= capacity).groupBy("length").count().collect()
    lengths, times = np.array(counts, np.int64).reshape(-1, 2).T
    return least_bins(lengths, capacity, times)


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, pieces_per_task: int = PIECES_PER_TASK) -> DataFrame:
    """Add ``sequence_id``, ``offset``, ``certified`` and ``least_sequences`` to rows with a ``length`` of 1 to ``capacity``.

    Every row keeps its columns, repeated rows are packed like any others, and
    the places of a sequence are used without gaps from 0. An empty input
    gives an empty result. Each round pools the pieces of partitions that
    missed their bound and deals them out anew. Rounds go on as long as they
    save sequences; a round that saves none is dropped. ``certified`` is true
    for full sequences and those of partitions that met their bound, and
    ``least_sequences`` is the bound for all pieces together. Pieces longer
    than ``capacity`` are refused with an error.
    """
    schema = pieces.schema
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    out = f"{fields}, sequence_id long, offset long, certified boolean"

    def packed(round_no: int):
        def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            from pyspark import TaskContext

            held = [b for b in batches if b.num_rows]
            if not held:
                return
            table = pa.Table.from_batches(held)
            lengths = table.column("length").to_numpy()
            if lengths.max() > capacity:
                raise ValueError(f"a piece of {lengths.max()} tokens doesn't fit a sequence of {capacity}")
            bins, offsets = best_fit_decreasing(lengths, capacity)
            fill = np.bincount(bins, weights=lengths)
            met = len(fill) <= least_bins(lengths, capacity)
            certified = np.full(len(lengths), True) if met else (fill == capacity)[bins]
            first = (round_no << ROUND_BITS) + (TaskContext.get().partitionId() << 26)
            table = table.append_column("sequence_id", pa.array(first + bins))
            table = table.append_column("offset", pa.array(offsets)).append_column("certified", pa.array(certified))
            yield from table.to_batches(max_chunksize=10_000)

        return task

    rest = checkpoint(pieces)
    least = least_sequences(rest, capacity)
    done: list[DataFrame] = []
    # The pieces still to be improved, as the last round placed them, and how many sequences they take.
    placed, used, round_no = None, None, 0
    while True:
        tasks = max(1, -(-rest.count() // pieces_per_task))
        dealt = rest.repartition(tasks, F.xxhash64("length", *_keys(rest), F.lit(round_no)))
        step = checkpoint(dealt.mapInArrow(packed(round_no), out))
        # Each sequence has one piece at its start.
        starts = dict(step.where("offset = 0").groupBy("certified").count().collect())
        if placed is not None and sum(starts.values()) >= used:
            done.append(placed)
            break
        if tasks == 1 or not starts.get(False):
            done.append(step)
            break
        done.append(step.where("certified"))
        placed, used, round_no = step.where("not certified"), starts[False], round_no + 1
        rest = placed.select(*schema.names)
    return reduce(DataFrame.unionByName, done).withColumn("least_sequences", F.lit(least).cast("long"))


def _keys(df: DataFrame) -> list[str]:
    return [name for name in ("doc_id", "piece") if name in df.columns]


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenize ``docs`` and place every piece in a sequence of ``capacity`` tokens."""
    return pack(token_pieces(docs, tokenizer_path, capacity), capacity)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 4,096 tokens: each piece's tokens, checksum, sequence and place."""
    return pack_documents(read_table(spark, data_dir, "documents"), vocabulary_path())
