"""Whole-number vectors, and chosen vectors that meet all others in blocks.

Components are put on a grid of whole numbers, so inner products are exact and
ties are real ties. Chosen vectors are dealt to blocks of bounded size and all
vectors to slices; every block meets every slice in one task, which holds its
block and reads the slice batch by batch. So no task's memory grows with the
table, and the best hits of a task are all that leaves it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Chosen vectors that one task holds, about.
BLOCK_ROWS = 65_536
#: Numpy compares this many chosen vectors with one batch of all vectors at a time.
TILE_ROWS = 1_024


def whole_vectors(table: DataFrame, scale: int, *others: str, column: str = "embedding") -> DataFrame:
    """``vec_id``, ``others`` and ``vector``: each component x as floor(scale * x).

    Rows whose id, vector or other column is null, or whose vector holds a null
    or a number that is not finite, are left out. Shorter vectors end in zeros.
    Of several rows with one id, the first in the order of their values counts.
    """
    bad = F.exists(column, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    steps = F.transform(column, lambda x: F.floor(x.cast("double") * scale))
    usable = table.select(F.col("vec_id").cast("bigint"), *others, column).dropna().where(~bad).select("vec_id", *others, steps.alias("vector"))
    length, largest = usable.agg(F.max(F.size("vector")), F.max(F.array_max(F.transform("vector", F.abs)))).first()
    kind = next(kind for kind, most in (("tinyint", 1 << 7), ("smallint", 1 << 15), ("int", 1 << 31), ("bigint", 1 << 64))
                if (largest or 0) < most)
    padded = F.concat("vector", F.array_repeat(F.lit(0).cast("bigint"), F.lit(length or 0) - F.size("vector")))
    return (usable.select("vec_id", F.struct(*others, padded.cast(f"array<{kind}>").alias("vector")).alias("row"))
            .groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*"))


def matrix(batch: pa.RecordBatch) -> np.ndarray:
    """The vectors of a batch, one a row."""
    column = batch.column("vector")
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.int64)


def norms(rows: np.ndarray) -> np.ndarray:
    return np.sqrt((rows.astype(float) ** 2).sum(axis=1))


def exact_type(largest: float) -> type:
    """The fastest number type that holds whole numbers up to ``largest`` exactly."""
    return np.float32 if largest < 1 << 24 else np.float64 if largest < 1 << 53 else object


def whole_scores(scores: np.ndarray) -> np.ndarray:
    """Scores as 64-bit whole numbers; larger ones become the largest of those."""
    return (np.clip(scores, -(1 << 63), (1 << 63) - 1) if scores.dtype == object else scores).astype(np.int64)


class Best:
    """The ``most`` best hits of each place so far: the highest scores, ties by smaller id."""

    def __init__(self, places: int, most: int):
        self.most = most
        self.floor = np.full(places, -np.inf)  # what a new hit must reach
        self.place = self.score = self.id = np.empty(0, np.int64)

    def add(self, place: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        place, score, ids = (np.concatenate(both) for both in (
            (self.place, place), (self.score, score), (self.id, ids)))
        order = np.lexsort((ids, ~score, place))  # ~x falls as x rises, without overflow
        place = place[order]
        rank = np.arange(len(place)) - np.searchsorted(place, place)
        order, place = order[rank < self.most], place[rank < self.most]
        self.place, self.score, self.id = place, score[order], ids[order]
        full = rank[rank < self.most] == self.most - 1
        self.floor[place[full]] = self.score[full]


def runs(batches: Iterator[pa.RecordBatch], *names: str) -> Iterator[tuple[tuple, Iterator[pa.RecordBatch]]]:
    """Batches cut where one of the whole-number columns ``names`` changes, with the values between."""

    def cut() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            keys = np.stack([batch.column(name).to_numpy(zero_copy_only=False) for name in names])
            edges = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1), batch.num_rows]
            for low, high in zip(edges, edges[1:]):
                if low < high:
                    yield tuple(keys[:, low].tolist()), batch.slice(low, high - low)

    for key, pieces in groupby(cut(), key=lambda piece: piece[0]):
        yield key, (piece for _, piece in pieces)


def meet_all(chosen: DataFrame, everyone: DataFrame, work: Callable, schema: str, order: Column | None = None) -> DataFrame:
    """What ``work(block, slices)`` yields for each block of ``chosen`` and slice of ``everyone``.

    ``block`` is one record batch, ``slices`` an iterator of them. Both tables
    have ``vec_id`` and ``vector``; other columns of ``chosen`` are null in
    ``slices``. ``order`` sorts both within a task, so that neighbours look alike.
    """
    blocks = -(-chosen.count() // BLOCK_ROWS) or 1
    slices = -(-int(chosen.sparkSession.conf.get("spark.sql.shuffle.partitions")) // blocks)
    dealt = lambda parts: F.pmod(F.hash("vec_id"), F.lit(parts))
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    both = chosen.select("*", F.lit(0).alias("chosen"), dealt(blocks).alias("block"), every(slices).alias("slice")).unionByName(
        everyone.select("*", F.lit(1).alias("chosen"), dealt(slices).alias("slice"), every(blocks).alias("block")),
        allowMissingColumns=True)
    task = (F.col("block") * slices + F.col("slice")).cast("int").alias("task")
    others = [name for name in both.columns if name not in ("block", "slice")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: tuple = (None, None)
        for (number, is_slice), pieces in runs(batches, "task", "chosen"):
            if not is_slice:
                held = number, pa.Table.from_batches(pieces).combine_chunks().to_batches()[0]
            elif held[0] == number:
                yield from work(held[1], pieces)

    dealt_out = both.select(task, *others).repartitionById(blocks * slices, F.col("task"))
    return dealt_out.sortWithinPartitions("task", "chosen", *([order] if order is not None else [])).mapInArrow(run, schema)


def first_ranks(hits: DataFrame, most: int, *group: str, item: str = "vec_id") -> DataFrame:
    """The ``most`` best hits of each group with their ``rank`` from 1: the highest score, ties by smaller ``item``."""
    order = Window.partitionBy(*group).orderBy(F.desc("score"), item)
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
