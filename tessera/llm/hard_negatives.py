"""Hard negatives: vectors of another label that score almost as high as an anchor's positives.

Scores are worked out several at a time. The components of a few candidates are
made non-negative by a bias and written side by side into one wide whole number,
each in a field wide enough for a whole inner product. Multiplying an anchor's
components with these numbers, once each, and adding up gives all of the
candidates' products in their fields; taking off the biases leaves exact scores.
A double holds 53 bits exactly, so products of packed rows run at full speed.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.vectors import TILE_ROWS, Best, first_ranks, matrix, meet_all, norms, whole_scores, whole_vectors
from tessera.session import checkpoint

#: Bits of a whole number that a double holds exactly.
DOUBLE_BITS = 53
#: Candidates packed into one number where sums are too wide for a double.
WIDE_FIELDS = 4


def packed_scores(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """The exact inner product of each anchor with each candidate, all whole numbers."""
    a_low, c_low, length = int(anchors.min(initial=0)), int(candidates.min(initial=0)), anchors.shape[1]
    a, c = anchors - a_low, candidates - c_low
    # No sum of products exceeds the product of the lengths.
    width = ceil(norms(a).max(initial=1) * norms(c).max(initial=1) * (1 + 1e-9) + 1).bit_length()
    kind, fields = (float, DOUBLE_BITS // width) if width <= DOUBLE_BITS else (object, WIDE_FIELDS)
    whole = np.int64 if kind is float else object
    c = np.concatenate([c, np.zeros((-len(c) % fields, length), c.dtype)]).reshape(-1, fields, length).astype(whole)
    places = np.array([1 << (width * field) for field in range(fields)], whole)
    packed = (c * places[None, :, None]).sum(axis=1)
    products = (a.astype(kind) @ packed.astype(kind).T).astype(whole)
    mask = (1 << width) - 1
    scores = np.stack([(products >> (width * field)) & mask for field in range(fields)], axis=2)
    scores = scores.reshape(len(a), -1)[:, : len(candidates)]
    bias = a_low * candidates.astype(whole).sum(axis=1)
    return whole_scores(scores + (c_low * a.astype(whole).sum(axis=1))[:, None] + bias[None, :])


def _column(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return batch.column(name).to_numpy(zero_copy_only=False)


def _scored(block: pa.RecordBatch, slices: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Tiles of anchors with each batch of candidates: first anchor, scores, same label or not, ids."""
    ids, labels, rows = _column(block, "vec_id"), _column(block, "label"), matrix(block)
    for batch in slices:
        found = matrix(batch)
        for at in range(0, len(ids), TILE_ROWS):
            tile = slice(at, at + TILE_ROWS)
            same = labels[tile, None] == _column(batch, "label")
            other = ids[tile, None] != _column(batch, "vec_id")
            yield at, packed_scores(rows[tile], found), same & other, ~same, _column(batch, "vec_id")


def nearest_positives(anchors: DataFrame, vectors: DataFrame, most: int) -> DataFrame:
    """``anchor_id, rank, vec_id, score``: each anchor's ``most`` best other vectors of its own label."""

    def search(block: pa.RecordBatch, slices: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, best = _column(block, "vec_id"), Best(block.num_rows, most)
        for at, scores, positive, _, found in _scored(block, slices):
            place, row = np.nonzero(positive & (scores >= best.floor[at : at + TILE_ROWS, None]))
            best.add(place + at, scores[place, row], found[row])
        yield pa.RecordBatch.from_arrays([pa.array(ids[best.place]), pa.array(best.id), pa.array(best.score)],
                                         ["anchor_id", "vec_id", "score"])

    return first_ranks(meet_all(anchors, vectors, search, "anchor_id long, vec_id long, score long"), most, "anchor_id")


def near_negatives(anchors: DataFrame, vectors: DataFrame, positives: int, most: int, percent: int) -> DataFrame:
    """``anchor_id, positive, vec_id, score, rank``: the best vectors of other labels for each of an anchor's positives.

    ``anchors`` hold ``positive_scores``, the best one first. A negative scores
    no more than its positive, and at least ``percent`` % of it.
    """

    def search(block: pa.RecordBatch, slices: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = _column(block, "vec_id")
        # Positives that an anchor lacks count as -1: like any score below 0, it leaves no room for negatives.
        high = np.full((len(ids), positives), -1, np.int64)
        for row, scores in zip(high, block.column("positive_scores").to_pylist()):
            row[: len(scores)] = scores
        low = -(-high * percent // 100)
        best = [Best(len(ids), most) for _ in range(positives)]
        for at, scores, _, negative, found in _scored(block, slices):
            tile = slice(at, at + TILE_ROWS)
            for number, hits in enumerate(best):
                floor = np.maximum(low[tile, number], hits.floor[tile])
                place, row = np.nonzero(negative & (scores <= high[tile, number, None]) & (scores >= floor[:, None]))
                hits.add(place + at, scores[place, row], found[row])
        for number, hits in enumerate(best):
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[hits.place]), pa.array(np.full(len(hits.id), number + 1, np.int32)), pa.array(hits.id),
                 pa.array(hits.score)], ["anchor_id", "positive", "vec_id", "score"])

    hits = meet_all(anchors, vectors, search, "anchor_id long, positive int, vec_id long, score long")
    return first_ranks(hits, most, "anchor_id", "positive")


def mine_negatives(embeddings: DataFrame, every: int = 100, positives: int = 5, negatives: int = 5, percent: int = 80,
                   scale: int = 256) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Anchors are the vectors whose id is divisible by ``every``. Each anchor's
    best ``positives`` other vectors of the same label get the best
    ``negatives`` vectors of other labels that score no more than the positive
    and at least ``percent`` % of it. Components are compared on a grid of
    1 / ``scale``; ties go to smaller ids. A positive below 0, or without such
    negatives, has no rows. Vectors without an id, a label or whole finite
    components take no part.
    """
    vectors = checkpoint(whole_vectors(embeddings, scale, "label"))
    anchors = vectors.where(F.col("vec_id") % every == 0)
    near = checkpoint(nearest_positives(anchors, vectors, positives))
    windows = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "score"))), lambda hit: hit["score"]).alias("positive_scores"))
    found = near_negatives(anchors.join(windows, "vec_id"), vectors, positives, negatives, percent)
    of = near.select("anchor_id", F.col("rank").alias("positive"), F.col("vec_id").alias("positive_id"),
                     F.col("score").alias("positive_score"))
    return found.join(of, ["anchor_id", "positive"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
