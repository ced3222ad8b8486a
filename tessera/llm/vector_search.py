"""Exact search for the vectors with the largest inner product, pruned by segment statistics.

A vector is cut into segments, and each segment is told by its mean and its
deviation. Two vectors are at least as far apart as these statistics are:

    |q - x|^2 >= sum over segments of length * ((mean difference)^2 + (deviation difference)^2)

An inner product is (|q|^2 + |x|^2 - |q - x|^2) / 2, so the same statistics give
the most it can be. Few long segments are tried first, then more and shorter
ones; vectors that could still beat the hits found so far are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.vectors import TILE_ROWS, Best, exact_type, first_ranks, matrix, meet_all, norms, whole_scores, whole_vectors
from tessera.session import checkpoint, read_table

#: Segments a vector is cut into, coarse to fine.
RESOLUTIONS = (2, 8)


def segment_statistics(rows: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of each row's segments, weighted so that products of two rows bound their inner product."""
    edges = np.linspace(0, rows.shape[1], segments + 1).astype(int)
    parts = [rows[:, low:high] for low, high in zip(edges, edges[1:]) if low < high]
    columns = [np.sqrt(part.shape[1]) * value for part in parts for value in (part.mean(axis=1), part.std(axis=1))]
    return np.column_stack([np.zeros(len(rows)), *columns]).astype(np.float32)


class Tile:
    """Vectors with their statistics at every resolution."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray):
        self.ids, self.rows, self.norms = ids, rows, norms(rows)
        self.statistics = [segment_statistics(rows.astype(float), segments) for segments in RESOLUTIONS]


def search_tile(asking: Tile, found: Tile, best: Best) -> None:
    """Add to ``best`` what ``found`` holds for each vector of ``asking``."""
    places, rows = np.arange(len(asking.ids)), np.arange(len(found.ids))
    # Room for the rounding of the bounds, which are worked out in single precision.
    floor = best.floor - 1e-4 * asking.norms * found.norms.max() - 1e-3
    for ours, theirs in zip(asking.statistics, found.statistics):
        possible = ours[places] @ theirs[rows].T >= floor[places, None]
        places, rows = places[possible.any(axis=1)], rows[possible.any(axis=0)]
        if not len(places):
            return
    kind = exact_type(asking.norms.max() * found.norms.max())
    scores = asking.rows[places].astype(kind) @ found.rows[rows].astype(kind).T
    floor = best.floor[places]
    if kind is not object and len(rows) > best.most and np.isinf(floor).any():
        # The own row may be among the best, so one more than wanted must reach the floor.
        floor = np.maximum(floor, np.partition(scores, -best.most - 1, axis=1)[:, -best.most - 1])
    place, row = np.nonzero((scores >= floor[:, None]) & (found.ids[rows] != asking.ids[places][:, None]))
    best.add(places[place], whole_scores(scores[place, row]), found.ids[rows[row]])


def _alike() -> Column:
    """Sorts vectors by the sign and size of the means of their halves."""
    mean = lambda part: F.aggregate(part, F.lit(0).cast("bigint"), lambda total, x: total + x)
    half = F.greatest(F.size("vector") / 2, F.lit(1)).cast("int")
    return F.struct(F.signum(mean(F.slice("vector", F.lit(1), half))), mean("vector"))


def nearest(queries: DataFrame, vectors: DataFrame, most: int) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query the ``most`` other vectors with the largest inner product.

    Both tables come from :func:`whole_vectors`. All vectors take part, and
    the scores are exact. Ties go to the smaller id; a query with fewer other
    vectors gets them all.
    """

    def search(block: pa.RecordBatch, slices: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, rows = block.column("vec_id").to_numpy(), matrix(block)
        asking = [Tile(ids[at : at + TILE_ROWS], rows[at : at + TILE_ROWS]) for at in range(0, len(ids), TILE_ROWS)]
        best = [Best(len(tile.ids), most) for tile in asking]
        for batch in slices:
            found = Tile(batch.column("vec_id").to_numpy(), matrix(batch))
            for tile, hits in zip(asking, best):
                search_tile(tile, found, hits)
        for tile, hits in zip(asking, best):
            yield pa.RecordBatch.from_arrays([pa.array(tile.ids[hits.place]), pa.array(hits.id), pa.array(hits.score)],
                                             ["query_id", "vec_id", "score"])

    hits = meet_all(queries, vectors, search, "query_id long, vec_id long, score long", _alike())
    return first_ranks(hits, most, "query_id").select("query_id", "rank", "vec_id", "score")


def search_embeddings(embeddings: DataFrame, every: int = 20, most: int = 20, scale: int = 64) -> DataFrame:
    """Neighbours of every ``every``-th vector, by id, among all others; components are compared on a grid of 1 / ``scale``.

    Rows without an id or a whole finite vector take no part; an empty table gives no rows.
    """
    vectors = checkpoint(whole_vectors(embeddings, scale))
    return nearest(vectors.where(F.col("vec_id") % every == 0), vectors, most)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every 20th embedding."""
    return search_embeddings(read_table(spark, data_dir, "embeddings"))
