"""Vector search and hard negatives against plain loops over small tables with odd rows."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tessera.llm import vectors
from tessera.llm.hard_negatives import mine_negatives, packed_scores
from tessera.llm.vector_search import search_embeddings, segment_statistics

SCHEMA = "vec_id int, embedding array<float>, label int, query_id string, score int, block int"


@pytest.fixture(scope="module")
def table() -> list[tuple]:
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(4, 12))
    rows = [(i, (centres[i % 4] + rng.normal(size=12) * 0.6).tolist(), i % 4) for i in range(300)]
    rows += [(1000 + i, rows[0][1], i % 2) for i in range(30)]  # equal vectors: ties
    rows += [(2000, [1.0, -2.0], 1), (2020, [], 1), (2040, None, 1), (2060, [math.nan] * 12, 1), (2100, [None, 1.0], 0),
             (2200, [math.inf, 1.0], 0), (None, [1.0] * 12, 0), (2300, [3.0] * 12, None), (40, rows[40][1], 0), (2400, [0.0] * 12, 2)]
    return rows


@pytest.fixture(scope="module")
def embeddings(spark, table):
    return spark.createDataFrame([(*row, "x", 1, 2) for row in table], SCHEMA).repartition(5)


def whole(table, scale: int, labelled: bool) -> dict[int, tuple[np.ndarray, int]]:
    out = {}
    for doc, vector, label in table:
        fine = vector is not None and all(x is not None and math.isfinite(x) for x in vector)
        if doc is not None and fine and (label is not None or not labelled):
            steps = [math.floor(scale * float(np.float32(x))) for x in vector]
            out.setdefault(doc, (np.array(steps + [0] * (12 - len(steps))), label))
    return out


def ranked(rows: dict, anchor: int) -> list[tuple[int, int]]:
    """Negated score and id of all other rows, the best first."""
    return sorted((-int(rows[anchor][0] @ vector), other) for other, (vector, _) in rows.items() if other != anchor)


@pytest.mark.parametrize("most", [1, 20, 1000])
def test_search_finds_the_best_of_all_rows(embeddings, table, most, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK_ROWS", 7)  # several blocks even here
    rows = whole(table, 64, labelled=False)
    expected = [(query, rank + 1, other, -score) for query in rows if query % 20 == 0
                for rank, (score, other) in enumerate(ranked(rows, query)[:most])]
    assert sorted(map(tuple, search_embeddings(embeddings, most=most).collect())) == sorted(expected)


def test_hard_negatives_follow_their_positives(embeddings, table, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK_ROWS", 3)
    rows = whole(table, 256, labelled=True)
    expected = []
    for anchor in (a for a in rows if a % 10 == 0):
        order = ranked(rows, anchor)
        own = [(-s, other) for s, other in order if rows[other][1] == rows[anchor][1]][:5]
        for positive, other in own:
            close = [(-s, o) for s, o in order if rows[o][1] != rows[anchor][1] and 80 * positive <= -100 * s <= 100 * positive]
            expected += [(anchor, other, rank + 1, o, positive, s) for rank, (s, o) in enumerate(close[:5])]
    assert expected and sorted(map(tuple, mine_negatives(embeddings, every=10).collect())) == sorted(expected)


def test_empty_tables_give_no_rows(embeddings):
    assert search_embeddings(embeddings.limit(0)).count() == mine_negatives(embeddings.limit(0)).count() == 0


@pytest.mark.parametrize("largest", [1, 9, 300, 1 << 20, 1 << 29])
def test_packed_products_are_exact(largest):
    rng = np.random.default_rng(largest)
    anchors, candidates = rng.integers(-largest, largest + 1, (6, 11)), rng.integers(-largest, largest + 1, (13, 11))
    exact = anchors.astype(object) @ candidates.astype(object).T
    assert (packed_scores(anchors, candidates) == exact).all()


@pytest.mark.parametrize("segments", [1, 2, 5, 40])
def test_segment_statistics_bound_inner_products(segments):
    rows = np.random.default_rng(segments).normal(size=(50, 33)) + 0.3
    bound = segment_statistics(rows, segments) @ segment_statistics(rows, segments).T
    assert (bound >= rows @ rows.T - 1e-3).all()
