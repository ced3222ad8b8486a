"""Lineage extraction and graph steps on scripts and graphs built here."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tessera.operators import graph
from tessera.operators import lineage as ln

# Block texts and the reads / writes / cached names the scan must find.
BLOCK_CASES = [
    ('spark.table("a").write.saveAsTable("b")', {"a"}, ["b"], []),
    ('spark.table("a").write.saveAsTable("b", mode="append")', {"a"}, [], []),
    ('spark.sql("select * from a")', {'a")'}, [], []),
    ("from os import path", {"os"}, [], []),
    ("FROM (SELECT k FROM a) x", {"a)"}, [], []),
    ("FROM a, b", {"a,"}, [], []),
    ('x.unionByName(spark.table("f(1)"), True)', {"f(1)"}, [], []),
    ("CACHE TABLE a", set(), [], []),
    ("cache table a options (", set(), [], ["a"]),
    ("CACHE LAZY TABLE a OPTIONS ('k' 'v')", set(), [], []),
    ('spark.sql(f"SELECT 1").createOrReplaceTempView(f"v_{x}")', set(), ["v_{x}"], []),
]


def _blocks(spark, texts):
    rows = [("s", i, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "script_id string, block_no int, block string")


def test_block_scan(spark):
    blocks = _blocks(spark, [c[0] for c in BLOCK_CASES])
    reads, writes, cached = {}, {}, {}
    for r in ln.extract_reads(blocks).collect():
        reads.setdefault(r.block_no, set()).add(r.source)
    for r in ln.extract_writes(blocks).collect():
        writes.setdefault(r.block_no, []).append(r.target)
    for r in ln.extract_cached(blocks).collect():
        cached.setdefault(r.block_no, []).append(r.name)
    for i, (_, want_reads, want_writes, want_cached) in enumerate(BLOCK_CASES):
        assert reads.get(i, set()) == want_reads, BLOCK_CASES[i][0]
        assert writes.get(i, []) == want_writes, BLOCK_CASES[i][0]
        assert cached.get(i, []) == want_cached, BLOCK_CASES[i][0]


def test_split_blocks_keeps_empty_pieces(spark):
    text = "a\n--b# COMMAND ----------# COMMAND ----------c"
    df = spark.createDataFrame([("s", text)], "script_id string, text string")
    assert [r.block for r in ln.split_blocks(df).orderBy("block_no").collect()] == ["a", "b", "", "c"]


def test_edges_repeat_per_write_and_drop_self(spark):
    blocks = _blocks(spark, ['spark.table("a"); x.saveAsTable("b"); y.saveAsTable("b"); z.saveAsTable("a")'])
    edges = ln.dependency_edges(blocks)
    assert sorted((r.src, r.tgt) for r in edges.collect()) == [("a", "a"), ("a", "b"), ("a", "b")]
    assert sorted((r.src, r.tgt) for r in ln.drop_self_edges(edges).collect()) == [("a", "b"), ("a", "b")]


def test_cache_report(spark):
    # made-up script for the test: 'a' feeds two writes, '{env}.t' is templated, 'c' is cached once
    text = ('spark.table("a").write.saveAsTable("x")\n# COMMAND ----------\n'
            'spark.table("a").join(spark.table("{env}.t")).join(spark.table("c")).write.saveAsTable("y")\n'
            '# COMMAND ----------\nspark.table("{env}.t").write.saveAsTable("z")\n'
            '# COMMAND ----------\nCACHE TABLE c OPTIONS ("k" "v")')
    scripts = spark.createDataFrame([("s1", text)], "script_id string, text string")
    got = [tuple(r) for r in ln.lineage_cache_report(scripts).collect()]
    assert got == [("s1", "a", 2, ""), ("s1", "c", 1, "CACHED")]


def test_views_are_local_to_their_script(spark):
    scripts = spark.createDataFrame([
        ("s1", 'spark.table("db.a").createOrReplaceTempView("v")\n# COMMAND ----------\n'
               'spark.table("v").write.saveAsTable("db.b")'),
        ("s2", 'spark.table("v").write.saveAsTable("db.c")'),
    ], "script_id string, text string")
    got = sorted(tuple(r) for r in ln.corpus_dependency_edges(scripts).collect())
    assert got == [("db.a", "s1:v"), ("s1:v", "db.b"), ("v", "db.c")]


DEMO = [(0, 5), (1, 2), (1, 8), (2, 3), (2, 6), (5, 8), (6, 3), (9, 4), (9, 5)]


def _edges(spark, pairs):
    return spark.createDataFrame([(f"table{a}", f"table{b}") for a, b in pairs], "src string, tgt string")


def test_demo_graph_layers(spark):
    gens = {r.node: r.generation for r in graph.topological_generations(_edges(spark, DEMO)).collect()}
    layers = {}
    for node, g in gens.items():
        layers.setdefault(g, set()).add(int(node[5:]))
    assert layers == {0: {0, 1, 9}, 1: {2, 4, 5}, 2: {6, 8}, 3: {3}}
    pos = {r.node: (r.x, r.y) for r in graph.layer_positions(graph.topological_generations(_edges(spark, DEMO))).collect()}
    assert pos["table0"] == (0, 0) and pos["table9"] == (2, 0) and pos["table3"] == (0, -3)


def test_cycle_fails_layering(spark):
    with pytest.raises(graph.CycleError):
        graph.topological_generations(_edges(spark, DEMO + [(3, 1)]))


def _brute_generations(pairs):
    nodes = {n for p in pairs for n in p}
    gen = {n: 0 for n in nodes}
    for _ in range(len(nodes)):
        for a, b in pairs:
            gen[b] = max(gen[b], gen[a] + 1)
    return gen


def _brute_cycles(pairs):
    nodes = {n for p in pairs for n in p}
    reach = {n: set() for n in nodes}
    for a, b in pairs:
        reach[a].add(b)
    changed = True
    while changed:
        changed = False
        for n in nodes:
            more = set().union(*(reach[m] for m in reach[n])) - reach[n]
            if more:
                reach[n] |= more
                changed = True
    out = {}
    for n in nodes:
        if n in reach[n]:
            out[f"n{n:03d}"] = min(f"n{m:03d}" for m in nodes if m in reach[n] and n in reach[m])
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_layers_match_brute_force(spark, seed):
    rnd = random.Random(seed)
    pairs = sorted({(a, b) for a, b in ((rnd.randrange(40), rnd.randrange(40)) for _ in range(70)) if a < b})
    pairs += pairs[:5]  # repeated edges must not change anything
    df = spark.createDataFrame([(f"n{a:03d}", f"n{b:03d}") for a, b in pairs], "src string, tgt string")
    got = {r.node: r.generation for r in graph.topological_generations(df).collect()}
    assert got == {f"n{k:03d}": v for k, v in _brute_generations(pairs).items()}


@pytest.mark.parametrize("seed", [3, 4])
def test_cycles_match_brute_force(spark, seed):
    rnd = random.Random(seed)
    pairs = sorted({(rnd.randrange(30), rnd.randrange(30)) for _ in range(45)})
    pairs = [(a, b) for a, b in pairs if a != b]
    df = spark.createDataFrame([(f"n{a:03d}", f"n{b:03d}") for a, b in pairs], "src string, tgt string")
    got = {r.node: r.component for r in graph.dependency_cycles(df).collect()}
    assert got == _brute_cycles(pairs)


def test_row_number_spans_tasks(spark):
    df = spark.range(0, 5000).select((F.col("id") % 3).alias("g"), (F.col("id") * 7 % 5000).alias("v")).repartition(7)
    ranked = graph.row_number_by(df, ["g"], [F.col("v")], "rn")
    rows = ranked.collect()
    by_group = {}
    for r in rows:
        by_group.setdefault(r.g, []).append((r.v, r.rn))
    for g, items in by_group.items():
        items.sort()
        assert [rn for _, rn in items] == list(range(1, len(items) + 1))


def test_cycles_joined_by_chains(spark):
    # three small cycles linked by chains; smaller names sit upstream of larger components
    pairs = [(10, 11), (11, 10), (11, 20), (20, 21), (21, 30), (30, 31), (31, 32), (32, 30), (32, 40), (40, 41),
             (41, 50), (50, 51), (51, 50), (1, 10), (51, 60), (2, 31), (60, 61)]
    df = spark.createDataFrame([(f"n{a:03d}", f"n{b:03d}") for a, b in pairs], "src string, tgt string")
    got = {r.node: r.component for r in graph.dependency_cycles(df).collect()}
    assert got == _brute_cycles(pairs)
    assert set(got.values()) == {"n010", "n030", "n050"}


def test_cycles_in_a_dense_core_and_on_a_long_chain(spark):
    # every node of the two cores has several inputs and outputs; a chain of 60 nodes leads back to its start, and others hang off it
    core = [(a, b) for first in (100, 200) for a in range(first, first + 5) for b in range(first, first + 5) if a != b]
    ring = [(i, (i + 1) % 60) for i in range(60)]
    pairs = core + ring + [(100, 200), (101, 200), (7, 300), (300, 301), (301, 302), (400, 7), (302, 302), (204, 9)]
    df = spark.createDataFrame([(f"n{a:03d}", f"n{b:03d}") for a, b in pairs], "src string, tgt string")
    expected = {f"n{i:03d}": "n000" for i in range(60)} | {"n302": "n302"}
    expected |= {f"n{first + i}": f"n{first}" for first in (100, 200) for i in range(5)}
    assert {r.node: r.component for r in graph.dependency_cycles(df).collect()} == expected


@pytest.mark.parametrize("seed", [5, 6])
def test_cycles_match_brute_force_when_nodes_are_taken_out(spark, monkeypatch, seed):
    monkeypatch.setattr(graph, "FEW_NODES", 2)
    rnd = random.Random(seed)
    pairs = sorted({(a, (a + rnd.randrange(-2, 9)) % 60) for a in range(50) for _ in range(2)})
    df = spark.createDataFrame([(f"n{a:03d}", f"n{b:03d}") for a, b in pairs], "src string, tgt string")
    got = [(r.node, r.component) for r in graph.dependency_cycles(df).collect()]
    assert sorted(got) == sorted(_brute_cycles(pairs).items())


def test_cycles_in_large_dense_cores(spark, monkeypatch):
    # two cores of 95 nodes, each with edges to all others of its core; one leads to the other
    monkeypatch.setattr(graph, "FEW_NODES", 2)
    pairs = [(a, b) for first in (100, 500) for a in range(first, first + 95) for b in range(first, first + 95) if a != b]
    df = spark.createDataFrame([(f"n{a}", f"n{b}") for a, b in [*pairs, (100, 500), (594, 900)]], "src string, tgt string")
    got = {r.node: r.component for r in graph.dependency_cycles(df).collect()}
    assert got == {f"n{first + i}": f"n{first}" for first in (100, 500) for i in range(95)}


def _count_checkpoints(monkeypatch) -> list:
    calls, checkpoint = [], graph._checkpoint
    monkeypatch.setattr(graph, "_checkpoint", lambda df: calls.append(1) or checkpoint(df))
    return calls


def test_long_cycle_without_chains_takes_few_rounds(spark, monkeypatch):
    # 250 steps of two nodes, each leading to both nodes of the next step; the last leads back to the first
    pairs = [(2 * i + a, (2 * i + 2 + b) % 500) for i in range(250) for a in (0, 1) for b in (0, 1)]
    df = spark.createDataFrame([(f"n{a:03d}", f"n{b:03d}") for a, b in pairs], "src string, tgt string")
    calls = _count_checkpoints(monkeypatch)
    assert {r.node: r.component for r in graph.dependency_cycles(df).collect()} == {f"n{i:03d}": "n000" for i in range(500)}
    assert len(calls) < 50
