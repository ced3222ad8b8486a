"""Waves over random graphs with cycles, and the run order of a few scripts, against plain Python."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tessera.operators import graph
from tessera.operators.graph import waves
from tessera.operators.lineage import script_run_order


def expected(edges: set[tuple[str, str]], counted) -> dict[str, tuple[str, int]]:
    nodes = {end for edge in edges for end in edge}
    reach = {node: {b for a, b in edges if a == node} for node in nodes}
    for _ in nodes:
        reach = {node: found.union(*(reach[other] for other in found)) for node, found in reach.items()}
    lead = {node: min([node, *(other for other in reach[node] if node in reach[other])]) for node in nodes}
    step = {head: int(any(counted(node) for node in nodes if lead[node] == head)) for head in lead.values()}
    wave = dict.fromkeys(step, 0)
    for _ in nodes:
        for a, b in edges:
            if lead[a] != lead[b]:
                wave[lead[b]] = max(wave[lead[b]], wave[lead[a]] + step[lead[a]])
    return {node: (head, wave[head]) for node, head in lead.items()}


@pytest.mark.parametrize("seed", range(3))
def test_waves_match_plain_python(spark, seed):
    rng = random.Random(seed)
    edges = {(f"{rng.choice('ab')}{rng.randint(0, 9)}", f"{rng.choice('ab')}{rng.randint(0, 9)}") for _ in range(18)}
    table = spark.createDataFrame([*edges, *list(edges)[:3], (None, "a1")], "src string, tgt string")
    got = {row.node: (row.component, row.wave) for row in waves(table, F.col("node").startswith("a")).collect()}
    assert got == expected(edges, lambda node: node[0] == "a")


@pytest.mark.parametrize("seed", range(2))
def test_waves_match_plain_python_when_nodes_are_taken_out(spark, monkeypatch, seed):
    monkeypatch.setattr(graph, "FEW_NODES", 2)
    rng = random.Random(seed)
    edges = {(f"{rng.choice('ab')}{i:02d}", f"{rng.choice('ab')}{i + rng.randint(-1, 5):02d}") for i in range(1, 30) for _ in range(3)}
    table = spark.createDataFrame([*edges], "src string, tgt string")
    got = {row.node: (row.component, row.wave) for row in waves(table, F.col("node").startswith("a")).collect()}
    assert got == expected(edges, lambda node: node[0] == "a")


def test_many_waves_take_few_rounds(spark, monkeypatch):
    # 250 steps of two nodes, each leading to both nodes of the next step
    edges = [(f"n{2 * i + a:03d}", f"n{2 * i + 2 + b:03d}") for i in range(249) for a in (0, 1) for b in (0, 1)]
    calls, checkpoint = [], graph._checkpoint
    monkeypatch.setattr(graph, "_checkpoint", lambda df: calls.append(1) or checkpoint(df))
    got = {row.node: row.wave for row in waves(spark.createDataFrame(edges, "src string, tgt string"), F.lit(True)).collect()}
    assert got == {f"n{i:03d}": i // 2 for i in range(500)}
    assert len(calls) < 80


def test_scripts_in_a_circle_share_a_group(spark):
    save, read = 'df.write.saveAsTable("{}")'.format, 'spark.sql("SELECT * FROM {}")'.format
    texts = {"load": save("raw"), "clean": f"{read('raw')}\n{save('good')}", "loop1": f"{read('good')}\n{read('y')}\n{save('x')}",
             "loop2": f"{read('x')}\n{save('y')}", "report": f"{read('y')}\n{save('raw_report')}", "idle": "print(1)",
             "own": f"{read('mine')}\n{save('mine')}",
             "view": f'df.createOrReplaceTempView("good")\n{read("good")}'}
    scripts = spark.createDataFrame(list(texts.items()), "script_id string, text string")
    assert {row.script_id: (row.run_group, row.wave) for row in script_run_order(scripts).collect()} == {
        "load": ("load", 0), "clean": ("clean", 1), "loop1": ("loop1", 2), "loop2": ("loop1", 2), "report": ("report", 3),
        "idle": ("idle", 0), "own": ("own", 0), "view": ("view", 0)}
