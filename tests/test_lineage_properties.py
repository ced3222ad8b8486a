"""The lineage scan agrees with a plain Python statement of its rules on generated blocks."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tessera.operators import lineage as ln

# Pieces that exercise the rules: keywords in both cases, quotes, parentheses,
# separators, union calls with and without a comma, cache statements.
TOKENS = [
    "FROM ", "from ", "JOIN ", "join\t", "FROM\n", "db.t1", "t2", "{env}.t3", "a)", "(SELECT k ", "a, b", ";",
    'spark.table("s1")', "spark.table( f'{env}.s2' )", 'spark.table("f(1)")', "x.unionByName(", ", True)",
    'saveAsTable("w1")', "saveAsTable('w2', mode='append')", 'createOrReplaceTempView(f"v_{x}")',
    "CACHE TABLE c1 OPTIONS (", "cache table c2 options(", "CACHE LAZY TABLE c3 OPTIONS (", "CACHE TABLE c4",
    " ", "\n", "\t", "'", '"', ",",
]

FLAGS = re.IGNORECASE


def _reads(block: str) -> set[str]:
    found = []
    for pattern in (ln.FROM_TOKEN, ln.JOIN_TOKEN, ln.TABLE_CALL):
        found += [t for t in re.findall(pattern, block, FLAGS) if "(" not in t]
    for arg in re.findall(ln.UNION_ARGUMENT, block, FLAGS):
        found += re.findall(ln.TABLE_CALL, arg, FLAGS)
    return set(found)


def _writes(block: str) -> list[str]:
    return re.findall(ln.SAVE_AS_TABLE, block, FLAGS) + re.findall(ln.CREATE_TEMP_VIEW, block, FLAGS)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(st.sampled_from(TOKENS), min_size=0, max_size=14).map("".join), min_size=1, max_size=8))
def test_scan_matches_python_rules(spark, blocks):
    df = spark.createDataFrame([("s", i, b) for i, b in enumerate(blocks)], "script_id string, block_no int, block string")
    reads, writes, cached = {}, {}, {}
    for r in ln.extract_reads(df).collect():
        reads.setdefault(r.block_no, set()).add(r.source)
    for r in ln.extract_writes(df).collect():
        writes.setdefault(r.block_no, []).append(r.target)
    for r in ln.extract_cached(df).collect():
        cached.setdefault(r.block_no, []).append(r.name)
    for i, block in enumerate(blocks):
        assert reads.get(i, set()) == _reads(block), block
        assert sorted(writes.get(i, [])) == sorted(_writes(block)), block
        assert cached.get(i, []) == re.findall(ln.CACHE_WITH_OPTIONS, block, FLAGS), block


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.sampled_from(["a", "\n", "--", "-", "# COMMAND ----------", "# COMMAND", " "]), max_size=20)
       .map("".join))
def test_blocks_match_python_split(spark, text):
    df = spark.createDataFrame([("s", text)], "script_id string, text string")
    got = [r.block for r in ln.split_blocks(df).orderBy("block_no").collect()]
    assert got == re.split(ln.BLOCK_SPLIT, text)
