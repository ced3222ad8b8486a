"""Jobs over a script corpus: lineage extraction, cache report, graph layering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import graph
from tessera.operators import lineage as ln
from tessera.session import job_dir, read_table
from tessera.sources.scripts import read_scripts as script_texts


def _scripts(spark: SparkSession, data_dir: str) -> DataFrame:
    return script_texts(read_table(spark, data_dir, "scripts"))


def _blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    return ln.split_blocks(_scripts(spark, data_dir))


def read_scripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus, one row per script with its whole text."""
    return _scripts(spark, data_dir)


def split_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scripts cut into blocks at cell markers and at lines starting with two hyphens."""
    return _blocks(spark, data_dir)


def extract_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tables saved and temp views created by each block."""
    return ln.extract_writes(_blocks(spark, data_dir))


def extract_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct names each block reads."""
    return ln.extract_reads(_blocks(spark, data_dir))


def extract_reads_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct names each block reads, without import lines and trailing punctuation."""
    return ln.extract_reads(_blocks(spark, data_dir), clean=True)


def extract_union_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table reads inside the first argument of union-by-name calls, per block."""
    return ln.extract_union_reads(_blocks(spark, data_dir))


def extract_cached(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names cached with an options clause, per block."""
    return ln.extract_cached(_blocks(spark, data_dir))


def dependency_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every name a block reads paired with every name it writes."""
    return ln.dependency_edges(_blocks(spark, data_dir))


def drop_self_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dependency edges between different tables."""
    return ln.drop_self_edges(ln.dependency_edges(_blocks(spark, data_dir)))


def _edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return ln.drop_self_edges(ln.dependency_edges(_blocks(spark, data_dir)))


def source_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dependency edges per source table in each script."""
    return ln.source_fanout(_edges(spark, data_dir))


def flag_cached(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan-out rows marked CACHED when the same script caches the source."""
    blocks = _blocks(spark, data_dir)
    return ln.flag_cached(ln.source_fanout(ln.drop_self_edges(ln.dependency_edges(blocks))), ln.extract_cached(blocks))


def cache_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sources feeding several writes (not templated), plus every cached source."""
    return ln.cache_candidates(flag_cached(spark, data_dir))


def lineage_cache_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per script, source tables worth caching: read into several writes, or already cached."""
    return ln.lineage_cache_report(_scripts(spark, data_dir))


def rank_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sources of the whole corpus by fan-out, largest first."""
    totals = ln.source_fanout(_edges(spark, data_dir), by=())
    ranked = graph.row_number_by(totals, [], [F.desc("count"), F.asc("src")], "rank")
    return ranked.select("rank", "src", "count").orderBy("rank")


def corpus_dependency_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct corpus-wide edges, temp views made local to their script."""
    return ln.corpus_dependency_edges(_scripts(spark, data_dir))


def graph_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every table or view of the corpus dependency graph, once."""
    return ln.graph_nodes(ln.corpus_dependency_edges(_scripts(spark, data_dir)))


def topological_generations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generation of every node; fails on a directed cycle."""
    return graph.topological_generations(ln.corpus_dependency_edges(_scripts(spark, data_dir)))


def layer_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drawing position of every node; fails on a directed cycle."""
    return graph.layer_positions(topological_generations(spark, data_dir))


def node_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of every graph node: cached, templated, table or view."""
    scripts = _scripts(spark, data_dir)
    return ln.classify_nodes(ln.graph_nodes(ln.corpus_dependency_edges(scripts)), ln.corpus_cached_names(scripts))


def dependency_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nodes on directed cycles with the smallest name of their component."""
    return graph.dependency_cycles(ln.corpus_dependency_edges(_scripts(spark, data_dir)))


def change_impact(spark: SparkSession, data_dir: str, table: str = "core.dim_calendar") -> DataFrame:
    """Every table and view that a change to one table reaches, with the fewest steps to it."""
    return graph.reachable_nodes(ln.corpus_dependency_edges(_scripts(spark, data_dir), clean=True), table)


def script_run_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run groups and waves for a full refresh: each script after those whose tables it reads."""
    return ln.script_run_order(_scripts(spark, data_dir))


def unused_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog tables that no script reads, with their owner and whether a script still writes them."""
    return ln.unused_tables(read_table(spark, data_dir, "catalog_tables"), _scripts(spark, data_dir))


def table_dependency_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lineage graph job: node table (generation, position, class) and edge table, written out.

    Fails, writing nothing, when the graph has a cycle; the cycles job
    lists the nodes involved.
    """
    scripts = _scripts(spark, data_dir)
    folder = job_dir(spark, "table_dependency_graph")
    edges_path = f"{folder}/edges_staging"
    ln.corpus_dependency_edges(scripts).write.mode("overwrite").parquet(edges_path)
    edges = spark.read.parquet(edges_path)
    generations = graph.topological_generations(edges)
    positions = graph.layer_positions(generations)
    classes = ln.classify_nodes(ln.graph_nodes(edges), ln.corpus_cached_names(scripts))
    nodes = generations.join(positions, "node").join(classes, "node").select(
        "node", "generation", "x", "y", "class")
    nodes.write.mode("overwrite").parquet(f"{folder}/nodes")
    edges.write.mode("overwrite").parquet(f"{folder}/edges")
    return spark.read.parquet(f"{folder}/nodes")


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Each constant states in SQL what the job of the same name returns, over
# views named after the input tables. Tests compare the jobs with them.

def _text(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


def _matches(block: str, pattern: str) -> str:
    return f"regexp_extract_all({block}, {_text('(?i)' + pattern)}, 1)"


SPLIT_BLOCKS_SQL = f"""
SELECT script_id, CAST(generate_subscripts(parts, 1) - 1 AS INTEGER) AS block_no, unnest(parts) AS block
FROM (SELECT script_id, string_split_regex(text, {_text(ln.BLOCK_SPLIT)}) AS parts FROM scripts)"""
READ_SCRIPTS_SQL = "SELECT script_id, text FROM scripts"
_WRITES_SQL = f"""
SELECT script_id, block_no, unnest(list_concat(
  list_transform({_matches('block', ln.SAVE_AS_TABLE)}, lambda t: {{'target': t, 'kind': 'table'}}),
  list_transform({_matches('block', ln.CREATE_TEMP_VIEW)}, lambda t: {{'target': t, 'kind': 'view'}})), recursive := true)
FROM ({SPLIT_BLOCKS_SQL})"""
EXTRACT_WRITES_SQL = f"SELECT script_id, block_no, target FROM ({_WRITES_SQL})"
_UNION_READS = (f"list_distinct(flatten(list_transform({_matches('block', ln.UNION_ARGUMENT)}, "
                f"lambda a: {_matches('a', ln.TABLE_CALL)})))")
EXTRACT_UNION_READS_SQL = (f"SELECT DISTINCT script_id, block_no, unnest({_UNION_READS}) AS source "
                           f"FROM ({SPLIT_BLOCKS_SQL})")
EXTRACT_READS_SQL = f"""
SELECT DISTINCT script_id, block_no, unnest(list_concat(list_filter(list_concat(
  {_matches('block', ln.FROM_TOKEN)}, {_matches('block', ln.JOIN_TOKEN)}, {_matches('block', ln.TABLE_CALL)}),
  lambda x: NOT contains(x, '(')), {_UNION_READS})) AS source
FROM ({SPLIT_BLOCKS_SQL})"""
EXTRACT_CACHED_SQL = (f"SELECT script_id, block_no, unnest({_matches('block', ln.CACHE_WITH_OPTIONS)}) AS name "
                      f"FROM ({SPLIT_BLOCKS_SQL})")
DEPENDENCY_EDGES_SQL = f"""
SELECT r.script_id, r.block_no, r.source AS src, w.target AS tgt
FROM ({EXTRACT_READS_SQL}) r JOIN ({EXTRACT_WRITES_SQL}) w ON r.script_id = w.script_id AND r.block_no = w.block_no"""
DROP_SELF_EDGES_SQL = f"SELECT * FROM ({DEPENDENCY_EDGES_SQL}) WHERE src <> tgt"
SOURCE_FANOUT_SQL = f"SELECT script_id, src, count(*) AS count FROM ({DROP_SELF_EDGES_SQL}) GROUP BY script_id, src"
FLAG_CACHED_SQL = f"""
SELECT f.script_id, f.src, f.count, CASE WHEN c.name IS NULL THEN '' ELSE 'CACHED' END AS cached_status
FROM ({SOURCE_FANOUT_SQL}) f
LEFT JOIN (SELECT DISTINCT script_id, name FROM ({EXTRACT_CACHED_SQL})) c ON f.script_id = c.script_id AND f.src = c.name"""
CACHE_CANDIDATES_SQL = (f"SELECT * FROM ({FLAG_CACHED_SQL}) "
                        "WHERE (NOT starts_with(src, '{') AND count > 1) OR cached_status = 'CACHED'")
LINEAGE_CACHE_REPORT_SQL = (f"SELECT script_id, src AS source, count, cached_status FROM ({CACHE_CANDIDATES_SQL}) "
                            "ORDER BY script_id, count DESC, source")
RANK_SOURCES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, src) AS INTEGER) AS rank, src, count
FROM (SELECT src, sum(count)::BIGINT AS count FROM ({SOURCE_FANOUT_SQL}) GROUP BY src) ORDER BY rank"""
_VIEWS_SQL = f"SELECT DISTINCT script_id, target AS name FROM ({_WRITES_SQL}) WHERE kind = 'view'"


def _local(col: str, alias: str) -> str:
    return f"CASE WHEN {alias}.name IS NULL THEN {col} ELSE e.script_id || ':' || {col} END"


CORPUS_DEPENDENCY_EDGES_SQL = f"""
SELECT DISTINCT src, tgt FROM (
  SELECT {_local('e.src', 'vs')} AS src, {_local('e.tgt', 'vt')} AS tgt FROM ({DROP_SELF_EDGES_SQL}) e
  LEFT JOIN ({_VIEWS_SQL}) vs ON vs.script_id = e.script_id AND vs.name = e.src
  LEFT JOIN ({_VIEWS_SQL}) vt ON vt.script_id = e.script_id AND vt.name = e.tgt)
WHERE src <> tgt"""
GRAPH_NODES_SQL = (f"SELECT DISTINCT node FROM (SELECT src AS node FROM ({CORPUS_DEPENDENCY_EDGES_SQL}) "
                   f"UNION ALL SELECT tgt FROM ({CORPUS_DEPENDENCY_EDGES_SQL}))")
_CACHED_NAMES_SQL = f"""
SELECT DISTINCT CASE WHEN v.name IS NULL THEN e.name ELSE e.script_id || ':' || e.name END AS name
FROM ({EXTRACT_CACHED_SQL}) e LEFT JOIN ({_VIEWS_SQL}) v ON v.script_id = e.script_id AND v.name = e.name"""
NODE_CLASS_SQL = f"""
SELECT node, CASE WHEN node IN (SELECT name FROM ({_CACHED_NAMES_SQL})) THEN 'cached'
  WHEN contains(node, '.{{') THEN 'templated' WHEN contains(node, '.') THEN 'table' ELSE 'view' END AS class
FROM ({GRAPH_NODES_SQL})"""
_REACH_SQL = f"""
WITH RECURSIVE e AS ({CORPUS_DEPENDENCY_EDGES_SQL}),
reach(a, b) AS (SELECT src, tgt FROM e UNION SELECT r.a, e.tgt FROM reach r JOIN e ON r.b = e.src)"""
DEPENDENCY_CYCLES_SQL = f"""
{_REACH_SQL}
SELECT r.a AS node, least(r.a, min(r2.b)) AS component
FROM reach r JOIN reach r2 ON r2.a = r.a JOIN reach r3 ON r3.a = r2.b AND r3.b = r.a
WHERE r.a = r.b GROUP BY r.a"""
TOPOLOGICAL_GENERATIONS_SQL = f"""
WITH RECURSIVE e AS ({CORPUS_DEPENDENCY_EDGES_SQL}), n AS ({GRAPH_NODES_SQL}),
walk(node, depth) AS (
  SELECT node, 0 FROM n WHERE node NOT IN (SELECT tgt FROM e)
  UNION SELECT e.tgt, w.depth + 1 FROM walk w JOIN e ON e.src = w.node WHERE w.depth < (SELECT count(*) FROM n))
SELECT node, CAST(max(depth) AS INTEGER) AS generation FROM walk GROUP BY node"""
LAYER_POSITIONS_SQL = f"""
SELECT node, CAST(row_number() OVER (PARTITION BY generation ORDER BY node) - 1 AS INTEGER) AS x,
       CAST(-generation AS INTEGER) AS y
FROM ({TOPOLOGICAL_GENERATIONS_SQL})"""
TABLE_DEPENDENCY_GRAPH_SQL = f"""
SELECT g.node, g.generation, p.x, p.y, c.class
FROM ({TOPOLOGICAL_GENERATIONS_SQL}) g JOIN ({LAYER_POSITIONS_SQL}) p ON p.node = g.node
JOIN ({NODE_CLASS_SQL}) c ON c.node = g.node"""
_WITHOUT_IMPORTS = f"regexp_replace(block, {_text(ln.IMPORT_LINE)}, '', 'g')"
EXTRACT_READS_CLEAN_SQL = f"""
SELECT DISTINCT script_id, block_no, unnest(list_concat(
  list_filter(list_transform(list_filter(
    list_concat({_matches(_WITHOUT_IMPORTS, ln.FROM_TOKEN)}, {_matches(_WITHOUT_IMPORTS, ln.JOIN_TOKEN)}),
    lambda x: NOT contains(x, '(')), lambda x: regexp_replace(x, {_text(ln.TOKEN_END)}, '')), lambda x: x <> ''),
  list_filter({_matches('block', ln.TABLE_CALL)}, lambda x: NOT contains(x, '(')), {_UNION_READS})) AS source
FROM ({SPLIT_BLOCKS_SQL})"""
CHANGE_IMPACT_SQL = f"""
WITH RECURSIVE e AS ({CORPUS_DEPENDENCY_EDGES_SQL.replace(EXTRACT_READS_SQL, EXTRACT_READS_CLEAN_SQL)}),
walk(node, steps) AS (
  SELECT tgt, 1 FROM e WHERE src = 'core.dim_calendar'
  UNION SELECT e.tgt, w.steps + 1 FROM walk w JOIN e ON e.src = w.node WHERE w.steps < (SELECT count(DISTINCT src) FROM e))
SELECT node, CAST(min(steps) AS INTEGER) AS steps FROM walk WHERE node <> 'core.dim_calendar' GROUP BY node"""
SCRIPT_RUN_ORDER_SQL = f"""
WITH RECURSIVE need AS (
  SELECT DISTINCT r.script_id AS b, w.script_id AS a FROM ({EXTRACT_READS_CLEAN_SQL}) r JOIN ({_WRITES_SQL}) w
  ON w.target = r.source AND w.kind = 'table' AND w.script_id <> r.script_id
  WHERE NOT EXISTS (SELECT 1 FROM ({_VIEWS_SQL}) v WHERE v.script_id = r.script_id AND v.name = r.source)),
reach(b, a) AS (SELECT b, a FROM need UNION SELECT r.b, n.a FROM reach r JOIN need n ON n.b = r.a),
grouped AS (
  SELECT s.script_id, least(s.script_id, coalesce(min(r.a), s.script_id)) AS run_group FROM scripts s
  LEFT JOIN (SELECT r.b, r.a FROM reach r JOIN reach q ON q.b = r.a AND q.a = r.b) r ON r.b = s.script_id GROUP BY s.script_id),
between AS (
  SELECT DISTINCT g.run_group AS b, h.run_group AS a FROM need n JOIN grouped g ON g.script_id = n.b
  JOIN grouped h ON h.script_id = n.a WHERE g.run_group <> h.run_group),
walk(run_group, wave) AS (
  SELECT run_group, 0 FROM grouped UNION SELECT n.b, w.wave + 1 FROM walk w JOIN between n ON n.a = w.run_group)
SELECT g.script_id, g.run_group, CAST(max(w.wave) AS INTEGER) AS wave FROM grouped g JOIN walk w USING (run_group)
GROUP BY g.script_id, g.run_group"""
UNUSED_TABLES_SQL = f"""
SELECT table_id, table_schema, table_name, table_owner,
  name IN (SELECT lower(replace(target, '`', '')) FROM ({_WRITES_SQL}) WHERE kind = 'table') AS written
FROM (SELECT *, lower(replace(table_schema || '.' || table_name, '`', '')) AS name FROM catalog_tables WHERE NOT is_temporary)
WHERE name NOT IN (SELECT lower(replace(source, '`', '')) FROM ({EXTRACT_READS_CLEAN_SQL}))"""
