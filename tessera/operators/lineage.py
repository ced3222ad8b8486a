"""Table lineage from a corpus of notebook scripts.

Each script is cut into blocks; within a block every table it reads feeds
every table it writes. Extraction and pairing are per-row array
expressions (no shuffle); only counting per source and joining cached
names group rows.

The patterns below are the matching rules of the lineage scan, applied in
any case. ``\\s`` is made Unicode-aware with ``(?U)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions import node_class, qualified_name
from tessera.operators.graph import waves
from tessera.sources.catalog import listed_tables

# Block separators: a notebook cell marker, or a newline followed by '--'.
BLOCK_SPLIT = r"# COMMAND ----------|\n--"

# Writes: the sole quoted argument of saveAsTable / createOrReplaceTempView.
SAVE_AS_TABLE = r"""saveAsTable\s*\(\s*f?['"]([^'"]+)['"]\s*\)"""
CREATE_TEMP_VIEW = r"""createOrReplaceTempView\s*\(\s*f?['"]([^'"]+)['"]\s*\)"""

# Reads: the token after FROM or JOIN, and the quoted argument of spark.table.
FROM_TOKEN = r"FROM\s+([^\s;]+)"
JOIN_TOKEN = r"JOIN\s+([^\s;]+)"
# Python import statements, and what may trail a name in code.
IMPORT_LINE = r"(?m)^[^\S\r\n]*(?:import\b|from[^\S\r\n]+\S+[^\S\r\n]+import\b).*$"
TOKEN_END = r"""['",)]+$"""
TABLE_CALL = r"""spark\.table\s*\(\s*f?['"]([^'"]+)['"]\s*\)"""

# First argument of a unionByName call, up to the first comma.
UNION_ARGUMENT = r"unionByName\(([^,]+),"

# Cached names: CACHE TABLE <name> OPTIONS (
CACHE_WITH_OPTIONS = r"CACHE\s+TABLE\s+([^\s]+)\s+options\s*\("

FLAGS = "(?iU)"


def _all(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(FLAGS + pattern), 1)


def split_blocks(scripts: DataFrame) -> DataFrame:
    """One row per block of each script: ``script_id``, 0-based ``block_no``, ``block``."""
    return scripts.select(
        "script_id", F.posexplode(F.split(F.col("text"), BLOCK_SPLIT, -1)).alias("block_no", "block"))


def write_matches(block: Column) -> tuple[Column, Column]:
    """Tables saved and temp views created by a block, as two arrays, repeats kept."""
    return _all(block, SAVE_AS_TABLE), _all(block, CREATE_TEMP_VIEW)


def union_reads(block: Column) -> Column:
    """Distinct spark.table names inside the first argument of unionByName calls."""
    args = _all(block, UNION_ARGUMENT)
    return F.array_distinct(F.flatten(F.transform(args, lambda a: _all(a, TABLE_CALL))))


def read_set(block: Column, clean: bool = False) -> Column:
    """Distinct names a block reads.

    With ``clean``, import lines give no FROM or JOIN names, and those names
    lose the quotes, commas and closing brackets at their end.

    FROM / JOIN tokens and spark.table names holding '(' are dropped, then
    the union-call names are added (those may hold '(').
    """
    text = F.regexp_replace(block, IMPORT_LINE, "") if clean else block
    tokens = F.concat(_all(text, FROM_TOKEN), _all(text, JOIN_TOKEN))
    if clean:
        plain = F.filter(tokens, lambda t: ~t.contains("("))
        tokens = F.filter(F.transform(plain, lambda t: F.regexp_replace(t, TOKEN_END, "")), lambda t: t != "")
    candidates = F.concat(tokens, _all(block, TABLE_CALL))
    plain = F.filter(candidates, lambda t: ~t.contains("("))
    return F.array_distinct(F.concat(plain, union_reads(block)))


def cached_names(block: Column) -> Column:
    return _all(block, CACHE_WITH_OPTIONS)


def extract_writes(blocks: DataFrame, with_kind: bool = False) -> DataFrame:
    """One row per write match: ``script_id``, ``block_no``, ``target`` (as written)."""
    saves, views = write_matches(F.col("block"))
    tagged = F.concat(
        F.transform(saves, lambda t: F.struct(t.alias("target"), F.lit("table").alias("kind"))),
        F.transform(views, lambda t: F.struct(t.alias("target"), F.lit("view").alias("kind"))),
    )
    out = blocks.select("script_id", "block_no", F.inline(tagged))
    return out if with_kind else out.drop("kind")


def extract_reads(blocks: DataFrame, clean: bool = False) -> DataFrame:
    """One row per distinct name each block reads; see :func:`read_set` for ``clean``."""
    return blocks.select("script_id", "block_no", F.explode(read_set(F.col("block"), clean)).alias("source"))


def extract_union_reads(blocks: DataFrame) -> DataFrame:
    """One row per distinct spark.table name inside each block's unionByName first arguments."""
    return blocks.select("script_id", "block_no", F.explode(union_reads(F.col("block"))).alias("source"))


def extract_cached(blocks: DataFrame) -> DataFrame:
    """One row per ``CACHE TABLE <name> OPTIONS (`` match, in any case."""
    return blocks.select("script_id", "block_no", F.explode(cached_names(F.col("block"))).alias("name"))


def dependency_edges(blocks: DataFrame, clean: bool = False) -> DataFrame:
    """Every name a block reads paired with every name it writes, per block.

    Both sides come from the same block row, so pairing is two explodes of
    that row's arrays rather than a join. A target written twice gives its
    edges twice; self-edges are kept. See :func:`read_set` for ``clean``.
    """
    saves, views = write_matches(F.col("block"))
    return (
        blocks.select("script_id", "block_no", F.concat(saves, views).alias("writes"),
                      read_set(F.col("block"), clean).alias("reads"))
        .select("script_id", "block_no", "reads", F.explode("writes").alias("tgt"))
        .select("script_id", "block_no", F.explode("reads").alias("src"), "tgt")
    )


def drop_self_edges(edges: DataFrame) -> DataFrame:
    """Edges from a table to another table (exact, case-sensitive comparison)."""
    return edges.where(F.col("src") != F.col("tgt"))


def source_fanout(edges: DataFrame, by: tuple[str, ...] = ("script_id",)) -> DataFrame:
    """Edge rows per source, per script by default; ``by=()`` counts the whole corpus."""
    return edges.groupBy(*by, "src").agg(F.count(F.lit(1)).alias("count"))


def flag_cached(fanout: DataFrame, cached: DataFrame, by: tuple[str, ...] = ("script_id",)) -> DataFrame:
    """``cached_status`` 'CACHED' when the same script caches the exact source name, else ''."""
    names = cached.select(*by, F.col("name").alias("src")).distinct().withColumn("is_cached", F.lit(True))
    return fanout.join(names, [*by, "src"], "left").select(
        *by, "src", "count",
        F.when(F.col("is_cached"), F.lit("CACHED")).otherwise(F.lit("")).alias("cached_status"))


def cache_candidates(flagged: DataFrame) -> DataFrame:
    """Sources feeding several writes that are not templated names, plus every cached source."""
    return flagged.where(
        (~F.col("src").startswith("{") & (F.col("count") > 1)) | (F.col("cached_status") == "CACHED"))


def lineage_cache_report(scripts: DataFrame) -> DataFrame:
    """Per script, the source tables worth caching, ordered for reading."""
    blocks = split_blocks(scripts)
    edges = drop_self_edges(dependency_edges(blocks))
    flagged = flag_cached(source_fanout(edges), extract_cached(blocks))
    return (
        cache_candidates(flagged)
        .select("script_id", F.col("src").alias("source"), "count", "cached_status")
        .orderBy(F.asc("script_id"), F.desc("count"), F.asc("source"))
    )


def script_views(blocks: DataFrame) -> DataFrame:
    """Names each script creates as temp views: ``script_id``, ``name``."""
    return (
        extract_writes(blocks, with_kind=True)
        .where(F.col("kind") == "view")
        .select("script_id", F.col("target").alias("name"))
        .distinct()
    )


def _localize(df: DataFrame, views: DataFrame, col: str) -> DataFrame:
    """Replace ``col`` by '<script_id>:<name>' where the script created that view."""
    v = views.select("script_id", F.col("name").alias(col), F.lit(True).alias("_is_view"))
    return df.join(v, ["script_id", col], "left").withColumn(
        col, F.when(F.col("_is_view"), F.concat(F.col("script_id"), F.lit(":"), F.col(col))).otherwise(F.col(col))
    ).drop("_is_view")


def corpus_dependency_edges(scripts: DataFrame, clean: bool = False) -> DataFrame:
    """Distinct corpus-wide edges with temp views made local to their script; see :func:`read_set` for ``clean``."""
    blocks = split_blocks(scripts)
    views = script_views(blocks)
    edges = drop_self_edges(dependency_edges(blocks, clean)).select("script_id", "src", "tgt")
    local = _localize(_localize(edges, views, "src"), views, "tgt")
    return local.where(F.col("src") != F.col("tgt")).select("src", "tgt").distinct()


def corpus_cached_names(scripts: DataFrame) -> DataFrame:
    """Names cached anywhere in the corpus, views made local like the edges."""
    blocks = split_blocks(scripts)
    cached = extract_cached(blocks).select("script_id", "name")
    return _localize(cached, script_views(blocks), "name").select("name").distinct()


def graph_nodes(edges: DataFrame) -> DataFrame:
    """Every endpoint of the edges, once."""
    return edges.select(F.explode(F.array("src", "tgt")).alias("node")).distinct()


def classify_nodes(nodes: DataFrame, cached: DataFrame) -> DataFrame:
    """Class of each node: cached, templated, table or view."""
    c = cached.select(F.col("name").alias("node"), F.lit(True).alias("is_cached")).distinct()
    return nodes.join(c, "node", "left").select(
        "node", node_class("node", F.coalesce(F.col("is_cached"), F.lit(False))).alias("class"))


def unused_tables(tables: DataFrame, scripts: DataFrame) -> DataFrame:
    """Listed tables that no script reads; ``written`` tells whether a script saves them.

    Names compare without backticks and letter case. Reading a table in the
    script that writes it counts as reading.
    """
    plain = lambda name: F.lower(F.replace(name, F.lit("`"), F.lit("")))
    blocks = split_blocks(scripts)
    read = extract_reads(blocks, clean=True).select(plain(F.col("source")).alias("_name")).distinct()
    saved = (extract_writes(blocks, with_kind=True).where(F.col("kind") == "table")
             .select(plain(F.col("target")).alias("_name")).distinct().withColumn("_saved", F.lit(True)))
    named = listed_tables(tables).withColumn("_name", plain(qualified_name("table_schema", "table_name")))
    return named.join(read, "_name", "left_anti").join(saved, "_name", "left").select(
        "table_id", "table_schema", "table_name", "table_owner", F.coalesce("_saved", F.lit(False)).alias("written"))


def script_run_order(scripts: DataFrame) -> DataFrame:
    """``script_id, run_group, wave``: when to run each script so that the tables it reads are fresh.

    A script runs after all scripts that save a table it reads. Scripts that
    need each other run as one group, named by its smallest ``script_id``;
    ``wave`` 0 needs nothing else, each later wave only earlier ones. Tables
    are nodes of the graph beside the scripts, so one that many scripts save
    and many read adds an edge for each of them, not for each pair.
    """
    blocks = split_blocks(scripts)
    saved = extract_writes(blocks, with_kind=True).where(F.col("kind") == "table").select("script_id", F.col("target").alias("name"))
    read = extract_reads(blocks, clean=True).select("script_id", F.col("source").alias("name")).join(
        script_views(blocks), ["script_id", "name"], "left_anti")
    script, table = F.concat(F.lit("s"), "script_id"), F.concat(F.lit("t"), "name")
    edges = saved.select(script.alias("src"), table.alias("tgt")).union(read.select(table, script))
    placed = waves(edges, F.col("node").startswith("s")).where(F.col("node").startswith("s")).select(
        F.substring("node", 2, 1 << 30).alias("script_id"), "component", "wave")
    groups = placed.groupBy("component").agg(F.min("script_id").alias("run_group"))
    return scripts.select("script_id").join(placed.join(groups, "component"), "script_id", "left").select(
        "script_id", F.coalesce("run_group", "script_id").alias("run_group"), F.coalesce("wave", F.lit(0)).alias("wave"))
