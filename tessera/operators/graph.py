"""Graph steps over edge tables: ranking, topological layering and cycles.

All loops here run one Spark job per round (a layer, a propagation step,
or taking out nodes that are no neighbours); every round is checkpointed to the shared checkpoint folder so the
plan stays short, and only counts come back to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from tessera.session import checkpoint as _checkpoint


# A graph of so many nodes has at most 22,500 pairs of them, for which all paths are worked out.
FEW_NODES = 150


class CycleError(RuntimeError):
    """The graph has a directed cycle, so it cannot be layered."""


def row_number_by(df: DataFrame, partition_cols: Sequence[str], order_cols: Sequence[Column],
                  name: str = "row_number") -> DataFrame:
    """1-based row number within ``partition_cols`` in ``order_cols`` order, fully distributed.

    A window would send a whole group to one task; a group here may be most
    of the data (a whole corpus, or one wide generation). Instead the rows
    are range-sorted across tasks, each row takes its position inside its
    task, and per-task counts (one small row per task and group) give each
    task's offset. ``order_cols`` must make the order total.
    """
    keys = [F.col(c) for c in partition_cols]
    ordered = df.orderBy(*keys, *order_cols).select(
        "*", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid"))
    ordered = _checkpoint(ordered)
    counts = ordered.groupBy("_pid", *partition_cols).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    w = Window.partitionBy(*partition_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", *partition_cols, "_first",
                            F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    joined = ordered.join(offsets, ["_pid", *partition_cols])
    return joined.withColumn(name, (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).cast("int")).drop(
        "_pid", "_mid", "_first", "_offset")


def _checkpoint_counting(df: DataFrame, condition: Column) -> tuple[DataFrame, int]:
    """Checkpoint ``df`` and count its rows meeting ``condition`` in the same job."""
    obs = Observation()
    out = _checkpoint(df.observe(obs, F.count(F.when(condition, 1)).alias("n")))
    return out, int(obs.get["n"])


def _distinct_edges(edges: DataFrame) -> DataFrame:
    return edges.select("src", "tgt").where(F.col("src").isNotNull() & F.col("tgt").isNotNull()).distinct()


def topological_generations(edges: DataFrame) -> DataFrame:
    """``(node, generation)``: the longest path length from a node with no inputs.

    Roots are peeled one layer per round: a node none of whose sources is
    still unplaced gets the round number. Each round is one job: the new
    node state is checkpointed and the round's count observed on the way. If nodes remain and none can be placed, the graph has a
    cycle and :class:`CycleError` is raised.
    """
    e, loops = _checkpoint_counting(_distinct_edges(edges), F.col("src") == F.col("tgt"))
    if loops:
        raise CycleError(f"{loops} nodes have an edge to themselves")
    nodes = e.select(F.explode(F.array("src", "tgt")).alias("node")).distinct()
    state, remaining = _checkpoint_counting(
        nodes.select("node", F.lit(None).cast("int").alias("generation")), F.lit(True))
    generation = 0
    while remaining > 0:
        alive = state.where(F.col("generation").isNull()).select(F.col("node").alias("src"))
        blocked = e.join(alive, "src", "left_semi").select(F.col("tgt").alias("node")).distinct() \
            .withColumn("_blocked", F.lit(True))
        placed = F.col("generation").isNull() & F.col("_blocked").isNull()
        step = state.join(blocked, "node", "left").select(
            "node", F.when(placed, F.lit(generation)).otherwise(F.col("generation")).alias("generation"))
        state, placed_now = _checkpoint_counting(step, F.col("generation") == generation)
        if placed_now == 0:
            raise CycleError(f"{remaining} nodes lie on or behind a directed cycle")
        remaining -= placed_now
        generation += 1
    return state.select("node", F.col("generation").cast("int"))


def reachable_nodes(edges: DataFrame, start: str) -> DataFrame:
    """``(node, steps)``: every node that ``start`` leads to, with the fewest edges to it.

    ``start`` itself is left out, on a cycle too. Each round is one job that
    follows the edges of the nodes found in the round before.
    """
    e = _checkpoint(_distinct_edges(edges))
    state = edges.sparkSession.createDataFrame([(start, 0)], "node string, steps int")
    steps, found = 0, 1
    while found:
        newest = state.where(F.col("steps") == steps).select(F.col("node").alias("src"))
        steps += 1
        pushed = e.join(newest, "src", "left_semi").select(F.col("tgt").alias("node"), F.lit(steps).alias("steps"))
        state, found = _checkpoint_counting(
            state.unionByName(pushed).groupBy("node").agg(F.min("steps").alias("steps")), F.col("steps") == steps)
    return state.where(F.col("node") != start)


def layer_positions(generations: DataFrame) -> DataFrame:
    """``x``: 0-based rank of the node name within its generation; ``y``: minus the generation."""
    ranked = row_number_by(generations, ["generation"], [F.col("node")], "_rank")
    return ranked.select("node", (F.col("_rank") - 1).cast("int").alias("x"), (-F.col("generation")).cast("int").alias("y"))


def _ends(e: DataFrame, *columns: str) -> DataFrame:
    """Both ends of every edge: ``node``, the ``other`` end, whether the edge leads ``out`` of the node, and ``columns``."""
    end = lambda node, other: F.struct(
        F.col(node).alias("node"), F.col(other).alias("other"), F.lit(node == "src").alias("out"), *columns)
    return e.select(F.inline(F.array(end("src", "tgt"), end("tgt", "src")))).where("node IS NOT NULL")


def _take_out(e: DataFrame, seed: int, limit: int, cyclic: bool) -> DataFrame:
    """One row per node of ``e(src, tgt, w)``: whether it is ``gone``, its ``edges`` then, and the edges ``left`` behind.

    A node that goes leaves an edge from each of its inputs to each of its
    outputs, as long as the way through it; so all paths between the others
    keep their length. No two neighbours go at once: every edge is held by
    the end that would add fewer edges, and only a node that holds all of its
    edges may go, if inputs times outputs are at most ``limit``.

    Where only cycles count, edges of nodes without inputs or outputs are
    dropped. Else the edges of a node without inputs start from null, with
    the length of the longest path so far.
    """
    count = lambda condition: F.count(F.when(F.expr(condition), 1))
    nodes = _ends(e, "w").groupBy("node").agg(
        count("NOT out AND other IS NOT NULL").alias("inputs"), count("out").alias("outputs"),
        F.coalesce(F.max(F.expr("CASE WHEN other IS NULL THEN w END")), F.lit(0)).alias("base"))
    nodes = nodes.withColumn("order", F.struct(
        F.greatest(F.expr("inputs * outputs - inputs - outputs"), F.lit(0)).alias("added"), F.xxhash64("node", F.lit(seed)), "node"))
    end = lambda name: nodes.select(*[F.col(c).alias(name if c == "node" else f"{name}_{c}") for c in nodes.columns])
    e = e.join(end("src"), "src", "left").join(end("tgt"), "tgt")
    if cyclic:
        e = e.where("src_inputs > 0 AND tgt_outputs > 0")
    else:
        e = e.withColumn("w", F.expr("IF(src_inputs = 0, src_base + w, w)")).withColumn("src", F.expr("IF(src_inputs = 0, NULL, src)"))
    e = e.withColumn("by_src", F.expr("src IS NOT NULL AND src_order < tgt_order"))
    held = _ends(e, "w", "by_src").groupBy("node").agg(
        count("NOT out AND other IS NOT NULL").alias("inputs"), count("out").alias("outputs"),
        count("out <> by_src").alias("held_by_others"),
        F.collect_list(F.expr("CASE WHEN out = by_src THEN struct(other, out, w) END")).alias("edges"))
    held = held.withColumn("gone", F.expr(f"held_by_others = 0 AND inputs * outputs <= {limit}"))
    through = """flatten(transform(filter(edges, i -> NOT i.out), i -> transform(
        filter(edges, o -> o.out AND NOT o.other <=> i.other), o -> struct(i.other AS src, o.other AS tgt, i.w + o.w AS w))))"""
    same = "transform(edges, x -> struct(IF(x.out, node, x.other) AS src, IF(x.out, x.other, node) AS tgt, x.w AS w))"
    return held.select("node", "gone", F.expr("IF(gone, edges, NULL)").alias("edges"), F.expr(f"IF(gone, {through}, {same})").alias("left"))


def _thin_out(e: DataFrame, cyclic: bool) -> tuple[list[tuple[DataFrame, int]], DataFrame, bool]:
    """Take nodes out of ``e(src, tgt, w)`` until few are left.

    Gives the rounds, each with the number of nodes that went and lay on a
    cycle of two; the edges of the last nodes; and whether these are few.
    The number of rounds hardly grows with the length of the paths.
    """
    rounds: list[tuple[DataFrame, int]] = []
    limit, nodes = 64, _ends(e).select("node").distinct().count()
    while nodes > FEW_NODES:
        seen, count = Observation(), lambda condition: F.count(F.when(F.expr(condition), 1))
        others = lambda which: f"transform(filter(edges, x -> {which}), x -> x.other)"
        taken = _checkpoint(_take_out(e, len(rounds), limit, cyclic).observe(
            seen, count("true").alias("nodes"), count("gone").alias("gone"),
            count(f"gone AND arrays_overlap({others('x.out')}, {others('NOT x.out')})").alias("pairs")))
        before, gone, pairs = (int(seen.get[name]) for name in ("nodes", "gone", "pairs"))
        rounds.append((taken, pairs))
        e = taken.select(F.inline("left")).groupBy("src", "tgt").agg(F.max("w").alias("w"))
        nodes = before - gone
        if cyclic and limit > 4096 and gone * 100 < before:
            return rounds, _checkpoint(e), False
        if gone * 16 < before:
            limit = min(2 * limit, 1 << 60)
    return rounds, _checkpoint(e), True


def _longest_paths(e: DataFrame) -> DataFrame:
    """``src, tgt, w``: the longest path between any two nodes of a small graph; each round doubles the number of edges in a path.

    On a cycle all edges must have length 0.
    """
    before, now = None, (0, 0)
    while before != now:
        before = now
        longer = e.join(e.select(F.col("src").alias("tgt"), F.col("tgt").alias("end"), F.col("w").alias("more")), "tgt").select(
            "src", F.col("end").alias("tgt"), (F.col("w") + F.col("more")).alias("w"))
        seen = Observation()
        e = _checkpoint(e.select("src", "tgt", "w").union(longer).groupBy("src", "tgt").agg(F.max("w").alias("w")).observe(
            seen, F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("w"), F.lit(0)).alias("w")))
        now = (int(seen.get["n"]), int(seen.get["w"]))
    return e


def _named_components(e: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Some strongly connected sets of ``e``, as ``node, component``, and the edges between all other nodes.

    Each round passes on the smallest name that reaches a node. A node whose
    label is its own name is the smallest of its set; walking backward from
    it, within the same label, finds the others.
    """
    nodes = e.select(F.explode(F.array("src", "tgt")).alias("node")).distinct()
    label, changed = _checkpoint_counting(nodes.select("node", F.col("node").alias("label")), F.lit(True))
    while changed:
        pushed = e.join(label.select(F.col("node").alias("src"), F.col("label").alias("_in")), "src") \
            .groupBy(F.col("tgt").alias("node")).agg(F.min("_in").alias("_in"))
        step = label.join(pushed, "node", "left").select(
            "node", F.least("label", F.coalesce("_in", "label")).alias("label"),
            (F.col("_in") < F.col("label")).alias("_changed"))
        label, changed = _checkpoint_counting(step, F.col("_changed"))
        label = label.drop("_changed")
    member, changed = _checkpoint_counting(
        label.select("node", "label", (F.col("node") == F.col("label")).alias("in_scc")), F.lit(True))
    while changed:
        marked = member.where("in_scc").select(F.col("node").alias("tgt"), F.col("label").alias("_l"))
        reach = e.join(marked, "tgt").join(
            member.select(F.col("node").alias("src"), F.col("label").alias("_l")), ["src", "_l"]) \
            .select(F.col("src").alias("node")).distinct().withColumn("_hit", F.lit(True))
        step = member.join(reach, "node", "left").select(
            "node", "label", (F.col("in_scc") | F.coalesce("_hit", F.lit(False))).alias("in_scc"),
            (~F.col("in_scc") & F.coalesce("_hit", F.lit(False))).alias("_changed"))
        member, changed = _checkpoint_counting(step, F.col("_changed"))
        member = member.drop("_changed")
    scc = member.where("in_scc").select("node", F.col("label").alias("component"))
    sizes = scc.groupBy("component").agg(F.count(F.lit(1)).alias("_size"))
    rest = e.join(scc.select(F.col("node").alias("src")), "src", "left_anti").join(
        scc.select(F.col("node").alias("tgt")), "tgt", "left_anti").select("src", "tgt")
    return scc.join(sizes.where(F.col("_size") > 1), "component").select("node", "component"), rest


def dependency_cycles(edges: DataFrame) -> DataFrame:
    """Nodes on a directed cycle, with ``component`` = smallest name of their strongly connected set.

    Nodes are taken out round by round, keeping the paths between the others,
    until few are left, whose paths are worked out in full. Going back through
    the rounds, a node belongs to a component if one of its outputs and one of
    its inputs do. Only a large core whose nodes nearly all are neighbours is
    searched by passing on names. A node with an edge to itself is a component
    on its own.
    """
    e = _checkpoint(_distinct_edges(edges))
    rounds, core, few = _thin_out(e.where("src <> tgt").withColumn("w", F.lit(0)), cyclic=True)
    if few:
        paths = _longest_paths(core)
        found = paths.join(paths.select(F.col("tgt").alias("src"), F.col("src").alias("tgt")), ["src", "tgt"]).groupBy(
            F.col("src").alias("node")).agg(F.min("tgt").alias("component"))
    else:
        found, rest = _named_components(core.select("src", "tgt"))
        found = found.unionByName(dependency_cycles(rest))
    found, known = _checkpoint_counting(found, F.lit(True))
    for taken, pairs in reversed(rounds):
        if known or pairs:
            near = taken.where("gone").select(F.col("node").alias("taken"), F.inline("edges")).withColumnRenamed("other", "node")
            joined = near.join(found, "node", "left").groupBy("taken", F.coalesce("component", "node").alias("component")).agg(
                F.collect_set("node").alias("others"), F.min("out").alias("all_out"), F.max("out").alias("any_out"))
            joined = joined.where("any_out AND NOT all_out").select(F.explode(F.expr("concat(array(taken), others)")).alias("node"), "component")
            found, known = _checkpoint_counting(found.unionByName(joined).distinct(), F.lit(True))
    own = e.where("src = tgt").select(F.col("src").alias("node"), F.col("src").alias("component"))
    found = found.unionByName(own.join(found, "node", "left_anti"))
    return found.join(found.groupBy("component").agg(F.min("node").alias("name")), "component").select(
        "node", F.col("name").alias("component"))


def _longest_path_to(e: DataFrame) -> DataFrame:
    """``node, wave``: the length of the longest path of ``e(src, tgt, w)``, which has no cycle, to each node; those at 0 may lack."""
    rounds, core, _ = _thin_out(e, cyclic=False)
    found = _checkpoint(_longest_paths(core).groupBy(F.col("tgt").alias("node")).agg(F.max("w").alias("wave")))
    for taken, _ in reversed(rounds):
        into = taken.where("gone").select(F.col("node").alias("taken"), F.inline("edges")).where("NOT out").withColumnRenamed("other", "node")
        found = _checkpoint(found.unionByName(into.join(found, "node", "left").groupBy(F.col("taken").alias("node")).agg(
            F.max(F.col("w") + F.coalesce("wave", F.lit(0))).alias("wave"))))
    return found


def waves(edges: DataFrame, counted: Column) -> DataFrame:
    """``node, component, wave`` for every node of ``edges(src, tgt)``; cycles are taken as one.

    Nodes that reach each other form a component, named by its smallest node;
    any other node is one of its own. ``counted``, an expression of ``node``,
    tells which nodes count as steps. A component's wave is the largest number
    of other components with such nodes on a path that leads to it.

    The number of rounds hardly grows with the length of the paths.
    """
    e = _checkpoint(_distinct_edges(edges))
    cycles = dependency_cycles(e)
    nodes = e.select(F.explode(F.array("src", "tgt")).alias("node")).distinct()
    members = _checkpoint(nodes.join(cycles, "node", "left").select("node", F.coalesce("component", "node").alias("component")))
    steps = members.groupBy("component").agg(F.max(counted.cast("int")).alias("w"))
    lead = lambda end: members.select(F.col("node").alias(end), F.col("component").alias(f"{end}_lead"))
    between = _checkpoint(e.join(lead("src"), "src").join(lead("tgt"), "tgt").where("src_lead <> tgt_lead").select(
        F.col("src_lead").alias("component"), F.col("tgt_lead").alias("tgt")).distinct().join(steps, "component").select(
        F.col("component").alias("src"), "tgt", "w"))
    found = _longest_path_to(between).withColumnRenamed("node", "component")
    return members.join(found, "component", "left").select("node", "component", F.coalesce("wave", F.lit(0)).alias("wave"))
