"""Iterative graph operators over DataFrames: ancestor chains, components and PageRank.

Each iteration is a few joins and partial aggregations; lineage is cut with
reliable checkpoints into the session's checkpoint folder, so a lost
executor recomputes at most one iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postwave.operators.joins import HOT_ROWS, skew_safe_join
from postwave.session import ensure_checkpoint_dir


def _cut(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def follow_to_root(nodes: DataFrame, node: str = "node", parent: str = "parent", hot_rows: int = HOT_ROWS) -> DataFrame:
    """Follow ``parent`` links to the top-most ancestor of every node, by pointer doubling.

    ``nodes`` has one row per node with its parent (null for none; parents
    must be nodes).  Returns ``node, root, hops``.  Each round squares the
    jump length, so chains of length L take about log2(L) rounds; rows that
    already point at a root leave the active set.  Links that form a cycle
    have no root and raise ``ValueError``: after enough rounds to cross every
    active node, whoever is still active goes round in circles.  An ancestor
    that more than ``hot_rows`` nodes point at is joined by broadcast.
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    state = nodes.select(
        F.col(node).alias("node"),
        F.coalesce(F.col(parent), F.col(node)).alias("anc"),
        F.when(F.col(parent).isNotNull(), F.lit(1).cast("long")).otherwise(F.lit(0).cast("long")).alias("hops"),
    )
    roots = state.where(F.col("hops") == 0).select(F.col("node").alias("anc"), F.lit(True).alias("at_root"))
    state = _cut(state)
    state = _cut(skew_safe_join(state, roots, "anc", hot_rows=hot_rows).withColumn("at_root", F.coalesce("at_root", F.lit(False))))
    jump, longest = 1, None
    while True:
        active = state.where(~F.col("at_root"))
        left = active.count()
        if left == 0:
            break
        longest = left + 1 if longest is None else longest
        if jump > longest:
            raise ValueError(f"{left} nodes have no root: their parent links form a cycle")
        jump *= 2
        done = state.where(F.col("at_root"))
        step = state.select(
            F.col("node").alias("anc"), F.col("anc").alias("next_anc"),
            F.col("hops").alias("next_hops"), F.col("at_root").alias("next_root"),
        )
        moved = skew_safe_join(active, step, "anc", "inner", rows=left, hot_rows=hot_rows).select(
            "node", F.col("next_anc").alias("anc"), (F.col("hops") + F.col("next_hops")).alias("hops"),
            F.col("next_root").alias("at_root"),
        )
        state = _cut(done.unionByName(moved))
    return state.select("node", F.col("anc").alias("root"), F.col("hops").cast("int").alias("hops"))


def component_labels(edges: DataFrame, src: str = "src", dst: str = "dst", hot_rows: int = HOT_ROWS) -> DataFrame:
    """``node, component`` for every node with an edge; a component is named by its smallest node.

    Alternates the large-star and small-star operations of Kiveris et al.
    (2014) until the edge set stops changing; at that point every edge joins
    a node to its component's minimum.  Each round is a partial ``min`` and a
    join with one row per node, where the few hubs with more than ``hot_rows``
    neighbours are broadcast.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    e = edges.select(F.col(src).alias("u"), F.col(dst).alias("w")).where(F.col("u") != F.col("w"))
    e = _cut(e.select(F.greatest("u", "w").alias("u"), F.least("u", "w").alias("w")).distinct())

    def large_star(x: DataFrame) -> DataFrame:
        nb = x.unionByName(x.select(F.col("w").alias("u"), F.col("u").alias("w")))
        m = nb.groupBy("u").agg(F.least(F.min("w"), F.col("u")).alias("m"))
        linked = skew_safe_join(nb, m, "u", "inner", rows=2 * now[0], hot_rows=hot_rows)
        return linked.where(F.col("w") > F.col("u")).select(F.col("w").alias("u"), F.col("m").alias("w")).distinct()

    def small_star(x: DataFrame) -> DataFrame:
        # Every edge already runs from the larger node to the smaller one.
        m = x.groupBy("u").agg(F.min("w").alias("m"))
        linked = skew_safe_join(x, m, "u", "inner", rows=2 * now[0], hot_rows=hot_rows).select(F.col("w").alias("u"), F.col("m").alias("w")).where(F.col("u") != F.col("w"))
        return linked.unionByName(m.select("u", F.col("m").alias("w"))).distinct()

    def mark(x: DataFrame) -> tuple:
        return tuple(x.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "w"))).first())

    before, now = None, mark(e)
    while now != before:
        e = _cut(small_star(_cut(large_star(e))))
        before, now = now, mark(e)
    return e.select(F.col("u").alias("node"), F.col("w").alias("component")).unionByName(
        e.select(F.col("w").alias("node"), F.col("w").alias("component")).distinct())


def connected_components(vertices: DataFrame, edges: DataFrame, vertex: str = "v", src: str = "src", dst: str = "dst") -> DataFrame:
    """``v, component`` for all vertices; one without edges is its own component."""
    label = component_labels(edges, src, dst).withColumnRenamed("node", "v")
    return vertices.select(F.col(vertex).alias("v")).distinct().join(label, "v", "left").select(
        "v", F.coalesce("component", "v").alias("component"))


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-12, max_iter: int = 300) -> DataFrame:
    """PageRank with dangling-mass redistribution, iterated to an L1 change below ``tol``.

    ``nodes`` has column ``node``; ``edges`` has ``src, dst, weight`` (weights
    summed per pair).  Each iteration shuffles only the contributions, and
    reads two scalars (dangling mass, change) on the driver.  Each iteration's
    ranks are checkpointed: a step reads the previous ranks twice, so without
    a cut the plan would double in size every iteration.
    """
    spark = nodes.sparkSession
    ensure_checkpoint_dir(spark)
    nodes = _cut(nodes.select("node").distinct())
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("rank", F.lit(None).cast("double"))
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("out_w"))
    links = _cut(edges.join(out_w, "src").select("src", "dst", (F.col("weight") / F.col("out_w")).alias("p")))
    has_out = out_w.select(F.col("src").alias("node"), F.lit(True).alias("has_out"))
    ranks = _cut(nodes.join(has_out, "node", "left").select(
        "node", F.coalesce("has_out", F.lit(False)).alias("has_out"), F.lit(1.0 / n).alias("rank")
    ))
    base = (1.0 - damping) / n
    for _ in range(max_iter):
        dangling = ranks.where(~F.col("has_out")).agg(F.sum("rank")).first()[0] or 0.0
        contrib = links.join(ranks.select(F.col("node").alias("src"), "rank"), "src").groupBy("dst").agg(
            F.sum(F.col("p") * F.col("rank")).alias("c")
        )
        new = ranks.join(contrib.withColumnRenamed("dst", "node"), "node", "left").select(
            "node", "has_out",
            (F.lit(base + damping * dangling / n) + F.lit(damping) * F.coalesce("c", F.lit(0.0))).alias("rank"),
            F.col("rank").alias("_old"),
        )
        new = _cut(new)
        delta = new.agg(F.sum(F.abs(F.col("rank") - F.col("_old")))).first()[0] or 0.0
        ranks = new.drop("_old")
        if delta < tol:
            return ranks.select("node", "rank")
    raise RuntimeError(f"ranks still change by {delta:.3g} after {max_iter} iterations")
