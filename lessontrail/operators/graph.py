"""Graph algorithms implemented with joins and aggregations.

Lineage is truncated by writing to shared storage, so losing an executor recomputes at most one
step. Joining materialized tables also lets Spark broadcast a side that has become small, and
split partitions skewed by high-degree nodes.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lessontrail.sources.scratch import materialize, create_workspace

_WALK_STEPS = 3
_STEPS_PER_WRITE = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges (``src``, ``dst``) with its ``component``.

    The label is an arbitrary node of the component. Uses randomised contraction (Bögeholz,
    Brand and Todor, 2020): every node walks a few steps, each to the neighbour with the lowest
    hash, and merges into the visited node with the lowest hash. Reseeding the hash shrinks the
    graph by a constant factor per iteration, so even a long chain converges in O(log n)
    iterations, and a star in one.
    """
    contractions = []
    edges = materialize(_normalize_edges(edges))
    while not edges.isEmpty():
        contractions.append(materialize(_contract_nodes(edges, seed=len(contractions))))
        for end in ("src", "dst"):
            mapping = contractions[-1].withColumnRenamed("node", end)
            edges = (
                edges.join(mapping, end)
                .withColumn(end, F.col("component"))
                .select("src", "dst")
            )
        edges = materialize(_normalize_edges(edges))

    labels = edges.toDF("node", "component")
    for contraction in reversed(contractions):
        labels = contraction.join(
            labels.toDF("component", "root"), "component", "left"
        ).select("node", F.coalesce("root", "component").alias("component"))
    return labels


def clique_edges(cliques: DataFrame) -> DataFrame:
    """Connect each ``nodes`` array as a star around its first node, avoiding all-pairs edges."""
    return cliques.selectExpr("nodes[0] AS src", "explode(nodes) AS dst")


def nearest_sources(cliques: DataFrame, sources: DataFrame) -> DataFrame:
    """Compute multi-source shortest paths from each ``node`` in ``sources``, with no depth limit.

    Each row of ``cliques`` holds a short array of mutually connected ``nodes``. For every
    reachable ``node``, returns ``hops`` and the nearest ``source``, breaking ties by the
    smallest source.

    In each iteration, nodes whose label improved propagate it along the edges, which are
    materialized once. Chains are compressed first, so the iteration count grows only with the
    number of branching nodes on a path.
    """
    sources = materialize(sources.select("node").distinct())
    edges = _compress_chains(
        cliques.selectExpr("explode(nodes) AS node", "nodes")
        .selectExpr("node", "explode(array_remove(nodes, node)) AS via")
        .distinct(),
        sources,
    )
    folder = create_workspace(cliques.sparkSession)
    updates = sources.selectExpr(
        "node", "named_struct('hops', 0, 'source', node) AS label"
    )
    reader = cliques.sparkSession.read.schema(updates.schema)
    iteration = 0
    while True:
        iteration += 1
        updates.write.parquet(f"{folder}/{iteration}")
        frontier = reader.parquet(f"{folder}/{iteration}")
        labels = reader.parquet(f"{folder}/*")
        if frontier.isEmpty():
            return (
                labels.groupBy("node")
                .agg(F.min("label").alias("best"))
                .select("node", "best.*")
            )
        next_label = F.col("label").withField(
            "hops", F.col("label.hops") + F.col("hops")
        )
        messages = edges.join(frontier.toDF("via", "label"), "via")
        is_not_improved = F.expr("node = known_node AND label >= known_label")
        updates = (
            messages.groupBy("node")
            .agg(F.min(next_label).alias("label"))
            .join(
                labels.toDF("known_node", "known_label"), is_not_improved, "left_anti"
            )
        )


def walk(start: DataFrame, edges: DataFrame, steps: int) -> DataFrame:
    """Return the propagated ``value`` per ``node`` after each ``step`` from 0 to ``steps``.

    In each step, a ``dst`` node receives the sum of ``weight`` times the ``src`` value over its
    incoming edges. A node that is not reached in a step has no row for that step.
    """
    edges = materialize(edges)
    values = start.select("node", "value")
    results = [values.withColumn("step", F.lit(0))]
    pending = []
    for step in range(1, steps + 1):
        values = (
            edges.join(values, F.col("src") == F.col("node"))
            .groupBy(F.col("dst").alias("node"))
            .agg(F.sum(F.col("weight") * F.col("value")).alias("value"))
            .filter("node IS NOT NULL")
        )
        pending.append(values.withColumn("step", F.lit(step)))
        if len(pending) == _STEPS_PER_WRITE or step == steps:
            results.append(materialize(reduce(DataFrame.union, pending)))
            values = results[-1].filter(F.col("step") == step).drop("step")
            pending = []
    return reduce(DataFrame.union, results)


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Return weighted PageRank as ``node`` and ``value`` after a fixed number of iterations.

    Rank mass lost to damping or dangling nodes in an iteration is redistributed uniformly. The
    result is therefore a sum of walks that each start from a uniform teleport weight. The weights
    are derived from one total per step, so no hot key has to collect or distribute all scores.
    """
    edges = materialize(edges)
    nodes = materialize(nodes.selectExpr("node", "1D AS value"))
    out_weights = materialize(
        edges.groupBy("src").agg(F.sum("weight").alias("outgoing"))
    )
    weight = (damping * F.col("weight") / F.col("outgoing")).alias("weight")
    walks = walk(
        nodes, edges.join(out_weights, "src").select("src", "dst", weight), iterations
    )
    totals = dict(walks.groupBy("step").sum("value").collect())
    # Newest first, so a weight's index is the number of steps it has been propagated.
    teleport_weights = []
    for _ in range(iterations + 1):
        edge_mass = sum(
            w * totals.get(step, 0) for step, w in enumerate(teleport_weights, start=1)
        )
        teleport_weights.insert(0, (1 - edge_mass) / totals.get(0, 1))
    score = F.sum(F.col("value") * F.lit(teleport_weights)[F.col("step")])
    return walks.groupBy("node").agg(score.alias("value"))


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = ["least(src, dst) AS src", "greatest(src, dst) AS dst"]
    return edges.filter("src != dst").selectExpr(*endpoints).distinct()


def _contract_nodes(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to the ``component`` it merges into in one contraction iteration."""

    def sort_key(column: str) -> str:
        return f"named_struct('hash', xxhash64({column}, {seed}), 'node', {column})"

    next_hops = materialize(
        edges.selectExpr("stack(2, src, dst, dst, src) AS (here, next)")
        .groupBy("here")
        .agg(F.expr(f"min({sort_key('next')}).node AS next"))
    )
    walks = next_hops.selectExpr(
        "here AS node",
        "next AS here",
        f"least({sort_key('here')}, {sort_key('next')}) AS lowest",
    )
    for _ in range(_WALK_STEPS - 1):
        walks = walks.join(next_hops, "here").selectExpr(
            "node", "next AS here", f"least(lowest, {sort_key('next')}) AS lowest"
        )
    return walks.selectExpr("node", "lowest.node AS component")


def _compress_chains(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Extend each edge from ``node`` through its neighbour ``via`` to the end of its chain.

    An edge is active while it ends at a non-source node with exactly one other neighbour,
    ``ahead``. Each iteration joins every active edge to its successor, doubling its ``hops``
    (pointer jumping).
    """
    edges = materialize(edges)
    chain_nodes = (
        edges.groupBy("via")
        .agg(
            F.min("node").alias("one"),
            F.max("node").alias("other"),
            F.count("*").alias("degree"),
        )
        .filter("degree = 2")
        .join(sources.toDF("via"), "via", "left_anti")
    )
    edges = materialize(
        edges.join(chain_nodes, "via", "left").selectExpr(
            "node",
            "via AS first",
            "via",
            "1 AS hops",
            "if(node = one, other, one) AS ahead",
            "via AS lowest",
        )
    )
    while not (active_edges := edges.filter("ahead IS NOT NULL")).isEmpty():
        successors = edges.select(F.struct(*edges.columns).alias("rest"))
        extended = (
            active_edges.join(
                successors, F.expr("via = rest.node AND ahead = rest.first")
            )
            # Drop cycles, which never end: both halves have the same lowest node.
            .filter("lowest != rest.lowest").selectExpr(
                "node",
                "first",
                "rest.via",
                "hops + rest.hops",
                "rest.ahead",
                "least(lowest, rest.lowest)",
            )
        )
        edges = materialize(edges.filter("ahead IS NULL").union(extended))
    return edges.select("node", "via", "hops")
