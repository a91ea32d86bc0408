"""Graph algorithms on edge tables with the columns ``source`` and ``target``.

Each iteration is a join and an aggregation, so high-degree nodes are partially aggregated before
the shuffle. Intermediate results are checkpointed to the shared directory to truncate lineage.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcarbon.operators.joins import (
    MAX_BROADCAST_ROWS,
    broadcast_if_few,
    join_null_safe,
)
from cabcarbon.session import checkpoint_dataframe, materialize_shuffles

_STEPS_PER_CHECKPOINT = 5

# The fraction of its score that the PageRank hub retains in each iteration. This stops scores from
# oscillating between the hub and dangling nodes.
_HUB_SELF_LOOP_WEIGHT = 0.4


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the minimum node in its component. Roots have no row.

    This is the alternating large-star and small-star algorithm of Kiveris et al., "Connected
    Components in MapReduce and Beyond" (2014). Each iteration roughly halves every path's length.
    """
    links = edges.select(
        F.greatest("source", "target").alias("node"),
        F.least("source", "target").alias("root"),
    )
    links = checkpoint_dataframe(links.filter("node <> root").distinct())
    while not _is_star_forest(links):
        links = checkpoint_dataframe(
            _small_star(_large_star(materialize_shuffles(links)))
        )
    return links


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum node in its neighbourhood."""
    min_roots = links.groupBy("node").agg(F.min("root")).toDF("root", "lowest")
    joined = join_null_safe(links, min_roots, ["root"], "left")
    return joined.select("node", F.coalesce("lowest", "root").alias("root")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the minimum among them."""
    min_roots = links.groupBy("node").agg(F.min("root").alias("lowest"))
    child = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    relinked = join_null_safe(links, min_roots, ["node"]).select(child, "lowest")
    return relinked.toDF("node", "root").distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every non-root node has degree one."""
    endpoints = links.selectExpr(
        "stack(2, node, true, root, false) AS (node, has_root)"
    )
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("links"), F.max("has_root").alias("leaf")
    )
    return degrees.filter("leaf AND links > 1").isEmpty()


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node``, normalized to sum to 1.

    Edges must have a positive ``weight``. Teleportation is modelled with a virtual hub node, which
    collects the score not propagated along edges and redistributes it uniformly. This preserves
    score ratios and makes each iteration one join and one sum, with no global aggregate in between.
    """
    endpoints = edges.selectExpr(
        "stack(2, source, weight, target, NULL) AS (source, weight)"
    )
    nodes = checkpoint_dataframe(
        endpoints.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    )
    node_count = nodes.count()
    if node_count == 0:
        return nodes.toDF("node", "score")
    transitions = checkpoint_dataframe(
        _build_transition_edges(edges, nodes, node_count, damping)
    )
    scores = transitions.filter("source.id IS NULL").selectExpr(
        "target AS source", "share AS score"
    )
    delta = math.inf
    join_hint = "broadcast" if node_count < MAX_BROADCAST_ROWS else "shuffle_hash"
    while delta > tolerance:
        previous_scores = scores.selectExpr("source", "score AS before")
        for _ in range(_STEPS_PER_CHECKPOINT):
            contributions = transitions.join(scores.hint(join_hint), "source")
            new_score = F.sum(F.col("score") * F.col("share")).alias("score")
            scores = contributions.groupBy(F.col("target").alias("source")).agg(
                new_score
            )
        comparison = checkpoint_dataframe(
            scores.join(previous_scores.hint(join_hint), "source")
        )
        delta, non_hub_total = comparison.selectExpr(
            "sum(abs(score - before))",
            "sum(score) FILTER (WHERE source.id IS NOT NULL)",
        ).first()
        scores = comparison.drop("before")
    return scores.filter("source.id IS NOT NULL").select(
        F.col("source.id").alias("node"),
        (F.col("score") / non_hub_total).alias("score"),
    )


def _build_transition_edges(
    edges: DataFrame, nodes: DataFrame, node_count: int, damping: float
) -> DataFrame:
    """Return the transition probability (``share``) from each ``source`` to each ``target``.

    Both are structs with a single ``id`` field, so a regular equi-join matches the hub's null id.
    """
    node, hub = F.col("source"), F.lit(None)
    edge_transitions = edges.join(nodes, "source").select(
        "source",
        "target",
        (F.col("weight") / F.col("outgoing") * damping).alias("share"),
    )
    to_hub = nodes.select(
        node, hub, F.when(F.isnull("outgoing"), 1.0).otherwise(1 - damping)
    )
    from_hub = nodes.select(hub, node, F.lit((1 - _HUB_SELF_LOOP_WEIGHT) / node_count))
    hub_self_loop = edges.sparkSession.range(0, 1, 1, 1).select(
        hub, hub, F.lit(_HUB_SELF_LOOP_WEIGHT)
    )
    return (
        edge_transitions.union(to_hub.union(from_hub).union(hub_self_loop))
        .selectExpr(
            "struct(source AS id) AS source", "struct(target AS id) AS target", "share"
        )
        .hint("rebalance", "source")
    )


def shortest_paths(edges: DataFrame, tolerance: float = 1e-10) -> DataFrame:
    """Compute the shortest path ``length`` for every reachable pair of distinct nodes.

    Each iteration self-joins the best known paths, doubling the maximum hop count, so n nodes need
    about log2(n) iterations. Lengths must be positive.
    """
    num_partitions = edges.sparkSession.sparkContext.defaultParallelism
    paths = edges.filter("source <> target").groupBy("source", "target")
    paths = checkpoint_dataframe(
        paths.agg(F.min("length").alias("length"), F.lit(True).alias("improved"))
    )
    while not paths.filter("improved").isEmpty():
        first = paths.toDF("source", "via", "first_length", "first_improved")
        second = paths.toDF("via", "target", "second_length", "second_improved")
        # The join has a high fan-out, so it needs more partitions than its input size suggests.
        candidate_paths = (
            first.repartition(num_partitions, "source")
            .join(broadcast_if_few(second), "via")
            .filter("source <> target AND (first_improved OR second_improved)")
            .selectExpr("source", "target", "first_length + second_length AS length")
        )
        known_paths = paths.select(
            "source", "target", "length", F.col("length").alias("known")
        )
        min_length = F.min("length")
        is_improved = F.coalesce(min_length < F.min("known") - tolerance, F.lit(True))
        paths = checkpoint_dataframe(
            known_paths.unionByName(candidate_paths, allowMissingColumns=True)
            .groupBy("source", "target")
            .agg(min_length.alias("length"), is_improved.alias("improved"))
        )
    return paths.drop("improved")
