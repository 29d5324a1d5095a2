"""Iterative graph algorithms built on joins and aggregations, checkpointed to shared storage every iteration."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtrail.functions.measures import total
from playtrail.operators.joins import lookup
from playtrail.operators.links import resident_links
from playtrail.sources.scratch import ScratchDir, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the smallest node of its ``component``, omitting that smallest node itself.

    ``edges`` must have two columns. This alternates the large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014): long chains shrink geometrically, and no
    step collects a node's adjacency list.
    """
    src_col, dst_col = edges.columns
    links = edges.select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    with ScratchDir(edges.sparkSession) as scratch:
        links = scratch.keep(links.filter("high != low").distinct())
        while True:
            min_neighbours = links.groupBy(F.col("high").alias("low")).agg(
                F.min("low").alias("lowest")
            )
            large_star = lookup(links, min_neighbours, ["low"]).selectExpr(
                "high", "coalesce(lowest, low) AS low", "lowest IS NOT NULL AS moved"
            )
            min_neighbours = large_star.groupBy("high").agg(
                F.min("low").alias("lowest")
            )
            small_star = lookup(large_star, min_neighbours, ["high"]).selectExpr(
                "if(low = lowest, high, low) AS high",
                "lowest AS low",
                "moved OR low != lowest AS moved",
            )
            deduplicated = small_star.groupBy("high", "low").agg(
                F.bool_or("moved").alias("moved")
            )
            links, metrics = scratch.keep_and_measure(
                deduplicated, moved=F.count_if("moved")
            )
            if not metrics["moved"]:
                return materialize(links.selectExpr("high AS node", "low AS component"))


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Compute weighted PageRank from ``source, target, weight`` edges as ``node, in_weight, out_weight, score``.

    The random walk teleports with probability ``1 - damping``, and always from a dangling node (one with
    no outgoing edges). Iteration stops when every score's relative error is within ``tolerance``.
    """
    with ScratchDir(edges.sparkSession) as scratch:
        nodes, links = _build_indexed_graph(scratch.keep(edges), scratch)
        metric_exprs = {
            "size": F.count("*"),
            "mass": total("score"),
            "stranded": F.expr("sum(if(is_dead_end, score, 0))"),
        }
        # Scores keep this initial scale while iterating and are normalized to sum to 1 at the end.
        initial_ranks = nodes.selectExpr(
            "id", "out_weight = 0 AS is_dead_end", "double(in_degree + 1) AS score"
        )
        ranks, metrics = scratch.keep_and_measure(initial_ranks, **metric_exprs)
        with resident_links(links, "id") as join_links:
            while metrics["size"]:
                teleport_score = (
                    (1 - damping) * metrics["mass"] + damping * metrics["stranded"]
                ) / metrics["size"]
                next_ranks = _page_rank_step(
                    ranks, join_links(ranks), damping, teleport_score
                )
                max_relative_change = F.expr("max(abs(score - before) / before)")
                ranks, metrics = scratch.keep_and_measure(
                    next_ranks, change=max_relative_change, **metric_exprs
                )
                if metrics["change"] <= _convergence_threshold(
                    metrics["size"], damping, tolerance
                ):
                    break
        normalized_score = (F.col("score") / metrics["mass"]).alias("score")
        return materialize(
            nodes.join(ranks, "id").select(
                "node", "in_weight", "out_weight", normalized_score
            )
        )


def _build_indexed_graph(
    edges: DataFrame, scratch: ScratchDir
) -> tuple[DataFrame, DataFrame]:
    """Return nodes with a surrogate ``id`` for cheap joins, and edges with their transition probability (``share``)."""
    endpoints = edges.selectExpr(
        "stack(2, source, NULL, weight, target, weight, NULL) AS (node, entering, leaving)"
    )
    degrees = endpoints.groupBy("node").agg(
        total("entering").alias("in_weight"),
        total("leaving").alias("out_weight"),
        F.count("entering").alias("in_degree"),
    )
    nodes = scratch.keep(degrees.withColumn("id", F.monotonically_increasing_id()))
    with_source_ids = lookup(
        edges, nodes.selectExpr("node AS source", "id", "out_weight"), ["source"]
    )
    links = lookup(
        with_source_ids,
        nodes.selectExpr("node AS target", "id AS target_id"),
        ["target"],
    )
    return nodes, scratch.keep(
        links.selectExpr("id", "target_id", "weight / out_weight AS share")
    )


def _page_rank_step(
    ranks: DataFrame, scored_links: DataFrame, damping: float, teleport_score: float
) -> DataFrame:
    """Run one PageRank iteration, keeping each node's previous score in ``before``."""
    contributions = scored_links.selectExpr(
        "target_id AS id", f"{damping}D * share * score AS score"
    )
    teleports = ranks.selectExpr(
        "id", "is_dead_end", "score AS before", f"{teleport_score}D AS score"
    )
    return (
        teleports.unionByName(contributions, allowMissingColumns=True)
        .groupBy("id")
        .agg(
            F.max("is_dead_end").alias("is_dead_end"),
            F.max("before").alias("before"),
            F.sum("score").alias("score"),
        )
    )


def _convergence_threshold(node_count: int, damping: float, tolerance: float) -> float:
    """Return the relative change per iteration below which all scores are within ``tolerance``.

    A score's remaining error is at most that change times the mean number of steps since the last
    teleport. That mean is bounded because longer walks contribute geometrically less and every node
    receives a share of the teleport mass. Normalizing the scores to sum to 1 can double the error.
    """
    mean_steps = math.log(node_count / (1 - damping)) / -math.log(damping) + 1 / (
        1 - damping
    )
    return tolerance / (2 * (1 + tolerance) * mean_steps)


def bipartite_communities(edges: DataFrame, min_gain: float = 0.005) -> DataFrame:
    """Assign a ``community`` to every ``node`` in a bipartite graph of distinct ``node, peer, weight`` edges.

    Nodes are connected only through peers. The two sides are updated alternately, with each vertex joining
    the neighbouring community that maximizes modularity, as in Barber, "Modularity and community
    detection in bipartite networks" (2007). Modularity never decreases, and iteration stops when a
    node update improves it by less than ``min_gain``. Integer weights make the result deterministic.
    """
    with ScratchDir(edges.sparkSession) as scratch:
        edges, totals = scratch.keep_and_measure(
            edges, weight=F.coalesce(F.sum("weight"), F.lit(1))
        )
        strengths = {
            side: edges.groupBy(side).agg(F.sum("weight").alias(f"{side}_strength"))
            for side in ("node", "peer")
        }
        edges = scratch.keep(
            lookup(
                lookup(edges, strengths["node"], ["node"]), strengths["peer"], ["peer"]
            )
        )

        def assign_communities(
            side: str, other_side: str, fixed_assignments: DataFrame
        ) -> tuple[DataFrame, float]:
            volumes = fixed_assignments.groupBy("community").agg(
                F.sum(f"{other_side}_strength").alias("volume")
            )
            community_weights = (
                lookup(
                    edges,
                    fixed_assignments.select(other_side, "community"),
                    [other_side],
                )
                .groupBy(side, f"{side}_strength", "community")
                .agg(F.sum("weight").alias("weight"))
            )
            gain = F.expr(
                f"(weight - {side}_strength * (volume / {totals['weight']})) / {totals['weight']}"
            )
            candidates = lookup(community_weights, volumes, ["community"]).groupBy(
                side, f"{side}_strength"
            )
            best = candidates.agg(
                F.max(F.struct(gain.alias("gain"), "community")).alias("best")
            ).select("*", "best.*")
            assignments, metrics = scratch.keep_and_measure(
                best.drop("best"), modularity=total("gain")
            )
            return assignments, metrics["modularity"]

        nodes = strengths["node"].withColumn("community", F.col("node"))
        while True:
            peers, modularity_before = assign_communities("peer", "node", nodes)
            nodes, modularity_after = assign_communities("node", "peer", peers)
            if modularity_after - modularity_before < min_gain:
                return materialize(nodes.select("node", "community"))
