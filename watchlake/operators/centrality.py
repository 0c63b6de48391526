"""Ranking videos by their centrality in viewer journeys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, try_divide, when

from watchlake.operators.frames import lookup_join, filter_not_null
from watchlake.operators.sessions import filter_journey_plays, compute_transition_shares
from watchlake.scratch import drop_temp_tables, materialize, materialize_measured

DAMPING = 0.85
TOLERANCE = 1e-10
# Iterations run in one Spark job before scores are materialized and checked for convergence.
STEPS_PER_JOB = 8


def compute_journey_rank(
    plays: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE
) -> DataFrame:
    """Compute the PageRank `score` of each video in the video transition graph."""
    videos = filter_journey_plays(plays).select("media_id").distinct()
    edges = compute_transition_shares(plays).select("from_media", "to_media", "share")
    return compute_page_rank(videos, edges, damping, tolerance).toDF(
        "media_id", "score"
    )


def compute_page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = DAMPING,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Compute PageRank as (`node`, `score`) from non-null `nodes` and (source, target, normalized out-weight) `edges`.

    Power iteration runs until the estimated relative error of every score is below `tolerance`.
    Dangling nodes redistribute their score to all nodes through a virtual node with a null id. Each
    iteration is then a join and a sum with no global aggregate, and the real nodes' scores only need
    to be normalized to sum to 1 at the end.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    nodes, metrics = materialize_measured(nodes.toDF("node"), "nodes", count=count("*"))
    uniform_weight = 1 / max(metrics["count"], 1)
    scores = nodes.withColumn("score", lit(uniform_weight))
    if not metrics["count"]:
        return scores
    edges = materialize(
        _add_dangling_node_links(
            nodes, edges.toDF("node", "target", "share"), uniform_weight
        ),
        "links",
    )
    slowest_decay = damping**STEPS_PER_JOB
    # Every score is at least its teleport term, which bounds the error even if floating-point noise dominates the deltas.
    error_bound = 2 / ((1 - damping) * uniform_weight)
    previous_delta, stale_tables = None, []
    while True:
        materialized, delta, total = _run_power_iterations(
            scores, edges, damping, uniform_weight
        )
        drop_temp_tables(*stale_tables)
        scores = materialized.drop("before")
        stale_tables = [materialized]
        decay = (
            min(delta / previous_delta, slowest_decay)
            if previous_delta
            else slowest_decay
        )
        error_bound *= slowest_decay
        if min(delta * decay / (1 - decay), error_bound) <= tolerance:
            drop_temp_tables(edges)
            return filter_not_null(scores, "node").withColumn(
                "score", col("score") / total
            )
        previous_delta = delta


def _run_power_iterations(
    previous_scores: DataFrame, edges: DataFrame, damping: float, uniform_weight: float
) -> tuple[DataFrame, float, float]:
    """Run one job's iterations; return the old and new scores, the maximum relative change and the real nodes' total."""
    teleport = when(
        col("target").isNotNull(), (1 - damping) * uniform_weight
    ).otherwise(0.0)
    next_score = (teleport + damping * F.sum(col("score") * col("share"))).alias(
        "score"
    )
    scores = previous_scores
    # Without the join hint, Spark would collect and broadcast all edges or all scores on every iteration.
    for _ in range(STEPS_PER_JOB):
        contributions = lookup_join(edges, scores.hint("shuffle_hash"), "node", "inner")
        scores = contributions.groupBy("target").agg(next_score).toDF("node", "score")
    materialized, metrics = materialize_measured(
        lookup_join(
            scores, previous_scores.toDF("node", "before").hint("shuffle_hash"), "node"
        ),
        "scores",
        change=F.max(F.abs(try_divide("before", "score") - 1)),
        total=F.sum(when(col("node").isNotNull(), col("score"))),
    )
    return materialized, metrics["change"], metrics["total"]


def _add_dangling_node_links(
    nodes: DataFrame, edges: DataFrame, uniform_weight: float
) -> DataFrame:
    """Add edges from dangling nodes to the virtual node, and from the virtual node to every node.

    Zero-weight self-loops keep nodes with no incoming edges in every iteration's result.
    """
    virtual_node = lit(None)
    dangling_nodes = nodes.join(edges.select("node").distinct(), "node", "left_anti")
    return (
        edges.union(dangling_nodes.select("node", virtual_node, lit(1.0)))
        .union(nodes.select(virtual_node, "node", lit(uniform_weight)))
        .union(nodes.select("node", "node", lit(0.0)))
    )
