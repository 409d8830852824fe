"""PageRank by power iteration, with a guaranteed error bound on every score."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pennant.operators.joins import (
    broadcast_if_small,
    can_broadcast,
    null_safe_join,
    union_by_name,
    repartition_by_key,
)
from pennant.sources.workspace import cached, materialize_with_metrics

_STEPS_PER_CHECK = 6


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 0.001,
    max_steps: int = 400,
) -> DataFrame:
    """Compute each `node`'s PageRank `score`. Scores sum to 1; dangling nodes distribute theirs uniformly.

    Args:
        nodes: One column of node ids. Duplicates are allowed.
        edges: Three columns: source, target and a positive weight. One row per source and target.
        damping: Fraction of a node's score propagated along its outgoing edges.
        tolerance: Maximum relative error allowed in any score.
        max_steps: Maximum number of iterations before raising an error.
    """
    links, (n_links, n_nodes, dangling_mass) = materialize_with_metrics(
        _transition_probabilities(
            nodes.toDF("source").distinct(), edges.toDF("source", "target", "weight")
        ),
        "count(*)",
        "count(is_dead_end)",
        "avg(double(is_dead_end))",
    )
    scores = (
        links.filter("is_dead_end IS NOT NULL")
        .select("target", F.lit(1 / max(n_nodes, 1)))
        .toDF("node", "score")
    )
    if n_nodes == 0:
        return scores

    # If the scores can be broadcast, partitioning the links by target makes each iteration shuffle-free.
    # Skew is bounded because no target has more links than the broadcast has rows.
    with cached(
        repartition_by_key(links, "target", n_links)
        if can_broadcast(n_nodes)
        else links
    ) as links:
        for _ in range(0, max_steps, _STEPS_PER_CHECK):
            # The uniform teleport term only scales the fixed point, so it can be held constant for a
            # few iterations as long as the scores are normalised afterwards.
            teleport = (1 - damping + damping * dangling_mass) / n_nodes
            for _ in range(_STEPS_PER_CHECK):
                source_scores = broadcast_if_small(
                    scores.selectExpr("node AS source", "score"), n_nodes
                )
                scores = _propagate_scores(links, source_scores, damping, teleport)
            scores, (total, dangling_total, max_delta) = materialize_with_metrics(
                scores,
                "sum(score)",
                "sum(if(is_dead_end, score, 0))",
                "max(abs(score - previous))",
            )
            scores = scores.select("node", (F.col("score") / total).alias("score"))
            dangling_mass = dangling_total / total
            # Errors propagate exactly like the teleport term. If no score changes by more than a fraction of
            # that term, each relative error is bounded by that fraction, or twice that after normalisation.
            if 2 * max_delta <= tolerance * (teleport - max_delta):
                return scores
    raise RuntimeError(
        f"PageRank did not reach a tolerance of {tolerance} in {max_steps} steps."
    )


def _transition_probabilities(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute each edge's `share` of its source's outgoing weight, and add a zero-weight self-loop per node.

    The self-loops retain nodes with no incoming edges across iterations. Only they have a non-null `is_dead_end`.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("weight_out"))
    transitions = null_safe_join(edges, out_weights, ["source"]).selectExpr(
        "source", "target", "weight / weight_out AS share"
    )
    self_loops = nodes.join(out_weights, "source", "left").selectExpr(
        "source", "source AS target", "0D AS share", "weight_out IS NULL AS is_dead_end"
    )
    return union_by_name([transitions, self_loops])


def _propagate_scores(
    links: DataFrame, source_scores: DataFrame, damping: float, teleport: float
) -> DataFrame:
    return (
        null_safe_join(links, source_scores, ["source"])
        .groupBy("target")
        .agg(
            F.expr(f"{damping}D * sum(share * score) + {teleport}D AS score"),
            F.expr("max(score) FILTER (WHERE is_dead_end IS NOT NULL) AS previous"),
            F.expr("max(is_dead_end) AS is_dead_end"),
        )
        .withColumnRenamed("target", "node")
    )
