"""Multi-source shortest paths over a graph of steps with multiple inputs and outputs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pennant.operators.joins import broadcast_if_small, null_safe_join, union_by_name
from pennant.sources.workspace import cached, materialize, materialize_with_metrics

_VISITED_KEYS = ["source", "node"]


def find_reachable_nodes(
    sources: DataFrame, inputs: DataFrame, outputs: DataFrame
) -> DataFrame:
    """Return every other `node` reachable from each `source`, with the minimum number of `hops`.

    A step connects each of its inputs to each of its outputs. The breadth-first search runs until it
    finds no new nodes, so it handles cycles and has no depth limit. Each hop materialises only its
    new frontier, and the result is the union of those frontiers.

    Args:
        sources: One column of node ids.
        inputs: Distinct rows of two columns: step and input node.
        outputs: Distinct rows of two columns: step and output node.
    """
    edges = materialize(
        _build_edges(inputs.toDF("step", "node"), outputs.toDF("step", "node"))
    )
    frontiers = [
        materialize(
            sources.toDF("source").distinct().selectExpr("source", "source AS node")
        )
    ]
    while True:
        successors = (
            frontiers[-1]
            .join(edges, "node")
            .select("source", "to_node", "to_step")
            .distinct()
        )
        step_outputs = null_safe_join(
            successors.selectExpr("source", "to_step AS step"),
            edges.filter("step IS NOT NULL"),
            ["step"],
        )
        reached = union_by_name(
            [successors.filter("to_step IS NULL"), step_outputs]
        ).selectExpr("source", "to_node AS node")
        with cached(reached.distinct()) as candidates:
            # Broadcast small candidate sets to avoid shuffling the visited nodes.
            visited = union_by_name(frontiers).join(
                broadcast_if_small(candidates, candidates.count()),
                _VISITED_KEYS,
                "left_semi",
            )
            frontier, (n_new,) = materialize_with_metrics(
                candidates.join(visited, _VISITED_KEYS, "left_anti"), "count(*)"
            )
        frontiers.append(frontier)
        if not n_new:
            return union_by_name(
                df.withColumn("hops", F.lit(hops))
                for hops, df in enumerate(frontiers)
                if hops
            )


def _build_edges(inputs: DataFrame, outputs: DataFrame) -> DataFrame:
    """Build edges from a `node` or `step` to a `to_node` or `to_step`.

    Inputs of a single-output step connect directly to that output, so runs of a daily job deduplicate to
    one edge. A multi-output step remains an intermediate vertex, avoiding a cross product of inputs and outputs.
    """
    steps = outputs.groupBy("step").agg(
        F.expr("if(count(*) = 1, min(node), NULL) AS only_output")
    )
    input_edges = null_safe_join(inputs, steps, ["step"]).selectExpr(
        "node",
        "only_output AS to_node",
        "if(only_output IS NULL, step, NULL) AS to_step",
    )
    output_edges = null_safe_join(
        outputs, steps.filter("only_output IS NULL"), ["step"]
    )
    return union_by_name(
        [input_edges.distinct(), output_edges.selectExpr("step", "node AS to_node")]
    )
