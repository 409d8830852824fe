"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pennant.operators.joins import null_safe_join
from pennant.sources.workspace import materialize, materialize_with_metrics


def connected_components(edges: DataFrame, *, steps_by_id: int = 0) -> DataFrame:
    """Label each `node` of an undirected graph with its `component`, identified by a representative node.

    Each iteration ranks the nodes in a new random order and assigns every node to the lowest-ranked
    of itself and its neighbours. This removes a constant fraction of the nodes, so even a long chain
    takes O(log n) iterations, and the edge count never grows. The neighbours of a high-degree node
    are reduced by partial aggregation instead of being collected.

    Args:
        edges: Two columns of non-null node ids.
        steps_by_id: Number of initial iterations that rank nodes by id instead. One such iteration contracts
            a star of any size whose centre has the smallest id, but may barely shorten a chain.
    """
    edges = materialize(edges.toDF("a", "b"))
    contractions = []
    for step in count():
        leaders = materialize(
            _assign_leaders(edges, seed=None if step < steps_by_id else step)
        )
        contractions.append(leaders)
        edges, (n_edges,) = materialize_with_metrics(
            _contract_edges(edges, leaders), "count(*)"
        )
        if n_edges == 0:
            break

    # Propagate labels back from the final, smallest graph to keep each join as small as possible.
    labels = contractions.pop()
    for leaders in reversed(contractions):
        relabelled = null_safe_join(
            leaders, labels.toDF("leader", "component"), ["leader"], "left"
        )
        labels = relabelled.select("node", F.coalesce("component", "leader"))
    return materialize(labels.toDF("node", "component"))


def _assign_leaders(edges: DataFrame, seed: int | None) -> DataFrame:
    """Assign each `node` a `leader`, ranking candidates by seeded hash, or by id if `seed` is None."""
    ranks = {
        endpoint: "0" if seed is None else f"xxhash64({seed}, {endpoint})"
        for endpoint in ("a", "b")
    }
    a, b = (
        f"struct({rank} AS draw, {endpoint} AS id)" for endpoint, rank in ranks.items()
    )
    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node", f"least({a}, {b}) AS offer"
    )
    return candidates.groupBy("node").agg(F.expr("min(offer).id AS leader"))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace each endpoint with its leader, then drop self-loops and duplicate edges."""
    for endpoint in ("a", "b"):
        edges = edges.join(leaders.toDF(endpoint, f"leader_{endpoint}"), endpoint)
    return (
        edges.filter("leader_a != leader_b")
        .selectExpr(
            "least(leader_a, leader_b) AS a", "greatest(leader_a, leader_b) AS b"
        )
        .distinct()
    )
