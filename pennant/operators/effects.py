"""Ridge regression on two crossed factors, such as players and teams, with millions of levels each."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pennant.operators.joins import (
    broadcast_if_small,
    can_broadcast,
    null_safe_join,
    union_by_name,
    repartition_by_key,
)
from pennant.sources.workspace import cached, materialize, materialize_with_metrics


def fit_group_effects(
    cells: DataFrame,
    penalty: float = 1.0,
    tolerance: float = 0.001,
    max_steps: int = 1000,
) -> DataFrame:
    """Fit `value = member effect + group effect` by least squares, and return each `group`'s `effect`.

    Member effects are eliminated algebraically, and the reduced system is solved by conjugate
    gradients with a diagonal preconditioner. The matrix would need an entry for every pair of groups
    sharing a member, so it is never materialised. Each matrix-vector product instead aggregates
    once by member and once by group.

    Args:
        cells: Four columns: member, group, observation count and sum of observed values.
            One row per member and group.
        penalty: L2 regularisation strength. Must be positive.
        tolerance: Maximum absolute error allowed in any effect.
        max_steps: Maximum number of iterations before raising an error.
    """
    equations, links = _eliminate_members(
        cells.toDF("member", "group", "n", "total"), penalty
    )
    equations, (n_groups, n_links) = materialize_with_metrics(
        equations, "count(*)", "zeroifnull(sum(n_movers))"
    )
    state = equations.drop("n_movers").selectExpr(
        "*", "0D AS effect", "residual / diagonal AS direction"
    )

    # If the groups can be broadcast, partition the links by member once to avoid reshuffling them.
    # Skew is bounded because no member has more links than the broadcast has rows.
    with cached(
        repartition_by_key(links, "member", n_links)
        if can_broadcast(n_groups)
        else links
    ) as links:
        for _ in range(max_steps):
            state, (error_bound, curvature, norm, cross_term, product_norm) = (
                materialize_with_metrics(
                    _with_matrix_vector_product(state, links, n_groups),
                    # The matrix has non-positive off-diagonal entries and positive row sums, so the
                    # largest ratio of residual to row sum bounds the error in every effect.
                    "max(abs(residual) / row_sum)",
                    "sum(direction * product)",
                    "sum(residual * residual / diagonal)",
                    "sum(residual * product / diagonal)",
                    "sum(product * product / diagonal)",
                )
            )
            if n_groups == 0 or error_bound <= tolerance:
                return state.select("group", "effect")
            step_size = norm / curvature
            # Expanding the square gives the next residual's norm without another pass.
            next_norm = norm - 2 * step_size * cross_term + step_size**2 * product_norm
            state = _conjugate_gradient_step(
                state, step_size, momentum=next_norm / norm
            )
    raise RuntimeError(
        f"The effects did not reach a tolerance of {tolerance} in {max_steps} steps."
    )


def _eliminate_members(cells: DataFrame, penalty: float) -> tuple[DataFrame, DataFrame]:
    """Return one equation per group, and the links coupling them: each multi-group member's cells with their `load`."""
    members = cells.groupBy("member").agg(
        (F.sum("n") + penalty).alias("weight"),
        F.expr("sum(total) AS member_total"),
        F.expr("count(*) > 1 AS is_mover"),
    )
    cells = materialize(null_safe_join(cells, members, ["member"])).withColumn(
        "share", F.expr("n / weight")
    )
    # Single-group members only affect their group's diagonal entry, so they are excluded from the iteration.
    equations = cells.groupBy("group").agg(
        F.expr(f"sum(n - n * share) + {penalty}D AS diagonal"),
        F.expr(f"sum(if(is_mover, n, n - n * share)) + {penalty}D AS own_weight"),
        F.expr(f"(sum(share) + 1) * {penalty}D AS row_sum"),
        F.expr("sum(total - share * member_total) AS residual"),
        F.expr("count_if(is_mover) AS n_movers"),
    )
    return equations, cells.filter("is_mover").selectExpr(
        "member", "`group`", "n / sqrt(weight) AS load"
    )


def _with_matrix_vector_product(
    state: DataFrame, links: DataFrame, n_groups: int
) -> DataFrame:
    """Add a `product` column: the system matrix multiplied by `direction`."""
    member_sums = (
        links.join(
            broadcast_if_small(state.select("group", "direction"), n_groups), "group"
        )
        .groupBy("member")
        .agg(F.expr("sum(load * direction) AS pull"))
    )
    # One row per member is too large to broadcast, whatever Spark estimates. Links partitioned by member
    # need no shuffle; otherwise use the null-safe join so that AQE can split skewed members.
    member_sums = member_sums.hint("merge")
    joined = (
        links.join(member_sums, "member")
        if can_broadcast(n_groups)
        else null_safe_join(links, member_sums, ["member"])
    )
    terms = [
        state.selectExpr("*", "own_weight * direction AS product"),
        joined.selectExpr("`group`", "-load * pull AS product"),
    ]
    passthrough_cols = [
        F.expr(f"max({name}) AS {name}") for name in state.columns if name != "group"
    ]
    return (
        union_by_name(terms)
        .groupBy("group")
        .agg(*passthrough_cols, F.expr("sum(product) AS product"))
    )


def _conjugate_gradient_step(
    state: DataFrame, step_size: float, momentum: float
) -> DataFrame:
    """Update the effects and residuals by one step along `direction`, then compute the next search direction."""
    updates = {
        "effect": F.expr(f"effect + direction * {step_size}D"),
        "residual": F.expr(f"residual - product * {step_size}D"),
    }
    next_direction = F.expr(f"residual / diagonal + direction * {momentum}D")
    return (
        state.withColumns(updates)
        .withColumn("direction", next_direction)
        .drop("product")
    )
