"""Define the cluster cost policy and audit cluster launches against it.

Nulls violate only `required` rules, because an unspecified setting uses its default.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pennant.functions import any_of
from pennant.functions.text import is_full_match

_FINDING = "struct<is_broken: boolean, field: string, kind: string, found: string>"


class Rule(NamedTuple):
    """A policy constraint on one column of a cluster launch."""

    field: str
    kind: str
    holds: Callable[[Column], Column]

    def value(self) -> Column:
        """Return the column this rule checks, quoted because its name may contain dots."""
        return F.col(f"`{self.field}`")

    def broken(self) -> Column:
        """Return whether a launch violates the rule. The result is never null."""
        return self.holds(self.value()).eqNullSafe(False)

    def finding(self) -> Column:
        """Return a struct of the violation flag, column name, rule kind and actual value."""
        return F.struct(
            self.broken(), F.lit(self.field), F.lit(self.kind), self.value()
        ).cast(_FINDING)


def in_range(
    field: str, lowest: float | None = None, highest: float | None = None
) -> Rule:
    """Require the value to be within the inclusive bounds. Either bound may be omitted."""
    return Rule(
        field,
        "range",
        lambda value: (value >= F.lit(lowest)) & (value <= F.lit(highest)),
    )


def fixed(field: str, expected: object) -> Rule:
    """Require the value to equal `expected`."""
    return Rule(field, "fixed", lambda value: value == expected)


def allowlist(field: str, allowed: Sequence[object]) -> Rule:
    """Require the value to be in `allowed`."""
    return Rule(field, "allowlist", lambda value: value.isin(*allowed))


def regex(field: str, pattern: str) -> Rule:
    """Require the entire value to match `pattern`."""
    return Rule(field, "regex", lambda value: is_full_match(value, pattern))


def required(field: str) -> Rule:
    """Require a non-null value. Empty strings are accepted."""
    return Rule(field, "required", F.isnotnull)


def forbidden(field: str) -> Rule:
    """Require the value to be null."""
    return Rule(field, "forbidden", F.isnull)


# Instance types allowed for worker nodes.
WORKER_NODE_TYPES = (
    "m5.large",
    "m5.xlarge",
    "m5.2xlarge",
    "c5.large",
    "c5.xlarge",
    "c5.2xlarge",
    "r5.large",
    "r5.xlarge",
)

# Require small, tagged job clusters that use an instance pool and a short auto-termination timeout.
COST_POLICY = (
    in_range("autotermination_minutes", highest=15),
    in_range("num_workers", 1, 8),
    fixed("cluster_type", "job"),
    fixed("tag_app", "dugout"),
    fixed("tag_costcenter", "1234"),
    allowlist("node_type_id", WORKER_NODE_TYPES),
    allowlist("driver_node_type_id", ("m5.large", "m5.xlarge")),
    regex("spark_version", ".*-lts-.*"),
    required("instance_pool_id"),
    forbidden("cluster_profile"),
)


def rules_from_definition(
    definition: Mapping[str, Mapping[str, Any]],
    column_mapping: Mapping[str, str] | None = None,
) -> list[Rule]:
    """Parse a cluster policy definition into rules, so that the audit matches the deployed policy.

    Args:
        definition: Maps each setting to its constraint, such as `{"type": "range", "maxValue": 15}`.
        column_mapping: Maps setting names to launch column names where they differ.
    """
    rules = []
    for setting, constraint in definition.items():
        field = (column_mapping or {}).get(setting, setting)
        match constraint:
            case {"type": "range"}:
                rules.append(
                    in_range(
                        field, constraint.get("minValue"), constraint.get("maxValue")
                    )
                )
            case {"type": "fixed", "value": expected}:
                rules.append(fixed(field, expected))
            case {"type": "allowlist", "values": allowed}:
                rules.append(allowlist(field, allowed))
            case {"type": "regex", "pattern": pattern}:
                rules.append(regex(field, pattern))
            case {"type": "forbidden"}:
                rules.append(forbidden(field))
            case {"type": "unlimited"}:
                if not constraint.get("isOptional", False):
                    rules.append(required(field))
            case _:
                raise ValueError(
                    f"Unsupported constraint on {setting}: {dict(constraint)}"
                )
    return rules


def violates_any_rule(rules: Sequence[Rule] = COST_POLICY) -> Column:
    """Return whether a launch violates at least one rule."""
    return any_of(rule.broken() for rule in rules)


def violations(
    launches: DataFrame,
    rules: Sequence[Rule] = COST_POLICY,
    id_column: str = "cluster_id",
) -> DataFrame:
    """Return one row per launch and violated rule, with the actual value in `found`. Requires no shuffle."""
    findings = F.array(*[rule.finding() for rule in rules]).cast(f"array<{_FINDING}>")
    rule_results = launches.filter(violates_any_rule(rules)).select(
        id_column, F.inline(findings)
    )
    return rule_results.filter("is_broken").drop("is_broken")


def compute_violation_cost(
    launches: DataFrame, costs: DataFrame, rules: Sequence[Rule] = COST_POLICY
) -> DataFrame:
    """Aggregate cluster count, node hours and cost per violated rule, to help prioritize enforcement.

    `costs` provides each cluster's `node_seconds` and `cost`. A cluster is counted in full for each rule it violates.
    """
    return (
        violations(launches, rules)
        .join(costs, "cluster_id")
        .groupBy("field", "kind")
        .agg(
            F.count("*").alias("n_clusters"),
            (F.sum("node_seconds") / 3600).alias("node_hours"),
            F.sum("cost").alias("cost"),
        )
    )
