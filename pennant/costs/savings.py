"""Estimate savings from spot capacity, lifecycle rules, auto-termination and spend commitments."""

from collections.abc import Sequence
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pennant.costs.categories import (
    ON_DEMAND,
    SPOT,
    STORED_OBJECTS,
    ChargeFilter,
    CostRule,
    match_first_rule,
)
from pennant.costs.lines import filter_dated_lines, aggregate_spend, usage_month
from pennant.functions.money import MONEY_TYPE, spend
from pennant.functions.text import blank_to_null

SPOT_DISCOUNT = 0.6


class SavingsLever(NamedTuple):
    """A cost optimization that saves a `rate` of the monthly spend on matching charges, or a `flat` monthly amount."""

    name: str
    charge: ChargeFilter | None = None
    rate: float = 0.0
    flat: float = 0.0


DEFAULT_LEVERS = (
    SavingsLever("spot", ON_DEMAND, rate=SPOT_DISCOUNT),
    SavingsLever("storage", STORED_OBJECTS, rate=0.4),
    SavingsLever("idle", flat=100.0),
)


def estimate_savings(
    lines: DataFrame, levers: Sequence[SavingsLever] = DEFAULT_LEVERS
) -> DataFrame:
    """Estimate monthly and yearly savings per lever, plus a 'total' row, from average spend per billed month."""
    n_months = F.greatest(F.count_distinct(usage_month()), F.lit(1))
    null_baseline = F.lit(None).cast("double")
    rows = []
    for lever in levers:
        baseline = (
            spend(where=lever.charge.matches()).cast("double") / n_months
            if lever.charge
            else null_baseline
        )
        rows.append(
            (lever.name, baseline, F.zeroifnull(baseline) * lever.rate + lever.flat)
        )
    rows.append(
        ("total", null_baseline, sum((saving for _, _, saving in rows), F.lit(0.0)))
    )

    estimates = F.array(
        *[
            F.struct(F.lit(name), baseline, saving, 12 * saving)
            for name, baseline, saving in rows
        ]
    )
    return (
        filter_dated_lines(lines)
        .agg(estimates.alias("levers"))
        .select(F.inline("levers"))
        .toDF("lever", "monthly_base", "monthly_saving", "yearly_saving")
    )


def build_levers(rules: Sequence[CostRule]) -> list[SavingsLever]:
    """Build a lever for each rule with a nonzero `saving_rate`, named after its category."""
    return [
        SavingsLever(rule.category, rule.charge, rule.saving_rate)
        for rule in rules
        if rule.saving_rate
    ]


def cost_review(lines: DataFrame, rules: Sequence[CostRule]) -> DataFrame:
    """Return spend, unrounded percentage of total, monthly run rate and estimated yearly savings per category."""
    monthly_totals = aggregate_spend(
        lines, match_first_rule(rules).alias("rule"), usage_month()
    )
    category_totals = monthly_totals.groupBy("rule.category").agg(
        F.sum("n_lines").alias("n_lines"),
        spend().alias("amount"),
        F.sum(F.col("amount").cast("double") * F.col("rule.saving_rate")).alias(
            "saving"
        ),
        F.collect_set("usage_month").alias("months"),
    )
    # There is only one row per category, so the collected list stays small.
    collected = category_totals.agg(
        F.collect_list(F.struct("*")).alias("rows"),
        spend().cast("double").alias("total"),
    )
    n_months = "size(array_distinct(flatten(rows.months))) AS n_months"
    return collected.selectExpr("inline(rows)", "total", n_months).selectExpr(
        "category",
        "n_lines",
        "amount",
        "try_divide(100 * double(amount), total) AS pct",
        "double(amount) / n_months AS monthly_rate",
        "12 * saving / n_months AS yearly_saving",
    )


def compute_spot_adoption(
    lines: DataFrame, discount: float = SPOT_DISCOUNT
) -> DataFrame:
    """Compute on-demand spend, spot spend and remaining potential savings per month, environment and node type."""
    node_type = F.coalesce(ON_DEMAND.detail(), SPOT.detail()).alias("node_type")
    on_demand_spend = spend(where=ON_DEMAND.matches())
    spot_spend = spend(where=SPOT.matches())
    return (
        filter_dated_lines(lines)
        .filter(ON_DEMAND.matches() | SPOT.matches())
        .groupBy(usage_month(), blank_to_null("env"), node_type)
        .agg(
            on_demand_spend.alias("on_demand_amount"),
            spot_spend.alias("spot_amount"),
            F.try_divide(
                spot_spend.cast("double"), (spot_spend + on_demand_spend).cast("double")
            ).alias("spot_share"),
            (on_demand_spend.cast("double") * discount).alias("open_saving"),
        )
    )


def find_optimal_commitment(
    lines: DataFrame, discount: Decimal = Decimal("0.28"), env: str = "prod"
) -> DataFrame:
    """Find the smallest daily commitment that would have minimized cost per quarter and node family.

    Each committed dollar costs `1 - discount` every day and saves 1 on each day when demand exceeds the
    commitment. Raising the commitment lowers cost while the fraction of such days is above `1 - discount`,
    so the optimum is the daily demand at that rank.
    """
    plan_keys = ["quarter_start", "family"]
    discounted_rate = 1 - discount
    daily_demand = (
        filter_dated_lines(lines)
        .filter(ON_DEMAND.matches() & (F.col("env") == env))
        .groupBy(
            F.substring_index(ON_DEMAND.detail(), ".", 1).alias("family"), "usage_date"
        )
        .agg(F.greatest(spend(), F.lit(0)).alias("demand"))
        .withColumn("quarter_start", F.trunc("usage_date", "quarter"))
    )
    n_days = F.datediff(F.add_months("quarter_start", 3), "quarter_start")
    demand_window = Window.partitionBy(*plan_keys).orderBy(F.desc("demand"))
    n_days_above = F.floor(n_days * discounted_rate).cast("int")
    demand_rank = F.col("position")

    commitment = spend("demand", where=demand_rank == n_days_above + 1)
    covered_spend = commitment * n_days_above + spend(
        "demand", where=demand_rank > n_days_above
    )
    return (
        daily_demand.withColumn("position", F.row_number().over(demand_window))
        .groupBy(*plan_keys)
        .agg(
            commitment.alias("commitment"),
            spend("demand").alias("on_demand_cost"),
            (covered_spend - (commitment * n_days).cast(MONEY_TYPE) * discounted_rate)
            .cast("double")
            .alias("saving"),
            (commitment * n_days - covered_spend).cast(MONEY_TYPE).alias("unused"),
        )
    )
