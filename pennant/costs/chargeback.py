"""Showback and chargeback statements by cost center."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pennant.costs.lines import filter_dated_lines, aggregate_spend, usage_month
from pennant.functions.money import MONEY_TYPE, to_cents_sql, divmod_sql, spend
from pennant.functions.text import blank_to_null
from pennant.operators.joins import null_safe_join
from pennant.operators.running import with_running_aggregates
from pennant.sources.workspace import materialize

STATEMENT_LEVELS = ("costcenter", "owner", "app")


def build_showback(lines: DataFrame) -> DataFrame:
    """Roll up monthly spend by cost center, owner and app, with subtotals at every `depth` (0 is the grand total).

    A null tag means untagged if the row's `depth` includes that tag's level, and all values otherwise.
    """
    keys = ["usage_month", *STATEMENT_LEVELS]
    leaf_totals = lines.groupBy(
        usage_month(), *map(blank_to_null, STATEMENT_LEVELS)
    ).agg(
        F.count("*").alias("n_lines"),
        spend().alias("amount"),
        spend(where=F.col("amount") < 0).alias("credits"),
    )
    return (
        leaf_totals.rollup(*keys)
        .agg(
            (len(keys) - F.bit_count(F.grouping_id())).alias("depth"),
            F.sum("n_lines").alias("n_lines"),
            spend().alias("amount"),
            spend("credits").alias("credits"),
        )
        .select("depth", *keys, "n_lines", "amount", "credits")
    )


def allocate_untagged(lines: DataFrame) -> DataFrame:
    """Allocate each service's monthly untagged spend to the cost centers that use it, exact to the cent.

    Shares are proportional to positive direct spend and rounded down, with leftover cents assigned by the
    largest remainder method. A pool with no eligible cost center stays on a row with a null cost center.
    """
    pool_keys = ["usage_month", "service"]
    totals = materialize(
        aggregate_spend(
            filter_dated_lines(lines),
            usage_month(),
            "service",
            blank_to_null("costcenter"),
        )
    )
    totals = totals.withColumn("direct", F.expr("if(costcenter IS NULL, 0, amount)"))
    totals = totals.withColumn("weight", F.expr("greatest(direct, 0)"))
    pools = totals.groupBy(*pool_keys).agg(
        spend(where=F.isnull("costcenter")).alias("pool"),
        spend("weight").alias("weights"),
    )

    pool_cents = to_cents_sql("abs(pool)")
    share, remainder = divmod_sql(
        f"{pool_cents} * {to_cents_sql('weight')}", to_cents_sql("weights")
    )
    shares = (
        null_safe_join(totals, pools, pool_keys)
        .filter("costcenter IS NOT NULL OR (pool != 0 AND weights = 0)")
        .selectExpr(
            *pool_keys,
            "costcenter",
            "direct",
            "pool",
            f"{share} AS share",
            f"{remainder} AS remainder",
        )
    )

    ranked = with_running_aggregates(
        shares,
        pool_keys,
        [F.desc("remainder"), "costcenter"],
        sums={"n_ahead": F.lit(1)},
        totals={"shared": "share"},
    )
    allocation = (
        f"(share + int(n_ahead < {pool_cents} - shared)) * int(sign(pool)) / 100"
    )
    return ranked.selectExpr(
        *pool_keys,
        "costcenter",
        "direct",
        f"CAST(if(costcenter IS NULL, pool, zeroifnull({allocation})) AS {MONEY_TYPE}) AS allocated",
    ).withColumn("charged", F.expr("direct + allocated").cast(MONEY_TYPE))
