"""Owner tag prediction for billing lines, trained on lines that are already tagged."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pennant.costs.lines import filter_budget_lines
from pennant.functions.text import blank_to_null
from pennant.operators.joins import null_safe_join

# Ordered from least to most specific.
CONTEXT_COLUMNS = ("app", "env", "service")


def predict_owners(
    lines: DataFrame, start: date, half_life_days: float = 21, min_evidence: float = 3
) -> DataFrame:
    """Predict the owner of each (app, env, service) with billing lines on or after `start`.

    Uses a back-off classifier. Tagged lines before `start` cast votes, weighted by recency because app
    ownership changes. The most specific context with enough votes is used, falling back to the app
    and then to all lines.

    Args:
        half_life_days: Half-life of a line's vote weight, in days.
        min_evidence: Minimum total vote weight required to use a context more specific than the app.
    """
    lines = filter_budget_lines(lines).withColumns(
        {tag: blank_to_null(tag) for tag in ("env", "owner")}
    )
    age_days = F.datediff(F.lit(start), "usage_date")
    votes = (
        lines.filter((F.col("usage_date") < start) & F.isnotnull("owner"))
        .groupBy(*CONTEXT_COLUMNS, "owner")
        .agg(F.sum(F.pow(0.5, age_days / half_life_days)).alias("votes"))
    )
    predictions = (
        _explode_backoff_contexts(votes)
        .groupBy("context", "owner")
        .agg(F.sum("votes").alias("votes"))
        .groupBy("context")
        .agg(
            F.min(F.struct(-F.col("votes"), "owner"))["owner"].alias("predicted_owner"),
            # Add a pseudocount for unseen owners so that sparse evidence never gives full confidence.
            (F.max("votes") / (F.sum("votes") + 1)).alias("confidence"),
            F.sum("votes").alias("evidence"),
        )
        .filter((F.size("context") <= 1) | (F.col("evidence") >= min_evidence))
    )

    recent_counts = (
        lines.filter(F.col("usage_date") >= start)
        .groupBy(*CONTEXT_COLUMNS)
        .agg(
            F.count("*").alias("n_lines"),
            F.count_if(F.isnull("owner")).alias("untagged_lines"),
        )
    )
    depth = F.when(F.isnotnull("predicted_owner"), F.size("context"))
    return (
        null_safe_join(
            _explode_backoff_contexts(recent_counts), predictions, ["context"], "left"
        )
        .groupBy(*recent_counts.columns)
        .agg(
            *[
                F.max_by(name, depth).alias(name)
                for name in ("predicted_owner", "confidence")
            ]
        )
    )


def _explode_backoff_contexts(df: DataFrame) -> DataFrame:
    """Explode each row into one row per `context`: every prefix of the context columns, including the empty one."""
    contexts = [
        F.slice(F.array(*CONTEXT_COLUMNS), 1, depth)
        for depth in range(len(CONTEXT_COLUMNS) + 1)
    ]
    return df.withColumn("context", F.explode(F.array(*contexts)))
