"""Cost allocation tag coverage, gaps and suggested fixes.

All tags are counted in a single aggregation, and only its result is unpivoted to one row per tag.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pennant.costs.lines import (
    TAG_COLUMNS,
    filter_budget_lines,
    aggregate_spend,
    usage_month,
)
from pennant.functions import ColumnOrName
from pennant.functions.money import percent, spend
from pennant.functions.text import WHITE_SPACE, blank_to_null, has_text
from pennant.operators.joins import null_safe_join
from pennant.sources.workspace import materialize


def has_tag(lines: DataFrame, column: str) -> Column:
    """Check whether a billing line has a tag. Blank values and missing columns count as untagged."""
    return (
        has_text(column)
        if column.lower() in map(str.lower, lines.columns)
        else F.lit(False)
    )


def compute_coverage(
    lines: DataFrame, tags: Mapping[str, str] = TAG_COLUMNS
) -> DataFrame:
    """Return the tagged (`present`) and `total` line counts per tag, with coverage as an integer percentage."""
    tagged_counts = [
        F.count_if(has_tag(lines, column)).alias(tag) for tag, column in tags.items()
    ]
    counts = lines.agg(F.count("*").alias("total"), *tagged_counts).unpivot(
        "total", None, "tag", "present"
    )
    return counts.select(
        "tag",
        "present",
        "total",
        percent("present", "total", 0).cast("int").alias("pct"),
    )


def compute_coverage_trend(
    lines: DataFrame, tags: Mapping[str, str] = TAG_COLUMNS
) -> DataFrame:
    """Compute each tag's monthly coverage by line count and by spend."""
    pct = percent("tagged_lines", "total_lines", 0).cast("int").alias("pct")
    return (
        _aggregate_per_tag(lines, [usage_month()], tags)
        .groupBy("usage_month", "tag")
        .agg(
            F.expr("sum(if(is_tagged, n_lines, 0)) AS tagged_lines"),
            F.sum("n_lines").alias("total_lines"),
            spend(where=F.col("is_tagged")).alias("tagged_amount"),
            spend().alias("total_amount"),
        )
        .select(
            "usage_month",
            "tag",
            "tagged_lines",
            "total_lines",
            pct,
            "tagged_amount",
            "total_amount",
        )
    )


def gaps(lines: DataFrame, tags: Mapping[str, str] = TAG_COLUMNS) -> DataFrame:
    """Return the untagged line count and spend per tag, service and environment."""
    return (
        _aggregate_per_tag(lines, ["service", blank_to_null("env")], tags)
        .groupBy("tag", "service", "env")
        .agg(
            F.expr("sum(if(is_tagged, 0, n_lines)) AS n_lines"),
            spend(where=~F.col("is_tagged")).alias("amount"),
            F.sum("n_lines").alias("group_lines"),
        )
        .filter("n_lines > 0")
    )


def aggregate_by_tag_presence(
    lines: DataFrame,
    keys: Sequence[ColumnOrName] = (),
    tags: Mapping[str, str] = TAG_COLUMNS,
) -> DataFrame:
    """Aggregate line count and spend by `keys` and a `has_<column>` flag for each tag."""
    return aggregate_spend(
        lines,
        *keys,
        *[has_tag(lines, column).alias(f"has_{column}") for column in tags.values()],
    )


def _aggregate_per_tag(
    lines: DataFrame, keys: Sequence[ColumnOrName], tags: Mapping[str, str]
) -> DataFrame:
    """Explode each row of `aggregate_by_tag_presence` into one row per `tag`, with an `is_tagged` flag."""
    flags = F.map_from_arrays(
        F.lit(list(tags)), F.array(*[f"has_{column}" for column in tags.values()])
    )
    return aggregate_by_tag_presence(lines, keys, tags).select(
        "*", F.explode(flags).alias("tag", "is_tagged")
    )


def find_spelling_variants(
    lines: DataFrame, tags: Mapping[str, str] = TAG_COLUMNS
) -> DataFrame:
    """Find tag values that differ from a more frequent one only in case or surrounding whitespace, with their spend.

    Budgets and statements match tags exactly, so this spend is not attributed to the canonical (`usual`) value.
    """
    tag_values = F.map_from_arrays(F.lit(list(tags)), F.array(*tags.values()))
    normalized = F.lower(
        F.regexp_replace("found", rf"\A[{WHITE_SPACE}]++|[{WHITE_SPACE}]++\z", "")
    )
    spellings = materialize(
        aggregate_spend(lines, *tags.values())
        .select(F.explode(tag_values).alias("tag", "found"), "n_lines", "amount")
        .filter(has_text("found"))
        .groupBy("tag", "found")
        .agg(F.sum("n_lines").alias("n_lines"), spend().alias("amount"))
        .withColumn("plain", normalized)
    )
    canonical = spellings.groupBy("tag", "plain").agg(
        F.expr("min(struct(-n_lines, found)).found AS usual")
    )
    variants = null_safe_join(spellings, canonical, ["tag", "plain"]).filter(
        "found != usual"
    )
    return variants.select("tag", "found", "usual", "n_lines", "amount")


def backfill_owners(lines: DataFrame, max_age_days: int = 30) -> DataFrame:
    """For lines with no owner, propose the most frequent owner on the latest tagged day of the same app and env."""
    daily_keys = ["app", "env", "usage_date"]
    by_owner = aggregate_spend(
        filter_budget_lines(lines).filter(has_text("env")),
        *daily_keys,
        blank_to_null("owner"),
    )
    is_unowned = F.isnull("owner")
    daily = by_owner.groupBy(*daily_keys).agg(
        F.sum(F.when(is_unowned, F.col("n_lines"))).alias("n_lines"),
        spend(where=is_unowned).alias("amount"),
        F.min(
            F.when(~is_unowned, F.struct(-F.col("n_lines"), "owner", "usage_date"))
        ).alias("commonest"),
    )

    fill_window = (
        Window.partitionBy("app", "env")
        .orderBy("usage_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    source = F.when(
        F.datediff("usage_date", "latest.usage_date") <= max_age_days, F.col("latest")
    )
    proposal_columns = [
        source["usage_date"].alias("source_date"),
        source["owner"].alias("proposed_owner"),
    ]
    return (
        daily.withColumn(
            "latest", F.last("commonest", ignorenulls=True).over(fill_window)
        )
        .filter(F.isnotnull("n_lines"))
        .select(*daily_keys, "n_lines", "amount", *proposal_columns)
    )
