"""Build and format the cost report: spend per service and usage type, total spend and tag coverage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pennant.costs.lines import TAG_COLUMNS, USAGE_KEYS
from pennant.costs.spending import with_share
from pennant.costs.tags import has_tag
from pennant.functions.money import percent, spend
from pennant.functions.text import null_to_empty
from pennant.operators.joins import union_by_name
from pennant.sources.workspace import checkpoint_reliably

SECTIONS = ("driver", "total", "tag", "rejected")


def build_report_rows(records: DataFrame) -> DataFrame:
    """Build the rows of each report `section`. Records with a null amount count only as rejected.

    The input is scanned once: every section is derived from one checkpointed aggregate by service and usage type.
    """
    is_valid = F.isnotnull("amount")
    conditions = {
        "total": is_valid,
        **{
            tag: is_valid & has_tag(records, column)
            for tag, column in TAG_COLUMNS.items()
        },
        "rejected": ~is_valid,
    }
    usage_totals = checkpoint_reliably(
        records.groupBy(*[null_to_empty(name).alias(name) for name in USAGE_KEYS]).agg(
            spend().alias("amount"),
            *[
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            ],
        )
    )
    cost_drivers = with_share(
        usage_totals.filter("total > 0").selectExpr(
            "'driver' AS section",
            "service AS label",
            "usage_type",
            "amount",
            "total AS n_lines",
        )
    )
    summary = (
        usage_totals.agg(
            spend().alias("amount"),
            *[F.expr(f"zeroifnull(sum({name})) AS {name}") for name in conditions],
        )
        .withColumn("all_lines", F.col("total"))
        .unpivot(["amount", "all_lines"], list(conditions), "name", "n_lines")
        .withColumns(
            {
                "is_tag": F.col("name").isin(*TAG_COLUMNS),
                "pct": percent("n_lines", "all_lines", 0),
            }
        )
        .selectExpr(
            "if(is_tag, 'tag', name) AS section",
            "if(is_tag, name, NULL) AS label",
            "if(name = 'total', amount, NULL) AS amount",
            "n_lines",
            "if(is_tag, pct, NULL) AS pct",
        )
    )
    return union_by_name([cost_drivers, summary])


def format_report(report: DataFrame) -> DataFrame:
    """Format each row as a text `line`: cost drivers by descending spend, then the total, tags and rejected count."""
    sort_keys = [
        F.array_position(F.lit(list(SECTIONS)), F.col("section")),
        F.array_position(
            F.lit(list(TAG_COLUMNS)), F.expr("if(section = 'tag', label, NULL)")
        ),
        F.desc("amount"),
        "label",
        "usage_type",
    ]
    return report.orderBy(*sort_keys).selectExpr("""
        rtrim(format_string(
            '%-24s %-32s %16s %12d lines %8s',
            decode(section, 'total', 'TOTAL', 'tag', 'Tagged with ' || label, 'rejected', 'REJECTED', label),
            coalesce(usage_type, ''),
            coalesce('$' || amount, ''),
            n_lines,
            coalesce(if(section = 'tag', string(int(pct)), string(CAST(pct AS decimal(38, 1)))) || '%', '')
        )) AS line
    """)
