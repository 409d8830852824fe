"""Run the batch jobs, the streaming jobs and the named queries from the command line."""

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from pennant.catalog import discover_queries
from pennant.costs.budgets import DEFAULT_BUDGET, Budget
from pennant.costs.categories import DEFAULT_RULES_FILE
from pennant.costs.report import format_report
from pennant.governance import policy
from pennant.governance.runs import DAILY_JOB
from pennant.plans import billing, efficiency, gated, incremental, ingest, layers
from pennant.session import build_session
from pennant.sources.datasets import BASEBALL, BATTING, BILLING, SALARIES
from pennant.sources.tables import (
    MAX_BATCH_BYTES,
    PARQUET,
    DELTA,
    overwrite,
    read_output_table,
    get_format_conf,
)
from pennant.streaming.access import AccessSessions
from pennant.streaming.baseball import NewestCorrections, TeamEfficiency
from pennant.streaming.billing import BudgetAlerts, DailySpend
from pennant.streaming.clusters import PolicyViolations, UnusedClusters
from pennant.streaming.job import AppendJob
from pennant.streaming.landing import LandingIngest
from pennant.streaming.runner import run_available, run_at_interval
from pennant.streaming.runs import FailureAlerts

Command = Callable[[SparkSession, Namespace], None]

STREAM_JOBS = {
    "batting-corrections": NewestCorrections,
    "team-efficiency": TeamEfficiency,
    "daily-spend": DailySpend,
    "policy-violations": PolicyViolations,
    "failure-alerts": FailureAlerts,
    "budget-alerts": BudgetAlerts,
    "unused-clusters": UnusedClusters,
    "access-sessions": AccessSessions,
}

# Parsers for `--set` values, keyed by the query parameter's type annotation.
_PARAMETER_PARSERS = {
    **{param_type: param_type for param_type in (int, str, Decimal, Path)},
    Path | None: Path,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    tuple[int, ...]: lambda text: tuple(map(int, text.split(","))),
    tuple[Decimal, ...]: lambda text: tuple(map(Decimal, text.split(","))),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command, creating a Spark session if none is provided."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:32}{inspect.getdoc(query)}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("pennant").setLevel(logging.INFO)
    args.run(
        spark
        or build_session(
            f"pennant {args.command}", get_format_conf(vars(args).get("format"))
        ),
        args,
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="pennant", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(name: str, handler: Command, *path_args: str) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for path_arg in path_args:
            subparser.add_argument(path_arg)
        return subparser

    _add_baseball_commands(add_command)
    _add_report_commands(add_command)
    _add_stream_commands(add_command)
    subparsers.add_parser("list", help="List the named queries.")
    return parser


def _add_baseball_commands(add_command: Callable[..., ArgumentParser]) -> None:
    parser = add_command("ingest", _ingest, "landing_root", "curated_root")
    parser.add_argument(
        "--only", nargs="+", choices=ingest.ALL_DATASETS, default=ingest.ALL_DATASETS
    )
    parser.add_argument(
        "--format", default=PARQUET, help="table format (default: %(default)s)"
    )
    parser.add_argument(
        "--check-headers", action="store_true", help="stop at a file with other columns"
    )
    parser.add_argument(
        "--in-order", action="store_true", help="load one dataset after another"
    )
    parser.add_argument(
        "--retries",
        type=int,
        default=DAILY_JOB.max_retries,
        help="default: %(default)s",
    )
    parser.add_argument(
        "--retry-wait",
        type=float,
        default=DAILY_JOB.retry_wait.total_seconds(),
        metavar="SECONDS",
    )

    add_command("ingest-checked", _ingest_checked, "landing_root", "curated_root")
    add_command("archive-lines", _archive_lines, "landing_root", "data_dir")

    parser = add_command("efficiency", _build_efficiency, "data_folder", "output_path")
    parser.add_argument(
        "--format", help=f"table format (default: {DELTA} if the session has it)"
    )
    parser.add_argument(
        "--multiline",
        action="store_true",
        help="allow line breaks inside quoted fields",
    )

    parser = add_command("efficiency-sql", _build_efficiency_with_sql)
    parser.add_argument("--batting", default="batting", metavar="TABLE")
    parser.add_argument("--salaries", default="salaries", metavar="TABLE")
    parser.add_argument(
        "--curated-root", help="take both tables from this root instead of the catalog"
    )
    parser.add_argument("--schema", default="analytics", help="default: %(default)s")

    for name, handler in (("publish", _publish), ("publish-catalog", _publish_catalog)):
        parser = add_command(
            name, handler, "landing_root", "curated_root", "analytics_root"
        )
        parser.add_argument(
            "--format", default=PARQUET, help="table format (default: %(default)s)"
        )

    add_command(
        "merge-corrections", _merge_corrections, "changes", "batting", "rejected"
    )
    add_command(
        "refresh-efficiency",
        _refresh_efficiency,
        "batting",
        "changes",
        "salaries",
        "efficiency",
    )


def _add_report_commands(add_command: Callable[..., ArgumentParser]) -> None:
    add_command(
        "load-billing", _load_billing, "billing_folder", "table_path", "quarantine_path"
    )

    report_parser = add_command(
        "cost-report", _write_cost_report, "billing_folder", "report_path"
    )
    report_parser.add_argument(
        "--strict", action="store_true", help="stop at a blank or malformed amount"
    )

    review_parser = add_command(
        "cost-review", _review_costs, "billing_folder", "review_root"
    )
    review_parser.add_argument(
        "--rules",
        default=DEFAULT_RULES_FILE,
        help="a JSON file of categories and saving rates",
    )

    audit_parser = add_command("audit-policy", _audit_policy, "launches", "policy_file")
    audit_parser.add_argument(
        "--column",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="SETTING=COLUMN",
    )

    query_parser = add_command("query", _run_query)
    query_parser.add_argument(
        "name", choices=discover_queries(), metavar="name", help="see the list command"
    )
    query_parser.add_argument(
        "data_dir",
        help="a curated root, or a folder with each source table as <name>.parquet",
    )
    query_parser.add_argument(
        "--set",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="PARAMETER=VALUE",
    )

    for parser in (audit_parser, query_parser):
        parser.add_argument(
            "--output",
            help="replace the Parquet table at this path instead of showing rows",
        )
    for parser in (report_parser, review_parser, audit_parser, query_parser):
        parser.add_argument(
            "--show",
            type=int,
            default=50,
            metavar="ROWS",
            help="rows to show (default: %(default)s)",
        )


def _add_stream_commands(add_command: Callable[..., ArgumentParser]) -> None:
    landing_parser = add_command(
        "stream-landing", _stream_landing, "landing_root", "curated_root"
    )

    job_parser = add_command("stream", _run_stream_job)
    job_parser.add_argument("job", choices=STREAM_JOBS)
    job_parser.add_argument(
        "job_folder", help="where the job keeps its tables and its progress"
    )
    job_parser.add_argument(
        "inboxes",
        nargs="+",
        help="for each table that the job follows, a folder of Parquet files",
    )
    job_parser.add_argument(
        "--finish",
        action="store_true",
        help="then end the job for good, releasing what it held back",
    )
    job_parser.add_argument(
        "--budget",
        type=Decimal,
        default=DEFAULT_BUDGET.limit,
        help="budget-alerts: the monthly limit",
    )
    job_parser.add_argument(
        "--whole-exports",
        action="store_true",
        help="budget-alerts: exports land whole, so judge at once",
    )

    for parser in (landing_parser, job_parser):
        parser.add_argument(
            "--max-batch-bytes",
            type=int,
            default=MAX_BATCH_BYTES,
            help="default: 64 GiB",
        )
        parser.add_argument(
            "--every",
            metavar="INTERVAL",
            help="keep running, such as '5 minutes'; default: once",
        )


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Load landing CSV files into typed curated tables and validate their keys."""
    ingest.load_datasets(
        spark,
        args.landing_root,
        args.curated_root,
        args.only,
        table_format=args.format,
        check_headers=args.check_headers,
        in_order=args.in_order,
        retries=ingest.RetryPolicy(args.retries, timedelta(seconds=args.retry_wait)),
    ).show()


def _ingest_checked(spark: SparkSession, args: Namespace) -> None:
    """Load landing CSV files, excluding files with schema drift, duplicate files and malformed lines."""
    gated.load_validated(spark, args.landing_root, args.curated_root).groupBy(
        "dataset", "verdict"
    ).count().show()


def _archive_lines(spark: SparkSession, args: Namespace) -> None:
    """Archive the raw lines of landing CSV files in the table used by the delivery checks."""
    gated.archive_lines(spark, args.landing_root, args.data_dir, [*BASEBALL, BILLING])


def _build_efficiency(spark: SparkSession, args: Namespace) -> None:
    """Build the team efficiency table straight from Batting.csv and Salaries.csv."""
    efficiency.publish_from_files(
        spark,
        args.data_folder,
        args.output_path,
        table_format=args.format or DELTA,
        multiline=args.multiline,
    )


def _build_efficiency_with_sql(spark: SparkSession, args: Namespace) -> None:
    """Build the team efficiency table with SQL and publish it to the catalog."""
    views = []
    for dataset, table in ((BATTING, args.batting), (SALARIES, args.salaries)):
        df = (
            ingest.read_curated(spark, dataset.name, args.curated_root)
            if args.curated_root
            else spark.table(table)
        )
        views.append(f"efficiency_{dataset.table_name}")
        dataset.with_stored_names(df).createOrReplaceTempView(views[-1])
    efficiency.preview(efficiency.publish_to_catalog(spark, *views, args.schema))


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Load landing files into curated tables and publish a validated team efficiency table."""
    roots = (args.landing_root, args.curated_root, args.analytics_root)
    efficiency.preview(
        efficiency.publish_through_layers(spark, *roots, table_format=args.format)
    )


def _publish_catalog(spark: SparkSession, args: Namespace) -> None:
    """Load delivered files, name the raw and the curated tables in the catalog, and build analytics.rosters."""
    roots = (args.landing_root, args.curated_root, args.analytics_root)
    layers.publish_layers(spark, *roots, table_format=args.format).show()


def _merge_corrections(spark: SparkSession, args: Namespace) -> None:
    """Merge a change table into the batting table, rewriting only the affected years."""
    incremental.merge_corrections(
        read_output_table(spark, args.changes), args.batting, args.rejected
    )


def _refresh_efficiency(spark: SparkSession, args: Namespace) -> None:
    """Recompute the efficiency table for the years affected by a change table."""
    inputs = [
        read_output_table(spark, path)
        for path in (args.batting, args.changes, args.salaries)
    ]
    incremental.refresh_efficiency(*inputs, args.efficiency)


def _load_billing(spark: SparkSession, args: Namespace) -> None:
    """Load billing exports into one typed table, quarantining lines without a valid amount."""
    billing.load_billing(
        spark, args.billing_folder, args.table_path, args.quarantine_path
    )


def _write_cost_report(spark: SparkSession, args: Namespace) -> None:
    """Write a cost report from billing exports: spend breakdown, total and tag coverage."""
    report = billing.write_cost_report(
        spark, args.billing_folder, args.report_path, strict=args.strict
    )
    format_report(report).show(args.show, truncate=False)


def _review_costs(spark: SparkSession, args: Namespace) -> None:
    """Summarize billing exports by custom category: spend, share, monthly run rate and yearly savings."""
    billing.write_cost_review(
        spark, args.billing_folder, args.rules, args.review_root
    ).show(args.show, truncate=False)


def _audit_policy(spark: SparkSession, args: Namespace) -> None:
    """List the cluster launches that violate a policy defined in a JSON file."""
    document = json.loads(Path(args.policy_file).read_text(encoding="utf-8"))
    rules = policy.rules_from_definition(
        document.get("definition", document), dict(args.column)
    )
    _write_or_show(
        policy.violations(read_output_table(spark, args.launches), rules), args
    )


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a directory of source tables."""
    query = discover_queries()[args.name]
    parsers = {
        name: _PARAMETER_PARSERS[parameter.annotation]
        for name, parameter in inspect.signature(query).parameters.items()
        if parameter.default is not parameter.empty
    }
    if unknown := [name for name, _ in args.set if name not in parsers]:
        raise SystemExit(
            f"{args.name} has no parameter {unknown[0]}. It takes: {', '.join(parsers) or 'none'}."
        )
    _write_or_show(
        query(
            spark,
            args.data_dir,
            **{name: parsers[name](value) for name, value in args.set},
        ),
        args,
    )


def _stream_landing(spark: SparkSession, args: Namespace) -> None:
    """Append the CSV files that have landed since the last run to the curated tables."""
    job = LandingIngest(spark, args.curated_root, max_batch_bytes=args.max_batch_bytes)
    _run_writers(job.watching(args.landing_root), args)


def _run_stream_job(spark: SparkSession, args: Namespace) -> None:
    """Update a streaming job's output table from the files that have arrived since its last run."""
    options_by_job = {
        "budget-alerts": {
            "budget": Budget(args.budget),
            "whole_exports": args.whole_exports,
        }
    }
    options = options_by_job.get(args.job, {})
    job = STREAM_JOBS[args.job](
        spark, args.job_folder, max_batch_bytes=args.max_batch_bytes, **options
    )
    if args.finish and (args.every or not isinstance(job, AppendJob)):
        raise SystemExit(
            "--finish is for a single run of a job that holds results back."
        )
    if len(args.inboxes) != len(job.INPUTS):
        raise SystemExit(
            f"{args.job} needs one folder for each of: {', '.join(job.INPUTS)}."
        )
    _run_writers(job.watching(*args.inboxes), args)
    if args.finish:
        job.finish()


def _run_writers(writers: Sequence[DataStreamWriter], args: Namespace) -> None:
    if args.every:
        run_at_interval(writers, args.every)
    else:
        run_available(writers)


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        overwrite(df, args.output)
    else:
        df.show(args.show, truncate=False)
