"""Data quality reports, exposed as named queries over a directory of source tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pennant.baseball.teams import TEAM_YEAR_KEYS, team_efficiency
from pennant.operators.joins import union_by_name
from pennant.quality import deliveries, expectations, gate, keys, profile, published
from pennant.session import run_concurrently
from pennant.sources.datasets import BASEBALL_TABLES, BATTING, COLLEGE_PLAYING
from pennant.sources.tables import read_table, read_tables, store
from pennant.sources.workspace import new_work_dir


def malformed_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the malformed lines that a permissive load would corrupt, with the reason for each."""
    malformed = deliveries.find_malformed_lines(
        read_table(spark, data_dir, "landing_lines")
    )
    return store(malformed, new_work_dir(spark, "quarantine"))


def header_drift_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each delivered file's header with the declared one."""
    return deliveries.detect_header_drift(read_table(spark, data_dir, "landing_lines"))


def resent_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the delivered files that duplicate an earlier file and would be loaded twice."""
    return deliveries.find_duplicate_files(read_table(spark, data_dir, "landing_lines"))


def landing_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each delivered column's type from all its values and report it alongside the declared type."""
    return deliveries.infer_column_types(read_table(spark, data_dir, "landing_lines"))


def expectation_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the expectation suites on batting and salaries, storing the results and the failing rows."""
    tables = {name: read_table(spark, data_dir, name) for name in expectations.SUITES}
    return expectations.run_suites(tables, new_work_dir(spark, "expectations"))


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the duplicate keys in the baseball tables."""

    def find_table_duplicates(name: str) -> DataFrame:
        duplicates = keys.find_duplicate_keys(
            read_table(spark, data_dir, name), keys.UNIQUE_KEYS[name]
        )
        return _with_labels(duplicates, table_name=name)

    report = union_by_name(
        run_concurrently(
            spark, [partial(find_table_duplicates, name) for name in keys.UNIQUE_KEYS]
        )
    )
    return report.select(
        "table_name",
        "playerid",
        "yearid",
        "stint",
        "teamid",
        "schoolid",
        "n_rows",
        "n_variants",
    )


def orphan_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the player and school ids that appear in fact tables but are missing from the dimension tables."""
    tables = {name: read_table(spark, data_dir, name) for name in BASEBALL_TABLES}
    return union_by_name(
        _with_labels(
            keys.find_orphan_ids(tables[name], column, tables[ref_table]),
            table_name=name,
            column_name=column,
        )
        for name, column, ref_table in keys.FOREIGN_KEYS
    )


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the baseball and billing tables."""
    return union_by_name(
        _with_labels(
            profile.profile_columns(read_table(spark, data_dir, name)), table_name=name
        )
        for name in [*BASEBALL_TABLES, "billing_lines"]
    )


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of the baseball and billing tables."""
    return union_by_name(
        _with_labels(
            read_table(spark, data_dir, name).agg(F.count("*").alias("n_rows")),
            table_name=name,
        )
        for name in [*BASEBALL_TABLES, "billing_lines"]
    )


def dq_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of each baseball table that the load would drop, flag and keep."""
    return union_by_name(
        gate.validation_report(
            read_table(spark, data_dir, name), name, dataset.required
        )
        for name, dataset in BASEBALL_TABLES.items()
    )


def drop_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the `college_playing` rows with a null player or school id."""
    return gate.drop_null_keys(
        read_table(spark, data_dir, "college_playing"), COLLEGE_PLAYING.required
    )


def year_out_of_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the batting rows that are loaded despite an out-of-range year."""
    return gate.find_out_of_range_years(
        read_table(spark, data_dir, "batting"), BATTING.required
    )


def efficiency_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the team efficiency table, then check the stored rows against both inputs."""
    batting, salaries = read_tables(spark, data_dir, "batting", "salaries")
    table = store(
        team_efficiency(batting, salaries), new_work_dir(spark, "team_efficiency")
    )
    return published.check_team_efficiency(table, batting, salaries)


def check_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the team efficiency row count equals the number of distinct team-years in batting."""
    batting, salaries = read_tables(spark, data_dir, "batting", "salaries")
    return published.check_grain(
        team_efficiency(batting, salaries), batting, TEAM_YEAR_KEYS
    )


def check_unmatched_kept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that team efficiency preserves the team-years with no matching salaries."""
    batting, salaries = read_tables(spark, data_dir, "batting", "salaries")
    table = team_efficiency(batting, salaries)
    return published.check_unmatched_preserved(
        table, batting, salaries, TEAM_YEAR_KEYS, "total_payroll"
    )


def check_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every team's batting average is between 0 and 1."""
    return published.check_bounds(
        team_efficiency(*read_tables(spark, data_dir, "batting", "salaries")),
        "ba",
        0,
        1,
    )


def _with_labels(report: DataFrame, **labels: str) -> DataFrame:
    return report.select(
        *[F.lit(value).alias(name) for name, value in labels.items()], "*"
    )
