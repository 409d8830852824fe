"""End-to-end CLI tests, from synthetic input files to output tables."""

import json
from collections.abc import Callable
from datetime import date

import pytest
from pyspark.sql import functions as F

from pennant import cli
from pennant.catalog import load_expected_sql, discover_queries
from pennant.cli import main
from pennant.sources.datasets import BATTING, COLLEGE_PLAYING, PEOPLE, SALARIES, SCHOOLS
from pennant.sources.tables import read_table
from tests.helpers import (
    assert_matches_sql,
    make_dataset_df,
    rows_of,
    table,
    write_lines,
)


@pytest.fixture
def pennant(spark, capsys) -> Callable[..., str]:
    """Provide a function that runs a CLI command and returns its stdout."""

    def run(*args: object) -> str:
        main([str(arg) for arg in args], spark)
        return capsys.readouterr().out

    return run


@pytest.fixture
def landing(tmp_path):
    write_lines(
        tmp_path / "landing/Batting.csv",
        ",".join(BATTING.headers),
        "p1,2001,1,AAA,AL,1,8,0,3,1,0,1",
    )
    write_lines(
        tmp_path / "landing/Salaries.csv",
        ",".join(SALARIES.headers),
        "2001,AAA,AL,p1,4000000",
    )
    return tmp_path / "landing"


def test_list_describes_every_query(pennant):
    lines = [line.split(maxsplit=1) for line in pennant("list").splitlines()]
    assert [name for name, description in lines if description.endswith(".")] == list(
        discover_queries()
    )


def test_team_efficiency_commands_return_same_result(pennant, landing, tmp_path):
    assert "salaries" in pennant(
        "ingest", landing, tmp_path / "curated", "--only", "Batting", "Salaries"
    )
    for command in (
        [
            "efficiency-sql",
            "--curated-root",
            tmp_path / "curated",
            "--schema",
            "from_cli",
        ],
        ["efficiency", landing, tmp_path / "efficiency"],
        ["publish", landing, tmp_path / "curated", tmp_path / "analytics"],
    ):
        assert "|AAA|2001|4000000.0|8|3|1|0.375|0.875|0.25|" in pennant(
            *command
        ).replace(" ", "")


def test_corrections_propagate_to_published_table(pennant, spark, landing, tmp_path):
    curated = tmp_path / "curated"
    published = f"{tmp_path}/team_efficiency"
    changes = f"{tmp_path}/changes"
    pennant("publish", landing, curated, tmp_path)
    columns = spark.read.parquet(published).columns
    change_df = make_dataset_df(
        spark, BATTING, "playerid yearid stint teamid hr", [("p1", 2002, 1, "AAA", 6)]
    )
    change_df.withColumns(
        {"change_id": F.lit(1), "batch_date": F.lit(date(2025, 6, 1))}
    ).write.parquet(changes)

    pennant("merge-corrections", changes, curated / "batting", tmp_path / "rejected")
    pennant(
        "refresh-efficiency",
        curated / "batting",
        changes,
        curated / "salaries",
        published,
    )
    refreshed_df = spark.read.parquet(published, mergeSchema=True)
    assert rows_of(refreshed_df.select("yearid", "hr")) == [(2001, 1), (2002, 6)]
    assert refreshed_df.columns == columns


def test_billing_commands(pennant, spark, tmp_path):
    write_lines(
        tmp_path / "costs.csv",
        "date,service,amount",
        "2025-01-05,Keys,2.10",
        "2025-01-06,Keys,free",
    )
    assert "$2.10" in pennant(
        "cost-report", tmp_path / "costs.csv", tmp_path / "report"
    )
    pennant(
        "load-billing",
        tmp_path / "costs.csv",
        tmp_path / "billing_lines.parquet",
        tmp_path / "quarantine",
    )
    assert "2.10" in pennant("query", "total_spend", tmp_path)


def test_query_accepts_parameters_and_writes_output(
    pennant, spark, sample_dir, tmp_path
):
    pennant(
        "query",
        "retention_tiers",
        sample_dir,
        "--set",
        "as_of=2030-01-01",
        "--output",
        tmp_path / "tiers",
    )
    assert rows_of(
        spark.read.parquet(f"{tmp_path}/tiers").select("tier").distinct()
    ) == [("expired",)]
    assert "standard" not in pennant(
        "query", "retention_tiers", sample_dir, "--set", "move_days=0"
    )
    with pytest.raises(SystemExit, match="It takes: as_of"):
        pennant("query", "retention_tiers", sample_dir, "--set", "asof=2030-01-01")


def test_audit_policy_reports_violations(pennant, spark, sample_dir, tmp_path):
    write_lines(
        tmp_path / "policy.json",
        json.dumps({"definition": {"size": {"type": "range", "maxValue": 4}}}),
    )
    options = ["--column", "size=num_workers", "--output", tmp_path / "found"]
    pennant(
        "audit-policy",
        f"{sample_dir}/cluster_launches.parquet",
        tmp_path / "policy.json",
        *options,
    )
    result_df = spark.read.parquet(f"{tmp_path}/found").select("cluster_id")
    assert (
        assert_matches_sql(
            result_df,
            "SELECT cluster_id FROM cluster_launches WHERE num_workers > 4",
            sample_dir,
        )
        > 0
    )


def test_stream_rerun_processes_each_file_once(pennant, spark, odd_dir, tmp_path):
    read_table(spark, odd_dir, "billing_lines").write.parquet(f"{tmp_path}/inbox")
    for _ in range(2):
        pennant("stream", "daily-spend", tmp_path / "job", tmp_path / "inbox")
    daily_df = spark.read.parquet(f"{tmp_path}/job/table").drop("usage_month")
    assert_matches_sql(
        daily_df, load_expected_sql(discover_queries()["stream_daily_spend"]), odd_dir
    )


def test_stream_landing_appends_when_other_datasets_have_no_files(
    pennant, spark, tmp_path
):
    for day in (1, 2):
        write_lines(
            tmp_path / f"landing/Schools.csv/day{day}.csv",
            "schoolID,name_full",
            f"s{day},North",
        )
        pennant("stream-landing", tmp_path / "landing", tmp_path / "curated")
    assert rows_of(
        spark.read.parquet(f"{tmp_path}/curated/schools").select("schoolid")
    ) == [("s1",), ("s2",)]


def test_reports_run_on_landing_and_curated_data(pennant, landing, tmp_path):
    for dataset in (PEOPLE, SCHOOLS, COLLEGE_PLAYING):
        write_lines(
            landing / f"{dataset.name}.csv",
            ",".join(dataset.headers).upper(),
            "p1,1980",
        )
    pennant("archive-lines", landing, tmp_path / "curated")
    drift_report = pennant("query", "header_drift_check", tmp_path / "curated")
    assert (drift_report.count("same"), drift_report.count("case_only")) == (2, 3)
    pennant("ingest", landing, tmp_path / "curated")
    assert "4000000.0" in pennant(
        "query", "player_career_summary", tmp_path / "curated"
    )


def test_categories_and_budgets_are_configurable(pennant, tmp_path):
    write_lines(
        tmp_path / "costs.csv",
        "date,service,usage_type,amount,App",
        "2025-01-05,Servers,Hourly:big,100,web",
    )
    rule = {
        "category": "machines",
        "services": ["Servers"],
        "usage_prefix": "Hourly",
        "saving_rate": 0.25,
    }
    write_lines(rules_path := tmp_path / "rules.json", json.dumps([rule]))
    review = pennant(
        "cost-review",
        tmp_path / "costs.csv",
        tmp_path / "review",
        "--rules",
        rules_path,
    )
    assert "|machines|1|100.00|100.0|100.0|300.0|" in review.replace(" ", "")

    pennant(
        "load-billing",
        tmp_path / "costs.csv",
        tmp_path / "billing_lines.parquet",
        tmp_path / "quarantine",
    )
    for name in ("spend_by_category", "savings_estimate"):
        assert "machines" in pennant(
            "query", name, tmp_path, "--set", f"rules={rules_path}"
        )
    assert "true" in pennant("query", "budget_actual", tmp_path, "--set", "limit=120")


@pytest.mark.parametrize("option", ["--whole-exports", "--finish"])
def test_single_export_triggers_budget_alert(pennant, spark, tmp_path, option):
    ddl = "app string, usage_date date, amount decimal(18,2), exported_at timestamp_ntz"
    table(spark, ddl, [("web", "2025-01-01", "90", "2025-01-02")]).write.parquet(
        f"{tmp_path}/inbox"
    )
    pennant(
        "stream",
        "budget-alerts",
        tmp_path / "job",
        tmp_path / "inbox",
        "--budget",
        "100",
        option,
    )
    assert rows_of(
        spark.read.parquet(f"{tmp_path}/job/table").select("app", "amount_at_alert")
    ) == [("web", 90)]


def test_delta_format_option_configures_session(monkeypatch):
    def raise_with_config_keys(_name, settings):
        raise InterruptedError(sorted(settings))

    monkeypatch.setattr(cli, "build_session", raise_with_config_keys)
    with pytest.raises(InterruptedError, match="spark_catalog.*spark.sql.extensions"):
        main(
            ["publish-catalog", "landing", "curated", "analytics", "--format", "delta"]
        )
    with pytest.raises(InterruptedError, match=r"\[\]"):
        main(["efficiency", "landing", "table"])
