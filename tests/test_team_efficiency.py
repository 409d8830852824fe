"""Test the team efficiency table's metrics against hand-computed values, its quality checks and its publish jobs."""

import logging
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pennant.baseball.teams import sort_for_report, team_efficiency
from pennant.plans import efficiency
from pennant.quality.published import check_team_efficiency
from pennant.sources.datasets import BATTING, SALARIES
from pennant.sources.delivery import export_csv
from pennant.sources.tables import store
from tests.helpers import assert_same_rows, make_dataset_df, rows_of, write_lines

STINT_COLUMNS = "playerid yearid teamid ab h doubles triples hr"
SALARY_COLUMNS = "playerid yearid teamid salary"

EXPECTED = [
    (
        "AAA",
        2001,
        3e6,
        200,
        60,
        8,
        0.3,
        0.46,
        2.6667,
    ),  # multiple stints and salaries cause no join fan-out
    ("BBB", 2001, None, 50, 10, 1, 0.2, 0.3, None),  # no salary rows
    ("CCC", 2001, 5e5, 0, 0, 0, None, None, 0.0),  # no at-bats
    (
        None,
        2002,
        None,
        10,
        1,
        0,
        0.1,
        0.1,
        None,
    ),  # a null join key (teamid) matches no salary rows
    (
        "AAA",
        2002,
        None,
        0,
        0,
        0,
        None,
        None,
        None,
    ),  # null counts default to 0; null payroll stays null
    (
        "BBB",
        2002,
        0.0,
        32,
        1,
        1,
        0.0313,
        0.125,
        None,
    ),  # zero payroll; 0.03125 rounds up
    ("CCC", 2002, 2.5e5, 3, 1, 0, 0.3333, 0.6667, 0.0),
]


@pytest.fixture(scope="module")
def batting(spark):
    stint_rows = [
        ("p1", 2001, "AAA", 100, 30, 5, 1, 4),
        ("p1", 2001, "BBB", 50, 10, 2, 0, 1),
        ("p1", 2001, "AAA", 20, 5, 1, 0, 1),
        ("p2", 2001, "AAA", 80, 25, None, None, 3),
        ("p3", 2001, "CCC", 0, 0, 0, 0, 0),
        ("p4", 2002, "AAA", None, None, None, None, None),
        ("p5", 2002, "BBB", 32, 1, 0, 0, 1),
        ("p6", 2002, "CCC", 3, 1, 1, 0, 0),
        ("p7", 2002, None, 10, 1, 0, 0, 0),
    ]
    return make_dataset_df(spark, BATTING, STINT_COLUMNS, stint_rows)


@pytest.fixture(scope="module")
def salaries(spark):
    salary_rows = [
        ("p1", 2001, "AAA", 1.5e6),
        ("p2", 2001, "AAA", 1.5e6),
        ("p3", 2001, "CCC", 5e5),
        ("p4", 2002, "AAA", None),
        ("p5", 2002, "BBB", 0.0),
        ("p6", 2002, "CCC", 2.5e5),
        ("p7", 2002, None, 1e6),
        ("p9", 2002, "ZZZ", 7e5),
    ]
    return make_dataset_df(spark, SALARIES, SALARY_COLUMNS, salary_rows)


def test_metrics_match_expected_in_report_order(batting, salaries):
    assert (
        list(map(tuple, sort_for_report(team_efficiency(batting, salaries)).collect()))
        == EXPECTED
    )


def test_accepts_source_file_column_names(batting, salaries):
    assert_same_rows(
        rows_of(team_efficiency(batting.toDF(*BATTING.headers), salaries)), EXPECTED
    )


def rounded_ratio(dividend: int, divisor: float | None) -> float | None:
    return (
        float(
            Decimal(repr(dividend / divisor)).quantize(Decimal("0.0001"), ROUND_HALF_UP)
        )
        if divisor
        else None
    )


KEYS = (
    st.just("p"),
    st.sampled_from([2001, 2002, None]),
    st.sampled_from(["A", "a", " ", None]),
)
COUNT_STRATEGIES = [st.none() | st.integers(-2, 700)] * 5
SALARY_STRATEGY = st.none() | st.integers(-1, 40).map(lambda n: n * 250_000.0)


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    stints=st.lists(st.tuples(*KEYS, *COUNT_STRATEGIES), min_size=3),
    pay=st.lists(st.tuples(*KEYS, SALARY_STRATEGY), min_size=3),
)
def test_metrics_match_python_reference_implementation(spark, stints, pay):
    counts_by_team_year = defaultdict(list)
    for _, year, team, *values in stints:
        counts_by_team_year[team, year].append([value or 0 for value in values])
    expected_rows = []
    for key, rows in counts_by_team_year.items():
        ab, h, doubles, triples, hr = map(sum, zip(*rows, strict=True))
        team_salaries = [
            salary
            for _, year, team, salary in pay
            if (team, year) == key and None not in (*key, salary)
        ]
        total_bases = (h - doubles - triples - hr) + 2 * doubles + 3 * triples + 4 * hr
        ratios = (
            rounded_ratio(h, ab),
            rounded_ratio(total_bases, ab),
            rounded_ratio(hr, sum(team_salaries) / 1e6),
        )
        expected_rows.append(
            (*key, sum(team_salaries) if team_salaries else None, ab, h, hr, *ratios)
        )
    actual_df = team_efficiency(
        make_dataset_df(spark, BATTING, STINT_COLUMNS, stints),
        make_dataset_df(spark, SALARIES, SALARY_COLUMNS, pay),
    )
    assert_same_rows(rows_of(actual_df), expected_rows)


def test_publish_to_catalog_overwrites_table_from_previous_or_current_session(
    spark, batting, salaries, tmp_path
):
    spark.range(1).write.parquet(f"{tmp_path}/a schema/team_efficiency")
    salaries.createOrReplaceTempView("pay")
    for stints_df, expected_rows in (
        (batting, EXPECTED),
        (batting.filter("yearid = 2001"), EXPECTED[:3]),
    ):
        stints_df.createOrReplaceTempView("stints")
        efficiency.publish_to_catalog(
            spark,
            "stints",
            "pay",
            schema="trial",
            schema_location=f"{tmp_path}/a schema",
        )
        assert_same_rows(rows_of(spark.table("trial.team_efficiency")), expected_rows)
    assert spark.read.parquet(f"{tmp_path}/a schema/team_efficiency").count() == 3


def test_publish_from_files_falls_back_to_parquet_and_preserves_leading_zeros_in_ids(
    spark, tmp_path, capsys
):
    write_lines(
        tmp_path / "Batting.csv",
        "teamID,yearID,AB,H,2B,3B,HR",
        "7,2001,4,2,,,1",
        "007,2001,5,1,n/a,,0",
    )
    write_lines(tmp_path / "Salaries.csv", "salary,yearID,teamID", "500000,2001,7")
    result = efficiency.publish_from_files(spark, str(tmp_path), f"{tmp_path}/out/")

    assert (result.path, result.table_format) == (f"{tmp_path}/out_parquet", "parquet")
    assert (tmp_path / "out_parquet" / "yearid=2001").is_dir()
    assert rows_of(result.rows) == [
        ("007", 2001, None, 5, 1, 0, 0.2, 0.2, None),
        ("7", 2001, 5e5, 4, 2, 1, 0.5, 1.25, 2.0),
    ]
    assert "2 rows in all" in capsys.readouterr().out


def test_preview_reads_each_stored_row_once(spark, batting, salaries, tmp_path):
    n_rows_read = spark.sparkContext.accumulator(0)

    def count_row() -> bool:
        n_rows_read.add(1)
        return True

    stored_df = store(team_efficiency(batting, salaries), str(tmp_path), ["yearid"])
    efficiency.preview(
        stored_df.filter(F.udf(count_row, "boolean").asNondeterministic()())
    )
    assert n_rows_read.value == len(EXPECTED)


@pytest.mark.parametrize("n_copies", [0, 1, 30])
def test_preview_row_count_includes_null_keys_and_duplicates(
    spark, tmp_path, capsys, n_copies
):
    keys = [(None, None), (2001, None), (2001, "AAA"), (2002, "AAA")]
    df = make_dataset_df(
        spark, SALARIES, "yearid teamid", keys[::-1] * n_copies
    ).select("yearid", "teamid")
    efficiency.preview(store(df, str(tmp_path), ["yearid"]))

    lines = capsys.readouterr().out.splitlines()
    shown_rows = [line.replace(" ", "") for line in lines if line.startswith("|")][1:]
    assert (
        shown_rows
        == [
            f"|{year or 'NULL'}|{team or 'NULL'}|"
            for year, team in keys
            for _ in range(n_copies)
        ][:10]
    )
    assert lines[-1] == f"{len(keys) * n_copies} rows in all"


def test_failed_check_is_recorded_without_dropping_rows(
    spark, batting, salaries, tmp_path, caplog
):
    more_hits_than_at_bats_df = make_dataset_df(
        spark, BATTING, STINT_COLUMNS, [("p8", 2003, "DDD", 1, 2, 0, 0, 0)]
    )
    landing_dir, curated_dir, analytics_dir = (
        str(tmp_path / layer) for layer in ("landing", "curated", "analytics")
    )
    export_csv(batting.union(more_hits_than_at_bats_df), landing_dir, BATTING)
    export_csv(salaries, landing_dir, SALARIES)
    with caplog.at_level(logging.WARNING):
        published_df = efficiency.publish_through_layers(
            spark, landing_dir, curated_dir, analytics_dir
        )

    rows_with_team = [row for row in EXPECTED if row[0]]
    assert_same_rows(
        rows_of(published_df),
        [*rows_with_team, ("DDD", 2003, None, 1, 2, 0, 2.0, 2.0, None)],
    )
    check_rows = rows_of(spark.read.parquet(f"{analytics_dir}/team_efficiency_checks"))
    assert check_rows == [
        ("ba_bounds", 5, 1, False),
        ("grain", 7, 0, True),
        ("unmatched_kept", 2, 0, True),
    ]
    assert "ba_bounds failed" in caplog.text


@pytest.mark.parametrize(
    ("damage", "failing"),
    [
        (lambda df: df, set()),
        (lambda df: df.union(df.filter("teamid = 'CCC'")), {"grain"}),
        (
            lambda df: df.filter("total_payroll IS NOT NULL"),
            {"grain", "unmatched_kept"},
        ),
        (lambda df: df.fillna({"total_payroll": 0}), {"unmatched_kept"}),
        (lambda df: df.withColumn("ba", F.col("ba") * 100), {"ba_bounds"}),
    ],
    ids=["intact", "doubled rows", "inner join", "zero for unknown pay", "percentages"],
)
def test_quality_checks_detect_corrupted_table(batting, salaries, damage, failing):
    checks_df = check_team_efficiency(
        damage(team_efficiency(batting, salaries)), batting, salaries
    )
    assert {
        check.check_name for check in checks_df.collect() if not check.passed
    } == failing
