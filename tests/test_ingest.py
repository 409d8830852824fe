"""Tests for ingesting landing files. All records, including the malformed ones, are synthetic."""

import gzip
from datetime import date, timedelta
from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException

from pennant.plans import billing, ingest
from pennant.quality.gate import drop_null_keys
from pennant.session import preferring
from pennant.sources import landing
from pennant.sources.datasets import BILLING, COLLEGE_PLAYING
from pennant.sources.delivery import export_csv, write_landing_files
from pennant.sources.tables import overwrite, write_with_fallback
from tests.helpers import (
    list_data_files,
    in_order,
    get_physical_plan,
    rows_of,
    table,
    write_lines,
)

COLLEGE_HEADER = "playerID,schoolID,yearID"
SALARY_LINES = ("yearID,teamID,lgID,playerID,salary", "2001,AAA,AL,p1,1.5E6")


@pytest.fixture
def roots(tmp_path) -> tuple[str, str]:
    return str(tmp_path), str(tmp_path / "curated")


def test_load_drops_only_rows_with_null_keys(spark, tmp_path, roots):
    retained_lines = [
        "p1,s1,1850",
        "p1,s1,1850",
        "p2,s1,2030,extra",
        "p3,s1,1849",
        "p4,s2,2031",
    ]
    retained_lines += ["p5,s2", "p6,s2,abc", '" ",s3,1']
    write_lines(
        tmp_path / "CollegePlaying.csv",
        COLLEGE_HEADER,
        *retained_lines,
        "",
        " \t",
        ",s3,1700",
        'p8,"",2000',
    )

    assert ingest.load_dataset(spark, "CollegePlaying", *roots) == (
        "collegeplaying",
        10,
        2,
        3,
        8,
    )
    curated_rows = rows_of(ingest.read_curated(spark, "CollegePlaying", roots[1]))
    assert [year for *_, year in curated_rows] == [
        1,
        1850,
        1850,
        2030,
        1849,
        2031,
        None,
        None,
    ]


def test_drop_null_keys_ignores_missing_columns_and_keeps_nan(spark):
    df = table(spark, "playerID double", [(float("nan"),), (None,)])
    assert drop_null_keys(df, ["playerid", "teamid"]).count() == 1


def test_rerun_overwrites_all_partitions_and_schema(spark, tmp_path, roots):
    overwrite(
        spark.sql("SELECT 1900 AS yearid, 1 AS bonus"),
        f"{roots[1]}/salaries",
        ["yearid"],
    )
    write_lines(tmp_path / "Salaries.csv", *SALARY_LINES)
    with preferring(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        ingest.load_dataset(spark, "Salaries", *roots)
    assert rows_of(spark.read.parquet(f"{roots[1]}/salaries")) == [
        ("AAA", "AL", "p1", 1.5e6, 2001)
    ]


def test_header_check_aborts_load_before_writing(spark, tmp_path, roots):
    write_lines(
        tmp_path / "CollegePlaying.csv" / "1.csv", COLLEGE_HEADER.upper(), "p1,s1,2001"
    )
    ingest.load_dataset(spark, "CollegePlaying", *roots, check_headers=True)
    files_before = list_data_files(roots[1])

    write_lines(
        tmp_path / "CollegePlaying.csv" / "2.csv",
        "schoolID,playerID,yearID",
        "s2,p2,2001",
    )
    with pytest.raises(landing.HeaderMismatchError, match="2.csv"):
        ingest.load_dataset(spark, "CollegePlaying", *roots, check_headers=True)
    assert list_data_files(roots[1]) == files_before != set()


@pytest.mark.parametrize("in_order", [True, False])
def test_retry_loads_only_failed_datasets(spark, tmp_path, roots, in_order):
    write_lines(tmp_path / "CollegePlaying.csv", COLLEGE_HEADER, "p1,s1,2001")
    files_before_retry = set()

    def write_salaries_on_retry(_error):
        files_before_retry.update(list_data_files(roots[1]))
        write_lines(tmp_path / "Salaries.csv", *SALARY_LINES)

    retries = ingest.RetryPolicy(2, timedelta(0), write_salaries_on_retry)
    report = ingest.load_datasets(
        spark,
        *roots,
        ["CollegePlaying", "Salaries"],
        in_order=in_order,
        retries=retries,
    )
    assert rows_of(report) == [("collegeplaying", 1, 0, 0, 1), ("salaries", 1, 0, 0, 1)]
    assert set() < files_before_retry < list_data_files(roots[1])


def test_run_aborts_when_retries_are_exhausted(spark, tmp_path, roots):
    write_lines(tmp_path / "Salaries.csv", *SALARY_LINES)
    retried_errors = []
    retries = ingest.RetryPolicy(2, timedelta(0), retried_errors.append)
    with pytest.raises(AnalysisException, match="People.csv"):
        ingest.load_datasets(
            spark, *roots, ["People", "Salaries"], in_order=True, retries=retries
        )
    assert len(retried_errors) == 2
    assert not list_data_files(roots[1])


def test_large_files_split_into_parts_with_headers_and_keep_line_numbers(
    spark, tmp_path
):
    lines = [
        COLLEGE_HEADER,
        *[f'p{n}," s, {n}",2001' for n in range(20)],
        "",
        COLLEGE_HEADER,
    ]
    rows = [
        ("CollegePlaying", 7, line_no, line) for line_no, line in enumerate(lines, 1)
    ]
    lines_df = table(
        spark, "dataset string, file_id long, line_no long, line string", reversed(rows)
    )
    write_landing_files(lines_df, str(tmp_path), [COLLEGE_PLAYING], part_bytes=150)

    parts = [
        path.read_text().splitlines()
        for path in sorted(tmp_path.glob("*/file_id=7/part-*"))
    ]
    assert [part[0] for part in parts] == [COLLEGE_HEADER] * 3
    assert [line for part in parts for line in part[1:]] == lines[1:]
    with preferring(spark, {"spark.sql.files.maxPartitionBytes": "60"}):
        numbered_df = landing.read_numbered_lines(
            spark, str(tmp_path), [COLLEGE_PLAYING]
        )
        assert rows_of(numbered_df.select(lines_df.columns)) == rows


def test_control_character_lines_and_repeated_headers_count_as_records(
    spark, tmp_path, roots
):
    write_lines(
        tmp_path / "CollegePlaying.csv",
        COLLEGE_HEADER,
        "\x1a",
        "p1,s1,2001",
        "\x0c",
        " ",
        COLLEGE_HEADER,
    )
    with preferring(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        assert ingest.load_dataset(spark, "CollegePlaying", *roots) == (
            "collegeplaying",
            4,
            2,
            0,
            2,
        )


def test_only_multiline_exported_records_need_whole_file_reads(spark, tmp_path):
    rows = [("p\n1", "s\r\n1", None), *[(f"p{n}", "s", n) for n in range(200)]]
    export_csv(
        table(spark, COLLEGE_PLAYING.ddl, rows).coalesce(1),
        str(tmp_path),
        COLLEGE_PLAYING,
    )
    with preferring(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        actual = landing.read_inferred(
            spark, str(tmp_path / "CollegePlaying.csv"), COLLEGE_PLAYING
        )
        assert rows_of(actual) == in_order(rows)
        assert len(actual.inputFiles()) == 2 < actual.rdd.getNumPartitions()


def test_write_falls_back_only_when_format_is_unavailable(spark, tmp_path):
    with pytest.raises((Py4JJavaError, PySparkException), match="made-up outage"):
        write_with_fallback(
            spark.sql("SELECT int(raise_error('made-up outage')) AS n"),
            str(tmp_path / "t"),
            table_format="orc",
        )
    assert not (tmp_path / "t_parquet").exists()
    assert (
        write_with_fallback(
            spark.range(1), str(tmp_path / "t"), table_format="absent"
        ).table_format
        == "parquet"
    )


def test_read_by_header_maps_columns_per_file_across_splits(spark, tmp_path):
    write_lines(
        tmp_path / "a.csv", "amount,service", *[f"{n},first" for n in range(100)]
    )
    write_lines(
        tmp_path / "b [%20*].csv",
        "amount,service,x,amount",
        *[f'0,"sec,ond",,{n}' for n in range(100)],
    )
    with preferring(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "300",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        parsed_df = landing.read_by_header(spark, str(tmp_path), BILLING).select(
            "service", "amount", "app"
        )
        actual = rows_of(parsed_df)
    assert "Exchange" not in get_physical_plan(parsed_df)
    assert actual == [
        (service, n, None) for service in ("first", "sec,ond") for n in range(100)
    ]


def test_read_inferred_rejects_mismatched_headers(spark, tmp_path):
    write_lines(tmp_path / "1.csv", COLLEGE_HEADER, "p1,s1,2001")
    write_lines(tmp_path / "2.csv", "schoolID,playerID,yearID", "s2,p2,2001")
    with pytest.raises(Py4JJavaError, match="CSV header does not conform"):
        landing.read_inferred(spark, str(tmp_path), COLLEGE_PLAYING).collect()


def test_reads_gzip_files_with_bom_and_crlf(spark, tmp_path):
    (tmp_path / "a.csv.gz").write_bytes(
        gzip.compress("amount,App\r\n1.50,wéb\r\n\r\n".encode("utf-8-sig"))
    )
    assert rows_of(
        landing.read_by_header(spark, str(tmp_path), BILLING).select("amount", "app")
    ) == [(1.5, "wéb")]


def test_every_billing_record_is_accepted_or_quarantined(spark, tmp_path):
    invalid_lines = ["2025-01-05,,web", "2025-01-05,$3.10,web", "stray note"]
    write_lines(
        tmp_path / "in/file_id=4/a.csv",
        "date,amount,App",
        "2025-01-05,1.5,007",
        "soon,-2, ",
        *invalid_lines,
    )
    accepted_df = billing.load_billing(
        spark, *[str(tmp_path / name) for name in ("in", "table", "quarantine")]
    )

    actual = rows_of(accepted_df.select("usage_date", "amount", "app"))
    assert actual == [
        (None, Decimal(-2), " "),
        (date(2025, 1, 5), Decimal("1.5"), "007"),
    ]
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantine")).select(
        "file_id", "line"
    )
    assert rows_of(quarantined_df) == [(4, line) for line in sorted(invalid_lines)]
