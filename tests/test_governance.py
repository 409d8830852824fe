"""Edge-case tests for the platform audits. All error messages are synthetic."""

from datetime import date, datetime, timedelta

import pytest

from pennant.governance import failures, policy, storage
from pennant.sources.tables import read_table
from tests.helpers import fetch_sql_rows, rows_of, table

ATTEMPT_SCHEMA = "attempt_id long, run_id long, job_name string, started_at timestamp_ntz, outcome string, error_text string"


def test_retention_tier_changes_at_30_and_90_days(spark):
    end_of_day = datetime(2025, 7, 1, 23, 59)
    objects_df = table(
        spark,
        "version_id long, bucket_name string, object_key string, size_bytes long, created_at timestamp_ntz, "
        "storage_class string, delete_marker boolean",
        [
            (age, "landing", "a/b", 1, end_of_day - timedelta(days=age), None, False)
            for age in (29, 30, 89, 90)
        ],
    )
    assert rows_of(
        storage.retention_tiers(objects_df, date(2025, 7, 1)).select(
            "age_days", "tier", "due"
        )
    ) == [
        (29, "standard", "none"),
        (30, "infrequent", "move"),
        (89, "infrequent", "move"),
        (90, "expired", "delete"),
    ]


@pytest.mark.parametrize(
    ("constraint", "allowed", "refused"),
    [
        ({"type": "range", "minValue": 1, "maxValue": 8}, [1, 8, None], [0, 9]),
        ({"type": "range", "maxValue": 15}, [-1, 15], [16]),
        ({"type": "fixed", "value": "job"}, ["job", None], ["Job", "job ", ""]),
        ({"type": "allowlist", "values": ["a", "b"]}, ["a", "b", None], ["c"]),
        (
            {"type": "regex", "pattern": "v.|lts"},
            ["v1", "lts", None],
            ["v12", "a lts", "lts\n"],
        ),
        ({"type": "unlimited"}, ["", "pool"], [None]),
        ({"type": "unlimited", "isOptional": True}, ["pool", None], []),
        ({"type": "forbidden"}, [None], [""]),
    ],
)
def test_detects_policy_violations_for_each_rule_type(
    spark, constraint, allowed, refused
):
    data_type = "int" if constraint["type"] == "range" else "string"
    launches_df = table(
        spark, f"cluster_id int, `a.setting` {data_type}", enumerate(refused + allowed)
    )
    actual = policy.violations(
        launches_df, policy.rules_from_definition({"a.setting": constraint})
    )
    assert rows_of(actual.select("cluster_id")) == [(n,) for n in range(len(refused))]


def test_unknown_rule_type_raises():
    with pytest.raises(ValueError, match="num_workers"):
        policy.rules_from_definition({"num_workers": {"type": "prime"}})


def test_groups_failures_by_cause_ignoring_ids_names_and_stack_frames(spark):
    tables = ["batting", "people", "salaries", "schools", "billing"]
    errors_by_cause = {
        "Task <*> ran out of memory": [
            f"Task {n} ran out of memory\n\tat made.up(line {n})" for n in range(3)
        ],
        "Table <*> is locked": [f"Table {name} is locked" for name in tables],
        "Missing <*>": [f"Missing {name}" for name in tables],
        "Table <*> is locked by <*>": [
            f"Table {name} is locked by {name[::-1]}" for name in tables
        ],
        "Join of <*> with <*> spilled twice": [
            f"Join of {a} with {b} spilled twice" for a in tables for b in tables
        ],
        **{
            word: [word]
            for word in ("Killed", "Cancelled", "Stuck", "Preempted", "Lost")
        },
        "Cannot read <*>": ["Cannot read raw/day=1", "Cannot read 'a b'"],
        "Cannot write <*>": ["Cannot write raw/day=1"],
        "<no message>": [None, "  "],
    }
    rows = [
        ("failed", text) for errors in errors_by_cause.values() for text in errors
    ] + [("success", "Task 1 was slow")]
    attempts_df = table(
        spark,
        ATTEMPT_SCHEMA,
        [(n, n, "load", "2025-01-01", *row) for n, row in enumerate(rows)],
    )
    actual = failures.summarize_failure_causes(attempts_df).select(
        "cause", "n_attempts"
    )
    assert dict(actual.collect()) == {
        cause: len(errors) for cause, errors in errors_by_cause.items()
    }


def test_groups_all_sample_failures_into_few_causes(spark, sample_dir):
    sql = """
        SELECT count(*), count(DISTINCT error_text) FROM job_runs
        WHERE coalesce(outcome != 'success', error_text IS NOT NULL)
    """
    [(n_failed, n_distinct_errors)] = fetch_sql_rows(sql, sample_dir)
    causes = failures.summarize_failure_causes(
        read_table(spark, sample_dir, "job_runs")
    ).collect()
    assert sum(cause.n_attempts for cause in causes) == n_failed
    assert 1 < len(causes) < n_distinct_errors / 10
