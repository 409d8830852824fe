"""Test that rows failing data quality expectations are written to storage."""

from pennant.quality.expectations import Expectation, run_suites
from tests.helpers import rows_of, table


def test_failing_rows_are_written_with_all_violated_rules(spark, tmp_path):
    df = table(
        spark,
        "id int, h int, ab int",
        [(1, 1, 2), (2, 3, 2), (3, None, 2), (4, -1, -2), (4, -1, -2)],
    )
    rules = [
        Expectation("known", ("h",)),
        Expectation("within", ("h", "ab"), "h <= ab"),
        Expectation("signed", ("h",), "h >= 0"),
    ]
    result_df = run_suites({"batting": df}, str(tmp_path), {"batting": rules})

    assert rows_of(result_df.select("rule_name", "checked", "failed")) == [
        ("known", 5, 1),
        ("signed", 4, 2),
        ("within", 4, 3),
    ]
    failing_rows = rows_of(
        spark.read.parquet(str(tmp_path / "failing_batting")).select(
            "id", "broken_rules"
        )
    )
    assert failing_rows == [
        (2, ["within"]),
        (3, ["known"]),
        *[(4, ["within", "signed"])] * 2,
    ]
