"""Test that a fully written result is reused rather than recomputed."""

import pytest

from pennant.sources.workspace import load_or_compute
from tests.helpers import list_data_files, rows_of


@pytest.mark.parametrize("n_rows", [0, 3])
def test_load_or_compute_skips_incomplete_attempt_and_reuses_complete_result(
    spark, tmp_path, n_rows
):
    spark.range(100, 101).write.parquet(str(tmp_path / "attempt-0002"))
    incomplete_attempt_files = list_data_files(tmp_path)
    expected_rows = [(i,) for i in range(n_rows)]

    assert (
        rows_of(load_or_compute(spark, str(tmp_path), lambda: spark.range(n_rows)))
        == expected_rows
    )
    assert (
        rows_of(
            load_or_compute(spark, str(tmp_path), lambda: pytest.fail("computed again"))
        )
        == expected_rows
    )
    assert incomplete_attempt_files < list_data_files(tmp_path)
