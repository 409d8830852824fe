"""Test that training samples respect the row limit and apply `condense` before partitions are merged."""

from functools import partial

import pytest
from pyspark.sql import functions as F

from pennant.llm.sampling import balanced_sample, bounded_sample


@pytest.mark.parametrize(
    "sample", [bounded_sample, partial(balanced_sample, label="lang")]
)
def test_condense_runs_on_source_partitions(spark, sample):
    def add_partition_id(sampled_df):
        return sampled_df.withColumn("task", F.spark_partition_id())

    df = spark.range(0, 4000, numPartitions=4).selectExpr(
        "id AS doc_id", "string(id % 3) AS lang"
    )
    baseline = sample(df, max_rows=100).collect()
    condensed = sample(df, max_rows=100, condense=add_partition_id).collect()
    assert 50 < len(baseline) <= 100
    assert [row.doc_id for row in condensed] == [row.doc_id for row in baseline]
    assert {row.task for row in condensed} == {0, 1, 2, 3}
