"""Tests for performance and safety on a cluster: scan pruning, skew handling and shared storage."""

import re
from functools import partial
from threading import Barrier
from types import SimpleNamespace

import pytest

from pennant.baseball.people import find_duplicate_candidates
from pennant.catalog import load_expected_sql, discover_queries
from pennant.operators import effects, joins, pagerank, reachability, running, skew
from pennant.operators.joins import null_safe_join
from pennant.session import preferring, run_concurrently
from pennant.sources.partitioned import touched_by
from pennant.sources.tables import store
from pennant.sources.workspace import get_shared_dir, materialize
from tests.helpers import assert_matches_sql, get_physical_plan, rows_of, table

QUERIES = discover_queries()
SMALL_CLUSTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
}


def test_team_efficiency_prunes_columns_and_shuffles_only_partial_sums(
    spark, sample_dir
):
    plan = get_physical_plan(QUERIES["aggregate_then_join"](spark, sample_dir))
    assert [
        len(columns.split(","))
        for columns in re.findall(r"FileScan parquet \[(.*?)\]", plan)
    ] == [7, 3]
    assert (
        len(re.findall(r"Exchange hashpartitioning.*\n.*partial_sum", plan))
        == plan.count("Exchange hash")
        == 2
    )


def test_filters_are_pushed_down_and_row_level_audits_do_not_shuffle(spark, sample_dir):
    with preferring(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        tiers_plan, audit_plan = (
            get_physical_plan(QUERIES[name](spark, sample_dir))
            for name in ("retention_tiers", "policy_audit")
        )
    assert "EqualTo(bucket_name,landing)" in tiers_plan
    assert "Exchange" not in tiers_plan + audit_plan


@pytest.mark.parametrize("name", ["season_leaders", "spend_movers"])
def test_top_n_queries_apply_group_limit_before_shuffle(spark, sample_dir, name):
    assert re.search(
        r"WindowGroupLimit.*Partial",
        get_physical_plan(QUERIES[name](spark, sample_dir)),
    )


@pytest.mark.usefixtures("unmerged_tasks")
@pytest.mark.parametrize(
    "name",
    [
        "cluster_idle_time",
        "cost_drivers",
        "job_run_audit",
        "payroll_concentration",
        "pool_peak_usage",
        "reads_by_object_age",
        "stream_budget_alerts",
        "team_efficiency_trend",
        "untagged_spend_allocation",
    ],
)
def test_splitting_large_groups_preserves_results(spark, odd_dir, monkeypatch, name):
    monkeypatch.setattr(running, "SMALL_GROUP_ROWS", 3)
    monkeypatch.setattr(running, "shuffle_tasks", lambda _: 1000)
    assert_matches_sql(
        QUERIES[name](spark, odd_dir), load_expected_sql(QUERIES[name]), odd_dir
    )


@pytest.mark.parametrize("tables", ["odd_dir", "extreme_dir"])
def test_pre_aggregating_skewed_seasons_preserves_results(
    spark, request, monkeypatch, tables
):
    monkeypatch.setattr(skew, "SMALL_BUCKET_ROWS", 1)
    monkeypatch.setattr(skew, "shuffle_tasks", lambda _: 1000)
    query = QUERIES["player_season_efficiency"]
    data_dir = request.getfixturevalue(tables)
    seasons_df = query(spark, data_dir)
    assert_matches_sql(seasons_df, load_expected_sql(query), data_dir)
    assert "Union" in get_physical_plan(seasons_df)


def test_null_safe_join_to_aggregate_uses_aqe_skew_join(spark):
    df = spark.range(60_000, numPartitions=6).selectExpr(
        "if(id % 10 > 0, NULL, id) AS key", "xxhash64(id) AS load"
    )
    with preferring(spark, SMALL_CLUSTER_CONF):
        joined_df = null_safe_join(df, df.groupBy("key").count(), ["key"])
        assert len(joined_df.collect()) == 60_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_every_graph_iteration_uses_skew_join_for_hub_node(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROW_LIMIT", 0)
    edges_df = spark.range(60_000, numPartitions=6).selectExpr(
        "if(id % 10 > 0, 0, id)", "id", "rand(1)"
    )
    links_df = edges_df.selectExpr("*", "true").toDF(
        "source", "target", "share", "is_dead_end"
    )
    scores_df = spark.range(60_000).selectExpr("id AS node", "1D AS score")
    for _ in range(3):
        scores_df = pagerank._propagate_scores(
            links_df, scores_df.selectExpr("node AS source", "score"), 0.85, 0.1
        )
    state_df = spark.range(60_000).selectExpr(
        "id AS `group`", "1D AS direction", "1D AS own_weight"
    )
    products_df = effects._with_matrix_vector_product(
        state_df, edges_df.toDF("member", "group", "load"), 60_000
    )

    with preferring(spark, SMALL_CLUSTER_CONF):
        for result_df, n_skew_joins in ((scores_df, 3), (products_df, 1)):
            result_df.toArrow()
            assert (
                get_physical_plan(result_df).split("Initial Plan")[0].count("skew=true")
                == n_skew_joins
            )


@pytest.mark.parametrize("n_births", [1000, 10])
def test_duplicate_detection_bounds_shuffle_volume_when_birth_keys_collide(
    spark, capsys, n_births
):
    people_df = spark.range(2000).selectExpr(
        "format_string('p%04d', id) AS playerid",
        "left(md5(string(id % 1000)), 12) AS namefirst",
        "if(id < 1000, 'Lee', if(id < 1010, 'Lea', 'Young')) AS namelast",
        "1980 AS birthyear",
        "5 AS birthmonth",
        "17 AS birthday",
        f"string(id % {n_births}) AS birthcity",
    )
    pairs_df = find_duplicate_candidates(people_df)
    assert rows_of(pairs_df) == [(f"p{n:04}", f"p{n + 1000}", 1) for n in range(10)]

    pairs_df.explain("formatted")
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage.*rowCount=(.*?)\)", capsys.readouterr().out
    )
    assert 0 < sum(map(float, shuffle_row_counts)) < 10 * people_df.count()


def test_reachability_materializes_only_reached_nodes_without_duplicates(spark):
    inputs_df, outputs_df = (
        table(
            spark,
            "step int, node int",
            [(step, (step + offset) % 4) for step in range(4)],
        )
        for offset in (0, 1)
    )
    reachable_df = reachability.find_reachable_nodes(
        table(spark, "node int", [(0,)]), inputs_df, outputs_df
    )
    assert rows_of(spark.read.parquet(*reachable_df.inputFiles())) == [
        (0, 1),
        (0, 2),
        (0, 3),
    ]


@pytest.mark.parametrize(
    ("name", "n_scans"), [("efficiency_checks", 3), ("monthly_run_rate", 0)]
)
def test_inputs_are_not_rescanned(spark, sample_dir, name, n_scans):
    assert (
        get_physical_plan(QUERIES[name](spark, sample_dir)).count("FileScan") == n_scans
    )


def test_scan_is_pruned_to_affected_partitions(spark, tmp_path):
    stored_df = store(
        spark.range(4).selectExpr("id", "nullif(id, 0) AS year"),
        str(tmp_path),
        ["year"],
    )
    affected_df = stored_df.filter(touched_by(stored_df.filter("id < 2"), "year"))
    assert affected_df.count() == 2
    assert re.search(
        r"DataFilters: \[\].*PartitionFilters: \[[^\]]", get_physical_plan(affected_df)
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialize(spark.range(3)).inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir(master):
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(fake_spark)


def test_concurrent_steps_restore_session_conf(spark):
    unset_key = "spark.sql.files.maxRecordsPerFile"
    preset_key = "spark.sql.shuffle.partitions"
    preset_value = spark.conf.get(preset_key)
    barrier = Barrier(3, timeout=60)

    def run_step(step_id: int) -> tuple:
        with preferring(spark, {unset_key: "7", preset_key: "99"}):
            barrier.wait()
            return step_id, spark.conf.get(unset_key), spark.conf.get(preset_key)

    assert run_concurrently(spark, [partial(run_step, n) for n in range(3)]) == [
        (n, "7", preset_value) for n in range(3)
    ]
    assert spark.conf.get(unset_key, None) is None
