"""Tests that compare distributed operators with brute force on small inputs with hot keys, ties and long chains."""

import math
from collections import Counter
from itertools import combinations_with_replacement, pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pennant.operators import effects, joins, pagerank, running
from pennant.operators.components import connected_components
from pennant.operators.edit_distance import LONG_TEXT_THRESHOLD, find_similar_pairs
from pennant.operators.neighbours import nearest_neighbours
from pennant.operators.reachability import find_reachable_nodes
from pennant.session import preferring
from tests.helpers import assert_same_rows, rows_of, table


@pytest.fixture(params=["broadcast", "shuffled"])
def join_strategy(request, spark, monkeypatch):
    """Run a test once with default settings and once with broadcast joins disabled."""
    conf = {}
    if request.param == "shuffled":
        monkeypatch.setattr(joins, "BROADCAST_ROW_LIMIT", 0)
        conf = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with preferring(spark, conf):
        yield


@pytest.mark.usefixtures("unmerged_tasks")
@pytest.mark.parametrize(
    ("keys", "small_group_rows"),
    [(["key"], 1000), (["key"], 20), ([], 1000)],
    ids=["whole groups", "large groups sliced", "no keys"],
)
def test_running_sums_and_maxima(spark, monkeypatch, keys, small_group_rows):
    monkeypatch.setattr(running, "SMALL_GROUP_ROWS", small_group_rows)
    monkeypatch.setattr(running, "shuffle_tasks", lambda _: 1000)
    rng = Random(1)
    skewed_keys = ["hot"] * 9 + [None] * 5 + ["a", "b"]
    rows = [
        (rng.choice(skewed_keys), position, rng.choice([None, -3, 0, position]))
        for position in range(-50, 150)
    ]
    rows += [("unknown", position, None) for position in range(200, 230)]

    def compute_expected(key, position):
        non_null = [
            (pos, value)
            for row_key, pos, value in rows
            if (row_key == key or not keys) and value is not None
        ]
        preceding = [value for pos, value in non_null if pos > position]
        return (
            sum(preceding),
            max(preceding, default=None),
            sum(value for _, value in non_null) if non_null else None,
        )

    actual = running.with_running_aggregates(
        table(spark, "key string, place int, value int", rows),
        keys,
        [F.desc("place")],
        sums={"sum": "value"},
        maxima={"max": "value"},
        totals={"total": "value"},
    )
    assert_same_rows(
        rows_of(actual), [(*row, *compute_expected(*row[:2])) for row in rows]
    )


@pytest.mark.usefixtures("unmerged_tasks")
def test_hot_key_is_split_across_partitions(spark):
    skewed_df = spark.range(90_000).selectExpr(
        "if(id % 10 > 0, -1, id) AS key", "0 AS moment", "id"
    )
    conf = {"spark.sql.adaptive.coalescePartitions.initialPartitionNum": "24"}
    with preferring(spark, conf):
        counts_df = running.with_running_aggregates(
            skewed_df, ["key"], ["moment", "id"], sums={"n": F.lit(1)}
        )
        partitions = (
            counts_df.groupBy(F.spark_partition_id())
            .agg(F.count("*").alias("rows"), F.max("n").alias("n"))
            .collect()
        )
    assert max(partition.n for partition in partitions) == 80_999
    assert max(partition.rows for partition in partitions) < 90_000 / 4


@pytest.mark.parametrize("steps_by_id", [0, 3])
def test_connected_components_on_chain_star_and_ring(spark, steps_by_id):
    chain = Random(2).sample(range(300), 300)
    star = list(range(300, 400))
    ring = [400, 401, 402]
    edges = [
        *pairwise(chain),
        *[(350, leaf) for leaf in star],
        *pairwise(ring * 2),
        (500, 500),
    ]
    labels_df = connected_components(
        table(spark, "a int, b int", edges), steps_by_id=steps_by_id
    )
    actual = (
        labels_df.groupBy("component")
        .agg(F.sort_array(F.collect_list("node")))
        .collect()
    )
    assert sorted(members for _, members in actual) == [
        sorted(chain),
        star,
        ring,
        [500],
    ]


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for char_a in a:
        prev_row, row = row, [row[0] + 1]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[-1] + 1)
            )
    return row[-1]


def test_similar_pairs_match_brute_force_for_short_and_long_strings(spark):
    rng, alphabet = Random(3), "abñ\U0001f600"
    texts = {(0, ""), (1, "")}
    for length in (2, 9, LONG_TEXT_THRESHOLD - 1, LONG_TEXT_THRESHOLD + 1, 50):
        base_chars = rng.choices(alphabet, k=length)
        for _ in range(20):
            variant = list(base_chars)
            for _ in range(rng.randint(0, 2)):
                start = rng.randint(0, len(variant))
                variant[start : start + rng.randint(0, 1)] = rng.choices(
                    alphabet, k=rng.randint(0, 1)
                )
            texts.add((rng.randint(0, 1), "".join(variant)))

    pairs = combinations_with_replacement(sorted(texts), 2)
    distances = [
        (block_a, a, b, edit_distance(a, b))
        for (block_a, a), (block_b, b) in pairs
        if block_a == block_b
    ]
    actual = find_similar_pairs(
        table(spark, "block int, text string", texts), "block", "text", max_edits=2
    )
    assert_same_rows(rows_of(actual), [pair for pair in distances if pair[-1] <= 2])


def test_similar_pairs_match_brute_force_in_small_and_large_blocks(
    spark, monkeypatch, join_strategy
):
    rng, alphabet = Random(6), "abñ\U0001f600"
    variants = {""}
    for length in (2, 9, LONG_TEXT_THRESHOLD - 1, LONG_TEXT_THRESHOLD + 1, 50):
        variant = rng.choices(alphabet, k=length)
        for _ in range(12):
            start = rng.randint(0, len(variant))
            variant[start : start + rng.randint(0, 1)] = rng.choices(
                alphabet, k=rng.randint(0, 1)
            )
            variants.add("".join(variant))
    variants = sorted(variants)
    blocks = {"large": variants, "at the limit": variants[1:], "single": variants[-1:]}
    monkeypatch.setattr(
        "pennant.operators.edit_distance.SMALL_BLOCK_TEXTS", len(variants) - 1
    )

    pairs = [
        (block, *pair)
        for block, texts in blocks.items()
        for pair in combinations_with_replacement(texts, 2)
    ]
    expected = [
        (block, a, b, distance)
        for block, a, b in pairs
        if (distance := edit_distance(a, b)) <= 2
    ]
    rows = [
        (block, text)
        for block, texts in {**blocks, None: variants}.items()
        for text in texts
    ]
    actual = find_similar_pairs(
        table(spark, "block string, text string", rows), "block", "text", max_edits=2
    )
    assert_same_rows(
        rows_of(actual), expected + [(None, text, text, 0) for text in variants]
    )


@pytest.mark.parametrize("n_points", [1, 4, 600])
def test_nearest_neighbours_are_exact_with_duplicate_points(spark, n_points):
    points = np.random.default_rng(4).standard_t(3, (n_points, 3)).round(2)
    points[: n_points // 3] = points[0]
    df = table(
        spark,
        "name int, x double, y double, z double",
        [(n, *point) for n, point in enumerate(points)],
    )
    actual = nearest_neighbours(
        df, "name", ["x", "y", "z"], k=5, points_per_cell=25
    ).collect()

    distances = np.linalg.norm(points[:, None] - points[None], axis=2)
    nearest = np.sort(distances)[:, 1:6]
    expected = [
        (n, rank + 1, float(distance))
        for (n, rank), distance in np.ndenumerate(nearest)
    ]
    assert_same_rows(
        [(row.id, row.closeness, row.distance) for row in actual], expected
    )
    assert all(
        math.isclose(row.distance, distances[row.id, row.neighbour]) for row in actual
    )
    assert len(
        {(row.id, row.neighbour) for row in actual if row.id != row.neighbour}
    ) == len(actual)


def test_pagerank_with_hub_dangling_and_isolated_nodes(spark, join_strategy):
    rng = Random(5)
    weights = Counter(
        (rng.randrange(25), rng.choice([0, rng.randrange(29)])) for _ in range(200)
    )
    transition_matrix = np.zeros((30, 30))
    for edge, weight in weights.items():
        transition_matrix[edge] = weight
    transition_matrix[transition_matrix.sum(axis=1) == 0] = 1
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    expected = np.linalg.solve(
        np.eye(30) - 0.85 * transition_matrix.T, np.full(30, 0.15 / 30)
    )

    edges_df = table(
        spark,
        "a long, b long, weight long",
        [(*edge, weight) for edge, weight in weights.items()],
    )
    actual = pagerank.pagerank(spark.range(30), edges_df)
    assert dict(actual.collect()) == pytest.approx(dict(enumerate(expected)), rel=0.001)


def test_group_effects_match_closed_form_ridge_solution(spark, join_strategy):
    rng = Random(6)
    observations = [
        (rng.choice([0, rng.randrange(40)]), rng.randrange(6), rng.gauss())
        for _ in range(150)
    ]
    design = np.zeros((len(observations), 46))
    for row, (member, group, _) in enumerate(observations):
        design[row, [member, 40 + group]] = 1
    expected = np.linalg.solve(
        design.T @ design + np.eye(46), design.T @ [value for *_, value in observations]
    )[40:]

    cells_df = (
        table(spark, "m int, g int, y double", observations)
        .groupBy("m", "g")
        .agg(F.count("*"), F.sum("y"))
    )
    assert dict(effects.fit_group_effects(cells_df).collect()) == pytest.approx(
        dict(enumerate(expected)), abs=0.001
    )


def test_fit_group_effects_raises_on_non_convergence(spark):
    cells_df = table(
        spark, "m int, g int, n int, total double", [(1, 1, 1, 5.0), (1, 2, 1, -1.0)]
    )
    with pytest.raises(RuntimeError, match="did not reach"):
        effects.fit_group_effects(cells_df, max_steps=1)


def test_reachability_with_hyperedges_shortcuts_and_cycles(spark):
    steps = [
        ("a", "b"),
        ("a", "b"),
        ("b", "c"),
        ("c", "d"),
        ("d", "a"),
        ("ax", "mn"),
        ("m", "dp"),
        ("pq", "rst"),
    ]
    steps += [("t", "t"), ("", "y"), ("z", "")]
    inputs_df, outputs_df = (
        table(
            spark,
            "step int, node string",
            [(n, node) for n, step in enumerate(steps) for node in step[side]],
        )
        for side in (0, 1)
    )
    expected = []
    for source in "axz":
        visited, hops = {source}, 1
        while (
            frontier := {
                node
                for inputs, outputs in steps
                if visited & set(inputs)
                for node in outputs
            }
            - visited
        ):
            expected += [(source, node, hops) for node in frontier]
            visited, hops = visited | frontier, hops + 1
    assert_same_rows(
        rows_of(
            find_reachable_nodes(
                table(spark, "node string", zip("aaxz")), inputs_df, outputs_df
            )
        ),
        expected,
    )
