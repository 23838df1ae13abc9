"""Test the distributed operators against plain Python reference implementations."""

from itertools import accumulate
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, lit, xxhash64

from starload.operators import clustering
from starload.operators.components import find_connected_components
from starload.operators.neighbours import nearest_neighbours
from starload.operators.ordering import (
    max_before,
    with_row_position,
    sort_into_blocks,
    sum_before,
    with_running_aggregates,
)
from starload.operators.regression import fit_linear
from starload.operators.sampling import DEFAULT_SEED, stratified_sample
from tests.comparing import sorted_rows


def test_rows_are_numbered_across_blocks(spark, large_tables):
    numbered_df = with_row_position(spark.range(500).repartition(5), [desc("id")])
    assert sorted_rows(numbered_df) == [(i, 499 - i) for i in range(500)]


def test_skewed_group_is_split_and_preserves_running_aggregates(spark, large_tables):
    values = [Random(seed).randint(-9, 99) for seed in range(600)]
    rows = [(i, "hot" if i < 590 else "rare", value) for i, value in enumerate(values)]
    df = spark.createDataFrame(rows, "id int, name string, value int")
    blocks_df = sort_into_blocks(df, ["name", "id"])
    assert blocks_df.groupBy("block").count().agg(F.max("count")).first()[0] < 200

    aggregates = {"total": sum_before(col("value")), "peak": max_before(col("value"))}
    actual = sorted_rows(
        with_running_aggregates(blocks_df, ["name"], ["id"], **aggregates).select(
            "id", *aggregates
        )
    )
    expected = [
        sum_and_max
        for preceding in (values[:589], values[590:-1])
        for sum_and_max in zip(
            accumulate(preceding, initial=0), [None, *accumulate(preceding, max)]
        )
    ]
    assert [row[1:] for row in actual] == expected


def test_connected_components_map_chains_and_hubs_to_min_node(spark):
    chain = Random(1).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *[(999, spoke) for spoke in range(200, 260)],
        (501, 500),
    ]
    directed_edges = [(max(edge), min(edge)) for edge in edges]
    roots_df = find_connected_components(
        spark.createDataFrame(directed_edges, "node int, parent int")
    )
    expected = [(node, 0) for node in range(1, 100)] + [
        (node, 200) for node in range(201, 260)
    ]
    assert sorted_rows(roots_df) == [*expected, (501, 500), (999, 200)]


def test_stratified_sample_selects_lowest_hashes_per_stratum(spark):
    sizes = {"one": 1, "nine": 9, "ten": 10, "hot": 3001}
    strata = [name for name, size in sizes.items() for _ in range(size)]
    records_df = spark.createDataFrame(
        list(enumerate(strata)), "id bigint, stratum string"
    )
    sorted_by_hash = sorted_rows(
        records_df.select(xxhash64(lit(DEFAULT_SEED), "id"), "*")
    )
    expected = [
        (record_id, name, size)
        for name, size in sizes.items()
        for _, record_id, _ in [row for row in sorted_by_hash if row[2] == name][
            : max(1, size // 5)
        ]
    ]
    duplicated_df = records_df.union(records_df.where("id < 1000"))
    assert sorted_rows(
        stratified_sample(duplicated_df, "stratum", "id", 0.2)
    ) == sorted(expected)


def test_nearest_neighbours_are_exact_at_zero_tolerance_with_skewed_cell(spark):
    vectors = np.random.default_rng(0).random((300, 5)) ** 3
    vectors[:100] = vectors[0]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    rows = [(f"{i:03}", vector.tolist()) for i, vector in enumerate(vectors)]
    points_df = spark.createDataFrame(rows, "id string, vector array<double>")
    result = nearest_neighbours(
        points_df, count=3, tolerance=0.0, shard_rows=16
    ).toPandas()

    similarities = vectors @ vectors.T
    np.fill_diagonal(similarities, -1)
    top_k = -np.sort(-similarities, axis=1)[:, :3]
    assert result.sort_values(["id", "rank_no"]).similarity.tolist() == pytest.approx(
        top_k.ravel()
    )
    assert not result.duplicated(["id", "peer"]).any()


def test_k_means_reseeds_empty_cluster_with_farthest_point(spark, monkeypatch):
    monkeypatch.setattr(
        clustering, "_starting_centres", lambda *_: np.array([[0.0], [-99.0]])
    )
    points_df = spark.createDataFrame(
        [([0.0],), ([2.0],), ([10.0],)], "vector array<double>"
    )
    actual = sorted_rows(clustering.k_means(points_df, clusters=2))
    assert actual == [([0.0], 0, 1.0), ([2.0], 0, 1.0), ([10.0], 1, 0.0)]


def test_k_means_warns_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(clustering, "_MAX_STEPS", 1)
    monkeypatch.setattr(
        clustering, "_starting_centres", lambda *_: np.array([[0.0], [1.0]])
    )
    points_df = spark.range(100).select(array(col("id").cast("double")).alias("vector"))
    with pytest.warns(UserWarning, match="not settled"):
        clustering.k_means(points_df, clusters=2)


def test_linear_fit_recovers_line_with_all_zero_feature(spark):
    x = col("id") - 50
    points_df = spark.range(101).withColumn("y", 3 + 2 * x)
    prediction = fit_linear(points_df, [lit(1.0), x, lit(0.0)], col("y"))
    fitted, actual = zip(*points_df.select(prediction, "y").collect())
    assert fitted == pytest.approx(actual, rel=0.002)
