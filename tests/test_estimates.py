"""Check each estimate's documented error bound against an exact computation."""

import math

import numpy as np
import pytest

from starload.datasets import FACILITY_FACT, GENERATOR_KEY, GENERATOR_FACT
from starload.plain_sql import load_statement
from starload.plans.estimates.similarity import (
    approx_similar_plants,
    cluster_outage_seasons,
)
from starload.plans.estimates.sketches import (
    approx_feed_cardinality,
    approx_hot_requests,
    approx_outage_quantiles,
    estimate_defect_rate,
)
from tests.building import NOON, read_known_readings
from tests.comparing import assert_same_rows, sorted_rows, run_sql


@pytest.fixture(params=["awkward_dir", "large_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact_sql = f"""
        SELECT year(period::DATE), month(period::DATE), count(*), count(DISTINCT facility),
               count(DISTINCT (facility, generator)), count(DISTINCT (period, facility, generator))
        FROM generator_feed
        WHERE ({load_statement("period_as_date")}) IS NOT NULL
          AND facility IS NOT NULL AND generator IS NOT NULL
        GROUP BY ROLLUP (1, 2)
    """
    estimates = sorted_rows(approx_feed_cardinality(spark, data_dir))
    for actual, expected in zip(
        estimates, sorted_rows(run_sql(exact_sql, data_dir)), strict=True
    ):
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    outages = read_known_readings(data_dir, GENERATOR_FACT).query("outage > 0")
    by_month = outages.groupby(
        outages.period.dt.to_period("M").dt.start_time.dt.date
    ).outage
    groups = {None: outages.outage, **dict(list(by_month))}
    estimates = sorted_rows(approx_outage_quantiles(spark, data_dir))
    assert [month for month, *_ in estimates] == list(groups)
    for month, num_readings, *quantiles in estimates:
        values = groups[month]
        assert num_readings == len(values) and quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert (values == value).any()
            assert (values < value).sum() <= (probability + 0.005) * num_readings + 1
            assert (values <= value).sum() >= (probability - 0.005) * num_readings - 1


def test_heavy_hitters_include_frequent_and_exclude_rare_requests(spark, data_dir):
    count_sql = f"SELECT dataset, period, plant, count(*) FROM ({load_statement('judged_requests')})"
    exact = {
        row[:3]: row[3]
        for row in sorted_rows(run_sql(f"{count_sql} GROUP BY ALL", data_dir))
    }
    estimates = {
        row[:3]: row[3] for row in sorted_rows(approx_hot_requests(spark, data_dir))
    }
    total = sum(exact.values())
    assert {key for key, count in exact.items() if count >= 0.005 * total} <= set(
        estimates
    )
    for key, count in estimates.items():
        assert exact[key] >= 0.004 * total and abs(count - exact[key]) <= 0.001 * total


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark, land):
    plants = [*map(str, range(98_500))] + ["hot"] * 600 + ["just"] * 510 + ["not"] * 390
    np.random.default_rng(0).shuffle(plants)
    requests = [
        (request_id, NOON, None, None, plant) for request_id, plant in enumerate(plants)
    ]
    result_df = approx_hot_requests(spark, land(data_requests=requests)).select(
        "facility_id", "requests"
    )
    assert dict(sorted_rows(result_df)) == pytest.approx(
        {"hot": 600, "just": 510}, abs=100
    )


def test_defect_rates_are_within_sampling_error(spark, data_dir):
    exact_sql = f"""
        SELECT date_trunc('month', received_at)::DATE, count(*),
               avg((period IS NULL OR facility_id IS NULL
                    OR generator IS NULL OR outage IS NULL)::INT)
        FROM ({load_statement("feed_records")}) WHERE feed = 'generator_feed' GROUP BY 1
    """
    estimates = sorted_rows(estimate_defect_rate(spark, data_dir))
    for actual, expected in zip(
        estimates, sorted_rows(run_sql(exact_sql, data_dir)), strict=True
    ):
        month, num_records, rate = expected
        sample_size = max(1, num_records // 5)
        tolerance = (
            5 * math.sqrt(rate * (1 - rate) / sample_size) + 2 / sample_size
            if 0 < rate < 1
            else 0
        )
        assert actual == (
            month,
            num_records,
            sample_size,
            pytest.approx(rate, abs=tolerance),
        )


def test_similar_plants_approximate_exact_nearest_neighbors(spark, data_dir):
    outages = read_known_readings(data_dir, FACILITY_FACT).query("outage > 0")
    by_plant_month = outages.groupby(["facility_id", outages.period.dt.to_period("M")])
    profiles = by_plant_month.outage.sum().unstack(fill_value=0)
    unit_vectors = profiles.div(np.linalg.norm(profiles, axis=1), axis=0)
    cosine_similarity = unit_vectors @ unit_vectors.T

    actual = approx_similar_plants(spark, data_dir).toPandas().sort_values("rank_no")
    assert set(actual.facility_id) == set(profiles.index)
    for plant, peers in actual.groupby("facility_id"):
        exact_scores = cosine_similarity[plant].drop(plant)
        assert peers.rank_no.tolist() == [1, 2, 3, 4, 5] and peers.peer_id.is_unique
        assert peers.similarity.is_monotonic_decreasing
        assert peers.similarity.tolist() == pytest.approx(
            exact_scores[peers.peer_id].tolist()
        )
        assert peers.similarity.min() >= exact_scores.nlargest(5).min() - 0.02


def test_season_clusters_are_converged_compact_and_deterministic(
    spark, large_dir, configure
):
    outages = read_known_readings(large_dir, GENERATOR_FACT).query("outage > 0")
    sums = (
        outages.groupby([*GENERATOR_KEY, outages.period.dt.month])
        .outage.sum()
        .unstack(fill_value=0)
    )
    profiles = sums.div(sums.sum(axis=1), axis=0)

    clusters = cluster_outage_seasons(spark, large_dir).toArrow()
    actual = clusters.to_pandas().set_index(list(GENERATOR_KEY)).sort_index()
    assert actual.index.equals(profiles.index) and set(actual.cluster_no) == {
        0,
        1,
        2,
        3,
    }
    centroids = profiles.groupby(actual.cluster_no).mean().to_numpy()
    distances = ((profiles.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(actual)), actual.cluster_no]
    assert actual.squared_distance.to_numpy() == pytest.approx(assigned_distances)
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.95
    assert (
        assigned_distances.sum()
        <= 0.75 * ((profiles - profiles.mean()) ** 2).to_numpy().sum()
    )

    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    assert_same_rows(cluster_outage_seasons(spark, large_dir), clusters)


def test_clustering_groups_identical_profiles_and_ignores_invalid_outages(spark, land):
    march = NOON.date()
    april = NOON.date().replace(month=4)
    readings = [(march, "p", "", 5.0), (march, "p", "1", 0.1), (april, "p", "2", 5.0)]
    readings += [
        (april, "p", "", float("inf")),
        (april, "p", "1", -1.0),
        (april, "q", "1", None),
    ]
    first, second, third = sorted_rows(
        cluster_outage_seasons(spark, land(fact_generator_outages=readings))
    )
    assert first[2] == second[2] == 1 - third[2]
    assert first[3] == second[3] == third[3] == 0


@pytest.mark.parametrize(
    "job",
    [
        approx_hot_requests,
        approx_outage_quantiles,
        approx_similar_plants,
        cluster_outage_seasons,
        estimate_defect_rate,
    ],
)
def test_empty_input_produces_no_estimates(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
