"""k-means clustering whose result is independent of input partitioning.

Several initializations run their first iterations of Lloyd's algorithm together, and the one with
the lowest inertia continues until convergence. Each iteration is a Spark aggregation over all
points.
"""

from __future__ import annotations

import warnings

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_if,
    explode,
    lit,
    sequence,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from starload.functions.values import array_literal

_NUM_RESTARTS = 8
_TRIAL_ITERATIONS = 5
_MAX_STEPS = 100

# Clustering has converged once at most this fraction of the points would be reassigned.
_CONVERGENCE_TOLERANCE = 0.002

_CHUNK_ROWS = 2048


def sample_vectors(points: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return up to `size` distinct `vector` values and the number of points with each value."""
    sample = (
        points.groupBy("vector")
        .count()
        .orderBy(xxhash64("vector"), "vector")
        .take(size)
    )
    return np.array([row["vector"] for row in sample]), np.array(
        [row["count"] for row in sample]
    )


def squared_distances(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    squared_norms = (vectors**2).sum(axis=1)[:, None] + (centres**2).sum(axis=1)
    return np.maximum(squared_norms - 2 * vectors @ centres.T, 0)


def nearest_centres(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    chunks = np.array_split(vectors, len(vectors) // _CHUNK_ROWS + 1)
    return np.concatenate(
        [squared_distances(chunk, centres).argmin(axis=1) for chunk in chunks]
    )


def refine_centres(
    sample: np.ndarray, weights: np.ndarray, centres: np.ndarray, max_iterations: int
) -> np.ndarray:
    """Refine centres with Lloyd's algorithm on a sample. Empty clusters keep their centres."""
    for _ in range(max_iterations):
        labels = nearest_centres(sample, centres)
        cluster_weights = np.bincount(labels, weights, len(centres))[:, None]
        sums = np.zeros_like(centres)
        np.add.at(sums, labels, sample * weights[:, None])
        new_centres = np.divide(
            sums, cluster_weights, out=centres.copy(), where=cluster_weights > 0
        )
        if np.array_equal(new_centres, centres):
            break
        centres = new_centres
    return centres


def k_means(points: DataFrame, clusters: int) -> DataFrame:
    """Add `cluster_no` and the `squared_distance` of each `vector` from its cluster's mean.

    No cluster is empty; there are fewer than `clusters` only if fewer distinct vectors exist.
    `points` is scanned once per iteration, so it should be materialized. Warns if the clustering
    does not converge.
    """
    seeds, _ = sample_vectors(points, _NUM_RESTARTS * clusters)
    centres = means = np.zeros((1, 1))
    if len(seeds):
        centres, means = _settle(points, _starting_centres(points, seeds, clusters))
    cluster_no = _nearest_centre_index(centres)
    return points.withColumn("cluster_no", cluster_no).withColumn(
        "squared_distance", _distances_to_centres(means)[col("cluster_no")]
    )


def _starting_centres(
    points: DataFrame, seeds: np.ndarray, clusters: int
) -> np.ndarray:
    """Try several initializations from `seeds` for a few iterations and return the best centres."""
    clusters = min(clusters, len(seeds))
    num_dims = seeds.shape[1]
    trial_centres = np.resize(seeds, (_NUM_RESTARTS, clusters, num_dims))
    mean = array(*[avg(col("vector")[dim]) for dim in range(num_dims)])
    for _ in range(_TRIAL_ITERATIONS):
        trial_distances = F.slice("distances", col("start") * clusters + 1, clusters)
        grouped = (
            points.withColumn(
                "distances", _distances_to_centres(trial_centres.reshape(-1, num_dims))
            )
            .withColumn("start", explode(sequence(lit(0), lit(_NUM_RESTARTS - 1))))
            .groupBy(
                "start", array_position(trial_distances, array_min(trial_distances)) - 1
            )
        )
        inertias = np.zeros(_NUM_RESTARTS)
        for trial, cluster, centre, inertia in grouped.agg(
            mean, F.sum(array_min(trial_distances))
        ).collect():
            trial_centres[trial, cluster] = centre
            inertias[trial] += inertia
    # Treat inertias that differ only because of floating-point summation order as ties.
    return trial_centres[
        np.isclose(inertias, inertias.min(), rtol=1e-9, atol=1e-12).argmax()
    ]


def _settle(points: DataFrame, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm on all points until convergence or the iteration limit.

    Returns the centres used to assign points and the resulting cluster means.
    """
    mean = array(*[avg(col("vector")[dim]) for dim in range(centres.shape[1])])
    prev_centres, result = None, (centres, centres)
    for _ in range(_MAX_STEPS):
        is_reassigned = (
            lit(True)
            if prev_centres is None
            else _nearest_centre_index(prev_centres) != col("cluster_no")
        )
        clusters = points.withColumn(
            "cluster_no", _nearest_centre_index(centres)
        ).groupBy("cluster_no")
        summary = clusters.agg(mean, count("*"), count_if(is_reassigned)).collect()
        _, means, sizes, reassignments = map(np.array, zip(*sorted(summary)))
        if reassignments.sum() <= _CONVERGENCE_TOLERANCE * sizes.sum():
            break
        if len(means) < len(centres):
            prev_centres, centres = None, _reseed_empty_clusters(
                points, means, len(centres)
            )
            continue
        result = centres, means
        if np.allclose(means, centres, rtol=0, atol=1e-12):
            break
        prev_centres, centres = result
    else:
        warnings.warn(
            f"the clusters have not settled in {_MAX_STEPS} steps", stacklevel=3
        )
    return result


def _reseed_empty_clusters(
    points: DataFrame, centres: np.ndarray, clusters: int
) -> np.ndarray:
    """Reseed empty clusters with the vectors farthest from the remaining centres."""
    farthest_first = [array_min(_distances_to_centres(centres)).desc(), "vector"]
    outliers = points.select("vector").distinct().orderBy(*farthest_first)
    return np.vstack(
        [centres, *[row["vector"] for row in outliers.take(clusters - len(centres))]]
    )


def _distances_to_centres(centres: np.ndarray) -> Column:
    def squared_distance_to(centre: Column) -> Column:
        diffs = zip_with("vector", centre, lambda x, y: x - y)
        return aggregate(diffs, lit(0.0), lambda acc, diff: acc + diff * diff)

    return transform(
        array_literal(centres.tolist(), "array<double>"), squared_distance_to
    )


def _nearest_centre_index(centres: np.ndarray) -> Column:
    indexed_distances = transform(
        _distances_to_centres(centres),
        lambda distance, index: struct(distance, index.alias("no")),
    )
    return array_min(indexed_distances)["no"]
