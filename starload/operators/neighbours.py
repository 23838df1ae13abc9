"""Approximate nearest-neighbour search by cosine similarity, without an all-pairs comparison.

Vectors are partitioned into cells around fitted centroids, and large cells are split into shards of
bounded size. Each vector searches its own shard first. Those results set a similarity threshold,
and the vector then probes only the other shards that could contain a neighbour above it.

The number of probes is not capped, which bounds the error: each of the k neighbours is at most
`tolerance` less similar than the true k-th nearest. Denser data needs fewer probes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    explode_outer,
    get,
    inline,
    lit,
    pandas_udf,
    pmod,
    sequence,
    size,
    sqrt,
    struct,
    xxhash64,
)

from starload.functions.values import array_literal
from starload.operators.clustering import (
    nearest_centres,
    refine_centres,
    sample_vectors,
    squared_distances,
)
from starload.operators.joins import salted_join
from starload.operators.merging import union_by_name
from starload.operators.ordering import top_rows
from starload.storage.scratch import materialize

SHARD_ROWS = 4096

_MAX_CELLS = 4096
_SAMPLE_PER_CELL = 16
_CENTRE_ITERATIONS = 5
_CHUNK_ROWS = 512

_SHARD_KEY = ["cell", "shard"]
_RESULT_SCHEMA = "id string, peers array<string>, similarities array<double>"


def nearest_neighbours(
    points: DataFrame, count: int, tolerance: float, shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """Return `count` rows of `peer`, `similarity` and `rank_no` per `id` with a unit `vector`."""
    points = materialize(points.select("id", "vector"), "vectors")
    centres = _fit_cell_centres(points)
    assign_cell = pandas_udf(
        lambda vectors: pd.Series(nearest_centres(np.stack(vectors), centres)), "int"
    )
    # Indexing `count` + 1 copies of a duplicate vector is enough to represent all of them.
    candidates = top_rows(points, ["vector"], ["id"], count + 1, "copy_no").drop(
        "copy_no"
    )
    indexed = materialize(candidates.withColumn("cell", assign_cell("vector")), "cells")
    cell_sizes = dict(indexed.groupBy("cell").count().collect())
    shard_counts = [
        math.ceil(cell_sizes.get(cell, 1) / shard_rows) for cell in range(len(centres))
    ]
    num_shards = array_literal(shard_counts, "int")[col("cell")]
    indexed = indexed.withColumn(
        "shard", pmod(xxhash64("vector"), num_shards).cast("int")
    )

    local_matches = materialize(_search(indexed, indexed, count), "first-peers")

    threshold = coalesce(get("similarities", count - 1) + tolerance, lit(-1.0))
    find_probe_cells = pandas_udf(
        lambda *columns: _cells_within_radius(centres, *columns), "array<int>"
    )
    probes = (
        indexed.join(
            local_matches.select("id", threshold.alias("needed")).where("needed < 1"),
            "id",
        )
        .withColumn("home", struct(*_SHARD_KEY))
        .withColumn(
            "reachable", find_probe_cells("vector", sqrt(2 - 2 * col("needed")))
        )
        .withColumn("cell", explode_outer("reachable"))
        .withColumn("shard", explode(sequence(lit(0), num_shards - 1)))
        .where(struct(*_SHARD_KEY) != col("home"))
    )
    matches = union_by_name(
        [
            local_matches,
            _search(indexed, probes, count),
            _match_duplicate_vectors(points, indexed, count),
        ]
    )
    exploded_peers = inline(arrays_zip("peers", "similarities"))
    pairs = matches.select("id", exploded_peers.alias("peer", "similarity"))
    return top_rows(pairs, ["id"], [desc("similarity"), "peer"], count, "rank_no")


def _match_duplicate_vectors(
    points: DataFrame, indexed: DataFrame, count: int
) -> DataFrame:
    """Match each unindexed duplicate to the indexed points with an identical vector."""
    duplicate_groups = indexed.groupBy("vector").agg(collect_list("id").alias("peers"))
    duplicate_groups = duplicate_groups.where(size("peers") > count)
    unindexed = points.join(indexed, "id", "left_anti")
    matches = salted_join(unindexed, duplicate_groups, ["vector"], counted_in=points)
    return matches.select(
        "id", "peers", array_repeat(lit(1.0), count + 1).alias("similarities")
    )


def _fit_cell_centres(points: DataFrame) -> np.ndarray:
    num_cells = min(math.isqrt(points.count()), _MAX_CELLS)
    if not num_cells:
        return np.zeros((1, 1))
    sample, _ = sample_vectors(points, num_cells * _SAMPLE_PER_CELL)
    return refine_centres(
        sample, np.ones(len(sample)), sample[:num_cells], _CENTRE_ITERATIONS
    )


def _cells_within_radius(
    centres: np.ndarray, vectors: pd.Series, radii: pd.Series
) -> pd.Series:
    """Return the cells that may lie within each vector's search radius.

    The distance to a cell is at least the distance to the hyperplane halfway between that cell's
    centre and the vector's nearest centre.
    """
    cells = []
    for start in range(0, len(vectors), _CHUNK_ROWS):
        chunk = slice(start, start + _CHUNK_ROWS)
        sq_distances = squared_distances(np.stack(vectors.iloc[chunk]), centres)
        centre_distances = np.sqrt(
            squared_distances(centres[sq_distances.argmin(axis=1)], centres)
        )
        margins = sq_distances - sq_distances.min(axis=1, keepdims=True)
        in_radius = (
            margins <= 2 * centre_distances * radii.to_numpy()[chunk, None] + 1e-9
        )
        cells += [np.flatnonzero(row).astype(np.int32) for row in in_radius]
    return pd.Series(cells)


def _search(indexed: DataFrame, queries: DataFrame, count: int) -> DataFrame:
    """Find each query's top `count` neighbours in every shard it probes, most similar first."""
    columns = [*_SHARD_KEY, "id", "vector"]
    rows = indexed.select(*columns, lit(False).alias("visiting"))
    rows = rows.unionByName(queries.select(*columns, lit(True).alias("visiting")))
    sorted_rows = rows.repartition(*_SHARD_KEY).sortWithinPartitions(
        *_SHARD_KEY, "visiting", "id"
    )
    return sorted_rows.mapInPandas(partial(_search_shards, count), _RESULT_SCHEMA)


def _search_shards(
    count: int, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    """Buffer one shard's indexed vectors at a time and stream its queries against them."""
    current_shard, index_batches = None, []
    for batch in batches:
        for (*key, is_query), rows in batch.groupby(
            [*_SHARD_KEY, "visiting"], sort=False
        ):
            if key != current_shard:
                current_shard, index_batches = key, []
            if not is_query:
                index_batches.append(rows)
            elif index_batches:
                yield from _top_k_neighbours(pd.concat(index_batches), rows, count)


def _top_k_neighbours(
    indexed: pd.DataFrame, queries: pd.DataFrame, count: int
) -> Iterator[pd.DataFrame]:
    ids = pd.Index(indexed["id"])
    vectors = np.stack(indexed["vector"])
    count = min(count, len(ids))
    for start in range(0, len(queries), _CHUNK_ROWS):
        chunk = queries.iloc[start : start + _CHUNK_ROWS]
        similarity = np.stack(chunk["vector"]) @ vectors.T
        self_indices = ids.get_indexer(chunk["id"])
        similarity[self_indices >= 0, self_indices[self_indices >= 0]] = -np.inf

        top_indices = np.argpartition(-similarity, count - 1, axis=1)[:, :count]
        sort_order = np.argsort(
            -np.take_along_axis(similarity, top_indices, axis=1), axis=1
        )
        top_indices = np.take_along_axis(top_indices, sort_order, axis=1)
        peers, scores = ids.to_numpy()[top_indices], np.take_along_axis(
            similarity, top_indices, axis=1
        )
        non_self_mask = scores > -np.inf
        yield pd.DataFrame(
            {
                "id": chunk["id"],
                "peers": [row[mask] for row, mask in zip(peers, non_self_mask)],
                "similarities": [row[mask] for row, mask in zip(scores, non_self_mask)],
            }
        )
