"""Nearest-neighbour search by cosine similarity, using one vantage-point tree per shard.

Vectors are hash-partitioned by ID into shards, and queries into blocks, so partition sizes stay
bounded regardless of data volume or duplicate vectors. Each block searches every shard's tree, and
the per-shard results are merged into a global top k. How much pruning is acceptable depends on the
distribution of the vectors, so `tune_relaxation` measures recall on the index itself.

All functions read `vec_id` and `embedding` and ignore other columns. A row is skipped if its ID is
null, or its vector is null, empty or zero, or has a null or non-finite component. Rows are
deduplicated by ID, keeping the smallest vector. Vectors of different dimensions are never compared.
Empty input returns no rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
    zeroifnull,
)

from starload.llm.batches import to_list_array, lists_to_matrix
from starload.llm.vantage_tree import VantagePointTree
from starload.operators.ordering import top_rows
from starload.storage.scratch import materialize, scratch_scope

RELAXATIONS = (1.5, 2.0, 3.0, 4.0, 6.0)

# This relaxation disables pruning, so a query is compared with every row.
_BRUTE_FORCE = 0.0

_INDEX_SCHEMA = (
    "shard int, width int, "
    "ids array<long>, vectors array<double>, vantage_rows array<long>, radii array<double>"
)
_QUERY_BLOCK_SCHEMA = (
    "block int, width int, query_ids array<long>, queries array<double>"
)
_RESULT_SCHEMA = "relaxation double, query_id long, vec_id long, score double"
_BLOCK_VALUES = 1 << 18


def build_index(vectors: DataFrame, shard_values: int = 1 << 19) -> DataFrame:
    """Build and materialize the index: one row per tree, each of about `shard_values` components."""
    shards, _ = _assign_partitions(vectors, "shard", shard_values)
    return materialize(
        shards.groupBy("shard", "width").applyInArrow(_build_tree_row, _INDEX_SCHEMA),
        "index",
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    count: int,
    relaxation: float = 1.0,
    block_values: int = _BLOCK_VALUES,
) -> DataFrame:
    """Find up to `count` nearest neighbours of each query, excluding the query's own ID.

    Returns `query_id`, a 1-based `rank`, `vec_id` and `score` (double-precision cosine similarity).
    Ties are broken by the smaller `vec_id`. A `relaxation` of 1 is exact. Larger values prune more,
    and each result is then at most `relaxation` times as far as the true neighbour of that rank.
    """
    if count < 1 or relaxation < 1:
        raise ValueError("count and relaxation must be at least 1")
    return _search_with_relaxations(
        index, queries, count, [relaxation], block_values
    ).drop("relaxation")


@scratch_scope()
def measure_recall(
    index: DataFrame,
    queries: DataFrame,
    count: int,
    relaxations: Sequence[float] = RELAXATIONS,
    max_queries: int = 200,
) -> dict[float, float]:
    """Measure the recall@`count` of `search` for each relaxation.

    Ground truth comes from a brute-force search of the whole index for at most `max_queries`
    queries, sampled by hash. Recall is 1 if the ground truth is empty.
    """
    sampled_queries = (
        _deduplicate_by_id(_select_valid_vectors(queries))
        .orderBy(xxhash64("id"), "id")
        .limit(max_queries)
    )
    sample = materialize(sampled_queries.toDF("vec_id", "embedding"), "sample")
    results = {relaxation: set() for relaxation in (_BRUTE_FORCE, *relaxations)}
    for row in _search_with_relaxations(
        index, sample, count, list(results), _BLOCK_VALUES
    ).collect():
        results[row.relaxation].add((row.query_id, row.vec_id))
    expected = results[_BRUTE_FORCE]
    return {
        relaxation: (
            len(results[relaxation] & expected) / len(expected) if expected else 1.0
        )
        for relaxation in relaxations
    }


def tune_relaxation(
    index: DataFrame,
    queries: DataFrame,
    count: int,
    min_recall: float = 0.98,
    max_queries: int = 200,
) -> float:
    """Return the largest of `RELAXATIONS` that meets `min_recall`, or 1 (exact) if none does."""
    recalls = measure_recall(index, queries, count, max_queries=max_queries)
    return max(
        (relaxation for relaxation, recall in recalls.items() if recall >= min_recall),
        default=1.0,
    )


def _search_with_relaxations(
    index: DataFrame,
    queries: DataFrame,
    count: int,
    relaxations: Sequence[float],
    block_values: int,
) -> DataFrame:
    """Return the `search` results for each `relaxation` in a single pass over the index."""
    partitioned_queries, num_blocks = _assign_partitions(queries, "block", block_values)
    last_shard = index.agg(zeroifnull(F.max("shard"))).first()[0]
    query_blocks = partitioned_queries.groupBy("block", "width").applyInArrow(
        _build_query_block_row, _QUERY_BLOCK_SCHEMA
    )
    replicated_trees = index.withColumn(
        "block", explode(sequence(lit(0), lit(num_blocks - 1)))
    )
    replicated_queries = query_blocks.withColumn(
        "shard", explode(sequence(lit(0), lit(last_shard)))
    )
    tiles = replicated_trees.join(
        replicated_queries.hint("merge"), ["shard", "block", "width"]
    )

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                for relaxation in relaxations:
                    yield _search_tile(batch.slice(row, 1), count, relaxation)

    candidates = tiles.mapInArrow(search_batches, _RESULT_SCHEMA)
    ranked = top_rows(
        candidates, ["relaxation", "query_id"], [desc("score"), "vec_id"], count, "rank"
    )
    return ranked.select("relaxation", "query_id", "rank", "vec_id", "score")


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    is_valid = (
        col("vec_id").isNotNull() & is_finite & exists(vector, lambda value: value != 0)
    )
    key = col("vec_id").cast("long")
    return df.filter(is_valid).select(key.alias("id"), vector.alias("vector"))


def _deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    return vectors.groupBy("id").agg(F.min("vector").alias("vector"))


def _assign_partitions(
    df: DataFrame, partition_col: str, values_per_partition: int
) -> tuple[DataFrame, int]:
    """Return valid, deduplicated vectors with `width` and `partition_col`, and the partition count."""
    valid_df = _select_valid_vectors(df)
    total_values = valid_df.agg(zeroifnull(F.sum(size("vector")))).first()[0]
    num_partitions = max(math.ceil(total_values / values_per_partition), 1)
    new_columns = {
        partition_col: pmod(xxhash64("id"), lit(num_partitions)).cast("int"),
        "width": size("vector"),
    }
    return _deduplicate_by_id(valid_df).withColumns(new_columns), num_partitions


def _build_tree_row(shard: pa.Table) -> pa.Table:
    tree = VantagePointTree.build(
        np.asarray(shard["id"]), lists_to_matrix(shard["vector"])
    )
    return _build_single_row_table(shard.select(["shard", "width"]), vars(tree))


def _build_query_block_row(block: pa.Table) -> pa.Table:
    arrays = {
        "query_ids": np.asarray(block["id"]),
        "queries": lists_to_matrix(block["vector"]),
    }
    return _build_single_row_table(block.select(["block", "width"]), arrays)


def _build_single_row_table(keys: pa.Table, arrays: dict[str, np.ndarray]) -> pa.Table:
    row = keys.slice(0, 1)
    for name, values in arrays.items():
        row = row.append_column(
            name, to_list_array(values.ravel(), np.array([0, values.size]))
        )
    return row


def _search_tile(tile: pa.RecordBatch, count: int, relaxation: float) -> pa.RecordBatch:
    def get_array(name: str) -> np.ndarray:
        return lists_to_matrix(tile[name])[0]

    shape = (-1, tile["width"][0].as_py())
    query_ids = get_array("query_ids")
    tree = VantagePointTree(
        get_array("ids"),
        get_array("vectors").reshape(shape),
        get_array("vantage_rows"),
        get_array("radii"),
    )
    ids, scores = tree.search(
        query_ids, get_array("queries").reshape(shape), count, relaxation
    )
    results = {
        "relaxation": np.full(ids.size, float(relaxation)),
        "query_id": query_ids.repeat(count),
        "vec_id": ids.ravel(),
        "score": scores.ravel(),
    }
    return pa.record_batch(results).filter(np.isfinite(results["score"]))
