"""Partitioning by row count, to keep task memory bounded as the input grows.

Spark sizes scan and shuffle partitions by compressed bytes. A reading compresses to a few bytes but
takes about a hundred in a sort or hash table, so a task sized that way can need gigabytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

# Approximate maximum number of rows per task.
TASK_ROWS = 500_000

# Below this row count, an extra task is not worth the overhead, even if a core is idle.
_MIN_ROWS_PER_TASK = 50_000

_SAMPLED_ROWS_PER_TASK = 250

# A pass-through scan task holds only one copy of each row, so it can read this many times TASK_ROWS.
_TASKS_PER_SPLIT = 4

_MIN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"


@dataclass(frozen=True)
class GroupSizes:
    """The total row count and the size of the largest group, at a resolution of `step` rows."""

    total: float
    largest: float
    step: float = 1

    def may_exceed(self, rows: int) -> bool:
        """Return whether any group's size could exceed `rows`."""
        return self.largest + self.step > rows


def estimate_group_sizes(rows: DataFrame, key: Sequence[str]) -> GroupSizes:
    """Estimate group sizes for `key` from a small sample. Sampling still requires a full scan."""
    fraction = min(_SAMPLED_ROWS_PER_TASK / TASK_ROWS, 1.0)
    counts_df = (
        rows.select(*key).sample(fraction, seed=0).groupBy(xxhash64(*key)).count()
    )
    sample_stats = counts_df.agg(F.sum("count"), F.max("count")).first()
    total, largest = ((count or 0) / fraction for count in sample_stats)
    return GroupSizes(total, largest, 1 / fraction)


def group_sizes_from_counts(
    rows: DataFrame, key: Sequence[str], counts_df: DataFrame
) -> GroupSizes:
    """Derive group sizes for `aggregate_small_groups` from precomputed counts.

    `counts_df` holds the `count` of `rows` grouped by a subset of `key`. These counts are upper
    bounds on the group sizes, so `rows` is sampled only if one exceeds `TASK_ROWS`.
    """
    total, largest = (
        count or 0 for count in counts_df.agg(F.sum("count"), F.max("count")).first()
    )
    return (
        estimate_group_sizes(rows, key)
        if largest > TASK_ROWS
        else GroupSizes(total, largest)
    )


def aggregate_small_groups(
    rows: DataFrame,
    key: Sequence[str],
    aggregate: Callable[[DataFrame], DataFrame],
    in_ranges: bool = False,
    sizes: GroupSizes | None = None,
) -> DataFrame:
    """Apply `aggregate` to `rows`, for a grouping `key` with few rows per group.

    Map-side aggregation would hold a whole file split in memory for little reduction, so it is
    used only if a sample shows that all rows fit in one task or that a hot key would fill a task
    by itself. With `in_ranges`, the result is range-partitioned by the key. Pass `sizes` to skip
    sampling.
    """
    sizes = sizes or estimate_group_sizes(rows, key)
    num_partitions = _target_partition_count(rows.sparkSession, sizes.total)
    has_hot_key = sizes.largest > TASK_ROWS
    if not in_ranges:
        aggregate_first = has_hot_key or sizes.total <= TASK_ROWS
        return aggregate(
            rows if aggregate_first else rows.repartition(num_partitions, *key)
        )
    if has_hot_key:
        return aggregate(rows).repartitionByRange(num_partitions, *key)
    return aggregate(rows.repartitionByRange(num_partitions, *key))


def repartition_by_key(
    rows: DataFrame, key: Sequence[str], counted_in: DataFrame | None = None
) -> DataFrame:
    """Repartition `rows` by `key` for windows or aggregations whose groups are known to be small.

    Triggers a count of `rows`. Pass `counted_in` to count a cheaper DataFrame with at least as
    many rows instead. Compute the result inside `short_scans` to bound the scan tasks as well.
    """
    count = (rows if counted_in is None else counted_in).count()
    return rows.repartition(_target_partition_count(rows.sparkSession, count), *key)


@contextmanager
def short_scans(table: DataFrame) -> Iterator[None]:
    """Temporarily raise the minimum number of file splits based on the row count of `table`.

    A task that writes more than 200 shuffle partitions buffers or spills its entire split.
    Spark still never splits a Parquet row group or creates splits smaller than a few megabytes.
    """
    spark = table.sparkSession
    previous_value = spark.conf.get(_MIN_PARTITIONS_CONF, None)
    num_splits = ceil(table.count() / (_TASKS_PER_SPLIT * TASK_ROWS))
    if num_splits <= int(previous_value or spark.sparkContext.defaultParallelism):
        yield
        return
    spark.conf.set(_MIN_PARTITIONS_CONF, num_splits)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(_MIN_PARTITIONS_CONF)
        else:
            spark.conf.set(_MIN_PARTITIONS_CONF, previous_value)


def _target_partition_count(spark: SparkSession, count: float) -> int:
    parallelism = min(
        spark.sparkContext.defaultParallelism, ceil(count / _MIN_ROWS_PER_TASK)
    )
    return max(ceil(count / TASK_ROWS), parallelism, 1)
