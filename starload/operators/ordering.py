"""Row numbers and running aggregates over groups too large for one task.

A window function shuffles an entire group to one task. These operators split the ordered rows into
*blocks* instead: each block is processed independently, and only one summary row per block goes
through the group-wide window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    zeroifnull,
)

from starload.functions.values import array_literal
from starload.storage.scratch import materialize

SortOrder = Sequence[Column | str]

# `monotonically_increasing_id` stores the row index within a partition in its low 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


def sort_into_blocks(rows: DataFrame, order: SortOrder) -> DataFrame:
    """Sort `rows` into evenly sized blocks, adding zero-based `block` and `place_in_block`.

    `order` must have no ties. The result is materialized so every consumer sees the same blocks.
    """
    sorted_rows = rows.orderBy(*order).select(
        "*",
        spark_partition_id().alias("block"),
        monotonically_increasing_id()
        .bitwiseAND(_ROW_INDEX_MASK)
        .alias("place_in_block"),
    )
    return materialize(sorted_rows, "sorted")


def with_row_position(rows: DataFrame, order: SortOrder) -> DataFrame:
    """Add `position`, each row's zero-based global index in `order`."""
    blocks = sort_into_blocks(rows, order)
    sizes = dict(blocks.groupBy("block").count().collect())
    offsets = accumulate(
        (sizes.get(block, 0) for block in range(max(sizes, default=0))), initial=0
    )
    position = array_literal(list(offsets), "bigint")[col("block")] + col(
        "place_in_block"
    )
    return blocks.select(*rows.columns, position.alias("position"))


def top_rows(
    rows: DataFrame, within: Sequence[str], order: SortOrder, count: int, name: str
) -> DataFrame:
    """Return the first `count` rows of each group, numbered from 1 in column `name`.

    For counts up to 1,000, Spark applies the group limit in each task before the shuffle.
    """
    if not within:
        rows = rows.orderBy(*order).limit(count)
    row_number = F.row_number().over(Window.partitionBy(*within).orderBy(*order))
    return rows.withColumn(name, row_number).filter(col(name) <= count)


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of `value` whose partial results can be merged with `combine`."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def sum_before(value: Column) -> RunningAggregate:
    """Define a running sum over the preceding rows (0 for the first row)."""
    return RunningAggregate(
        value, F.sum, lambda left, right: zeroifnull(left) + zeroifnull(right)
    )


def max_before(value: Column) -> RunningAggregate:
    """Define a running maximum over the preceding rows (null for the first row)."""
    return RunningAggregate(value, F.max, greatest)


def with_running_aggregates(
    rows: DataFrame,
    within: Sequence[str],
    order: SortOrder,
    **measures: RunningAggregate,
) -> DataFrame:
    """Add one column per measure, aggregated over the preceding rows of the same group.

    `rows` needs a `block` column that is non-decreasing in `order`, as produced by
    `sort_into_blocks` or `block_from_id`. The columns in `within` must not be null.
    """

    def preceding_window(partition_by: Sequence[str], order_by: SortOrder):
        return (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    block_key = [*within, "block"]
    block_aggs = []
    prefix_aggs = {}
    local_aggs = {}
    combined_aggs = {}
    for name, measure in measures.items():
        prefix_col = f"_carried_{name}"
        block_aggs.append(measure.aggregate(measure.value).alias(prefix_col))
        prefix_aggs[prefix_col] = measure.aggregate(col(prefix_col)).over(
            preceding_window(within, ["block"])
        )
        local_aggs[name] = measure.aggregate(measure.value).over(
            preceding_window(block_key, order)
        )
        combined_aggs[name] = measure.combine(col(prefix_col), col(name))

    # A group's first block has no prefix, so single-block groups drop out of the join's right side.
    block_prefixes = (
        rows.groupBy(*block_key)
        .agg(*block_aggs)
        .withColumns(prefix_aggs)
        .dropna(how="all", subset=list(prefix_aggs))
    )
    joined = rows.withColumns(local_aggs).join(block_prefixes, block_key, "left")
    return joined.withColumns(combined_aggs).drop(*prefix_aggs)


def block_from_id(unique_id: Column) -> Column:
    """Bucket an integer sort key, unique per group, into blocks of at most about a million rows."""
    return shiftright(unique_id, 20)
