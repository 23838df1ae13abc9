"""Build a distributed suffix array over many strings using the difference cover modulo 3 (DC3).

Follows Kärkkäinen, Sanders and Burkhardt, "Linear Work Suffix Array Construction"
(2006), with the sample sort from Kulla and Sanders, "Scalable Parallel Suffix Array Construction":

1. Sort the triples that start at positions 1 and 2 modulo 3, and assign lexicographic names.
2. If the names are not unique, recurse on the strings of names to rank the sampled suffixes.
3. Merge in the remaining suffixes. Any two positions map to sampled positions under a common shift
   of at most two, so two symbols and one rank are enough for any comparison.

Each name keeps its triple's position, so a string at recursion level `k` has a stride of `3 ** k`.

The merge range-partitions suffixes in multiple rounds, so no process has to hold all splitters for
a large corpus. One round handles 800 million suffixes, and two handle three trillion.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    lead,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from starload.llm.batches import lists_to_matrix, columns_to_numpy
from starload.llm.frames import Materializer, get_shuffle_partitions

SliceVisitor = Callable[[pa.Table], pa.Table]

SLICE_ROWS = 200_000

# Maximum number of sub-slices per slice in one partitioning round. Bounds the required sample size.
FAN_OUT = 4096

_SAMPLES_PER_SLICE = 16
_POSITION_KEY = ["string", "place"]
_COMPARISON_COLUMNS = ["phase", "prefix", "ranks", "salt"]


def map_suffix_array(
    symbols: DataFrame,
    depth: int,
    visitor: SliceVisitor,
    schema: str,
    materializer: Materializer,
) -> DataFrame:
    """Sort suffixes by at least their first `depth` symbols and apply `visitor` to each slice.

    `symbols` has one row per `string` and 0-based position `place`, with a positive `symbol`; a
    missing position terminates a suffix. A slice is a sorted, contiguous range of the suffix array,
    processed in one task. It has all columns of `symbols`, the suffix's `prefix` (`max(depth, 3)`
    symbols, zero-padded), and a `rank` that increases across slices. Even large groups of equal
    suffixes are spread over slices of about `SLICE_ROWS` rows.
    """
    return _sort_suffixes(symbols, 1, depth, visitor, schema, materializer)


def _sort_suffixes(
    symbols: DataFrame,
    stride: int,
    depth: int,
    visitor: SliceVisitor,
    schema: str,
    materializer: Materializer,
) -> DataFrame:
    phase = (floor(col("place") / stride) % 3).cast("byte")
    suffixes = materializer(
        symbols.withColumns(
            {
                "prefix": _lookahead_values("symbol", stride, max(depth, 3)),
                "phase": phase,
            }
        )
    )
    sample = suffixes.filter(col("phase") != 0).select(
        *_POSITION_KEY,
        *[col("prefix")[shift].alias(f"symbol_{shift}") for shift in range(3)],
    )
    triple_cols = sample.columns[len(_POSITION_KEY) :]
    sorted_triples = sample.select(*triple_cols).distinct().orderBy(*triple_cols)
    triple_ranks = materializer(
        sorted_triples.withColumn("rank", monotonically_increasing_id() + 1)
    )

    ranks = sample.join(triple_ranks, triple_cols).select(*_POSITION_KEY, "rank")
    if depth > 3 and triple_ranks.count() < sample.count():
        reduced_symbols = ranks.withColumnRenamed("rank", "symbol")
        rank_schema = ranks.schema.toDDL()
        ranks = _sort_suffixes(
            reduced_symbols,
            3 * stride,
            math.ceil(depth / 3),
            _ranks,
            rank_schema,
            materializer,
        )

    keyed_df = suffixes.join(ranks, _POSITION_KEY, "left").withColumns(
        {"ranks": _lookahead_values("rank", stride, 3), "salt": F.hash(*_POSITION_KEY)}
    )
    return _merge(materializer(keyed_df.drop("rank")), visitor, schema, materializer)


def _ranks(suffixes: pa.Table) -> pa.Table:
    return suffixes.select([*_POSITION_KEY, "rank"])


def _lookahead_values(column: str, stride: int, count: int) -> Column:
    """Return a string's `count` values from the current position, `stride` apart; 0 if missing."""
    position = col("place")
    window_spec = Window.partitionBy("string").orderBy(position % stride, position)
    next_values = [
        when(
            lead(position, n).over(window_spec) == position + n * stride,
            lead(column, n).over(window_spec),
        )
        for n in range(1, count)
    ]
    return array(*[zeroifnull(value) for value in (col(column), *next_values)])


def _merge(
    suffixes: DataFrame, visitor: SliceVisitor, schema: str, materializer: Materializer
) -> DataFrame:
    """Range-partition the suffixes of all three phases into slices, then merge each slice."""
    count = suffixes.count()
    target_slices = max(
        math.ceil(count / SLICE_ROWS), get_shuffle_partitions(suffixes.sparkSession)
    )
    num_slices = min(target_slices, FAN_OUT)
    partitioned_df = _deal(
        suffixes, _sample_suffixes(suffixes, count // num_slices), num_slices
    )
    while num_slices < target_slices:
        partitioned_df = materializer(partitioned_df)
        num_shards = math.ceil(target_slices / num_slices)
        parts = min(num_shards, FAN_OUT)
        num_slices *= parts
        partitioned_df = _repartition_slices(
            partitioned_df,
            materializer(
                _sample_suffixes(partitioned_df, count // num_slices, "slice")
            ),
            parts,
            num_shards,
        )

    def merge_slice(rows: pa.Table) -> pa.Table:
        ranks = (rows["slice"][0].as_py() << 32) + np.arange(rows.num_rows) + 1
        return visitor(
            rows.take(_merge_order(rows)).append_column("rank", pa.array(ranks))
        )

    return partitioned_df.groupBy("slice").applyInArrow(merge_slice, schema)


def _sample_suffixes(
    suffixes: DataFrame, rows_per_slice: int, *passthrough_cols: str
) -> DataFrame:
    """Sample enough suffix sort keys to choose splitters for slices of `rows_per_slice` rows."""
    sample_interval = max(rows_per_slice // _SAMPLES_PER_SLICE, 1)
    sample = suffixes.filter(pmod("salt", lit(sample_interval)) == 0).select(
        *_COMPARISON_COLUMNS, *passthrough_cols
    )
    return sample.withColumn("prefix", F.slice("prefix", 1, 2))


def _choose_splitters(sample: pa.Table, parts: int) -> _SuffixMergeIndex:
    """Select up to `parts - 1` evenly spaced splitters from the sorted sample."""
    step = max(math.ceil(sample.num_rows / parts), 1)
    return _SuffixMergeIndex(sample.take(_merge_order(sample)[step::step]))


def _deal(suffixes: DataFrame, sample: DataFrame, parts: int) -> DataFrame:
    """Assign each suffix a `slice` ID in [0, `parts`), using the same splitters in every task."""
    splitters = _choose_splitters(sample.toArrow(), parts)

    def assign_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("slice", pa.array(splitters.count_before(batch)))

    return suffixes.mapInArrow(
        assign_slices, suffixes.withColumn("slice", lit(0).cast("long")).schema
    )


def _repartition_slices(
    partitioned_df: DataFrame, sample: DataFrame, parts: int, num_shards: int
) -> DataFrame:
    """Split each slice into `parts`, cogrouping each of its `num_shards` shards with its sample."""

    def assign_subslices(rows: pa.Table, slice_sample: pa.Table) -> pa.Table:
        # All shards of a slice must choose the same splitters, regardless of row order.
        splitters = _choose_splitters(slice_sample.sort_by("draw"), parts)
        subslice_ids = np.asarray(rows["slice"]) * parts + splitters.count_before(rows)
        return rows.drop_columns(["slice", "share"]).append_column(
            "slice", pa.array(subslice_ids)
        )

    sharded_df = partitioned_df.withColumn(
        "share", pmod(xxhash64(*_POSITION_KEY), lit(num_shards)).cast("int")
    )
    replicated_sample = sample.withColumn(
        "draw", xxhash64(*_COMPARISON_COLUMNS)
    ).withColumn("share", explode(sequence(lit(0), lit(num_shards - 1))))
    cogrouped = sharded_df.groupBy("slice", "share").cogroup(
        replicated_sample.groupBy("slice", "share")
    )
    return cogrouped.applyInArrow(assign_subslices, partitioned_df.schema)


def _merge_order(suffixes: pa.Table) -> np.ndarray:
    """Return sort indices, ranking each suffix by the number of smaller suffixes in all phases."""
    return np.argsort(_SuffixMergeIndex(suffixes).count_before(suffixes), kind="stable")


class _SuffixMergeIndex:
    """Binary search index over suffixes, with sorted comparison keys for each pair of phases."""

    def __init__(self, suffixes: pa.Table):
        self._sorted = {
            phases: np.sort(keys)
            for phases, _, keys in _phase_comparison_keys(suffixes)
        }

    def count_before(self, suffixes: pa.Table | pa.RecordBatch) -> np.ndarray:
        counts = np.zeros(suffixes.num_rows, np.int64)
        for (left_phase, right_phase), indices, keys in (
            _phase_comparison_keys(suffixes) if self._sorted else ()
        ):
            counts[indices] += np.searchsorted(
                self._sorted[right_phase, left_phase], keys
            )
        return counts


def _phase_comparison_keys(
    suffixes: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[tuple[int, int], np.ndarray, np.ndarray]]:
    """Yield each (left, right) phase pair with the left phase's row indices and comparison keys."""
    if not suffixes.num_rows:
        return
    phase, salt = columns_to_numpy(suffixes, "phase", "salt")
    prefix = lists_to_matrix(suffixes["prefix"])
    ranks = lists_to_matrix(suffixes["ranks"])
    for left_phase, right_phase in product(range(3), repeat=2):
        shift = next(
            step
            for step in range(3)
            if (left_phase + step) % 3 and (right_phase + step) % 3
        )
        indices = np.flatnonzero(phase == left_phase)
        key_fields = np.column_stack(
            [prefix[indices, :shift], ranks[indices, shift], salt[indices]]
        )
        yield (left_phase, right_phase), indices, key_fields.astype(
            ">u8", order="C"
        ).view(f"S{8 * shift + 16}")[:, 0]
