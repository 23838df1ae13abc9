"""Best-fit bin packing of documents into training sequences, with conflict constraints.

Open bins are sorted by remaining capacity. Each has two bitmaps, tracking the sources and the
duplicate clusters it can no longer accept. For each piece, a binary search finds the tightest bin
with enough capacity, and a scan from there finds the first bin with no conflict. If there is none,
a new bin is opened.

Pieces from a source or cluster that is frequent in the shard are packed first, then the rest, each
in descending order of length. Otherwise, short pieces with a frequent value would be packed after
the bins had filled up and, since they cannot share a bin, would each need a new one.

Pieces are hash-partitioned into shards, so each shard reflects the corpus's distribution of lengths
and sources, and its size is bounded regardless of source or cluster skew.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import Counter
from dataclasses import dataclass, field
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from starload.storage.scratch import materialize

_PIECE_COLUMNS = ["doc_id", "source", "cluster", "piece", "token_start", "n_tokens"]

# A source or cluster is frequent if it accounts for more than this fraction of a shard's pieces.
FREQUENT_VALUE_FRACTION = 0.125


@dataclass(frozen=True)
class BestFitPacker:
    """Packs `capacity`-token bins with at most `per_source` pieces per source and one per cluster."""

    capacity: int = 2048
    per_source: int = 1
    shard_pieces: int = 4096

    def __post_init__(self) -> None:
        if min(self.capacity, self.per_source, self.shard_pieces) < 1:
            raise ValueError("capacity, per_source and shard_pieces must be positive")

    def pack(self, docs: DataFrame) -> DataFrame:
        """Assign every token of `docs` (`doc_id`, `source`, `cluster`, `n_tokens`) to a bin.

        Returns one row per document `piece` (0-based), with its `token_start`, `n_tokens`, `bin_id`
        and `bin_offset`. Only documents longer than a bin are split, into full bins plus a
        remainder. A null or negative length is treated as 0 and yields one empty piece. A null
        source or cluster never conflicts. Duplicate rows count as separate documents. Ties are
        broken by the smaller `doc_id` and the older bin, so the result is independent of row order.
        Empty input returns no rows; other columns are ignored.
        """
        length = greatest(col("n_tokens").cast("long"), lit(0))
        starts = sequence(lit(0), greatest(length - 1, lit(0)), lit(self.capacity))
        pieces = docs.select(
            "doc_id",
            "source",
            "cluster",
            "n_tokens",
            posexplode(starts).alias(*_PIECE_COLUMNS[3:5]),
        ).withColumn("n_tokens", least(length - col("token_start"), lit(self.capacity)))
        piece_counts = materialize(pieces.groupBy(*_PIECE_COLUMNS).count(), "pieces")
        total_pieces = piece_counts.agg(zeroifnull(F.sum("count"))).first()[0]
        num_shards = max(math.ceil(total_pieces / self.shard_pieces), 1)

        # Distribute duplicate rows round-robin across the shards.
        salt = explode(sequence(lit(0), least("count", lit(num_shards)) - 1)).alias(
            "turn"
        )
        sharded = piece_counts.select("*", salt).select(
            *_PIECE_COLUMNS,
            (
                (pmod(xxhash64(*_PIECE_COLUMNS), lit(num_shards)) + col("turn"))
                % num_shards
            ).alias("shard"),
            ceil((col("count") - col("turn")) / num_shards).alias("copies"),
        )
        placement_cols = {
            name: lit(0).cast("long") for name in ("bin_id", "bin_offset")
        }
        schema = piece_counts.select(*_PIECE_COLUMNS).withColumns(placement_cols).schema
        limits = self.capacity, self.per_source
        return sharded.groupBy("shard").applyInArrow(
            lambda shard: _pack_shard(shard, *limits), schema
        )


def build_packed_sequences(placements: DataFrame, encoded: DataFrame) -> DataFrame:
    """Build one training sequence per `bin_id`, with its token `ids` and piece `lengths`.

    `placements` comes from `BestFitPacker.pack`, and `encoded` has one row of `ids` per `doc_id`.
    """
    ids = F.slice(
        "ids", col("token_start").cast("int") + 1, col("n_tokens").cast("int")
    )
    pieces = placements.join(encoded.select("doc_id", "ids"), "doc_id").select(
        "bin_id", struct("bin_offset", "n_tokens", ids.alias("ids")).alias("piece")
    )
    bins = pieces.groupBy("bin_id").agg(
        sort_array(collect_list("piece")).alias("pieces")
    )
    return bins.select(
        "bin_id",
        flatten("pieces.ids").alias("ids"),
        col("pieces.n_tokens").alias("lengths"),
    )


def _pack_shard(shard: pa.Table, capacity: int, per_source: int) -> pa.Table:
    pieces = shard.take(np.repeat(np.arange(shard.num_rows), shard["copies"])).select(
        _PIECE_COLUMNS
    )
    pieces = pieces.sort_by(
        [("n_tokens", "descending"), *((key, "ascending") for key in _PIECE_COLUMNS)]
    )
    is_frequent = _flag_frequent_values(pieces["source"]) | _flag_frequent_values(
        pieces["cluster"]
    )
    pieces = pieces.take(np.argsort(~is_frequent, kind="stable"))

    remaining_capacity = attrgetter("room")
    bin_sort_key = attrgetter("room", "number")
    bins: list[_Bin] = []
    placements = []
    for size, source_mask, cluster_mask in zip(
        pieces["n_tokens"].to_pylist(),
        _conflict_bitmasks(pieces["source"]),
        _conflict_bitmasks(pieces["cluster"]),
    ):
        for index in range(bisect_left(bins, size, key=remaining_capacity), len(bins)):
            if not (
                bins[index].sources & source_mask or bins[index].clusters & cluster_mask
            ):
                target_bin = bins.pop(index)
                break
        else:
            target_bin = _Bin(len(bins), capacity)
        placements.append((target_bin.number, capacity - target_bin.room))
        target_bin.add(size, source_mask, cluster_mask, per_source)
        insort(bins, target_bin, key=bin_sort_key)

    bin_numbers, offsets = np.array(placements, np.int64).T
    bin_ids = pa.array(shard["shard"][0].as_py() << 32 | bin_numbers)
    return pieces.append_column("bin_id", bin_ids).append_column(
        "bin_offset", pa.array(offsets)
    )


@dataclass
class _Bin:
    number: int
    room: int
    sources: int = 0
    clusters: int = 0
    pieces_of: Counter = field(default_factory=Counter)

    def add(
        self, size: int, source_mask: int, cluster_mask: int, per_source: int
    ) -> None:
        self.room -= size
        self.clusters |= cluster_mask
        self.pieces_of[source_mask] += 1
        if self.pieces_of[source_mask] == per_source:
            self.sources |= source_mask


def _flag_frequent_values(column: pa.ChunkedArray) -> np.ndarray:
    values = column.to_pylist()
    counts = Counter(value for value in values if value is not None)
    return np.array([counts[value] for value in values]) > max(
        FREQUENT_VALUE_FRACTION * len(values), 1
    )


def _conflict_bitmasks(column: pa.ChunkedArray) -> list[int]:
    """Return a one-bit mask per value. Nulls and values that occur once cannot conflict and get 0."""
    values = column.to_pylist()
    repeated_values = [
        value
        for value, count in Counter(values).items()
        if count > 1 and value is not None
    ]
    masks = {value: 1 << position for position, value in enumerate(repeated_values)}
    return [masks.get(value, 0) for value in values]
