"""Exact deduplication by a tree merge of sorted digest runs.

Each batch of documents becomes a sorted run of digests at one of `fan_in ** rounds` nodes. In each
round, a node exchanges runs with the nodes whose ids differ from its own in one digit: it sends
each partner that partner's share of the digest range and merges the runs it receives. This
interleaves one binomial tree per final range, so every round is balanced across nodes and no node
holds all digests. A `fan_in` of 2 is the standard binomial exchange; 4 fuses two of its steps into
one shuffle.

Each merge keeps one entry per text, with the smallest id seen. Matching digests are first verified
against the text length and a second, independent hash. A text takes one entry per run regardless
of its duplicate count, and the texts themselves are never shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, coalesce, col, lit, lower, substring

from starload.llm.batches import to_binary_array, to_byte_buffer, run_offsets
from starload.llm.frames import (
    text_to_bytes,
    map_arrow_column,
    select_one_row_per_key,
    row_key,
    get_shuffle_partitions,
)
from starload.storage.scratch import materialize

KeepStrategy = Literal["smallest", "largest"]

# A key is the text's SHA-256, followed by its length and XXH3 hash to guard against collisions.
_DIGEST_BYTES, _KEY_BYTES = 32, 48
_ENTRY_DTYPE = np.dtype(
    [("key", f"S{_KEY_BYTES}"), ("id", "i8"), ("rows", "i8"), ("has_id", "?")]
)


def find_exact_duplicates(
    docs: DataFrame,
    keep: KeepStrategy = "smallest",
    fan_in: int = 4,
    entries_per_node: int = 500_000,
) -> DataFrame:
    """Group rows whose `text` is identical after ASCII lowercasing.

    Returns each row's `doc_id`, its group's `keep_id` (the smallest or largest `doc_id`) and
    `group_size`, a `kept` flag, and the `text_sha256` of the lowercased text. The merge tree is
    sized so that each node merges about `entries_per_node` entries.

    Null text is treated as empty, and texts are hashed without truncation. A null `doc_id` ranks
    last. Duplicate rows are all counted, and rows that tie for `keep_id` are all marked `kept`.
    Empty input yields no rows; other columns are ignored.
    """
    digest = lower(F.hex(substring("key", 1, _DIGEST_BYTES))).alias("text_sha256")
    marked_df = _mark_duplicates(docs, keep, fan_in, entries_per_node)
    return marked_df.select("doc_id", "keep_id", "group_size", "kept", digest)


def deduplicate_exact(
    docs: DataFrame,
    keep: KeepStrategy = "smallest",
    fan_in: int = 4,
    entries_per_node: int = 500_000,
) -> DataFrame:
    """Return exactly one full row per `find_exact_duplicates` group, even when ids tie."""
    marked_df = _mark_duplicates(docs, keep, fan_in, entries_per_node)
    # Spark only splits a skewed join key if no aggregation on that key follows in the same plan.
    kept_df = materialize(marked_df.filter("kept").select("key", "row_key"), "kept")
    return select_one_row_per_key(
        docs, kept_df.groupBy("key").agg(F.min("row_key").alias("row_key"))
    )


def _mark_duplicates(
    docs: DataFrame, keep: KeepStrategy, fan_in: int, entries_per_node: int
) -> DataFrame:
    if keep not in ("smallest", "largest") or fan_in < 2:
        raise ValueError("keep must be 'smallest' or 'largest', and fan_in at least 2")
    keyed_df = materialize(
        map_arrow_column(
            docs, [row_key()], text_to_bytes(), _compute_dedup_keys, "key binary"
        ),
        "digests",
    )
    keyed_df = keyed_df.withColumn("doc_id", col("row_key.doc_id").cast("long"))

    min_nodes = max(
        keyed_df.count() / entries_per_node, get_shuffle_partitions(docs.sparkSession)
    )
    rounds = 1
    while fan_in**rounds < min_nodes:
        rounds += 1
    # Bitwise NOT reverses the id order, so the tree can always take the minimum.
    to_sort_key = bitwise_not if keep == "largest" else col
    groups_df = _MergeTree(fan_in, rounds).groups(
        keyed_df.select("key", to_sort_key("doc_id").alias("id"))
    )

    keep_id = coalesce(to_sort_key("id"), "doc_id")
    return keyed_df.join(groups_df, "key", "left").withColumns(
        {
            "keep_id": keep_id,
            "group_size": coalesce("rows", lit(1)),
            "kept": keep_id.eqNullSafe(col("doc_id")),
        }
    )


def _compute_dedup_keys(texts: pa.Array) -> list[pa.Array]:
    keys = [
        hashlib.sha256(text).digest()
        + len(text).to_bytes(8)
        + xxhash.xxh3_64_digest(text)
        for text in map(bytes.lower, texts.to_pylist())
    ]
    return [pa.array(keys, pa.binary())]


@dataclass(frozen=True)
class _MergeTree:
    fan_in: int
    rounds: int

    def groups(self, keyed_df: DataFrame) -> DataFrame:
        """Return the minimum `id` and the row count (`rows`) for each duplicated `key`."""
        runs_df = keyed_df.mapInArrow(self._first_runs, "node long, run binary")
        for digit in reversed(range(self.rounds - 1)):
            runs_df = self._exchange(runs_df, digit)
        return runs_df.groupBy("node").applyInArrow(
            _find_duplicate_keys, "key binary, id long, rows long"
        )

    def _first_runs(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = np.ones(batch.num_rows, _ENTRY_DTYPE)
            entries["key"] = to_byte_buffer(batch["key"])[0].view(_ENTRY_DTYPE["key"])
            entries["id"] = batch["id"].fill_null(np.iinfo(np.int64).max)
            entries["has_id"] = np.asarray(batch["id"].is_valid())
            run = _merge(entries)
            node = xxhash.xxh3_64_intdigest(run.tobytes()) % self.fan_in**self.rounds
            yield from self._send(run, node, self.rounds - 1).to_batches()

    def _exchange(self, runs_df: DataFrame, digit: int) -> DataFrame:
        def merge_and_send(received: pa.Table) -> pa.Table:
            return self._send(
                _merge_received_runs(received), received["node"][0].as_py(), digit
            )

        return runs_df.groupBy("node").applyInArrow(merge_and_send, runs_df.schema)

    def _send(self, run: np.ndarray, node: int, digit: int) -> pa.Table:
        """Range-partition a run across the nodes that differ from `node` at most in `digit`."""
        num_nodes = self.fan_in**self.rounds
        stride = self.fan_in**digit
        final_nodes = (
            run["key"].astype("S4").view(">u4").astype(np.int64) * num_nodes >> 32
        )
        partners = (
            node
            + (final_nodes // stride % self.fan_in - node // stride % self.fan_in)
            * stride
        )
        offsets = run_offsets(partners)
        partitions = [
            run[start:end].tobytes() for start, end in zip(offsets, offsets[1:])
        ]
        return pa.table(
            {"node": partners[offsets[:-1]], "run": pa.array(partitions, pa.binary())}
        )


def _merge(entries: np.ndarray) -> np.ndarray:
    """Merge entries into a sorted run with one entry per key.

    The stable sort detects and merges runs that are already sorted.
    """
    entries = entries[np.argsort(entries["key"], kind="stable")]
    group_starts = run_offsets(entries["key"])[:-1]
    run = entries[group_starts]
    for field, reducer in (
        ("id", np.minimum),
        ("rows", np.add),
        ("has_id", np.logical_or),
    ):
        run[field] = reducer.reduceat(entries[field], group_starts)
    return run


def _merge_received_runs(received: pa.Table) -> np.ndarray:
    return _merge(np.frombuffer(b"".join(received["run"].to_pylist()), _ENTRY_DTYPE))


def _find_duplicate_keys(received: pa.Table) -> pa.Table:
    run = _merge_received_runs(received)
    run = run[run["rows"] > 1]
    keys = to_binary_array(
        run["key"].copy().view(np.uint8), np.arange(len(run) + 1) * _KEY_BYTES
    )
    ids = pa.array(run["id"].copy(), mask=~run["has_id"])
    return pa.table(
        {"key": keys.cast(pa.binary()), "id": ids, "rows": run["rows"].copy()}
    )
