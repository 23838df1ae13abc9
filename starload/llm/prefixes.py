"""Compare suffixes at anchor positions within a task, first by symbols and then by bytes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from starload.llm.anchors import SPAN_SCHEMA, Winnowing
from starload.llm.batches import (
    lists_to_matrix,
    columns_to_numpy,
    to_byte_buffer,
    run_offsets,
    align_batches_to_groups,
)

# An anchor and the (possibly empty) span that its suffix shares with an adjacent suffix.
COMPARISON_SCHEMA = (
    "string long, gram long, offset int, context_start int, context_end int, "
    f"{SPAN_SCHEMA}, unsettled boolean"
)


@dataclass(frozen=True)
class PrefixMatcher:
    winnowing: Winnowing

    def compare_adjacent(self, suffixes: pa.Table) -> pa.Table:
        """Compare each suffix in a suffix array slice with its neighbours.

        Suffixes are duplicates if their anchor contexts match in full. Only the first in a run of
        duplicates needs further comparison, and only if other suffixes start with the same gram.
        """
        gram, before, offset, context_start, context_end = columns_to_numpy(
            suffixes, "gram", "before", "offset", "context_start", "context_end"
        )
        lcp = self._common_bytes(lists_to_matrix(suffixes["prefix"]))
        right_len = context_end - offset
        is_duplicate = (
            (lcp >= right_len[1:])
            & (right_len[1:] == right_len[:-1])
            & (before[1:] == before[:-1])
        )
        # A match shorter than a window counts only for duplicates, whose preceding bytes match too.
        match_lengths = np.where(is_duplicate | (lcp >= self.winnowing.window), lcp, 0)
        is_duplicate = np.pad(is_duplicate, 1)
        match_lengths = np.pad(match_lengths, 1)
        start = np.where(is_duplicate[:-1] | is_duplicate[1:], context_start, offset)
        end = offset + np.maximum(match_lengths[:-1], match_lengths[1:])

        group_offsets = run_offsets(gram)
        is_run_start = ~is_duplicate[:-1]
        needs_comparison = (
            np.add.reduceat(is_run_start.astype(np.int64), group_offsets[:-1]) > 1
        )
        # The first and last gram groups may continue in an adjacent slice.
        needs_comparison[[0, -1]] = True
        is_unresolved = is_run_start & np.repeat(
            needs_comparison, np.diff(group_offsets)
        )
        anchors = suffixes.select(
            ["string", "gram", "offset", "context_start", "context_end"]
        )
        match_columns = {
            "start": start,
            "end": end.astype(np.int32),
            "unsettled": is_unresolved,
        }
        result = pa.table(
            dict(zip(anchors.column_names, anchors.columns)) | match_columns
        )
        return result.filter(is_unresolved | (start < end))

    def _common_bytes(self, prefixes: np.ndarray) -> np.ndarray:
        """Return each adjacent pair's common prefix length in bytes, inferred from its symbols."""
        gap_bits = self.winnowing.gap_bits
        previous, current = prefixes[:-1], prefixes[1:]
        same_gram = (previous >> gap_bits == current >> gap_bits) & (current != 0)
        same_gram[:, 1:] &= np.logical_and.accumulate(previous == current, axis=1)[
            :, :-1
        ]
        gaps = current[:, :-1] & (1 << gap_bits) - 1
        return same_gram[:, 0] * self.winnowing.gram + (gaps * same_gram[:, 1:]).sum(
            axis=1
        )

    def match_bytes(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield repeated spans by comparing the bytes around anchors.

        Windows that start `lead` bytes before two anchors are equal if enough bytes match on both
        sides of the anchors.
        """
        leads = self.winnowing.leads
        window = self.winnowing.window
        for rows in align_batches_to_groups(batches, ["gram"]):
            offset, start, end = columns_to_numpy(
                rows, "offset", "context_start", "context_end"
            )
            positions = np.arange(-leads, window)
            in_context = (positions >= (start - offset)[:, None]) & (
                positions < (end - offset)[:, None]
            )
            aligned = np.zeros(in_context.shape, np.uint8)
            aligned[in_context] = to_byte_buffer(rows["bytes"])[0]
            left = _LcpArray(aligned[:, leads - 1 :: -1])
            right = _LcpArray(aligned[:, leads:])

            min_lead = np.full(len(offset), leads, np.int32)
            max_lead = np.full(len(offset), -1, np.int32)
            for lead in range(leads):
                candidates = np.flatnonzero(
                    (offset - lead >= start) & (offset - lead + window <= end)
                )
                keys = (right.classes(window - lead) << 32 | left.classes(lead))[
                    candidates
                ]
                _, inverse, counts = np.unique(
                    keys, return_inverse=True, return_counts=True
                )
                matched = candidates[counts[inverse] > 1]
                min_lead[matched], max_lead[matched] = (
                    np.minimum(min_lead[matched], lead),
                    lead,
                )
            # An anchor's windows all contain its gram, so they merge into a single span.
            spans = {
                "string": rows["string"],
                "start": offset - max_lead,
                "end": offset - min_lead + window,
            }
            yield pa.record_batch(spans).filter(max_lead >= 0)


class _LcpArray:
    """Longest common prefix (LCP) lengths between adjacent byte rows in sorted order."""

    def __init__(self, rows: np.ndarray):
        order = np.argsort(np.ascontiguousarray(rows).view(f"S{rows.shape[1]}")[:, 0])
        mismatches = np.ones((len(rows), rows.shape[1] + 1), bool)
        mismatches[1:, :-1] = rows[order[1:]] != rows[order[:-1]]
        self._places = np.argsort(order)
        self._common = mismatches.argmax(axis=1)

    def classes(self, length: int) -> np.ndarray:
        """Return each row's equivalence class ID, grouping rows by their first `length` bytes."""
        return np.cumsum(self._common < length)[self._places]
