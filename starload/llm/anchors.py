"""Encode texts as short symbol sequences that preserve every long repeated substring.

A *window* is any span of `window` bytes, and a *gram* is a span of just over half that length. Each
window is assigned an *anchor*: its leftmost gram with the minimum rolling hash (winnowing;
Schleimer, Wilkerson and Aiken, 2003). The choice depends only on the window's content, so identical
windows have identical anchors at the same *lead*, the offset from the window's start. Adjacent
windows usually share an anchor, and the grams of adjacent anchors overlap.

An anchor's symbol encodes a hash of its gram and, in the low bits, the gap to the next anchor.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from starload.llm.batches import to_list_array, to_byte_buffer, run_offsets

# An anchor's `context` runs from the start of its first assigned window to the end of its last.
ANCHOR_SCHEMA = "symbol long, place int, offset int, context_start int, context_end int, before long"
SPAN_SCHEMA = "start int, end int"

_WINDOWS_PER_CHUNK = 1 << 16
_ROLLING_HASH_BASE = 0x9E3779B1


@dataclass(frozen=True)
class Winnowing:
    window: int

    def __post_init__(self) -> None:
        if self.window < 2:
            raise ValueError("a window has at least two bytes")

    @property
    def leads(self) -> int:
        """The number of grams in a window."""
        return self.window // 2

    @property
    def gram(self) -> int:
        return self.window - self.leads + 1

    @property
    def gap_bits(self) -> int:
        return self.leads.bit_length()

    def parse(self, texts: pa.Array) -> list[pa.Array]:
        """Return each text's anchors (`ANCHOR_SCHEMA`) and known repeated spans (`SPAN_SCHEMA`).

        A region that repeats a short pattern has an anchor in every period, all with the same
        context. The region is returned as a span, and only the first of these anchors is kept.
        """
        data, bounds = to_byte_buffer(texts)
        content = data.tobytes()
        offset, start, end = self._owners(data)
        text_idx = np.searchsorted(bounds, offset, side="right") - 1
        start = np.maximum(start, bounds[text_idx])
        end = np.minimum(end, bounds[text_idx + 1])
        valid = end - start >= self.window
        text_idx, offset, start, end = (
            text_idx[valid],
            offset[valid],
            start[valid],
            end[valid],
        )

        gram_hashes = _hash_spans(content, offset, offset + self.gram)
        non_last_idx = np.flatnonzero(text_idx[1:] == text_idx[:-1])
        symbols = (gram_hashes >> 2 + self.gap_bits << self.gap_bits).astype(
            np.int64
        ) | 1 << 62
        symbols[non_last_idx] |= offset[non_last_idx + 1] - offset[non_last_idx]

        is_duplicate = np.zeros(len(text_idx), bool)
        for i in non_last_idx[
            gram_hashes[non_last_idx] == gram_hashes[non_last_idx + 1]
        ].tolist():
            context = content[start[i] : end[i]]
            is_duplicate[i + 1] = context == content[start[i + 1] : end[i + 1]]
        deduped_idx = np.flatnonzero(~is_duplicate)
        run_end_idx = np.append(deduped_idx[1:], len(text_idx))[: len(deduped_idx)] - 1
        first = deduped_idx[run_end_idx > deduped_idx]
        last = run_end_idx[run_end_idx > deduped_idx]

        def group_by_text(indices: np.ndarray, **fields: np.ndarray) -> pa.Array:
            items = pa.StructArray.from_arrays(list(fields.values()), list(fields))
            return to_list_array(
                items, np.searchsorted(text_idx[indices], np.arange(len(bounds)))
            )

        def to_text_offsets(positions: np.ndarray, indices: np.ndarray) -> np.ndarray:
            return (positions[indices] - bounds[text_idx[indices]]).astype(np.int32)

        anchors = group_by_text(
            deduped_idx,
            symbol=symbols[deduped_idx],
            place=(
                deduped_idx - np.searchsorted(text_idx, text_idx[deduped_idx])
            ).astype(np.int32),
            offset=to_text_offsets(offset, deduped_idx),
            context_start=to_text_offsets(start, deduped_idx),
            context_end=to_text_offsets(end, deduped_idx),
            before=_hash_spans(content, start[deduped_idx], offset[deduped_idx]).view(
                np.int64
            ),
        )
        return [
            anchors,
            group_by_text(
                first,
                start=to_text_offsets(start, first),
                end=to_text_offsets(end, last),
            ),
        ]

    def _owners(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the offset, context start and context end of each anchor in `data`."""
        num_windows = len(data) - self.window + 1
        offsets = [np.zeros(0, np.int64)]
        starts = [np.zeros(0, np.int64)]
        for chunk_start in range(0, num_windows, _WINDOWS_PER_CHUNK):
            anchor_offsets = self._lowest_grams(
                data[chunk_start : chunk_start + _WINDOWS_PER_CHUNK + self.window - 1]
            )
            run_starts = run_offsets(anchor_offsets)[:-1]
            offsets.append(anchor_offsets[run_starts].astype(np.int64) + chunk_start)
            starts.append(run_starts + chunk_start)
        offset = np.concatenate(offsets)
        start = np.append(np.concatenate(starts), num_windows)
        runs = run_offsets(offset)
        return offset[runs[:-1]], start[runs[:-1]], start[runs[1:]] - 1 + self.window

    def _lowest_grams(self, data: np.ndarray) -> np.ndarray:
        """Return the anchor offset for each window of `data`."""
        byte_values, powers, inverse_powers = self._constants
        prefix_sums = np.zeros(len(data) + 1, np.uint32)
        np.cumsum(
            byte_values.take(data) * powers[: len(data)],
            dtype=np.uint32,
            out=prefix_sums[1:],
        )
        hashes = (
            prefix_sums[self.gram :] - prefix_sums[: -self.gram]
        ) * inverse_powers[: len(prefix_sums) - self.gram]
        minima = hashes.astype(np.int64) << 31 | np.arange(len(hashes))
        width = 1
        while width < self.leads:
            shift = min(width, self.leads - width)
            minima = np.minimum(minima[:-shift], minima[shift:])
            width = width + shift
        return minima & (1 << 31) - 1

    @cached_property
    def _constants(self) -> tuple[np.ndarray, ...]:
        """Hash tables: a random value per byte, and 32-bit powers of the base and its inverse."""
        powers = [
            np.cumprod(
                np.full(_WINDOWS_PER_CHUNK + self.window, base, np.uint32),
                dtype=np.uint32,
            )
            for base in (_ROLLING_HASH_BASE, pow(_ROLLING_HASH_BASE, -1, 1 << 32))
        ]
        return np.random.PCG64(0).random_raw(256).astype(np.uint32), *powers


def _hash_spans(content: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    spans = map(content.__getitem__, map(slice, starts.tolist(), ends.tolist()))
    return np.fromiter(map(xxhash.xxh3_64_intdigest, spans), np.uint64, len(starts))
