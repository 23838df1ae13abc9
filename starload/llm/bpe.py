"""Byte-level BPE encoding and decoding, with a segment tree over the ranks of adjacent pairs.

Leaf `i` of a piece's tree stores `rank * width + i` for the pair that starts at byte `i`, and each
internal node stores the minimum of its children, so the root is the leftmost lowest-rank merge.
Each merge updates three leaves in logarithmic time. Merging stops when no mergeable pair remains.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starload.llm.batches import (
    to_binary_array,
    to_list_array,
    offsets_of,
    concat_ranges,
    to_byte_buffer,
)
from starload.llm.frames import map_arrow_column, to_valid_text
from starload.llm.vocabulary import Vocabulary

_REMOVED_TOKEN = -1
_NO_MERGE = 1 << 62

# Trees of equal width are merged in vectorized batches, capped by leaf count. Batches below the
# minimum size are merged one piece at a time.
_LEAVES_PER_BATCH = 1 << 16
_MIN_BATCH_SIZE = 32


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    passthrough_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Tokenize `text` without truncation, returning `passthrough_cols` and `ids`. No shuffle.

    Null or empty text yields no tokens. Special tokens in the text are recognized, but none are
    added. Each input row, including duplicates, yields one output row; other columns are ignored.
    """
    codec = BpeCodec(vocabulary)
    return map_arrow_column(
        docs,
        passthrough_cols,
        to_valid_text(),
        lambda texts: [codec.encode(texts)],
        "ids array<int>",
    )


def decode(
    df: DataFrame, vocabulary: Vocabulary, passthrough_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode token `ids`, returning `passthrough_cols` and `text`. No shuffle.

    Null and unknown ids are skipped, a null list yields an empty string, and invalid UTF-8 bytes
    are replaced with U+FFFD. Special tokens are included in the output.
    """
    codec = BpeCodec(vocabulary)
    return map_arrow_column(
        df, passthrough_cols, col("ids"), lambda ids: [codec.decode(ids)], "text string"
    )


class BpeCodec:
    """Encodes and decodes Arrow arrays. Each distinct piece in an array is merged only once."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary

    def encode(self, texts: pa.Array) -> pa.ListArray:
        pieces = self._vocabulary.split(texts)
        distinct_pieces, inverse_indices = pieces.distinct()
        ids = self._encode_pieces(distinct_pieces).take(inverse_indices)
        return to_list_array(
            ids.values, np.asarray(ids.offsets)[pieces.first_of_texts()]
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens that `encode` produces for each text."""
        pieces = self._vocabulary.split(texts)
        distinct_pieces, inverse_indices = pieces.distinct()
        counts = np.diff(self._encode_pieces(distinct_pieces).offsets)[
            np.asarray(inverse_indices)
        ]
        return np.diff(offsets_of(counts)[pieces.first_of_texts()])

    def decode(self, id_lists: pa.Array) -> pa.Array:
        token_bytes = self._vocabulary.token_bytes
        ids = np.asarray(pc.list_flatten(id_lists).fill_null(-1))
        valid_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(token_bytes)))
        data, offsets = to_byte_buffer(token_bytes.take(valid_ids).fill_null(b""))
        list_offsets = offsets_of(
            np.asarray(pc.list_value_length(id_lists).fill_null(0))
        )
        raw_texts = to_binary_array(data, offsets[list_offsets]).to_pylist()
        return pa.array(
            [text.decode(errors="replace") for text in raw_texts], pa.string()
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        data, offsets = to_byte_buffer(pieces)
        tokens = self._vocabulary.byte_ids[data]
        sizes = np.diff(offsets)
        # Each tree is wider than its piece, so the empty last slot is a "no neighbour" sentinel.
        widths = 1 << np.frexp(sizes)[1].astype(np.int64)
        for text, token_id in self._vocabulary.special_ids.items():
            if (idx := pieces.index(pa.scalar(text, pieces.type)).as_py()) >= 0:
                tokens[offsets[idx] : offsets[idx + 1]] = [token_id] + [
                    _REMOVED_TOKEN
                ] * (len(text) - 1)
                widths[idx] = 0

        for width in np.unique(widths[widths > 2]).tolist():
            indices = np.flatnonzero(widths == width)
            batch_size = max(_LEAVES_PER_BATCH // width, 1)
            for batch_indices in np.split(
                indices, range(batch_size, len(indices), batch_size)
            ):
                positions = concat_ranges(offsets[batch_indices], sizes[batch_indices])
                token_mask = np.arange(width) < sizes[batch_indices, None]
                batch = np.full((len(batch_indices), width), _REMOVED_TOKEN, np.int64)
                batch[token_mask] = tokens[positions]
                if len(batch) >= _MIN_BATCH_SIZE:
                    self._merge_together(batch)
                else:
                    batch[:] = [self._merge(row) for row in batch.tolist()]
                tokens[positions] = batch[token_mask]
        keep_mask = tokens != _REMOVED_TOKEN
        return to_list_array(tokens[keep_mask], offsets_of(keep_mask)[offsets])

    @cached_property
    def _pairs(self) -> pd.Index:
        """Mergeable token pairs in rank order, each packed into one int64."""
        merges = self._vocabulary.merges.astype(np.int64)
        return pd.Index(merges[:, 0] << 32 | merges[:, 1])

    @cached_property
    def _ranks(self) -> dict[int, int]:
        return {pair: rank for rank, pair in enumerate(self._pairs.tolist())}

    def _merge(self, tokens: list[int]) -> list[int]:
        """Apply BPE merges to one padded piece.

        A merged token is stored at its first byte; its other positions become `_REMOVED_TOKEN`.
        """
        width = len(tokens)
        ranks = self._ranks
        merges = self._vocabulary.merges
        next_pos = [*range(1, width), width - 1]
        prev_pos = [width - 1, *range(width - 1)]
        tree = [_NO_MERGE] * (2 * width)

        def update_leaf(pos: int) -> None:
            rank = ranks.get(tokens[pos] << 32 | tokens[next_pos[pos]])
            node = width + pos
            min_value = _NO_MERGE if rank is None else rank * width + pos
            while node and tree[node] != min_value:
                tree[node] = min_value
                node, min_value = node >> 1, min(min_value, tree[node ^ 1])

        for pos in range(width):
            update_leaf(pos)
        while tree[1] != _NO_MERGE:
            rank, left = divmod(tree[1], width)
            right = next_pos[left]
            tokens[left], tokens[right] = merges.item(rank, 2), _REMOVED_TOKEN
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for pos in (right, prev_pos[left], left):
                update_leaf(pos)
        return tokens

    def _merge_together(self, batch: np.ndarray) -> None:
        """Vectorized, in-place `_merge` for equal-width pieces, one merge per piece per step."""
        num_pieces, width = batch.shape
        tokens = batch.reshape(-1)
        positions = np.arange(batch.size)
        sentinels = positions | (width - 1)
        next_pos = np.minimum(positions + 1, sentinels)
        prev_pos = np.where(positions % width, positions - 1, sentinels)

        def compute_leaves(indices: np.ndarray) -> np.ndarray:
            rank = self._pairs.get_indexer(
                tokens[indices] << 32 | tokens[next_pos[indices]]
            )
            return np.where(rank < 0, _NO_MERGE, rank * width + (indices & (width - 1)))

        # Store one array per level, from leaves to roots, concatenated across all trees.
        levels = [compute_leaves(positions)]
        while len(levels[-1]) > num_pieces:
            levels.append(np.minimum(levels[-1][::2], levels[-1][1::2]))

        while len(active_pieces := np.flatnonzero(levels[-1] != _NO_MERGE)):
            rank, pos = np.divmod(levels[-1][active_pieces], width)
            left = active_pieces * width + pos
            right = next_pos[left]
            tokens[left], tokens[right] = (
                self._vocabulary.merges[rank, 2],
                _REMOVED_TOKEN,
            )
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            nodes = np.concatenate([right, prev_pos[left], left])
            levels[0][nodes] = min_values = compute_leaves(nodes)
            for child_level, parent_level in zip(levels, levels[1:]):
                nodes, min_values = nodes >> 1, np.minimum(
                    min_values, child_level[nodes ^ 1]
                )
                parent_level[nodes] = min_values
