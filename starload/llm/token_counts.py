"""Exact BPE token counts for every prefix of a text, computed with dynamic programming.

Dropping the last token of an encoding gives the encoding of the shorter prefix. The token count of
a prefix is therefore one more than the count at the start of its last token, and that token can be
derived from the last tokens of shorter prefixes. The table is built in one pass, after which
truncation and token budget queries are simple lookups.
"""

from __future__ import annotations

from array import array
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    col,
    get,
    least,
    size,
    transform,
    when,
    zeroifnull,
)

from starload.llm.batches import (
    to_binary_array,
    to_list_array,
    offsets_of,
    concat_ranges,
    to_byte_buffer,
)
from starload.llm.frames import map_arrow_column, to_valid_text
from starload.llm.vocabulary import LETTER, SPACE, PreTokenizedBatch, Vocabulary

# Limits for the per-task cache of pre-token count deltas: number of entries and pre-token length.
_MAX_CACHED_PIECES = 400_000
_MAX_CACHED_PIECE_BYTES = 32


def count_prefix_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return `doc_id` and a `prefix_tokens` array for each document.

    Element `i` is the token count of the first `i + 1` characters of `text`, encoded on their own.
    A null or empty text yields an empty array. Persist the result to query it repeatedly with
    `tokens_in_prefix` and `max_prefix_length`.
    """
    counter = PrefixCounter(vocabulary)

    def count_batch(texts: pa.Array) -> list[pa.Array]:
        return [to_list_array(*counter.tables(texts))]

    return map_arrow_column(
        docs, ["doc_id"], to_valid_text(), count_batch, "prefix_tokens array<int>"
    )


def tokens_in_prefix(prefix_tokens: Column, num_chars: Column) -> Column:
    """Look up the token count of a text truncated to `num_chars` characters."""
    return zeroifnull(
        get(prefix_tokens, least(num_chars, size(prefix_tokens)).cast("int") - 1)
    )


def max_prefix_length(prefix_tokens: Column, budget: Column) -> Column:
    """Return the length in characters of the longest prefix that fits the token budget.

    Counts are not monotonic: a longer prefix can have fewer tokens.
    """
    valid_lengths = transform(
        prefix_tokens, lambda count, index: when(count <= budget, index + 1)
    )
    return zeroifnull(array_max(valid_lengths))


def count_tokens(docs: DataFrame, vocabulary: Vocabulary, budget: int) -> DataFrame:
    """Count the tokens in each document and find its longest prefix within `budget`.

    Returns `doc_id`, `n_bytes`, `n_tokens`, `over_limit`, and the size of that prefix as
    `fit_chars` and `fit_tokens`. Prefix counts stay local to the task, and there is no shuffle.

    Null texts are treated as empty, and texts of any length are counted in full. A special token
    string counts as one token. Each input row, including duplicates, produces one output row.
    Other columns are ignored.
    """
    counter = PrefixCounter(vocabulary)

    def count_batch(texts: pa.Array) -> list[np.ndarray]:
        counts, offsets = counter.tables(texts)
        stats = np.zeros((3, len(texts)), np.int64)
        for row, prefix_tokens in enumerate(np.split(counts, offsets[1:-1])):
            stats[0, row] = prefix_tokens[-1] if len(prefix_tokens) else 0
            if len(within_budget := np.flatnonzero(prefix_tokens <= budget)):
                stats[1:, row] = within_budget[-1] + 1, prefix_tokens[within_budget[-1]]
        return [np.diff(to_byte_buffer(texts)[1]), *stats]

    output_schema = "n_bytes long, n_tokens long, fit_chars long, fit_tokens long"
    over_limit = (col("n_tokens") > budget).alias("over_limit")
    counts_df = map_arrow_column(
        docs, ["doc_id"], to_valid_text(), count_batch, output_schema
    )
    return counts_df.select(
        "doc_id", "n_bytes", "n_tokens", over_limit, "fit_chars", "fit_tokens"
    )


class PrefixCounter:
    """Computes prefix token counts for Arrow arrays of texts.

    The vocabulary must have the structure that BPE training produces: one merge per token, ranked
    after the merges of its parts. Raises `ValueError` otherwise.
    """

    def __init__(self, vocabulary: Vocabulary):
        left, right, merged = vocabulary.merges.T
        ranks = np.arange(len(merged))
        self._made_at = np.full(len(vocabulary.token_bytes), -1)
        self._made_at[merged] = ranks
        max_part_ranks = np.maximum(self._made_at[left], self._made_at[right])
        if (self._made_at[merged] != ranks).any() or (max_part_ranks >= ranks).any():
            raise ValueError(
                "prefix counts need one merge per token, ranked after its parts"
            )
        self._vocabulary = vocabulary
        self._known = {
            text: array("h", [0] * (len(text) - 1) + [1]).tobytes()
            for text in vocabulary.special_ids
        }

    def tables(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token count after each character, flattened, and the per-text offsets."""
        pretokens = self._vocabulary.split(texts)
        counts = self._running_counts(pretokens)
        base_counts = counts[pretokens.text_offsets[:-1]]

        starts, ends = _find_resplit_prefixes(pretokens)
        tails = to_binary_array(
            pretokens.data[concat_ranges(starts, ends - starts)],
            offsets_of(ends - starts),
        )
        tail_pretokens = self._vocabulary.split(tails)
        tail_counts = np.diff(
            self._running_counts(tail_pretokens)[tail_pretokens.text_offsets]
        )
        counts[ends] = counts[starts] + tail_counts

        is_continuation = np.append(pretokens.data & 0xC0 == 0x80, False)
        offsets = pretokens.text_offsets - np.searchsorted(
            np.flatnonzero(is_continuation), pretokens.text_offsets
        )
        return (
            counts[~is_continuation][1:] - np.repeat(base_counts, np.diff(offsets)),
            offsets,
        )

    def _running_counts(self, pretokens: PreTokenizedBatch) -> np.ndarray:
        """Return the cumulative token count at each byte offset, including partial pre-tokens."""
        distinct, indices = pretokens.distinct()
        deltas = pa.array(self._steps(distinct.to_pylist()), pa.large_binary()).take(
            indices
        )
        counts = np.zeros(len(pretokens.data) + 1, np.int32)
        np.cumsum(
            to_byte_buffer(deltas)[0].view(np.int16), dtype=np.int32, out=counts[1:]
        )
        return counts

    def _steps(self, pretokens: list[bytes]) -> list[bytes]:
        """Return the per-byte token count deltas of each pre-token, packed as 16-bit integers.

        Cache misses are processed in sorted order, so each can reuse the counts for the prefix it
        shares with the previous one.
        """
        results = list(map(self._known.get, pretokens))
        misses = sorted(
            (pretoken, index)
            for index, pretoken in enumerate(pretokens)
            if results[index] is None
        )
        previous = b""
        last_tokens = [-1]
        counts = [0]
        deltas = array("h")
        for pretoken, index in misses:
            prefix_len = min(len(previous), _MAX_CACHED_PIECE_BYTES)
            while not pretoken.startswith(previous[:prefix_len]):
                prefix_len -= 1
            del (
                last_tokens[prefix_len + 1 :],
                counts[prefix_len + 1 :],
                deltas[prefix_len:],
            )
            self._extend(pretoken[prefix_len:], last_tokens, counts, deltas)
            previous, results[index] = pretoken, deltas.tobytes()
            if (
                len(pretoken) <= _MAX_CACHED_PIECE_BYTES
                and len(self._known) < _MAX_CACHED_PIECES
            ):
                self._known[pretoken] = results[index]
        return results

    def _extend(
        self, suffix: bytes, last_tokens: list[int], counts: list[int], deltas: array
    ) -> None:
        """Append the last token, token count and count delta for each byte of `suffix`.

        The last token starts as the new byte and grows by merging leftwards. Its candidate left
        neighbours are the last token of the preceding text and, recursively, that token's right
        parts. It merges with the earliest-formed candidate for which this merge ranks before the
        candidate's own next merge.
        """
        byte_ids, pair_ranks, right_parts, token_ranks, merged_ids, token_lengths = (
            self._rules
        )
        no_merge = len(merged_ids)
        for byte in suffix:
            token = byte_ids[byte]
            start = len(last_tokens) - 1
            while start and (ranks := pair_ranks[token]):
                left = last_tokens[start]
                next_rank = no_merge
                best_rank = no_merge
                while left >= 0:
                    if left in ranks and ranks[left] < next_rank:
                        best_rank = ranks[left]
                    left, next_rank = right_parts[left], token_ranks[left]
                if best_rank == no_merge:
                    break
                token = merged_ids[best_rank]
                start = len(last_tokens) - token_lengths[token]
            last_tokens.append(token)
            deltas.append(counts[start] + 1 - counts[-1])
            counts.append(counts[start] + 1)

    @cached_property
    def _rules(self) -> tuple[list, ...]:
        """Vocabulary lookup tables as plain lists. `pair_ranks[right][left]` is the merge rank."""
        vocabulary = self._vocabulary
        token_lengths = np.diff(to_byte_buffer(vocabulary.token_bytes)[1]).tolist()
        pair_ranks = [{} for _ in token_lengths]
        right_parts = [-1] * len(token_lengths)
        for rank, (left, right, token) in enumerate(vocabulary.merges.tolist()):
            pair_ranks[right][left], right_parts[token] = rank, right
        token_ranks = self._made_at.tolist()
        merged_ids = vocabulary.merges[:, 2].tolist()
        return (
            vocabulary.byte_ids.tolist(),
            pair_ranks,
            right_parts,
            token_ranks,
            merged_ids,
            token_lengths,
        )


def _find_resplit_prefixes(
    pretokens: PreTokenizedBatch,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of prefix tails that split differently from the full text.

    There are three cases: trailing whitespace stays in one pre-token, the first two bytes of a
    longer contraction are split apart, and a truncated special token is treated as ordinary text.
    """
    data = pretokens.data
    offsets = pretokens.offsets
    char_classes = pretokens.kinds
    starts = offsets[:-1]

    space_runs = np.flatnonzero(
        (char_classes[starts[1:] - 1] == SPACE) & (char_classes[starts[1:]] == SPACE)
    )
    space_runs = space_runs[~np.isin(starts[space_runs + 1], pretokens.text_offsets)]
    last_space = starts[space_runs + 1]
    run_ends = np.where(
        data[last_space] == ord(" "), last_space + 1, offsets[space_runs + 2]
    )
    contractions = starts[(data[starts] == ord("'")) & (np.diff(offsets) == 3)]
    contractions = contractions[char_classes[contractions + 1] == LETTER]
    spans = [(starts[space_runs], run_ends), (contractions, contractions + 2)]

    text_starts = set(pretokens.text_offsets.tolist())
    for start, end in pretokens.special_spans:
        tail_start = (
            start
            if start in text_starts
            else starts[np.searchsorted(starts, start) - 1]
        )
        ends = start + 1 + np.flatnonzero(data[start + 1 : end] & 0xC0 != 0x80)
        spans.append((np.full(len(ends), tail_start), ends))
    all_starts, all_ends = zip(*spans)
    return np.concatenate(all_starts), np.concatenate(all_ends)
