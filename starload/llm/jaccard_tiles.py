"""Executor-side steps of the Jaccard join: compute signatures, prune candidates, verify pairs."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from starload.llm.batches import (
    group_offsets,
    to_list_array,
    lists_to_matrix,
    columns_to_numpy,
    chunk_ranges_by_size,
    concat_ranges,
    run_offsets,
    align_batches_to_groups,
)
from starload.llm.minhash import MinHash
from starload.llm.words import split_words

BUCKET_KEY = ["band", "bucket"]
TILE_KEY = [*BUCKET_KEY, "low_block", "high_block"]

_PAIRS_PER_CHUNK = 1 << 18
_SHINGLES_PER_CHUNK = 4096


@dataclass(frozen=True)
class TileMatcher:
    """Finds similar pairs in batches with one row per (tile, node), sorted by tile and `block`."""

    minhash: MinHash
    shingle_words: int

    def sign(self, texts: pa.Array) -> list:
        """Compute each text's word digest, shingle count and MinHash signature."""
        words = split_words(pc.utf8_lower(texts))
        shingles, offsets = words.shingle_hashes(self.shingle_words)
        digests = [
            xxhash.xxh3_128_digest(hashes)
            for hashes in np.split(shingles, offsets[1:-1])
        ]
        signatures = self.minhash.signatures(shingles, offsets)
        return [
            pa.array(digests, pa.binary()),
            np.diff(offsets),
            to_list_array(
                signatures.ravel(), np.arange(len(texts) + 1) * self.minhash.bands
            ),
        ]

    def _candidates(
        self, batch: pa.RecordBatch
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the row index pairs that pass pruning, in order, in chunks of whole tiles."""
        band, low_block, high_block, block = columns_to_numpy(
            batch, "band", "low_block", "high_block", "block"
        )
        signatures = lists_to_matrix(batch["signature"])
        tile_offsets = group_offsets(batch, TILE_KEY)
        block_offsets = group_offsets(batch, [*TILE_KEY, "block"])
        tile_ends = np.repeat(tile_offsets[1:], np.diff(tile_offsets))
        block_ends = np.repeat(block_offsets[1:], np.diff(block_offsets))
        right_starts = np.where(
            low_block == high_block, np.arange(len(block)) + 1, block_ends
        )
        pair_counts = tile_ends - right_starts
        for start_tile, end_tile in chunk_ranges_by_size(
            np.add.reduceat(pair_counts, tile_offsets[:-1]), _PAIRS_PER_CHUNK
        ):
            start = tile_offsets[start_tile]
            chunk = slice(tile_offsets[start_tile], tile_offsets[end_tile])
            left = np.repeat(
                np.arange(tile_offsets[end_tile] - start), pair_counts[chunk]
            )
            right = concat_ranges(right_starts[chunk] - start, pair_counts[chunk])
            left, right = self.minhash.survivors(
                signatures[chunk], left, right, band[chunk]
            )
            yield left + start, right + start

    def prune(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Keep rows that still have a candidate pair in their tile, and drop `signature`."""
        for batch in align_batches_to_groups(batches, TILE_KEY):
            has_candidate = np.zeros(batch.num_rows, bool)
            for left, right in self._candidates(batch):
                has_candidate[left] = has_candidate[right] = True
            yield batch.drop_columns("signature").filter(has_candidate)

    def _links(
        self, batch: pa.RecordBatch
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each tile's row index pairs that meet the threshold, with their exact similarity."""
        tile_offsets = group_offsets(batch, TILE_KEY)
        for left_rows, right_rows in self._candidates(batch):
            pair_tiles = np.searchsorted(tile_offsets, left_rows, side="right") - 1
            for pair_start, pair_end in pairwise(run_offsets(pair_tiles)):
                start = tile_offsets[pair_tiles[pair_start]]
                end = tile_offsets[pair_tiles[pair_start] + 1]
                sizes, overlaps = _count_shingle_overlaps(
                    batch["text"][start:end], self.shingle_words
                )
                left = left_rows[pair_start:pair_end] - start
                right = right_rows[pair_start:pair_end] - start
                jaccard = overlaps[left, right] / (
                    sizes[left] + sizes[right] - overlaps[left, right]
                )
                is_match = jaccard >= self.minhash.threshold
                yield left[is_match] + start, right[is_match] + start, jaccard[is_match]

    def list_links(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit one row per link, with its two nodes and their Jaccard similarity."""
        for batch in align_batches_to_groups(batches, TILE_KEY):
            (node,) = columns_to_numpy(batch, "node")
            for left, right, jaccard in self._links(batch):
                yield pa.record_batch(
                    {"node": node[left], "other": node[right], "jaccard": jaccard}
                )

    def sum_links(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit, per tile and linked node, the linked row count and smallest reachable node ID."""
        for batch in align_batches_to_groups(batches, TILE_KEY):
            node, copies = columns_to_numpy(batch, "node", "copies")
            parent = node.copy()
            link_counts = np.zeros(len(node), np.int64)
            for left, right, _ in self._links(batch):
                src = np.concatenate([left, right])
                dst = np.concatenate([right, left])
                np.add.at(link_counts, src, copies[dst])
                while (parent[left] != parent[right]).any():
                    np.minimum.at(parent, src, parent[dst])
            summary = pa.record_batch(
                {"node": node, "parent": parent, "links": link_counts}
            )
            yield summary.filter(link_counts > 0)


def _count_shingle_overlaps(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle count and the pairwise intersection sizes."""
    codes, offsets = split_words(pc.utf8_lower(texts)).shingle_codes(shingle_words)
    postings = np.sort(
        codes * len(texts) + np.repeat(np.arange(len(texts)), np.diff(offsets))
    )
    shingle_ids, text_ids = np.divmod(postings[run_offsets(postings)[:-1]], len(texts))
    sizes = np.bincount(text_ids)
    doc_freqs = np.diff(run_offsets(shingle_ids))

    # Only shingles that occur in multiple texts need a column in the incidence matrix.
    text_ids = text_ids[np.repeat(doc_freqs > 1, doc_freqs)]
    doc_freqs = doc_freqs[doc_freqs > 1]
    chunk_ids, columns = np.divmod(
        np.repeat(np.arange(len(doc_freqs)), doc_freqs), _SHINGLES_PER_CHUNK
    )
    overlaps = np.zeros((len(texts), len(texts)))
    for start, end in pairwise(run_offsets(chunk_ids)):
        incidence = np.zeros((len(texts), columns[end - 1] + 1), np.float32)
        incidence[text_ids[start:end], columns[start:end]] = 1
        overlaps += incidence @ incidence.T
    return sizes, overlaps
