"""Word splitting and shingling for Arrow arrays of texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from starload.llm.batches import offsets_of, concat_ranges

# Standard bit-mixing multiplier: the odd number nearest to 2 ** 64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words: `codes` index into `distinct`, and `offsets` delimit the texts."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def shingle_hashes(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a 64-bit hash of each shingle, stable across tasks, and the per-text offsets."""
        word_bytes = self.distinct.cast(pa.large_binary()).to_pylist()
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )
        words, starts, offsets = self._spaced(word_hashes[self.codes], size)
        hashes = np.zeros(len(words) - size + 1, np.uint64)
        for position in range(size):
            hashes = (
                hashes ^ words[position : position + len(hashes)]
            ) * _HASH_MULTIPLIER
            hashes ^= hashes >> np.uint64(29)
        return hashes[starts], offsets

    def shingle_codes(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a collision-free integer code for each shingle, and the per-text offsets."""
        words, starts, offsets = self._spaced(self.codes.astype(np.int64) + 1, size)
        codes, width = words, 1
        while width < size:
            shift = min(width, size - width)
            codes = pd.factorize(codes[:-shift] << 32 | codes[shift:])[0]
            width = width + shift
        return codes[starts], offsets

    def _spaced(
        self, words: np.ndarray, size: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pad `words` with `size` zeros after each text.

        Returns the padded array, the shingle start positions and the per-text shingle offsets.
        A text with fewer than `size` words, including an empty one, yields a single shingle.
        """
        word_counts = np.diff(self.offsets)
        text_starts = offsets_of(word_counts + size)
        shingle_counts = np.maximum(word_counts - size + 1, 1)
        padded = np.zeros(text_starts[-1], words.dtype)
        padded[concat_ranges(text_starts[:-1], word_counts)] = words
        return (
            padded,
            concat_ranges(text_starts[:-1], shingle_counts),
            offsets_of(shingle_counts),
        )


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts on whitespace, keeping punctuation as part of the words."""
    word_lists = pc.utf8_split_whitespace(texts)
    encoded = pc.list_flatten(word_lists).dictionary_encode()
    codes = np.asarray(encoded.indices)
    offsets = offsets_of(np.asarray(pc.list_value_length(word_lists)))
    non_empty = codes != encoded.dictionary.index("").as_py()
    return EncodedWords(
        encoded.dictionary, codes[non_empty], offsets_of(non_empty)[offsets]
    )
