"""Document-level text quality features for any language with whitespace-delimited words."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starload.llm.batches import offsets_of, run_offsets
from starload.llm.words import split_words

# Each pattern defines a feature: the fraction of a text's words that match it.
WORD_PATTERNS = {
    "plain": r"^\pL+[.,]?$",
    "capitalised": r"^\p{Lu}\p{Ll}",
    "shouted": r"^\p{Lu}{2}\P{Ll}*$",
    "short": r"^\pL{1,3}$",
    "sentence_end": r"\pL[.?!]$",
    "comma": r"\pL,$",
    "with_digit": r"\pN",
    "only_symbols": r"^[^\pL\pN]+$",
    "trailing_symbols": r"[^\pL\pN]{2}$",
}

FEATURES = (
    *WORD_PATTERNS,
    "same_as_last_word",
    "repeated_words",
    "commonest_word",
    "line_breaks",
    "word_length",
    "length",
)

# Smoothing term added to each ratio's word-count denominator, so short texts give weaker signals.
_DAMPING = 10


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of `FEATURES` per text. Values are 0 for empty text and rarely exceed 1."""
    words = split_words(texts)
    codes = words.codes
    word_counts = np.diff(words.offsets)
    text_indices = np.repeat(np.arange(len(texts)), word_counts)

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.diff(offsets_of(values)[words.offsets])

    pattern_counts = [
        sum_per_text(
            np.asarray(pc.match_substring_regex(words.distinct, pattern))[codes]
        )
        for pattern in WORD_PATTERNS.values()
    ]
    text_word_keys = text_indices << 32 | codes
    adjacent_repeats = sum_per_text(np.diff(text_word_keys, prepend=-1) == 0)
    text_word_keys.sort()
    runs = run_offsets(text_word_keys)
    max_repeats = np.zeros(len(texts), np.int64)
    np.maximum.at(max_repeats, text_word_keys[runs[:-1]] >> 32, np.diff(runs) - 1)
    total_repeats = sum_per_text(np.diff(text_word_keys, prepend=-1) == 0)
    line_breaks = np.minimum(pc.count_substring(texts, "\n"), word_counts)
    char_counts = sum_per_text(np.asarray(pc.utf8_length(words.distinct))[codes])

    ratios = np.array(
        [*pattern_counts, adjacent_repeats, total_repeats, max_repeats, line_breaks]
    ) / (word_counts + _DAMPING)
    return np.column_stack(
        [
            *ratios,
            np.log1p(char_counts / (word_counts + 1)) / 10,
            np.log1p(word_counts) / 10,
        ]
    )
