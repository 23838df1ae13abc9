"""Byte-level BPE vocabulary loading and pre-tokenization."""

from __future__ import annotations

import json
import os
import re
import sys
from dataclasses import dataclass
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Regex, pre_tokenizers

from starload.llm.batches import to_binary_array, to_byte_buffer

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

OTHER, LETTER, NUMBER, SPACE = range(4)

# English contractions that byte-level BPE treats as separate pre-tokens.
CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")


@dataclass(frozen=True)
class PreTokenizedBatch:
    """Concatenated texts split into pre-tokens, which merges cannot cross. Offsets are in bytes."""

    data: np.ndarray
    kinds: np.ndarray
    text_offsets: np.ndarray
    offsets: np.ndarray
    special_spans: list[tuple[int, int]]

    def distinct(self) -> tuple[pa.Array, pa.Array]:
        """Dictionary-encode the pre-tokens and return the distinct values and the indices."""
        encoded = to_binary_array(self.data, self.offsets).dictionary_encode()
        return encoded.dictionary, encoded.indices

    def first_of_texts(self) -> np.ndarray:
        """Return the index of each text's first pre-token, followed by the pre-token count."""
        return np.searchsorted(self.offsets, self.text_offsets)


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary.

    `merges` holds the left, right and merged token ids for each rank. `kinds` holds the character
    class of each code point.
    """

    token_bytes: pa.Array
    byte_ids: np.ndarray
    merges: np.ndarray
    special_ids: dict[bytes, int]
    kinds: np.ndarray

    def split(self, texts: pa.Array) -> PreTokenizedBatch:
        """Pre-tokenize texts into special tokens, contractions and runs of one character class.

        When whitespace is followed by other characters, its last character is split off. A space
        joins the next pre-token; any other whitespace character becomes its own pre-token.
        """
        data, text_offsets = to_byte_buffer(texts)
        char_classes = self._kind_of_bytes(data)
        special_spans = self._special_spans(data, text_offsets)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = is_boundary[np.array(special_spans, np.int64)] = (
            True
        )

        is_start = is_boundary.copy()
        is_start[1:-1] |= char_classes[1:] != char_classes[:-1]
        after_space = (
            np.flatnonzero((char_classes == SPACE) & is_start[1:] & ~is_boundary[1:])
            + 1
        )
        last_space = after_space - 1
        is_start[after_space] = data[last_space] != ord(" ")
        while (is_continuation := data[last_space] & 0xC0 == 0x80).any():
            last_space -= is_continuation
        is_start[last_space] = True

        apostrophes = np.flatnonzero((data == ord("'")) & is_start[:-1])
        for contraction in CONTRACTIONS:
            matches = apostrophes
            for offset in range(1, len(contraction)):
                matches = matches[~is_boundary[matches + offset]]
                matches = matches[data[matches + offset] == contraction[offset]]
            is_start[matches + 1], is_start[matches + len(contraction)] = False, True

        for start, end in special_spans:
            is_start[start + 1 : end] = False
        return PreTokenizedBatch(
            data, char_classes, text_offsets, np.flatnonzero(is_start), special_spans
        )

    def _kind_of_bytes(self, data: np.ndarray) -> np.ndarray:
        char_classes = self.kinds[data]
        non_ascii = np.flatnonzero(data >= 0x80)
        code_points = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        char_classes[non_ascii] = np.repeat(
            self.kinds[code_points],
            2 + (code_points >= 0x800) + (code_points >= 0x10000),
        )
        return char_classes

    def _special_spans(
        self, data: np.ndarray, text_offsets: np.ndarray
    ) -> list[tuple[int, int]]:
        if not self.special_ids:
            return []
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        pattern = re.compile(b"|".join(map(re.escape, longest_first)))
        text_spans = zip(text_offsets.tolist(), text_offsets[1:].tolist())
        return [
            match.span()
            for span in text_spans
            for match in pattern.finditer(data.data, *span)
        ]


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a byte-level BPE vocabulary from a `tokenizers` file, by default in `$TOKENIZER_DIR`.

    The vocabulary is serialized with the tasks, so executors do not need a copy of the file.
    Raises `ValueError` for any other type of tokenizer.
    """
    file = (
        Path(path)
        if path
        else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    )
    spec = json.loads(file.read_text(encoding="utf-8"))
    if not _is_plain_byte_bpe(spec):
        raise ValueError(f"{file} is not a plain byte-level BPE tokenizer")

    ids = spec["model"]["vocab"]
    symbols = _byte_symbols()
    symbol_to_byte = {ord(symbol): byte for byte, symbol in enumerate(symbols)}
    special_ids = {
        added["content"].encode(): added["id"] for added in spec["added_tokens"]
    }
    id_to_bytes = {
        token: text.translate(symbol_to_byte).encode("latin-1")
        for text, token in ids.items()
    }
    id_to_bytes |= {token: text for text, token in special_ids.items()}
    pairs = [
        pair.split(" ") if isinstance(pair, str) else pair
        for pair in spec["model"]["merges"]
    ]
    merges = [(ids[left], ids[right], ids[left + right]) for left, right in pairs]
    return Vocabulary(
        token_bytes=pa.array(
            [id_to_bytes.get(token, b"") for token in range(max(id_to_bytes) + 1)]
        ),
        byte_ids=np.array([ids[symbol] for symbol in symbols], np.int32),
        merges=np.array(merges, np.int32).reshape(-1, 3),
        special_ids=special_ids,
        kinds=_build_character_classes(),
    )


def _is_plain_byte_bpe(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    return (
        model.get("type", "BPE") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not spec.get("normalizer")
        and not any(model.get(option) for option in unsupported_options)
        and not any(
            added.get(flag)
            for added in spec["added_tokens"]
            for flag in unsupported_flags
        )
    )


def _byte_symbols() -> list[str]:
    """Return the byte-to-Unicode mapping used in tokenizer files.

    Visible characters map to themselves, and all other bytes to code points from U+0100 onwards.
    """
    remapped = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
    ]
    return [
        chr(256 + remapped.index(byte) if byte in remapped else byte)
        for byte in range(256)
    ]


@cache
def _build_character_classes() -> np.ndarray:
    """Classify every code point using the Unicode version of the `tokenizers` library."""
    # There are no letters, numbers or whitespace beyond the first four Unicode planes.
    characters = "".join(map(chr, range(0x40000))).encode(errors="replace").decode()
    char_classes = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    for char_class, exclude_pattern in (
        (LETTER, r"\P{L}+"),
        (NUMBER, r"\P{N}+"),
        (SPACE, r"\S+"),
    ):
        runs = pre_tokenizers.Split(Regex(exclude_pattern), "removed").pre_tokenize_str(
            characters
        )
        for _, (start, end) in runs:
            char_classes[start:end] = char_class
    return char_classes
