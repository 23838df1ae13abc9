from __future__ import annotations

import hashlib
import os
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, explode, lit, sequence

from starload.llm.bpe import BpeCodec, decode, encode
from starload.llm.jobs import token_counts, token_round_trip
from starload.llm.token_counts import (
    PrefixCounter,
    count_tokens,
    max_prefix_length,
    count_prefix_tokens,
    tokens_in_prefix,
)
from starload.llm.vocabulary import load_vocabulary
from tests.llm.corpora import documents, sample_texts

TEXT_FRAGMENTS = (
    "a",
    "aa",
    "the",
    "r",
    "e",
    "l",
    "é",
    "漢",
    "😀",
    "՘",
    "1",
    "23",
    "²",
    "!",
    "=",
    "-",
    "\x00",
    " ",
    "  ",
    "\n",
    "\t",
    "\x1c",
    "\x85",
    "\xa0",
    " ",
    "'",
    "'s",
    "'S",
    "'re",
    "'ll",
    "<|endoftext|>",
    "<|",
)
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=2), max_size=12).map(
        "".join
    ),
    max_size=40,
)
EDGE_CASE_TEXTS = [
    None,
    "",
    "same",
    "same",
    "they're  here<|endoftext|>\n\nOK",
    "a" * 50_000,
    "one two " * 200_000,
]


@pytest.fixture(scope="module")
def ids_of(tokenizer):
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def codec(vocabulary) -> BpeCodec:
    return BpeCodec(vocabulary)


@pytest.fixture(scope="module")
def counter(vocabulary) -> PrefixCounter:
    return PrefixCounter(vocabulary)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@settings(deadline=None)
@given(texts=TEXTS)
def test_encode_matches_reference_tokenizer_and_round_trips(codec, ids_of, texts):
    encoded = codec.encode(pa.array(texts, pa.string()))
    assert encoded.to_pylist() == [ids_of(text) for text in texts]
    assert codec.count(pa.array(texts, pa.string())).tolist() == [
        len(ids) for ids in encoded
    ]
    assert codec.decode(encoded).to_pylist() == texts


@settings(deadline=None)
@given(ids=st.lists(st.integers(0, 300) | st.integers(50_000, 50_300)))
def test_decode_matches_reference_tokenizer_for_arbitrary_ids(codec, tokenizer, ids):
    decoded = codec.decode(pa.array([ids], pa.list_(pa.int32())))
    assert decoded.to_pylist() == [tokenizer.decode(ids, skip_special_tokens=False)]


def test_equal_rank_pairs_merge_left_to_right_batched_and_unbatched(codec, ids_of):
    texts = [char * size for char in "aeos=-.0" for size in range(1, 70)]
    assert codec.encode(pa.array(texts)).to_pylist() == [ids_of(text) for text in texts]
    assert all(
        codec.encode(pa.array([text]))[0].as_py() == ids_of(text) for text in texts
    )


@settings(deadline=None)
@given(texts=TEXTS)
def test_prefix_counts_match_encoding_each_prefix(counter, ids_of, texts):
    counts, offsets = counter.tables(pa.array(texts, pa.string()))
    for text, start, end in zip(texts, offsets, offsets[1:]):
        assert counts[start:end].tolist() == [
            len(ids_of(text[: n + 1])) for n in range(len(text))
        ]


def test_edge_case_rows_round_trip(spark, vocabulary, ids_of):
    doc_ids = [1, 2, 3, 3, None, 5, 6]
    encoded = encode(documents(spark, EDGE_CASE_TEXTS, doc_ids), vocabulary)
    decoded = decode(encoded, vocabulary, ["doc_id", "ids"]).collect()
    assert Counter(
        (row.doc_id, tuple(row.ids), row.text) for row in decoded
    ) == Counter(
        (doc_id, tuple(ids_of(text)), text or "")
        for doc_id, text in zip(doc_ids, EDGE_CASE_TEXTS)
    )


def test_decode_skips_null_and_unknown_ids(spark, vocabulary):
    df = spark.createDataFrame(
        [(1, None), (2, [64, None, -5, 10**6, 65])], "doc_id long, ids array<long>"
    )
    assert sorted(map(tuple, decode(df, vocabulary).collect())) == [(1, ""), (2, "ab")]


def test_edge_case_rows_are_counted_without_truncation(spark, vocabulary, ids_of):
    for row in count_tokens(
        documents(spark, EDGE_CASE_TEXTS), vocabulary, budget=7
    ).collect():
        text = EDGE_CASE_TEXTS[row.doc_id] or ""
        assert (row.n_bytes, row.n_tokens) == (len(text.encode()), len(ids_of(text)))
        assert row.over_limit == (row.n_tokens > 7) == (row.fit_chars < len(text))
        assert len(ids_of(text[: row.fit_chars])) == row.fit_tokens <= 7


def test_prefix_table_supports_token_budget_queries(spark, vocabulary, ids_of):
    texts = ["Unbelievably, they're  tokenizing 漢字 again.", ""]
    limit_col = col("asked")
    result_df = (
        count_prefix_tokens(documents(spark, texts), vocabulary)
        .withColumn("asked", explode(sequence(lit(0), lit(50))))
        .withColumn("tokens", tokens_in_prefix(col("prefix_tokens"), limit_col))
        .withColumn("fits", max_prefix_length(col("prefix_tokens"), limit_col))
    )
    for row in result_df.collect():
        text = texts[row.doc_id]
        assert row.tokens == len(ids_of(text[: row.asked]))
        assert row.fits == max(
            n for n in range(len(text) + 1) if len(ids_of(text[:n])) <= row.asked
        )


def test_empty_input_produces_empty_output(spark, vocabulary):
    docs = documents(spark, [])
    assert decode(encode(docs, vocabulary), vocabulary).count() == 0
    assert count_tokens(docs, vocabulary, budget=1).count() == 0


def test_rejects_non_byte_level_tokenizer(tokenizer_dir):
    with pytest.raises(ValueError, match="byte-level"):
        load_vocabulary(os.path.join(tokenizer_dir, "word_bpe_49k.json"))


def test_jobs_match_reference_tokenizer_on_sample_data(spark, sample_dir, ids_of):
    expected = [
        (doc_id, text, ids_of(text))
        for doc_id, text in sorted(sample_texts(sample_dir).items())
    ]
    assert sorted(map(tuple, token_round_trip(spark, sample_dir).collect())) == [
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text))
        for doc_id, text, ids in expected
    ]
    assert sorted(row[:4] for row in token_counts(spark, sample_dir).collect()) == [
        (doc_id, len(text.encode()), len(ids), len(ids) > 1024)
        for doc_id, text, ids in expected
    ]
