from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, sequence

from starload.llm.jobs import packed_documents
from starload.llm.packing import BestFitPacker, build_packed_sequences
from tests.llm.corpora import sample_texts, with_conflicting_columns


def make_token_counts_df(spark, rows):
    schema = "doc_id long, source string, cluster long, n_tokens long"
    return with_conflicting_columns(spark.createDataFrame(rows, schema))


def make_random_rows(num_rows: int, max_tokens: int) -> list[tuple]:
    rng = random.Random(num_rows)
    sources = ["hot"] * 4 + [*"abcdefg", None]
    return [
        (
            doc_id,
            rng.choice(sources),
            rng.choice([0, doc_id, doc_id % 9, None]),
            rng.randint(0, max_tokens),
        )
        for doc_id in range(num_rows)
    ]


def group_by_bin(placements) -> list[list]:
    bins = defaultdict(list)
    for chunk in sorted(
        placements, key=lambda row: (row.bin_id, row.bin_offset, row.n_tokens)
    ):
        bins[chunk.bin_id].append(chunk)
    return list(bins.values())


def assert_valid_packing(placements, packer: BestFitPacker) -> None:
    for chunks in group_by_bin(placements):
        end_offsets = [chunk.bin_offset + chunk.n_tokens for chunk in chunks]
        assert [chunk.bin_offset for chunk in chunks] == [0, *end_offsets[:-1]]
        assert end_offsets[-1] <= packer.capacity
        for column, limit in (("source", packer.per_source), ("cluster", 1)):
            counts = Counter(
                chunk[column] for chunk in chunks if chunk[column] is not None
            )
            assert max(counts.values(), default=0) <= limit


@pytest.mark.parametrize("per_source", [1, 2])
def test_assigns_each_chunk_to_best_fit_compatible_bin(spark, per_source):
    rows = make_random_rows(400, 100)
    expected_bins = []
    for row in sorted(
        rows, key=lambda row: (row[1] != "hot" and row[2] != 0, -row[3], row[0])
    ):
        _, source, cluster, size = row
        compatible_bins = [
            chunks
            for chunks in expected_bins
            if sum(chunk[3] for chunk in chunks) + size <= 100
            and (
                source is None
                or sum(chunk[1] == source for chunk in chunks) < per_source
            )
            and (cluster is None or all(chunk[2] != cluster for chunk in chunks))
        ]
        if compatible_bins:
            max(
                compatible_bins, key=lambda chunks: sum(chunk[3] for chunk in chunks)
            ).append(row)
        else:
            expected_bins.append([row])
    actual_bins = group_by_bin(
        BestFitPacker(100, per_source).pack(make_token_counts_df(spark, rows)).collect()
    )
    assert [{chunk.doc_id for chunk in chunks} for chunks in actual_bins] == [
        {row[0] for row in chunks} for chunks in expected_bins
    ]


def test_packs_all_tokens_of_edge_case_rows_regardless_of_order(spark):
    rows = make_random_rows(300, 350) + [(7, "a", None, 30)] * 150
    rows += [(None, None, None, None), (900, "a", 1, -4), (901, "a", 1, 10_050)]
    packer = BestFitPacker(100, shard_pieces=64)
    placements = packer.pack(make_token_counts_df(spark, rows)).collect()
    assert_valid_packing(placements, packer)
    assert Counter(
        (row.doc_id, row.token_start, row.n_tokens) for row in placements
    ) == Counter(
        (doc_id, start, min(max(size or 0, 0) - start, 100))
        for doc_id, _, _, size in rows
        for start in range(0, max(size or 0, 1), 100)
    )
    assert (
        max(Counter(row.bin_id >> 32 for row in placements).values())
        < 2 * packer.shard_pieces
    )
    assert Counter(
        packer.pack(make_token_counts_df(spark, rows[::-1])).collect()
    ) == Counter(placements)


def test_packs_efficiently_with_skewed_source(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, f"s{doc_id % 3 and doc_id % 40}", None, rng.randint(1, 900))
        for doc_id in range(3000)
    ]
    bins = group_by_bin(
        BestFitPacker(1000).pack(make_token_counts_df(spark, rows)).collect()
    )
    assert sum(row[3] for row in rows) / (1000 * len(bins)) > 0.98


def test_packed_sequences_concatenate_chunk_tokens(spark):
    docs = make_token_counts_df(
        spark, [(1, "a", None, 6), (2, "b", None, 2), (3, "a", None, 1)]
    )
    token_ids = sequence(col("doc_id") * 10, col("doc_id") * 10 + col("n_tokens") - 1)
    bins = build_packed_sequences(
        BestFitPacker(4).pack(docs), docs.withColumn("ids", token_ids)
    ).collect()
    assert [(row.ids, row.lengths) for row in sorted(bins)] == [
        ([10, 11, 12, 13], [4]),
        ([14, 15, 20, 21], [2, 2]),
        ([30], [1]),
    ]


def test_empty_input_returns_no_bins(spark):
    assert BestFitPacker().pack(make_token_counts_df(spark, [])).count() == 0


def test_job_packs_all_sample_tokens_efficiently(spark, sample_dir, tokenizer):
    placements = packed_documents(spark, sample_dir).collect()
    token_counts = Counter()
    assert_valid_packing(placements, BestFitPacker())
    for chunk in placements:
        token_counts[chunk.doc_id] += chunk.n_tokens
    assert token_counts == {
        doc_id: len(tokenizer.encode(text))
        for doc_id, text in sample_texts(sample_dir).items()
    }
    assert (
        token_counts.total()
        / (len(group_by_bin(placements)) * BestFitPacker().capacity)
        > 0.98
    )
