from __future__ import annotations

import hashlib
import random
from collections import Counter
from itertools import groupby

import pyarrow as pa
import pytest

from starload.llm import repeated_passages, suffix_array
from starload.llm.anchors import Winnowing
from starload.llm.frames import workspace
from starload.llm.jobs import repeated_passage_report
from starload.llm.repeated_passages import RepeatedPassageFinder
from starload.llm.suffix_array import map_suffix_array
from tests.llm.corpora import documents, random_words, sample_texts


def brute_force_deduplicate(
    texts: list[str | None], window: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Return each text's duplicate spans and remaining bytes by counting every byte window."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[start : start + window]
        for data in encoded
        for start in range(len(data) - window + 1)
    )
    results = []
    for data in encoded:
        dup_mask, span_end = [], 0
        for start in range(len(data)):
            if counts.get(data[start : start + window], 0) > 1:
                span_end = start + window
            dup_mask.append(start < span_end)
        runs = [
            list(run)
            for is_dup, run in groupby(range(len(data)), dup_mask.__getitem__)
            if is_dup
        ]
        kept_bytes = bytes(byte for byte, is_dup in zip(data, dup_mask) if not is_dup)
        results.append(([(run[0], run[-1] + 1) for run in runs], kept_bytes))
    return results


def assert_matches_brute_force(
    spark, texts: list[str | None], finder: RepeatedPassageFinder
) -> None:
    rows = sorted(finder.find(documents(spark, texts)).collect())
    actual = [([tuple(span) for span in row.spans], bytes(row.kept)) for row in rows]
    assert actual == brute_force_deduplicate(texts, finder.window)


def make_overlapping_texts(seed: int, window: int) -> list[str | None]:
    """Build texts from random words and overlapping substrings of shared passages and patterns."""
    rng = random.Random(seed)
    passages = [" ".join(random_words(rng, window)) for _ in range(3)] + [
        "ab" * 3 * window,
        "é" * window,
    ]

    def make_fragment() -> str:
        if rng.random() < 0.4:
            return " ".join(random_words(rng, rng.randint(0, 8)))
        passage = rng.choice(passages)
        start = rng.randrange(len(passage))
        return passage[start : start + rng.randint(window // 2, 3 * window // 2)]

    texts = [
        "".join(make_fragment() for _ in range(rng.randint(0, 5))) for _ in range(60)
    ]
    return [*texts, texts[3], texts[3], None, "", "\x00" * (window + 1)]


@pytest.mark.parametrize("window, depth", [(400, 9), (31, 3), (8, 20)])
def test_spans_match_brute_force(spark, window, depth):
    assert_matches_brute_force(
        spark,
        make_overlapping_texts(window, window),
        RepeatedPassageFinder(window, depth),
    )


def test_frequent_ngrams_and_small_slices_do_not_affect_results(
    spark, large_tables, monkeypatch
):
    monkeypatch.setattr(repeated_passages, "_GROUP_LIMITS", (3, 3))
    monkeypatch.setattr(suffix_array, "SLICE_ROWS", 10)
    monkeypatch.setattr(suffix_array, "FAN_OUT", 8)
    assert_matches_brute_force(
        spark, make_overlapping_texts(5, 50), RepeatedPassageFinder(50)
    )


def test_repeat_must_span_full_window_within_one_document(spark):
    rng = random.Random(1)
    full, short, to_split = (
        "".join(rng.choices("abcdefgh", k=size)) for size in (400, 399, 600)
    )
    texts = [
        f"1{full}2",
        f"3{full}",
        f"4{short}5",
        f"6{short}7",
        to_split,
        to_split[:300],
        to_split[300:],
    ]
    assert_matches_brute_force(
        spark, [*texts, "x" * 400, "y" * 401, "z" * 500_000], RepeatedPassageFinder()
    )


def test_match_shorter_than_window_does_not_extend_overlapping_span(spark):
    rng, texts = random.Random(7), []
    for _ in range(300):
        passage, prefix, suffix = (rng.randbytes(400).hex() for _ in range(3))
        texts += [passage, passage[:600], f"{prefix}<{passage[280:679]}>{suffix}"]
    rows = sorted(RepeatedPassageFinder().find(documents(spark, texts)).collect())
    spans = [[tuple(span) for span in row.spans] for row in rows]
    assert spans == [[(0, 600)], [(0, 600)], []] * 300


def test_remove_handles_long_texts_with_many_repeats(spark):
    rng = random.Random(4)
    passages = [rng.randbytes(200).hex() for _ in range(12_000)]
    deduped_df = RepeatedPassageFinder().remove(
        documents(spark, ["<".join(passages), ">".join(passages)])
    )
    assert sorted(row.text for row in deduped_df.collect()) == [
        "<" * 11_999,
        ">" * 11_999,
    ]


def test_remove_preserves_columns_and_utf8_boundaries(spark):
    shared = " ".join(random_words(random.Random(2), 20))
    # In UTF-8, "ä" and "Ĥ" share their last byte, and "é" and "è" share their first byte.
    texts = [
        f"one ä{shared}é two",
        f"three Ĥ{shared}è four",
        shared,
        None,
        "",
        "short",
        "short",
    ]
    docs = documents(spark, texts, [1, None, 3, 4, 5, 6, 6])
    deduped_df = RepeatedPassageFinder(40).remove(docs)
    assert deduped_df.columns == docs.columns
    assert Counter((row.doc_id, row.text) for row in deduped_df.collect()) == Counter(
        [
            (1, "one  two"),
            (None, "three  four"),
            (4, None),
            (5, ""),
            (6, "short"),
            (6, "short"),
        ]
    )


def test_empty_table_has_no_repeats(spark):
    assert RepeatedPassageFinder().find(documents(spark, [])).count() == 0


def test_long_periodic_text_produces_few_anchors():
    anchors, spans = Winnowing(400).parse(pa.array([b"abc" * 100_000]))
    assert len(anchors[0]) < 5
    assert sum(span["end"] - span["start"] for span in spans[0].as_py()) > 299_990


def collect_suffix_array(
    spark, strings: list[list[int]], depth: int
) -> list[tuple[int, list[int]]]:
    """Return each suffix's slice ID and first `depth` symbols, in suffix array order."""
    rows = [
        (string_id, *item)
        for string_id, string in enumerate(strings)
        for item in enumerate(string)
    ]
    symbols = spark.createDataFrame(rows, "string long, place int, symbol long")
    with workspace(spark) as store:
        ranked = map_suffix_array(
            symbols,
            depth,
            lambda suffixes: suffixes.select(["rank", "slice", "string", "place"]),
            "rank long, slice long, string long, place int",
            store,
        ).collect()
    return [
        (row.slice, strings[row.string][row.place :][:depth]) for row in sorted(ranked)
    ]


def all_suffixes(strings: list[list[int]], depth: int) -> list[list[int]]:
    return [
        string[start:][:depth] for string in strings for start in range(len(string))
    ]


def test_suffix_array_matches_naive_sort(spark):
    rng = random.Random(3)
    strings = [rng.choices([1, 2], k=rng.randint(1, 25)) for _ in range(40)] + [
        [1] * 25
    ] * 2
    actual = [suffix for _, suffix in collect_suffix_array(spark, strings, 25)]
    assert actual == sorted(all_suffixes(strings, 25))


def test_multi_round_partitioning_bounds_sample_and_slice_sizes(spark, monkeypatch):
    monkeypatch.setattr(suffix_array, "SLICE_ROWS", 300)
    monkeypatch.setattr(suffix_array, "FAN_OUT", 4)
    sample_sizes = []
    original_partition = suffix_array._deal

    def spy_partition(suffixes, sample, num_partitions):
        sample_sizes.append(sample.count())
        return original_partition(suffixes, sample, num_partitions)

    monkeypatch.setattr(suffix_array, "_deal", spy_partition)
    rng = random.Random(6)
    strings = [rng.choices(range(1, 9), k=100) for _ in range(100)] + [[5] * 100] * 50
    slice_ids, actual = zip(*collect_suffix_array(spark, strings, 3))
    assert list(actual) == sorted(all_suffixes(strings, 3))
    assert max(sample_sizes) < 130
    assert max(Counter(slice_ids).values()) < 900


def test_report_matches_brute_force_on_sample_data(spark, small_dir):
    texts = sample_texts(small_dir)
    expected = [
        (
            doc_id,
            size := len(text.encode()),
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for (doc_id, text), (spans, kept_bytes) in zip(
            texts.items(), brute_force_deduplicate(list(texts.values()), 400)
        )
    ]
    actual = repeated_passage_report(spark, small_dir).collect()
    assert sorted(map(tuple, actual)) == sorted(expected)
