from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from starload.llm import exact_dedup
from starload.llm.exact_dedup import deduplicate_exact, find_exact_duplicates
from starload.llm.jobs import exact_copies
from starload.plain_sql import load_statement
from tests.comparing import assert_same_rows, run_sql
from tests.llm.corpora import documents


def brute_force(ids: list[int | None], texts: list[str | None], pick) -> Counter:
    normalized = [(text or "").encode().lower() for text in texts]
    rows = []
    for doc_id, text in zip(ids, normalized):
        group = [
            other_id
            for other_id, other_text in zip(ids, normalized)
            if other_text == text
        ]
        keep_id = pick(
            (other_id for other_id in group if other_id is not None), default=None
        )
        rows.append(
            (
                doc_id,
                keep_id,
                len(group),
                doc_id == keep_id,
                hashlib.sha256(text).hexdigest(),
            )
        )
    return Counter(rows)


@pytest.mark.parametrize(
    "keep, pick, fan_in, run_entries",
    [("smallest", min, 2, 40), ("largest", max, 3, 500_000)],
)
def test_duplicate_groups_are_independent_of_merge_tree_shape(
    spark, keep, pick, fan_in, run_entries
):
    rng = random.Random(1)
    texts = [
        rng.choice(["hot", f"Text {rng.randrange(400)}", f"text {n}"])
        for n in range(900)
    ]
    texts += [
        None,
        "",
        "É",
        "é",
        "a\x00",
        "a",
        "x" * 3_000_000,
        "X" * 3_000_000,
        "n",
        "n",
        "hot",
    ]
    ids = [
        *range(-450, 450),
        1,
        None,
        2**63 - 1,
        5,
        5,
        5,
        -(2**63),
        None,
        None,
        None,
        449,
    ]
    result_df = find_exact_duplicates(
        documents(spark, texts, ids), keep, fan_in, run_entries
    )
    assert Counter(map(tuple, result_df.collect())) == brute_force(ids, texts, pick)


def test_hash_collision_does_not_merge_different_texts():
    # Simulate a collision: the keys share a digest but have different verification bytes.
    entries = np.ones(3, exact_dedup._ENTRY_DTYPE)
    entries["key"] = [b"d" * 32 + check_byte * 16 for check_byte in (b"1", b"2", b"1")]
    entries["id"] = [7, 3, 5]
    assert exact_dedup._merge(entries)[["id", "rows"]].tolist() == [(5, 2), (3, 1)]


def test_keeps_exactly_one_row_per_duplicate_group(spark):
    docs = documents(
        spark, ["a", "a", "A", "b", None, "", "c"], [2, 2, 2, 2, 3, 4, None]
    )
    deduped_df = deduplicate_exact(docs, keep="largest")
    assert deduped_df.columns == docs.columns
    actual = Counter((row.doc_id, row.text.lower()) for row in deduped_df.collect())
    assert actual == Counter([(2, "a"), (2, "b"), (4, ""), (None, "c")])


def test_empty_input_returns_no_groups(spark):
    assert find_exact_duplicates(documents(spark, [])).count() == 0


def test_job_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        exact_copies(spark, sample_dir),
        run_sql(load_statement("exact_copies"), sample_dir),
    )
