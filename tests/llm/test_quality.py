from __future__ import annotations

import random
import zlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starload.llm.jobs import quality_scores
from starload.llm.quality import fit_weights, preferences_from_labels, rank_documents
from starload.llm.quality_features import extract_text_features
from tests.llm.corpora import documents, random_words


def make_noisy_text(seed: int, noise_ratio: float) -> str:
    """Generate random text with the given fraction of its words corrupted."""
    words = random_words(random.Random(seed), 200)
    return " ".join(
        f"{word}$$$" if i < noise_ratio * 200 else word for i, word in enumerate(words)
    )


@pytest.fixture(scope="module")
def graded(spark):
    """Return 100 documents of decreasing quality and weights fitted on those with even IDs."""
    docs = documents(
        spark, [make_noisy_text(doc_id, doc_id / 100) for doc_id in range(100)]
    )
    pairs = [(doc_id, doc_id + step) for doc_id in range(0, 80, 2) for step in (4, 18)]
    pairs += [(None, 1), (1, 999)]
    return docs, fit_weights(
        docs, spark.createDataFrame(pairs, "winner_id long, loser_id long")
    )


def test_ranking_generalizes_to_unseen_documents(graded):
    scores = {
        row.doc_id: row.score for row in rank_documents(*graded).scores(0.5).collect()
    }
    assert all(
        1 >= scores[doc_id] > scores[doc_id + 10] >= 0 for doc_id in range(1, 90, 2)
    )


@pytest.mark.parametrize("quantile", [0, 0.25, 1])
def test_quantile_sets_fraction_of_documents_dropped(graded, quantile):
    filtered_df = rank_documents(*graded).drop_weakest(quantile)
    assert filtered_df.columns == graded[0].columns
    assert filtered_df.count() == 100 * (1 - quantile)


def test_best_quantile_is_midway_between_positive_and_negative_labels(spark, graded):
    rows = [(5, 1), (59, 1), (59, 1), (80, 0), (95, 0), (70, None), (None, 0)]
    labels = spark.createDataFrame(rows, "doc_id long, quality int")
    assert rank_documents(*graded).best_quantile(labels) == pytest.approx(0.3, abs=0.03)


def test_edge_case_scores_depend_only_on_full_text(spark, graded):
    clean = make_noisy_text(1, 0)
    noisy = make_noisy_text(2, 1)
    texts = [
        None,
        "",
        clean,
        clean,
        clean,
        noisy,
        " ".join([clean] * 20 + [noisy] * 2000),
    ]
    ranking = rank_documents(
        documents(spark, texts, [1, 2, 3, 3, None, 3, 7]), graded[1]
    )
    strengths = Counter(row.strength for row in ranking.scores(0.5).collect())
    assert sorted(strengths.values()) == [1, 1, 2, 3]
    assert Counter(
        row.text for row in ranking.drop_weakest(2 / 7).collect()
    ) == Counter(texts[:5])


def test_features_are_independent_of_other_texts_in_batch():
    texts = ["a a", "a b.", "", "  SHOUT!! | 12\nLine, two ", make_noisy_text(3, 0.5)]
    unbatched = [extract_text_features(pa.array([text]))[0].tolist() for text in texts]
    assert extract_text_features(pa.array(texts)).tolist() == unbatched


@pytest.mark.parametrize("texts", [[], ["one", "two"]])
@pytest.mark.parametrize("rows", [[], [(0, 1)], [(0, 0)]])
def test_keeps_all_documents_when_a_label_class_is_missing(spark, texts, rows):
    docs = documents(spark, texts)
    labels = spark.createDataFrame(rows, "doc_id long, quality int")
    ranking = rank_documents(docs, fit_weights(docs, preferences_from_labels(labels)))
    assert ranking.drop_weakest(ranking.best_quantile(labels)).count() == len(texts)


def test_held_out_labels_are_predicted_without_leakage(spark, sample_dir, tmp_path):
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    held_out = [
        row for row in labels if zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0
    ]
    scores = {row.doc_id: row for row in quality_scores(spark, sample_dir).collect()}
    assert all(scores[row["doc_id"]].held_out == (row in held_out) for row in labels)
    num_correct = sum(
        scores[row["doc_id"]].predicted == row["quality"] for row in held_out
    )
    assert num_correct >= 0.97 * len(held_out)

    for row in held_out:
        row["quality"] = 1 - row["quality"]
    pq.write_table(pa.Table.from_pylist(labels[::-1]), tmp_path / "labels.parquet")
    pq.write_table(
        pq.read_table(f"{sample_dir}/documents.parquet"), tmp_path / "documents.parquet"
    )
    assert {
        row.doc_id: row for row in quality_scores(spark, str(tmp_path)).collect()
    } == scores
