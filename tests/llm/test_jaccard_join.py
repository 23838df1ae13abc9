from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import explode

from starload.llm.jaccard_join import JaccardJoin
from starload.llm.jobs import near_duplicate_classes
from starload.llm.minhash import MinHash, posterior_match_probabilities
from tests.llm.corpora import documents, random_words, sample_texts


def all_similar_pairs(
    texts: dict[int, str | None], join: JaccardJoin
) -> dict[tuple[int, int], float]:
    def get_shingles(text: str | None) -> set:
        words = (text or "").lower().split()
        size = join.shingle_words
        return {
            tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))
        }

    shingles = {doc_id: get_shingles(text) for doc_id, text in texts.items()}
    similarities = {
        (left, right): len(shingles[left] & shingles[right])
        / len(shingles[left] | shingles[right])
        for left, right in combinations(sorted(shingles), 2)
    }
    return {
        pair: score for pair, score in similarities.items() if score >= join.threshold
    }


def brute_force(
    texts: dict[int, str | None], join: JaccardJoin
) -> list[tuple[int, int, int]]:
    edges = all_similar_pairs(texts, join)
    component = {doc_id: doc_id for doc_id in texts}
    while unmerged := [
        pair for pair in edges if component[pair[0]] != component[pair[1]]
    ]:
        for left, right in unmerged:
            component[left] = component[right] = min(component[left], component[right])
    degree = Counter(doc_id for pair in edges for doc_id in pair)
    return [(doc_id, component[doc_id], degree[doc_id]) for doc_id in sorted(texts)]


def make_near_duplicates(seed: int) -> list[str]:
    """Generate clusters of texts in which each variant replaces one word of an earlier text."""
    rng, texts = random.Random(seed), []
    for num_words, num_variants in ((60, 40), (150, 25), (12, 6), (3000, 4)):
        cluster = [random_words(rng, num_words)]
        for _ in range(num_variants):
            words = list(rng.choice(cluster))
            words[rng.randrange(num_words)] = f"edit{rng.random()}"
            cluster.append(words)
        texts += map(" ".join, cluster)
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoin(),
        JaccardJoin(block_size=7),
        JaccardJoin(threshold=0.6, shingle_words=2),
    ],
)
def test_clusters_match_brute_force(spark, join):
    texts = make_near_duplicates(1)
    texts += [
        texts[0],
        texts[0].upper(),
        texts[1].replace(" ", "\n "),
        None,
        "",
        " ",
        "a b",
        "A  b",
        "a",
    ]
    actual = sorted(map(tuple, join.classes(documents(spark, texts)).collect()))
    assert actual == brute_force(dict(enumerate(texts)), join)


def test_pairs_have_exact_similarity_and_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(14)]
    texts = [
        " ".join(words),
        " ".join(words[:12]),
        " ".join(words[:11]),
        *make_near_duplicates(2),
    ]
    join = JaccardJoin(block_size=10)
    actual = {
        (left, right): score
        for left, right, score in join.pairs(
            documents(spark, [*texts, texts[0]])
        ).collect()
    }
    assert actual[0, 1] == 0.8
    assert actual == all_similar_pairs(dict(enumerate(texts)), join) | {
        (0, len(texts)): 1.0
    }


def test_keeps_one_row_per_cluster_with_duplicate_and_null_ids(spark):
    rng = random.Random(3)
    long, repeated, unique = (
        " ".join(random_words(rng, size)) for size in (200_000, 50, 50)
    )
    texts = [long + " end", long, repeated, repeated, repeated, unique, None]
    ids = [None, 9, 4, 4, 7, 4, None]
    docs = documents(spark, texts, ids)
    deduped_df = JaccardJoin().drop_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert Counter((row.doc_id, row.text) for row in deduped_df.collect()) == Counter(
        [(9, long), (4, repeated), (4, unique), (None, None)]
    )


def test_skipping_intra_cluster_tiles_preserves_clusters(spark):
    texts = make_near_duplicates(4)
    join = JaccardJoin(block_size=1)
    cluster_ids = {
        cluster_id for _, cluster_id, _ in brute_force(dict(enumerate(texts)), join)
    }
    deduped_rows = join.drop_duplicates(documents(spark, texts)).collect()
    assert {row.doc_id for row in deduped_rows} == cluster_ids


def test_deduplicates_large_cluster_with_linear_work(spark, monkeypatch):
    original_links = JaccardJoin._links
    partner_counts = []

    def spy_links(join, docs, nodes, members, partners, store):
        partner_counts.append(members.select(explode(partners)).count())
        return original_links(join, docs, nodes, members, partners, store)

    monkeypatch.setattr(JaccardJoin, "_links", spy_links)
    prefix = " ".join(random_words(random.Random(5), 100))
    docs = documents(spark, [f"{prefix} {i}" for i in range(1000)])
    assert JaccardJoin(block_size=25).drop_duplicates(docs).count() == 1
    assert sum(partner_counts) <= 3 * 1000 * MinHash(0.8, 1e-7).bands


def test_empty_input_returns_no_clusters(spark):
    assert JaccardJoin().classes(documents(spark, [])).count() == 0


def test_posterior_matches_beta_distribution_tail():
    grid = (np.arange(100_000) + 0.5) / 100_000
    for num_matches, probability in enumerate(posterior_match_probabilities(0.8, 16)):
        density = grid**num_matches * (1 - grid) ** (16 - num_matches)
        assert probability == pytest.approx(
            density[grid >= 0.8].sum() / density.sum(), rel=1e-4
        )


@pytest.mark.parametrize("shared, survivors", [(160, 2000), (60, 0)])
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(shared, survivors):
    minhash = MinHash(0.8, 1e-7)
    size = (200 + shared) // 2
    unions = np.random.PCG64(1).random_raw((2000, 200))
    shingles = np.concatenate([unions[:, :size], unions[:, -size:]]).ravel()
    signatures = minhash.signatures(shingles, np.arange(4001) * size)
    rows, bands = np.arange(2000), np.zeros(4000, int)
    assert len(minhash.survivors(signatures, rows, rows + 2000, bands)[0]) == survivors
    assert (signatures[:2000] == signatures[2000:]).any(axis=1).sum() >= survivors


def test_job_matches_brute_force_on_sample_data(spark, small_dir):
    actual = sorted(map(tuple, near_duplicate_classes(spark, small_dir).collect()))
    assert actual == brute_force(sample_texts(small_dir), JaccardJoin())
