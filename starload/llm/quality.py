"""Rank documents by quality with a Bradley-Terry model and filter them at a score quantile.

A text's *strength* is a linear function of its features. The model prefers one text to another with
probability `sigmoid(difference of strengths)`. The weights minimise the logistic loss on the
feature differences of preference pairs. Pairwise preferences give no absolute boundary between good
and bad, so the threshold is a quantile of the strengths across the corpus.

Strength depends only on `text`; null is treated as empty, and text is never truncated. Identical
texts tie and always fall on the same side of the threshold. Duplicate rows and rows with a null
`doc_id` are scored normally. Empty input produces no rows, and extra columns are ignored or passed
through.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, exp, floor, xxhash64

from starload.llm.batches import (
    to_list_array,
    lists_to_matrix,
    columns_to_numpy,
    offsets_of,
)
from starload.llm.frames import (
    wrap_with_row_key,
    map_arrow_column,
    row_key,
    to_valid_text,
)
from starload.llm.quality_features import FEATURES, extract_text_features
from starload.storage.scratch import materialize

# Score assigned to a document whose strength is exactly at the cutoff.
QUALITY_THRESHOLD = 0.3

_RIDGE_PENALTY = 1e-4
_NEWTON_STEPS = 25

# Quantiles come from an exact histogram of all strengths, with at most 32,769 bins.
_BINS_PER_UNIT = 256
_MAX_STRENGTH = 64


def preferences_from_labels(
    labels: DataFrame, max_per_label: int = 10_000, pairs_per_doc: int = 4
) -> DataFrame:
    """Build (`winner_id`, `loser_id`) pairs that prefer `quality` 1 documents to `quality` 0.

    Samples up to `max_per_label` documents per label by hash. Each appears in roughly
    `pairs_per_doc` or more pairs. Null IDs and other labels are ignored.
    """
    ids_by_label = [
        labels.filter(col("quality") == label).select("doc_id") for label in (1, 0)
    ]
    positives, negatives = (
        np.asarray(_sample_by_hash(ids, max_per_label)["doc_id"])
        for ids in ids_by_label
    )
    num_pairs = (
        max(len(positives), len(negatives)) * pairs_per_doc
        if len(positives) and len(negatives)
        else 0
    )
    losers = np.random.default_rng(0).permutation(np.resize(negatives, num_pairs))
    pairs = pa.table({"winner_id": np.resize(positives, num_pairs), "loser_id": losers})
    return labels.sparkSession.createDataFrame(pairs)


def fit_weights(
    docs: DataFrame, preferences: DataFrame, max_pairs: int = 50_000
) -> np.ndarray:
    """Fit one weight per entry in `FEATURES`, using up to `max_pairs` pairs sampled by hash.

    Pairs with an unknown ID are ignored. If no pairs remain, all weights are 0.
    """
    winners, losers = columns_to_numpy(
        _sample_by_hash(preferences.select("winner_id", "loser_id"), max_pairs), 0, 1
    )
    sampled_ids = docs.sparkSession.createDataFrame(
        pa.table({"doc_id": np.union1d(winners, losers)})
    )

    def extract_feature_vectors(texts: pa.Array) -> list[pa.Array]:
        return [
            to_list_array(
                extract_text_features(texts).ravel(),
                np.arange(len(texts) + 1) * len(FEATURES),
            )
        ]

    sample = docs.select("doc_id", "text").join(
        broadcast(sampled_ids), "doc_id", "left_semi"
    )
    features_df = map_arrow_column(
        sample,
        ["doc_id"],
        to_valid_text(),
        extract_feature_vectors,
        "features array<double>",
    )
    feature_table = (
        features_df.groupBy("doc_id").agg(F.min("features")).toArrow().sort_by("doc_id")
    )
    ids = np.asarray(feature_table[0])
    is_valid_pair = np.isin(winners, ids) & np.isin(losers, ids)
    if not is_valid_pair.any():
        return np.zeros(len(FEATURES))
    winner_features, loser_features = (
        lists_to_matrix(feature_table[1])[np.searchsorted(ids, side[is_valid_pair])]
        for side in (winners, losers)
    )
    return _minimise_logistic_loss(winner_features - loser_features)


def rank_documents(docs: DataFrame, weights: np.ndarray) -> Ranking:
    """Compute and materialize the strength of every document."""

    def compute_strengths(texts: pa.Array) -> list[np.ndarray]:
        raw_strengths = (extract_text_features(texts) * weights).sum(axis=1)
        return [raw_strengths.clip(-_MAX_STRENGTH, _MAX_STRENGTH)]

    strengths = map_arrow_column(
        docs,
        ["doc_id", row_key()],
        to_valid_text(),
        compute_strengths,
        "strength double",
    )
    return Ranking(docs, materialize(strengths, "strengths"))


@dataclass(frozen=True)
class Ranking:
    docs: DataFrame
    strengths: DataFrame

    def scores(self, quantile: float) -> DataFrame:
        """Return `doc_id`, `strength` and a `score` from 0 to 1, calibrated so that the bottom
        `quantile` of documents score below `QUALITY_THRESHOLD`."""
        return self.strengths.select(
            "doc_id", "strength", self._score(quantile).alias("score")
        )

    def drop_weakest(self, quantile: float) -> DataFrame:
        """Return the documents that score at least `QUALITY_THRESHOLD`, preserving all columns."""
        low_quality_keys = self.strengths.filter(
            self._score(quantile) < QUALITY_THRESHOLD
        ).select("row_key")
        return (
            wrap_with_row_key(self.docs)
            .join(low_quality_keys, "row_key", "left_anti")
            .select("row.*")
        )

    def best_quantile(self, labels: DataFrame) -> float:
        """Return the cutoff quantile that minimises classification errors against `labels`.

        Returns 0 unless both classes are present. If a range of strengths ties, uses its midpoint.
        """
        doc_labels = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"))
        labelled_df = self.strengths.join(doc_labels, "doc_id", "left")
        label_counts = [count_if(col("quality") == label) for label in (1, 0)]
        bin_centres, cum_counts, cum_positives, cum_negatives = _histogram(
            labelled_df, *label_counts
        )
        if not (cum_positives[-1] and cum_negatives[-1]):
            return 0.0
        errors = cum_positives - cum_negatives
        minima = np.flatnonzero(errors == errors.min())
        midpoint = (
            np.searchsorted(
                bin_centres, (bin_centres[minima[0]] + bin_centres[minima[-1] + 1]) / 2
            )
            - 1
        )
        return float(
            cum_counts[minima[np.abs(minima - midpoint).argmin()]] / cum_counts[-1]
        )

    def _score(self, quantile: float) -> Column:
        bin_centres, cum_counts = _histogram(self.strengths)
        cutoff_index = np.abs(cum_counts - quantile * cum_counts[-1]).argmin()
        cutoff = float(bin_centres[cutoff_index] + bin_centres[cutoff_index + 1]) / 2
        return 1 / (
            1 + exp(cutoff - col("strength") + math.log(1 / QUALITY_THRESHOLD - 1))
        )


def _sample_by_hash(df: DataFrame, max_rows: int) -> pa.Table:
    """Sample up to `max_rows` distinct rows without nulls, independently of input order."""
    columns = df.columns
    return (
        df.dropna()
        .distinct()
        .orderBy(xxhash64(*columns), *columns)
        .limit(max_rows)
        .toArrow()
    )


def _minimise_logistic_loss(feature_diffs: np.ndarray) -> np.ndarray:
    """Fit weights by Newton's method. The ridge penalty keeps them finite on separable data."""
    num_pairs, num_features = feature_diffs.shape
    weights = np.zeros(num_features)
    for _ in range(_NEWTON_STEPS):
        error_prob = np.exp(-np.logaddexp(0, feature_diffs @ weights))
        gradient = _RIDGE_PENALTY * weights - error_prob @ feature_diffs / num_pairs
        weighted_diffs = feature_diffs.T * (error_prob * (1 - error_prob))
        hessian = (
            _RIDGE_PENALTY * np.eye(num_features)
            + weighted_diffs @ feature_diffs / num_pairs
        )
        weights -= np.linalg.solve(hessian, gradient)
    return weights


def _histogram(strengths: DataFrame, *count_exprs: Column) -> list[np.ndarray]:
    """Return the centres of non-empty bins, padded with a sentinel at each end, followed by the
    cumulative document counts and `count_exprs` totals below each boundary between centres.
    """
    binned = strengths.groupBy(floor(col("strength") * _BINS_PER_UNIT).alias("bin"))
    bins, *counts = (
        binned.agg(count("*"), *count_exprs).toArrow().sort_by("bin").columns
    )
    bin_centres = (np.asarray(bins) + 0.5) / _BINS_PER_UNIT
    lower_bound = bin_centres.min(initial=0) - 1
    upper_bound = bin_centres.max(initial=0) + 1
    return [
        np.array([lower_bound, *bin_centres, upper_bound]),
        *map(offsets_of, counts),
    ]
