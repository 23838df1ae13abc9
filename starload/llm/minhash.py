"""MinHash signatures and incremental Bayesian pruning of candidate pairs.

Pruning uses BayesLSH-Lite, from Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing
for Fast Similarity Search" (2012). Two MinHash values match with a probability equal to the Jaccard
similarity. With a uniform prior, `m` matches in `n` values give the posterior
Beta(m + 1, n - m + 1).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np

# Each hash value is 16 bits, so a band of four packs into one 64-bit integer.
HASHES_PER_BAND = 4

_BANDS_PER_STEP = 4
_HASHES_PER_STEP = _BANDS_PER_STEP * HASHES_PER_BAND
_SHINGLES_PER_CHUNK = 2048


def posterior_match_probabilities(threshold: float, num_hashes: int) -> np.ndarray:
    """Return the posterior probability that similarity >= `threshold`, indexed by match count.

    This upper tail of the beta distribution equals the binomial CDF at the match count for
    `num_hashes + 1` trials.
    """
    if threshold == 1:
        return (np.arange(num_hashes + 1) == num_hashes).astype(float)
    trials = num_hashes + 1
    successes = np.arange(num_hashes + 1)
    log_coeffs = np.array(
        [math.log(math.comb(trials, count)) for count in successes.tolist()]
    )
    log_probs = successes * math.log(threshold) + (trials - successes) * math.log1p(
        -threshold
    )
    return np.cumsum(np.exp(log_coeffs + log_probs))


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH, sized so a pair at `threshold` shares no band with probability <= `tolerance`."""

    threshold: float
    tolerance: float

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.tolerance < 1):
            raise ValueError(
                "the threshold must be in (0, 1] and the tolerance in (0, 1)"
            )

    @cached_property
    def bands(self) -> int:
        mismatch_prob = max(1 - self.threshold**HASHES_PER_BAND, self.tolerance)
        return (
            math.ceil(math.log(self.tolerance, mismatch_prob) / _BANDS_PER_STEP)
            * _BANDS_PER_STEP
        )

    @cached_property
    def fewest_agreements(self) -> list[int]:
        """The minimum number of matching hashes for a pair to remain a candidate after each step."""
        hash_counts = range(
            _HASHES_PER_STEP, self.bands * HASHES_PER_BAND + 1, _HASHES_PER_STEP
        )
        return [
            min(
                int(
                    (
                        posterior_match_probabilities(self.threshold, count)
                        < self.tolerance
                    ).sum()
                ),
                count,
            )
            for count in hash_counts
        ]

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute signatures from shingle hashes: one row per text, one integer per band."""
        random_bits = np.random.PCG64(0).random_raw(self.bands * HASHES_PER_BAND)
        multipliers = random_bits.astype(np.uint32) | 1
        odd_hashes = shingles.astype(np.uint32) | 1
        min_hashes = np.full(
            (len(offsets) - 1, len(multipliers)), np.iinfo(np.uint32).max, np.uint32
        )
        for row, (start, end) in zip(min_hashes, pairwise(offsets.tolist())):
            for chunk_start in range(start, end, _SHINGLES_PER_CHUNK):
                permuted = (
                    multipliers[:, None]
                    * odd_hashes[
                        chunk_start : min(chunk_start + _SHINGLES_PER_CHUNK, end)
                    ]
                )
                np.minimum(row, permuted.min(axis=1), out=row)
        return (min_hashes >> 1).astype(np.uint16).view(np.int64)

    def survivors(
        self,
        signatures: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
        row_bands: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index pairs that remain candidates after all hashes are compared.

        `row_bands` holds the band each row was bucketed by. A pair that also matches on an earlier
        band is handled in that band, so it is verified only once.
        """
        match_counts = np.zeros(len(left), np.int32)
        for step, min_matches in enumerate(self.fewest_agreements):
            for band in range(step * _BANDS_PER_STEP, (step + 1) * _BANDS_PER_STEP):
                band_values = signatures[:, band].copy()
                diff_bits = band_values[left] ^ band_values[right]
                match_counts += np.bitwise_count(
                    (diff_bits.view(np.uint16) == 0).view(np.uint32)
                )
                keep_mask = (diff_bits != 0) | (row_bands[left] <= band)
                left = left[keep_mask]
                right = right[keep_mask]
                match_counts = match_counts[keep_mask]
            keep_mask = match_counts >= min_matches
            left = left[keep_mask]
            right = right[keep_mask]
            match_counts = match_counts[keep_mask]
        return left, right
