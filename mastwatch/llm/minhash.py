"""MinHash signatures of word shingles, and a Bayesian test for pruning candidate pairs.

The test is BayesLSH-Lite: Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for
Fast Similarity Search" (VLDB 2012).
"""

import math
from dataclasses import dataclass
from functools import cache

import numpy as np

from mastwatch.llm import arrays

# Each band packs four 16-bit values into one 64-bit integer. Eight bands are compared per step.
ROWS_PER_BAND = 4
BANDS_PER_STEP = 8

# Key columns of an LSH bucket: the band index and the band value.
BUCKET_KEYS = ("band", "bucket")


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts are similar if the Jaccard similarity of their word shingles is at least ``threshold``.

    ``tolerance`` bounds both the probability that a similar pair shares no band and the posterior
    probability of similarity at which a pair is pruned.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    tolerance: float = 1e-7

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold < 1 and 0 < self.tolerance < 1 and self.shingle_words > 0
        ):
            raise ValueError(f"not a usable similarity: {self}")

    @property
    def bands(self) -> int:
        min_bands = math.log(self.tolerance) / math.log1p(
            -(self.threshold**ROWS_PER_BAND)
        )
        return BANDS_PER_STEP * math.ceil(min_bands / BANDS_PER_STEP)

    def shingles(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return shingle hashes, including duplicates, and their offsets.

        A text shorter than ``shingle_words`` produces a single shingle.
        """
        lengths = np.diff(offsets)
        widths = np.minimum(lengths, self.shingle_words)
        counts = lengths - widths + 1
        starts = arrays.ranges(offsets[:-1], counts)
        hashes = arrays.RangeHashes(words)(starts, starts + np.repeat(widths, counts))
        return hashes, arrays.lengths_to_offsets(counts)

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute MinHash signatures, with one row of packed bands per text."""
        n_hashes = self.bands * ROWS_PER_BAND
        seeds = (
            arrays.extend_hash(0, np.arange(n_hashes))
            .view(np.uint32)
            .reshape(n_hashes, 2)
        )
        values = shingles.astype(np.uint32)
        permuted = np.empty(len(shingles), np.uint32)
        min_hashes = np.empty((len(offsets) - 1, n_hashes), np.uint16)
        for hash_idx, (mask, multiplier) in enumerate(seeds):
            np.bitwise_xor(values, mask, out=permuted)
            permuted *= multiplier | 1
            min_hashes[:, hash_idx] = np.minimum.reduceat(permuted, offsets[:-1])
        return min_hashes.view(np.int64)

    def plausible(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Compare signatures incrementally and return the indices of the pairs not pruned."""
        values = signatures.view(np.uint16)
        step = BANDS_PER_STEP * ROWS_PER_BAND
        candidates = np.arange(len(left))
        matches = np.zeros(len(left), np.int64)
        for compared in range(step, values.shape[1] + 1, step):
            step_values = values[:, compared - step : compared]
            matches += np.count_nonzero(
                step_values[left[candidates]] == step_values[right[candidates]], axis=1
            )
            keep_mask = matches >= least_matches(
                compared, self.threshold, self.tolerance
            )
            candidates = candidates[keep_mask]
            matches = matches[keep_mask]
        return candidates


@cache
def least_matches(compared: int, threshold: float, tolerance: float) -> int:
    """Return the minimum match count at which P(similarity >= ``threshold``) reaches ``tolerance``.

    With a uniform prior, the posterior Jaccard similarity after m matches in n values is
    Beta(m + 1, n - m + 1). Its mass above t equals the probability of at most m successes in
    n + 1 trials with success probability t.
    """
    trials, posterior = compared + 1, 0.0
    for matches in range(compared):
        log_prob = matches * math.log(threshold) + (trials - matches) * math.log1p(
            -threshold
        )
        posterior += math.exp(math.log(math.comb(trials, matches)) + log_prob)
        if posterior >= tolerance:
            return matches
    return compared
