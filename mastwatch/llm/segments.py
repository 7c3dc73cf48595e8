"""Maximal-scoring segments of a sequence and their statistical significance.

Ruzzo and Tompa, "A Linear Time Algorithm for Finding All Maximal Scoring Subsequences" (1999);
Karlin and Altschul, "Methods for Assessing the Statistical Significance of Molecular Sequence
Features by Using General Scoring Schemes" (1990).
"""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


class Segment(NamedTuple):
    first: int
    last: int
    score: float


class _Candidate(NamedTuple):
    first: int
    last: int
    before: float
    after: float
    lower: int


def maximal_segments(peaks: Iterable[tuple[int, float]], drift: float) -> list[Segment]:
    """Find all maximal-scoring segments in one pass over the positive-scoring positions.

    ``peaks`` holds their (position, score) pairs in ascending position order; every other position
    scores ``drift``. Each candidate stores the cumulative scores ``before`` and ``after`` it, and
    ``lower``, the index of the nearest earlier candidate that starts at a lower cumulative score.
    The two are merged if the new candidate also ends at a higher cumulative score.
    """
    candidates, total, previous = [], 0.0, -1
    for position, score in peaks:
        first = position
        before = total + drift * (position - previous - 1)
        total, previous = before + score, position
        lower = len(candidates) - 1
        while True:
            while lower >= 0 and candidates[lower].before >= before:
                lower = candidates[lower].lower
            if lower < 0 or candidates[lower].after >= total:
                break
            to_merge = candidates[lower]
            del candidates[lower:]
            first = to_merge.first
            before = to_merge.before
            lower = to_merge.lower
        candidates.append(_Candidate(first, position, before, total, lower))
    return [Segment(c.first, c.last, c.after - c.before) for c in candidates]


@dataclass(frozen=True)
class ExtremeValues:
    """Null distribution of segment scores.

    Segments scoring at least s occur by chance at ``rate * exp(-decay * (s - floor))`` per
    position, so the maximum follows a Gumbel distribution that shifts with the sequence length.
    """

    rate: float
    decay: float
    floor: float

    @classmethod
    def fit(cls, scores: np.ndarray, n_positions: int, floor: float) -> "ExtremeValues":
        """Fit to the segment scores, all at least ``floor``, in ``n_positions`` of background text.

        A pseudocount of one segment keeps the fit finite and shrinks the decay toward 1, the
        theoretical value for true log-odds.
        """
        count = len(scores) + 1
        excess = float((scores - floor).clip(min=0).sum()) + 1
        return cls(count / (n_positions + 1), count / excess, floor)

    def surprise(self, scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the surprisal (negative log p-value) of each score, given its sequence length."""
        log_expected = np.log(self.rate * lengths) - self.decay * (scores - self.floor)
        exact = -np.log(-np.expm1(-np.exp(log_expected.clip(min=-30))))
        return np.where(log_expected > -30, exact, -log_expected)
