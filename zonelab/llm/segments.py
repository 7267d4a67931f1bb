"""Find the maximal scoring segments of a sequence and estimate their statistical significance.

The search follows Ruzzo and Tompa, "A linear time algorithm for finding all maximal scoring
subsequences" (1999). The score distribution follows Karlin and Altschul (1990).
"""

import math
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Pseudo-count for the prior decay rate of 1, which is the tail decay of sums of true log-odds.
PRIOR_SEGMENTS = 10


class Segment(NamedTuple):
    """Tokens ``first`` to ``last`` inclusive, with the cumulative score before and after them."""

    first: int
    last: int
    before: float
    after: float

    @property
    def score(self) -> float:
        """The sum of the segment's token scores."""
        return self.after - self.before


def maximal_segments(hits: Iterable[tuple[int, float]], drift: float) -> list[Segment]:
    """Return all maximal scoring segments in order, in time linear in the number of hits.

    ``hits`` holds the ordered (position, score) pairs of tokens with positive scores. Every other
    token scores ``drift``, which must not be positive. Ties are broken in favour of shorter segments.
    """
    segments: list[Segment] = []
    # For each segment, the index of the nearest earlier one with a lower starting total, or -1.
    predecessors: list[int] = []
    total, next_position = 0.0, 0
    for position, score in hits:
        total += drift * (position - next_position)
        candidate = Segment(position, position, total, total + score)
        total = candidate.after
        next_position = position + 1

        idx = len(segments) - 1
        while True:
            while idx >= 0 and segments[idx].before >= candidate.before:
                idx = predecessors[idx]
            if idx < 0 or segments[idx].after >= candidate.after:
                break
            candidate = Segment(
                segments[idx].first, position, segments[idx].before, candidate.after
            )
            merge_start, idx = idx, predecessors[idx]
            del segments[merge_start:], predecessors[merge_start:]
        segments.append(candidate)
        predecessors.append(idx)
    return segments


class ExtremeValueLaw(NamedTuple):
    """Null distribution of segment scores.

    In ``n`` tokens, ``n * exp(log_rate - decay * s)`` segments are expected to score at least ``s``
    by chance. The maximum score thus follows a Gumbel distribution that shifts with text length.
    """

    log_rate: float
    decay: float

    @classmethod
    def fit(cls, background_df: DataFrame, min_score: float) -> "ExtremeValueLaw":
        """Fit the distribution to the ``tokens`` counts and segment ``scores`` of background texts.

        Scores below ``min_score`` are ignored. Summing as decimals makes the result independent of
        row order.
        """
        tail_scores = F.filter("scores", lambda score: score >= min_score)
        excess = F.aggregate(
            tail_scores, F.lit(0.0), lambda acc, score: acc + (score - min_score)
        )
        stats = (F.size(tail_scores), excess.cast("decimal(28, 12)"), F.col("tokens"))
        n, excess, num_tokens = background_df.agg(
            *(F.zeroifnull(F.sum(stat)) for stat in stats)
        ).first()
        decay = (n + PRIOR_SEGMENTS) / (float(excess) + PRIOR_SEGMENTS)
        return cls(math.log((n + 1) / (num_tokens + 1)) + decay * min_score, decay)

    def log_expected(self, score: Column, num_tokens: Column) -> Column:
        """Return the log of the expected number of segments that reach ``score`` by chance."""
        return F.log(num_tokens) + self.log_rate - self.decay * score

    def p_value(self, score: Column, num_tokens: Column) -> Column:
        """Return the probability of any segment reaching ``score`` by chance at this text length."""
        return -F.expm1(-F.exp(self.log_expected(score, num_tokens)))

    def evidence(self, scores: Column, num_tokens: Column) -> Column:
        """Sum ``log(1 + 1 / expected)`` over a text's segments.

        A significant segment contributes roughly its negative log p-value, while one expected by
        chance in a text of this length contributes almost nothing.
        """

        def add_evidence(acc: Column, score: Column) -> Column:
            surprisal = -self.log_expected(score, num_tokens)
            return (
                acc
                + F.greatest(surprisal, F.lit(0.0))
                + F.log1p(F.exp(-F.abs(surprisal)))
            )

        return F.aggregate(scores, F.lit(0.0), add_evidence)
