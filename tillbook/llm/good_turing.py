"""Good-Turing discounting and Katz backoff (IEEE Trans. ASSP, 1987) over a token sequence."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# Counts above this threshold are considered reliable.
MAX_DISCOUNTED_COUNT = 5

# Discount reliable counts too, or a context with only frequent continuations would give other words zero probability.
_MIN_DISCOUNT = 0.01

# Used when the corpus is too small or repetitive for the Good-Turing estimate to lie between 0 and the raw count.
_FALLBACK_DISCOUNT = 0.5


def compute_discounts(counts_of_counts: Sequence[int]) -> np.ndarray:
    """Return the absolute discounts indexed by count. The last entry applies to all larger counts.

    ``counts_of_counts[r]`` is the number of distinct n-grams seen ``r`` times, up to ``MAX_DISCOUNTED_COUNT + 1``.
    """
    n_r = np.array(counts_of_counts, float)
    count = np.arange(1, MAX_DISCOUNTED_COUNT + 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        correction = (MAX_DISCOUNTED_COUNT + 1) * n_r[MAX_DISCOUNTED_COUNT + 1] / n_r[1]
        ratio = ((count + 1) * n_r[count + 1] / (count * n_r[count]) - correction) / (
            1 - correction
        )
        discounts = np.where(
            (ratio > 0) & (ratio < 1) & (correction < 1),
            count * (1 - ratio),
            _FALLBACK_DISCOUNT,
        )
    return np.concatenate([[0], discounts, [_MIN_DISCOUNT]])


class Ngrams(NamedTuple):
    """Statistics for the n-grams of one order in a token sequence.

    ``ranks`` maps each token position to the distinct n-gram ending there. The count is 0 for n-grams not in the
    model. Each n-gram in the model is owned by exactly one sequence. ``is_wanted`` marks n-grams that may be looked
    up when scoring the remaining texts.
    """

    ranks: np.ndarray
    counts: np.ndarray
    log_backoffs: np.ndarray
    is_owned: np.ndarray
    is_wanted: np.ndarray

    def count(self, positions: np.ndarray) -> np.ndarray:
        return self.counts.take(self.ranks.take(positions))

    def log_backoff(self, positions: np.ndarray) -> np.ndarray:
        return self.log_backoffs.take(self.ranks.take(positions))

    def wanted(self, positions: np.ndarray) -> np.ndarray:
        return self.is_wanted.take(self.ranks.take(positions))

    def one_token_of_each_owned(self) -> np.ndarray:
        positions = np.flatnonzero(self.is_owned.take(self.ranks))
        position_by_rank = np.empty(len(self.counts), np.int32)
        position_by_rank[self.ranks[positions]] = positions
        return np.sort(position_by_rank[self.is_owned])


class Estimator(NamedTuple):
    """Corpus-level model statistics: training token count, vocabulary size and counts of counts per order."""

    n_tokens: int
    n_words: int
    spectra: Sequence[Sequence[int]]

    def _unknown_word(self) -> float:
        """Return the out-of-vocabulary probability, which is the total mass discounted from known words."""
        if not self.n_tokens:
            return 1.0
        discounts = compute_discounts(self.spectra[0])
        n_rare = self.spectra[0][: MAX_DISCOUNTED_COUNT + 1]
        return (
            discounts[:-1] @ n_rare + discounts[-1] * (self.n_words - sum(n_rare))
        ) / self.n_tokens

    def discounted(
        self, n: int, ngrams: Sequence[Ngrams], positions: np.ndarray
    ) -> np.ndarray:
        """Return each token's discounted probability given the previous ``n - 1``, for n-grams in the model."""
        count = ngrams[n - 1].count(positions)
        context_count = ngrams[n - 2].count(positions - 1) if n > 1 else self.n_tokens
        return (
            count - compute_discounts(self.spectra[n - 1]).take(count, mode="clip")
        ) / context_count

    def log_probability(
        self, n: int, ngrams: Sequence[Ngrams], positions: np.ndarray
    ) -> np.ndarray:
        """Return log10 Katz probabilities, backing off to the weighted lower-order estimate for unseen n-grams."""
        log_probs = np.empty(len(positions))
        is_seen = (ngrams[n - 1].counts > 0).take(ngrams[n - 1].ranks.take(positions))
        seen = np.flatnonzero(is_seen)
        unseen = np.flatnonzero(~is_seen)
        log_probs[seen] = np.log10(self.discounted(n, ngrams, positions[seen]))
        if n == 1:
            log_probs[unseen] = np.log10(self._unknown_word())
        else:
            positions = positions[unseen]
            log_probs[unseen] = ngrams[n - 2].log_backoff(
                positions - 1
            ) + self.log_probability(n - 1, ngrams, positions)
        return log_probs


def log_backoff(seen_mass: np.ndarray, lower_order_mass: np.ndarray) -> np.ndarray:
    """Return the log10 backoff weight that makes a context's probabilities sum to one.

    ``seen_mass`` is the total probability of the context's continuations in the model. ``lower_order_mass`` is their
    total probability given the context without its first word.
    """
    eps = np.finfo(float).eps
    return np.log10(
        np.maximum(1 - seen_mass, eps) / np.maximum(1 - lower_order_mass, eps)
    )
