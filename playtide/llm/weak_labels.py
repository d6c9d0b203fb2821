"""Heuristic labeling functions for text quality, and a label model that estimates their accuracy.

No hand-labeled documents are needed. The labeling functions overlap, so expectation-maximization
(Dawid and Skene, 1979) can infer each one's accuracy on good and bad text from their agreement.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from playtide.llm import arrays
from playtide.llm.stop_words import STOP_WORDS
from playtide.llm.words import TokenizedTexts, is_between

GOOD, ABSTAIN, BAD = 1, 0, -1

# Character class of each byte value. Non-ASCII bytes are treated as lowercase letters.
LOWER, UPPER, DIGIT, PUNCTUATION, SYMBOL = range(5)
_BYTES = np.arange(256)
BYTE_CLASSES = np.select(
    [
        is_between(_BYTES, "a", "z") | (_BYTES >= 0x80),
        is_between(_BYTES, "A", "Z"),
        is_between(_BYTES, "0", "9"),
        np.isin(_BYTES, list(b".,;:!?'\"()-")),
    ],
    [LOWER, UPPER, DIGIT, PUNCTUATION],
    SYMBOL,
).astype(np.uint8)

_STOP_WORD_HASHES = pd.Index(TokenizedTexts(pa.array(STOP_WORDS)).hashes)


@dataclass(frozen=True)
class LabelingFunction:
    """Labels a text by the fraction of its words with ``trait``, a ``compute_word_features`` key.

    Votes ``GOOD`` at or beyond the ``good`` threshold and ``BAD`` at or beyond the ``bad`` threshold.
    Abstains between the thresholds and on texts with fewer than ``min_words`` words.
    """

    trait: str
    good: float
    bad: float
    min_words: int = 20

    def vote(self, fractions: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        """Return ``GOOD``, ``BAD`` or ``ABSTAIN`` for each text."""
        bad_score = (fractions - self.good) / (self.bad - self.good)
        return np.select(
            [n_words < self.min_words, bad_score <= 0, bad_score >= 1],
            [ABSTAIN, GOOD, BAD],
        )


LABELING_FUNCTIONS = (
    LabelingFunction("is_ordinary", good=0.8, bad=0.6),
    LabelingFunction("ends_in_symbol", good=0.05, bad=0.25),
    LabelingFunction("ends_in_marks", good=0.05, bad=0.3),
    LabelingFunction("is_shouted", good=0.1, bad=0.4),
    LabelingFunction("is_stop_word", good=0.15, bad=0.04, min_words=40),
    LabelingFunction("echoes_neighbour", good=0.1, bad=0.3),
    LabelingFunction("repeats_phrase", good=0.2, bad=0.5),
    LabelingFunction("is_new_word", good=0.4, bad=0.1),
)


def compute_word_shapes(words: TokenizedTexts) -> list[np.ndarray]:
    """Return the character classes of each word's first, second, second-to-last and last byte."""
    last = words.ends - 1
    byte_indices = (
        words.starts,
        np.minimum(words.starts + 1, last),
        np.maximum(last - 1, words.starts),
        last,
    )
    return [BYTE_CLASSES[words.data[indices]] for indices in byte_indices]


def compute_word_features(words: TokenizedTexts) -> dict[str, np.ndarray]:
    """Return a boolean word mask per feature. A word's features depend only on the text it is in."""
    first, second, second_last, last = compute_word_shapes(words)
    salted_hashes = words.hashes + words.text.view(np.uint64) * arrays.GOLDEN_GAMMA
    is_uppercase = (
        (first == UPPER) & (second == UPPER) & (words.ends - words.starts > 1)
    )
    has_punct_suffix = (second_last >= PUNCTUATION) & (last >= PUNCTUATION)
    lag_matches = [
        (np.roll(salted_hashes, lag) == salted_hashes) & (words.position >= lag)
        for lag in (1, 2)
    ]
    return {
        "is_ordinary": (first != SYMBOL)
        & (last != SYMBOL)
        & ~is_uppercase
        & ~has_punct_suffix,
        "ends_in_symbol": last == SYMBOL,
        "ends_in_marks": has_punct_suffix,
        "is_shouted": is_uppercase,
        "is_stop_word": _STOP_WORD_HASHES.get_indexer(words.hashes) >= 0,
        "echoes_neighbour": lag_matches[0] | lag_matches[1],
        "repeats_phrase": pd.Index(arrays.window_hashes(salted_hashes, 3)).duplicated()
        & (words.remaining >= 3),
        "is_new_word": ~pd.Index(salted_hashes).duplicated(),
    }


def apply_labeling_functions(
    words: TokenizedTexts,
    features: dict[str, np.ndarray],
    labeling_functions: Sequence[LabelingFunction],
) -> np.ndarray:
    """Return the vote matrix, with one row per text and one column per labeling function."""
    votes = np.zeros((len(words.counts), len(labeling_functions)), np.int8)
    for column, lf in enumerate(labeling_functions):
        match_counts = np.diff(
            arrays.lengths_to_offsets(features[lf.trait])[words.offsets]
        )
        votes[:, column] = lf.vote(
            match_counts / np.maximum(words.counts, 1), words.counts
        )
    return votes


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good text, and each labeling function's per-class accuracy when it votes."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    @property
    def prior_odds(self) -> float:
        """The prior log-odds that a text is good."""
        return float(np.log(self.good_share / (1 - self.good_share)))

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that the text is good for each row of votes."""
        good_vote_weights = np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad))
        bad_vote_weights = np.log(self.accuracy_on_bad / (1 - self.accuracy_on_good))
        return sigmoid(
            self.prior_odds
            + (votes == GOOD) @ good_vote_weights
            - (votes == BAD) @ bad_vote_weights
        )


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(values / 2)


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, max_iterations: int = 200
) -> LabelModel:
    """Fit the label model with EM on distinct rows of ``votes``, weighted by their text ``counts``.

    Pseudo-counts give each labeling function a prior accuracy of 99% on good text and 50% on bad text.
    They stabilize the fit on a small corpus and keep one with no bad text from splitting into two classes.
    """

    def estimate_accuracy(
        label: int, weights: np.ndarray, prior_correct: int, prior_total: int
    ) -> np.ndarray:
        return (weights @ (votes == label) + prior_correct) / (
            weights @ (votes != ABSTAIN) + prior_total
        )

    def m_step(good_weights: np.ndarray, bad_weights: np.ndarray) -> LabelModel:
        good_share = (good_weights.sum() + 4) / (
            good_weights.sum() + bad_weights.sum() + 5
        )
        return LabelModel(
            good_share,
            estimate_accuracy(GOOD, good_weights, 99, 100),
            estimate_accuracy(BAD, bad_weights, 2, 4),
        )

    posterior = (votes != BAD).all(axis=1).astype(float)
    for _ in range(max_iterations):
        model = m_step(counts * posterior, counts * (1 - posterior))
        prev_posterior = posterior
        posterior = model.posterior(votes)
        if np.allclose(posterior, prev_posterior, rtol=0, atol=1e-7):
            break
    return model
