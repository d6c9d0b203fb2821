"""Reference quality classifier that works per word and document, without hashing or grouping by vote pattern."""

import math
from collections import Counter

import numpy as np

from playtide.llm.stop_words import STOP_WORDS
from playtide.llm.weak_labels import ABSTAIN, BAD, GOOD, LABELING_FUNCTIONS
from tests.llm.brute_force import split_words


def kind(byte: int) -> str:
    char = chr(byte)
    if byte >= 0x80 or char.islower():
        return "lower"
    if char.isalnum():
        return "upper" if char.isupper() else "digit"
    return "mark" if char in ".,;:!?'\"()-" else "symbol"


def extract_word_features(text: str) -> list[tuple[str, tuple, frozenset]]:
    """Return each word with the character classes of its first and last two bytes and its active feature names."""
    words, seen, result = split_words(text), set(), []
    for i, word in enumerate(words):
        classes = [kind(byte) for byte in word.encode()]
        trigram = tuple(words[i : i + 3])
        has_caps_prefix = classes[:2] == ["upper"] * 2
        ends_in_punct = {*classes[-2:]} <= {"mark", "symbol"}
        flags = {
            "is_ordinary": "symbol" not in (classes[0], classes[-1])
            and not has_caps_prefix
            and not ends_in_punct,
            "ends_in_symbol": classes[-1] == "symbol",
            "ends_in_marks": ends_in_punct,
            "is_shouted": has_caps_prefix,
            "is_stop_word": word in STOP_WORDS,
            "echoes_neighbour": word in words[max(i - 2, 0) : i],
            "repeats_phrase": len(trigram) == 3 and trigram in seen,
            "is_new_word": word not in seen,
        }
        seen |= {word, trigram}
        shape = (classes[0], classes[:2][-1], classes[-2:][0], classes[-1])
        result.append(
            (word, shape, frozenset(name for name, is_set in flags.items() if is_set))
        )
    return result


def votes(text: str) -> list[int]:
    word_features = extract_word_features(text)
    labels = []
    for lf in LABELING_FUNCTIONS:
        ratio = sum(lf.trait in flags for *_, flags in word_features) / max(
            len(word_features), 1
        )
        if len(word_features) < lf.min_words:
            labels.append(ABSTAIN)
        elif lf.good > lf.bad:
            labels.append(
                GOOD if ratio >= lf.good else BAD if ratio <= lf.bad else ABSTAIN
            )
        else:
            labels.append(
                GOOD if ratio <= lf.good else BAD if ratio >= lf.bad else ABSTAIN
            )
    return labels


def label_model(
    label_matrix: list[list[int]],
) -> tuple[float, list[float], list[float], list[float]]:
    """Fit by EM and return the GOOD prior, labeling function accuracies on GOOD and BAD, and per-text posteriors."""

    def sum_probs(probs: list[float], lf_id: int, *labels: int) -> float:
        return sum(
            prob
            for prob, row in zip(probs, label_matrix, strict=True)
            if row[lf_id] in labels
        )

    def compute_likelihood(
        row: list[int], accuracies: list[float], true_label: int
    ) -> float:
        non_abstains = (
            (vote, accuracy)
            for vote, accuracy in zip(row, accuracies, strict=True)
            if vote != ABSTAIN
        )
        return math.prod(
            accuracy if vote == true_label else 1 - accuracy
            for vote, accuracy in non_abstains
        )

    p_good, lf_ids = [float(BAD not in row) for row in label_matrix], range(
        len(LABELING_FUNCTIONS)
    )
    for _ in range(100):
        p_bad, prior = [1 - prob for prob in p_good], (sum(p_good) + 4) / (
            len(p_good) + 5
        )
        good_accuracies = [
            (sum_probs(p_good, i, GOOD) + 99) / (sum_probs(p_good, i, GOOD, BAD) + 100)
            for i in lf_ids
        ]
        bad_accuracies = [
            (sum_probs(p_bad, i, BAD) + 2) / (sum_probs(p_bad, i, GOOD, BAD) + 4)
            for i in lf_ids
        ]
        joint_good = [
            prior * compute_likelihood(row, good_accuracies, GOOD)
            for row in label_matrix
        ]
        joint_bad = [
            (1 - prior) * compute_likelihood(row, bad_accuracies, BAD)
            for row in label_matrix
        ]
        p_good = [
            good / (good + bad) for good, bad in zip(joint_good, joint_bad, strict=True)
        ]
    return prior, good_accuracies, bad_accuracies, p_good


def scores(texts: list[str], labels: list[float], prior: float) -> list[float]:
    """Fit a logistic regression to the soft labels using a dense feature matrix and return each text's score."""
    counts = [
        Counter(
            feature
            for word in extract_word_features(text)
            for feature in (*word, min(len(word[0].encode()), 32))
        )
        for text in texts
    ]
    features = list(set().union(*counts))
    matrix = np.array(
        [[row.get(feature, 0) for feature in features] for row in counts], float
    )
    matrix /= np.array([[len(split_words(text)) + 10] for text in texts])
    weights, velocity = np.zeros((2, len(features)))

    def predict_proba() -> np.ndarray:
        return 1 / (1 + (1 - prior) / prior * np.exp(-(matrix @ weights)))

    for _ in range(150):
        velocity = 0.9 * velocity - 2 * (
            (predict_proba() - labels) @ matrix / len(texts) + 1e-5 * weights
        )
        weights += velocity
    return predict_proba().tolist()
