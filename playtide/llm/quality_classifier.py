"""Quality classifier: a linear model over hashed features, trained with weak supervision.

Labeling functions (LFs) vote on every document, and a label model estimates their accuracies from
the counts of the distinct vote patterns. A logistic regression is then trained on the soft labels
of a bounded sample. It also uses the words themselves as features, so it generalizes to texts on
which the LFs abstain or disagree.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtide.llm import arrays, weak_labels
from playtide.llm.corpus import select_texts
from playtide.llm.execution import (
    map_texts,
    ship_library,
    get_shuffle_partitions,
    text_slices,
)
from playtide.llm.weak_labels import LABELING_FUNCTIONS, LabelingFunction, LabelModel
from playtide.llm.words import TokenizedTexts

FEATURE_BITS = 16
NUM_FEATURES = 1 << FEATURE_BITS

# For limits up to this size, Spark also applies the window group limit before the shuffle.
DOCUMENTS_PER_SHARD = 1000

# Smoothing term: feature counts are divided by the text's word count plus this value, so the score
# of a very short text stays close to the prior (the fraction of prose in the corpus).
_DAMPING_WORDS = 10
_STEPS = 150
_STEP_SIZE = 2.0
_MOMENTUM = 0.9
_PENALTY = 1e-5


@dataclass(frozen=True)
class QualityModel:
    """The fitted label model and classifier ``weights``. The bias term is the label model's prior."""

    labels: LabelModel
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is prose, or 0 for a text with no words."""
        words = TokenizedTexts(texts)
        word_scores = sum(
            self.weights[ids]
            for ids in _hash_features(words, weak_labels.compute_word_features(words))
        )
        margins = np.bincount(words.text, word_scores, len(texts)) / (
            words.counts + _DAMPING_WORDS
        )
        return weak_labels.sigmoid(margins + self.labels.prior_odds) * (
            words.counts > 0
        )


def train_quality_model(
    docs: DataFrame,
    lfs: Sequence[LabelingFunction] = LABELING_FUNCTIONS,
    max_training_docs: int = 20_000,
) -> QualityModel:
    """Fit the label model on all documents and the classifier on at most ``max_training_docs``.

    Rows are sampled by hash. Each shard of the sample is trained separately and the weights are
    averaged, so the driver collects only the vote patterns and one vector per shard. Texts with no
    words are excluded from training. If no training examples remain, the classifier accepts every
    text that contains a word.
    """
    texts = select_texts(docs)
    patterns, counts = _count_vote_patterns(texts, lfs)
    label_model = weak_labels.fit_label_model(patterns, counts)
    sample = _sample_training_texts(texts, int(counts.sum()), max_training_docs)
    train_df = _build_training_examples(sample, lfs, label_model).repartition(
        get_shuffle_partitions(texts), "shard"
    )
    weights_df = train_df.groupBy("shard").applyInArrow(
        lambda examples: _fit_shard(examples, label_model.prior_odds), "weights binary"
    )
    shard_weights = [np.frombuffer(row.weights) for row in sorted(weights_df.collect())]
    return QualityModel(
        label_model,
        np.mean(shard_weights, axis=0) if shard_weights else np.zeros(NUM_FEATURES),
    )


def classify_documents(
    docs: DataFrame, model: QualityModel | None = None, threshold: float = 0.5
) -> DataFrame:
    """Score each full text and return ``doc_id``, ``quality_score`` and ``kept`` (score >= ``threshold``).

    If ``model`` is omitted, one is trained on ``docs``. Returns one row per input row, including
    duplicates and rows with a null id. Identical texts get identical scores, and null, empty or
    blank texts score 0. Other columns are ignored. Empty input produces empty output.
    """
    scored_df = select_texts(docs).select(
        "doc_id", _score_column(docs, model).alias("quality_score")
    )
    return scored_df.withColumn("kept", F.col("quality_score") >= threshold)


def filter_by_quality(
    docs: DataFrame, model: QualityModel | None = None, threshold: float = 0.5
) -> DataFrame:
    """Filter to the rows that ``classify_documents`` keeps, preserving the schema and avoiding a shuffle."""
    return docs.filter(_score_column(docs, model) >= threshold)


def _score_column(docs: DataFrame, model: QualityModel | None) -> Column:
    ship_library(docs.sparkSession)
    model = model or train_quality_model(docs)

    @F.arrow_udf("double")
    def quality_score(text: pa.Array) -> pa.Array:
        batches = text_slices([pa.record_batch({"text": text})])
        return pa.array(
            np.concatenate([model.scores(batch["text"]) for batch in batches])
        )

    return quality_score(F.col("text").cast("string"))


def _hash_features(
    words: TokenizedTexts, word_features: dict[str, np.ndarray]
) -> Iterator[np.ndarray]:
    """Yield one array per feature family, containing the hashed feature index of every word."""
    shape = np.ravel_multi_index(
        weak_labels.compute_word_shapes(words), (weak_labels.SYMBOL + 1,) * 4
    )
    feature_mask = sum(
        flag.astype(np.int64) << bit for bit, flag in enumerate(word_features.values())
    )
    length = np.minimum(words.ends - words.starts, 32)
    for family, values in enumerate((words.hashes, shape, feature_mask, length)):
        yield (
            arrays.mix64(values.view(np.uint64) + (family << 32)) >> (64 - FEATURE_BITS)
        ).view(np.int64)


def _count_vote_patterns(
    texts: DataFrame, lfs: Sequence[LabelingFunction]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct vote patterns (at most ``3 ** len(lfs)``) and their counts."""

    def compute_votes(batch: pa.RecordBatch) -> Sequence:
        words = TokenizedTexts(batch["text"])
        votes = weak_labels.apply_labeling_functions(
            words, weak_labels.compute_word_features(words), lfs
        )
        return [
            arrays.to_binary_array(votes.ravel(), np.arange(len(batch) + 1) * len(lfs))
        ]

    pattern_counts = sorted(
        map_texts(texts, compute_votes, "votes binary")
        .groupBy("votes")
        .count()
        .collect()
    )
    patterns = np.frombuffer(b"".join(votes for votes, _ in pattern_counts), np.int8)
    return patterns.reshape(-1, len(lfs)), np.array(
        [count for _, count in pattern_counts], float
    )


def _sample_training_texts(texts: DataFrame, n_rows: int, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` texts, assigning each a training shard and a row number within it."""
    n_shards = max(1, math.ceil(min(n_rows, max_rows) / DOCUMENTS_PER_SHARD))
    hashed_df = texts.withColumn(
        "draw", F.pmod(F.xxhash64("doc_id", "text"), F.lit(max(n_rows, 1)))
    )
    return (
        hashed_df.filter(F.col("draw") < max_rows)
        .withColumn("shard", F.col("draw") % n_shards)
        .withColumn(
            "nth", F.expr("row_number() OVER (PARTITION BY shard ORDER BY draw, text)")
        )
        .filter(F.col("nth") <= min(max_rows // n_shards, DOCUMENTS_PER_SHARD))
    )


def _build_training_examples(
    sample: DataFrame, lfs: Sequence[LabelingFunction], label_model: LabelModel
) -> DataFrame:
    def build_examples(batch: pa.RecordBatch) -> Sequence:
        words = TokenizedTexts(batch["text"])
        word_feats = weak_labels.compute_word_features(words)
        pairs = np.sort(
            np.concatenate(
                [
                    words.text * NUM_FEATURES + ids
                    for ids in _hash_features(words, word_feats)
                ]
            )
        )
        starts, counts = arrays.find_runs(pairs)
        text_idx, features = np.divmod(pairs[starts], NUM_FEATURES)
        sizes = np.bincount(text_idx, minlength=len(batch))
        return (
            batch["shard"],
            batch["nth"],
            label_model.posterior(
                weak_labels.apply_labeling_functions(words, word_feats, lfs)
            ),
            arrays.to_list_array(features, sizes),
            arrays.to_list_array(
                counts / (words.counts[text_idx] + _DAMPING_WORDS), sizes
            ),
        )

    schema = (
        "shard long, nth int, label double, features array<int>, values array<double>"
    )
    return map_texts(sample, build_examples, schema).filter("size(features) > 0")


def _fit_shard(examples: pa.Table, bias: float) -> pa.Table:
    """Fit a logistic regression to soft labels using gradient descent with momentum."""
    examples = examples.sort_by("nth")
    labels = examples["label"].to_numpy()
    sizes = pc.list_value_length(examples["features"]).to_numpy()
    features = pc.list_flatten(examples["features"]).to_numpy().astype(np.intp)
    values = pc.list_flatten(examples["values"]).to_numpy()
    starts = arrays.lengths_to_offsets(sizes)[:-1]
    weights, velocity = np.zeros((2, NUM_FEATURES))
    for _ in range(_STEPS):
        margins = np.add.reduceat(weights[features] * values, starts) + bias
        errors = (weak_labels.sigmoid(margins) - labels) / len(labels)
        gradient = np.bincount(
            features, np.repeat(errors, sizes) * values, NUM_FEATURES
        )
        velocity = _MOMENTUM * velocity - _STEP_SIZE * (gradient + _PENALTY * weights)
        weights += velocity
    return pa.table({"weights": [weights.tobytes()]})
