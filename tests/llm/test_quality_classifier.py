"""Tests for the label model and the quality classifier trained on its weak labels."""

import random
from collections import Counter

import numpy as np
import pytest

from playtide.llm import quality_classifier, queries
from playtide.llm.corpus import select_texts
from playtide.llm.quality_classifier import (
    classify_documents,
    filter_by_quality,
    train_quality_model,
)
from playtide.llm.weak_labels import ABSTAIN, BAD, GOOD, fit_label_model
from tests.llm import brute_force, plain_classifier
from tests.llm.corpora import collect_by_doc_id, make_documents_df, generate_prose


@pytest.fixture(scope="module")
def model(spark, small_data):
    return train_quality_model(
        queries.read_table(spark, small_data).filter("doc_id % 2 = 0")
    )


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(3)
    accuracies = np.array([0.95, 0.85, 0.75, 0.65, 0.55])
    true_labels = np.where(rng.random((50_000, 1)) < 0.7, GOOD, BAD)
    votes = np.where(rng.random((50_000, 5)) < accuracies, true_labels, -true_labels)
    votes[rng.random(votes.shape) < 0.2] = ABSTAIN
    fitted = fit_label_model(
        *np.unique(votes, axis=0, return_counts=True), max_iterations=2000
    )
    assert fitted.good_share == pytest.approx(0.7, abs=0.02)
    assert fitted.accuracy_on_good == pytest.approx(accuracies, abs=0.03)
    assert fitted.accuracy_on_bad == pytest.approx(accuracies, abs=0.03)
    is_good = true_labels[:, 0] == GOOD
    assert ((fitted.posterior(votes) > 0.5) == is_good).mean() > (
        (votes.sum(1) >= 0) == is_good
    ).mean()


def test_held_out_predictions_match_ground_truth(spark, small_data, model):
    held_out_df = queries.read_table(spark, small_data).filter("doc_id % 2 = 1")
    scored_df = classify_documents(held_out_df, model).join(
        queries.read_table(spark, small_data, "labels"), "doc_id"
    )
    keep_rates = dict(
        scored_df.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert keep_rates[1] >= 0.98
    assert keep_rates[0] <= 0.05


def test_query_matches_reference_label_model_and_unhashed_scorer(
    spark, tiny_data, tiny_rows
):
    texts = [text for _, text in tiny_rows]
    prior, good_acc, bad_acc, posteriors = plain_classifier.label_model(
        list(map(plain_classifier.votes, texts))
    )
    fitted = train_quality_model(queries.read_table(spark, tiny_data)).labels
    assert [
        fitted.good_share,
        *fitted.accuracy_on_good,
        *fitted.accuracy_on_bad,
    ] == pytest.approx([prior, *good_acc, *bad_acc], abs=1e-6)
    actual = collect_by_doc_id(
        queries.quality_scores(spark, tiny_data), "quality_score", "kept"
    )
    for (doc_id, _), score in zip(
        tiny_rows, plain_classifier.scores(texts, posteriors, prior), strict=True
    ):
        assert actual[doc_id] == (pytest.approx(score, abs=0.01), score >= 0.5)


def test_keeps_all_documents_in_clean_corpus(spark):
    rng = random.Random(2)
    docs = make_documents_df(
        spark, [(n, generate_prose(rng, rng.randint(3, 400))) for n in range(200)]
    )
    assert classify_documents(docs).filter("NOT kept").isEmpty()


def test_rejects_obvious_junk_in_small_corpus(spark):
    rng = random.Random(4)
    junk_texts = [
        "ka " * 200,
        generate_prose(rng, 90).replace(" ", "### "),
        generate_prose(rng, 20).upper().replace(" ", "!! ") * 5,
    ]
    docs = make_documents_df(
        spark,
        list(
            enumerate(
                [*junk_texts, *(generate_prose(rng, 150) for _ in range(6)), "One."]
            )
        ),
    )
    assert collect_by_doc_id(classify_documents(docs), "kept") == {
        n: (n >= len(junk_texts),) for n in range(10)
    }


def test_every_edge_case_row_is_scored_on_text_only(odd_docs, odd_rows):
    scored_rows = classify_documents(odd_docs).collect()
    assert Counter(row.doc_id for row in scored_rows) == Counter(
        doc_id for doc_id, _ in odd_rows
    )
    row_counts = Counter(doc_id for doc_id, _ in odd_rows)
    score_by_id = {row.doc_id: row.quality_score for row in scored_rows}
    score_by_text = {}
    for doc_id, text in odd_rows:
        if row_counts[doc_id] == 1:
            assert (
                score_by_text.setdefault(text, score_by_id[doc_id])
                == score_by_id[doc_id]
            )
            assert (score_by_id[doc_id] == 0) == (not brute_force.split_words(text))


def test_filter_preserves_input_columns(odd_docs, model):
    filtered_df = filter_by_quality(odd_docs, model)
    assert filtered_df.columns == odd_docs.columns
    assert (
        filtered_df.count()
        == classify_documents(odd_docs, model).filter("kept").count()
        > 50
    )


def test_sample_size_is_bounded_even_for_identical_rows(spark):
    for rows in (
        [(n, "ka lo") for n in range(500)],
        *([(n, "ka lo")] * 120 for n in range(3)),
    ):
        assert (
            quality_classifier._sample_training_texts(
                select_texts(make_documents_df(spark, rows)), len(rows), 100
            ).count()
            <= 100
        )


def test_query_is_independent_of_partitioning(spark, tiny_data):
    repartitioned_scores = classify_documents(
        queries.read_table(spark, tiny_data).repartition(5)
    )
    assert collect_by_doc_id(
        queries.quality_scores(spark, tiny_data), "quality_score"
    ) == collect_by_doc_id(repartitioned_scores, "quality_score")


def test_empty_input_returns_no_rows(no_docs):
    assert classify_documents(no_docs).collect() == []
