"""Tests for word-level substring deduplication."""

import random

import pytest

from playtide.llm import queries
from playtide.llm.substring_dedup import dedup_substrings
from tests.llm import brute_force
from tests.llm.corpora import collect_by_doc_id, make_documents_df


def run_substring_dedup(docs, window=20):
    results = collect_by_doc_id(
        dedup_substrings(docs, window), "n_words", "n_removed", "repeats", "text"
    )
    return {
        doc_id: (
            n_words,
            n_removed,
            list(map(tuple, repeats)),
            brute_force.split_words(text),
        )
        for doc_id, (n_words, n_removed, repeats, text) in results.items()
    }


@pytest.mark.parametrize("window", [20, 7, 1])
def test_edge_case_rows_match_brute_force(odd_docs, odd_rows, window):
    assert run_substring_dedup(odd_docs, window) == brute_force.substring_dedup(
        odd_rows, window
    )


def test_detects_full_window_at_every_offset_and_ignores_shorter_repeats(spark):
    rows = []
    for length in (19, 20):
        for first_offset in range(10):
            for second_offset in range(10):
                passage = [
                    f"p{length}-{first_offset}-{second_offset}-{n}"
                    for n in range(length)
                ]
                for offset in (first_offset, second_offset):
                    rows.append(
                        (len(rows), " ".join([f"x{len(rows)}"] * offset + passage))
                    )
    actual = run_substring_dedup(make_documents_df(spark, rows))
    assert actual == brute_force.substring_dedup(rows)
    assert sum(n_removed for _, n_removed, _, _ in actual.values()) == 100 * 20


def test_ignores_false_positive_anchors_from_two_word_vocabulary(spark):
    rng = random.Random(4)
    rows = [(n, " ".join(rng.choices("ab", k=rng.randint(0, 90)))) for n in range(150)]
    assert run_substring_dedup(
        make_documents_df(spark, rows)
    ) == brute_force.substring_dedup(rows)


def test_preserves_formatting_around_removed_spans(spark):
    texts = [
        "a b c",
        " one\n\na  b\tc two\n",
        "three\na b c\n",
        "a b c\nfour",
        "\na b c ",
    ]
    assert collect_by_doc_id(
        dedup_substrings(make_documents_df(spark, list(enumerate(texts))), 3), "text"
    ) == {
        n: (text,)
        for n, text in enumerate(["a b c", " one\n\ntwo\n", "three", "four", ""])
    }


def test_query_matches_brute_force(spark, tiny_data, tiny_rows):
    assert collect_by_doc_id(
        queries.repeated_passages(spark, tiny_data),
        "n_words",
        "n_removed",
        "kept_sha256",
    ) == {
        doc_id: (n_words, n_removed, brute_force.sha256(" ".join(kept_words)))
        for doc_id, (n_words, n_removed, _, kept_words) in brute_force.substring_dedup(
            tiny_rows
        ).items()
    }


def test_empty_input_returns_no_rows(no_docs):
    assert dedup_substrings(no_docs).collect() == []
