"""Tests for line-level deduplication across documents."""

import pytest

from playtide.llm import queries
from playtide.llm.line_dedup import dedup_lines
from tests.llm import brute_force
from tests.llm.corpora import collect_by_doc_id, make_documents_df


@pytest.mark.parametrize("min_documents", [2, 5])
def test_edge_case_rows_match_brute_force(odd_docs, odd_rows, min_documents):
    actual = collect_by_doc_id(
        dedup_lines(odd_docs, min_documents), "n_lines", "dropped_lines", "text"
    )
    assert actual == brute_force.line_dedup(odd_rows, min_documents)


def test_drops_duplicate_lines_unless_short_or_in_first_document(spark):
    rows = [
        (1, "ten points\nten points\nninepoint\nÉÉÉÉÉÉÉÉÉÉ\n😀😀😀😀😀"),
        (2, "\tTEN Points \r\nninepoint\néééééééééé\nten points\n😀😀😀😀😀\n"),
        (3, "ten points"),
        (4, None),
    ]
    assert collect_by_doc_id(
        dedup_lines(make_documents_df(spark, rows)), "n_lines", "dropped_lines", "text"
    ) == {
        1: (5, [], rows[0][1]),
        2: (6, [0, 3], "ninepoint\néééééééééé\n😀😀😀😀😀\n"),
        3: (1, [0], ""),
        4: (1, [], ""),
    }


def test_query_matches_brute_force(spark, tiny_data, tiny_rows):
    assert collect_by_doc_id(
        queries.repeated_lines(spark, tiny_data), "n_lines", "n_dropped", "kept_sha256"
    ) == {
        doc_id: (n_lines, len(dropped), brute_force.sha256(text))
        for doc_id, (n_lines, dropped, text) in brute_force.line_dedup(
            tiny_rows
        ).items()
    }


def test_empty_input_returns_no_rows(no_docs):
    assert dedup_lines(no_docs).collect() == []
