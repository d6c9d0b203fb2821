"""Tests for suffix array construction and its use in removing long duplicate substrings."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playtide.llm import queries, suffix_sort
from playtide.llm.suffix_dedup import dedup_by_suffix_array
from playtide.llm.suffix_sort import DIFFERENCE_COVER, PERIOD, SuffixSorter
from tests.llm import brute_force
from tests.llm.corpora import collect_by_doc_id, make_documents_df, generate_prose

REPETITIVE_BYTES = st.lists(
    st.tuples(st.binary(max_size=5), st.integers(1, 150)), max_size=5
).map(lambda runs: b"".join(pattern * count for pattern, count in runs) * 2)


def build_suffix_array_buckets(text: bytes) -> list[list[int]]:
    sorter = SuffixSorter(np.frombuffer(text, np.uint8))
    return [bucket.tolist() for bucket in sorter.sorted_buckets(np.arange(len(text)))]


def run_suffix_dedup(docs, *limits):
    results = collect_by_doc_id(
        dedup_by_suffix_array(docs, *limits), "n_bytes", "n_removed", "spans", "kept"
    )
    return {
        doc_id: (n_bytes, n_removed, list(map(tuple, spans)), bytes(kept_bytes))
        for doc_id, (n_bytes, n_removed, spans, kept_bytes) in results.items()
    }


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@settings(max_examples=150, deadline=None)
@given(REPETITIVE_BYTES)
def test_concatenated_buckets_equal_suffix_array(text):
    assert sum(build_suffix_array_buckets(text), []) == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


def test_suffixes_are_sorted_in_bounded_buckets(monkeypatch):
    monkeypatch.setattr(suffix_sort, "BUCKET_SUFFIXES", 300)
    text = generate_prose(random.Random(1), 150).encode() * 3
    buckets = build_suffix_array_buckets(text)
    assert max(map(len, buckets)) <= 300
    assert sum(buckets, []) == sorted(range(len(text)), key=lambda start: text[start:])


@pytest.mark.parametrize("min_bytes", [200, 21])
def test_edge_case_rows_match_brute_force(odd_docs, odd_rows, min_bytes):
    assert run_suffix_dedup(odd_docs, min_bytes) == brute_force.byte_dedup(
        odd_rows, min_bytes
    )


def test_splitting_oversized_buckets_preserves_result(odd_docs, odd_rows):
    assert run_suffix_dedup(odd_docs, 200, 600) == brute_force.byte_dedup(odd_rows)


def test_handles_length_threshold_overlaps_and_document_boundaries(spark):
    rng = random.Random(9)
    at_min, below_min, split_text = (
        rng.randbytes(100).hex()[:length] for length in (200, 199, 200)
    )
    texts = [
        f"<{at_min}>",
        f"[{at_min}]",
        f"<{below_min}>",
        f"[{below_min}]",
        "y" * 201,
        "z" * 200,
    ]
    actual = run_suffix_dedup(
        make_documents_df(
            spark,
            list(enumerate([*texts, split_text[:100], split_text[100:], split_text])),
        )
    )
    assert [actual[n][1] for n in range(9)] == [200, 200, 0, 0, 201, 0, 0, 0, 0]
    assert actual[0][2:] == ([(1, 201)], b"<>")


def test_query_matches_brute_force(spark, tiny_data, tiny_rows):
    result_df = queries.repeated_bytes(spark, tiny_data)
    assert collect_by_doc_id(
        result_df, "n_bytes", "n_removed", "n_spans", "kept_sha256"
    ) == {
        doc_id: (n_bytes, n_removed, len(spans), brute_force.sha256(kept_bytes))
        for doc_id, (n_bytes, n_removed, spans, kept_bytes) in brute_force.byte_dedup(
            tiny_rows
        ).items()
    }


def test_empty_input_returns_no_rows(no_docs):
    assert dedup_by_suffix_array(no_docs).collect() == []
