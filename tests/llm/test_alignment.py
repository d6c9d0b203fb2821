"""Tests for token alignment, checked against the reference tokenizer libraries run on unsplit texts."""

import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from playtide.llm import alignment, queries
from playtide.llm.alignment import align_tokenizations
from playtide.llm.spelled_tokens import SENTENCEPIECE_SPACE, load_tokenizer
from tests.llm import brute_force
from tests.llm.corpora import collect_by_doc_id, make_documents_df

FRAGMENTS = [
    *"  \n\t.'1é日😀\x00 �",
    "the",
    "'s",
    "<s>",
    "<unk>",
    "<0x41>",
    "<|endoftext|>",
    " " * 17,
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join)


@pytest.fixture(scope="module")
def rows(odd_rows):
    extra_texts = [
        f"a{SENTENCEPIECE_SPACE}b",
        f"{SENTENCEPIECE_SPACE} b",
        " ",
        "end ",
        "  both  ",
        "<s><|endoftext|></s> <0x41>",
    ]
    return [*odd_rows, *enumerate(extra_texts, start=5000)]


@pytest.fixture(scope="module")
def aligned(spark, rows):
    return align_tokenizations(make_documents_df(spark, rows))


@pytest.fixture(scope="module")
def expected(rows):
    return brute_force.align_tokens(rows)


@pytest.fixture(scope="module")
def tokenizer_twins():
    tokenizer_dir = os.environ["TOKENIZER_DIR"]
    reference_a = Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json")
    reference_b = SentencePieceProcessor(
        model_file=f"{tokenizer_dir}/piece_bpe_32k.model"
    )
    reference_a.encode_special_tokens = True
    return [
        (
            load_tokenizer("byte_bpe_50k.json"),
            lambda text: reference_a.encode(f" {text}").ids,
        ),
        (load_tokenizer(f"{tokenizer_dir}/piece_bpe_32k.model"), reference_b.encode),
    ]


@settings(max_examples=400, deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=4))
def test_encoding_distinct_words_matches_full_text_encoding(tokenizer_twins, texts):
    for tokenizer, reference_encode in tokenizer_twins:
        ids, offsets = tokenizer.encode(pa.array(texts))
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == list(
            map(reference_encode, texts)
        )


def test_edge_case_groups_match_brute_force(aligned, expected):
    actual = collect_by_doc_id(aligned.groups(), "n_a", "n_b", "n_groups", "groups")
    assert actual == {
        doc_id: (n_a, n_b, len(groups), ";".join(groups))
        for doc_id, (n_a, n_b, groups, _) in expected.items()
    }
    assert actual[5000] == actual[5001] == (0, 0, 0, "")
    assert actual[5005][0] > 10


def test_links_are_all_token_pairs_with_overlapping_byte_ranges(aligned, expected):
    assert collect_by_doc_id(aligned.links(), "links") == {
        doc_id: (links,) for doc_id, (*_, links) in expected.items()
    }


def test_pairs_are_counted_once_per_document_and_ties_are_all_marked_best(
    aligned, expected
):
    actual = {
        (a_id, b_id): tuple(rest)
        for a_id, b_id, *rest in aligned.pair_counts().collect()
    }
    assert actual == brute_force.pair_counts(expected)
    best_a_ids = [a_id for (a_id, _), (_, is_best) in actual.items() if is_best]
    assert len(best_a_ids) > len(set(best_a_ids))


@pytest.mark.parametrize("max_broadcast_pairs", [0, 300, alignment.MAX_BROADCAST_PAIRS])
def test_scores_are_independent_of_broadcast_limit(
    aligned, expected, max_broadcast_pairs
):
    counts_df = aligned.pair_counts()
    min_count = alignment._min_broadcast_count(counts_df, max_broadcast_pairs)
    assert (
        counts_df.filter(f"n_documents >= {min_count}").count() <= max_broadcast_pairs
    )
    actual = collect_by_doc_id(
        aligned.link_scores(counts_df, max_broadcast_pairs),
        "n_links",
        "n_best",
        "count_sum",
    )
    assert actual == brute_force.link_scores(
        expected, brute_force.pair_counts(expected)
    )


def test_scores_with_pair_counts_from_another_corpus(spark, aligned, expected):
    other_rows = [(1, "the kalo of miren"), (2, "of the")]
    scores_df = aligned.link_scores(
        align_tokenizations(make_documents_df(spark, other_rows)).pair_counts()
    )
    counts = brute_force.pair_counts(brute_force.align_tokens(other_rows))
    assert collect_by_doc_id(
        scores_df, "n_links", "n_best", "count_sum"
    ) == brute_force.link_scores(expected, counts)


def test_pair_counts_are_preserved_when_task_exceeds_in_memory_limit(monkeypatch):
    monkeypatch.setattr(alignment, "_PAIRS_IN_MEMORY", 16)
    pairs = np.sort(np.random.default_rng(3).integers(0, 12, (50, 6)))
    batches = list(alignment._merge_pair_counts(map(alignment._count_pairs, pairs)))
    assert len(batches) > 1
    assert (
        sum(np.bincount(*batch, minlength=12) for batch in batches)
        == np.bincount(pairs.ravel())
    ).all()


def test_query_matches_brute_force(spark, tiny_data, tiny_rows):
    expected = brute_force.align_tokens(tiny_rows)
    scores = brute_force.link_scores(expected, brute_force.pair_counts(expected))
    assert sorted(queries.token_alignment(spark, tiny_data).collect()) == [
        (
            doc_id,
            n_a,
            n_b,
            len(groups),
            *scores[doc_id],
            brute_force.sha256(";".join(groups)) if groups else "",
        )
        for doc_id, (n_a, n_b, groups, _) in expected.items()
    ]


def test_empty_text_returns_zeros_and_empty_input_returns_no_rows(
    spark, no_docs, tmp_path
):
    make_documents_df(spark, [(1, None), (2, "")]).write.parquet(
        f"{tmp_path}/blank/documents.parquet"
    )
    no_docs.write.parquet(f"{tmp_path}/none/documents.parquet")
    blank_df = queries.token_alignment(spark, f"{tmp_path}/blank")
    assert sorted(blank_df.collect()) == [
        (doc_id, 0, 0, 0, 0, 0, 0, "") for doc_id in (1, 2)
    ]
    assert queries.token_alignment(spark, f"{tmp_path}/none").collect() == []


def test_rejects_vocabulary_that_drops_whitespace():
    with pytest.raises(ValueError, match="bytes"):
        load_tokenizer("word_bpe_49k.json")
