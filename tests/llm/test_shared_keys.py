"""Tests for matching keys across a corpus with single-hop and multi-hop shuffles."""

import random
from collections import defaultdict

import pytest

from playtide.llm import shared_keys
from playtide.llm.substring_dedup import dedup_substrings
from playtide.llm.words import TokenizedTexts
from playtide.session import session_settings
from tests.llm import brute_force
from tests.llm.corpora import collect_by_doc_id, make_documents_df, generate_words


@pytest.mark.parametrize(("fan_out", "hops"), [(16, 1), (3, 3)])
@pytest.mark.parametrize(
    ("rule", "spared"), [(shared_keys.every_repeat, 0), (shared_keys.all_but_first, 1)]
)
def test_matching_occurrences_are_independent_of_hop_count(
    spark, monkeypatch, plan_of, fan_out, hops, rule, spared
):
    def extract_word_occurrences(batch):
        words = TokenizedTexts(batch["text"])
        return {
            "hash": words.hashes,
            "doc_id": batch["doc_id"].to_numpy()[words.text],
            "tag": words.position,
        }

    monkeypatch.setattr(shared_keys, "FAN_OUT", fan_out)
    rng = random.Random(8)
    inverted_index = defaultdict(list)
    rows = [
        (doc_id, " ".join(generate_words(rng, doc_id % 40))) for doc_id in range(200)
    ]
    for doc_id, text in rows:
        for position, word in enumerate(text.split()):
            inverted_index[word].append((doc_id, position))
    estimated_occurrences = 16 * shared_keys.OCCURRENCES_PER_CHUNK
    texts = make_documents_df(spark, rows, clashing=False)
    matches = shared_keys.find_matching_occurrences(
        texts, extract_word_occurrences, estimated_occurrences, rule
    )
    assert plan_of(matches).count("MapInArrow") == 2 * hops - 1
    assert sorted(
        (row.doc_id, tag) for row in matches.collect() for tag in row.tags
    ) == sorted(
        posting
        for postings in inverted_index.values()
        if len(postings) > 1
        for posting in postings[spared:]
    )


def test_multi_hop_anchor_shuffle_finds_all_repeats_with_small_batches(
    spark, monkeypatch, odd_docs, odd_rows
):
    monkeypatch.setattr(shared_keys, "FAN_OUT", 3)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "2000"}
    ):
        actual = collect_by_doc_id(
            dedup_substrings(odd_docs), "n_words", "n_removed", "repeats"
        )
    assert actual == {
        doc_id: result[:3]
        for doc_id, result in brute_force.substring_dedup(odd_rows).items()
    }
