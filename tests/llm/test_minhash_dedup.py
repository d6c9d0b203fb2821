"""Tests for fast similarity sketches and near-duplicate detection with LSH banding."""

import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playtide.llm import arrays, minhash_dedup, queries
from playtide.llm.minhash_dedup import minhash_groups
from playtide.llm.shared_keys import across_tags, find_matching_occurrences
from playtide.llm.shingles import FlatSets, compute_intersection_sizes
from playtide.llm.similarity_sketch import EMPTY_BIN, LshBanding, compute_sketches
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_by_doc_id,
    replace_random_words,
    make_documents_df,
    generate_prose,
    make_templated_pages,
)


def make_flat_sets(sets) -> FlatSets:
    return FlatSets(
        np.concatenate(sets).astype(np.uint64),
        np.array([len(elements) for elements in sets]),
    )


def groups(docs, shingle_words=2, **options):
    groups_df = minhash_groups(docs, shingle_words=shingle_words, **options)
    results = collect_by_doc_id(groups_df, "n_shingles", "component_id", "kept")
    assert all(
        kept == (doc_id == component)
        for doc_id, (_, component, kept) in results.items()
    )
    return {doc_id: row[:2] for doc_id, row in results.items()}


def make_overlapping_pairs(n_pairs: int, n_shared: int, n_unique: int) -> FlatSets:
    """Generate pairs of sets sharing ``n_shared`` elements, with ``n_unique`` more in the first set."""
    unions = np.random.default_rng(n_shared).integers(
        0, 2**64, (n_pairs, n_shared + n_unique), np.uint64
    )
    return make_flat_sets(
        [elements for union in unions for elements in (union, union[:n_shared])]
    )


@pytest.fixture
def compared_pairs(monkeypatch):
    """Record the number of set pairs compared in each run, excluding each set's initial comparison."""
    counts = []
    original_rare_pairs = minhash_dedup._rare_pairs
    original_links = minhash_dedup._links

    def spy_rare_pairs(*args):
        pairs = original_rare_pairs(*args)
        counts.append(pairs.count())
        return pairs

    def spy_links(block_pairs, threshold):
        counts[-1] += block_pairs.selectExpr(
            "coalesce(sum(size(visitors) * size(hosts)), 0)"
        ).first()[0]
        return original_links(block_pairs, threshold)

    monkeypatch.setattr(minhash_dedup, "_rare_pairs", spy_rare_pairs)
    monkeypatch.setattr(minhash_dedup, "_links", spy_links)
    return counts


@settings(max_examples=60, deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 2**63), max_size=60), min_size=1, max_size=5),
    st.integers(1, 24),
)
def test_sketch_equals_per_bin_minimum_over_all_rounds(sets, bins):
    sets = [np.array(sorted(members), np.uint64) for members in sets]
    seeds = arrays.mix64(np.arange(2 * bins, dtype=np.uint64) + arrays.GOLDEN_GAMMA)
    for elements, actual in zip(
        sets, compute_sketches(make_flat_sets(sets), bins).tolist(), strict=True
    ):
        expected = [EMPTY_BIN] * bins
        for round_index, seed in enumerate(seeds):
            for high, low in (
                divmod(value, 2**40) for value in arrays.mix64(elements + seed).tolist()
            ):
                bin_index = (
                    high * bins // 2**24 if round_index < bins else round_index - bins
                )
                expected[bin_index] = min(
                    expected[bin_index], round_index * 2**40 + low
                )
        assert actual == expected
        assert (EMPTY_BIN in actual) == (len(elements) == 0)


@pytest.mark.parametrize("common", [4, 40, 2000])
def test_bin_and_band_collision_rates_match_independent_minhashes(common):
    banding = LshBanding.for_threshold(0.8, 1e-8)
    sets = make_overlapping_pairs(400, common, common // 4)
    sketches = compute_sketches(sets, banding.bins)
    buckets = banding.buckets(sets)
    estimates = (sketches[::2] == sketches[1::2]).mean(axis=1)
    collisions = buckets[::2] == buckets[1::2]
    assert estimates.mean() == pytest.approx(0.8, abs=0.003)
    assert estimates.std() < 1.1 * (0.8 * 0.2 / banding.bins) ** 0.5
    assert collisions.mean() == pytest.approx(0.8**banding.rows, rel=0.04)
    assert collisions.any(axis=1).all()


def test_loose_banding_false_negative_rate_is_within_bound():
    buckets = LshBanding.for_threshold(0.8, 0.05, max_bins=128).buckets(
        make_overlapping_pairs(4000, 40, 10)
    )
    assert 0 < (buckets[::2] != buckets[1::2]).all(axis=1).mean() < 0.055


@pytest.mark.parametrize("threshold", [0.01, 0.5, 0.8, 0.99, 1])
def test_banding_meets_target_miss_probability_at_any_threshold(threshold):
    banding = LshBanding.for_threshold(threshold, 1e-8)
    assert banding.miss_probability(threshold) <= 1e-8
    assert banding.bins <= 1024 or banding.rows == 1


def test_intersection_sizes_are_exact_for_rare_and_frequent_shingles():
    rng = np.random.default_rng(4)
    sets = [np.unique(rng.zipf(1.2, rng.integers(0, 80))) for _ in range(150)]
    expected = [
        [len(set(left) & set(right)) for right in sets[60:]] for left in sets[:90]
    ]
    assert (
        compute_intersection_sizes(
            make_flat_sets(sets[:90]), make_flat_sets(sets[60:])
        ).tolist()
        == expected
    )


def test_edge_case_rows_match_brute_force(odd_docs, odd_rows):
    assert groups(odd_docs) == brute_force.jaccard_groups(odd_rows, 2)


def test_custom_threshold_and_shingle_size_match_brute_force(odd_docs, odd_rows):
    actual = groups(odd_docs, threshold=0.5, shingle_words=3)
    assert actual == brute_force.jaccard_groups(odd_rows, 3, Fraction(1, 2))


def test_handles_loose_multi_block_cluster_transitive_chain_and_exact_threshold(
    spark, compared_pairs
):
    rng = random.Random(8)
    original = generate_prose(rng, 120)
    numbered_words = [f"w{n}" for n in range(500)]
    texts = [replace_random_words(rng, original, rng.randint(2, 9)) for _ in range(200)]
    texts += [replace_random_words(rng, text, 3) for text in texts[:80]] + texts[
        :1
    ] * 150
    texts += [
        " ".join(numbered_words[start : start + 101]) for start in range(0, 390, 10)
    ]
    rng.shuffle(texts)
    rows = list(enumerate(["a b c d e", "A B C D E F", "k l m n", "k l m n o", *texts]))
    actual = groups(make_documents_df(spark, rows), block_shingles=4000)
    assert actual == brute_force.jaccard_groups(rows, 2)
    assert [actual[n] for n in range(4)] == [(4, 0), (5, 0), (3, 2), (4, 3)]
    assert compared_pairs[0] > 0


def test_tight_cluster_needs_one_comparison_per_document(spark, compared_pairs):
    rng = random.Random(2)
    original = generate_prose(rng, 200)
    rows = [(n, replace_random_words(rng, original, 2)) for n in range(1500)]
    assert {
        component for _, component in groups(make_documents_df(spark, rows)).values()
    } == {0}
    assert compared_pairs == [0]


@pytest.mark.parametrize("own", [100, 18])
def test_pages_sharing_only_a_template_are_not_compared_even_with_near_duplicates(
    spark, compared_pairs, own
):
    pages = make_templated_pages(600, shared=100, own=own)
    rows = list(enumerate(pages + [f"{page} seen{n}" for n, page in enumerate(pages)]))
    actual = groups(make_documents_df(spark, rows))
    assert [actual[n][1] for n in range(1200)] == [*range(600)] * 2
    assert compared_pairs == [0]


def test_overlapping_listings_are_paired_only_on_rare_shingles(spark, compared_pairs):
    def make_listing(doc_id):
        teasers = (
            f"t{teaser_id}-{i}"
            for teaser_id in range(doc_id, doc_id + 6)
            for i in range(20)
        )
        return " ".join([*(f"menu{i}" for i in range(200)), *teasers])

    # Only consecutive listings match, so each gap in the IDs ends a connected component.
    for count in (2000, 4000):
        rows = [(n, make_listing(n)) for n in range(count) if n % 10 != 9]
        assert groups(make_documents_df(spark, rows)) == {
            n: (319, n - n % 10) for n, _ in rows
        }
    assert compared_pairs[1] < 2.5 * compared_pairs[0]


def test_shingle_shared_by_two_clusters_in_one_partition_matches_in_all_partitions(
    spark,
):
    def extract_occurrences(batch):
        doc_ids = batch["doc_id"].to_numpy()
        return {
            "hash": np.ones(len(batch), np.uint64),
            "doc_id": doc_ids,
            "tag": doc_ids == 1,
        }

    texts = spark.range(4, numPartitions=2).selectExpr("id AS doc_id", "'' AS text")
    assert (
        find_matching_occurrences(texts, extract_occurrences, 4, across_tags).count()
        == 4
    )
    assert find_matching_occurrences(
        texts.filter("doc_id != 1"), extract_occurrences, 3, across_tags
    ).isEmpty()


def test_query_matches_brute_force(spark, tiny_data, tiny_rows):
    actual = collect_by_doc_id(
        queries.minhash_duplicates(spark, tiny_data), "n_shingles", "component_id"
    )
    assert actual == brute_force.jaccard_groups(tiny_rows, 2)


def test_empty_input_returns_no_rows_and_invalid_options_raise(no_docs):
    assert minhash_groups(no_docs).collect() == []
    for invalid_options in ({"threshold": 0}, {"miss_probability": 0}):
        with pytest.raises(ValueError):
            minhash_groups(no_docs, **invalid_options)
