"""Tests for PartEnum signatures, the Jaccard similarity join built on them, and connected components."""

import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playtide.llm import jaccard_join, queries
from playtide.llm.components import connected_components, spanning_forest_edges
from playtide.llm.jaccard_join import jaccard_groups, jaccard_pairs
from playtide.llm.partenum import PartEnum
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_by_doc_id,
    replace_random_words,
    make_documents_df,
    generate_prose,
    make_templated_pages,
)


def groups(docs_df, **options):
    return collect_by_doc_id(
        jaccard_groups(docs_df, **options), "n_shingles", "component_id"
    )


@settings(max_examples=300, deadline=None)
@given(
    st.integers(1, 600),
    st.sampled_from(["1/2", "4/5", "9/10", "1"]),
    st.integers(0, 2**32),
)
def test_sets_at_threshold_share_a_probe_regardless_of_costs(
    intersection_size, threshold, seed
):
    rng = np.random.default_rng(seed)
    scheme = PartEnum(Fraction(threshold))
    union = rng.integers(0, 2**64, int(intersection_size / scheme.threshold), np.uint64)
    n_smaller_only = rng.integers(0, (len(union) - intersection_size) // 2 + 1)
    larger = union[n_smaller_only:]
    smaller = union[: n_smaller_only + intersection_size]
    sizes = np.array([len(larger), len(smaller)])
    signatures = scheme.sign(np.concatenate([larger, smaller]), sizes)
    is_shared = np.isin(signatures.values, signatures.values[signatures.owner == 1])
    probes = scheme.probes(signatures, sizes, costs=is_shared.astype(int))
    assert (probes & is_shared)[signatures.owner == 0].any()


def test_edge_case_rows_match_brute_force(odd_docs, odd_rows):
    assert groups(odd_docs) == brute_force.jaccard_groups(odd_rows)


def test_pairs_with_custom_threshold_and_width_match_brute_force(odd_docs, odd_rows):
    sets = brute_force.build_shingle_sets(odd_rows, 3)
    canonical_ids = {
        i: min(j for j in sets if sets[j] == sets[i]) if sets[i] else i for i in sets
    }
    pairs_df, membership_df = jaccard_pairs(
        odd_docs, threshold=0.5, shingle_words=3, cell_shingles=1000
    )
    assert dict(membership_df.select("doc_id", "first_copy").collect()) == canonical_ids
    distinct_sets = {
        doc_id: sets[doc_id] for doc_id in sets if canonical_ids[doc_id] == doc_id
    }
    assert sorted(pairs_df.collect()) == brute_force.find_jaccard_pairs(
        distinct_sets, Fraction(1, 2)
    )


def test_handles_multi_cell_cluster_transitive_chain_and_exact_threshold(spark):
    rng = random.Random(8)
    original = generate_prose(rng, 120)
    words = [f"w{i}" for i in range(500)]
    texts = [replace_random_words(rng, original, rng.randint(1, 5)) for _ in range(150)]
    texts += [replace_random_words(rng, text, 1) for text in texts[:40]] + [
        original
    ] * 80
    texts += [" ".join(words[start : start + 104]) for start in range(0, 390, 10)]
    rng.shuffle(texts)
    boundary_texts = [
        "a b c d e f g h",
        "A B C D E F G H I",
        "k l m n o p q",
        "k l m n o p q r",
    ]
    rows = list(enumerate(boundary_texts + texts))
    actual = groups(make_documents_df(spark, rows), cell_shingles=2000)
    assert actual == brute_force.jaccard_groups(rows)
    assert [actual[doc_id] for doc_id in range(4)] == [(4, 0), (5, 0), (3, 2), (4, 3)]


def test_templated_pages_below_threshold_are_pruned_before_comparison(
    spark, monkeypatch
):
    template = [f"w{i}" for i in range(204)]
    compared_ids = []
    original_fn = jaccard_join._links_between
    rows = [
        (n, " ".join(template + [f"own{n}-{i}" for i in range(20 + n % 30)]))
        for n in range(300)
    ]

    def record_compared_ids(families, cells, threshold):
        clusters_df = families.selectExpr(
            "explode(array(family, other_family)) AS family"
        )
        for (doc_ids,) in (
            cells.join(clusters_df, "family", "left_semi")
            .select("sets.doc_id")
            .collect()
        ):
            compared_ids.extend(doc_ids)
        return original_fn(families, cells, threshold)

    monkeypatch.setattr(jaccard_join, "_links_between", record_compared_ids)
    actual = groups(make_documents_df(spark, rows), cell_shingles=2000)
    assert actual == brute_force.jaccard_groups(rows)
    assert [doc_id for doc_id in range(30) if actual[doc_id][1] == 0] == list(range(11))
    assert all(actual[doc_id][1] == 0 for doc_id in compared_ids)


@pytest.fixture
def compared_pairs(monkeypatch):
    """Return a list that records the number of set pairs compared in each run's cells."""
    counts, original_fn = [], jaccard_join._meetings

    def count_comparisons(families, cells):
        cell_pairs_df = original_fn(families, cells)
        counts.append(
            cell_pairs_df.selectExpr(
                "coalesce(sum(size(smaller) * size(larger)), 0)"
            ).first()[0]
        )
        return cell_pairs_df

    monkeypatch.setattr(jaccard_join, "_meetings", count_comparisons)
    return counts


@pytest.mark.parametrize(
    ("own", "change"), [(100, ""), (100, " seen{}"), (40, " seen{}")]
)
def test_duplicated_templated_pages_avoid_all_pairs_comparison(
    spark, compared_pairs, own, change
):
    pages = make_templated_pages(1000, shared=100, own=own)
    rows = list(
        enumerate(pages + [page + change.format(i) for i, page in enumerate(pages)])
    )
    actual = groups(make_documents_df(spark, rows))
    assert [actual[doc_id][1] for doc_id in range(2000)] == [*range(1000)] * 2
    assert compared_pairs[0] < len(rows)


def test_dissimilar_pages_of_shared_paragraphs_are_compared_only_on_signature_match(
    spark, compared_pairs
):
    def make_page(doc_id, count):
        paragraphs = (
            f"p{part % count}-{i}" for part in (doc_id, doc_id + 1) for i in range(50)
        )
        return " ".join([*(f"menu{i}" for i in range(60)), *paragraphs])

    for count in (1000, 2000):
        actual = groups(
            make_documents_df(
                spark, [(doc_id, make_page(doc_id, count)) for doc_id in range(count)]
            )
        )
        assert all(
            component_id == doc_id for doc_id, (_, component_id) in actual.items()
        )
    assert compared_pairs[1] <= 2.5 * compared_pairs[0] < 20_000


def test_splitting_outliers_from_their_cluster_preserves_components(
    spark, monkeypatch, compared_pairs
):
    rng = random.Random(3)
    original = generate_prose(rng, 120)
    variants = [replace_random_words(rng, original, 4) for _ in range(60)]
    halves = [(text.split(" ")[:60], text.split(" ")[60:]) for text in variants]
    rows = [
        (doc_id, " ".join(rng.choice(halves)[0] + rng.choice(halves)[1]))
        for doc_id in range(300)
    ]
    for overhead_limit in (1, 1000):
        monkeypatch.setattr(jaccard_join, "_CELL_WASTE", overhead_limit)
        assert groups(make_documents_df(spark, rows)) == brute_force.jaccard_groups(
            rows
        )
    assert compared_pairs[0] < compared_pairs[1]


def test_query_matches_brute_force(spark, tiny_data, tiny_rows):
    actual = collect_by_doc_id(
        queries.near_duplicate_groups(spark, tiny_data), "n_shingles", "component_id"
    )
    assert actual == brute_force.jaccard_groups(tiny_rows)


def test_long_chains_resolve_to_min_node_id_regardless_of_order(spark):
    nodes = random.Random(6).sample(range(3000), 3000)
    chains = [sorted(nodes[:2900]), nodes[2900:]]
    edges = [
        edge for chain in chains for edge in zip(chain, chain[1:], strict=False)
    ] + [(500, 500)]
    expected = {
        node: min(chain) for chain in chains for node in chain if node != min(chain)
    }
    assert (
        dict(
            connected_components(
                spark.createDataFrame(edges, "node long, other long")
            ).collect()
        )
        == expected
    )
    assert (
        dict(zip(*spanning_forest_edges(*np.array(edges).T), strict=True)) == expected
    )


def test_empty_input_returns_no_rows(no_docs):
    assert jaccard_groups(no_docs).collect() == []
