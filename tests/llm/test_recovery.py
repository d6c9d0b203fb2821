"""Tests for operator recovery after executors lose all shuffle output and cached blocks."""

import pytest

from playtide.llm import execution, packing
from playtide.llm.alignment import align_tokenizations
from playtide.llm.jaccard_join import jaccard_groups
from playtide.llm.line_dedup import dedup_lines
from playtide.llm.merkle import build_manifest
from playtide.llm.minhash_dedup import minhash_groups
from playtide.llm.substring_dedup import dedup_substrings
from playtide.llm.suffix_dedup import dedup_by_suffix_array
from playtide.session import materialize
from tests.llm import brute_force


def simulate_executor_data_loss(spark):
    spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker().removeOutputsOnHost(
        spark.conf.get("spark.driver.host")
    )
    for cached_rdd in spark._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)


@pytest.fixture
def through_losses(spark, monkeypatch):
    """Simulate executor data loss after every materialization.

    Return a function that collects a DataFrame's sorted rows and asserts that another loss does not change them.
    """

    def materialize_with_data_loss(df):
        materialized_df = materialize(df)
        simulate_executor_data_loss(spark)
        return materialized_df

    def collect_and_verify_recovery(result_df):
        rows = sorted(result_df.collect())
        simulate_executor_data_loss(spark)
        assert sorted(result_df.collect()) == rows
        return rows

    monkeypatch.setattr(execution, "materialize", materialize_with_data_loss)
    return collect_and_verify_recovery


def test_data_loss_triggers_shuffle_recomputation(spark, through_losses):
    task_count = spark.sparkContext.accumulator(0)

    def count_tasks(batches):
        task_count.add(1)
        return batches

    through_losses(
        spark.range(4, numPartitions=2).mapInArrow(count_tasks, "id long").distinct()
    )
    assert task_count.value == 4


@pytest.mark.parametrize(
    ("operator", "columns", "expected"),
    [
        (dedup_lines, ["n_lines", "dropped_lines", "text"], brute_force.line_dedup),
        (jaccard_groups, ["n_shingles", "component_id"], brute_force.jaccard_groups),
        (minhash_groups, ["n_shingles", "component_id"], brute_force.jaccard_groups),
        (
            dedup_substrings,
            ["n_words", "n_removed", "repeats"],
            brute_force.substring_dedup,
        ),
        (
            dedup_by_suffix_array,
            ["n_bytes", "n_removed", "spans", "kept"],
            brute_force.byte_dedup,
        ),
    ],
)
def test_deduplication_matches_brute_force_after_data_loss(
    through_losses, odd_docs, odd_rows, operator, columns, expected
):
    actual = through_losses(operator(odd_docs).select("doc_id", *columns))
    assert actual == [
        (doc_id, *result[: len(columns)])
        for doc_id, result in expected(odd_rows).items()
    ]


def test_piece_placements_are_stable_after_data_loss(spark, through_losses):
    pieces = spark.range(500).selectExpr(
        "id AS doc_id", "0 AS piece", "id % 7 * 600 + 1 AS length"
    )
    packed_rows = through_losses(packing.pack_pieces(pieces))
    assert len({(row.sequence_id, row.offset) for row in packed_rows}) == 500


def test_leaf_positions_are_stable_after_data_loss(spark, through_losses):
    rows = [(n // 2 * 40, f"s{n % 3}", f"text {n}") for n in range(300)] + [
        (0, "s0", "text 0")
    ] * 20
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    actual = through_losses(build_manifest(docs, docs.columns).proofs().drop("proof"))
    assert actual == sorted(row[:-1] for row in brute_force.manifest(rows))


def test_aligned_pairs_are_counted_once_after_data_loss(spark, through_losses):
    rows = [(n, f"the kalo of {n % 7} miren") for n in range(50)]
    aligned = align_tokenizations(
        spark.createDataFrame(rows, "doc_id long, text string")
    )
    actual = through_losses(
        aligned.link_scores(aligned.pair_counts(), max_broadcast_pairs=8)
    )
    expected = brute_force.align_tokens(rows)
    scores = brute_force.link_scores(expected, brute_force.pair_counts(expected))
    assert actual == [(n, *sums) for n, sums in scores.items()]
