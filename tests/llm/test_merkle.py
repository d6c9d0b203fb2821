"""Tests for bitmap ranking and the Merkle manifest. All rows, including tampered ones, are synthetic."""

import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from playtide.llm import merkle, queries
from playtide.llm.bitmap_rank import with_ranks
from playtide.llm.merkle import (
    Manifest,
    TreeShape,
    build_manifest,
    find_unlisted_rows,
    verify_rows,
)
from playtide.session import materialize, session_settings
from tests.llm import brute_force
from tests.llm.corpora import CONFLICTING_COLUMNS, collect_by_doc_id
from tests.rows import BROADCAST_THRESHOLD_KEY, count_shuffled_rows

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"
SOURCES = [None, "", "+", "-", "a", "B", "é", "～", "😀"]


def make_documents_df(spark, rows):
    conflicting_columns = {name: F.lit("?") for name in CONFLICTING_COLUMNS}
    return (
        spark.createDataFrame(rows, SCHEMA)
        .withColumns(conflicting_columns)
        .repartition(3)
    )


def assert_matches_brute_force(manifest, rows):
    actual = [
        (*row[:-1], [tuple(step) for step in row.proof])
        for row in manifest.proofs().collect()
    ]
    assert sorted(actual, key=repr) == sorted(
        brute_force.manifest(rows, manifest.shape.arity), key=repr
    )


@pytest.fixture(scope="module")
def rows():
    return [(n, f"s{n % 3}", "en", 9, f"line\n{n}") for n in range(40)]


@pytest.fixture(scope="module")
def manifest(spark, rows):
    return build_manifest(make_documents_df(spark, rows))


def test_leaf_digest_prefixes_fields_with_byte_length(spark):
    digest = (
        make_documents_df(spark, [(-7, None, "", 2, "é:")])
        .select(merkle.leaf_digest())
        .first()[0]
    )
    assert digest == brute_force.sha256("2:-7" + "-" + "0:" + "1:2" + "3:é:")


def test_ranks_dense_and_sparse_ids_with_bitmaps_without_sorting(spark, plan_of):
    rng = random.Random(1)
    sparse_ids = {
        rng.randrange(-(2**63), 2**63) >> rng.randrange(64) for _ in range(500)
    }
    ids = {
        "dense": range(-70, 200_000, 3),
        "sparse": sparse_ids | {-(2**63), 2**63 - 1, 63, 64},
    }
    input_rows = [(group, n) for group, members in ids.items() for n in members]
    input_df = materialize(
        spark.createDataFrame(input_rows, "tree string, doc_id long")
    )
    with session_settings(spark, {BROADCAST_THRESHOLD_KEY: "-1"}):
        ranked_df = with_ranks(input_df, "tree", tie_break="tree")
        plan = plan_of(ranked_df)
    assert "bit_count" in plan
    assert not re.search(r"Sort \[[^\]]*(doc_id|word)", plan)
    assert sorted(ranked_df.collect()) == [
        (group, n, rank, len(members))
        for group, members in ids.items()
        for rank, n in enumerate(sorted(members))
    ]


def test_every_edge_case_row_becomes_a_leaf(spark, odd_rows):
    rows = [
        (n, SOURCES[i % 9], None, i or None, text)
        for i, (n, text) in enumerate(odd_rows)
    ]
    rows += (
        [rows[5]] * 60
        + [(None, "a", "en", 1, f"no id {n}") for n in range(30)]
        + [(None,) * 5]
    )
    assert_matches_brute_force(
        build_manifest(make_documents_df(spark, rows), shape=TreeShape(block_levels=2)),
        rows,
    )


@pytest.mark.parametrize("shape", [TreeShape(3, 1), TreeShape(3, 2), TreeShape(2, 3)])
def test_small_trees_match_brute_force_across_multiple_tiers(spark, shape):
    rows = [
        (n * 50 + size, f"s{size}", "en", 0, "")
        for size in [*range(1, 12), 27, 28]
        for n in range(size)
    ]
    assert_matches_brute_force(
        build_manifest(make_documents_df(spark, rows), shape=shape), rows
    )


def test_full_table_matches_brute_force_without_python_udfs(spark, small_data, plan_of):
    table = pq.read_table(
        f"{small_data}/documents.parquet", columns=list(merkle.DEFAULT_FIELDS)
    )
    manifest = build_manifest(queries.read_table(spark, small_data))
    assert_matches_brute_force(
        manifest, [tuple(row.values()) for row in table.to_pylist()]
    )
    assert not re.search("Python|Arrow|Pandas", plan_of(manifest.proofs()))


def test_verification_distinguishes_changed_missing_and_added_rows(
    spark, rows, manifest
):
    changed = {1: (1, "s1", "en", 9, "line1"), 2: (2, "elsewhere", *rows[2][2:])}
    added = [(4, "s1", "en", 9, "an impostor"), (99, "s0", None, None, None), rows[5]]
    tampered_df = make_documents_df(
        spark, [rows[0], *changed.values(), *rows[4:], *added]
    )
    proofs = {doc_id: proof for doc_id, *_, proof in brute_force.manifest(rows)}
    expected = dict.fromkeys(proofs, (manifest.root(), True)) | {3: (None, False)}
    for doc_id, row in changed.items():
        expected[doc_id] = (
            brute_force.compute_root_from_proof(
                brute_force.hash_leaf(row), proofs[doc_id]
            ),
            False,
        )
    assert (
        collect_by_doc_id(verify_rows(manifest, tampered_df), "folded_root", "verified")
        == expected
    )
    assert sorted(
        row.doc_id for row in find_unlisted_rows(manifest, tampered_df).collect()
    ) == [1, 2, 4, 5, 99]


def test_proof_digest_hashes_siblings_in_level_order(rows, manifest):
    digests_df = manifest.proofs().withColumn(
        "digest", merkle.proof_digest(F.col("proof"))
    )
    assert collect_by_doc_id(digests_df, "digest") == {
        doc_id: (
            brute_force.sha256("".join("".join(left + right) for left, right in proof)),
        )
        for doc_id, *_, proof in brute_force.manifest(rows)
    }


def test_manifest_verifies_rows_after_write_read_round_trip(
    spark, rows, manifest, tmp_path
):
    with pytest.raises(FileNotFoundError):
        Manifest.read(spark, str(tmp_path))
    manifest.write(str(tmp_path))
    loaded = Manifest.read(spark, str(tmp_path))
    assert verify_rows(loaded, make_documents_df(spark, rows[::-1])).where(
        "verified"
    ).count() == len(rows)
    row_counts = Counter(
        (source, subroot) for _, source, _, _, subroot, *_ in brute_force.manifest(rows)
    )
    assert {
        (source, subroot): n_rows
        for source, n_rows, subroot in loaded.sources().collect()
    } == row_counts


def test_single_leaf_is_root_and_empty_manifest_has_no_root(spark):
    row = (None, None, None, None, "alone")
    (result,) = verify_rows(
        build_manifest(make_documents_df(spark, [row])), make_documents_df(spark, [row])
    ).collect()
    assert (result.root, result.proof, result.verified) == (
        brute_force.hash_leaf(row),
        [],
        True,
    )
    empty_manifest = build_manifest(make_documents_df(spark, []))
    assert (
        empty_manifest.root(),
        verify_rows(empty_manifest, make_documents_df(spark, [row])).collect(),
    ) == (None, [])
    with pytest.raises(ValueError):
        TreeShape(arity=1)


def test_diff_manifests_reports_added_removed_and_changed_documents(
    spark, rows, manifest
):
    edited = (*rows[37][:-1], None)
    moved = (38, None, *rows[38][2:])
    new_rows = [
        *rows[1:37],
        edited,
        moved,
        rows[39],
        rows[39],
        (None, "s1", None, 0, ""),
    ]
    new_manifest = build_manifest(make_documents_df(spark, new_rows))
    for broadcast_threshold in ("10m", "-1"):
        with session_settings(spark, {BROADCAST_THRESHOLD_KEY: broadcast_threshold}):
            assert set(merkle.diff_manifests(manifest, new_manifest).collect()) == {
                (0, 1, 0, "removed"),
                (37, 1, 1, "changed"),
                (38, 1, 1, "changed"),
                (39, 0, 1, "added"),
                (None, 0, 1, "added"),
            }
    assert merkle.diff_manifests(manifest, manifest).isEmpty()
    with pytest.raises(ValueError, match="different fields"):
        merkle.diff_manifests(
            manifest,
            Manifest(
                new_manifest.leaves, new_manifest.blocks, ["doc_id"], new_manifest.shape
            ),
        )


def test_diff_manifests_shuffles_only_the_changed_block(spark):
    docs = spark.range(20_000).selectExpr(
        "id AS doc_id", "'hot' AS source", "string(id) AS text"
    )
    edited_docs = docs.withColumn("text", F.expr("IF(doc_id = 777, '', text)"))
    diff_df = merkle.diff_manifests(
        build_manifest(docs, docs.columns), build_manifest(edited_docs, docs.columns)
    )
    assert count_shuffled_rows(diff_df) < 3 * TreeShape().slots
    assert diff_df.collect() == [(777, 1, 1, "changed")]
