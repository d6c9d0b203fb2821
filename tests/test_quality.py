"""Tests that each data quality check detects an injected fault."""

import pytest
from pyspark.sql import functions as F

from playtide import plain_sql
from playtide.jobs import queries as jobs
from playtide.plans.lineage import STAR_SCHEMA
from playtide.plans.warehouse import load_warehouse_at_collection_end
from playtide.quality import duplicates, fingerprints, queries
from playtide.quality.rules import (
    AcceptedValues,
    InRange,
    ForeignKey,
    NotNull,
    Unique,
    build_quality_report,
    run_data_tests,
)
from playtide.quality.suite import ALL_RULES
from tests.compare import run_sql
from tests.rows import collect_by_key, make_df, parse_utc, collect_sorted_rows

SCHEMA = "a INT, b INT, x DOUBLE"
ROWS = [(1, None, 0.1234561), (2, 5, 0.0)]


def compute_fingerprint(spark, rows):
    return collect_sorted_rows(
        fingerprints.table_fingerprint(make_df(spark, SCHEMA, rows)), "fingerprint"
    )[0][0]


def test_quality_report_counts_failures_for_each_rule_type_and_isolates_rule_errors(
    spark,
):
    child_rows = [
        (1, "x", 0),
        (1, "y", 100),
        (None, None, 101),
        (None, "x", None),
        (7, "x", -1),
        (7, "x", 5),
    ]
    tables = {
        "child": make_df(spark, "id INT, label STRING, score INT", child_rows),
        "parent": make_df(spark, "id INT", [(1,), (None,)]),
    }
    rules = [
        NotNull("child", "id"),
        NotNull("child", "score", where="id = 1"),
        Unique("child", "id"),
        Unique("child", "id, label", severity="warn"),
        AcceptedValues("child", "label", ["x"]),
        InRange("child", "score", 0, 100),
        ForeignKey("child", "id", "parent"),
        NotNull("child", "no_such_column"),
        Unique("no_such_table", "id"),
    ]
    assert collect_by_key(
        build_quality_report(spark, tables, rules), "rule_name", "failures", "status"
    ) == {
        "child.id.not_null": (2, "fail"),
        "child.score.not_null": (0, "pass"),
        "child.id.unique": (3, "fail"),
        "child.id+label.unique": (1, "warn"),
        "child.label.accepted_values": (1, "fail"),
        "child.score.range": (2, "fail"),
        "child.id.relationship": (2, "fail"),
        "child.no_such_column.not_null": (None, "error"),
        "no_such_table.id.unique": (None, "error"),
    }
    assert collect_sorted_rows(rules[5].violations(tables), "score") == [(-1,), (101,)]
    with pytest.raises(ValueError):
        build_quality_report(spark, tables, [rules[0], rules[0]])


def test_unreadable_table_affects_only_its_own_rules(spark):
    tables = {
        "good": spark.range(3),
        "bad": spark.range(3).selectExpr("raise_error(string(id)) = 1 AS id"),
    }
    report_df = run_data_tests(
        spark, tables, [Unique("good", "id"), Unique("bad", "id")]
    )
    assert collect_by_key(report_df, "table_name", "status") == {
        "good": "pass",
        "bad": "error",
    }


def test_full_suite_evaluates_all_rules_and_detects_known_violations(spark, small_data):
    report_df = jobs.full_data_test_suite(spark, small_data)
    failures_by_rule = collect_by_key(report_df, "rule_name", "failures")
    assert failures_by_rule.keys() == {rule.rule_name for rule in ALL_RULES}
    assert None not in failures_by_rule.values()
    for row in run_sql(
        plain_sql.statement("data_quality_report"), small_data
    ).to_pylist():
        assert failures_by_rule[row["rule_name"]] == row["failures"]
    prices = run_sql(plain_sql.statement("fact_price_snapshot"), small_data)
    assert (
        failures_by_rule["fact_price_snapshot.discount_pct.not_null"]
        == prices["discount_pct"].null_count
        > 0
    )
    assert failures_by_rule["fact_player_activity.activity_key.unique"] == 0
    assert set(collect_sorted_rows(report_df, "status", "fails_build")) == {
        ("pass", False),
        ("warn", False),
        ("fail", True),
    }


def test_duplicates_conflict_when_values_differ_or_only_some_are_null(spark):
    rows = [
        (1, 1),
        (1, 1),
        (2, 1),
        (2, 2),
        (3, 1),
        (3, None),
        (4, None),
        (4, None),
        (None, 1),
    ]
    sources = {
        "some": duplicates.KeyedRows(
            make_df(spark, "k INT, v INT", rows), ["k"], ["v"]
        ),
        "none": duplicates.KeyedRows(make_df(spark, "k INT, v INT", []), ["k"], ["v"]),
    }
    assert collect_sorted_rows(duplicates.duplicate_audit(sources)) == [
        ("none", 0, 0, 0, 0),
        ("some", 8, 4, 4, 2),
    ]
    assert collect_sorted_rows(duplicates.duplicate_audit_approx(sources)) == [
        ("none", 0, 0, None),
        ("some", 8, 4, 0.5),
    ]


def test_approximate_duplicate_audit_is_within_five_percent(spark, small_data):
    approx_df = queries.duplicate_audit_approx(spark, small_data)
    estimates = collect_by_key(
        approx_df, "source_name", "row_count", "distinct_keys_est"
    )
    for exact_row in run_sql(
        plain_sql.statement("duplicate_audit"), small_data
    ).to_pylist():
        expected_distinct_keys = pytest.approx(
            exact_row["distinct_keys"], rel=0.05, abs=2
        )
        assert estimates[exact_row["source_name"]] == (
            exact_row["row_count"],
            expected_distinct_keys,
        )


def test_fingerprint_ignores_row_order_and_float_noise(spark):
    assert compute_fingerprint(
        spark, [(2, 5, -1e-9), (1, None, 0.1234562)]
    ) == compute_fingerprint(spark, ROWS)
    assert compute_fingerprint(spark, []) == "0"


def test_fingerprint_detects_duplicates_changed_values_and_moved_nulls(spark):
    first_row, second_row = ROWS
    variants = [
        ROWS,
        [*ROWS, first_row],
        [(1, None, 0.123457), second_row],
        [(None, 1, first_row[2]), second_row],
    ]
    assert len({compute_fingerprint(spark, rows) for rows in variants}) == len(variants)


def test_fingerprint_sums_row_hashes_without_overflow(spark):
    df = spark.range(500)
    hash_sum = sum(
        value for (value,) in collect_sorted_rows(df.select(fingerprints.row_hash(df)))
    )
    assert hash_sum > 2**64
    assert collect_sorted_rows(fingerprints.table_fingerprint(df)) == [
        (500, str(hash_sum))
    ]


def test_fingerprints_can_exclude_rows_past_cutoff_games_and_columns(spark):
    schema = "steam_app_id BIGINT, activity_date DATE"
    table_name = "fact_activity_daily"
    baseline_rows = [(1, "2026-09-27")]
    updated_df = make_df(
        spark, schema, [*baseline_rows, (1, "2026-09-28"), (2, "2026-09-27")]
    ).withColumn("extra", F.lit(1))
    options = {"cutoff": parse_utc("2026-09-28 15:00"), "without_games": [2]}
    before_df = fingerprints.fingerprints(
        {table_name: make_df(spark, schema, baseline_rows)}, **options
    )
    after_df = fingerprints.fingerprints(
        {table_name: updated_df}, without_columns=[f"{table_name}.extra"], **options
    )
    assert collect_sorted_rows(before_df) == collect_sorted_rows(after_df)


def test_diff_fingerprints_classifies_each_change_type(spark):
    schema = "table_name STRING, row_count BIGINT, fingerprint STRING"
    before_df = make_df(
        spark,
        schema,
        [("gone", 1, "1"), ("grew", 1, "1"), ("edited", 1, "1"), ("old", 0, "0")],
    )
    after_df = make_df(
        spark,
        schema,
        [("came", 1, "1"), ("grew", 2, "1"), ("edited", 1, "2"), ("new", 0, "0")],
    )
    diff_df = fingerprints.diff_fingerprints(before_df, after_df, {"old": "new"})
    assert collect_by_key(diff_df, "table_name", "verdict") == {
        "came": "added",
        "gone": "removed",
        "grew": "resized",
        "edited": "content_changed",
        "new": "identical",
    }


def test_stored_and_recomputed_tables_have_same_fingerprints(
    spark, tiny_data, tiny_build
):
    stored_tables = {name: tiny_build.warehouse[name] for name in STAR_SCHEMA}
    baseline_df = queries.warehouse_fingerprints(spark, tiny_data)
    assert collect_sorted_rows(baseline_df) == collect_sorted_rows(
        fingerprints.fingerprints(stored_tables, cutoff=queries.BASELINE_CUTOFF)
    )
    count_before_cutoff = (
        stored_tables["fact_price_daily"].filter("price_date < '2026-09-28'").count()
    )
    assert (
        collect_by_key(baseline_df, "table_name", "row_count")["fact_price_daily"]
        == count_before_cutoff
    )


def test_star_schema_is_unchanged_by_duplicated_and_reordered_input(
    spark, tiny_data, tiny_build
):
    wh = load_warehouse_at_collection_end(spark, tiny_data)
    fetch_tables = (
        "price_fetches",
        "review_fetches",
        "detail_fetches",
        "critic_fetches",
    )
    raw_tables = (
        "hourly_readings",
        "backfill_readings",
        "monthly_players",
        *fetch_tables,
    )
    replayed_wh = wh.with_tables(
        {name: wh[name].union(wh[name]).repartition(5) for name in raw_tables}
    )
    diff_df = fingerprints.compare_builds(
        spark, tiny_build.warehouse, replayed_wh, STAR_SCHEMA
    )
    assert collect_by_key(diff_df, "table_name", "verdict") == dict.fromkeys(
        STAR_SCHEMA, "identical"
    )


def test_adding_tracked_game_leaves_other_games_unchanged(spark, tiny_data, tiny_build):
    wh = load_warehouse_at_collection_end(spark, tiny_data)
    built_wh = tiny_build.warehouse
    (app_id,) = collect_sorted_rows(built_wh["dim_game"], "min(steam_app_id)")[0]
    baseline_wh = wh.with_tables(
        {"tracked_games": wh["tracked_games"].filter(f"steam_app_id != {app_id}")}
    )
    unfiltered_diff_df = fingerprints.compare_builds(
        spark, baseline_wh, built_wh, ["dim_game"]
    )
    assert collect_sorted_rows(unfiltered_diff_df, "verdict") == [("resized",)]
    diff_df = fingerprints.compare_builds(
        spark, baseline_wh, built_wh, STAR_SCHEMA, without_games=[app_id]
    )
    assert collect_by_key(diff_df, "table_name", "verdict") == dict.fromkeys(
        STAR_SCHEMA, "identical"
    )
