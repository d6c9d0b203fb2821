"""Tests that packing samples into runs for the shuffle gives the same results as row-by-row processing."""

import random

import pytest

from playtide.operators import runs
from playtide.operators.dedup import deduplicate_by_key, deduplicate_samples
from playtide.session import materialize, session_settings
from tests.rows import (
    BROADCAST_THRESHOLD_KEY,
    make_df,
    generate_backfill_readings,
    count_shuffled_rows,
    collect_sorted_rows,
    warehouse,
)
from tests.test_layouts import get_table_with_storage_layout, assert_range_partitioned


@pytest.mark.parametrize(
    ("step", "rows_at_a_time"), [(5, 70), (5, 10_000), (60, 10_000)]
)
def test_runs_preserve_arbitrary_timestamps_and_values_in_any_order(
    spark, monkeypatch, step, rows_at_a_time
):
    monkeypatch.setattr(runs, "ROWS_AT_A_TIME", rows_at_a_time)
    rng = random.Random(step)
    boundary_values = [None, 0, -1, 2**32 - 1, 2**32, -(2**63), 2**63 - 1]
    rows = [
        (
            rng.choice([1, 1, 1, 2, None]),
            rng.randrange(-400, 400) * 300_000_000
            + rng.choice([0, 0, 0, 1, 61_000_000]),
            rng.choice([*boundary_values, *rng.sample(range(5000), 20)]),
            rng.choice(["a", "a", "é", None]),
        )
        for _ in range(6000)
    ]
    input_df = make_df(
        spark, "k INT, t BIGINT, v BIGINT, file STRING", rows
    ).repartition(3)
    df = materialize(input_df.selectExpr("k", "timestamp_micros(t) AS t", "v", "file"))
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    ):
        actual_df = deduplicate_samples(
            df, "k", "t", "v", ["file DESC"], step, in_bulk=True
        )
    expected_df = deduplicate_by_key(
        df.filter("v IS NOT NULL"), ["k", "t"], ["file DESC", "v DESC"]
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize("broadcast_limit", ["-1", "10MB"])
def test_bulk_mode_shuffles_readings_as_daily_runs(spark, broadcast_limit):
    hourly = [
        (1, "g", 5000, "2020-01-31T23:55:00Z", "h"),
        (2, "g", 7, "2020-02-01T00:00:01.5Z", "h"),
    ]
    games = materialize(
        make_df(spark, "steam_app_id BIGINT, game_key STRING", [(1, "one"), (2, "two")])
    )
    tables = {
        "backfill_readings": generate_backfill_readings(spark, games=3, days=40),
        "dim_game": games,
    }
    w = warehouse(spark, hourly_readings=hourly).with_tables(tables)
    with session_settings(spark, {BROADCAST_THRESHOLD_KEY: broadcast_limit}):
        bulk_df = get_table_with_storage_layout(w.in_bulk(), "fact_player_activity")
        assert collect_sorted_rows(bulk_df) == collect_sorted_rows(
            w["fact_player_activity"]
        )
        assert_range_partitioned(bulk_df, "trunc(recorded_at, 'month')")
        assert count_shuffled_rows(bulk_df.select("*")) < 3 * 3 * 40
