"""Tests that large fact tables are partitioned for writing without a full shuffle."""

import pytest

from playtide.session import materialize, session_settings
from tests.rows import (
    BROADCAST_THRESHOLD_KEY,
    make_df,
    generate_backfill_readings,
    count_shuffled_rows,
    collect_sorted_rows,
    warehouse,
)


def get_table_with_storage_layout(w, name):
    return w.keeping([name], lambda _, df: df)[name]


def assert_range_partitioned(df, period_expr):
    rows = collect_sorted_rows(df, period_expr, "steam_app_id", "spark_partition_id()")
    partition_ids = [partition_id for *_, partition_id in rows]
    assert partition_ids == sorted(partition_ids)
    assert (
        len(set(partition_ids)) > 1
        or df.sparkSession.sparkContext.defaultParallelism == 1
    )
    assert count_shuffled_rows(df) < len(rows) / 2


@pytest.mark.parametrize("broadcast_limit", ["-1", "10MB"])
def test_readings_are_range_partitioned_by_month_and_game(spark, broadcast_limit):
    hourly_rows = [
        (1, "g", 5000, "2020-01-31T23:55:00Z", "h"),
        (2, "g", 7, "2020-02-01T00:00:01.5Z", "h"),
    ]
    games_df = materialize(
        make_df(spark, "steam_app_id BIGINT, game_key STRING", [(1, "one"), (2, "two")])
    )
    tables = {
        "backfill_readings": generate_backfill_readings(spark),
        "dim_game": games_df,
    }
    w = warehouse(spark, hourly_readings=hourly_rows).with_tables(tables)
    with session_settings(spark, {BROADCAST_THRESHOLD_KEY: broadcast_limit}):
        partitioned_df = get_table_with_storage_layout(w, "fact_player_activity")
        assert collect_sorted_rows(partitioned_df) == collect_sorted_rows(
            w["fact_player_activity"]
        )
        assert_range_partitioned(partitioned_df, "trunc(recorded_at, 'month')")


def test_prices_are_range_partitioned_by_year_and_game(spark):
    schema = """steam_app_id BIGINT, game_key STRING, span_start DATE, span_end DATE, price_amount INT,
                regular_amount INT, discount_pct INT, is_on_sale BOOLEAN, currency STRING"""
    periods = [
        ("2018-03-01", "2020-12-31"),
        ("2021-01-01", "2021-01-01"),
        ("2021-01-02", "2022-01-01"),
    ]
    spans = [
        (game, "key", *period, 5, 5, 0, False, "USD")
        for game in range(4)
        for period in periods
    ]
    w = warehouse(spark).with_tables({"price_spans": make_df(spark, schema, spans)})
    partitioned_df = get_table_with_storage_layout(w, "fact_price_daily")
    assert collect_sorted_rows(partitioned_df) == collect_sorted_rows(
        w["fact_price_daily"]
    )
    assert_range_partitioned(partitioned_df, "year(price_date)")
