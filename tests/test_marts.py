"""Boundary tests for the thresholds used in the star schema."""

from datetime import timedelta
from decimal import Decimal

from playtide.marts import activity, prices
from tests.rows import (
    RUN_TIMESTAMP,
    by_game,
    collect_by_key,
    day,
    make_df,
    parse_utc,
    month_start,
    collect_sorted_rows,
    warehouse,
)


def price_spans(spark, changes, today):
    """Build price spans for one game from ``(hours since day 0, price, discount)`` tuples."""
    schema = """observed_at TIMESTAMP, price_amount DECIMAL(10,2), discount_pct INT"""
    rows = [
        (parse_utc(str(day(0))) + timedelta(hours=hours), *rest)
        for hours, *rest in changes
    ]
    snapshot_df = make_df(spark, schema, rows).selectExpr(
        "*",
        "1L AS steam_app_id",
        "'k' AS game_key",
        "'i' AS itad_game_id",
        "61 AS shop_id",
        "price_amount AS regular_amount",
        "'EUR' AS currency",
        "coalesce(discount_pct > 0, false) AS is_on_sale",
    )
    return prices.price_spans(snapshot_df, day(today))


def test_scope_includes_tracked_games_with_details_even_if_inactive(spark):
    wh = warehouse(
        spark,
        tracked_games=[{"steam_app_id": 1, "is_active": "no"}, {"steam_app_id": 2}],
        detail_fetches=[
            ("a", 1, RUN_TIMESTAMP, "{}"),
            ("b", 2, RUN_TIMESTAMP, None),
            ("c", 3, RUN_TIMESTAMP, "{}"),
        ],
        app_list=[(1, "b"), (1, "B"), (1, "  "), (1, "B")],
    )
    assert by_game(wh["dim_game"], "name") == {1: "B"}
    assert collect_sorted_rows(wh["game_scope"]) == collect_sorted_rows(
        wh["dim_game"], "steam_app_id", "game_key"
    )


def test_complete_day_requires_80_percent_of_expected_readings(spark):
    reading_counts = [
        ("5min", 230),
        ("5min", 231),
        ("hourly", 19),
        ("hourly", 20),
        ("hourly", 27),
        ("5min", 9),
    ]
    rows = [
        (app_id, RUN_TIMESTAMP, 1, resolution)
        for app_id, (resolution, num_readings) in enumerate(reading_counts)
        for _ in range(num_readings)
    ]
    schema = "steam_app_id BIGINT, recorded_at TIMESTAMP, player_count BIGINT, data_resolution STRING"
    daily_df = activity.activity_daily(make_df(spark, schema, rows))
    assert list(
        by_game(daily_df, "completeness_ratio", "is_complete_day").values()
    ) == [
        (0.7986, False),
        (0.8021, True),
        (0.7917, False),
        (0.8333, True),
        (1.125, True),
        (0.0313, False),
    ]


def test_monthly_activity_prefers_steamcharts_even_when_value_is_null(spark):
    monthly_values = [
        ("steamcharts", "January 2020", "-"),
        ("kaggle", "Jan-20", "5"),
        ("kaggle", "Feb-20", "6"),
        ("kaggle", "Feb-20", "7"),
        ("steamcharts", "Last 30 Days", "8"),
    ]
    rows = [(1, *values, None, None, None, RUN_TIMESTAMP) for values in monthly_values]
    monthly_df = warehouse(spark, [1], monthly_players=rows)["fact_activity_monthly"]
    assert collect_sorted_rows(
        monthly_df, "activity_month", "avg_players", "source"
    ) == [
        (month_start(0), None, "steamcharts"),
        (month_start(1), 7.0, "kaggle"),
    ]


def test_price_freshness_changes_after_120_and_400_days(spark):
    daily_df = prices.fact_price_daily(
        price_spans(spark, [(0, 5, 0), (24 * 402, 0, 0)], today=402)
    )
    freshness_by_date = collect_by_key(daily_df, "price_date", "price_freshness")
    assert len(freshness_by_date) == 403
    actual = [freshness_by_date[day(n)] for n in (120, 121, 400, 401, 402)]
    assert actual == ["recent", "aging", "aging", "long_static", "free"]


def test_daily_price_uses_latest_change_and_forward_fills_columns_independently(spark):
    changes = [
        (0, None, 10),
        (25, 9, 0),
        (26, 5, 50),
        (48, None, None),
        (24 * 9, 1, 90),
    ]
    daily_df = prices.fact_price_daily(price_spans(spark, changes, today=3))
    assert collect_sorted_rows(
        daily_df, "price_date", "price_amount", "discount_pct", "is_on_sale"
    ) == [
        (day(1), Decimal(5), 50, True),
        (day(2), Decimal(5), 50, False),
        (day(3), Decimal(5), 50, False),
    ]


def test_discount_pct_change_does_not_split_episode(spark):
    changes = [
        (24 * n, 5, discount_pct)
        for n, discount_pct in [(0, 0), (1, 25), (2, 50), (5, 0), (6, 75)]
    ]
    episodes_df = prices.fact_discount_episode(price_spans(spark, changes, today=7))
    assert collect_sorted_rows(
        episodes_df.drop("steam_app_id", "sale_episode_key", "game_key")
    ) == [
        (day(1), day(4), 4, 50, 43.75, None, day(6)),
        (day(6), day(7), 2, 75, 75.0, day(4), None),
    ]
