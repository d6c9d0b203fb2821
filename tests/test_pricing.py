"""Tests for the discount and price summaries, using hand-calculated expected values."""

from decimal import Decimal

import pytest

from tests.rows import (
    by_game,
    collect_by_key,
    day,
    make_five_minute_daily_activity,
    make_df,
    make_warehouse,
    collect_sorted_rows,
    warehouse,
)

EFFECT_SCHEMA = """steam_app_id BIGINT, sale_start DATE, max_discount_pct INT, lift_during DOUBLE,
             lift_post_early DOUBLE, lift_post_late DOUBLE, sale_outcome STRING, episode_status STRING,
             post_window_confounded BOOLEAN"""


@pytest.fixture
def studied(spark):
    """Return a warehouse with four clean discount episodes, one confounded and one invalid."""
    effect_rows = [
        (1, day(0), 75, 1.0, 0.5, None, "elevated_after", "valid", False),
        (1, day(90), 90, 3.0, None, None, "elevated_after", "valid", False),
        (1, day(180), 74, 0.5, 0.25, 0.0, "returned_to_baseline", "valid", False),
        (2, day(0), 50, None, 0.0, 0.5, "below_baseline_after", "valid", False),
        (3, day(0), 49, 3.0, 9.0, 9.0, "no_lift", "valid", True),
        (3, day(90), 10, 9.0, 9.0, 9.0, None, "insufficient_post", False),
    ]
    games_df = make_df(
        spark, "steam_app_id BIGINT, name STRING", [(1, "A"), (2, "B"), (3, "C")]
    )
    return make_warehouse(
        spark,
        discount_effect=make_df(spark, EFFECT_SCHEMA, effect_rows),
        dim_game=games_df,
    )


def make_pricing_warehouse(spark, discounts_by_game):
    """Build a warehouse from ``{app ID: {day offset: discount percent}}`` with a regular price of 20 in the main store."""

    def make_price_change(app_id, day_offset, discount_pct):
        deal = {
            "cut": discount_pct,
            "price": {"amount": 20 - discount_pct / 5, "currency": "EUR"},
            "regular": {"amount": 20},
        }
        return {
            "itad_game_id": f"i{app_id}",
            "timestamp": f"{day(day_offset)}T08:00:00Z",
            "shop": {"id": 61},
            "deal": deal,
        }

    fetch_rows = [
        (
            f"f{app_id}",
            app_id,
            "2026-10-01T00:00:00Z",
            0,
            [make_price_change(app_id, *change) for change in changes.items()],
        )
        for app_id, changes in discounts_by_game.items()
    ]
    return warehouse(spark, list(discounts_by_game), price_fetches=fetch_rows)


def test_typical_lifts_aggregate_clean_episodes_and_omit_empty_groups(studied):
    columns = (
        "discount_group",
        "phase_order",
        "phase",
        "median_lift",
        "mean_lift",
        "n_discounts",
        "n_games",
    )
    assert collect_sorted_rows(studied["discount_typical"], *columns) == [
        ("75_or_more", 1, "before", 0.0, 0.0, 2, 1),
        ("75_or_more", 2, "during", 2.0, 2.0, 2, 1),
        ("75_or_more", 3, "first_week_after", 0.5, 0.5, 2, 1),
        ("75_or_more", 4, "weeks_2_4_after", None, None, 2, 1),
        ("all", 1, "before", 0.0, 0.0, 4, 2),
        ("all", 2, "during", 1.0, 1.5, 4, 2),
        ("all", 3, "first_week_after", 0.25, 0.25, 4, 2),
        ("all", 4, "weeks_2_4_after", 0.25, 0.25, 4, 2),
    ]


def test_outcome_shares_and_pool_weights_use_only_clean_episodes(studied):
    assert collect_by_key(
        studied["discount_outcome_shares"], "sale_outcome", "episodes", "share"
    ) == {
        "no_lift": (0, 0.0),
        "returned_to_baseline": (1, 0.25),
        "elevated_after": (2, 0.5),
        "below_baseline_after": (1, 0.25),
    }
    assert by_game(
        studied["discount_pool_weights"], "clean_episodes", "pool_share"
    ) == {1: (3, 0.75), 2: (1, 0.25)}


def test_top_lifts_include_confounded_episodes_and_sort_nulls_last(studied):
    assert collect_sorted_rows(
        studied["top_discount_lifts"], "position", "name", "sale_start", "lift_during"
    ) == [
        (1, "A", day(90), 3.0),
        (2, "C", day(0), 3.0),
        (3, "A", day(0), 1.0),
        (4, "A", day(180), 0.5),
        (5, "B", day(0), None),
    ]


def test_sale_vs_regular_days_excludes_days_without_price(spark):
    daily_df = make_five_minute_daily_activity(
        spark, {1: {0: 999.0, 1: 10.0, 2: 0.0, 3: 40.0, 4: 60.0, 5: 20.0}, 2: {1: 5.0}}
    )
    wh = make_pricing_warehouse(spark, {1: {1: 0, 3: 50, 5: 0}}).with_tables(
        {"fact_activity_daily": daily_df}
    )
    assert collect_sorted_rows(wh["sale_vs_regular_days"]) == [
        (1, False, 3, 10.0),
        (1, True, 2, 50.0),
    ]


def test_current_discounts_lists_active_discounts_largest_first(spark):
    wh = make_pricing_warehouse(
        spark,
        {
            1: {0: 25},
            2: {0: 90, 9: 0},
            3: {0: 10, 5: 50},
            4: {3: 25},
            5: {0: 0, 9000: 80},
        },
    )
    columns = ("position", "steam_app_id", "price_date", "price_amount", "discount_pct")
    assert collect_sorted_rows(wh["current_discounts"], *columns) == [
        (1, 3, wh.today, Decimal(10), 50),
        (2, 1, wh.today, Decimal(15), 25),
        (3, 4, wh.today, Decimal(15), 25),
    ]


def test_episodes_in_range_includes_episode_ending_day_before_first_activity(spark):
    periods = [(1, 0, 8), (1, 1, 9), (1, 14, 15), (1, 20, 30), (1, 21, 30), (2, 0, 30)]
    schema = "steam_app_id BIGINT, sale_start DATE, sale_end DATE, max_discount_pct INT"
    wh = make_warehouse(
        spark,
        fact_discount_episode=make_df(
            spark,
            schema,
            [(app_id, day(start), day(end), 10) for app_id, start, end in periods],
        ),
        fact_activity_daily=make_five_minute_daily_activity(
            spark, {1: {10: 1.0, 20: 1.0}}
        ),
    )
    assert collect_sorted_rows(wh["episodes_in_range"]) == [
        (1, day(start), day(end), 10, day(10), day(20))
        for start, end in ((1, 9), (14, 15), (20, 30))
    ]
