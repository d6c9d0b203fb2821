"""Tests for the discount study: episode validation, outcome classification and summary reports."""

import pytest

from playtide.reports import discounts, explorer, pricing
from tests.rows import (
    by_game,
    collect_by_key,
    day,
    make_five_minute_daily_activity,
    make_df,
    parse_utc,
    collect_sorted_rows,
)

EPISODE_SCHEMA = """steam_app_id BIGINT, sale_start DATE, sale_episode_key STRING, sale_end DATE,
             sale_days BIGINT, max_discount_pct INT, avg_discount_pct DOUBLE, prev_sale_end DATE,
             next_sale_start DATE"""
EFFECT_SCHEMA = """steam_app_id BIGINT, sale_start DATE, max_discount_pct INT, lift_during DOUBLE,
            lift_post_early DOUBLE, lift_post_late DOUBLE, baseline_avg DOUBLE, during_avg DOUBLE,
            episode_status STRING, post_window_confounded BOOLEAN, sale_outcome STRING"""


def episode(game, previous_end=None, next_start=None):
    """Build a discount episode row for days 0 to 4, giving a study window from day -14 to day 32."""
    adjacent_sale_dates = [
        None if n is None else day(n) for n in (previous_end, next_start)
    ]
    return (game, day(0), f"e{game}", day(4), 5, 50, 50.0, *adjacent_sale_dates)


def make_player_levels(before=100, during=200, late=100, without=()):
    in_window = {
        n: before if n < 0 else during if n <= 11 else late for n in range(-14, 33)
    }
    outside_window = {-15: 1e9, 33: 1e9}
    return {
        n: level
        for n, level in (in_window | outside_window).items()
        if n not in without
    }


def run_discount_effect(spark, episodes, players):
    daily_df = make_five_minute_daily_activity(spark, players)
    return (
        discounts.discount_effect(make_df(spark, EPISODE_SCHEMA, episodes), daily_df),
        daily_df,
    )


def make_effects_df(spark, *lifts):
    """Build valid, unconfounded episodes from ``(game, discount_pct, lift)`` tuples."""
    rows = [
        (
            game,
            day(n),
            discount_pct,
            lift,
            None,
            0.0,
            1.0,
            1.0,
            "valid",
            False,
            "no_lift",
        )
        for n, (game, discount_pct, lift) in enumerate(lifts)
    ]
    return make_df(spark, EFFECT_SCHEMA, rows)


def test_episode_validation_rules_at_boundary_values(spark):
    cases = [
        ({}, {-15: 1, 33: 1}, "no_activity_data"),
        ({"previous_end": -14}, make_player_levels(), "baseline_contaminated"),
        ({"previous_end": -15}, make_player_levels(), "valid"),
        ({}, make_player_levels(without=[-14, -7, -1]), "insufficient_baseline"),
        ({}, make_player_levels(without=[-14, -1]), "valid"),
        ({}, make_player_levels(without=[0, 4]), "insufficient_during"),
        ({}, make_player_levels(without=[4]), "valid"),
        ({}, make_player_levels(without=range(12, 19)), "insufficient_post"),
        ({}, make_player_levels(without=range(5, 18)), "valid"),
    ]
    effects_df, _ = run_discount_effect(
        spark,
        [
            episode(game, **adjacent_sales)
            for game, (adjacent_sales, _, _) in enumerate(cases)
        ],
        {game: daily_averages for game, (_, daily_averages, _) in enumerate(cases)},
    )
    assert list(by_game(effects_df, "episode_status").values()) == [
        status for *_, status in cases
    ]


def test_classifies_outcomes_and_flags_confounded_windows(spark):
    players = {
        1: make_player_levels(during=104),
        2: make_player_levels(late=109),
        3: make_player_levels(late=111),
        4: make_player_levels(late=89),
        5: make_player_levels(before=0),
    }
    episodes = [
        episode(1, next_start=32),
        episode(2, next_start=33),
        *map(episode, (3, 4, 5)),
    ]
    effects_df, _ = run_discount_effect(spark, episodes, players)
    assert by_game(
        effects_df, "sale_outcome", "post_window_confounded", "lift_during IS NULL"
    ) == {
        1: ("no_lift", True, False),
        2: ("returned_to_baseline", False, False),
        3: ("elevated_after", False, False),
        4: ("below_baseline_after", False, False),
        5: ("below_baseline_after", False, True),
    }


def test_daily_effects_reconcile_with_episode_lift(spark):
    effects_df, daily_df = run_discount_effect(
        spark, [episode(1)], {1: make_player_levels() | {2: 450}}
    )
    daily_effects_df = discounts.discount_effect_daily(effects_df, daily_df)
    assert collect_by_key(
        daily_effects_df.groupBy("phase").count(), "phase", "count"
    ) == {
        "before": 14,
        "during": 5,
        "first_week_after": 7,
        "weeks_2_4_after": 21,
    }
    during_df = daily_effects_df.filter("phase = 'during'")
    assert collect_sorted_rows(
        during_df, "avg(vs_baseline) - 1", "max(lift_during)"
    ) == [(1.5, 1.5)]


def test_study_window_is_configurable(spark):
    episodes_df = make_df(spark, EPISODE_SCHEMA, [episode(1, next_start=15)])
    daily_df = make_five_minute_daily_activity(spark, {1: make_player_levels()})
    effects_df = discounts.discount_effect(
        episodes_df, daily_df, window=discounts.StudyWindow(3, 2, 10)
    )
    columns = (
        "baseline_days",
        "post_early_days",
        "post_late_days",
        "post_window_confounded",
    )
    assert collect_sorted_rows(effects_df, *columns) == [(3, 2, 8, False)]


def test_summaries_return_only_fixed_categories_for_empty_input(spark):
    empty_df = make_effects_df(spark)
    assert collect_sorted_rows(discounts.discount_typical(empty_df)) == []
    by_depth_df = discounts.discount_by_depth(empty_df)
    assert (
        collect_sorted_rows(by_depth_df, "n_discounts", "few_cases", "depth_matters")
        == [(0, True, None)] * 3
    )
    assert (
        collect_sorted_rows(
            discounts.discount_outcome_shares(empty_df), "episodes", "share"
        )
        == [(0, None)] * 4
    )


@pytest.mark.parametrize(("deep_lift", "matters"), [(0.34, False), (0.36, True)])
def test_depth_matters_when_deepest_bucket_lift_exceeds_others_by_threshold(
    spark, deep_lift, matters
):
    effects_df = make_effects_df(
        spark,
        (1, 49, 0.0),
        (1, 50, 0.2),
        (2, 74, 0.3),
        (2, 75, deep_lift),
        (3, 90, None),
    )
    by_depth_df = discounts.discount_by_depth(effects_df)
    assert collect_sorted_rows(
        by_depth_df, "bucket_order", "n_discounts", "n_games", "depth_matters"
    ) == [
        (1, 1, 1, matters),
        (2, 2, 2, matters),
        (3, 1, 2, matters),
    ]


def test_middle_lift_is_lower_median_for_even_episode_count(spark):
    effects_df = make_effects_df(
        spark, (1, 50, 0.75), (1, 50, 0.04), (1, 50, 0.25), (1, 50, 1.0)
    )
    summary_df = discounts.game_discount_summary(effects_df)
    assert collect_sorted_rows(
        summary_df, "bumped_episodes", "median_lift", "middle_lift"
    ) == [(3, 0.5, 0.25)]


def test_sale_starts_are_counted_within_and_across_days(spark):
    changes = [
        ("01 10", 10),
        ("01 11", 0),
        ("01 12", 20),
        ("02 10", 30),
        ("05 10", 0),
        ("09 10", 5),
    ]
    rows = [
        (1, parse_utc(f"2020-01-{day_hour}:00"), discount_pct)
        for day_hour, discount_pct in changes
    ]
    rows += [(2, parse_utc("2020-01-01"), 50), (2, parse_utc("2020-01-02"), 0)]
    prices_df = make_df(
        spark, "steam_app_id BIGINT, observed_at TIMESTAMP, discount_pct INT", rows
    )
    snapshot_df = prices_df.selectExpr(
        "*", "61 shop_id", "'i' itad_game_id", "discount_pct > 0 is_on_sale"
    )
    assert collect_sorted_rows(pricing.sale_starts(snapshot_df)) == [
        (1, 6, 3, 30, parse_utc("2020-01-01 10:00"))
    ]


def test_sentiment_differs_only_beyond_five_percentage_points(spark):
    def make_reviews(game, minutes, positive_count, total=20):
        return [(game, minutes, n < positive_count) for n in range(total)]

    rows = (
        make_reviews(1, 119, 15)
        + make_reviews(1, None, 16)
        + make_reviews(1, 600, 0, total=19)
    )
    rows += (
        make_reviews(2, 120, 10)
        + make_reviews(2, 11_999, 12)
        + make_reviews(3, 0, 12)
        + make_reviews(3, 12_000, 10)
    )
    schema = "steam_app_id BIGINT, playtime_at_review_minutes INT, voted_up BOOLEAN"
    sentiment_df = explorer.sentiment_by_playtime(make_df(spark, schema, rows))
    assert collect_sorted_rows(
        sentiment_df, "steam_app_id", "bucket_order", "tendency"
    ) == [
        (1, 1, "same"),
        (1, 5, "same"),
        (2, 2, "more"),
        (2, 4, "more"),
        (3, 1, "less"),
        (3, 5, "less"),
    ]
