"""Tests for post-launch retention and the twelve-month activity trend."""

import math

import pytest

from playtide.reports import lifecycle, trend
from tests.rows import (
    by_game,
    collect_by_key,
    make_df,
    month_start,
    make_monthly_activity,
    collect_sorted_rows,
)


def games(spark, ids, undated=()):
    rows = [
        (game, None if game in undated else month_start(0).replace(day=20), None)
        for game in ids
    ]
    return make_df(
        spark,
        "steam_app_id BIGINT, release_date DATE, steam_release_context STRING",
        rows,
    )


def run_game_lifecycle(spark, players):
    monthly_df = make_monthly_activity(spark, players)
    return lifecycle.game_lifecycle(games(spark, players), monthly_df), monthly_df


def test_lifecycle_status_reports_why_launch_is_not_measured(spark):
    players = {1: {0: None}, 2: {0: 5}, 3: {-1: 5}, 4: {2: 5, 12: 5}, 5: {1: 5}}
    lifecycle_df = lifecycle.game_lifecycle(
        games(spark, players, undated=[2]), make_monthly_activity(spark, players)
    )
    assert by_game(
        lifecycle_df, "lifecycle_status", "launch_peak_avg", "pre_release_months"
    ) == {
        1: ("no_monthly_data", None, 0),
        2: ("no_release_date", None, 0),
        3: ("released_after_coverage", None, 0),
        4: ("launch_not_observed", None, 0),
        5: ("launch_observed", 5.0, 0),
    }


def test_lifecycle_pattern_thresholds_are_30_60_and_100_percent(spark):
    players = {
        retention_pct: {0: 100, 12: retention_pct}
        for retention_pct in (29, 30, 59, 60, 100, 101)
    }
    lifecycle_df, _ = run_game_lifecycle(
        spark, players | {1: {0: 100, 11: 50}, 2: {0: 0, 12: 0}}
    )
    assert by_game(lifecycle_df, "lifecycle_pattern") == {
        1: "insufficient_history",
        2: "growing",
        29: "front_loaded",
        30: "gradual_decline",
        59: "gradual_decline",
        60: "sustained",
        100: "sustained",
        101: "growing",
    }


def test_peak_ties_use_earliest_month_and_pre_release_base_requires_10_percent_of_peak(
    spark,
):
    lifecycle_df, _ = run_game_lifecycle(
        spark, {1: {-1: 9, 1: 100, 3: 100, 4: 500}, 2: {-2: 10, 0: 100}}
    )
    assert by_game(lifecycle_df, "launch_peak_month_index", "launch_type") == {
        1: (1, "fresh_launch"),
        2: (0, "pre_release_base"),
    }


def test_recovery_requires_drop_to_50_percent_then_three_months_at_75_percent(spark):
    series = {
        1: [100, 50, 75, 75, 75],
        2: [100, 51, 90, 90, 90],
        3: [100, 50, 75, 75, 72],
        4: [100],
    }
    players = {
        game: dict(enumerate(monthly_averages))
        for game, monthly_averages in series.items()
    }
    players[5] = {0: 100, 1: 0, 12: 200, 13: 101, 20: 1}
    recovery_df = lifecycle.lifecycle_recovery(*run_game_lifecycle(spark, players))
    columns = (
        "first_recovery_month_index",
        "max_recovery_ratio",
        "has_new_high_after_year1",
    )
    assert by_game(recovery_df, *columns) == {
        1: (4, 1.5, False),
        2: (None, None, False),
        3: (None, 1.48, False),
        4: (None, None, None),
        5: (20, None, True),
    }
    assert collect_sorted_rows(
        lifecycle.comeback_games(recovery_df).filter("steam_app_id = 1")
    ) == [
        (1, "latest", 75.0, 0.75, 2, 0),
        (1, "lowest", 50.0, 0.5, 2, 0),
    ]


def test_typical_curve_excludes_games_with_under_one_year_of_history(spark):
    players = {
        1: {0: 100, 4: 10, 12: 20},
        2: {0: 10, 4: 3, 12: 6, 25: 1},
        3: {0: 1, 4: 1},
    }
    typical_curve_df = lifecycle.lifecycle_typical_curve(
        lifecycle.lifecycle_curve(*run_game_lifecycle(spark, players))
    )
    assert collect_by_key(
        typical_curve_df, "month_index", "median_vs_launch_peak"
    ) == pytest.approx({0: 1.0, 4: 0.2, 12: 0.4})
    assert collect_sorted_rows(
        typical_curve_df, "plateau_vs_launch_peak", "n_games_total"
    )[0] == pytest.approx((0.3, 2))


def test_activity_health_assigns_each_class_and_ranks_within_tier(spark):
    players = {
        1: {n: 100 * 1.05**n for n in range(12)},
        2: {n: 100 * 0.95**n for n in range(12)},
        3: {n: 100 for n in range(12)},
        4: {-5: 0} | {n: 7 for n in range(3, 12)},
        5: {n: 20 * 1.05**n * (9 if n % 2 else 1) for n in range(12)},
        6: {0: 0} | {n: 1000 for n in range(4, 12)},
        7: {n: 100_000 for n in range(1, 12)},
        8: {12: None},
    }
    trends_df = trend.activity_trend(
        games(spark, players), make_monthly_activity(spark, players)
    )
    health_df = trend.activity_health(trends_df)
    assert by_game(health_df, "health_class", "size_tier", "trend_rank_in_tier") == {
        1: ("growing", "small", 2),
        2: ("declining", "small", 5),
        3: ("stable", "small", 3),
        4: ("stable", "small", 3),
        5: ("volatile", "small", 1),
        6: ("insufficient_history", "medium", None),
        7: ("too_recent", "very_large", None),
        8: ("no_monthly_data", None, None),
    }
    fits = by_game(health_df, "trend_monthly_pct", "trend_r2", "volatility")
    assert fits[1] == pytest.approx((0.05, 1, 0), abs=1e-12)
    assert fits[3] == (0, 1, 0)


def test_backtest_excludes_holdout_months_from_fit(spark):
    growth = {n: 100 * 1.1**n for n in range(12)}
    players = {
        1: growth | {12: 100 * 1.1**12, 13: 0, 14: 1},
        2: dict(list(growth.items())[4:]),
    }
    backtest_df = trend.activity_trend_backtest(make_monthly_activity(spark, players))
    errors = collect_by_key(backtest_df, "activity_month", "abs_log_error")
    assert errors == pytest.approx(
        {
            month_start(12): 0,
            month_start(13): None,
            month_start(14): math.log(100 * 1.1**14),
        },
        abs=1e-9,
    )
