"""Tests for the anomaly reports, using hand-computed expected values."""

import hashlib
from datetime import date, timedelta

import pytest

from playtide.reports import events
from tests.rows import (
    by_game,
    collect_by_key,
    day,
    make_df,
    parse_utc,
    make_warehouse,
    collect_sorted_rows,
)

SCORE_SCHEMA = """steam_app_id BIGINT, activity_date DATE, z_score DOUBLE, avg_players DOUBLE,
            baseline_players DOUBLE, anomaly_status STRING, is_anomaly BOOLEAN, direction STRING"""
GAME_SCHEMA = "steam_app_id BIGINT, game_key STRING, name STRING, release_date DATE"
EPISODE_SCHEMA = (
    "steam_app_id BIGINT, sale_start DATE, sale_end DATE, max_discount_pct INT"
)


def make_score_row(game, activity_date, z_score=0.5, players=100.0):
    activity_date = (
        day(activity_date) if isinstance(activity_date, int) else activity_date
    )
    return (
        game,
        activity_date,
        z_score,
        players,
        100.0,
        "scored",
        abs(z_score) >= 3,
        "spike" if z_score > 0 else "drop",
    )


def make_market_warehouse(spark, scores, episodes=()):
    games = [
        (game, f"k{game}", f"Game {game}", day(20) if game == 1 else None)
        for game in range(1, 6)
    ]
    return make_warehouse(
        spark,
        anomaly_scores=make_df(spark, SCORE_SCHEMA, scores),
        dim_game=make_df(spark, GAME_SCHEMA, games),
        fact_discount_episode=make_df(
            spark,
            EPISODE_SCHEMA,
            [
                (game, day(start), day(end), discount_pct)
                for game, start, end, discount_pct in episodes
            ],
        ),
    )


@pytest.fixture
def flagged(spark):
    """Three games spike on day 1 while a fourth drops, and only two spike on day 2."""
    scores = [
        *(make_score_row(game, 1, 20.0, 900.0) for game in (1, 2, 3)),
        make_score_row(4, 1, -5.0, 50.0),
        make_score_row(5, 1, 2.9),
        make_score_row(1, 2, 9.0, 300.0),
        make_score_row(2, 2, 5.0, 120.0),
        make_score_row(1, 3, -4.0, 25.0),
        make_score_row(4, 4, 3.0, 200.0),
    ]
    return make_market_warehouse(spark, scores, [(1, 1, 2, 30)])


def test_sale_and_seven_day_release_windows_are_inclusive(spark):
    days = [9, 10, 12, 13, 14, 15, 27, 28]
    w = make_market_warehouse(
        spark,
        [*(make_score_row(1, n) for n in days), make_score_row(2, 20)],
        [(1, 10, 14, 60), (3, 0, 40, 10)],
    )
    columns = ("during_sale", "sale_start", "sale_discount_pct", "near_release")
    assert collect_by_key(w["market_anomalies"], "activity_date", *columns) == {
        day(9): (False, None, None, False),
        day(10): (True, day(10), 60, False),
        day(12): (True, day(10), 60, False),
        day(13): (True, day(10), 60, True),
        day(14): (True, day(10), 60, True),
        day(15): (False, None, None, True),
        day(20): (False, None, None, False),
        day(27): (False, None, None, True),
        day(28): (False, None, None, False),
    }
    keys = collect_sorted_rows(
        w["market_anomalies"].filter("steam_app_id = 2"), "anomaly_key", "game_key"
    )
    assert keys == [(hashlib.md5(b"2|2020-01-21").hexdigest(), "k2")]


def test_market_wide_flag_requires_three_games_in_same_direction(flagged):
    first_days_df = flagged["market_anomalies"].filter("activity_date <= '2020-01-03'")
    columns = (
        "day(activity_date) - 1",
        "steam_app_id",
        "games_flagged_same_day",
        "is_market_wide",
    )
    assert collect_sorted_rows(first_days_df, *columns) == [
        (1, 1, 3, True),
        (1, 2, 3, True),
        (1, 3, 3, True),
        (1, 4, 1, False),
        (1, 5, None, False),
        (2, 1, 2, False),
        (2, 2, 2, False),
    ]


def test_anomaly_kinds_count_flags_dates_games_and_sales(flagged):
    assert collect_by_key(
        flagged["anomaly_kinds"], "kind", "flags", "dates", "games", "flags_during_sale"
    ) == {
        "market_wide": (3, 1, 3, 1),
        "surge": (3, 2, 3, 1),
        "drop": (2, 2, 2, 0),
    }


def test_top_anomalies_exclude_market_wide_flags_and_rank_by_magnitude(flagged):
    assert collect_sorted_rows(
        flagged["top_anomalies"], "position", "name", "z_score"
    ) == [
        (1, "Game 1", 9.0),
        (2, "Game 2", 5.0),
        (3, "Game 4", -5.0),
        (4, "Game 1", -4.0),
        (5, "Game 4", 3.0),
    ]


def test_biggest_moment_weights_halving_and_doubling_equally(flagged):
    assert by_game(
        flagged["biggest_moment"], "activity_date", "direction", "vs_baseline"
    ) == {
        1: (day(3), "drop", 0.25),
        2: (day(2), "spike", 1.2),
        4: (day(1), "drop", 0.5),
    }


def test_surge_rate_sensitivity_computes_leave_one_out_ratio_per_discounted_game(spark):
    surge_days = {1: (0, 1, 5), 2: (0, 6, 7), 3: (8,)}
    scores = [
        make_score_row(game, n, 4.0 if n in days else 0.5)
        for game, days in surge_days.items()
        for n in range(10)
    ]
    sensitivity_df = make_market_warehouse(
        spark, scores, [(1, 0, 1, 50), (2, 0, 3, 80)]
    )["surge_rate_sensitivity"]
    overall_ratio = pytest.approx((3 / 6) / (3 / 14))
    assert by_game(
        sensitivity_df,
        "deep_days",
        "deep_surges",
        "deep_to_none_ratio",
        "ratio_without_game",
    ) == {
        1: (2, 2, overall_ratio, pytest.approx((1 / 4) / (2 / 6))),
        2: (4, 1, overall_ratio, pytest.approx((2 / 2) / (1 / 8))),
    }


@pytest.mark.parametrize("max_flags", [0, 100])
def test_local_days_respect_dst_and_require_230_readings(spark, monkeypatch, max_flags):
    monkeypatch.setattr(events, "MAX_BROADCAST_FLAGS", max_flags)
    winter = date(2020, 1, 10)
    dst_start = date(2020, 3, 29)
    dst_end = date(2020, 10, 25)
    # game -> (flagged date, first reading in UTC, number of readings, players per reading)
    series = {
        1: (dst_start, "2020-03-28 12:00", 600, 101),
        2: (dst_end, "2020-10-24 12:00", 600, 95),
        3: (winter, "2020-01-09 23:00", 230, 150),
        4: (winter, "2020-01-09 22:55", 230, 150),
        5: (winter, "2020-01-10 23:00", 10, 150),
    }
    readings = [
        (game, parse_utc(start) + timedelta(minutes=5 * n), players, "5min")
        for game, (_, start, count, players) in series.items()
        for n in range(count)
    ]
    schema = "steam_app_id BIGINT, recorded_at TIMESTAMP, player_count BIGINT, data_resolution STRING"
    activity_df = make_df(
        spark, schema, [*readings, (4, parse_utc("2020-01-10 22:00"), 1, "hourly")]
    )
    w = make_market_warehouse(
        spark,
        [
            make_score_row(1, winter),
            *(make_score_row(game, row[0], 4.0) for game, row in series.items()),
        ],
    )
    w = w.with_tables({"fact_player_activity": activity_df})
    assert by_game(
        w["day_boundary_shift"], "local_readings", "local_avg_players", "shift", "band"
    ) == {
        1: (23 * 12, 101.0, pytest.approx(0.01), "under_2pct"),
        2: (25 * 12, 95.0, pytest.approx(0.05), "2_to_10pct"),
        3: (230, 150.0, 0.5, "over_10pct"),
        4: (229, 150.0, None, "too_few_readings"),
        5: (0, None, None, "too_few_readings"),
    }
    assert collect_by_key(w["day_boundary_summary"], "band", "flags", "max_shift") == {
        "under_2pct": (1, pytest.approx(0.01)),
        "2_to_10pct": (1, pytest.approx(0.05)),
        "over_10pct": (1, 0.5),
        "too_few_readings": (2, None),
    }
