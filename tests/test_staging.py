"""Tests for deduplication precedence and invalid value handling in staging."""

import json
from decimal import Decimal

import pytest

from playtide.staging import games, logs, readings
from playtide.staging.monthly import warn_unparseable_months
from tests.rows import (
    RUN_TIMESTAMP,
    by_game,
    collect_by_key,
    parse_utc,
    raw,
    responses,
    collect_sorted_rows,
    warehouse,
)

EARLY = "2026-09-25T05:00:00Z"
LATE = "2026-09-26T05:00:00Z"


def make_override(source, game_id="x", status="matched_manual"):
    return {"source": source, "source_game_id": game_id, "status": status}


def make_price_record(timestamp, amount, discount_pct, itad_game_id="i"):
    deal = {"cut": discount_pct, "price": {"amount": amount}}
    return {
        "itad_game_id": itad_game_id,
        "timestamp": timestamp,
        "shop": {"id": 61},
        "deal": deal,
    }


def test_game_is_active_only_if_flag_is_missing_or_affirmative(spark):
    flags = [None, "", "TRUE", "True ", "\t1\n", "yes", " ", "false", "0", "maybe"]
    tracked = [
        {"steam_app_id": app_id, "is_active": flag} for app_id, flag in enumerate(flags)
    ]
    staged = warehouse(spark, tracked_games=tracked)["stage_tracked_games"]
    assert collect_sorted_rows(games.active_games(staged), "steam_app_id") == [
        (app_id,) for app_id in range(6)
    ]
    assert collect_sorted_rows(games.active_games(staged, [1, 4]), "steam_app_id") == [
        (1,),
        (4,),
    ]
    with pytest.raises(games.InactiveGameError, match=r"\[7, 99\]"):
        games.active_games(staged, [1, 7, 99])


def test_invalid_overrides_are_reported_and_retained(spark):
    overrides = [
        make_override("itad"),
        make_override("itad"),
        make_override("ITAD"),
        make_override("opencritic", ""),
        make_override("opencritic", status=None),
        None,
    ]
    w = warehouse(
        spark,
        tracked_games=[
            {"steam_app_id": 1, "overrides": overrides},
            {"steam_app_id": 2},
        ],
    )
    assert by_game(w["stage_tracked_games"], "override_count", "bad_overrides") == {
        1: (6, 5),
        2: (0, 0),
    }
    assert list(
        collect_by_key(w["stage_overrides"], "entry_no", "problem").values()
    ) == [
        None,
        "repeated_source",
        "unknown_source",
        "match_without_id",
        "unknown_status",
        "unknown_source",
    ]


def test_match_is_superseded_by_override_but_not_by_failed_lookup(spark):
    match_response = {"found": True, "game": {"id": "auto"}}
    tracked = [{"steam_app_id": 1}, {"steam_app_id": 2}]
    tracked.append(
        {"steam_app_id": 3, "overrides": [make_override("Itad", "", "no_coverage")]}
    )
    lookups = responses(
        "id_lookup",
        (1, match_response),
        (2, match_response),
        (3, match_response),
        run=EARLY,
    )
    lookups += responses(
        "id_lookup", (1, "", 500), (2, {"found": False}), run=LATE, first_id=9
    )
    mapping = warehouse(spark, tracked_games=tracked, api_responses=lookups)[
        "source_id_mapping"
    ]
    assert by_game(mapping, "status", "source_game_id") == {
        1: ("matched_auto", "auto"),
        2: ("not_found", None),
        3: ("no_coverage", None),
    }


def test_dedup_prefers_hourly_over_backfill_unless_count_is_null(spark):
    hourly = [(1, "g", 5, RUN_TIMESTAMP, "a"), (2, "g", None, RUN_TIMESTAMP, "z")]
    backfill = [
        (1, RUN_TIMESTAMP, 9, "5min", RUN_TIMESTAMP, "z"),
        (2, RUN_TIMESTAMP, 9, "5min", RUN_TIMESTAMP, "a"),
        (2, RUN_TIMESTAMP, 0, "5min", RUN_TIMESTAMP, "b"),
        (2**40, RUN_TIMESTAMP, 1, "5min", RUN_TIMESTAMP, "b"),
        (2**40, RUN_TIMESTAMP, 2, "5min", RUN_TIMESTAMP, "b"),
    ]
    counts = readings.hourly_counts(raw(spark, "hourly_readings", hourly)).union(
        readings.backfill_counts(raw(spark, "backfill_readings", backfill))
    )
    deduplicated = readings.deduplicate_readings(counts)
    assert by_game(deduplicated, "player_count", "data_resolution") == {
        1: (5, "hourly"),
        2: (0, "5min"),
        2**40: (2, "5min"),
    }


def test_latest_app_details_replace_entire_record(spark):
    older_json = json.dumps({"name": "old", "developers": ["gone"]})
    newer_details = {
        "metacritic": {"score": "81"},
        "developers": [None],
        "publishers": ["a", None, "a"],
    }
    fetches = [
        ("a", 1, EARLY, older_json),
        ("b", 1, LATE, json.dumps(newer_details)),
        ("c", 1, RUN_TIMESTAMP, None),
        ("d", 2, RUN_TIMESTAMP, '{"name": "cut off", "type'),
        (
            "e",
            3,
            RUN_TIMESTAMP,
            json.dumps(
                {"name": " x ", "metacritic": {"score": "tbd"}, "publishers": [""]}
            ),
        ),
    ]
    details = warehouse(spark, detail_fetches=fetches)["stage_app_details"]
    assert by_game(details, "name", "metacritic_score", "developers", "publishers") == {
        1: (None, 81, None, "a, a"),
        2: (None, None, None, None),
        3: (" x ", None, None, ""),
    }


def test_dedup_drops_spurious_zero_price_unless_fetched_later(spark):
    noon = "2020-01-01T12:00:00+00:00"
    same_instant = "2020-01-01T13:00:00+01:00"
    fetches = [
        (
            "a",
            1,
            EARLY,
            0,
            [
                make_price_record(noon, 0, 0),
                make_price_record(same_instant, 9.99, 50),
                make_price_record("soon", 1, 1),
            ],
        ),
        (
            "b",
            2,
            EARLY,
            0,
            [
                make_price_record(noon, 9.99, 50, "j"),
                make_price_record(noon, 1, 1, None),
            ],
        ),
        ("c", 2, LATE, 0, [make_price_record(noon, 0, 0, "j")]),
    ]
    price_changes = warehouse(spark, price_fetches=fetches)["stage_price_history"]
    assert by_game(price_changes, "price_amount") == {
        1: Decimal("9.99"),
        2: Decimal("0.00"),
    }


def test_keeps_latest_review_and_nulls_out_of_range_timestamp(spark):
    def make_review(review_id, updated_at, votes_up):
        return {
            "recommendationid": review_id,
            "timestamp_updated": updated_at,
            "votes_up": votes_up,
        }

    fetches = [
        (
            "a",
            1,
            EARLY,
            None,
            [
                make_review("r", 900, 1),
                make_review("s", 2**62, 4),
                make_review(None, 1, 1),
            ],
        ),
        ("b", 1, LATE, None, [make_review("r", None, 2), make_review("r", 60, 3)]),
    ]
    staged = warehouse(spark, review_fetches=fetches)["stage_reviews"]
    assert collect_by_key(
        staged, "recommendation_id", "review_updated_at", "votes_up"
    ) == {
        "r": (parse_utc("1970-01-01 00:01"), 3),
        "s": (None, 4),
    }


def test_unscored_critic_review_does_not_fall_back_to_older_version(spark):
    def make_review(review_id, score, language="en-us"):
        return {
            "review_id": review_id,
            "np_score": score,
            "language": language,
            "platforms": [],
        }

    fetches = [
        (
            "a",
            1,
            "c",
            EARLY,
            [
                make_review("gone", 80),
                make_review("kept", 120),
                make_review("loud", 5, "EN-US"),
            ],
        ),
        ("b", 1, "c", LATE, [make_review("gone", None)]),
    ]
    staged = warehouse(spark, critic_fetches=fetches)["stage_critic_reviews"]
    assert collect_sorted_rows(staged, "review_id", "platform_name") == [("kept", None)]


def test_unparseable_archive_months_are_reported_and_retained(spark, caplog):
    labels = ["Sep-25", "13-25", "13-25"]
    archive = [
        {"steam_app_id": 1, "source": "kaggle", "month_label": label}
        for label in labels
    ]
    w = warehouse(spark, monthly_players=archive)
    assert w["stage_monthly_archive"].count() == 3
    assert collect_sorted_rows(w["unreadable_month_labels"]) == [
        ("kaggle", 1, "13-25", 2)
    ]
    warn_unparseable_months(w["unreadable_month_labels"], "kaggle")
    assert "2 row(s) from kaggle" in caplog.text


def test_invalid_result_files_are_rejected_entirely_with_reason(spark):
    def make_result_file(*results, **metadata):
        metadata = {"invocation_id": "i", "generated_at": RUN_TIMESTAMP} | metadata
        return json.dumps({"metadata": metadata, "results": list(results)})

    valid_result = {"unique_id": "model.a", "status": "success"}
    files = [
        make_result_file(
            valid_result, valid_result | {"status": "error"}, invocation_started_at=LATE
        ),
        make_result_file(valid_result)[:-3],
        make_result_file(valid_result, generated_at="yesterday"),
        make_result_file(valid_result, {"unique_id": "test.b"}),
        make_result_file(valid_result, invocation_started_at=EARLY),
        make_result_file(valid_result, generated_at=EARLY),
    ]
    log_rows = [
        {"write_id": n, "started_at": LATE, "run_results": text}
        for n, text in enumerate(files)
    ]
    w = warehouse(spark, stage_log=log_rows)
    assert list(
        collect_by_key(
            logs.result_files(w["stage_log"]), "write_id", "rejection"
        ).values()
    ) == [
        None,
        "unreadable",
        "incomplete_metadata",
        "incomplete_result",
        "stale",
        "stale",
    ]
    assert collect_sorted_rows(
        w["stage_build_results"], "resource_type", "is_error"
    ) == [("model", True)]
