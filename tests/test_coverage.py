"""Tests for warehouse data coverage reports, using hand-computed expected values."""

from datetime import date

import pytest

from playtide.domain import BACKFILL_LOG
from tests.rows import (
    RUN_TIMESTAMP,
    by_game,
    make_df,
    parse_utc,
    responses,
    make_warehouse,
    collect_sorted_rows,
    warehouse,
)

EARLIER = "2026-09-30T09:00:00Z"
LATER = "2026-10-02T09:00:00Z"


def make_monthly_row(
    game,
    source,
    label,
    players="1",
    fetched_at=RUN_TIMESTAMP,
    gain=None,
    gain_pct=None,
    peak=None,
):
    return (game, source, label, players, gain, gain_pct, peak, fetched_at)


def make_price_change(game_id, timestamp, shop_id=61, cut=0):
    return {
        "itad_game_id": game_id,
        "timestamp": timestamp,
        "shop": {"id": shop_id},
        "deal": {"cut": cut, "price": {"amount": 5}},
    }


@pytest.fixture(scope="module")
def stocked(spark):
    """Build a warehouse where game 1 has every source, 2 is tracked without details, and 3-5 have almost no data."""
    manual_overrides = [
        {"source": "OpenCritic", "source_game_id": "7", "status": "matched_manual"}
    ]
    detail_payloads = {
        1: '{"name": "One", "is_free": true}',
        3: '{"name": "b"}',
        4: '{"name": "Z"}',
        5: "{}",
        2: None,
    }
    critic_reviews = [
        ("a", "en-us", 80),
        ("a", "en-us", 80),
        ("b", "de-de", 70),
        ("c", "en-us", None),
        (None, "en-us", 1),
    ]
    return warehouse(
        spark,
        tracked_games=[
            (
                n,
                "g",
                "no" if n == 3 else "",
                None,
                None,
                manual_overrides if n == 3 else None,
            )
            for n in range(1, 6)
        ],
        detail_fetches=[
            ("old", 1, EARLIER, "{}"),
            *((f"d{n}", n, RUN_TIMESTAMP, text) for n, text in detail_payloads.items()),
        ],
        hourly_readings=[
            (1, "g", 5, RUN_TIMESTAMP, "a"),
            (1, "g", 6, RUN_TIMESTAMP, "b"),
            (1, "g", None, LATER, "c"),
            (2, "g", 1, LATER, "c"),
        ],
        backfill_readings=[
            (1, timestamp, 3, "5min", RUN_TIMESTAMP, "f")
            for timestamp in (
                RUN_TIMESTAMP,
                "2018-01-01T00:00:00Z",
                "2018-01-03T00:00:00Z",
            )
        ],
        monthly_players=[
            make_monthly_row(1, "steamcharts", "March 2020"),
            make_monthly_row(1, "kaggle", "Mar-20"),
            make_monthly_row(1, "kaggle", "Apr-20"),
            make_monthly_row(1, "steamcharts", "soon"),
            make_monthly_row(1, "steamcharts", "Last 30 Days"),
            make_monthly_row(2, "kaggle", "Apr-20"),
            make_monthly_row(None, "kaggle", "Apr-20"),
            make_monthly_row(1, "elsewhere", "Apr-20"),
        ],
        price_fetches=[
            (
                "p1",
                1,
                RUN_TIMESTAMP,
                4,
                [
                    make_price_change("i", EARLIER, cut=50),
                    make_price_change("i", RUN_TIMESTAMP, 35),
                    make_price_change("i", RUN_TIMESTAMP, 35),
                    make_price_change("i", "?"),
                ],
            ),
            ("p2", 4, RUN_TIMESTAMP, 1, [make_price_change("j", RUN_TIMESTAMP, 35)]),
        ],
        review_fetches=[
            (
                "r",
                1,
                RUN_TIMESTAMP,
                None,
                [{"recommendationid": n} for n in ("1", "1", "2", None)],
            )
        ],
        critic_fetches=[
            (
                "c",
                1,
                "7",
                RUN_TIMESTAMP,
                [
                    {"review_id": n, "language": language, "np_score": score}
                    for n, language, score in critic_reviews
                ],
            )
        ],
        api_responses=[
            *responses(
                "id_lookup",
                *((game, {"found": True, "game": {"id": "i"}}) for game in (1, 2)),
            ),
            *responses(
                "id_lookup", (1, "", 500), (2, {"found": False}), run=LATER, first_id=3
            ),
        ],
    )


def test_source_coverage_counts_distinct_rows_for_games_in_and_out_of_scope(stocked):
    coverage = stocked["game_source_coverage"].filter("steam_app_id <= 3").toArrow()
    coverage = {
        row.pop("steam_app_id"): {name: v for name, v in row.items() if v}
        for row in coverage.to_pylist()
    }
    sources = "prices hourly_activity 5min_backfill monthly_activity reviews critic_reviews itad_id".split()
    flags = ["is_active", "in_dim_game", *(f"has_{name}" for name in sources)]
    assert coverage[1] == dict.fromkeys(flags, True) | {
        "itad_status": "matched_auto",
        "itad_game_id": "i",
        "price_rows": 2,
        "hourly_rows": 1,
        "backfill_5min_rows": 2,
        "monthly_rows": 3,
        "review_rows": 2,
        "critic_review_rows": 1,
        "last_price_event_at": parse_utc(RUN_TIMESTAMP),
        "last_hourly_at": parse_utc(RUN_TIMESTAMP),
    }
    assert coverage[2] == dict.fromkeys(
        ["is_active", "has_hourly_activity", "has_monthly_activity"], True
    ) | {
        "itad_status": "not_found",
        "hourly_rows": 1,
        "monthly_rows": 1,
        "last_hourly_at": parse_utc(LATER),
    }
    assert coverage[3] == {"in_dim_game": True, "opencritic_status": "matched_manual"}


def test_whitespace_padded_override_resolves_at_latest_run_without_lookup(spark):
    manual_overrides = [
        {"source": " itad", "source_game_id": "x", "status": "matched_manual"}
    ]
    api_responses = [
        *responses("id_lookup", (9, "", 500)),
        *responses("id_lookup", (9, "", 500), run=LATER, first_id=2),
    ]
    w = warehouse(
        spark,
        tracked_games=[(1, "g", "", None, None, manual_overrides)],
        api_responses=api_responses,
    )
    assert collect_sorted_rows(
        w["source_id_mapping"], "source", "source_game_id", "resolved_at"
    ) == [
        (" itad", "x", None),
        ("itad", "x", parse_utc(LATER)),
    ]


def test_warehouse_profile_counts_only_in_scope_data(stocked):
    assert collect_sorted_rows(stocked["warehouse_profile"]) == [
        (
            *(4, 1, 3),
            *(1, parse_utc(RUN_TIMESTAMP), parse_utc(RUN_TIMESTAMP)),
            *(1, date(2018, 1, 1), date(2018, 1, 3)),
            *(2, 1, date(2020, 3, 1), date(2020, 4, 1)),
            *(3, 2, 2, parse_utc(EARLIER)),
            *(2, 1, 1, 0),
        )
    ]


def test_games_missing_sources_are_listed_in_code_point_order(stocked):
    assert collect_sorted_rows(stocked["games_missing_sources"]) == [
        ("monthly", 3, "b"),
        ("monthly", 4, "Z"),
        ("monthly", 5, None),
        ("prices", 3, "b"),
        ("prices", 5, None),
    ]
    assert collect_sorted_rows(stocked["missing_sources"]) == [
        ("monthly", 3, "Z, b"),
        ("prices", 2, "b"),
    ]


def test_ledger_assigns_each_raw_row_to_first_matching_category(stocked):
    assert collect_sorted_rows(stocked["dropped_rows_ledger"]) == [
        ("critic_reviews", 5, 1, 1, 2, 0, 1),
        ("details", 6, 1, 1, 0, 0, 4),
        ("monthly", 8, 4, 1, 0, 1, 2),
        ("prices", 5, 1, 1, 0, 0, 3),
        ("readings", 7, 1, 2, 0, 1, 3),
        ("reviews", 4, 1, 1, 0, 0, 2),
    ]


def test_ledger_raises_on_row_count_mismatch(stocked):
    incomplete_warehouse = stocked.with_tables(
        {"fact_reviews": stocked["fact_reviews"].limit(1)}
    )
    with pytest.raises(
        Exception, match="reviews: 2 rows should be kept, but its table has 1"
    ):
        incomplete_warehouse["dropped_rows_ledger"].collect()


def test_question_coverage_reports_every_exclusion_reason(spark):
    def make_game_df(column, values_by_game, data_type="STRING"):
        rows = [
            (game, value) for game, values in values_by_game.items() for value in values
        ]
        return make_df(spark, f"steam_app_id BIGINT, {column} {data_type}", rows)

    in_scope = range(2, 9)
    episode_statuses = {
        4: ["no_activity_data"],
        5: ["no_activity_data"] * 2,
        6: ["no_activity_data"] * 3 + ["insufficient_post", "baseline_contaminated"],
        7: ["insufficient_post"] * 2 + ["baseline_contaminated"],
        8: ["insufficient_post", "insufficient_post", "valid"],
    }
    w = make_warehouse(
        spark,
        stage_tracked_games=make_game_df("name", {game: ["g"] for game in range(1, 9)}),
        game_lifecycle=make_game_df(
            "lifecycle_status",
            {g: ["launch_observed" if g > 2 else "no_release_date"] for g in in_scope},
        ),
        activity_health=make_game_df(
            "health_class",
            {g: ["volatile" if g > 3 else "too_recent"] for g in in_scope},
        ),
        price_spans=make_game_df("price", {game: [1] for game in range(3, 9)}, "INT"),
        fact_activity_daily=make_game_df(
            "data_resolution", {g: ["5min" if g > 4 else "hourly"] for g in in_scope}
        ),
        fact_activity_monthly=make_game_df("avg_players", {}),
        discount_effect=make_game_df("episode_status", episode_statuses),
        anomaly_scores=make_game_df(
            "anomaly_status",
            {
                6: ["insufficient_baseline"],
                7: ["scored"],
                8: ["insufficient_baseline", "scored"],
            },
        ),
    )
    coverage_df = w["game_question_coverage"]
    assert coverage_df.filter("is_member != (reason IS NULL)").isEmpty()
    reasons = coverage_df.groupBy("steam_app_id").pivot(
        "question", ["lifecycle", "health", "discounts", "anomalies"]
    )
    assert collect_sorted_rows(reasons.agg({"reason": "max"})) == [
        (1, *["not_in_dimension"] * 4),
        (2, "no_release_date", "too_recent", "no_store_prices", "no_5min_data"),
        (3, None, "too_recent", "never_on_sale", "no_5min_data"),
        (4, None, None, "no_5min_data", "no_5min_data"),
        (5, None, None, "no_overlap", "no_complete_days"),
        (6, None, None, "baseline_contaminated", "short_history"),
        (7, None, None, "insufficient_post", None),
        (8, None, None, None, None),
    ]


def test_backfill_audit_distinguishes_missing_rows_from_empty_load(spark):
    loads = [
        (2, RUN_TIMESTAMP, "no_coverage", 0),
        (3, RUN_TIMESTAMP, "success", 9),
        (4, RUN_TIMESTAMP, "success", 0),
        (4, LATER, "skipped", 0),
        (5, RUN_TIMESTAMP, "error", 0),
    ]
    log_rows = [
        (f"r{n}", timestamp, *BACKFILL_LOG, str(game), status, None, None, row_count)
        for n, (game, timestamp, status, row_count) in enumerate(loads)
    ]
    w = warehouse(
        spark,
        range(1, 7),
        ingestion_log=log_rows,
        backfill_readings=[(1, RUN_TIMESTAMP, None, "5min", RUN_TIMESTAMP, "f")] * 2,
    )
    assert by_game(
        w["backfill_gap_audit"], "landed_rows", "last_status", "finding"
    ) == {
        1: (2, None, "loaded"),
        2: (0, "no_coverage", "not_in_data_set"),
        3: (0, "success", "rows_missing"),
        4: (0, "skipped", "loaded_empty"),
        5: (0, "error", "rows_missing"),
        6: (0, None, "never_tried"),
    }


def test_monthly_scrape_keeps_entire_latest_record_and_nulls_unparseable_values(spark):
    rows = [
        make_monthly_row(
            1, "steamcharts", "March 2020", "99", EARLIER, "1", "1%", "99"
        ),
        make_monthly_row(
            1,
            "steamcharts",
            "MARCH 2020",
            " 12.5 ",
            RUN_TIMESTAMP,
            "-",
            "+1.25%",
            "1,200",
        ),
        make_monthly_row(1, "steamcharts", "April 2020", "n/a"),
        make_monthly_row(1, "steamcharts", "April 2020", "3", RUN_TIMESTAMP, "-4"),
        make_monthly_row(1, "steamcharts", "Sometime", "7"),
        make_monthly_row(1, "steamcharts", "Mar 2020", "7"),
        make_monthly_row(1, "steamcharts", "Last 30 Days", "8"),
        make_monthly_row(1, "steamcharts", None, "9"),
        make_monthly_row(None, "steamcharts", "May 2020"),
        make_monthly_row(1, "kaggle", "May 2020"),
    ]
    assert collect_sorted_rows(
        warehouse(spark, monthly_players=rows)["stage_monthly_scrape"].drop(
            "fetched_at_utc"
        )
    ) == [
        (1, date(2020, 3, 1), "MARCH 2020", 12.5, None, 1.25, None),
        (1, date(2020, 4, 1), "April 2020", 3.0, -4.0, None, None),
        (1, None, "Mar 2020", 7.0, None, None, None),
    ]


def test_monthly_reconciliation_compares_months_with_averages_in_both_sources(spark):
    scraped = {"January": "1", "February": "10", "March": "5", "April": "-"}
    archived = [
        ("Feb", "4"),
        ("Feb", "10"),
        ("Mar", "7.5"),
        ("Apr", "3"),
        ("May", "1"),
        ("Jun", "1"),
        ("???", "1"),
    ]
    rows = [
        make_monthly_row(1, "steamcharts", f"{month} 2020", players)
        for month, players in scraped.items()
    ]
    rows += [
        make_monthly_row(1, "kaggle", f"{month}-20", players)
        for month, players in archived
    ]
    w = warehouse(
        spark, monthly_players=[*rows, make_monthly_row(2, "kaggle", "Jan-20")]
    )
    assert collect_sorted_rows(w["monthly_source_reconciliation"]) == [
        (1, 1, 2, 3, 2, 1, 2.5),
        (2, 0, 1, 0, 0, 0, None),
    ]


def test_detects_missing_price_changes_even_when_history_grows(spark):
    def make_fetch(source_file, game, fetched_at, *years):
        changes = [
            {"itad_game_id": "i", "timestamp": f"{year}-01-01", "shop": {"id": 61}}
            for year in years
        ]
        return (source_file, game, fetched_at, len(years), changes)

    grown = [
        make_fetch("a", 1, EARLIER, 2018, 2019, 2020),
        make_fetch("b", 1, RUN_TIMESTAMP, 2020, 2020, 2021, 2022),
    ]
    emptied = [
        make_fetch("c", 2, RUN_TIMESTAMP, 2020),
        make_fetch("d", 2, RUN_TIMESTAMP),
    ]
    complete = [make_fetch("e", 3, RUN_TIMESTAMP, 2020)]
    assert collect_sorted_rows(
        warehouse(spark, price_fetches=grown + emptied + complete)[
            "vanished_price_changes"
        ]
    ) == [
        (1, "b", 5, 2, parse_utc("2018-01-01")),
        (2, "d", 1, 1, parse_utc("2020-01-01")),
        (3, "e", 1, 0, None),
    ]
