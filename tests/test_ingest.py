"""Tests for the ingestion collectors. All API responses, including malformed ones, are synthetic."""

import json
import re
from decimal import Decimal
from functools import partial
from html.parser import HTMLParser

import pytest

from playtide import plain_sql
from playtide.domain import LogTag
from playtide.ingest import (
    critics,
    details,
    monthly_pages,
    player_counts,
    prices,
    queries,
    reviews,
    source_ids,
)
from playtide.ingest.answers import append_ingestion_log
from playtide.jobs.landed import with_landed_files
from playtide.parallel import run_concurrently
from playtide.sources import landing
from tests.compare import run_sql
from tests.rows import RUN_TIMESTAMP, by_game, responses, collect_sorted_rows, warehouse

HEADERS = ["Month", "Avg. Players", "Gain", "% Gain", "Peak Players"]


@pytest.fixture
def zone(spark, tmp_path):
    return landing.LandingZone(spark, str(tmp_path / "landing"))


def collect(ingest_fn, zone, api_responses, games=range(1, 10)):
    """Run a collector and return its outcomes and a warehouse that reads the landed files."""
    w = warehouse(zone.spark, games, api_responses=api_responses, detail_fetches=[])
    return ingest_fn(w["api_responses"], w["active_games"], zone), with_landed_files(
        w, zone
    )


def read_ingestion_log(zone, *columns):
    return collect_sorted_rows(zone.read(landing.INGESTION_LOG), "game_id", *columns)


def make_html_page(
    headers=HEADERS, rows=("<td>March 2020</td><td>&#43;1.5</td><td></td>",)
):
    header_html = "".join(f"<th>{header}</th>" for header in headers)
    return f"<table><thead><tr>{header_html}</tr></thead>{''.join(f'<tr>{row}</tr>' for row in rows)}</table>"


def make_review_page(review_ids, cursor, success=1, **extra_fields):
    review_records = [
        {"recommendationid": review_id, "author": {"playtime_at_review": 10}}
        for review_id in review_ids
    ]
    return {
        "success": success,
        "cursor": cursor,
        "reviews": review_records,
        **extra_fields,
    }


def test_uses_last_attempt_and_lands_missing_count_as_null(zone):
    valid_body = {"response": {"player_count": 7}}
    api_responses = responses(
        "player_count",
        (1, "", 500),
        (1, valid_body),
        (2, {"response": {}}),
        (3, '{"respo'),
        (4, None, None),
    )
    api_responses += responses(
        "player_count", (99, valid_body), run="2026-10-02T09:00:00Z", first_id=20
    )
    _, landed = collect(player_counts.ingest_player_counts, zone, api_responses)
    assert collect_sorted_rows(landed["hourly_readings"], "appid", "player_count") == [
        (1, 7),
        (2, None),
    ]
    assert read_ingestion_log(zone, "status", "rows_affected") == [
        ("1", "success", 1),
        ("2", "success", 1),
        ("3", "failed", 0),
        ("4", "failed", 0),
        (None, "success", 0),
    ]


def test_readings_are_landed_even_if_the_log_cannot_be_written(zone, tmp_path, caplog):
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / landing.INGESTION_LOG.folder).write_text(
        "a file in the folder's place"
    )
    api_responses = responses("player_count", (1, {"response": {"player_count": 7}}))
    collect(player_counts.ingest_player_counts, zone, api_responses)
    assert zone.read(landing.HOURLY_READINGS).count() == 1
    assert "Could not log the requests" in caplog.text


def test_concurrent_log_appends_lose_no_rows(spark, zone):
    def append_log(stage_index):
        outcomes_df = spark.range(4**stage_index, numPartitions=2).selectExpr(
            f"TIMESTAMP '{RUN_TIMESTAMP}' AS run_at",
            "id AS steam_app_id",
            "'success' AS status",
            "200 AS http_status",
            "'' AS error_message",
            "1 AS rows_affected",
        )
        append_ingestion_log(zone, LogTag("source", f"stage{stage_index}"), outcomes_df)

    run_concurrently(
        spark, [partial(append_log, stage_index) for stage_index in range(8)]
    )
    counts_df = zone.read(landing.INGESTION_LOG).groupBy("stage").count()
    assert collect_sorted_rows(counts_df) == [
        (f"stage{stage_index}", 4**stage_index) for stage_index in range(8)
    ]


def test_resolved_source_ids_propagate_to_staged_prices(spark, zone):
    manual_overrides = [
        {"source": " ITAD ", "source_game_id": "hand", "status": "matched_manual"}
    ]
    tracked_games = [
        {"steam_app_id": 1, "overrides": manual_overrides},
        *({"steam_app_id": n} for n in (2, 3, 4, 5)),
    ]
    match_body = {"found": True, "game": {"id": "auto"}}
    record = {
        "timestamp": "2020-01-01T00:00:00Z",
        "shop": {"id": 61},
        "deal": {"price": {"amount": 9.9}},
    }
    api_responses = responses(
        "id_lookup",
        (1, match_body),
        (2, match_body),
        (3, {"found": "true"}),
        (4, {"found": True}),
    )
    api_responses += responses(
        "price_history", (1, [record]), (2, []), (3, [record]), first_id=9
    )
    w = warehouse(spark, tracked_games=tracked_games, api_responses=api_responses)
    resolved_ids_df = source_ids.ingest_source_ids(
        w["api_responses"], w["active_games"], w["stage_overrides"], zone
    )
    assert by_game(
        zone.read(landing.ID_MAPPINGS), "status", "itad_game_id", "game_count"
    ) == {
        1: ("matched_manual", "hand", 5),
        2: ("matched_auto", "auto", 5),
        3: ("not_found", None, 5),
        4: ("error", None, 5),
        5: ("error", None, 5),
    }
    prices.ingest_price_histories(w["api_responses"], resolved_ids_df, zone)
    landed = with_landed_files(w, zone)
    assert by_game(landed["price_fetches"], "total_records") == {1: 1, 2: 0}
    assert by_game(landed["stage_price_history"], "itad_game_id", "price_amount") == {
        1: ("hand", Decimal("9.90"))
    }


def test_app_details_land_full_payload_and_skip_delisted_games(zone):
    data = {"name": "Ünï\n", "unused": {"kept": [1, None]}}
    api_responses = responses(
        "app_details",
        (1, {"1": {"success": True, "data": data}, "2": 5}),
        (2, {"1": {"success": True, "data": data}}),
        (3, {"3": {"success": False}}),
        (4, {"4": {"success": True, "data": []}}),
        (5, "null"),
    )
    outcomes_df, landed = collect(details.ingest_app_details, zone, api_responses)
    assert list(by_game(outcomes_df, "status").values()) == [
        "success",
        *["skipped"] * 3,
        "error",
    ]
    assert json.loads(by_game(landed["detail_fetches"], "data")[1]) == data


def test_review_pagination_stop_conditions(spark):
    api_responses = responses(
        "reviews",
        (1, make_review_page("ab", "x", query_summary={}), 200, 1),
        (1, make_review_page("bcd", "y", query_summary={"total_reviews": 9}), 200, 2),
        (1, "", 500, 3),
        (2, make_review_page("a", "x"), 200, 1),
        (2, make_review_page("b", "x"), 200, 2),
        (2, make_review_page("c", "y"), 200, 3),
        (3, make_review_page("a", "x"), 200, 1),
        (3, make_review_page("", "y"), 200, 7),
        (3, make_review_page("b", "z"), 200, 8),
        (4, make_review_page("a", "*"), 200, 1),
        (4, make_review_page("b", "x"), 200, 2),
        (5, make_review_page("", "x")),
        (6, make_review_page("a", "x", success=2)),
        (7, make_review_page("a", "x"), 200, 1),
        (7, '{"reviews": [', 200, 2),
        *((8, make_review_page([f"r{n}"], f"c{n}"), 200, n) for n in range(1, 9)),
    )
    w = warehouse(spark, range(1, 9), api_responses=api_responses)
    outcomes_df = reviews.assemble_review_pages(
        w["api_responses"], w["active_games"], cap=4
    )
    assert [
        row[2:]
        for row in collect_sorted_rows(reviews.summarize_review_samples(outcomes_df))
    ] == [
        ("success", 2, 4, 3, 40, 9),
        ("success", 2, 2, 2, 20, None),
        ("success", 2, 1, 1, 10, None),
        ("success", 1, 1, 1, 10, None),
        *[("error", None, None, None, None, None)] * 3,
        ("success", 4, 4, 4, 40, None),
    ]


def test_landed_reviews_include_playtime_and_summary(zone):
    api_responses = responses(
        "reviews", (1, make_review_page("a", "x", query_summary={"total_reviews": 9}))
    )
    _, landed = collect(reviews.ingest_reviews, zone, api_responses)
    assert by_game(landed["stage_reviews"], "playtime_at_review_minutes") == {1: 10}
    assert by_game(landed["stage_review_summary"], "total_reviews") == {1: 9}


def test_invalid_page_is_logged_and_landed_without_failing_other_pages(zone):
    api_responses = responses(
        "monthly_page",
        (1, make_html_page()),
        (2, make_html_page() + make_html_page()),
        (3, make_html_page(["Month", "Players"])),
        (4, "gone", 404),
        (5, make_html_page(rows=())),
    )
    outcomes_df, landed = collect(
        monthly_pages.ingest_monthly_pages, zone, api_responses
    )
    assert read_ingestion_log(zone, "status", "error_message") == [
        ("1", "success", None),
        ("2", "failed", "expected one table, found 2"),
        ("3", "failed", "unexpected headers: Month, Players"),
        ("4", "not_found", "HTTP 404"),
        ("5", "success", None),
    ]
    assert by_game(monthly_pages.monthly_rows(outcomes_df), "row_no") == {
        1: 1,
        2: 0,
        3: 0,
        4: 0,
        5: 0,
    }
    assert by_game(zone.read(landing.MONTHLY_PAGES), "html").keys() == {1, 2, 3, 5}
    assert collect_sorted_rows(
        landed["monthly_players"], "avg_players", "gain", "gain_pct"
    ) == [("+1.5", "", None)]


class ReferenceTableParser(HTMLParser):
    """Parse HTML tables with the standard library, as a reference for the regex-based extraction."""

    def __init__(self, html):
        super().__init__()
        self.tables = 0
        self.headers = []
        self.rows = []
        self.open_cells = None
        self.feed(html)

    def handle_starttag(self, tag, attrs):
        self.tables += tag == "table"
        if tag == "tr":
            self.rows.append([])
        if tag in ("th", "td"):
            self.open_cells = self.headers if tag == "th" else self.rows[-1]
            self.open_cells.append("")

    def handle_endtag(self, tag):
        if tag in ("th", "td"):
            self.open_cells = None

    def handle_data(self, data):
        if self.open_cells:
            self.open_cells[-1] += data


def test_extracted_tables_match_reference_parser(spark, small_data):
    expected = []
    for response in run_sql(
        plain_sql.statement("stored_answers"), small_data
    ).to_pylist():
        if response["source"] != "monthly_page":
            continue
        parser = ReferenceTableParser(response["body"] or "")
        status = "not_found" if response["http_status"] == 404 else "failed"
        if (response["http_status"], parser.tables, parser.headers) == (
            200,
            1,
            HEADERS,
        ):
            status = "success"
        rows = [row for row in parser.rows if row and status == "success"]
        for row_no, cells in list(enumerate(rows, start=1)) or [(0, [])]:
            padded = [*(cell.strip() for cell in cells), *[None] * 5][:5]
            expected.append(
                (response["run_at"], response["steam_app_id"], row_no, status, *padded)
            )
    assert collect_sorted_rows(
        queries.monthly_pages_ingest(spark, small_data)
    ) == sorted(expected)


def test_ingests_critic_reviews_only_for_manually_matched_games(spark, zone):
    def make_tracked_game(app_id, status):
        override = {
            "source": "opencritic",
            "source_game_id": f"c{app_id}",
            "status": status,
        }
        return {"steam_app_id": app_id, "overrides": [override]}

    review = {"review_id": "r", "language": "en-us", "np_score": 82.5}
    w = warehouse(
        spark,
        tracked_games=[
            make_tracked_game(1, "matched_manual"),
            make_tracked_game(2, "matched_imported"),
            make_tracked_game(3, "no_coverage"),
        ],
        api_responses=responses("critic_reviews", (1, [review, review]), (3, [review])),
    )
    critics.ingest_critic_reviews(w["api_responses"], w["critic_targets"], zone)
    assert read_ingestion_log(zone, "rows_affected", "error_message") == [
        ("1", 2, None),
        ("2", 0, "no answer"),
    ]
    staged_df = with_landed_files(w, zone)["stage_critic_reviews"]
    assert by_game(staged_df, "opencritic_id", "np_score") == {
        1: ("c1", Decimal("82.5"))
    }


def test_page_with_unclosed_tags_parses_same_as_well_formed_page(spark):
    well_formed_html = make_html_page(
        rows=(
            "<td>May 2020</td><td>5&#37;</td><td>&nbsp;1&amp;2</td>",
            "<td>April 2020</td>",
        )
    )
    strip_patterns = [
        "</th>",
        "</td>",
        "</tr>",
        "</t[hdr]>",
        "</?thead>|</t[hdr]>",
        ";",
    ]
    bodies = [
        well_formed_html,
        *(re.sub(pattern, "", well_formed_html) for pattern in strip_patterns),
    ]
    w = warehouse(
        spark,
        range(len(bodies)),
        api_responses=responses("monthly_page", *enumerate(bodies)),
    )
    monthly_df = monthly_pages.monthly_rows(
        monthly_pages.extract_monthly_tables(w["api_responses"], w["active_games"])
    )
    assert collect_sorted_rows(
        monthly_df, "steam_app_id", "row_no", "month_label", "avg_players", "gain"
    ) == [
        (game, *row)
        for game in range(len(bodies))
        for row in ((1, "May 2020", "5%", "1&2"), (2, "April 2020", None, None))
    ]
