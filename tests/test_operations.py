"""Tests for the operational views of the pipeline logs, using hand-calculated expected values."""

from datetime import date

from playtide import Warehouse
from playtide.domain import (
    DETAILS_LOG,
    MONTHLY_LOG,
    PLAYER_COUNT_LOG,
    PRICE_LOG,
    REVIEW_LOG,
)
from playtide.monitoring.runs import recent_runs
from tests.rows import (
    collect_by_key,
    make_df,
    parse_utc,
    collect_sorted_rows,
    warehouse,
)


def october_timestamp(day_and_time):
    return parse_utc(f"2026-10-{day_and_time}")


def make_log_rows(*requests):
    """Build ingestion log rows from ``(day and time, log tag, app ID, status)`` tuples."""
    return [
        (
            f"r{index}",
            october_timestamp(day_and_time),
            *log_tag,
            str(app_id),
            status,
            None,
            None,
            1,
        )
        for index, (day_and_time, log_tag, app_id, status) in enumerate(requests)
    ]


def test_run_matrix_includes_only_days_when_all_four_sources_ran(spark):
    daily_log_tags = (PRICE_LOG, DETAILS_LOG, REVIEW_LOG, MONTHLY_LOG)
    requests = [
        (f"0{day} 09:00", log_tag, 1, "success")
        for day in (1, 2)
        for log_tag in daily_log_tags
    ]
    requests += [("03 09:00", log_tag, 1, "success") for log_tag in daily_log_tags[:3]]
    requests += [
        ("02 09:00", PRICE_LOG, 2, "error"),
        ("02 09:05", PRICE_LOG, 2, "success"),
    ]
    requests += [
        ("02 09:00", REVIEW_LOG, 2, "error"),
        ("02 09:00", DETAILS_LOG, 3, "skipped"),
    ]
    assert collect_sorted_rows(
        warehouse(spark, ingestion_log=make_log_rows(*requests))["full_run_matrix"]
    ) == [
        (date(2026, 10, 1), "1 / 1", "1 / 1", "1 / 1", "1 / 1", 0, "success"),
        (date(2026, 10, 2), "2 / 2", "1 / 2", "1 / 2", "1 / 1", 2, "partial"),
    ]


def test_failed_requests_include_only_failures_less_than_24_hours_old(spark):
    statuses = [
        "success",
        "matched_auto",
        "no_coverage",
        None,
        "matched",
        "skipped",
        "Success",
    ]
    requests = [
        ("05 09:00", PRICE_LOG, app_id, status)
        for app_id, status in enumerate(statuses)
    ]
    requests += [
        (day_and_time, PRICE_LOG, app_id, "error")
        for app_id, day_and_time in enumerate(
            ["04 12:00", "04 12:00:01", "09 00:00"], 7
        )
    ]
    failed_df = warehouse(spark, ingestion_log=make_log_rows(*requests))[
        "failed_requests"
    ]
    assert collect_by_key(failed_df, "game_id", "status") == {
        "4": "matched",
        "5": "skipped",
        "6": "Success",
        "8": "error",
        "9": "error",
    }


def sources(spark):
    """Build a warehouse with valid source rows and newer rows that freshness must ignore."""
    return warehouse(
        spark,
        hourly_readings=[
            (1, "g", 0, october_timestamp("05 12:30"), "a"),
            (1, "g", None, october_timestamp("06 00:00"), "b"),
        ],
        ingestion_log=make_log_rows(
            ("02 00:00", PRICE_LOG, 1, "success"),
            ("05 00:00", PRICE_LOG, 1, "error"),
            ("05 11:00", PLAYER_COUNT_LOG, 1, "success"),
        ),
        detail_fetches=[
            ("a", 1, october_timestamp("05 11:59:59.640"), "{}"),
            ("b", 1, october_timestamp("06 00:00"), None),
        ],
        review_fetches=[
            ("a", 1, october_timestamp("04 00:00"), None, [{"recommendationid": "1"}]),
            ("b", 1, october_timestamp("06 00:00"), None, [{}]),
        ],
        monthly_players=[
            (
                1,
                "steamcharts",
                "Last 30 Days",
                "1",
                None,
                None,
                None,
                october_timestamp("06 00:00"),
            )
        ],
    )


def test_source_freshness_uses_latest_valid_row(spark):
    assert collect_by_key(
        sources(spark)["source_freshness"], "component", "latest_data_at"
    ) == {
        "hourly_player_counts": october_timestamp("05 12:30"),
        "prices": october_timestamp("02 00:00"),
        "app_details": october_timestamp("05 11:59:59.640"),
        "reviews": october_timestamp("04 00:00"),
        "steamcharts_monthly": None,
    }


def test_data_age_uses_as_of_time_and_does_not_affect_health_status(spark):
    wh = sources(spark)
    columns = ("health_status", "expected_interval_hours", "data_age_hours")
    assert collect_by_key(wh["health_with_data_age"], "component", *columns) == {
        "hourly_player_counts": ("ok", 1, -0.5),
        "prices": ("fail", 24, 84.0),
        "app_details": ("fail", 24, 0.0001),
        "reviews": ("fail", 24, 36.0),
        "steamcharts_monthly": ("fail", 24, None),
        "dbt_build": ("fail", 24, None),
    }
    stored_tables = {
        name: wh[name] for name in ("source_freshness", "ingestion_log", "stage_log")
    }
    next_day_df = Warehouse(
        spark, as_of=october_timestamp("06 12:00"), tables=stored_tables
    )["health_with_data_age"]
    hourly_health = collect_by_key(
        next_day_df, "component", *columns, "latest_data_in_warehouse_at"
    )["hourly_player_counts"]
    assert hourly_health == ("warn", 1, 23.5, october_timestamp("05 12:30"))


def test_recent_runs_lists_latest_runs_and_least_complete_past_day(spark):
    stage_rows = [
        ("r1", "a", october_timestamp("01 09:00"), "failed"),
        ("r2", "b", october_timestamp("02 09:00"), "running"),
        ("r3", "a", october_timestamp("02 09:00"), "success"),
    ]
    build_rows = [
        ("y", october_timestamp("02 10:00"), "warn"),
        ("x", october_timestamp("02 10:00"), "failed"),
        ("a", october_timestamp("01 10:00"), "success"),
    ]
    completeness_rows = [
        ("hourly_player_counts", date(2026, 10, n), pct)
        for n, pct in enumerate([None, 90, 40, 40, 1], 1)
    ]
    result_df = recent_runs(
        make_df(
            spark,
            "run_id STRING, stage STRING, started_at TIMESTAMP, status STRING",
            stage_rows,
        ),
        make_df(
            spark,
            "invocation_id STRING, finished_at TIMESTAMP, overall_status STRING",
            build_rows,
        ),
        make_df(
            spark,
            "component STRING, activity_date DATE, completeness_pct DOUBLE",
            [*completeness_rows, ("prices", date(2026, 10, 1), 0)],
        ),
        date(2026, 10, 5),
        n_stages=2,
        n_builds=1,
    )
    assert collect_sorted_rows(result_df) == [
        ("builds", 1, "x", october_timestamp("02 10:00"), "failed", None),
        ("stages", 1, "r3|a", october_timestamp("02 09:00"), "success", None),
        ("stages", 2, "r2|b", october_timestamp("02 09:00"), "running", None),
        (
            "worst_hourly_day",
            1,
            "hourly_player_counts",
            october_timestamp("03 00:00"),
            None,
            40.0,
        ),
    ]
