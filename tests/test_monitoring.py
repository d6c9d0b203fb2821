"""Tests for completeness, freshness and health monitoring, as of noon on 2026-10-05."""

import json

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from playtide import Warehouse
from playtide.monitoring import freshness, health
from tests.rows import (
    collect_by_key,
    make_df,
    parse_utc,
    raw,
    collect_sorted_rows,
    warehouse,
)

HOURLY = ("steam", "raw")
PRICES = ("itad", "price_history")
DETAILS = ("steam_appdetails", "ingestion")
REVIEWS = ("steam_reviews", "fetch_reviews")


def october_timestamp(day_and_time):
    return parse_utc(f"2026-10-{day_and_time}")


def make_request_row(log_tag, day_and_time, status="success", game="1", error=None):
    return (
        "id",
        october_timestamp(day_and_time),
        *log_tag,
        game,
        status,
        200,
        error,
        1,
    )


def stage(name, day_and_time, status="success", run_id="r", **overrides):
    timestamps = {
        "started_at": october_timestamp(day_and_time),
        "finished_at": None if status == "running" else october_timestamp(day_and_time),
    }
    return {
        "write_id": 1,
        "run_id": run_id,
        "stage": name,
        "status": status,
        **timestamps,
        **overrides,
    }


def test_daily_ingestion_deduplicates_slots_and_zero_fills_missing_days(spark):
    log_rows = [
        make_request_row(HOURLY, "03 01:05"),
        make_request_row(HOURLY, "03 01:55"),
        make_request_row(HOURLY, "03 23:05", game="n/a"),
        make_request_row(HOURLY, "03 02:05", "failed", game="2"),
        make_request_row(HOURLY, "05 02:05", None),
        make_request_row(HOURLY, "06 02:05"),
    ]
    daily_df = warehouse(spark, [1, 2], ingestion_log=log_rows)["ingestion_daily"]
    columns = (
        "attempts",
        "games_attempted",
        "games_succeeded",
        "succeeded_slots",
        "completeness_pct",
    )
    assert collect_by_key(daily_df, "day(activity_date)", *columns) == {
        3: (4, 2, 1, 2, 4.2),
        4: (0, 0, 0, 0, 0.0),
        5: (1, 1, 0, 0, 0.0),
    }


def test_classifies_component_health_as_ok_warn_or_fail(spark):
    dbt_results = {
        "metadata": {"invocation_id": "i", "generated_at": "2026-10-05T09:30:00Z"},
        "results": [{"unique_id": "test.t", "status": "fail"}],
    }
    wh = warehouse(
        spark,
        ingestion_log=[
            make_request_row(HOURLY, "05 09:59", "failed", error="earlier hour"),
            make_request_row(HOURLY, "05 10:00"),
            make_request_row(PRICES, "04 09:59"),
            make_request_row(DETAILS, "05 09:00"),
            make_request_row(DETAILS, "05 01:00", "error", error="timeout"),
            make_request_row(REVIEWS, "05 09:00"),
        ],
        stage_log=[
            stage("ingest_app_details", "05 03:00"),
            stage("ingest_reviews", "05 03:01", "running"),
            stage("dbt_build", "05 09:00", run_results=json.dumps(dbt_results)),
        ],
    )
    health_df = health.enforce_health_rules(wh["health_rule_check"])
    assert collect_by_key(
        health_df, "component", "last_status", "last_error", "health_status"
    ) == {
        "hourly_player_counts": ("success", None, "ok"),
        "prices": ("success", None, "warn"),
        "app_details": ("partial", "timeout", "fail"),
        "reviews": ("running", None, "ok"),
        "steamcharts_monthly": ("never_run", None, "fail"),
        "dbt_build": ("success", None, "fail"),
    }


def test_health_status_is_evaluated_at_as_of_time(spark):
    log_df = raw(spark, "ingestion_log", [make_request_row(HOURLY, "05 10:00")])
    tables = {"ingestion_log": log_df, "stage_log": raw(spark, "stage_log")}
    health_df = Warehouse(spark, as_of=october_timestamp("05 12:01"), tables=tables)[
        "component_health"
    ]
    assert (
        collect_by_key(health_df, "component", "health_status")["hourly_player_counts"]
        == "warn"
    )


def test_health_rule_violation_raises(spark):
    never_run_df = warehouse(spark)["component_health"]
    checked_df = health.check_health_rules(
        never_run_df.withColumn("health_status", F.lit("ok"))
    )
    assert checked_df.filter("follows_rules").isEmpty()
    with pytest.raises(PySparkException, match="breaks the health rules"):
        health.enforce_health_rules(checked_df).collect()


def test_file_is_stale_after_three_hours_and_missing_after_next_day(spark):
    files_df = make_df(
        spark,
        "file STRING, landed_at TIMESTAMP",
        [("a", october_timestamp("01 01:00")), ("b", october_timestamp("01 01:00"))],
    )
    checks_df = freshness.hourly_freshness_check(
        files_df, october_timestamp("01 00:00"), october_timestamp("03 00:30")
    )
    actual = collect_sorted_rows(checks_df, "checked_at", "status", "newest_file")
    expected = [
        ("missing", None),
        *[("fresh", "b")] * 4,
        *[("stale", "b")] * 43,
        ("missing", None),
    ]
    assert [row[1:] for row in actual] == expected


def test_run_is_fresh_up_to_exactly_three_hours_after_reading(spark):
    hourly_df = raw(
        spark, "hourly_readings", [(1, "g", None, october_timestamp("01 01:30"), "f")]
    )
    run_times = [
        october_timestamp(t)
        for t in ("01 01:29", "01 01:30", "01 04:30", "01 04:30:01")
    ]
    runs_df = make_df(spark, "run_at TIMESTAMP", [(run_at,) for run_at in run_times])
    assert collect_sorted_rows(freshness.fresh_runs(runs_df, hourly_df)) == [
        (run_times[1],),
        (run_times[2],),
    ]


def test_run_readiness_lists_blockers_in_stage_order(spark):
    successful_stages = (
        "ingest_prices",
        "ingest_app_details",
        "ingest_steamcharts",
        "dbt_build",
    )
    stage_rows = [stage(name, "05 09:00") for name in successful_stages]
    stage_rows.append(stage("ingest_reviews", "05 09:00", "running"))
    stage_rows.append(stage("resolve_ids", "05 09:00", records_out=0))
    assert collect_sorted_rows(
        warehouse(spark, stage_log=stage_rows)["run_readiness"]
    ) == [("r", 3, False, "resolve_ids, ingest_reviews, freshness_check")]
