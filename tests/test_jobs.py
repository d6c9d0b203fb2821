"""Tests for jobs that write data: their output and their state after a failure or rerun."""

import re
import time
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from playtide import plain_sql
from playtide.cli import main
from playtide.jobs import build, publish, queries, refresh
from playtide.jobs.incremental import ActivityStore
from playtide.monitoring.freshness import fresh_runs
from playtide.plans.lineage import PLANS
from playtide.plans.recipes import Recipe
from playtide.plans.warehouse import load_warehouse_at_collection_end
from playtide.quality.rules import NotNull
from playtide.sources.landing import HOURLY_READINGS, LandingZone
from playtide.staging.games import InactiveGameError
from playtide.staging.logs import stage_runs
from playtide.staging.readings import backfill_counts, hourly_counts
from tests.compare import assert_matches_sql
from tests.rows import (
    RUN_TIMESTAMP,
    by_game,
    collect_by_key,
    make_df,
    raw,
    responses,
    count_rows_on_disk,
    make_warehouse,
    collect_sorted_rows,
    warehouse,
)

NEXT_RUN_TIMESTAMP = "2026-10-02T09:00:00Z"


def run_healthy_then_degraded(spark):
    """Return a warehouse with a healthy run, then a run with failed lookups and no hourly readings."""

    def make_details_body(name):
        return {"1": {"success": True, "data": {"name": name}}}

    price_change = {
        "timestamp": RUN_TIMESTAMP,
        "shop": {"id": 61},
        "deal": {"cut": 0, "price": {"amount": 5}},
    }
    api_responses = [
        *responses("id_lookup", (1, {"found": True, "game": {"id": "i"}})),
        *responses("price_history", (1, [price_change]), first_id=2),
        *responses("app_details", (1, make_details_body("first")), first_id=3),
        *responses("id_lookup", (1, "", 403), run=NEXT_RUN_TIMESTAMP, first_id=4),
        *responses(
            "app_details",
            (1, make_details_body("second")),
            run=NEXT_RUN_TIMESTAMP,
            first_id=5,
        ),
    ]
    hourly_rows = [(1, "g", 3, RUN_TIMESTAMP, "f")]
    return warehouse(
        spark,
        [1],
        api_responses=api_responses,
        hourly_readings=hourly_rows,
        detail_fetches=[],
    )


def refuse(*_, **__):
    raise OSError("storage is away")


def test_only_error_severity_tests_fail_build(spark, tiny_build):
    results_df = make_df(
        spark,
        "rule_name STRING, status STRING",
        [("a", "pass"), ("b", "warn"), ("c", "fail")],
    )
    build.Build(
        tiny_build.warehouse, tiny_build.sizes, results_df.limit(2), "id"
    ).raise_on_failed_tests()
    with pytest.raises(build.BuildError, match="failed: c$"):
        build.Build(
            tiny_build.warehouse, tiny_build.sizes, results_df, "id"
        ).raise_on_failed_tests()


def test_reports_on_built_warehouse_do_not_require_raw_data(
    spark, tiny_data, tiny_store, tiny_build
):
    built_warehouse = build.with_built_tables(make_warehouse(spark), tiny_store)
    for name in ("game_profile", "top_movers", "surge_rates"):
        assert_matches_sql(built_warehouse[name], plain_sql.statement(name), tiny_data)


def test_freshness_check_prunes_partitions_to_run_dates(
    spark, tmp_path, monkeypatch, capsys
):
    zone = LandingZone(spark, str(tmp_path))
    after_midnight = "2026-10-03T01:00:00Z"
    captured_args = []
    evening_readings = [
        (1, "g", 3, f"2026-10-0{day}T23:00:00Z", "f") for day in range(1, 6)
    ]
    zone.append(HOURLY_READINGS, raw(spark, "hourly_readings", evening_readings))
    monkeypatch.setattr(
        refresh,
        "fresh_runs",
        lambda *args: captured_args.extend(args) or fresh_runs(*args),
    )
    w = warehouse(
        spark,
        [1],
        api_responses=responses("id_lookup", (1, "", 403), run=after_midnight),
    )
    stages_df = refresh.daily_refresh(w, zone, f"{tmp_path}/store")
    assert collect_by_key(stages_df, "stage", "status")["freshness_check"] == "success"
    fresh_runs(*captured_args).explain("formatted")
    plan = capsys.readouterr().out
    assert re.search(
        r"PartitionFilters: \[landed_date\S* IN \(2026-10-02,2026-10-03\)", plan
    )
    assert len(captured_args[1].inputFiles()) == 2


def test_refresh_rejects_inactive_game_before_writing(spark, tmp_path):
    with pytest.raises(InactiveGameError):
        refresh.daily_refresh(
            run_healthy_then_degraded(spark),
            LandingZone(spark, str(tmp_path)),
            str(tmp_path),
            [2],
        )
    assert not list(tmp_path.iterdir())


def test_snapshot_excludes_private_data_and_is_fully_replaced(
    spark, tmp_path, tiny_build
):
    root = str(tmp_path)
    built_warehouse = tiny_build.warehouse
    publish.publish_snapshot(built_warehouse, root)
    snapshot = publish.open_snapshot(spark, root)
    assert collect_sorted_rows(
        snapshot["fact_player_activity"].select("data_resolution").distinct()
    ) == [("hourly",)]
    assert snapshot["fact_reviews"].columns == [
        "game_key",
        "steam_app_id",
        "voted_up",
        "playtime_at_review_minutes",
    ]
    assert "has_recovery" in snapshot["game_lifecycle"].columns
    assert collect_sorted_rows(
        snapshot["sentiment_by_playtime"]
    ) == collect_sorted_rows(built_warehouse["sentiment_by_playtime"])
    assert collect_sorted_rows(
        publish.snapshot_headlines(spark, root)
    ) == collect_sorted_rows(built_warehouse["headlines"])
    assert main(["--snapshot", root, "show", "headlines"]) == 0
    assert main(["--snapshot", root, "show", "fact_critic_review"]) == 1
    (data_dir,) = tmp_path.glob("data-*")
    assert {path.name for path in data_dir.iterdir()} == {
        *publish.PUBLIC_TABLES,
        publish.MANIFEST_TABLE,
    }

    publish.publish_snapshot(
        built_warehouse.with_tables(
            {"fact_reviews": built_warehouse["fact_reviews"].limit(0)}
        ),
        root,
    )
    assert publish.open_snapshot(spark, root)["fact_reviews"].isEmpty()


def test_batches_upsert_readings_and_recover_from_partial_failure(
    spark, tmp_path, monkeypatch
):
    def make_backfill_batch(source_file, *readings):
        rows = [
            (game, recorded_at, count, "5min", RUN_TIMESTAMP, source_file)
            for game, recorded_at, count in readings
        ]
        return backfill_counts(raw(spark, "backfill_readings", rows))

    january = "2018-01-01T00:00:00Z"
    february = "2018-02-01T00:00:00Z"
    store = ActivityStore(spark, str(tmp_path))
    games_df = warehouse(spark, [1, 2])["game_scope"]
    first_df = make_backfill_batch(
        "a", (1, january, 5), (2, january, 6), (1, february, 7), (3, january, 1)
    )
    correction_df = make_backfill_batch("b", (1, january, 4), (2, january, None))
    hourly_df = hourly_counts(
        raw(spark, "hourly_readings", [(1, "g", 9, february, "h")])
    )

    store.apply(1, first_df, games_df)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(store.game_days, "merge", refuse)
        store.apply(2, correction_df, games_df)
    with pytest.raises(ValueError, match="before batch 2"):
        store.apply(3, hourly_df, games_df)
    for batch_id, batch_df in enumerate([first_df, correction_df, hourly_df], start=1):
        ActivityStore(spark, str(tmp_path)).apply(batch_id, batch_df, games_df)

    daily_df = store.daily().withColumn("month", F.month("activity_date"))
    assert collect_sorted_rows(
        daily_df,
        "steam_app_id",
        "month",
        "data_resolution",
        "avg_players",
        "last_batch",
    ) == [
        (1, 1, "5min", 4.0, 2),
        (1, 2, "hourly", 9.0, 3),
        (2, 1, "5min", 6.0, 1),
    ]


def test_small_batch_does_not_rewrite_history(spark, tiny_data, tmp_path):
    w = load_warehouse_at_collection_end(spark, tiny_data)
    store = ActivityStore(spark, str(tmp_path))
    history_df = w["all_counts"].join(w["game_scope"], "steam_app_id", "left_semi")
    store.apply(1, history_df, w["game_scope"])
    initial_row_count = count_rows_on_disk(tmp_path)
    store.apply(
        2, history_df.orderBy("recorded_at", "steam_app_id").limit(1), w["game_scope"]
    )
    assert initial_row_count > 10_000
    assert count_rows_on_disk(tmp_path) == initial_row_count + 2


def test_only_a_failed_blocking_test_stops_publishing(spark, tmp_path, tiny_build):
    assert (
        tiny_build.failed_tests() and tiny_build.tests.filter("fails_build").isEmpty()
    )
    tests = build.DataTests([NotNull("dim_game", "name")], are_blocking=True)
    build.build_warehouse(warehouse(spark, [1]), f"{tmp_path}/store", tests)
    built_warehouse = build.with_built_tables(
        warehouse(spark, [1]), f"{tmp_path}/store"
    )
    with pytest.raises(build.BuildError, match="dim_game.name.not_null"):
        publish.publish_snapshot(built_warehouse, f"{tmp_path}/public")
    assert not (tmp_path / "public").exists()
    assert (
        publish.publish_snapshot(
            built_warehouse, f"{tmp_path}/public", despite_failed_tests=True
        ).count()
        == 18
    )


def test_table_duration_includes_own_build_time_and_excludes_upstream(
    spark, monkeypatch
):
    def build_slow_table(*_):
        time.sleep(1)
        return spark.range(1)

    monkeypatch.setitem(PLANS, "first", Recipe(build_slow_table))
    monkeypatch.setitem(PLANS, "second", Recipe(lambda df: df, "first"))
    seconds = (
        make_warehouse(spark).keeping(["first", "second"], lambda _, df: df).seconds
    )
    assert seconds["first"] >= 1 > seconds["second"]
