"""Entry points that run each job on the raw tables in ``data_dir`` and write to a new work directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtide.domain import GAME_ID_COL
from playtide.jobs import build, publish, refresh
from playtide.plans.warehouse import load_warehouse_at_collection_end
from playtide.session import new_work_dir
from playtide.sources.landing import LandingZone
from playtide.staging.games import GameIds
from playtide.staging.logs import stage_runs


def daily_refresh(
    spark: SparkSession, data_dir: str, games: GameIds = None
) -> DataFrame:
    """Ingest all daily sources, build if ingestion succeeds, and return one row per run and stage."""
    root = new_work_dir(spark, "refresh")
    zone = LandingZone(spark, f"{root}/landing")
    stages_df = refresh.daily_refresh(
        load_warehouse_at_collection_end(spark, data_dir),
        zone,
        f"{root}/warehouse",
        games,
    )
    return stages_df.select("run_at", "stage", "status", "records_in", "records_out")


def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and test the star schema and reports, and return one row per table with its size."""
    return build.build_warehouse(
        load_warehouse_at_collection_end(spark, data_dir),
        new_work_dir(spark, "warehouse"),
    ).sizes


def full_data_test_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, test every layer, and return one row per test, including whether it fails the build."""
    root = new_work_dir(spark, "warehouse")
    test_results_df = build.build_warehouse(
        load_warehouse_at_collection_end(spark, data_dir), root, build.FULL_SUITE
    ).tests
    return test_results_df.select(
        "rule_name",
        "table_name",
        "kind",
        "severity",
        "failures",
        "status",
        "fails_build",
    )


def publish_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the public tables and return the written and withheld row counts for each."""
    manifest_df = publish.publish_snapshot(
        load_warehouse_at_collection_end(spark, data_dir),
        new_work_dir(spark, "snapshot"),
    )
    return manifest_df.select("table_name", "layer", "row_count", "rows_withheld")


def snapshot_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a snapshot and return one row of headline metrics computed from that snapshot alone."""
    root = new_work_dir(spark, "snapshot")
    publish.publish_snapshot(load_warehouse_at_collection_end(spark, data_dir), root)
    return publish.snapshot_headlines(spark, root)


def tracked_games_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist the seed data as typed tables and return one row per game, with its invalid overrides."""
    warehouse = build.load_seed_tables(
        load_warehouse_at_collection_end(spark, data_dir), new_work_dir(spark, "lists")
    )
    return warehouse["stage_tracked_games"]
