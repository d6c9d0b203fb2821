"""Monitoring tables computed from the raw tables and logs in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from playtide.monitoring.health import enforce_health_rules
from playtide.plans.warehouse import load_warehouse_at_collection_end
from playtide.session import new_work_dir
from playtide.sources.tables import StoredTable


def component_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each monitored component's status (ok, warn or fail), validated by the health rules."""
    return enforce_health_rules(
        load_warehouse_at_collection_end(spark, data_dir)["health_rule_check"]
    )


def health_with_data_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the source freshness table as a build would, then return component health with data age."""
    warehouse = load_warehouse_at_collection_end(spark, data_dir)
    stored_freshness = StoredTable(spark, new_work_dir(spark, "freshness")).replace(
        warehouse["source_freshness"]
    )
    return warehouse.with_tables({"source_freshness": stored_freshness})[
        "health_with_data_age"
    ]


def ingestion_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return attempts, failures and completeness per monitored source and day."""
    return load_warehouse_at_collection_end(spark, data_dir)["ingestion_daily"]


def full_run_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return succeeded vs. attempted games for the days on which all four daily sources ran."""
    return load_warehouse_at_collection_end(spark, data_dir)["full_run_matrix"]


def failed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests that failed in the last 24 hours."""
    return load_warehouse_at_collection_end(spark, data_dir)["failed_requests"]


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest data timestamp for each monitored source."""
    return load_warehouse_at_collection_end(spark, data_dir)["source_freshness"]


def hourly_freshness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether the hourly feed was fresh for each hour of the collection period."""
    return load_warehouse_at_collection_end(spark, data_dir)["hourly_freshness_check"]


def collection_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outages of the hourly collector, per game and for the whole feed."""
    return load_warehouse_at_collection_end(spark, data_dir)["collection_gaps"]


def run_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, for each logged run, whether the warehouse could be built and any blocking stages."""
    return load_warehouse_at_collection_end(spark, data_dir)["run_readiness"]


def build_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recorded build's table and test counts by result, timing and overall status."""
    return load_warehouse_at_collection_end(spark, data_dir)["build_history"]


def recent_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest stages and builds, and the least complete day of hourly collection."""
    return load_warehouse_at_collection_end(spark, data_dir)["recent_runs"]


def warehouse_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the warehouse's summary counts and the time ranges covered by its activity data."""
    return load_warehouse_at_collection_end(spark, data_dir)["warehouse_profile"]


def missing_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the names of games without monthly history and of games without prices."""
    return load_warehouse_at_collection_end(spark, data_dir)["missing_sources"]


def games_missing_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per in-scope game and source for which there is no data."""
    return load_warehouse_at_collection_end(spark, data_dir)["games_missing_sources"]


def backfill_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each active game's five-minute history is loaded and, if not, whether it should be."""
    return load_warehouse_at_collection_end(spark, data_dir)["backfill_gap_audit"]


def vanished_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, per game, the price changes present in earlier fetches but missing from the latest."""
    return load_warehouse_at_collection_end(spark, data_dir)["vanished_price_changes"]


def game_source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tracked game's data coverage by source."""
    return load_warehouse_at_collection_end(spark, data_dir)["game_source_coverage"]


def game_question_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each of the four analyses includes each tracked game, with exclusion reasons."""
    return load_warehouse_at_collection_end(spark, data_dir)["game_question_coverage"]
