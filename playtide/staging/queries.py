"""Staging queries over the raw tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from playtide.domain import ARCHIVE
from playtide.plans.warehouse import load_warehouse_at_collection_end
from playtide.staging.monthly import warn_unparseable_months


def stage_app_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed fields of each game's latest store description."""
    return load_warehouse_at_collection_end(spark, data_dir)["stage_app_details"]


def stage_review_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's lifetime review totals and positive percentage from its latest fetch."""
    return load_warehouse_at_collection_end(spark, data_dir)["stage_review_summary"]


def stage_monthly_scrape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed monthly player metrics from the latest scrape of each game and month."""
    return load_warehouse_at_collection_end(spark, data_dir)["stage_monthly_scrape"]


def stage_monthly_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed monthly player metrics from the archive, warning about unparseable month labels."""
    warehouse = load_warehouse_at_collection_end(spark, data_dir)
    warn_unparseable_months(warehouse["unreadable_month_labels"], ARCHIVE)
    return warehouse["stage_monthly_archive"]


def unreadable_month_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unparseable month labels per source and game."""
    return load_warehouse_at_collection_end(spark, data_dir)["unreadable_month_labels"]


def monthly_source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each game's scraped monthly averages with the archive."""
    return load_warehouse_at_collection_end(spark, data_dir)[
        "monthly_source_reconciliation"
    ]


def stage_player_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one player count per game and timestamp, including untracked games."""
    return load_warehouse_at_collection_end(spark, data_dir)["stage_player_counts"]


def stage_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one price change per source game, shop and timestamp, including untracked games."""
    return load_warehouse_at_collection_end(spark, data_dir)["stage_price_history"]


def stage_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each player review, including untracked games."""
    return load_warehouse_at_collection_end(spark, data_dir)["stage_reviews"]


def stage_critic_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each scored, English-language critic review for all games."""
    return load_warehouse_at_collection_end(spark, data_dir)["stage_critic_reviews"]


def stage_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every manual source id override with its first validation error, if any."""
    return load_warehouse_at_collection_end(spark, data_dir)["stage_overrides"]


def stage_ingestion_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed request log with each row's component and outcome."""
    return load_warehouse_at_collection_end(spark, data_dir)["stage_ingestion_log"]


def source_id_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's current id in each external source."""
    return load_warehouse_at_collection_end(spark, data_dir)["source_id_mapping"]
