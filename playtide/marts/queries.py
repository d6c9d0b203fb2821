"""Queries that compute the star schema tables from the raw tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from playtide.plans.warehouse import load_warehouse_at_collection_end


def tracked_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tracked games that have store details. Every fact table is limited to these games."""
    return load_warehouse_at_collection_end(spark, data_dir)["tracked_scope"]


def dim_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return in-scope games with their store details, release date, review totals and release context."""
    return load_warehouse_at_collection_end(spark, data_dir)["dim_game"]


def fact_player_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one hourly or five-minute reading per game and timestamp."""
    return load_warehouse_at_collection_end(spark, data_dir)["fact_player_activity"]


def fact_activity_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return player counts and completeness metrics per game, UTC day and resolution."""
    return load_warehouse_at_collection_end(spark, data_dir)["fact_activity_daily"]


def fact_activity_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return player counts per game and month, preferring scraped data over the archive."""
    return load_warehouse_at_collection_end(spark, data_dir)["fact_activity_monthly"]


def fact_price_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all price changes across all shops."""
    return load_warehouse_at_collection_end(spark, data_dir)["fact_price_snapshot"]


def fact_price_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's daily price in the main shop."""
    return load_warehouse_at_collection_end(spark, data_dir)["fact_price_daily"]


def fact_discount_episode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's discount episodes in the main shop."""
    return load_warehouse_at_collection_end(spark, data_dir)["fact_discount_episode"]


def fact_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each player review."""
    return load_warehouse_at_collection_end(spark, data_dir)["fact_reviews"]


def fact_critic_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each critic review, if it is in English and has a score."""
    return load_warehouse_at_collection_end(spark, data_dir)["fact_critic_review"]
