"""Run each collector on the stored responses in ``data_dir``, writing to a new work directory.

All active games are collected unless ``games`` specifies a subset.
"""

from pyspark.sql import DataFrame, SparkSession

from playtide.domain import GAME_ID_COL
from playtide.ingest import (
    critics,
    details,
    monthly_pages,
    player_counts,
    prices,
    reviews,
)
from playtide.ingest.source_ids import ingest_source_ids
from playtide.plans.warehouse import Warehouse, load_warehouse_at_collection_end
from playtide.session import new_work_dir
from playtide.sources.landing import LandingZone
from playtide.staging.games import GameIds, active_games


def hourly_counts_ingest(
    spark: SparkSession, data_dir: str, games: GameIds = None
) -> DataFrame:
    """Ingest hourly player counts and return one row per run and game."""
    warehouse, zone = _start(spark, data_dir, games)
    outcomes = player_counts.ingest_player_counts(
        warehouse["api_responses"], warehouse["active_games"], zone
    )
    return outcomes.selectExpr(
        "run_at AS recorded_at",
        GAME_ID_COL,
        "game_name",
        "player_count",
        "status",
        "http_status",
        "rows_affected",
        "IF(status = 'success', date(run_at), NULL) AS landed_date",
    )


def resolve_source_ids(
    spark: SparkSession, data_dir: str, games: GameIds = None
) -> DataFrame:
    """Ingest each active game's price source ID and return one row per run and game."""
    return _run_id_resolution(*_start(spark, data_dir, games)).drop(
        "rows_affected", "error_message"
    )


def price_history_ingest(
    spark: SparkSession, data_dir: str, games: GameIds = None
) -> DataFrame:
    """Resolve IDs, ingest price histories and return one row per run and matched game."""
    warehouse, zone = _start(spark, data_dir, games)
    outcomes = prices.ingest_price_histories(
        warehouse["api_responses"], _run_id_resolution(warehouse, zone), zone
    )
    return prices.summarize_price_histories(outcomes)


def app_details_ingest(
    spark: SparkSession, data_dir: str, games: GameIds = None
) -> DataFrame:
    """Ingest store app details and return one row per run and game."""
    warehouse, zone = _start(spark, data_dir, games)
    outcomes = details.ingest_app_details(
        warehouse["api_responses"], warehouse["active_games"], zone
    )
    return outcomes.selectExpr(
        "run_at",
        GAME_ID_COL,
        "status",
        "http_status",
        "rows_affected",
        "try_variant_get(data, '$.name', 'STRING') AS name",
        "try_variant_get(data, '$.release_date.date', 'STRING') AS release_date_raw",
    )


def review_pages_ingest(
    spark: SparkSession, data_dir: str, games: GameIds = None
) -> DataFrame:
    """Ingest a sample of each game's player reviews and return one row per run and game."""
    warehouse, zone = _start(spark, data_dir, games)
    outcomes = reviews.ingest_reviews(
        warehouse["api_responses"], warehouse["active_games"], zone
    )
    return reviews.summarize_review_samples(outcomes)


def monthly_pages_ingest(
    spark: SparkSession, data_dir: str, games: GameIds = None
) -> DataFrame:
    """Ingest scraped pages and their tables and return one row per run, game and table row."""
    warehouse, zone = _start(spark, data_dir, games)
    outcomes = monthly_pages.ingest_monthly_pages(
        warehouse["api_responses"], warehouse["active_games"], zone
    )
    return monthly_pages.monthly_rows(outcomes).drop("fetched_at_utc")


def critic_reviews_ingest(
    spark: SparkSession, data_dir: str, games: GameIds = None
) -> DataFrame:
    """Ingest critic reviews for manually matched games and return one row per run and game."""
    warehouse, zone = _start(spark, data_dir, games)
    outcomes = critics.ingest_critic_reviews(
        warehouse["api_responses"], warehouse["critic_targets"], zone
    )
    return outcomes.selectExpr(
        "run_at",
        GAME_ID_COL,
        "opencritic_id",
        "status",
        "http_status",
        "rows_affected AS review_count",
    )


def _start(
    spark: SparkSession, data_dir: str, games: GameIds
) -> tuple[Warehouse, LandingZone]:
    warehouse = load_warehouse_at_collection_end(spark, data_dir)
    filtered_warehouse = warehouse.with_tables(
        {"active_games": active_games(warehouse["stage_tracked_games"], games)}
    )
    return filtered_warehouse, LandingZone(spark, new_work_dir(spark, "landing"))


def _run_id_resolution(warehouse: Warehouse, zone: LandingZone) -> DataFrame:
    return ingest_source_ids(
        warehouse["api_responses"],
        warehouse["active_games"],
        warehouse["stage_overrides"],
        zone,
    )
