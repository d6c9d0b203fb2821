"""Publish a public snapshot containing only the data that the sources allow to be redistributed."""

import logging
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtide.domain import COLLECTION_START, GAME_ID_COL
from playtide.functions.columns import map_lookup, aliased_columns
from playtide.jobs.build import BuildError, compute_table_sizes
from playtide.jobs.outdated import outdated_among
from playtide.operators.frames import bounded_task_scope, scalar
from playtide.parallel import run_concurrently
from playtide.plans.warehouse import Warehouse
from playtide.quality.gate import RESULTS_TABLE, publishing_blockers
from playtide.session import narrow_row_batch_scope
from playtide.sources.tables import TableSetTransaction, TableSet

logger = logging.getLogger(__name__)

# An allowlist, so new tables stay private until they are added here.
PUBLIC_TABLES = {
    "dim_game": "marts",
    "fact_player_activity": "marts",
    "fact_activity_daily": "marts",
    "fact_activity_monthly": "marts",
    "fact_price_snapshot": "marts",
    "fact_price_daily": "marts",
    "fact_discount_episode": "marts",
    "fact_reviews": "marts",
    "game_lifecycle": "reporting",
    "lifecycle_curve": "reporting",
    "lifecycle_typical_curve": "reporting",
    "activity_health": "reporting",
    "discount_effect": "reporting",
    "discount_effect_daily": "reporting",
    "discount_typical": "reporting",
    "discount_by_depth": "reporting",
    "market_anomalies": "reporting",
    "ingestion_daily": "observability",
}

# Transformations applied before publishing: exclude five-minute readings, drop columns that identify
# a review, and join each game's lifecycle and recovery metrics into one row.
PUBLIC_FORMS = {
    "fact_player_activity": lambda w: w["hourly_activity"].filter(
        "data_resolution != '5min'"
    ),
    "fact_reviews": lambda w: w["fact_reviews"].select(
        "game_key", GAME_ID_COL, "voted_up", "playtime_at_review_minutes"
    ),
    "game_lifecycle": lambda w: w["game_lifecycle"].join(
        w["lifecycle_recovery"], GAME_ID_COL, "left"
    ),
}

MANIFEST_TABLE = "snapshot_manifest"


def publish_snapshot(
    warehouse: Warehouse,
    root: str,
    collection_start: datetime = COLLECTION_START,
    *,
    despite_failed_tests: bool = False,
) -> DataFrame:
    """Export the public tables to a new directory under ``root`` and return their manifest.

    Readers switch to the new snapshot atomically once it is fully written. Raises ``BuildError`` if
    the build failed a blocking data test or has changed since one ran, unless ``despite_failed_tests``
    is set. Tables left stale by a partial rebuild are published as is, with a warning.
    """
    if warehouse.is_supplied(RESULTS_TABLE) and not despite_failed_tests:
        blocking_failures = publishing_blockers(warehouse[RESULTS_TABLE])
        if blocking_failures:
            raise BuildError(
                f"Nothing was published, because data tests failed: {', '.join(blocking_failures)}"
            )
    if stale_tables := outdated_among(warehouse, PUBLIC_TABLES):
        logger.warning(
            "Publishing tables that are older than their inputs: %s",
            ", ".join(stale_tables),
        )
    transaction = TableSetTransaction(TableSet(warehouse.spark, root))

    def export_table(name: str, df: DataFrame) -> DataFrame:
        with bounded_task_scope(df):
            return transaction.write(name, df)

    passthrough_tables = [name for name in PUBLIC_TABLES if name not in PUBLIC_FORMS]
    with narrow_row_batch_scope(warehouse.spark):
        export_warehouse = warehouse.in_bulk().keeping(
            passthrough_tables, transaction.write
        )
    exported_tables = {name: export_warehouse[name] for name in passthrough_tables}
    jobs = [
        partial(export_table, name, transform(export_warehouse))
        for name, transform in PUBLIC_FORMS.items()
    ]
    exported_tables.update(
        zip(PUBLIC_FORMS, run_concurrently(warehouse.spark, jobs), strict=True)
    )

    five_minute_daily_df = export_warehouse["fact_activity_daily"].filter(
        "data_resolution = '5min'"
    )
    withheld_count = scalar(five_minute_daily_df, "coalesce(sum(observation_count), 0)")
    manifest_df = compute_table_sizes(exported_tables).select(
        "table_name",
        *aliased_columns(
            layer=map_lookup("table_name", PUBLIC_TABLES),
            row_count="row_count",
            rows_withheld=F.when(
                F.col("table_name") == "fact_player_activity", withheld_count
            ).otherwise(0),
            snapshot_at=F.current_timestamp(),
            collection_start=F.lit(collection_start),
            collection_end=F.lit(warehouse.as_of),
        ),
    )
    stored_manifest_df = transaction.write(MANIFEST_TABLE, manifest_df)
    transaction.commit(as_of=warehouse.as_of.isoformat())
    return stored_manifest_df


def open_snapshot(spark: SparkSession, root: str) -> Warehouse:
    """Open the latest snapshot under ``root``. Other reports can run on it, but see only public data."""
    snapshots = TableSet(spark, root)
    if not snapshots.exists():
        raise FileNotFoundError(f"No snapshot has been published to {root}")
    as_of = datetime.fromisoformat(snapshots.manifest()["as_of"])
    return Warehouse(spark, as_of=as_of, tables=snapshots.tables())


def snapshot_headlines(spark: SparkSession, root: str) -> DataFrame:
    """Return the headline metrics for the four analysis questions, using only the snapshot under ``root``."""
    return open_snapshot(spark, root)["headlines"]
