"""Collector for price histories."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtide.domain import GAME_ID_COL, PRICE_LOG
from playtide.functions.columns import aliased_columns
from playtide.functions.parsing import iso_instant
from playtide.ingest import answers
from playtide.session import materialize
from playtide.sources.landing import PRICE_FETCHES, LandingZone

SOURCE = "price_history"

# Shop and deal are parsed as VARIANT to preserve the raw payload in the landing zone.
PRICE_HISTORY_SCHEMA = "ARRAY<STRUCT<timestamp STRING, shop VARIANT, deal VARIANT>>"


def parse_price_histories(responses: DataFrame, id_mappings: DataFrame) -> DataFrame:
    """Return outcomes for each run's matched games, adding the game and ITAD IDs to all ``records``."""
    matched = id_mappings.filter("is_matched").select(
        *answers.RUN_GAME_KEYS, "itad_game_id"
    )
    parsed = (
        answers.get_latest_responses(responses, SOURCE)
        .join(matched, answers.RUN_GAME_KEYS)
        .withColumn("history", answers.parse_json_body(PRICE_HISTORY_SCHEMA))
    )
    records_with_ids = f"transform(history, r -> struct({GAME_ID_COL}, itad_game_id, r.timestamp, r.shop, r.deal))"
    return parsed.select(
        *matched.columns,
        *aliased_columns(
            status="IF(history IS NULL, 'error', 'success')",
            http_status="http_status",
            rows_affected="CAST(coalesce(array_size(history), 0) AS BIGINT)",
            error_message=f"IF(history IS NULL, {answers.failure_reason_sql()}, NULL)",
            fetched_at_utc="fetched_at",
            records=records_with_ids,
        ),
    )


def ingest_price_histories(
    responses: DataFrame, id_mappings: DataFrame, zone: LandingZone
) -> DataFrame:
    """Write one landing record per run and matched game, even if its price history is empty."""
    outcomes = materialize(parse_price_histories(responses, id_mappings))
    landing_records = outcomes.filter("status = 'success'").selectExpr(
        *answers.RUN_GAME_KEYS,
        "fetched_at_utc",
        f"'{PRICE_LOG.source}' AS source",
        "rows_affected AS total_records",
        "records",
    )
    zone.append(PRICE_FETCHES, landing_records)
    answers.append_ingestion_log(zone, PRICE_LOG, outcomes)
    return outcomes


def summarize_price_histories(outcomes: DataFrame) -> DataFrame:
    """Return the record count, distinct shop count and latest price change time per run and game."""
    shop_ids = "transform(records, r -> try_variant_get(r.shop, '$.id', 'BIGINT'))"
    return outcomes.select(
        *answers.RUN_GAME_KEYS,
        "itad_game_id",
        "status",
        "http_status",
        *aliased_columns(
            total_records="rows_affected",
            shops=f"coalesce(array_size(array_compact(array_distinct({shop_ids}))), 0L)",
            last_observed_at=F.array_max(F.transform("records.timestamp", iso_instant)),
        ),
    )
