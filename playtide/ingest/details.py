"""Collector for store app details."""

from pyspark.sql import DataFrame

from playtide.domain import DETAILS_LOG, GAME_ID_COL
from playtide.functions.columns import aliased_columns
from playtide.ingest import answers
from playtide.session import materialize
from playtide.sources.landing import DETAIL_FETCHES, LandingZone

SOURCE = "app_details"
APP_DETAILS_SCHEMA = "MAP<STRING, STRUCT<success VARIANT, data VARIANT>>"


def parse_app_details(responses: DataFrame, games: DataFrame) -> DataFrame:
    """Return outcomes with the full details payload in ``data``. Delisted games are ``skipped``."""
    parsed = (
        answers.get_latest_responses(responses, SOURCE)
        .join(games.select(GAME_ID_COL), GAME_ID_COL)
        .withColumn("entries", answers.parse_json_body(APP_DETAILS_SCHEMA))
        .selectExpr(
            "*", f"try_element_at(entries, CAST({GAME_ID_COL} AS STRING)) AS entry"
        )
    )
    has_details = "to_json(entry.success) = 'true' AND schema_of_variant(entry.data) LIKE 'OBJECT%'"
    return parsed.select(
        *answers.RUN_GAME_KEYS,
        *aliased_columns(
            status=f"IF(entries IS NULL, 'error', IF({has_details}, 'success', 'skipped'))",
            http_status="http_status",
            rows_affected="IF(status = 'success', 1, 0)",
            error_message=f"""CASE status WHEN 'error' THEN {answers.failure_reason_sql()}
                                          WHEN 'skipped' THEN 'not listed in the store' END""",
            fetched_at_utc="fetched_at",
            data="IF(status = 'success', entry.data, NULL)",
        ),
    )


def ingest_app_details(
    responses: DataFrame, games: DataFrame, zone: LandingZone
) -> DataFrame:
    """Write one landing record per run and game that returned details."""
    outcomes = materialize(parse_app_details(responses, games))
    landing_records = outcomes.filter("status = 'success'").selectExpr(
        *answers.RUN_GAME_KEYS,
        "fetched_at_utc",
        f"'{DETAILS_LOG.source}' AS source",
        "data",
    )
    zone.append(DETAIL_FETCHES, landing_records)
    answers.append_ingestion_log(zone, DETAILS_LOG, outcomes)
    return outcomes
