"""Hourly collector for current player counts."""

from pyspark.sql import DataFrame

from playtide.domain import GAME_ID_COL, PLAYER_COUNT_LOG
from playtide.functions.columns import aliased_columns
from playtide.ingest import answers
from playtide.session import materialize
from playtide.sources.landing import HOURLY_READINGS, LandingZone

SOURCE = "player_count"


def parse_player_counts(responses: DataFrame, games: DataFrame) -> DataFrame:
    """Return outcomes with ``player_count``. A valid response with no count succeeds with a null."""
    game_responses = answers.get_latest_responses(responses, SOURCE).join(
        games, GAME_ID_COL
    )
    parsed = game_responses.withColumn(
        "answer",
        answers.parse_json_body("STRUCT<response STRUCT<player_count STRING>>"),
    )
    return parsed.select(
        *answers.RUN_GAME_KEYS,
        "game_name",
        *aliased_columns(
            player_count="try_cast(answer.response.player_count AS BIGINT)",
            status="IF(answer IS NULL, 'failed', 'success')",
            http_status="http_status",
            rows_affected="IF(answer IS NULL, 0, 1)",
            error_message=f"IF(answer IS NULL, {answers.failure_reason_sql()}, NULL)",
        ),
    )


def ingest_player_counts(
    responses: DataFrame, games: DataFrame, zone: LandingZone
) -> DataFrame:
    """Write each run's readings with the run timestamp. Runs with no games are still logged."""
    outcomes = materialize(parse_player_counts(responses, games))
    readings = outcomes.filter("status = 'success'").selectExpr(
        f"{GAME_ID_COL} AS appid", "game_name", "player_count", "run_at AS recorded_at"
    )
    zone.append(HOURLY_READINGS, readings)
    empty_runs = (
        answers.get_source_runs(responses, SOURCE)
        .join(outcomes.select("run_at").distinct(), "run_at", "left_anti")
        .selectExpr("run_at", "'success' AS status", "0 AS rows_affected")
    )
    log_entries = outcomes.unionByName(empty_runs, allowMissingColumns=True)
    answers.append_ingestion_log(zone, PLAYER_COUNT_LOG, log_entries)
    return outcomes
