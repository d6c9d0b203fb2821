"""Resolve each game's ID in the price source."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtide.domain import (
    GAME_ID_COL,
    MANUAL_MATCH_STATUSES,
    ID_LOOKUP_LOG,
    MATCHED_STATUSES,
)
from playtide.functions.columns import with_pushdown_barrier, aliased_columns
from playtide.ingest import answers
from playtide.operators.frames import scalar
from playtide.operators.joins import skew_safe_join
from playtide.session import materialize
from playtide.sources.landing import ID_MAPPINGS, LandingZone
from playtide.staging.games import get_latest_overrides

SOURCE = "id_lookup"
ID_LOOKUP_SCHEMA = (
    "STRUCT<found VARIANT, game STRUCT<id STRING, slug STRING, title STRING>>"
)


def resolve_ids(
    responses: DataFrame, games: DataFrame, overrides: DataFrame
) -> DataFrame:
    """Return an outcome for every run and game. Manual overrides take precedence over lookups."""
    game_runs = answers.cross_join_runs(
        _join_overrides(games, overrides), answers.get_source_runs(responses, SOURCE)
    )
    return _build_outcomes(
        game_runs.join(_parse_lookups(responses), answers.RUN_GAME_KEYS, "left")
    )


def stored_resolutions(
    responses: DataFrame, games: DataFrame, overrides: DataFrame
) -> DataFrame:
    """Return the ``resolve_ids`` rows that could be a game's latest successful resolution.

    Avoids cross joining games with runs by returning only a game's stored lookups or, if it has an
    override, its row for the latest run, which may be duplicated.
    """
    latest_run_at = scalar(responses.filter(f"source = '{SOURCE}'"), "max(run_at)")
    run_at = with_pushdown_barrier(
        F.when(F.col("by_hand"), latest_run_at).otherwise(F.col("run_at"))
    )
    game_lookups = _join_overrides(games, overrides).join(
        _parse_lookups(responses), GAME_ID_COL, "left"
    )
    return _build_outcomes(
        game_lookups.withColumn("run_at", run_at).filter("run_at IS NOT NULL")
    )


def ingest_source_ids(
    responses: DataFrame, games: DataFrame, overrides: DataFrame, zone: LandingZone
) -> DataFrame:
    """Write one landing record per ID mapping, so that a whole run never has to fit in a single row."""
    outcomes = materialize(resolve_ids(responses, games, overrides))
    run_sizes = outcomes.groupBy("run_at").agg(*aliased_columns(game_count="count(*)"))
    snapshot = skew_safe_join(
        outcomes, run_sizes, "run_at", spread_by=GAME_ID_COL
    ).selectExpr(
        "run_at AS resolved_at_utc", f"'{ID_LOOKUP_LOG.source}' AS source", "*"
    )
    zone.append(ID_MAPPINGS, snapshot.drop("is_matched", "rows_affected"))
    answers.append_ingestion_log(zone, ID_LOOKUP_LOG, outcomes)
    return outcomes


def _join_overrides(games: DataFrame, overrides: DataFrame) -> DataFrame:
    latest_overrides = get_latest_overrides(overrides, "itad").selectExpr(
        "*", "true AS by_hand"
    )
    return games.select(GAME_ID_COL).join(latest_overrides, GAME_ID_COL, "left")


def _parse_lookups(responses: DataFrame) -> DataFrame:
    return (
        answers.get_latest_responses(responses, SOURCE)
        .withColumn("answer", answers.parse_json_body(ID_LOOKUP_SCHEMA))
        .select(
            *answers.RUN_GAME_KEYS,
            "http_status",
            "error",
            *aliased_columns(
                lookup_status="""
                    CASE WHEN answer IS NULL THEN NULL
                         WHEN NOT to_json(answer.found) <=> 'true' THEN 'not_found'
                         WHEN answer.game.id IS NOT NULL THEN 'matched_auto' END""",
                found="IF(lookup_status = 'matched_auto', answer.game, NULL)",
            ),
        )
    )


def _build_outcomes(game_lookups: DataFrame) -> DataFrame:
    return game_lookups.select(
        *answers.RUN_GAME_KEYS,
        *aliased_columns(
            status="IF(by_hand, override_status, coalesce(lookup_status, 'error'))",
            is_matched=f"coalesce(status IN {MATCHED_STATUSES}, false)",
            itad_game_id=f"IF(by_hand, IF(status IN {MANUAL_MATCH_STATUSES}, override_id, NULL), found.id)",
            itad_slug="IF(by_hand, NULL, found.slug)",
            itad_title="IF(by_hand, NULL, found.title)",
            http_status="IF(by_hand, NULL, http_status)",
            rows_affected="IF(is_matched, 1, 0)",
            error_message=f"IF(status = 'error', {answers.failure_reason_sql()}, NULL)",
        ),
    )
