"""Collector for critic reviews."""

from pyspark.sql import DataFrame

from playtide.domain import CRITIC_LOG, GAME_ID_COL, MANUAL_MATCH_STATUSES
from playtide.functions.columns import aliased_columns
from playtide.ingest import answers
from playtide.session import materialize
from playtide.sources.landing import CRITIC_FETCHES, LandingZone
from playtide.staging.games import get_latest_overrides

SOURCE = "critic_reviews"


def critic_targets(games: DataFrame, overrides: DataFrame) -> DataFrame:
    """Return the games with a manually matched OpenCritic ID, as the source has no reliable lookup."""
    matched = get_latest_overrides(overrides, "opencritic").filter(
        f"override_status IN {MANUAL_MATCH_STATUSES}"
    )
    return games.join(matched, GAME_ID_COL).selectExpr(
        GAME_ID_COL, "override_id AS opencritic_id"
    )


def parse_critic_reviews(responses: DataFrame, targets: DataFrame) -> DataFrame:
    """Return an outcome for every run and target game, with the raw ``reviews``."""
    parsed = (
        answers.cross_join_runs(targets, answers.get_source_runs(responses, SOURCE))
        .join(
            answers.get_latest_responses(responses, SOURCE),
            answers.RUN_GAME_KEYS,
            "left",
        )
        .withColumn("reviews", answers.parse_json_body("ARRAY<VARIANT>"))
    )
    return parsed.select(
        *answers.RUN_GAME_KEYS,
        "opencritic_id",
        *aliased_columns(
            status="IF(reviews IS NULL, 'error', 'success')",
            http_status="http_status",
            rows_affected="CAST(coalesce(array_size(reviews), 0) AS BIGINT)",
            error_message=f"IF(reviews IS NULL, {answers.failure_reason_sql()}, NULL)",
            fetched_at_utc="fetched_at",
        ),
        "reviews",
    )


def ingest_critic_reviews(
    responses: DataFrame, targets: DataFrame, zone: LandingZone
) -> DataFrame:
    """Write one landing record per run and target game with a successful response."""
    outcomes = materialize(parse_critic_reviews(responses, targets))
    landing_records = outcomes.filter("status = 'success'").selectExpr(
        *answers.RUN_GAME_KEYS,
        "opencritic_id",
        "fetched_at_utc",
        "rows_affected AS review_count",
        "reviews",
    )
    zone.append(CRITIC_FETCHES, landing_records)
    answers.append_ingestion_log(zone, CRITIC_LOG, outcomes)
    return outcomes
