"""Shared collector helpers for selecting the latest API responses and logging their outcomes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtide.bookkeeping import best_effort
from playtide.domain import GAME_ID_COL, LogTag
from playtide.functions.columns import aliased_columns
from playtide.functions.parsing import parse_complete_json
from playtide.operators.dedup import deduplicate_by_key
from playtide.operators.joins import fits_broadcast
from playtide.sources.landing import INGESTION_LOG, LandingZone

RUN_GAME_KEYS = ["run_at", GAME_ID_COL]


def get_latest_responses(
    responses: DataFrame, source: str, *, paged: bool = False
) -> DataFrame:
    """Return the latest response from ``source`` per run and game, and also per page if ``paged``."""
    keys = [*RUN_GAME_KEYS, "page_no"] if paged else RUN_GAME_KEYS
    attempts = responses.filter(F.col("source") == source)
    return deduplicate_by_key(attempts, keys, ["response_id DESC"]).drop(
        "source", "response_id"
    )


def get_source_runs(responses: DataFrame, source: str) -> DataFrame:
    """Return the distinct ``run_at`` values of the runs that queried ``source``."""
    return responses.filter(F.col("source") == source).select("run_at").distinct()


def cross_join_runs(games: DataFrame, runs: DataFrame) -> DataFrame:
    """Cross join games with runs, for collectors that treat a missing response as an error.

    These collectors output one row per pair. The runs are broadcast if they are small enough;
    otherwise the join is a Cartesian product of the game and run partitions.
    """
    return games.crossJoin(F.broadcast(runs) if fits_broadcast(runs) else runs)


def parse_json_body(schema: str) -> Column:
    """Parse the body of a successful response; return null on an HTTP error or malformed JSON."""
    return parse_complete_json("IF(http_status = 200, body, NULL)", schema)


def failure_reason_sql(
    invalid_body_sql: str = "'the body is not the expected JSON'",
) -> str:
    """Build SQL for an unusable response's error message; ``invalid_body_sql`` applies to HTTP 200."""
    return f"""CASE WHEN http_status = 200 THEN {invalid_body_sql}
                    ELSE coalesce(error, 'HTTP ' || http_status, 'no answer') END"""


def append_ingestion_log(zone: LandingZone, tag: LogTag, outcomes: DataFrame) -> None:
    """Append one log row per outcome. Row ids are content hashes, so reruns are idempotent."""
    with best_effort(f"log the requests of {tag.source}/{tag.stage}"):
        log_rows = outcomes.select(
            *aliased_columns(
                run_timestamp="run_at",
                source=F.lit(tag.source),
                stage=F.lit(tag.stage),
                game_id=f"CAST({GAME_ID_COL} AS STRING)",
            ),
            "status",
            "http_status",
            "error_message",
            *aliased_columns(rows_affected="try_cast(rows_affected AS INT)"),
        )
        row_json = F.to_json(
            F.struct(F.unix_micros("run_timestamp"), *log_rows.columns)
        )
        rows_with_id = log_rows.select(F.md5(row_json).alias("run_id"), "*")
        zone.append(INGESTION_LOG, rows_with_id, writer=f"{tag.source}-{tag.stage}")
