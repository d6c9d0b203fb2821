"""Ingestion metrics for the collectors, derived from the request log."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtide.domain import (
    DAILY_SOURCES,
    GAME_ID_COL,
    HOURLY_COMPONENT,
    MATCHED_STATUSES,
)
from playtide.functions.columns import aliased_columns
from playtide.functions.numbers import rounded_ratio
from playtide.operators.frames import scalar
from playtide.operators.timeseries import date_spine

IS_HOURLY = f"component = '{HOURLY_COMPONENT}'"
OUTCOME_COUNTS = {
    "attempts": "count(*)",
    "successes": "count_if(is_success)",
    "failures": "count_if(is_failure)",
}

# Status of a period, derived from the OUTCOME_COUNTS columns.
PERIOD_STATUS = "IF(successes = 0, 'failed', IF(failures = 0, 'success', 'partial'))"


def daily_outcomes(log: DataFrame) -> DataFrame:
    """Count requests, games and successful slots per monitored source and day in the log.

    A slot is a (game, hour) pair for the hourly collector and a (game, day) pair for the others.
    Distinct games and slots are counted by pre-aggregating to one row per game and day, with a
    bitmask of its successful hours, so a high-volume day is never shuffled to a single task.
    """
    per_game_df = (
        log.filter("component IS NOT NULL")
        .groupBy(
            "component", *aliased_columns(activity_date="logged_date_utc"), GAME_ID_COL
        )
        .agg(
            *aliased_columns(
                **OUTCOME_COUNTS,
                rows_affected="sum(rows_affected)",
                good_hours="bit_or(IF(is_success, shiftleft(1, hour(logged_at)), 0))",
            )
        )
    )
    return per_game_df.groupBy("component", "activity_date").agg(
        *aliased_columns(
            **{name: f"sum({name})" for name in (*OUTCOME_COUNTS, "rows_affected")},
            games_attempted=f"count({GAME_ID_COL})",
            games_succeeded=f"count({GAME_ID_COL}) FILTER (WHERE successes > 0)",
            succeeded_slots=f"IF({IS_HOURLY}, sum(bit_count(good_hours)), games_succeeded)",
        )
    )


def ingestion_daily(log: DataFrame, games: DataFrame, today: date) -> DataFrame:
    """Return ``daily_outcomes`` through ``today`` with completeness, zero-filling missing days.

    Every currently active game is expected in every slot, including those of earlier days.
    """
    outcomes_df = daily_outcomes(log)
    filled_df = date_spine(
        outcomes_df, ["component"], "activity_date", F.lit(today)
    ).fillna(0)
    expected_slots = scalar(games, "count_if(is_active)") * F.expr(
        f"IF({IS_HOURLY}, 24, 1)"
    )
    return filled_df.withColumn("expected", expected_slots).select(
        *outcomes_df.drop("succeeded_slots").columns,
        "expected",
        "succeeded_slots",
        rounded_ratio("100 * succeeded_slots", "expected", places=1).alias(
            "completeness_pct"
        ),
    )


def hourly_outcomes(log: DataFrame) -> DataFrame:
    """Aggregate outcomes per monitored source and hour. ``log`` may be a streaming DataFrame."""
    grouped_by_hour = log.filter("component IS NOT NULL").groupBy(
        "component", F.date_trunc("hour", "logged_at").alias("hour_start")
    )
    counts_df = grouped_by_hour.agg(
        *aliased_columns(**OUTCOME_COUNTS, last_logged_at="max(logged_at)")
    )
    return counts_df.select("*", *aliased_columns(hour_status=PERIOD_STATUS))


def full_run_matrix(daily: DataFrame, today: date) -> DataFrame:
    """Pivot succeeded vs. attempted games by source, for days on which every daily source ran."""
    attempted_df = daily.filter(
        f"component IN {DAILY_SOURCES} AND games_attempted > 0 AND activity_date <= DATE '{today}'"
    )
    ratio_sql = "concat(games_succeeded, ' / ', games_attempted)"
    pivoted_df = attempted_df.groupBy("activity_date").agg(
        *aliased_columns(
            **{
                name: f"max({ratio_sql}) FILTER (WHERE component = '{name}')"
                for name in DAILY_SOURCES
            },
            games_missing="sum(games_attempted - games_succeeded)",
            status="IF(games_missing = 0, 'success', 'partial')",
            sources="count(*)",
        )
    )
    return pivoted_df.filter(f"sources = {len(DAILY_SOURCES)}").drop("sources")


def failed_requests(
    raw_log: DataFrame, as_of: datetime, hours: float = 24
) -> DataFrame:
    """Return the raw log rows of requests that failed in the last ``hours`` hours."""
    is_recent = F.col("run_timestamp") > as_of - timedelta(hours=hours)
    has_ok_status = F.col("status").isin("success", *MATCHED_STATUSES, "no_coverage")
    return raw_log.filter(is_recent & ~has_ok_status).drop("rows_affected")
