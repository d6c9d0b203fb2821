"""Staging for player counts from the hourly collector and the five-minute backfill."""

from pyspark.sql import DataFrame

from playtide.domain import GAME_ID_COL
from playtide.functions.clock import MICROS_PER_MINUTE
from playtide.functions.columns import all_not_null, aliased_columns
from playtide.operators.dedup import deduplicate_by_key, deduplicate_samples

READING_KEY = (GAME_ID_COL, "recorded_at")

# File names sort in upload order, and later uploads correct earlier ones.
READING_DEDUP_ORDER = ("source_file DESC", "player_count DESC")
HOURLY_FIRST_ORDER = "data_resolution != 'hourly'"


def hourly_counts(hourly: DataFrame) -> DataFrame:
    """Return hourly readings with a non-null player count. A null count means unknown, not zero."""
    return _normalize_player_counts(hourly, game="appid", resolution="hourly")


def backfill_counts(backfill: DataFrame) -> DataFrame:
    """Return five-minute backfill readings with a non-null player count."""
    return _normalize_player_counts(backfill, game=GAME_ID_COL, resolution="5min")


def stage_hourly_counts(hourly: DataFrame) -> DataFrame:
    """Return the hourly rows of ``stage_player_counts``, which do not depend on the backfill."""
    return deduplicate_by_key(
        hourly_counts(hourly), READING_KEY, READING_DEDUP_ORDER
    ).drop("source_file")


def all_counts(hourly: DataFrame, backfill: DataFrame) -> DataFrame:
    """Union the non-null player counts from both feeds, keeping duplicates."""
    return hourly_counts(hourly).union(backfill_counts(backfill))


def stage_player_counts(counts: DataFrame) -> DataFrame:
    """Deduplicate ``all_counts`` by game and timestamp."""
    return deduplicate_readings(counts).drop("source_file", "activity_date")


def deduplicate_readings(counts: DataFrame, **options: object) -> DataFrame:
    """Deduplicate readings, preferring the hourly feed, then the latest file, then the highest count.

    The result is partitioned by game and ``activity_date``, so a daily rollup needs no shuffle.
    ``options`` are passed to ``deduplicate_samples``.
    """
    source_order = [HOURLY_FIRST_ORDER, "source_file DESC"]
    return deduplicate_samples(
        counts,
        GAME_ID_COL,
        "recorded_at",
        "player_count",
        source_order,
        day="activity_date",
        **options,
    )


def reading_tallies(counts: DataFrame) -> DataFrame:
    """Count the rows of ``stage_player_counts`` by resolution, per game and five-hour block.

    Uses a bitmap instead of ranking duplicates. Each timestamp sets one bit in its block, so duplicates
    collapse before the shuffle. Block starts are shifted by the timestamp's offset from the five-minute
    grid, which keeps the count exact for unaligned timestamps.
    """
    slot_micros = 5 * MICROS_PER_MINUTE
    binned_df = counts.select(
        "*",
        *aliased_columns(
            slot=f"CAST(pmod(unix_micros(recorded_at), {60 * slot_micros}) DIV {slot_micros} AS INT)",
            block=f"unix_micros(recorded_at) - slot * {slot_micros}L",
        ),
    )
    bitmap_sql = "bit_or(shiftleft(1L, slot))"
    hourly_filter = "FILTER (WHERE data_resolution = 'hourly')"
    aggregates = aliased_columns(
        hourly_rows=f"coalesce(bit_count({bitmap_sql} {hourly_filter}), 0)",
        backfill_5min_rows=f"bit_count({bitmap_sql}) - hourly_rows",
        last_hourly_at=f"max(recorded_at) {hourly_filter}",
    )
    return binned_df.groupBy(GAME_ID_COL, "block").agg(*aggregates).drop("block")


def _normalize_player_counts(
    raw_df: DataFrame, game: str, resolution: str
) -> DataFrame:
    return raw_df.filter(all_not_null(game, "recorded_at", "player_count")).select(
        *aliased_columns(steam_app_id=game),
        "recorded_at",
        "player_count",
        *aliased_columns(data_resolution=f"'{resolution}'"),
        "source_file",
    )
