"""Player activity fact tables at three grains: reading, UTC day and month."""

from functools import partial

from pyspark.sql import Column, DataFrame

from playtide.domain import ARCHIVE, GAME_ID_COL, READINGS_PER_DAY, SCRAPE
from playtide.functions.clock import utc_day
from playtide.functions.columns import map_lookup, aliased_columns
from playtide.functions.keys import timestamp_key_sql, surrogate_key
from playtide.functions.numbers import rounded_ratio
from playtide.marts.games import with_game_key
from playtide.operators.dedup import merge_by_priority
from playtide.operators.frames import spread_by_size
from playtide.operators.joins import prefilter_by_broadcast, fits_broadcast
from playtide.staging.monthly import METRIC_COLUMNS, MONTH_KEY, MONTH_ORDER
from playtide.staging.readings import deduplicate_readings

DAY_KEY = (GAME_ID_COL, "activity_date", "data_resolution")
DAILY_AGGREGATES = {
    "avg_players": "avg(player_count)",
    "peak_players": "max(player_count)",
    "min_players": "min(player_count)",
    "observation_count": "count(*)",
}

# Below this fraction of a day's expected readings, missing data could be mistaken for a drop in players.
COMPLETENESS_THRESHOLD = 0.8


def activity_key() -> Column:
    """Return the surrogate key column for a reading."""
    return surrogate_key(GAME_ID_COL, timestamp_key_sql("recorded_at")).alias(
        "activity_key"
    )


def activity_day_key() -> Column:
    """Return the surrogate key column for a game and activity date."""
    return surrogate_key(GAME_ID_COL, "activity_date").alias("activity_day_key")


def wanted_readings(
    counts: DataFrame,
    games: DataFrame,
    *,
    in_ranges: bool = False,
    in_bulk: bool = False,
    for_days: bool = False,
) -> DataFrame:
    """Apply ``deduplicate_readings``, dropping out-of-scope games only where it is cheap to do so.

    With ``in_ranges`` or ``in_bulk``, ``game_key`` is added here if a later join would shuffle individual
    readings. With ``in_bulk`` alone, the key is joined per game and day so the readings are not reshuffled.
    Readings used only for daily aggregation (``for_days``) do not need the key.
    """
    is_broadcast = fits_broadcast(games)
    add_game_key = (
        partial(with_game_key, games=games) if in_ranges and not is_broadcast else None
    )
    prefiltered = prefilter_by_broadcast(counts, games.select(GAME_ID_COL))
    readings = deduplicate_readings(
        prefiltered,
        in_ranges=in_ranges,
        in_bulk=in_bulk,
        store_runs=in_ranges,
        join=add_game_key,
    )
    if is_broadcast or in_ranges or for_days or not in_bulk:
        return readings
    game_days = counts.select(
        GAME_ID_COL, *aliased_columns(activity_date=utc_day("recorded_at"))
    ).distinct()
    keyed_days = spread_by_size(
        with_game_key(game_days, games), *game_days.columns, sized_by=counts
    )
    return readings.join(keyed_days.hint("shuffle_hash"), game_days.columns)


def fact_player_activity(readings: DataFrame, games: DataFrame) -> DataFrame:
    """Build the player activity fact table, with one row per in-scope game and timestamp."""
    if "game_key" not in readings.columns:
        readings = with_game_key(readings, games, "recorded_at")
    return readings.select(
        GAME_ID_COL,
        "recorded_at",
        activity_key(),
        "game_key",
        "player_count",
        "data_resolution",
    )


def activity_daily(readings: DataFrame, **extra_aggregates: str) -> DataFrame:
    """Aggregate deduplicated readings by game, UTC day and resolution."""
    if "activity_date" not in readings.columns:
        readings = readings.withColumn("activity_date", utc_day("recorded_at"))
    daily = readings.groupBy(*DAY_KEY).agg(
        *aliased_columns(**DAILY_AGGREGATES, **extra_aggregates)
    )
    return with_completeness(daily)


def with_completeness(
    daily: DataFrame, threshold: float = COMPLETENESS_THRESHOLD
) -> DataFrame:
    """Add completeness columns comparing each day's reading count with that expected for its resolution."""
    with_expected = daily.withColumn(
        "expected_observations", map_lookup("data_resolution", READINGS_PER_DAY)
    )
    return with_expected.select(
        "*",
        *aliased_columns(
            completeness_ratio=rounded_ratio(
                "observation_count", "expected_observations", 4
            ),
            is_complete_day=f"observation_count / expected_observations >= {threshold}",
        ),
    )


def fact_activity_daily(readings: DataFrame, games: DataFrame) -> DataFrame:
    """Build one row per in-scope game, UTC day and resolution, aggregating before the dimension join."""
    return with_game_key(activity_daily(readings), games).select(
        *DAY_KEY,
        activity_day_key(),
        "game_key",
        *DAILY_AGGREGATES,
        "expected_observations",
        "completeness_ratio",
        "is_complete_day",
    )


def filter_complete_5min_days(daily: DataFrame) -> DataFrame:
    """Keep complete days at five-minute resolution, which are reliable enough for day-level analyses."""
    return daily.filter("data_resolution = '5min' AND is_complete_day").select(
        GAME_ID_COL, "activity_date", "avg_players", "peak_players"
    )


def fact_activity_monthly(
    scrape: DataFrame, archive: DataFrame, games: DataFrame
) -> DataFrame:
    """Build one row per in-scope game and month, preferring scraped data over the archive.

    Both inputs may contain duplicate months, so one shuffle handles deduplication and source priority.
    """
    sources = [
        df.selectExpr(
            *MONTH_KEY,
            *METRIC_COLUMNS,
            f"'{source}' AS source",
            f"{fetched_at_sql} AS fetched_at_utc",
        )
        for source, df, fetched_at_sql in (
            (SCRAPE, scrape, "fetched_at_utc"),
            (ARCHIVE, archive, "NULL"),
        )
    ]
    merged = merge_by_priority(sources, MONTH_KEY, MONTH_ORDER)
    return with_game_key(merged.filter("activity_month IS NOT NULL"), games).select(
        *MONTH_KEY,
        surrogate_key(*MONTH_KEY).alias("activity_monthly_key"),
        "game_key",
        *METRIC_COLUMNS,
        *aliased_columns(data_resolution="'monthly'"),
        "source",
    )
