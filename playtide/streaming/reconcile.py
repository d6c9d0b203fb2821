"""Reconcile late readings with closed daily windows without reprocessing the stream.

A day's stored mean, minimum, maximum and count are enough to merge in more readings. The stream
therefore keeps no state for closed days, source files are not reread, and the stream's table retains
each day's values as of window close.
"""

from pyspark.sql import DataFrame

from playtide.domain import GAME_ID_COL
from playtide.functions.clock import utc_day
from playtide.functions.columns import aliased_columns
from playtide.marts.activity import DAILY_AGGREGATES, with_completeness
from playtide.operators.joins import split_by_keys

DAY_KEY = (GAME_ID_COL, "activity_date")

# Merge partial daily aggregates. Player counts are integers, so rounding recovers each partial sum.
_MERGE_AGGREGATES = {
    "avg_players": "sum(rint(avg_players * observation_count)) / sum(observation_count)",
    "peak_players": "max(peak_players)",
    "min_players": "min(min_players)",
    "observation_count": "sum(observation_count)",
    "late_count": "sum(late_count)",
}


def merge_late_readings(daily_df: DataFrame, late_df: DataFrame) -> DataFrame:
    """Merge the readings in ``late_df`` into the aggregates in ``daily_df``, counting them in ``late_count``.

    Like all input to the daily stream, ``late_df`` must contain staged readings: deduplicated, with
    non-null counts. Days with only late readings are added and marked closed. Days with no late
    readings pass through without a shuffle.
    """
    late_daily_df = late_df.groupBy(
        GAME_ID_COL, utc_day("recorded_at").alias("activity_date")
    ).agg(*aliased_columns(**DAILY_AGGREGATES, late_count="count(*)"))
    on_time_df = daily_df.selectExpr("*", "0L AS late_count")
    affected_df, unaffected_df = split_by_keys(
        on_time_df, late_daily_df, [DAY_KEY, ["activity_date"]]
    )
    partials_df = affected_df.unionByName(late_daily_df, allowMissingColumns=True)
    merged_df = partials_df.groupBy(*DAY_KEY).agg(
        *aliased_columns(
            **_MERGE_AGGREGATES,
            is_closed="nvl(max(is_closed), true)",
            data_resolution="'hourly'"
        )
    )
    return unaffected_df.unionByName(
        with_completeness(merged_df).select(on_time_df.columns)
    )
