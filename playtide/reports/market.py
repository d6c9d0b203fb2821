"""Market overview reports: current player counts, top movers, busiest games and genres."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtide.domain import GAME_ID_COL
from playtide.functions.columns import (
    with_pushdown_barrier,
    aliased_columns,
    parse_sort_order,
)
from playtide.operators.frames import scalar
from playtide.operators.ranking import top_n
from playtide.session import materialize


def live_snapshot(
    activity: DataFrame, monthly: DataFrame, games: DataFrame
) -> DataFrame:
    """Return each game's latest hourly reading, 24-hour peak, and 7-day mean versus the latest month.

    Both windows end at the latest reading across all games, so a game with a stale feed gets
    nulls for them instead of outdated values.
    """
    hourly = activity.filter("data_resolution = 'hourly'")
    recent_stats = (
        hourly.withColumn(
            "age", scalar(hourly, "max(recorded_at)") - F.col("recorded_at")
        )
        .groupBy(GAME_ID_COL)
        .agg(
            *aliased_columns(
                now_at="max(recorded_at)",
                now_players="max_by(player_count, recorded_at)",
                peak_24h="max(player_count) FILTER (WHERE age < INTERVAL 24 HOURS)",
                avg_7d="avg(player_count) FILTER (WHERE age < INTERVAL 168 HOURS)",
            )
        )
    )
    last_month = _filter_latest_month(monthly).select(
        GAME_ID_COL,
        *aliased_columns(last_month="activity_month", last_month_avg="avg_players"),
    )
    is_new = F.trunc("release_date", "month") == scalar(monthly, "max(activity_month)")
    launch_flags = games.select(
        GAME_ID_COL, F.coalesce(is_new, F.lit(False)).alias("launched_in_month")
    )
    snapshot = materialize(
        recent_stats.join(last_month, GAME_ID_COL, "left").join(
            launch_flags, GAME_ID_COL
        )
    )
    return snapshot.select(
        *snapshot.drop("launched_in_month").columns,
        *aliased_columns(vs_last_month="try_divide(avg_7d, last_month_avg) - 1"),
        "launched_in_month",
        scalar(snapshot, "sum(now_players)").alias("total_now_players"),
    )


def top_movers(snapshot: DataFrame, games: DataFrame, n: int = 6) -> DataFrame:
    """Return the top ``n`` and bottom ``n`` games by relative change from the latest month."""
    comparable_games = snapshot.filter("vs_last_month IS NOT NULL")
    risers, fallers = (
        comparable_games.orderBy(*parse_sort_order([order, GAME_ID_COL])).limit(n)
        for order in ("vs_last_month DESC", "vs_last_month")
    )
    movers = top_n(
        risers.union(fallers).distinct(), 2 * n, ["vs_last_month DESC", GAME_ID_COL]
    )
    return movers.join(games.select(GAME_ID_COL, "name"), GAME_ID_COL).select(
        GAME_ID_COL,
        "position",
        "name",
        *aliased_columns(direction="IF(vs_last_month >= 0, 'Up', 'Down')"),
        "vs_last_month",
        "avg_7d",
        "last_month_avg",
        "launched_in_month",
    )


def busiest_games(monthly: DataFrame, games: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` games by average player count in the latest month."""
    top = top_n(_filter_latest_month(monthly), n, ["avg_players DESC", GAME_ID_COL])
    return top.join(games.select(GAME_ID_COL, "name"), GAME_ID_COL).select(
        "position", GAME_ID_COL, "name", "activity_month", "avg_players"
    )


def genre_counts(games: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` genres by number of games."""
    exploded = games.selectExpr("explode(split(steam_genres, ',')) AS piece")
    counts = exploded.groupBy(*aliased_columns(genre="trim(piece)")).agg(
        *aliased_columns(games="count(*)")
    )
    return top_n(counts, n, ["games DESC", "genre"])


def _filter_latest_month(monthly: DataFrame) -> DataFrame:
    latest_month = with_pushdown_barrier(scalar(monthly, "max(activity_month)"))
    return (
        monthly.withColumn("latest", latest_month)
        .filter("activity_month >= latest")
        .drop("latest")
    )
