"""Per-game drill-down reports, computed for all games at once."""

from pyspark.sql import DataFrame

from playtide.domain import GAME_ID_COL, MAIN_SHOP_ID
from playtide.functions.columns import aliased_columns
from playtide.marts.activity import filter_complete_5min_days
from playtide.operators.timeseries import date_spine

# Exclusive upper bounds on playtime at review, in minutes. All other reviews go in the last bucket.
PLAYTIME_LIMITS = {
    "under_2h": 120,
    "2_to_10h": 600,
    "10_to_50h": 3_000,
    "50_to_200h": 12_000,
}
PLAYTIME_BUCKETS = (*PLAYTIME_LIMITS, "200h_plus")

# Query for one game's four time series, run via ``Warehouse.sql`` with ``game`` and a nullable ``year``.
GAME_SERIES_SQL = f"""
SELECT * FROM (
    SELECT steam_app_id, 'daily' AS series, timestamp(activity_date) AS point_at,
           avg_players AS point_value
    FROM fact_activity_daily WHERE is_complete_day
    UNION ALL
    SELECT steam_app_id, 'monthly', timestamp(activity_month), avg_players
    FROM fact_activity_monthly
    UNION ALL
    SELECT steam_app_id, 'hourly', recorded_at, double(player_count)
    FROM fact_player_activity WHERE data_resolution = 'hourly'
    UNION ALL
    SELECT steam_app_id, 'price', observed_at, double(price_amount)
    FROM fact_price_snapshot WHERE shop_id = {MAIN_SHOP_ID}
)
WHERE steam_app_id = :game AND (:year IS NULL OR year(point_at) = :year)
"""


def game_profile(
    games: DataFrame,
    lifecycle: DataFrame,
    trends: DataFrame,
    monthly: DataFrame,
    reviews: DataFrame,
) -> DataFrame:
    """Summarize each game's lifecycle pattern, health class, peak and latest month, and sentiment."""
    non_null_filter = "FILTER (WHERE avg_players IS NOT NULL)"
    monthly_stats = monthly.groupBy(GAME_ID_COL).agg(
        *aliased_columns(
            best_month=f"min_by(activity_month, (-avg_players, activity_month)) {non_null_filter}",
            best_month_avg="max(avg_players)",
            latest_month="max(activity_month)",
            latest_month_avg=f"max_by(avg_players, activity_month) {non_null_filter}",
            latest_vs_best="try_divide(latest_month_avg, best_month_avg)",
        )
    )
    sentiment = reviews.groupBy(GAME_ID_COL).agg(
        *aliased_columns(
            n_reviews="count(*)", positive_share="avg(CAST(voted_up AS INT))"
        )
    )
    return (
        games.select(GAME_ID_COL, "name", "release_date")
        .join(lifecycle.select(GAME_ID_COL, "lifecycle_pattern"), GAME_ID_COL, "left")
        .join(trends.select(GAME_ID_COL, "health_class"), GAME_ID_COL, "left")
        .join(monthly_stats, GAME_ID_COL, "left")
        .join(sentiment, GAME_ID_COL, "left")
        .fillna(0, ["n_reviews"])
    )


def sentiment_by_playtime(
    reviews: DataFrame, *, min_reviews: int = 20, margin: float = 0.05
) -> DataFrame:
    """Compute the positive review share per playtime bucket, and whether it rises with playtime.

    ``tendency`` compares a game's highest and lowest buckets with at least ``min_reviews`` reviews.
    Shares are compared as exact fractions, so a difference of exactly ``margin`` yields ``same``.
    """
    limits = enumerate(PLAYTIME_LIMITS.values(), start=1)
    when_clauses = " ".join(
        f"WHEN playtime_at_review_minutes < {limit} THEN {n}" for n, limit in limits
    )
    buckets = (
        reviews.groupBy(
            GAME_ID_COL,
            *aliased_columns(
                bucket_order=f"CASE {when_clauses} ELSE {len(PLAYTIME_BUCKETS)} END"
            ),
        )
        .agg(
            *aliased_columns(
                reviews="count(*)",
                votes="""struct(CAST(count_if(voted_up) AS DECIMAL(15,0)) AS up,
                                CAST(count(voted_up) AS DECIMAL(15,0)) AS total)""",
            )
        )
        .filter(f"reviews >= {min_reviews}")
    )
    bucket_comparison = buckets.select(
        "*",
        *aliased_columns(
            new=f"min_by(votes, bucket_order) OVER (PARTITION BY {GAME_ID_COL})",
            veteran=f"max_by(votes, bucket_order) OVER (PARTITION BY {GAME_ID_COL})",
        ),
    ).select(
        "*", *aliased_columns(lead="veteran.up * new.total - new.up * veteran.total")
    )
    return bucket_comparison.select(
        GAME_ID_COL,
        *aliased_columns(bucket=f"element_at(array{PLAYTIME_BUCKETS}, bucket_order)"),
        "bucket_order",
        "reviews",
        *aliased_columns(
            positive_share="try_divide(double(votes.up), votes.total)",
            tendency=f"""IF(abs(lead) > {margin}BD * new.total * veteran.total,
                            IF(lead > 0, 'more', 'less'), 'same')""",
        ),
    )


def daily_series_with_gaps(daily: DataFrame) -> DataFrame:
    """Return each game's complete five-minute days on a date spine. Missing days are null, not zero."""
    spine = date_spine(filter_complete_5min_days(daily), [GAME_ID_COL], "activity_date")
    missing_days_sql = f"count_if(is_missing) OVER (PARTITION BY {GAME_ID_COL})"
    return spine.select("*", *aliased_columns(missing_days=missing_days_sql))


def get_most_observed_game(daily: DataFrame) -> int | None:
    """Return the ID of the game with the most readings, or ``None`` if there are no readings."""
    totals = daily.groupBy(GAME_ID_COL).agg(
        *aliased_columns(readings="sum(observation_count)")
    )
    return totals.selectExpr(
        f"min_by({GAME_ID_COL}, (-readings, {GAME_ID_COL}))"
    ).first()[0]


def player_count_spread(readings: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Compute the min, max and approximate quantiles of player count per game and resolution.

    The quantiles come from a mergeable sketch whose rank error is at most ``1 / accuracy``, so a
    game's readings never have to be shuffled to a single task.
    """
    stats = readings.groupBy(GAME_ID_COL, "data_resolution").agg(
        *aliased_columns(
            readings="count(*)",
            min_players="min(player_count)",
            levels=f"percentile_approx(player_count, array(0.05, 0.5, 0.95), {accuracy})",
            max_players="max(player_count)",
        )
    )
    return stats.select(
        GAME_ID_COL,
        "data_resolution",
        "readings",
        "min_players",
        *aliased_columns(
            p05_players="levels[0]", median_players="levels[1]", p95_players="levels[2]"
        ),
        "max_players",
    )
