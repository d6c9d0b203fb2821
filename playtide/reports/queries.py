"""Entry points that compute each report from the raw tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from playtide.plans.warehouse import load_warehouse_at_collection_end
from playtide.reports.explorer import GAME_SERIES_SQL, get_most_observed_game


def game_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's launch peak, retention at 6, 12 and 24 months, and lifecycle pattern."""
    return load_warehouse_at_collection_end(spark, data_dir)["game_lifecycle"]


def lifecycle_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return peak, lowest and latest player counts and recovery for games with an observed launch."""
    return load_warehouse_at_collection_end(spark, data_dir)["lifecycle_recovery"]


def lifecycle_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's first two years of player counts as a share of its launch peak."""
    return load_warehouse_at_collection_end(spark, data_dir)["lifecycle_curve"]


def lifecycle_typical_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median retention curve and its plateau level."""
    return load_warehouse_at_collection_end(spark, data_dir)["lifecycle_typical_curve"]


def comeback_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the games that recovered after losing half their players."""
    return load_warehouse_at_collection_end(spark, data_dir)["comeback_games"]


def activity_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's twelve-month trend, health class and rank among games of similar size."""
    return load_warehouse_at_collection_end(spark, data_dir)["activity_health"]


def indexed_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's last twelve months of player counts, indexed to the start of the period."""
    return load_warehouse_at_collection_end(spark, data_dir)["indexed_trend"]


def activity_trend_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each game's trend against the latest three months."""
    return load_warehouse_at_collection_end(spark, data_dir)["activity_trend_backtest"]


def curve_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last point of each game's retention curve and indexed trend, flagging extremes."""
    return load_warehouse_at_collection_end(spark, data_dir)["curve_endpoints"]


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count games per lifecycle pattern and per health class."""
    return load_warehouse_at_collection_end(spark, data_dir)["class_counts"]


def baseline_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the min, median and max of the baselines used by the indexed charts."""
    return load_warehouse_at_collection_end(spark, data_dir)["baseline_spread"]


def discount_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return player counts before, during and after each discount, with its validity and outcome."""
    return load_warehouse_at_collection_end(spark, data_dir)["discount_effect"]


def discount_effect_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily player activity around each valid discount."""
    return load_warehouse_at_collection_end(spark, data_dir)["discount_effect_daily"]


def discount_typical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median lift per phase for all, deep and shallow discounts."""
    return load_warehouse_at_collection_end(spark, data_dir)["discount_typical"]


def discount_by_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lift for shallow, medium and deep discounts, and whether it varies with depth."""
    return load_warehouse_at_collection_end(spark, data_dir)["discount_by_depth"]


def discount_outcome_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of discounts by outcome: sustained lift, temporary lift or no lift."""
    return load_warehouse_at_collection_end(spark, data_dir)["discount_outcome_shares"]


def discount_pool_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's weight in the metrics pooled across all clean discounts."""
    return load_warehouse_at_collection_end(spark, data_dir)["discount_pool_weights"]


def game_discount_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each game's measurable discounts, how many had a lift, and the typical discount."""
    return load_warehouse_at_collection_end(spark, data_dir)["game_discount_summary"]


def top_discount_lifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten valid discounts by player lift."""
    return load_warehouse_at_collection_end(spark, data_dir)["top_discount_lifts"]


def sale_vs_regular_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's mean player count on discounted and regular days."""
    return load_warehouse_at_collection_end(spark, data_dir)["sale_vs_regular_days"]


def current_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the games on sale in the main store today, largest discount first."""
    return load_warehouse_at_collection_end(spark, data_dir)["current_discounts"]


def sale_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many times each game went on sale in the main store."""
    return load_warehouse_at_collection_end(spark, data_dir)["sale_starts"]


def episodes_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the discounts that overlap each game's period of five-minute history."""
    return load_warehouse_at_collection_end(spark, data_dir)["episodes_in_range"]


def anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each game-day against the game's previous 28 days."""
    return load_warehouse_at_collection_end(spark, data_dir)["anomaly_scores"]


def anomalies_robust_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each game-day against a rolling median instead of a mean."""
    return load_warehouse_at_collection_end(spark, data_dir)[
        "anomalies_robust_baseline"
    ]


def anomalies_unmasked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each game-day against a baseline that excludes flagged days."""
    return load_warehouse_at_collection_end(spark, data_dir)["anomalies_unmasked"]


def market_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return anomaly scores enriched with market-wide, during-sale and near-release flags."""
    return load_warehouse_at_collection_end(spark, data_dir)["market_anomalies"]


def surge_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare player surge rates on discounted and regular days."""
    return load_warehouse_at_collection_end(spark, data_dir)["surge_rates"]


def surge_rate_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return leave-one-out surge ratios to check whether a single game dominates the result."""
    return load_warehouse_at_collection_end(spark, data_dir)["surge_rate_sensitivity"]


def anomaly_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count anomalies by kind: market-wide, game-specific surge or game-specific drop."""
    return load_warehouse_at_collection_end(spark, data_dir)["anomaly_kinds"]


def top_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten game-specific anomalies by absolute z-score."""
    return load_warehouse_at_collection_end(spark, data_dir)["top_anomalies"]


def biggest_moment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's largest game-specific anomaly relative to its baseline."""
    return load_warehouse_at_collection_end(spark, data_dir)["biggest_moment"]


def day_boundary_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how each anomaly's daily mean changes with local instead of UTC day boundaries."""
    return load_warehouse_at_collection_end(spark, data_dir)["day_boundary_shift"]


def day_boundary_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count anomalies by how much a local day boundary would change their daily mean."""
    return load_warehouse_at_collection_end(spark, data_dir)["day_boundary_summary"]


def live_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's latest reading, 24-hour peak, and 7-day mean versus the latest month."""
    return load_warehouse_at_collection_end(spark, data_dir)["live_snapshot"]


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top six and bottom six games by 7-day mean relative to the latest month."""
    return load_warehouse_at_collection_end(spark, data_dir)["top_movers"]


def busiest_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten games by average player count in the latest month."""
    return load_warehouse_at_collection_end(spark, data_dir)["busiest_games"]


def genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most common genres among the games in scope."""
    return load_warehouse_at_collection_end(spark, data_dir)["genre_counts"]


def game_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each game's lifecycle pattern, health class, peak and latest month, and sentiment."""
    return load_warehouse_at_collection_end(spark, data_dir)["game_profile"]


def sentiment_by_playtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positive review share per game and playtime bucket."""
    return load_warehouse_at_collection_end(spark, data_dir)["sentiment_by_playtime"]


def daily_series_with_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's daily player counts on a date spine, with the number of missing days."""
    return load_warehouse_at_collection_end(spark, data_dir)["daily_series_with_gaps"]


def player_count_spread_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the min, max and approximate quantiles of each game's player count."""
    return load_warehouse_at_collection_end(spark, data_dir)[
        "player_count_spread_approx"
    ]


def game_series_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily, monthly, hourly and price series of the game with the most readings."""
    warehouse = load_warehouse_at_collection_end(spark, data_dir)
    game_id = get_most_observed_game(warehouse["fact_activity_daily"])
    return warehouse.sql(GAME_SERIES_SQL, game=game_id, year=None)
