"""Classify games as growing, stable or declining using linear regression on log player counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtide.domain import GAME_ID_COL
from playtide.functions.columns import with_pushdown_barrier, aliased_columns
from playtide.operators.frames import scalar
from playtide.operators.ranking import with_rank

TREND_CLASSES = ("growing", "stable", "volatile", "declining")
UNCLASSIFIED_REASONS = ("no_monthly_data", "too_recent", "insufficient_history")

# Exclusive upper bound on the player count of each size tier. The last tier is unbounded.
TIER_LIMITS = {"small": 1_000, "medium": 10_000, "large": 100_000}
SIZE_TIERS = (*TIER_LIMITS, "very_large")


def activity_trend(
    games: DataFrame,
    monthly: DataFrame,
    *,
    months: int = 12,
    min_months: int = 9,
    min_trend: float = 0.03,
    min_fit: float = 0.5,
) -> DataFrame:
    """Compute each game's trend, fit, volatility, size tier and class over the latest ``months``.

    All games share the same window. ``change_12m_pct`` and ``trend_monthly_pct`` are fractions.
    A monthly trend of at least ``min_trend`` in either direction with an R-squared below
    ``min_fit`` is classified as volatile rather than growing or declining.
    """
    numbered_df = _with_month_number(monthly, newest_number=months - 1).select(
        "*",
        *aliased_columns(
            level="IF(month_no >= 0, positive_players, NULL)", log_level="ln(level)"
        ),
    )
    lag_sql = f"lag(log_level) IGNORE NULLS OVER (PARTITION BY {GAME_ID_COL} ORDER BY activity_month)"
    is_flat_sql = "count(level) > 1 AND min(level) = max(level)"
    regression_df = (
        numbered_df.select("*", *aliased_columns(log_step=f"log_level - {lag_sql}"))
        .groupBy(GAME_ID_COL)
        .agg(
            *aliased_columns(
                first_month="min(activity_month)",
                months_in_window="count(level)",
                start_level_3m="avg(level) FILTER (WHERE month_no < 3)",
                current_level_3m=f"avg(level) FILTER (WHERE month_no >= {months - 3})",
                trend_monthly_pct=f"IF({is_flat_sql}, 0, exp(regr_slope(log_level, month_no)) - 1)",
                trend_r2=f"IF({is_flat_sql}, 1, IF(count(level) > 1, regr_r2(log_level, month_no), NULL))",
                volatility="stddev_samp(log_step)",
            )
        )
    )
    tier_cases = " ".join(
        f"WHEN current_level_3m < {limit} THEN '{tier}'"
        for tier, limit in TIER_LIMITS.items()
    )
    game_windows_df = games.select(
        GAME_ID_COL, _get_latest_month(monthly).alias("window_end")
    )
    return (
        game_windows_df.join(regression_df, GAME_ID_COL, "left")
        .fillna(0, ["months_in_window"])
        .select(
            GAME_ID_COL,
            *aliased_columns(window_start=f"add_months(window_end, {1 - months})"),
            "window_end",
            "first_month",
            "months_in_window",
            "start_level_3m",
            "current_level_3m",
            *aliased_columns(change_12m_pct="current_level_3m / start_level_3m - 1"),
            "trend_monthly_pct",
            "trend_r2",
            "volatility",
            *aliased_columns(
                size_tier=f"CASE {tier_cases} WHEN current_level_3m > 0 THEN '{SIZE_TIERS[-1]}' END",
                health_class=f"""
                    CASE WHEN first_month IS NULL THEN 'no_monthly_data'
                         WHEN first_month > window_start THEN 'too_recent'
                         WHEN months_in_window < {min_months} THEN 'insufficient_history'
                         WHEN abs(trend_monthly_pct) < {min_trend} THEN 'stable'
                         WHEN trend_r2 >= {min_fit}
                             THEN IF(trend_monthly_pct > 0, 'growing', 'declining')
                         ELSE 'volatile' END""",
            ),
        )
    )


def activity_health(trends: DataFrame) -> DataFrame:
    """Extend the ``activity_trend`` output by ranking classified games by trend within each size tier."""
    flagged_df = trends.withColumn(
        "is_judged", F.col("health_class").isin(*TREND_CLASSES)
    )
    ranked_df = with_rank(
        flagged_df, ["is_judged", "size_tier"], "trend_monthly_pct", GAME_ID_COL, "rank"
    )
    return ranked_df.select(
        *trends.columns,
        *aliased_columns(trend_rank_in_tier="IF(is_judged, rank, NULL)"),
    )


def indexed_trend(trends: DataFrame, monthly: DataFrame) -> DataFrame:
    """Return each game's monthly player counts in the trend window, indexed to its starting level."""
    players_df = monthly.select(GAME_ID_COL, "activity_month", "avg_players")
    return (
        players_df.join(trends.filter("start_level_3m > 0"), GAME_ID_COL)
        .filter("activity_month BETWEEN window_start AND window_end")
        .select(
            GAME_ID_COL,
            "activity_month",
            "health_class",
            "avg_players",
            "start_level_3m",
            *aliased_columns(
                vs_start="avg_players / start_level_3m",
                change_players="current_level_3m - start_level_3m",
            ),
        )
    )


def activity_trend_backtest(
    monthly: DataFrame, *, months: int = 12, min_months: int = 9, held_out: int = 3
) -> DataFrame:
    """Fit each game's trend excluding the latest ``held_out`` months, then forecast those months.

    A naive last-value forecast is also scored as a baseline.
    """
    numbered_df = (
        _with_month_number(monthly, newest_number=months + held_out - 1)
        .filter("month_no >= 0 AND positive_players IS NOT NULL")
        .select(
            "*",
            *aliased_columns(
                training=f"IF(month_no < {months}, ln(positive_players), NULL)"
            ),
        )
    )
    actuals_sql = ", ".join(
        f"max(positive_players) FILTER (WHERE month_no = {months + step})"
        for step in range(held_out)
    )
    models_df = numbered_df.groupBy(GAME_ID_COL, "newest_month").agg(
        *aliased_columns(
            training_months="count(training)",
            slope="regr_slope(training, month_no)",
            intercept="regr_intercept(training, month_no)",
            naive_players=f"max_by(positive_players, month_no) FILTER (WHERE month_no < {months})",
            actuals=f"array({actuals_sql})",
        )
    )
    forecasts_df = models_df.filter(f"training_months >= {min_months}").selectExpr(
        "*", "posexplode(actuals) AS (step, actual_players)"
    )
    return forecasts_df.select(
        GAME_ID_COL,
        *aliased_columns(
            activity_month=f"add_months(newest_month, step + {1 - held_out})"
        ),
        "training_months",
        *aliased_columns(
            trend_monthly_pct="exp(slope) - 1",
            predicted_players=f"exp(intercept + slope * ({months} + step))",
        ),
        "naive_players",
        "actual_players",
        *aliased_columns(
            abs_log_error="abs(ln(predicted_players / actual_players))",
            naive_abs_log_error="abs(ln(naive_players / actual_players))",
        ),
    )


def _get_latest_month(monthly: DataFrame) -> Column:
    return scalar(monthly.filter("avg_players IS NOT NULL"), "max(activity_month)")


def _with_month_number(monthly: DataFrame, newest_number: int) -> DataFrame:
    non_null_df = monthly.filter("avg_players IS NOT NULL")
    return non_null_df.withColumn(
        "newest_month", with_pushdown_barrier(_get_latest_month(monthly))
    ).select(
        GAME_ID_COL,
        "activity_month",
        "newest_month",
        *aliased_columns(
            month_no=f"CAST(months_between(activity_month, newest_month) AS INT) + {newest_number}",
            positive_players="IF(avg_players > 0, avg_players, NULL)",
        ),
    )
