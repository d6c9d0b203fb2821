"""Detect anomalies in each game's daily player counts against its own rolling baseline.

All three scorers use log player counts, so doubling and halving have equal weight regardless of a
game's size. The input has one row per game per day, which keeps every group small.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtide.domain import GAME_ID_COL
from playtide.functions.columns import aliased_columns
from playtide.functions.numbers import sorted_median
from playtide.marts.activity import filter_complete_5min_days

# Baseline window in calendar days, minimum days with data, and absolute z-score threshold for an anomaly.
WINDOW_DAYS, MIN_DAYS, THRESHOLD = 28, 21, 3.0

# Converts a median absolute deviation (MAD) to a standard deviation, assuming a normal distribution.
MAD_SCALE_FACTOR = 1.4826

DAY_COLUMNS = (GAME_ID_COL, "activity_date", "avg_players")


def anomaly_scores(
    daily: DataFrame,
    *,
    days: int = WINDOW_DAYS,
    min_days: int = MIN_DAYS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Compute each day's z-score from the mean and standard deviation of the preceding ``days`` days."""
    window_sql = _trailing_window_sql(days)
    baselines = _daily_log_players(daily).select(
        "*",
        *aliased_columns(
            baseline_days=f"count(*) {window_sql}",
            baseline_log_mean=f"avg(log_players) {window_sql}",
            baseline_log_stddev=f"stddev_samp(log_players) {window_sql}",
        ),
    )
    has_min_days = f"baseline_days >= {min_days}"
    log_mean = f"IF({has_min_days}, baseline_log_mean, NULL)"
    band_half_width = f"{threshold} * baseline_log_stddev"
    return baselines.select(
        *baselines.drop("log_players").columns,
        *aliased_columns(
            anomaly_status=f"IF({has_min_days}, 'scored', 'insufficient_baseline')",
            z_score=f"try_divide(log_players - {log_mean}, baseline_log_stddev)",
            is_anomaly=f"coalesce(abs(z_score) >= {threshold}, false)",
            direction="CASE sign(z_score) WHEN 1 THEN 'spike' WHEN -1 THEN 'drop' END",
            baseline_players=f"exp({log_mean})",
            band_lower_players=f"exp({log_mean} - {band_half_width})",
            band_upper_players=f"exp({log_mean} + {band_half_width})",
        ),
    )


def anomalies_robust_baseline(
    daily: DataFrame,
    *,
    days: int = WINDOW_DAYS,
    min_days: int = MIN_DAYS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Compute robust z-scores from a rolling median and MAD, so one prior spike does not widen the expected range."""
    baselines = (
        _daily_log_players(daily)
        .select(
            "*",
            *aliased_columns(
                earlier=f"sort_array(collect_list(log_players) {_trailing_window_sql(days)})"
            ),
        )
        .withColumn(
            "centre",
            F.when(F.array_size("earlier") >= min_days, sorted_median("earlier")),
        )
        .select(
            "*",
            *aliased_columns(
                distances="sort_array(transform(earlier, x -> abs(x - centre)))"
            ),
        )
        .withColumn("baseline_log_mad", sorted_median("distances"))
    )
    return baselines.select(
        *DAY_COLUMNS,
        *aliased_columns(
            baseline_days="CAST(array_size(earlier) AS BIGINT)",
            baseline_players="exp(centre)",
        ),
        "baseline_log_mad",
        *aliased_columns(
            robust_z=f"try_divide(log_players - centre, {MAD_SCALE_FACTOR} * baseline_log_mad)",
            is_anomaly=f"coalesce(abs(robust_z) >= {threshold}, false)",
        ),
    )


def anomalies_unmasked(
    scores: DataFrame,
    *,
    days: int = WINDOW_DAYS,
    min_days: int = MIN_DAYS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Recompute ``anomaly_scores``, excluding anomalous days from subsequent baselines.

    ``was_masked`` marks anomalies that an earlier anomaly had masked. Each flag depends on the previous
    flags, which a window function cannot express, so each game is scored in one chronological pass.
    """

    def rescore_game(game_pdf: pd.DataFrame) -> pd.DataFrame:
        game_pdf = game_pdf.sort_values("day_no")
        epoch_days = game_pdf["day_no"].to_numpy()
        log_players = game_pdf["log_players"].to_numpy()
        is_anomaly = np.zeros(len(game_pdf), dtype=bool)
        baseline_days = np.zeros(len(game_pdf), dtype=np.int64)
        z_scores = np.full(len(game_pdf), np.nan)
        for i, window_start in enumerate(
            np.searchsorted(epoch_days, epoch_days - days)
        ):
            baseline = log_players[window_start:i][~is_anomaly[window_start:i]]
            baseline_days[i] = len(baseline)
            if len(baseline) >= min_days and baseline.min() < baseline.max():
                z_scores[i] = (log_players[i] - baseline.mean()) / baseline.std(ddof=1)
                is_anomaly[i] = abs(z_scores[i]) >= threshold
        return game_pdf[list(DAY_COLUMNS)].assign(
            baseline_days=baseline_days,
            z_score=z_scores,
            is_anomaly=is_anomaly,
            was_masked=is_anomaly & ~game_pdf["is_anomaly"].to_numpy(),
        )

    time_series = scores.select(
        *DAY_COLUMNS,
        "is_anomaly",
        *aliased_columns(
            day_no="unix_date(activity_date)", log_players="ln(avg_players)"
        ),
    )
    schema = f"""{GAME_ID_COL} BIGINT, activity_date DATE, avg_players DOUBLE, baseline_days BIGINT,
                 z_score DOUBLE, is_anomaly BOOLEAN, was_masked BOOLEAN"""
    return time_series.groupBy(GAME_ID_COL).applyInPandas(rescore_game, schema)


def filter_scorable_days(daily: DataFrame) -> DataFrame:
    """Keep days with complete five-minute data and a positive player count, so the logarithm is defined."""
    return filter_complete_5min_days(daily).where("avg_players > 0")


def _daily_log_players(daily: DataFrame) -> DataFrame:
    return filter_scorable_days(daily).select(
        *DAY_COLUMNS, *aliased_columns(log_players="ln(avg_players)")
    )


def _trailing_window_sql(days: int) -> str:
    return f"""OVER (PARTITION BY {GAME_ID_COL} ORDER BY unix_date(activity_date)
                     RANGE BETWEEN {days} PRECEDING AND 1 PRECEDING)"""
