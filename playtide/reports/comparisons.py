"""Summaries that compare the lifecycle, trend and discount analyses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtide.domain import GAME_ID_COL
from playtide.functions.columns import aliased_columns
from playtide.operators.dedup import deduplicate_by_key
from playtide.operators.frames import union_all, fill_missing_labels
from playtide.operators.median import aggregate_with_median
from playtide.reports.discounts import clean_episodes
from playtide.reports.lifecycle import PATTERNS
from playtide.reports.trend import TREND_CLASSES
from playtide.session import materialize


def class_counts(lifecycle: DataFrame, trends: DataFrame) -> DataFrame:
    """Count games per lifecycle pattern and per health class, reporting zero for empty classes."""
    raw_class = F.col("health_class")
    health_class = F.when(raw_class.isin(*TREND_CLASSES), raw_class).otherwise(
        "not_judged"
    )
    reports = (
        ("lifecycle", lifecycle, F.col("lifecycle_pattern"), PATTERNS),
        ("health", trends, health_class, (*TREND_CLASSES, "not_judged")),
    )
    dfs = []
    for report, games, label, classes in reports:
        counts = games.groupBy(label.alias("class_name")).agg(
            *aliased_columns(games="count(*)")
        )
        dfs.append(
            fill_missing_labels(counts, "class_name", classes, ["games"]).selectExpr(
                f"'{report}' AS report",
                "class_name",
                "label_order AS class_order",
                "games",
            )
        )
    return union_all(dfs)


def curve_endpoints(lifecycle_curve: DataFrame, indexed_trend: DataFrame) -> DataFrame:
    """Return each game's latest lifecycle and trend values, flagging the highest and lowest game per curve."""
    points = union_all(
        df.selectExpr(
            f"'{curve}' AS curve",
            GAME_ID_COL,
            "activity_month",
            f"{value_col} AS end_value",
        )
        for curve, df, value_col in (
            ("lifecycle", lifecycle_curve, "vs_launch_peak"),
            ("trend", indexed_trend, "vs_start"),
        )
    )
    endpoints = materialize(
        deduplicate_by_key(points, [GAME_ID_COL, "curve"], ["activity_month DESC"])
    )
    extremes = (
        endpoints.filter("end_value IS NOT NULL")
        .groupBy("curve")
        .agg(*_min_max_game_exprs("end_value"))
    )
    # Safe to broadcast: extremes has only one row per curve.
    return endpoints.join(F.broadcast(extremes), "curve", "left").select(
        *endpoints.columns,
        *aliased_columns(
            is_highest=f"{GAME_ID_COL} <=> max_app_id",
            is_lowest=f"{GAME_ID_COL} <=> min_app_id",
        ),
    )


def baseline_spread(
    lifecycle: DataFrame, trends: DataFrame, effect: DataFrame
) -> DataFrame:
    """Return the minimum, median and maximum of the baselines that indexed charts normalize to 100%."""
    discounts = materialize(
        clean_episodes(effect).selectExpr(GAME_ID_COL, "baseline_avg AS value")
    )
    classified_games = lifecycle.filter("lifecycle_pattern != 'insufficient_history'")
    measures = {
        "launch_peak": classified_games.selectExpr(
            GAME_ID_COL, "launch_peak_avg AS value"
        ),
        "start_level": trends.selectExpr(GAME_ID_COL, "start_level_3m AS value"),
        "discount_baseline": discounts,
        "discount_baseline_per_game": discounts.groupBy(GAME_ID_COL).agg(
            *aliased_columns(value="median(value)")
        ),
    }
    baselines = union_all(
        df.withColumn("measure", F.lit(name)) for name, df in measures.items()
    )
    summary_stats = aggregate_with_median(
        materialize(baselines.filter("value IS NOT NULL")),
        ["measure"],
        "value",
        "median_value",
        *aliased_columns(
            n_values="count(*)", min_value="min(value)", max_value="max(value)"
        ),
        *_min_max_game_exprs("value"),
    )
    return fill_missing_labels(
        summary_stats, "measure", list(measures), ["n_values"]
    ).select(
        "measure",
        "n_values",
        "min_value",
        "min_app_id",
        "median_value",
        "max_value",
        "max_app_id",
    )


def _min_max_game_exprs(value_col: str) -> list:
    """Build aggregates for the game IDs with the minimum and maximum value, breaking ties by lowest ID."""
    return aliased_columns(
        min_app_id=f"min_by({GAME_ID_COL}, ({value_col}, {GAME_ID_COL}))",
        max_app_id=f"min_by({GAME_ID_COL}, (-{value_col}, {GAME_ID_COL}))",
    )
