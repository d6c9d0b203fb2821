"""Single-row summary of the headline retention, trend, discount and anomaly metrics."""

from pyspark.sql import DataFrame

from playtide.functions.columns import aliased_columns
from playtide.operators.frames import combine_single_rows


def headlines(
    *,
    profile: DataFrame,
    typical_curve: DataFrame,
    comebacks: DataFrame,
    trends: DataFrame,
    typical_discount: DataFrame,
    outcomes: DataFrame,
    kinds: DataFrame,
    surge_rates: DataFrame,
) -> DataFrame:
    """Return exactly one row of metrics. Missing counts are 0; other missing metrics are null."""
    class_count_exprs = {
        f"{name}_games": f"count_if(health_class = '{name}')"
        for name in ("growing", "stable", "volatile", "declining")
    }
    return combine_single_rows(
        profile.select("games", "price_changes", "reviews", "readings"),
        typical_curve.agg(
            *aliased_columns(
                settled_games=_count_sql("n_games_total"),
                retention_month_3=_metric_sql(
                    "median_vs_launch_peak", "month_index = 3"
                ),
                retention_plateau=_metric_sql("plateau_vs_launch_peak"),
            )
        ),
        comebacks.agg(
            *aliased_columns(
                comeback_games=_count_sql("comeback_games"),
                back_at_peak=_count_sql("back_at_peak"),
            )
        ),
        trends.agg(*aliased_columns(**class_count_exprs)),
        typical_discount.filter("discount_group = 'all'").agg(
            *aliased_columns(
                clean_discounts=_count_sql("n_discounts"),
                lift_during=_metric_sql("median_lift", "phase = 'during'"),
                lift_weeks_2_4=_metric_sql("median_lift", "phase = 'weeks_2_4_after'"),
            )
        ),
        outcomes.agg(
            *aliased_columns(
                stayed_higher_share=_metric_sql(
                    "share", "sale_outcome = 'elevated_after'"
                )
            )
        ),
        kinds.agg(
            *aliased_columns(
                surges=_count_sql("flags", "kind = 'surge'"),
                drops=_count_sql("flags", "kind = 'drop'"),
                market_wide_dates=_count_sql("dates", "kind = 'market_wide'"),
            )
        ),
        surge_rates.agg(
            *aliased_columns(surge_ratio=_metric_sql("deep_to_none_ratio"))
        ),
    )


def _metric_sql(column: str, condition: str = "true") -> str:
    """Build a SQL aggregate that extracts ``column``, assuming all matching rows share one value."""
    return f"max({column}) FILTER (WHERE {condition})"


def _count_sql(column: str, condition: str = "true") -> str:
    return f"nvl({_metric_sql(column, condition)}, 0)"
