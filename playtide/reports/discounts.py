"""Measure the lift in player counts during a discount and whether it persists afterwards."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtide.domain import GAME_ID_COL
from playtide.functions.columns import aliased_columns
from playtide.functions.keys import surrogate_key
from playtide.marts.activity import filter_complete_5min_days
from playtide.operators.frames import scalar, fill_missing_labels
from playtide.operators.median import aggregate_with_median
from playtide.operators.ranking import select_median_row, top_n
from playtide.operators.timeseries import join_days_to_intervals
from playtide.session import materialize

# Maps each phase, in chronological order, to its column prefix in ``discount_effect``.
PHASES = {
    "before": "baseline",
    "during": "during",
    "first_week_after": "post_early",
    "weeks_2_4_after": "post_late",
}
STATUSES = (
    "valid",
    "no_activity_data",
    "baseline_contaminated",
    "insufficient_baseline",
    "insufficient_during",
    "insufficient_post",
)
OUTCOMES = ("no_lift", "returned_to_baseline", "elevated_after", "below_baseline_after")
DEPTH_BUCKETS = ("under_50", "50_to_74", "75_or_more")
DEPTH_BUCKET_SQL = """CASE WHEN max_discount_pct >= 75 THEN '75_or_more'
                WHEN max_discount_pct >= 50 THEN '50_to_74'
                ELSE 'under_50' END"""

# Lift below this threshold is within normal noise.
MIN_LIFT = 0.05

EPISODE_KEY = [GAME_ID_COL, "sale_start"]


class StudyWindow(NamedTuple):
    """The number of days to include before a discount starts and after it ends."""

    before: int = 14
    first_week: int = 7
    after: int = 28


DEFAULT_STUDY_WINDOW = StudyWindow()


def discount_effect(
    episodes: DataFrame,
    daily: DataFrame,
    *,
    window: StudyWindow = DEFAULT_STUDY_WINDOW,
    min_baseline_days: int = 12,
    min_during_share: float = 0.8,
    min_late_days: int = 15,
    min_lift: float = MIN_LIFT,
    back_to_normal: float = 0.10,
) -> DataFrame:
    """Compute each discount's average players per phase, lift over baseline, validity and outcome.

    Returns one row per episode. If an episode cannot be measured, ``episode_status`` gives the reason.
    """
    phase_filters = {prefix: f"phase = '{phase}'" for phase, prefix in PHASES.items()}
    mean_exprs = {
        f"{p}_avg": f"avg(avg_players) FILTER (WHERE {predicate})"
        for p, predicate in phase_filters.items()
    }
    day_count_exprs = {
        f"{p}_days": f"count_if({predicate})" for p, predicate in phase_filters.items()
    }
    lift_exprs = {
        f"lift_{p}": f"try_divide({p}_avg, baseline_avg) - 1"
        for p in list(phase_filters)[1:]
    }
    episode_stats = (
        _join_study_window_days(episodes, daily, window, "right")
        .groupBy(*episodes.drop("game_key").columns)
        .agg(*aliased_columns(**mean_exprs, **day_count_exprs))
    )
    return episode_stats.select(
        *EPISODE_KEY,
        "sale_episode_key",
        "sale_end",
        "sale_days",
        "max_discount_pct",
        "avg_discount_pct",
        *mean_exprs,
        *day_count_exprs,
        *aliased_columns(
            **lift_exprs,
            post_window_confounded=f"""
                coalesce(datediff(next_sale_start, sale_end) <= {window.after}, false)""",
            episode_status=f"""
                CASE WHEN {" + ".join(day_count_exprs)} = 0 THEN 'no_activity_data'
                     WHEN datediff(sale_start, prev_sale_end) <= {window.before}
                         THEN 'baseline_contaminated'
                     WHEN baseline_days < {min_baseline_days} THEN 'insufficient_baseline'
                     WHEN during_days / sale_days < {min_during_share} THEN 'insufficient_during'
                     WHEN post_late_days < {min_late_days} THEN 'insufficient_post'
                     ELSE 'valid' END""",
            sale_outcome=f"""
                CASE WHEN episode_status != 'valid' THEN NULL
                     WHEN lift_during < {min_lift} THEN 'no_lift'
                     WHEN lift_post_late > {back_to_normal} THEN 'elevated_after'
                     WHEN lift_post_late >= -{back_to_normal} THEN 'returned_to_baseline'
                     ELSE 'below_baseline_after' END""",
        ),
    )


def filter_valid_episodes(effect: DataFrame) -> DataFrame:
    """Keep discounts with an uncontaminated baseline and enough days of data to be measured."""
    return effect.filter("episode_status = 'valid'")


def clean_episodes(effect: DataFrame) -> DataFrame:
    """Keep valid discounts whose post-sale window is not confounded by another discount."""
    return filter_valid_episodes(effect).filter("NOT post_window_confounded")


def discount_effect_daily(
    effect: DataFrame, daily: DataFrame, window: StudyWindow = DEFAULT_STUDY_WINDOW
) -> DataFrame:
    """Return daily player counts in each valid discount's study window, relative to its baseline."""
    return _join_study_window_days(filter_valid_episodes(effect), daily, window).select(
        *EPISODE_KEY,
        "activity_date",
        surrogate_key("sale_episode_key", "activity_date").alias("episode_day_key"),
        "sale_episode_key",
        "phase",
        "sale_end",
        "max_discount_pct",
        "avg_players",
        "baseline_avg",
        *aliased_columns(vs_baseline="try_divide(avg_players, baseline_avg)"),
        "lift_during",
    )


def discount_typical(effect: DataFrame) -> DataFrame:
    """Compute median and mean lift per phase for clean discounts: overall, at least 75% off and under 50% off."""
    lift_structs_sql = ", ".join(
        f"struct('{phase}' AS phase, {order} AS phase_order,"
        f" {'0D' if phase == 'before' else f'lift_{prefix}'} AS lift)"
        for order, (phase, prefix) in enumerate(PHASES.items(), start=1)
    )
    groups_sql = f"array_remove(array('all', {DEPTH_BUCKET_SQL}), '50_to_74')"
    phase_lifts = (
        clean_episodes(effect)
        .withColumn("discount_group", F.explode(F.expr(groups_sql)))
        .selectExpr(GAME_ID_COL, "discount_group", f"inline(array({lift_structs_sql}))")
    )
    return aggregate_with_median(
        materialize(phase_lifts),
        ["discount_group", "phase", "phase_order"],
        "lift",
        "median_lift",
        *aliased_columns(
            mean_lift="avg(lift)",
            n_discounts="count(*)",
            n_games=f"count(DISTINCT {GAME_ID_COL})",
        ),
    )


def discount_by_depth(
    effect: DataFrame, *, few: int = 10, margin: float = 0.10
) -> DataFrame:
    """Aggregate the lift of clean discounts by depth bucket.

    ``depth_matters`` is true if the deepest bucket's median lift exceeds all others by more than ``margin``.
    """
    lifts = clean_episodes(effect).select(
        GAME_ID_COL, "lift_during", *aliased_columns(depth_bucket=DEPTH_BUCKET_SQL)
    )
    bucket_stats = aggregate_with_median(
        materialize(lifts),
        ["depth_bucket"],
        "lift_during",
        "median_lift_during",
        *aliased_columns(
            n_discounts="count(lift_during)",
            n_games=f"count(DISTINCT {GAME_ID_COL})",
            mean_lift_during="avg(lift_during)",
        ),
    )
    # Unpartitioned windows are safe here because there are only three rows, one per bucket.
    deepest_lift, other_lift = (
        f"max(IF(depth_bucket {op} '{DEPTH_BUCKETS[-1]}', median_lift_during, NULL)) OVER ()"
        for op in ("=", "!=")
    )
    return fill_missing_labels(
        bucket_stats, "depth_bucket", DEPTH_BUCKETS, ["n_discounts", "n_games"]
    ).select(
        "depth_bucket",
        *aliased_columns(bucket_order="label_order"),
        "n_discounts",
        "n_games",
        "median_lift_during",
        "mean_lift_during",
        *aliased_columns(
            few_cases=f"n_discounts < {few}",
            depth_matters=f"{deepest_lift} - {other_lift} > {margin}",
        ),
    )


def discount_outcome_shares(effect: DataFrame) -> DataFrame:
    """Return the count and share of clean discounts for each outcome."""
    counts = (
        clean_episodes(effect)
        .groupBy("sale_outcome")
        .agg(*aliased_columns(episodes="count(*)"))
    )
    return fill_missing_labels(counts, "sale_outcome", OUTCOMES, ["episodes"]).select(
        "sale_outcome",
        "episodes",
        *aliased_columns(share="try_divide(episodes, sum(episodes) OVER ())"),
    )


def discount_pool_weights(effect: DataFrame) -> DataFrame:
    """Return each game's share of clean discounts, which is its weight in every pooled metric."""
    counts = materialize(
        clean_episodes(effect)
        .groupBy(GAME_ID_COL)
        .agg(*aliased_columns(clean_episodes="count(*)"))
    )
    return counts.withColumn(
        "pool_share", F.col("clean_episodes") / scalar(counts, "sum(clean_episodes)")
    )


def game_discount_summary(effect: DataFrame, min_lift: float = MIN_LIFT) -> DataFrame:
    """Return each game's valid discount count, the count reaching ``min_lift``, and its median episode by lift.

    A game has at most one valid discount every two weeks, so groups are small enough for the built-in median.
    """
    window_sql = f"OVER (PARTITION BY {GAME_ID_COL})"
    summary_exprs = {
        "valid_episodes": f"count(*) {window_sql}",
        "bumped_episodes": f"count_if(lift_during >= {min_lift}) {window_sql}",
        "median_lift": f"median(lift_during) {window_sql}",
    }
    episodes = filter_valid_episodes(effect).select(
        "*", *aliased_columns(**summary_exprs)
    )
    return select_median_row(
        episodes, [GAME_ID_COL], ["lift_during", "sale_start"]
    ).select(
        GAME_ID_COL,
        *summary_exprs,
        *aliased_columns(
            middle_sale_start="sale_start",
            middle_lift="lift_during",
            middle_baseline_avg="baseline_avg",
            middle_during_avg="during_avg",
        ),
    )


def top_discount_lifts(effect: DataFrame, games: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` valid discounts with the highest lift in player counts."""
    top_episodes = top_n(
        filter_valid_episodes(effect), n, ["lift_during DESC", *EPISODE_KEY]
    )
    return top_episodes.join(games.select(GAME_ID_COL, "name"), GAME_ID_COL).select(
        "position", GAME_ID_COL, "name", "sale_start", "max_discount_pct", "lift_during"
    )


def _join_study_window_days(
    episodes: DataFrame, daily: DataFrame, window: StudyWindow, how: str = "inner"
) -> DataFrame:
    """Join each episode to the complete days in its study window and label them with a ``phase``.

    A day can match multiple episodes.
    """
    bounds = (
        f"date_sub(sale_start, {window.before})",
        f"date_add(sale_end, {window.after})",
    )
    complete_days = filter_complete_5min_days(daily)
    phase_sql = f"""
        CASE WHEN activity_date < sale_start THEN 'before'
             WHEN activity_date <= sale_end THEN 'during'
             WHEN datediff(activity_date, sale_end) <= {window.first_week} THEN 'first_week_after'
             WHEN activity_date IS NOT NULL THEN 'weeks_2_4_after' END"""
    joined = join_days_to_intervals(
        complete_days, episodes, [GAME_ID_COL], "activity_date", bounds, how
    )
    return joined.select("*", *aliased_columns(phase=phase_sql))
