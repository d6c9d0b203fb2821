"""Post-launch player retention reports. Month 0 is the game's release month."""

from pyspark.sql import DataFrame

from playtide.domain import GAME_ID_COL
from playtide.functions.columns import aliased_columns
from playtide.operators.frames import scalar
from playtide.operators.median import aggregate_with_median
from playtide.session import materialize

STATUSES = (
    "launch_observed",
    "launch_not_observed",
    "no_monthly_data",
    "no_release_date",
    "released_after_coverage",
)
PATTERNS = (
    "growing",
    "sustained",
    "gradual_decline",
    "front_loaded",
    "insufficient_history",
)
RETENTION_MONTHS = (6, 12, 24)

MONTH_INDEX_SQL = "CAST(months_between(activity_month, release_month) AS INT)"


def game_lifecycle(
    games: DataFrame,
    monthly: DataFrame,
    *,
    last_launch_month: int = 3,
    fresh_launch_below: float = 0.10,
    front_loaded_below: float = 0.30,
    gradual_decline_below: float = 0.60,
) -> DataFrame:
    """Compute each game's launch peak, retention at 6, 12 and 24 months, and first-year pattern.

    Metrics are only computed for games whose monthly history covers their launch. For other games,
    ``lifecycle_status`` gives the reason.
    """
    releases = games.select(
        GAME_ID_COL,
        *aliased_columns(
            release_month="trunc(release_date, 'month')",
            steam_release_context="coalesce(steam_release_context, 'original_launch')",
        ),
    )
    indexed_months = releases.join(
        _filter_non_null_months(monthly), GAME_ID_COL, "left"
    ).select("*", *aliased_columns(month_index=MONTH_INDEX_SQL))
    launch_filter = f"FILTER (WHERE month_index BETWEEN 0 AND {last_launch_month})"
    game_stats = indexed_months.groupBy(*releases.columns).agg(
        *aliased_columns(
            first_month="min(activity_month)",
            last_month="max(activity_month)",
            months_before="count_if(month_index < 0)",
            peak_before="max(avg_players) FILTER (WHERE month_index < 0)",
            peak=f"max(avg_players) {launch_filter}",
            peak_month=f"min_by(month_index, (-avg_players, month_index)) {launch_filter}",
            **{
                f"level_{month}": f"max(avg_players) FILTER (WHERE month_index = {month})"
                for month in RETENTION_MONTHS
            },
        )
    )
    status_sql = """
        CASE WHEN first_month IS NULL THEN 'no_monthly_data'
             WHEN release_month IS NULL THEN 'no_release_date'
             WHEN release_month > last_month THEN 'released_after_coverage'
             WHEN first_month > add_months(release_month, 1) THEN 'launch_not_observed'
             ELSE 'launch_observed' END"""
    measures = {
        "pre_release_peak_avg": "peak_before",
        "launch_type": f"""IF(peak_before IS NULL OR peak_before < {fresh_launch_below} * peak,
                              'fresh_launch', 'pre_release_base')""",
        "launch_peak_avg": "peak",
        "launch_peak_month_index": "peak_month",
        **{
            f"retention_m{month}": f"try_divide(level_{month}, peak)"
            for month in RETENTION_MONTHS
        },
        "lifecycle_pattern": f"""
            CASE WHEN level_12 IS NULL THEN 'insufficient_history'
                 WHEN retention_m12 < {front_loaded_below} THEN 'front_loaded'
                 WHEN retention_m12 < {gradual_decline_below} THEN 'gradual_decline'
                 WHEN retention_m12 <= 1 THEN 'sustained'
                 ELSE 'growing' END""",
    }
    is_observed = "lifecycle_status = 'launch_observed'"
    return game_stats.select(
        GAME_ID_COL,
        "release_month",
        "first_month",
        "last_month",
        *aliased_columns(lifecycle_status=status_sql),
        "steam_release_context",
        *aliased_columns(pre_release_months=f"IF({is_observed}, months_before, 0)"),
        *aliased_columns(
            **{
                name: f"IF({is_observed}, {expr}, NULL)"
                for name, expr in measures.items()
            }
        ),
    )


def lifecycle_recovery(
    lifecycle: DataFrame,
    monthly: DataFrame,
    *,
    slump: float = 0.5,
    recovered: float = 0.75,
) -> DataFrame:
    """Compute peak, lowest and latest player counts and recovery for games with an observed launch.

    A game has recovered if, after its launch peak, it fell to at most ``slump`` times that peak and
    a later three-month rolling average reached at least ``recovered`` times the peak.
    """
    indexed_months = (
        _index_months_since_launch(lifecycle, _filter_non_null_months(monthly))
        .filter("month_index >= 0")
        .select(
            "*",
            *aliased_columns(
                later="IF(month_index > launch_peak_month_index, avg_players, NULL)"
            ),
        )
    )
    window_prefix = f"PARTITION BY {GAME_ID_COL} ORDER BY month_index ROWS BETWEEN"
    rolling_stats = indexed_months.select(
        "*",
        *aliased_columns(
            rolling=f"avg(later) OVER ({window_prefix} 2 PRECEDING AND CURRENT ROW)",
            prior_low=f"min(later) OVER ({window_prefix} UNBOUNDED PRECEDING AND 3 PRECEDING)",
        ),
    )
    is_after_slump = f"prior_low <= {slump} * launch_peak_avg"
    game_stats = rolling_stats.groupBy(GAME_ID_COL, "launch_peak_avg").agg(
        *aliased_columns(
            months_observed="count(*)",
            last_month_index="max(month_index)",
            alltime_peak_avg="max(avg_players)",
            alltime_peak_month_index="min_by(month_index, (-avg_players, month_index))",
            latest_avg_players="max_by(avg_players, month_index)",
            lowest_after_launch_players="min(later)",
            max_recovery_ratio=f"max(try_divide(rolling, prior_low)) FILTER (WHERE {is_after_slump})",
            first_recovery_month_index=f"""min(month_index) FILTER (
                WHERE {is_after_slump} AND rolling >= {recovered} * launch_peak_avg)""",
            new_highs="count_if(month_index > 12 AND later > launch_peak_avg)",
        )
    )
    return game_stats.select(
        GAME_ID_COL,
        "months_observed",
        "last_month_index",
        "alltime_peak_avg",
        "alltime_peak_month_index",
        "latest_avg_players",
        *aliased_columns(
            latest_vs_launch_peak="try_divide(latest_avg_players, launch_peak_avg)"
        ),
        "lowest_after_launch_players",
        *aliased_columns(
            lowest_vs_launch_peak="try_divide(lowest_after_launch_players, launch_peak_avg)"
        ),
        "max_recovery_ratio",
        "first_recovery_month_index",
        *aliased_columns(
            has_recovery="first_recovery_month_index IS NOT NULL",
            has_new_high_after_year1="IF(lowest_after_launch_players IS NULL, NULL, new_highs > 0)",
        ),
    )


def lifecycle_curve(
    lifecycle: DataFrame, monthly: DataFrame, months: int = 24
) -> DataFrame:
    """Normalize months 0 to ``months`` by the launch peak for each game with an observed launch."""
    early_months = _index_months_since_launch(lifecycle, monthly).filter(
        f"month_index BETWEEN 0 AND {months}"
    )
    return early_months.select(
        GAME_ID_COL,
        "month_index",
        "activity_month",
        "lifecycle_pattern",
        *aliased_columns(is_settled="lifecycle_pattern != 'insufficient_history'"),
        "avg_players",
        "launch_peak_avg",
        *aliased_columns(vs_launch_peak="try_divide(avg_players, launch_peak_avg)"),
    )


def lifecycle_typical_curve(
    curve: DataFrame, plateau: tuple[int, int] = (4, 18)
) -> DataFrame:
    """Compute the median retention curve and its plateau level for games with a full first year."""
    full_year_curves = materialize(
        curve.filter("is_settled").select(GAME_ID_COL, "month_index", "vs_launch_peak")
    )
    median_curve = aggregate_with_median(
        full_year_curves,
        ["month_index"],
        "vs_launch_peak",
        "median_vs_launch_peak",
        *aliased_columns(n_games="count(*)"),
    )
    start_month, end_month = plateau
    plateau_sql = f"IF(month_index BETWEEN {start_month} AND {end_month}, median_vs_launch_peak, NULL)"
    # An unpartitioned window is safe here: there is only one row per month of the curve.
    return median_curve.select(
        "*",
        *aliased_columns(
            plateau_vs_launch_peak=f"median({plateau_sql}) OVER ()",
            n_games_total=scalar(full_year_curves, f"count(DISTINCT {GAME_ID_COL})"),
        ),
    )


def comeback_games(recovery: DataFrame) -> DataFrame:
    """Unpivot each recovered game's lowest and latest player counts, and count games back at peak."""
    recovered = materialize(recovery.filter("has_recovery"))
    counts_sql = "struct(count(*) AS comeback_games, count_if(latest_vs_launch_peak >= 1) AS back_at_peak)"
    unpivoted = recovered.withColumn(
        "counts", scalar(recovered, counts_sql)
    ).selectExpr(
        GAME_ID_COL,
        """stack(2, 'lowest', lowest_after_launch_players, lowest_vs_launch_peak,
                    'latest', latest_avg_players, latest_vs_launch_peak)
           AS (point, players, vs_peak)""",
        "counts",
    )
    return unpivoted.select(GAME_ID_COL, "point", "players", "vs_peak", "counts.*")


def _filter_non_null_months(monthly: DataFrame) -> DataFrame:
    return monthly.filter("avg_players IS NOT NULL").select(
        GAME_ID_COL, "activity_month", "avg_players"
    )


def _index_months_since_launch(lifecycle: DataFrame, monthly: DataFrame) -> DataFrame:
    observed_launches = lifecycle.filter("lifecycle_status = 'launch_observed'")
    joined = monthly.select(GAME_ID_COL, "activity_month", "avg_players").join(
        observed_launches, GAME_ID_COL
    )
    return joined.select("*", *aliased_columns(month_index=MONTH_INDEX_SQL))
