"""Warehouse coverage reports: overall, by game and source, and by game and analysis."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtide.domain import BACKFILL_LOG, GAME_ID_COL, MATCHED_STATUSES
from playtide.functions.columns import aliased_columns
from playtide.operators.dedup import deduplicate_by_key
from playtide.operators.frames import (
    combine_single_rows,
    union_all,
    fill_missing_labels,
)
from playtide.reports.anomalies import filter_scorable_days
from playtide.reports.trend import TREND_CLASSES
from playtide.staging.prices import PRICE_KEY, extract_price_records

# Maps each row count column of ``game_source_coverage`` to the flag that is true when it is positive.
SOURCE_FLAGS = {
    "price_rows": "has_prices",
    "hourly_rows": "has_hourly_activity",
    "backfill_5min_rows": "has_5min_backfill",
    "monthly_rows": "has_monthly_activity",
    "review_rows": "has_reviews",
    "critic_review_rows": "has_critic_reviews",
}


def warehouse_profile(
    *,
    games: DataFrame,
    activity: DataFrame,
    daily: DataFrame,
    monthly: DataFrame,
    prices: DataFrame,
    reviews: DataFrame,
    episodes: DataFrame,
) -> DataFrame:
    """Return one row of summary counts and date ranges. Five-minute readings are counted from ``daily``."""
    distinct_games_sql = f"count(DISTINCT {GAME_ID_COL})"
    return combine_single_rows(
        games.agg(*aliased_columns(games="count(*)", free_games="count_if(is_free)")),
        daily.agg(*aliased_columns(readings="coalesce(sum(observation_count), 0)")),
        activity.filter("data_resolution = 'hourly'").agg(
            *aliased_columns(
                live_games=distinct_games_sql,
                live_first="min(recorded_at)",
                live_last="max(recorded_at)",
            )
        ),
        daily.filter("data_resolution = '5min'").agg(
            *aliased_columns(
                fine_games=distinct_games_sql,
                fine_first="min(activity_date)",
                fine_last="max(activity_date)",
            )
        ),
        monthly.agg(
            *aliased_columns(
                monthly_rows="count(*)",
                monthly_games=distinct_games_sql,
                monthly_first="min(activity_month)",
                monthly_last="max(activity_month)",
            )
        ),
        prices.agg(
            *aliased_columns(
                price_changes="count(*)",
                shops="count(DISTINCT shop_id)",
                price_games=distinct_games_sql,
                price_first="min(observed_at)",
            )
        ),
        reviews.agg(
            *aliased_columns(reviews="count(*)", review_games=distinct_games_sql)
        ),
        episodes.agg(*aliased_columns(sale_periods="count(*)")),
        filter_scorable_days(daily).agg(*aliased_columns(days_checked="count(*)")),
    )


def games_missing_sources(
    games: DataFrame, monthly: DataFrame, prices: DataFrame
) -> DataFrame:
    """Return one row per in-scope game and source (monthly history or prices) with no data for that game."""
    return union_all(
        games.join(
            fact.select(GAME_ID_COL).distinct(), GAME_ID_COL, "left_anti"
        ).select(F.lit(source).alias("missing"), GAME_ID_COL, "name")
        for source, fact in (("monthly", monthly), ("prices", prices))
    )


def missing_sources(missing: DataFrame) -> DataFrame:
    """Summarize ``games_missing_sources`` as a human-readable list of game names per source.

    The string is unbounded in length, so downstream processing should use the per-game rows instead.
    """
    name_counts = missing.groupBy("missing", "name").agg(
        *aliased_columns(games="count(*)")
    )
    names_by_source = name_counts.groupBy("missing").agg(
        *aliased_columns(
            games="sum(games)",
            entries="sort_array(collect_list(struct(name, games)) FILTER (WHERE name IS NOT NULL))",
        )
    )
    expanded_names_sql = (
        "flatten(transform(entries, e -> array_repeat(e.name, CAST(e.games AS INT))))"
    )
    return fill_missing_labels(
        names_by_source, "missing", ("monthly", "prices"), ["games"]
    ).select(
        "missing",
        "games",
        *aliased_columns(
            names=f"IF(array_size(entries) > 0, array_join({expanded_names_sql}, ', '), NULL)"
        ),
    )


def vanished_price_changes(fetches: DataFrame) -> DataFrame:
    """Count the previously reported price changes that are missing from each game's latest fetch.

    A price history can lose old changes while gaining new ones, so record counts alone miss the loss.
    """
    latest_fetch_sql = "max(struct(fetched_at_utc, source_file))"
    changes = (
        extract_price_records(fetches)
        .groupBy(GAME_ID_COL, *PRICE_KEY)
        .agg(*aliased_columns(last_seen=latest_fetch_sql))
    )
    change_counts = changes.groupBy(GAME_ID_COL, "last_seen").agg(
        *aliased_columns(changes="count(*)", oldest="min(observed_at)")
    )
    latest_fetches = fetches.groupBy(GAME_ID_COL).agg(
        *aliased_columns(newest=latest_fetch_sql)
    )
    missing_filter = "FILTER (WHERE last_seen != newest)"
    return (
        latest_fetches.join(change_counts, GAME_ID_COL, "left")
        .groupBy(GAME_ID_COL, *aliased_columns(newest_file="newest.source_file"))
        .agg(
            *aliased_columns(
                known_changes="nvl(sum(changes), 0)",
                vanished_changes=f"nvl(sum(changes) {missing_filter}, 0)",
                oldest_vanished=f"min(oldest) {missing_filter}",
            )
        )
    )


def backfill_gap_audit(
    games: DataFrame, backfill: DataFrame, log: DataFrame
) -> DataFrame:
    """Reconcile each game's landed five-minute rows with its latest backfill log entry.

    ``never_tried`` and ``rows_missing`` indicate gaps. ``loaded_empty`` does not: the game's file was
    loaded but contained no usable rows.
    """
    loads = log.filter(
        f"source = '{BACKFILL_LOG.source}' AND stage = '{BACKFILL_LOG.stage}'"
    )
    latest_load = deduplicate_by_key(
        loads, [GAME_ID_COL], ["logged_at DESC", "log_id DESC"]
    )
    joined = _join_game_summaries(
        games.select(GAME_ID_COL),
        backfill.groupBy(GAME_ID_COL).agg(*aliased_columns(landed_rows="count(*)")),
        latest_load.select(
            GAME_ID_COL,
            *aliased_columns(last_logged_at="logged_at", last_status="status"),
        ),
        loads.filter("status = 'success'")
        .groupBy(GAME_ID_COL)
        .agg(*aliased_columns(most_loaded="max(rows_affected)")),
    )
    finding_sql = """CASE WHEN landed_rows > 0 THEN 'loaded'
                      WHEN last_logged_at IS NULL THEN 'never_tried'
                      WHEN most_loaded = 0 THEN 'loaded_empty'
                      WHEN last_status = 'no_coverage' THEN 'not_in_data_set'
                      ELSE 'rows_missing' END"""
    return (
        joined.fillna(0, ["landed_rows"])
        .select("*", *aliased_columns(finding=finding_sql))
        .drop("most_loaded")
    )


def game_source_coverage(
    *,
    tracked: DataFrame,
    scope: DataFrame,
    ids: DataFrame,
    prices: DataFrame,
    readings: DataFrame,
    months: DataFrame,
    reviews: DataFrame,
    critic_reviews: DataFrame,
) -> DataFrame:
    """Report each tracked game's coverage by source. Counts staged rows to include out-of-scope games.

    ``months`` and ``reviews`` only need their distinct keys, and ``readings`` holds pre-aggregated counts.
    """
    sources = [
        readings,
        prices.selectExpr(
            GAME_ID_COL, "1 AS price_rows", "observed_at AS last_price_event_at"
        ),
        months.selectExpr(GAME_ID_COL, "1 AS monthly_rows"),
        reviews.selectExpr(GAME_ID_COL, "1 AS review_rows"),
        critic_reviews.selectExpr(GAME_ID_COL, "1 AS critic_review_rows"),
    ]
    row_counts = union_all(sources, fill_missing=True)
    joined = _join_game_summaries(
        tracked.select(GAME_ID_COL, "is_active"),
        scope.select(GAME_ID_COL, "game_key"),
        ids.groupBy(GAME_ID_COL).agg(
            *aliased_columns(
                itad_status="max(status) FILTER (WHERE source = 'itad')",
                itad_game_id="max(source_game_id) FILTER (WHERE source = 'itad')",
                opencritic_status="max(status) FILTER (WHERE source = 'opencritic')",
            )
        ),
        row_counts.groupBy(GAME_ID_COL).agg(
            *(F.sum(name).alias(name) for name in SOURCE_FLAGS),
            *(
                F.max(name).alias(name)
                for name in ("last_price_event_at", "last_hourly_at")
            ),
        ),
    )
    return joined.fillna(0, list(SOURCE_FLAGS)).select(
        GAME_ID_COL,
        "is_active",
        *aliased_columns(
            in_dim_game="game_key IS NOT NULL",
            has_itad_id=f"coalesce(itad_status IN {MATCHED_STATUSES}, false)",
        ),
        "itad_status",
        "itad_game_id",
        "opencritic_status",
        *SOURCE_FLAGS,
        *aliased_columns(
            **{
                flag_col: f"{count_col} > 0"
                for count_col, flag_col in SOURCE_FLAGS.items()
            }
        ),
        "last_price_event_at",
        "last_hourly_at",
    )


def game_question_coverage(
    *,
    tracked: DataFrame,
    lifecycle: DataFrame,
    trends: DataFrame,
    spans: DataFrame,
    daily: DataFrame,
    effect: DataFrame,
    scores: DataFrame,
) -> DataFrame:
    """Report whether each tracked game is in each of the four analyses, with the reason if excluded."""
    joined = _join_game_summaries(
        tracked.select(GAME_ID_COL),
        lifecycle.select(GAME_ID_COL, "lifecycle_status"),
        trends.select(GAME_ID_COL, "health_class"),
        spans.groupBy(GAME_ID_COL).agg(*aliased_columns(price_spans="count(*)")),
        daily.filter("data_resolution = '5min'")
        .groupBy(GAME_ID_COL)
        .agg(*aliased_columns(fine_days="count(*)")),
        effect.groupBy(GAME_ID_COL).agg(
            *aliased_columns(
                has_valid_episode="bool_or(episode_status = 'valid')",
                usual_obstacle="mode(nullif(episode_status, 'no_activity_data'), true)",
            )
        ),
        scores.groupBy(GAME_ID_COL).agg(
            *aliased_columns(has_scored_day="bool_or(anomaly_status = 'scored')")
        ),
    )
    exclusion_reasons = {
        "lifecycle": "nullif(lifecycle_status, 'launch_observed')",
        "health": f"IF(health_class IN {TREND_CLASSES}, NULL, health_class)",
        "discounts": """
            CASE WHEN has_valid_episode THEN NULL
                 WHEN price_spans IS NULL THEN 'no_store_prices'
                 WHEN has_valid_episode IS NULL THEN 'never_on_sale'
                 WHEN fine_days IS NULL THEN 'no_5min_data'
                 ELSE coalesce(usual_obstacle, 'no_overlap') END""",
        "anomalies": """
            CASE WHEN has_scored_day THEN NULL
                 WHEN fine_days IS NULL THEN 'no_5min_data'
                 WHEN has_scored_day IS NULL THEN 'no_complete_days'
                 ELSE 'short_history' END""",
    }
    unpivoted = joined.select(
        GAME_ID_COL,
        *aliased_columns(in_scope="lifecycle_status IS NOT NULL", **exclusion_reasons),
    ).unpivot(
        [GAME_ID_COL, "in_scope"], list(exclusion_reasons), "question", "obstacle"
    )
    return unpivoted.select(
        GAME_ID_COL,
        "question",
        *aliased_columns(
            is_member="in_scope AND obstacle IS NULL",
            reason="IF(in_scope, obstacle, 'not_in_dimension')",
        ),
    )


def _join_game_summaries(games: DataFrame, *summaries: DataFrame) -> DataFrame:
    return reduce(
        lambda joined, summary: joined.join(summary, GAME_ID_COL, "left"),
        summaries,
        games,
    )
