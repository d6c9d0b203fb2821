"""Lineage registry mapping each derived table to its transformation and input tables.

To add a table, write its transformation and register it here.
"""

from collections.abc import Callable, Collection

from playtide.domain import COLLECTION_START
from playtide.ingest import critics, source_ids
from playtide.marts import activity
from playtide.marts import games as game_marts
from playtide.marts import prices as price_marts
from playtide.marts import reviews as review_marts
from playtide.monitoring import coverage, freshness, health, ingestion, runs
from playtide.plans.recipes import (
    NOW,
    TODAY,
    BulkReadArg,
    Recipe,
    StoredOrFallback,
    WillStoreArg,
    tables_by_name,
)
from playtide.quality import duplicates, ledger
from playtide.reports import (
    anomalies,
    comparisons,
    discounts,
    events,
    explorer,
    headlines,
    lifecycle,
    market,
    pricing,
    trend,
)
from playtide.staging import catalogue, games, logs, monthly, prices, readings, reviews

STAGING = {
    "stage_tracked_games": Recipe(games.stage_tracked_games, "tracked_games"),
    "stage_overrides": Recipe(games.stage_overrides, "tracked_games"),
    "stage_release_contexts": Recipe(games.stage_release_contexts, "tracked_games"),
    "active_games": Recipe(games.active_games, "stage_tracked_games"),
    "critic_targets": Recipe(critics.critic_targets, "active_games", "stage_overrides"),
    "stored_resolutions": Recipe(
        source_ids.stored_resolutions,
        "api_responses",
        "active_games",
        "stage_overrides",
    ),
    "source_id_mapping": Recipe(
        games.source_id_mapping, "stage_overrides", "stored_resolutions"
    ),
    "stage_app_list": Recipe(catalogue.stage_app_list, "app_list"),
    "stage_app_details": Recipe(catalogue.stage_app_details, "detail_fetches"),
    "stage_hourly_counts": Recipe(readings.stage_hourly_counts, "hourly_readings"),
    "all_counts": Recipe(readings.all_counts, "hourly_readings", "backfill_readings"),
    "stage_player_counts": Recipe(readings.stage_player_counts, "all_counts"),
    "scraped_figures": Recipe(monthly.scraped_figures, "monthly_players"),
    "stage_monthly_scrape": Recipe(monthly.stage_monthly_scrape, "scraped_figures"),
    "stage_monthly_archive": Recipe(monthly.stage_monthly_archive, "monthly_players"),
    "unreadable_month_labels": Recipe(
        monthly.unreadable_month_labels, "monthly_players"
    ),
    "monthly_source_reconciliation": Recipe(
        monthly.monthly_source_reconciliation,
        "stage_monthly_scrape",
        "stage_monthly_archive",
    ),
    "stage_price_history": Recipe(prices.stage_price_history, "price_fetches"),
    "stage_reviews": Recipe(reviews.stage_reviews, "review_fetches"),
    "stage_review_summary": Recipe(reviews.stage_review_summary, "review_fetches"),
    "stage_critic_reviews": Recipe(reviews.stage_critic_reviews, "critic_fetches"),
    "stage_ingestion_log": Recipe(logs.stage_ingestion_log, "ingestion_log"),
    "stage_runs": Recipe(
        logs.stage_runs, Recipe(logs.latest_stage_writes, "stage_log")
    ),
    "build_result_rows": Recipe(
        logs.result_rows, Recipe(logs.result_files, "stage_log")
    ),
    "stage_build_results": Recipe(logs.stage_build_results, "build_result_rows"),
}

# Lightweight alternatives to the star schema tables, so a report over raw data computes only what it uses.
SHORTCUTS = {
    "tracked_scope": Recipe(game_marts.game_scope, "tracked_games", "detail_fetches"),
    "described_games": Recipe(
        game_marts.described_games, "tracked_games", "stage_app_details"
    ),
    "named_games": Recipe(game_marts.named_games, "described_games", "stage_app_list"),
    "hourly_in_scope": Recipe(
        activity.fact_player_activity, "stage_hourly_counts", "game_scope"
    ),
    "games_in_scope": StoredOrFallback("dim_game", "tracked_scope"),
    "game_scope": Recipe(game_marts.game_keys, "games_in_scope"),
    "game_details": StoredOrFallback("dim_game", "described_games"),
    "game_names": StoredOrFallback("dim_game", "named_games"),
    "wanted_readings": Recipe(
        activity.wanted_readings,
        "all_counts",
        "game_scope",
        in_ranges=WillStoreArg("fact_player_activity"),
        in_bulk=BulkReadArg(),
        for_days=WillStoreArg("fact_activity_daily"),
    ),
    "staged_readings": StoredOrFallback("stage_player_counts", "wanted_readings"),
    "readings": StoredOrFallback("fact_player_activity", "staged_readings"),
    "scraped_months": StoredOrFallback("stage_monthly_scrape", "scraped_figures"),
    "reading_tallies": Recipe(readings.reading_tallies, "all_counts"),
    "review_keys": Recipe(reviews.review_keys, "review_fetches"),
    "month_keys": Recipe(
        monthly.month_keys, "scraped_figures", "stage_monthly_archive"
    ),
    "hourly_activity": StoredOrFallback("fact_player_activity", "hourly_in_scope"),
    "price_spans": Recipe(price_marts.price_spans, "fact_price_snapshot", TODAY),
}

MARTS = {
    "dim_game": Recipe(game_marts.dim_game, "named_games", "stage_review_summary"),
    "fact_player_activity": Recipe(
        activity.fact_player_activity, "staged_readings", "game_scope"
    ),
    "fact_activity_daily": Recipe(
        activity.fact_activity_daily, "readings", "game_scope"
    ),
    "fact_activity_monthly": Recipe(
        activity.fact_activity_monthly,
        "scraped_months",
        "stage_monthly_archive",
        "game_scope",
    ),
    "fact_price_snapshot": Recipe(
        price_marts.fact_price_snapshot, "stage_price_history", "game_scope"
    ),
    "fact_price_daily": Recipe(
        price_marts.fact_price_daily,
        "price_spans",
        in_ranges=WillStoreArg("fact_price_daily"),
    ),
    "fact_discount_episode": Recipe(price_marts.fact_discount_episode, "price_spans"),
    "fact_reviews": Recipe(review_marts.fact_reviews, "stage_reviews", "game_scope"),
    "fact_critic_review": Recipe(
        review_marts.fact_critic_review, "stage_critic_reviews", "game_scope"
    ),
}

DAILY = "fact_activity_daily"
MONTHLY = "fact_activity_monthly"
EPISODES = "fact_discount_episode"

REPORTS = {
    "game_lifecycle": Recipe(lifecycle.game_lifecycle, "game_details", MONTHLY),
    "lifecycle_recovery": Recipe(
        lifecycle.lifecycle_recovery, "game_lifecycle", MONTHLY
    ),
    "lifecycle_curve": Recipe(lifecycle.lifecycle_curve, "game_lifecycle", MONTHLY),
    "lifecycle_typical_curve": Recipe(
        lifecycle.lifecycle_typical_curve, "lifecycle_curve"
    ),
    "comeback_games": Recipe(lifecycle.comeback_games, "lifecycle_recovery"),
    "activity_trend": Recipe(trend.activity_trend, "game_scope", MONTHLY),
    "activity_health": Recipe(trend.activity_health, "activity_trend"),
    "trends": StoredOrFallback("activity_health", "activity_trend"),
    "indexed_trend": Recipe(trend.indexed_trend, "trends", MONTHLY),
    "activity_trend_backtest": Recipe(trend.activity_trend_backtest, MONTHLY),
    "discount_effect": Recipe(discounts.discount_effect, EPISODES, DAILY),
    "discount_effect_daily": Recipe(
        discounts.discount_effect_daily, "discount_effect", DAILY
    ),
    "discount_typical": Recipe(discounts.discount_typical, "discount_effect"),
    "discount_by_depth": Recipe(discounts.discount_by_depth, "discount_effect"),
    "discount_outcome_shares": Recipe(
        discounts.discount_outcome_shares, "discount_effect"
    ),
    "discount_pool_weights": Recipe(discounts.discount_pool_weights, "discount_effect"),
    "game_discount_summary": Recipe(discounts.game_discount_summary, "discount_effect"),
    "top_discount_lifts": Recipe(
        discounts.top_discount_lifts, "discount_effect", "game_names"
    ),
    "current_discounts": Recipe(pricing.current_discounts, "price_spans", "game_names"),
    "sale_starts": Recipe(pricing.sale_starts, "fact_price_snapshot"),
    "sale_vs_regular_days": Recipe(pricing.sale_vs_regular_days, "price_spans", DAILY),
    "episodes_in_range": Recipe(
        pricing.episodes_in_range, EPISODES, Recipe(pricing.fine_history_ranges, DAILY)
    ),
    "anomaly_scores": Recipe(anomalies.anomaly_scores, DAILY),
    "anomalies_robust_baseline": Recipe(anomalies.anomalies_robust_baseline, DAILY),
    "anomalies_unmasked": Recipe(anomalies.anomalies_unmasked, "anomaly_scores"),
    "anomaly_breadth": Recipe(events.with_market_breadth, "anomaly_scores"),
    "market_anomalies": Recipe(
        events.market_anomalies, "anomaly_breadth", EPISODES, "game_details"
    ),
    "scored_days": StoredOrFallback("market_anomalies", "anomaly_breadth"),
    "surge_rates": Recipe(events.surge_rates, "market_anomalies"),
    "surge_rate_sensitivity": Recipe(events.surge_rate_sensitivity, "market_anomalies"),
    "anomaly_kinds": Recipe(events.anomaly_kinds, "market_anomalies"),
    "top_anomalies": Recipe(events.top_anomalies, "scored_days", "game_names"),
    "biggest_moment": Recipe(events.biggest_moment, "scored_days"),
    "day_boundary_shift": Recipe(
        events.day_boundary_shift, "anomaly_scores", "readings"
    ),
    "day_boundary_summary": Recipe(events.day_boundary_summary, "day_boundary_shift"),
    "class_counts": Recipe(comparisons.class_counts, "game_lifecycle", "trends"),
    "curve_endpoints": Recipe(
        comparisons.curve_endpoints, "lifecycle_curve", "indexed_trend"
    ),
    "baseline_spread": Recipe(
        comparisons.baseline_spread, "game_lifecycle", "trends", "discount_effect"
    ),
    "live_snapshot": Recipe(
        market.live_snapshot, "hourly_activity", MONTHLY, "game_details"
    ),
    "top_movers": Recipe(market.top_movers, "live_snapshot", "game_names"),
    "busiest_games": Recipe(market.busiest_games, MONTHLY, "game_names"),
    "genre_counts": Recipe(market.genre_counts, "game_details"),
    "game_profile": Recipe(
        explorer.game_profile,
        "game_names",
        "game_lifecycle",
        "trends",
        MONTHLY,
        "fact_reviews",
    ),
    "sentiment_by_playtime": Recipe(explorer.sentiment_by_playtime, "fact_reviews"),
    "daily_series_with_gaps": Recipe(explorer.daily_series_with_gaps, DAILY),
    "player_count_spread_approx": Recipe(
        explorer.player_count_spread, "fact_player_activity"
    ),
    "headlines": Recipe(
        headlines.headlines,
        profile="warehouse_profile",
        typical_curve="lifecycle_typical_curve",
        comebacks="comeback_games",
        trends="trends",
        typical_discount="discount_typical",
        outcomes="discount_outcome_shares",
        kinds="anomaly_kinds",
        surge_rates="surge_rates",
    ),
}

RAW_SOURCES = Recipe(duplicates.raw_sources, tables_by_name(*duplicates.RAW_TABLES))

MONITORING = {
    "ingestion_daily": Recipe(
        ingestion.ingestion_daily, "stage_ingestion_log", "stage_tracked_games", TODAY
    ),
    "hourly_outcomes": Recipe(ingestion.hourly_outcomes, "stage_ingestion_log"),
    "full_run_matrix": Recipe(
        ingestion.full_run_matrix,
        Recipe(ingestion.daily_outcomes, "stage_ingestion_log"),
        TODAY,
    ),
    "failed_requests": Recipe(ingestion.failed_requests, "ingestion_log", NOW),
    "source_freshness": Recipe(
        freshness.source_freshness,
        "hourly_readings",
        "detail_fetches",
        "review_fetches",
        "monthly_players",
        "stage_ingestion_log",
    ),
    "hourly_freshness_check": Recipe(
        freshness.hourly_freshness_check,
        Recipe(freshness.hourly_files, "hourly_readings"),
        COLLECTION_START,
        NOW,
    ),
    "collection_gaps": Recipe(freshness.collection_gaps, "hourly_activity"),
    "run_readiness": Recipe(runs.run_readiness, "stage_runs"),
    "build_history": Recipe(runs.build_history, "stage_build_results", "stage_runs"),
    "recent_runs": Recipe(
        runs.recent_runs, "stage_runs", "build_history", "ingestion_daily", TODAY
    ),
    "component_health": Recipe(
        health.component_health,
        "stage_ingestion_log",
        "stage_runs",
        "stage_build_results",
        NOW,
    ),
    "health_rule_check": Recipe(health.check_health_rules, "component_health"),
    "health_with_data_age": Recipe(
        health.with_data_age, "component_health", "source_freshness", NOW
    ),
    "warehouse_profile": Recipe(
        coverage.warehouse_profile,
        games="game_details",
        activity="hourly_activity",
        daily=DAILY,
        monthly=MONTHLY,
        prices="fact_price_snapshot",
        reviews="fact_reviews",
        episodes=EPISODES,
    ),
    "games_missing_sources": Recipe(
        coverage.games_missing_sources, "game_names", MONTHLY, "fact_price_snapshot"
    ),
    "backfill_gap_audit": Recipe(
        coverage.backfill_gap_audit,
        "active_games",
        "backfill_readings",
        "stage_ingestion_log",
    ),
    "vanished_price_changes": Recipe(coverage.vanished_price_changes, "price_fetches"),
    "missing_sources": Recipe(coverage.missing_sources, "games_missing_sources"),
    "game_source_coverage": Recipe(
        coverage.game_source_coverage,
        tracked="stage_tracked_games",
        scope="game_scope",
        ids="source_id_mapping",
        prices="stage_price_history",
        readings="reading_tallies",
        months="month_keys",
        reviews="review_keys",
        critic_reviews="stage_critic_reviews",
    ),
    "game_question_coverage": Recipe(
        coverage.game_question_coverage,
        tracked="stage_tracked_games",
        lifecycle="game_lifecycle",
        trends="trends",
        spans="price_spans",
        daily=DAILY,
        effect="discount_effect",
        scores="anomaly_scores",
    ),
    "duplicate_audit": Recipe(duplicates.duplicate_audit, RAW_SOURCES),
    "duplicate_audit_approx": Recipe(duplicates.duplicate_audit_approx, RAW_SOURCES),
    "dropped_rows_ledger": Recipe(
        ledger.dropped_rows_ledger, tables_by_name(*ledger.INPUTS)
    ),
}

PLANS = STAGING | SHORTCUTS | MARTS | REPORTS | MONITORING

# Tables that read the same inputs through several lineage paths. Those inputs are materialized once, up front.
SHARED_INPUTS = {
    "class_counts": (MONTHLY,),
    "curve_endpoints": (MONTHLY,),
    "game_profile": (MONTHLY,),
    "baseline_spread": (DAILY, MONTHLY, EPISODES),
    "warehouse_profile": (DAILY, "fact_price_snapshot"),
    "game_question_coverage": (DAILY, MONTHLY, "price_spans"),
    "headlines": (
        DAILY,
        MONTHLY,
        "fact_price_snapshot",
        EPISODES,
        "discount_effect",
        "market_anomalies",
    ),
}

# Small tables that need a large shuffle. Each is materialized once if several persisted tables read it.
SHARED_STEPS = ("price_spans",)

# Tables whose shuffles every downstream fact would repeat. In bulk mode, they are materialized on first access.
SHARED_IN_BULK = ("fact_price_snapshot", *SHARED_STEPS)

# Logical dependencies that a table's recipe bypasses because it has a cheaper way to produce the same rows.
EXTRA_DEPENDENCIES = {
    "stage_player_counts": ("stage_hourly_counts",),
    "tracked_scope": ("stage_tracked_games", "stage_app_details"),
    "described_games": ("tracked_scope", "stage_release_contexts"),
    "staged_readings": ("wanted_readings",),
    "reading_tallies": ("stage_player_counts",),
    "review_keys": ("stage_reviews",),
    "month_keys": ("stage_monthly_scrape",),
    EPISODES: ("fact_price_daily",),
    "current_discounts": ("fact_price_daily",),
    "sale_vs_regular_days": ("fact_price_daily",),
    "game_question_coverage": ("fact_price_daily",),
}

# Topologically sorted: every table comes after its dependencies.
STAR_SCHEMA = tuple(MARTS)


def get_input_tables(name: str) -> set[str]:
    """Return the direct inputs read to build this table, or an empty set for a raw table."""
    return PLANS[name].inputs() if name in PLANS else set()


def dependencies_of(name: str) -> set[str]:
    """Return a table's direct inputs plus the logical dependencies that its recipe bypasses."""
    return get_input_tables(name).union(EXTRA_DEPENDENCIES.get(name, ()))


def needed_by(wanted: Collection[str]) -> set[str]:
    """Return the given tables and all their transitive upstream dependencies."""
    return _find_reachable(wanted, dependencies_of)


def affected_by(changed: Collection[str]) -> set[str]:
    """Return the given tables and all their transitive downstream dependents."""
    dependencies = {name: dependencies_of(name) for name in PLANS}
    return _find_reachable(
        changed, lambda table: {name for name in PLANS if table in dependencies[name]}
    )


def get_scanned_tables(
    names: Collection[str], stored_tables: Collection[str]
) -> set[str]:
    """Return the subset of ``stored_tables`` scanned when reading the tables in ``names``."""
    return _find_reachable(
        names, lambda name: set() if name in stored_tables else get_input_tables(name)
    ).intersection(stored_tables)


def get_nearest_stored_upstream(name: str, stored_tables: Collection[str]) -> set[str]:
    """Return the first of the ``stored_tables`` found on each path upstream of this table."""
    upstream = _find_reachable(
        dependencies_of(name),
        lambda table: set() if table in stored_tables else dependencies_of(table),
    )
    return upstream.intersection(stored_tables)


def _find_reachable(
    start_nodes: Collection[str], get_neighbours: Callable[[str], set[str]]
) -> set[str]:
    visited = set(start_nodes)
    frontier = set(start_nodes)
    while frontier := set().union(*map(get_neighbours, frontier)) - visited:
        visited |= frontier
    return visited
