"""The warehouse's data test suite. To add a test, add a rule to the relevant group."""

from playtide import domain
from playtide.domain import GAME_ID_COL
from playtide.quality.rules import (
    AcceptedValues,
    InRange,
    ForeignKey,
    NotNull,
    Rule,
    Unique,
)
from playtide.reports import discounts, lifecycle, trend

COMPONENTS = tuple(component.name for component in domain.COMPONENTS)
LOGGED_COMPONENTS = tuple(
    component.name for component in domain.COMPONENTS if component.log_tag
)
STAGE_STATUSES = ("running", "success", "failed", "skipped")
RESULT_STATUSES = ("success", "error", "pass", "fail", "warn", "skipped", "no-op")

# Fast tests that run on every build, one for each known source data issue.
BUILD_RULES = (
    NotNull("dim_game", "name", name="game_name_filled"),
    NotNull("stage_monthly_scrape", "activity_month", name="scrape_month_filled"),
    NotNull("fact_price_snapshot", "price_amount", name="price_filled"),
    NotNull(
        "stage_overrides",
        "nullif(source_game_id, '')",
        where=f"status IN {domain.MANUAL_MATCH_STATUSES}",
        name="override_id_filled",
    ),
    Unique("stage_app_list", GAME_ID_COL, name="app_list_unique"),
    Unique(
        "stage_monthly_archive",
        f"{GAME_ID_COL}, activity_month",
        name="archive_month_unique",
    ),
    Unique(
        "fact_activity_daily",
        f"{GAME_ID_COL}, activity_date",
        name="activity_day_unique",
    ),
    AcceptedValues(
        "stage_release_contexts",
        "steam_release_context",
        domain.RELEASE_CONTEXTS,
        name="context_accepted",
    ),
    InRange("fact_critic_review", "np_score", 0, 100, name="critic_score_range"),
    InRange("dim_game", "review_positivity_pct", 0, 100, name="positivity_range"),
    ForeignKey("fact_reviews", GAME_ID_COL, "game_scope", name="review_game_known"),
    ForeignKey(
        "tracked_games",
        GAME_ID_COL,
        "game_scope",
        name="tracked_game_known",
        severity="warn",
    ),
)


def _not_null_rules(table: str, *columns: str) -> list[Rule]:
    return [NotNull(table, column) for column in columns]


def _primary_key_rules(table: str, column: str) -> list[Rule]:
    return [NotNull(table, column), Unique(table, column)]


def _enum_rules(table: str, column: str, values: tuple) -> list[Rule]:
    return [NotNull(table, column), AcceptedValues(table, column, values)]


def _fact_table_rules(table: str, key: str) -> list[Rule]:
    return [
        *_primary_key_rules(table, key),
        NotNull(table, "game_key"),
        ForeignKey(table, "game_key", "dim_game"),
    ]


INPUT_RULES = (
    NotNull("detail_fetches", GAME_ID_COL),
    NotNull("critic_fetches", GAME_ID_COL),
    *_primary_key_rules("stage_tracked_games", GAME_ID_COL),
    *_not_null_rules("stage_tracked_games", "game_name", "is_active"),
    NotNull("stage_overrides", GAME_ID_COL),
    Unique("stage_overrides", f"{GAME_ID_COL}, source"),
    ForeignKey("stage_overrides", GAME_ID_COL, "stage_tracked_games", severity="warn"),
    *_enum_rules("stage_overrides", "source", domain.OVERRIDE_SOURCES),
    *_enum_rules("stage_overrides", "status", domain.OVERRIDE_STATUSES),
    *_primary_key_rules("stage_release_contexts", GAME_ID_COL),
    NotNull("stage_release_contexts", "steam_release_context"),
)

STAGING_RULES = (
    *_primary_key_rules("stage_app_details", GAME_ID_COL),
    *_not_null_rules("stage_app_list", GAME_ID_COL, "app_name"),
    Unique("stage_player_counts", f"{GAME_ID_COL}, recorded_at"),
    *_not_null_rules("stage_player_counts", GAME_ID_COL, "recorded_at", "player_count"),
    Unique("stage_monthly_scrape", f"{GAME_ID_COL}, activity_month"),
    NotNull("stage_monthly_scrape", GAME_ID_COL),
    Unique("stage_price_history", "itad_game_id, shop_id, observed_at"),
    Unique("stage_reviews", f"{GAME_ID_COL}, recommendation_id"),
    NotNull("stage_reviews", "recommendation_id"),
    *_primary_key_rules("stage_review_summary", GAME_ID_COL),
    *_primary_key_rules("stage_critic_reviews", "review_id"),
    *_not_null_rules(
        "stage_critic_reviews", GAME_ID_COL, "outlet_id", "np_score", "published_at"
    ),
    InRange("stage_critic_reviews", "np_score", 0, 100),
    Unique("source_id_mapping", f"{GAME_ID_COL}, source"),
    *_enum_rules(
        "source_id_mapping",
        "status",
        (*domain.MATCHED_STATUSES, "no_coverage", "not_found"),
    ),
    NotNull(
        "source_id_mapping",
        "source_game_id",
        where=f"status IN {domain.MATCHED_STATUSES}",
    ),
    NotNull("stage_ingestion_log", "logged_at"),
    AcceptedValues("stage_ingestion_log", "component", LOGGED_COMPONENTS),
    Unique("stage_runs", "run_id, stage"),
    NotNull("stage_runs", "stage"),
    *_enum_rules("stage_runs", "status", STAGE_STATUSES),
    Unique("stage_build_results", "invocation_id, unique_id"),
    *_enum_rules("stage_build_results", "status", RESULT_STATUSES),
)

MART_RULES = (
    *_primary_key_rules("game_scope", GAME_ID_COL),
    *_primary_key_rules("dim_game", GAME_ID_COL),
    *_primary_key_rules("dim_game", "game_key"),
    *_fact_table_rules("fact_player_activity", "activity_key"),
    *_not_null_rules(
        "fact_player_activity", GAME_ID_COL, "recorded_at", "player_count"
    ),
    *_enum_rules(
        "fact_player_activity", "data_resolution", tuple(domain.READINGS_PER_DAY)
    ),
    *_fact_table_rules("fact_activity_daily", "activity_day_key"),
    *_fact_table_rules("fact_activity_monthly", "activity_monthly_key"),
    Unique("fact_activity_monthly", f"{GAME_ID_COL}, activity_month"),
    *_not_null_rules("fact_activity_monthly", GAME_ID_COL, "activity_month"),
    *_enum_rules("fact_activity_monthly", "source", (domain.SCRAPE, domain.ARCHIVE)),
    *_fact_table_rules("fact_price_snapshot", "snapshot_id"),
    *_not_null_rules(
        "fact_price_snapshot",
        GAME_ID_COL,
        "shop_id",
        "observed_at",
        "discount_pct",
        "is_on_sale",
    ),
    *_fact_table_rules("fact_price_daily", "price_day_key"),
    Unique("fact_price_daily", f"{GAME_ID_COL}, price_date"),
    NotNull("fact_price_daily", "price_amount"),
    InRange("fact_price_daily", "price_amount", low=0),
    InRange("fact_price_daily", "discount_pct", 0, 100),
    *_fact_table_rules("fact_discount_episode", "sale_episode_key"),
    Unique("fact_discount_episode", f"{GAME_ID_COL}, sale_start"),
    InRange("fact_discount_episode", "sale_days", low=1),
    *_fact_table_rules("fact_reviews", "review_key"),
    *_fact_table_rules("fact_critic_review", "critic_review_key"),
    *_not_null_rules("fact_critic_review", "np_score", "published_at"),
)

REPORT_RULES = (
    *_primary_key_rules("game_lifecycle", GAME_ID_COL),
    *_enum_rules("game_lifecycle", "lifecycle_status", lifecycle.STATUSES),
    *_enum_rules(
        "game_lifecycle",
        "steam_release_context",
        ("original_launch", *domain.RELEASE_CONTEXTS),
    ),
    AcceptedValues(
        "game_lifecycle", "launch_type", ("fresh_launch", "pre_release_base")
    ),
    AcceptedValues("game_lifecycle", "lifecycle_pattern", lifecycle.PATTERNS),
    InRange("game_lifecycle", "retention_m12", low=0),
    InRange("lifecycle_recovery", "lowest_vs_launch_peak", low=0),
    Unique("lifecycle_curve", f"{GAME_ID_COL}, month_index"),
    NotNull("lifecycle_curve", "vs_launch_peak"),
    *_primary_key_rules("lifecycle_typical_curve", "month_index"),
    NotNull("lifecycle_typical_curve", "n_games"),
    *_primary_key_rules("activity_health", GAME_ID_COL),
    *_enum_rules(
        "activity_health",
        "health_class",
        trend.TREND_CLASSES + trend.UNCLASSIFIED_REASONS,
    ),
    AcceptedValues("activity_health", "size_tier", trend.SIZE_TIERS),
    InRange("activity_health", "months_in_window", 0, 12),
    *_primary_key_rules("discount_effect", "sale_episode_key"),
    *_enum_rules("discount_effect", "episode_status", discounts.STATUSES),
    AcceptedValues("discount_effect", "sale_outcome", discounts.OUTCOMES),
    *_primary_key_rules("discount_effect_daily", "episode_day_key"),
    AcceptedValues("discount_effect_daily", "phase", tuple(discounts.PHASES)),
    Unique("discount_typical", "discount_group, phase"),
    AcceptedValues("discount_typical", "phase", tuple(discounts.PHASES)),
    *_primary_key_rules("discount_by_depth", "depth_bucket"),
    AcceptedValues("discount_by_depth", "depth_bucket", discounts.DEPTH_BUCKETS),
    NotNull("discount_by_depth", "n_discounts"),
    *_primary_key_rules("market_anomalies", "anomaly_key"),
    *_enum_rules(
        "market_anomalies", "anomaly_status", ("scored", "insufficient_baseline")
    ),
    AcceptedValues("market_anomalies", "direction", ("spike", "drop")),
    NotNull("market_anomalies", "is_market_wide"),
)

MONITORING_RULES = (
    *_primary_key_rules("game_source_coverage", GAME_ID_COL),
    AcceptedValues("game_source_coverage", "in_dim_game", (True,), severity="warn"),
    *_primary_key_rules("source_freshness", "component"),
    *_primary_key_rules("component_health", "component"),
    AcceptedValues("component_health", "component", COMPONENTS),
    *_enum_rules("component_health", "health_status", ("ok", "warn", "fail")),
    *_enum_rules(
        "component_health", "last_status", (*STAGE_STATUSES, "partial", "never_run")
    ),
    AcceptedValues("health_rule_check", "follows_rules", (True,)),
    Unique("ingestion_daily", "component, activity_date"),
    *_not_null_rules(
        "ingestion_daily", "component", "activity_date", "completeness_pct"
    ),
    *_primary_key_rules("build_history", "invocation_id"),
    *_enum_rules("build_history", "overall_status", ("success", "warn", "failed")),
)

ALL_RULES = (
    *BUILD_RULES,
    *INPUT_RULES,
    *STAGING_RULES,
    *MART_RULES,
    *REPORT_RULES,
    *MONITORING_RULES,
)
