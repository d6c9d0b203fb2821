"""Domain constants and types shared by collectors, logs and models."""

from datetime import UTC, datetime
from typing import NamedTuple

GAME_ID_COL = "steam_app_id"

# Time range of the collected dataset. The predefined queries use its end as their as-of time.
COLLECTION_START = datetime(2026, 9, 24, tzinfo=UTC)
COLLECTION_END = datetime(2026, 10, 5, 12, tzinfo=UTC)

# Shop id, in the price source, of the store that the player counts come from.
MAIN_SHOP_ID = 61

# The two sources of monthly statistics.
SCRAPE, ARCHIVE = "steamcharts", "kaggle"

# Expected number of readings in a full day, by resolution.
READINGS_PER_DAY = {"5min": 288, "hourly": 24}

# Allowed values in the manually maintained seed lists.
OVERRIDE_SOURCES = ("itad", "opencritic")
MANUAL_MATCH_STATUSES = ("matched_manual", "matched_imported")
OVERRIDE_STATUSES = (*MANUAL_MATCH_STATUSES, "no_coverage")
RELEASE_CONTEXTS = ("later_steam_release", "rerelease")

# Statuses in the ingestion log.
MATCHED_STATUSES = ("matched_auto", *MANUAL_MATCH_STATUSES)
FAILED_STATUSES = ("failed", "failure", "error")

# Stages of the daily refresh: six upstream stages that must succeed, followed by the build.
UPSTREAM_STAGES = (
    "resolve_ids",
    "ingest_prices",
    "ingest_app_details",
    "ingest_reviews",
    "ingest_steamcharts",
    "freshness_check",
)
BUILD_STAGE = "dbt_build"


class LogTag(NamedTuple):
    """The source and stage that identify a collector's rows in the ingestion log."""

    source: str
    stage: str


PLAYER_COUNT_LOG = LogTag("steam", "raw")
BACKFILL_LOG = LogTag("steam_backfill", "backfill_player_counts")
ID_LOOKUP_LOG = LogTag("itad", "resolve_id")
PRICE_LOG = LogTag("itad", "price_history")
DETAILS_LOG = LogTag("steam_appdetails", "ingestion")
REVIEW_LOG = LogTag("steam_reviews", "fetch_reviews")
MONTHLY_LOG = LogTag("steamcharts", "extract_monthly")
CRITIC_LOG = LogTag("opencritic", "reviews")


class MonitoredComponent(NamedTuple):
    """A monitored pipeline component, with the log tag and flow stage that identify its runs."""

    name: str
    log_tag: LogTag | None
    flow_stage: str | None
    ok_hours: float


HOURLY_COMPONENT = "hourly_player_counts"
BUILD_COMPONENT = "dbt_build"
DAILY_SOURCES = ("prices", "app_details", "reviews", "steamcharts_monthly")
COMPONENTS = (
    MonitoredComponent(HOURLY_COMPONENT, PLAYER_COUNT_LOG, None, 2.0),
    MonitoredComponent("prices", PRICE_LOG, "ingest_prices", 26.0),
    MonitoredComponent("app_details", DETAILS_LOG, "ingest_app_details", 26.0),
    MonitoredComponent("reviews", REVIEW_LOG, "ingest_reviews", 26.0),
    MonitoredComponent("steamcharts_monthly", MONTHLY_LOG, "ingest_steamcharts", 26.0),
    MonitoredComponent(BUILD_COMPONENT, None, BUILD_STAGE, 26.0),
)
