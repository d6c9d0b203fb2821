"""Source freshness checks and gap detection for the hourly feed."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtide.domain import GAME_ID_COL, HOURLY_COMPONENT
from playtide.functions.clock import hours_between
from playtide.functions.columns import aliased_columns
from playtide.operators.dedup import deduplicate_by_key
from playtide.operators.frames import scalar, union_all
from playtide.operators.timeseries import find_long_gaps
from playtide.staging.monthly import filter_scraped_months
from playtide.staging.readings import hourly_counts

# The hourly feed is considered down if it has produced no data for longer than this.
MAX_STALENESS_HOURS = 3


def source_freshness(
    hourly: DataFrame,
    details: DataFrame,
    reviews: DataFrame,
    monthly: DataFrame,
    log: DataFrame,
) -> DataFrame:
    """Return the timestamp of each monitored source's latest usable data, from raw tables and the staged log.

    Staging always keeps a source's latest row, so no deduplication is needed first. Prices can remain
    unchanged for months, so their freshness is based on the last successful fetch.
    """
    has_review = "exists(reviews.recommendationid, id -> id IS NOT NULL)"
    sources = (
        (HOURLY_COMPONENT, hourly_counts(hourly), "recorded_at"),
        ("prices", log.filter("component = 'prices' AND is_success"), "logged_at"),
        ("app_details", details.filter("data IS NOT NULL"), "fetched_at_utc"),
        ("reviews", reviews.filter(has_review), "fetched_at"),
        ("steamcharts_monthly", filter_scraped_months(monthly), "fetched_at_utc"),
    )
    return union_all(
        df.agg(
            *aliased_columns(
                component=f"'{component}'", latest_data_at=f"max({timestamp_col})"
            )
        )
        for component, df, timestamp_col in sources
    )


def hourly_files(hourly: DataFrame) -> DataFrame:
    """Return one row per hourly feed file, using its latest reading's timestamp as ``landed_at``."""
    return hourly.groupBy(*aliased_columns(file="source_file")).agg(
        *aliased_columns(landed_at="max(recorded_at)")
    )


def hourly_freshness_check(
    files: DataFrame,
    start: datetime,
    end: datetime,
    max_hours: float = MAX_STALENESS_HOURS,
) -> DataFrame:
    """Classify the feed as fresh, stale or missing at every full hour from ``start`` to ``end``.

    ``files`` is the output of ``hourly_files``, or of ``list_files`` to use storage timestamps instead.
    Each check considers files that had landed by then in the current and previous day's directories.
    Only the latest file of each hour can affect a check, so the others are dropped first.
    """
    file_windows = files.select(
        *aliased_columns(
            newest_file="file",
            newest_at="landed_at",
            first_check="timestamp_seconds(ceil(unix_micros(landed_at) / 3600e6BD) * 3600)",
            last_check="date_trunc('day', landed_at) + INTERVAL 47 HOURS",
        )
    )
    latest_first = ["newest_at DESC", "newest_file DESC"]
    visible_files = deduplicate_by_key(
        file_windows, ["first_check", "last_check"], latest_first
    ).selectExpr(
        "explode(sequence(first_check, last_check, INTERVAL 1 HOUR)) AS checked_at",
        "newest_file",
        "newest_at",
    )
    first_hour = -(-int(start.timestamp()) // 3600)
    last_hour = int(end.timestamp()) // 3600
    checks = files.sparkSession.range(first_hour, last_hour + 1).select(
        *aliased_columns(checked_at="timestamp_seconds(id * 3600)")
    )
    checks_with_age = checks.join(
        deduplicate_by_key(visible_files, ["checked_at"], latest_first),
        "checked_at",
        "left",
    ).withColumn("age_hours", hours_between("newest_at", "checked_at"))
    status_sql = f"IF(age_hours IS NULL, 'missing', IF(age_hours > {max_hours}, 'stale', 'fresh'))"
    return checks_with_age.select("*", *aliased_columns(status=status_sql))


def get_freshness_dates(
    runs: DataFrame, max_hours: int = MAX_STALENESS_HOURS
) -> list[date]:
    """Return the UTC dates whose readings can affect the result of ``fresh_runs``."""
    lookback_dates = F.explode(
        F.expr(f"sequence(date(run_at - INTERVAL {max_hours} HOURS), date(run_at))")
    )
    return sorted(day for (day,) in runs.select(lookback_dates).distinct().collect())


def fresh_runs(
    runs: DataFrame, hourly: DataFrame, max_hours: int = MAX_STALENESS_HOURS
) -> DataFrame:
    """Return each distinct ``run_at`` in ``runs`` that has a reading within the preceding ``max_hours``."""
    lookback_start = f"run_at - INTERVAL {max_hours} HOURS"
    recent_readings = hourly.filter(
        F.col("recorded_at") >= scalar(runs, f"min({lookback_start})")
    )
    feed_hours = recent_readings.groupBy(
        *aliased_columns(feed_hour="date_trunc('hour', recorded_at)")
    ).agg(*aliased_columns(first_at="min(recorded_at)", last_at="max(recorded_at)"))
    run_hours = runs.selectExpr(
        "run_at",
        f"explode(sequence(date_trunc('hour', {lookback_start}), run_at, INTERVAL 1 HOUR)) AS hour",
    )
    overlap_condition = F.expr(
        f"hour = feed_hour AND last_at >= {lookback_start} AND first_at <= run_at"
    )
    return (
        run_hours.join(feed_hours, overlap_condition, "left_semi")
        .select("run_at")
        .distinct()
    )


def collection_gaps(
    activity: DataFrame, hours: float = MAX_STALENESS_HOURS
) -> DataFrame:
    """Find outages of the hourly collector, per game and for the feed as a whole."""
    hourly = activity.filter("data_resolution = 'hourly'")
    feed_hours = hourly.select(
        *aliased_columns(
            steam_app_id="CAST(NULL AS BIGINT)",
            recorded_at="date_trunc('hour', recorded_at)",
        )
    )
    series = hourly.select(GAME_ID_COL, "recorded_at").unionByName(feed_hours)
    is_longest_sql = f"row_number() OVER (PARTITION BY {GAME_ID_COL} ORDER BY gap_hours DESC, gap_start) = 1"
    return find_long_gaps(series, [GAME_ID_COL], "recorded_at", hours).select(
        *aliased_columns(gap_scope=f"IF({GAME_ID_COL} IS NULL, 'feed', 'game')"),
        "*",
        *aliased_columns(is_longest=is_longest_sql),
    )
