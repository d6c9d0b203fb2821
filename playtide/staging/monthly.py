"""Staging for monthly player metrics, which arrive as strings from the scrape and the static archive."""

import logging

from pyspark.sql import DataFrame

from playtide.domain import ARCHIVE, GAME_ID_COL, SCRAPE
from playtide.functions.columns import with_pushdown_barrier, aliased_columns
from playtide.functions.parsing import finite_number, long_month, short_month
from playtide.operators.dedup import deduplicate_by_key

logger = logging.getLogger(__name__)

MONTH_KEY = (GAME_ID_COL, "activity_month")
METRIC_COLUMNS = ("avg_players", "peak_players", "gain", "gain_percent")
MONTH_ORDER = tuple(f"{column} DESC" for column in ("fetched_at_utc", *METRIC_COLUMNS))


def filter_scraped_months(monthly: DataFrame) -> DataFrame:
    """Return raw scrape rows, excluding the rolling "Last 30 Days" row, which is not a calendar month."""
    return monthly.filter(
        f"source = '{SCRAPE}' AND {GAME_ID_COL} IS NOT NULL AND month_label != 'Last 30 Days'"
    )


def scraped_figures(monthly: DataFrame) -> DataFrame:
    """Parse all scraped rows into typed columns. Rows with unparseable labels are kept with a null month."""
    return filter_scraped_months(monthly).select(
        GAME_ID_COL,
        with_pushdown_barrier(long_month("month_label")).alias("activity_month"),
        "month_label",
        *aliased_columns(
            avg_players=finite_number("avg_players"),
            gain=finite_number("gain"),
            gain_percent=finite_number("replace(gain_pct, '%', '')"),
            peak_players=finite_number("peak_players"),
        ),
        "fetched_at_utc",
    )


def stage_monthly_scrape(figures: DataFrame) -> DataFrame:
    """Keep the latest ``scraped_figures`` row per game and month, since each scrape repeats all months."""
    return deduplicate_by_key(figures, MONTH_KEY, [*MONTH_ORDER, "month_label"])


def stage_monthly_archive(monthly: DataFrame) -> DataFrame:
    """Parse archive rows into typed columns. Duplicates are kept so the data tests can detect them."""
    return _filter_archived_months(monthly).select(
        GAME_ID_COL,
        *aliased_columns(
            activity_month=with_pushdown_barrier(short_month("month_label")),
            avg_players=finite_number("avg_players"),
            peak_players=finite_number("peak_players"),
            gain=finite_number("gain"),
            gain_percent=finite_number("gain_pct"),
            is_first_tracked_month="gain = '-'",
        ),
    )


def month_keys(scrape: DataFrame, archive: DataFrame) -> DataFrame:
    """Count rows per game and month across both sources as ``copies``, including null months."""
    combined_df = scrape.select(*MONTH_KEY).union(archive.select(*MONTH_KEY))
    return combined_df.groupBy(*MONTH_KEY).agg(*aliased_columns(copies="count(*)"))


def unreadable_month_labels(monthly: DataFrame) -> DataFrame:
    """Count unparseable month labels per source and game. These rows are excluded from the fact table."""
    unparseable_df = filter_scraped_months(monthly).filter(
        long_month("month_label").isNull()
    )
    unparseable_df = unparseable_df.union(
        _filter_archived_months(monthly).filter(short_month("month_label").isNull())
    )
    return unparseable_df.groupBy("source", GAME_ID_COL, "month_label").agg(
        *aliased_columns(row_count="count(*)")
    )


def warn_unparseable_months(unreadable: DataFrame, source: str) -> None:
    """Log a warning with the row count and an example if ``source`` has any ``unreadable_month_labels``."""
    labels_df = unreadable.filter(f"source = '{source}'")
    row_count, example_label = labels_df.selectExpr(
        "sum(row_count)", "min(month_label)"
    ).first()
    if row_count:
        logger.warning(
            "%d row(s) from %s have an unreadable month, such as %r",
            row_count,
            source,
            example_label,
        )


def monthly_source_reconciliation(scrape: DataFrame, archive: DataFrame) -> DataFrame:
    """Compare each game's month coverage and average player counts between the scrape and the archive."""
    combined_df = scrape.selectExpr(
        *MONTH_KEY, "avg_players", "true AS is_scrape"
    ).unionByName(archive.selectExpr(*MONTH_KEY, "avg_players", "false AS is_scrape"))
    comparison_df = (
        combined_df.filter("activity_month IS NOT NULL")
        .groupBy(*MONTH_KEY)
        .agg(
            *aliased_columns(
                in_scrape="bool_or(is_scrape)",
                in_archive="bool_or(NOT is_scrape)",
                difference="""abs(max(avg_players) FILTER (WHERE is_scrape)
                                  - max(avg_players) FILTER (WHERE NOT is_scrape))""",
            )
        )
    )
    return comparison_df.groupBy(GAME_ID_COL).agg(
        *aliased_columns(
            scrape_only_months="count_if(NOT in_archive)",
            archive_only_months="count_if(NOT in_scrape)",
            shared_months="count_if(in_scrape AND in_archive)",
            compared_months="count(difference)",
            differing_months="count_if(difference > 0)",
            max_abs_difference="max(difference)",
        )
    )


def _filter_archived_months(monthly: DataFrame) -> DataFrame:
    return monthly.filter(f"source = '{ARCHIVE}' AND {GAME_ID_COL} IS NOT NULL")
