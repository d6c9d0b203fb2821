"""Scraper for monthly player statistics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtide.domain import GAME_ID_COL, MONTHLY_LOG, SCRAPE
from playtide.functions.columns import aliased_columns
from playtide.functions.markup import (
    extract_element_texts,
    elements,
    strip_hidden_content,
)
from playtide.ingest import answers
from playtide.session import materialize
from playtide.sources.landing import MONTHLY_PAGES, MONTHLY_PLAYERS, LandingZone

SOURCE = "monthly_page"

# Expected table headers, in page order, mapped to their output column names.
HEADER_TO_COLUMN = {
    "Month": "month_label",
    "Avg. Players": "avg_players",
    "Gain": "gain",
    "% Gain": "gain_pct",
    "Peak Players": "peak_players",
}


def extract_monthly_tables(responses: DataFrame, games: DataFrame) -> DataFrame:
    """Return outcomes with the raw page in ``html`` and its table cell text in ``cell_rows``.

    A page must contain exactly one table with exactly the expected headers. If the layout has
    changed, the page is rejected rather than parsed on a best-effort basis.
    """
    pages = (
        answers.get_latest_responses(responses, SOURCE)
        .join(games.select(GAME_ID_COL), GAME_ID_COL)
        .selectExpr("*", "IF(http_status = 200, body, NULL) AS html")
        .withColumn("tables", elements(strip_hidden_content("html"), "table"))
        .withColumn("headers", extract_element_texts("get(tables, 0)", "th"))
    )
    is_valid = f"array_size(tables) = 1 AND headers = array{tuple(HEADER_TO_COLUMN)}"
    layout_error = """IF(array_size(tables) = 1,
                 'unexpected headers: ' || array_join(headers, ', '),
                 'expected one table, found ' || coalesce(array_size(tables), 0))"""
    validated = pages.select(
        "*",
        *aliased_columns(
            status=f"IF({is_valid}, 'success', IF(http_status = 404, 'not_found', 'failed'))"
        ),
    )
    rows = elements("IF(status = 'success', tables[0], '')", "tr")
    cell_rows = F.filter(
        F.transform(rows, lambda row: extract_element_texts(row, "td")),
        lambda cells: F.size(cells) > 0,
    )
    return validated.withColumn("cell_rows", cell_rows).select(
        *answers.RUN_GAME_KEYS,
        "status",
        "http_status",
        *aliased_columns(
            rows_affected="array_size(cell_rows)",
            error_message=f"IF(status = 'success', NULL, {answers.failure_reason_sql(layout_error)})",
            fetched_at_utc="fetched_at",
        ),
        "html",
        "cell_rows",
    )


def monthly_rows(outcomes: DataFrame) -> DataFrame:
    """Explode table rows, numbered from 1. A page with no rows yields one placeholder row numbered 0."""
    rows = outcomes.selectExpr("*", "posexplode_outer(cell_rows) AS (index, cells)")
    return rows.select(
        *answers.RUN_GAME_KEYS,
        *aliased_columns(row_no="coalesce(index + 1, 0)"),
        "status",
        *aliased_columns(
            **{
                name: f"get(cells, {i})"
                for i, name in enumerate(HEADER_TO_COLUMN.values())
            }
        ),
        "fetched_at_utc",
    )


def ingest_monthly_pages(
    responses: DataFrame, games: DataFrame, zone: LandingZone
) -> DataFrame:
    """Write the rows of valid pages, plus the raw HTML of every fetched page so it can be reparsed."""
    outcomes = materialize(extract_monthly_tables(responses, games))
    pages = outcomes.filter("http_status = 200").select(
        *answers.RUN_GAME_KEYS, "fetched_at_utc", "html"
    )
    zone.append(MONTHLY_PAGES, pages)
    rows = monthly_rows(outcomes).filter("row_no > 0").drop("status")
    zone.append(MONTHLY_PLAYERS, rows.withColumn("source", F.lit(SCRAPE)))
    answers.append_ingestion_log(zone, MONTHLY_LOG, outcomes)
    return outcomes
