"""Collector for player reviews from the store's paginated API."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtide.domain import GAME_ID_COL, REVIEW_LOG
from playtide.functions.columns import PRECEDING_ROWS_FRAME, aliased_columns, over
from playtide.ingest import answers
from playtide.session import materialize
from playtide.sources.landing import REVIEW_FETCHES, LandingZone
from playtide.sources.schemas import PLAYTIME_FIELDS, REVIEW_FIELDS

SOURCE = "reviews"
REVIEW_PAGE_SCHEMA = f"""STRUCT<
    success STRING, query_summary VARIANT, cursor STRING,
    reviews ARRAY<STRUCT<{REVIEW_FIELDS}, author STRUCT<{PLAYTIME_FIELDS}>>>>"""

# Maximum number of a game's most recent reviews to sample per run.
REVIEWS_PER_RUN = 1000

# Pagination cursor that requests the first page.
FIRST_CURSOR = "*"

PAGE_ORDER_WINDOW = over(answers.RUN_GAME_KEYS, ["page_no"])
PRECEDING_PAGES_WINDOW = over(answers.RUN_GAME_KEYS, ["page_no"], PRECEDING_ROWS_FRAME)


def assemble_review_pages(
    responses: DataFrame, games: DataFrame, cap: int = REVIEWS_PER_RUN
) -> DataFrame:
    """Return outcomes with the first ``cap`` ``reviews`` and the first non-empty ``query_summary``.

    A throttled request looks like a successful but empty page, so an empty first page is an error.
    """
    page_error = f"""CASE WHEN NOT is_readable THEN {answers.failure_reason_sql()}
                       WHEN place = 1 AND (size = 0 OR NOT success <=> '1')
                           THEN 'the first page holds no reviews' END"""
    capped_page = f"struct(page_no, slice(reviews, 1, CAST({cap} - size_before AS INT)) AS reviews)"
    samples = (
        _select_sample_pages(responses, games, cap)
        .groupBy(*answers.RUN_GAME_KEYS)
        .agg(
            *aliased_columns(
                error_message=f"max({page_error})",
                http_status="max_by(http_status, page_no)",
                fetched_at="max(fetched_at)",
                pages_read="count(*)",
                summary="min_by(summary, page_no) FILTER (WHERE summary LIKE '{\"%')",
                reviews=f"flatten(sort_array(collect_list({capped_page}) FILTER (WHERE size > 0)).reviews)",
            )
        )
    )
    payload = {
        "pages_read": "pages_read",
        "query_summary": "parse_json(summary)",
        "reviews": "reviews",
    }
    return samples.select(
        *answers.RUN_GAME_KEYS,
        *aliased_columns(status="IF(error_message IS NULL, 'success', 'error')"),
        "http_status",
        *aliased_columns(
            rows_affected="IF(error_message IS NULL, array_size(reviews), 0)"
        ),
        "error_message",
        "fetched_at",
        *aliased_columns(
            **{
                name: f"IF(error_message IS NULL, {sql}, NULL)"
                for name, sql in payload.items()
            }
        ),
    )


def _select_sample_pages(responses: DataFrame, games: DataFrame, cap: int) -> DataFrame:
    """Select pages up to and including the first that is empty, repeats its cursor or reaches ``cap``.

    Every earlier page adds at least one review, so only the first ``cap`` pages can be needed.
    Dropping the rest before the shuffle leaves the result unchanged and bounds the data shuffled
    for a game with millions of pages.
    """
    candidate_pages = (
        answers.get_latest_responses(responses, SOURCE, paged=True)
        .selectExpr("*", f"row_number() {PAGE_ORDER_WINDOW} AS place")
        .filter(f"place <= {cap}")
        .join(games.select(GAME_ID_COL), GAME_ID_COL)
    )
    flattened = F.transform(
        "page.reviews",
        lambda review: review.withField(
            "playtime_at_review", review.author.playtime_at_review
        )
        .withField("playtime_forever", review.author.playtime_forever)
        .dropFields("author"),
    )
    pages = candidate_pages.withColumn(
        "page", answers.parse_json_body(REVIEW_PAGE_SCHEMA)
    ).select(
        *candidate_pages.drop("body").columns,
        "page.success",
        "page.cursor",
        *aliased_columns(
            is_readable="page IS NOT NULL",
            summary="to_json(page.query_summary)",
            size="coalesce(array_size(page.reviews), 0)",
            reviews=flattened,
        ),
    )
    previous_cursor = f"lag(cursor, 1, '{FIRST_CURSOR}') {PAGE_ORDER_WINDOW}"
    return (
        pages.select(
            "*", *aliased_columns(is_last=f"size = 0 OR cursor <=> {previous_cursor}")
        )
        .select(
            "*",
            *aliased_columns(
                size_before=f"coalesce(sum(size) {PRECEDING_PAGES_WINDOW}, 0)",
                ends_before=f"count_if(is_last) {PRECEDING_PAGES_WINDOW}",
            ),
        )
        .filter(f"ends_before = 0 AND size_before < {cap}")
    )


def ingest_reviews(
    responses: DataFrame, games: DataFrame, zone: LandingZone
) -> DataFrame:
    """Write one landing record per run and game whose pages all parsed successfully."""
    outcomes = materialize(assemble_review_pages(responses, games))
    landing_records = outcomes.filter("status = 'success'").select(
        *answers.RUN_GAME_KEYS, "fetched_at", "query_summary", "reviews"
    )
    zone.append(REVIEW_FETCHES, landing_records)
    answers.append_ingestion_log(zone, REVIEW_LOG, outcomes)
    return outcomes


def summarize_review_samples(outcomes: DataFrame) -> DataFrame:
    """Return the sampled, distinct and lifetime review counts and total playtime per run and game."""
    return outcomes.select(
        *answers.RUN_GAME_KEYS,
        "status",
        "pages_read",
        *aliased_columns(
            review_count="CAST(array_size(reviews) AS BIGINT)",
            distinct_reviews="""CAST(
                array_size(array_compact(array_distinct(reviews.recommendationid))) AS BIGINT)""",
            playtime_sum="aggregate(reviews.playtime_at_review, 0L, (sum, t) -> sum + nvl(t, 0))",
            total_reviews="try_variant_get(query_summary, '$.total_reviews', 'BIGINT')",
        ),
    )
