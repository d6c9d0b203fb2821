"""Staging for player reviews, lifetime review totals and critic reviews."""

from pyspark.sql import DataFrame

from playtide.domain import GAME_ID_COL
from playtide.functions.columns import aliased_columns
from playtide.functions.numbers import rounded_ratio
from playtide.functions.parsing import finite_number, iso_instant
from playtide.operators.dedup import deduplicate_by_key

# Inclusive bounds of the years 1 to 9999, in epoch seconds.
EPOCH_RANGE = (-62_135_596_800, 253_402_300_799)

REVIEW_DEDUP_ORDER = (
    "fetched_at DESC",
    "timestamp_updated DESC",
    "playtime_forever DESC",
    "votes_up DESC",
    "weighted_vote_score DESC",
    "source_file DESC",
    "review_no",
)


def stage_reviews(fetches: DataFrame) -> DataFrame:
    """Return the latest version of each player review. Many are duplicated across pages and fetches."""
    reviews_df = (
        _explode_reviews(fetches, GAME_ID_COL, "fetched_at")
        .filter("recommendationid IS NOT NULL")
        .withColumn("weighted_vote_score", finite_number("weighted_vote_score"))
    )
    return deduplicate_by_key(
        reviews_df, [GAME_ID_COL, "recommendationid"], REVIEW_DEDUP_ORDER
    ).select(
        GAME_ID_COL,
        *aliased_columns(
            recommendation_id="recommendationid",
            review_created_at=_epoch_to_timestamp_sql("timestamp_created"),
            review_updated_at=_epoch_to_timestamp_sql("timestamp_updated"),
        ),
        "voted_up",
        "votes_up",
        *aliased_columns(weighted_vote_score="CAST(weighted_vote_score AS FLOAT)"),
        "steam_purchase",
        "received_for_free",
        "written_during_early_access",
        *aliased_columns(
            playtime_at_review_minutes="playtime_at_review",
            playtime_forever_minutes="playtime_forever",
        ),
    )


def review_keys(fetches: DataFrame) -> DataFrame:
    """Return the game and review ids of ``stage_reviews`` without reading other fields or ranking versions."""
    keys_df = fetches.selectExpr(
        GAME_ID_COL, "explode(reviews.recommendationid) AS recommendation_id"
    )
    return keys_df.filter("recommendation_id IS NOT NULL").distinct()


def stage_review_summary(fetches: DataFrame) -> DataFrame:
    """Return each game's lifetime review totals from its latest fetch, even if that fetch has no totals."""
    summaries_df = fetches.select(
        GAME_ID_COL, "fetched_at", "source_file", "query_summary.*"
    )
    latest_df = deduplicate_by_key(
        summaries_df, [GAME_ID_COL], ["fetched_at DESC", "source_file DESC"]
    )
    positivity_pct = rounded_ratio("100L * total_positive", "total_reviews", places=2)
    return latest_df.drop("source_file").withColumn("positivity_pct", positivity_pct)


def stage_critic_reviews(fetches: DataFrame) -> DataFrame:
    """Return the latest version of each critic review, if that version is in English and has a score."""
    reviews_df = _explode_reviews(
        fetches, GAME_ID_COL, "opencritic_id", "fetched_at_utc"
    )
    latest_df = deduplicate_by_key(
        reviews_df.filter("review_id IS NOT NULL"),
        ["review_id"],
        ["fetched_at_utc DESC", "source_file DESC", "review_no"],
    )
    return latest_df.filter("language = 'en-us' AND np_score IS NOT NULL").select(
        "review_id",
        GAME_ID_COL,
        "opencritic_id",
        *aliased_columns(
            oc_game_id="game.id",
            outlet_id="outlet.id",
            outlet_name="outlet.name",
            platform_name="get(platforms, 0).name",
            np_score="np_score",
            raw_score="score",
            score_base="score_format.base",
            median_at_review="median_at_review",
            published_at=iso_instant("published_date"),
        ),
        "fetched_at_utc",
    )


def _explode_reviews(fetches: DataFrame, *passthrough_cols: str) -> DataFrame:
    exploded_df = fetches.selectExpr(
        *passthrough_cols, "source_file", "posexplode(reviews) AS (review_no, item)"
    )
    return exploded_df.select(*passthrough_cols, "source_file", "review_no", "item.*")


def _epoch_to_timestamp_sql(seconds_col: str) -> str:
    min_epoch, max_epoch = EPOCH_RANGE
    return f"IF({seconds_col} BETWEEN {min_epoch} AND {max_epoch}, timestamp_seconds({seconds_col}), NULL)"
