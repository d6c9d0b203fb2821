"""The game dimension and the narrower projections of it that most models use.

A game is in scope if it is tracked (active or not) and the store has returned its details at least once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtide.domain import GAME_ID_COL
from playtide.functions.columns import aliased_columns
from playtide.functions.keys import surrogate_key
from playtide.functions.parsing import store_date
from playtide.operators.joins import skew_safe_join


def game_scope(tracked: DataFrame, detail_fetches: DataFrame) -> DataFrame:
    """Return the ID and surrogate key of in-scope games, without parsing or shuffling detail payloads."""
    ids_with_details = (
        detail_fetches.filter("data IS NOT NULL").select(GAME_ID_COL).distinct()
    )
    in_scope = tracked.join(ids_with_details, GAME_ID_COL, "left_semi")
    return in_scope.select(GAME_ID_COL, surrogate_key(GAME_ID_COL).alias("game_key"))


def game_keys(games: DataFrame) -> DataFrame:
    """Select only the game ID and surrogate key."""
    return games.select(GAME_ID_COL, "game_key")


def with_game_key(
    df: DataFrame, games: DataFrame, spread_by: str | None = None
) -> DataFrame:
    """Filter ``df`` to in-scope games and add ``game_key``.

    If the number of rows per game is unbounded, rather than one per day or month, ``spread_by`` must
    name a column that distinguishes them, so that skewed keys can be split across partitions.
    """
    keys = game_keys(games)
    return (
        skew_safe_join(df, keys, GAME_ID_COL, spread_by)
        if spread_by
        else df.join(keys, GAME_ID_COL)
    )


def described_games(tracked: DataFrame, details: DataFrame) -> DataFrame:
    """Return in-scope games with their store details, release date and release context."""
    release_contexts = tracked.select(
        GAME_ID_COL,
        "steam_release_context",
        *aliased_columns(steam_release_context_note="context_note"),
    )
    return details.join(release_contexts, GAME_ID_COL).select(
        "*",
        *aliased_columns(
            game_key=surrogate_key(GAME_ID_COL),
            release_date=store_date("release_date_raw"),
        ),
    )


def named_games(described: DataFrame, app_list: DataFrame) -> DataFrame:
    """Fill null game names in ``described`` from the app list."""
    app_names = app_list.groupBy(GAME_ID_COL).agg(
        *aliased_columns(app_name="min(app_name)")
    )
    joined = described.join(app_names, GAME_ID_COL, "left")
    return joined.withColumn("name", F.coalesce("name", "app_name")).drop("app_name")


def dim_game(games: DataFrame, review_summary: DataFrame) -> DataFrame:
    """Build one row per in-scope game by joining the output of ``named_games`` to review totals."""
    return games.join(review_summary, GAME_ID_COL, "left").select(
        GAME_ID_COL,
        "game_key",
        "name",
        "app_type",
        "is_free",
        "short_description",
        "header_image_url",
        "release_date",
        "release_date_raw",
        "coming_soon",
        "metacritic_score",
        "platform_windows",
        "platform_mac",
        "platform_linux",
        "total_recommendations",
        "developers",
        "publishers",
        "steam_genres",
        *aliased_columns(
            details_fetched_at="fetched_at_utc",
            review_total_positive="total_positive",
            review_total_negative="total_negative",
            review_total_count="total_reviews",
        ),
        "review_score",
        "review_score_desc",
        *aliased_columns(review_positivity_pct="positivity_pct"),
        "steam_release_context",
        "steam_release_context_note",
    )
