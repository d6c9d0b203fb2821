"""Player and critic review fact tables for in-scope games."""

from pyspark.sql import DataFrame

from playtide.domain import GAME_ID_COL
from playtide.functions.keys import surrogate_key
from playtide.marts.games import with_game_key


def fact_reviews(reviews: DataFrame, games: DataFrame) -> DataFrame:
    """Build the player review fact table, with one row per game and review."""
    key_cols = (GAME_ID_COL, "recommendation_id")
    return with_game_key(reviews, games, "recommendation_id").select(
        *key_cols,
        surrogate_key(*key_cols).alias("review_key"),
        "game_key",
        *reviews.drop(*key_cols).columns,
    )


def fact_critic_review(reviews: DataFrame, games: DataFrame) -> DataFrame:
    """Build the critic review fact table, with one row per scored English-language review."""
    return with_game_key(reviews, games, "review_id").select(
        "review_id",
        surrogate_key("review_id", GAME_ID_COL).alias("critic_review_key"),
        "game_key",
        *reviews.drop("review_id").columns,
    )
