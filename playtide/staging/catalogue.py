"""Staging for the store catalogue and each game's app details."""

from pyspark.sql import DataFrame

from playtide.domain import GAME_ID_COL
from playtide.functions.columns import aliased_columns
from playtide.functions.parsing import parse_complete_json
from playtide.operators.dedup import deduplicate_by_key

# The two numeric fields are strings because the store returns them as numbers, quoted numbers or text.
DESCRIPTION_SCHEMA = """STRUCT<
    name STRING, type STRING, is_free BOOLEAN, short_description STRING, header_image STRING,
    release_date STRUCT<date STRING, coming_soon BOOLEAN>, metacritic STRUCT<score STRING>,
    platforms STRUCT<windows BOOLEAN, mac BOOLEAN, linux BOOLEAN>,
    recommendations STRUCT<total STRING>, developers ARRAY<STRING>, publishers ARRAY<STRING>,
    genres ARRAY<STRUCT<description STRING>>>"""


def stage_app_list(app_list: DataFrame) -> DataFrame:
    """Return catalogue entries with an ID and a name. Duplicates are kept for data quality tests to detect."""
    return app_list.filter("appid IS NOT NULL AND trim(name) != ''").select(
        *aliased_columns(steam_app_id="appid", app_name="name")
    )


def stage_app_details(fetches: DataFrame) -> DataFrame:
    """Parse each game's latest app details into typed columns. Older payloads are never parsed."""
    latest_df = deduplicate_by_key(
        fetches.filter("data IS NOT NULL"),
        [GAME_ID_COL],
        ["fetched_at_utc DESC", "source_file DESC"],
    )
    return latest_df.withColumn(
        "app", parse_complete_json("data", DESCRIPTION_SCHEMA)
    ).select(
        GAME_ID_COL,
        *aliased_columns(
            name="app.name",
            app_type="app.type",
            is_free="app.is_free",
            short_description="app.short_description",
            header_image_url="app.header_image",
            release_date_raw="app.release_date.date",
            coming_soon="app.release_date.coming_soon",
            metacritic_score="try_cast(app.metacritic.score AS INT)",
            platform_windows="app.platforms.windows",
            platform_mac="app.platforms.mac",
            platform_linux="app.platforms.linux",
            total_recommendations="try_cast(app.recommendations.total AS INT)",
            developers=_array_join_sql("app.developers"),
            publishers=_array_join_sql("app.publishers"),
            steam_genres=_array_join_sql("app.genres.description"),
        ),
        "fetched_at_utc",
    )


def _array_join_sql(array_expr: str) -> str:
    return f"IF(array_max({array_expr}) IS NULL, NULL, array_join({array_expr}, ', '))"
