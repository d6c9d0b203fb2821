"""Staging for manually maintained data: tracked games, external source ids and release contexts."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtide.domain import (
    GAME_ID_COL,
    MANUAL_MATCH_STATUSES,
    OVERRIDE_SOURCES,
    OVERRIDE_STATUSES,
)
from playtide.functions.columns import aliased_columns
from playtide.functions.parsing import strip_whitespace
from playtide.operators.dedup import deduplicate_by_key, merge_by_priority

# Flag values that enable collection for a game. A null or empty flag also counts as active.
ACTIVE_FLAGS = ("true", "1", "yes")

# Game ids to select; ``None`` selects all active games.
GameIds = Collection[int] | None


class InactiveGameError(ValueError):
    """Raised when a requested game is untracked or inactive."""


def stage_tracked_games(tracked: DataFrame) -> DataFrame:
    """Return one row per tracked game, with a boolean active flag and its invalid override count."""
    active_flag = F.coalesce("is_active", F.lit(""))
    validation_errors = F.array_compact(_validate_overrides(F.col("overrides")))
    return tracked.select(
        GAME_ID_COL,
        "game_name",
        (
            (active_flag == "")
            | F.lower(strip_whitespace(active_flag)).isin(*ACTIVE_FLAGS)
        ).alias("is_active"),
        "steam_release_context",
        *aliased_columns(
            override_count="coalesce(array_size(overrides), 0)",
            bad_overrides=F.coalesce(F.array_size(validation_errors), F.lit(0)),
        ),
    )


def stage_overrides(tracked: DataFrame) -> DataFrame:
    """Return one row per manual id override, as entered, with its first validation error in ``problem``."""
    exploded_df = tracked.withColumn(
        "problems", _validate_overrides(F.col("overrides"))
    ).selectExpr(
        GAME_ID_COL, "posexplode(arrays_zip(overrides, problems)) AS (entry_no, entry)"
    )
    return exploded_df.selectExpr(
        GAME_ID_COL, "entry_no", "entry.overrides.*", "entry.problems AS problem"
    )


def stage_release_contexts(tracked: DataFrame) -> DataFrame:
    """Return the games whose Steam release was not their first release."""
    return tracked.filter("steam_release_context IS NOT NULL").select(
        GAME_ID_COL, "steam_release_context", "context_note"
    )


def _validate_overrides(overrides: Column) -> Column:
    def validate_entry(entry: Column, index: Column) -> Column:
        source, status = (
            F.coalesce(entry[field], F.lit("")) for field in ("source", "status")
        )
        is_missing_id = F.coalesce(entry["source_game_id"], F.lit("")) == ""
        return (
            F.when(~source.isin(*OVERRIDE_SOURCES), "unknown_source")
            .when(~status.isin(*OVERRIDE_STATUSES), "unknown_status")
            .when(
                status.isin(*MANUAL_MATCH_STATUSES) & is_missing_id, "match_without_id"
            )
            .when(
                F.array_position(overrides["source"], source) <= index,
                "repeated_source",
            )
        )

    return F.transform(overrides, validate_entry)


def active_games(games: DataFrame, requested: GameIds = None) -> DataFrame:
    """Return all active games, or only the ``requested`` games, which must all be active."""
    active_df = games.filter("is_active").select(GAME_ID_COL, "game_name")
    if not requested:
        return active_df
    selected_df = active_df.filter(F.col(GAME_ID_COL).isin(*requested))
    invalid_ids = set(requested) - {
        row[GAME_ID_COL] for row in selected_df.select(GAME_ID_COL).distinct().collect()
    }
    if invalid_ids:
        raise InactiveGameError(
            f"These games are not tracked or not active: {sorted(invalid_ids)}"
        )
    return selected_df


def get_latest_overrides(overrides: DataFrame, source: str) -> DataFrame:
    """Return each game's latest override for ``source``, ignoring case and padding in the source column."""
    source_overrides_df = overrides.filter(F.lower(F.trim("source")) == source)
    return deduplicate_by_key(
        source_overrides_df, [GAME_ID_COL], ["entry_no DESC"]
    ).select(
        GAME_ID_COL,
        *aliased_columns(
            override_status="status", override_id="nullif(source_game_id, '')"
        ),
    )


def source_id_mapping(overrides: DataFrame, resolutions: DataFrame) -> DataFrame:
    """Return each game's current id per source, preferring an override to the latest non-error lookup."""
    manual_ids_df = overrides.filter("source IS NOT NULL").select(
        GAME_ID_COL,
        *aliased_columns(
            source="lower(source)",
            source_game_id="nullif(source_game_id, '')",
            status="status",
            is_manual_override="true",
            resolved_at="CAST(NULL AS TIMESTAMP)",
        ),
        "entry_no",
    )
    resolved_ids_df = resolutions.filter("status != 'error'").select(
        GAME_ID_COL,
        "status",
        *aliased_columns(
            source="'itad'",
            source_game_id="itad_game_id",
            is_manual_override="false",
            resolved_at="run_at",
            entry_no="0",
        ),
    )
    dedup_order = ["resolved_at DESC", "entry_no DESC"]
    return merge_by_priority(
        [manual_ids_df, resolved_ids_df], [GAME_ID_COL, "source"], dedup_order
    ).drop("entry_no")
