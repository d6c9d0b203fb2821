"""Update daily activity incrementally, one batch at a time, without rescanning the full history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtide.domain import GAME_ID_COL
from playtide.functions.clock import utc_day
from playtide.marts.activity import DAILY_AGGREGATES, activity_daily
from playtide.marts.games import with_game_key
from playtide.operators.joins import split_by_keys
from playtide.session import materialize
from playtide.sources.tables import VERSION, KeyedTable
from playtide.staging.readings import READING_KEY, deduplicate_readings

DATE_COL = "activity_date"


class BatchOrderError(ValueError):
    """Raised when a batch is applied before its predecessor."""


class _DeduplicatedReadings(KeyedTable):
    """Keyed table of readings, packed by hour for the deduplication shuffle.

    Duplicates that tie are identical, so the batch they came from does not matter.
    """

    def winners(self, df: DataFrame) -> DataFrame:
        deduplicated_df = deduplicate_readings(
            df.drop(DATE_COL, VERSION), in_ranges=True
        )
        return deduplicated_df.withColumn(VERSION, F.lit(0).cast("long")).select(
            df.columns
        )


class ActivityStore:
    """Stores deduplicated readings for all games and daily aggregates for in-scope games under ``root``.

    Each batch writes its own readings and one row per affected game-day, and reads only the affected dates.
    """

    def __init__(self, spark: SparkSession, root: str):
        keys = [DATE_COL, *READING_KEY]
        self.readings = _DeduplicatedReadings(
            spark, f"{root}/readings", keys, day_key=DATE_COL, arrives_by=GAME_ID_COL
        )
        # Store all resolutions of a game-day in one row, since one can supersede all readings of the other.
        self.game_days = KeyedTable(
            spark, f"{root}/game_days", [DATE_COL, GAME_ID_COL], day_key=DATE_COL
        )

    def last_batch(self) -> int:
        """Return the number of the last fully applied batch, or 0 if there is none."""
        return self.game_days.manifest().get("last_batch", 0)

    def daily(self) -> DataFrame:
        """Return one row per game, day and resolution, with the last batch that updated the game-day."""
        return self.game_days.read().select(
            GAME_ID_COL, DATE_COL, F.inline("resolutions"), "last_batch"
        )

    def apply(self, batch_no: int, counts_df: DataFrame, games: DataFrame) -> None:
        """Upsert a batch of ``hourly_counts`` or ``backfill_counts`` and recompute its days for ``games``.

        Batches are numbered from 1. This is idempotent: a completed batch is skipped, and one that
        failed between the two table writes is safe to retry, so after a failure the caller can
        replay from any earlier batch.
        """
        expected_batch_no = self.last_batch() + 1
        if batch_no < expected_batch_no:
            return
        if batch_no > expected_batch_no:
            raise BatchOrderError(
                f"Batch {batch_no} cannot be applied before batch {expected_batch_no}"
            )

        batch_df = counts_df.withColumn(DATE_COL, utc_day("recorded_at"))
        self.readings.merge(batch_df)
        affected_keys_df = materialize(
            batch_df.select(DATE_COL, GAME_ID_COL).distinct()
        )
        affected_days = [
            day for (day,) in affected_keys_df.select(DATE_COL).distinct().collect()
        ]
        # Prefilter the readings without shuffling them; only the aggregates are joined to the exact keys.
        readings_df, _ = split_by_keys(
            self.readings.read(affected_days),
            affected_keys_df,
            [[DATE_COL, GAME_ID_COL], [GAME_ID_COL]],
        )
        daily_df = activity_daily(readings_df).join(
            affected_keys_df, [DATE_COL, GAME_ID_COL], "left_semi"
        )
        resolution_struct = F.struct(
            "data_resolution", *DAILY_AGGREGATES, "is_complete_day"
        )
        updates_df = (
            with_game_key(daily_df, games)
            .groupBy(DATE_COL, GAME_ID_COL)
            .agg(
                F.collect_list(resolution_struct).alias("resolutions"),
                F.lit(batch_no).alias("last_batch"),
            )
        )
        self.game_days.merge(updates_df, last_batch=batch_no)
