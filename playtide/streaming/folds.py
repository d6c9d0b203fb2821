"""Streaming jobs that converge to the same results as their batch equivalents.

Each call processes the files that arrived since the previous call, then stops and returns the table.
``target`` holds that table and the stream's checkpoint. Spark may replay a micro-batch after a
failure, so every merge here is idempotent.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtide.domain import GAME_ID_COL
from playtide.functions.clock import utc_day
from playtide.functions.columns import aliased_columns
from playtide.jobs.incremental import ActivityStore
from playtide.marts.activity import DAILY_AGGREGATES, with_completeness
from playtide.monitoring.ingestion import hourly_outcomes
from playtide.operators.frames import create_empty_df
from playtide.session import configure, materialize, session_settings
from playtide.sources.schemas import RAW_SCHEMAS
from playtide.sources.tables import KeyedTable
from playtide.staging.logs import stage_ingestion_log
from playtide.staging.prices import PRICE_KEY, PRICE_DEDUP_ORDER, extract_price_records
from playtide.staging.readings import READING_KEY, READING_DEDUP_ORDER, hourly_counts
from playtide.streaming.reconcile import merge_late_readings
from playtide.streaming.watermark import ManagedWatermark

logger = logging.getLogger(__name__)

STAGED_READINGS_SCHEMA = (
    f"{GAME_ID_COL} BIGINT, recorded_at TIMESTAMP, player_count BIGINT"
)
WATERMARK_DELAY_HOURS = 48


class DroppedRowsError(RuntimeError):
    """Raised when Spark drops rows behind a stream's watermark. The table then needs a batch rebuild."""


@dataclass(frozen=True)
class FileStreamSource:
    """A landing directory. ``files_per_batch`` limits reprocessing after a failure during a backlog."""

    folder: str
    format: str = "parquet"
    files_per_batch: int | None = 10_000

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """Stream all files under the directory. A malformed record fails the query and reports its file."""
        reader = configure(spark).readStream.format(self.format).schema(schema)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        # Raise maxFileAge: by default Spark skips files a week older than the newest, which copied files may be.
        return reader.load(
            self.folder, recursiveFileLookup=True, maxFileAge="36500d", mode="FAILFAST"
        )


def stream_latest_readings(
    spark: SparkSession, source: FileStreamSource, target: str
) -> DataFrame:
    """Upsert hourly readings by game and timestamp. The stream is stateless and has no lateness limit.

    ``dropDuplicates`` would keep the first reading to arrive rather than the corrected one, so
    deduplication happens in the table merge instead.
    """
    table = KeyedTable(
        spark,
        f"{target}/table",
        READING_KEY,
        READING_DEDUP_ORDER,
        arrives_by="recorded_at",
    )
    counts_df = hourly_counts(source.read(spark, RAW_SCHEMAS["hourly_readings"])).drop(
        "data_resolution"
    )
    return _upsert_stream(counts_df, target, table)


def stream_price_changes(
    spark: SparkSession, source: FileStreamSource, target: str
) -> DataFrame:
    """Upsert price changes, keeping the most recently fetched version regardless of arrival order."""
    table = KeyedTable(spark, f"{target}/table", PRICE_KEY, PRICE_DEDUP_ORDER)
    records_df = extract_price_records(source.read(spark, RAW_SCHEMAS["price_fetches"]))
    return _upsert_stream(records_df, target, table)


def stream_activity_daily(
    spark: SparkSession,
    source: FileStreamSource,
    target: str,
    delay_hours: int = WATERMARK_DELAY_HOURS,
    state_partitions: int | None = None,
) -> DataFrame:
    """Aggregate deduplicated hourly readings into daily statistics, including days that are still open.

    The watermark advances only after a call has processed all available files, so the result does not
    depend on file order or batch size. A daily window closes, and its state is evicted, once a reading
    ``delay_hours`` past its end has been processed. Readings for that day that arrive in a later call
    are excluded: they trigger a warning and are stored separately (see ``get_late_readings_table``).

    ``state_partitions`` is fixed by the first call and defaults to one per core.
    """
    table = KeyedTable(
        spark,
        f"{target}/table",
        [GAME_ID_COL, "activity_date"],
        arrives_by="activity_date",
    )
    watermark = ManagedWatermark(spark, f"{target}/watermark", delay_hours)
    output_cols = [*table.keys, *DAILY_AGGREGATES, "is_complete_day"]

    def process_batch(batch_df: DataFrame) -> None:
        updates_df = materialize(batch_df)
        is_late = F.col("late_at").isNotNull()
        max_event_micros, late_count = updates_df.agg(
            F.max(F.when(~is_late, F.col("newest"))), F.count("late_at")
        ).first()
        if late_count:
            logger.warning(
                "%d reading(s) came for closed days and were set aside under %s",
                late_count,
                target,
            )
            late_cols = aliased_columns(
                recorded_at="late_at", player_count="peak_players"
            )
            get_late_readings_table(spark, target).merge(
                updates_df.filter(is_late).select(GAME_ID_COL, *late_cols)
            )
        if max_event_micros is not None:
            max_event_micros = max(
                max_event_micros, table.manifest().get("newest", max_event_micros)
            )
            table.merge(
                updates_df.filter(~is_late).select(output_cols), newest=max_event_micros
            )

    num_partitions = state_partitions or spark.sparkContext.defaultParallelism
    daily_df = _aggregate_daily_updates(
        source.read(spark, STAGED_READINGS_SCHEMA), watermark
    )
    _run_available_now(daily_df, target, process_batch, num_partitions)
    if watermark.advance(table.manifest().get("newest")):
        _run_available_now(
            _aggregate_daily_updates(
                source.read(spark, STAGED_READINGS_SCHEMA), watermark
            ),
            target,
            process_batch,
            num_partitions,
        )
    is_closed = watermark.has_passed(F.expr("timestamp(activity_date + 1)"))
    return _read_or_empty(table, daily_df.select(output_cols)).withColumn(
        "is_closed", is_closed
    )


def get_late_readings_table(spark: SparkSession, target: str) -> KeyedTable:
    """Return the late readings table of ``stream_activity_daily``. It is created on the first late reading."""
    return KeyedTable(spark, f"{target}/late", READING_KEY)


def stream_late_readings(
    spark: SparkSession,
    source: FileStreamSource,
    target: str,
    delay_hours: int = WATERMARK_DELAY_HOURS,
) -> DataFrame:
    """Run ``stream_activity_daily`` and return all late readings it has stored so far."""
    stream_activity_daily(spark, source, target, delay_hours)
    return _read_late_readings(spark, target)


def stream_activity_reconciled(
    spark: SparkSession,
    source: FileStreamSource,
    target: str,
    delay_hours: int = WATERMARK_DELAY_HOURS,
) -> DataFrame:
    """Run ``stream_activity_daily`` and merge in its late readings, counting them in ``late_count``.

    The output matches the batch result no matter how late a reading arrives, even after an erroneous
    future timestamp has closed every daily window.
    """
    daily_df = stream_activity_daily(spark, source, target, delay_hours)
    return merge_late_readings(daily_df, _read_late_readings(spark, target))


def stream_activity_corrected(
    spark: SparkSession, source: FileStreamSource, target: str, games: DataFrame
) -> DataFrame:
    """Compute daily statistics for ``games`` from raw hourly collector files, which may contain duplicates.

    A running minimum cannot retract a reading that a later file corrects, so this stream uses no state
    or watermark. It stores one deduplicated reading per game and timestamp and recomputes the game-days
    affected by each batch. Files may be redelivered, out of order or arbitrarily late. Readings for other
    games are stored too, but after a game is added to ``games``, its earlier days appear only once a new
    file affects them.
    """
    store = ActivityStore(spark, f"{target}/table")
    schema = RAW_SCHEMAS["hourly_readings"]

    # Use the store's batch ids: Spark's reset after a lost checkpoint and would look already committed.
    def process_batch(counts_df: DataFrame) -> None:
        store.apply(store.last_batch() + 1, counts_df, games)

    _run_available_now(
        hourly_counts(source.read(spark, schema)), target, process_batch, None
    )
    if not store.last_batch():
        process_batch(hourly_counts(create_empty_df(spark, schema)))
    return store.daily().drop("data_resolution", "last_batch")


def stream_ingestion_monitor(
    spark: SparkSession, source: FileStreamSource, target: str
) -> DataFrame:
    """Aggregate ingestion outcomes per monitored source and clock hour.

    Rows are partially aggregated before the shuffle, and state grows by five small rows per hour
    regardless of volume. The stream therefore needs few partitions and no watermark, so late rows
    are always counted.
    """
    table = KeyedTable(spark, f"{target}/table", ["component", "hour_start"])
    log_df = stage_ingestion_log(source.read(spark, RAW_SCHEMAS["ingestion_log"]))
    return _upsert_stream(hourly_outcomes(log_df), target, table, state_partitions=4)


def _aggregate_daily_updates(
    readings_df: DataFrame, watermark: ManagedWatermark
) -> DataFrame:
    """Compute running daily aggregates, emitting each late reading as a separate row with ``late_at``.

    Late readings get the latest watermark marker's event time. That window is still open, so Spark
    does not drop them.
    """
    is_late = watermark.has_passed(
        F.date_add(utc_day("recorded_at"), 1).cast("timestamp")
    )
    routed_df = readings_df.select(
        "*",
        *aliased_columns(
            late_at=F.when(is_late, F.col("recorded_at")),
            event_time=F.when(is_late, watermark.reached()).otherwise(
                F.col("recorded_at")
            ),
        ),
    )
    return with_completeness(
        watermark.govern(routed_df, "event_time")
        .groupBy(GAME_ID_COL, F.window("event_time", "1 day"), "late_at")
        .agg(
            *aliased_columns(**DAILY_AGGREGATES, newest="max(unix_micros(recorded_at))")
        )
        .select(
            "*",
            *aliased_columns(
                activity_date="date(window.start)", data_resolution="'hourly'"
            ),
        )
    )


def _upsert_stream(
    stream_df: DataFrame,
    target: str,
    table: KeyedTable,
    state_partitions: int | None = None,
) -> DataFrame:
    _run_available_now(stream_df, target, table.merge, state_partitions)
    return _read_or_empty(table, stream_df)


def _read_late_readings(spark: SparkSession, target: str) -> DataFrame:
    return _read_or_empty(
        get_late_readings_table(spark, target),
        create_empty_df(spark, STAGED_READINGS_SCHEMA),
    )


def _read_or_empty(table: KeyedTable, template_df: DataFrame) -> DataFrame:
    return (
        table.read()
        if table.exists()
        else create_empty_df(table.spark, template_df.schema.toNullable().toDDL())
    )


def _run_available_now(
    stream_df: DataFrame,
    target: str,
    process_batch: Callable[[DataFrame], None],
    state_partitions: int | None,
) -> None:
    """Run ``process_batch`` on each micro-batch of available files; raise if the watermark dropped any rows."""
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(lambda batch_df, _: process_batch(batch_df))
        .option("checkpointLocation", f"{target}/checkpoint")
        .trigger(availableNow=True)
    )
    # A streaming query copies the session config at startup and keeps one state store per shuffle partition.
    shuffle_conf = (
        {"spark.sql.shuffle.partitions": str(state_partitions)}
        if state_partitions
        else {}
    )
    with session_settings(stream_df.sparkSession, shuffle_conf):
        query = writer.start()
    dropped_by_batch, is_terminated = {}, False
    # Spark retains progress only for recent batches, so poll it while a long backlog is processed.
    while not is_terminated:
        is_terminated = query.awaitTermination(10)
        for progress in query.recentProgress:
            dropped_by_batch[progress.batchId] = sum(
                state.numRowsDroppedByWatermark for state in progress.stateOperators
            )
    if dropped_count := sum(dropped_by_batch.values()):
        raise DroppedRowsError(
            f"The watermark of {target} dropped {dropped_count} row(s); was its delay raised?"
        )
