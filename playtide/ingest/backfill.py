"""One-time backfill of each game's five-minute history from a published CSV dataset.

The files are read as plain text so that one malformed file cannot fail the load of the others.
"""

import logging
import math
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playtide.domain import BACKFILL_LOG, GAME_ID_COL
from playtide.functions.columns import with_pushdown_barrier, aliased_columns
from playtide.functions.parsing import iso_instant
from playtide.ingest.answers import append_ingestion_log
from playtide.operators.frames import create_empty_df, union_all
from playtide.session import materialize
from playtide.sources.files import files_of
from playtide.sources.landing import BACKFILL_READINGS, BACKFILL_RECEIPTS, LandingZone
from playtide.sources.parquet import materialize_to_parquet

logger = logging.getLogger(__name__)

# A game's history is either ``<id>.csv`` or several files in a directory named ``<id>`` or ``game=<id>``.
GAME_ID_PATH_PATTERN = r"[/=](-?\d+)(?:\.csv|/[^/\d-][^/]*\.csv)$"

# At this timestamp the dataset incorrectly reports zero players for games that had some.
SPURIOUS_ZERO_TIMESTAMP = datetime(2017, 12, 14, 1, 5, tzinfo=UTC)

# Approximate number of files per batch. Each scan filters on their path hashes, pruning all other files.
FILES_PER_DELIVERY = 20_000

LOAD_SUMMARY_SCHEMA = f"""{GAME_ID_COL} BIGINT, rows_loaded BIGINT, player_sum BIGINT, first_at TIMESTAMP,
               last_at TIMESTAMP, error_message STRING, unreadable_counts BIGINT"""


def read_history_lines(spark: SparkSession, history_dir: str) -> DataFrame:
    """Read each CSV line into ``cells``, with its source ``file`` and an ``in_first_split`` flag."""
    lines = spark.read.text(
        history_dir, recursiveFileLookup=True, pathGlobFilter="*.csv"
    )
    comma_outside_quotes = r',(?=(?:[^"]*+"[^"]*+")*+[^"]*+$)'
    cells = F.when(F.col("value").contains('"'), F.split("value", comma_outside_quotes))
    return lines.select(
        _normalize_path("_metadata.file_path"),
        F.expr("_metadata.file_block_start = 0").alias("in_first_split"),
        cells.otherwise(F.split("value", ",")).alias("cells"),
    )


def list_history_files(lines: DataFrame) -> DataFrame:
    """List each source ``file`` and its game ID, including empty files, using only the file listing."""
    game_id = F.regexp_extract("file_path", GAME_ID_PATH_PATTERN, 1).try_cast("bigint")
    return files_of(lines).select(
        _normalize_path("file_path"), game_id.alias(GAME_ID_COL)
    )


def get_backfill_status(
    games: DataFrame, loaded_games: DataFrame, covered_games: DataFrame
) -> DataFrame:
    """Mark each game as ``skipped`` (already loaded), ``due`` (to be loaded) or ``no_coverage``."""
    flagged = games.select(GAME_ID_COL)
    for flag, lookup in (("is_loaded", loaded_games), ("is_covered", covered_games)):
        flagged = flagged.join(
            lookup.selectExpr(GAME_ID_COL, f"true AS {flag}").distinct(),
            GAME_ID_COL,
            "left",
        )
    status = "CASE WHEN is_loaded THEN 'skipped' WHEN is_covered THEN 'due' ELSE 'no_coverage' END"
    return flagged.select(GAME_ID_COL, *aliased_columns(status=status))


def with_headers(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Add the 1-based positions of the time and player count columns in each file's header.

    Name matching ignores case and padding. The position is null if the column is missing.
    """
    numbered = lines.filter("in_first_split").withColumn(
        "line_no", F.monotonically_increasing_id()
    )
    # Only lines containing letters can be headers, so nearly all lines skip name normalization.
    names = """IF(concat_ws('', cells) RLIKE '[A-Za-z]{4}',
                  transform(cells, name -> lower(btrim(name, ' "\t'))), NULL)"""
    candidates = (
        numbered.select("file", "line_no", *aliased_columns(names=names))
        .groupBy("file", "names")
        .agg(*aliased_columns(line_no="min(line_no)"))
    )
    headers = candidates.groupBy("file").agg(
        *aliased_columns(names="min_by(names, line_no)")
    )
    positions = {
        position_col: f"CAST(nullif(array_position(names, '{name}'), 0) AS INT)"
        for position_col, name in (("time_at", "time"), ("count_at", "playercount"))
    }
    return files.join(headers, "file", "left").select(
        *files.columns, *aliased_columns(**positions)
    )


def parse_history_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Parse lines into game ID, ``recorded_at`` and ``player_count``.

    Lines with an empty time and files missing either column are skipped. ``recorded_at`` is null if
    the time cannot be parsed, as in the header line itself. ``has_count`` distinguishes an invalid
    count from an empty one. ``headers`` covers a single batch, so it is small enough to broadcast.
    """
    joined = lines.join(F.broadcast(headers.dropna()), "file")
    time, count = (
        f"""btrim(get(cells, {position_col} - 1), ' "\t')"""
        for position_col in ("time_at", "count_at")
    )
    raw = joined.select(
        GAME_ID_COL,
        with_pushdown_barrier(f"struct({time} AS time, {count} AS count)").alias(
            "line"
        ),
    )
    return raw.filter("line.time != ''").select(
        GAME_ID_COL,
        *aliased_columns(
            recorded_at=iso_instant("line.time"),
            player_count="try_cast(rint(try_cast(line.count AS DOUBLE)) AS BIGINT)",
            has_count="line.count != ''",
        ),
    )


def clean_backfill(parsed: DataFrame) -> DataFrame:
    """Drop rows with nulls and the known spurious zeros from the output of ``parse_history_lines``."""
    is_spurious_zero = (F.col("recorded_at") == SPURIOUS_ZERO_TIMESTAMP) & (
        F.col("player_count") == 0
    )
    readings = parsed.drop("has_count").dropna().filter(~is_spurious_zero)
    return readings.withColumn("data_resolution", F.lit("5min"))


def ingest_backfill(
    history_dir: str, games: DataFrame, zone: LandingZone, loaded_at: datetime
) -> DataFrame:
    """Load the history of every game not yet backfilled and return the outcome per game.

    If any of a game's files is missing a column or contains an invalid time, the game is marked
    ``error``, nothing is written for it, and the next load retries it. Valid games get a load
    receipt, even if no rows remain after cleaning. Their lines with invalid counts are dropped,
    counted in ``unreadable_counts`` and reported in a warning.

    Games are loaded in batches. Each batch commits its readings and receipts atomically, so an
    interrupted load keeps the completed batches and writes nothing for the rest.
    """
    lines = read_history_lines(zone.spark, history_dir)
    files = list_history_files(lines)
    plan = materialize(get_backfill_status(games, zone.read(BACKFILL_RECEIPTS), files))
    pending = materialize(
        files.join(plan.filter("status = 'due'"), GAME_ID_COL, "left_semi")
    )
    num_batches = math.ceil(pending.count() / FILES_PER_DELIVERY) or 1
    load_summary = union_all(
        _load_history_files(
            lines,
            pending.filter(f"pmod(xxhash64({GAME_ID_COL}), {num_batches}) = {batch}"),
            zone,
            loaded_at,
        )
        for batch in range(num_batches)
    )
    _warn_on_invalid_counts(load_summary)
    status = """CASE WHEN status != 'due' THEN status
                     WHEN error_message IS NULL THEN 'success'
                     ELSE 'error' END"""
    outcomes = (
        plan.join(load_summary, GAME_ID_COL, "left")
        .fillna(0, ["rows_loaded", "player_sum", "unreadable_counts"])
        .withColumn("status", F.expr(status))
    )
    log_cols = aliased_columns(
        run_at=F.lit(loaded_at),
        http_status="CAST(NULL AS INT)",
        rows_affected="rows_loaded",
    )
    append_ingestion_log(zone, BACKFILL_LOG, outcomes.select("*", *log_cols))
    return outcomes


def _load_history_files(
    lines: DataFrame, files: DataFrame, zone: LandingZone, loaded_at: datetime
) -> DataFrame:
    """Load the valid games in ``files`` and return a ``LOAD_SUMMARY_SCHEMA`` row per game, valid or not."""
    hashes = [
        f"{file_hash}L" for (file_hash,) in files.select(F.xxhash64("file")).collect()
    ]
    if not hashes:
        return create_empty_df(zone.spark, LOAD_SUMMARY_SCHEMA)
    lines = lines.filter(f"xxhash64(file) IN ({', '.join(hashes)})")
    headers = materialize(with_headers(files, lines))
    parsed = materialize_to_parquet(parse_history_lines(lines, headers))
    validation = materialize(_validate_games(headers, parsed))
    valid_games = validation.filter("error_message IS NULL").select(
        GAME_ID_COL, F.lit(loaded_at).alias("ingested_at")
    )
    readings = clean_backfill(parsed).join(F.broadcast(valid_games), GAME_ID_COL)
    zone.deliver({BACKFILL_READINGS: readings, BACKFILL_RECEIPTS: valid_games})
    stats = (
        clean_backfill(parsed)
        .groupBy(GAME_ID_COL)
        .agg(
            *aliased_columns(
                rows_loaded="count(*)",
                player_sum="sum(player_count)",
                first_at="min(recorded_at)",
                last_at="max(recorded_at)",
            )
        )
    )
    return materialize(
        stats.join(valid_games, GAME_ID_COL, "left_semi").join(
            validation, GAME_ID_COL, "right"
        )
    )


def _validate_games(headers: DataFrame, parsed: DataFrame) -> DataFrame:
    """Return each game's ``error_message`` (null if valid) and ``unreadable_counts``."""
    file_counts = headers.groupBy(GAME_ID_COL).agg(
        *aliased_columns(
            files="count(*)", headless="count_if(time_at IS NULL OR count_at IS NULL)"
        )
    )
    invalid_lines = parsed.filter(
        "recorded_at IS NULL OR (has_count AND player_count IS NULL)"
    )
    invalid_counts = invalid_lines.groupBy(GAME_ID_COL).agg(
        *aliased_columns(
            undated="count_if(recorded_at IS NULL)",
            unreadable_counts="count(recorded_at)",
        )
    )
    error_sql = """CASE WHEN headless > 0 THEN 'a file lacks the column Time or Playercount'
                    WHEN undated > files THEN (undated - files) || ' line(s) hold an unreadable time' END"""
    return file_counts.join(invalid_counts, GAME_ID_COL, "left").select(
        GAME_ID_COL, *aliased_columns(error_message=error_sql), "unreadable_counts"
    )


def _warn_on_invalid_counts(load_summary: DataFrame) -> None:
    affected = load_summary.filter("unreadable_counts > 0")
    num_lines, num_games, example_id = affected.selectExpr(
        "sum(unreadable_counts)", "count(*)", f"min({GAME_ID_COL})"
    ).first()
    if num_lines:
        logger.warning(
            "%d line(s) of %d game(s), such as %d, hold no readable count",
            num_lines,
            num_games,
            example_id,
        )


def _normalize_path(path_col: str) -> Column:
    """Strip the URI scheme and leading slashes, which differ between file listings and scans."""
    return F.expr(
        f"ltrim('/', substring({path_col}, instr({path_col}, ':') + 1))"
    ).alias("file")
