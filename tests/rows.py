"""Helpers for building and collecting small DataFrames. All test data is synthetic."""

import json
import os
from contextlib import suppress
from datetime import UTC, date, datetime, timedelta
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from playtide import Warehouse
from playtide.domain import COLLECTION_END
from playtide.operators.frames import create_literal_df
from playtide.sources.schemas import RAW_SCHEMAS

BASE_DATE = date(2020, 1, 1)
RUN_TIMESTAMP = "2026-10-01T09:00:00Z"
BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


def day(offset: int) -> date:
    return BASE_DATE + timedelta(days=offset)


def month_start(offset: int) -> date:
    return date(BASE_DATE.year + offset // 12, offset % 12 + 1, 1)


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    column_names = StructType.fromDDL(schema).names
    positional_rows = [
        [row.get(name) for name in column_names] if isinstance(row, dict) else row
        for row in rows
    ]
    serialized_rows = [
        [v.isoformat() if isinstance(v, date) else v for v in row]
        for row in positional_rows
    ]
    return create_literal_df(spark, serialized_rows, schema)


def raw(spark: SparkSession, name: str, rows=()) -> DataFrame:
    return make_df(spark, RAW_SCHEMAS[name], rows)


def warehouse(spark: SparkSession, games=(), **tables) -> Warehouse:
    """Build a warehouse from raw rows, with default tracking and detail records for ``games``."""
    default_rows = {
        "tracked_games": [{"steam_app_id": game, "game_name": "g"} for game in games],
        "detail_fetches": [(f"d{game}", game, RUN_TIMESTAMP, "{}") for game in games],
    }
    raw_rows = default_rows | tables
    return make_warehouse(
        spark,
        **{
            name: partial(raw, spark, name, raw_rows.get(name, ()))
            for name in RAW_SCHEMAS
        },
    )


def make_warehouse(spark: SparkSession, **tables) -> Warehouse:
    """Build a warehouse from the given tables only, with no raw data source."""
    return Warehouse(spark, as_of=COLLECTION_END, tables=tables)


def responses(
    source: str, *specs, run: str = RUN_TIMESTAMP, first_id: int = 1
) -> list[dict]:
    """Build API response rows from ``(game, body[, http_status[, page_no]])`` tuples."""

    def make_response(response_id, game, body, http_status=200, page_no=1):
        text = body if body is None or isinstance(body, str) else json.dumps(body)
        return (response_id, source, run, game, page_no, run, http_status, text, None)

    return [
        make_response(response_id, *spec)
        for response_id, spec in enumerate(specs, start=first_id)
    ]


def make_five_minute_daily_activity(
    spark: SparkSession, players: dict[int, dict[int, float]]
) -> DataFrame:
    """Build complete-day activity rows at five-minute resolution from ``{game: {day offset: average players}}``."""
    schema = """steam_app_id BIGINT, activity_date DATE, avg_players DOUBLE, peak_players BIGINT,
                data_resolution STRING, is_complete_day BOOLEAN"""
    rows = [
        (game, day(offset), avg_players, int(avg_players), "5min", True)
        for game, daily_averages in players.items()
        for offset, avg_players in daily_averages.items()
    ]
    return make_df(spark, schema, rows)


def make_monthly_activity(
    spark: SparkSession, players: dict[int, dict[int, float | None]]
) -> DataFrame:
    """Build monthly activity rows from ``{game: {month offset: average players}}``."""
    rows = [
        (game, month_start(offset), avg_players)
        for game, monthly_averages in players.items()
        for offset, avg_players in monthly_averages.items()
    ]
    return make_df(
        spark, "steam_app_id BIGINT, activity_month DATE, avg_players DOUBLE", rows
    )


def write_parquet(path: Path, **columns) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)


def count_rows_on_disk(directory: Path) -> int:
    """Count the rows in all Parquet files under a directory, including superseded files."""
    return sum(pq.read_metadata(path).num_rows for path in directory.rglob("*.parquet"))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in ascending order, nulls last."""
    table = (df.selectExpr(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def collect_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Collect ``{key: value}`` for one column, or ``{key: tuple}`` for several. Keys must be unique."""
    rows = collect_sorted_rows(df, key, *columns)
    values_by_key = {row[0]: row[1] if len(columns) == 1 else row[1:] for row in rows}
    assert len(values_by_key) == len(rows), f"{key} is not unique"
    return values_by_key


def by_game(df: DataFrame, *columns: str) -> dict:
    return collect_by_key(df, "steam_app_id", *columns)


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute ``df`` and return the total shuffle records written by its final physical plan."""

    def sum_shuffle_records(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_records(node.executedPlan())
        if "QueryStage" in node.nodeName():
            return sum_shuffle_records(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        node_records = metric.get().value() if metric.isDefined() else 0
        return node_records + sum(
            sum_shuffle_records(children.apply(n)) for n in range(children.size())
        )

    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    return sum_shuffle_records(execution.executedPlan())


def generate_backfill_readings(
    spark: SparkSession, games: int = 3, days: int = 40
) -> DataFrame:
    """Generate raw five-minute readings with no gaps or duplicates. Game IDs start at 1."""
    return spark.range(games * days * 288, numPartitions=2).selectExpr(
        f"id DIV {days * 288} + 1 AS steam_app_id",
        f"timestampadd(MINUTE, 5 * (id % {days * 288}), TIMESTAMP '{BASE_DATE}') AS recorded_at",
        "id % 997 AS player_count",
        "'5min' AS data_resolution",
        f"TIMESTAMP '{RUN_TIMESTAMP}' AS ingested_at",
        "'upload' AS source_file",
    )


def get_file_sizes(directory: Path | str) -> dict[Path, int]:
    """Return the size in bytes of each file under a directory, skipping any that Spark deletes concurrently."""
    sizes = {}
    for parent, _, filenames in os.walk(str(directory).removeprefix("file:")):
        for path in (Path(parent, name) for name in filenames):
            with suppress(FileNotFoundError):
                sizes[path] = path.stat().st_size
    return sizes
