"""Append-only landing zone for collector output, partitioned by feed and UTC date."""

import uuid
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playtide.domain import GAME_ID_COL
from playtide.operators.frames import create_empty_df
from playtide.session import configure
from playtide.sources import filesystem
from playtide.sources.parquet import PARQUET_WRITE_OPTIONS
from playtide.sources.schemas import RAW_SCHEMAS

# Spark's default JSON timestamp format has only millisecond precision.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Compress JSON because every record repeats the field names. Gzip is not splittable, so keep files small.
JSON_WRITE_OPTIONS = {
    "timestampFormat": JSON_TIMESTAMP_FORMAT,
    "compression": "gzip",
    "maxRecordsPerFile": "2000",
}

# A JSON envelope may contain fields outside the declared schema, so it stores a digest of all its fields.
DIGEST_COLUMN = "content_md5"


@dataclass(frozen=True)
class Feed:
    """A landing zone dataset, partitioned by the date of the ``dated_by`` timestamp column.

    Spark jobs that append to one directory concurrently share its temporary directory and destroy each
    other's files. A feed therefore supports one writer at a time, unless ``is_shared`` is set, which
    gives each writer its own directory. With ``needs_commit``, each load has its own directory and is
    visible only once committed.
    """

    folder: str
    format: str
    dated_by: str
    schema: str
    is_shared: bool = False
    needs_commit: bool = False


HOURLY_READINGS = Feed(
    "hourly", "parquet", "recorded_at", RAW_SCHEMAS["hourly_readings"]
)
BACKFILL_READINGS = Feed(
    "backfill",
    "parquet",
    "ingested_at",
    RAW_SCHEMAS["backfill_readings"],
    needs_commit=True,
)
MONTHLY_PLAYERS = Feed(
    "monthly", "parquet", "fetched_at_utc", RAW_SCHEMAS["monthly_players"]
)
PRICE_FETCHES = Feed(
    "price_history", "json", "fetched_at_utc", RAW_SCHEMAS["price_fetches"]
)
DETAIL_FETCHES = Feed(
    "app_details", "json", "fetched_at_utc", RAW_SCHEMAS["detail_fetches"]
)
REVIEW_FETCHES = Feed("reviews", "json", "fetched_at", RAW_SCHEMAS["review_fetches"])
CRITIC_FETCHES = Feed(
    "critic_reviews", "json", "fetched_at_utc", RAW_SCHEMAS["critic_fetches"]
)
INGESTION_LOG = Feed(
    "ingestion_log",
    "parquet",
    "run_timestamp",
    RAW_SCHEMAS["ingestion_log"],
    is_shared=True,
)
MONTHLY_PAGES = Feed(
    "monthly_pages",
    "parquet",
    "fetched_at_utc",
    "steam_app_id BIGINT, fetched_at_utc TIMESTAMP, html STRING",
)
ID_MAPPINGS = Feed(
    "id_mappings",
    "json",
    "resolved_at_utc",
    """resolved_at_utc TIMESTAMP, source STRING, game_count BIGINT, steam_app_id BIGINT,
       status STRING, itad_game_id STRING, itad_slug STRING, itad_title STRING, http_status INT""",
)
BACKFILL_RECEIPTS = Feed(
    "backfill_receipts",
    "parquet",
    "ingested_at",
    "steam_app_id BIGINT, ingested_at TIMESTAMP",
    needs_commit=True,
)

# Maps each raw table to its source feed.
RAW_FEEDS = {
    "hourly_readings": HOURLY_READINGS,
    "backfill_readings": BACKFILL_READINGS,
    "monthly_players": MONTHLY_PLAYERS,
    "price_fetches": PRICE_FETCHES,
    "detail_fetches": DETAIL_FETCHES,
    "review_fetches": REVIEW_FETCHES,
    "critic_fetches": CRITIC_FETCHES,
    "ingestion_log": INGESTION_LOG,
}


class LandingZone:
    """Feed storage partitioned as ``<root>/<feed>/landed_date=2026-10-05/``.

    JSON feeds are stored as gzipped JSON Lines, with one envelope per line.

    Appends are idempotent: existing rows are skipped, so a rerun adds only what an interrupted run
    missed. Rows are rebalanced before writing to avoid small files in each date partition.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure(spark)
        self.root = root

    def path(self, feed: Feed) -> str:
        """Return the feed's base directory."""
        return f"{self.root}/{feed.folder}"

    def append(self, feed: Feed, rows: DataFrame, writer: str = "default") -> None:
        """Append the ``rows`` that are not already in the feed, keeping any undeclared columns.

        Only the incoming rows' date partitions are checked. Duplicates within ``rows`` are all written.
        """
        rows = self._not_yet_landed(feed, _with_digest(feed, rows), writer)
        rows = (
            _with_landed_date(feed, rows)
            .hint("rebalance", "landed_date")
            .drop("landed_date")
        )
        if feed.needs_commit:
            self.deliver({feed: rows})
        else:
            _write(
                feed,
                rows,
                (
                    f"{self.path(feed)}/writer={writer}"
                    if feed.is_shared
                    else self.path(feed)
                ),
            )

    def deliver(self, rows_by_feed: Mapping[Feed, DataFrame]) -> None:
        """Write to ``needs_commit`` feeds, then publish them atomically with a single commit marker.

        The rows are not shuffled, so each task writes its own partition.
        """
        load_id = f"load-{uuid.uuid4().hex}"
        for feed, rows in rows_by_feed.items():
            _write(
                feed, _with_digest(feed, rows), f"{self.path(feed)}/writer={load_id}"
            )
        filesystem.create_file(
            self.spark, f"{self.root}/committed/writer={load_id}", b""
        )

    def holds(self, feed: Feed) -> bool:
        """Return whether the feed has ever been written to."""
        return filesystem.exists(self.spark, self.path(feed))

    def read(self, feed: Feed, days: Collection[date] | None = None) -> DataFrame:
        """Read the feed's declared columns, ``landed_date`` and ``run_at`` (set on rows written by a run).

        If ``days`` is given, other date partitions are pruned before file listing. A malformed record
        fails the job with an error that names the file.
        """
        return self._scan(feed, f"{feed.schema}, run_at TIMESTAMP", days)

    def _scan(
        self, feed: Feed, columns: str, days: Collection[date] | None, writer: str = "*"
    ) -> DataFrame:
        schema, paths = f"{columns}, landed_date DATE", self._folders(feed, writer)
        if days is not None:
            patterns = (
                f"{folder}/landed_date={{{','.join(map(str, days))}}}"
                for folder in paths
            )
            paths = [
                path
                for pattern in patterns
                for path in filesystem.glob(self.spark, pattern)
            ]
        if not paths:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.format(feed.format).schema(schema)
        df = reader.load(paths, basePath=self.path(feed), mode="FAILFAST").drop(
            "writer"
        )
        return df if days is None else df.filter(F.col("landed_date").isin(list(days)))

    def _folders(self, feed: Feed, writer: str) -> list[str]:
        """Return the parent directories of the feed's date partitions, excluding uncommitted loads."""
        if feed.is_shared:
            return filesystem.glob(self.spark, f"{self.path(feed)}/writer={writer}")
        if not feed.needs_commit:
            return [self.path(feed)] if self.holds(feed) else []
        committed_loads, written_loads = (
            {
                path.rpartition("/")[2]
                for path in filesystem.glob(self.spark, f"{folder}/writer=*")
            }
            for folder in (f"{self.root}/committed", self.path(feed))
        )
        return [
            f"{self.path(feed)}/{name}"
            for name in sorted(committed_loads & written_loads)
        ]

    def _not_yet_landed(self, feed: Feed, rows: DataFrame, writer: str) -> DataFrame:
        if not self._folders(feed, writer):
            return rows
        days = [
            day for (day,) in rows.select(F.to_date(feed.dated_by)).distinct().collect()
        ]
        dedup_cols = (
            [DIGEST_COLUMN]
            if DIGEST_COLUMN in rows.columns
            else rows.drop("landed_date").columns
        )
        existing_df = self._scan(
            feed, rows.select(dedup_cols).schema.toNullable().toDDL(), days, writer
        )
        digests_df = existing_df.select(
            _compute_digest(dedup_cols).alias("_landed")
        ).distinct()
        return rows.join(
            digests_df, _compute_digest(dedup_cols) == F.col("_landed"), "left_anti"
        )


def _with_digest(feed: Feed, rows: DataFrame) -> DataFrame:
    if "source_file" in feed.schema and "source_file" not in rows.columns:
        rows = rows.withColumn(
            "source_file", _batch_file_name(feed, GAME_ID_COL in rows.columns)
        )
    return (
        rows.withColumn(DIGEST_COLUMN, _compute_digest(sorted(rows.columns)))
        if feed.format == "json"
        else rows
    )


def _compute_digest(columns: list[str]) -> Column:
    return F.md5(
        F.to_json(F.struct(*columns), {"timestampFormat": JSON_TIMESTAMP_FORMAT})
    )


def _with_landed_date(feed: Feed, rows: DataFrame) -> DataFrame:
    return rows.withColumn("landed_date", F.to_date(feed.dated_by))


def _write(feed: Feed, rows: DataFrame, folder: str) -> None:
    options = PARQUET_WRITE_OPTIONS if feed.format == "parquet" else JSON_WRITE_OPTIONS
    df_writer = (
        _with_landed_date(feed, rows)
        .write.format(feed.format)
        .mode("append")
        .partitionBy("landed_date")
    )
    df_writer.options(**options).save(folder)


def _batch_file_name(feed: Feed, include_game_id: bool) -> Column:
    """Build a chronologically sortable file name. Staging uses it as a tiebreaker, so it cannot be random."""
    timestamp = F.date_format(feed.dated_by, "yyyy/MM/dd/HHmmss.SSSSSS")
    return F.concat_ws(
        "/", F.lit(feed.folder), timestamp, *([GAME_ID_COL] if include_game_id else [])
    )
