"""Parquet tables with atomic commits.

Data is always written to a new directory. A small versioned manifest, written last, lists the
directories that make up the table. An interrupted job leaves the previous manifest in effect, and files
that a reader may be using are never modified or deleted. Each table supports one writer at a time.
"""

import json
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playtide.domain import GAME_ID_COL
from playtide.operators.dedup import deduplicate_by_key
from playtide.operators.frames import create_empty_df
from playtide.operators.joins import split_by_keys
from playtide.sources import filesystem
from playtide.sources.parquet import PARQUET_WRITE_OPTIONS

# Internal columns that exist only in storage.
PERIOD = "stored_period"
VERSION = "stored_version"

COMPACTION_FACTOR = 4

# Below this total size, newer batches add too little read overhead to justify rewriting the base.
LEAST_BYTES_TO_FOLD_IN = 64 << 20


class VersionedDirectory:
    """A set of data directories and the manifests that track which of them are current."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def manifest(self) -> dict:
        """Return the latest manifest, or an empty dict before the first commit."""
        latest_path = filesystem.find_last_match(
            self.spark, f"{self.path}/manifest-*.json"
        )
        return (
            json.loads(filesystem.read_text(self.spark, latest_path))
            if latest_path
            else {}
        )

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return bool(self.manifest())

    def unused_folders(self) -> list[str]:
        """List data directories not referenced by the latest manifest, for an operator to clean up."""
        referenced_dirs = {
            folder.split("/")[0]
            for folder in self.manifest().get("folders", {}).values()
        }
        data_paths = filesystem.glob(self.spark, f"{self.path}/data-*")
        return [
            path
            for path in data_paths
            if path.rpartition("/")[2] not in referenced_dirs
        ]

    @staticmethod
    def new_folder() -> str:
        """Generate a unique name for a new data directory."""
        return f"data-{uuid.uuid4().hex[:16]}"

    def commit(self, previous_manifest: dict, **content: object) -> None:
        """Commit the version after ``previous_manifest``, failing if another writer already has."""
        version = previous_manifest.get("version", 0) + 1
        manifest_json = json.dumps({**content, "version": version})
        filesystem.create_file(
            self.spark,
            f"{self.path}/manifest-{version:010d}.json",
            manifest_json.encode(),
        )

    def scan(
        self, schema: str, folders: Collection[str], years: Collection[int] = ()
    ) -> DataFrame:
        """Read the given data directories, with columns in ``schema`` order."""
        if not folders:
            return create_empty_df(self.spark, schema)
        struct_type = StructType.fromDDL(schema)
        paths = (f"{self.path}/{folder}" for folder in folders)
        df = self.spark.read.schema(struct_type).parquet(*paths)
        if years and PERIOD in df.columns:
            df = df.filter(F.year(PERIOD).isin(list(years)))
        return df.to(struct_type)


class StoredTable(VersionedDirectory):
    """A table that is fully overwritten on each write."""

    def read(self) -> DataFrame:
        """Read the current version of the table."""
        manifest = self.manifest()
        if not manifest:
            raise FileNotFoundError(f"No table has been written to {self.path}")
        return self.scan(manifest["schema"], manifest["folders"].values())

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return a DataFrame backed by the written files."""
        previous_manifest = self.manifest()
        folder = self.new_folder()
        schema = _schema_to_ddl(df)
        df.write.options(**PARQUET_WRITE_OPTIONS).parquet(f"{self.path}/{folder}")
        self.commit(previous_manifest, schema=schema, folders={"all": folder})
        return self.scan(schema, [folder])


class PartitionLayout(NamedTuple):
    """Partitioning and sort order for a large fact table, enabling data skipping by game or date.

    The table is partitioned by ``also_by`` and by ``time`` truncated to ``period``. Each file holds
    one range of games, sorted by game and time. The surrogate ``key`` is computed after the sort
    because it would dominate the shuffle size. Set ``arrives_in_ranges`` if the input is already
    range-partitioned by period and game, to sort within partitions and avoid the shuffle.
    """

    time: str
    period: str
    key: Callable[[], Column]
    also_by: tuple[str, ...] = ()
    arrives_in_ranges: bool = False

    def writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a writer for ``df`` that uses this layout."""
        partition_cols = [*self.also_by, PERIOD]
        sort_cols = [*partition_cols, GAME_ID_COL, self.time]
        period_df = df.withColumn(PERIOD, F.trunc(self.time, self.period))
        (key_name,) = df.select(self.key()).columns
        sorted_df = (
            period_df.sortWithinPartitions(*sort_cols)
            if self.arrives_in_ranges
            else period_df.orderBy(*sort_cols)
        )
        return sorted_df.withColumn(key_name, self.key()).write.partitionBy(
            *partition_cols
        )


class TableSet(VersionedDirectory):
    """A group of tables replaced atomically, so readers always see a consistent snapshot."""

    def tables(self, years: Collection[int] = ()) -> dict[str, Callable[[], DataFrame]]:
        """Return a reader function per current table. ``years`` filters tables with a ``PartitionLayout``."""
        manifest = self.manifest()
        return {
            name: partial(self.scan, manifest["schemas"][name], [folder], years)
            for name, folder in manifest.get("folders", {}).items()
        }


class TableSetTransaction:
    """A transaction that stages the next version of a ``TableSet``. Multiple threads may write to it.

    Existing tables named in ``keep`` are carried over unchanged.
    """

    def __init__(self, target: TableSet, keep: Collection[str] = ()):
        self.target = target
        self.previous = target.manifest()
        self.folder = target.new_folder()
        self.schemas = {name: self.previous["schemas"][name] for name in keep}
        self.folders = {name: self.previous["folders"][name] for name in keep}
        self.version = self.previous.get("version", 0) + 1

    def write(
        self, name: str, df: DataFrame, layout: PartitionLayout | None = None
    ) -> DataFrame:
        """Write one table and return a DataFrame backed by the written files."""
        folder = f"{self.folder}/{name}"
        writer = layout.writer(df) if layout else df.write
        writer.options(**PARQUET_WRITE_OPTIONS).parquet(f"{self.target.path}/{folder}")
        self.schemas[name], self.folders[name] = _schema_to_ddl(df), folder
        return self.target.scan(self.schemas[name], [folder])

    def commit(self, **notes: object) -> None:
        """Publish the staged tables as the current version."""
        self.target.commit(
            self.previous, schemas=self.schemas, folders=self.folders, **notes
        )


class KeyedTable(VersionedDirectory):
    """A merge-on-read table that keeps the first row per key by ``order``, with ties going to the latest merge.

    A merge writes only the incoming batch. A read treats the largest directory as the base and shuffles
    only the base rows whose keys appear in other batches. If there are too many keys to broadcast, it
    matches on ``arrives_by`` instead, a key column with low cardinality within each batch.

    Newer batches are compacted with an earlier one once they total ``COMPACTION_FACTOR`` times its size,
    and with the base once they reach ``1 / COMPACTION_FACTOR`` of its size. Directory count and write
    amplification therefore grow logarithmically with the table's history, and most rows are in the base.

    If the keys include the date column ``day_key``, rows are partitioned by month and can be read by day.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        order: Sequence[str] = (),
        day_key: str | None = None,
        arrives_by: str | None = None,
    ):
        super().__init__(spark, path)
        self.keys = list(keys)
        self.order = [*order, f"{VERSION} DESC"]
        self.day_key = day_key
        self.arrives_by = arrives_by or self.keys[0]

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the current rows, optionally filtered to ``days``."""
        manifest = self.manifest()
        if not manifest:
            raise FileNotFoundError(f"No table has been written to {self.path}")
        schema = manifest["schema"]
        sizes = manifest["sizes"]
        *batch_dirs, base_dir = sorted(sizes, key=sizes.get)
        base_df = self._rows(schema, [base_dir], days)
        if not batch_dirs:
            return base_df.drop(VERSION)
        batches_df = self._rows(schema, batch_dirs, days)
        # Only small tables have batches this large relative to the base, so splitting by key saves nothing.
        if 2 * sum(map(sizes.get, batch_dirs)) > sizes[base_dir]:
            return self.winners(base_df.union(batches_df)).drop(VERSION)
        matched_df, unmatched_df = split_by_keys(
            base_df, batches_df, [self.keys, [self.arrives_by]]
        )
        return unmatched_df.unionByName(
            self.winners(matched_df.union(batches_df))
        ).drop(VERSION)

    def merge(self, batch_df: DataFrame, **notes: object) -> None:
        """Idempotently upsert a batch, storing ``notes`` as commit metadata."""
        previous_manifest = self.manifest()
        versioned_df = batch_df.withColumn(
            VERSION, F.lit(previous_manifest.get("version", 0)).cast("long")
        )
        schema, sizes = _schema_to_ddl(versioned_df), previous_manifest.get(
            "sizes", {}
        ) | self._write(versioned_df)
        if dirs_to_compact := _select_dirs_to_compact(sizes):
            retained_sizes = {
                folder: size
                for folder, size in sizes.items()
                if folder not in dirs_to_compact
            }
            sizes = retained_sizes | self._write(self._rows(schema, dirs_to_compact))
        self.commit(
            previous_manifest,
            schema=schema,
            sizes=sizes,
            folders={name: name for name in sizes},
            **notes,
        )

    def winners(self, rows: DataFrame) -> DataFrame:
        """Deduplicate ``rows`` by key. Subclasses may override this but must resolve each key independently."""
        return deduplicate_by_key(rows, self.keys, self.order)

    def _rows(
        self,
        schema: str,
        folders: Collection[str],
        days: Collection[date] | None = None,
    ) -> DataFrame:
        if not self.day_key:
            return self.scan(schema, folders)
        requested_partitions = {f"{PERIOD}={day.replace(day=1)}" for day in days or ()}
        partition_dirs = [
            f"{folder}/{partition}"
            for folder in folders
            for path in filesystem.glob(self.spark, f"{self.path}/{folder}/{PERIOD}=*")
            if (partition := path.rpartition("/")[2]) in requested_partitions
            or days is None
        ]
        df = self.scan(schema, partition_dirs)
        return df if days is None else df.filter(F.col(self.day_key).isin(list(days)))

    def _write(self, rows: DataFrame) -> dict[str, int]:
        """Deduplicate ``rows`` and write them to a new directory, sorted by key. Return its name and size."""
        # Starting from a DataFrame in this session enables adaptive query execution for streaming micro-batches.
        deduped_df = self.winners(
            create_empty_df(self.spark, _schema_to_ddl(rows)).union(rows)
        )
        partition_cols = (
            {PERIOD: F.trunc(self.day_key, "month")} if self.day_key else {}
        )
        sorted_df = deduped_df.withColumns(partition_cols).sortWithinPartitions(
            *partition_cols, *self.keys
        )
        folder = self.new_folder()
        sorted_df.write.options(**PARQUET_WRITE_OPTIONS).partitionBy(
            *partition_cols
        ).parquet(f"{self.path}/{folder}")
        return {folder: filesystem.size(self.spark, f"{self.path}/{folder}")}


def _select_dirs_to_compact(sizes: Mapping[str, int]) -> list[str]:
    """Return the oldest directory due for compaction and all newer ones, or an empty list if none is due."""
    folders = list(sizes)
    remaining_bytes = sum(sizes.values())
    base_bytes = sizes[folders[0]]
    if remaining_bytes - base_bytes >= max(
        base_bytes / COMPACTION_FACTOR, LEAST_BYTES_TO_FOLD_IN
    ):
        return folders
    for index, folder in enumerate(folders[:-1]):
        remaining_bytes -= sizes[folder]
        if remaining_bytes >= COMPACTION_FACTOR * sizes[folder]:
            return folders[index:]
    return []


def _schema_to_ddl(df: DataFrame) -> str:
    return df.schema.toNullable().toDDL()
