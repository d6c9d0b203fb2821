"""Helpers for creating, combining, sizing and repartitioning DataFrames."""

import json
from collections.abc import Iterable, Sequence
from contextlib import AbstractContextManager, nullcontext
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from playtide.functions.columns import Expression, as_column
from playtide.session import session_settings, shared_settings

# Time series can compress to one byte per row, so this much input may be two million rows per task.
TASK_BYTES = 2 << 20
MAX_TASKS = 10_000
FILES_PER_TASK = 512


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from literal rows. Unlike ``createDataFrame``, this starts no Python worker."""
    struct_type = StructType.fromDDL(schema)
    rows_json = json.dumps(
        [dict(zip(struct_type.names, row, strict=True)) for row in rows], default=str
    )
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(rows_json), ArrayType(struct_type)))
    )


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer prunes from any union or join."""
    return create_literal_df(spark, [], schema).limit(0)


def union_all(dfs: Iterable[DataFrame], *, fill_missing: bool = False) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right, fill_missing), dfs)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``. For a scan, it is based on file sizes."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all shuffle partitions before a step that multiplies the row count.

    Adaptive query execution (AQE) would otherwise coalesce partitions based on that step's small input.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def estimate_task_count(df: DataFrame) -> int:
    """Estimate from input file sizes how many tasks are needed to hold ``df`` in memory."""
    return min(sum(_scan_bytes(df)) // TASK_BYTES + 1, MAX_TASKS)


def spread_by_size(
    df: DataFrame, *keys: Expression, sized_by: DataFrame | None = None
) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with the input size of ``sized_by`` or ``df``."""
    task_count = estimate_task_count(df if sized_by is None else sized_by)
    return df.repartition(
        max(task_count, df.sparkSession.sparkContext.defaultParallelism), *keys
    )


def repartition_by_key_range(df: DataFrame, *keys: Expression) -> DataFrame:
    """Range-partition by ``keys``, scaling the partition count with the input size."""
    return df.repartitionByRange(
        max(estimate_task_count(df), df.sparkSession.sparkContext.defaultParallelism),
        *keys,
    )


def small_task_scope(df: DataFrame) -> AbstractContextManager[None]:
    """Return a context manager that limits task size for actions that sort or group all of ``df``'s input.

    Spark splits files by size in bytes, and a default split can hold a hundred million readings.
    """
    return session_settings(
        df.sparkSession, _task_limit_conf(df.sparkSession, estimate_task_count(df))
    )


def bounded_task_scope(df: DataFrame) -> AbstractContextManager[None]:
    """Like ``small_task_scope``, for an action that runs concurrently with others and may read many tables.

    Spark splits a table evenly across cores, so the rows a task sorts before a shuffle grow with the
    table until they spill. This is a no-op if the largest table's splits are already small enough.
    """
    spark = df.sparkSession
    max_scan_bytes = max(_scan_bytes(df), default=0)
    if max_scan_bytes <= TASK_BYTES * spark.sparkContext.defaultParallelism:
        return nullcontext()
    # Use fewer partitions: duplicates are dropped before the shuffle, and over-partitioning hurts compression.
    partitions = min(max_scan_bytes // (2 * TASK_BYTES) + 1, MAX_TASKS)
    # With the default file open cost, a split this small would hold only a few files.
    open_cost_conf = {
        "spark.sql.files.openCostInBytes": str(TASK_BYTES // FILES_PER_TASK)
    }
    return shared_settings(
        spark, lambda: _task_limit_conf(spark, partitions) | open_cost_conf
    )


def combine_single_rows(*single_row_dfs: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row without a join."""
    unioned_df = union_all(single_row_dfs, fill_missing=True)
    return unioned_df.agg(*(F.max(name).alias(name) for name in unioned_df.columns))


def scalar(df: DataFrame, agg_expr: Expression) -> Column:
    """Return a global aggregate of ``df`` as a scalar subquery that any DataFrame can use."""
    return df.agg(as_column(agg_expr)).scalar()


def fill_missing_labels(
    counts_df: DataFrame,
    label_col: str,
    labels: Sequence[str],
    zero_fill_cols: Sequence[str],
) -> DataFrame:
    """Return one row per label, numbered by ``label_order``; missing labels get 0 in ``zero_fill_cols``."""
    schema = f"label_order INT, {label_col} STRING"
    labels_df = create_literal_df(
        counts_df.sparkSession, enumerate(labels, start=1), schema
    )
    return labels_df.join(counts_df, label_col, "left").fillna(0, list(zero_fill_cols))


def _scan_bytes(df: DataFrame) -> list[int]:
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    # Only count scans: a checkpoint inherits its source plan's estimate, which is far too large after a join.
    scans = (
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName() == "LogicalRelation"
    )
    return [int(scan.stats().sizeInBytes()) for scan in scans]


def _task_limit_conf(spark: SparkSession, partitions: int) -> dict[str, str]:
    current_conf = spark._jsparkSession.sessionState().conf()
    return {
        "spark.sql.files.maxPartitionBytes": str(
            min(current_conf.filesMaxPartitionBytes(), TASK_BYTES)
        ),
        "spark.sql.shuffle.partitions": str(
            max(current_conf.numShufflePartitions(), partitions)
        ),
        # Keep AQE from coalescing the extra shuffle partitions.
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(8 * TASK_BYTES),
    }
