"""Helpers for running NumPy code over a DataFrame's Arrow batches and checkpointing between steps."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playtide.llm import arrays
from playtide.session import materialize, session_settings, new_work_dir
from playtide.sources import filesystem

LIBRARY_DIR = Path(__file__).parent.parent

# Sized so that a slice of texts and the arrays derived from it fit in a core's cache.
SLICE_BYTES = 1 << 19

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on executors where it is not installed, once per application."""
    if spark.sparkContext in _shipped_contexts or not LIBRARY_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for module in LIBRARY_DIR.rglob("*.py"):
            archive.write(module, module.relative_to(LIBRARY_DIR.parent))
    path = new_work_dir(spark, LIBRARY_DIR.name) + ".zip"
    filesystem.create_file(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _shipped_contexts.add(spark.sparkContext)


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint directory and let Spark delete its upstream shuffle files.

    A multi-step job then needs only enough disk for its largest step, not for all steps combined.
    """
    with session_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        step_df = df.select("*")
    return materialize(step_df)


def skew_join_aggregate(
    rows: DataFrame, summary: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to an aggregate on its grouping key while allowing Spark to split skewed partitions.

    A plain join would reuse the aggregate's partitioning, which prevents adaptive query execution
    from splitting a hot key. A single-row generator hides that partitioning from the planner.
    """
    return rows.join(summary.select(F.inline(F.array(F.struct("*")))), on, how)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from NumPy arrays, Arrow arrays or lists, given in ``schema`` order."""
    typed_columns = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(typed_columns, schema=schema)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a ``func`` that yields sequences of columns in ``schema`` order."""
    ship_library(df.sparkSession)
    output_schema = arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from (
            to_record_batch(columns, output_schema) for columns in func(batches)
        )
        # Python workers are reused across tasks, so release this task's unused memory.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def text_slices(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most ``limit`` bytes of ``text``. A longer text gets its own slice."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for row_slice in arrays.slices_by_weight(lengths, limit):
            yield batch[row_slice]


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to each size-bounded slice of a DataFrame with a ``text`` column."""
    return map_batches(
        df, lambda batches: map(func, text_slices(batches, limit)), schema
    )
