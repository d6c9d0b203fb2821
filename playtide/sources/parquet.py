"""Parquet write options and materialization helpers."""

from pyspark.sql import DataFrame

from playtide.operators.frames import bounded_task_scope
from playtide.session import new_work_dir

# Hexadecimal keys dominate fact table size. Snappy cannot compress them, while Zstandard halves them and
# does best at its lowest level. Parquet v2 uses delta encoding for series with dictionary encoding disabled.
PARQUET_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary#recorded_at": "false",
    "parquet.enable.dictionary#player_count": "false",
    "parquet.enable.dictionary#price_date": "false",
    "parquet.enable.dictionary#days_since_price_event": "false",
}


def materialize_to_parquet(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet. Prefer this to ``materialize`` when a checkpoint would be far larger."""
    work_dir = new_work_dir(df.sparkSession, "rows")
    df.write.options(**PARQUET_WRITE_OPTIONS).parquet(work_dir)
    return df.sparkSession.read.schema(df.schema).parquet(work_dir)


def bulk_materialize_to_parquet(df: DataFrame) -> DataFrame:
    """Run ``materialize_to_parquet`` in ``bounded_task_scope``, so reads can also use bounded tasks."""
    with bounded_task_scope(df):
        return materialize_to_parquet(df)
