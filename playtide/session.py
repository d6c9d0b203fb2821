"""Spark session configuration and the shared directory for checkpoints and intermediate files."""

import atexit
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from urllib.parse import urlsplit
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

# These can only be set when a session starts.
STARTUP_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of an expression takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single build generates far more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "4000",
}

# Applied only to keys that are not already set on the session.
SQL_DEFAULTS = {
    # A reading compresses to about one byte, so Spark's 4 MB minimum split size would put
    # millions of rows into one task while other cores idle.
    "spark.sql.files.openCostInBytes": str(256 * 1024),
    # The same applies to shuffle partitions, where a megabyte holds tens of thousands of rows.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": str(128 * 1024),
    # The two-level aggregate hash map helps with a few thousand short keys. Our aggregations
    # have millions of keys, often containing a file name, and run faster without it.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let a task keep writers open for a few date partitions instead of sorting all its rows.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Unlike INT96, this type has min/max statistics, which time filters use to skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Duplicate keys are valid JSON and must not cause the whole document to be rejected.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Defaults for warehouse sessions. Fact tables consist mostly of hexadecimal keys, which take twice
# the space with Snappy, the default codec for tables written by callers.
WAREHOUSE_DEFAULTS = SQL_DEFAULTS | {"spark.sql.parquet.compression.codec": "zstd"}

_checkpoint_setup_lock = threading.Lock()
_session_conf_lock = threading.RLock()
_shared_conf_lock = threading.Lock()
_previous_conf_values: WeakKeyDictionary[SparkSession, dict[str, list[str]]] = (
    WeakKeyDictionary()
)


def create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session configured for this library."""
    builder = SparkSession.builder.appName("playtide").config(
        map={**STARTUP_CONF, **(settings or {})}
    )
    return configure((builder.master(master) if master else builder).getOrCreate())


def configure(
    spark: SparkSession, defaults: Mapping[str, str] = SQL_DEFAULTS
) -> SparkSession:
    """Apply ``defaults`` to unset keys and set the time zone to UTC, which all warehouse dates use."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings``, restoring the previous values on exit."""
    with _session_conf_lock:
        previous_values = {key: spark.conf.get(key) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in previous_values.items():
                spark.conf.set(key, value)


@contextmanager
def shared_settings(
    spark: SparkSession, choose: Callable[[], Mapping[str, str]]
) -> Iterator[None]:
    """Apply settings like ``session_settings``, without waiting for other threads' contexts to exit.

    ``choose`` returns the settings to apply and sees the overrides of any active contexts.
    Each key is restored when the last context that set it exits.
    """
    with _shared_conf_lock:
        settings = choose()
        previous_values = _previous_conf_values.setdefault(spark, {})
        for key, value in settings.items():
            previous_values.setdefault(key, []).append(spark.conf.get(key))
            spark.conf.set(key, value)
    try:
        yield
    finally:
        with _shared_conf_lock:
            for key in settings:
                value = previous_values[key].pop()
                if not previous_values[key]:
                    spark.conf.set(key, value)


def narrow_row_batch_scope(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context that limits Arrow batches by row count only, for sending narrow rows to Python.

    With any other byte limit, Spark recomputes the batch size after every row, which doubles the cost
    of narrow rows.
    """
    return shared_settings(
        spark, lambda: {"spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1)}
    )


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it then gets a folder that goes when Python exits.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    with _checkpoint_setup_lock:
        current_dir = sc.getCheckpointDir()
        if configured_dir:
            if current_dir is None or urlsplit(configured_dir).path not in current_dir:
                sc.setCheckpointDir(configured_dir)
        elif current_dir is None:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share"
                )
            temp_dir = tempfile.TemporaryDirectory(
                prefix="playtide-", ignore_cleanup_errors=True
            )
            atexit.register(temp_dir.cleanup)
            sc.setCheckpointDir(temp_dir.name)
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory for a job with no explicit output location."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to a reliable checkpoint that survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()
