"""The ``Warehouse``, which resolves raw and derived tables by name."""

import threading
import time
from collections.abc import Callable, Collection, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import ExitStack, nullcontext
from datetime import UTC, date, datetime
from typing import Self

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.logger import PySparkLogger
from pyspark.sql import DataFrame, SparkSession

from playtide.domain import COLLECTION_END
from playtide.operators.frames import bounded_task_scope
from playtide.plans.lineage import (
    PLANS,
    SHARED_IN_BULK,
    SHARED_INPUTS,
    SHARED_STEPS,
    get_input_tables,
    get_scanned_tables,
)
from playtide.session import WAREHOUSE_DEFAULTS, configure, materialize
from playtide.sources.parquet import bulk_materialize_to_parquet, materialize_to_parquet
from playtide.sources.raw import read_raw
from playtide.sources.schemas import RAW_SCHEMAS

# A DataFrame, or a callable that loads it lazily on first access.
TableSource = DataFrame | Callable[[], DataFrame]

# Temporary views are session-scoped, so only one statement is resolved at a time.
_sql_resolution_lock = threading.RLock()


class UnknownTableError(KeyError):
    """Raised when a table is not supplied, has no recipe and cannot be read from raw data."""


class Warehouse:
    """Resolves tables by name, e.g. ``Warehouse(spark, data_dir, as_of=now)["discount_effect"]``.

    A table is derived from the raw tables in ``data_dir`` unless it is overridden in ``tables`` with
    a stored result, newly landed files or any other DataFrame. The system clock is never used as
    the current time: "now" is always ``as_of``.

    Most tables are lazy. Those that read an intermediate result twice, such as for a median or rank
    across all games, checkpoint that result on first access.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str | None = None,
        *,
        as_of: datetime,
        tables: Mapping[str, TableSource] | None = None,
    ):
        if as_of.tzinfo is None:
            raise ValueError("as_of needs a time zone")
        self.spark = configure(spark, WAREHOUSE_DEFAULTS)
        self.data_dir = data_dir
        self.as_of = as_of
        self.seconds: dict[str, float] = {}
        self.storing: Collection[str] = ()
        self.is_in_bulk = False
        self._supplied = dict(tables or {})
        self._frames: dict[str, DataFrame] = {}

    @property
    def today(self) -> date:
        """The UTC date of ``as_of``."""
        return self.as_of.astimezone(UTC).date()

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            source = (
                self._supplied[name] if name in self._supplied else self._derived(name)
            )
            self._frames[name] = source() if callable(source) else source
        return self._frames[name]

    def _derived(self, name: str) -> DataFrame:
        df = self.plan(name)
        return (
            bulk_materialize_to_parquet(df)
            if self.is_in_bulk and name in SHARED_IN_BULK
            else df
        )

    def plan(self, name: str) -> DataFrame:
        """Read the raw table or derive it from its inputs, ignoring any supplied override for it."""
        if name in PLANS:
            return PLANS[name](self.pinned(*SHARED_INPUTS.get(name, ())))
        if name in RAW_SCHEMAS and self.data_dir is not None:
            return read_raw(self.spark, self.data_dir, name)
        raise UnknownTableError(f"This warehouse has no table {name!r}")

    def is_supplied(self, name: str) -> bool:
        """Return whether the table was passed in or persisted, and so is not derived from its inputs."""
        return name in self._supplied

    def with_tables(self, tables: Mapping[str, TableSource]) -> Self:
        """Return a new warehouse with these tables overridden; downstream tables use the overrides."""
        supplied = self._supplied | dict(tables)
        return type(self)(self.spark, self.data_dir, as_of=self.as_of, tables=supplied)

    def without_tables(self, names: Collection[str]) -> Self:
        """Return a new warehouse that drops these overrides and derives the tables from their inputs."""
        supplied = {
            name: source for name, source in self._supplied.items() if name not in names
        }
        return type(self)(self.spark, self.data_dir, as_of=self.as_of, tables=supplied)

    def in_bulk(self) -> Self:
        """Return a bulk-mode warehouse for jobs that read full tables, such as builds, exports and comparisons.

        Bulk mode packs the readings to greatly reduce their shuffle size and computes the price changes once.
        Persisted tables are computed inside ``bounded_task_scope``.
        """
        bulk_warehouse = self.with_tables({})
        bulk_warehouse.is_in_bulk = True
        return bulk_warehouse

    def keeping(
        self, names: Sequence[str], persist_fn: Callable[[str, DataFrame], DataFrame]
    ) -> Self:
        """Persist each of ``names`` with ``persist_fn(name, df)`` and return a warehouse backed by the results.

        ``names`` must be in topological order. Each table gets a thread that waits for its inputs, so
        independent tables are computed concurrently. The returned warehouse's ``seconds`` holds each
        table's duration, excluding that wait. A failure is raised when the failed table, or one
        downstream of it, is accessed.
        """
        warehouse = self.with_tables({})
        warehouse.storing, warehouse.is_in_bulk = names, self.is_in_bulk
        futures: dict[str, Future[DataFrame]] = {}

        def persist_table(
            name: str, input_futures: Sequence[Future[DataFrame]]
        ) -> DataFrame:
            for future in input_futures:
                future.result()
            start_time = time.monotonic()
            df = self[name] if name in self._supplied else warehouse.plan(name)
            with bounded_task_scope(df) if self.is_in_bulk else nullcontext():
                persisted_df = (
                    persist_fn(name, df)
                    if name in names
                    else materialize_to_parquet(df)
                )
            warehouse.seconds[name] = time.monotonic() - start_time
            return persisted_df

        steps = self._with_shared_steps(names)
        with ThreadPoolExecutor(max(len(steps), 1)) as pool:
            for name in steps:
                input_futures = [
                    futures[upstream]
                    for upstream in sorted(
                        get_scanned_tables(get_input_tables(name), futures)
                    )
                ]
                futures[name] = pool.submit(
                    inheritable_thread_target(self.spark)(persist_table),
                    name,
                    input_futures,
                )
                warehouse._supplied[name] = futures[name].result
        for name in set(steps).difference(names):
            del warehouse._supplied[name]
        return warehouse

    def _with_shared_steps(self, names: Sequence[str]) -> list[str]:
        """Return ``names`` with each ``SHARED_STEPS`` table that has several consumers inserted before the first one."""
        steps = list(names)
        for step in SHARED_STEPS:
            consumers = [
                name
                for name in names
                if name not in self._supplied and step in get_input_tables(name)
            ]
            if len(consumers) > 1 and step not in {*names, *self._supplied}:
                steps.insert(steps.index(consumers[0]), step)
        return steps

    def pinned(self, *names: str) -> Self:
        """Return a warehouse with these tables checkpointed, so repeated reads do not recompute them."""
        to_checkpoint = [name for name in names if name not in self._supplied]
        return (
            self.keeping(to_checkpoint, lambda _, df: materialize(df))
            if to_checkpoint
            else self
        )

    def sql(self, statement: str, **parameters: object) -> DataFrame:
        """Run SQL against this warehouse's tables, binding ``:name`` parameters.

        Only the tables that Spark reports as missing are planned. Each is registered as a temporary
        view only until the statement is resolved, so it never leaks to another warehouse. Existing
        views and tables in the session take precedence over warehouse tables with the same name.
        """
        with _sql_resolution_lock, ExitStack() as cleanup:
            error_logger = PySparkLogger.getLogger("SQLQueryContextLogger")
            cleanup.callback(setattr, error_logger, "disabled", error_logger.disabled)
            error_logger.disabled = True
            unregistered = PLANS.keys() | self._supplied.keys() | RAW_SCHEMAS.keys()
            while True:
                try:
                    return self.spark.sql(statement, args=parameters)
                except AnalysisException as error:
                    name = _get_missing_table_name(error)
                    if name not in unregistered:
                        raise
                unregistered.remove(name)
                self[name].createTempView(name)
                cleanup.callback(self.spark.catalog.dropTempView, name)


def load_warehouse_at_collection_end(spark: SparkSession, data_dir: str) -> Warehouse:
    """Return a warehouse over a collected dataset, with ``as_of`` set to the end of collection."""
    return Warehouse(spark, data_dir, as_of=COLLECTION_END)


def _get_missing_table_name(error: AnalysisException) -> str | None:
    if error.getCondition() != "TABLE_OR_VIEW_NOT_FOUND":
        return None
    return error.getMessageParameters()["relationName"].strip("`").lower()
