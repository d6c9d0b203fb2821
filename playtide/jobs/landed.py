"""Extend a warehouse's raw tables with the landed files and run logs produced by this library's jobs."""

from collections.abc import Collection
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtide.jobs.history import RunHistory
from playtide.plans.warehouse import Warehouse
from playtide.sources.landing import RAW_FEEDS, LandingZone


def with_landed_files(
    warehouse: Warehouse,
    zone: LandingZone,
    until: datetime | None = None,
    days: Collection[date] | None = None,
) -> Warehouse:
    """Return ``warehouse`` with the landing zone's files added to its raw tables.

    If given, ``days`` limits which dates are read and ``until`` excludes files from later runs.
    """

    def load_extended_table(name: str) -> DataFrame:
        landed_df = zone.read(RAW_FEEDS[name], days)
        if until:
            landed_df = landed_df.filter(
                F.col("run_at").isNull() | (F.col("run_at") <= until)
            )
        return _union_with_table(
            warehouse, name, landed_df.drop("run_at", "landed_date")
        )

    landed_tables = [name for name, feed in RAW_FEEDS.items() if zone.holds(feed)]
    return warehouse.with_tables(
        {name: partial(load_extended_table, name) for name in landed_tables}
    )


def with_run_history(warehouse: Warehouse, history: RunHistory) -> Warehouse:
    """Return ``warehouse`` with the recorded stage logs and build results added for the monitoring tables."""
    history_tables = {"stage_log": history.stages, "build_result_rows": history.results}
    return warehouse.with_tables(
        {
            name: partial(_union_with_table, warehouse, name, table.read())
            for name, table in history_tables.items()
            if table.exists()
        }
    )


def _union_with_table(warehouse: Warehouse, name: str, rows: DataFrame) -> DataFrame:
    return warehouse[name].unionByName(rows, allowMissingColumns=True)
