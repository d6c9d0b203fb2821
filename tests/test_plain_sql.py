"""Tests comparing each query with its plain SQL equivalent on clean, dirty and empty tables."""

import inspect
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from playtide import plain_sql
from playtide.ingest import queries as ingest
from playtide.jobs import queries as jobs
from playtide.jobs.build import BUILT_TABLES
from playtide.marts import queries as marts
from playtide.monitoring import queries as monitoring
from playtide.plans.lineage import PLANS
from playtide.plans.warehouse import load_warehouse_at_collection_end
from playtide.quality import queries as quality
from playtide.reports import queries as reports
from playtide.sources.schemas import RAW_SCHEMAS
from playtide.staging import queries as staging
from tests.compare import assert_matches_sql

SQL_FILES = plain_sql.find_sql_files()
QUERIES = {
    name: query
    for module in (ingest, staging, marts, reports, monitoring, quality, jobs)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}
TABLES_WITH_SQL = [name for name in PLANS if name in SQL_FILES]

# Covered by brute-force, error-bound or fault-injection tests in other files.
QUERIES_WITHOUT_SQL = {
    "monthly_pages_ingest",
    "anomalies_unmasked",
    "player_count_spread_approx",
    "duplicate_audit_approx",
    "warehouse_fingerprints",
    "full_data_test_suite",
    "data_test_offenders",
}

NULLABLE_COLUMNS = {
    "tracked_games": ["is_active", "overrides"],
    "app_list": ["appid", "name"],
    "backfill_readings": ["player_count"],
    "hourly_readings": ["game_name", "player_count"],
    "monthly_players": [
        "steam_app_id",
        "month_label",
        "avg_players",
        "gain",
        "peak_players",
    ],
    "review_fetches": ["query_summary"],
    "detail_fetches": ["data"],
    "api_responses": ["http_status", "body"],
    "ingestion_log": ["source", "stage", "game_id", "status", "rows_affected"],
    "stage_log": ["finished_at", "records_out", "run_results"],
}
TABLES_ALLOWING_DUPLICATES = (
    "app_list",
    "backfill_readings",
    "hourly_readings",
    "monthly_players",
)


def inject_dirty_data(
    table_name: str, table: pa.Table, rng: np.random.Generator
) -> pa.Table:
    """Shuffle rows and, where allowed, inject nulls, duplicates and skew (one row fills about a third of the table)."""
    row_indices = np.arange(table.num_rows)
    if table_name in TABLES_ALLOWING_DUPLICATES:
        row_indices = np.concatenate(
            [
                row_indices,
                rng.choice(row_indices, len(row_indices) // 10),
                [5] * (len(row_indices) // 2),
            ]
        )
    table = table.take(rng.permutation(row_indices))
    for column in NULLABLE_COLUMNS.get(table_name, ()):
        masked_indices = pa.array(
            np.arange(table.num_rows), mask=rng.random(table.num_rows) < 0.08
        )
        column_index = table.schema.get_field_index(column)
        table = table.set_column(
            column_index, column, pc.take(table[column], masked_indices)
        )
    return table


@pytest.fixture(scope="module", params=["messy", "empty"])
def unusual(request, spark, small_data, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp(request.param)
    rng = np.random.default_rng(7)
    for name in RAW_SCHEMAS:
        table = pq.read_table(Path(small_data, f"{name}.parquet"))
        modified_table = (
            inject_dirty_data(name, table, rng)
            if request.param == "messy"
            else table.slice(0, 0)
        )
        pq.write_table(
            modified_table, data_dir / f"{name}.parquet", row_group_size=50_000
        )
    return load_warehouse_at_collection_end(spark, str(data_dir)).pinned(*BUILT_TABLES)


@pytest.mark.parametrize("name", [name for name in QUERIES if name in SQL_FILES])
def test_query_matches_reference_sql(spark, small_data, name):
    assert_matches_sql(
        QUERIES[name](spark, small_data), plain_sql.statement(name), small_data
    )


@pytest.mark.parametrize("name", TABLES_WITH_SQL)
def test_table_built_from_materialized_inputs_matches_reference_sql(unusual, name):
    assert_matches_sql(unusual[name], plain_sql.statement(name), unusual.data_dir)
