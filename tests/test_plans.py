"""Tests for the physical plan properties that determine scalability on a cluster."""

import re
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from playtide import Warehouse, session
from playtide.jobs import build
from playtide.plans.lineage import PLANS
from playtide.plans.warehouse import load_warehouse_at_collection_end
from playtide.reports.explorer import GAME_SERIES_SQL
from playtide.session import materialize
from tests.rows import (
    BROADCAST_THRESHOLD_KEY,
    make_warehouse,
    collect_sorted_rows,
    warehouse,
)

# These use broadcast hints on DataFrames bounded by the calendar, a fixed list or a row count check.
TABLES_WITH_JOIN_HINTS = {
    "anomaly_breadth",
    "market_anomalies",
    "curve_endpoints",
    "day_boundary_shift",
    "day_boundary_summary",
}

# These use unpartitioned windows, but only over a top-N result or a few summary rows.
TABLES_WITH_SMALL_WINDOWS = {
    "lifecycle_typical_curve",
    "discount_by_depth",
    "discount_outcome_shares",
    "surge_rates",
    "top_discount_lifts",
    "top_anomalies",
    "top_movers",
    "busiest_games",
    "genre_counts",
    "recent_runs",
    "headlines",
}


@pytest.fixture
def explain(spark, capsys):
    """Yield a function that returns a physical plan, with automatic broadcast joins disabled."""

    def get_physical_plan(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    with session.session_settings(spark, {BROADCAST_THRESHOLD_KEY: "-1"}):
        yield get_physical_plan


@pytest.mark.parametrize("name", PLANS)
def test_plan_avoids_non_scalable_operators(tiny_build, explain, name):
    plan = explain(tiny_build.warehouse.plan(name))
    assert "CartesianProduct" not in plan
    assert "NestedLoopJoin" not in plan
    assert not re.search(r"keys?=\[\], functions=\[.*collect_(list|set)", plan)
    assert bool(re.search("Python|Pandas|Arrow", plan)) == (
        name == "anomalies_unmasked"
    )
    assert ("BroadcastExchange" in plan) == (name in TABLES_WITH_JOIN_HINTS)
    unpartitioned_window = re.search(
        r"windowspecdefinition\((specifiedwindowframe|[^,]* (ASC|DESC) )", plan
    )
    assert bool(unpartitioned_window) == (name in TABLES_WITH_SMALL_WINDOWS)


def test_player_counts_use_partial_aggregation_filter_pushdown_and_column_pruning(
    spark, tiny_data, explain
):
    plan = explain(
        load_warehouse_at_collection_end(spark, tiny_data)["stage_player_counts"],
        "formatted",
    )
    assert "partial_max(player_count" in plan
    assert len(re.findall(r"PushedFilters: .*IsNotNull\(player_count\)", plan)) == 2
    assert "ingested_at" not in plan
    assert "game_name" not in plan


def test_daily_activity_filters_deduplicates_and_aggregates_in_two_shuffles(
    spark, tiny_data, capsys
):
    wh = load_warehouse_at_collection_end(spark, tiny_data)
    wh.with_tables({"dim_game": materialize(wh["game_scope"])})[
        "fact_activity_daily"
    ].explain()
    plan_steps = re.findall(
        r"Exchange hashpartitioning\(steam_app_id#\w+, ([a-z_]+)|(LeftSemi)",
        capsys.readouterr().out,
    )
    assert ["".join(step) for step in plan_steps] == [
        "_day",
        "_start",
        "LeftSemi",
        "LeftSemi",
    ]


def test_year_filter_prunes_partitions_and_files_are_sorted(
    spark, tiny_store, tiny_build, explain
):
    single_year_wh = build.with_built_tables(
        make_warehouse(spark), tiny_store, years=[2018]
    )
    for name, layout in build.LAYOUTS.items():
        assert re.search(
            r"PartitionFilters: \[.*stored_period.* = 2018",
            explain(single_year_wh[name], "formatted"),
        )
        full_df = tiny_build.warehouse[name]
        assert (
            single_year_wh[name].count()
            == full_df.where(f"year({layout.time}) = 2018").count()
            > 0
        )
        assert single_year_wh[name].columns == full_df.columns
        for path in full_df.inputFiles():
            arrow_table = pq.ParquetFile(path).read(["steam_app_id", layout.time])
            assert arrow_table == arrow_table.sort_by(
                [(column, "ascending") for column in arrow_table.column_names]
            )


def test_sql_resolves_table_references_and_isolates_warehouses(spark):
    two_game_wh = warehouse(spark, [1, 2], app_list=[(1, "a")])
    three_game_wh = warehouse(spark, [1, 2, 3])
    count_dfs = [
        wh.sql("SELECT count(*) FROM DIM_GAME")
        for wh in (two_game_wh, three_game_wh, two_game_wh)
    ]
    assert [count_df.first()[0] for count_df in count_dfs] == [2, 3, 2]
    for statement in (
        "SELECT * FROM tracked_games t,app_list a",
        "SELECT * FROM/* from stage_log */`Tracked_Games` WHERE 1 IN (SELECT appid FROM(app_list))",
        "WITH dim_game AS (SELECT * FROM IDENTIFIER('tracked_' || 'games')) SELECT * FROM dim_game",
    ):
        assert two_game_wh.sql(statement).count() == 2
    with pytest.raises(AnalysisException, match="no_such_table"):
        two_game_wh.sql("SELECT * FROM app_list, no_such_table")
    assert spark.catalog.listTables() == []


def test_warehouse_requires_as_of(spark):
    with pytest.raises(TypeError, match="as_of"):
        Warehouse(spark, "anywhere")


def test_review_totals_do_not_scan_individual_reviews(spark, tiny_data, explain):
    assert "recommendationid" not in explain(
        load_warehouse_at_collection_end(spark, tiny_data)["dim_game"], "formatted"
    )


def test_bound_parameters_are_pushed_down_and_prevent_sql_injection(
    tiny_build, explain
):
    built_wh = tiny_build.warehouse
    app_id = built_wh["dim_game"].first().steam_app_id
    series_df = built_wh.sql(GAME_SERIES_SQL, game=app_id, year=2026)
    assert explain(series_df, "formatted").count(f"EqualTo(steam_app_id,{app_id})") == 4
    assert set(collect_sorted_rows(series_df, "steam_app_id", "year(point_at)")) == {
        (app_id, 2026)
    }
    assert built_wh.sql(
        "SELECT * FROM dim_game WHERE name = :name", name="' OR ''='"
    ).isEmpty()


def test_work_dir_is_under_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in session.new_work_dir(spark, "test")


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    stub_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_dir(SimpleNamespace(sparkContext=stub_context, conf={}))
