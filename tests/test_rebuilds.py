"""Tests for table selection in partial rebuilds and the effect on stored data test results."""

import re
import shutil
from dataclasses import dataclass

import pytest
from pyspark.sql import functions as F

from playtide import plain_sql
from playtide.jobs import build, publish
from playtide.plans.lineage import EXTRA_DEPENDENCIES, PLANS, affected_by, needed_by
from playtide.plans.warehouse import UnknownTableError
from playtide.quality.rules import InRange, RowRule, Rule
from playtide.quality.suite import ALL_RULES, BUILD_RULES
from playtide.sources.tables import TableSetTransaction
from tests.rows import (
    RUN_TIMESTAMP,
    collect_by_key,
    make_warehouse,
    collect_sorted_rows,
    warehouse,
)

MAX_PRICE_RULE = InRange("fact_price_daily", "price_amount", high=100, name="cheap")
BLOCKING_DATA_TESTS = build.DataTests([*BUILD_RULES, MAX_PRICE_RULE], are_blocking=True)

LIFECYCLE_TABLES = {
    "game_lifecycle",
    "lifecycle_recovery",
    "lifecycle_curve",
    "lifecycle_typical_curve",
}
DISCOUNT_EFFECT_TABLES = {
    "discount_effect",
    "discount_effect_daily",
    "discount_typical",
    "discount_by_depth",
}
DAILY_REPORT_TABLES = {*DISCOUNT_EFFECT_TABLES, "market_anomalies"}


def sources(spark, price, month_label="March 2020"):
    """Return a source warehouse with one game, one price and one scraped month."""
    price_change = {
        "itad_game_id": "i",
        "timestamp": RUN_TIMESTAMP,
        "shop": {"id": 61},
        "deal": {"price": {"amount": price}},
    }
    return warehouse(
        spark,
        [1],
        app_list=[(1, "a name")],
        price_fetches=[("p", 1, RUN_TIMESTAMP, 1, [price_change])],
        monthly_players=[
            (1, "steamcharts", month_label, "7", None, None, None, RUN_TIMESTAMP)
        ],
    )


def get_blocking_failures(built_warehouse):
    return collect_by_key(
        built_warehouse["data_tests"].filter("fails_build"),
        "rule_name",
        "tested_in_version",
    )


@pytest.fixture(scope="module")
def blocked_once(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("blocked")
    initial_build = build.build_warehouse(
        sources(spark, price=None), str(root), BLOCKING_DATA_TESTS
    )
    assert get_blocking_failures(initial_build.warehouse) == {"price_filled": 1}
    return root


@pytest.fixture
def root(blocked_once, tmp_path):
    """Return the path of a stored warehouse whose only blocking failure is a missing price."""
    return str(shutil.copytree(blocked_once, tmp_path / "store"))


@pytest.mark.parametrize(
    ("changed", "expected"),
    [
        (
            "stage_monthly_scrape",
            {"fact_activity_monthly", "activity_health", *LIFECYCLE_TABLES},
        ),
        (
            "stage_player_counts",
            {"fact_player_activity", "fact_activity_daily", *DAILY_REPORT_TABLES},
        ),
        (
            "fact_price_daily",
            {"fact_price_daily", "fact_discount_episode", *DAILY_REPORT_TABLES},
        ),
        ("tracked_scope", set(build.BUILT_TABLES)),
        ("stage_release_contexts", set(build.BUILT_TABLES)),
    ],
)
def test_finds_downstream_tables_when_plan_bypasses_a_table(changed, expected):
    assert affected_by([changed]) & set(build.BUILT_TABLES) == expected


def test_lineage_covers_all_plain_sql_dependencies_of_stored_tables():
    assert {*EXTRA_DEPENDENCIES}.union(*EXTRA_DEPENDENCIES.values()) <= PLANS.keys()
    for name in build.BUILT_TABLES:
        cte_names = set(
            re.findall(r"^(?:WITH )?(\w+) AS \($", plain_sql.statement(name), re.M)
        )
        assert (
            cte_names & PLANS.keys() & plain_sql.find_sql_files().keys()
            <= needed_by([name])
        ), (name)


def test_all_rules_round_trip_through_json():
    assert all(
        Rule.from_json(rule.to_json()).to_json() == rule.to_json() for rule in ALL_RULES
    )


def test_blocking_failure_persists_until_rule_passes_and_new_failures_are_detected(
    spark, root, tmp_path
):
    unrelated_build = build.rebuild_downstream_tables(
        sources(spark, price=5), root, ["critic_fetches"]
    )
    assert get_blocking_failures(unrelated_build.warehouse) == {"price_filled": 1}

    null_price_build = build.rebuild_downstream_tables(
        sources(spark, price=None), root, ["price_fetches"], build.QUICK_TESTS
    )
    assert get_blocking_failures(null_price_build.warehouse) == {"price_filled": 3}
    with pytest.raises(build.BuildError, match="price_filled"):
        publish.publish_snapshot(null_price_build.warehouse, f"{tmp_path}/public")

    high_price_build = build.rebuild_downstream_tables(
        sources(spark, price=500), root, ["price_fetches"]
    )
    assert get_blocking_failures(high_price_build.warehouse) == {"cheap": 4}
    rerun_versions = collect_by_key(
        high_price_build.tests.filter("tested_in_version > 1"),
        "rule_name",
        "tested_in_version",
    )
    assert rerun_versions == {"critic_score_range": 2, "price_filled": 4, "cheap": 4}
    assert (high_price_build.tests.count(), high_price_build.is_publishable()) == (
        len(BLOCKING_DATA_TESTS.rules),
        False,
    )
    assert build.rerun_data_tests(
        sources(spark, price=500), root, forget=["cheap"]
    ).is_publishable()


def test_full_build_with_fewer_tests_still_runs_blocking_tests(spark, root):
    full_build = build.build_warehouse(
        sources(spark, price=500, month_label="Smarch"), root
    )
    assert get_blocking_failures(full_build.warehouse) == {
        "cheap": 2,
        "scrape_month_filled": 2,
    }

    folders_before = build.get_built_tables(spark, root).manifest()["folders"]
    rerun_result = build.rerun_data_tests(sources(spark, price=5), root)
    assert get_blocking_failures(rerun_result.warehouse) == {"cheap": 3}
    folders_after = build.get_built_tables(spark, root).manifest()["folders"]
    assert all(
        folders_after[name] == folders_before[name] for name in build.BUILT_TABLES
    )


def test_passing_results_become_stale_when_table_is_replaced_manually(spark, root):
    tables = build.get_built_tables(spark, root)
    transaction = TableSetTransaction(tables, keep=tables.tables())
    transaction.write("dim_game", tables.tables()["dim_game"]().limit(0))
    transaction.commit()
    results = build.with_built_tables(make_warehouse(spark), root)["data_tests"]
    assert collect_by_key(
        results.filter("is_stale"), "rule_name", "status", "fails_build"
    ) == dict.fromkeys(
        [
            "game_name_filled",
            "positivity_range",
            "review_game_known",
            "tracked_game_known",
        ],
        ("pass", True),
    )


def test_failure_between_table_writes_and_data_tests_commits_nothing(
    spark, root, monkeypatch
):
    def raise_os_error(*_):
        raise OSError("stopped")

    manifest_before = build.get_built_tables(spark, root).manifest()
    monkeypatch.setattr(build.gate, "run_data_tests", raise_os_error)
    with pytest.raises(OSError, match="stopped"):
        build.rebuild_downstream_tables(
            sources(spark, price=5), root, ["critic_fetches"]
        )
    assert build.get_built_tables(spark, root).manifest() == manifest_before


def test_rule_of_unregistered_kind_becomes_stale(spark, root):
    @dataclass(frozen=True)
    class IsEven(RowRule):
        kind = "even"

        def is_broken(self):
            return F.expr(self.column) % 2 == 1

    raw = sources(spark, price=5)
    custom_rules = [IsEven("fact_critic_review", "outlet_id", name="own")]
    assert "own" not in get_blocking_failures(
        build.rerun_data_tests(
            raw, root, build.DataTests(custom_rules, are_blocking=True)
        ).warehouse
    )
    del Rule._kinds[IsEven.kind]
    assert (
        get_blocking_failures(
            build.rebuild_downstream_tables(raw, root, ["critic_fetches"]).warehouse
        )["own"]
        == 2
    )


def test_upstream_rebuild_includes_only_report_and_its_dependencies(spark, root):
    raw = sources(spark, price=5)
    with pytest.raises(UnknownTableError):
        build.rebuild_tables(raw, root, ["discounts"], "upstream")
    with pytest.raises(ValueError, match="downstream or upstream"):
        build.rebuild_tables(raw, root, ["discount_effect"], "sideways")
    result = build.rebuild_tables(raw, root, ["discount_effect"], "upstream")
    assert collect_by_key(
        result.sizes.filter("action = 'rebuilt'"),
        "table_name",
        "rows_before",
        "row_count",
    ) == {
        "dim_game": (1, 1),
        "fact_player_activity": (0, 0),
        "fact_activity_daily": (0, 0),
        "fact_price_snapshot": (1, 1),
        "fact_price_daily": (0, 5),
        "fact_discount_episode": (0, 0),
        "discount_effect": (0, 0),
    }
    assert result.is_publishable()


def test_tables_stay_stale_until_rebuilt(spark, root, tmp_path, caplog):
    def get_stale_tables(result):
        return collect_by_key(
            result.warehouse["table_states"].filter("is_outdated"),
            "table_name",
            "changed_inputs",
        )

    def get_rebuilt_tables(result):
        return {
            name
            for (name,) in collect_sorted_rows(
                result.sizes.filter("action = 'rebuilt'"), "table_name"
            )
        }

    raw = sources(spark, price=5)
    partial_build = build.rebuild_tables(raw, root, ["fact_price_snapshot"], "upstream")
    direct_dependents = dict.fromkeys(
        ["fact_price_daily", "fact_discount_episode"], ["fact_price_snapshot"]
    )
    assert get_rebuilt_tables(partial_build) == {"dim_game", "fact_price_snapshot"}
    assert get_stale_tables(partial_build) == direct_dependents | dict.fromkeys(
        DAILY_REPORT_TABLES, []
    )
    publish.publish_snapshot(partial_build.warehouse, f"{tmp_path}/public")
    assert re.search(
        "older than their inputs: discount_by_depth, .*fact_price_daily", caplog.text
    )

    assert get_stale_tables(
        build.rebuild_tables(raw, root, ["fact_price_snapshot"], "upstream")
    ) == get_stale_tables(partial_build)
    refreshed_build = build.rebuild_stale_tables(raw, root)
    assert (get_rebuilt_tables(refreshed_build), get_stale_tables(refreshed_build)) == (
        get_stale_tables(partial_build).keys(),
        {},
    )
    assert (
        collect_sorted_rows(refreshed_build.warehouse["fact_price_daily"])
        == collect_sorted_rows(raw["fact_price_daily"])
        != []
    )
    assert get_rebuilt_tables(build.rebuild_stale_tables(raw, root)) == set()


def test_staging_table_correction_propagates_downstream(spark, root):
    raw = sources(spark, price=None)
    corrected_tables = {
        "stage_monthly_scrape": raw["stage_monthly_scrape"].withColumn(
            "avg_players", F.lit(9.0)
        )
    }
    result = build.rebuild_downstream_tables(
        raw.with_tables(corrected_tables), root, corrected_tables
    )
    assert collect_sorted_rows(
        result.warehouse["fact_activity_monthly"], "avg_players"
    ) == [(9.0,)]
