"""Tests that the per-row cost of full-scan jobs does not grow with table size. All test data is synthetic."""

from contextlib import ExitStack

import pytest

from playtide.jobs import publish
from playtide.operators import frames
from playtide.quality import fingerprints
from playtide.session import (
    materialize,
    session_settings,
    get_shared_dir,
    shared_settings,
)
from tests.rows import (
    BROADCAST_THRESHOLD_KEY,
    RUN_TIMESTAMP,
    make_df,
    generate_backfill_readings,
    count_shuffled_rows,
    get_file_sizes,
    collect_sorted_rows,
    warehouse,
)

NUM_TASKS = 100
PARTITIONS = "spark.sql.shuffle.partitions"
SPLIT = "spark.sql.files.maxPartitionBytes"
HOURLY_ROWS = [
    (1, "g", 5000, "2020-01-31T23:55:00Z", "h"),
    (2, "g", 7, "2021-02-01T00:00:01.5Z", "h"),
]


@pytest.fixture
def large_history(spark, tmp_path, monkeypatch):
    generate_backfill_readings(spark).write.parquet(f"{tmp_path}/readings")
    num_tasks = max(NUM_TASKS, spark.sparkContext.defaultParallelism) + 10
    monkeypatch.setattr(
        frames, "TASK_BYTES", sum(get_file_sizes(tmp_path).values()) // num_tasks
    )
    return spark.read.parquet(f"{tmp_path}/readings")


@pytest.mark.parametrize("partitions", ["1", "200"])
def test_bulk_mode_avoids_shuffling_individual_readings_without_broadcast(
    spark, partitions
):
    games_df = materialize(
        make_df(spark, "steam_app_id BIGINT, game_key STRING", [(1, "one"), (2, "two")])
    )
    tables = {
        "backfill_readings": generate_backfill_readings(spark, games=3, days=40),
        "dim_game": games_df,
    }
    w = warehouse(spark, hourly_readings=HOURLY_ROWS).with_tables(tables)
    expected = {
        name: collect_sorted_rows(w[name])
        for name in ("fact_player_activity", "fact_activity_daily")
    }
    with session_settings(
        spark, {BROADCAST_THRESHOLD_KEY: "-1", PARTITIONS: partitions}
    ):
        bulk = w.in_bulk()
        assert {name: collect_sorted_rows(bulk[name]) for name in expected} == expected
        assert count_shuffled_rows(bulk["fact_player_activity"]) < 5 * 3 * 40


def test_compare_builds_does_not_materialize_readings(spark):
    def list_intermediate_files():
        return {
            path
            for path in get_file_sizes(get_shared_dir(spark))
            if path.suffix == ".parquet"
        }

    readings_df = generate_backfill_readings(spark, games=1, days=3)
    existing_files = list_intermediate_files()
    baseline_build, duplicated_build = (
        warehouse(spark, [1]).with_tables({"backfill_readings": df}).in_bulk()
        for df in (readings_df, readings_df.union(readings_df))
    )
    comparison_df = fingerprints.compare_builds(
        spark, baseline_build, duplicated_build, ["fact_player_activity"]
    )
    assert collect_sorted_rows(comparison_df) == [
        ("fact_player_activity", 3 * 288, 3 * 288, "identical")
    ]
    assert list_intermediate_files() <= existing_files


def test_price_facts_share_one_deduplication(spark, capsys):
    shop, price = {"id": 61}, {"amount": 5}
    records = [
        {
            "itad_game_id": "a",
            "timestamp": timestamp,
            "shop": shop,
            "deal": {"cut": cut, "price": price},
        }
        for timestamp, cut in (
            ("2026-09-01T00:00:00Z", 50),
            ("2026-09-08T00:00:00Z", 0),
        )
    ]
    w = warehouse(
        spark,
        [1],
        price_fetches=[(name, 1, RUN_TIMESTAMP, 2, records) for name in "fg"],
    )
    bulk = w.in_bulk()
    for name in ("fact_price_snapshot", "fact_price_daily", "fact_discount_episode"):
        bulk[name].explain()
        assert "row_number" not in capsys.readouterr().out
        assert collect_sorted_rows(bulk[name]) == collect_sorted_rows(w[name]) != []


def test_compare_builds_scales_partition_count_with_table_size(
    spark, large_history, monkeypatch
):
    def count_partitions():
        return large_history.select("*").rdd.getNumPartitions()

    original_count = count_partitions()
    partition_counts = []
    build = {"readings": large_history}
    monkeypatch.setattr(
        fingerprints,
        "materialize",
        lambda df: partition_counts.append(count_partitions()) or materialize(df),
    )
    comparison_df = fingerprints.compare_builds(spark, build, build, ["readings"])
    assert collect_sorted_rows(comparison_df, "verdict") == [("identical",)]
    assert min(partition_counts) >= NUM_TASKS
    assert count_partitions() == original_count


def test_shared_settings_are_restored_only_after_last_context_exits(spark):
    original_split_size = spark.conf.get(SPLIT)
    with ExitStack() as outer_stack:
        outer_stack.enter_context(shared_settings(spark, lambda: {SPLIT: "2000"}))
        with shared_settings(spark, lambda: {SPLIT: "1000"}):
            outer_stack.close()
            assert spark.conf.get(SPLIT) == "1000"
    assert spark.conf.get(SPLIT) == original_split_size


@pytest.mark.parametrize(
    "forms", [{}, {"readings": lambda w: w["readings"].drop("source_file")}]
)
def test_publish_snapshot_scales_partition_count_with_table_size(
    spark, large_history, forms, tmp_path, monkeypatch
):
    original_split_size = spark.conf.get(SPLIT)
    partition_counts = {}
    original_write = publish.TableSetTransaction.write

    def spy_write(transaction, name, df):
        partition_counts[name] = df.select("*").rdd.getNumPartitions()
        return original_write(transaction, name, df)

    monkeypatch.setattr(publish, "PUBLIC_TABLES", {"readings": "marts"})
    monkeypatch.setattr(publish, "PUBLIC_FORMS", forms)
    monkeypatch.setattr(publish.TableSetTransaction, "write", spy_write)
    w = warehouse(spark, [1]).with_tables({"readings": large_history})
    manifest = publish.publish_snapshot(w, f"{tmp_path}/public")
    assert collect_sorted_rows(manifest, "table_name", "row_count") == [
        ("readings", large_history.count())
    ]
    assert partition_counts["readings"] >= NUM_TASKS
    assert spark.conf.get(SPLIT) == original_split_size
