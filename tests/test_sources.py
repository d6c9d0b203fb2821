"""Tests for scans, the landing zone and stored tables."""

import json
import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from playtide.jobs.landed import with_landed_files
from playtide.plans.warehouse import load_warehouse_at_collection_end
from playtide.session import session_settings
from playtide.sources import landing, tables
from playtide.sources.tables import KeyedTable, StoredTable
from tests.rows import (
    BROADCAST_THRESHOLD_KEY,
    day,
    make_df,
    count_rows_on_disk,
    count_shuffled_rows,
    collect_sorted_rows,
    warehouse,
)


def hourly_rows(spark, num_rows, days):
    """Generate `num_rows` readings, one per game, spread evenly over `days` days and 16 partitions."""
    return spark.range(num_rows, numPartitions=16).selectExpr(
        "id AS appid",
        "xxhash64(id) AS player_count",
        f"timestamp(DATE '{day(0)}' + int(id % {days})) AS recorded_at",
    )


@pytest.mark.parametrize("name", landing.RAW_FEEDS)
def test_landing_zone_round_trip_preserves_rows(spark, small_data, tmp_path, name):
    zone = landing.LandingZone(spark, str(tmp_path))
    feed = landing.RAW_FEEDS[name]
    assert zone.read(feed).isEmpty()
    source_df = load_warehouse_at_collection_end(spark, small_data)[name]
    zone.append(feed, source_df.withColumn("undeclared", F.lit(1)))
    landed_df = (
        zone.read(feed)
        .filter(f"landed_date = date({feed.dated_by})")
        .select(*source_df.columns)
    )
    assert landed_df.count() == source_df.count()
    assert source_df.exceptAll(landed_df).isEmpty()


@pytest.mark.parametrize("name", ["hourly_readings", "price_fetches", "ingestion_log"])
def test_append_is_idempotent_and_read_needs_no_shuffle(
    spark, tiny_data, tmp_path, name
):
    zone = landing.LandingZone(spark, str(tmp_path))
    feed = landing.RAW_FEEDS[name]
    source_df = load_warehouse_at_collection_end(spark, tiny_data)[name]
    for batch_df in (source_df.filter("hash(*) < 0"), source_df):
        zone.append(feed, batch_df)
    landed_files = set(tmp_path.rglob("part-*"))
    for batch_df in (source_df, source_df.limit(0)):
        zone.append(feed, batch_df)
    assert set(tmp_path.rglob("part-*")) == landed_files
    landed_df = with_landed_files(warehouse(spark), zone)[name]
    assert (landed_df.count(), count_shuffled_rows(landed_df)) == (source_df.count(), 0)


def test_landed_file_count_scales_with_data_size_not_task_count(spark, tmp_path):
    def write_and_count_files(num_rows):
        zone = landing.LandingZone(spark, f"{tmp_path}/{num_rows}")
        zone.append(landing.HOURLY_READINGS, hourly_rows(spark, num_rows, days=2))
        return len(zone.read(landing.HOURLY_READINGS).inputFiles())

    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1m"}
    ):
        small_count, medium_count, large_count = map(
            write_and_count_files, (1000, 200_000, 600_000)
        )
    assert small_count == 2 < medium_count < large_count < 32


def test_truncated_json_line_fails_read_with_file_name(spark, tmp_path):
    partition_dir = tmp_path / "price_history/landed_date=2026-10-01"
    partition_dir.mkdir(parents=True)
    # The second line is intentionally truncated.
    (partition_dir / "cut.json").write_text(
        '{"steam_app_id": 1}\n{"steam_app_id": 2, "records": [{'
    )
    with pytest.raises(Exception, match=re.escape("cut.json")):
        landing.LandingZone(spark, str(tmp_path)).read(landing.PRICE_FETCHES).collect()


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    first_snapshot = table.replace(spark.range(2))
    with pytest.raises(Exception, match="stopped half-way"):
        table.replace(
            spark.range(8).selectExpr(
                "IF(id < 7, id, raise_error('stopped half-way')) id"
            )
        )
    assert collect_sorted_rows(table.read()) == [(0,), (1,)]
    table.replace(spark.range(0))
    assert table.read().isEmpty()
    assert collect_sorted_rows(first_snapshot) == [(0,), (1,)]
    assert len(table.unused_folders()) == len(list(tmp_path.glob("data-*"))) - 1


def test_concurrent_commit_with_stale_manifest_is_rejected(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    stale_manifest = table.manifest()
    table.replace(spark.range(1))
    with pytest.raises(FileExistsError):
        table.commit(stale_manifest, folders={})


def test_merge_upserts_whole_rows_and_compacts_old_batches(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.merge(make_df(spark, "id BIGINT, v BIGINT", []))
    assert table.read().columns == ["id", "v"]
    table.merge(spark.range(50_000).selectExpr("id", "xxhash64(id) AS v"))
    initial_row_count = count_rows_on_disk(tmp_path)
    for batch_id in range(12):
        table.merge(
            make_df(
                spark,
                "id BIGINT, v BIGINT",
                [(1, batch_id), (2, None), (None, batch_id)],
            )
        )
    assert collect_sorted_rows(table.read().filter("id IS NULL OR id IN (1, 2)")) == [
        (1, 11),
        (2, None),
        (None, 11),
    ]
    assert table.read().count() == 50_001
    assert len(table.manifest()["folders"]) <= 6
    assert count_rows_on_disk(tmp_path) - initial_row_count < 2 * 12 * 3


def test_read_shuffles_only_rows_overlapping_later_batches(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), ["game", "hour"], ["v DESC"], arrives_by="hour"
    )
    table.merge(
        spark.range(500_000).selectExpr(
            "id % 1000 AS game", "id div 1000 AS hour", "5L AS v"
        )
    )
    table.merge(
        spark.range(990, 1010, 1, 1).selectExpr(
            "id AS game", "7L AS hour", "id % 2 * 10 AS v"
        )
    )
    # Shuffled rows: the batch, its distinct join key values, and the stored rows that match them.
    by_key = ("10m", 20 + 20 + 10)
    by_hour = ("64", 20 + 1 + 1000)
    full_shuffle = ("-1", 20 + 500_000)
    for broadcast_threshold, expected in (by_key, by_hour, full_shuffle):
        with session_settings(spark, {BROADCAST_THRESHOLD_KEY: broadcast_threshold}):
            assert count_shuffled_rows(table.read()) == expected
            assert collect_sorted_rows(table.read().groupBy("v").count()) == [
                (0, 5),
                (5, 499_995),
                (10, 10),
            ]


def test_batches_are_compacted_into_base_at_size_ratio_threshold(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "LEAST_BYTES_TO_FOLD_IN", 0)
    table = KeyedTable(spark, str(tmp_path), ["id"])
    folder_counts = []
    for batch_id, num_rows in enumerate([50_000, 5000, 5000, 5000]):
        table.merge(spark.range(num_rows).selectExpr(f"xxhash64({batch_id}, id) AS id"))
        folder_counts.append(len(table.manifest()["folders"]))
    assert (folder_counts, table.read().count()) == ([1, 2, 3, 1], 65_000)


def test_read_by_day_prunes_month_partitions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["day"], ["v DESC"], day_key="day")
    for value in (2, 1):
        table.merge(
            make_df(spark, "day DATE, v INT", [(day(n), value) for n in range(90)])
        )
    pruned_df = table.read([day(0), day(5)])
    assert collect_sorted_rows(pruned_df) == [(day(0), 2), (day(5), 2)]
    assert all("=2020-01-01/" in path for path in pruned_df.inputFiles())
    assert table.read([]).isEmpty()
