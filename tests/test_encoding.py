"""Tests for on-disk storage size per row."""

import pyarrow.parquet as pq

from playtide.sources.tables import TableSetTransaction, TableSet
from tests.rows import (
    generate_backfill_readings,
    get_file_sizes,
    collect_sorted_rows,
    warehouse,
)


def build_sorted_activity(spark):
    w = warehouse(spark, [1, 2, 3]).with_tables(
        {"backfill_readings": generate_backfill_readings(spark)}
    )
    return w["fact_player_activity"].orderBy("steam_app_id", "recorded_at")


def test_stored_row_size_is_close_to_16_byte_key_size(spark, tmp_path):
    expected = collect_sorted_rows(build_sorted_activity(spark))
    assert (
        collect_sorted_rows(
            TableSetTransaction(TableSet(spark, str(tmp_path))).write(
                "fact", build_sorted_activity(spark)
            )
        )
        == expected
    )
    assert sum(get_file_sizes(tmp_path).values()) < 20 * len(expected)
    keys = pq.read_table(next(tmp_path.glob("data-*/fact")))["activity_key"]
    assert sorted(keys.to_pylist()) == sorted(row[2] for row in expected)


def test_direct_parquet_write_is_smaller_than_uncompressed_key_strings(spark, tmp_path):
    build_sorted_activity(spark).write.parquet(f"{tmp_path}/fact")
    assert (
        sum(get_file_sizes(tmp_path).values())
        < 30 * generate_backfill_readings(spark).count()
    )
