"""Tests for the shuffle cost of merging batches of readings."""

from playtide.functions.clock import utc_day
from playtide.jobs.incremental import DATE_COL, ActivityStore
from playtide.staging.readings import backfill_counts
from tests.rows import (
    generate_backfill_readings,
    count_shuffled_rows,
    collect_sorted_rows,
)


def test_overlapping_batches_are_deduplicated_in_hourly_groups(spark, tmp_path):
    readings_table = ActivityStore(spark, str(tmp_path)).readings
    first_df = backfill_counts(generate_backfill_readings(spark)).withColumn(
        DATE_COL, utc_day("recorded_at")
    )
    # Duplicates from the same source file resolve to the highest count, regardless of batch order.
    for batch_df in (
        first_df,
        first_df.withColumn("player_count", first_df.player_count - 1),
    ):
        readings_table.merge(batch_df)
    assert collect_sorted_rows(readings_table.read()) == collect_sorted_rows(first_df)
    assert count_shuffled_rows(readings_table.read()) < first_df.count() / 2
