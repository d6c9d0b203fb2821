"""Tests that operations holding rows in memory are partitioned according to input size."""

import uuid

import pytest

from playtide.operators import frames
from playtide.quality import duplicates
from tests.rows import generate_backfill_readings, get_file_sizes

NUM_TASKS = 20


@pytest.fixture
def readings(spark, tmp_path, monkeypatch):
    generate_backfill_readings(spark).write.parquet(f"{tmp_path}/readings")
    monkeypatch.setattr(
        frames, "TASK_BYTES", sum(get_file_sizes(tmp_path).values()) // (NUM_TASKS + 2)
    )
    return spark.read.parquet(f"{tmp_path}/readings")


def test_small_task_scope_restores_partitioning_on_exit(readings):
    def get_partition_counts():
        return [
            df.rdd.getNumPartitions()
            for df in (readings.select("*"), frames.repartition_by_keys(readings))
        ]

    original_counts = get_partition_counts()
    with frames.small_task_scope(readings):
        assert min(get_partition_counts()) >= NUM_TASKS
    assert get_partition_counts() == original_counts


def test_duplicate_audit_task_count_scales_with_source_size(spark, readings):
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    source = duplicates.KeyedRows(
        readings, ["steam_app_id", "recorded_at"], ["player_count"]
    )
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        (audit,) = duplicates.duplicate_audit({"readings": source}).collect()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stage_ids = (
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    )
    assert (
        max(tracker.getStageInfo(stage_id).numTasks for stage_id in stage_ids)
        >= NUM_TASKS
    )
    assert (audit.distinct_keys, audit.repeats) == (readings.count(), 0)
