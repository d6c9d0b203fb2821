"""Tests that streaming results match batch results across micro-batches, restarts, late files and replays."""

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from playtide.cli import main
from playtide.plans.warehouse import load_warehouse_at_collection_end
from playtide.sources.landing import PRICE_FETCHES, LandingZone
from playtide.sources.tables import KeyedTable
from playtide.streaming import folds
from playtide.streaming.reconcile import merge_late_readings
from tests.rows import (
    make_df,
    parse_utc,
    raw,
    count_rows_on_disk,
    count_shuffled_rows,
    collect_sorted_rows,
    warehouse,
)


@pytest.fixture
def deliver(spark, tmp_path):
    def land_and_run(stream_fn, df, num_files=2, **options):
        df.repartition(num_files).write.mode("append").parquet(f"{tmp_path}/landed")
        return stream_fn(
            spark,
            folds.FileStreamSource(f"{tmp_path}/landed", **options),
            f"{tmp_path}/target",
        )

    return land_and_run


@pytest.fixture
def batch(spark, tiny_data):
    return load_warehouse_at_collection_end(spark, tiny_data)


def assert_same_rows(actual, expected):
    assert collect_sorted_rows(actual, *expected.columns) == collect_sorted_rows(
        expected
    )


def test_handles_late_and_duplicate_readings(deliver, batch):
    hourly = batch["hourly_readings"]
    is_reexport = "source_file LIKE '%reexport%'"
    deliver(folds.stream_latest_readings, hourly.filter(is_reexport))
    streamed = deliver(folds.stream_latest_readings, hourly, files_per_batch=1)
    assert_same_rows(streamed, batch["stage_hourly_counts"].drop("data_resolution"))


def test_keeps_latest_price_fetch_when_fetches_arrive_out_of_order(
    spark, batch, tmp_path
):
    zone = LandingZone(spark, str(tmp_path))
    source = folds.FileStreamSource(zone.path(PRICE_FETCHES), PRICE_FETCHES.format)
    for date_condition in (">= '2026-10-01'", "< '2026-10-01'"):
        zone.append(
            PRICE_FETCHES,
            batch["price_fetches"].filter(f"fetched_at_utc {date_condition}"),
        )
        streamed = folds.stream_price_changes(spark, source, f"{tmp_path}/target")
    assert_same_rows(streamed, batch["stage_price_history"])


def test_daily_windows_span_batches_and_are_evicted_from_state_when_closed(
    spark, deliver, batch, tmp_path
):
    readings = batch["hourly_activity"]
    cutoff = "TIMESTAMP '2026-10-01 12:00:00'"
    deliver(folds.stream_activity_daily, readings.filter(f"recorded_at < {cutoff}"))
    streamed = deliver(
        folds.stream_activity_daily, readings.filter(f"recorded_at >= {cutoff}")
    )
    expected = batch["fact_activity_daily"].filter("data_resolution = 'hourly'")
    assert_same_rows(expected, streamed.drop("is_closed"))

    open_days = collect_sorted_rows(
        streamed.filter("NOT is_closed"), "steam_app_id", "activity_date"
    )
    assert {day.day for _, day in open_days} == {3, 4, 5}
    state = spark.read.format("statestore").load(f"{tmp_path}/target/checkpoint")
    assert (
        collect_sorted_rows(state, "key.steam_app_id", "date(key.window.start)")
        == open_days
    )


def test_replayed_batch_is_not_double_counted(deliver, batch, monkeypatch):
    ingestion_log = batch["ingestion_log"]
    original_merge = KeyedTable.merge
    deliver(folds.stream_ingestion_monitor, ingestion_log.filter("hash(run_id) < 0"))

    def fail_after_merge(table, df):
        original_merge(table, df)
        raise OSError("stopped before the checkpoint")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "merge", fail_after_merge)
        deliver(
            folds.stream_ingestion_monitor, ingestion_log.filter("hash(run_id) >= 0")
        )
    streamed = deliver(folds.stream_ingestion_monitor, ingestion_log.limit(0))
    assert_same_rows(streamed, batch["hourly_outcomes"])


def test_price_batch_writes_changes_without_rewriting_stored_rows(
    deliver, batch, tmp_path
):
    fetches = batch["price_fetches"]
    stored_count = deliver(folds.stream_price_changes, fetches).count()
    one_record = (
        fetches.filter("total_records > 0")
        .limit(1)
        .withColumn("records", F.slice("records", 1, 1))
    )
    assert deliver(folds.stream_price_changes, one_record).count() == stored_count
    assert count_rows_on_disk(tmp_path / "target/table") == stored_count + 1


def test_daily_stream_respects_files_per_batch_for_backlog(deliver, batch, tmp_path):
    one_day = batch["hourly_activity"].filter("date(recorded_at) = '2026-10-01'")
    streamed = deliver(folds.stream_activity_daily, one_day, files_per_batch=1)
    assert collect_sorted_rows(streamed, "sum(observation_count)") == [
        (one_day.count(),)
    ]
    assert len(list(tmp_path.glob("target/checkpoint/sources/1/[0-9]"))) == 2


@pytest.mark.parametrize("files_per_batch", [1, 2, None])
def test_out_of_order_multi_day_backlog_loses_no_rows(
    spark, deliver, batch, tmp_path, files_per_batch
):
    readings = batch["hourly_activity"]
    streamed = deliver(
        folds.stream_activity_daily,
        readings,
        num_files=6,
        files_per_batch=files_per_batch,
    )
    expected = batch["fact_activity_daily"].filter("data_resolution = 'hourly'")
    assert expected.select("activity_date").distinct().count() >= 10
    assert_same_rows(expected, streamed.drop("is_closed"))
    assert not folds.get_late_readings_table(spark, f"{tmp_path}/target").exists()


def test_failure_during_backlog_does_not_close_days_early(deliver, batch, monkeypatch):
    readings = batch["hourly_activity"]
    original_merge = KeyedTable.merge

    def fail_on_third_batch(table, df, **metadata):
        original_merge(table, df, **metadata)
        if table.manifest()["version"] == 3:
            raise OSError("stopped before the checkpoint")

    monkeypatch.setattr(KeyedTable, "merge", fail_on_third_batch)
    with pytest.raises(StreamingQueryException):
        deliver(folds.stream_activity_daily, readings, 4, files_per_batch=1)
    streamed = deliver(
        folds.stream_activity_daily, readings.limit(0), files_per_batch=1
    )
    assert collect_sorted_rows(streamed, "sum(observation_count)") == [
        (readings.count(),)
    ]


def make_readings_df(spark, *timestamps):
    return make_df(
        spark,
        folds.STAGED_READINGS_SCHEMA,
        [(1, parse_utc(f"2026-10-{ts}"), 7) for ts in timestamps],
    )


def test_late_reading_for_closed_day_is_quarantined_and_reported(
    spark, tiny_data, tmp_path, caplog
):
    def land_and_run(*timestamps):
        make_readings_df(spark, *timestamps).write.mode("append").parquet(
            f"{tmp_path}/landed"
        )
        return main(
            [
                "--data",
                tiny_data,
                "--home",
                str(tmp_path),
                "stream",
                "daily",
                f"{tmp_path}/landed",
            ]
        )

    target = f"{tmp_path}/streams/daily"
    late_timestamps = ["01 11:00", "01 23:59:59.999999"]
    assert land_and_run("01 10:00", "04 00:00") == 0
    assert land_and_run(*late_timestamps, "02 00:00") == 1
    assert "2 reading(s) came for closed days" in caplog.text
    assert collect_sorted_rows(
        folds.get_late_readings_table(spark, target).read()
    ) == collect_sorted_rows(make_readings_df(spark, *late_timestamps))
    daily_activity = folds.stream_activity_daily(
        spark, folds.FileStreamSource(f"{tmp_path}/landed"), target
    )
    columns = ("day(activity_date)", "observation_count", "is_closed")
    assert collect_sorted_rows(daily_activity, *columns) == [
        (1, 1, True),
        (2, 1, False),
        (4, 1, False),
    ]


def test_reconciled_stream_matches_batch_regardless_of_arrival_order(deliver, batch):
    readings = batch["hourly_activity"]
    arrives_first = F.expr("hour(recorded_at) > 5 AND day(recorded_at) != 1")
    on_time = deliver(folds.stream_activity_reconciled, readings.filter(arrives_first))
    assert collect_sorted_rows(
        on_time, "max(late_count)", "bool_or(is_complete_day)"
    ) == [(0, False)]
    streamed = deliver(
        folds.stream_activity_reconciled,
        readings.filter(~arrives_first),
        files_per_batch=1,
    )
    expected = batch["fact_activity_daily"].filter("data_resolution = 'hourly'")
    assert_same_rows(expected, streamed.drop("is_closed", "late_count"))
    late_readings = deliver(folds.stream_late_readings, readings.limit(0))
    assert collect_sorted_rows(
        streamed.filter("late_count > 0"), "sum(late_count)", "every(is_closed)"
    ) == [(late_readings.count(), True)]


def test_future_dated_reading_causes_no_data_loss(spark, tiny_data, tmp_path, capsys):
    command = [
        "--data",
        tiny_data,
        "--home",
        str(tmp_path),
        "stream",
        "daily",
        f"{tmp_path}/landed",
    ]
    for timestamps in (["31 00:00"], ["01 10:00", "01 11:00"]):
        make_readings_df(spark, *timestamps).write.mode("append").parquet(
            f"{tmp_path}/landed"
        )
        assert main([*command, "--with-late"]) == 0
    assert "|1|2026-10-01|7.0|7|7|2|false|true|2|" in capsys.readouterr().out.replace(
        " ", ""
    )


def test_merging_late_readings_shuffles_only_affected_days(spark):
    daily_activity = spark.range(200_000).selectExpr(
        *(
            "id div 2 AS steam_app_id",
            "DATE '2026-10-01' + int(id % 2) AS activity_date",
        ),
        *(
            "2D AS avg_players",
            "3L AS peak_players",
            "1L AS min_players",
            "18L AS observation_count",
        ),
        *("false AS is_complete_day", "true AS is_closed"),
    )
    reconciled = merge_late_readings(
        daily_activity, make_readings_df(spark, "01 00:00", "01 23:00", "02 00:00")
    )
    assert count_shuffled_rows(reconciled) < 20
    assert collect_sorted_rows(
        reconciled.filter("late_count > 0").drop("activity_date")
    ) == [
        (1, 43 / 19, 7, 1, 19, False, True, 1),
        (1, 50 / 20, 7, 1, 20, True, True, 2),
    ]
    assert reconciled.count() == 200_000


def test_row_dropped_by_watermark_raises_error(spark, deliver):
    deliver(folds.stream_activity_daily, make_readings_df(spark, "09 00:00"))
    with pytest.raises(folds.DroppedRowsError, match="dropped 1 row"):
        deliver(
            partial(folds.stream_activity_daily, delay_hours=480),
            make_readings_df(spark, "01 00:00"),
        )


def test_stream_without_input_files_returns_empty_table(spark, tmp_path):
    (tmp_path / "landed").mkdir()
    empty_source = folds.FileStreamSource(f"{tmp_path}/landed")
    assert folds.stream_activity_daily(
        spark, empty_source, f"{tmp_path}/target"
    ).isEmpty()
    games = warehouse(spark, games=[1])["game_scope"]
    assert folds.stream_activity_corrected(
        spark, empty_source, f"{tmp_path}/corrected", games
    ).isEmpty()


def make_hourly_upload(spark, source_file, counts_by_time, game=1):
    rows = [
        {
            "appid": game,
            "recorded_at": parse_utc(f"2026-10-{ts}"),
            "player_count": count,
            "source_file": source_file,
        }
        for ts, count in counts_by_time.items()
    ]
    return raw(spark, "hourly_readings", rows)


def test_correction_retracts_peak_weeks_later_and_survives_restart(
    spark, deliver, monkeypatch
):
    stream_fn = partial(
        folds.stream_activity_corrected, games=warehouse(spark, games=[1])["game_scope"]
    )
    columns = (
        "day(activity_date)",
        "avg_players",
        "peak_players",
        "min_players",
        "observation_count",
    )
    initial_upload = make_hourly_upload(
        spark, "b", {"01 10:00": 900, "01 11:00": 6, "01 12:00": None, "30 10:00": 5}
    )
    assert collect_sorted_rows(
        deliver(stream_fn, initial_upload.union(initial_upload)), *columns
    ) == [(1, 453, 900, 6, 2), (30, 5, 5, 5, 1)]

    original_merge = KeyedTable.merge

    def fail_before_daily_write(table, df):
        original_merge(table, df)
        raise OSError("stopped before the days were written")

    correction = make_hourly_upload(spark, "c", {"01 10:00": 4})
    stale_upload = make_hourly_upload(spark, "a", {"01 11:00": 99})
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "merge", fail_before_daily_write)
        deliver(stream_fn, correction.union(stale_upload))
    daily_activity = deliver(
        stream_fn, make_hourly_upload(spark, "d", {"01 10:00": 3}, game=2)
    )
    assert collect_sorted_rows(daily_activity, *columns) == [
        (1, 5, 6, 4, 2),
        (30, 5, 5, 5, 1),
    ]


def test_cli_streams_raw_feed_into_daily_aggregates(spark, tiny_data, batch, tmp_path):
    batch["hourly_readings"].write.parquet(landing_path := f"{tmp_path}/landed")
    assert (
        main(
            [
                "--data",
                tiny_data,
                "--home",
                str(tmp_path),
                "stream",
                "corrected",
                landing_path,
            ]
        )
        == 0
    )
    target = f"{tmp_path}/streams/corrected"
    games = batch["game_scope"]
    streamed = folds.stream_activity_corrected(
        spark, folds.FileStreamSource(landing_path), target, games
    )
    assert_same_rows(
        batch["fact_activity_daily"].filter("data_resolution = 'hourly'"), streamed
    )
