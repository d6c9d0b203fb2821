"""Tests for backfilling five-minute history. All input files, including malformed ones, are synthetic."""

import pytest

from playtide.ingest import backfill
from playtide.session import session_settings, get_shared_dir
from playtide.sources import filesystem, landing
from tests.rows import (
    BROADCAST_THRESHOLD_KEY,
    by_game,
    parse_utc,
    count_shuffled_rows,
    get_file_sizes,
    collect_sorted_rows,
    warehouse,
)

HEADER = "Time,Playercount\n"
GOOD_LINE = "2018-01-01 00:00,1\n"


@pytest.fixture
def zone(spark, tmp_path):
    return landing.LandingZone(spark, str(tmp_path / "landing"))


@pytest.fixture
def load(spark, zone, tmp_path):
    def write_and_load(files, games, day=1):
        for name, text in files.items():
            path = tmp_path / "history 2020" / f"{name}.csv"
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_bytes(text.encode())
        active_games_df = warehouse(spark, games)["active_games"]
        loaded_at = parse_utc(f"2026-10-0{day}")
        outcomes_df = backfill.ingest_backfill(
            str(tmp_path / "history 2020"), active_games_df, zone, loaded_at
        )
        assert outcomes_df.filter(
            "(status = 'error') != (error_message IS NOT NULL)"
        ).isEmpty()
        return by_game(outcomes_df, "status", "rows_loaded", "player_sum")

    return write_and_load


@pytest.mark.parametrize("at_once", [1, backfill.FILES_PER_DELIVERY])
def test_cleans_files_and_loads_each_game_once_for_any_batch_size(
    load, zone, monkeypatch, at_once
):
    monkeypatch.setattr(backfill, "FILES_PER_DELIVERY", at_once)
    lines = [
        "2017-12-14 01:05,0",
        "2017-12-14 01:05,4",
        "2017-12-14 01:10,0",
        ",3",
        "",
        "2018-01-01 00:00,",
    ]
    files = {
        1: "\n".join([" TIME ,playerCount", *lines, "2018-01-01 00:05,6.0"]),
        2: HEADER,
        9: "of,an\nuntracked,game",
        "notes": 'about,"this\nset,,,',
    }
    assert load(files, [1, 2, 3]) == {
        1: ("success", 3, 10),
        2: ("success", 0, 0),
        3: ("no_coverage", 0, 0),
    }
    second_run = load({3: HEADER + GOOD_LINE}, [1, 2, 3], day=2)
    assert second_run == {
        1: ("skipped", 0, 0),
        2: ("skipped", 0, 0),
        3: ("success", 1, 1),
    }
    landed_df = zone.read(landing.BACKFILL_READINGS)
    assert collect_sorted_rows(
        landed_df, "steam_app_id", "day(landed_date)", "data_resolution"
    ) == [
        *[(1, 1, "5min")] * 3,
        (3, 2, "5min"),
    ]
    assert zone.read(landing.INGESTION_LOG).count() == 6


def test_malformed_file_fails_only_its_game_atomically_and_loads_after_fix(load, zone):
    valid_files = {
        1: "Playercount,Time\n1,2018-01-01 00:00\n",
        2: '\ufeff"Note, if any","Time","Playercount"\r\n"a, b","2018-01-01 00:00","1"\r\n',
    }
    malformed_files = {
        3: "",
        4: "Time,Players\n" + GOOD_LINE,
        5: HEADER + GOOD_LINE + "yesterday,5\n",
        6: GOOD_LINE + HEADER,
        7: HEADER + GOOD_LINE + HEADER,
        "8/late": "Time\n2018-01-01 00:00\n",
    }
    first_run = load(
        valid_files | malformed_files | {"8/early": HEADER + GOOD_LINE}, range(1, 9)
    )
    assert first_run == {
        game: ("success", 1, 1) if game in valid_files else ("error", 0, 0)
        for game in range(1, 9)
    }
    assert zone.read(landing.BACKFILL_READINGS).count() == 2
    assert (
        zone.read(landing.INGESTION_LOG).filter("error_message IS NOT NULL").count()
        == 6
    )

    second_run = load(
        dict.fromkeys(malformed_files, HEADER + GOOD_LINE), range(1, 9), day=2
    )
    assert list(second_run.values()) == [("skipped", 0, 0)] * 2 + [
        ("success", 1, 1)
    ] * 5 + [("success", 2, 2)]


@pytest.mark.parametrize("writes_before_the_stop", [1, 2])
def test_retry_after_failure_between_writes_creates_no_duplicates(
    load, zone, monkeypatch, writes_before_the_stop
):
    files = {1: HEADER + GOOD_LINE * 2, 2: HEADER + GOOD_LINE}
    completed_writes = []

    def inject_failure(write):
        def write_or_fail(*args):
            if len(completed_writes) == writes_before_the_stop:
                raise OSError("stopped")
            completed_writes.append(write(*args))

        return write_or_fail

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(landing, "_write", inject_failure(landing._write))
        patch.setattr(filesystem, "create_file", inject_failure(filesystem.create_file))
        load(files, [1, 2])
    assert zone.read(landing.BACKFILL_READINGS).isEmpty()
    assert load(files, [1, 2]) == {1: ("success", 2, 2), 2: ("success", 1, 1)}
    assert zone.read(landing.BACKFILL_READINGS).count() == 3


def test_restart_keeps_committed_batches_and_scans_only_remaining_files(
    load, zone, monkeypatch
):
    files = dict.fromkeys(range(1, 7), HEADER + GOOD_LINE)
    files_scanned = []
    with_headers = backfill.with_headers

    def fail_on_second_batch(pending, lines_df):
        scan_df = lines_df.select("file")
        scan_df.collect()
        scan_node = scan_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        files_scanned.append(scan_node.metrics().apply("numFiles").value())
        if len(files_scanned) == 2:
            raise OSError("stopped")
        return with_headers(pending, lines_df)

    monkeypatch.setattr(backfill, "FILES_PER_DELIVERY", 5)
    monkeypatch.setattr(backfill, "with_headers", fail_on_second_batch)
    with pytest.raises(OSError, match="stopped"):
        load(files, files)
    statuses = [status for status, *_ in load(files, files).values()]
    assert files_scanned == [
        statuses.count("skipped"),
        *[statuses.count("success")] * 2,
    ]
    assert zone.read(landing.BACKFILL_READINGS).count() == 6


def test_reports_unparseable_player_counts(spark, zone, tmp_path, caplog):
    (tmp_path / "history").mkdir()
    lines = [f"2018-01-01 00:05,{count}\n" for count in ("many", "NaN", "", " ")]
    (tmp_path / "history/1.csv").write_text("".join([HEADER, GOOD_LINE, *lines]))
    (tmp_path / "history/2.csv").write_text(HEADER + GOOD_LINE)
    active_games_df = warehouse(spark, [1, 2])["active_games"]
    outcomes_df = backfill.ingest_backfill(
        f"{tmp_path}/history", active_games_df, zone, parse_utc("2026-10-01")
    )
    assert by_game(outcomes_df, "rows_loaded", "unreadable_counts") == {
        1: (1, 2),
        2: (1, 0),
    }
    assert "2 line(s) of 1 game(s)" in caplog.text


def test_load_avoids_shuffling_lines_or_materializing_them_at_full_size(
    spark, load, monkeypatch
):
    existing_files = get_file_sizes(get_shared_dir(spark))
    original_write = landing._write
    write_metrics = []

    def spy_write(feed, df, directory):
        new_bytes = sum(
            size
            for path, size in get_file_sizes(get_shared_dir(spark)).items()
            if path not in existing_files
        )
        write_metrics.append((count_shuffled_rows(df), new_bytes))
        original_write(feed, df, directory)

    monkeypatch.setattr(landing, "_write", spy_write)
    with session_settings(spark, {BROADCAST_THRESHOLD_KEY: "-1"}):
        assert load({1: HEADER + GOOD_LINE * 20_000}, [1]) == {
            1: ("success", 20_000, 20_000)
        }
    shuffled_rows, materialized_bytes = write_metrics[0]
    assert shuffled_rows == 0
    assert materialized_bytes < len(GOOD_LINE) * 20_000 / 4
