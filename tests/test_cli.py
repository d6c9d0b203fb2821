"""End-to-end tests for the command-line interface."""

import re

import pytest

from playtide.cli import main
from playtide.jobs.build import BUILT_TABLES


@pytest.fixture
def run(spark, tiny_data, tmp_path):
    common_args = [
        "--data",
        tiny_data,
        "--home",
        str(tmp_path),
        "--as-of",
        "2026-10-05T12:00",
    ]
    return lambda *args: main([*common_args, *args])


def test_collected_data_is_visible_to_later_commands(spark, run, tmp_path):
    table_args = ["--tables", "stage_hourly_counts"]
    assert run("fingerprint", "before", *table_args) == 0
    assert run("fingerprint", "unchanged", "--against", "before", *table_args) == 0
    run("collect", "hourly")
    assert run("fingerprint", "after", "--against", "before", *table_args) == 1

    statement = "SELECT * FROM stage_hourly_counts WHERE date(recorded_at) = :day"
    assert (
        run(
            "sql", statement, "--output", f"{tmp_path}/out", "--param", "day=2026-09-27"
        )
        == 0
    )
    assert not spark.read.parquet(f"{tmp_path}/out").isEmpty()


def test_show_prints_report(run, capsys):
    assert run("show", "source_freshness") == 0
    assert "steamcharts_monthly" in capsys.readouterr().out


def test_build_persists_tables_and_test_results_when_data_test_fails(
    run, capsys, caplog
):
    assert run("show", "data_tests") == 1
    assert run("build") == 1
    assert "Data tests failed" in caplog.text
    capsys.readouterr()
    assert run("show", "data_tests") == 0
    assert "game_name_filled" in capsys.readouterr().out
    run("build", "--changed", "critic_fetches")
    assert capsys.readouterr().out.count("rebuilt") == 1
    run("build", "--needed-by", "fact_reviews")
    assert capsys.readouterr().out.count("rebuilt") == 2
    run("build", "--outdated")
    assert capsys.readouterr().out.count("kept") == len(BUILT_TABLES)
    assert run("show", "table_states") == 0
    assert capsys.readouterr().out.count("false") == len(BUILT_TABLES)
    assert run("test", "--forget", "price_filled") == 1
    assert "price_filled" not in capsys.readouterr().out
    assert (
        run(
            "--year",
            "2019",
            "sql",
            "SELECT min(price_date), max(price_date) FROM fact_price_daily",
        )
        == 0
    )
    assert re.search("2019-01-01.*2019-12-31", capsys.readouterr().out)


def test_merge_rejects_out_of_order_batch(run, tiny_data, caplog):
    batch = ("hourly_readings", f"{tiny_data}/hourly_readings.parquet")
    assert run("merge", "1", *batch) == 0
    assert run("merge", "3", *batch) == 1
    assert "before batch 2" in caplog.text


def test_stream_reads_collector_output(run, tmp_path, capsys):
    run("collect", "prices")
    assert (
        run("stream", "prices", f"{tmp_path}/landing/price_history", "--format", "json")
        == 0
    )
    assert "Main Store" in capsys.readouterr().out


def test_collect_rejects_unknown_game(run, caplog):
    assert run("collect", "details", "--games", "5") == 1
    assert "not active: [5]" in caplog.text


def test_refresh_exits_with_error_when_latest_run_is_blocked(run, capsys):
    assert run("refresh", "--since", "2026-10-05") == 1
    assert "blocked by" in capsys.readouterr().out
