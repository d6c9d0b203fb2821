"""Tests for validating and building from landed files. All files, including malformed ones, are synthetic."""

import json

import pyarrow as pa
import pytest

from playtide.cli import main
from playtide.jobs import build
from tests.rows import (
    RUN_TIMESTAMP,
    parse_utc,
    raw,
    collect_sorted_rows,
    warehouse,
    write_parquet,
)

SCHEMA = "id BIGINT, at TIMESTAMP, items ARRAY<STRUCT<size INT>>, data STRING"
FILE_NAME_EXPR = "substring_index(file_path, '/', -1)"
PRICE_FILE_PATH = "price_history/2026/10/01/1.json"

VALID_JSON = {
    "plain": '{"id": 1, "at": "2026-10-01T09:00:00Z", "items": [{"size": 2}], "data": "x"}',
    "indented": '\n{\r\n  "id": 1,\n\t"items": []\n}\n\n',
    "marked": '\ufeff{"id": 1}',
    "nulls": '{"id": 1, "at": null, "items": [null, {"size": null}]}',
    "undeclared": '{"id": 1, "more": {"id": "x"}, "items": [{"colour": 3}], "_seal": "x"}',
    "any-data": '{"id": 1, "data": {"id": "unknown", "items": 7}}',
}
MALFORMED_JSON = {
    "empty": "",
    "blank": " \n",
    "cut": '{"id": 1, "items": [{"size": 2}, {"si',
    "unclosed": '{"id": 1',
    "cut-and-mistyped": '{"id": "unknown", "items": [',
    "twice": '{"id": 1}\n{"id": 2}',
    "listed": '{"id": 1}, {"id": 2}',
    "trailing": '{"id": 1}, {"_seal": 0}] and more',
    "array": '[{"id": 1}]',
    "null": "null",
    "quotes": "{'id': 1}",
    "not-utf8": '{"data": "\udcff"}',
}
TYPE_MISMATCH_CASES = {
    "word": ('{"id": "unknown", "items": []}', "id"),
    "number": ('{"id": 1, "items": 7}', "items"),
    "deep": ('{"id": 1, "items": [{"size": 1}, {"size": "big"}]}', "items"),
    "both": ('{"id": 1.5, "at": "yesterday"}', "id, at"),
}


def write_text(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode(errors="surrogateescape"))


@pytest.fixture
def tree(tmp_path):
    """Write files for one game: three readings, two months, a two-day sale, a review and a critic review."""

    def make_price_change(day, discount_pct, amount):
        timestamp = f"2026-10-0{day}T08:00:00Z"
        deal = {"cut": discount_pct, "price": {"amount": amount}}
        return {
            "itad_game_id": "i",
            "timestamp": timestamp,
            "shop": {"id": 61},
            "deal": deal,
        }

    root = tmp_path / "tree"
    metadata = {
        "steam_app_id": 1,
        "fetched_at_utc": RUN_TIMESTAMP,
        "fetched_at": RUN_TIMESTAMP,
    }
    envelopes = {
        "price_history": {
            "records": [
                make_price_change(1, 0, 10),
                make_price_change(2, 50, 5),
                make_price_change(4, 0, 10),
            ]
        },
        "app_details": {"data": {"name": "g", "recommendations": {"total": 42}}},
        "reviews": {"reviews": [{"recommendationid": "r", "playtime_forever": 90}] * 2},
        "critic_reviews": {
            "reviews": [{"review_id": "c", "language": "en-us", "np_score": 80.5}]
        },
    }
    for folder, payload in envelopes.items():
        write_text(root / folder / "2026/10/01/1.json", json.dumps(metadata | payload))
    hours = [parse_utc(f"2026-10-01 0{n}:00") for n in range(2)]
    hourly_dir = root / "player_counts/2026/10/01"
    write_parquet(
        hourly_dir / "a.parquet", appid=[1, 1], recorded_at=hours, player_count=[5, 6]
    )
    write_parquet(
        hourly_dir / "b.parquet", player_count=[8.0], recorded_at=hours[1:], appid=["1"]
    )
    backfill_columns = {
        "steam_app_id": ["1"],
        "recorded_at": [parse_utc("2018-01-01")],
        "player_count": [100.0],
    }
    write_parquet(
        root / "player_counts/backfill/2026/10/01/c.parquet", **backfill_columns
    )
    monthly_columns = {
        "steam_app_id": [1, 1],
        "month_label": ["May 2026", "June 2026"],
        "avg_players": ["1.5", "2"],
    }
    write_parquet(root / "monthly/2026/10/01/d.parquet", **monthly_columns)
    return root


@pytest.fixture
def games(spark):
    return raw(spark, "tracked_games", [{"steam_app_id": 1, "game_name": "g"}])


def test_cli_reports_malformed_files_and_aborts_build(
    spark, tree, tiny_data, tmp_path, capsys
):
    common_args = ["--data", tiny_data, "--tree", str(tree), "--home", str(tmp_path)]
    assert main([*common_args, "validate"]) == 0
    write_text(tree / PRICE_FILE_PATH, "{")
    assert main([*common_args, "validate"]) == main([*common_args, "build"]) == 1
    assert PRICE_FILE_PATH in capsys.readouterr().out
    assert not (tmp_path / "warehouse/tables").exists()
