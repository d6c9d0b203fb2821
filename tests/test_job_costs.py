"""Tests for job-level shuffle and storage costs. All rows are synthetic."""

from playtide.jobs import publish
from playtide.plans.warehouse import load_warehouse_at_collection_end
from playtide.quality import rules
from playtide.session import materialize
from playtide.sources.landing import DETAIL_FETCHES, LandingZone
from tests.rows import (
    RUN_TIMESTAMP,
    generate_backfill_readings,
    raw,
    count_shuffled_rows,
    get_file_sizes,
    collect_sorted_rows,
    warehouse,
)


def test_daily_prices_and_discounts_reuse_materialized_closing_prices(
    spark, tiny_data, capsys
):
    base_warehouse = load_warehouse_at_collection_end(spark, tiny_data)
    w = base_warehouse.with_tables(
        {"fact_price_snapshot": materialize(base_warehouse["fact_price_snapshot"])}
    )
    table_names = ["fact_price_daily", "fact_discount_episode"]
    built_warehouse = w.keeping(table_names, lambda _, df: df)
    for name in table_names:
        built_warehouse[name].explain()
        assert "observed_at" not in capsys.readouterr().out
        assert (
            collect_sorted_rows(built_warehouse[name])
            == collect_sorted_rows(w[name])
            != []
        )
    assert not built_warehouse.is_supplied("price_spans")


def test_envelopes_land_compressed_alongside_uncompressed_files(spark, tmp_path):
    zone = LandingZone(spark, str(tmp_path))
    data = "a long description " * 500
    partition_dir = tmp_path / DETAIL_FETCHES.folder / "landed_date=2026-01-01"
    partition_dir.mkdir(parents=True)
    (partition_dir / "plain.json").write_text('{"steam_app_id": 0, "data": "older"}')
    envelopes_df = raw(
        spark,
        "detail_fetches",
        [(f"f{game}", game, RUN_TIMESTAMP, data) for game in range(1, 21)],
    )
    for _ in range(2):
        zone.append(DETAIL_FETCHES, envelopes_df)
    landed_rows = collect_sorted_rows(zone.read(DETAIL_FETCHES), "steam_app_id", "data")
    assert landed_rows == [(0, "older"), *((game, data) for game in range(1, 21))]
    assert sum(get_file_sizes(tmp_path).values()) < 20 * len(data) / 10


def test_rule_on_staged_key_shuffles_only_violating_rows(spark, monkeypatch):
    labels = [f"May {year}" for year in range(1900, 2000)] + ["no month"] * 2
    monthly_rows = [
        {"steam_app_id": 1, "source": "steamcharts", "month_label": label}
        for label in labels
    ]
    repartitioned_df = materialize(
        raw(spark, "monthly_players", monthly_rows).repartition(2)
    )
    w = warehouse(spark).with_tables({"monthly_players": repartitioned_df})
    collected_dfs = []
    df_class = type(w["monthly_players"])
    original_collect = df_class.collect
    monkeypatch.setattr(
        df_class, "collect", lambda df: collected_dfs.append(df) or original_collect(df)
    )
    report_df = rules.run_data_tests(
        spark, w, [rules.NotNull("stage_monthly_scrape", "activity_month")]
    )
    assert collect_sorted_rows(report_df, "failures") == [(1,)]
    assert 0 < sum(count_shuffled_rows(df.select("*")) for df in collected_dfs) < 20


def test_snapshot_shuffles_readings_at_daily_grain(spark, tmp_path, monkeypatch):
    w = warehouse(spark, [1]).with_tables(
        {"backfill_readings": generate_backfill_readings(spark, games=1, days=40)}
    )
    shuffled_row_counts = {}
    original_write = publish.TableSetTransaction.write

    def write_spy(transaction, name, table):
        shuffled_row_counts[name] = count_shuffled_rows(table)
        return original_write(transaction, name, table)

    monkeypatch.setattr(publish, "PUBLIC_TABLES", {"fact_activity_daily": "marts"})
    monkeypatch.setattr(publish, "PUBLIC_FORMS", {})
    monkeypatch.setattr(publish.TableSetTransaction, "write", write_spy)
    publish.publish_snapshot(w, str(tmp_path))
    assert shuffled_row_counts["fact_activity_daily"] < 4 * 40
    snapshot = publish.open_snapshot(spark, str(tmp_path))
    assert (
        collect_sorted_rows(snapshot["fact_activity_daily"])
        == collect_sorted_rows(w["fact_activity_daily"])
        != []
    )
