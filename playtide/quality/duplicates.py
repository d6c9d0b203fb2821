"""Audits of duplicate keys and conflicting values in each raw source."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from playtide.domain import GAME_ID_COL
from playtide.functions.columns import all_not_null, aliased_columns
from playtide.operators.frames import small_task_scope, union_all
from playtide.quality.rules import TableProvider
from playtide.session import materialize
from playtide.staging.prices import PRICE_KEY, extract_price_records

# 2^14 registers give the HyperLogLog sketch a standard error of about 0.8%.
SKETCH_BITS = 14

RAW_TABLES = (
    "hourly_readings",
    "backfill_readings",
    "price_fetches",
    "review_fetches",
    "critic_fetches",
    "monthly_players",
    "detail_fetches",
)


class KeyedRows(NamedTuple):
    """A DataFrame, its natural key, and the value columns that should match across duplicates."""

    rows: DataFrame
    keys: Sequence[str]
    values: Sequence[str]

    def with_whole_key(self) -> DataFrame:
        """Return the rows with no null key columns, as only those can be audited."""
        return self.rows.filter(all_not_null(*self.keys))


def raw_sources(raw: TableProvider) -> dict[str, KeyedRows]:
    """Return the six raw sources, each at the grain that staging uses to deduplicate it."""
    reading_cols = ("recorded_at", "player_count")
    backfill_df = raw["backfill_readings"].select(GAME_ID_COL, *reading_cols)
    return {
        "readings": KeyedRows(
            backfill_df.union(raw["hourly_readings"].select("appid", *reading_cols)),
            [GAME_ID_COL, "recorded_at"],
            ["player_count"],
        ),
        "prices": KeyedRows(
            extract_price_records(raw["price_fetches"]),
            PRICE_KEY,
            ["price_amount", "discount_pct"],
        ),
        "reviews": KeyedRows(
            raw["review_fetches"].selectExpr(GAME_ID_COL, "inline(reviews)"),
            [GAME_ID_COL, "recommendationid"],
            ["timestamp_updated", "voted_up", "votes_up", "playtime_forever"],
        ),
        "critic_reviews": KeyedRows(
            raw["critic_fetches"].selectExpr("inline(reviews)"),
            ["review_id"],
            ["np_score"],
        ),
        "monthly": KeyedRows(
            raw["monthly_players"],
            [GAME_ID_COL, "source", "month_label"],
            ["avg_players", "peak_players"],
        ),
        "details": KeyedRows(raw["detail_fetches"], [GAME_ID_COL], ["data"]),
    }


def duplicate_audit(sources: Mapping[str, KeyedRows]) -> DataFrame:
    """Count rows, distinct keys, duplicates and keys with conflicting values per source.

    Duplicates conflict if a column's min and max differ, or it is null in only some of them. Both checks
    allow partial aggregation before the shuffle, however many duplicates a key has. Each task holds all
    its keys in memory, so the audit is materialized eagerly with the task count scaled to the input size.
    """
    audit_dfs = []
    for name, source in sources.items():
        has_conflict = " OR ".join(
            f"min({column}) < max({column}) OR count({column}) NOT IN (0, count(*))"
            for column in source.values
        )
        grouped_by_key = source.with_whole_key().groupBy(*source.keys)
        audit_dfs.append(
            grouped_by_key.agg(
                *aliased_columns(copies="count(*)", disagree=has_conflict)
            ).agg(
                *aliased_columns(
                    source_name=f"'{name}'",
                    row_count="coalesce(sum(copies), 0)",
                    distinct_keys="count(*)",
                    repeats="row_count - distinct_keys",
                    conflicting_keys="count_if(disagree)",
                )
            )
        )
    audit_df = union_all(audit_dfs)
    with small_task_scope(audit_df):
        return materialize(audit_df)


def duplicate_audit_approx(sources: Mapping[str, KeyedRows]) -> DataFrame:
    """Count rows and estimate distinct keys per source in a single scan, without shuffling input rows."""
    audit_dfs = []
    for name, source in sources.items():
        sketch = f"hll_sketch_agg(xxhash64({', '.join(source.keys)}), {SKETCH_BITS})"
        audit_dfs.append(
            source.with_whole_key().agg(
                *aliased_columns(
                    source_name=f"'{name}'",
                    row_count="count(*)",
                    distinct_keys_est=f"least(hll_sketch_estimate({sketch}), row_count)",
                    repeat_share_est="1 - try_divide(distinct_keys_est, row_count)",
                )
            )
        )
    return union_all(audit_dfs)
