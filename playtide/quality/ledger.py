"""Row count reconciliation: every raw row is either loaded or dropped for one of four reasons."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtide.domain import GAME_ID_COL
from playtide.functions.columns import aliased_columns
from playtide.operators.frames import combine_single_rows, union_all
from playtide.quality.duplicates import RAW_TABLES
from playtide.quality.rules import TableProvider
from playtide.staging.prices import extract_price_records

# The target table that each source's retained rows are loaded into.
TARGET_TABLES = {
    "readings": "fact_player_activity",
    "prices": "fact_price_snapshot",
    "reviews": "fact_reviews",
    "critic_reviews": "fact_critic_review",
    "monthly": "fact_activity_monthly",
    "details": "dim_game",
}
INPUTS = (
    *RAW_TABLES,
    *TARGET_TABLES.values(),
    "game_scope",
    "stage_player_counts",
    "stage_price_history",
    "review_keys",
    "stage_critic_reviews",
    "month_keys",
)


class Funnel(NamedTuple):
    """A source's ``raw_rows`` and ``usable`` counts, as single-row DataFrames, and its ``staged`` rows.

    A source that is filtered after deduplication also has ``winners``, its row count before that filter.
    """

    counts: list[DataFrame]
    staged: DataFrame


def dropped_rows_ledger(tables: TableProvider) -> DataFrame:
    """Count each source's raw rows or array elements by outcome, using the first category that matches.

    ``unusable`` rows are missing a key or value, ``superseded`` rows are removed by deduplication,
    ``filtered`` rows are excluded after deduplication, and ``out_of_scope`` rows belong to a game that
    is not in the dimension. The rest are ``kept``. Evaluating the result fails if ``kept`` differs
    from the target table's row count.
    """
    source_count_dfs = []
    for name, funnel in _build_funnels(tables).items():
        game_counts_df = (
            funnel.staged.groupBy(GAME_ID_COL)
            .count()
            .join(tables["game_scope"], GAME_ID_COL, "left")
        )
        counts_df = combine_single_rows(
            *funnel.counts,
            game_counts_df.agg(
                *aliased_columns(
                    staged="sum(count)",
                    kept="sum(count) FILTER (WHERE game_key IS NOT NULL)",
                )
            ),
            tables[TARGET_TABLES[name]].agg(*aliased_columns(built="count(*)")),
        )
        source_count_dfs.append(
            counts_df.fillna(0).withColumn("source_name", F.lit(name))
        )
    mismatch_message = "format_string('%s: %d rows should be kept, but its table has %d', source_name, kept, built)"
    validated_df = union_all(source_count_dfs, fill_missing=True).filter(
        f"assert_true(kept = built, {mismatch_message}) IS NULL"
    )
    return validated_df.select(
        "source_name",
        "raw_rows",
        *aliased_columns(
            unusable="raw_rows - usable",
            superseded="usable - coalesce(winners, staged)",
            filtered="coalesce(winners, staged) - staged",
            out_of_scope="staged - kept",
        ),
        "kept",
    )


def _build_funnels(tables: TableProvider) -> dict[str, Funnel]:
    def count_rows(
        df: DataFrame, required_col: str, **extra_aggs: str
    ) -> list[DataFrame]:
        return [
            df.agg(
                *aliased_columns(
                    raw_rows="count(*)", usable=f"count({required_col})", **extra_aggs
                )
            )
        ]

    hourly_df, backfill_df = (
        tables[f"{feed}_readings"].select("player_count")
        for feed in ("hourly", "backfill")
    )
    prices_df = tables["price_fetches"]
    details_df = tables["detail_fetches"]
    review_ids_df = tables["review_fetches"].selectExpr(
        "explode(reviews.recommendationid) AS id"
    )
    critic_review_ids_df = tables["critic_fetches"].selectExpr(
        "explode(reviews.review_id) AS id"
    )
    months_df = tables["month_keys"].filter("activity_month IS NOT NULL")
    games_with_details_df = (
        details_df.filter("data IS NOT NULL").select(GAME_ID_COL).distinct()
    )
    return {
        "readings": Funnel(
            count_rows(hourly_df.union(backfill_df), "player_count"),
            tables["stage_player_counts"],
        ),
        "prices": Funnel(
            [
                prices_df.agg(*aliased_columns(raw_rows="sum(array_size(records))")),
                extract_price_records(prices_df).agg(
                    *aliased_columns(usable="count(*)")
                ),
            ],
            tables["stage_price_history"],
        ),
        "reviews": Funnel(count_rows(review_ids_df, "id"), tables["review_keys"]),
        "critic_reviews": Funnel(
            count_rows(critic_review_ids_df, "id", winners="count(DISTINCT id)"),
            tables["stage_critic_reviews"],
        ),
        "monthly": Funnel(
            [
                tables["monthly_players"].agg(*aliased_columns(raw_rows="count(*)")),
                months_df.agg(*aliased_columns(usable="sum(copies)")),
            ],
            months_df,
        ),
        "details": Funnel(count_rows(details_df, "data"), games_with_details_df),
    }
