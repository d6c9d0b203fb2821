"""Staging for price changes. Every fetch returns a game's full history, so most records are duplicates."""

from pyspark.sql import DataFrame

from playtide.domain import GAME_ID_COL
from playtide.functions.columns import (
    all_not_null,
    with_pushdown_barrier,
    aliased_columns,
)
from playtide.functions.parsing import iso_instant
from playtide.operators.dedup import deduplicate_by_key

PRICE_KEY = ("itad_game_id", "shop_id", "observed_at")

# The source sometimes returns a spurious "0.00 at 0% off" record alongside the real price; the second
# sort key ranks it below the real one.
PRICE_DEDUP_ORDER = (
    "fetched_at_utc DESC",
    "price_amount = 0 AND discount_pct = 0",
    "discount_pct DESC",
    "price_amount",
    "source_file DESC",
    "record_no",
)


def extract_price_records(fetches: DataFrame) -> DataFrame:
    """Explode fetches into price records with a non-null game, shop and timestamp, keeping duplicates."""
    records_df = fetches.selectExpr(
        GAME_ID_COL,
        "fetched_at_utc",
        "source_file",
        "posexplode(records) AS (record_no, record)",
    )
    return records_df.select(
        GAME_ID_COL,
        *aliased_columns(
            itad_game_id="record.itad_game_id",
            shop_id="record.shop.id",
            observed_at=with_pushdown_barrier(iso_instant("record.timestamp")),
            shop_name="record.shop.name",
            price_amount="record.deal.price.amount",
            price_amount_int="record.deal.price.amount_int",
            regular_amount="record.deal.regular.amount",
            regular_amount_int="record.deal.regular.amount_int",
            discount_pct="record.deal.cut",
            currency="record.deal.price.currency",
        ),
        "fetched_at_utc",
        "source_file",
        "record_no",
    ).filter(all_not_null(*PRICE_KEY))


def stage_price_history(fetches: DataFrame) -> DataFrame:
    """Deduplicate price changes by source game, shop and timestamp, keeping the latest fetch."""
    deduplicated_df = deduplicate_by_key(
        extract_price_records(fetches), PRICE_KEY, PRICE_DEDUP_ORDER
    )
    return deduplicated_df.drop("source_file", "record_no")
