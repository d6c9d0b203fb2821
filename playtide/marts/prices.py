"""Price fact tables: price changes, daily prices and discount episodes."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtide.domain import GAME_ID_COL, MAIN_SHOP_ID
from playtide.functions.columns import aliased_columns
from playtide.functions.keys import timestamp_key_sql, surrogate_key
from playtide.marts.games import with_game_key
from playtide.operators.dedup import deduplicate_by_key
from playtide.operators.frames import repartition_by_keys, repartition_by_key_range
from playtide.operators.timeseries import (
    explode_date_range,
    forward_fill,
    with_run_number,
)
from playtide.staging.prices import PRICE_KEY

PRICE_STATE_COLUMNS = (
    "price_amount",
    "regular_amount",
    "discount_pct",
    "is_on_sale",
    "currency",
)


def fact_price_snapshot(changes: DataFrame, games: DataFrame) -> DataFrame:
    """Build one row per price change of an in-scope game, across all shops and in each shop's currency."""
    return with_game_key(changes, games, "observed_at").select(
        *PRICE_KEY,
        surrogate_key(
            "itad_game_id", "shop_id", timestamp_key_sql("observed_at")
        ).alias("snapshot_id"),
        "game_key",
        GAME_ID_COL,
        "shop_name",
        "price_amount",
        "price_amount_int",
        "regular_amount",
        "regular_amount_int",
        "discount_pct",
        "currency",
        *aliased_columns(is_on_sale="coalesce(discount_pct > 0, false)"),
    )


def price_spans(
    snapshot: DataFrame, today: date, shop: int = MAIN_SHOP_ID
) -> DataFrame:
    """Convert one shop's price changes into validity intervals (spans) of days, through ``today``.

    The last change of each day sets that day's price, and null fields are forward-filled. Downstream
    models use these spans instead of the much larger daily series they represent.
    """
    changes = snapshot.filter(F.col("shop_id") == shop).withColumn(
        "span_start", F.to_date("observed_at")
    )
    closing_prices = deduplicate_by_key(
        changes.filter(F.col("span_start") <= today),
        [GAME_ID_COL, "span_start"],
        ["observed_at DESC", "itad_game_id DESC"],
    ).select(GAME_ID_COL, "game_key", "span_start", *PRICE_STATE_COLUMNS)
    next_span_start = F.lead("span_start").over(
        Window.partitionBy(GAME_ID_COL).orderBy("span_start")
    )
    spans = closing_prices.withColumn(
        "span_end", F.coalesce(F.date_sub(next_span_start, 1), F.lit(today))
    )
    return forward_fill(spans, [GAME_ID_COL], "span_start", PRICE_STATE_COLUMNS).filter(
        "price_amount IS NOT NULL"
    )


def price_day_key() -> Column:
    """Return the surrogate key column for a game and price date."""
    return surrogate_key(GAME_ID_COL, "price_date").alias("price_day_key")


def fact_price_daily(
    spans: DataFrame,
    recent_days: int = 120,
    aging_days: int = 400,
    *,
    in_ranges: bool = False,
) -> DataFrame:
    """Build one row per game and day since its first known price, including the age of each price.

    With ``in_ranges``, the output is range-partitioned by year and game, ready to be written. Spans are
    split at year boundaries to allow this, and are exploded into days only after the shuffle.
    """
    if in_ranges:
        yearly_spans = spans.selectExpr(
            "*", "explode(sequence(year(span_start), year(span_end))) AS year"
        )
        repartitioned = repartition_by_key_range(yearly_spans, "year", GAME_ID_COL)
        start_sql = "greatest(span_start, make_date(year, 1, 1))"
        end_sql = "least(span_end, make_date(year, 12, 31))"
    else:
        repartitioned = repartition_by_keys(spans, GAME_ID_COL, "span_start")
        start_sql = "span_start"
        end_sql = "span_end"
    daily = repartitioned.withColumn(
        "price_date", explode_date_range(start_sql, end_sql)
    )
    return daily.select(
        GAME_ID_COL,
        "price_date",
        price_day_key(),
        "game_key",
        "price_amount",
        "regular_amount",
        "discount_pct",
        "is_on_sale",
        *aliased_columns(
            last_price_event_date="span_start",
            days_since_price_event="datediff(price_date, span_start)",
            price_freshness=f"""
                CASE WHEN price_amount = 0 THEN 'free'
                     WHEN days_since_price_event <= {recent_days} THEN 'recent'
                     WHEN days_since_price_event <= {aging_days} THEN 'aging'
                     ELSE 'long_static' END""",
        ),
        "currency",
    )


def fact_discount_episode(spans: DataFrame) -> DataFrame:
    """Build one row per run of consecutive discounted days, even if the discount changes within it."""
    discounted = spans.filter("is_on_sale").select(
        "*",
        *aliased_columns(
            span_days="CAST(datediff(span_end, span_start) + 1 AS BIGINT)"
        ),
    )
    episodes = (
        with_run_number(discounted, [GAME_ID_COL], "span_start", "span_end")
        .groupBy(GAME_ID_COL, "game_key", "run_number")
        .agg(
            *aliased_columns(
                sale_start="min(span_start)",
                sale_end="max(span_end)",
                sale_days="sum(span_days)",
                max_discount_pct="max(discount_pct)",
                avg_discount_pct="sum(discount_pct * span_days) / sum(span_days)",
            )
        )
    )
    game_window = Window.partitionBy(GAME_ID_COL).orderBy("sale_start")
    return episodes.select(
        GAME_ID_COL,
        "sale_start",
        surrogate_key(GAME_ID_COL, "sale_start").alias("sale_episode_key"),
        "game_key",
        "sale_end",
        "sale_days",
        "max_discount_pct",
        "avg_discount_pct",
        F.lag("sale_end").over(game_window).alias("prev_sale_end"),
        F.lead("sale_start").over(game_window).alias("next_sale_start"),
    )
