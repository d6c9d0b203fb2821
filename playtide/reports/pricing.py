"""Pricing reports: sale periods and player activity on sale days versus regular days."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtide.domain import GAME_ID_COL, MAIN_SHOP_ID
from playtide.functions.columns import aliased_columns
from playtide.marts.activity import filter_complete_5min_days
from playtide.operators.dedup import deduplicate_by_key
from playtide.operators.ranking import with_row_number
from playtide.operators.timeseries import join_days_to_intervals


def current_discounts(spans: DataFrame, games: DataFrame) -> DataFrame:
    """Rank the games on sale today, largest discount first. Each game's last span ends today."""
    active_sales = deduplicate_by_key(spans, [GAME_ID_COL], ["span_start DESC"]).filter(
        "is_on_sale"
    )
    offers = active_sales.join(games.select(GAME_ID_COL, "name"), GAME_ID_COL).select(
        GAME_ID_COL,
        "name",
        *aliased_columns(price_date="span_end"),
        "price_amount",
        "regular_amount",
        "discount_pct",
        "currency",
    )
    ranked = with_row_number(offers, [], ["discount_pct DESC", GAME_ID_COL], "position")
    return ranked.select(GAME_ID_COL, "position", *offers.drop(GAME_ID_COL).columns)


def sale_starts(
    snapshot: DataFrame, shop: int = MAIN_SHOP_ID, min_events: int = 3
) -> DataFrame:
    """Count each game's transitions from full price to a discount, using price change events.

    Events are ordered within each game-day and the sale state is then carried across days, so no
    task sorts a game's full event history.
    """
    changes = snapshot.filter(F.col("shop_id") == shop).withColumn(
        "day", F.to_date("observed_at")
    )
    day_window = (
        f"OVER (PARTITION BY {GAME_ID_COL}, day ORDER BY observed_at, itad_game_id)"
    )
    daily_stats = (
        changes.select(
            "*",
            *aliased_columns(
                before=f"lag(is_on_sale) {day_window}",
                after=f"lead(is_on_sale) {day_window}",
            ),
        )
        .groupBy(GAME_ID_COL, "day")
        .agg(
            *aliased_columns(
                events="count(*)",
                later_starts="count_if(is_on_sale AND NOT before)",
                opens_on_sale="bool_or(is_on_sale AND before IS NULL)",
                closes_on_sale="bool_or(is_on_sale AND after IS NULL)",
                deepest="max(discount_pct)",
                first_at="min(observed_at)",
            )
        )
    )
    was_on_sale = (
        f"lag(closes_on_sale, 1, false) OVER (PARTITION BY {GAME_ID_COL} ORDER BY day)"
    )
    starts_sql = f"later_starts + IF(opens_on_sale AND NOT {was_on_sale}, 1, 0)"
    return (
        daily_stats.select("*", *aliased_columns(starts=starts_sql))
        .groupBy(GAME_ID_COL)
        .agg(
            *aliased_columns(
                price_events="sum(events)",
                sale_starts="sum(starts)",
                deepest_discount_pct="max(deepest)",
                first_observed_at="min(first_at)",
            )
        )
        .filter(f"price_events >= {min_events}")
    )


def sale_vs_regular_days(spans: DataFrame, daily: DataFrame) -> DataFrame:
    """Compute each game's mean player count on discounted and regular days."""
    days_with_prices = join_days_to_intervals(
        filter_complete_5min_days(daily),
        spans,
        [GAME_ID_COL],
        "activity_date",
        ("span_start", "span_end"),
    )
    return days_with_prices.groupBy(GAME_ID_COL, "is_on_sale").agg(
        *aliased_columns(days="count(*)", avg_players="avg(avg_players)")
    )


def fine_history_ranges(daily: DataFrame) -> DataFrame:
    """Return each game's first and last complete day of five-minute history."""
    bounds = aliased_columns(
        range_start="min(activity_date)", range_end="max(activity_date)"
    )
    return filter_complete_5min_days(daily).groupBy(GAME_ID_COL).agg(*bounds)


def episodes_in_range(episodes: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return the sales that overlap their game's range. A sale ends at midnight after its last day."""
    return (
        episodes.join(ranges, GAME_ID_COL)
        .filter("date_add(sale_end, 1) >= range_start AND sale_start <= range_end")
        .select(
            GAME_ID_COL,
            "sale_start",
            "sale_end",
            "max_discount_pct",
            "range_start",
            "range_end",
        )
    )
