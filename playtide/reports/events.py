"""Anomaly reports that relate flagged days to market-wide moves, discounts and known events."""

from collections.abc import Collection, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtide.domain import GAME_ID_COL
from playtide.functions.clock import utc_day
from playtide.functions.columns import with_pushdown_barrier, aliased_columns
from playtide.functions.keys import surrogate_key
from playtide.operators.dedup import deduplicate_by_key
from playtide.operators.frames import create_literal_df, scalar, fill_missing_labels
from playtide.operators.ranking import top_n
from playtide.operators.timeseries import explode_date_range, join_days_to_intervals
from playtide.session import materialize

ANOMALY_KINDS = ("market_wide", "surge", "drop")
GAME_DAY_KEY = [GAME_ID_COL, "activity_date"]
MAX_BROADCAST_FLAGS = 1_000_000


class KnownEvent(NamedTuple):
    """A dated event for one game, or for all games if ``game`` is ``None``."""

    game: int | None
    day: date
    label: str


def with_market_breadth(scores: DataFrame, min_games: int = 3) -> DataFrame:
    """Add the number of games flagged with the same date and direction, and a market-wide flag."""
    breadth = (
        scores.filter("is_anomaly")
        .groupBy("activity_date", "direction", "is_anomaly")
        .agg(*aliased_columns(games_flagged_same_day="count(*)"))
    )
    # Safe to broadcast: at most two rows per date, regardless of the number of games.
    joined = scores.join(
        F.broadcast(breadth), ["activity_date", "direction", "is_anomaly"], "left"
    )
    return joined.select(
        "*",
        *aliased_columns(
            is_market_wide=f"coalesce(games_flagged_same_day >= {min_games}, false)"
        ),
    )


def market_anomalies(
    days: DataFrame, episodes: DataFrame, games: DataFrame, release_days: int = 7
) -> DataFrame:
    """Enrich the output of ``with_market_breadth`` with any active sale and a near-release flag."""
    sales = episodes.select(GAME_ID_COL, "sale_start", "sale_end", "max_discount_pct")
    days_with_sales = join_days_to_intervals(
        days.join(games.select(GAME_ID_COL, "game_key", "release_date"), GAME_ID_COL),
        sales,
        [GAME_ID_COL],
        "activity_date",
        ("sale_start", "sale_end"),
        "left",
    )
    return days_with_sales.select(
        *GAME_DAY_KEY,
        surrogate_key(*GAME_DAY_KEY).alias("anomaly_key"),
        "game_key",
        "avg_players",
        "baseline_players",
        "anomaly_status",
        "z_score",
        "is_anomaly",
        "direction",
        "games_flagged_same_day",
        "is_market_wide",
        *aliased_columns(during_sale="sale_start IS NOT NULL"),
        "sale_start",
        *aliased_columns(
            sale_discount_pct="max_discount_pct",
            near_release=f"""
                coalesce(abs(datediff(activity_date, release_date)) <= {release_days}, false)""",
        ),
    )


def filter_game_specific_anomalies(days: DataFrame) -> DataFrame:
    """Return the anomalies that are not market-wide."""
    return days.filter("is_anomaly AND NOT is_market_wide")


def surge_rates(anomalies: DataFrame, without_games: Collection[int] = ()) -> DataFrame:
    """Compute the game-specific surge rate on regular, discounted and deeply discounted days.

    Games that were never on sale are excluded because they are not comparable. Use
    ``without_games`` to exclude others and check that a few games do not dominate the result.
    """
    rates = (
        _count_surges_per_game(
            anomalies.filter(~F.col(GAME_ID_COL).isin(list(without_games)))
        )
        .groupBy("bucket")
        .agg(
            *aliased_columns(
                days="sum(days)",
                surges="sum(surges)",
                surge_rate="sum(surges) / sum(days)",
            )
        )
    )
    # Unpartitioned windows are safe here: there are at most three rows, one per bucket.
    deep_rate, regular_rate = (
        f"max(IF(bucket = '{b}', surge_rate, NULL)) OVER ()"
        for b in ("50_or_more", "none")
    )
    return rates.select(
        "*",
        *aliased_columns(deep_to_none_ratio=f"try_divide({deep_rate}, {regular_rate})"),
    )


def surge_rate_sensitivity(anomalies: DataFrame) -> DataFrame:
    """Compute the leave-one-out ``surge_rates`` ratio for each game.

    Each game's counts are subtracted from the totals, so all ratios are computed in a single pass.
    """
    count_exprs = {
        f"{label}_{measure}": f"sum(IF(bucket = '{bucket}', {measure}, 0))"
        for label, bucket in (("deep", "50_or_more"), ("regular", "none"))
        for measure in ("surges", "days")
    }
    game_counts = materialize(
        _count_surges_per_game(anomalies)
        .groupBy(GAME_ID_COL)
        .agg(*aliased_columns(**count_exprs))
    )
    totals = scalar(
        game_counts, F.struct(*(F.sum(name).alias(name) for name in count_exprs))
    )
    ratio_template = "try_divide(try_divide({}, {}), try_divide({}, {}))"
    return game_counts.withColumn("total", totals).select(
        GAME_ID_COL,
        "deep_days",
        "deep_surges",
        *aliased_columns(
            deep_to_none_ratio=ratio_template.format(
                *(f"total.{name}" for name in count_exprs)
            ),
            ratio_without_game=ratio_template.format(
                *(f"total.{name} - {name}" for name in count_exprs)
            ),
        ),
    )


def _count_surges_per_game(anomalies: DataFrame) -> DataFrame:
    """Count scored days and game-specific surges by game and discount bucket, for games ever on sale."""
    bucket_sql = """CASE WHEN sale_discount_pct >= 50 THEN '50_or_more'
                     WHEN sale_discount_pct IS NULL THEN 'none'
                     ELSE 'under_50' END"""
    return (
        anomalies.groupBy(GAME_ID_COL, *aliased_columns(bucket=bucket_sql))
        .agg(
            *aliased_columns(
                days="count_if(anomaly_status = 'scored')",
                surges="count_if(is_anomaly AND direction = 'spike' AND NOT is_market_wide)",
            )
        )
        .select(
            "*",
            *aliased_columns(
                ever_on_sale=f"bool_or(bucket != 'none') OVER (PARTITION BY {GAME_ID_COL})"
            ),
        )
        .filter("ever_on_sale AND days > 0")
    )


def anomaly_kinds(anomalies: DataFrame) -> DataFrame:
    """Count anomalies by kind: market-wide, game-specific surge or game-specific drop."""
    kind_sql = (
        "IF(is_market_wide, 'market_wide', IF(direction = 'spike', 'surge', 'drop'))"
    )
    measures = {
        "flags": "count(*)",
        "dates": "count(DISTINCT activity_date)",
        "games": f"count(DISTINCT {GAME_ID_COL})",
        "flags_during_sale": "count_if(during_sale)",
    }
    counts = (
        anomalies.filter("is_anomaly")
        .groupBy(*aliased_columns(kind=kind_sql))
        .agg(*aliased_columns(**measures))
    )
    return fill_missing_labels(counts, "kind", ANOMALY_KINDS, list(measures)).select(
        "kind", *measures
    )


def top_anomalies(days: DataFrame, games: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` game-specific anomalies by absolute z-score."""
    top = top_n(
        filter_game_specific_anomalies(days), n, ["abs(z_score) DESC", *GAME_DAY_KEY]
    )
    return top.join(games.select(GAME_ID_COL, "name"), GAME_ID_COL).select(
        "position",
        GAME_ID_COL,
        "name",
        "activity_date",
        "direction",
        "z_score",
        "avg_players",
    )


def biggest_moment(days: DataFrame) -> DataFrame:
    """Return each game's largest game-specific anomaly by absolute log ratio to its baseline."""
    game_anomalies = filter_game_specific_anomalies(days).select(
        *GAME_DAY_KEY,
        "direction",
        "avg_players",
        "baseline_players",
        *aliased_columns(vs_baseline="avg_players / baseline_players"),
    )
    return deduplicate_by_key(
        game_anomalies, [GAME_ID_COL], ["abs(ln(vs_baseline)) DESC", "activity_date"]
    )


def label_known_events(
    scores: DataFrame, events: Sequence[KnownEvent], days: int = 3
) -> DataFrame:
    """Label each anomaly with the first listed event that is at most ``days`` days away."""
    event_dates = create_literal_df(
        scores.sparkSession,
        [(index, *event) for index, event in enumerate(events)],
        "event_no INT, event_game BIGINT, event_date DATE, event_label STRING",
    ).withColumn(
        "near_date", explode_date_range(f"event_date - {days}", f"event_date + {days}")
    )
    join_condition = F.expr(
        f"activity_date = near_date AND coalesce(event_game = {GAME_ID_COL}, true)"
    )
    # Safe to broadcast: the events are passed as an argument and do not grow with the data.
    matches = scores.filter("is_anomaly").join(
        F.broadcast(event_dates), join_condition, "left"
    )
    return deduplicate_by_key(matches, GAME_DAY_KEY, ["event_no"]).select(
        *GAME_DAY_KEY, "direction", "event_label", "event_date"
    )


def day_boundary_shift(
    scores: DataFrame,
    readings: DataFrame,
    zone: str = "Europe/Berlin",
    min_readings: int = 230,
) -> DataFrame:
    """Measure how each anomaly's daily mean changes with day boundaries in ``zone`` instead of UTC."""
    flagged_days = materialize(
        scores.filter("is_anomaly").select(*GAME_DAY_KEY, "avg_players")
    )
    local_readings = (
        readings.filter("data_resolution = '5min'")
        .withColumn("local_time", F.from_utc_timestamp("recorded_at", zone))
        .withColumn("activity_date", with_pushdown_barrier(utc_day("local_time")))
    )
    # Above the broadcast limit, aggregating all days is cheaper than shuffling readings for a semi join.
    if flagged_days.count() <= MAX_BROADCAST_FLAGS:
        local_readings = local_readings.join(
            F.broadcast(flagged_days.select(*GAME_DAY_KEY)), GAME_DAY_KEY, "left_semi"
        )
    local_days = local_readings.groupBy(*GAME_DAY_KEY).agg(
        *aliased_columns(
            local_readings="count(*)", local_avg_players="avg(player_count)"
        )
    )
    joined = flagged_days.join(local_days, GAME_DAY_KEY, "left")
    return joined.fillna(0, ["local_readings"]).select(
        *GAME_DAY_KEY,
        *aliased_columns(utc_avg_players="avg_players"),
        "local_readings",
        "local_avg_players",
        *aliased_columns(
            shift=f"""IF(local_readings >= {min_readings},
                         abs(local_avg_players / avg_players - 1), NULL)""",
            band="""CASE WHEN shift IS NULL THEN 'too_few_readings'
                         WHEN shift < 0.02 THEN 'under_2pct'
                         WHEN shift > 0.10 THEN 'over_10pct'
                         ELSE '2_to_10pct' END""",
        ),
    )


def day_boundary_summary(shifts: DataFrame) -> DataFrame:
    """Aggregate ``day_boundary_shift`` into an anomaly count and maximum shift per band."""
    bands = ("under_2pct", "2_to_10pct", "over_10pct", "too_few_readings")
    counts = shifts.groupBy("band").agg(
        *aliased_columns(flags="count(*)", max_shift="max(shift)")
    )
    return fill_missing_labels(counts, "band", bands, ["flags"]).select(
        "band", "flags", "max_shift"
    )
