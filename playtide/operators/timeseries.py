"""Time series operators: date spines, forward fill, interval joins and gap detection.

Window functions here run on series with at most one row per day or hour, so the date range bounds
the size of a window partition regardless of how many raw rows its key has.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtide.functions.clock import hours_between
from playtide.functions.columns import Expression, as_column, aliased_columns, over

BIN_DAYS = 32


def explode_date_range(start: Expression, end: Expression) -> Column:
    """Generate one row per day from ``start`` to ``end`` inclusive, or no rows if ``start > end``."""
    start_date = as_column(start)
    end_date = as_column(end)
    return F.explode(F.when(start_date <= end_date, F.sequence(start_date, end_date)))


def date_spine(
    df: DataFrame, keys: Sequence[str], date_col: str, end: Column | None = None
) -> DataFrame:
    """Fill in missing dates from each key's first date to ``end`` (default: the key's last date).

    Added rows have null values and are flagged by ``is_missing``. Each row is exploded up to the
    day before the next row, which avoids a join against a calendar table.
    """
    day_before_next = F.date_sub(
        F.lead(date_col).over(Window.partitionBy(*keys).orderBy(date_col)), 1
    )
    range_end = (
        F.coalesce(day_before_next, F.col(date_col))
        if end is None
        else F.least(day_before_next, end)
    )
    exploded_df = df.withColumn("_until", range_end).withColumn(
        "_day", explode_date_range(date_col, "_until")
    )
    value_exprs = {
        name: f"IF(_day = {date_col}, {name}, NULL)"
        for name in df.drop(*keys, date_col).columns
    }
    return exploded_df.select(
        *keys,
        *aliased_columns(
            **{date_col: "_day"}, **value_exprs, is_missing=f"_day > {date_col}"
        ),
    )


def forward_fill(
    df: DataFrame, keys: Sequence[str], order_col: str, columns: Sequence[str]
) -> DataFrame:
    """Replace nulls in ``columns`` with the last non-null value for the same key."""
    window = over(keys, [order_col], "ROWS UNBOUNDED PRECEDING")
    return df.withColumns(
        {name: F.expr(f"last({name}) IGNORE NULLS {window}") for name in columns}
    )


def with_run_number(
    df: DataFrame, keys: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Add a ``run_number`` that groups contiguous, non-overlapping date intervals (gaps and islands)."""
    window = over(keys, [start_col])
    is_contiguous = f"datediff({start_col}, lag({end_col}) {window}) <=> 1"
    return df.selectExpr("*", f"count_if(NOT {is_contiguous}) {window} AS run_number")


def join_days_to_intervals(
    days_df: DataFrame,
    intervals_df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    interval_cols: tuple[str, str],
    how: str = "inner",
) -> DataFrame:
    """Range join each row of ``days_df`` to the intervals with the same key that contain its date.

    ``interval_cols`` names the inclusive start and end columns. ``how`` is ``inner``, ``left`` to keep
    all days, or ``right`` to keep all intervals, which can yield several unmatched rows per interval.
    Both sides are split into bins of a few weeks and joined on key and bin, so each date is compared
    only with nearby intervals rather than with every interval for its key.
    """
    start_col, end_col = interval_cols
    start_bin, end_bin, date_bin = (
        f"unix_date({column}) DIV {BIN_DAYS}" for column in (*interval_cols, date_col)
    )
    binned_df = intervals_df.withColumn(
        "_bin", F.expr(f"explode(sequence({start_bin}, {end_bin}))")
    )
    key_aliases = {key: f"_other_{key}" for key in keys}
    if how == "right":
        days_df = days_df.withColumnsRenamed(key_aliases)
    else:
        binned_df = binned_df.withColumnsRenamed(key_aliases)
    conditions = [f"{key} = {alias}" for key, alias in key_aliases.items()]
    conditions += [
        f"{date_bin} = _bin",
        f"{date_col} BETWEEN {start_col} AND {end_col}",
    ]
    return days_df.join(binned_df, F.expr(" AND ".join(conditions)), how).drop(
        "_bin", *key_aliases.values()
    )


def find_long_gaps(
    df: DataFrame, keys: Sequence[str], timestamp_col: str, hours: float
) -> DataFrame:
    """Return gaps longer than ``hours`` between consecutive timestamps for each key.

    Such a gap cannot fall within a single clock hour, so the window only needs the first and last
    timestamp of each hour.
    """
    if hours < 1:
        raise ValueError("Gaps shorter than an hour are not supported")
    hourly_df = df.groupBy(
        *keys, F.date_trunc("hour", timestamp_col).alias("_hour")
    ).agg(F.min(timestamp_col).alias("gap_end"), F.max(timestamp_col).alias("_last"))
    previous_timestamp = F.lag("_last").over(Window.partitionBy(*keys).orderBy("_hour"))
    return (
        hourly_df.select(*keys, previous_timestamp.alias("gap_start"), "gap_end")
        .withColumn("gap_hours", hours_between("gap_start", "gap_end"))
        .filter(F.col("gap_hours") > hours)
    )
