"""Deduplication operators that keep one row per key."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from playtide.functions.clock import MICROS_PER_HOUR, MICROS_PER_MINUTE, utc_day
from playtide.functions.columns import PRECEDING_ROWS_FRAME, aliased_columns, over
from playtide.operators.frames import (
    spread_by_size,
    repartition_by_key_range,
    union_all,
)
from playtide.operators.runs import decode_runs_to_hours, encode_runs
from playtide.session import narrow_row_batch_scope
from playtide.sources.parquet import bulk_materialize_to_parquet


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the first row per key by ``order_by``, nulls last. Null is treated as a regular key.

    Spark plans this as a window group limit on both sides of the shuffle. Each map task emits at
    most one row per key, so even a key with billions of duplicates does not cause skew.
    """
    row_number_sql = f"row_number() {over(keys, order_by)} AS _position"
    return df.selectExpr("*", row_number_sql).filter("_position = 1").drop("_position")


def merge_by_priority(
    sources: Sequence[DataFrame], keys: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Keep each key's whole row from the first source that has it; ``order_by`` breaks ties within a source."""
    prioritized_dfs = (
        source.selectExpr("*", f"{priority} AS _priority")
        for priority, source in enumerate(sources)
    )
    return deduplicate_by_key(
        union_all(prioritized_dfs), keys, ["_priority", *order_by]
    ).drop("_priority")


def deduplicate_samples(
    df: DataFrame,
    series_col: str,
    timestamp_col: str,
    value: str,
    source_order: Sequence[str],
    step_minutes: int = 5,
    day: str | None = None,
    *,
    in_ranges: bool = False,
    in_bulk: bool = False,
    store_runs: bool = True,
    join: Callable[..., DataFrame] | None = None,
) -> DataFrame:
    """Keep one sample per series and timestamp, preferring the top-ranked source, then the highest value.

    All other columns of ``df`` identify a sample's source, and ``source_order`` must rank those
    sources without ties. The result matches ``deduplicate_by_key`` over the non-null values, but a
    densely sampled series shuffles one row per hour instead of one per sample:

    1. Before the shuffle, each source's samples are packed into hourly blocks with one slot per
       step, which removes any number of duplicates within that source. A block's start includes its
       samples' offset from the step boundary, so unaligned timestamps are preserved exactly.
    2. A bitmask excludes from each block the slots that a higher-ranked source has filled.
    3. The remaining slots are exploded back into rows, with each (series, day) in one partition.

    By default the blocks are shuffled twice: to aggregate them and to partition them by day. With
    ``in_bulk``, integer values are instead packed by ``encode_runs``, shuffled once and then decoded into
    blocks. This shuffles far fewer bytes but reads all of ``df`` eagerly, so later filters are not pushed
    down to its scan. With ``store_runs=False`` the runs are shuffled without being materialized, so they
    are re-encoded by every action and by the range sampling for ``in_ranges``.

    ``day`` names an extra output column for the UTC day; grouping by series and day then needs no shuffle.
    With ``in_ranges``, the output is instead range-partitioned by month, series and day, ready to be written.
    ``join(df, spread_by=column)`` may filter series or add per-series columns while the data is still packed.
    """
    if step_minutes < 1 or 60 % step_minutes:
        raise ValueError("The step must divide an hour into whole minutes")
    step_micros = step_minutes * MICROS_PER_MINUTE
    value_type = df.schema[value].dataType
    partition_keys = (
        ["_month", series_col, "_day"] if in_ranges else [series_col, "_day"]
    )

    def join_and_repartition(
        packed_df: DataFrame, hash_repartition: Callable[..., DataFrame]
    ) -> DataFrame:
        joined_df = join(packed_df, spread_by="_start") if join else packed_df
        with_day_df = joined_df.withColumn("_day", utc_day("timestamp_micros(_start)"))
        if in_ranges:
            return repartition_by_key_range(
                with_day_df.withColumn("_month", F.trunc("_day", "month")),
                *partition_keys,
            )
        return hash_repartition(with_day_df, *partition_keys)

    if in_bulk and isinstance(value_type, IntegralType):
        runs_df = encode_runs(df, timestamp_col, value, step_micros)
        if store_runs:
            with narrow_row_batch_scope(df.sparkSession):
                runs_df = bulk_materialize_to_parquet(runs_df)
        blocks_df = _merge_hourly_rows(
            decode_runs_to_hours(
                join_and_repartition(runs_df, spread_by_size),
                step_micros,
                value_type.simpleString(),
            ),
            step_micros,
        )
    else:
        blocks_df = join_and_repartition(
            _pack_samples_by_hour(df, series_col, timestamp_col, value, step_micros),
            type(df).repartition,
        )
    higher_ranked_window = over(
        [*partition_keys, "_start"], source_order, PRECEDING_ROWS_FRAME
    )
    joined_cols = blocks_df.drop(
        *df.columns, *partition_keys, "_start", "_values", "_filled"
    ).columns
    return (
        blocks_df.selectExpr("*", f"bit_or(_filled) {higher_ranked_window} AS _taken")
        .selectExpr("*", f"posexplode(_values) AS (_slot, {value})")
        .filter("getbit(_filled & ~coalesce(_taken, 0), _slot) = 1")
        .withColumn(
            timestamp_col, F.expr(f"timestamp_micros(_start + _slot * {step_micros}L)")
        )
        .select(*df.columns, *joined_cols, *([F.col("_day").alias(day)] if day else []))
    )


def _pack_samples_by_hour(
    df: DataFrame, series_col: str, timestamp_col: str, value: str, step_micros: int
) -> DataFrame:
    slotted_df = df.filter(f"{value} IS NOT NULL").select(
        "*",
        *aliased_columns(
            _slot=f"CAST(pmod(unix_micros({timestamp_col}), {MICROS_PER_HOUR}) DIV {step_micros} AS INT)",
            _start=f"unix_micros({timestamp_col}) - _slot * {step_micros}L",
        ),
    )
    slot_exprs = (
        f"max({value}) FILTER (WHERE _slot = {slot})"
        for slot in range(MICROS_PER_HOUR // step_micros)
    )
    return slotted_df.groupBy(
        series_col, "_start", *df.drop(series_col, timestamp_col, value).columns
    ).agg(
        *aliased_columns(
            _values=f"array({', '.join(slot_exprs)})",
            _filled="bit_or(shiftleft(1L, _slot))",
        )
    )


def _merge_hourly_rows(hourly_df: DataFrame, step_micros: int) -> DataFrame:
    slot_cols = [f"_value_{slot}" for slot in range(MICROS_PER_HOUR // step_micros)]
    values_sql = ", ".join(f"max({name})" for name in slot_cols)
    bitmask_sql = " + ".join(
        f"IF(max({name}) IS NULL, 0L, {1 << slot}L)"
        for slot, name in enumerate(slot_cols)
    )
    return hourly_df.groupBy(*hourly_df.drop(*slot_cols).columns).agg(
        *aliased_columns(_values=f"array({values_sql})", _filled=bitmask_sql)
    )
