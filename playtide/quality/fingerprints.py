"""Compare builds using a row count and checksum per table, without shuffling or collecting rows."""

from collections.abc import Collection, Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playtide.domain import GAME_ID_COL
from playtide.functions.columns import with_pushdown_barrier, aliased_columns
from playtide.operators.frames import bounded_task_scope, union_all
from playtide.parallel import run_concurrently
from playtide.quality.rules import TableProvider
from playtide.session import materialize, narrow_row_batch_scope

# Tables that grow over time, mapped to the column used to apply a comparison cutoff.
CUTOFF_COLUMNS = {
    "fact_player_activity": "recorded_at",
    "fact_activity_daily": "activity_date",
    "fact_price_daily": "price_date",
}

# Beyond this many decimal places, floats vary with the nondeterministic summation order across tasks.
FLOAT_PLACES = 6

# Means often fall exactly on a rounding tie, where summation order would decide the result. Adding
# this offset makes all such values round in the same direction.
ROUNDING_EPSILON = 4.1e-9


def row_hash(df: DataFrame) -> Column:
    """Return a non-negative row hash. Spark's hash skips nulls, so a null flag per column is hashed too."""
    hash_inputs = []
    for name, dtype in df.dtypes:
        value_expr = f"`{name}`"
        if dtype in ("float", "double"):
            value_expr = f"round(CAST({value_expr} AS DOUBLE) + {ROUNDING_EPSILON}, {FLOAT_PLACES})"
        hash_inputs += [f"`{name}` IS NULL", value_expr]
    return F.expr(f"shiftrightunsigned(xxhash64({', '.join(hash_inputs)}), 1)")


def table_fingerprint(df: DataFrame, *per: str) -> DataFrame:
    """Return the row count and an order-independent sum of row hashes, optionally grouped by ``per``.

    Hashes are summed in 16-bit chunks because decimal sums are slow and full hashes overflow a long.
    """
    hash_sum = " + ".join(
        f"CAST(sum(shiftright(hash, {bit_offset}) & 65535) AS DECIMAL(19,0)) * {1 << bit_offset}BD"
        for bit_offset in range(0, 64, 16)
    )
    return (
        df.select(*per, row_hash(df).alias("hash"))
        .groupBy(*per)
        .agg(
            *aliased_columns(
                row_count="count(*)",
                fingerprint=f"CAST(coalesce({hash_sum}, 0) AS STRING)",
            )
        )
    )


def fingerprints(
    tables: Mapping[str, DataFrame],
    *,
    cutoff: datetime | None = None,
    without_games: Collection[int] = (),
    without_columns: Collection[str] = (),
) -> DataFrame:
    """Compute the fingerprint of each table.

    To ignore expected differences between builds, exclude rows at or after ``cutoff``, newly added
    games, or new columns (qualified by table, e.g. ``dim_game.name``).
    """
    fingerprint_dfs = []
    for name, df in tables.items():
        cutoff_col = CUTOFF_COLUMNS.get(name) if cutoff else None
        if cutoff_col:
            is_before_cutoff = F.col(cutoff_col) < F.lit(cutoff).cast(
                df.schema[cutoff_col].dataType
            )
            df = (
                df.withColumn("_early", with_pushdown_barrier(is_before_cutoff))
                .filter("_early")
                .drop("_early")
            )
        if without_games and GAME_ID_COL in df.columns:
            df = df.filter(
                ~F.col(GAME_ID_COL).isin(*without_games) | F.col(GAME_ID_COL).isNull()
            )
        included_cols = [
            column for column in df.columns if f"{name}.{column}" not in without_columns
        ]
        metadata_cols = aliased_columns(
            table_name=F.lit(name), cutoff_column=F.lit(cutoff_col).cast("string")
        )
        fingerprint_dfs.append(
            table_fingerprint(df.select(*included_cols)).select(*metadata_cols, "*")
        )
    return union_all(fingerprint_dfs)


def diff_fingerprints(
    before: DataFrame, after: DataFrame, renames: Mapping[str, str] | None = None
) -> DataFrame:
    """Classify how each table changed between two builds. ``renames`` maps old table names to current ones."""
    before_df = (
        before.replace(dict(renames), subset="table_name") if renames else before
    )
    joined_df = before_df.selectExpr(
        "table_name", "row_count AS rows_before", "fingerprint AS was"
    ).join(
        after.selectExpr("table_name", "row_count AS rows_after", "fingerprint"),
        "table_name",
        "full",
    )
    verdict = """CASE WHEN rows_before IS NULL THEN 'added'
                      WHEN rows_after IS NULL THEN 'removed'
                      WHEN rows_before != rows_after THEN 'resized'
                      WHEN fingerprint != was THEN 'content_changed'
                      ELSE 'identical' END"""
    return joined_df.select(
        "table_name", "rows_before", "rows_after", *aliased_columns(verdict=verdict)
    )


def compare_builds(
    spark: SparkSession,
    before: TableProvider,
    after: TableProvider,
    names: Sequence[str],
    without_games: Collection[int] = (),
) -> DataFrame:
    """Run ``diff_fingerprints`` on the same tables in two builds, such as before and after a replay."""

    def compute_fingerprints(build: TableProvider) -> DataFrame:
        fingerprints_df = fingerprints(
            {name: build[name] for name in names}, without_games=without_games
        )
        with narrow_row_batch_scope(spark), bounded_task_scope(fingerprints_df):
            return materialize(fingerprints_df)

    return diff_fingerprints(
        *run_concurrently(
            spark,
            [
                partial(compute_fingerprints, before),
                partial(compute_fingerprints, after),
            ],
        )
    )
