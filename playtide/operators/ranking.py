"""Top-N, row number and rank operators that avoid sorting a large group in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtide.functions.columns import aliased_columns, parse_sort_order
from playtide.session import materialize


def top_n(df: DataFrame, n: int, order_by: Sequence[str]) -> DataFrame:
    """Return the first ``n`` rows with their ``position``. Each task keeps only its local top ``n``."""
    sort_cols = parse_sort_order(order_by)
    position = F.row_number().over(Window.orderBy(*sort_cols))
    return df.orderBy(*sort_cols).limit(n).select(position.alias("position"), "*")


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a ``row_number`` within ``keys`` for groups of any size. ``order_by`` must leave no ties.

    Rows are range-partitioned, then sorted and numbered within each partition. The final row number is
    the local one plus the group's row count in earlier partitions, which needs one count per partition.
    """
    sort_cols = parse_sort_order([*keys, *order_by])
    sorted_df = materialize(
        df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .select(
            "*",
            *aliased_columns(
                _group=F.struct(*keys) if keys else F.lit(0),
                _range="spark_partition_id()",
                _serial="monotonically_increasing_id()",
            ),
        )
    )
    offsets_df = (
        sorted_df.groupBy("_group", "_range")
        .agg(*aliased_columns(size="count(*)", first_serial="min(_serial)"))
        .selectExpr(
            "_group",
            "_range",
            "sum(size) OVER (PARTITION BY _group ORDER BY _range) - size - first_serial AS _offset",
        )
    )
    row_number = F.expr("_serial + _offset + 1").alias(output_col)
    return sorted_df.join(offsets_df, ["_group", "_range"]).select(
        *df.columns, row_number
    )


def with_rank(
    df: DataFrame, keys: Sequence[str], value_col: str, row_id_col: str, output_col: str
) -> DataFrame:
    """Add a ``rank`` within ``keys`` by ``value_col`` descending, for groups and ties of any size.

    ``row_id_col`` is any unique column. It lets a large set of tied rows span several partitions.
    """
    numbered_df = with_row_number(
        df, keys, [f"{value_col} DESC", row_id_col], "_position"
    ).withColumn("_tie", F.struct(*keys, value_col))
    ranks_df = numbered_df.groupBy("_tie").agg(F.min("_position").alias(output_col))
    return numbered_df.join(ranks_df, "_tie").select(*df.columns, output_col)


def select_median_row(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the median row of each small group, or the earlier middle row if its size is even."""
    window = Window.partitionBy(*keys)
    row_number = F.row_number().over(window.orderBy(*parse_sort_order(order_by)))
    is_median = row_number == F.ceil(F.count("*").over(window) / 2)
    return (
        df.withColumn("_is_middle", is_median).filter("_is_middle").drop("_is_middle")
    )
