"""Exact medians of groups that are too large for one task's memory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The quantile sketch's relative rank error is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 50_000


def aggregate_with_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    *aggregates: Column,
    accuracy: int = PERCENTILE_ACCURACY,
) -> DataFrame:
    """Group by ``keys`` and compute ``aggregates`` plus the exact median of ``value_col`` as ``output_col``.

    Spark's ``median`` collects every distinct value of a group in one task. To avoid that, a first
    pass uses a quantile sketch to find bounds guaranteed to enclose the middle values, and a second
    pass clamps all values to those bounds. Clamping moves no value across the median, so the result
    stays exact, and all but about ``6 / accuracy`` of the rows are pre-aggregated into two counts
    before the shuffle. ``df`` is read twice, so it should be stored or materialized.
    """
    margin = 2 / accuracy
    keyed_df = df.withColumn("_group", F.struct(*keys))
    bounds = F.percentile_approx(value_col, [0.5 - margin, 0.5 + margin], accuracy)
    bounds_df = keyed_df.groupBy("_group").agg(bounds.alias("_bracket"))
    clamped_value = F.expr(f"""CASE WHEN {value_col} < _bracket[0] THEN _bracket[0]
                 WHEN {value_col} > _bracket[1] THEN _bracket[1]
                 ELSE {value_col} END""")
    return (
        keyed_df.join(bounds_df, "_group")
        .groupBy(*keys)
        .agg(F.median(clamped_value).alias(output_col), *aggregates)
    )
