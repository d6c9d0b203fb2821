"""Numeric helpers whose results must not depend on floating-point error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from playtide.functions.columns import Expression, as_column


def rounded_ratio(
    numerator: Expression, denominator: Expression, places: int
) -> Column:
    """Divide two integers using decimal arithmetic and round half up; return null on a zero denominator."""
    quotient = F.try_divide(
        as_column(numerator).cast("decimal(20,0)"), as_column(denominator)
    )
    return F.round(quotient, places).cast("double")


def sorted_median(values: Expression) -> Column:
    """Return the median of an already sorted array, or null if it is empty."""
    items = as_column(values)
    size = F.array_size(items)
    return (
        F.get(items, F.shiftright(size - 1, 1)) + F.get(items, F.shiftright(size, 1))
    ) / 2
