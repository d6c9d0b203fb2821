"""Helpers for building column lists, sort orders, window clauses and lookups."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

Expression = Column | str

PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def as_column(expression: Expression) -> Column:
    """Convert a SQL expression string to a Column; return a Column unchanged."""
    return F.expr(expression) if isinstance(expression, str) else expression


def aliased_columns(**expressions: Expression) -> list[Column]:
    """Build aliased columns for ``select`` or ``agg`` from ``name=expression`` arguments."""
    return [
        F.expr(f"{value} AS `{name}`") if isinstance(value, str) else value.alias(name)
        for name, value in expressions.items()
    ]


def all_not_null(*columns: str) -> str:
    """Build a SQL predicate that no column is null. Unlike ``dropna``, it is pushed down to the scan."""
    return " AND ".join(f"{column} IS NOT NULL" for column in columns)


def with_pushdown_barrier(expression: Expression) -> Column:
    """Wrap an expression to block predicate pushdown through it. Use at most one per ``select``.

    The optimizer pushes a filter down by inlining the column's expression into it. Text is then parsed
    twice, and two branches of a plan no longer reuse the same shuffle. Filters on a generator's
    output are not pushed down, so the expression is wrapped in a single-row generator.
    """
    return F.explode(F.array(as_column(expression)))


def parse_sort_order(terms: Sequence[str]) -> list[Column]:
    """Parse terms like ``"price"`` or ``"votes DESC"`` into sort columns. Nulls always sort last."""
    return [
        (
            F.expr(term.removesuffix(" DESC")).desc_nulls_last()
            if term.endswith(" DESC")
            else F.expr(term).asc_nulls_last()
        )
        for term in terms
    ]


def over(
    partition_by: Sequence[str], order_by: Sequence[str] = (), frame: str = ""
) -> str:
    """Build a SQL ``OVER`` clause with the same ordering rules as ``parse_sort_order``."""
    order_clause = (
        f"ORDER BY {', '.join(f'{term} NULLS LAST' for term in order_by)}"
        if order_by
        else ""
    )
    return f"OVER (PARTITION BY {', '.join(partition_by)} {order_clause} {frame})"


def map_lookup(key: Expression, mapping: Mapping[str, object]) -> Column:
    """Look up ``key`` in a small constant ``mapping``; return null if the key is missing."""
    map_col = F.create_map(
        *(F.lit(item) for entry in mapping.items() for item in entry)
    )
    return F.try_element_at(map_col, as_column(key))
