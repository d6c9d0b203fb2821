"""Parse strings into numbers, dates and timestamps. Invalid input returns null and never raises.

Each parser validates the format first, because Spark's casts are too lenient for these sources:
they accept ``1d`` and ``NaN`` as numbers, and a bare year or time of day as a timestamp.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from playtide.functions.columns import Expression, as_column

DECIMAL_PATTERN = r"^\s*[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\s*\z"

MONTH_NAMES = (
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
)

# Pivot year: two-digit years map to the 100-year range that starts here.
FIRST_TWO_DIGIT_YEAR = 1969


def finite_number(text: str) -> Column:
    """Parse a finite double, allowing an optional sign and surrounding whitespace."""
    double_sql = (
        f"try_cast(IF({text} RLIKE r'{DECIMAL_PATTERN}', {text}, NULL) AS DOUBLE)"
    )
    return F.expr(f"nullif(nullif({double_sql}, double('inf')), double('-inf'))")


def iso_instant(text: Expression) -> Column:
    """Parse an ISO timestamp, applying its offset if present and assuming UTC otherwise."""
    raw = as_column(text)
    return F.when(raw.rlike(r"^\s*\d{4}-\d\d?-\d\d?"), raw.try_cast("timestamp"))


def long_month(text: str) -> Column:
    """Parse a month like ``March 2020`` into the first day of that month."""
    return _parse_month(text, MONTH_NAMES, " ", 4, "{}")


def short_month(text: str) -> Column:
    """Parse a month like ``Sep-25`` into the first day of that month."""
    year_template = f"{FIRST_TWO_DIGIT_YEAR} + pmod({{}} - {FIRST_TWO_DIGIT_YEAR}, 100)"
    return _parse_month(
        text, tuple(name[:3] for name in MONTH_NAMES), "-", 2, year_template
    )


def store_date(text: Expression) -> Column:
    """Parse a date like ``5 Mar, 2020``."""
    raw = as_column(text)
    return F.when(
        raw.rlike(r"^\d\d? [A-Za-z]{3}, \d{4}\z"), F.try_to_date(raw, "d MMM, yyyy")
    )


def strip_whitespace(text: Expression) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` removes only plain spaces."""
    return F.regexp_replace(as_column(text), r"(?U)^\s+|(?<!\s)\s++\z", "")


def parse_complete_json(text: Expression, schema: str) -> Column:
    """Parse JSON with ``schema``; return null if it is malformed or has the wrong top-level type.

    A type mismatch in a field nulls only that field, and a ``VARIANT`` field keeps its full content.
    ``from_json`` is unsuitable because it returns partial results for truncated documents. The
    text is parsed as the first element of a two-element array to detect trailing garbage as well.
    """
    wrapped = F.concat(F.lit("["), as_column(text), F.lit(",null]"))
    items = F.try_variant_get(F.try_parse_json(wrapped), "$", f"ARRAY<{schema}>")
    return F.when(F.array_size(items) == 2, F.get(items, 0))


def _parse_month(
    text: str,
    month_names: tuple[str, ...],
    separator: str,
    digits: int,
    year_template: str,
) -> Column:
    """Parse a month name and year digits into a date; ``year_template`` converts the digits to a full year."""
    pattern = rf"^[A-Za-z]+{separator}\d{{{digits}}}\z"
    raw_year_sql = f"try_cast(right({text}, {digits}) AS INT)"
    month_sql = f"array_position(array{month_names}, lower(substring_index({text}, '{separator}', 1)))"
    date_sql = f"make_date({year_template.format(raw_year_sql)}, CAST(nullif({month_sql}, 0) AS INT), 1)"
    return F.expr(f"IF({text} RLIKE r'{pattern}', {date_sql}, NULL)")
