"""Typing of the feed's text fields as column expressions (no Python per row)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction, no
# thousands separators and no exponent.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

# Sale dates are exported as month-day-year with two digits each.
SALE_DATE_FORMAT = "MM-dd-yy"


def sale_date(order_date: Column) -> Column:
    """Strict MM-DD-YY parse with year 20YY; anything else (or an impossible date) is null."""
    return F.try_to_date(order_date, SALE_DATE_FORMAT)


def amount_is_readable(amount: Column) -> Column:
    """True when the trimmed amount text is a plain decimal number."""
    return F.coalesce(F.trim(amount).rlike(PLAIN_DECIMAL), F.lit(False))


def amount_value(amount: Column) -> Column:
    """Amount as decimal(12,2), rounded half up; 0.00 when null, empty or unreadable."""
    text = F.trim(amount)
    wide = F.expr("try_cast(NULL AS DECIMAL(38,18))")
    parsed = F.when(amount_is_readable(amount), text.try_cast("decimal(38,18)")).otherwise(wide)
    rounded = F.round(parsed, 2).try_cast("decimal(12,2)")
    return F.coalesce(rounded, F.lit(0).cast("decimal(12,2)"))


def is_true_text(flag: Column) -> Column:
    """The exported boolean text 'True'; null and anything else are false."""
    return F.coalesce(flag == F.lit("True"), F.lit(False))
