"""Money texts and measure casts.

Revenue amounts are texts with a decimal comma (`1234,56`), sometimes with
dots as thousands separators (`1.234,56`).  They are read as exact decimals,
never as doubles, and a text that breaks the reading rule is NULL rather
than an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(20,2)"
WIDE_MONEY = "decimal(38,2)"

# After normalisation: optional sign, digits, optionally a point and one or two digits.
# `\z` anchors at the very end (`$` would also match before a final line break).
_AMOUNT_PATTERN = r"^[+-]?[0-9]+(\.[0-9]{1,2})?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalise_decimal_comma(text: Column | str) -> Column:
    """With a comma present, drop every dot and turn every comma into a point."""
    t = _col(text)
    return F.when(t.contains(","), F.replace(F.replace(t, F.lit("."), F.lit("")), F.lit(","), F.lit("."))).otherwise(t)


def amount_is_readable(text: Column | str) -> Column:
    """True when the text reads as a decimal(20,2) under the reading rule."""
    norm = normalise_decimal_comma(text)
    return norm.rlike(_AMOUNT_PATTERN) & norm.try_cast(MONEY).isNotNull()


def parse_decimal_comma(text: Column | str) -> Column:
    """Read an amount text as decimal(20,2); NULL when it breaks the rule."""
    norm = normalise_decimal_comma(text)
    return F.when(norm.rlike(_AMOUNT_PATTERN), norm.try_cast(MONEY))


def whole_units(amount: Column | str) -> Column:
    """Truncate toward zero to a 64-bit integer (7.9 -> 7, -7.9 -> -7)."""
    return _col(amount).cast("bigint")


def money(amount: Column | str) -> Column:
    """Round to two places as decimal(20,2)."""
    return _col(amount).cast(MONEY)
