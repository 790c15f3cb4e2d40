"""Strict, row-independent parsers for the raw purchase text columns.

Every rule is a JVM-side expression, so parsing stays inside whole-stage codegen and
gives the same answer whatever the partitioning or the row order.

Order dates: ``YYYY-MM-DD``, optionally followed by a space or ``T`` and ``HH:MM:SS`` with an
optional fraction of one to six digits. The text must also name a real calendar date and
time; ``try_cast`` rejects ``2025-02-30`` or hour 25 by returning null.

Amounts: surrounding white space is ignored; what remains must be an optional sign, digits
with at most one decimal point and an optional exponent, and the value must be finite.
Words such as ``nan`` or ``inf``, thousands separators, currency marks and empty text are
invalid. Spark's own cast would accept ``5d`` or ``Infinity``, hence the pattern guard.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ORDER_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?)?\z"
AMOUNT_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# The white space stripped around amounts (the characters of Java's ``\s``).
_WHITE_SPACE = " \t\n\x0b\x0c\r"


def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def order_date_valid(c: Column | str) -> Column:
    """True when the text is a well-formed, real timestamp; null input gives false."""
    return parse_order_date(c).isNotNull()


def parse_order_date(c: Column | str) -> Column:
    """Text to ``timestamp_ntz``; anything that is not a valid order time becomes null.

    Columns that are already dates or timestamps are cast directly, so a typed source keeps
    its values (and its filters can still reach the scan).
    """
    c = _as_column(c)
    text = c.cast("string")
    normalised = F.translate(text, "T", " ")
    return F.when(text.rlike(ORDER_DATE_PATTERN), normalised.try_cast("timestamp_ntz"))


def parse_order_date_typed(c: Column | str, data_type: str) -> Column:
    """Dispatch on the source column's type: strings are parsed strictly, others cast."""
    c = _as_column(c)
    if data_type == "string":
        return parse_order_date(c)
    return c.try_cast("timestamp_ntz")


def amount_text_valid(c: Column | str) -> Column:
    return parse_amount(c).isNotNull()


def parse_amount(c: Column | str) -> Column:
    """Text to a finite double, or null. ``-0.00`` gives 0.0, not -0.0."""
    c = _as_column(c)
    trimmed = F.trim(c.cast("string"), F.lit(_WHITE_SPACE))
    value = trimmed.try_cast("double")
    # Text matching the pattern always casts; only an overflow to infinity is left to reject.
    # (Adding 0.0 turns -0.0 into 0.0.)
    return F.when(trimmed.rlike(AMOUNT_PATTERN) & (F.abs(value) < F.lit(float("inf"))), value + F.lit(0.0))


def parse_amount_typed(c: Column | str, data_type: str) -> Column:
    """Strings are parsed strictly; numeric columns only lose NaN and infinities."""
    c = _as_column(c)
    if data_type == "string":
        return parse_amount(c)
    value = c.try_cast("double")
    finite = value.isNotNull() & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))
    return F.when(finite, value + F.lit(0.0))
