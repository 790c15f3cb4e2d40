"""Typing, quality counts and cleaning of purchase rows.

The three required fields are parsed row by row with JVM-side expressions (no UDF), so the
whole intake is one scan with whole-stage codegen; the only aggregate (the quality counts)
is a single global ``agg`` whose partial sums are combined from every task.

Row outcome, first match wins:

====================  =============================================================
``missing_customer``  ``CustomerID`` is null (padded or lower-case ids are kept as is)
``bad_date``          ``OrderDate`` is null or not a valid order time
``bad_amount``        ``TransactionAmount`` is null or not a finite number
``non_positive``      the amount is zero or negative (refunds)
====================  =============================================================

Rows with no reason are clean. Repeated rows and redeliveries are kept, one output row each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmint.functions.parsing import parse_amount_typed, parse_order_date_typed

REASON_MISSING_CUSTOMER = "missing_customer"
REASON_BAD_DATE = "bad_date"
REASON_BAD_AMOUNT = "bad_amount"
REASON_NON_POSITIVE = "non_positive"


class EmptyInputError(ValueError):
    """The purchase input has no rows."""


class NothingLeftError(ValueError):
    """No purchase survives cleaning."""


def _type_name(df: DataFrame, column: str) -> str:
    return df.schema[column].dataType.simpleString()


def coerce_types(df: DataFrame) -> DataFrame:
    """Parse ``OrderDate`` to ``timestamp_ntz`` and ``TransactionAmount`` to double.

    Values that do not parse become null; zero and negative amounts are kept. The customer
    key and every other column pass through unchanged, in place.
    """
    date_type = _type_name(df, "OrderDate")
    amount_type = _type_name(df, "TransactionAmount")
    cols = []
    for c in df.columns:
        if c == "OrderDate":
            cols.append(parse_order_date_typed(F.col(c), date_type).alias(c))
        elif c == "TransactionAmount":
            cols.append(parse_amount_typed(F.col(c), amount_type).alias(c))
        else:
            cols.append(F.col(c))
    return df.select(cols)


def _reason(customer: Column, order_date: Column, amount: Column) -> Column:
    return (
        F.when(customer.isNull(), F.lit(REASON_MISSING_CUSTOMER))
        .when(order_date.isNull(), F.lit(REASON_BAD_DATE))
        .when(amount.isNull(), F.lit(REASON_BAD_AMOUNT))
        .when(amount <= 0, F.lit(REASON_NON_POSITIVE))
    )


def _nan_free_key(df: DataFrame) -> Column:
    """The customer key with NaN treated as missing (floating-point keys only)."""
    key = F.col("CustomerID")
    if _type_name(df, "CustomerID") in ("double", "float"):
        return F.when(~F.isnan(key), key)
    return key


def clean_transactions(typed: DataFrame) -> DataFrame:
    """Rows of a typed frame with a customer, a valid time and a positive amount."""
    key = _nan_free_key(typed)
    # A null amount compares as null and is dropped by ``> 0`` as well.
    return typed.where(key.isNotNull() & F.col("OrderDate").isNotNull() & (F.col("TransactionAmount") > 0))


def rejected_transactions(raw: DataFrame, mapping: dict[str, str], keep: list[str] | None = None) -> DataFrame:
    """Every raw row that cleaning drops, raw values unchanged, with the first failing reason.

    ``raw`` is the feed before column mapping; ``mapping`` names its key, date and amount
    columns. ``keep`` lists the raw columns to copy (default: the three mapped ones).
    """
    customer = F.col(mapping["CustomerID"])
    if raw.schema[mapping["CustomerID"]].dataType.simpleString() in ("double", "float"):
        customer = F.when(~F.isnan(customer), customer)
    date = parse_order_date_typed(F.col(mapping["OrderDate"]), _type_name(raw, mapping["OrderDate"]))
    amount = parse_amount_typed(F.col(mapping["TransactionAmount"]), _type_name(raw, mapping["TransactionAmount"]))
    keep = keep if keep is not None else [mapping["CustomerID"], mapping["OrderDate"], mapping["TransactionAmount"]]
    return (
        raw.select(*[F.col(c) for c in keep], _reason(customer, date, amount).alias("Reason"))
        .where(F.col("Reason").isNotNull())
    )


def quality_counts(typed: DataFrame) -> DataFrame:
    """One row: ``RowsIn``, ``InvalidCells``, ``InvalidRows``, ``NonPositiveRows``, ``RowsOut``.

    A cell is invalid when the customer is null, or the date or amount is null after typing
    (null in the source or unparseable). Non-positive rows are rows without invalid cells
    whose amount is zero or below; ``RowsOut = RowsIn - InvalidRows - NonPositiveRows``.
    """
    key = _nan_free_key(typed)
    bad_key = key.isNull().cast("long")
    bad_date = F.col("OrderDate").isNull().cast("long")
    bad_amount = F.col("TransactionAmount").isNull().cast("long")
    cells = bad_key + bad_date + bad_amount
    non_positive = (cells == 0) & (F.col("TransactionAmount") <= 0)
    counted = typed.agg(
        F.count(F.lit(1)).alias("RowsIn"),
        F.coalesce(F.sum(cells), F.lit(0)).cast("long").alias("InvalidCells"),
        F.count_if(cells > 0).alias("InvalidRows"),
        F.count_if(non_positive).alias("NonPositiveRows"),
    )
    return counted.select(
        "RowsIn",
        "InvalidCells",
        "InvalidRows",
        "NonPositiveRows",
        (F.col("RowsIn") - F.col("InvalidRows") - F.col("NonPositiveRows")).alias("RowsOut"),
    )


def require_rows(df: DataFrame, error: type[ValueError], message: str) -> None:
    """Raise ``error`` when ``df`` has no row; reads at most one row."""
    if df.isEmpty():
        raise error(message)
