"""Per-customer totals and the Recency / Frequency / Monetary feature table.

The customer aggregate is one hash aggregation: Spark combines partial aggregates inside
each task before the shuffle by customer, so a single account holding a large share of all
rows costs one partial row per task, not a hot shuffle partition.

Spend is summed as an exact decimal: every amount is cast to ``decimal(38,12)`` (through
Java's shortest representation of the double, so ``103.17`` stays ``103.17``), summed, and
rounded half to even at the cent. The total therefore does not depend on how rows are
partitioned or ordered. Recency is the elapsed time from the last order to the analysis
date in whole days of 86,400 seconds, rounded down: an order at 18:00 the evening before
is 0 days old, one six hours after the analysis date is -1.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from segmint.functions.rounding import round2, round_ratio_half_even

# Holds twelve decimals of any amount below 10^26; see ``money_total`` for larger ones.
MONEY_DECIMAL = "decimal(38,12)"
MICROS_PER_DAY = 86_400_000_000
FEATURES = ("Recency", "Frequency", "Monetary")


class FeatureCheckError(ValueError):
    """The feature table is empty, has null features, or post-dates the analysis date."""


def as_timestamp(value: dt.datetime | dt.date | str | Column) -> Column:
    """An analysis date as a ``timestamp_ntz`` column (literal or column)."""
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    if isinstance(value, dt.datetime):
        # As text: a datetime literal would be shifted by the session's time zone.
        return F.lit(value.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")
    return F.lit(str(value)).cast("timestamp_ntz")


def money_sum(amount: Column) -> Column:
    """Exact decimal sum of a double money column; null if an amount or the sum is too large."""
    exact = amount.try_cast(MONEY_DECIMAL)
    return F.when(F.count_if(exact.isNull() & amount.isNotNull()) == 0, F.try_sum(exact))


def money_total(amount: Column) -> Column:
    """Sum of a double money column in cents, exact while the amounts fit the decimal type."""
    return F.coalesce(F.bround(money_sum(amount), 2).cast("double"), F.sum(amount))


def money_mean(amount: Column) -> Column:
    """Mean of a double money column from its exact sum, while the amounts fit the decimal type."""
    return F.coalesce(money_sum(amount).cast("double"), F.sum(amount)) / F.count(F.lit(1))


def money_average(amount: Column) -> Column:
    """``money_mean`` rounded half to even at the cent."""
    n = F.count(F.lit(1))
    return F.coalesce(round_ratio_half_even(money_sum(amount), n), round2(F.sum(amount) / n))


def merged_money(exact: Column, rough: Column, window: WindowSpec | None = None) -> Column:
    """Total in cents of partial sums, ``exact`` from ``money_sum`` and ``rough`` in doubles.

    The doubles count only where an exact sum is null. With a window, a running total.
    """

    def placed(c: Column) -> Column:
        return c if window is None else c.over(window)

    total = F.when(placed(F.count_if(exact.isNull())) == 0, placed(F.try_sum(exact)))
    return F.coalesce(F.bround(total, 2).cast("double"), placed(F.sum(rough)))


def customer_totals(clean: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """One row per (group, customer): ``LastOrderDate``, ``Frequency`` and ``Monetary``.

    Frequency counts clean rows, repeats included; Monetary is rounded to cents half to even.
    """
    keys = [*group_cols, "CustomerID"]
    return clean.groupBy(*keys).agg(
        F.max("OrderDate").alias("LastOrderDate"),
        F.count(F.lit(1)).alias("Frequency"),
        money_total(F.col("TransactionAmount")).alias("Monetary"),
    )


def floor_days_between(start: Column, end: Column) -> Column:
    """Whole days from ``start`` to ``end``, rounded down, in exact integer arithmetic."""
    micros = F.timestamp_diff("MICROSECOND", start, end)
    day = F.lit(MICROS_PER_DAY)
    return ((micros - F.pmod(micros, day)) / day).cast("long")


def rfm_features(totals: DataFrame, as_of: dt.datetime | str | Column, group_cols: Sequence[str] = ()) -> DataFrame:
    """``CustomerID, Recency, Frequency, Monetary`` (after any group columns)."""
    as_of_col = as_timestamp(as_of)
    return totals.select(
        *group_cols,
        "CustomerID",
        floor_days_between(F.col("LastOrderDate"), as_of_col).alias("Recency"),
        "Frequency",
        "Monetary",
    )


def feature_checks(features: DataFrame, totals: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """One row: ``Customers, NullFeatures, NewestOrder, AsOf, Passed``.

    Both inputs are aggregated in one pass each; the result is a single row.
    """
    as_of_col = as_timestamp(as_of)
    counts = features.agg(
        F.count(F.lit(1)).alias("Customers"),
        F.count_if(F.col("Recency").isNull() | F.col("Frequency").isNull() | F.col("Monetary").isNull()).alias(
            "NullFeatures"
        ),
    )
    newest = totals.agg(F.max("LastOrderDate").alias("NewestOrder"))
    checked = counts.crossJoin(newest).withColumn("AsOf", as_of_col)
    passed = (
        (F.col("Customers") > 0)
        & (F.col("NullFeatures") == 0)
        & F.coalesce(F.col("AsOf") > F.col("NewestOrder"), F.lit(False))
    )
    return checked.select("Customers", "NullFeatures", "NewestOrder", "AsOf", passed.alias("Passed"))


def enforce_feature_checks(checks: DataFrame) -> dict:
    """Collect the one-row check and raise :class:`FeatureCheckError` when it fails."""
    row = checks.first()
    if row is None or not row["Passed"]:
        details = row.asDict() if row is not None else {}
        if details.get("Customers", 0) == 0:
            raise FeatureCheckError("There are no customers to score.")
        if details.get("NullFeatures", 0):
            raise FeatureCheckError(f"{details['NullFeatures']} of {details['Customers']} customers lack a feature.")
        raise FeatureCheckError(
            f"The analysis date {details.get('AsOf')} must be later than the newest order {details.get('NewestOrder')}."
        )
    return row.asDict()
