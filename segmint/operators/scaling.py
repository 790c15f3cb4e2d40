"""Z-scores of the raw features with population statistics.

Each feature ``x`` becomes ``(x - mean) / sd`` with the population standard deviation
(dividing by n). A constant feature (sd 0) scales to zeros. The statistics are a one-row
aggregate per group, broadcast back onto the customers; the raw features are scaled, never
the quartile scores. Means come from exact decimal sums, so they do not depend on the
order in which partial sums are combined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmint.operators.features import FEATURES, money_mean

SCALED = tuple(f"{f}Scaled" for f in FEATURES)


def _exact_mean(c: str) -> F.Column:
    if c == "Monetary":
        return money_mean(F.col(c))
    # The exact sum, rounded once to a double, divided by n: a decimal quotient would be cut
    # to few fraction digits for wide sums.
    return F.sum(F.col(c).cast("decimal(38,0)")).cast("double") / F.count(F.lit(1))


def feature_stats(df: DataFrame, group_cols: Sequence[str] = (), features: Sequence[str] = FEATURES) -> DataFrame:
    """Wide statistics: one row per group with ``<f>_mean``, ``<f>_sd`` and ``Customers``."""
    aggs = [F.count(F.lit(1)).alias("Customers")]
    for f in features:
        aggs.append(_exact_mean(f).alias(f"{f}_mean"))
        aggs.append(F.stddev_pop(F.col(f).cast("double")).alias(f"{f}_sd"))
    if group_cols:
        return df.groupBy(*group_cols).agg(*aggs)
    return df.agg(*aggs)


def scaler_stats(df: DataFrame, group_cols: Sequence[str] = (), features: Sequence[str] = FEATURES) -> DataFrame:
    """Long statistics: one row per (group,) feature with ``Mean``, ``StdDev`` and ``Customers``."""
    wide = feature_stats(df, group_cols, features)
    entries = [
        F.struct(F.lit(f).alias("Feature"), F.col(f"{f}_mean").alias("Mean"), F.col(f"{f}_sd").alias("StdDev"))
        for f in features
    ]
    return wide.select(*group_cols, F.explode(F.array(*entries)).alias("e"), "Customers").select(
        *group_cols, "e.Feature", "e.Mean", "e.StdDev", "Customers"
    )


def apply_scaling(
    df: DataFrame, stats: DataFrame, group_cols: Sequence[str] = (), features: Sequence[str] = FEATURES
) -> DataFrame:
    """Add ``<f>Scaled`` columns from wide statistics (one row per group, broadcast)."""
    cols = [c for c in stats.columns if c in group_cols or c.endswith("_mean") or c.endswith("_sd")]
    small = F.broadcast(stats.select(*cols))
    joined = df.join(small, list(group_cols)) if group_cols else df.crossJoin(small)
    out = joined
    for f in features:
        sd = F.col(f"{f}_sd")
        z = (F.col(f).cast("double") - F.col(f"{f}_mean")) / sd
        out = out.withColumn(f"{f}Scaled", F.when(sd == 0, F.lit(0.0)).otherwise(z))
    return out.drop(*[c for c in cols if c not in group_cols])


def scale_features(df: DataFrame, group_cols: Sequence[str] = (), features: Sequence[str] = FEATURES) -> DataFrame:
    """Z-score the raw features within each group (or over all rows)."""
    return apply_scaling(df, feature_stats(df, group_cols, features), group_cols, features)
