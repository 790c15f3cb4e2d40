"""Inertia curves and the elbow rule, for one sweep or millions of logged sweeps.

For a curve with ends ``(k0, I0)`` and ``(k1, I1)`` (smallest and largest k present), the
distance of point ``k`` from the line through the ends is

    |(k1 - k0) (I(k) - I0) - (I1 - I0) (k - k0)| / hypot(k1 - k0, I1 - I0)

and the chosen k is the farthest, ties to the smallest k. Both ends score 0, so the largest
k is never chosen, and two candidates or a straight curve give ``k0``. Points above the line
count too. Everything is a grouped aggregate or a window over the sweep key, so logs with any
number of sweeps are handled in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def best_restarts(log: DataFrame, sweep_cols: Sequence[str] = ("sweep_id",)) -> DataFrame:
    """Per (sweep, k): the least non-null inertia and the number of distinct restarts that
    produced one. Rows logged twice change nothing; failed restarts are ignored."""
    ok = log.where(F.col("inertia").isNotNull() & ~F.isnan("inertia"))
    return ok.groupBy(*sweep_cols, "k").agg(
        F.min("inertia").alias("Inertia"),
        F.count_distinct("restart").alias("Restarts"),
    )


def restart_spread(log: DataFrame, near: float = 1.01) -> DataFrame:
    """Per (sweep, k): how far the inertias of its restarts lie apart, and the share of restarts
    within ``near`` times the best. Rows logged twice change nothing; failed restarts are ignored."""
    ok = log.where(F.col("inertia").isNotNull() & ~F.isnan("inertia"))
    restarts = ok.groupBy("sweep_id", "k", "restart").agg(F.min("inertia").alias("inertia"))
    best = F.min("inertia").over(Window.partitionBy("sweep_id", "k"))
    close = restarts.withColumn("close", F.col("inertia") <= near * best)
    return close.groupBy("sweep_id", "k").agg(
        F.count(F.lit(1)).alias("Restarts"),
        F.min("inertia").alias("MinInertia"),
        F.median("inertia").alias("MedianInertia"),
        F.max("inertia").alias("MaxInertia"),
        (F.count_if("close") / F.count(F.lit(1))).alias("ShareNearBest"),
    )


def elbow(curve: DataFrame, group_cols: Sequence[str] = (), k_col: str = "K", inertia_col: str = "Inertia") -> DataFrame:
    """Per group with at least two k: ``ChosenK``, its ``Distance`` and ``Candidates``.

    The curve ends come from window aggregates over each group, so the curve rows are
    shuffled once by group and the final aggregate needs no further exchange.
    """
    k = F.col(k_col)
    inertia = F.col(inertia_col)
    w = Window.partitionBy(*group_cols)
    ends = curve.select(
        *group_cols,
        k.alias("_k"),
        inertia.alias("_i"),
        F.min(k).over(w).alias("_k0"),
        F.max(k).over(w).alias("_k1"),
        F.min_by(inertia, k).over(w).alias("_i0"),
        F.max_by(inertia, k).over(w).alias("_i1"),
    )
    dk = (F.col("_k1") - F.col("_k0")).cast("double")
    di = F.col("_i1") - F.col("_i0")
    numerator = F.abs(dk * (F.col("_i") - F.col("_i0")) - di * (F.col("_k") - F.col("_k0")).cast("double"))
    length = F.hypot(dk, di)
    # A group with a single k has no line; it is dropped below, so give it distance 0.
    scored = ends.withColumn("_d", F.when(length > 0, numerator / length).otherwise(F.lit(0.0)))
    best = scored.groupBy(*group_cols).agg(
        F.max_by(F.struct(F.col("_k").alias("k"), F.col("_d").alias("d")), F.struct(F.col("_d"), -F.col("_k"))).alias(
            "_best"
        ),
        F.count(F.lit(1)).alias("Candidates"),
    )
    return best.where(F.col("Candidates") >= 2).select(
        *group_cols,
        F.col("_best.k").cast("int").alias("ChosenK"),
        F.col("_best.d").alias("Distance"),
        F.col("Candidates").cast("int").alias("Candidates"),
    )
