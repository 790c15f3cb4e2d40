"""Naming clusters: profile, quality score, segment rules and the per-customer lookup.

The cluster profile has one row per (group, cluster), so every rule below runs on a table
of a few rows per group; the per-customer step is a broadcast hash join of that table.

Rules, first match wins:

1. the cluster with the lowest quality score (lowest id on a tie) is ``Lost Customers``;
2. the cluster with the highest (lowest id on a tie) is ``Champions``, unless it is the
   Lost one (so when every score is equal there is no Champions cluster);
3. a cluster with mean R score at most 2.75 and (mean F at least 2.5, or mean M at least
   2.5, or mean RFM score at least 7.0) is ``At-Risk``, on unrounded means;
4. everything else is ``Loyal Customers``.

The quality score is ``0.4 R + 0.3 F + 0.3 M`` on the mean scores, rounded half to even to
two places. The quality rank orders clusters best first; it is reported, not used for ties.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segmint.functions.rounding import round2
from segmint.operators.features import money_mean

CHAMPIONS = "Champions"
LOYAL = "Loyal Customers"
AT_RISK = "At-Risk"
LOST = "Lost Customers"
# Business order of the segments, best first.
SEGMENT_ORDER = (CHAMPIONS, LOYAL, AT_RISK, LOST)

QUALITY_WEIGHTS = (0.4, 0.3, 0.3)
AT_RISK_MAX_RECENCY = 2.75
AT_RISK_MIN_FREQUENCY = 2.5
AT_RISK_MIN_MONETARY = 2.5
AT_RISK_MIN_TOTAL = 7.0

PROFILE_MEANS = ("Recency", "Frequency", "Monetary", "R_Score", "F_Score", "M_Score", "RFM_Score")


def cluster_profile(df: DataFrame, group_cols: Sequence[str] = (), cluster_col: str = "Cluster") -> DataFrame:
    """Per (group, cluster): ``Customers`` and unrounded means of features and scores."""
    aggs = [F.count(F.lit(1)).alias("Customers")]
    for c in PROFILE_MEANS:
        if c == "Monetary":
            aggs.append(money_mean(F.col(c)).alias(c))
        else:
            aggs.append(F.avg(F.col(c).cast("double")).alias(c))
    return df.groupBy(*group_cols, cluster_col).agg(*aggs)


def cluster_quality(profile: DataFrame, group_cols: Sequence[str] = (), cluster_col: str = "Cluster") -> DataFrame:
    """Add ``QualityScore`` and ``QualityRank`` to a cluster profile."""
    w_r, w_f, w_m = QUALITY_WEIGHTS
    score = round2(F.lit(w_r) * F.col("R_Score") + F.lit(w_f) * F.col("F_Score") + F.lit(w_m) * F.col("M_Score"))
    with_score = profile.withColumn("QualityScore", score)
    order = Window.partitionBy(*group_cols).orderBy(
        F.desc("QualityScore"), F.desc("RFM_Score"), F.desc("Monetary"), F.desc("Frequency"), F.asc(cluster_col)
    )
    return with_score.withColumn("QualityRank", F.row_number().over(order).cast("int"))


def cluster_labels(quality: DataFrame, group_cols: Sequence[str] = (), cluster_col: str = "Cluster") -> DataFrame:
    """Add ``SegmentLabel`` to a profile that carries ``QualityScore``."""
    lowest = Window.partitionBy(*group_cols).orderBy(F.asc("QualityScore"), F.asc(cluster_col))
    highest = Window.partitionBy(*group_cols).orderBy(F.desc("QualityScore"), F.asc(cluster_col))
    ranked = quality.withColumn("_low", F.row_number().over(lowest)).withColumn("_high", F.row_number().over(highest))
    at_risk = (F.col("R_Score") <= AT_RISK_MAX_RECENCY) & (
        (F.col("F_Score") >= AT_RISK_MIN_FREQUENCY)
        | (F.col("M_Score") >= AT_RISK_MIN_MONETARY)
        | (F.col("RFM_Score") >= AT_RISK_MIN_TOTAL)
    )
    label = (
        F.when(F.col("_low") == 1, F.lit(LOST))
        .when(F.col("_high") == 1, F.lit(CHAMPIONS))
        .when(at_risk, F.lit(AT_RISK))
        .otherwise(F.lit(LOYAL))
    )
    return ranked.withColumn("SegmentLabel", label).drop("_low", "_high")


def label_clusters(df: DataFrame, group_cols: Sequence[str] = (), cluster_col: str = "Cluster") -> DataFrame:
    """Profile, quality and label of every cluster of an assigned customer table."""
    profile = cluster_profile(df, group_cols, cluster_col)
    return cluster_labels(cluster_quality(profile, group_cols, cluster_col), group_cols, cluster_col)


def customer_segments(
    df: DataFrame, labels: DataFrame, group_cols: Sequence[str] = (), cluster_col: str = "Cluster"
) -> DataFrame:
    """Add ``Segment`` and ``ClusterQualityScore`` to each customer.

    ``labels`` has one row per (group, cluster), a size bounded by the fitted models, so it is
    broadcast.
    """
    keys = [*group_cols, cluster_col]
    lookup = labels.select(*keys, F.col("SegmentLabel").alias("Segment"), F.col("QualityScore").alias("ClusterQualityScore"))
    return df.join(F.broadcast(lookup), keys, "left")
