"""Reports on segmented customers: summary, action report, preview and the BI export.

The three differ on purpose. The summary lists only segments that have customers, in
business order. The action report lists every segment of the playbook, with zero for empty
ones, in the playbook's display order. The BI export sorts segments by name, then spend
descending, then key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segmint.functions.rounding import round_ratio_half_even
from segmint.operators.features import merged_money, money_average, money_sum
from segmint.operators.labeling import SEGMENT_ORDER
from segmint.sources.csv import write_csv

BI_COLUMNS = [
    "CustomerID",
    "Recency",
    "Frequency",
    "Monetary",
    "R_Score",
    "F_Score",
    "M_Score",
    "RFM_Score",
    "Cluster",
    "Segment",
    "ClusterQualityScore",
]


def segment_order_key(c: F.Column) -> F.Column:
    return F.array_position(F.array(*[F.lit(s) for s in SEGMENT_ORDER]), c)


def segment_summary(segmented: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Per non-empty segment: customer count and rounded means, in business order."""
    n = F.count(F.lit(1))
    summary = segmented.groupBy(*group_cols, "Segment").agg(
        n.alias("CustomerCount"),
        round_ratio_half_even(F.sum(F.col("Recency").cast("decimal(38,0)")), n).alias("AvgRecency"),
        round_ratio_half_even(F.sum(F.col("Frequency").cast("decimal(38,0)")), n).alias("AvgFrequency"),
        money_average(F.col("Monetary")).alias("AvgMonetary"),
        round_ratio_half_even(F.sum(F.col("RFM_Score").cast("decimal(38,0)")), n).alias("AvgRFMScore"),
    )
    return summary.orderBy(*group_cols, segment_order_key(F.col("Segment")))


def strategy_report(segmented: DataFrame, playbook: DataFrame) -> DataFrame:
    """Every playbook segment with its size (0 if empty) and action, in display order.

    The playbook is a small fixed table; the customer side is reduced to one count per
    segment before the join.
    """
    counts = segmented.groupBy("Segment").agg(F.count(F.lit(1)).alias("_n"))
    joined = playbook.join(counts, playbook["segment"] == counts["Segment"], "left")
    return joined.orderBy("display_order").select(
        playbook["segment"].alias("Segment"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("CustomerCount"),
        F.col("action").alias("Strategy"),
    )


def segment_preview(segmented: DataFrame, rows: int = 10) -> DataFrame:
    """The first ``rows`` customers in key order (a top-k, not a full sort)."""
    return segmented.orderBy("CustomerID").limit(rows)


def bi_export(segmented: DataFrame, path: str | None = None) -> DataFrame:
    """The eleven-column dashboard file, sorted by segment name, spend desc, then key.

    When ``path`` is given the rows are written there as CSV (replacing earlier output, the
    sort kept in the part files). The sorted rows are kept, so files and result share one sort.
    """
    ordered = segmented.select(*BI_COLUMNS).orderBy(F.asc("Segment"), F.desc("Monetary"), F.asc("CustomerID"))
    if path is None:
        return ordered
    ordered = ordered.persist()
    write_csv(ordered, path, money_columns=["Monetary"])
    return ordered


def write_segment_summary(summary: DataFrame, path: str) -> str:
    return write_csv(summary, path, money_columns=["AvgMonetary"], single_file=True)


def channel_totals(clean: DataFrame, channel: str = "channel", group_cols: Sequence[str] = ()) -> DataFrame:
    """One row per (group, customer) and sales channel, with the customer's latest order there, purchases
    and spend. An account holding a large share of all rows costs one partial row per task."""
    return clean.groupBy(*group_cols, "CustomerID", F.col(channel).alias("Channel")).agg(
        F.max("OrderDate").alias("LastOrderDate"),
        F.count(F.lit(1)).alias("Purchases"),
        money_sum(F.col("TransactionAmount")).alias("ExactSpend"),
        F.sum("TransactionAmount").alias("RoughSpend"),
    )


def totals_over_channels(per_channel: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Customer totals (``LastOrderDate``, ``Frequency``, ``Monetary``) from ``channel_totals``."""
    return per_channel.groupBy(*group_cols, "CustomerID").agg(
        F.max("LastOrderDate").alias("LastOrderDate"),
        F.sum("Purchases").alias("Frequency"),
        merged_money(F.col("ExactSpend"), F.col("RoughSpend")).alias("Monetary"),
    )


def channel_mix(per_channel: DataFrame, segmented: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Per (group,) segment and sales channel: purchases, buying customers, spend and purchase share.

    ``per_channel`` comes from ``channel_totals``; ``segmented`` maps each customer to a
    ``Segment``. Spend is summed exactly and rounded to cents at the end. A null channel is kept
    as its own group. PurchaseShare is the channel's part of the segment's purchases; the shares
    of a segment add up to one.
    """
    joined = per_channel.join(segmented.select(*group_cols, "CustomerID", "Segment"), [*group_cols, "CustomerID"])
    mix = joined.groupBy(*group_cols, "Segment", "Channel").agg(
        F.sum("Purchases").alias("Purchases"),
        F.count(F.lit(1)).alias("Customers"),
        merged_money(F.col("ExactSpend"), F.col("RoughSpend")).alias("Spend"),
    )
    # One row per (segment, channel): a handful of rows per segment window.
    per_segment = Window.partitionBy(*group_cols, "Segment")
    return mix.select(
        *group_cols,
        "Segment",
        "Channel",
        "Purchases",
        "Customers",
        "Spend",
        (F.col("Purchases") / F.sum("Purchases").over(per_segment)).alias("PurchaseShare"),
    ).orderBy(*group_cols, segment_order_key(F.col("Segment")), F.asc_nulls_last("Channel"))
