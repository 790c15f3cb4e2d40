"""Feed health: repeated deliveries per landing day, late rows per analysis date, and days on
which a storefront's volume changed for good.

All read the raw purchase feed. Repeats are found with a window per ``purchase_id``: a
purchase is delivered a handful of times at most, so no partition of the window grows with the
data, even when one customer holds a large share of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from segmint.operators import change_points, cleaning
from segmint.operators.features import as_timestamp
from segmint.plans import intake
from segmint.plans.history import read_runs, snapshot_dates
from segmint.plans.sql_fragments import CLEAN, TYPED, with_ctes

FEED_COLUMNS = ["purchase_id", "customer_id", "order_date", "amount", "channel", "storefront", "ingested_at", "source_file"]


def repeated_deliveries(raw: DataFrame) -> DataFrame:
    """Per landing day: rows, distinct purchases, redeliveries and exact copies.

    A redelivery is a row whose purchase had landed before from another file; an exact copy is a
    row equal in every column to an earlier one (so the first occurrence is not counted).
    """
    landed = F.unix_micros(F.col("ingested_at").cast("timestamp"))
    earlier = Window.partitionBy("purchase_id").orderBy(landed).rangeBetween(Window.unboundedPreceding, -1)
    other_file = (F.min("source_file").over(earlier) != F.col("source_file")) | (F.max("source_file").over(earlier) != F.col("source_file"))
    copies = Window.partitionBy(*FEED_COLUMNS)
    flagged = raw.select(
        F.to_date("ingested_at").alias("LandingDate"),
        "purchase_id",
        F.coalesce(other_file, F.lit(False)).alias("_redelivered"),
        (F.row_number().over(copies.orderBy("source_file")) > 1).alias("_copy"),
    )
    return flagged.groupBy("LandingDate").agg(
        F.count(F.lit(1)).alias("Rows"),
        F.count_distinct("purchase_id").alias("Purchases"),
        F.count_if("_redelivered").alias("Redeliveries"),
        F.count_if("_copy").alias("ExactCopies"),
    )


def redelivery_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated deliveries of the purchase feed per landing day."""
    return repeated_deliveries(intake.read_purchases(spark, data_dir))


REDELIVERY_COUNTS_SQL = """WITH flagged AS (
  SELECT CAST(ingested_at AS DATE) AS LandingDate, purchase_id,
         source_file <> min(source_file) OVER earlier OR source_file <> max(source_file) OVER earlier AS redelivered,
         row_number() OVER (
           PARTITION BY purchase_id, customer_id, order_date, amount, channel, storefront, ingested_at, source_file
           ORDER BY source_file) > 1 AS copy
  FROM purchases
  WINDOW earlier AS (PARTITION BY purchase_id ORDER BY epoch_us(ingested_at)
                     RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT LandingDate, count(*) AS Rows, count(DISTINCT purchase_id) AS Purchases,
       count(*) FILTER (WHERE redelivered) AS Redeliveries, count(*) FILTER (WHERE copy) AS ExactCopies
FROM flagged GROUP BY LandingDate"""


def late_rows(clean: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run: clean rows ordered before its analysis date, and how many of them landed on
    or after it (rows a snapshot taken on that date would have missed).

    Purchases are first counted by how many analysis dates had passed when they were ordered and
    when they landed; only those few counts meet the dates.
    """
    dates = snapshot_dates(runs)
    passed = F.array(*[as_timestamp(d) for d in dates])

    def dates_until(c: str) -> F.Column:
        return F.size(F.filter(passed, lambda d: d <= F.col(c)))

    counts = clean.groupBy(dates_until("OrderDate").alias("_ordered"), dates_until("ingested_at").alias("_landed")).count()
    place = F.array_position(passed, F.col("as_of")) - 1
    placed = runs.select("run_id", "as_of", place.alias("_place"))
    return placed.join(counts, F.col("_ordered") <= F.col("_place"), "left").groupBy("run_id", "as_of").agg(
        F.coalesce(F.sum("count"), F.lit(0)).alias("RowsBefore"),
        F.coalesce(F.sum(F.when(F.col("_landed") > F.col("_place"), F.col("count"))), F.lit(0)).alias("LandedLate"),
    )


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late-landing purchases per stored analysis date."""
    clean = cleaning.clean_transactions(intake.typed_purchases(intake.read_purchases(spark, data_dir)))
    return late_rows(clean, read_runs(spark, data_dir))


LATE_ARRIVALS_SQL = (
    with_ctes(TYPED, CLEAN)
    + """SELECT r.run_id, r.as_of,
       count(c.OrderDate) AS RowsBefore,
       count(*) FILTER (WHERE c.ingested_at >= r.as_of) AS LandedLate
FROM analysis_runs r LEFT JOIN clean c ON c.OrderDate < r.as_of
GROUP BY r.run_id, r.as_of"""
)


def feed_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of days in which each storefront's feed kept its volume. A stretch's first day is
    when deliveries broke, doubled or recovered."""
    landed = intake.read_purchases(spark, data_dir).select("storefront", F.to_date("ingested_at").alias("day"))
    return change_points.level_changes(landed, "storefront", "day")
