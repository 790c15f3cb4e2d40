"""Intake jobs on the purchase feed: scan, typing, quality counts, cleaning, export.

Each job takes a session and the folder holding the feed (``purchases.parquet``) and returns
a DataFrame. Exports are written under the session's output root (see
:mod:`segmint.sources.paths`) and replace earlier output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from segmint.operators import cleaning
from segmint.plans.sql_fragments import CLEAN, TYPED, TYPED_WITH_RAW, with_ctes
from segmint.sources.csv import write_csv
from segmint.sources.headers import read_csv_by_header
from segmint.sources.paths import output_path
from segmint.sources.tables import (
    PURCHASE_FEED_MAPPING,
    PURCHASE_FEED_SCHEMA,
    conform_feed_types,
    read_table,
    scan_transactions,
    spread_small_scan,
)

CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("purchase_id", T.LongType()),
        T.StructField("CustomerID", T.StringType()),
        T.StructField("OrderDate", T.TimestampNTZType()),
        T.StructField("TransactionAmount", T.DoubleType()),
        T.StructField("channel", T.StringType()),
        T.StructField("storefront", T.StringType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
        T.StructField("source_file", T.StringType()),
    ]
)

REJECTED_COLUMNS = ["purchase_id", "customer_id", "order_date", "amount", "source_file"]


def read_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "purchases")


def mapped_purchases(raw: DataFrame) -> DataFrame:
    return scan_transactions(raw, PURCHASE_FEED_MAPPING)


def typed_purchases(raw: DataFrame) -> DataFrame:
    return cleaning.coerce_types(mapped_purchases(raw))


def clean_purchases(raw: DataFrame) -> DataFrame:
    return cleaning.clean_transactions(typed_purchases(raw))


# --- jobs ---------------------------------------------------------------------------


def transactions_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed with its key, date and amount columns renamed, values byte for byte."""
    return mapped_purchases(read_purchases(spark, data_dir))


TRANSACTIONS_SCAN_SQL = """SELECT purchase_id, customer_id AS CustomerID, order_date AS OrderDate,
       amount AS TransactionAmount, channel, storefront, ingested_at, source_file
FROM purchases"""


def scan_csv_feed(spark: SparkSession, path: str) -> DataFrame:
    """The feed from delivered CSV files, with columns matched by each file's header."""
    return mapped_purchases(read_csv_by_header(spark, path, PURCHASE_FEED_SCHEMA, PURCHASE_FEED_MAPPING.values()))


def coerce_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed row with its order time and amount parsed; bad values become null."""
    return typed_purchases(read_purchases(spark, data_dir))


COERCE_TYPES_SQL = with_ctes(TYPED) + "SELECT * FROM typed"


def quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of data-quality counts for the feed; fails on an empty feed."""
    counts = cleaning.quality_counts(typed_purchases(read_purchases(spark, data_dir)))
    row = counts.first()
    if row is None or row["RowsIn"] == 0:
        raise cleaning.EmptyInputError("The purchase feed has no rows.")
    return spark.createDataFrame([row], counts.schema)


QUALITY_COUNTS_SQL = (
    with_ctes(TYPED)
    + """, flagged AS (
  SELECT (CustomerID IS NULL)::BIGINT + (OrderDate IS NULL)::BIGINT + (TransactionAmount IS NULL)::BIGINT AS cells,
         TransactionAmount
  FROM typed
)
SELECT count(*) AS RowsIn,
       coalesce(sum(cells), 0)::BIGINT AS InvalidCells,
       count(*) FILTER (WHERE cells > 0) AS InvalidRows,
       count(*) FILTER (WHERE cells = 0 AND TransactionAmount <= 0) AS NonPositiveRows,
       count(*) FILTER (WHERE cells = 0 AND TransactionAmount > 0) AS RowsOut
FROM flagged"""
)


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed feed rows with a customer, a valid time and a positive amount; fails if none."""
    clean = clean_purchases(read_purchases(spark, data_dir))
    cleaning.require_rows(clean, cleaning.NothingLeftError, "Cleaning rejected every purchase.")
    return clean


CLEAN_TRANSACTIONS_SQL = with_ctes(TYPED, CLEAN) + "SELECT * FROM clean"


def rejected_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed row that cleaning drops, raw values unchanged, with its first reason, written
    to the quarantine table (replacing earlier output) and read back."""
    rejected = cleaning.rejected_transactions(read_purchases(spark, data_dir), PURCHASE_FEED_MAPPING, REJECTED_COLUMNS)
    path = output_path(spark, "rejected_transactions")
    rejected.write.mode("overwrite").parquet(path)
    return spark.read.schema(rejected.schema).parquet(path)


REJECTED_TRANSACTIONS_SQL = (
    with_ctes(TYPED_WITH_RAW)
    + """, reasons AS (
  SELECT purchase_id, customer_id, order_date, amount, source_file,
         CASE WHEN CustomerID IS NULL THEN 'missing_customer'
              WHEN OrderDate IS NULL THEN 'bad_date'
              WHEN TransactionAmount IS NULL THEN 'bad_amount'
              WHEN TransactionAmount <= 0 THEN 'non_positive' END AS Reason
  FROM typed
)
SELECT * FROM reasons WHERE Reason IS NOT NULL"""
)


def export_sorted_transactions(clean: DataFrame, path: str) -> DataFrame:
    """Write clean rows sorted by customer then order time as CSV, and return them in that order.

    The sorted rows are kept, so files and result share one sort.
    """
    ordered = clean.orderBy("CustomerID", "OrderDate").persist()
    write_csv(ordered, path, money_columns=["TransactionAmount"])
    return ordered


def transactions_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean purchases in the order of their sorted CSV export."""
    clean = clean_purchases(spread_small_scan(read_purchases(spark, data_dir)))
    return export_sorted_transactions(clean, output_path(spark, "transactions_export"))


def ingest(raw: DataFrame, output_dir: str) -> DataFrame:
    """The intake job on a raw feed (Parquet, or CSV read as text).

    Checks the required columns and fails on an empty feed before writing anything, records
    the quality counts, fails when nothing survives cleaning, and writes the sorted export.
    The feed is parsed once, into a typed table beside the other outputs that the rest reads.
    Returns the clean rows. Reruns replace the outputs.
    """
    mapped = mapped_purchases(raw)
    cleaning.require_rows(raw, cleaning.EmptyInputError, "The purchase feed has no rows.")
    parsed = cleaning.coerce_types(mapped_purchases(spread_small_scan(conform_feed_types(raw))))
    table = f"{output_dir}/typed_transactions"
    parsed.write.mode("overwrite").parquet(table)
    spark = raw.sparkSession
    typed = spark.read.schema(parsed.schema).parquet(table)
    counts = cleaning.quality_counts(typed)
    row = counts.first()
    if row["RowsOut"] == 0:
        raise cleaning.NothingLeftError(f"Cleaning rejected all {row['RowsIn']} purchases.")
    spark.createDataFrame([row], counts.schema).write.mode("overwrite").parquet(f"{output_dir}/quality_counts")
    clean = cleaning.clean_transactions(typed)
    export_sorted_transactions(clean, f"{output_dir}/transactions_sorted_csv").unpersist()
    return clean


def transactions_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole intake: check, type, count, clean and export the feed; returns clean rows."""
    return ingest(read_purchases(spark, data_dir), output_path(spark, "transactions_ingest"))


def quality_counts_of(raw: DataFrame) -> DataFrame:
    """Quality counts of any raw feed frame (lazy)."""
    return cleaning.quality_counts(typed_purchases(raw))

