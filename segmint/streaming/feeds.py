"""Structured Streaming versions of the intake: totals, quality counts and cleaning.

The purchase feed lands as files. Each job reads it with ``readStream`` (files in landing
order, any micro-batch size) and keeps its result current:

* ``stream_customer_totals`` keeps per-customer ``LastOrderDate``, ``Frequency`` and
  ``Monetary`` in the state store (a streaming aggregation in update mode). There is no
  watermark on the order time, so purchases landing months late still count. Each
  micro-batch writes only the customers it changed, tagged with its batch id, to an upsert
  log; the current table is the latest row per customer.
* ``stream_quality_counts`` adds per-batch partial counts to a log; the current counts are
  their sum. The counts are additive, so no state store is needed.
* ``stream_clean_transactions`` appends clean rows to one table and rejected rows, with
  their reason, to a quarantine table.

Every sink writes batch ``b`` to its own ``batch=b`` folder with overwrite, so a micro-batch
that is retried after a failure replaces its own output instead of duplicating it, and the
checkpoint lets a stopped query resume where it left off.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from segmint.operators import cleaning, features
from segmint.sources.tables import PURCHASE_FEED_MAPPING, PURCHASE_FEED_SCHEMA, scan_transactions

BATCH = "batch"


def read_feed(
    spark: SparkSession, folder: str, file_glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The purchase feed as a stream of the Parquet files landing in ``folder``, oldest first.

    ``file_glob`` restricts the files (e.g. ``purchases*.parquet``).
    """
    reader = spark.readStream.schema(PURCHASE_FEED_SCHEMA).option("latestFirst", "false")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _typed(stream: DataFrame) -> DataFrame:
    return cleaning.coerce_types(scan_transactions(stream, PURCHASE_FEED_MAPPING))


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/{BATCH}={batch_id}")


def _run(query: StreamingQuery, until_done: bool) -> StreamingQuery:
    if until_done:
        query.awaitTermination()
    return query


def stream_customer_totals(stream: DataFrame, output: str, checkpoint: str, until_done: bool = True) -> StreamingQuery:
    """Keep per-customer totals current; each batch logs the customers it updated."""
    clean = cleaning.clean_transactions(_typed(stream))
    totals = clean.groupBy("CustomerID").agg(
        F.max("OrderDate").alias("LastOrderDate"),
        F.count(F.lit(1)).alias("Frequency"),
        features.money_sum(F.col("TransactionAmount")).alias("MonetaryExact"),
    )
    query = (
        totals.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: _write_batch(df, output, batch_id))
        .trigger(availableNow=True)
        .start()
    )
    return _run(query, until_done)


def _read_log(spark: SparkSession, output: str, schema: T.StructType) -> DataFrame:
    """A sink's rows; empty (with ``schema``) when no micro-batch has been written yet."""
    try:
        return spark.read.parquet(output)
    except AnalysisException as error:
        if "PATH_NOT_FOUND" not in str(error):
            raise
        return spark.createDataFrame([], schema)


_TOTALS_LOG = T.StructType(
    [
        T.StructField("CustomerID", T.StringType()),
        T.StructField("LastOrderDate", T.TimestampNTZType()),
        T.StructField("Frequency", T.LongType()),
        T.StructField("MonetaryExact", T.DecimalType(38, 12)),
        T.StructField(BATCH, T.LongType()),
    ]
)
_QUALITY_LOG = T.StructType(
    [T.StructField(c, T.LongType()) for c in ("RowsIn", "InvalidCells", "InvalidRows", "NonPositiveRows", "RowsOut", BATCH)]
)


def current_totals(spark: SparkSession, output: str) -> DataFrame:
    """The latest logged totals of every customer."""
    log = _read_log(spark, output, _TOTALS_LOG)
    latest = log.groupBy("CustomerID").agg(F.max_by(F.struct("LastOrderDate", "Frequency", "MonetaryExact"), BATCH).alias("t"))
    return latest.select(
        "CustomerID",
        F.col("t.LastOrderDate").alias("LastOrderDate"),
        F.col("t.Frequency").alias("Frequency"),
        F.bround(F.col("t.MonetaryExact"), 2).cast("double").alias("Monetary"),
    )


def stream_quality_counts(stream: DataFrame, output: str, checkpoint: str, until_done: bool = True) -> StreamingQuery:
    """Log each micro-batch's quality counts; the running total is their sum."""

    def per_batch(df: DataFrame, batch_id: int) -> None:
        _write_batch(cleaning.quality_counts(_typed(df)), output, batch_id)

    query = (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(per_batch)
        .trigger(availableNow=True)
        .start()
    )
    return _run(query, until_done)


def current_quality_counts(spark: SparkSession, output: str) -> DataFrame:
    """The feed's quality counts so far: the sum of the per-batch counts."""
    log = _read_log(spark, output, _QUALITY_LOG)
    cols = ["RowsIn", "InvalidCells", "InvalidRows", "NonPositiveRows", "RowsOut"]
    return log.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in cols])


def stream_clean_transactions(
    stream: DataFrame, clean_output: str, quarantine_output: str, checkpoint: str, until_done: bool = True
) -> StreamingQuery:
    """Append clean rows to a table and rejected rows with their reason to a quarantine."""
    keep = ["purchase_id", "customer_id", "order_date", "amount", "source_file"]

    def per_batch(df: DataFrame, batch_id: int) -> None:
        # Reading the files once more costs less than keeping the batch: kept rows take many times
        # the space of their files.
        clean = cleaning.clean_transactions(_typed(df))
        _write_batch(clean, clean_output, batch_id)
        _write_batch(cleaning.rejected_transactions(df, PURCHASE_FEED_MAPPING, keep), quarantine_output, batch_id)

    query = (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(per_batch)
        .trigger(availableNow=True)
        .start()
    )
    return _run(query, until_done)


def read_appended(spark: SparkSession, output: str, schema: T.StructType) -> DataFrame:
    """Rows appended by a stream sink, without the batch column."""
    with_batch = T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())])
    return _read_log(spark, output, with_batch).drop(BATCH)

