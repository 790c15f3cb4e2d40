"""CSV feeds whose files differ in their columns."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from segmint.plans import intake
from segmint.sources.csv import write_csv
from segmint.sources.headers import read_csv_by_header
from segmint.sources.tables import PURCHASE_FEED_SCHEMA, MissingColumnsError, read_table


def test_files_in_any_layout_equal_the_table(spark, data_root, tmp_path):
    """Text with quotes, commas, backslashes, breaks, spaces and nothing at all survives."""
    feed = read_table(spark, f"{data_root}/sf0.001", "purchases").limit(300)
    odd = F.element_at(F.array(*map(F.lit, ['a "b", c', "x\\", " y\t", "", "one\ntwo\r\n", "'"])), (F.col("purchase_id") % 6 + 1).cast("int"))
    feed = feed.withColumn("channel", F.when(F.col("purchase_id") % 7 > 0, odd)).persist()
    early = F.col("purchase_id") % 2 == 0
    write_csv(feed.where(early), f"{tmp_path}/feed/a")
    write_csv(feed.where(~early).select(F.lit("n").alias("note, \"quoted\""), *reversed(feed.columns)), f"{tmp_path}/feed/b")
    found = intake.scan_csv_feed(spark, f"{tmp_path}/feed/*")
    expected = intake.mapped_purchases(feed)
    assert found.columns == expected.columns and found.dtypes == expected.dtypes
    assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()


def test_missing_columns_are_named_before_reading(spark, tmp_path):
    write_csv(spark.createDataFrame([("c1", "5")], "customer_id string, amount string"), f"{tmp_path}/feed/a")
    write_csv(spark.createDataFrame([("2025-01-01",)], "order_date string"), f"{tmp_path}/feed/b")
    with pytest.raises(MissingColumnsError, match=r"\['amount', 'customer_id', 'order_date'\]"):
        intake.scan_csv_feed(spark, f"{tmp_path}/feed/*")
    few = read_csv_by_header(spark, f"{tmp_path}/feed/a", PURCHASE_FEED_SCHEMA, ["amount"]).first()
    assert (few["customer_id"], few["amount"], few["channel"]) == ("c1", "5", None)
