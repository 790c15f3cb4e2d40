"""Typing, quality counts and cleaning on small hand-made feeds with odd rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from segmint.operators import cleaning, features, scoring
from segmint.sources.tables import MissingColumnsError, scan_transactions

RAW = "CustomerID string, OrderDate string, TransactionAmount string"

# Made-up purchases covering every cleaning rule.
DIRTY = [
    ("A", "2025-12-01", "10.50"),
    ("A", "2025-12-01", "10.50"),
    ("B", "2025-11-15", " 7 "),
    ("C", "2025-10-01", "1e3"),
    (None, "2025-12-02", "5"),
    ("D", "2025-02-30", "5"),
    ("D", "junk", "5d"),
    ("E", "2025-12-03", "nan"),
    ("E", "2025-12-03", "1,000"),
    ("F", "2025-12-04", "0"),
    ("F", "2025-12-04", "-3"),
]


@pytest.fixture()
def dirty(spark):
    return spark.createDataFrame(DIRTY, RAW)


def test_quality_counts_of_dirty_rows(dirty):
    row = cleaning.quality_counts(cleaning.coerce_types(dirty)).first().asDict()
    assert row == {"RowsIn": 11, "InvalidCells": 6, "InvalidRows": 5, "NonPositiveRows": 2, "RowsOut": 4}


def test_clean_rows_keep_duplicates_and_parse_values(dirty):
    clean = cleaning.clean_transactions(cleaning.coerce_types(dirty))
    rows = sorted((r.CustomerID, r.TransactionAmount) for r in clean.collect())
    assert rows == [("A", 10.5), ("A", 10.5), ("B", 7.0), ("C", 1000.0)]


def test_scores_of_dirty_rows(dirty):
    clean = cleaning.clean_transactions(cleaning.coerce_types(dirty))
    totals = features.customer_totals(clean)
    feats = features.rfm_features(totals, dt.datetime(2026, 1, 1))
    got = {r.CustomerID: tuple(r)[1:] for r in scoring.rfm_scores(feats).collect()}
    assert got == {
        "A": (31, 2, 21.0, 4, 4, 2, 10),
        "B": (47, 1, 7.0, 3, 1, 1, 5),
        "C": (92, 1, 1000.0, 1, 2, 4, 7),
    }


def test_order_date_rules(spark):
    values = [
        ("2024-01-01 10:00:00", dt.datetime(2024, 1, 1, 10)),
        ("2024-01-01T10:00:00", dt.datetime(2024, 1, 1, 10)),
        ("2024-01-01", dt.datetime(2024, 1, 1)),
        ("2024-01-01 10:00:00.123456", dt.datetime(2024, 1, 1, 10, 0, 0, 123456)),
        ("2025-02-30", None),
        ("2024-01-01 25:00:00", None),
        ("2024-01-01 24:00:00", None),
        ("31/12/2025", None),
        ("2025/07/14 10:00", None),
        ("N/A", None),
        ("", None),
        (None, None),
        ("2024-01-01 10:00:00.1234567", None),
    ]
    df = spark.createDataFrame([(v, "1") for v, _ in values], "OrderDate string, TransactionAmount string")
    df = df.withColumn("CustomerID", F.lit("x"))
    got = [r.OrderDate for r in cleaning.coerce_types(df).collect()]
    assert got == [e for _, e in values]


def test_amount_rules(spark):
    values = [
        ("12.50", 12.5),
        (" 12.50 ", 12.5),
        ("12.5", 12.5),
        ("1.0317e+02", 103.17),
        ("-0.00", 0.0),
        ("-4.5", -4.5),
        ("+.5", 0.5),
        ("12.", 12.0),
        ("nan", None),
        ("NaN", None),
        ("inf", None),
        ("free", None),
        ("-", None),
        ("", None),
        ("1,234.50", None),
        ("12.50 EUR", None),
        ("$12.50", None),
        ("5d", None),
        ("1e400", None),
        (None, None),
    ]
    df = spark.createDataFrame([(a,) for a, _ in values], "TransactionAmount string")
    df = df.withColumn("OrderDate", F.lit("2024-01-01")).withColumn("CustomerID", F.lit("x"))
    got = [r.TransactionAmount for r in cleaning.coerce_types(df).collect()]
    assert got == [e for _, e in values]
    zero = [v for v, (a, _) in zip(got, values) if a == "-0.00"][0]
    assert str(zero) == "0.0"


def test_keys_keep_case_and_spaces(spark):
    df = spark.createDataFrame(
        [("CUST-1", "2025-01-01", "1"), (" CUST-1 ", "2025-01-01", "1"), ("cust-1", "2025-01-01", "1")], RAW
    )
    totals = features.customer_totals(cleaning.clean_transactions(cleaning.coerce_types(df)))
    assert totals.count() == 3


def test_missing_columns_are_named_sorted(spark):
    df = spark.createDataFrame([("a",)], "other string")
    mapping = {"CustomerID": "customer_id", "OrderDate": "order_date", "TransactionAmount": "amount"}
    with pytest.raises(MissingColumnsError, match=r"\['amount', 'customer_id', 'order_date'\]"):
        scan_transactions(df, mapping)


def test_rejected_rows_carry_first_reason(spark):
    raw = spark.createDataFrame(
        [(None, "bad", "x"), ("A", "bad", "x"), ("A", "2025-01-01", "x"), ("A", "2025-01-01", "-1"), ("A", "2025-01-01", "2")],
        "customer_id string, order_date string, amount string",
    )
    mapping = {"CustomerID": "customer_id", "OrderDate": "order_date", "TransactionAmount": "amount"}
    reasons = [r.Reason for r in cleaning.rejected_transactions(raw, mapping).collect()]
    assert sorted(reasons) == sorted(["missing_customer", "bad_date", "bad_amount", "non_positive"])


def test_nan_keys_and_amounts_of_typed_sources_are_missing(spark):
    df = spark.createDataFrame(
        [(1.0, dt.datetime(2024, 1, 1), float("nan")), (float("nan"), dt.datetime(2024, 1, 1), 2.0), (2.0, None, 3.0)],
        "CustomerID double, OrderDate timestamp_ntz, TransactionAmount double",
    )
    typed = cleaning.coerce_types(df)
    assert cleaning.clean_transactions(typed).count() == 0
    assert cleaning.quality_counts(typed).first()["InvalidRows"] == 3


def test_csv_feed_ingests_like_parquet(spark, data_root, scratch):
    import os

    from segmint.plans import intake
    from segmint.sources.tables import read_purchase_csv

    folder = os.path.join(data_root, "sf0.001")
    parquet = intake.read_purchases(spark, folder)
    csv_path = os.path.join(scratch, "feed-csv")
    # The feed as text files, the way a shop export lands.
    parquet.select([F.col(c).cast("string").alias(c) for c in parquet.columns]).write.mode("overwrite").option(
        "header", True
    ).option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).option(
        "emptyValue", '""'
    ).option("escape", '"').csv(csv_path)
    from_csv = intake.ingest(read_purchase_csv(spark, csv_path), os.path.join(scratch, "ingest-csv"))
    from_parquet = intake.ingest(parquet, os.path.join(scratch, "ingest-parquet"))
    assert from_csv.schema == from_parquet.schema
    assert sorted(map(tuple, from_csv.collect()), key=repr) == sorted(map(tuple, from_parquet.collect()), key=repr)


def test_ingest_fails_before_writing_on_empty_or_incomplete_feeds(spark, scratch):
    import os

    from segmint.plans import intake
    from segmint.sources.tables import PURCHASE_FEED_SCHEMA

    empty = spark.createDataFrame([], PURCHASE_FEED_SCHEMA)
    with pytest.raises(cleaning.EmptyInputError):
        intake.ingest(empty, os.path.join(scratch, "ingest-empty"))
    assert not os.path.exists(os.path.join(scratch, "ingest-empty"))
    with pytest.raises(MissingColumnsError):
        intake.ingest(empty.drop("amount"), os.path.join(scratch, "ingest-missing"))
    only_bad = spark.createDataFrame([(1, "c", "2025-01-01", "-5", "web", "shop-de", dt.datetime(2025, 1, 2), "f")], PURCHASE_FEED_SCHEMA)
    with pytest.raises(cleaning.NothingLeftError):
        intake.ingest(only_bad, os.path.join(scratch, "ingest-bad"))
