"""Customer master, cohorts and the value of segment moves on small made-up purchases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from segmint.operators import elbow
from segmint.plans import customers, history

SCHEMA = "purchase_id long, CustomerID string, OrderDate string, TransactionAmount double, storefront string, channel string"


def clean_rows(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).withColumn("OrderDate", F.col("OrderDate").cast("timestamp_ntz"))


def test_master_merges_spellings_and_deliveries(spark):
    rows = [
        (1, "CUST-1", "2025-01-05", 10.0, "shop-de", "web"),
        (1, " cust-1\t", "2025-01-05", 10.0, "shop-at", None),
        (2, "CUST-1", "2025-03-01", 0.1, "shop-de", "app"),
        (3, "CUST-1", "2025-02-01", 0.2, None, "app"),
        (4, "é1", "2025-02-01", 5.0, None, None),
        (5, " \n", "2025-02-01", 5.0, "shop-de", "web"),
    ]
    got = {r.CustomerKey: tuple(r)[1:] for r in customers.master_rows(clean_rows(spark, rows)).collect()}
    day = dt.datetime
    assert got == {
        "CUST-1": (2, day(2025, 1, 5), day(2025, 3, 1), 3, 10.3, "shop-de", "app"),
        "é1": (1, day(2025, 2, 1), day(2025, 2, 1), 1, 5.0, None, None),
    }


def test_retention_lists_quiet_months(spark):
    rows = [(1, "a", "2024-12-31 23:59:59", 1.0), (2, "a", "2025-02-01", 2.5), (3, "b", "2024-12-01", 4.0), (4, "c", "2025-02-28", 3.0), (4, "c", "2025-02-28", 3.0)]
    got = customers.retention(clean_rows(spark, [(*r, None, None) for r in rows])).collect()
    assert sorted((str(r.CohortMonth), *tuple(r)[1:]) for r in got) == [
        ("2024-12-01", 0, 2, 2, 1.0, 5.0), ("2024-12-01", 1, 2, 0, 0.0, 0.0), ("2024-12-01", 2, 2, 1, 0.5, 2.5), ("2025-02-01", 0, 1, 1, 1.0, 6.0),
    ]


def test_restart_spread_ignores_repeats_and_failures(spark):
    log = [(1, 4, 0, 100.0), (1, 4, 0, 100.0), (1, 4, 1, 100.5), (1, 4, 2, 130.0), (1, 4, 3, None), (1, 4, 4, 150.0), (1, 5, 0, float("nan"))]
    got = elbow.restart_spread(spark.createDataFrame(log, "sweep_id long, k int, restart int, inertia double")).collect()
    assert [tuple(r) for r in got] == [(1, 4, 4, 100.0, 115.25, 150.0, 0.5)]


def test_moves_are_priced_between_the_dates(spark):
    runs = spark.createDataFrame(
        [(1, "monthly-1", dt.datetime(2025, 1, 1)), (2, "monthly-2", dt.datetime(2025, 2, 1)), (3, "monthly-2b", dt.datetime(2025, 2, 1)), (4, "other", dt.datetime(2025, 1, 20))],
        "run_id long, label string, as_of timestamp_ntz",
    )
    rows = [("a", "2024-12-31", 50.0), ("a", "2025-01-01", 1.1), ("a", "2025-01-31 23:00:00", 2.2), ("b", "2024-05-01", 9.0), ("c", "2025-01-10", 7.0), ("c", "2025-02-01", 99.0)]
    segments = [(1, "a", "X"), (1, "b", "X")] + [(r, c, s) for r in (2, 3) for c, s in (("a", "Y"), ("b", "Y"), ("c", "X"))] + [(4, "a", "X")]
    segmented = spark.createDataFrame(segments, "run_id long, CustomerID string, Segment string")
    got = history.move_value(clean_rows(spark, [(0, *r, None, None) for r in rows]), segmented, runs).collect()
    assert sorted(map(tuple, got), key=str) == [(r, *move) for r in (2, 3) for move in (("X", "Y", 2, 3.3), (None, "X", 1, 7.0))]
