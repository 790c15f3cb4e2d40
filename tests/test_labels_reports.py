"""Cluster labels, the three reports and the CSV sink."""

from __future__ import annotations

import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F

from segmint.operators import features, labeling, reports
from segmint.sources import csv
from segmint.sources.csv import read_csv, write_csv

PROFILE = "Cluster int, R_Score double, F_Score double, M_Score double, RFM_Score double, Monetary double, Frequency double"


def test_label_rules(spark):
    rows = [
        (0, 3.8, 3.6, 3.7, 11.1),
        (1, 1.2, 1.3, 1.1, 3.6),
        (2, 2.75, 2.5, 1.5, 6.75),
        (3, 2.76, 3.0, 3.0, 8.76),
        (4, 2.4, 2.3, 2.3, 7.0),
        (5, 1.5, 1.5, 1.5, 4.5),
        (6, 2.0, 1.5, 2.5, 6.0),
    ]
    df = spark.createDataFrame([(*r, 1.0, 1.0) for r in rows], PROFILE)
    labels = labeling.cluster_labels(labeling.cluster_quality(df))
    got = {r.Cluster: (r.QualityScore, r.SegmentLabel) for r in labels.collect()}
    assert got == {
        0: (3.71, "Champions"),
        1: (1.2, "Lost Customers"),
        2: (2.3, "At-Risk"),
        3: (2.9, "Loyal Customers"),
        4: (2.34, "At-Risk"),
        5: (1.5, "Loyal Customers"),
        6: (2.0, "At-Risk"),
    }


def test_equal_clusters_have_no_champion(spark):
    df = spark.createDataFrame([(0, 3.0, 3.0, 3.0, 9.0, 1.0, 1.0), (1, 3.0, 3.0, 3.0, 9.0, 1.0, 1.0)], PROFILE)
    got = {r.Cluster: r.SegmentLabel for r in labeling.cluster_labels(labeling.cluster_quality(df)).collect()}
    assert got == {0: "Lost Customers", 1: "Loyal Customers"}


@pytest.fixture()
def segmented(spark):
    rows = [
        ("1", "Loyal Customers", 20, 5, 300.0, 8),
        ("2", "Champions", 5, 8, 900.0, 12),
        ("3", "Lost Customers", 400, 1, 20.0, 3),
        ("4", "Loyal Customers", 31, 6, 450.5, 9),
    ]
    df = spark.createDataFrame(rows, "CustomerID string, Segment string, Recency long, Frequency long, Monetary double, RFM_Score int")
    return df.select(
        "CustomerID", "Recency", "Frequency", "Monetary",
        F.lit(1).alias("R_Score"), F.lit(1).alias("F_Score"), F.lit(1).alias("M_Score"), "RFM_Score",
        F.lit(0).alias("Cluster"), "Segment", F.lit(1.0).alias("ClusterQualityScore"),
    )


def test_bi_export_order_and_file(spark, segmented, scratch):
    path = f"{scratch}/bi"
    back = reports.bi_export(segmented, path)
    assert [r.CustomerID for r in back.collect()] == ["2", "3", "4", "1"]
    assert back.columns == reports.BI_COLUMNS
    # The written part files, read in name order, keep the sort.
    lines = []
    for part in sorted(glob.glob(f"{path}/part-*.csv")):
        with open(part) as fh:
            lines += fh.read().splitlines()[1:]
    assert [line.split(",")[0] for line in lines] == ["2", "3", "4", "1"]


def test_summary_and_strategy(spark, segmented):
    summary = reports.segment_summary(segmented).collect()
    assert [r.Segment for r in summary] == ["Champions", "Loyal Customers", "Lost Customers"]
    loyal = summary[1]
    assert (loyal.CustomerCount, loyal.AvgRecency, loyal.AvgFrequency, loyal.AvgMonetary, loyal.AvgRFMScore) == (2, 25.5, 5.5, 375.25, 8.5)
    names = ["Champions", "Loyal Customers", "At-Risk", "Lost Customers"]
    playbook = spark.createDataFrame([(n, i, f"do {i}") for i, n in enumerate(names)], "segment string, display_order int, action string")
    report = reports.strategy_report(segmented, playbook).collect()
    assert [(r.Segment, r.CustomerCount) for r in report] == [
        ("Champions", 1), ("Loyal Customers", 2), ("At-Risk", 0), ("Lost Customers", 1)
    ]
    assert report[2].Strategy == "do 2"


def test_preview_is_first_ten_keys(spark):
    df = spark.createDataFrame([(f"k{i:02d}",) for i in range(30, 0, -1)], "CustomerID string")
    assert [r.CustomerID for r in reports.segment_preview(df).collect()] == [f"k{i:02d}" for i in range(1, 11)]


def test_csv_round_trip_is_exact(spark, scratch):
    # Made-up rows with text that needs quoting and values that print badly by default.
    rows = [
        ("plain", 12345678.9, dt.datetime(2025, 1, 5), 1),
        (" padded ", 0.1, dt.datetime(2025, 1, 5, 10, 0, 0, 120000), 2),
        ('quote " and, comma', 1e-7, None, None),
        ("line\nbreak", 123456789012.25, dt.datetime(2025, 1, 5, 23, 59, 59), 3),
        ("", None, dt.datetime(2025, 1, 5), 4),
        (None, 5.0, dt.datetime(2025, 1, 5), 5),
    ]
    df = spark.createDataFrame(rows, "CustomerID string, Monetary double, OrderDate timestamp_ntz, n int")
    path = f"{scratch}/roundtrip"
    write_csv(df, path, money_columns=["Monetary"])
    write_csv(df, path, money_columns=["Monetary"])
    text = "".join(open(p).read() for p in glob.glob(f"{path}/part-*.csv"))
    assert "E7" not in text and "E11" not in text and "T00" not in text
    back = read_csv(spark, path, df.schema)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)


def assert_same_rows(one, two):
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, two.collect()))


def test_channel_mix_matches_brute_force(spark, segmented):
    # Made-up purchases: a heavy customer, repeated rows, a null channel and a customer with
    # no segment (left out of the mix).
    rows = [("2", "web", 10.10)] * 40 + [("2", "app", 0.2)] * 7 + [
        ("1", "web", 5.0), ("1", "web", 5.0), ("1", None, 2.5), ("1", "store", 1.01),
        ("4", "store", 3.3), ("4", "marketplace", 0.7),
        ("3", "app", 9.99),
        ("9", "web", 100.0),
    ]
    clean = spark.createDataFrame(rows, "CustomerID string, channel string, TransactionAmount double")
    clean = clean.withColumn("OrderDate", F.lit("2025-03-01").cast("timestamp_ntz"))
    per_channel = reports.channel_totals(clean.repartition(3))
    assert_same_rows(reports.totals_over_channels(per_channel), features.customer_totals(clean))
    got = reports.channel_mix(per_channel, segmented).collect()

    segment_of = {r.CustomerID: r.Segment for r in segmented.collect()}
    expected: dict[tuple, list] = {}
    for cid, channel, amount in rows:
        if cid not in segment_of:
            continue
        cell = expected.setdefault((segment_of[cid], channel), [0, set(), 0])
        cell[0] += 1
        cell[1].add(cid)
        cell[2] += round(amount * 100)
    totals: dict[str, int] = {}
    for (segment, _), cell in expected.items():
        totals[segment] = totals.get(segment, 0) + cell[0]
    assert {(r.Segment, r.Channel): (r.Purchases, r.Customers, r.Spend) for r in got} == {
        key: (cell[0], len(cell[1]), cell[2] / 100) for key, cell in expected.items()
    }
    for r in got:
        assert r.PurchaseShare == pytest.approx(r.Purchases / totals[r.Segment])
    # Business order of segments, named channels before the null one.
    assert [(r.Segment, r.Channel) for r in got][:3] == [("Champions", "app"), ("Champions", "web"), ("Loyal Customers", "marketplace")]
    assert [r.Channel for r in got if r.Segment == "Loyal Customers"] == ["marketplace", "store", "web", None]


def test_large_csv_outputs_are_split_into_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv, "FILE_ROWS", 10)
    df = spark.createDataFrame([(i, f"line {i}\nand more") for i in range(35)], "id long, note string").coalesce(1)
    write_csv(df, str(tmp_path / "out"))
    assert len(list((tmp_path / "out").glob("*.csv"))) == 4
    assert sorted(read_csv(spark, str(tmp_path / "out"), df.schema).collect()) == sorted(df.collect())
