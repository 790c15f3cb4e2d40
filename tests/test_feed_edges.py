"""Unusual but valid feeds: huge amounts, other time zones, moved columns, split files."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from segmint.functions.parsing import parse_order_date
from segmint.operators import features, kmeans, labeling, reports, scaling
from segmint.operators import scoring as scoring_rules
from segmint.plans import feed_health, intake, scoring, segmentation
from segmint.sources.csv import read_csv, write_csv
from segmint.sources.tables import PURCHASE_FEED_SCHEMA, MissingColumnsError, read_purchase_csv, scan_transactions
from segmint.sources.tables import PURCHASE_FEED_MAPPING
from segmint.streaming import jobs

DAY = dt.datetime(2025, 3, 1)


def feed(spark, rows):
    """Purchases from (customer, date, amount) with invented landing data."""
    full = [(i, c, d, a, "web", "shop-de", DAY, "f1") for i, (c, d, a) in enumerate(rows)]
    return spark.createDataFrame(full, PURCHASE_FEED_SCHEMA)


def test_date_with_trailing_newline_is_invalid(spark):
    df = spark.createDataFrame([("2025-01-01\n",), ("2025-01-01",)], "d string").select(parse_order_date("d").alias("t"))
    assert [r.t for r in df.collect()] == [None, dt.datetime(2025, 1, 1)]


def test_huge_and_tiny_amounts_survive(spark, scratch):
    clean = intake.clean_purchases(feed(spark, [("a", "2025-01-01", "1e20"), ("a", "2025-01-02", "0.25"), ("b", "2025-01-01", "1e300"), ("c", "2025-01-01", "1e-20")]))
    totals = {r.CustomerID: r.Monetary for r in features.customer_totals(clean).collect()}
    assert totals == {"a": 1e20, "b": 1e300, "c": 0.0}
    write_csv(clean, f"{scratch}/amounts", money_columns=["TransactionAmount"])
    back = read_csv(spark, f"{scratch}/amounts", clean.schema)
    assert sorted(r.TransactionAmount for r in back.collect()) == [1e-20, 0.25, 1e20, 1e300]


def test_recency_does_not_follow_the_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        totals = features.customer_totals(intake.clean_purchases(feed(spark, [("a", "2025-07-01 20:00:00", "1")])))
        assert features.rfm_features(totals, dt.datetime(2026, 1, 1)).first().Recency == 183
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_csv_columns_are_taken_by_name(spark, scratch):
    rows = feed(spark, [("a", "2025-01-01", "5")])
    rows.select(*reversed(rows.columns)).write.option("header", True).csv(f"{scratch}/turned")
    got = scan_transactions(read_purchase_csv(spark, f"{scratch}/turned"), PURCHASE_FEED_MAPPING).first()
    assert (got.CustomerID, got.OrderDate, got.TransactionAmount) == ("a", "2025-01-01", "5")
    rows.drop("amount").write.option("header", True).csv(f"{scratch}/short")
    with pytest.raises(MissingColumnsError):
        intake.ingest(read_purchase_csv(spark, f"{scratch}/short"), f"{scratch}/never")


def test_rejected_rows_are_written(spark, scratch):
    feed(spark, [("a", "bad", "5"), ("a", "2025-01-01", "5")]).write.parquet(f"{scratch}/rejects/purchases.parquet")
    assert [r.Reason for r in intake.rejected_transactions(spark, f"{scratch}/rejects").collect()] == ["bad_date"]
    assert spark.read.parquet(f"{spark.conf.get('spark.segmint.output.dir')}/rejected_transactions").count() == 1


def test_streams_read_a_feed_of_one_or_many_files(spark, scratch):
    rows = feed(spark, [(f"c{i % 7}", "2025-01-01" if i % 5 else "bad", str(i)) for i in range(40)])
    for parts in (1, 4):
        folder = f"{scratch}/streamed-{parts}"
        rows.repartition(parts).write.parquet(f"{folder}/purchases.parquet")
        pairs = [
            (jobs.customer_totals_stream, scoring.customer_totals), (jobs.quality_counts_stream, intake.quality_counts),
            (jobs.clean_transactions_stream, intake.clean_transactions),
        ]
        for stream, batch in pairs:
            assert sorted(map(tuple, stream(spark, folder).collect())) == sorted(map(tuple, batch(spark, folder).collect()))
    with pytest.raises(AnalysisException):
        jobs.quality_counts_stream(spark, f"{scratch}/nothing-here")


def test_return_to_an_earlier_file_is_a_redelivery(spark):
    rows = [(1, "a", "d", "1", "web", "s", DAY + dt.timedelta(days=i), f) for i, f in enumerate("ABA")]
    got = feed_health.repeated_deliveries(spark.createDataFrame(rows, PURCHASE_FEED_SCHEMA)).orderBy("LandingDate").collect()
    assert [r.Redeliveries for r in got] == [0, 1, 1]


def test_late_rows_by_hand(spark):
    day = lambda n: dt.datetime(2025, 1, n)
    clean = spark.createDataFrame([(day(1), day(2)), (day(1), day(8)), (day(6), day(20))], "OrderDate timestamp_ntz, ingested_at timestamp_ntz")
    runs = spark.createDataFrame([(1, day(1)), (2, day(5)), (3, day(10))], "run_id long, as_of timestamp_ntz")
    assert sorted(map(tuple, feed_health.late_rows(clean, runs).select("run_id", "RowsBefore", "LandedLate").collect())) == [(1, 0, 0), (2, 2, 1), (3, 3, 1)]


def test_one_customer_scales_to_zero(spark, scratch):
    feed(spark, [("only", "2025-01-01", "5")]).write.parquet(f"{scratch}/single/purchases.parquet")
    assert tuple(segmentation.scaled_features(spark, f"{scratch}/single").first()) == ("only", 0.0, 0.0, 0.0)


def test_groups_fitted_in_waves_and_to_the_end(spark, monkeypatch):
    """Invented points of three shops: small waves change nothing, inertias are exact."""
    points = spark.range(90).select(
        F.concat(F.lit("c"), "id").alias("CustomerID"), (F.col("id") % 3).alias("shop"),
        *[(F.pmod(F.hash("id", F.lit(f)), F.lit(1000)) / 10).alias(f) for f in features.FEATURES],
    )
    scaled = scaling.scale_features(points, ["shop"]).persist()
    settings = kmeans.SweepSettings(min_k=2, max_k=4, n_init=3)

    def curve():
        fitted, _, best = segmentation.fit_clusters(scaled, settings, ["shop"])
        return fitted, best

    fitted, best = curve()
    monkeypatch.setattr(kmeans, "WAVE_MODELS", 4)
    _, again = curve()
    assert {k: round(m.inertia, 9) for k, m in best.items()} == {k: round(m.inertia, 9) for k, m in again.items()}
    rows = scaled.toPandas()
    for (g, k), model in best.items():
        own = rows[rows["shop"] == fitted.groups[g][0]][segmentation.SCALED].to_numpy()
        nearest = ((own[:, None] - model.centres[None]) ** 2).sum(axis=2).argmin(axis=1)
        total = sum(((own[nearest == c] - own[nearest == c].mean(axis=0)) ** 2).sum() for c in range(k))
        assert model.inertia == pytest.approx(total)


def test_huge_totals_reach_the_reports(spark, scratch):
    """Invented spends of up to 1e27, beyond the exact sums' type."""
    rows = [(f"c{i}", f"2025-0{1 + i % 9}-01", f"{1 + i}e{27 - i}") for i in range(12)]
    feed(spark, rows).write.parquet(f"{scratch}/huge/purchases.parquet")
    scored = scoring.rfm_scores(spark, f"{scratch}/huge").persist()
    mean = sum((1 + i) * 10.0 ** (27 - i) for i in range(12)) / 12
    stats = {r["Feature"]: r["Mean"] for r in scaling.scaler_stats(scored).collect()}
    assert stats["Monetary"] == pytest.approx(mean)
    clustered = scored.withColumn("Cluster", F.lit(0))
    assert labeling.cluster_profile(clustered).first()["Monetary"] == pytest.approx(mean)
    summary = reports.segment_summary(clustered.withColumn("Segment", F.lit("Champions"))).first()
    assert summary["AvgMonetary"] == pytest.approx(mean)
    assert sum(r["AvgMonetary"] * r["Customers"] for r in scoring_rules.score_grid(scored).collect()) == pytest.approx(12 * mean)


def test_no_amount_is_written_with_an_exponent(spark, scratch):
    amounts = [1e40, 1.25e-20, -3.5e38, 1.2345678901234567e-05, 12345678.9, 0.1, 1e22, 5e-324, 1.7976931348623157e308, 0.0]
    path = write_csv(spark.createDataFrame([(a,) for a in amounts], "x double"), f"{scratch}/amounts", ["x"])
    texts = [r["value"] for r in spark.read.text(path).where("value <> 'x'").collect()]
    assert not [t for t in texts if "E" in t or "e" in t]
    assert sorted(map(float, texts)) == sorted(amounts)
