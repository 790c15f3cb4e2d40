"""Segments from a stored fit, and silhouettes, against plain versions on small inputs."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from segmint.operators import features
from segmint.operators.kmeans import SweepSettings
from segmint.operators.silhouette import silhouettes
from segmint.plans import daily, scoring

FIRST, LAST = dt.datetime(2025, 9, 1), dt.datetime(2026, 1, 1)


@pytest.fixture(scope="module")
def clean(spark, data_root):
    return scoring.purchases_clean(spark, f"{data_root}/sf0.001").select("CustomerID", "OrderDate", "TransactionAmount").persist()


def day_by_day(spark, clean, fit):
    """Scores every customer at every midnight and compares each with the one before."""
    days = spark.range((LAST - FIRST).days + 1).select(F.dateadd(F.lit(FIRST.date()), F.col("id").cast("int")).cast("timestamp_ntz").alias("AsOf"))
    seen = clean.join(F.broadcast(days), F.col("OrderDate") < F.col("AsOf"))
    scored = features.rfm_features(features.customer_totals(seen, ["AsOf"]), F.col("AsOf"), ["AsOf"])
    rows = scored.withColumn("ToSegment", fit.segment(*map(F.col, features.FEATURES))).toPandas().sort_values(["CustomerID", "AsOf"])
    rows["FromSegment"] = rows.groupby("CustomerID")["ToSegment"].shift()
    rows = rows[(rows["AsOf"] > FIRST) & (rows["FromSegment"].isna() | (rows["FromSegment"] != rows["ToSegment"]))]
    return rows


def test_changes_equal_day_by_day_scoring(spark, clean):
    """An invented fit whose five clusters lie close together, so that many customers drift."""
    fit = daily.StoredFit([(120.0, 90.0), (3.0, 4.0), (300.0, 500.0)], [(-1.0, 0.5, 0.4), (-0.4, -0.3, -0.2), (0.1, 0.3, 0.2), (0.6, -0.4, -0.3), (1.5, -0.2, 0.0)], ["A", "B", "A", "C", "D"])
    columns = ["AsOf", "CustomerID", "FromSegment", "ToSegment", "Recency", "Frequency", "Monetary"]
    found = daily.segment_changes(clean, fit, FIRST, LAST).select(*columns).toPandas()
    expected = day_by_day(spark, clean, fit)[columns]
    assert len(expected) > 200 and found["FromSegment"].isna().any()
    order = ["AsOf", "CustomerID"]
    found, expected = (x.sort_values(order).reset_index(drop=True).astype({"FromSegment": object, "ToSegment": object}) for x in (found, expected))
    found["FromSegment"], expected["FromSegment"] = found["FromSegment"].fillna(""), expected["FromSegment"].fillna("")
    pd.testing.assert_frame_equal(found, expected, check_dtype=False)


def test_fit_survives_storage(spark, clean, tmp_path):
    path = str(tmp_path / "fit")
    daily.store_fit(clean, FIRST, path, SweepSettings(min_k=4, max_k=5, n_init=2))
    fit = daily.load_fit(spark, path)
    assert len(fit.centres) == len(fit.segments) in (4, 5) and fit.centres == sorted(fit.centres)
    assert fit.segments.count("Lost Customers") == 1
    assert all(sd > 0 for _, sd in fit.scaler)


def test_constant_recency_never_drifts(spark, clean):
    fit = daily.StoredFit([(120.0, 0.0), (3.0, 4.0), (300.0, 500.0)], [(0.0, -0.5, 0.0), (0.0, 1.0, 1.0)], ["A", "B"])
    changes = daily.segment_changes(clean, fit, FIRST, LAST)
    assert changes.where("FromSegment = 'B'").count() == 0


def plain_silhouettes(x, labels):
    out = np.zeros(len(x))
    far = ((x[:, None] - x[None]) ** 2).sum(axis=2)
    for i, own in enumerate(labels):
        means = {c: far[i, labels == c].sum() / ((labels == c).sum() - (c == own) or 1) for c in set(labels)}
        a, b = means.pop(own), min(means.values())
        out[i] = (b - a) / max(a, b) if (labels == own).sum() > 1 and max(a, b) > 0 else 0
    return out.mean(), min(out[labels == c].mean() for c in set(labels)), min((labels == c).sum() for c in set(labels))


def test_silhouettes_equal_all_pairs(spark):
    """Invented points around three places, with copies and one point on its own."""
    r = random.Random(2)
    x = [(r.gauss(m, 1.0), r.gauss(-m, 0.5)) for m in (0, 4, 9) for _ in range(60)] + [(4.0, 4.0)] * 5 + [(100.0, 100.0)]
    points = np.array(x)
    centres = {2: np.array([[2.0, -2.0], [9.0, -9.0]]), 4: np.array([[0.0, 0.0], [4.0, -4.0], [9.0, -9.0], [100.0, 100.0]])}
    expected = {}
    for k, c in centres.items():
        labels = ((points[:, None] - c[None]) ** 2).sum(axis=2).argmin(axis=1)
        centres[k] = np.array([points[labels == i].mean(axis=0) for i in range(k)])
        assert (((points[:, None] - centres[k][None]) ** 2).sum(axis=2).argmin(axis=1) == labels).all()
        expected[k] = plain_silhouettes(points, labels)
    found = {row["K"]: tuple(row)[1:] for row in silhouettes(spark.createDataFrame(x, "a double, b double"), ["a", "b"], centres).collect()}
    assert found.keys() == expected.keys()
    for k in expected:
        assert found[k] == pytest.approx(expected[k])


def test_silhouettes_of_many_cluster_counts_stay_compiled(spark):
    r = np.random.default_rng(4)
    points = spark.createDataFrame(r.normal(size=(50, 3)).tolist(), "a double, b double, c double")
    # Spark interprets an expression too large to compile, row by row, unless told to fail.
    spark.conf.set("spark.sql.codegen.fallback", "false")
    try:
        found = silhouettes(points, ["a", "b", "c"], {k: r.normal(size=(k, 3)) for k in range(4, 9)}).collect()
    finally:
        spark.conf.unset("spark.sql.codegen.fallback")
    assert sorted(row["K"] for row in found) == [4, 5, 6, 7, 8]
