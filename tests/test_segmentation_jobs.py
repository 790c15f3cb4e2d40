"""Segmentation jobs on the generated tables: laws of the result and a NumPy cross-check."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest

from segmint.operators import kmeans
from segmint.plans import history, scoring, segmentation

SCALED = segmentation.SCALED


def _greedy_kmeans_pp(x: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """k-means++ with 2 + ln k trials per step, as scikit-learn seeds."""
    n = len(x)
    trials = 2 + int(np.log(k))
    centres = [x[rng.integers(n)]]
    d2 = ((x - centres[0]) ** 2).sum(1)
    for _ in range(1, k):
        best = None
        for c in rng.choice(n, size=trials, p=d2 / d2.sum()):
            nd = np.minimum(d2, ((x - x[c]) ** 2).sum(1))
            if best is None or nd.sum() < best[0]:
                best = (nd.sum(), c, nd)
        centres.append(x[best[1]])
        d2 = best[2]
    return np.array(centres)


def _lloyd_inertia(x: np.ndarray, centres: np.ndarray) -> float:
    for _ in range(300):
        labels = ((x[:, None] - centres[None]) ** 2).sum(-1).argmin(1)
        new = np.array([x[labels == j].mean(0) if (labels == j).any() else centres[j] for j in range(len(centres))])
        if np.array_equal(new, centres):
            break
        centres = new
    labels = ((x[:, None] - centres[None]) ** 2).sum(-1).argmin(1)
    return float(((x - centres[labels]) ** 2).sum())


def _check_laws(df: pd.DataFrame) -> None:
    x = df[SCALED].to_numpy()
    clusters = df["Cluster"].to_numpy()
    ids = sorted(set(clusters))
    means = np.stack([x[clusters == c].mean(0) for c in ids])
    nearest = np.array(ids)[((x[:, None] - means[None]) ** 2).sum(-1).argmin(1)]
    assert (nearest == clusters).all()
    assert df.groupby("Cluster")["Segment"].nunique().max() == 1
    labels = df.groupby("Cluster")["Segment"].first()
    assert (labels == "Lost Customers").sum() == 1
    assert (labels == "Champions").sum() <= 1


def test_sweep_is_close_to_best_of_twenty_restarts(spark):
    rng = np.random.default_rng(4)
    x = np.concatenate([rng.normal(m, s, size=(150, 3)) for m, s in ((-1.5, 0.5), (0.0, 0.8), (2.0, 0.4), (4.0, 1.0))])
    rows = [(f"c{i}", *map(float, p)) for i, p in enumerate(x)]
    df = spark.createDataFrame(rows, "CustomerID string, RecencyScaled double, FrequencyScaled double, MonetaryScaled double")
    points = kmeans.prepare_points(df, "CustomerID", SCALED)
    best = kmeans.best_models(kmeans.fit_sweep(points, kmeans.SweepSettings()))
    ref_rng = np.random.default_rng(42)
    for k in range(4, 9):
        reference = min(_lloyd_inertia(x, _greedy_kmeans_pp(x, k, ref_rng)) for _ in range(20))
        assert best[(0, k)].inertia <= reference * 1.01


def test_segmentation_run_laws(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    result = segmentation.segmentation_run(spark, folder).toPandas()
    assert list(result.columns) == segmentation.SEGMENTED_COLUMNS
    assert result["CustomerID"].is_unique
    _check_laws(result)
    chosen = spark.read.parquet(os.path.join(spark.conf.get("spark.segmint.output.dir"), "segmentation_run", "chosen_k")).first().K
    assert result["Cluster"].nunique() == chosen


def test_storefront_segmentation_laws(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    result = history.storefront_segmentation(spark, folder).toPandas()
    scores = history.storefront_rfm_scores(spark, folder).toPandas()
    sizes = scores.groupby("storefront").size()
    assert set(result["storefront"]) == set(sizes[sizes >= 6].index)
    for _, part in result.groupby("storefront"):
        _check_laws(part)


@pytest.mark.parametrize("job", [segmentation.kmeans_centers, segmentation.cluster_assignments])
def test_fixed_k_fit_is_consistent(spark, data_root, job):
    folder = os.path.join(data_root, "sf0.001")
    centres = segmentation.kmeans_centers(spark, folder).toPandas()
    assigned = segmentation.cluster_assignments(spark, folder).toPandas()
    assert list(centres["Cluster"]) == [0, 1, 2, 3]
    counts = assigned.groupby("Cluster").size()
    assert counts.to_dict() == dict(zip(centres["Cluster"], centres["Customers"]))
    means = assigned.groupby("Cluster")[SCALED].mean().to_numpy()
    assert np.allclose(means, centres[SCALED].to_numpy(), atol=1e-9)
    ordered = [tuple(r) for r in centres[SCALED].to_numpy()]
    assert ordered == sorted(ordered)


def test_new_customers_use_the_fitted_segmentation(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    result = history.segment_new_customers(spark, folder).toPandas()
    snaps = history.rfm_snapshots(spark, folder).toPandas()
    assert set(result["CustomerID"]) == set(snaps[snaps.run_id == 19]["CustomerID"])
    assert result.groupby("Cluster")["Segment"].nunique().max() == 1


def test_segment_transitions_match_brute_force(spark):
    import datetime as dt

    # Made-up runs: three monthly ones out of date order, and a yearly one that is skipped.
    runs = spark.createDataFrame(
        [(1, "monthly-a", dt.date(2025, 1, 1)), (3, "monthly-c", dt.date(2025, 3, 1)),
         (2, "monthly-b", dt.date(2025, 2, 1)), (9, "yearly", dt.date(2025, 2, 15))],
        "run_id long, label string, as_of date",
    )
    segs = ["Champions", "Loyal Customers", "At-Risk", "Lost Customers"]
    rows = []
    for run in (1, 2, 3, 9):
        for c in range(40):
            if (c + run) % 7 == 0:
                continue  # absent from this run
            rows.append((run, f"c{c}", segs[(c * run + c // 5) % 4]))
    segmented = spark.createDataFrame(rows, "run_id long, CustomerID string, Segment string")
    got = history.segment_transitions(segmented.repartition(3), runs).collect()

    seg_of = {(r, c): s for r, c, s in rows}
    expected: dict[tuple, int] = {}
    for run, prev in ((2, 1), (3, 2)):
        for (r, c), to in seg_of.items():
            if r == run:
                key = (run, prev, seg_of.get((prev, c)), to)
                expected[key] = expected.get(key, 0) + 1
    assert {(r.run_id, r.prev_run, r.FromSegment, r.ToSegment): r.Customers for r in got} == expected
    for r in got:
        from_total = sum(n for (run, _, f, _), n in expected.items() if run == r.run_id and f == r.FromSegment)
        assert r.ShareOfFrom == pytest.approx(r.Customers / from_total)
        assert r.Stayed == (r.FromSegment == r.ToSegment)


def test_centre_drift_agrees_with_the_members(spark, data_root):
    from segmint.plans import scoring as scoring_jobs

    folder = os.path.join(data_root, "sf0.001")
    runs = history.read_runs(spark, folder)
    seg = history.run_segmentations(scoring_jobs.purchases_clean(spark, folder), runs)
    drift = history.centre_drift(seg, runs).toPandas()
    members = seg.segmented.toPandas()
    assert set(drift["run_id"]) == set(members["run_id"])
    by_cluster = members.groupby(["run_id", "Cluster"])
    expected = by_cluster.agg(
        Customers=("CustomerID", "size"), Segment=("Segment", "first"), MeanRecency=("Recency", "mean"),
        MeanFrequency=("Frequency", "mean"), MeanMonetary=("Monetary", "mean"),
        **{c: (c, "mean") for c in SCALED},
    ).reset_index()
    assert (by_cluster["Segment"].nunique() == 1).all()
    merged = drift.merge(expected, on=["run_id", "Cluster"], suffixes=("", "_members"))
    assert len(merged) == len(drift) == len(expected)
    assert (merged["Customers"] == merged["Customers_members"]).all()
    assert (merged["Segment"] == merged["Segment_members"]).all()
    for c in ["MeanRecency", "MeanFrequency", "MeanMonetary"]:
        assert np.allclose(merged[c], merged[f"{c}_members"], rtol=1e-9)
    # The chosen model is refined until no customer changes cluster, so each centre is the
    # mean of its members.
    for c in SCALED:
        assert np.allclose(merged[c], merged[f"{c}_members"], atol=1e-9)


def test_snapshot_features_equal_features_of_earlier_purchases(spark):
    import datetime as dt

    # Made-up purchases: a gap between orders, an order on an analysis date, and a huge amount.
    rows = [("a", 1, 5.25), ("a", 1, 1.1), ("a", 25, 2.0), ("b", 10, 7.0), ("b", 31, 1e30), ("c", 45, 3.0), ("d", 12, 1e30), ("d", 22, 1.0)]
    day = lambda n: dt.datetime(2025, 1, 1) + dt.timedelta(days=n)
    clean = spark.createDataFrame([(c, day(n), x) for c, n, x in rows], "CustomerID string, OrderDate timestamp_ntz, TransactionAmount double")
    dates = [day(10), day(20), day(30), day(40)]
    got = {tuple(r) for r in history.snapshot_features(clean, dates).collect()}
    expected = set()
    for i, d in enumerate(dates):
        for c in "abcd":
            before = [(day(n), x) for k, n, x in rows if k == c and day(n) < d]
            if before:
                expected.add((i, c, (d - max(before)[0]).days, len(before), round(sum(x for _, x in before), 2)))
    assert got == expected


def test_mix_within_storefronts_covers_every_purchase(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    rows = history.storefront_channel_mix(spark, folder).toPandas()
    shares = rows.groupby(["storefront", "Segment"])["PurchaseShare"].sum()
    assert (abs(shares - 1) < 1e-9).all() and len(shares) > 4
    clean = scoring.purchases_clean(spark, folder).groupBy("storefront").count().toPandas().dropna()
    counted = clean.set_index("storefront")["count"]
    assert all(counted[s] == n for s, n in rows.groupby("storefront")["Purchases"].sum().items())


def test_move_value_parses_an_order_time_once(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    segments = spark.createDataFrame([(1, "A", "Champions")], "run_id long, CustomerID string, Segment string")
    moves = history.move_value(scoring.purchases_clean(spark, folder), segments, history.read_runs(spark, folder))
    plan = moves._jdf.queryExecution().optimizedPlan().toString()
    # The parser's pattern stands in the filter of the clean rows and in the typed column.
    assert plan.count("RLIKE ^[0-9]{4}") <= 2 and "lambda" not in plan


def test_move_value_covers_every_customer(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    moves = history.segment_move_value(spark, folder).toPandas().groupby("run_id")[["Customers", "Spend"]].sum()
    runs = {r.run_id: r.as_of for r in history.read_runs(spark, folder).collect() if r.label.startswith("monthly-")}
    clean = scoring.purchases_clean(spark, folder).select("CustomerID", "OrderDate", "TransactionAmount").toPandas()
    dates = sorted(runs.values())
    assert len(moves) == len(dates) - 1
    for run, row in moves.iterrows():
        since = dates[dates.index(runs[run]) - 1]
        spent = clean[(clean["OrderDate"] >= since) & (clean["OrderDate"] < runs[run])]["TransactionAmount"].sum()
        assert row["Customers"] == clean[clean["OrderDate"] < runs[run]]["CustomerID"].nunique()
        assert row["Spend"] == pytest.approx(spent, abs=0.2)
