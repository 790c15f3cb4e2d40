"""Scaling, k-means, elbow, PCA and the integer k-means on small made-up point sets."""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from segmint.operators import elbow, kmeans, pca, reproducible, scaling
from segmint.plans import segmentation

SCALED = ["RecencyScaled", "FrequencyScaled", "MonetaryScaled"]


def _blobs():
    centres = [(0, 0, 0), (10, 0, 0), (0, 10, 0), (0, 0, 10)]
    rows = []
    for c, centre in enumerate(centres):
        for axis, sign in itertools.product(range(3), (-1, 1)):
            p = list(centre)
            p[axis] += sign
            rows.append((f"p{c}-{axis}-{sign}", *[float(v) for v in p]))
    return centres, rows


def test_population_scaling_and_constant_columns(spark):
    df = spark.createDataFrame([(f"c{i}", i, 7, float(i)) for i in range(1, 5)], "CustomerID string, Recency long, Frequency long, Monetary double")
    got = sorted(scaling.scale_features(df).select("CustomerID", *SCALED).collect())
    assert [round(r.RecencyScaled, 6) for r in got] == [-1.341641, -0.447214, 0.447214, 1.341641]
    assert all(r.FrequencyScaled == 0.0 for r in got)


def test_blobs_are_recovered(spark):
    centres, rows = _blobs()
    df = spark.createDataFrame(rows, "CustomerID string, RecencyScaled double, FrequencyScaled double, MonetaryScaled double")
    points = kmeans.prepare_points(df, "CustomerID", SCALED)
    models = kmeans.fit_sweep(points, kmeans.SweepSettings(), {0: [4]}, {0: (42, 20)})
    best = kmeans.best_models(models)[(0, 4)]
    kmeans.refine(points, [best])
    assert best.converged and best.valid
    assert best.inertia == pytest.approx(24.0)
    assert sorted(map(tuple, np.round(best.centres, 9))) == sorted(tuple(float(v) for v in c) for c in centres)


def test_fit_is_a_fixed_point_and_independent_of_partitioning(spark):
    rng = np.random.default_rng(5)
    pts = np.concatenate([rng.normal(m, 0.6, size=(80, 3)) for m in (-2.0, 0.0, 2.5)])
    rows = [(f"k{i}", *map(float, p)) for i, p in enumerate(pts)]
    results = []
    for parts in (1, 4):
        df = spark.createDataFrame(rows, "CustomerID string, RecencyScaled double, FrequencyScaled double, MonetaryScaled double").repartition(parts)
        points = kmeans.prepare_points(df, "CustomerID", SCALED)
        models = kmeans.fit_sweep(points, kmeans.SweepSettings(), {0: [3]}, {0: (7, 5)})
        best = kmeans.best_models(models)[(0, 3)]
        kmeans.refine(points, [best])
        centres = kmeans.ordered_centres(best.centres)
        results.append((round(best.inertia, 6), np.round(centres, 6).tolist()))
        # Each point sits at its nearest centre and each centre is its members' mean.
        labels = ((pts[:, None, :] - centres[None]) ** 2).sum(-1).argmin(1)
        means = np.stack([pts[labels == c].mean(0) for c in range(3)])
        assert np.allclose(means, centres, atol=1e-9)
    assert results[0] == results[1]


def test_sweep_limits(spark):
    settings = kmeans.SweepSettings()
    assert settings.candidates(6) == [4, 5]
    assert settings.candidates(5) == [4]
    with pytest.raises(ValueError):
        kmeans.SweepSettings(min_k=1).validate()
    with pytest.raises(ValueError):
        kmeans.SweepSettings(min_k=4, max_k=4).validate()
    rows = [(f"c{i}", i % 3, i, float(i * i)) for i in range(5)]
    df = spark.createDataFrame(rows, "CustomerID string, Recency long, Frequency long, Monetary double")
    scaled = scaling.scale_features(df)
    with pytest.raises(segmentation.NotEnoughCandidatesError):
        segmentation.fit_clusters(scaled, settings)


@pytest.mark.parametrize(
    "inertia, chosen",
    [
        ([100, 60, 50, 45, 42], 5),
        ([100, 70, 60, 60, 60], 5),
        ([100, 98, 95, 90, 60], 7),
        ([100, 90, 80, 70, 60], 4),
        ([100, 10], 4),
    ],
)
def test_elbow_rule(spark, inertia, chosen):
    curve = spark.createDataFrame([(4 + i, float(v)) for i, v in enumerate(inertia)], "K int, Inertia double")
    row = elbow.elbow(curve).first()
    assert row.ChosenK == chosen
    assert row.Candidates == len(inertia)


def test_logged_sweeps_ignore_failures_and_repeats(spark):
    log = spark.createDataFrame(
        [
            (1, 4, 0, 10.0), (1, 4, 0, 10.0), (1, 4, 1, None), (1, 4, 2, 12.0),
            (1, 5, 0, None), (1, 6, 0, 3.0), (1, 7, 0, 2.5),
            (2, 4, 0, 5.0),
        ],
        "sweep_id long, k int, restart int, inertia double",
    )
    curves = {(r.sweep_id, r.k): (r.Inertia, r.Restarts) for r in elbow.best_restarts(log).collect()}
    assert curves == {(1, 4): (10.0, 2), (1, 6): (3.0, 1), (1, 7): (2.5, 1), (2, 4): (5.0, 1)}
    chosen = {r.sweep_id: (r.ChosenK, r.Candidates) for r in elbow.elbow(elbow.best_restarts(log), ["sweep_id"], "k", "Inertia").collect()}
    assert chosen == {1: (6, 3)}


def test_pca_axes_and_projection(spark):
    pts = [(1, 1, 0), (-1, -1, 0), (2, 2, 0), (-2, -2, 0), (0, 0, 1), (0, 0, -1)]
    df = spark.createDataFrame([(f"c{i}", *map(float, p)) for i, p in enumerate(pts)], "CustomerID string, a double, b double, c double")
    comps = pca.pca_components(df, ["a", "b", "c"], ["Recency", "Frequency", "Monetary"]).orderBy("Component").collect()
    assert [round(v, 6) for v in (comps[0].Recency, comps[0].Frequency, comps[0].Monetary)] == [0.707107, 0.707107, 0.0]
    assert [round(v, 6) for v in (comps[1].Recency, comps[1].Frequency, comps[1].Monetary)] == [0.0, 0.0, 1.0]
    proj = pca.pca_projection(df, ["a", "b", "c"]).toPandas()
    assert abs(proj.PC1.mean()) < 1e-12 and abs(np.corrcoef(proj.PC1, proj.PC2)[0, 1]) < 1e-9
    cov = np.cov(np.array(pts, float).T, bias=True)
    values = np.sort(np.linalg.eigvalsh(cov))[::-1]
    assert comps[0].ExplainedVariance == pytest.approx(values[0] / values.sum())


def test_integer_kmeans_is_exact(spark):
    rng = np.random.default_rng(11)
    pts = rng.normal(size=(60, 3))
    rows = [(f"id{i}", *map(float, p)) for i, p in enumerate(pts)]
    df = spark.createDataFrame(rows, "CustomerID string, a double, b double, c double")
    got = {r.CustomerID: (r.Cluster, int(r.SquaredDistance)) for r in reproducible.reproducible_kmeans(reproducible.quantised(df, ["a", "b", "c"]), 3).collect()}
    # Brute force with Python integers.
    import hashlib

    q = {k: tuple(int(np.rint(v * 1e6)) for v in p) for k, *p in rows}
    order = sorted(q, key=lambda k: hashlib.md5(k.encode()).hexdigest())
    centres = [q[k] for k in order[:5]]

    def assign():
        out = {}
        for k, p in q.items():
            d = [sum((a - b) ** 2 for a, b in zip(p, c)) for c in centres]
            j = min(range(5), key=lambda i: (d[i], i))
            out[k] = (j, d[j])
        return out

    for _ in range(5):
        a = assign()
        new = []
        for j in range(5):
            members = [q[k] for k, (c, _) in a.items() if c == j]
            new.append(tuple(sum(m[i] for m in members) // len(members) for i in range(3)) if members else centres[j])
        centres = new
    assert got == assign()


def test_assignment_picks_lowest_id_on_ties(spark):
    df = spark.createDataFrame([("a", 0.0, 0.0, 0.0)], "CustomerID string, x double, y double, z double")
    points = kmeans.PointSet(frame=df, coords=["x", "y", "z"], group_cols=[], groups=[()], sizes=[1])
    table = kmeans.centre_table(spark, points, {0: np.array([[-1.0, 0, 0], [1.0, 0, 0]])})
    assert kmeans.assign_nearest(df, points, table).first().Cluster == 0


def test_cluster_ids_follow_centre_order():
    centres = np.array([[1.0, 0, 0], [-1.0, 5, 0], [-1.0, 2, 0]])
    assert kmeans.ordered_centres(centres).tolist() == [[-1.0, 2, 0], [-1.0, 5, 0], [1.0, 0, 0]]


def test_grouped_sweep_skips_small_groups(spark):
    rng = np.random.default_rng(2)
    rows = [("big", f"b{i}", *map(float, rng.normal(size=3))) for i in range(40)]
    rows += [("tiny", f"t{i}", *map(float, rng.normal(size=3))) for i in range(5)]
    df = spark.createDataFrame(rows, "shop string, CustomerID string, RecencyScaled double, FrequencyScaled double, MonetaryScaled double")
    points, models, best = segmentation.fit_clusters(df, kmeans.SweepSettings(n_init=3), ["shop"])
    groups = {points.groups[m.group][0] for m in models}
    assert groups == {"big"}
    assert sorted(k for (_, k) in best) == [4, 5, 6, 7, 8]
    assert F is not None


def test_most_points_are_assigned_with_their_whole_cell(monkeypatch):
    rng = np.random.default_rng(8)
    x = np.column_stack([rng.normal(size=16_000), rng.normal(size=16_000).round(1), rng.exponential(size=16_000)])
    x, hashes = x[kmeans._cell_order(x)], rng.integers(0, 2**63, size=16_000).astype(np.uint64)
    centres = rng.normal(size=(5, 6, 3))
    looked_at = []
    nearest = kmeans._Cells.nearest
    monkeypatch.setattr(kmeans._Cells, "nearest", lambda self, box, *rest: looked_at.append(len(box) * kmeans._CELL) or nearest(self, box, *rest))
    n, inertia, *sums = kmeans._Cells(hashes, x).totals(centres)[:-1]
    assert sum(looked_at) < 0.5 * len(x) * len(centres)
    dist = ((x[:, None, None] - centres) ** 2).sum(axis=3)
    for r, labels in enumerate(dist.argmin(axis=2).T):
        assert n[r].tolist() == np.bincount(labels, minlength=6).tolist()
        assert inertia[r].sum() == pytest.approx(dist[:, r].min(axis=1).sum())
        for j in range(3):
            assert np.allclose(sums[j][r], np.bincount(labels, weights=x[:, j], minlength=6))


def test_seeds_are_the_first_of_all_points_in_the_race(spark):
    rng = np.random.default_rng(4)
    rows = [(f"k{i}", *map(float, p)) for i, p in enumerate(rng.normal(size=(9000, 3)))]
    df = spark.createDataFrame(rows, "CustomerID string, x double, y double, z double").repartition(3)
    points = kmeans.prepare_points(df, "CustomerID", ["x", "y", "z"])
    models = [kmeans.Model(model_id=i, group=0, k=k, restart=0, seed=3) for i, k in enumerate((4, 6))]
    kmeans._seed(kmeans._in_cells(points, models), models)
    assert np.array_equal(models[0].centres, models[1].centres[:4])
    table = points.frame.toPandas()
    x, h = table[["x", "y", "z"]].to_numpy(), table["_h"].to_numpy().view(np.uint64)

    def winner(step, trial, weight):
        return x[(-np.log(kmeans._uniforms(kmeans._draws(h, kmeans._salt(3, 0, step, trial)))) / weight).argmin()]

    chosen = [winner(0, 0, np.ones(len(x)))]
    for step in range(1, 6):
        d2 = ((x[:, None] - np.stack(chosen)) ** 2).sum(axis=2).min(axis=1)
        with np.errstate(divide="ignore"):
            drawn = [winner(step, t, d2) for t in range(3)]
        chosen.append(min(drawn, key=lambda c: np.minimum(d2, ((x - c) ** 2).sum(axis=1)).sum()))
    assert np.allclose(models[1].centres, np.stack(chosen))


def test_fewer_places_than_clusters(spark):
    rows = [(f"c{i}", float(i % 3), 0.0, 0.0) for i in range(30)]
    df = spark.createDataFrame(rows, "CustomerID string, x double, y double, z double")
    points = kmeans.prepare_points(df, "CustomerID", ["x", "y", "z"])
    best = kmeans.best_models(kmeans.fit_sweep(points, kmeans.SweepSettings(n_init=2), {0: [4]}))[(0, 4)]
    kmeans.refine(points, [best])
    assert best.converged and best.inertia == 0 and sorted(best.counts.tolist()) == [0, 10, 10, 10]


def test_restarts_of_a_large_group_settle_before_they_see_all_points(spark, monkeypatch):
    rng = np.random.default_rng(9)
    rows = [(f"k{i}", *p) for i, p in enumerate(rng.normal(size=(20_000, 3)).tolist())]
    df = spark.createDataFrame(rows, "CustomerID string, x double, y double, z double").repartition(4)
    points = kmeans.prepare_points(df, "CustomerID", ["x", "y", "z"])
    places = kmeans._summary(points).toPandas()
    assert len(places) < 1.1 * kmeans._PLACES and places["n"].sum() == 20_000
    inertia = places["spread"].sum() + (places["n"] * (places[["x", "y", "z"]] ** 2).sum(axis=1)).sum()
    assert inertia == pytest.approx(sum(v * v for _, *p in rows for v in p))
    passes = []
    partials = kmeans._partials
    monkeypatch.setattr(kmeans, "_partials", lambda *a: passes.append(1) or partials(*a))
    models = kmeans.fit_sweep(points, kmeans.SweepSettings(n_init=4), {0: [6]})
    assert all(m.valid for m in models) and len(passes) <= 12


def test_passes_read_only_the_groups_still_fitted(spark):
    df = spark.createDataFrame([(f"p{i}", i % 4, float(i), 0.0, 0.0) for i in range(80)], "CustomerID string, shop int, x double, y double, z double")
    points = kmeans.prepare_points(df, "CustomerID", ["x", "y", "z"], ["shop"])
    models = [kmeans.Model(model_id=g, group=g, k=2, restart=0, seed=1) for g in range(4)]
    points = kmeans._in_cells(points, models)
    schema = pa.schema([("model", pa.int32())])

    def groups_read(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("_g")], schema=schema)

    assert set(kmeans._partials(points, models[2:3], groups_read, schema, 1, None)["model"]) == {2}


def test_nearest_centres_come_to_the_customers(spark):
    df = spark.createDataFrame([(f"p{i}", i % 2, float(i), 0.0, 0.0) for i in range(8)], "CustomerID string, shop int, x double, y double, z double")
    points = kmeans.prepare_points(df, "CustomerID", ["x", "y", "z"], ["shop"])
    table = kmeans.centre_table(spark, points, {g: np.array([[0.0, 0, 0], [7, 0, 0]]) for g in range(2)})
    assigned = kmeans.assign_nearest(df, points, table)
    assert "SortMergeJoin" not in assigned._jdf.queryExecution().executedPlan().toString()
    assert {r.CustomerID: r.Cluster for r in assigned.collect()} == {f"p{i}": int(i > 3) for i in range(8)}


def test_groups_may_have_different_numbers_of_centres(spark):
    df = spark.createDataFrame([("a", 0.9), ("a", 5.0), ("b", 5.0), ("b", -3.0), ("c", 1.0)], "shop string, x double")
    points = kmeans.PointSet(frame=df, coords=["x"], group_cols=["shop"], groups=[("a",), ("b",), ("c",)], sizes=[2, 2, 1])
    table = kmeans.centre_table(spark, points, {0: np.array([[0.0], [1.0], [4.0]]), 1: np.array([[0.0]])})
    assigned = kmeans.assign_nearest(df, points, table)
    assert {tuple(r) for r in assigned.select("shop", "x", "Cluster").collect()} == {("a", 0.9, 1), ("a", 5.0, 2), ("b", 5.0, 0), ("b", -3.0, 0)}
    # A function over an array would be interpreted for every customer.
    assert "lambda" not in assigned._jdf.queryExecution().optimizedPlan().toString()
