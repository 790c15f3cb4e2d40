"""Euclidean k-means for many models at once: every group, cluster count and restart.

A model selection sweep fits, per group of customers, each candidate cluster count ``k``
``n_init`` times from different k-means++ seedings and keeps the lowest inertia. Fitting
them one after another would cost one Spark job per model and iteration. Here all models
advance together: each pass over the (persisted) points is a single job in which every task
assigns its points for every active model, then emits per-cluster partial sums. Only the
per-cluster totals (at most ``models x k`` rows) come back to the driver, which updates the
centres. Points never leave the executors.

Points are stored in cells of neighbours, with each cell's bounding box. Where one centre is
nearer than every other to a whole box, the cell's totals count at once (the filtering algorithm
of Kanungo et al., 2002); only cells on the border between clusters are looked at point by point.
The assignment is the same as without cells, and the share of points on borders falls as points
are added.

Restarts begin on a summary of their group: weighted places that together stand for every point,
one for each point of a group of up to ``_PLACES``, else one for each filled cell of the finest grid
with about that many. The summary is small however large the group, so tasks share out the
restarts there, not the points, and a restart needs no pass over the points to find its way.

Seeding is greedy k-means++ (Arthur and Vassilvitskii, 2007, with the ``2 + ln k`` candidates
per step that scikit-learn uses). A candidate is drawn as an exponential race: the place
minimising ``-ln(u) / D^2``, where ``D^2`` adds up its points' squared distances to the model's
chosen centres and ``u`` is a uniform number hashed from a point's key, the seed, the restart, the
step and the trial. That draws with probability proportional to ``D^2`` and does not depend on
partitioning or row order. The candidate with the least potential (the inertia it would leave) is
kept.

Iterations are Lloyd's, first over the summary and then over all points, where restarts that have
found the same centres go on as one. A model stops when no point changed cluster between two passes, so
its centres are the means of their members and every point sits at its nearest centre (ties
to the lowest centre id); or after ``max_iter`` passes. A cluster that empties is moved to the
point farthest from its centre, as scikit-learn does.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from segmint.sources.paths import materialize

# The per-task kernels below are shipped by value, so executors need numpy and pyarrow but
# not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Points of a cell, cells of a larger cell that is tried first, points of a stored row, and points
# a task arranges at a time.
_CELL = 32
_FAN = 16
_BLOCK = 16_384
_ARRANGED = 262_144
# Places of a group's summary, and how often the grid they come from may be halved.
_PLACES = 16_384
_GRIDS = 8
# Distances worked out in one go, so that they stay in the processor's cache.
_AT_ONCE = 32_768
_G = "_g"
_H = "_h"
# Models fitted together; groups beyond that are fitted in later waves.
WAVE_MODELS = 20_000
_MOST_PASSES = 100_000


class NotSettledError(RuntimeError):
    """A model still changed after far more passes than k-means needs."""


@dataclass(frozen=True)
class SweepSettings:
    """Candidate cluster counts and restarts of a model-selection sweep."""

    min_k: int = 4
    max_k: int = 8
    n_init: int = 20
    seed: int = 42
    max_iter: int = 300
    tol: float = 1e-4

    def validate(self) -> None:
        if self.min_k < 2 or self.max_k <= self.min_k:
            raise ValueError(f"Cluster counts must rise from at least 2, not {self.min_k} to {self.max_k}.")
        if self.n_init < 1 or self.max_iter < 1:
            raise ValueError("n_init and max_iter must be positive.")

    def candidates(self, n_points: int) -> list[int]:
        return list(range(self.min_k, min(self.max_k, n_points - 1) + 1))


@dataclass
class Model:
    model_id: int
    group: int
    k: int
    restart: int
    seed: int
    centres: np.ndarray | None = None
    previous: np.ndarray | None = None
    iterations: int = 0
    converged: bool = False
    done: bool = False
    inertia: float = math.inf
    counts: np.ndarray | None = None
    checksums: np.ndarray | None = None

    @property
    def valid(self) -> bool:
        return self.counts is not None and bool((self.counts > 0).all())


@dataclass
class PointSet:
    """Points prepared for fitting: their frame plus the group index on the driver.

    ``cells`` holds the points again, arranged in cells, for the groups being fitted, in ``tasks``
    partitions.
    """

    frame: DataFrame
    coords: list[str]
    group_cols: list[str]
    groups: list[tuple] = field(default_factory=list)
    sizes: list[int] = field(default_factory=list)
    cells: DataFrame | None = None
    tasks: int = 0


# --- hashing to uniforms --------------------------------------------------------------


def _mix64(x: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        x = x + np.uint64(0x9E3779B97F4A7C15)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


def _salt(seed: int, restart: int, step: int, trial: int) -> np.uint64:
    run = _mix64(np.array([(seed & 0xFFFFFFFF) << 32 | (restart & 0xFFFFFFFF)], dtype=np.uint64))
    return _mix64(run ^ np.uint64(step << 32 | trial))[0]


def _draws(hashes: np.ndarray, salt: np.uint64) -> np.ndarray:
    """Whole numbers below 2**53 from point hashes and the salt of a model's trial."""
    return _mix64(hashes ^ salt) >> np.uint64(11)


def _uniforms(draws: np.ndarray) -> np.ndarray:
    """Uniforms in (0, 1) from draws."""
    return (draws.astype(np.float64) + 0.5) / float(1 << 53)


# --- preparing points -------------------------------------------------------------------


def prepare_points(
    df: DataFrame, key: str, coords: Sequence[str], group_cols: Sequence[str] = ()
) -> PointSet:
    """Store ``(group index, key hash, coords)`` and list the groups with their sizes.

    The driver keeps one row per group, like the models it steers.
    """
    group_cols = list(group_cols)
    if group_cols:
        sizes = df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_n"))
        rows = sizes.orderBy(*group_cols).collect()
        groups = [tuple(r[c] for c in group_cols) for r in rows]
        counts = [int(r["_n"]) for r in rows]
        spark = df.sparkSession
        index = spark.createDataFrame(
            [(*g, i) for i, g in enumerate(groups)],
            T.StructType([*[df.schema[c] for c in group_cols], T.StructField(_G, T.IntegerType(), False)]),
        )
        # A shuffle by so few keys would leave the largest group to one task.
        with_group = df.join(F.broadcast(index), group_cols)
    else:
        groups = [()]
        counts = [int(df.count())]
        with_group = df.withColumn(_G, F.lit(0))
    frame = with_group.select(
        F.col(_G).cast("int").alias(_G),
        F.xxhash64(F.col(key)).alias(_H),
        *[F.col(c).cast("double").alias(c) for c in coords],
    )
    frame = materialize(frame, "kmeans-points")
    return PointSet(frame=frame, coords=list(coords), group_cols=group_cols, groups=groups, sizes=counts)


# --- cells of neighbouring points ---------------------------------------------------------


def _cell_order(x: np.ndarray) -> np.ndarray:
    """An order of the points in which every ``_CELL`` of them are neighbours: halved again and
    again across the widest side. All cells are full but the last."""
    order = np.arange(len(x))
    open_parts = [(0, len(x))]
    while open_parts:
        lo, hi = open_parts.pop()
        if hi - lo <= _CELL:
            continue
        part = order[lo:hi]
        inside = x[part]
        middle = -(-(hi - lo) // _CELL) // 2 * _CELL
        order[lo:hi] = part[np.argpartition(inside[:, np.argmax(inside.max(axis=0) - inside.min(axis=0))], middle)]
        open_parts += [(lo, lo + middle), (lo + middle, hi)]
    return order


def _arrange(coords: list[str]):
    """Turn rows of points into rows of up to ``_BLOCK`` points of a group, in cell order."""
    schema = pa.schema([(_G, pa.int32()), (_H, pa.binary()), ("points", pa.binary())])

    def blocks(g: np.ndarray, h: np.ndarray, x: np.ndarray) -> Iterator[pa.RecordBatch]:
        for gi in np.unique(g):
            own = np.flatnonzero(g == gi)
            own = own[_cell_order(x[own])]
            for i in range(0, len(own), _BLOCK):
                some = own[i : i + _BLOCK]
                columns = [pa.array([gi], pa.int32()), pa.array([h[some].tobytes()]), pa.array([x[some].tobytes()])]
                yield pa.RecordBatch.from_arrays(columns, schema=schema)

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple[np.ndarray, ...]] = []
        for rb in batches:
            g, h = (rb.column(c).to_numpy(zero_copy_only=False) for c in (_G, _H))
            waiting.append((g, h, np.column_stack([rb.column(c).to_numpy(zero_copy_only=False) for c in coords])))
            if sum(len(g) for g, _, _ in waiting) >= _ARRANGED:
                yield from blocks(*map(np.concatenate, zip(*waiting)))
                waiting = []
        if waiting:
            yield from blocks(*map(np.concatenate, zip(*waiting)))

    return kernel, f"{_G} int, {_H} binary, points binary"


def _blocks(batches: Iterator[pa.RecordBatch], state: dict, d: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Group, hashes (n,) and points (n, d) of each stored row whose group is being fitted."""
    for rb in batches:
        for g, h, x in zip(rb.column(_G).to_pylist(), rb.column(_H), rb.column("points")):
            if state.get(g):
                yield g, np.frombuffer(h.as_buffer(), np.uint64), np.frombuffer(x.as_buffer(), np.float64).reshape(-1, d)


@dataclass
class _Boxes:
    """Bounding boxes with the number, coordinate and hash sums and inner spread of their points."""

    middle: np.ndarray
    half: np.ndarray
    n: np.ndarray
    sums: np.ndarray
    spread: np.ndarray


class _Cells:
    """A stored row's cells and larger cells, to be assigned to the centres of many models."""

    def __init__(self, hashes: np.ndarray, x: np.ndarray):
        missing = -len(x) % _CELL
        # 31 bits of a hash: their sum over a row, and over billions of points, stays exact.
        marks = (_mix64(hashes) >> np.uint64(33)).astype(np.float64)
        rows = np.column_stack([x, marks])
        self.d = x.shape[1]
        # The last cell is filled up with copies that do not count.
        rows = np.concatenate([rows, np.repeat(rows[-1:], missing, axis=0)])
        counted = np.ones(len(rows))
        counted[len(x) :] = 0
        self.rows = np.ascontiguousarray(rows.T).reshape(self.d + 1, -1, _CELL)
        self.counted = counted.reshape(-1, _CELL)
        points, n = self.rows[: self.d], self.counted.sum(axis=1)
        sums = (self.rows * self.counted).sum(axis=2)
        mean = sums[: self.d] / n
        spread = (((points - mean[:, :, None]) ** 2).sum(axis=0) * self.counted).sum(axis=1)
        lo, hi = points.min(axis=2), points.max(axis=2)
        self.cells = _Boxes((lo + hi) / 2, (hi - lo) / 2, n, sums, spread)
        starts = np.arange(0, len(n), _FAN)
        lo, hi = np.minimum.reduceat(lo, starts, axis=1), np.maximum.reduceat(hi, starts, axis=1)
        all_n, all_sums = np.add.reduceat(n, starts), np.add.reduceat(sums, starts, axis=1)
        away = ((mean - np.repeat(all_sums[: self.d] / all_n, _FAN, axis=1)[:, : len(n)]) ** 2).sum(axis=0)
        self.large = _Boxes((lo + hi) / 2, (hi - lo) / 2, all_n, all_sums, np.add.reduceat(spread + n * away, starts))

    def totals(self, centres: np.ndarray) -> np.ndarray:
        """(2 + d + 1, R, k): number, squared distances, coordinate sums and hash sum of the points
        nearest to each of the centres (R, k, d)."""
        r_count, k, _ = centres.shape
        by_axis = np.ascontiguousarray(centres.transpose(2, 0, 1))
        out = np.zeros((self.d + 3, r_count * k))
        box, model = (a.ravel() for a in np.meshgrid(np.arange(len(self.large.n)), np.arange(r_count), indexing="ij"))
        box, model = self._whole(self.large, box, model, by_axis, out)
        box, model = np.repeat(box * _FAN, _FAN) + np.tile(np.arange(_FAN), len(box)), np.repeat(model, _FAN)
        inside = box < len(self.cells.n)
        box, model = self._whole(self.cells, box[inside], model[inside], by_axis, out)
        step = max(1, _AT_ONCE // _CELL)
        for i in range(0, len(box), step):
            self._single(box[i : i + step], model[i : i + step], by_axis, out)
        return out.reshape(-1, r_count, k)

    def _whole(self, boxes: _Boxes, box: np.ndarray, model: np.ndarray, by_axis: np.ndarray, out: np.ndarray):
        """Count the boxes that lie with one centre as a whole; returns the (box, model) pairs left."""
        k = by_axis.shape[2]
        left = []
        step = max(1, _AT_ONCE // k)
        for i in range(0, len(box), step):
            b, m = box[i : i + step], model[i : i + step]
            each = np.arange(len(b))
            z = [axis[m] for axis in by_axis]
            dist = sum((boxes.middle[j][b][:, None] - z[j]) ** 2 for j in range(self.d))
            near = dist.argmin(axis=1)
            # The other centre gains at most this much on the nearest between the middle and a corner.
            gain = 2 * sum(boxes.half[j][b][:, None] * np.abs(z[j] - z[j][each, near][:, None]) for j in range(self.d))
            # The small share covers rounding, so that a whole box never decides a near tie.
            sure = dist * (1 - 1e-9) > dist[each, near][:, None] + gain * (1 + 1e-9)
            sure[each, near] = True
            sure = sure.all(axis=1)
            left.append(np.flatnonzero(~sure) + i)
            b, near, at = b[sure], near[sure], (m * k + near)[sure]
            away = sum((boxes.sums[j][b] / boxes.n[b] - by_axis[j].ravel()[at]) ** 2 for j in range(self.d))
            self._add(out, at, [boxes.n[b], boxes.spread[b] + boxes.n[b] * away, *(s[b] for s in boxes.sums)])
        left = np.concatenate(left) if left else np.zeros(0, np.int64)
        return box[left], model[left]

    def nearest(self, box: np.ndarray, model: np.ndarray, by_axis: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Squared distance and number of the nearest centre for the points of (box, model) pairs.

        Summed coordinate by coordinate in order, the same order the JVM-side assignment uses.
        """
        x = [self.rows[j][box] for j in range(self.d)]
        best, label = np.full(x[0].shape, np.inf), np.zeros(x[0].shape, np.int64)
        for c in range(by_axis.shape[2]):
            dist = 0.0
            for j in range(self.d):
                away = x[j] - by_axis[j][model, c][:, None]
                away *= away
                dist = away if j == 0 else np.add(dist, away, out=dist)
            np.copyto(label, c, where=dist < best)
            np.minimum(best, dist, out=best)
        return best, label

    def _single(self, box: np.ndarray, model: np.ndarray, by_axis: np.ndarray, out: np.ndarray) -> None:
        best, label = self.nearest(box, model, by_axis)
        label += model[:, None] * by_axis.shape[2]
        counted = self.counted[box]
        values = [counted, best, *(r[box] for r in self.rows)]
        if not counted[-1, -1] or not counted.all():
            values[1:] = [v * counted for v in values[1:]]
        self._add(out, label.ravel(), [v.ravel() for v in values])

    @staticmethod
    def _add(out: np.ndarray, at: np.ndarray, values: list[np.ndarray]) -> None:
        for total, value in zip(out, values):
            total += np.bincount(at, weights=value, minlength=len(total))


# --- the per-task kernels ---------------------------------------------------------------


def _lloyd_kernel(state: dict, coords: list[str]):
    """Per model and cluster: number, squared distances, hash sum and coordinate sums of its points.

    ``state[g]`` lists blocks ``(ids (R,), centres (R, k, d))``.
    """
    d = len(coords)
    schema = pa.schema(
        [("model", pa.int32()), ("cluster", pa.int32()), ("n", pa.int64()), ("sse", pa.float64()), ("hashes", pa.int64())]
        + [(f"s{j}", pa.float64()) for j in range(d)]
    )

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        acc: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}
        for g, h, x in _blocks(batches, state, d):
            cells = _Cells(h, x)
            for b, (_, centres) in enumerate(state[g]):
                found = cells.totals(centres)
                sums, hashes = acc.setdefault((g, b), (np.zeros_like(found[:-1]), np.zeros(found.shape[1:], np.int64)))
                sums += found[:-1]
                hashes += found[-1].astype(np.int64)
        for (g, b), (sums, hashes) in acc.items():
            ids, centres = state[g][b]
            k = centres.shape[1]
            n, sse, *coord_sums = sums.reshape(len(sums), -1)
            cols = [np.repeat(ids, k), np.tile(np.arange(k, dtype=np.int32), len(ids)), n.astype(np.int64), sse, hashes.ravel(), *coord_sums]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(cols, schema)], schema=schema)

    return kernel, schema


def _farthest_kernel(state: dict, coords: list[str]):
    """Per model the point farthest from its nearest centre; ``state`` as for Lloyd passes."""
    d = len(coords)
    schema = pa.schema([("model", pa.int32()), ("away", pa.float64())] + [(f"s{j}", pa.float64()) for j in range(d)])

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        far: dict[int, tuple[float, ...]] = {}
        for g, h, x in _blocks(batches, state, d):
            cells = _Cells(h, x)
            every = np.arange(len(cells.cells.n))
            for ids, centres in state[g]:
                for r, model in enumerate(ids.tolist()):
                    away, _ = cells.nearest(every, np.full(len(every), r), centres.transpose(2, 0, 1))
                    i = int(away.ravel()[: len(x)].argmax())
                    far[model] = max(far.get(model, (-1.0,)), (float(away.ravel()[i]), *x[i].tolist()))
        if far:
            cols = [list(far), *zip(*far.values())]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(cols, schema)], schema=schema)

    return kernel, schema


def _spark_schema(schema: pa.Schema) -> T.StructType:
    mapping = {pa.int32(): T.IntegerType(), pa.int64(): T.LongType(), pa.float64(): T.DoubleType()}
    return T.StructType([T.StructField(f.name, mapping[f.type]) for f in schema])


# --- driver loop ------------------------------------------------------------------------


_DIRECT_ROWS = 250_000
# Distance work of a task: the most, and the least that is worth a task while cores are free.
_CENTRE_EVALS_PER_TASK = 64_000_000
_LEAST_EVALS = 4_000_000


def _tasks(points: PointSet, models: list[Model]) -> int:
    """How many tasks the distance work of a pass calls for."""
    work = sum(points.sizes[m.group] * m.k for m in models)
    cores = points.frame.sparkSession.sparkContext.defaultParallelism
    return max(1, math.ceil(work / _CENTRE_EVALS_PER_TASK), min(cores, work // _LEAST_EVALS))


def _partials(points: PointSet, models: list[Model], kernel, schema: pa.Schema, rows_per_task: int, combine):
    """Run a kernel over the points and combine its per-task partial rows.

    When all partial rows together stay small they come straight back as Arrow and are
    combined on the driver; otherwise ``combine`` reduces them in Spark first. Either way
    what reaches the driver is bounded by the number of models, not of points.
    """
    groups = {m.group for m in models}
    # Cells are stored in the order of their groups, so those of settled groups are passed over unread,
    # and the others lie in a part of the partitions: that part is to fill the tasks.
    cells = points.cells.where(F.col(_G).isin(sorted(groups))) if len(groups) < len(points.sizes) else points.cells
    share = sum(points.sizes[g] for g in groups) / sum(points.sizes)
    tasks = min(points.tasks, math.ceil(_tasks(points, models) / share))
    cells = cells.coalesce(tasks) if tasks < points.tasks else cells
    out = cells.mapInArrow(kernel, _spark_schema(schema))
    if tasks * rows_per_task > _DIRECT_ROWS:
        out = combine(out)
    return out.toArrow().to_pandas()


def _trials(k: int) -> int:
    """Candidates per seeding step: 2 + ln k, as in scikit-learn's greedy k-means++."""
    return 2 + int(math.log(k))


def _add_up(df: DataFrame) -> DataFrame:
    return df.groupBy("model", "cluster").agg(*[F.sum(c).alias(c) for c in df.columns[2:]])


def _summary(points: PointSet) -> DataFrame:
    """Per group the places that stand for its points: their number, mean, inner spread and a hash."""
    # Cells are narrow near zero and widen with the distance from it, as z-scores spread out.
    finest = [f"_cell{j}" for j in range(len(points.coords))]
    placed = points.frame.select("*", *[F.floor(F.asinh(c) * (1 << _GRIDS)).alias(cell) for c, cell in zip(points.coords, finest)])
    # Each grid halves the cells of the one before: how many are filled, whatever the partitioning.
    filled = [F.approx_count_distinct(F.xxhash64(*[F.shiftright(c, i) for c in finest])) for i in range(_GRIDS + 1)]
    grids = placed.groupBy(_G).agg(F.count(F.lit(1)).alias("_n"), F.array(*filled).alias("_filled"))
    coarser = F.coalesce(*[F.when(F.col("_filled")[i] <= _PLACES, F.lit(i)) for i in range(_GRIDS)], F.lit(_GRIDS))
    grids = grids.select(_G, F.when(F.col("_n") > _PLACES, coarser).alias("_coarser"))
    # In a group without a grid every point is a place of its own.
    single = F.when(F.col("_coarser").isNull(), F.monotonically_increasing_id()).alias("_single")
    cells = [F.expr(f"shiftright({c}, _coarser)").alias(c) for c in finest]
    spread = sum(F.var_pop(c) for c in points.coords) * F.count(F.lit(1))
    places = placed.join(F.broadcast(grids), _G).select(_G, _H, *points.coords, single, *cells).groupBy(_G, "_single", *finest)
    return places.agg(
        F.min(_H).alias(_H), F.count(F.lit(1)).cast("double").alias("n"), spread.alias("spread"), *[F.avg(c).alias(c) for c in points.coords]
    ).drop("_single", *finest)


def _draw_seeds(h: np.ndarray, n: np.ndarray, spread: np.ndarray, x: np.ndarray, k: int, seed: int, restart: int) -> np.ndarray:
    """Greedy k-means++ over weighted places in the order of their hashes."""
    chosen: list[np.ndarray] = []
    near = np.full(len(x), np.inf)
    for step in range(k):
        weight = n * near + spread if chosen else n
        able = np.flatnonzero(weight > 0)
        if not len(able):
            chosen.append(chosen[-1])
            continue
        left = []
        for trial in range(_trials(k) if chosen else 1):
            u = _uniforms(_draws(h[able], _salt(seed, restart, step, trial)))
            place = x[able[(-np.log(u) / weight[able]).argmin()]]
            dist = np.minimum(near, ((x - place) ** 2).sum(axis=1))
            left.append(((n * dist).sum(), trial, place, dist))
        _, _, place, near = min(left, key=lambda option: option[:2])
        chosen.append(place)
    return np.stack(chosen)


def _settle(n: np.ndarray, x: np.ndarray, centres: np.ndarray, passes: int, tol: float) -> np.ndarray:
    """Lloyd passes over weighted places until none changes cluster or the squared shift of the
    centres falls to ``tol``; that last move is left to the first pass over all points.

    Returns the centres in ascending order.
    """
    across, weighted = np.ascontiguousarray(x.T), [n, *(x * n[:, None]).T]
    labels = None
    for _ in range(passes):
        # Squared distances, less the place's own square that is the same for all centres.
        dist = (centres**2).sum(axis=1)[:, None] - 2 * centres @ across
        before, labels, least = labels, np.zeros(len(x), np.int64), dist[0].copy()
        for c in range(1, len(centres)):
            np.copyto(labels, c, where=dist[c] < least)
            np.minimum(least, dist[c], out=least)
        if before is not None and np.array_equal(before, labels):
            break
        count, *sums = (np.bincount(labels, weights=w, minlength=len(centres)) for w in weighted)
        new = np.where(count[:, None] > 0, np.column_stack(sums) / np.maximum(count, 1)[:, None], centres)
        if not count.all():
            new[count.argmin()] = x[(least + (x**2).sum(axis=1)).argmax()]
        elif ((new - centres) ** 2).sum() <= tol:
            break
        centres = new
    return ordered_centres(centres)


def _seed(points: PointSet, models: list[Model], passes: int = 0, tol: float = 0.0) -> None:
    """Greedy k-means++ for all models, then up to ``passes`` Lloyd passes, over their groups' summaries.

    A restart draws the same places for every ``k`` with as many trials, so only its largest
    ``k`` is seeded and the others start from its first centres.
    """
    runs: dict[int, dict[tuple, list[tuple[int, int]]]] = {}
    for m in models:
        runs.setdefault(m.group, {}).setdefault((m.seed, m.restart, _trials(m.k)), []).append((m.k, m.model_id))
    tasks = 4 * points.frame.sparkSession.sparkContext.defaultParallelism
    parts = min(max(map(len, runs.values())), math.ceil(tasks / len(runs)))
    coords = points.coords
    schema = pa.schema([("model", pa.int32()), ("centres", pa.binary())])

    def fit(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        group, part = (v.as_py() for v in key)
        h, n, spread, *x = (table.column(c).to_numpy() for c in (_H, "n", "spread", *coords))
        order = np.lexsort((*x, h))
        h, n, spread, x = h[order].view(np.uint64), n[order], spread[order], np.column_stack(x)[order]
        found = []
        for (seed, restart, _), fits in list(runs.get(group, {}).items())[part::parts]:
            seeds = _draw_seeds(h, n, spread, x, max(fits)[0], seed, restart)
            for k, model in fits:
                found.append((model, (_settle(n, x, seeds[:k], passes, tol) if passes else seeds[:k]).tobytes()))
        return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found) if found else ([], []), schema)], schema=schema)

    places = _summary(points).withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    # As many tasks as asked for: the places are few, but there is much to do for each.
    places = places.repartition(min(tasks, parts * len(runs)), _G, "_part").groupBy(_G, "_part")
    fitted = places.applyInArrow(fit, "model int, centres binary").toArrow().to_pydict()
    by_id = dict(zip(fitted["model"], fitted["centres"]))
    for m in models:
        m.centres = np.frombuffer(by_id[m.model_id], np.float64).reshape(m.k, -1).copy()


def _by_group(models: list[Model]) -> dict[int, list]:
    """The models' centres as the kernels take them, stacked per group and ``k``."""
    blocks: dict[tuple[int, int], list[Model]] = {}
    for m in models:
        blocks.setdefault((m.group, m.k), []).append(m)
    state: dict[int, list] = {}
    for (g, _), ms in sorted(blocks.items()):
        state.setdefault(g, []).append((np.array([m.model_id for m in ms], np.int32), np.stack([m.centres for m in ms])))
    return state


def _farthest(points: PointSet, models: list[Model]) -> dict[int, np.ndarray]:
    """Per model the point farthest from its nearest centre."""
    sum_cols = [f"s{j}" for j in range(len(points.coords))]

    def pick(df: DataFrame) -> DataFrame:
        return df.groupBy("model").agg(F.max(F.struct("away", *sum_cols)).alias("p")).select("model", "p.*")

    kernel, schema = _farthest_kernel(_by_group(models), points.coords)
    rows = _partials(points, models, kernel, schema, len(models), pick)
    rows = rows.sort_values(["away", *sum_cols]).drop_duplicates("model", keep="last")
    return dict(zip(rows["model"].tolist(), rows[sum_cols].to_numpy()))


def _iterate(points: PointSet, models: list[Model], max_iter: int, tol: float | None) -> None:
    """Lloyd passes until each model settles.

    A model settles strictly when its clusters' hash sums repeat (no point moved, so the
    centres are their members' means), or, with ``tol``, when the squared centre shift falls
    to ``tol`` (scikit-learn's rule), or after ``max_iter`` passes in total.
    """
    sum_cols = [f"s{j}" for j in range(len(points.coords))]
    while True:
        active = [m for m in models if not m.done]
        if not active:
            return
        kernel, schema = _lloyd_kernel(_by_group(active), points.coords)
        parts = _partials(points, active, kernel, schema, sum(m.k for m in active), _add_up)
        # Every cluster of a model comes back, in order, empty or not.
        totals = parts.groupby(["model", "cluster"]).sum()
        start = dict(zip(*np.unique(totals.index.get_level_values("model"), return_index=True)))
        n, sse, hashes, sums = (totals[c].to_numpy() for c in ("n", "sse", "hashes", sum_cols))
        emptied: list[tuple[Model, np.ndarray]] = []
        moved: list[tuple[Model, np.ndarray]] = []
        for m in active:
            own = slice(start[m.model_id], start[m.model_id] + m.k)
            counts, checks = n[own], hashes[own]
            new = np.where(counts[:, None] > 0, sums[own] / np.maximum(counts, 1)[:, None], m.centres)
            settled = m.counts is not None and np.array_equal(counts, m.counts) and np.array_equal(checks, m.checksums)
            m.iterations += 1
            m.counts, m.checksums, m.inertia = counts, checks, float(sse[own].sum())
            if settled:
                m.converged = m.done = True
                m.centres = new
            else:
                moved.append((m, new))
                if not counts.all():
                    emptied.append((m, new))
        far = _farthest(points, [m for m, _ in emptied]) if emptied else {}
        for m, new in emptied:
            new[np.flatnonzero(m.counts == 0)[0]] = far[m.model_id]
        for m, new in moved:
            shift = float(((new - m.centres) ** 2).sum())
            m.previous, m.centres = m.centres, new
            if (tol is not None and shift <= tol and m.counts.all()) or m.iterations >= max_iter:
                m.done = True


def _iterate_alike(points: PointSet, models: list[Model], max_iter: int, tol: float) -> None:
    """:func:`_iterate`, once for all models that start from the same centres."""
    alike: dict[tuple, list[Model]] = {}
    for m in models:
        alike.setdefault((m.group, m.centres.tobytes()), []).append(m)
    _iterate(points, [first for first, *_ in alike.values()], max_iter, tol)
    for first, *others in alike.values():
        for m in others:
            vars(m).update(vars(first) | {"model_id": m.model_id, "restart": m.restart, "seed": m.seed})


def _in_cells(points: PointSet, models: list[Model]) -> PointSet:
    """The points of the models' groups in cells, spread over as many tasks as a pass calls for."""
    groups = {m.group for m in models}
    frame = points.frame
    if len(groups) < len(points.sizes):
        # Models are numbered by group, so a wave's groups follow each other.
        frame = frame.where(F.col(_G).between(min(groups), max(groups)))
    # Neighbours go to the same task; the hash keeps equal points from piling up in one.
    tasks = _tasks(points, models)
    frame = frame.repartitionByRange(tasks, _G, *points.coords, _H)
    kernel, schema = _arrange(points.coords)
    return replace(points, cells=frame.mapInArrow(kernel, schema).persist(), tasks=tasks)


def fit_sweep(points: PointSet, settings: SweepSettings, ks_by_group: dict[int, list[int]] | None = None,
              seeds_by_group: dict[int, tuple[int, int]] | None = None) -> list[Model]:
    """Fit every (group, k, restart) model of a sweep; returns the fitted models.

    ``ks_by_group`` overrides the candidate counts per group index (default: the settings'
    range capped at ``n - 1``). ``seeds_by_group`` gives per group ``(seed, restarts)``.
    """
    settings.validate()
    models: list[Model] = []
    next_id = 0
    for gi, n in enumerate(points.sizes):
        ks = ks_by_group.get(gi, []) if ks_by_group is not None else settings.candidates(n)
        seed, restarts = (seeds_by_group or {}).get(gi, (settings.seed, settings.n_init))
        for k in ks:
            for r in range(restarts):
                models.append(Model(model_id=next_id, group=gi, k=k, restart=r, seed=seed))
                next_id += 1
    waves = _waves(models)
    for wave in waves:
        arranged = _in_cells(points, wave)
        _seed(arranged, wave, settings.max_iter, settings.tol)
        _iterate_alike(arranged, wave, settings.max_iter, settings.tol)
        if len(waves) == 1:
            points.cells, points.tasks = arranged.cells, arranged.tasks
        else:
            arranged.cells.unpersist()
    return models


def _waves(models: list[Model]) -> list[list[Model]]:
    """The models in batches of about ``WAVE_MODELS``, each model in one."""
    return [models[i : i + WAVE_MODELS] for i in range(0, len(models), WAVE_MODELS)]


def refine(points: PointSet, models: list[Model]) -> None:
    """Continue the given models until no point changes cluster.

    After a tolerance-stopped sweep this is run on the winners only, so that their centres
    are exactly the means of their members and every member is nearest its own centre.
    """
    pending = [m for m in models if not m.converged]
    for m in pending:
        m.done = False
    for wave in _waves(pending):
        arranged = points if points.cells is not None else _in_cells(points, wave)
        _iterate(arranged, wave, _MOST_PASSES, None)
        if arranged is not points:
            arranged.cells.unpersist()
    if unsettled := [m for m in pending if not m.converged]:
        raise NotSettledError(f"{len(unsettled)} models changed for {_MOST_PASSES} passes.")


def best_models(models: list[Model]) -> dict[tuple[int, int], Model]:
    """Per (group, k): the valid model of least inertia (any model if none is valid)."""
    best: dict[tuple[int, int], Model] = {}
    for m in models:
        key = (m.group, m.k)
        cur = best.get(key)
        rank = (not m.valid, m.inertia, m.restart)
        if cur is None or rank < (not cur.valid, cur.inertia, cur.restart):
            best[key] = m
    return best


def ordered_centres(centres: np.ndarray) -> np.ndarray:
    """Centres renumbered in ascending order of their coordinates (first, then second, ...)."""
    order = sorted(range(len(centres)), key=lambda i: tuple(centres[i]))
    return centres[order]


def centre_table(spark, points: PointSet, chosen: dict[int, np.ndarray]) -> DataFrame:
    """One row per (group, cluster): the group columns, ``Cluster`` and the coordinates."""
    fields = [T.StructField(_G, T.IntegerType(), False), T.StructField("Cluster", T.IntegerType(), False)]
    fields += [T.StructField(c, T.DoubleType(), False) for c in points.coords]
    rows = []
    for gi, centres in chosen.items():
        for cid, c in enumerate(centres):
            rows.append((gi, cid, *[float(v) for v in c]))
    return spark.createDataFrame(rows, T.StructType(fields))


def assign_nearest(df: DataFrame, points: PointSet, centres: DataFrame, out_col: str = "Cluster") -> DataFrame:
    """Add ``out_col``: the id of the nearest centre of the row's group (ties: lowest id).

    ``centres`` (from :func:`centre_table`) has ``groups x k`` rows; it is folded into one array
    per group and broadcast, and the distance to each centre is computed JVM-side.
    """
    coords = points.coords
    arrays = centres.groupBy(_G).agg(
        F.collect_list(F.struct(F.col("Cluster").alias("id"), *[F.col(c) for c in coords])).alias("_centres")
    )
    if points.group_cols:
        spark = df.sparkSession
        index = spark.createDataFrame(
            [(*g, i) for i, g in enumerate(points.groups)],
            T.StructType([*[df.schema[c] for c in points.group_cols], T.StructField(_G, T.IntegerType(), False)]),
        )
        keyed = df.join(F.broadcast(index), points.group_cols)
    else:
        keyed = df.withColumn(_G, F.lit(0))
    joined = keyed.join(F.broadcast(arrays), _G)

    def dist(i):
        c = F.get(F.col("_centres"), F.lit(i))
        total = None
        for name in coords:
            term = (F.col(name) - c[name]) * (F.col(name) - c[name])
            total = term if total is None else total + term
        return F.when(c.isNotNull(), F.struct(total.alias("d"), c["id"].alias("id")))

    # One expression for each centre of the largest group: Spark compiles them, unlike a function over an array.
    most = arrays.agg(F.max(F.size("_centres"))).first()[0] or 1
    nearest = F.array_min(F.array(*map(dist, range(most))))
    return joined.withColumn(out_col, nearest["id"].cast("int")).drop("_centres", _G)
