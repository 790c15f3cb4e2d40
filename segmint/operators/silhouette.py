"""How well fitted clusters separate: silhouettes on squared distances, without pairs of points.

The mean squared distance of a point to all members of a cluster is its squared distance to the
cluster's mean plus the members' own mean squared deviation. So one pass over the points gives
each cluster's size and deviation, and a second one every silhouette, for all cluster counts at once.
Each task adds up its own points, so that only one row a task and cluster leaves it.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Shipped by value, so executors need numpy and pyarrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _per_cluster(
    points: DataFrame, coords: Sequence[str], centres: Mapping[int, np.ndarray], value: Callable[[int, np.ndarray, np.ndarray], np.ndarray]
) -> DataFrame:
    """``K, id, n, total``: the number of points nearest to each centre (ties to the first) and the sum of
    their ``value``, given ``K``, the squared distances to all centres and the number of the nearest."""
    schema = pa.schema([("K", pa.int32()), ("id", pa.int32()), ("n", pa.int64()), ("total", pa.float64())])

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = {k: np.zeros((2, len(c))) for k, c in centres.items()}
        for rb in batches:
            x = [rb.column(c).to_numpy(zero_copy_only=False) for c in coords]
            for k, at in centres.items():
                dist = sum((values[:, None] - at[:, j]) ** 2 for j, values in enumerate(x))
                own = dist.argmin(axis=1)
                found[k][0] += np.bincount(own, minlength=len(at))
                found[k][1] += np.bincount(own, weights=value(k, dist, own), minlength=len(at))
        rows = [(k, i, int(n), total) for k, sums in found.items() for i, (n, total) in enumerate(sums.T) if n]
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [()] * 4, schema)], schema=schema)

    sums = points.select(*coords).mapInArrow(kernel, "K int, id int, n long, total double")
    return sums.groupBy("K", "id").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))


def silhouettes(points: DataFrame, coords: Sequence[str], centres: Mapping[int, np.ndarray]) -> DataFrame:
    """Per cluster count ``K``: the mean ``Silhouette`` of all points, that of the ``WeakestCluster``
    and the size of the ``SmallestCluster``.

    ``centres`` holds each K's cluster means; every point belongs to its nearest one (ties to the
    first). A point alone in its cluster, or at distance 0 from all others, counts as 0. Clusters
    without points are left out; with a single cluster every silhouette is 0.
    """
    if not centres:
        raise ValueError("There are no fitted clusters to judge.")
    centres = {k: np.asarray(c, np.float64) for k, c in centres.items()}
    size = {k: np.zeros(len(c)) for k, c in centres.items()}
    # Empty clusters are infinitely far from every point.
    spread = {k: np.full(len(c), np.inf) for k, c in centres.items()}
    for r in _per_cluster(points, coords, centres, lambda k, dist, own: dist.min(axis=1)).collect():
        size[r["K"]][r["id"]], spread[r["K"]][r["id"]] = r["n"], r["total"] / r["n"]

    def silhouette(k: int, dist: np.ndarray, own: np.ndarray) -> np.ndarray:
        each, n = np.arange(len(own)), size[k][own]
        to_all = dist + spread[k]
        a = to_all[each, own] * n / np.maximum(n - 1, 1)
        to_all[each, own] = np.inf
        b = to_all.min(axis=1)
        most = np.maximum(a, b)
        counts = (n > 1) & (most > 0) & np.isfinite(b)
        return np.where(counts, b - a, 0.0) / np.where(counts, most, 1.0)

    clusters = _per_cluster(points, coords, centres, silhouette)
    return clusters.groupBy("K").agg(
        (F.sum("total") / F.sum("n")).alias("Silhouette"), F.min(F.col("total") / F.col("n")).alias("WeakestCluster"), F.min("n").alias("SmallestCluster")
    )
