"""A deterministic k-means in integer arithmetic, for audits and cross-engine checks.

Floating-point k-means depends on seeding randomness and on summation order, so two engines
rarely agree id for id. This variant removes both:

* each point is its z-scores times 10**6, rounded half to even to integers;
* the initial centre ``j`` is the point of the customer with the ``(j + 1)``-th smallest
  lower-case hex MD5 digest of its key;
* an iteration assigns each point to the centre at the least squared distance (ties to the
  lowest centre), then moves each centre to the floor of its members' mean per coordinate,
  or leaves it when it has no member;
* after the iterations every point is assigned once more.

All distances and sums are exact decimals, so any SQL engine reproduces the result. Each
iteration is one aggregate of at most k rows; only those k centres pass through the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmint.sources.paths import materialize

BIG = "decimal(38,0)"
COORD = "decimal(20,0)"


def quantised(df: DataFrame, cols: Sequence[str], key: str = "CustomerID", scale: int = 10**6) -> DataFrame:
    """``key`` plus each column times ``scale`` rounded half to even, as exact integers."""
    return df.select(key, *[F.rint(F.col(c) * F.lit(float(scale))).cast(COORD).alias(f"q{i}") for i, c in enumerate(cols)])


def _squared(point: Sequence[Column], centre: Sequence[int]) -> Column:
    total = None
    for p, c in zip(point, centre):
        diff = (p - F.lit(c).cast(COORD)).cast(COORD)
        term = (diff * diff).cast(BIG)
        total = term if total is None else (total + term).cast(BIG)
    return total


def _nearest(df: DataFrame, dims: int, centres: list[tuple[int, ...]]) -> DataFrame:
    point = [F.col(f"q{i}") for i in range(dims)]
    options = [F.struct(_squared(point, c).alias("d"), F.lit(j).alias("j")) for j, c in enumerate(centres)]
    best = F.least(*options) if len(options) > 1 else options[0]
    return df.withColumn("_best", best).select(
        "*", F.col("_best.j").cast("int").alias("Cluster"), F.col("_best.d").alias("SquaredDistance")
    ).drop("_best")


def reproducible_kmeans(
    points: DataFrame, dims: int, key: str = "CustomerID", k: int = 5, iterations: int = 5
) -> DataFrame:
    """``key, Cluster, SquaredDistance`` after ``iterations`` integer Lloyd steps."""
    # Each iteration is a small query over the same points: give them a short plan.
    base = materialize(points.select(key, *[f"q{i}" for i in range(dims)]), "integer-kmeans-points").persist()
    first = base.select(key, *[f"q{i}" for i in range(dims)], F.md5(F.col(key).cast("string")).alias("_md5"))
    seeds = first.orderBy("_md5").limit(k).collect()
    if len(seeds) < k:
        raise ValueError(f"Need at least {k} customers, got {len(seeds)}.")
    centres = [tuple(int(r[f"q{i}"]) for i in range(dims)) for r in seeds]
    for _ in range(iterations):
        assigned = _nearest(base, dims, centres)
        sums = assigned.groupBy("Cluster").agg(
            F.count(F.lit(1)).alias("n"), *[F.sum(F.col(f"q{i}").cast(BIG)).alias(f"s{i}") for i in range(dims)]
        ).collect()
        moved = list(centres)
        for r in sums:
            if r["n"] > 0:
                # Python's // on integers is exact floor division, also for negative sums.
                moved[r["Cluster"]] = tuple(int(r[f"s{i}"]) // int(r["n"]) for i in range(dims))
        centres = moved
    final = _nearest(base, dims, centres)
    return final.select(key, "Cluster", F.col("SquaredDistance").cast(BIG).alias("SquaredDistance"))
