"""Level changes of daily counts against every possible split, and planted breaks."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from fractions import Fraction

import numpy as np

from segmint.operators.change_points import level_changes, stretch_starts
from segmint.plans import feed_health


def cheapest_split(counts: list[int]) -> list[int]:
    n = len(counts)
    noise = Fraction(sum((b - a) ** 2 for a, b in itertools.pairwise(counts)), 2 * (n - 1)) if n > 1 else 0
    best = None
    for size in range(n):
        for changes in itertools.combinations(range(1, n), size):
            starts = [0, *changes]
            parts = [counts[a:b] for a, b in zip(starts, [*changes, n])]
            spread = sum(sum(x * x for x in p) - Fraction(sum(p) ** 2, len(p)) for p in parts)
            cost = (round(float(spread) + 3 * math.log(n) * float(noise) * len(parts), 9), len(parts), starts)
            best = min(best or cost, cost)
    return best[2]


def test_stretches_equal_the_cheapest_of_all_splits():
    r = random.Random(8)
    for _ in range(250):
        n = r.randint(1, 9)
        level = r.choice([0, 5, 10**6])
        counts = [level + r.choice([0, 1, 2, 30]) * (i > r.randint(0, n)) + r.randint(0, 2) for i in range(n)]
        assert stretch_starts(np.array(counts)) == cheapest_split(counts), counts


def test_planted_breaks_are_found(spark):
    """Invented feeds: one doubles after 40 days, one stops for 10 days, one has no name and stays level."""
    first = dt.date(2025, 1, 1)
    volumes = {"doubled": [20 + i % 3 for i in range(40)] + [40 + i % 3 for i in range(30)], "paused": [0] * 5 + [15] * 30 + [0] * 10 + [15] * 25, None: [3] * 70}
    rows = [(shop, first + dt.timedelta(i)) for shop, days in volumes.items() for i, n in enumerate(days) for _ in range(n)]
    found = level_changes(spark.createDataFrame(rows, "shop string, day date"), "shop", "day").collect()
    starts = sorted((str(r["shop"]), (r["FirstDay"] - first).days, (r["LastDay"] - first).days) for r in found)
    assert starts == [("None", 0, 69), ("doubled", 0, 39), ("doubled", 40, 69), ("paused", 5, 34), ("paused", 35, 44), ("paused", 45, 69)]
    assert sum(r["Rows"] for r in found) == len(rows)
    assert {r["RowsPerDay"] for r in found if r["shop"] is None} == {3.0}
    assert level_changes(spark.createDataFrame([], "shop string, day date"), "shop", "day").count() == 0


def test_stretches_cover_the_feed(spark, data_root):
    found = feed_health.feed_change_points(spark, f"{data_root}/sf0.001").toPandas()
    assert found["Rows"].sum() == spark.read.parquet(f"{data_root}/sf0.001/purchases.parquet").count()
    for _, own in found.sort_values("FirstDay").groupby("storefront", dropna=False):
        assert all(b - a == dt.timedelta(1) for a, b in zip(own["LastDay"], own["FirstDay"][1:]))
        assert own["LastDay"].iloc[-1] == found["LastDay"].max()
