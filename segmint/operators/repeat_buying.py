"""A model of repeat buying: who is still active, and how many purchases to expect.

While active, a customer buys at a constant rate; after each repeat purchase they leave for good with
a constant chance (the BG/NBD model). Rates are gamma distributed over customers (``r``, ``alpha``),
chances beta distributed (``a``, ``b``). The likelihood of a customer depends on three numbers only:
repeat purchases, time from the first purchase to the last, and time observed. Customers are
therefore grouped by these, and every pass of the fit reads one row for each distinct history.
"""

from __future__ import annotations

import itertools
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

HISTORY = ["RepeatDays", "DaysToLast", "DaysObserved"]
PARAMETERS = ["r", "alpha", "a", "b"]
# Logarithms of parameters stay within this distance of 0: some histories favour an infinite one.
LOG_LIMIT = 14.0
STEP = 1e-3


def _leaving_odds(x: np.ndarray, last: np.ndarray, observed: np.ndarray, r: float, alpha: float, a: float, b: float) -> np.ndarray:
    """How much likelier it is that a customer left after the last purchase than that they are active."""
    with np.errstate(over="ignore"):
        odds = a / (b + np.maximum(x, 1) - 1) * np.exp((r + x) * np.log((alpha + observed) / (alpha + last)))
    return np.where(x > 0, odds, 0.0)


def log_likelihood(x: np.ndarray, last: np.ndarray, observed: np.ndarray, r: float, alpha: float, a: float, b: float) -> np.ndarray:
    """Log-likelihood of each history. Ratios of gamma functions are products over the purchases."""
    i = np.arange(x.max(initial=0))
    products = np.concatenate(([0.0], np.cumsum(np.log(r + i) + np.log((b + i) / (a + b + i)))))
    # log(1 + odds) without overflow for customers who certainly left.
    log_odds = np.where(x > 0, np.log(a / (b + np.maximum(x, 1) - 1)) + (r + x) * np.log((alpha + observed) / (alpha + last)), -np.inf)
    return products[x] + r * np.log(alpha) - (r + x) * np.log(alpha + observed) + np.logaddexp(0.0, log_odds)


def expected_purchases(x: np.ndarray, observed: np.ndarray, days: float, r: float, alpha: float, a: float, b: float) -> np.ndarray:
    """Purchases of a customer who is active now in the next ``days``.

    The expected rate after ``s`` days is a hypergeometric function, summed here as a series of
    positive terms, and integrated over ``s`` by Gauss-Legendre quadrature.
    """
    nodes, weights = np.polynomial.legendre.leggauss(20)
    total = np.zeros(len(x))
    for s, weight in zip((nodes + 1) * days / 2, weights * days / 2, strict=True):
        first, second, third = r + x + 1, b + x, a + b + x
        z = s / (alpha + observed + s)
        term = np.exp(first * np.log1p(-z))
        rate, k = term.copy(), 0
        while len(x) and np.any(term > 1e-13 * rate):
            term = term * (first + k) * (second + k) / ((third + k) * (k + 1)) * z
            rate += term
            k += 1
        total += weight * rate * (r + x) / (alpha + observed)
    return total


def histories(days: DataFrame, until) -> DataFrame:
    """One row per customer from their purchase days (``CustomerID``, ``Day``) before ``until``."""
    first, last = F.min("Day"), F.max("Day")
    return days.groupBy("CustomerID").agg(
        (F.count_distinct("Day") - 1).alias("RepeatDays"),
        F.datediff(last, first).cast("long").alias("DaysToLast"),
        F.datediff(F.lit(until), first).cast("long").alias("DaysObserved"),
    )


def _likelihoods(grouped: DataFrame, points: np.ndarray) -> np.ndarray:
    """Log-likelihood of all customers for each row of ``points`` (logarithms of the parameters)."""

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(len(points))
        for batch in batches:
            columns = [batch[c].to_numpy() for c in HISTORY]
            total += [float(batch["customers"].to_numpy() @ log_likelihood(*columns, *np.exp(p))) for p in points]
        yield pd.DataFrame({"point": np.arange(len(points)), "total": total})

    parts = grouped.mapInPandas(add_up, "point int, total double").groupBy("point").agg(F.sum("total").alias("total"))
    return np.array([row["total"] for row in parts.orderBy("point").collect()])


def fit_parameters(grouped: DataFrame, max_passes: int = 60) -> dict[str, float]:
    """Parameters that maximise the likelihood of ``grouped`` (the histories and ``customers``).

    Damped Newton steps on the logarithms. One pass measures slope and curvature around a point, the
    next compares steps of different damping; the driver holds some sums, never histories.
    """
    size = grouped.agg(F.sum("customers")).first()[0]
    if not size:
        raise ValueError("There are no customers to fit the forecast to.")
    starts = np.log(list(itertools.product((0.2, 1.0, 5.0), (3.0, 30.0, 300.0), (0.1, 1.0), (0.5, 5.0))))
    values = _likelihoods(grouped, starts)
    point, value = starts[values.argmax()], values.max()
    unit = np.eye(4) * STEP
    pairs = list(itertools.combinations(range(4), 2))
    for _ in range(max_passes):
        around = [point + s * u for u in unit for s in (1, -1)]
        around += [point + s * unit[i] + t * unit[j] for i, j in pairs for s in (1, -1) for t in (1, -1)]
        near = _likelihoods(grouped, np.array(around)) / size
        slope = (near[0:8:2] - near[1:8:2]) / (2 * STEP)
        curvature = np.diag((near[0:8:2] + near[1:8:2] - 2 * value / size) / STEP**2)
        for n, (i, j) in enumerate(pairs):
            pp, pm, mp, mm = near[8 + 4 * n : 12 + 4 * n]
            curvature[i, j] = curvature[j, i] = (pp - pm - mp + mm) / (4 * STEP**2)
        # Along the curvature's own axes every step leads uphill, however it is damped.
        bends, axes = np.linalg.eigh(curvature)
        steps = [axes @ ((axes.T @ slope) / (np.abs(bends) + damping)) for damping in 10.0 ** np.arange(-9, 2)]
        steps = [s * min(1.0, 2.0 / max(np.abs(s).max(), 1e-300)) for s in steps]
        tried = np.clip(point + np.array(steps), -LOG_LIMIT, LOG_LIMIT)
        values = _likelihoods(grouped, tried)
        gain = (values.max() - value) / size
        if gain > 0:
            point, value = tried[values.argmax()], values.max()
        if gain < 1e-12:
            break
    return dict(zip(PARAMETERS, np.exp(point).tolist(), strict=True))


def forecasts(grouped: DataFrame, parameters: dict[str, float], days: int) -> DataFrame:
    """``ActiveChance`` and ``ExpectedPurchases`` in the next ``days`` for each distinct history."""

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x, last, observed = (batch[c].to_numpy() for c in HISTORY)
            active = 1 / (1 + _leaving_odds(x, last, observed, **parameters))
            yield batch[HISTORY].assign(ActiveChance=active, ExpectedPurchases=active * expected_purchases(x, observed, days, **parameters))

    columns = ", ".join(f"{c} long" for c in HISTORY)
    return grouped.mapInPandas(score, f"{columns}, ActiveChance double, ExpectedPurchases double")
