"""Lasting level changes in series of daily counts.

A series is split into stretches of successive days at the least total cost: the squared
differences to each stretch's mean, plus a penalty for every stretch that grows with the series'
own day-to-day noise. The split is exact, found from the last day backwards. An end that already
costs more than starting anew is never tried again, so few ends stay open at a time.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PENALTY = 3.0


def stretch_starts(counts: np.ndarray, penalty: float = PENALTY) -> list[int]:
    """First positions of the cheapest stretches of ``counts``.

    A stretch costs its squared differences to its mean plus ``penalty * ln(n) * V``, where ``V`` is
    half the mean squared difference of neighbours. Ties go to fewer stretches, then to the earliest
    changes.
    """
    n = len(counts)
    centred = counts.astype(float) - np.round(counts.mean())
    noise = float(np.mean(np.diff(centred) ** 2)) / 2 if n > 1 else 0.0
    each = penalty * np.log(n) * noise
    sums, squares = (np.concatenate(([0.0], np.cumsum(v))) for v in (centred, centred**2))
    # Costs closer than this differ by rounding only.
    same = 1e-11 * (squares[-1] + each)
    cost, stretches, follows = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n + 1, int)
    ends = np.array([n])
    for start in range(n - 1, -1, -1):
        spread = squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start)
        total = spread + cost[ends]
        tied = ends[total <= total.min() + same]
        end = min(tied, key=lambda e: (stretches[e], e))
        cost[start] = total.min() + each
        stretches[start], follows[start] = stretches[end] + 1, end
        ends = np.append(ends[total <= cost[start] + same], start)
    starts = [0]
    while follows[starts[-1]] < n:
        starts.append(int(follows[starts[-1]]))
    return starts


def level_changes(rows: DataFrame, group: str, day: str) -> DataFrame:
    """Per group (null is one of its own) the stretches of days with a steady number of rows.

    ``day`` is a date column without nulls. A group's series runs from its first day to the newest
    day of all groups; days without rows count 0. Rows are counted before anything moves, so a task
    holds one number for each day of a group, however many rows there are.
    """
    epoch = F.lit("1970-01-01").cast("date")
    daily = rows.groupBy(F.col(group), F.datediff(F.col(day), epoch).alias("day")).agg(F.count(F.lit(1)).alias("rows"))
    newest = daily.agg(F.max("day").alias("newest"))

    def split(key: tuple, series: pd.DataFrame) -> pd.DataFrame:
        first, last = int(series["day"].min()), int(series["newest"].iloc[0])
        counts = np.zeros(last - first + 1, np.int64)
        counts[series["day"].to_numpy() - first] = series["rows"].to_numpy()
        starts = np.array(stretch_starts(counts))
        ends = np.append(starts[1:], len(counts)) - 1
        found = pd.DataFrame({"first": starts + first, "last": ends + first, "rows": np.add.reduceat(counts, starts)})
        found.insert(0, group, pd.Series([key[0]] * len(found), dtype=object))
        return found

    kind = rows.schema[group].dataType.simpleString()
    found = daily.crossJoin(newest).groupBy(group).applyInPandas(split, f"`{group}` {kind}, first int, last int, rows long")
    return found.select(
        group,
        F.dateadd(epoch, F.col("first")).alias("FirstDay"),
        F.dateadd(epoch, F.col("last")).alias("LastDay"),
        F.col("rows").alias("Rows"),
        (F.col("rows") / (F.col("last") - F.col("first") + 1)).alias("RowsPerDay"),
    )
