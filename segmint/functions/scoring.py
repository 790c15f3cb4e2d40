"""Quartile bins of a 1-based rank, as cut by interpolated quantiles.

Ranks ``1..n`` are cut at the interpolated 0.25, 0.5 and 0.75 quantiles of the ranks into
right-closed bins, the lowest edge included. In integers this is

    bin = max(1, (4 * (r - 1) + n - 2) div (n - 1))

which is what ``pandas.qcut`` gives on distinct ranks. It differs from ``ntile(4)`` whenever
``n % 4`` is 2 or 3 (for n = 6: 1 1 2 3 4 4 instead of 1 1 2 2 3 4).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def quartile_bin(rank: Column, n: Column) -> Column:
    """Bin 1..4 of ``rank`` among ``n >= 2`` distinct ranks (null when n < 2)."""
    numerator = F.lit(4) * (rank - F.lit(1)) + n - F.lit(2)
    raw = F.floor(numerator / (n - F.lit(1)))
    return F.when(n >= 2, F.greatest(F.lit(1), raw).cast("int"))


def last_ranks_of_bins(n: Column) -> list[Column]:
    """The highest ranks of bins 1, 2 and 3 among ``n >= 2`` distinct ranks, as ``quartile_bin`` cuts them."""
    return [F.floor(F.lit(b) * (n - F.lit(1)) / F.lit(4)) + F.lit(1) for b in (1, 2, 3)]
