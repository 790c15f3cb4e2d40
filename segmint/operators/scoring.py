"""Quartile scores on exact ranks, and the small score reports built on them.

Recency is ranked ascending and its bin inverted (``R_Score = 5 - bin``), so recent buyers
score high; Frequency and Monetary score their bin directly. Equal values are split by the
customer key (a lower key gets the lower rank), exactly as a stable sort on key order would.
``RFM_Score`` is the sum of the three scores (3..12), not a concatenated code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmint.functions.scoring import last_ranks_of_bins, quartile_bin
from segmint.operators.features import FEATURES, money_average
from segmint.operators.ranking import approximate_ranks, rank_features, rows_at_ranks, sort_key, with_group_row

SCORE_COLUMNS = ("R_Score", "F_Score", "M_Score")


class TooFewCustomersError(ValueError):
    """Quartiles need at least two customers."""


def feature_ranks(features: DataFrame, key: str = "CustomerID", group_cols: Sequence[str] = (), **kw) -> DataFrame:
    """Each customer's 1-based rank on Recency, Frequency and Monetary within its group.

    Also carries the feature values and the group size ``_n``.
    """
    return rank_features(features, key, FEATURES, group_cols, count_col="_n", **kw)


def _scores(df: DataFrame, key: str, group_cols: Sequence[str], bins: Sequence[Column]) -> DataFrame:
    """The scored table from each row's bins in Recency, Frequency and Monetary and its group's size ``_n``."""
    r, f, m = (F.lit(5) - bins[0]).cast("int"), bins[1], bins[2]
    return df.where(F.col("_n") >= 2).select(
        *group_cols,
        key,
        "Recency",
        "Frequency",
        "Monetary",
        r.alias("R_Score"),
        f.alias("F_Score"),
        m.alias("M_Score"),
        (r + f + m).cast("int").alias("RFM_Score"),
    )


def _scores_from_ranks(ranked: DataFrame, key: str, group_cols: Sequence[str]) -> DataFrame:
    return _scores(ranked, key, group_cols, [quartile_bin(F.col(f"{f}Rank"), F.col("_n")) for f in FEATURES])


def rfm_scores(
    features: DataFrame,
    key: str = "CustomerID",
    group_cols: Sequence[str] = (),
    n_rows: int | None = None,
) -> DataFrame:
    """The scored customer table: features, the three quartile scores and their total.

    The scores are those of the exact ranks. A row's bin only depends on which of the last rows of
    the lower bins it comes after, so those few rows are found and no customer is moved or sorted
    to be scored.

    Without groups, fewer than two customers is an error. With groups, a group of fewer
    than two customers gives no rows.
    """
    if not group_cols:
        n_rows = features.count() if n_rows is None else n_rows
        if n_rows < 2:
            raise TooFewCustomersError(f"Quartile scores need at least two customers, got {n_rows}.")
    ends = rows_at_ranks(features, key, FEATURES, last_ranks_of_bins(F.col("_n")), group_cols)
    bins = [sum((sort_key(f, key) > F.col(f"_at{b}_{f}")).cast("int") for b in range(3)) + F.lit(1) for f in FEATURES]
    return _scores(with_group_row(features, ends, group_cols), key, group_cols, bins)


def approx_rfm_scores(
    features: DataFrame,
    key: str = "CustomerID",
    group_cols: Sequence[str] = (),
    max_rank_error: float = 0.01,
    n_rows: int | None = None,
    seed: int = 7,
    max_attempts: int = 4,
) -> DataFrame:
    """Quartile scores from bucket-level ranks; no sort of the customer table.

    A customer can only receive a neighbouring score when its bucket straddles a bin
    boundary. The bucket table shows every straddling bucket's width; when one is wider than
    ``max_rank_error * n`` the buckets are refined and the count repeated.
    """
    n_rows = features.count() if n_rows is None else n_rows
    if not group_cols and n_rows < 2:
        raise TooFewCustomersError(f"Quartile scores need at least two customers, got {n_rows}.")
    buckets = max(8, int(4.0 / max_rank_error))
    for attempt in range(max_attempts):
        ranked, offsets = approximate_ranks(
            features, key, FEATURES, group_cols, count_col="_n", buckets=buckets, seed=seed + attempt, n_rows=n_rows
        )
        first = quartile_bin(F.col("_offset") + 1, F.col("_n"))
        last = quartile_bin(F.col("_offset") + F.col("_c"), F.col("_n"))
        too_wide = offsets.where((first != last) & (F.col("_c") > F.lit(max_rank_error) * F.col("_n")))
        if too_wide.isEmpty():
            return _scores_from_ranks(ranked, key, group_cols)
        buckets *= 4
    # Still too coarse (tiny groups): exact ranks are cheap there.
    return rfm_scores(features, key, group_cols, n_rows=n_rows)


def score_bin_ranges(scores: DataFrame) -> DataFrame:
    """Per feature and score value: customers and the feature range they span."""
    pairs = [("Recency", "R_Score"), ("Frequency", "F_Score"), ("Monetary", "M_Score")]
    entries = [
        F.struct(F.lit(f).alias("Feature"), F.col(s).alias("Score"), F.col(f).cast("double").alias("Value"))
        for f, s in pairs
    ]
    long_df = scores.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
    return long_df.groupBy("Feature", "Score").agg(
        F.count(F.lit(1)).alias("Customers"),
        F.min("Value").alias("MinValue"),
        F.max("Value").alias("MaxValue"),
    )


def score_grid(scores: DataFrame) -> DataFrame:
    """Recency-by-frequency score grid: customers and average spend per occupied cell."""
    return scores.groupBy("R_Score", "F_Score").agg(
        F.count(F.lit(1)).alias("Customers"),
        money_average(F.col("Monetary")).alias("AvgMonetary"),
    )
