"""Two principal components of the customers' z-scores, for a two-dimensional view.

The covariance matrix of three z-score columns is a single aggregate of nine sums, so the
only thing that reaches the driver is a 3 x 3 matrix. Its eigenvectors (NumPy ``eigh``) are
the axes; each axis's sign is chosen so that its largest-magnitude loading is positive, as
scikit-learn does. The projection itself is a JVM-side linear expression per customer.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def covariance(df: DataFrame, cols: Sequence[str]) -> tuple[np.ndarray, np.ndarray, int]:
    """(means, population covariance matrix, n) of ``cols`` from one aggregate."""
    cols = list(cols)
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.sum(F.col(c)).alias(f"s_{i}") for i, c in enumerate(cols)]
    for i, a in enumerate(cols):
        for j in range(i, len(cols)):
            aggs.append(F.sum(F.col(a) * F.col(cols[j])).alias(f"p_{i}_{j}"))
    row = df.agg(*aggs).first()
    n = int(row["n"])
    if n == 0:
        raise ValueError("Cannot compute principal components of an empty table.")
    d = len(cols)
    means = np.array([row[f"s_{i}"] / n for i in range(d)])
    cov = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            cov[i, j] = cov[j, i] = row[f"p_{i}_{j}"] / n - means[i] * means[j]
    return means, cov, n


def principal_axes(cov: np.ndarray, n_components: int = 2) -> tuple[np.ndarray, np.ndarray]:
    """(axes as rows, eigenvalues), largest eigenvalue first, signs fixed."""
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(values)[::-1]
    values = values[order]
    vectors = vectors[:, order].T
    for i, v in enumerate(vectors):
        if v[np.argmax(np.abs(v))] < 0:
            vectors[i] = -v
    return vectors[:n_components], values


def pca_projection(df: DataFrame, cols: Sequence[str], key: str = "CustomerID", n_components: int = 2) -> DataFrame:
    """``key, PC1, PC2``: centred z-vectors projected on the principal axes."""
    means, cov, _ = covariance(df, cols)
    axes, _ = principal_axes(cov, n_components)
    projections = []
    for j, axis in enumerate(axes):
        expr = None
        for c, m, w in zip(cols, means, axis):
            term = (F.col(c) - F.lit(float(m))) * F.lit(float(w))
            expr = term if expr is None else expr + term
        projections.append(expr.alias(f"PC{j + 1}"))
    return df.select(key, *projections)


def pca_components(df: DataFrame, cols: Sequence[str], names: Sequence[str], n_components: int = 2):
    """Rows ``(Component, <loadings by name>, ExplainedVariance)`` for the leading axes."""
    _, cov, _ = covariance(df, cols)
    axes, values = principal_axes(cov, n_components)
    total = float(values.sum())
    rows = []
    for j, axis in enumerate(axes):
        share = float(values[j] / total) if total > 0 else 0.0
        rows.append((j + 1, *[float(w) for w in axis], share))
    schema = "Component int, " + ", ".join(f"{n} double" for n in names) + ", ExplainedVariance double"
    return df.sparkSession.createDataFrame(rows, schema)
