"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from segmint.llm.storage import discard, stored


def _fingerprint(edges: DataFrame) -> Row | None:
    return edges.agg(F.count(F.lit(1)), F.sum(F.pmod(F.xxhash64("u", "v"), F.lit(1 << 31)))).first()


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``root`` (the component's smallest node) for every linked node but the
    roots themselves. ``links`` has two columns of node ids.

    Alternates two steps until nothing changes: every node hands its larger neighbours, then its
    smaller ones, to the smallest neighbour. The number of steps grows with the logarithm of the
    graph's size, and the number of edges never grows.
    """
    a, b = (F.col(c) for c in links.columns)
    edges = stored(links.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "links")
    before = _fingerprint(edges)
    while True:
        both = edges.unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
        large = both.join(low, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        large = stored(large, "links")
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        moved = F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v"))
        last, edges = edges, stored(large.join(low, "u").select(moved.alias("u"), F.col("m").alias("v")).distinct(), "links")
        discard(last, large)
        after = _fingerprint(edges)
        if after == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = after
