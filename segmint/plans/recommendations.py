"""Parts to offer each customer: those often ordered together with parts they bought.

Every part a customer bought brings in all parts ever ordered with it, so the rows to add up far
outnumber the input. The job therefore goes through the customers in shares, each as large as its
disk space should be, and lets go of a share's shuffle files before the next.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from segmint.sources.paths import materialize, output_path
from segmint.sources.tables import read_table

OFFERS = 5
# Rows added up for one share of the customers.
SHARE_ROWS = 200_000_000
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def parts_held(lineitem: DataFrame) -> DataFrame:
    """The distinct parts of each order."""
    return lineitem.where("l_partkey is not null").select(F.col("l_orderkey").alias("order"), F.col("l_partkey").alias("part")).distinct()


def parts_together(held: DataFrame) -> DataFrame:
    """For each two different parts in one order, in both directions, how many orders hold both."""
    other = held.withColumnRenamed("part", "PartKey")
    return held.join(other, "order").where("part != PartKey").groupBy("part", "PartKey").agg(F.count(F.lit(1)).alias("orders"))


def parts_bought(orders: DataFrame, held: DataFrame) -> DataFrame:
    """The distinct parts of each customer."""
    buyers = orders.where("o_custkey is not null").select(F.col("o_orderkey").alias("order"), F.col("o_custkey").cast("long").alias("CustomerID"))
    return held.join(buyers, "order").select("CustomerID", "part").distinct()


def best_offers(bought: DataFrame, together: DataFrame, offers: int = OFFERS) -> DataFrame:
    """Up to ``offers`` parts for each customer that they never bought, best supported first.

    A part's support is the number of orders that hold it together with a part the customer bought,
    summed over those parts; ties go to the lowest part key. Pairs of parts are reduced to one count
    each before customers come in. A part in very many orders therefore meets each other part once,
    not once for each order.
    """
    # Own parts join the same grouping with a mark, so no second join has to take them out.
    near = bought.join(together, "part").select("CustomerID", "PartKey", "orders", F.lit(False).alias("own"))
    own = bought.select("CustomerID", F.col("part").alias("PartKey"), F.lit(0).cast("long").alias("orders"), F.lit(True).alias("own"))
    support = near.unionByName(own).groupBy("CustomerID", "PartKey").agg(F.sum("orders").alias("Support"), F.max("own").alias("own"))
    best = Window.partitionBy("CustomerID").orderBy(F.desc("Support"), "PartKey")
    ranked = support.where("not own").withColumn("Rank", F.row_number().over(best)).where(F.col("Rank") <= offers)
    return ranked.select("CustomerID", "Rank", F.col("PartKey").cast("long").alias("PartKey"), "Support")


def write_offers(orders: DataFrame, lineitem: DataFrame, path: str, share_rows: int = SHARE_ROWS) -> DataFrame:
    """Write every customer's best offers to ``path``, replacing earlier output, and read them."""
    spark = orders.sparkSession
    before = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        held = parts_held(lineitem)
        together = materialize(parts_together(held), "parts-together")
        bought = materialize(parts_bought(orders, held), "parts-bought")
        partners = together.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
        rows = bought.join(partners, "part").agg(F.sum("n")).first()[0] or 0
        shares = max(1, math.ceil(rows / share_rows))
        for i in range(shares):
            share = bought.where(F.pmod(F.xxhash64("CustomerID"), F.lit(shares)) == i)
            offers = best_offers(share, together)
            offers.write.mode("append" if i else "overwrite").parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, before)
    return spark.read.schema(offers.schema).parquet(path)


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write five parts to offer each customer as a table, replacing earlier output, and read it."""
    orders, lineitem = read_table(spark, data_dir, "orders"), read_table(spark, data_dir, "lineitem")
    return write_offers(orders, lineitem, output_path(spark, "product_recommendations"))


PRODUCT_RECOMMENDATIONS_SQL = """WITH held AS (
  SELECT DISTINCT l_orderkey AS o, l_partkey AS p FROM lineitem WHERE l_partkey IS NOT NULL
), together AS (
  SELECT a.p, b.p AS q, count(*) AS n FROM held a JOIN held b ON a.o = b.o AND a.p <> b.p GROUP BY ALL
), bought AS (
  SELECT DISTINCT o_custkey AS c, p FROM held JOIN orders ON o = o_orderkey WHERE o_custkey IS NOT NULL
), support AS (
  SELECT c, q, sum(n)::BIGINT AS s FROM bought JOIN together USING (p)
  WHERE NOT EXISTS (SELECT 1 FROM bought own WHERE own.c = bought.c AND own.p = together.q)
  GROUP BY ALL
)
SELECT c::BIGINT AS CustomerID, row_number() OVER (PARTITION BY c ORDER BY s DESC, q)::INT AS Rank, q::BIGINT AS PartKey, s AS Support
FROM support QUALIFY Rank <= 5"""
