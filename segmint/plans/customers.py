"""Jobs on the customers behind the purchases: the customer master and cohort retention.

Both reduce the purchases with hash aggregates first, so an account that holds a large share of
all rows costs one partial row per task and key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from segmint.operators.features import merged_money, money_sum
from segmint.plans.scoring import purchases_clean
from segmint.plans.sql_fragments import CLEAN, TYPED, with_ctes
from segmint.sources.paths import output_path

_LOWER = "abcdefghijklmnopqrstuvwxyz"


def customer_key(customer: Column) -> Column:
    """An id without surrounding white space and with a-z in upper case."""
    return F.translate(F.btrim(customer, F.lit(" \t\r\n")), _LOWER, _LOWER.upper())


def master_rows(clean: DataFrame) -> DataFrame:
    """One row per real customer, with each purchase counted once however often it was delivered.

    Deliveries are merged per purchase, then purchases per customer and combination of spelling,
    storefront and channel. The most frequent values are taken from those few combinations.
    """
    keyed = clean.withColumn("CustomerKey", customer_key(F.col("CustomerID"))).where("CustomerKey <> ''")
    named = {"spelling": "CustomerID", "storefront": "storefront", "channel": "channel"}
    purchases = keyed.groupBy("CustomerKey", "purchase_id", "OrderDate", "TransactionAmount").agg(
        *[F.sort_array(F.collect_set(column)).alias(kind) for kind, column in named.items()]
    )
    combined = purchases.groupBy("CustomerKey", *named).agg(
        F.min("OrderDate").alias("FirstOrder"),
        F.max("OrderDate").alias("LastOrder"),
        F.count(F.lit(1)).alias("Purchases"),
        money_sum(F.col("TransactionAmount")).alias("ExactSpend"),
        F.sum("TransactionAmount").alias("RoughSpend"),
    )
    totals = combined.groupBy("CustomerKey").agg(
        F.min("FirstOrder").alias("FirstOrder"),
        F.max("LastOrder").alias("LastOrder"),
        F.sum("Purchases").alias("Purchases"),
        merged_money(F.col("ExactSpend"), F.col("RoughSpend")).alias("Spend"),
    )

    def labelled(kind: str) -> Column:
        return F.transform(kind, lambda v: F.struct(F.lit(kind).alias("kind"), v.alias("value")))

    votes = combined.select("CustomerKey", "Purchases", F.explode(F.concat(*map(labelled, named))).alias("named"))
    votes = votes.groupBy("CustomerKey", "named").agg((-F.sum("Purchases")).alias("rank"))

    def most_named(kind: str) -> Column:
        return F.min(F.when(F.col("named.kind") == kind, F.struct("rank", "named.value")))["value"]

    described = votes.groupBy("CustomerKey").agg(
        F.count_if(F.col("named.kind") == "spelling").alias("Spellings"),
        most_named("storefront").alias("MainStorefront"),
        most_named("channel").alias("MainChannel"),
    )
    return totals.join(described, "CustomerKey").select(
        "CustomerKey", "Spellings", "FirstOrder", "LastOrder", "Purchases", "Spend", "MainStorefront", "MainChannel"
    )


def customer_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the customer master of the purchase feed as a table, replacing the last one."""
    path = output_path(spark, "customer_master")
    master = master_rows(purchases_clean(spark, data_dir))
    master.write.mode("overwrite").parquet(path)
    return spark.read.schema(master.schema).parquet(path)


CUSTOMER_MASTER_SQL = (
    with_ctes(TYPED, CLEAN)
    + r""", keyed AS (
  SELECT *, translate(trim(CustomerID, E' \t\r\n'), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS CustomerKey
  FROM clean
),
purchase AS (
  SELECT DISTINCT CustomerKey, purchase_id, OrderDate, TransactionAmount FROM keyed WHERE CustomerKey <> ''
),
totals AS (
  SELECT CustomerKey, min(OrderDate) AS FirstOrder, max(OrderDate) AS LastOrder, count(*) AS Purchases,
         CAST(round_even(sum(CAST(TransactionAmount AS DECIMAL(24,6))), 2) AS DOUBLE) AS Spend
  FROM purchase GROUP BY ALL
),
storefronts AS (
  SELECT CustomerKey, storefront, row_number() OVER (PARTITION BY CustomerKey ORDER BY count(*) DESC, storefront) AS place
  FROM (SELECT DISTINCT CustomerKey, purchase_id, OrderDate, TransactionAmount, storefront FROM keyed WHERE storefront IS NOT NULL)
  GROUP BY CustomerKey, storefront
),
channels AS (
  SELECT CustomerKey, channel, row_number() OVER (PARTITION BY CustomerKey ORDER BY count(*) DESC, channel) AS place
  FROM (SELECT DISTINCT CustomerKey, purchase_id, OrderDate, TransactionAmount, channel FROM keyed WHERE channel IS NOT NULL)
  GROUP BY CustomerKey, channel
),
spelled AS (SELECT CustomerKey, count(DISTINCT CustomerID) AS Spellings FROM keyed GROUP BY CustomerKey)
SELECT t.CustomerKey, Spellings, FirstOrder, LastOrder, Purchases, Spend, s.storefront AS MainStorefront, c.channel AS MainChannel
FROM totals t JOIN spelled p ON p.CustomerKey = t.CustomerKey
LEFT JOIN storefronts s ON s.CustomerKey = t.CustomerKey AND s.place = 1
LEFT JOIN channels c ON c.CustomerKey = t.CustomerKey AND c.place = 1"""
)


def retention(clean: DataFrame) -> DataFrame:
    """Per month of first order and months since: customers who bought again, and their spend.

    From the monthly totals on, there is one row per customer and month; from the cohorts on, one
    per calendar month, so the window over all cohorts stays tiny.
    """
    monthly = clean.groupBy("CustomerID", F.trunc(F.col("OrderDate").cast("date"), "month").alias("Month")).agg(
        money_sum(F.col("TransactionAmount")).alias("ExactSpend"), F.sum("TransactionAmount").alias("RoughSpend")
    )
    started = monthly.withColumn("CohortMonth", F.min("Month").over(Window.partitionBy("CustomerID")))
    cells = started.groupBy("CohortMonth", "Month").agg(
        F.count(F.lit(1)).alias("active"), merged_money(F.col("ExactSpend"), F.col("RoughSpend")).alias("spend")
    )
    cohorts = cells.groupBy("CohortMonth").agg(
        F.map_from_entries(F.collect_list(F.struct("Month", F.struct("active", "spend")))).alias("months"), F.max("Month").alias("latest")
    )
    newest = F.max("latest").over(Window.partitionBy())
    months = F.sequence(F.col("CohortMonth"), F.col("newest"), F.expr("INTERVAL 1 MONTH"))
    spread = cohorts.withColumn("newest", newest).select("CohortMonth", "months", F.posexplode(months).alias("MonthsSince", "Month"))
    size = F.try_element_at("months", F.col("CohortMonth"))["active"]
    cell = F.try_element_at("months", F.col("Month"))
    active = F.coalesce(cell["active"], F.lit(0))
    return spread.select(
        "CohortMonth",
        "MonthsSince",
        size.alias("CohortSize"),
        active.alias("ActiveCustomers"),
        (active / size).alias("Retention"),
        F.coalesce(cell["spend"], F.lit(0.0)).alias("Spend"),
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers of each first-order month buy again in each later month."""
    return retention(purchases_clean(spark, data_dir))


COHORT_RETENTION_SQL = (
    with_ctes(TYPED, CLEAN)
    + """, placed AS (
  SELECT *, date_trunc('month', OrderDate) AS Month, date_trunc('month', min(OrderDate) OVER (PARTITION BY CustomerID)) AS CohortMonth
  FROM clean
),
cohorts AS (SELECT CohortMonth, count(DISTINCT CustomerID) AS CohortSize FROM placed GROUP BY CohortMonth),
grid AS (
  SELECT CohortMonth, CohortSize, unnest(range(datediff('month', CohortMonth, (SELECT max(OrderDate) FROM clean)) + 1)) AS MonthsSince
  FROM cohorts
),
cells AS (
  SELECT CohortMonth, datediff('month', CohortMonth, Month) AS MonthsSince, count(DISTINCT CustomerID) AS n,
         CAST(round_even(sum(CAST(TransactionAmount AS DECIMAL(24,6))), 2) AS DOUBLE) AS Spend
  FROM placed GROUP BY ALL
)
SELECT CAST(g.CohortMonth AS DATE) AS CohortMonth, CAST(g.MonthsSince AS INTEGER) AS MonthsSince, CohortSize,
       coalesce(n, 0) AS ActiveCustomers, coalesce(n, 0) / CohortSize AS Retention, coalesce(Spend, 0) AS Spend
FROM grid g LEFT JOIN cells c ON c.CohortMonth = g.CohortMonth AND c.MonthsSince = g.MonthsSince"""
)
