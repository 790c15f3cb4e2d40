"""Forecast job: which customers are still active, and the purchases to expect of them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmint.operators import repeat_buying
from segmint.operators.features import as_timestamp
from segmint.plans import scoring as scoring_jobs
from segmint.sources.paths import output_path

FORECAST_FROM = dt.date(2026, 1, 1)
FORECAST_DAYS = 90


def forecast_customers(clean: DataFrame, start: dt.date, days: int, output: str) -> DataFrame:
    """Fit the model to purchases before ``start`` and forecast each customer's next ``days``.

    Several purchases on one day count once. Writes ``parameters`` and ``forecasts`` under
    ``output``, replacing earlier ones, and returns the forecasts. Each distinct history is forecast
    once, so equal histories get equal forecasts.
    """
    spark = clean.sparkSession
    before = clean.where(F.col("OrderDate") < as_timestamp(str(start)))
    customers = repeat_buying.histories(before.select("CustomerID", F.to_date("OrderDate").alias("Day")), start)
    customers.write.mode("overwrite").parquet(f"{output}/histories")
    customers = spark.read.schema(customers.schema).parquet(f"{output}/histories")
    grouped = customers.groupBy(*repeat_buying.HISTORY).agg(F.count(F.lit(1)).alias("customers")).persist()
    parameters = repeat_buying.fit_parameters(grouped)
    spark.createDataFrame([parameters]).select(*repeat_buying.PARAMETERS).coalesce(1).write.mode("overwrite").parquet(f"{output}/parameters")
    each = repeat_buying.forecasts(grouped, parameters, days)
    result = customers.join(each, repeat_buying.HISTORY).select("CustomerID", *repeat_buying.HISTORY, "ActiveChance", "ExpectedPurchases")
    result.write.mode("overwrite").parquet(f"{output}/forecasts")
    grouped.unpersist()
    return spark.read.schema(result.schema).parquet(f"{output}/forecasts")


def repeat_purchase_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's chance of being active on 2026-01-01 and purchase days in the 90 days after."""
    clean = scoring_jobs.purchases_clean(spark, data_dir)
    return forecast_customers(clean, FORECAST_FROM, FORECAST_DAYS, output_path(spark, "repeat_purchase_forecast"))
