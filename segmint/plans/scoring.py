"""Scoring jobs: customer totals, RFM features, ranks, quartile scores and their reports.

The customer feature table is the hinge of every later step. It is persisted once per job
because ranking reads it three times (count, bound sample, rank pass); everything before it
is one pruned scan plus one partially pre-aggregated shuffle by customer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmint.operators import cleaning, features, scoring
from segmint.plans import intake
from segmint.plans.sql_fragments import (
    CLEAN,
    SCORED_PURCHASES,
    TYPED,
    features as features_cte,
    ranks,
    scores,
    totals,
    with_ctes,
)
from segmint.sources.csv import read_csv, write_csv
from segmint.sources.paths import output_path
from segmint.sources.tables import read_table, scan_transactions

AS_OF = dt.datetime(2026, 1, 1)
ORDERS_AS_OF = dt.datetime(2001, 8, 2)
EVENTS_AS_OF = dt.datetime(2024, 1, 31)

ORDERS_MAPPING = {"CustomerID": "o_custkey", "OrderDate": "o_orderdate", "TransactionAmount": "o_totalprice"}
EVENTS_MAPPING = {"CustomerID": "user_id", "OrderDate": "ts", "TransactionAmount": "value"}

SCORE_OUTPUT = ["CustomerID", "Recency", "Frequency", "Monetary", "R_Score", "F_Score", "M_Score", "RFM_Score"]


def feature_table(clean: DataFrame, as_of, group_cols=()) -> DataFrame:
    """Persisted RFM features of clean purchases."""
    totals_df = features.customer_totals(clean, group_cols)
    return features.rfm_features(totals_df, as_of, group_cols).persist()


def score_clean(clean: DataFrame, as_of, group_cols=()) -> DataFrame:
    """The scored customer table of clean purchases (columns of ``SCORE_OUTPUT``)."""
    feats = feature_table(clean, as_of, group_cols)
    return scoring.rfm_scores(feats, group_cols=group_cols).select(*group_cols, *SCORE_OUTPUT)


def purchases_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return intake.clean_purchases(intake.read_purchases(spark, data_dir))


def customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: latest order time, purchase rows and spend rounded to cents."""
    return features.customer_totals(purchases_clean(spark, data_dir))


CUSTOMER_TOTALS_SQL = with_ctes(TYPED, CLEAN, totals()) + "SELECT * FROM totals"


def rfm_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: whole days since the last order, purchase count and spend."""
    return features.rfm_features(features.customer_totals(purchases_clean(spark, data_dir)), AS_OF)


RFM_FEATURES_SQL = with_ctes(TYPED, CLEAN, totals(), features_cte()) + "SELECT * FROM features"


def feature_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row checking the feature table before scoring."""
    totals_df = features.customer_totals(purchases_clean(spark, data_dir)).persist()
    feats = features.rfm_features(totals_df, AS_OF)
    return features.feature_checks(feats, totals_df, AS_OF)


FEATURE_CHECKS_SQL = (
    with_ctes(TYPED, CLEAN, totals(), features_cte())
    + """SELECT count(*) AS Customers,
       count(*) FILTER (WHERE Recency IS NULL OR Frequency IS NULL OR Monetary IS NULL) AS NullFeatures,
       (SELECT max(LastOrderDate) FROM totals) AS NewestOrder,
       TIMESTAMP '2026-01-01 00:00:00' AS AsOf,
       count(*) > 0
         AND count(*) FILTER (WHERE Recency IS NULL OR Frequency IS NULL OR Monetary IS NULL) = 0
         AND coalesce(TIMESTAMP '2026-01-01 00:00:00' > (SELECT max(LastOrderDate) FROM totals), false) AS Passed
FROM features"""
)


def feature_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's rank 1..n on each feature, ties split by customer key."""
    feats = feature_table(purchases_clean(spark, data_dir), AS_OF)
    ranked = scoring.feature_ranks(feats)
    return ranked.select("CustomerID", "RecencyRank", "FrequencyRank", "MonetaryRank")


FEATURE_RANKS_SQL = (
    with_ctes(TYPED, CLEAN, totals(), features_cte(), ranks())
    + "SELECT CustomerID, RecencyRank, FrequencyRank, MonetaryRank FROM ranks"
)


def quartile_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's R, F and M quartile scores."""
    scored = score_clean(purchases_clean(spark, data_dir), AS_OF)
    return scored.select("CustomerID", "R_Score", "F_Score", "M_Score")


QUARTILE_SCORES_SQL = SCORED_PURCHASES + "SELECT CustomerID, R_Score, F_Score, M_Score FROM scores"


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scored customer table as of 2026-01-01."""
    return score_clean(purchases_clean(spark, data_dir), AS_OF)


RFM_SCORES_SQL = SCORED_PURCHASES + "SELECT * FROM scores"


def typed_source_scores(df: DataFrame, mapping: dict, as_of) -> DataFrame:
    """Scores of an already typed source: NaN and null fields and non-positive amounts dropped."""
    typed = cleaning.coerce_types(scan_transactions(df, mapping))
    clean = cleaning.clean_transactions(typed).select("CustomerID", "OrderDate", "TransactionAmount")
    return score_clean(clean, as_of)


def orders_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the customers of the shared order table as of 2001-08-02."""
    return typed_source_scores(read_table(spark, data_dir, "orders"), ORDERS_MAPPING, ORDERS_AS_OF)


def _typed_source_sql(source: str, key: str, date: str, amount: str, as_of: str, where: str = "") -> str:
    clean = f"""clean AS (
  SELECT {key} AS CustomerID, CAST({date} AS TIMESTAMP) AS OrderDate, CAST({amount} AS DOUBLE) AS TransactionAmount
  FROM {source}
  WHERE {key} IS NOT NULL AND {date} IS NOT NULL AND {amount} IS NOT NULL AND NOT isnan({amount})
    AND {amount} > 0 {where}
)"""
    return with_ctes(clean, totals(), features_cte(as_of), ranks(), scores()) + "SELECT * FROM scores"


ORDERS_RFM_SCORES_SQL = _typed_source_sql("orders", "o_custkey", "o_orderdate", "o_totalprice", "2001-08-02 00:00:00")


def events_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the buyers in the shared event stream, from purchase events, as of 2024-01-31."""
    events = read_table(spark, data_dir, "events").where(F.col("event_type") == "purchase")
    return typed_source_scores(events, EVENTS_MAPPING, EVENTS_AS_OF)


EVENTS_RFM_SCORES_SQL = _typed_source_sql(
    "events", "user_id", "ts", "value", "2024-01-31 00:00:00", "AND event_type = 'purchase'"
)


def score_bin_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature and score: customers and the feature range they span."""
    return scoring.score_bin_ranges(rfm_scores(spark, data_dir))


SCORE_BIN_RANGES_SQL = (
    SCORED_PURCHASES
    + """SELECT Feature, Score, count(*) AS Customers, min(Value) AS MinValue, max(Value) AS MaxValue
FROM (
  SELECT 'Recency' AS Feature, R_Score AS Score, CAST(Recency AS DOUBLE) AS Value FROM scores
  UNION ALL SELECT 'Frequency', F_Score, CAST(Frequency AS DOUBLE) FROM scores
  UNION ALL SELECT 'Monetary', M_Score, Monetary FROM scores
) GROUP BY Feature, Score"""
)


def score_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency-by-frequency grid of customer counts and average spend."""
    return scoring.score_grid(rfm_scores(spark, data_dir))


SCORE_GRID_SQL = (
    SCORED_PURCHASES
    + """SELECT R_Score, F_Score, count(*) AS Customers,
       CAST(round_even(sum(CAST(Monetary AS DECIMAL(24,6))) / count(*), 2) AS DOUBLE) AS AvgMonetary
FROM scores GROUP BY R_Score, F_Score"""
)


def write_scored_table(scored: DataFrame, path: str) -> DataFrame:
    """Write a scored customer table as CSV and read it back with its own schema."""
    write_csv(scored, path, money_columns=["Monetary"])
    return read_csv(scored.sparkSession, path, scored.schema)


def csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scored customer table written to CSV and read back unchanged."""
    scored = rfm_scores(spark, data_dir)
    return write_scored_table(scored, output_path(spark, "rfm_scores_csv"))


CSV_ROUNDTRIP_SQL = RFM_SCORES_SQL


def scoring_job(raw: DataFrame, as_of, output_dir: str) -> DataFrame:
    """Raw purchases in, scored customer table out (written as Parquet, replacing it).

    Runs the intake, checks the features and the analysis date, and refuses to write a
    scored table when the checks fail or fewer than two customers remain.
    """
    clean = intake.ingest(raw, f"{output_dir}/intake")
    totals_df = features.customer_totals(clean).persist()
    feats = features.rfm_features(totals_df, as_of).persist()
    checks = features.enforce_feature_checks(features.feature_checks(feats, totals_df, as_of))
    if checks["Customers"] < 2:
        raise scoring.TooFewCustomersError(f"Quartile scores need at least two customers, got {checks['Customers']}.")
    scored = scoring.rfm_scores(feats, n_rows=checks["Customers"]).select(*SCORE_OUTPUT)
    path = f"{output_dir}/rfm_scores"
    scored.write.mode("overwrite").parquet(path)
    return raw.sparkSession.read.parquet(path)


def rfm_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole scoring job on the purchase feed as of 2026-01-01."""
    return scoring_job(intake.read_purchases(spark, data_dir), AS_OF, output_path(spark, "rfm_scoring_job"))


RFM_SCORING_JOB_SQL = RFM_SCORES_SQL



# --- approximate variants for very large customer bases --------------------------------


def approx_distinct_customers(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct customers in the clean purchases (HyperLogLog++)."""
    clean = purchases_clean(spark, data_dir)
    return clean.agg(F.approx_count_distinct("CustomerID", rsd).cast("double").alias("EstimatedCustomers"))


def approx_feature_quartiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate 0.25 / 0.5 / 0.75 quantiles of each feature (rank error about n / accuracy)."""
    feats = rfm_features(spark, data_dir)
    entries = [F.struct(F.lit(f).alias("Feature"), F.col(f).cast("double").alias("v")) for f in features.FEATURES]
    long_df = feats.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
    q = F.percentile_approx("v", [0.25, 0.5, 0.75], accuracy)
    return long_df.groupBy("Feature").agg(q.alias("q")).select(
        "Feature", F.col("q")[0].alias("Q1"), F.col("q")[1].alias("Q2"), F.col("q")[2].alias("Q3")
    )


def approx_quartile_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartile scores from bucket-level ranks: exact except within 1% of n of a bin edge."""
    feats = feature_table(purchases_clean(spark, data_dir), AS_OF)
    scored = scoring.approx_rfm_scores(feats, max_rank_error=0.01)
    return scored.select("CustomerID", "R_Score", "F_Score", "M_Score", "RFM_Score")
