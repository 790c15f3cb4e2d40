"""Jobs over stored run settings and logged sweeps: snapshots, migration, trends, checks.

Snapshots score the customers as of every stored analysis date using only purchases placed
before it. Rather than joining every purchase to every date, purchases are first
pre-aggregated per (customer, interval between consecutive dates); running totals then fill the
snapshots up to the customer's next interval. That makes one row at most per customer and date,
and a customer with a large share of all rows still costs one partial
row per task and interval. Ranks and quartiles are computed within each snapshot by the
grouped exact ranking.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from segmint.operators import cleaning, elbow, features, kmeans, reports, scaling, scoring
from segmint.operators.kmeans import SweepSettings
from segmint.plans import intake
from segmint.plans import scoring as scoring_jobs
from segmint.plans import segmentation
from segmint.plans.sql_fragments import CLEAN, TYPED, ranks, scores, totals, with_ctes
from segmint.plans.sql_fragments import features as features_cte
from segmint.sources.tables import read_table

_SNAP = "_snapshot"


def read_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "analysis_runs")


def _as_of_literal(value: dt.datetime) -> F.Column:
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def snapshot_dates(runs: DataFrame) -> list[dt.datetime]:
    """The distinct analysis dates of a run-settings table, ascending (a table of
    settings that people keep, one row a run)."""
    return sorted(r["as_of"] for r in runs.select("as_of").distinct().collect())


def snapshot_features(clean: DataFrame, dates: list[dt.datetime], visible_from: F.Column | None = None) -> DataFrame:
    """RFM features per (snapshot index, customer) from purchases before each date.

    ``visible_from`` is the time from which a row counts towards a snapshot (default: its
    order time); Recency always uses the order time.
    """
    if not dates:
        raise ValueError("No analysis dates to take snapshots at.")
    visible_from = visible_from if visible_from is not None else F.col("OrderDate")
    interval = None
    for i, d in enumerate(dates):
        cond = visible_from < _as_of_literal(d)
        interval = F.when(cond, F.lit(i)) if interval is None else interval.when(cond, F.lit(i))
    # Filter on one comparison with the last date rather than on the interval: a filter is
    # pushed below the projection that parses the order time, and a CASE over every date
    # would repeat the parser once per date there.
    partial = (
        clean.where(visible_from < _as_of_literal(dates[-1]))
        .withColumn("_interval", interval)
        .groupBy("CustomerID", "_interval")
        .agg(
            F.max("OrderDate").alias("_last"),
            F.count(F.lit(1)).alias("_n"),
            features.money_sum(F.col("TransactionAmount")).alias("_exact"),
            F.sum("TransactionAmount").alias("_rough"),
        )
    )
    # Running totals per customer hold from their interval until the customer's next one, so
    # the rows never outnumber customers x dates.
    order = Window.partitionBy("CustomerID").orderBy("_interval")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = partial.select(
        "CustomerID",
        "_interval",
        F.lead("_interval", 1, len(dates)).over(order).alias("_next"),
        F.max("_last").over(so_far).alias("LastOrderDate"),
        F.sum("_n").over(so_far).alias("Frequency"),
        features.merged_money(F.col("_exact"), F.col("_rough"), so_far).alias("Monetary"),
    )
    totals = running.withColumn(_SNAP, F.explode(F.sequence(F.col("_interval"), F.col("_next") - 1)))
    as_of = F.get(F.array(*map(_as_of_literal, dates)), F.col(_SNAP))
    return totals.select(
        _SNAP,
        "CustomerID",
        features.floor_days_between(F.col("LastOrderDate"), as_of).alias("Recency"),
        "Frequency",
        "Monetary",
    )


def run_index(runs: DataFrame, dates: list[dt.datetime]) -> DataFrame:
    """``run_id`` and its snapshot index (and settings); a handful of rows, broadcast."""
    snap = None
    for i, d in enumerate(dates):
        cond = F.col("as_of") == _as_of_literal(d)
        snap = F.when(cond, F.lit(i)) if snap is None else snap.when(cond, F.lit(i))
    return runs.withColumn(_SNAP, snap)


def snapshot_scores(clean: DataFrame, runs: DataFrame, visible_from: F.Column | None = None) -> DataFrame:
    """Scores per (run, customer); runs sharing an analysis date share one computation."""
    dates = snapshot_dates(runs)
    feats = snapshot_features(clean, dates, visible_from).persist()
    scored = scoring.rfm_scores(feats, group_cols=[_SNAP])
    index = run_index(runs, dates).select("run_id", _SNAP)
    return scored.join(F.broadcast(index), _SNAP).select("run_id", *scoring_jobs.SCORE_OUTPUT)


def rfm_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer scores as of every stored analysis date, from purchases before it."""
    clean = scoring_jobs.purchases_clean(spark, data_dir)
    return snapshot_scores(clean, read_runs(spark, data_dir))


RFM_SNAPSHOTS_SQL = with_ctes(
    TYPED,
    CLEAN,
    """totals AS (
  SELECT r.run_id, c.CustomerID, max(c.OrderDate) AS LastOrderDate, count(*) AS Frequency,
         CAST(round_even(sum(CAST(c.TransactionAmount AS DECIMAL(24,6))), 2) AS DOUBLE) AS Monetary,
         any_value(r.as_of) AS as_of
  FROM clean c JOIN analysis_runs r ON c.OrderDate < r.as_of
  GROUP BY r.run_id, c.CustomerID
)""",
    """features AS (
  SELECT run_id, CustomerID,
         CAST(floor((epoch_us(as_of) - epoch_us(LastOrderDate)) / 86400000000.0) AS BIGINT) AS Recency,
         Frequency, Monetary
  FROM totals
)""",
    """ranks AS (
  SELECT run_id, CustomerID, Recency, Frequency, Monetary,
         row_number() OVER (PARTITION BY run_id ORDER BY Recency, CustomerID) AS RecencyRank,
         row_number() OVER (PARTITION BY run_id ORDER BY Frequency, CustomerID) AS FrequencyRank,
         row_number() OVER (PARTITION BY run_id ORDER BY Monetary, CustomerID) AS MonetaryRank,
         count(*) OVER (PARTITION BY run_id) AS n
  FROM features
)""",
    """scores AS (
  SELECT run_id, CustomerID, Recency, Frequency, Monetary,
         CAST(5 - greatest(1, (4 * (RecencyRank - 1) + n - 2) // (n - 1)) AS INTEGER) AS R_Score,
         CAST(greatest(1, (4 * (FrequencyRank - 1) + n - 2) // (n - 1)) AS INTEGER) AS F_Score,
         CAST(greatest(1, (4 * (MonetaryRank - 1) + n - 2) // (n - 1)) AS INTEGER) AS M_Score
  FROM ranks WHERE n >= 2
)""",
) + "SELECT run_id, CustomerID, Recency, Frequency, Monetary, R_Score, F_Score, M_Score, CAST(R_Score + F_Score + M_Score AS INTEGER) AS RFM_Score FROM scores"


SCORE_COLUMNS = ["R_Score", "F_Score", "M_Score", "RFM_Score"]


def landing_impact(clean: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run: how the snapshot changes when only purchases already landed by its date count.

    The usual snapshot takes every purchase ordered before the analysis date; the as-landed
    one also needs ``ingested_at`` before that date (a row with no landing time counts by its
    order time). Both are scored on their own, then joined per (run, customer), a key with at
    most one row per side. Counts: customers of each snapshot, customers missing from the
    as-landed one, and customers present in both whose total score or any of the three
    scores differs.
    """
    full = snapshot_scores(clean, runs).select(
        "run_id", "CustomerID", *[F.col(c).alias(f"_full_{c}") for c in SCORE_COLUMNS]
    )
    landed = snapshot_scores(clean, runs, F.greatest(F.col("OrderDate"), F.col("ingested_at"))).select(
        "run_id", "CustomerID", F.lit(True).alias("_landed"), *[F.col(c).alias(f"_landed_{c}") for c in SCORE_COLUMNS]
    )
    pairs = full.withColumn("_full", F.lit(True)).join(landed, ["run_id", "CustomerID"], "full")
    both = F.col("_full").isNotNull() & F.col("_landed").isNotNull()
    differs = {c: F.col(f"_full_{c}") != F.col(f"_landed_{c}") for c in SCORE_COLUMNS}
    counts = pairs.groupBy("run_id").agg(
        F.count("_full").alias("Customers"),
        F.count("_landed").alias("CustomersAsLanded"),
        F.count_if(F.col("_full").isNotNull() & F.col("_landed").isNull()).alias("MissingCustomers"),
        F.count_if(both & differs["RFM_Score"]).alias("ChangedRFMScore"),
        F.count_if(both & (differs["R_Score"] | differs["F_Score"] | differs["M_Score"])).alias("ChangedAnyScore"),
    )
    names = ["Customers", "CustomersAsLanded", "MissingCustomers", "ChangedRFMScore", "ChangedAnyScore"]
    return runs.select("run_id", "as_of").join(counts, "run_id", "left").select(
        "run_id", "as_of", *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in names]
    )


def late_arrival_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores that a snapshot taken on each stored analysis date would have got wrong."""
    return landing_impact(scoring_jobs.purchases_clean(spark, data_dir), read_runs(spark, data_dir))


LATE_ARRIVAL_IMPACT_SQL = with_ctes(
    TYPED,
    CLEAN,
    # Each run twice: v = 0 counts purchases by order time, v = 1 as landed.
    """totals AS (
  SELECT r.run_id, r.v, c.CustomerID, max(c.OrderDate) AS LastOrderDate, count(*) AS Frequency,
         CAST(round_even(sum(CAST(c.TransactionAmount AS DECIMAL(24,6))), 2) AS DOUBLE) AS Monetary,
         any_value(r.as_of) AS as_of
  FROM clean c JOIN (SELECT run_id, as_of, v FROM analysis_runs, (VALUES (0), (1)) t(v)) r
    ON c.OrderDate < r.as_of AND (r.v = 0 OR greatest(c.OrderDate, c.ingested_at) < r.as_of)
  GROUP BY r.run_id, r.v, c.CustomerID
)""",
    """features AS (
  SELECT run_id, v, CustomerID,
         CAST(floor((epoch_us(as_of) - epoch_us(LastOrderDate)) / 86400000000.0) AS BIGINT) AS Recency,
         Frequency, Monetary
  FROM totals
)""",
    ranks("run_id, v"),
    scores("run_id, v"),
    """pairs AS (
  SELECT coalesce(f.run_id, l.run_id) AS run_id, f.CustomerID AS full_id, l.CustomerID AS landed_id,
         f.RFM_Score <> l.RFM_Score AS total_differs,
         f.R_Score <> l.R_Score OR f.F_Score <> l.F_Score OR f.M_Score <> l.M_Score AS any_differs
  FROM (SELECT * FROM scores WHERE v = 0) f
  FULL OUTER JOIN (SELECT * FROM scores WHERE v = 1) l ON f.run_id = l.run_id AND f.CustomerID = l.CustomerID
)""",
) + """SELECT r.run_id, r.as_of, count(p.full_id) AS Customers, count(p.landed_id) AS CustomersAsLanded,
       count(*) FILTER (WHERE p.full_id IS NOT NULL AND p.landed_id IS NULL) AS MissingCustomers,
       count(*) FILTER (WHERE p.full_id IS NOT NULL AND p.landed_id IS NOT NULL AND p.total_differs) AS ChangedRFMScore,
       count(*) FILTER (WHERE p.full_id IS NOT NULL AND p.landed_id IS NOT NULL AND p.any_differs) AS ChangedAnyScore
FROM analysis_runs r LEFT JOIN pairs p ON p.run_id = r.run_id
GROUP BY r.run_id, r.as_of"""


def consecutive_runs(runs: DataFrame, prefix: str = "monthly-") -> DataFrame:
    """``run_id, prev_run``: each run whose label starts with ``prefix`` and the one before it."""
    monthly = runs.where(F.col("label").startswith(prefix)).select("run_id", "as_of")
    order = Window.orderBy("as_of", "run_id")
    # The settings table has a few rows, so this unpartitioned window is tiny.
    pairs = monthly.withColumn("prev_run", F.lag("run_id").over(order)).where(F.col("prev_run").isNotNull())
    return pairs.select("run_id", "prev_run")


def migration(snapshots: DataFrame, runs: DataFrame, prefix: str = "monthly-") -> DataFrame:
    """Counts of (previous total score -> current total score) per monthly run."""
    pairs = consecutive_runs(runs, prefix)
    current = snapshots.join(F.broadcast(pairs), "run_id").select(
        "run_id", "prev_run", "CustomerID", F.col("RFM_Score").alias("ToScore")
    )
    previous = snapshots.select(
        F.col("run_id").alias("prev_run"), "CustomerID", F.col("RFM_Score").alias("FromScore")
    )
    moved = current.join(previous, ["prev_run", "CustomerID"], "left")
    return moved.groupBy("run_id", "FromScore", "ToScore").agg(F.count(F.lit(1)).alias("Customers"))


def score_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """How customers' total scores moved between consecutive monthly snapshots."""
    runs = read_runs(spark, data_dir)
    snaps = rfm_snapshots(spark, data_dir).persist()
    return migration(snaps, runs)


SCORE_MIGRATION_SQL = (
    RFM_SNAPSHOTS_SQL.replace(
        "SELECT run_id, CustomerID, Recency, Frequency, Monetary, R_Score, F_Score, M_Score, CAST(R_Score + F_Score + M_Score AS INTEGER) AS RFM_Score FROM scores",
        """, snaps AS (SELECT run_id, CustomerID, CAST(R_Score + F_Score + M_Score AS INTEGER) AS RFM_Score FROM scores),
pairs AS (
  SELECT run_id, lag(run_id) OVER (ORDER BY as_of, run_id) AS prev_run
  FROM analysis_runs WHERE starts_with(label, 'monthly-')
)
SELECT s.run_id, p2.RFM_Score AS FromScore, s.RFM_Score AS ToScore, count(*) AS Customers
FROM snaps s JOIN pairs p ON s.run_id = p.run_id AND p.prev_run IS NOT NULL
LEFT JOIN snaps p2 ON p2.run_id = p.prev_run AND p2.CustomerID = s.CustomerID
GROUP BY s.run_id, p2.RFM_Score, s.RFM_Score""",
    )
)


def _run_settings(runs: DataFrame) -> dict[int, tuple[SweepSettings, int]]:
    return {
        int(r["run_id"]): SweepSettings(min_k=int(r["min_k"]), max_k=int(r["max_k"]), n_init=int(r["restarts"]), seed=int(r["seed"]))
        for r in runs.collect()
    }


def apply_segmentation(fit: segmentation.Segmentation, scored: DataFrame) -> DataFrame:
    """Score new customers with a fitted segmentation: its scaler, centres and labels."""
    scaled = scaling.apply_scaling(scored, fit.stats)
    # The fitted centres: k rows, already numbered in centre order.
    rows = fit.centres.orderBy("Cluster").collect()
    centres = {0: np.array([[r[c] for c in segmentation.SCALED] for r in rows], np.float64)}
    points = kmeans.PointSet(frame=scaled, coords=segmentation.SCALED, group_cols=[], groups=[()], sizes=[0])
    table = kmeans.centre_table(scored.sparkSession, points, centres)
    assigned = kmeans.assign_nearest(scaled, points, table)
    lookup = fit.labels.select("Cluster", F.col("SegmentLabel").alias("Segment"))
    return assigned.join(F.broadcast(lookup), "Cluster", "left").select(
        "CustomerID", *segmentation.SCALED, "Cluster", "Segment"
    )


def segment_new_customers_between(clean: DataFrame, runs: DataFrame, fit_run: int, apply_run: int) -> DataFrame:
    """Fit on the ``fit_run`` snapshot, apply to the ``apply_run`` snapshot, no refit."""
    settings = _run_settings(runs)
    snaps = snapshot_scores(clean, runs.where(F.col("run_id").isin(fit_run, apply_run))).persist()
    fit_scores = snaps.where(F.col("run_id") == fit_run).drop("run_id").persist()
    new_scores = snaps.where(F.col("run_id") == apply_run).drop("run_id")
    s = settings[fit_run]
    fit = segmentation.segment_customers(fit_scores, s)
    return apply_segmentation(fit, new_scores)


def segment_new_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers as of 2026-01-01 placed in the segments fitted as of 2025-07-01."""
    clean = scoring_jobs.purchases_clean(spark, data_dir)
    return segment_new_customers_between(clean, read_runs(spark, data_dir), fit_run=13, apply_run=19)


def run_segmentations(clean: DataFrame, runs: DataFrame) -> segmentation.Segmentation:
    """Segment every run's snapshot with its own settings, all runs fitted together."""
    settings = _run_settings(runs)
    snaps = snapshot_scores(clean, runs).persist()
    per_group = {(rid,): s for rid, s in settings.items()}
    return segmentation.segment_customers(snaps, SweepSettings(), group_cols=["run_id"], per_group=per_group)


def segments_per_run(clean: DataFrame, runs: DataFrame) -> DataFrame:
    """One row per (run_id, customer) with the segmentation columns of that run."""
    return run_segmentations(clean, runs).segmented


def centre_drift(seg: segmentation.Segmentation, runs: DataFrame) -> DataFrame:
    """Every run's chosen clusters: label, size, centre in the run's z-scores and mean features.

    The z-score centres place the clusters within their own snapshot; the unscaled means
    (days, purchases, spend) are comparable across analysis dates. All inputs have one row
    per (run, cluster), so the joins are between small tables.
    """
    profile = seg.labels.select(
        "run_id", "Cluster", F.col("SegmentLabel").alias("Segment"), "QualityScore",
        F.col("Recency").alias("MeanRecency"), F.col("Frequency").alias("MeanFrequency"), F.col("Monetary").alias("MeanMonetary"),
    )
    return (
        runs.select("run_id", "label", "as_of")
        .join(seg.centres, "run_id")
        .join(profile, ["run_id", "Cluster"])
        .select(
            "run_id", "label", "as_of", "Cluster", "Segment", "Customers", *segmentation.SCALED,
            "MeanRecency", "MeanFrequency", "MeanMonetary", "QualityScore",
        )
        .orderBy("as_of", "run_id", "Cluster")
    )


def cluster_centres_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the chosen clusters move over the stored analysis dates, each run with its settings."""
    runs = read_runs(spark, data_dir)
    return centre_drift(run_segmentations(scoring_jobs.purchases_clean(spark, data_dir), runs), runs)


def size_trend(clean: DataFrame, runs: DataFrame, playbook: DataFrame) -> DataFrame:
    """Segment every run's snapshot with its own settings; customers per segment and run."""
    counts = segments_per_run(clean, runs).groupBy("run_id", "Segment").agg(F.count(F.lit(1)).alias("CustomerCount"))
    grid = runs.select("run_id", "label", "as_of").crossJoin(
        F.broadcast(playbook.select(F.col("segment").alias("Segment"), "display_order"))
    )
    return (
        grid.join(counts, ["run_id", "Segment"], "left")
        .select("run_id", "label", "as_of", "Segment", "display_order", F.coalesce("CustomerCount", F.lit(0)).cast("long").alias("CustomerCount"))
        .orderBy("as_of", "run_id", "display_order")
    )


def segment_transitions(segmented_runs: DataFrame, runs: DataFrame, prefix: str = "monthly-") -> DataFrame:
    """How customers moved between segments from each monthly run to the next.

    One row per (run_id, FromSegment, ToSegment) with at least one customer: ToSegment is the
    customer's segment in the run, FromSegment in the previous monthly run (null for customers
    new in the run). ShareOfFrom is the part of the FromSegment customers that went to
    ToSegment, so the rows of one FromSegment add up to one; Stayed marks the diagonal. Both
    sides are joined on (run, customer), so no key holds more than one row per side.
    """
    pairs = consecutive_runs(runs, prefix)
    current = segmented_runs.join(F.broadcast(pairs), "run_id").select(
        "run_id", "prev_run", "CustomerID", F.col("Segment").alias("ToSegment")
    )
    previous = segmented_runs.select(F.col("run_id").alias("prev_run"), "CustomerID", F.col("Segment").alias("FromSegment"))
    moved = current.join(previous, ["prev_run", "CustomerID"], "left")
    counts = moved.groupBy("run_id", "prev_run", "FromSegment", "ToSegment").agg(F.count(F.lit(1)).alias("Customers"))
    # At most (segments + 1) x segments rows per run in each window partition.
    from_side = Window.partitionBy("run_id", "FromSegment")
    return counts.select(
        "run_id",
        "prev_run",
        "FromSegment",
        "ToSegment",
        "Customers",
        (F.col("Customers") / F.sum("Customers").over(from_side)).alias("ShareOfFrom"),
        F.coalesce(F.col("FromSegment") == F.col("ToSegment"), F.lit(False)).alias("Stayed"),
    )


def segment_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment moves between consecutive monthly analysis dates, each run segmented on its own."""
    runs = read_runs(spark, data_dir)
    clean = scoring_jobs.purchases_clean(spark, data_dir)
    return segment_transitions(segments_per_run(clean, runs).persist(), runs)


def move_value(clean: DataFrame, segmented_runs: DataFrame, runs: DataFrame, prefix: str = "monthly-") -> DataFrame:
    """Per monthly run and segment move: the customers who made it, and what they spent from the
    previous monthly analysis date up to the run's own.

    Purchases are first summed per customer and stretch between dates, so each customer adds at
    most one row to a run. Customers new in a run come from the null segment.
    """
    monthly = runs.where(F.col("label").startswith(prefix)).select("run_id", "as_of")
    # The settings table has a few rows, so joining it with itself is cheap.
    earlier = monthly.select(F.col("run_id").alias("prev_run"), F.col("as_of").alias("since"))
    pairs = monthly.join(earlier, F.col("since") < F.col("as_of")).groupBy("run_id", "as_of")
    pairs = pairs.agg(F.max(F.struct("since", "prev_run"))["prev_run"].alias("prev_run"))

    # Plain comparisons, not a function over an array of dates: Spark would move the parser of the
    # order time into that function and parse every purchase once per date.
    until = F.coalesce(*[F.when(F.col("OrderDate") < d, d) for d in map(_as_of_literal, snapshot_dates(monthly))], F.lit(None))
    spent = clean.groupBy("CustomerID", until.alias("as_of")).agg(
        features.money_sum(F.col("TransactionAmount")).alias("_exact"), F.sum("TransactionAmount").alias("_rough")
    )
    current = segmented_runs.join(pairs, "run_id").select("run_id", "as_of", "prev_run", "CustomerID", F.col("Segment").alias("ToSegment"))
    previous = segmented_runs.select(F.col("run_id").alias("prev_run"), "CustomerID", F.col("Segment").alias("FromSegment"))
    moved = current.join(previous, ["prev_run", "CustomerID"], "left").join(spent, ["CustomerID", "as_of"], "left")
    exact = F.when(F.col("_rough").isNull(), F.lit(0).cast(features.MONEY_DECIMAL)).otherwise(F.col("_exact"))
    return moved.groupBy("run_id", "FromSegment", "ToSegment").agg(
        F.count(F.lit(1)).alias("Customers"),
        features.merged_money(exact, F.coalesce("_rough", F.lit(0.0))).alias("Spend"),
    )


def segment_move_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """What customers spent while they moved from one segment to another between monthly runs."""
    runs = read_runs(spark, data_dir)
    clean = scoring_jobs.purchases_clean(spark, data_dir)
    return move_value(clean, segments_per_run(clean, runs).persist(), runs)


def segment_size_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per segment for every stored analysis date, each run with its own settings."""
    clean = scoring_jobs.purchases_clean(spark, data_dir)
    playbook = read_table(spark, data_dir, "segment_playbook")
    return size_trend(clean, read_runs(spark, data_dir), playbook)


# --- logged sweeps ----------------------------------------------------------------------


def sweep_inertia_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best logged inertia per sweep and cluster count."""
    return elbow.best_restarts(read_table(spark, data_dir, "restart_log"))


SWEEP_INERTIA_CURVES_SQL = """SELECT sweep_id, k, min(inertia) AS Inertia, count(DISTINCT restart) AS Restarts
FROM restart_log WHERE inertia IS NOT NULL AND NOT isnan(inertia)
GROUP BY sweep_id, k"""


def restart_inertia_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the restarts of each logged sweep and cluster count lie apart."""
    return elbow.restart_spread(read_table(spark, data_dir, "restart_log"))


RESTART_INERTIA_SPREAD_SQL = """WITH restarts AS (
  SELECT sweep_id, k, restart, min(inertia) AS inertia FROM restart_log
  WHERE inertia IS NOT NULL AND NOT isnan(inertia) GROUP BY ALL
),
close AS (SELECT *, inertia <= 1.01::DOUBLE * min(inertia) OVER (PARTITION BY sweep_id, k) AS near FROM restarts)
SELECT sweep_id, k, count(*) AS Restarts, min(inertia) AS MinInertia, median(inertia) AS MedianInertia,
       max(inertia) AS MaxInertia, count(*) FILTER (near) / count(*) AS ShareNearBest
FROM close GROUP BY sweep_id, k"""


def elbow_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """The elbow-chosen cluster count of every logged sweep."""
    curves = elbow.best_restarts(read_table(spark, data_dir, "restart_log"))
    return elbow.elbow(curves, ["sweep_id"], k_col="k", inertia_col="Inertia")


ELBOW_K_SQL = (
    "WITH curve AS ("
    + SWEEP_INERTIA_CURVES_SQL
    + """),
ends AS (
  SELECT sweep_id, k, Inertia,
         min(k) OVER w AS k0, max(k) OVER w AS k1,
         arg_min(Inertia, k) OVER w AS i0, arg_max(Inertia, k) OVER w AS i1,
         count(*) OVER w AS Candidates
  FROM curve WINDOW w AS (PARTITION BY sweep_id)
),
scored AS (
  SELECT sweep_id, k, Candidates,
         abs((k1 - k0) * (Inertia - i0) - (i1 - i0) * (k - k0)) / sqrt((k1 - k0) * (k1 - k0) + (i1 - i0) * (i1 - i0)) AS d
  FROM ends WHERE Candidates >= 2
)
SELECT sweep_id, CAST(k AS INTEGER) AS ChosenK, d AS Distance, CAST(Candidates AS INTEGER) AS Candidates
FROM (SELECT *, row_number() OVER (PARTITION BY sweep_id ORDER BY d DESC, k) AS rn FROM scored)
WHERE rn = 1"""
)


# --- settings checks ----------------------------------------------------------------------


def preflight(raw: DataFrame, runs: DataFrame) -> DataFrame:
    """Check each stored run's settings against the purchase data: one row per run."""
    typed = intake.typed_purchases(raw)
    clean = cleaning.clean_transactions(typed)
    facts = typed.agg(F.count(F.lit(1)).alias("_rows"))
    clean_facts = clean.agg(
        F.count(F.lit(1)).alias("_clean"),
        F.max("OrderDate").alias("_newest"),
        F.count_distinct("CustomerID").alias("_n"),
    )
    both = facts.crossJoin(clean_facts)
    checked = runs.crossJoin(F.broadcast(both))
    top = F.least(F.col("max_k"), F.col("_n") - 1)
    candidates = F.greatest(F.lit(0), top - F.col("min_k") + 1).cast("int")
    valid = (F.col("min_k") >= 2) & (F.col("max_k") > F.col("min_k"))
    after = F.coalesce(F.col("as_of") > F.col("_newest"), F.lit(False))
    return checked.select(
        "run_id",
        (F.col("_rows") == 0).alias("InputEmpty"),
        (F.col("_clean") == 0).alias("NothingLeft"),
        after.alias("AsOfAfterData"),
        valid.alias("KRangeValid"),
        candidates.alias("Candidates"),
        ((F.col("_rows") > 0) & (F.col("_clean") > 0) & after & valid & (candidates >= 2)).alias("Ok"),
    )


def preflight_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored run setting checked against the purchase data before heavy work."""
    return preflight(intake.read_purchases(spark, data_dir), read_runs(spark, data_dir))


PREFLIGHT_CHECKS_SQL = (
    with_ctes(TYPED, CLEAN)
    + """, facts AS (
  SELECT (SELECT count(*) FROM purchases) AS rows_in, count(*) AS clean_rows,
         max(OrderDate) AS newest, count(DISTINCT CustomerID) AS n
  FROM clean
)
SELECT run_id,
       rows_in = 0 AS InputEmpty,
       clean_rows = 0 AS NothingLeft,
       coalesce(as_of > newest, false) AS AsOfAfterData,
       min_k >= 2 AND max_k > min_k AS KRangeValid,
       CAST(greatest(0, least(max_k, n - 1) - min_k + 1) AS INTEGER) AS Candidates,
       rows_in > 0 AND clean_rows > 0 AND coalesce(as_of > newest, false) AND min_k >= 2 AND max_k > min_k
         AND greatest(0, least(max_k, n - 1) - min_k + 1) >= 2 AS Ok
FROM analysis_runs CROSS JOIN facts"""
)


def storefront_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers scored within each storefront, against that storefront's customers only."""
    clean = scoring_jobs.purchases_clean(spark, data_dir).where(F.col("storefront").isNotNull())
    return scoring_jobs.score_clean(clean, scoring_jobs.AS_OF, ["storefront"])


STOREFRONT_RFM_SCORES_SQL = with_ctes(
    TYPED,
    CLEAN.replace("TransactionAmount > 0", "TransactionAmount > 0 AND storefront IS NOT NULL"),
    totals(group="storefront"),
    features_cte(group="storefront"),
    ranks(group="storefront"),
    scores(group="storefront"),
) + "SELECT * FROM scores"


def storefront_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full segmentation run separately inside each storefront."""
    scored = storefront_rfm_scores(spark, data_dir).persist()
    seg = segmentation.segment_customers(scored, SweepSettings(), group_cols=["storefront"])
    return seg.segmented


def storefront_channel_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the segments of each storefront's own segmentation buy across sales channels."""
    clean = scoring_jobs.purchases_clean(spark, data_dir).where(F.col("storefront").isNotNull())
    per_channel = reports.channel_totals(clean, group_cols=["storefront"]).persist()
    feats = features.rfm_features(reports.totals_over_channels(per_channel, ["storefront"]), scoring_jobs.AS_OF, ["storefront"])
    scored = scoring.rfm_scores(feats, group_cols=["storefront"]).select("storefront", *scoring_jobs.SCORE_OUTPUT).persist()
    seg = segmentation.segment_customers(scored, SweepSettings(), group_cols=["storefront"])
    return reports.channel_mix(per_channel, seg.segmented, ["storefront"]).withColumnRenamed("Channel", "channel")
