"""Segmentation: z-scores, the k-means sweep, the elbow choice, labels and reports.

``segment_customers`` is the engine behind every segmentation job. It works on one scored
customer table, optionally split into groups (storefronts, analysis dates); all groups,
candidate cluster counts and restarts are fitted together by :mod:`segmint.operators.kmeans`.
The per-customer work (scaling, assignment, label lookup) is JVM-side on the executors; only
statistics of a few rows per group and the centroids pass through the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from segmint.operators import cleaning, elbow, features, kmeans, labeling, pca, reports, reproducible, scaling, scoring, silhouette, stability
from segmint.operators.kmeans import SweepSettings
from segmint.plans import intake
from segmint.plans import scoring as scoring_jobs
from segmint.plans.sql_fragments import SCORED_PURCHASES
from segmint.sources.paths import materialize, output_path
from segmint.sources.tables import (
    PURCHASE_FEED_MAPPING,
    check_required_columns,
    read_table,
    scan_transactions,
)

SCALED = list(scaling.SCALED)
SEGMENTED_COLUMNS = [
    "CustomerID",
    "Recency",
    "Frequency",
    "Monetary",
    "R_Score",
    "F_Score",
    "M_Score",
    "RFM_Score",
    "Cluster",
    "RecencyScaled",
    "FrequencyScaled",
    "MonetaryScaled",
    "Segment",
    "ClusterQualityScore",
]


class NotEnoughCandidatesError(ValueError):
    """Fewer than two candidate cluster counts for the number of customers."""


@dataclass
class Segmentation:
    segmented: DataFrame
    scaled: DataFrame
    curve: DataFrame
    chosen: DataFrame
    centres: DataFrame
    labels: DataFrame
    stats: DataFrame
    points: kmeans.PointSet
    models: list


def _group_schema(df: DataFrame, group_cols: Sequence[str]) -> list[T.StructField]:
    return [df.schema[c] for c in group_cols]


def _small_frame(spark: SparkSession, rows: list[tuple], fields: list[T.StructField]) -> DataFrame:
    return spark.createDataFrame(rows, T.StructType(fields))


def fit_clusters(
    scaled: DataFrame,
    settings: SweepSettings,
    group_cols: Sequence[str] = (),
    ks: Sequence[int] | None = None,
    per_group: dict[tuple, tuple[SweepSettings, int]] | None = None,
) -> tuple[kmeans.PointSet, list, dict]:
    """Fit the sweep on z-scores. ``ks`` fixes the candidate counts (e.g. a single k).

    ``per_group`` maps a group's values to its own settings and seed/restarts.
    """
    points = kmeans.prepare_points(scaled, "CustomerID", SCALED, group_cols)
    ks_by_group: dict[int, list[int]] = {}
    seeds: dict[int, tuple[int, int]] = {}
    for gi, (g, n) in enumerate(zip(points.groups, points.sizes)):
        s = per_group.get(g, settings) if per_group else settings
        if ks is not None:
            cands = [k for k in ks if k <= n]
        else:
            cands = s.candidates(n)
            if len(cands) < 2:
                if not group_cols:
                    raise NotEnoughCandidatesError(f"{n} customers allow {len(cands)} of the cluster counts {s.min_k} to {s.max_k}; choosing needs two.")
                cands = []
        ks_by_group[gi] = cands
        seeds[gi] = (s.seed, s.n_init)
    models = kmeans.fit_sweep(points, settings, ks_by_group, seeds)
    best = kmeans.best_models(models)
    # Inertias are compared, and centres used, only once no point changes cluster any more.
    kmeans.refine(points, list(best.values()))
    return points, models, best


def curve_frame(spark: SparkSession, scaled: DataFrame, points: kmeans.PointSet, best: dict) -> DataFrame:
    fields = _group_schema(scaled, points.group_cols) + [
        T.StructField("K", T.IntegerType(), False),
        T.StructField("Inertia", T.DoubleType(), False),
    ]
    rows = [(*points.groups[g], int(k), float(m.inertia)) for (g, k), m in sorted(best.items())]
    return _small_frame(spark, rows, fields)


def centres_for(points: kmeans.PointSet, best: dict, chosen_k: dict[int, int]) -> dict[int, np.ndarray]:
    return {g: kmeans.ordered_centres(best[(g, k)].centres) for g, k in chosen_k.items() if (g, k) in best}


def assign(scaled: DataFrame, points: kmeans.PointSet, centres: dict[int, np.ndarray]) -> tuple[DataFrame, DataFrame]:
    """Customers with their nearest centre, and the centre table with group columns."""
    spark = scaled.sparkSession
    table = kmeans.centre_table(spark, points, centres)
    assigned = kmeans.assign_nearest(scaled, points, table)
    fields = _group_schema(scaled, points.group_cols) + [T.StructField("_g", T.IntegerType(), False)]
    index = _small_frame(spark, [(*g, i) for i, g in enumerate(points.groups)], fields)
    centres_df = table.join(index, "_g").drop("_g")
    return assigned, centres_df


def segment_customers(
    scored: DataFrame,
    settings: SweepSettings = SweepSettings(),
    group_cols: Sequence[str] = (),
    per_group: dict[tuple, tuple[SweepSettings, int]] | None = None,
    stats: DataFrame | None = None,
) -> Segmentation:
    """Scale, sweep k, choose k by the elbow, fit, assign and label ``scored`` customers."""
    spark = scored.sparkSession
    group_cols = list(group_cols)
    stats = stats if stats is not None else scaling.feature_stats(scored, group_cols).persist()
    # Sweep, assignment, labels and reports all read the scaled customers: compute them once.
    scaled = materialize(scaling.apply_scaling(scored, stats, group_cols), "scaled-customers").persist()
    points, models, best = fit_clusters(scaled, settings, group_cols, per_group=per_group)
    chosen = elbow.elbow(curve_frame(spark, scaled, points, best), group_cols).persist()
    group_index = {g: i for i, g in enumerate(points.groups)}
    chosen_k = {group_index[tuple(r[c] for c in group_cols)]: int(r["ChosenK"]) for r in chosen.collect()}
    curve = curve_frame(spark, scaled, points, best).persist()
    centres = centres_for(points, best, chosen_k)
    assigned, centres_df = assign(scaled, points, centres)
    assigned = assigned.persist()
    labels = labeling.label_clusters(assigned, group_cols).persist()
    segmented = labeling.customer_segments(assigned, labels, group_cols)
    counts = assigned.groupBy(*group_cols, "Cluster").agg(F.count(F.lit(1)).alias("Customers"))
    centres_df = centres_df.join(counts, [*group_cols, "Cluster"], "left").select(
        *group_cols, "Cluster", *SCALED, F.coalesce("Customers", F.lit(0)).cast("long").alias("Customers")
    )
    return Segmentation(
        segmented=segmented.select(*group_cols, *SEGMENTED_COLUMNS),
        scaled=scaled,
        curve=curve,
        chosen=chosen.select(*group_cols, F.col("ChosenK").alias("K")),
        centres=centres_df,
        labels=labels,
        stats=stats,
        points=points,
        models=models,
    )


# --- jobs on the purchase feed ------------------------------------------------------------


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring_jobs.rfm_features(spark, data_dir).persist()


def scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer's z-scores of Recency, Frequency and Monetary."""
    scored = _features(spark, data_dir)
    return scaling.scale_features(scored).select("CustomerID", *SCALED)


def scaler_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population standard deviation of each feature."""
    return scaling.scaler_stats(_features(spark, data_dir))


def fixed_k_fit(feats: DataFrame, k: int = 4, settings: SweepSettings = SweepSettings()) -> tuple[DataFrame, DataFrame]:
    """Best of ``n_init`` restarts at one k: (centres with counts, assigned customers)."""
    scaled = materialize(scaling.scale_features(feats), "scaled-customers").persist()
    points, _, best = fit_clusters(scaled, settings, ks=[k])
    centres = centres_for(points, best, {0: k})
    assigned, centres_df = assign(scaled, points, centres)
    assigned = assigned.persist()
    counts = assigned.groupBy("Cluster").agg(F.count(F.lit(1)).alias("Customers"))
    centres_df = centres_df.join(counts, "Cluster", "left").select(
        "Cluster", *SCALED, F.coalesce("Customers", F.lit(0)).cast("long").alias("Customers")
    )
    return centres_df.orderBy("Cluster"), assigned


def kmeans_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centres of the best of 20 k-means++ restarts at k = 4, numbered in centre order."""
    centres, _ = fixed_k_fit(_features(spark, data_dir))
    return centres


def cluster_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's nearest fitted centre (k = 4), next to its z-scores."""
    _, assigned = fixed_k_fit(_features(spark, data_dir))
    return assigned.select("CustomerID", "Cluster", *SCALED)


def _sweep(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    scored = _features(spark, data_dir)
    scaled = materialize(scaling.scale_features(scored), "scaled-customers").persist()
    settings = SweepSettings()
    points, _, best = fit_clusters(scaled, settings)
    curve = curve_frame(spark, scaled, points, best)
    return curve, elbow.elbow(curve)


def inertia_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best within-cluster sum of squares for k = 4..8 (20 restarts each)."""
    curve, _ = _sweep(spark, data_dir)
    return curve


def chosen_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster count picked by the elbow of the inertia curve."""
    _, chosen = _sweep(spark, data_dir)
    return chosen.select(F.col("ChosenK").alias("K"))


def silhouette_by_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the best fit of each candidate cluster count separates the customers."""
    scaled = materialize(scaling.scale_features(_features(spark, data_dir)), "scaled-customers").persist()
    _, _, best = fit_clusters(scaled, SweepSettings())
    return silhouette.silhouettes(scaled, SCALED, {k: m.centres for (_, k), m in sorted(best.items())})


def agreement_with_draws(scaled: DataFrame, settings: SweepSettings, draws: int) -> DataFrame:
    """Per candidate K: mean and least agreement of its best fit with fits to customers drawn anew."""
    _, _, best = fit_clusters(scaled, settings)
    fitted = {k: m.centres for (_, k), m in best.items()}
    again = materialize(stability.drawn_customers(scaled.select("CustomerID", *SCALED), "CustomerID", draws, settings.seed), "drawn-customers")
    points, _, refitted = fit_clusters(again, settings, ["draw"])
    drawn = {(points.groups[g][0], k): m.centres for (g, k), m in refitted.items() if k in fitted}
    found: dict[int, list[float]] = {}
    for (_, k), shared in stability.shared_members(scaled, SCALED, fitted, drawn).items():
        found.setdefault(k, []).append(stability.adjusted_rand(shared))
    rows = [(k, sum(a) / len(a), min(a)) for k, a in sorted(found.items())]
    return scaled.sparkSession.createDataFrame(rows, "K int, MeanAgreement double, LowestAgreement double")


def cluster_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each candidate cluster count finds the same groups in 50 draws of the customers."""
    scaled = materialize(scaling.scale_features(_features(spark, data_dir)), "scaled-customers").persist()
    return agreement_with_draws(scaled, SweepSettings(), draws=50)


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's z-scores projected on the first two principal components."""
    scaled = scaling.scale_features(_features(spark, data_dir)).persist()
    return pca.pca_projection(scaled, SCALED)


def pca_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two principal axes of the z-scores and the variance share each explains."""
    scaled = scaling.scale_features(_features(spark, data_dir))
    return pca.pca_components(scaled, SCALED, ["Recency", "Frequency", "Monetary"])


def kmeans_reproducible(spark: SparkSession, data_dir: str) -> DataFrame:
    """The integer k-means (k = 5, 5 iterations) on the customers' z-scores."""
    scaled = scaling.scale_features(_features(spark, data_dir))
    return reproducible.reproducible_kmeans(reproducible.quantised(scaled, SCALED), 3)


_STATS_CTE = """stats AS (
  SELECT count(*) AS n,
         CAST(sum(CAST(Recency AS DECIMAL(38,0))) / count(*) AS DOUBLE) AS mr, stddev_pop(Recency) AS sr,
         CAST(sum(CAST(Frequency AS DECIMAL(38,0))) / count(*) AS DOUBLE) AS mf, stddev_pop(Frequency) AS sf,
         CAST(sum(CAST(Monetary AS DECIMAL(24,6))) / count(*) AS DOUBLE) AS mm, stddev_pop(Monetary) AS sm
  FROM scores
)"""

_SCALED_CTE = """scaled AS (
  SELECT CustomerID,
         CASE WHEN sr = 0 THEN 0.0 ELSE (Recency - mr) / sr END AS RecencyScaled,
         CASE WHEN sf = 0 THEN 0.0 ELSE (Frequency - mf) / sf END AS FrequencyScaled,
         CASE WHEN sm = 0 THEN 0.0 ELSE (Monetary - mm) / sm END AS MonetaryScaled
  FROM scores CROSS JOIN stats
)"""

SCALED_FEATURES_SQL = SCORED_PURCHASES + ", " + _STATS_CTE + ", " + _SCALED_CTE + " SELECT * FROM scaled"

SCALER_STATS_SQL = (
    SCORED_PURCHASES
    + ", "
    + _STATS_CTE
    + """ SELECT 'Recency' AS Feature, mr AS Mean, sr AS StdDev, n AS Customers FROM stats
UNION ALL SELECT 'Frequency', mf, sf, n FROM stats
UNION ALL SELECT 'Monetary', mm, sm, n FROM stats"""
)


def _reproducible_sql(k: int = 5, iterations: int = 5) -> str:
    def floor_div(s: str) -> str:
        return f"(({s}) - (((({s}) % count(*)) + count(*)) % count(*))) // count(*)"

    def dist(i: int) -> str:
        return " + ".join(f"(p.q{d} - c.c{d}) * (p.q{d} - c.c{d})" for d in range(3))

    parts = [
        """q AS (
  SELECT CustomerID,
         CAST(round_even(RecencyScaled * 1000000, 0) AS HUGEINT) AS q0,
         CAST(round_even(FrequencyScaled * 1000000, 0) AS HUGEINT) AS q1,
         CAST(round_even(MonetaryScaled * 1000000, 0) AS HUGEINT) AS q2,
         md5(CustomerID) AS h
  FROM scaled
)""",
        f"""c0 AS (
  SELECT j, q0 AS c0, q1 AS c1, q2 AS c2
  FROM (SELECT *, row_number() OVER (ORDER BY h) - 1 AS j FROM q) WHERE j < {k}
)""",
    ]
    for it in range(iterations + 1):
        parts.append(
            f"""a{it} AS (
  SELECT CustomerID, q0, q1, q2, j, d FROM (
    SELECT p.CustomerID, p.q0, p.q1, p.q2, c.j, {dist(it)} AS d,
           row_number() OVER (PARTITION BY p.CustomerID ORDER BY {dist(it)}, c.j) AS rn
    FROM q p CROSS JOIN c{it} c
  ) WHERE rn = 1
)"""
        )
        if it < iterations:
            parts.append(
                f"""c{it + 1} AS (
  SELECT c.j, coalesce(m.m0, c.c0) AS c0, coalesce(m.m1, c.c1) AS c1, coalesce(m.m2, c.c2) AS c2
  FROM c{it} c LEFT JOIN (
    SELECT j, {floor_div('sum(q0)')} AS m0, {floor_div('sum(q1)')} AS m1, {floor_div('sum(q2)')} AS m2
    FROM a{it} GROUP BY j
  ) m USING (j)
)"""
            )
    body = ",\n".join(parts)
    return (
        SCORED_PURCHASES
        + ", "
        + _STATS_CTE
        + ", "
        + _SCALED_CTE
        + ", "
        + body
        + f"\nSELECT CustomerID, CAST(j AS INTEGER) AS Cluster, CAST(d AS DECIMAL(38,0)) AS SquaredDistance FROM a{iterations}"
    )


KMEANS_REPRODUCIBLE_SQL = _reproducible_sql()


# --- the whole job ------------------------------------------------------------------------


def write_outputs(seg: Segmentation, playbook: DataFrame | None, output_dir: str, group_cols: Sequence[str] = ()) -> None:
    """Persist the sweep (curve, chosen k) and write the BI export, the summary and, given a
    playbook, the action report."""
    seg.curve.write.mode("overwrite").parquet(f"{output_dir}/inertia_curve")
    seg.chosen.write.mode("overwrite").parquet(f"{output_dir}/chosen_k")
    reports.bi_export(seg.segmented, f"{output_dir}/customer_segments_bi_ready")
    if not group_cols:
        reports.write_segment_summary(reports.segment_summary(seg.segmented), f"{output_dir}/segment_summary")
    if playbook is not None and not group_cols:
        reports.write_segment_summary(reports.strategy_report(seg.segmented, playbook), f"{output_dir}/strategy_report")


def run_segmentation(
    raw: DataFrame,
    as_of: dt.datetime,
    output_dir: str,
    settings: SweepSettings = SweepSettings(),
    playbook: DataFrame | None = None,
    mapping: dict[str, str] = PURCHASE_FEED_MAPPING,
    with_intake: bool = True,
) -> DataFrame:
    """Raw purchases to labelled segments, writing every output under ``output_dir``.

    Settings and required columns are checked before any Spark job runs. With
    ``with_intake`` the feed goes through the full intake (quality counts and the sorted clean
    export); otherwise it is typed and cleaned in place (for already typed sources).
    """
    settings.validate()
    check_required_columns(raw, mapping)
    spark = raw.sparkSession
    if with_intake and mapping == PURCHASE_FEED_MAPPING:
        clean = intake.ingest(raw, f"{output_dir}/intake")
    else:
        typed = cleaning.coerce_types(scan_transactions(raw, mapping))
        clean = cleaning.clean_transactions(typed).select("CustomerID", "OrderDate", "TransactionAmount")
    totals = features.customer_totals(clean).persist()
    feats = features.rfm_features(totals, as_of).persist()
    checks = features.enforce_feature_checks(features.feature_checks(feats, totals, as_of))
    scored = scoring.rfm_scores(feats, n_rows=checks["Customers"]).select(*scoring_jobs.SCORE_OUTPUT).persist()
    seg = segment_customers(scored, settings)
    write_outputs(seg, playbook, output_dir)
    return seg.segmented


def segmentation_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole job on the purchase feed as of 2026-01-01, with its CSV outputs."""
    raw = intake.read_purchases(spark, data_dir)
    playbook = read_table(spark, data_dir, "segment_playbook")
    return run_segmentation(raw, scoring_jobs.AS_OF, output_path(spark, "segmentation_run"), playbook=playbook)


def orders_segmentation_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole job on the shared order table as of 2001-08-02."""
    orders = read_table(spark, data_dir, "orders")
    return run_segmentation(
        orders,
        scoring_jobs.ORDERS_AS_OF,
        output_path(spark, "orders_segmentation_run"),
        mapping=scoring_jobs.ORDERS_MAPPING,
        with_intake=False,
    )


def segment_channel_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each segment of the 2026-01-01 segmentation buys across sales channels."""
    per_channel = reports.channel_totals(scoring_jobs.purchases_clean(spark, data_dir)).persist()
    feats = features.rfm_features(reports.totals_over_channels(per_channel), scoring_jobs.AS_OF)
    scored = scoring.rfm_scores(feats).select(*scoring_jobs.SCORE_OUTPUT).persist()
    return reports.channel_mix(per_channel, segment_customers(scored).segmented)
