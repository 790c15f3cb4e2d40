"""Jobs on the generated tables agree row for row with their DuckDB reference SQL."""

from __future__ import annotations

import os

import pytest

from segmint.plans import customers, feed_health, history, intake, recommendations, scoring, segmentation
from tests.oracle_compare import assert_same_rows, duckdb_over

CASES = [
    (intake.transactions_scan, intake.TRANSACTIONS_SCAN_SQL),
    (intake.coerce_types, intake.COERCE_TYPES_SQL),
    (intake.quality_counts, intake.QUALITY_COUNTS_SQL),
    (intake.clean_transactions, intake.CLEAN_TRANSACTIONS_SQL),
    (intake.rejected_transactions, intake.REJECTED_TRANSACTIONS_SQL),
    (intake.transactions_export, intake.CLEAN_TRANSACTIONS_SQL),
    (scoring.customer_totals, scoring.CUSTOMER_TOTALS_SQL),
    (scoring.rfm_features, scoring.RFM_FEATURES_SQL),
    (scoring.feature_checks, scoring.FEATURE_CHECKS_SQL),
    (scoring.feature_ranks, scoring.FEATURE_RANKS_SQL),
    (scoring.rfm_scores, scoring.RFM_SCORES_SQL),
    (scoring.orders_rfm_scores, scoring.ORDERS_RFM_SCORES_SQL),
    (scoring.events_rfm_scores, scoring.EVENTS_RFM_SCORES_SQL),
    (scoring.score_bin_ranges, scoring.SCORE_BIN_RANGES_SQL),
    (scoring.score_grid, scoring.SCORE_GRID_SQL),
    (scoring.csv_roundtrip, scoring.CSV_ROUNDTRIP_SQL),
    (segmentation.scaled_features, segmentation.SCALED_FEATURES_SQL),
    (segmentation.scaler_stats, segmentation.SCALER_STATS_SQL),
    (segmentation.kmeans_reproducible, segmentation.KMEANS_REPRODUCIBLE_SQL),
    (history.sweep_inertia_curves, history.SWEEP_INERTIA_CURVES_SQL),
    (history.elbow_k, history.ELBOW_K_SQL),
    (history.preflight_checks, history.PREFLIGHT_CHECKS_SQL),
    (history.rfm_snapshots, history.RFM_SNAPSHOTS_SQL),
    (history.score_migration, history.SCORE_MIGRATION_SQL),
    (history.storefront_rfm_scores, history.STOREFRONT_RFM_SCORES_SQL),
    (feed_health.redelivery_counts, feed_health.REDELIVERY_COUNTS_SQL),
    (feed_health.late_arrivals, feed_health.LATE_ARRIVALS_SQL),
    (history.restart_inertia_spread, history.RESTART_INERTIA_SPREAD_SQL),
    (customers.customer_master, customers.CUSTOMER_MASTER_SQL),
    (customers.cohort_retention, customers.COHORT_RETENTION_SQL),
    (history.late_arrival_impact, history.LATE_ARRIVAL_IMPACT_SQL),
    (recommendations.product_recommendations, recommendations.PRODUCT_RECOMMENDATIONS_SQL),
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{request.param} is not available")
    return path


@pytest.mark.parametrize("job, sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_reference_sql(spark, folder, job, sql):
    assert_same_rows(job(spark, folder), duckdb_over(folder), sql)


def test_fixture_values_of_the_order_table(spark, data_root):
    rows = scoring.orders_rfm_scores(spark, os.path.join(data_root, "sf0.001")).collect()
    assert len(rows) == 150
    assert sum(r.Recency for r in rows) == 37636
    assert round(sum(r.Monetary for r in rows), 2) == 374446791.61
    first = min(rows, key=lambda r: r.CustomerID)
    assert (first.Recency, first.Frequency, first.Monetary, first.R_Score, first.F_Score, first.M_Score) == (
        434, 11, 2850360.65, 1, 3, 3,
    )
