"""Recency, exact ranks, quartile bins, rounding and the approximate scores."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from segmint.functions.rounding import round2, round_ratio_half_even
from segmint.functions.scoring import quartile_bin
from segmint.operators import features, ranking, scoring

AS_OF = dt.datetime(2026, 1, 1)


def test_recency_is_floored_elapsed_days(spark):
    df = spark.createDataFrame(
        [("a", dt.datetime(2025, 12, 31)), ("b", dt.datetime(2025, 12, 31, 18)), ("c", dt.datetime(2026, 1, 1, 6))],
        "CustomerID string, LastOrderDate timestamp_ntz",
    ).withColumn("Frequency", F.lit(1)).withColumn("Monetary", F.lit(1.0))
    got = {r.CustomerID: r.Recency for r in features.rfm_features(df, AS_OF).collect()}
    assert got == {"a": 1, "b": 0, "c": -1}


def test_analysis_date_check_fails_for_future_orders(spark):
    totals = spark.createDataFrame(
        [("a", dt.datetime(2025, 12, 2), 1, 1.0)], "CustomerID string, LastOrderDate timestamp_ntz, Frequency long, Monetary double"
    )
    as_of = dt.datetime(2025, 12, 1)
    checks = features.feature_checks(features.rfm_features(totals, as_of), totals, as_of)
    assert checks.first()["Passed"] is False
    with pytest.raises(features.FeatureCheckError):
        features.enforce_feature_checks(checks)


@pytest.mark.parametrize(
    "n, expected",
    [
        (2, [1, 4]),
        (3, [1, 2, 4]),
        (5, [1, 1, 2, 3, 4]),
        (6, [1, 1, 2, 3, 4, 4]),
        (7, [1, 1, 2, 2, 3, 4, 4]),
    ],
)
def test_quartiles_of_ties_follow_key_order(spark, n, expected):
    df = spark.createDataFrame([(i, 5, 5, 9.5) for i in range(1, n + 1)], "CustomerID long, Recency long, Frequency long, Monetary double")
    rows = sorted(scoring.rfm_scores(df).collect(), key=lambda r: r.CustomerID)
    assert [r.F_Score for r in rows] == expected
    assert [r.M_Score for r in rows] == expected
    assert [r.R_Score for r in rows] == [5 - b for b in expected]


def test_one_customer_is_an_error(spark):
    df = spark.createDataFrame([(1, 5, 5, 9.5)], "CustomerID long, Recency long, Frequency long, Monetary double")
    with pytest.raises(scoring.TooFewCustomersError):
        scoring.rfm_scores(df)


def test_quartile_formula_matches_interpolated_cuts(spark):
    def expected_bin(r, n):
        # Right-closed bins at interpolated quartiles of the ranks 1..n.
        edges = [1 + q * (n - 1) for q in (0.25, 0.5, 0.75)]
        return 1 + sum(r > e for e in edges)

    rows = [(r, n) for n in range(2, 60) for r in range(1, n + 1)]
    df = spark.createDataFrame(rows, "r long, n long")
    got = df.select("r", "n", quartile_bin(F.col("r"), F.col("n")).alias("b")).collect()
    assert all(row.b == expected_bin(row.r, row.n) for row in got)


def test_round2_matches_numpy_half_even(spark):
    df = spark.createDataFrame([(0.125,), (1.015,), (2.345,), (2.5,), (-0.125,)], "x double")
    got = [r.y for r in df.select(round2(F.col("x")).alias("y")).collect()]
    assert got == [0.12, 1.01, 2.35, 2.5, -0.12]


def test_ratio_rounding_is_exact(spark):
    df = spark.createDataFrame([(1, 8), (3, 8), (5, 8), (-1, 8), (2001, 200000), (25, 1)], "s long, n long")
    got = [r.y for r in df.select(round_ratio_half_even(F.col("s").cast("decimal(24,6)"), F.col("n")).alias("y")).collect()]
    assert got == [0.12, 0.38, 0.62, -0.12, 0.01, 25.0]


def _brute_ranks(rows, key_index, value_index):
    order = sorted(range(len(rows)), key=lambda i: (rows[i][value_index], rows[i][key_index]))
    ranks = [0] * len(rows)
    for pos, i in enumerate(order, start=1):
        ranks[i] = pos
    return ranks


@pytest.mark.parametrize("buckets", [1, 3, 16, 64])
def test_exact_ranks_match_a_full_sort(spark, buckets):
    rnd = random.Random(buckets)
    # Heavy ties: a third of the customers share one value, keys are odd strings.
    rows = []
    for i in range(600):
        key = rnd.choice(["cust-", "CUST-", " CUST-", "Ä-"]) + str(rnd.randint(0, 10**6)) + f"-{i}"
        freq = 1 if rnd.random() < 0.33 else rnd.randint(1, 6)
        rows.append((key, rnd.randint(0, 30), freq, round(rnd.random() * 100, 2)))
    df = spark.createDataFrame(rows, "CustomerID string, Recency long, Frequency long, Monetary double").repartition(5)
    ranked = ranking.rank_features(df, "CustomerID", ["Recency", "Frequency", "Monetary"], buckets=buckets, sample_per_bucket=4)
    got = {r.CustomerID: (r.RecencyRank, r.FrequencyRank, r.MonetaryRank) for r in ranked.collect()}
    expect = list(zip(_brute_ranks(rows, 0, 1), _brute_ranks(rows, 0, 2), _brute_ranks(rows, 0, 3)))
    assert got == {row[0]: e for row, e in zip(rows, expect)}


def test_grouped_ranks_restart_per_group(spark):
    rows = [("g1" if i % 3 else "g2", f"k{i:03d}", i % 7, i % 2, float(i % 5)) for i in range(90)]
    df = spark.createDataFrame(rows, "shop string, CustomerID string, Recency long, Frequency long, Monetary double")
    ranked = ranking.rank_features(df, "CustomerID", ["Recency", "Frequency", "Monetary"], ["shop"], buckets=4, count_col="n")
    got = {(r.shop, r.CustomerID): (r.RecencyRank, r.n) for r in ranked.collect()}
    for shop in ("g1", "g2"):
        sub = [r for r in rows if r[0] == shop]
        for row, rank in zip(sub, _brute_ranks(sub, 1, 2)):
            assert got[(shop, row[1])] == (rank, len(sub))


@pytest.mark.parametrize("guess_rows", [1, 60, 32_768])
def test_customers_are_scored_where_they_are(spark, monkeypatch, guess_rows):
    monkeypatch.setattr(ranking, "_GUESS_ROWS", guess_rows)
    rnd = random.Random(guess_rows)
    # Heavy ties, and groups from one customer to many.
    shops = ["one"] + ["two"] * 2 + ["few"] * 7 + ["many"] * 700
    rows = [(shop, f"c{i * 7919 % 1009:04d}", rnd.randint(0, 9), rnd.choice([1, 1, 2, 5]), rnd.random()) for i, shop in enumerate(shops)]
    df = spark.createDataFrame(rows, "shop string, CustomerID string, Recency long, Frequency long, Monetary double").repartition(5).persist()
    scored = scoring.rfm_scores(df, group_cols=["shop"])
    got = {(r.shop, r.CustomerID): (r.R_Score, r.F_Score, r.M_Score) for r in scored.collect()}
    expect = {}
    for shop in ("two", "few", "many"):
        sub = [r for r in rows if r[0] == shop]
        for row, *ranks in zip(sub, *(_brute_ranks(sub, 1, c) for c in (2, 3, 4))):
            r, f, m = (quartile_bin_py(rank, len(sub)) for rank in ranks)
            expect[row[:2]] = (5 - r, f, m)
    assert got == expect
    # No customer was moved to be scored.
    where = [{tuple(r) for r in x.select("shop", "CustomerID", F.spark_partition_id()).collect()} for x in (df, scored)]
    assert where[1] < where[0]


def test_approximate_scores_differ_only_near_bin_edges(spark):
    rnd = random.Random(3)
    rows = [(f"c{i:05d}", rnd.randint(0, 400), rnd.choice([1, 1, 1, 2, 3, 5, 8]), round(rnd.random() * 1000, 2)) for i in range(3000)]
    df = spark.createDataFrame(rows, "CustomerID string, Recency long, Frequency long, Monetary double").persist()
    exact = {r.CustomerID: r for r in scoring.rfm_scores(df).collect()}
    approx = {r.CustomerID: r for r in scoring.approx_rfm_scores(df, max_rank_error=0.01).collect()}
    n = len(rows)
    edges = [e for e in range(1, n) if [quartile_bin_py(e, n)] != [quartile_bin_py(e + 1, n)]]
    ranks = dict(zip((r[0] for r in rows), zip(_brute_ranks(rows, 0, 1), _brute_ranks(rows, 0, 2), _brute_ranks(rows, 0, 3))))
    for key, e in exact.items():
        a = approx[key]
        for col, idx in (("R_Score", 0), ("F_Score", 1), ("M_Score", 2)):
            if getattr(a, col) != getattr(e, col):
                assert abs(getattr(a, col) - getattr(e, col)) == 1
                assert min(abs(ranks[key][idx] - edge) for edge in edges) <= 0.01 * n
        assert a.RFM_Score == a.R_Score + a.F_Score + a.M_Score


def quartile_bin_py(r: int, n: int) -> int:
    return max(1, (4 * (r - 1) + n - 2) // (n - 1))
