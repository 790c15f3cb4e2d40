"""Offers of parts that are ordered together, on a few orders made up for the test."""

from __future__ import annotations

from segmint.plans import recommendations


def test_customers_in_shares_get_the_same_offers(spark, scratch):
    held = [(o, (o * 7 + i * i) % 23) for o in range(60) for i in range(4)]
    lineitem = spark.createDataFrame(held, "l_orderkey long, l_partkey long")
    orders = spark.createDataFrame([(o, o % 11) for o in range(60)], "o_orderkey long, o_custkey long")
    whole = recommendations.write_offers(orders, lineitem, f"{scratch}/offers-whole").collect()
    written = []
    best_offers = recommendations.best_offers
    recommendations.best_offers = lambda bought, *rest: written.append(bought.count()) or best_offers(bought, *rest)
    try:
        shares = recommendations.write_offers(orders, lineitem, f"{scratch}/offers-shares", share_rows=300).collect()
    finally:
        recommendations.best_offers = best_offers
    assert len(written) > 3 and max(written) < sum(written)
    assert sorted(shares) == sorted(whole) and {r.CustomerID for r in whole} == set(range(11))
