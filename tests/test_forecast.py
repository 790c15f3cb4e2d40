"""The repeat-buying model: known parameters come back, and forecasts agree with simulated customers."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from segmint.operators import repeat_buying
from segmint.plans import forecast

TRUE = {"r": 1.4, "alpha": 20.0, "a": 0.8, "b": 2.5}


def made_up_customers(n: int, observed: int, ahead: int, seed: int = 5):
    """Invented customers drawn from the model: their histories, whether active, purchases ahead."""
    draw = np.random.default_rng(seed)
    for _ in range(n):
        rate, leave = draw.gamma(TRUE["r"], 1 / TRUE["alpha"]), draw.beta(TRUE["a"], TRUE["b"])
        at, times, active = 0.0, [], True
        while active:
            at += draw.exponential(1 / rate)
            if at > observed + ahead:
                break
            times.append(at)
            active = draw.random() >= leave
        past = [t for t in times if t <= observed]
        yield len(past), past[-1] if past else 0.0, active or times[-1] > observed, len(times) - len(past)


def test_known_parameters_come_back(spark):
    rows = [(x, last, 300.0, 1) for x, last, *_ in made_up_customers(20_000, 300, 0)]
    grouped = spark.createDataFrame(rows, "RepeatDays long, DaysToLast double, DaysObserved double, customers long").persist()
    found = repeat_buying.fit_parameters(grouped)
    for name, value in TRUE.items():
        assert found[name] == pytest.approx(value, rel=0.15)
    # No point nearby is better.
    best = np.log([found[p] for p in repeat_buying.PARAMETERS])
    around = np.array([best, *(best + s * u for u in np.eye(4) * 0.02 for s in (1, -1))])
    assert repeat_buying._likelihoods(grouped, around).argmax() == 0


def test_forecasts_agree_with_simulated_customers():
    people = np.array(list(made_up_customers(60_000, 200, 90)))
    x, last, active, ahead = people[:, 0].astype(int), people[:, 1], people[:, 2], people[:, 3]
    observed = np.full(len(x), 200.0)
    chance = 1 / (1 + repeat_buying._leaving_odds(x, last, observed, **TRUE))
    expected = chance * repeat_buying.expected_purchases(x, observed, 90, **TRUE)
    for some in (x == 0, (x > 0) & (x < 4), x >= 4, last > 150):
        assert chance[some].mean() == pytest.approx(active[some].mean(), abs=0.015)
        assert expected[some].mean() == pytest.approx(ahead[some].mean(), rel=0.05)


def test_job_counts_days_and_keeps_laws(spark, data_root, tmp_path):
    day = lambda d, h=0: dt.datetime(2025, 1, 1 + d, h)
    rows = [("once", day(0)), ("again", day(0)), ("again", day(0, 5)), ("again", day(6)), ("again", day(6)), ("again", day(9)), ("twin", day(1)), ("twin2", day(1)), ("later", dt.datetime(2025, 3, 1))]
    clean = spark.createDataFrame(rows, "CustomerID string, OrderDate timestamp_ntz")
    found = {r["CustomerID"]: tuple(r)[1:] for r in forecast.forecast_customers(clean, dt.date(2025, 2, 1), 30, str(tmp_path)).collect()}
    assert found["again"][:3] == (2, 9, 31) and found["once"][:3] == (0, 0, 31) and found["twin"] == found["twin2"]
    assert found.keys() == {"once", "again", "twin", "twin2"} and found["once"][3] == 1.0
    assert spark.read.parquet(f"{tmp_path}/parameters").count() == 1

    result = forecast.repeat_purchase_forecast(spark, f"{data_root}/sf0.001").toPandas()
    assert result["CustomerID"].is_unique and result["ActiveChance"].between(0, 1).all() and (result["ExpectedPurchases"] >= 0).all()
    assert (result.loc[result["RepeatDays"] == 0, "ActiveChance"] == 1).all()
