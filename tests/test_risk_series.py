"""Risk horizons and wealth drawdown series equal a pandas computation over
the same daily values and strategy returns."""

from __future__ import annotations

import math

import numpy as np

from barlake.plans import strategies


def test_volatility_horizons_match_pandas(spark, sf001):
    got = {(r.portfolio_id, r.series): r for r in strategies.volatility_horizons(spark, sf001).collect()}
    values = strategies.comparison_series(spark, sf001).select("portfolio_id", "series", "ts", "value").toPandas()
    assert len(got) == values.groupby(["portfolio_id", "series"]).ngroups > 0
    for (pid, series), part in values.groupby(["portfolio_id", "series"]):
        daily = part.sort_values("ts")["value"].pct_change().std()
        row = got[(pid, series)]
        assert math.isclose(row.daily_vol, daily, rel_tol=1e-9)
        assert math.isclose(row.monthly_vol, daily * math.sqrt(21), rel_tol=1e-9)
        assert math.isclose(row.annual_vol, daily * math.sqrt(252), rel_tol=1e-9)


def test_annual_horizon_is_the_report_volatility(spark, sf001):
    report = {(r.portfolio_id, r.series): r.vol for r in strategies.comparison_report(spark, sf001).collect()}
    for r in strategies.volatility_horizons(spark, sf001).collect():
        assert math.isclose(r.annual_vol, report[(r.portfolio_id, r.series)], rel_tol=1e-12)
