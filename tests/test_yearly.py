"""Yearly portfolios against a loop over portfolios and years."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from barlake.plans.portfolio import yearly_reoptimised_portfolios
from barlake.session import output_path


def annual_covariance(x: np.ndarray) -> np.ndarray:
    """Covariance of the columns, shrunk toward equal variances."""
    x = x - x.mean(axis=0)
    n, p = x.shape
    s = x.T @ x / n
    m = np.trace(s) / p
    d2 = ((s - m * np.eye(p)) ** 2).sum() / p
    b2 = (((x**2).sum(axis=1) ** 2).sum() / n - (s**2).sum()) / (n * p)
    delta = min(b2, d2) / d2 if d2 else 0.0
    return 252 * ((1 - delta) * s + delta * m * np.eye(p))


def returns(closes: pd.DataFrame) -> pd.DataFrame:
    """Simple returns by date and symbol; each symbol's rows are its own bars."""
    ret = closes.groupby("symbol").close.transform(lambda c: c.ffill().pct_change(fill_method=None))
    return closes.assign(ret=ret).pivot(index="ts", columns="symbol", values="ret")


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_each_year_uses_the_past_alone(spark, request, folder):
    base = request.getfixturevalue(folder)
    found = yearly_reoptimised_portfolios(spark, base).toPandas().set_index(["portfolio_id", "year", "method"])
    weights = spark.read.parquet(output_path(spark, "yearly_weights")).toPandas()
    bars = pd.read_parquet(f"{base}/daily_bars.parquet", columns=["symbol", "ts", "close"])
    bars = bars.drop_duplicates(["symbol", "ts"]).assign(ts=lambda b: pd.to_datetime(b.ts)).sort_values(["symbol", "ts"])
    bars = bars[bars.ts >= "2015-01-01"]
    members = pd.read_parquet(f"{base}/portfolio_members.parquet").groupby("portfolio_id").symbol.agg(set)
    seen = 0
    for year in range(2016, 2024):
        before = bars[(bars.ts.dt.year == year - 1) & bars.close.notna()].groupby("symbol").ts.agg(lambda t: {1, 12} <= set(t.dt.month))
        past, now = returns(bars[bars.ts.dt.year < year]), returns(bars[bars.ts.dt.year == year])
        for pid, held in members.items():
            names = sorted(held & set(before[before].index))
            if not names:
                assert (pid, year, "equal") not in found.index
                continue
            r = past[names].dropna(how="all")
            mu = ((1 + r).prod() ** (252 / r.count()) - 1).to_numpy()
            cov = annual_covariance(r.fillna(0.0).to_numpy())
            ours = weights[(weights.portfolio_id == pid) & (weights.year == year)].pivot(index="symbol", columns="method", values="weight")
            assert sorted(ours.index) == names
            w = ours.optimised.to_numpy(float)
            if (mu > 0).any():
                # at the best Sharpe ratio, no member offers more gain for its share of the risk
                assert w.min() >= 0 and w.sum() == pytest.approx(1)
                worth = (mu - cov @ w * (mu @ w) / (w @ cov @ w)) / np.abs(mu).max()
                assert worth.max() < 1e-5 and np.abs(worth[w > 1e-4]).max() < 1e-5
            else:
                assert found.loc[(pid, year, "optimised")].status == "infeasible"
                assert np.isnan(found.loc[(pid, year, "optimised")].total_return)
            dates = bars[(bars.ts.dt.year == year) & bars.symbol.isin(names)].ts.drop_duplicates().sort_values()[1:]
            for method in ["equal"] + ["optimised"] * bool((mu > 0).any()):
                held_r = now.reindex(index=dates, columns=names).fillna(0.0).to_numpy() @ ours[method].to_numpy(float)
                row = found.loc[(pid, year, method)]
                if not len(held_r):
                    assert np.isnan(row.total_return)
                    continue
                total, vol = np.prod(1 + held_r) - 1, held_r.std(ddof=1) * np.sqrt(252)
                assert (row.total_return, row.ann_vol) == pytest.approx((total, vol), rel=1e-8)
                assert row.sharpe == pytest.approx((total - 0.038) / vol, rel=1e-8)
                seen += 1
    assert seen
