"""Performance and risk measures as aggregate Column expressions.

Each function returns an expression for ``groupBy(...).agg(...)``, so a whole
report is one aggregation with map-side partial results. Aggregates skip
NULL inputs, which is how a series' leading NULL return is ignored.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from barlake.functions.columns import safe_div

PERIODS_PER_YEAR = 252


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def compound_return(r: Column | str) -> Column:
    """Growth of one unit over the period: ``prod(1 + r) - 1``."""
    return F.product(F.lit(1.0) + _c(r)) - F.lit(1.0)


def geometric_annual_return(r: Column | str, periods: int = PERIODS_PER_YEAR) -> Column:
    """``prod(1 + r)^(P/n) - 1`` with ``n`` the count of non-NULL returns."""
    r = _c(r)
    return F.pow(F.product(F.lit(1.0) + r), F.lit(float(periods)) / F.count(r)) - F.lit(1.0)


def log_mean_annual_return(log_r: Column | str, periods: int = PERIODS_PER_YEAR) -> Column:
    """``exp(P * mean(log return)) - 1``."""
    return F.expm1(F.avg(_c(log_r)) * F.lit(float(periods)))


def annual_volatility(r: Column | str, periods: int = PERIODS_PER_YEAR) -> Column:
    """Sample standard deviation scaled by ``sqrt(P)``."""
    return F.stddev_samp(_c(r)) * F.lit(math.sqrt(periods))


def log_annual_volatility(log_r: Column | str, periods: int = PERIODS_PER_YEAR) -> Column:
    """Volatility of log returns, converted back to simple returns first."""
    return annual_volatility(F.expm1(_c(log_r)), periods)


def ratio(a: Column, b: Column) -> Column:
    """``a / b``, NULL when ``b`` is 0 or NULL."""
    return safe_div(a, b)


def semi_deviation(log_r: Column | str, periods: int = PERIODS_PER_YEAR) -> Column:
    """``sqrt(P * sum(min(r, 0)^2) / N)`` where N counts every row,
    including the series' leading NULL."""
    r = _c(log_r)
    downside = F.pow(F.least(r, F.lit(0.0)), 2)
    return F.sqrt(F.lit(float(periods)) * F.sum(downside) / F.count(F.lit(1)))


def negative_deviation(r: Column | str, periods: int = PERIODS_PER_YEAR) -> Column:
    """Population deviation of the negative returns, times ``sqrt(P)``."""
    r = _c(r)
    return F.stddev_pop(F.when(r < 0, r)) * F.lit(math.sqrt(periods))


def beta(asset: Column | str, market: Column | str) -> Column:
    """Covariance with the market over the market's variance (sample)."""
    return safe_div(F.covar_samp(_c(asset), _c(market)), F.var_samp(_c(market)))


def per_bar_sharpe(r: Column | str) -> Column:
    """Mean over sample deviation of per-bar returns; 0 when the deviation is 0."""
    r = _c(r)
    sd = F.stddev_samp(r)
    return F.when(sd == 0, F.lit(0.0)).otherwise(safe_div(F.avg(r), sd))


def cagr(final: Column | str, capital: Column | str, years: Column | str) -> Column:
    """``(final / capital)^(1 / years) - 1`` (row-level, after aggregation)."""
    return F.pow(_c(final) / _c(capital), F.lit(1.0) / _c(years)) - F.lit(1.0)


def volatility(r: Column | str, periods: int = 1) -> Column:
    """Sample deviation of returns scaled by ``sqrt(periods)``: 1 daily,
    21 monthly, 252 annual."""
    return annual_volatility(r, periods)
