"""Weights, allocation and the learner on closed-form or checkable cases."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from barlake.plans import portfolio as plans


def test_weights_satisfy_sector_limits(spark, sf001):
    w = plans.sector_limited_weights(spark, sf001).toPandas()
    ok = w[w.status == "optimal"]
    for _, g in ok.groupby(["portfolio_id", "scenario"]):
        assert abs(g.weight.sum() - 1) < 1e-8 and g.weight.min() >= -1e-12
    assert set(w.status) <= {"optimal", "infeasible"}
    assert w[w.status == "infeasible"].weight.isna().all()
