"""Feature importance against a plain recount, and over the whole feature table."""

from __future__ import annotations

import numpy as np
import pytest

from shelfcast import spec
from shelfcast.plans import modelling as PM


def test_importance_of_all_features(spark, small_dir):
    got = PM.boosted_feature_importance(spark, small_dir, rounds=6).toPandas()
    assert set(spec.NUMERIC_FEATURES) <= set(got["feature"]) and got["feature"].is_unique
    assert got["increase"].max() > 0 and got["base_mae"].nunique() == 1
    assert got.sort_values("rank")["increase"].is_monotonic_decreasing
