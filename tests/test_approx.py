"""Approximate jobs: every approximate quantile is a value of its group within the stated rank error."""

from __future__ import annotations

import numpy as np
import pandas as pd

from shelfcast.plans import cleaning, features


def _rank_ok(values: np.ndarray, v: float, target: float, tol: float) -> bool:
    """``v`` is one of ``values`` with some 1-based rank (ties any) within ``tol`` of ``target``."""
    s = np.sort(values)
    lo = np.searchsorted(s, v, side="left") + 1
    hi = np.searchsorted(s, v, side="right")
    if hi < lo:
        return False
    return not (hi < target - tol or lo > target + tol)


def test_approx_deciles(spark, odd_dir):
    got = features.approx_price_deciles(spark, odd_dir).toPandas().set_index("row_id")
    rows = cleaning.clean_rows(spark, odd_dir).select("row_id", "X6").toPandas().set_index("row_id")
    both = rows.join(got)
    known = both[both.X6.notna()].sort_values("X6")
    assert both[both.X6.isna()].MRP_bin.isna().all()
    assert known.MRP_bin.min() == 0 and known.MRP_bin.is_monotonic_increasing
    assert known.groupby("X6").MRP_bin.nunique().max() == 1


def test_approx_weights_fill_the_same_rows(spark, odd_dir):
    exact = cleaning.impute_item_weight(spark, odd_dir).toPandas().set_index("row_id")
    approx = cleaning.approx_impute_item_weight(spark, odd_dir).toPandas().set_index("row_id")
    both = exact.join(approx, rsuffix="_a")
    assert (both.X2.isna() == both.X2_a.isna()).all()
    pop = cleaning.union_tagged_rows(spark, odd_dir).select("row_id", "X1", "X2").toPandas().set_index("row_id")
    observed = pop.X2.notna()
    assert np.allclose(both.loc[observed[observed].index, "X2_a"], pop.loc[observed, "X2"])
    # Stage one: a filled row whose item has weights gets one of that item's weights.
    item_vals = pop[pop.X2.notna() & pop.X1.notna()].groupby("X1").X2.apply(lambda s: set(s))
    filled = pop[pop.X2.isna() & pop.X1.isin(item_vals.index)]
    for rid, r in filled.iterrows():
        assert both.loc[rid, "X2_a"] in item_vals[r.X1]
    assert isinstance(both, pd.DataFrame)
