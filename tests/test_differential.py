"""Differential checks against pandas on generated frames: ranks, deciles, group medians."""

from __future__ import annotations

import numpy as np
import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shelfcast.operators import binning, clean

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

rows = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c", None]), st.one_of(st.none(), st.integers(0, 6).map(float))),
    min_size=1,
    max_size=25,
)


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.integers(0, 30).map(float)), min_size=1, max_size=40))
def test_deciles_match_qcut(spark, values):
    pdf = pd.DataFrame({"row_id": range(len(values)), "v": values})
    df = spark.createDataFrame(pdf.astype(object).where(pdf.notna(), None), "row_id long, v double")
    got = binning.quantile_bin(df, "v", "b").toPandas().set_index("row_id").b.sort_index()
    known = pdf.v.dropna()
    if known.nunique() < 2:
        assert got.isna().all()
        return
    exp = pd.qcut(pdf.v, q=10, labels=False, duplicates="drop")
    assert np.allclose(got.to_numpy(dtype=float), exp.to_numpy(dtype=float), equal_nan=True)


@SETTINGS
@given(rows)
def test_group_median_fill_matches_pandas(spark, data):
    pdf = pd.DataFrame(data, columns=["X1", "X2"]).reset_index().rename(columns={"index": "row_id"})
    pdf["X5"] = "T"
    df = spark.createDataFrame(pdf.astype(object).where(pdf.notna(), None),
                               "row_id long, X1 string, X2 double, X5 string")
    got = clean.impute_median(df, "X2", [["X1"], ["X5"], []]).toPandas().set_index("row_id").X2.sort_index()
    exp = pdf.X2.copy()
    item_median = pdf[pdf.X1.notna()].groupby("X1").X2.median()
    exp = exp.fillna(pdf.X1.map(item_median))
    exp = exp.fillna(exp.median())
    assert np.allclose(got.to_numpy(dtype=float), exp.to_numpy(dtype=float), equal_nan=True)
