"""Error slices, intervals, the backtest, and scoring from saved files."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shelfcast import spec
from shelfcast.operators import clean as C
from shelfcast.plans import ingest, scoring
from shelfcast.session import run_dir


def ridge(x, y, alpha=5.0):
    x = np.c_[np.ones(len(x)), x]
    return np.linalg.solve(x.T @ x + np.diag([0.0] + [alpha] * (x.shape[1] - 1)), x.T @ y)


def test_saved_lookups_clean_like_the_cleaning_stage(spark, odd_dir):
    rows = ingest.ingest_train_rows(spark, odd_dir).withColumn("source", F.lit("train"))
    expected = {r["row_id"]: r for r in C.clean(rows).select("row_id", "X2", "X3", "X4", "X9").collect()}
    got = scoring.clean_by(rows, scoring.fit_lookups(rows).checkpoint()).select("row_id", "X2", "X3", "X4", "X9").collect()
    assert len(got) == len(expected)
    for r in got:
        same = expected[r["row_id"]]
        assert (r["X3"], r["X9"]) == (same["X3"], same["X9"])
        assert all(r[c] == same[c] or r[c] == pytest.approx(same[c], rel=1e-12) for c in ("X2", "X4"))


def test_saved_model_is_the_ridge_and_scores_rows_alone(spark, odd_dir):
    train, test, folder = ingest.ingest_train_rows(spark, odd_dir), ingest.ingest_test_rows(spark, odd_dir), run_dir(spark, "saved-model-test")
    scoring.save_model(train, folder)
    lookups = spark.read.parquet(f"{folder}/lookups")
    made, new = (scoring._features(scoring.clean_by(df, lookups)).toPandas().set_index("row_id") for df in (train, test))
    means = made[scoring.FEATURES].mean()
    weights = ridge(made[scoring.FEATURES].fillna(means).to_numpy(), made.Y.to_numpy())
    expected = pd.Series(np.c_[np.ones(len(new)), new[scoring.FEATURES].fillna(means).to_numpy()] @ weights, new.index)
    whole = scoring.score(test, folder).toPandas().set_index("row_id").prediction
    assert len(whole) == len(expected) and np.allclose(whole, expected[whole.index], rtol=1e-6, atol=1e-6)
    for i in whole.index[:2]:
        assert scoring.score(test.where(F.col("row_id") == int(i)), folder).first()["prediction"] == whole[i]
