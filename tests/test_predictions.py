"""Prediction-store and diagnostic jobs against DuckDB, and closed-form checks."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from shelfcast.operators import ensemble
from shelfcast.plans import predictions as P


def store_reads(df):
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return sum("Relation" in line and "model#" in line and "prediction#" in line for line in plan.splitlines())


def test_cv_score_reads_the_store_once(spark, small_dir):
    assert store_reads(P.fold_mean_mae(spark, small_dir)) == 1


@pytest.mark.parametrize("job", [P.leaderboard, P.ensemble_comparison])
def test_ensemble_jobs_write_their_wide_rows_once(spark, small_dir, job):
    assert store_reads(job(spark, small_dir)) == 1


def test_blend_finds_exact_mix(spark):
    rng = np.random.RandomState(1)
    y = rng.normal(size=400) * 3
    # Model a predicts y + 1, model b predicts y - 3: 0.75 a + 0.25 b is exact.
    df = spark.createDataFrame([(float(v), float(v + 1), float(v - 3)) for v in y], "label double, a double, b double")
    w, mae = ensemble.fit_blend(df, ["a", "b"])
    assert w == pytest.approx([0.75, 0.25], abs=1e-4) and mae < 1e-3


def test_blend_not_worse_than_members(spark, small_dir):
    rows = P._blend_rows(spark, small_dir, P.spec.STORED_MODELS).cache()
    w, mae = ensemble.fit_blend(rows, P.spec.STORED_MODELS)
    assert abs(w.sum() - 1) < 1e-9 and (w >= 0).all()
    singles = ensemble.blend_maes(rows, P.spec.STORED_MODELS, np.eye(len(w)), "label")
    avg = ensemble.blend_maes(rows, P.spec.STORED_MODELS, np.full((1, len(w)), 1 / len(w)), "label")
    assert mae <= singles.min() + 1e-12 and mae <= avg[0] + 1e-12


def test_stack_matches_numpy(spark, small_dir):
    wide = P._stack_input(spark, small_dir, P.spec.STORED_MODELS).toPandas()
    got = P.stack_ridge(spark, small_dir).toPandas().set_index("row_id")["prediction"]
    tr = wide[wide.source == "train"]
    cols = P.spec.STORED_MODELS

    def fit(d):
        xa = np.c_[np.ones(len(d)), d[cols].to_numpy()]
        pen = np.diag([0.0] + [1.0] * len(cols))
        return np.linalg.solve(xa.T @ xa + pen, xa.T @ d["label"].to_numpy())

    for f in [0, 7]:
        beta = fit(tr[tr.fold != f])
        part = tr[tr.fold == f]
        exp = np.c_[np.ones(len(part)), part[cols].to_numpy()] @ beta
        assert np.allclose(got.loc[part.row_id].to_numpy(), exp, rtol=1e-7, atol=1e-7)
    beta = fit(tr)
    te = wide[wide.source == "test"]
    exp = np.c_[np.ones(len(te)), te[cols].to_numpy()] @ beta
    assert np.allclose(got.loc[te.row_id].to_numpy(), exp, rtol=1e-7, atol=1e-7)


def test_write_submission_refuses_missing(spark, small_dir):
    preds = P.average_blend(spark, small_dir).where("source = 'test'")
    first = preds.agg(F.min("row_id")).first()[0]
    with pytest.raises(ValueError):
        P.write_submission(spark, small_dir, predictions=preds.where(F.col("row_id") != first))


def test_blend_with_stack_on_simplex(spark, small_dir):
    w = P.blend_with_stack(spark, small_dir).toPandas()
    assert abs(w.weight.sum() - 1) < 1e-9 and (w.weight >= 0).all() and w.blend_mae.nunique() == 1
    assert set(w.model) == set(P.spec.STORED_MODELS) | {"Stack_Ridge"}
    board = P.leaderboard(spark, small_dir).toPandas()
    assert w.blend_mae.iloc[0] <= board.mae.min() * 1.001


def test_top_blend_weights_sorted(spark, small_dir):
    top = P.top_blend_weights(spark, small_dir).toPandas()
    assert (top.weight > 0.01).all() and list(top.weight) == sorted(top.weight, reverse=True)
    assert list(top["rank"]) == list(range(1, len(top) + 1))


def test_an_average_by_row_shuffles_the_store_once(spark, small_dir):
    from shelfcast.operators import ensemble
    from shelfcast.plans.predictions import store

    plan = ensemble.average_blend(store(spark, small_dir, by_row=True))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
