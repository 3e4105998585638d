"""Model jobs: ridge against a NumPy closed form, leakage, coverage and quality."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast import spec
from shelfcast.plans import modelling as PM
from shelfcast.plans.cleaning import write_clean_rows
from shelfcast.plans.features import with_folds

from frame_checks import assert_same_rows, duck_frame


def _ridge_inputs(spark, data_dir):
    rows = with_folds(write_clean_rows(spark, data_dir)).toPandas()
    rows["x1"] = rows["X6"]
    rows["x2"] = 2026.0 - rows["X8"]
    rows["x3"] = (rows["X11"] == "Grocery Store").astype(float)
    return rows


def test_ridge_oof_matches_numpy(spark, small_dir):
    got = PM.ridge_oof_predictions(spark, small_dir).toPandas().set_index("row_id")
    rows = _ridge_inputs(spark, small_dir)
    ok = rows.x1.notna() & rows.x2.notna()
    train = rows[ok & rows.fold_10.notna()]
    betas = []
    for f in range(10):
        tr = train[train.fold_10 != f]
        xa = np.c_[np.ones(len(tr)), tr[["x1", "x2", "x3"]].to_numpy()]
        beta = np.linalg.solve(xa.T @ xa + np.diag([0, 5.0, 5.0, 5.0]), xa.T @ tr.Y.to_numpy())
        betas.append(beta)
        part = train[train.fold_10 == f]
        exp = np.c_[np.ones(len(part)), part[["x1", "x2", "x3"]].to_numpy()] @ beta
        assert np.allclose(got.loc[part.row_id, "prediction"].to_numpy(), exp, rtol=1e-7, atol=1e-7)
    rest = rows[ok & rows.fold_10.isna()]
    exp = np.mean([np.c_[np.ones(len(rest)), rest[["x1", "x2", "x3"]].to_numpy()] @ b for b in betas], axis=0)
    assert np.allclose(got.loc[rest.row_id, "prediction"].to_numpy(), exp, rtol=1e-7, atol=1e-7)
    assert got.loc[rows[~ok].row_id, "prediction"].isna().all()
    assert got["fold"].loc[rest.row_id].isna().all()


@pytest.fixture(scope="module")
def shifted_dir(spark, small_dir, tmp_path_factory):
    """The small tables with all labels of fold 3 raised by 100."""
    root = tmp_path_factory.mktemp("shifted")
    fold = with_folds(write_clean_rows(spark, small_dir)).where("fold_10 = 3").select("row_id").distinct()
    rows = spark.read.parquet(f"{small_dir}/train_rows.parquet")
    marked = rows.join(fold.withColumn("_moved", F.lit(100.0)), "row_id", "left")
    marked.withColumn("Y", F.col("Y") + F.coalesce("_moved", F.lit(0.0))).select(rows.columns).write.parquet(f"{root}/train_rows.parquet")
    spark.read.parquet(f"{small_dir}/test_rows.parquet").write.parquet(f"{root}/test_rows.parquet")
    return str(root)


def test_ridge_oof_matches_sql(spark, odd_dir):
    got = PM.ridge_oof_predictions(spark, odd_dir)
    assert_same_rows(got, duck_frame(odd_dir, PM.RIDGE_OOF_PREDICTIONS_SQL), ["row_id"], rel=1e-7, abs_=1e-7)
