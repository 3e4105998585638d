"""Modelling jobs: out-of-fold base models, tuning, the sweep, pseudo-labels and the full run.

All models learn from one written matrix (:mod:`shelfcast.operators.model_matrix`)
that holds the label features anew for each fold left out, so a held-out fold's
labels cannot reach the model that predicts it. Presets are in
:mod:`shelfcast.operators.models`.
"""

from __future__ import annotations

import math
import os
from collections.abc import Sequence
from dataclasses import replace
from statistics import fmean

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast import spec
from shelfcast.functions.columns import flag
from shelfcast.functions.folds import fold_sql
from shelfcast.operators import boosting, ensemble, metrics, ridge
from shelfcast.operators import models as M
from shelfcast.operators.importance import permutation_importance
from shelfcast.operators.model_matrix import category_levels, feature_columns, model_matrix
from shelfcast.plans import diagnostics as PD
from shelfcast.plans import predictions as PP
from shelfcast.plans.cleaning import CLEAN_STEPS_SQL, clean_columns, write_clean_rows
from shelfcast.plans.features import feature_table, with_folds
from shelfcast.plans.stages import StagedRun
from shelfcast.session import run_dir, table_path


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _written(spark, feature_table(write_clean_rows(spark, data_dir), label_features=False, also=("X1", "X10")), "model_features")


def matrix(spark: SparkSession, data_dir: str, k: int = spec.MODEL_FOLDS) -> DataFrame:
    """The model matrix of all current rows, for a split into ``k`` folds (5 or 10)."""
    table = _features(spark, data_dir)
    return model_matrix(table, category_levels(table), f"fold_{k}", k)


def model_table(spark: SparkSession, data_dir: str, k: int = spec.MODEL_FOLDS) -> DataFrame:
    """The model matrix, written once and read back (persisted)."""
    return _written(spark, matrix(spark, data_dir, k), "model_matrix").persist()


def _written(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    path = run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- ridge

RIDGE_FEATURES = ["_x1", "_x2", "_x3"]


def ridge_oof_predictions(spark: SparkSession, data_dir: str, alpha: float = 5.0) -> DataFrame:
    """Ridge on price, outlet age and grocery flag; out of fold for training rows.

    All ten fold models and their average come from one aggregate of
    sufficient statistics per fold (see :mod:`shelfcast.operators.ridge`).
    """
    rows = with_folds(clean_columns(spark, data_dir, ["X6", "X8", "X11", spec.LABEL], written=True)).select(
        spec.ID, spec.SOURCE, spec.LABEL, F.col("fold_10").alias("fold"),
        F.col("X6").alias("_x1"), (F.lit(spec.AS_OF_YEAR) - F.col("X8")).cast("double").alias("_x2"),
        flag("X11", spec.GROCERY).cast("double").alias("_x3"),
    )
    complete = F.col("_x1").isNotNull() & F.col("_x2").isNotNull()
    train = rows.where(complete & F.col("fold").isNotNull())
    coefs = ridge.fold_coefficients(train, RIDGE_FEATURES, spec.LABEL, "fold", spec.MODEL_FOLDS, alpha)
    coefs[ridge.FULL] = ridge.mean_coefficients(coefs, spec.MODEL_FOLDS)
    cf = ridge.coefficient_frame(spark, coefs, len(RIDGE_FEATURES))
    keyed = rows.withColumn("coef_key", F.coalesce(F.col("fold"), F.lit(ridge.FULL)))
    out = keyed.join(F.broadcast(cf), "coef_key")  # eleven rows of coefficients
    return out.select(
        spec.ID, spec.SOURCE, "fold",
        F.when(complete, ridge.predict_expression(RIDGE_FEATURES)).alias("prediction"),
    )


# ------------------------------------------------------------ tree models

def forest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Averaged randomised trees, out of fold; other rows get the fold models' mean."""
    data = model_table(spark, data_dir)
    try:
        return _written(spark, M.oof_predictions(data, M.FOREST), "forest")
    finally:
        data.unpersist()


def boosted_predictions(spark: SparkSession, data_dir: str, rounds: int = 12) -> DataFrame:
    """A model of each boosting family, out of fold, all grown together in ``rounds`` rounds."""
    presets = [p for p in M.zoo(rounds) if p.kind == "boosting"]
    return _written(spark, boosting.predictions(*M.boosted(model_table(spark, data_dir), presets)), "boosted")


def stopped_boosting_predictions(spark: SparkSession, data_dir: str, rounds: int = 40, patience: int = 4) -> DataFrame:
    """Boosting that ends once a fold kept for it hasn't had a lower error for ``patience`` rounds.

    Each model predicts with the trees of its best round. ``rounds`` tells how many those are, for
    rows without a fold on average.
    """
    preset = replace(M.in_fewer_rounds(M.level_preset(42), rounds), name="XGB_stopped", patience=patience)
    binned, models = M.boosted(model_table(spark, data_dir), [preset])
    kept = F.lit([float(m.best_round) for m in models])
    mean = F.lit(fmean(m.best_round for m in models))
    found = boosting.predictions(binned, models).withColumn("rounds", F.coalesce(F.get(kept, F.col("fold")), mean))
    return _written(spark, found, "stopped_boosting")


def boosted_feature_importance(spark: SparkSession, data_dir: str, rounds: int = 12) -> DataFrame:
    """The features ranked by how much a boosted model's held-out error grows once their values are shuffled."""
    table = _features(spark, data_dir)
    levels = category_levels(table)
    data = _written(spark, model_matrix(table, levels), "model_matrix")
    binned, models = M.boosted(data, [M.in_fewer_rounds(M.level_preset(42), rounds)])
    return _written(spark, permutation_importance(binned, models, feature_columns(levels)), "feature_importance")


# ------------------------------------------------------------------ sweep

def sweep(spark: SparkSession, data: DataFrame, presets: Sequence[M.ModelPreset], store_root: str) -> DataFrame:
    """Runs each preset out of fold and writes its predictions under ``store_root``.

    A model whose output is already complete is not refitted, nor is a fold model of
    a ridge or forest (kept under ``<store_root>_folds``), so a stopped sweep resumes
    where it stopped. Boosted models that are still missing grow together.
    """
    path = lambda p: f"{store_root}/model={p.name}"
    missing = [p for p in presets if not M._exists(spark, path(p) + "/_SUCCESS")]
    for p in missing:
        if p.kind != "boosting":
            M.oof_predictions(data, p, store_path=f"{store_root}_folds/model={p.name}").write.mode("overwrite").parquet(path(p))
    if trees := [p for p in missing if p.kind == "boosting"]:
        binned, models = M.boosted(data, trees)
        for p in trees:
            boosting.predictions(binned, [m for m in models if m.preset == p]).write.mode("overwrite").parquet(path(p))
    return spark.read.parquet(*map(path, presets)).select(spec.ID, spec.SOURCE, "fold", "model", "prediction")


def _labels(data: DataFrame) -> DataFrame:
    return data.where("fold is not null").select(spec.ID, "label")


def sweep_models(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """The zoo of base models out of fold on shared folds, written to a prediction store with per-model metrics."""
    data, root = model_table(spark, data_dir), store_root or run_dir(spark, "prediction_store")
    found = sweep(spark, data, M.zoo(), root)
    metrics.regression_metrics(found.join(_labels(data), spec.ID), ["model"]).write.mode("overwrite").parquet(root + "_metrics")
    data.unpersist()
    return found


# ------------------------------------------------------------------- tuning

# Every name is a field of the preset.
TUNING_SPACE = {
    "step": (0.2, 1.0, "log"),
    "leaves": (8, 63, "int"),
    "depth": (3, 6, "int"),
    "min_rows_per_leaf": (10, 50, "int"),
    "row_fraction": (0.6, 1.0, "uniform"),
    "feature_fraction": (0.4, 0.8, "uniform"),
    "l1": (0.01, 1.0, "log"),
    "l2": (0.01, 5.0, "log"),
}
TRIAL_COLUMNS = ", ".join(f"{name} {'int' if kind == 'int' else 'double'}" for name, (_, _, kind) in TUNING_SPACE.items())


def draw_trials(n: int, seed: int = spec.SEED) -> list[dict]:
    """Seeded random parameter draws from the tuning space."""
    rng = np.random.RandomState(seed)
    draw = {
        "log": lambda lo, hi: float(math.exp(rng.uniform(math.log(lo), math.log(hi)))),
        "int": lambda lo, hi: int(rng.randint(lo, hi + 1)),
        "uniform": lambda lo, hi: float(rng.uniform(lo, hi)),
    }
    return [{name: draw[kind](lo, hi) for name, (lo, hi, kind) in TUNING_SPACE.items()} for _ in range(n)]


def tuned_preset(trial: dict, rounds: int = 12) -> M.ModelPreset:
    return M.ModelPreset("LGB_tuned", "boosting", rounds=rounds, **{name: trial[name] for name in TUNING_SPACE})


def tune(data: DataFrame, trials: Sequence[dict], stages: Sequence[int] = (3, 3, 6), k: int = spec.ENCODING_FOLDS) -> DataFrame:
    """Successive halving: after each stage of so many rounds, the better half of the trials goes on.

    Columns trial, the parameters, rounds, cv_mae and best. cv_mae is the mean over folds of
    each fold's mean absolute error, by the models trained without it, after the
    trial's last round. The best is the lowest among those that went through all
    stages, the earliest on ties.
    """
    presets = [replace(tuned_preset(t), name=str(i)) for i, t in enumerate(trials)]
    rows, models = boosting.start(M.binned_table(data), presets, k, watch_next=False)
    width, going, score = M.feature_count(data), list(range(len(trials))), {}
    for at, rounds in enumerate(stages):
        if at:
            going = sorted(going, key=lambda i: (score[i], i))[: -(-len(going) // 2)]
        rows = boosting.boost(rows, [m for m in models if int(m.preset.name) in going], rounds, width)
        score |= {i: fmean(m.errors[-1] for m in models if m.preset is presets[i]) for i in going}
    rows.unpersist()
    best = min(going, key=lambda i: (score[i], i))
    done = {int(m.preset.name): len(m.trees) for m in models}
    lines = [(i, *t.values(), done[i], float(score[i]), i == best) for i, t in enumerate(trials)]
    return data.sparkSession.createDataFrame(lines, f"trial int, {TRIAL_COLUMNS}, rounds int, cv_mae double, best boolean")


def tune_boosted_trees(spark: SparkSession, data_dir: str, trials: int = 12) -> DataFrame:
    """Seeded trials of the boosting parameters, scored on five folds; the table is written."""
    data = model_table(spark, data_dir, spec.ENCODING_FOLDS)
    try:
        return _written(spark, tune(data, draw_trials(trials)), "tuning_trials")
    finally:
        data.unpersist()


# ------------------------------------------------------------ pseudo-labels

PSEUDO_LEARNER = replace(M.in_fewer_rounds(M.strong_penalty_preset(5, 42), 12), patience=0)


def pseudo_label(binned: DataFrame, width: int, base: DataFrame, seed: int, weight: float = 0.1,
                 learner: M.ModelPreset = PSEUDO_LEARNER) -> DataFrame:
    """One round: fit on labelled rows plus test rows labelled with ``base``; mix ``weight`` of the new prediction.

    ``binned`` is the binned model matrix, ``base`` is (row_id, base). Returns (row_id, base, prediction).
    """
    test = binned.where(F.col("source") == "test").join(base, spec.ID)
    rows = binned.where("fold is not null").unionByName(test.withColumn("label", F.col("base")).drop("base"))
    model = boosting.fit_all(rows, replace(learner, seed=seed), spec.MODEL_FOLDS, width)
    new = boosting.predictions(test.drop("base"), [model]).select(spec.ID, F.col("prediction").alias("_new"))
    mixed = F.lit(1 - weight) * F.col("base") + F.lit(weight) * F.col("_new")
    return base.join(new, spec.ID).select(spec.ID, "base", mixed.alias("prediction"))


def refine_with_pseudo_labels(spark: SparkSession, data_dir: str, seeds: Sequence[int] = (42, 123)) -> DataFrame:
    """Two pseudo-label rounds starting from the plain average of the stored predictions.

    Each round's test predictions are written as a submission file.
    """
    data = model_table(spark, data_dir)
    binned, width, outs = M.binned_table(data), M.feature_count(data), []
    data.unpersist()
    base = PP.average_blend(spark, data_dir).where(F.col("source") == "test").select(spec.ID, F.col("prediction").alias("base"))
    for turn, seed in enumerate(seeds, start=1):
        out = _written(spark, pseudo_label(binned, width, base, seed), f"pseudo_round{turn}")
        PP.write_submission(spark, data_dir, predictions=out, name=f"submission_pseudo_r{turn}")
        outs.append(out.select(spec.ID, F.lit(turn).alias("round"), "base", "prediction"))
        base = out.select(spec.ID, F.col("prediction").alias("base"))
    return outs[0].unionByName(outs[1])


# ------------------------------------------------------------------ full run

def run_models(spark: SparkSession, data_dir: str, root: str, trials: int = 6, rounds: int = 12) -> DataFrame:
    """Raw tables to submissions: features, tuning, sweep, stack, blend, pseudo-labels, ranking, diagnostics.

    Returns the ranking (model, rank, mae, rmse, r2, is_best) of the base models,
    the stack, the blend and the plain average. Every stage's output stands in a folder
    of its name under ``root``, the four submissions (stack, blend and both pseudo-label
    rounds) as CSV. A repeated run on the same ``root`` goes on with the first
    stage that isn't complete.
    """
    tables = [table_path(data_dir, name) for name in ("train_rows", "test_rows", "submission_template")]
    run = StagedRun(spark, root, tables, {"trials": trials, "rounds": rounds})
    tuned = run.table("tuning", lambda: tune(matrix(spark, data_dir, spec.ENCODING_FOLDS).persist(), draw_trials(trials)))
    best = tuned.where("best").first().asDict()
    presets = [*M.zoo(rounds), tuned_preset(best, rounds)]
    data = run.table("matrix", lambda: matrix(spark, data_dir))
    labels, models = _labels(data), [p.name for p in presets]
    store = run.table("predictions", lambda: sweep(spark, data, presets, f"{run.root}/models"))

    def stacked() -> DataFrame:
        wide = ensemble.complete_rows(store, models).join(labels, spec.ID, "left")
        return ensemble.stack_ridge(wide.where((F.col("source") != "train") | F.col("label").isNotNull()), models, spec.MODEL_FOLDS, 1.0)

    stack = run.table("stack", stacked)
    everything, members = store.unionByName(stack), [*models, "Stack_Ridge"]

    def weighed() -> DataFrame:
        rows = ensemble.complete_rows(everything.where(F.col("fold").isNotNull()), members).join(labels, spec.ID).cache()
        weights, _ = ensemble.fit_blend(rows, members)
        rows.unpersist()
        return ensemble.weights_frame(spark, dict(zip(members, weights, strict=True)))

    blend = run.table("blend", lambda: ensemble.apply_blend(everything, run.table("blend_weights", weighed)))
    test = F.col("source") == "test"
    binned, width = run.table("binned", lambda: M.binned_table(data)), M.feature_count(data)
    first = run.table("pseudo_round1", lambda: pseudo_label(binned, width, blend.where(test).select(spec.ID, F.col("prediction").alias("base")), 42))
    second = run.table("pseudo_round2", lambda: pseudo_label(binned, width, first.select(spec.ID, F.col("prediction").alias("base")), 123))
    for name, found in (("stack", stack.where(test)), ("blend", blend.where(test)), ("pseudo_r1", first), ("pseudo_r2", second)):
        run.folder(f"submission_{name}", lambda path, found=found: PP.write_submission(
            spark, data_dir, predictions=found, out_path=os.path.dirname(path), name=os.path.basename(path)))

    def ranked() -> DataFrame:
        entries = everything.select(spec.ID, "model", "prediction")
        for name, rows in (("Blend", blend), ("Average", ensemble.average_blend(everything))):
            entries = entries.unionByName(rows.select(spec.ID, F.lit(name).alias("model"), "prediction"))
        board = metrics.regression_metrics(entries.join(labels, spec.ID), ["model"])
        # One row per model: the ordered window runs over the small metrics table.
        rank = F.row_number().over(Window.orderBy("mae", "model")).cast("int")
        return board.select("model", rank.alias("rank"), "mae", "rmse", "r2").withColumn("is_best", F.col("rank") == 1)

    for job in (PD.target_histogram, PD.target_box_stats, PD.feature_correlation_matrix, PD.price_target_density):
        run.table(job.__name__, lambda job=job: job(spark, data_dir))
    return run.table("ranking", ranked)


def full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole run in a folder of its own."""
    return run_models(spark, data_dir, run_dir(spark, "full_run"))


# ------------------------------------------- the same results in DuckDB SQL, for tests

# The three-feature ridge in closed form: centred normal equations per left-out
# fold, solved by Cramer's rule; rows without a fold use the mean of the ten models.
RIDGE_OOF_PREDICTIONS_SQL = f"""WITH {CLEAN_STEPS_SQL},
r AS (
  SELECT row_id, source, Y,
    CASE WHEN source = 'train' AND Y IS NOT NULL THEN {fold_sql('row_id', 10)} END AS fold,
    X6 AS x1, CAST(2026 - X8 AS DOUBLE) AS x2, CASE WHEN X11 = 'Grocery Store' THEN 1.0 ELSE 0.0 END AS x3
  FROM cleaned
),
t AS (SELECT * FROM r WHERE fold IS NOT NULL AND x1 IS NOT NULL AND x2 IS NOT NULL),
folds AS (SELECT CAST(range AS INTEGER) AS f FROM range(10)),
s AS (
  SELECT f, CAST(count(*) AS DOUBLE) AS n, sum(x1) AS s1, sum(x2) AS s2, sum(x3) AS s3, sum(Y) AS sy,
    sum(x1 * x1) AS s11, sum(x1 * x2) AS s12, sum(x1 * x3) AS s13, sum(x2 * x2) AS s22, sum(x2 * x3) AS s23,
    sum(x3 * x3) AS s33, sum(x1 * Y) AS s1y, sum(x2 * Y) AS s2y, sum(x3 * Y) AS s3y
  FROM t JOIN folds ON t.fold <> folds.f GROUP BY f
),
c AS (
  SELECT f, s1 / n AS m1, s2 / n AS m2, s3 / n AS m3, sy / n AS my,
    s11 - s1 * s1 / n + 5 AS a11, s12 - s1 * s2 / n AS a12, s13 - s1 * s3 / n AS a13,
    s22 - s2 * s2 / n + 5 AS a22, s23 - s2 * s3 / n AS a23, s33 - s3 * s3 / n + 5 AS a33,
    s1y - s1 * sy / n AS b1, s2y - s2 * sy / n AS b2, s3y - s3 * sy / n AS b3
  FROM s
),
d AS (SELECT *, a11 * (a22 * a33 - a23 * a23) - a12 * (a12 * a33 - a23 * a13) + a13 * (a12 * a23 - a22 * a13) AS det
      FROM c),
w AS (
  SELECT f, m1, m2, m3, my,
    (b1 * (a22 * a33 - a23 * a23) - a12 * (b2 * a33 - a23 * b3) + a13 * (b2 * a23 - a22 * b3)) / det AS w1,
    (a11 * (b2 * a33 - a23 * b3) - b1 * (a12 * a33 - a23 * a13) + a13 * (a12 * b3 - b2 * a13)) / det AS w2,
    (a11 * (a22 * b3 - b2 * a23) - a12 * (a12 * b3 - b2 * a13) + b1 * (a12 * a23 - a22 * a13)) / det AS w3
  FROM d
),
cf AS (SELECT f, my - (m1 * w1 + m2 * w2 + m3 * w3) AS b, w1, w2, w3 FROM w),
mean_cf AS (SELECT avg(b) AS b, avg(w1) AS w1, avg(w2) AS w2, avg(w3) AS w3 FROM cf)
SELECT r.row_id, r.source, r.fold,
  CASE WHEN r.x1 IS NULL OR r.x2 IS NULL THEN NULL
       WHEN r.fold IS NOT NULL THEN cf.b + cf.w1 * r.x1 + cf.w2 * r.x2 + cf.w3 * r.x3
       ELSE a.b + a.w1 * r.x1 + a.w2 * r.x2 + a.w3 * r.x3 END AS prediction
FROM r CROSS JOIN mean_cf a LEFT JOIN cf ON r.fold = cf.f"""
