"""Ensembling over the long prediction store (row_id, source, fold, model, prediction).

The store stays long and distributed. Blends are grouped aggregates by
row id; the wide matrix is one conditional aggregate, not a pivot; the
stacker and the blend optimiser reduce the rows to small Gram matrices
(models by models) so only those reach the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import ridge

KEY = ["row_id", "model"]


def dedupe_predictions(preds: DataFrame) -> DataFrame:
    """One row per (row_id, model).

    Rows equal in (row_id, model) are copies of one another, so removing
    whole-row duplicates is enough; with every column a grouping key this is
    a hash aggregate without a sort, combined map-side.
    """
    return preds.distinct()


def row_attributes():
    """Per-row aggregates: the row's source ('train' or 'test') and fold as stored.

    Both are fixed-width aggregates (a boolean and an int), so grouping by row
    id stays a hash aggregate combined map-side rather than a sort.
    """
    is_train = F.max(F.col("source") == F.lit("train"))
    return [F.when(is_train, F.lit("train")).otherwise(F.lit("test")).alias("source"), F.max("fold").alias("fold")]


def prediction_matrix(preds: DataFrame, models: Sequence[str]) -> DataFrame:
    """One row per row_id with source, fold and one prediction column per listed model."""
    cols = [F.max(F.when(F.col("model") == F.lit(m), F.col("prediction"))).alias(m) for m in models]
    return preds.groupBy("row_id").agg(*row_attributes(), *cols)


def average_blend(preds: DataFrame) -> DataFrame:
    """Plain mean over the models that predicted each row (store assumed deduplicated)."""
    return preds.groupBy("row_id").agg(
        *row_attributes(),
        F.count(F.lit(1)).cast("int").alias("models"),
        F.avg("prediction").alias("prediction"),
    )


def weights_frame(spark: SparkSession, weights: Mapping[str, float]) -> DataFrame:
    return spark.createDataFrame([(m, float(w)) for m, w in weights.items()], "model string, weight double")


def apply_blend(preds: DataFrame, weights: DataFrame) -> DataFrame:
    """Weighted sum per row over models with non-zero weight; NULL if one of them is missing.

    The weight table has one row per model, so it is broadcast.
    """
    w = weights.where(F.col("weight") != F.lit(0.0))
    needed = w.agg(F.count(F.lit(1)).alias("_needed")).scalar()
    attrs = preds.groupBy("row_id").agg(*row_attributes())
    parts = preds.join(F.broadcast(w), "model").groupBy("row_id").agg(
        F.sum(F.col("weight") * F.col("prediction")).alias("_sum"), F.count(F.lit(1)).alias("_have")
    )
    out = attrs.join(parts, "row_id", "left")
    return out.select(
        "row_id", "source", "fold",
        F.when(F.col("_have") == needed, F.col("_sum")).alias("prediction"),
    )


def top_weights(weights: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Blend weights strictly above ``threshold``, largest first (ties by model name)."""
    return weights.where(F.col("weight") > F.lit(threshold)).orderBy(F.col("weight").desc(), F.col("model"))


def complete_rows(preds: DataFrame, models: Sequence[str]) -> DataFrame:
    """Wide rows with a prediction from every listed model."""
    wide = prediction_matrix(preds, models)
    cond = F.lit(True)
    for m in models:
        cond = cond & F.col(m).isNotNull()
    return wide.where(cond)


# ------------------------------------------------------------------ stacking

def stack_ridge(wide: DataFrame, models: Sequence[str], k: int, alpha: float = 1.0,
                label: str = "label", name: str = "Stack_Ridge") -> DataFrame:
    """Ridge meta-model over model predictions, scored out of fold, refitted on all rows for test.

    ``wide`` has row_id, source, fold, label and one column per model. A
    labelled row in fold f gets the model fitted on the other labelled folds;
    every other row gets the single model fitted on all labelled rows.
    """
    spark = wide.sparkSession
    train = wide.where((F.col("source") == "train") & F.col(label).isNotNull() & F.col("fold").isNotNull())
    coefs = ridge.fold_coefficients(train, list(models), label, "fold", k, alpha)
    cf = ridge.coefficient_frame(spark, coefs, len(models))
    labelled = (F.col("source") == "train") & F.col(label).isNotNull() & F.col("fold").isNotNull()
    keyed = wide.withColumn("coef_key", F.when(labelled, F.col("fold")).otherwise(F.lit(ridge.FULL)))
    out = keyed.join(F.broadcast(cf), "coef_key")  # k + 1 rows of coefficients
    return out.select(
        "row_id", "source", "fold", F.lit(name).alias("model"),
        ridge.predict_expression(list(models)).alias("prediction"),
    )


# -------------------------------------------------------------- blend weights

def _project_simplex(v: np.ndarray) -> np.ndarray:
    u = np.sort(v)[::-1]
    css = np.cumsum(u)
    ks = np.arange(1, len(v) + 1)
    cond = u - (css - 1) / ks > 0
    r = ks[cond][-1]
    theta = (css[r - 1] - 1) / r
    return np.maximum(v - theta, 0.0)


def _simplex_qp(a: np.ndarray, b: np.ndarray, w0: np.ndarray, iters: int = 5000) -> np.ndarray:
    """min w'Aw - 2b'w over the simplex, by accelerated projected gradient (A is m x m)."""
    lip = 2.0 * max(np.linalg.eigvalsh(a).max(), 1e-12)
    w = _project_simplex(w0)
    z, t = w.copy(), 1.0
    for _ in range(iters):
        g = 2.0 * (a @ z - b)
        w_next = _project_simplex(z - g / lip)
        t_next = (1 + np.sqrt(1 + 4 * t * t)) / 2
        z = w_next + ((t - 1) / t_next) * (w_next - w)
        if np.max(np.abs(w_next - w)) < 1e-13:
            w = w_next
            break
        w, t = w_next, t_next
    return w


def _weighted_gram(rows: DataFrame, models: Sequence[str], w: np.ndarray, label: str, eps: float,
                   weighted: bool = True):
    """One pass: MAE of blend w, and the Gram matrices weighted by 1 / max(|residual|, eps).

    The residual and the row weight are computed once per row, before the
    aggregate.
    """
    m = len(models)
    blend = F.lit(0.0)
    for i, c in enumerate(models):
        blend = blend + F.lit(float(w[i])) * F.col(c)
    r = F.col(label) - blend
    prepared = rows.select(
        *[F.col(c) for c in models], F.col(label), F.abs(r).alias("_ar"),
        ((F.lit(1.0) / F.greatest(F.abs(r), F.lit(eps))) if weighted else F.lit(1.0)).alias("_wt"),
    )
    wt = F.col("_wt")
    aggs = [F.avg("_ar").alias("mae")]
    for i in range(m):
        aggs.append(F.sum(wt * F.col(models[i]) * F.col(label)).alias(f"b_{i}"))
        for j in range(i, m):
            aggs.append(F.sum(wt * F.col(models[i]) * F.col(models[j])).alias(f"a_{i}_{j}"))
    row = prepared.agg(*aggs).first()
    a = np.zeros((m, m))
    bv = np.zeros(m)
    for i in range(m):
        bv[i] = row[f"b_{i}"] or 0.0
        for j in range(i, m):
            a[i, j] = a[j, i] = row[f"a_{i}_{j}"] or 0.0
    return float(row["mae"]) if row["mae"] is not None else float("inf"), a, bv


def blend_maes(rows: DataFrame, models: Sequence[str], candidates: np.ndarray, label: str) -> np.ndarray:
    """MAE of many candidate weight vectors in one aggregate."""
    aggs = []
    for c_i, w in enumerate(candidates):
        blend = F.lit(0.0)
        for i, col in enumerate(models):
            if w[i] != 0.0:
                blend = blend + F.lit(float(w[i])) * F.col(col)
        aggs.append(F.avg(F.abs(F.col(label) - blend)).alias(f"c{c_i}"))
    row = rows.agg(*aggs).first()
    return np.array([row[f"c{i}"] if row[f"c{i}"] is not None else np.inf for i in range(len(candidates))])


def fit_blend(rows: DataFrame, models: Sequence[str], label: str = "label", starts: int = 20,
              seed: int = 42, max_iter: int = 40, eps: float = 1e-6, tol: float = 3e-5) -> tuple[np.ndarray, float]:
    """Non-negative weights summing to one that minimise the mean absolute error.

    Starts: uniform weights, each single model and ``starts`` Dirichlet draws,
    all scored in one aggregate, and the least-squares blend. From there,
    iteratively reweighted least squares on the simplex: each step is one aggregate that
    returns the current MAE and a models-by-models weighted Gram matrix, and
    the small constrained system is solved on the driver. The best weights
    seen are kept, so the result is never worse than any start.
    """
    m = len(models)
    rng = np.random.RandomState(seed)
    cands = [np.full(m, 1.0 / m)] + [np.eye(m)[i] for i in range(m)] + [rng.dirichlet(np.ones(m)) for _ in range(starts)]
    cands = np.array(cands)
    scores = blend_maes(rows, models, cands, label)
    best = int(np.argmin(scores))
    w_best, best_mae = cands[best].copy(), float(scores[best])
    # The least-squares blend on the simplex (one unweighted pass) is usually close
    # to the least-absolute one, so the reweighting starts there.
    _, a0, b0 = _weighted_gram(rows, models, w_best, label, eps, weighted=False)
    w = _simplex_qp(a0, b0, w_best)
    stalls = 0
    for _ in range(max_iter):
        mae, a, bv = _weighted_gram(rows, models, w, label, eps)
        if mae < best_mae * (1 - tol):
            stalls = 0
        else:
            stalls += 1
        if mae < best_mae:
            w_best, best_mae = w.copy(), mae
        if stalls >= 2:
            break
        w = _simplex_qp(a, bv, w)
    w_best = np.maximum(w_best, 0.0)
    w_best = w_best / w_best.sum()
    # The reported error is that of the final, normalised weights.
    best_mae = float(blend_maes(rows, models, np.array([w_best]), label)[0])
    return w_best, best_mae


# ------------------------------------------------------------ member selection

def select_members(rows: DataFrame, models: Sequence[str], label: str = "label") -> list[tuple[str, int, float | None, bool]]:
    """(model, step, mae, keep) in the order in which models join the plain average.

    Each step adds the model that lowers the average's absolute error most, the
    first by name on ties, with one aggregate over ``rows`` (a column per model).
    Models up to the step with the lowest error are kept.
    """
    joined: list[str] = []
    errors: list[float] = []
    while len(joined) < len(models):
        free = sorted(set(models) - set(joined))
        total = sum((F.col(m) for m in joined), F.lit(0.0))
        mean = lambda m: (total + F.col(m)) / F.lit(len(joined) + 1)
        found = rows.agg(*[F.avg(F.abs(mean(m) - F.col(label))).alias(m) for m in free]).first()
        best = min(free, key=lambda m: (found[m] or 0.0, m))
        joined.append(best)
        errors.append(found[best])
    last = min(range(len(errors)), key=lambda i: (errors[i] or 0.0, i), default=0)
    return [(m, i + 1, e, i <= last) for i, (m, e) in enumerate(zip(joined, errors, strict=True))]
