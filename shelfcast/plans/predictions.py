"""Jobs over the out-of-fold prediction store and its labels.

``data_dir`` holds ``fold_predictions.parquet`` (row_id, source, fold, model,
prediction), the landing tables and the submission template. Labels are the
current training versions' Y. A restarted model run may have written a fold
twice, so every job first keeps one row per (row_id, model).
"""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast import spec
from shelfcast.operators import ensemble, metrics
from shelfcast.plans.cleaning import CURRENT_CTES_SQL
from shelfcast.session import run_dir
from shelfcast.sources import raw


def store(spark: SparkSession, data_dir: str, by_row: bool = False) -> DataFrame:
    """The prediction store with repeats removed.

    With ``by_row`` a row's predictions are brought together first, so an average
    over them needs no shuffle of its own.
    """
    found = raw.read_predictions(spark, data_dir)
    return ensemble.dedupe_predictions(found.repartition("row_id") if by_row else found)


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """(row_id, label) of current training versions with a usable label."""
    return raw.current_labels(spark, data_dir).withColumnRenamed(spec.LABEL, "label")


def scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows of the store joined to their labels (unlabelled rows dropped)."""
    train = store(spark, data_dir).where(F.col("source") == "train")
    return train.join(labels(spark, data_dir), "row_id")


def dedupe_fold_predictions(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Rewrites the prediction store with one row per (row_id, model)."""
    path = out_path or run_dir(spark, "fold_predictions")
    store(spark, data_dir).write.parquet(path)
    return spark.read.parquet(path).select("row_id", "source", "fold", "model", "prediction")


def sweep_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (model, fold): distinct rows written, rows expected, complete flag and repeats."""
    train = raw.read_predictions(spark, data_dir).where(F.col("source") == "train")
    per = train.groupBy("model", "fold").agg(
        F.count_distinct("row_id").alias("rows"), F.count(F.lit(1)).alias("_all")
    )
    expected = train.select("row_id", "fold").distinct().groupBy("fold").agg(F.count(F.lit(1)).alias("expected"))
    out = per.join(expected, per["fold"].eqNullSafe(expected["fold"]), "left").drop(expected["fold"])
    return out.select(
        "model", "fold", "rows", "expected", (F.col("rows") == F.col("expected")).alias("complete"),
        (F.col("_all") - F.col("rows")).alias("repeated"),
    )


def prediction_coverage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model and source: predicted rows, targets without a prediction, unknown rows, null folds."""
    preds = raw.read_predictions(spark, data_dir)
    train_t = labels(spark, data_dir).select("row_id", F.lit("train").alias("source"))
    test_t = raw.read_test(spark, data_dir).select("row_id").distinct().select("row_id", F.lit("test").alias("source"))
    targets = train_t.unionByName(test_t).withColumn("_target", F.lit(True))
    target_n = targets.groupBy("source").agg(F.count(F.lit(1)).alias("_targets"))
    per_row = preds.groupBy("model", "source", "row_id").agg(
        F.max(F.col("fold").isNull().cast("int")).alias("_null_fold")
    )
    joined = per_row.join(targets, ["source", "row_id"], "left")
    per = joined.groupBy("model", "source").agg(
        F.count(F.lit(1)).alias("predicted"),
        F.count_if(F.col("_target").isNotNull()).alias("_matched"),
        F.count_if((F.col("_null_fold") == 1) & (F.col("source") == "train")).alias("null_fold"),
    )
    grid = preds.select("model").distinct().withColumn("source", F.explode(F.array(F.lit("train"), F.lit("test"))))
    out = grid.join(per, ["model", "source"], "left").join(target_n, "source", "left").fillna(
        0, subset=["predicted", "_matched", "null_fold", "_targets"]
    )
    return out.select(
        "model", "source", F.col("predicted").cast("bigint").alias("predicted"),
        (F.col("_targets") - F.col("_matched")).cast("bigint").alias("missing"),
        (F.col("predicted") - F.col("_matched")).cast("bigint").alias("unknown"),
        F.col("null_fold").cast("bigint").alias("null_fold"),
    )


def model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored model: n, MAE, RMSE and R squared of its out-of-fold predictions."""
    return metrics.regression_metrics(scored(spark, data_dir), ["model"])


def fold_mean_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model: the unweighted mean of per-fold MAE beside the pooled MAE."""
    return metrics.cv_score(scored(spark, data_dir), ["model"], "fold")


def prediction_matrix(spark: SparkSession, data_dir: str, models: Sequence[str] = tuple(spec.STORED_MODELS)) -> DataFrame:
    """One row per row_id: source, fold, label and one prediction column per model."""
    wide = ensemble.prediction_matrix(store(spark, data_dir), list(models))
    out = wide.join(labels(spark, data_dir), "row_id", "left").withColumn(
        "label", F.when(F.col("source") == "train", F.col("label"))
    )
    return out.select("row_id", "source", "fold", "label", *models)


def average_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """The plain average of every stored model's prediction for each row."""
    return ensemble.average_blend(store(spark, data_dir)).select("row_id", "source", "fold", "models", "prediction")


def apply_blend(spark: SparkSession, data_dir: str,
                weights: Mapping[str, float] = spec.DEFAULT_BLEND_WEIGHTS) -> DataFrame:
    """Stored predictions combined with fixed blend weights, one prediction per row."""
    return ensemble.apply_blend(store(spark, data_dir), ensemble.weights_frame(spark, weights))


def residual_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per labelled training row: actual, plain-average prediction and residual."""
    blend = ensemble.average_blend(store(spark, data_dir, by_row=True)).where(F.col("source") == "train")
    out = blend.join(labels(spark, data_dir), "row_id")
    return out.select(
        "row_id", "fold", F.col("label").alias("actual"), F.col("prediction").alias("predicted"),
        (F.col("label") - F.col("prediction")).alias("residual"),
    )


def _stack_input(spark: SparkSession, data_dir: str, models: Sequence[str]) -> DataFrame:
    wide = ensemble.complete_rows(store(spark, data_dir), list(models))
    out = wide.join(labels(spark, data_dir), "row_id", "left")
    return out.where((F.col("source") != "train") | F.col("label").isNotNull())


def stack_ridge(spark: SparkSession, data_dir: str, models: Sequence[str] = tuple(spec.STORED_MODELS),
                alpha: float = 1.0) -> DataFrame:
    """Ridge meta-model over stored predictions: out of fold on train, one refit for test."""
    return ensemble.stack_ridge(_stack_input(spark, data_dir, models), list(models), spec.MODEL_FOLDS, alpha)


def _blend_rows(spark: SparkSession, data_dir: str, models: Sequence[str]) -> DataFrame:
    wide = ensemble.complete_rows(store(spark, data_dir).where(F.col("source") == "train"), list(models))
    return wide.join(labels(spark, data_dir), "row_id")


def _written_blend_rows(spark: SparkSession, data_dir: str, models: Sequence[str]) -> DataFrame:
    """The labelled training rows with a column per model, written once for jobs that go over them many times."""
    path = run_dir(spark, "blend_rows")
    _blend_rows(spark, data_dir, models).write.parquet(path)
    return spark.read.parquet(path)


def _scored_stack(rows: DataFrame, models: Sequence[str]) -> DataFrame:
    """The stacked model's out-of-fold predictions with their labels, from rows with a column per model."""
    stack = ensemble.stack_ridge(rows, list(models), spec.MODEL_FOLDS, 1.0)
    return stack.join(rows.select("row_id", "label"), "row_id")


def fit_blend_weights(spark: SparkSession, data_dir: str, models: Sequence[str] = tuple(spec.STORED_MODELS),
                      out_path: str | None = None) -> DataFrame:
    """Simplex weights minimising out-of-fold MAE, with the report flag; the table is written."""
    rows = _blend_rows(spark, data_dir, models).cache()
    try:
        w, mae = ensemble.fit_blend(rows, list(models))
    finally:
        rows.unpersist()
    table = spark.createDataFrame(
        [(m, float(x), bool(x > 0.01), float(mae)) for m, x in zip(models, w)],
        "model string, weight double, shown boolean, blend_mae double",
    )
    path = out_path or run_dir(spark, "blend_weights")
    table.write.parquet(path)
    return spark.read.parquet(path)


def select_blend_members(spark: SparkSession, data_dir: str, models: Sequence[str] = tuple(spec.STORED_MODELS)) -> DataFrame:
    """The stored models in the order in which they improve a plain average, and which of them to keep."""
    rows = _blend_rows(spark, data_dir, models).cache()
    try:
        steps = ensemble.select_members(rows, models)
    finally:
        rows.unpersist()
    return spark.createDataFrame(steps, "model string, step int, mae double, keep boolean")


def leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored models and the stacked model ranked by out-of-fold MAE; the best is flagged."""
    base = scored(spark, data_dir).select("row_id", "model", "prediction", "label")
    models = list(spec.STORED_MODELS)
    stack = _scored_stack(_written_blend_rows(spark, data_dir, models), models)
    entries = metrics.regression_metrics(
        base.unionByName(stack.select("row_id", "model", "prediction", "label")), ["model"]
    )
    from pyspark.sql import Window

    # The metrics table has one row per model, so one ordered window over it is small.
    rank = F.row_number().over(Window.orderBy(F.col("mae").asc(), F.col("model").asc())).cast("int")
    return entries.select("model", rank.alias("rank"), "mae", "rmse", "r2").withColumn(
        "is_best", F.col("rank") == F.lit(1)
    )


def best_model_by_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best stored model per family (name up to the first '_') by out-of-fold MAE."""
    m = model_metrics(spark, data_dir).withColumn("family", F.substring_index(F.col("model"), "_", 1))
    return m.groupBy("family").agg(
        F.min_by(F.col("model"), F.struct(F.col("mae"), F.col("model"))).alias("model"),
        F.min("mae").alias("mae"),
        F.count(F.lit(1)).cast("int").alias("models"),
    )


def ensemble_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Optimised blend, plain average and stacked model compared on out-of-fold error."""
    lab = labels(spark, data_dir)
    avg = ensemble.average_blend(store(spark, data_dir)).where(F.col("source") == "train").join(lab, "row_id")
    models = list(spec.STORED_MODELS)
    rows = _written_blend_rows(spark, data_dir, models)
    stack = _scored_stack(rows, models)
    cached = rows.cache()
    try:
        w, _ = ensemble.fit_blend(cached, models)
    finally:
        cached.unpersist()
    blend_expr = F.lit(0.0)
    for i, m in enumerate(models):
        blend_expr = blend_expr + F.lit(float(w[i])) * F.col(m)
    blend = rows.select("row_id", "label", blend_expr.alias("prediction"))
    parts = [
        avg.select(F.lit("Average").alias("entry"), "label", "prediction"),
        stack.select(F.lit("Stack_Ridge").alias("entry"), "label", "prediction"),
        blend.select(F.lit("Blend").alias("entry"), "label", "prediction"),
    ]
    allp = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return metrics.regression_metrics(allp, ["entry"]).select("entry", "mae", "rmse", "r2")


def write_submission(spark: SparkSession, data_dir: str, predictions: DataFrame | None = None,
                     out_path: str | None = None, name: str = "submission_average") -> DataFrame:
    """Fills the template with test predictions and writes them by row_id as one headered CSV file (row_id, Y).

    ``predictions`` has (row_id, prediction); the plain average of the store by
    default. The job fails, writing nothing, when a template row has no
    prediction.
    """
    template = raw.read_template(spark, data_dir)
    if predictions is None:
        predictions = ensemble.average_blend(store(spark, data_dir)).where(F.col("source") == "test")
    preds = predictions.select("row_id", F.col("prediction").alias("_p")).where(F.col("_p").isNotNull())
    filled = template.join(preds, "row_id", "left").select("row_id", F.col("_p").alias("Y"))
    if not filled.where(F.col("Y").isNull()).isEmpty():
        raise ValueError("a template row has no prediction; nothing was written")
    path = os.path.join(out_path or run_dir(spark, "submissions"), name)
    # Whoever takes the submission expects one file, so one task writes it.
    filled.repartition(1).sortWithinPartitions("row_id").write.option("header", True).csv(path)
    return spark.read.schema("row_id long, Y double").option("header", True).csv(path).orderBy("row_id")


def append_pseudo_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled training rows plus test rows labelled with the plain-average prediction."""
    from shelfcast.plans.cleaning import population

    rows = population(spark, data_dir, [spec.LABEL])
    lab = rows.where((F.col("source") == "train") & F.col(spec.LABEL).isNotNull()).select(
        "row_id", "source", F.col(spec.LABEL).alias("label"), F.lit(False).alias("pseudo")
    )
    test_pred = ensemble.average_blend(store(spark, data_dir)).where(F.col("source") == "test").select(
        "row_id", F.col("prediction").alias("label")
    )
    test = rows.where(F.col("source") == "test").select("row_id", "source").join(test_pred, "row_id").select(
        "row_id", "source", "label", F.lit(True).alias("pseudo")
    )
    return lab.unionByName(test)


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct row ids and column count of each input table."""
    from shelfcast.session import table_path

    parts = []
    for name in ["train_rows", "test_rows", "submission_template", "fold_predictions"]:
        df = spark.read.parquet(table_path(data_dir, name))
        parts.append(
            df.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("row_id").alias("distinct_row_ids")).select(
                F.lit(name).alias("table_name"), "rows", "distinct_row_ids", F.lit(len(df.columns)).alias("columns")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def input_repeat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeats, multi-version row ids and superseded rows of each raw input.

    Per table three aggregates (rows; distinct rows against their row id's
    latest arrival; row ids) each return one row of counts; the two-row
    report is assembled from those counts.
    """
    out = []
    for name in ["train_rows", "test_rows"]:
        raw_df = spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))
        distinct_rows = raw_df.distinct()  # NULL equals NULL and NaN equals NaN in Spark grouping
        latest = distinct_rows.groupBy("row_id").agg(
            F.max("received_at").alias("_latest"), F.count_distinct("received_at").alias("_versions")
        )
        counts = distinct_rows.join(latest, "row_id").agg(
            F.count(F.lit(1)).alias("distinct_rows"),
            F.count_if(F.col("received_at") < F.col("_latest")).alias("superseded_rows"),
        ).first()
        ids = latest.agg(
            F.count(F.lit(1)).alias("row_ids"), F.count_if(F.col("_versions") > 1).alias("multi_version_row_ids")
        ).first()
        out.append((name, raw_df.count(), counts.distinct_rows, ids.row_ids, ids.multi_version_row_ids,
                    counts.superseded_rows))
    return spark.createDataFrame(
        out,
        "table_name string, rows bigint, distinct_rows bigint, row_ids bigint, multi_version_row_ids bigint, "
        "superseded_rows bigint",
    )


# ------------------------------------------- the same results in DuckDB SQL, for tests

_STORE_SQL = f"""{CURRENT_CTES_SQL},
lab AS (SELECT row_id, Y AS label FROM tr WHERE Y IS NOT NULL),
st AS (SELECT DISTINCT ON (row_id, model) row_id, source, fold, model, prediction FROM fold_predictions),
sc AS (SELECT st.*, lab.label FROM st JOIN lab USING (row_id) WHERE st.source = 'train')"""

DEDUPE_FOLD_PREDICTIONS_SQL = f"""WITH {_STORE_SQL}
SELECT row_id, source, fold, model, prediction FROM st"""

SWEEP_PROGRESS_SQL = """WITH t AS (SELECT * FROM fold_predictions WHERE source = 'train'),
e AS (SELECT fold, count(DISTINCT row_id) AS expected FROM t GROUP BY fold),
p AS (SELECT model, fold, count(DISTINCT row_id) AS rows, count(*) AS alln FROM t GROUP BY model, fold)
SELECT p.model, p.fold, p.rows, e.expected, p.rows = e.expected AS complete, p.alln - p.rows AS repeated
FROM p LEFT JOIN e ON p.fold IS NOT DISTINCT FROM e.fold"""

PREDICTION_COVERAGE_CHECK_SQL = f"""WITH {_STORE_SQL},
targets AS (SELECT row_id, 'train' AS source FROM lab UNION SELECT DISTINCT row_id, 'test' FROM test_rows),
models AS (SELECT DISTINCT model FROM fold_predictions),
srcs AS (SELECT 'train' AS source UNION ALL SELECT 'test'),
grid AS (SELECT * FROM models CROSS JOIN srcs),
pr AS (SELECT model, source, row_id, max(CASE WHEN fold IS NULL THEN 1 ELSE 0 END) AS nf
       FROM fold_predictions GROUP BY ALL),
agg AS (
  SELECT pr.model, pr.source, count(*) AS predicted, count(t.row_id) AS matched,
         count(*) FILTER (WHERE nf = 1 AND pr.source = 'train') AS null_fold
  FROM pr LEFT JOIN targets t ON pr.row_id = t.row_id AND pr.source = t.source GROUP BY ALL
),
tn AS (SELECT source, count(*) AS n FROM targets GROUP BY source)
SELECT g.model, g.source, coalesce(a.predicted, 0) AS predicted,
  coalesce(tn.n, 0) - coalesce(a.matched, 0) AS missing,
  coalesce(a.predicted, 0) - coalesce(a.matched, 0) AS unknown,
  coalesce(a.null_fold, 0) AS null_fold
FROM grid g LEFT JOIN agg a ON g.model = a.model AND g.source = a.source LEFT JOIN tn ON g.source = tn.source"""

MODEL_METRICS_SQL = f"""WITH {_STORE_SQL}
SELECT model, count(*) AS n, avg(abs(label - prediction)) AS mae, sqrt(avg((label - prediction) ^ 2)) AS rmse,
  CASE WHEN var_pop(label) * count(*) <> 0
       THEN 1 - sum((label - prediction) ^ 2) / (var_pop(label) * count(*)) END AS r2
FROM sc GROUP BY model"""

FOLD_MEAN_MAE_SQL = f"""WITH {_STORE_SQL},
pf AS (SELECT model, fold, avg(abs(label - prediction)) AS m FROM sc WHERE fold IS NOT NULL GROUP BY ALL),
cv AS (SELECT model, CAST(count(*) AS INTEGER) AS folds, avg(m) AS cv_mae FROM pf GROUP BY model),
po AS (SELECT model, avg(abs(label - prediction)) AS pooled_mae FROM sc GROUP BY model)
SELECT po.model, CAST(coalesce(cv.folds, 0) AS INTEGER) AS folds, cv.cv_mae, po.pooled_mae
FROM po LEFT JOIN cv USING (model)"""

PREDICTION_MATRIX_SQL = f"""WITH {_STORE_SQL}
SELECT st.row_id, first(source ORDER BY source NULLS LAST) AS source, max(fold) AS fold,
  CASE WHEN first(source ORDER BY source NULLS LAST) = 'train' THEN any_value(lab.label) END AS label,
  """ + ",\n  ".join(f"max(CASE WHEN model = '{m}' THEN prediction END) AS {m}" for m in spec.STORED_MODELS) + """
FROM st LEFT JOIN lab USING (row_id) GROUP BY st.row_id"""

AVERAGE_BLEND_SQL = f"""WITH {_STORE_SQL}
SELECT row_id, first(source ORDER BY source NULLS LAST) AS source, max(fold) AS fold,
  CAST(count(*) AS INTEGER) AS models, avg(prediction) AS prediction
FROM st GROUP BY row_id"""

_WEIGHTS_VALUES = ", ".join(f"('{m}', {w})" for m, w in spec.DEFAULT_BLEND_WEIGHTS.items())

APPLY_BLEND_SQL = f"""WITH {_STORE_SQL},
w AS (SELECT * FROM (VALUES {_WEIGHTS_VALUES}) t(model, weight) WHERE weight <> 0),
attrs AS (SELECT row_id, first(source ORDER BY source NULLS LAST) AS source, max(fold) AS fold FROM st GROUP BY row_id),
parts AS (SELECT row_id, sum(weight * prediction) AS s, count(*) AS have FROM st JOIN w USING (model) GROUP BY row_id)
SELECT a.row_id, a.source, a.fold,
  CASE WHEN p.have = (SELECT count(*) FROM w) THEN p.s END AS prediction
FROM attrs a LEFT JOIN parts p USING (row_id)"""

RESIDUAL_TABLE_SQL = f"""WITH {_STORE_SQL},
ab AS (SELECT row_id, first(source ORDER BY source NULLS LAST) AS source, max(fold) AS fold,
       avg(prediction) AS prediction FROM st GROUP BY row_id)
SELECT ab.row_id, ab.fold, lab.label AS actual, ab.prediction AS predicted, lab.label - ab.prediction AS residual
FROM ab JOIN lab USING (row_id) WHERE ab.source = 'train'"""

BEST_MODEL_BY_FAMILY_SQL = f"""WITH {_STORE_SQL},
mm AS (SELECT model, avg(abs(label - prediction)) AS mae FROM sc GROUP BY model)
SELECT split_part(model, '_', 1) AS family, arg_min(model, (mae, model)) AS model, min(mae) AS mae,
  CAST(count(*) AS INTEGER) AS models
FROM mm GROUP BY family"""

TABLE_SHAPES_SQL = """
SELECT 'train_rows' AS table_name, count(*) AS rows, count(DISTINCT row_id) AS distinct_row_ids, 14 AS columns FROM train_rows
UNION ALL SELECT 'test_rows', count(*), count(DISTINCT row_id), 13 FROM test_rows
UNION ALL SELECT 'submission_template', count(*), count(DISTINCT row_id), 2 FROM submission_template
UNION ALL SELECT 'fold_predictions', count(*), count(DISTINCT row_id), 5 FROM fold_predictions"""

APPEND_PSEUDO_LABELS_SQL = f"""WITH {_STORE_SQL},
ab AS (SELECT row_id, first(source ORDER BY source NULLS LAST) AS source, avg(prediction) AS prediction
       FROM st GROUP BY row_id)
SELECT row_id, 'train' AS source, Y AS label, false AS pseudo FROM tr WHERE Y IS NOT NULL
UNION ALL
SELECT te.row_id, 'test', ab.prediction, true FROM te JOIN ab ON te.row_id = ab.row_id AND ab.source = 'test'"""

WRITE_SUBMISSION_SQL = f"""WITH {_STORE_SQL},
ab AS (SELECT row_id, first(source ORDER BY source NULLS LAST) AS source, avg(prediction) AS prediction
       FROM st GROUP BY row_id)
SELECT t.row_id, ab.prediction AS Y FROM submission_template t JOIN ab ON t.row_id = ab.row_id AND ab.source = 'test'"""

INPUT_REPEAT_REPORT_SQL = """
WITH d1 AS (SELECT DISTINCT * FROM train_rows),
l1 AS (SELECT row_id, max(received_at) AS m, count(DISTINCT received_at) AS v FROM d1 GROUP BY row_id),
d2 AS (SELECT DISTINCT * FROM test_rows),
l2 AS (SELECT row_id, max(received_at) AS m, count(DISTINCT received_at) AS v FROM d2 GROUP BY row_id)
SELECT 'train_rows' AS table_name, (SELECT count(*) FROM train_rows) AS rows, (SELECT count(*) FROM d1) AS distinct_rows,
  (SELECT count(*) FROM l1) AS row_ids, (SELECT count(*) FROM l1 WHERE v > 1) AS multi_version_row_ids,
  (SELECT count(*) FROM d1 JOIN l1 USING (row_id) WHERE d1.received_at < l1.m) AS superseded_rows
UNION ALL
SELECT 'test_rows', (SELECT count(*) FROM test_rows), (SELECT count(*) FROM d2), (SELECT count(*) FROM l2),
  (SELECT count(*) FROM l2 WHERE v > 1),
  (SELECT count(*) FROM d2 JOIN l2 USING (row_id) WHERE d2.received_at < l2.m)"""


def blend_with_stack(spark: SparkSession, data_dir: str, models: Sequence[str] = tuple(spec.STORED_MODELS),
                     out_path: str | None = None) -> DataFrame:
    """Simplex blend weights over the stored models and the stacked model together, as the run fits them.

    Same rules as ``fit_blend_weights``, with 'Stack_Ridge' (out of fold on the
    store's folds) as one more column. The table is written.
    """
    stack = stack_ridge(spark, data_dir, models).where(F.col("source") == "train").select(
        "row_id", F.col("prediction").alias("Stack_Ridge"))
    rows = _blend_rows(spark, data_dir, models).join(stack, "row_id").cache()
    names = list(models) + ["Stack_Ridge"]
    try:
        w, mae = ensemble.fit_blend(rows, names)
    finally:
        rows.unpersist()
    table = spark.createDataFrame(
        [(m, float(x), bool(x > 0.01), float(mae)) for m, x in zip(names, w)],
        "model string, weight double, shown boolean, blend_mae double",
    )
    path = out_path or run_dir(spark, "blend_weights_with_stack")
    table.write.parquet(path)
    return spark.read.parquet(path)


def top_blend_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The blend weights worth reporting: above one percent, largest first, with their rank."""
    weights = fit_blend_weights(spark, data_dir)
    top = ensemble.top_weights(weights.select("model", "weight"))
    from pyspark.sql import Window

    # At most one row per model: the ordered window runs over the small weight table.
    rank = F.row_number().over(Window.orderBy(F.col("weight").desc(), F.col("model"))).cast("int")
    return top.select(rank.alias("rank"), "model", "weight").orderBy("rank")
