"""A model that scores new rows from its saved files alone.

Saved beside the weights is every value that cleaning needs: median weights, mean
visibilities and known outlet sizes. Training and scoring clean rows by the same
lookups, so a row gets the same prediction alone as among others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast import spec
from shelfcast.operators import ridge
from shelfcast.operators.clean import normalize_labels
from shelfcast.operators.features import category_codes, price_transforms
from shelfcast.operators.ranks import medians, overall_quantiles
from shelfcast.plans.ingest import ingest_test_rows, ingest_train_rows
from shelfcast.session import run_dir

FEATURES = ["X2", "X4", "X6", "Outlet_Age", "X9_ord", "X10_ord", "X11_ord", "Is_Grocery", "MRP_x_OutletType"]


def _lookup(rows: DataFrame, name: str, key: str, value: Column, known: Column) -> DataFrame:
    found = rows.where(F.col(key).isNotNull() & known).groupBy(F.col(key).alias("key")).agg(value.alias("value"))
    return found.select(F.lit(name).alias("name"), "key", F.col("value").cast("string").alias("value"))


def _look_up(rows: DataFrame, lookups: DataFrame, name: str, key: str) -> DataFrame:
    """Adds the key's value in the named lookup, as text, in a column of that name."""
    own = lookups.where(F.col("name") == name).select(F.col("key").alias(key), F.col("value").alias(name))
    return rows.join(own, key, "left")


def fit_lookups(rows: DataFrame) -> DataFrame:
    """(name, key, value): what :func:`clean_by` fills gaps with, each stage of the weights from the stage before."""
    named = lambda table, name, key: table.select(F.lit(name).alias("name"), F.col(key).alias("key"), F.col("value").cast("string").alias("value"))
    by_item = medians(rows, ["X1"], "X2", "value")
    filled = rows.join(by_item, "X1", "left").withColumn("X2", F.coalesce("X2", "value")).drop("value")
    by_type = medians(filled, ["X5"], "X2", "value")
    filled = filled.join(by_type, "X5", "left").withColumn("X2", F.coalesce("X2", "value"))
    overall = (overall_quantiles(filled, "X2", [0.5]) or [None])[0]
    whole = rows.sparkSession.createDataFrame([("weight", "", None if overall is None else repr(overall))], "name string, key string, value string")
    first_size = F.min_by("X9", F.struct(spec.RECEIVED_AT, spec.ID))
    return (
        named(by_item, "item_weight", "X1").unionByName(named(by_type, "type_weight", "X5")).unionByName(whole)
        .unionByName(_lookup(rows, "visibility", "X5", F.avg("X4"), F.col("X4").isNotNull()))
        .unionByName(_lookup(rows, "size", "X7", first_size, F.col("X9").isNotNull()))
    )


def clean_by(rows: DataFrame, lookups: DataFrame) -> DataFrame:
    """The rows cleaned with saved values: weights, zero visibilities, missing sizes and fat labels."""
    out = normalize_labels(rows, "X3")
    for name, key in (("item_weight", "X1"), ("type_weight", "X5"), ("visibility", "X5"), ("size", "X7")):
        out = _look_up(out, lookups, name, key)
    overall = lookups.where("name = 'weight'").first()
    number = lambda name: F.col(name).cast("double")
    return out.withColumns({
        "X2": F.coalesce("X2", number("item_weight"), number("type_weight"), F.lit(overall and overall["value"]).cast("double")),
        "X4": F.when(F.col("X4") == 0, number("visibility")).otherwise(F.col("X4")),
        "X9": F.coalesce("X9", "size", F.lit(spec.DEFAULT_OUTLET_SIZE)),
    }).drop("item_weight", "type_weight", "visibility", "size")


def _features(rows: DataFrame) -> DataFrame:
    made = price_transforms(category_codes(rows))
    return made.select(spec.ID, *(c for c in (spec.LABEL,) if c in rows.columns), *(F.col(c).cast("double").alias(c) for c in FEATURES))


def save_model(rows: DataFrame, folder: str, alpha: float = 5.0) -> None:
    """Fits a ridge on validated training rows and writes ``lookups`` and ``weights`` into the new folder.

    ``weights`` has a row for each feature, with the mean that stands for a missing
    value, and one without a feature for the intercept.
    """
    spark = rows.sparkSession
    fit_lookups(rows).write.parquet(f"{folder}/lookups")
    made = _features(clean_by(rows, spark.read.parquet(f"{folder}/lookups")))
    found = made.agg(*(F.avg(c).alias(c) for c in FEATURES)).first()
    means = {c: found[c] if found[c] is not None else 0.0 for c in FEATURES}
    coefficients = ridge.group_coefficients(made.fillna(means).withColumn("all", F.lit(0)), FEATURES, spec.LABEL, "all", alpha)
    intercept, weights = coefficients.get(0, (0.0, [0.0] * len(FEATURES)))
    lines = [(None, 0.0, float(intercept)), *((c, means[c], float(w)) for c, w in zip(FEATURES, weights, strict=True))]
    spark.createDataFrame(lines, "feature string, mean double, weight double").coalesce(1).write.parquet(f"{folder}/weights")


def score(rows: DataFrame, folder: str) -> DataFrame:
    """(row_id, prediction) of new rows by the model saved in ``folder``."""
    spark = rows.sparkSession
    saved = {r["feature"]: r for r in spark.read.parquet(f"{folder}/weights").collect()}
    made = _features(clean_by(rows, spark.read.parquet(f"{folder}/lookups")))
    prediction = F.lit(saved[None]["weight"])
    for c in FEATURES:
        prediction = prediction + F.lit(saved[c]["weight"]) * F.coalesce(c, F.lit(saved[c]["mean"]))
    return made.select(spec.ID, prediction.alias("prediction"))


def score_from_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trains on the validated training rows, saves the model, and scores the validated test rows from its files."""
    folder = run_dir(spark, "saved_model")
    save_model(ingest_train_rows(spark, data_dir), folder)
    return score(ingest_test_rows(spark, data_dir), folder)
