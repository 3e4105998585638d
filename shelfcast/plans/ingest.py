"""Ingest jobs: curated training and test tables, quarantine, and day-by-day merges.

Each job reads the landing tables with an explicit schema, keeps every row
id's current version, validates it and writes the curated table (and the
quarantine) under a new folder of the session's shared folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast import spec
from shelfcast.operators.clean import union_tagged
from shelfcast.plans.cleaning import CURRENT_CTES_SQL
from shelfcast.session import run_dir
from shelfcast.sources import raw
from shelfcast.sources.ingest import CuratedStore

INITIAL_LOAD_BEFORE = dt.datetime(2026, 4, 1)  # UTC: rows before this form the initial load


def _store(spark: SparkSession, name: str, labelled: bool, root: str | None) -> CuratedStore:
    return CuratedStore(spark, root or run_dir(spark, name), labelled)


def ingest(spark: SparkSession, rows: DataFrame, labelled: bool, root: str | None = None) -> CuratedStore:
    """Merges all rows at once into a new curated store."""
    store = _store(spark, "curated_train" if labelled else "curated_test", labelled, root)
    store.merge_batch(rows)
    return store


def ingest_train_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated training table: valid current versions, one per row id."""
    return ingest(spark, raw.read_train(spark, data_dir), labelled=True).table()


def ingest_test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated test table: valid current versions, one per row id."""
    return ingest(spark, raw.read_test(spark, data_dir), labelled=False).table()


def quarantine_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every invalid current version of both inputs, once per failed rule (written)."""
    train = ingest(spark, raw.read_train(spark, data_dir), labelled=True).quarantine("train")
    test = ingest(spark, raw.read_test(spark, data_dir), labelled=False).quarantine("test")
    path = run_dir(spark, "quarantine")
    train.unionByName(test).write.parquet(path)
    return spark.read.parquet(path)


def upsert_batches(spark: SparkSession, rows: DataFrame, labelled: bool, root: str | None = None,
                   initial_before: dt.datetime = INITIAL_LOAD_BEFORE, repeat_last: bool = True) -> CuratedStore:
    """Initial load, then one merge per later arrival day (UTC) in day order, then the last day again.

    The later rows are first dealt by day into a table of their own, so that a merge reads only its day.
    """
    store = _store(spark, "upsert_train" if labelled else "upsert_test", labelled, root)
    store.merge_batch(rows.where(F.col("received_at") < F.lit(initial_before)))
    path = run_dir(spark, "arrivals")
    later = rows.where(F.col("received_at") >= F.lit(initial_before)).withColumn("_day", F.to_date("received_at"))
    later.repartition("_day").write.partitionBy("_day").parquet(path)
    arrived = spark.read.schema(later.schema).parquet(path)
    days = sorted(row["_day"] for row in arrived.select("_day").distinct().collect())
    for day in [*days, *(days[-1:] if repeat_last else [])]:
        store.merge_batch(arrived.where(F.col("_day") == F.lit(day)))
    return store


def upsert_train_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The curated training table kept current by merging daily arrival batches."""
    return upsert_batches(spark, raw.read_train(spark, data_dir), labelled=True).table()


# ------------------------------------------- the same results in DuckDB SQL, for tests

_RULES_TRAIN = """
  list_filter([
    CASE WHEN X1 IS NULL OR regexp_replace(X1, '^\\s+|\\s+$', '', 'g') = '' THEN 'missing_item' END,
    CASE WHEN X7 IS NULL OR regexp_replace(X7, '^\\s+|\\s+$', '', 'g') = '' THEN 'missing_outlet' END,
    CASE WHEN X6 IS NULL OR X6 <= 0 THEN 'bad_price' END,
    CASE WHEN X8 IS NULL OR X8 < 1900 OR X8 > 2026 THEN 'bad_year' END,
    CASE WHEN Y IS NULL THEN 'missing_label' END,
    CASE WHEN Y < 0 THEN 'negative_label' END], lambda r: r IS NOT NULL) AS reasons"""

_RULES_TEST = """
  list_filter([
    CASE WHEN X1 IS NULL OR regexp_replace(X1, '^\\s+|\\s+$', '', 'g') = '' THEN 'missing_item' END,
    CASE WHEN X7 IS NULL OR regexp_replace(X7, '^\\s+|\\s+$', '', 'g') = '' THEN 'missing_outlet' END,
    CASE WHEN X6 IS NULL OR X6 <= 0 THEN 'bad_price' END,
    CASE WHEN X8 IS NULL OR X8 < 1900 OR X8 > 2026 THEN 'bad_year' END], lambda r: r IS NOT NULL) AS reasons"""

_CHECKED_SQL = f"""{CURRENT_CTES_SQL},
trv AS (SELECT *, {_RULES_TRAIN} FROM tr),
tev AS (SELECT *, {_RULES_TEST} FROM te)"""

INGEST_TRAIN_ROWS_SQL = f"""WITH {_CHECKED_SQL}
SELECT row_id, X1, X2, X3, X4, X5, X6, X7, X8, X9, X10, X11, Y, received_at FROM trv WHERE len(reasons) = 0"""

INGEST_TEST_ROWS_SQL = f"""WITH {_CHECKED_SQL}
SELECT row_id, X1, X2, X3, X4, X5, X6, X7, X8, X9, X10, X11, received_at FROM tev WHERE len(reasons) = 0"""

QUARANTINE_BAD_ROWS_SQL = f"""WITH {_CHECKED_SQL}
SELECT 'train' AS source, row_id, unnest(reasons) AS reason, received_at FROM trv WHERE len(reasons) > 0
UNION ALL
SELECT 'test', row_id, unnest(reasons), received_at FROM tev WHERE len(reasons) > 0"""


def load_delivered_rows(spark: SparkSession, train_path: str, test_path: str) -> DataFrame:
    """All delivered rows of a training and a test file, CSV or Parquet, in one table with their source.

    Repeats and older versions are kept; rows to predict have a NULL label.
    """
    rows = union_tagged(raw.read_rows(spark, train_path, labelled=True), raw.read_rows(spark, test_path, labelled=False))
    return rows.select(spec.SOURCE, *raw.TRAIN_SCHEMA.names)
