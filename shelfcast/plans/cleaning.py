"""Cleaning jobs: the tagged population, each cleaning rule, and the cleaned table.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds the landing
tables ``train_rows.parquet`` and ``test_rows.parquet``. The ``*_SQL``
constants state the same results in DuckDB SQL over views named like the
tables; the tests compare both.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfcast import spec
from shelfcast.operators import clean as C
from shelfcast.session import remove_run_dir, run_dir
from shelfcast.sources import raw

OUTPUT_COLUMNS = [spec.ID, spec.SOURCE] + spec.FEATURE_COLUMNS_RAW + [spec.LABEL]


#: Columns that the cleaning rule of a column looks at beside it.
RULE_INPUTS = {"X2": ["X1", "X5"], "X4": ["X5"], "X9": ["X7"]}


def population(spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Current versions of train and test rows, tagged, keeping ``received_at`` for ordering.

    Only ``columns`` are read, if given.
    """
    return C.union_tagged(raw.current_train(spark, data_dir, columns), raw.current_test(spark, data_dir, columns))


def clean_columns(spark: SparkSession, data_dir: str, columns: Sequence[str], written: bool = False) -> DataFrame:
    """row_id, source and the given columns of all current rows, cleaned.

    Only these columns and those that their rules look at are read. The result
    is a lazy plan; a job that goes over it many times asks for a ``written``
    table. With item weights the current versions are written first in any case,
    as the three medians refer to them eight times.
    """
    needed = {*columns, *(x for c in columns for x in RULE_INPUTS.get(c, []))}
    rows = population(spark, data_dir, sorted(needed))
    if "X2" in needed:
        rows = _written(spark, rows, "current_rows")
    out = C.clean(rows).select(spec.ID, spec.SOURCE, *columns)
    return _written(spark, out, "clean_columns") if written else out


def _written(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    path = run_dir(spark, name)
    rows.write.parquet(path)
    return spark.read.parquet(path)


def union_tagged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The population every cleaning and feature statistic is computed over."""
    return population(spark, data_dir).select(*OUTPUT_COLUMNS)


def normalize_fat_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """X3 with 'LF' and 'low fat' mapped to 'Low Fat' and 'reg' to 'Regular'."""
    return clean_columns(spark, data_dir, ["X3"]).select(spec.ID, "X3")


def impute_item_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """X2 filled by item median, then item-type median, then the overall median."""
    return clean_columns(spark, data_dir, ["X2"]).select(spec.ID, "X2")


def approx_impute_item_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same three-stage fill with approximate medians (values of the group, rank error 1e-4)."""
    rows = _written(spark, population(spark, data_dir, ["X1", "X2", "X5"]), "current_rows")
    return C.clean(rows, exact=False).select(spec.ID, "X2")


def fix_zero_visibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero X4 replaced by its item type's mean visibility (zeros counted)."""
    return clean_columns(spark, data_dir, ["X4"]).select(spec.ID, "X4")


def impute_outlet_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing X9 from the outlet's first known size (train first, then arrival), else 'Small'."""
    return clean_columns(spark, data_dir, ["X9"]).select(spec.ID, "X9")


def write_clean_rows(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Writes the cleaned table with all columns and returns it read back.

    ``out_path`` must not exist yet; it defaults to a new folder under the
    session's shared folder. The current versions are picked once, into a table
    that is removed when the cleaned one is complete.
    """
    path, current = out_path or run_dir(spark, "clean_rows"), run_dir(spark, "current_rows")
    population(spark, data_dir).write.parquet(current)
    C.clean(spark.read.parquet(current)).select(*OUTPUT_COLUMNS).write.parquet(path)
    remove_run_dir(spark, current)
    return spark.read.parquet(path)


def clean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned train-and-test table that the feature table starts from (written)."""
    return write_clean_rows(spark, data_dir)


# ------------------------------------------- the same results in DuckDB SQL, for tests

CURRENT_CTES_SQL = """
tr AS (
  SELECT row_id, X1, CASE WHEN isnan(X2) THEN NULL ELSE X2 END AS X2, X3,
         CASE WHEN isnan(X4) THEN NULL ELSE X4 END AS X4, X5,
         CASE WHEN isnan(X6) THEN NULL ELSE X6 END AS X6, X7, X8, X9, X10, X11,
         CASE WHEN isnan(Y) THEN NULL ELSE Y END AS Y, received_at
  FROM train_rows
  QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY received_at DESC) = 1
),
te AS (
  SELECT row_id, X1, CASE WHEN isnan(X2) THEN NULL ELSE X2 END AS X2, X3,
         CASE WHEN isnan(X4) THEN NULL ELSE X4 END AS X4, X5,
         CASE WHEN isnan(X6) THEN NULL ELSE X6 END AS X6, X7, X8, X9, X10, X11,
         CAST(NULL AS DOUBLE) AS Y, received_at
  FROM test_rows
  QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY received_at DESC) = 1
),
pop AS (
  SELECT row_id, 'train' AS source, X1, X2, X3, X4, X5, X6, X7, X8, X9, X10, X11, Y, received_at FROM tr
  UNION ALL
  SELECT row_id, 'test' AS source, X1, X2, X3, X4, X5, X6, X7, X8, X9, X10, X11, Y, received_at FROM te
)"""

UNION_TAGGED_ROWS_SQL = f"""
WITH {CURRENT_CTES_SQL}
SELECT row_id, source, X1, X2, X3, X4, X5, X6, X7, X8, X9, X10, X11, Y FROM pop
"""

NORMALIZE_FAT_LABELS_SQL = f"""
WITH {CURRENT_CTES_SQL}
SELECT row_id,
       CASE X3 WHEN 'LF' THEN 'Low Fat' WHEN 'low fat' THEN 'Low Fat' WHEN 'reg' THEN 'Regular' ELSE X3 END AS X3
FROM pop
"""

CLEAN_STEPS_SQL = f"""
{CURRENT_CTES_SQL},
w1 AS (
  SELECT *, coalesce(X2, CASE WHEN X1 IS NOT NULL THEN median(X2) OVER (PARTITION BY X1) END) AS X2a FROM pop
),
w2 AS (
  SELECT *, coalesce(X2a, CASE WHEN X5 IS NOT NULL THEN median(X2a) OVER (PARTITION BY X5) END) AS X2b FROM w1
),
w3 AS (SELECT *, coalesce(X2b, median(X2b) OVER ()) AS X2c FROM w2),
known AS (
  SELECT X7, first(X9 ORDER BY CASE WHEN source = 'train' THEN 0 ELSE 1 END, received_at, row_id) AS k
  FROM pop WHERE X9 IS NOT NULL AND X7 IS NOT NULL GROUP BY X7
),
cleaned AS (
  SELECT w3.row_id, w3.source, w3.X1, w3.X2c AS X2,
         CASE w3.X3 WHEN 'LF' THEN 'Low Fat' WHEN 'low fat' THEN 'Low Fat' WHEN 'reg' THEN 'Regular'
                    ELSE w3.X3 END AS X3,
         CASE WHEN w3.X4 = 0 THEN (CASE WHEN w3.X5 IS NOT NULL THEN avg(w3.X4) OVER (PARTITION BY w3.X5) END)
              ELSE w3.X4 END AS X4,
         w3.X5, w3.X6, w3.X7, w3.X8, coalesce(w3.X9, known.k, 'Small') AS X9, w3.X10, w3.X11, w3.Y
  FROM w3 LEFT JOIN known ON w3.X7 = known.X7
)"""

IMPUTE_ITEM_WEIGHT_SQL = f"WITH {CLEAN_STEPS_SQL}\nSELECT row_id, X2 FROM cleaned"
FIX_ZERO_VISIBILITY_SQL = f"WITH {CLEAN_STEPS_SQL}\nSELECT row_id, X4 FROM cleaned"
IMPUTE_OUTLET_SIZE_SQL = f"WITH {CLEAN_STEPS_SQL}\nSELECT row_id, X9 FROM cleaned"
CLEAN_ROWS_SQL = (
    f"WITH {CLEAN_STEPS_SQL}\n"
    "SELECT row_id, source, X1, X2, X3, X4, X5, X6, X7, X8, X9, X10, X11, Y FROM cleaned"
)
