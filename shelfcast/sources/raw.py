"""Raw landing tables: explicit schemas, NaN handling and current versions.

Every landing table may hold the same delivery twice and several versions of
one row id; the version with the greatest ``received_at`` is current.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast import spec
from shelfcast.functions.columns import nan_to_null
from shelfcast.session import table_path

_FEATURES = [
    T.StructField("X1", T.StringType()),
    T.StructField("X2", T.DoubleType()),
    T.StructField("X3", T.StringType()),
    T.StructField("X4", T.DoubleType()),
    T.StructField("X5", T.StringType()),
    T.StructField("X6", T.DoubleType()),
    T.StructField("X7", T.StringType()),
    T.StructField("X8", T.IntegerType()),
    T.StructField("X9", T.StringType()),
    T.StructField("X10", T.StringType()),
    T.StructField("X11", T.StringType()),
]

TRAIN_SCHEMA = T.StructType(
    [T.StructField("row_id", T.LongType())]
    + _FEATURES
    + [T.StructField("Y", T.DoubleType()), T.StructField("received_at", T.TimestampType())]
)
TEST_SCHEMA = T.StructType(
    [T.StructField("row_id", T.LongType())] + _FEATURES + [T.StructField("received_at", T.TimestampType())]
)
TEMPLATE_SCHEMA = T.StructType([T.StructField("row_id", T.LongType()), T.StructField("Y", T.DoubleType())])
PREDICTION_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("fold", T.IntegerType()),
        T.StructField("model", T.StringType()),
        T.StructField("prediction", T.DoubleType()),
    ]
)


#: Quotes inside quoted text are doubled, and a backslash is a character like any other.
CSV_FORMAT = {
    "header": True, "multiLine": True, "quote": '"', "escape": '"', "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Reads Parquet, or headered CSV when the path ends in ``.csv``, with an explicit schema.

    CSV columns may come in any order. Those that the schema lacks are left out,
    and those that the file lacks (a test file has no label) are NULL. Empty fields
    are NULL, all other text stays as it is, line breaks in quotes included;
    timestamps are UTC. A field that its column's type cannot hold is an error.
    """
    if path.lower().endswith(".csv"):
        header = spark.read.options(**CSV_FORMAT).csv(path).columns
        types = {f.name: f.dataType for f in schema.fields}
        present = T.StructType([T.StructField(c, types.get(c, T.StringType())) for c in header])
        df = spark.read.options(**CSV_FORMAT).option("mode", "FAILFAST").schema(present).csv(path)
        return df.select(*[F.col(f.name) if f.name in header else F.lit(None).cast(f.dataType).alias(f.name)
                           for f in schema.fields])
    return spark.read.schema(schema).parquet(path)


def read_rows(spark: SparkSession, path: str, labelled: bool) -> DataFrame:
    """Reads a landing table with an explicit schema; NaN in numeric columns becomes NULL."""
    schema = TRAIN_SCHEMA if labelled else TEST_SCHEMA
    return clean_nans(read_table(spark, path, schema))


def clean_nans(df: DataFrame) -> DataFrame:
    numeric = [c for c in spec.NUMERIC_RAW + [spec.LABEL] if c in df.columns]
    return df.withColumns({c: nan_to_null(c) for c in numeric})


def read_train(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_rows(spark, table_path(data_dir, "train_rows"), labelled=True)


def read_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_rows(spark, table_path(data_dir, "test_rows"), labelled=False)


def read_template(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(TEMPLATE_SCHEMA).parquet(table_path(data_dir, "submission_template"))


def read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(PREDICTION_SCHEMA).parquet(table_path(data_dir, "fold_predictions"))


def current_versions(df: DataFrame, key: str = spec.ID, order: str = spec.RECEIVED_AT) -> DataFrame:
    """One row per key: the version with the greatest ``order`` value.

    ``max_by`` combines map-side, so a row id delivered many times never gathers
    more than one candidate per task before the shuffle. Fixed-width columns are
    hash-aggregated; text columns need a sort within the tasks. Select the columns
    first: all that ``df`` has are read. Versions of one key never share an
    ``order`` value, and equal ones are exact copies, so the pick is unique.
    """
    cols = [c for c in df.columns if c != key]
    fixed = (T.NumericType, T.BooleanType, T.TimestampType, T.DateType)
    if all(isinstance(df.schema[c].dataType, fixed) for c in cols):
        # Fixed-width values only (labels, timestamps): one max_by per column keeps a hash aggregate.
        picked = df.groupBy(key).agg(*[F.max_by(F.col(c), F.col(order)).alias(c) for c in cols if c != order],
                                     F.max(order).alias(order))
        return picked.select(key, *cols)
    picked = df.groupBy(key).agg(F.max_by(F.struct(*cols), F.col(order)).alias("_v"))
    return picked.select(key, *[F.col(f"_v.{c}").alias(c) for c in cols])


def _current(rows: DataFrame, columns: Sequence[str] | None) -> DataFrame:
    if columns is not None:
        rows = rows.select(spec.ID, *[c for c in rows.columns if c in columns], spec.RECEIVED_AT)
    return current_versions(rows)


def current_train(spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Current training rows with all columns, or with id, ``columns`` and arrival time only."""
    return _current(read_train(spark, data_dir), columns)


def current_test(spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Current rows to predict; ``columns`` as for the training rows, without the label."""
    return _current(read_test(spark, data_dir), columns)


def current_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """(row_id, Y) of every current training version with a usable label."""
    train = read_train(spark, data_dir).select(spec.ID, spec.LABEL, spec.RECEIVED_AT)
    cur = current_versions(train)
    return cur.where(F.col(spec.LABEL).isNotNull()).select(spec.ID, spec.LABEL)
