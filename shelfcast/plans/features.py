"""Feature jobs over the cleaned table, and the model-ready feature table.

Each job reads only its own columns of the landing tables in ``data_dir`` and
cleans those; jobs that go over their rows many times write them once. ``build_feature_table`` assembles all of them with one
aggregate per key set: outlet, item type, item, (item, outlet) and
(type, outlet) statistics are each computed once and joined once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast import spec
from shelfcast.functions.columns import safe_ratio
from shelfcast.functions.folds import fold_of, fold_sql
from shelfcast.operators import binning, encoders, grouped, label_stats
from shelfcast.operators.features import category_codes as _codes
from shelfcast.operators.features import align_columns, category_keys
from shelfcast.operators.features import price_transforms as _transforms
from shelfcast.operators.ranks import medians
from shelfcast.plans.cleaning import CLEAN_STEPS_SQL, CURRENT_CTES_SQL, clean_columns, write_clean_rows
from shelfcast.session import run_dir
from shelfcast.sources import raw

CODE_COLUMNS = ["Outlet_Age", "Item_Cat", "X9_ord", "X10_ord", "X11_ord", "Is_Grocery", "Cat_x_Outlet"]
TRANSFORM_COLUMNS = [
    "MRP_x_OutletType", "MRP_x_Grocery", "MRP_x_OutletAge", "MRP_x_Tier", "MRP_x_Size",
    "Weight_x_MRP", "MRP_squared", "Log_MRP", "Sqrt_MRP", "Price_Per_Weight",
]


#: What item category, category-by-outlet key and the other codes are made from.
CODE_INPUTS = ["X1", "X8", "X9", "X10", "X11"]
INDICATOR_INPUTS = ["X1", "X3", "X5", "X7", "X11"]
ENCODER_INPUTS = ["X1", "X5", "X6", "X7", "X10", "X11", spec.LABEL]
LABEL_STAT_INPUTS = ["X1", "X5", "X7", spec.LABEL]


def with_folds(df: DataFrame) -> DataFrame:
    """Adds fold_5 and fold_10 to labelled training rows (NULL elsewhere)."""
    labelled = (F.col(spec.SOURCE) == F.lit("train")) & F.col(spec.LABEL).isNotNull()
    return df.withColumns(
        {
            "fold_5": F.when(labelled, fold_of(spec.ID, spec.ENCODING_FOLDS, spec.SEED)),
            "fold_10": F.when(labelled, fold_of(spec.ID, spec.MODEL_FOLDS, spec.SEED)),
        }
    )


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outlet age, item category, ordinal codes, grocery flag, category-by-outlet-type key."""
    return _codes(clean_columns(spark, data_dir, CODE_INPUTS)).select(spec.ID, *CODE_COLUMNS)


def price_transforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price interactions, powers and price per weight."""
    return _transforms(_codes(clean_columns(spark, data_dir, [*CODE_INPUTS, "X2", "X6"]))).select(spec.ID, *TRANSFORM_COLUMNS)


def assign_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 5-fold and 10-fold split of labelled current training rows."""
    train = raw.read_train(spark, data_dir).select(spec.ID, spec.LABEL, spec.RECEIVED_AT)
    lab = raw.current_versions(train).where(F.col(spec.LABEL).isNotNull())
    return lab.select(
        spec.ID,
        fold_of(spec.ID, spec.ENCODING_FOLDS, spec.SEED).alias("fold_5"),
        fold_of(spec.ID, spec.MODEL_FOLDS, spec.SEED).alias("fold_10"),
    )


def price_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price decile bins (exact interpolated edges, right-closed, repeated edges merged)."""
    return binning.quantile_bin(clean_columns(spark, data_dir, ["X6"]), "X6", "MRP_bin").select(spec.ID, "MRP_bin")


def approx_price_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price decile bins from approximate edges (rank error 1e-4 of n)."""
    return binning.quantile_bin(clean_columns(spark, data_dir, ["X6"]), "X6", "MRP_bin", exact=False).select(
        spec.ID, "MRP_bin"
    )


def outlet_price_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price against its outlet: deviation, ratio, diversity, item count, deviation within type."""
    out = grouped.outlet_price_features(clean_columns(spark, data_dir, ["X1", "X5", "X6", "X7"]))
    return out.select(
        spec.ID, "MRP_dev_outlet", "MRP_ratio_outlet", "Outlet_price_diversity", "Outlet_item_count",
        "MRP_dev_type_outlet",
    )


def price_rank_in_outlet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average-tie percentile rank of the price within its outlet."""
    out = grouped.group_pct_rank(clean_columns(spark, data_dir, ["X6", "X7"]), "X6", "X7", "MRP_pct_in_outlet")
    return out.select(spec.ID, "MRP_pct_in_outlet")


def item_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item price statistics, deviation from the item mean, item-at-outlet frequency."""
    out = grouped.item_price_stats(clean_columns(spark, data_dir, ["X1", "X6", "X7"]))
    return out.select(
        spec.ID, "Item_MRP_mean", "Item_MRP_std", "Item_MRP_min", "Item_MRP_max", "MRP_dev_from_item_mean",
        "Item_Outlet_freq",
    )


def visibility_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visibility against its item type's and its outlet's mean."""
    df = clean_columns(spark, data_dir, ["X4", "X5", "X7"])
    out = grouped.visibility_ratio(df)
    vis = grouped.group_aggregate(df, ["X7"], [F.avg("X4").alias("_m")])
    out = out.join(vis, "X7", "left").withColumn("Vis_dev_outlet", F.col("X4") - F.col("_m"))
    return out.select(spec.ID, "Vis_Ratio", "Vis_dev_outlet")


def _encoded_base(df: DataFrame) -> DataFrame:
    """Cleaned rows with category keys and the price decile, the inputs of the encoders."""
    return binning.quantile_bin(category_keys(df), "X6", "MRP_bin")


def one_hot_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """(row_id, feature) indicators of six categorical columns, first sorted level dropped."""
    return encoders.one_hot_long(category_keys(clean_columns(spark, data_dir, INDICATOR_INPUTS, written=True)), spec.ONE_HOT)


def smoothed_target_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothed label-mean lookup (strength 20) for the seven encoded columns."""
    base = _encoded_base(clean_columns(spark, data_dir, ENCODER_INPUTS, written=True))
    labelled = base.where((F.col(spec.SOURCE) == "train") & F.col(spec.LABEL).isNotNull())
    return encoders.target_encoding_table(labelled, spec.TARGET_ENCODED)


def encoding_strengths(spark: SparkSession, data_dir: str, strengths: Sequence[int] = (1, 5, 10, 20, 50, 100, 200)) -> DataFrame:
    """Out-of-fold error of each encoded column by smoothing strength, on the folds of the prediction store."""
    base = _encoded_base(clean_columns(spark, data_dir, ENCODER_INPUTS, written=True))
    folds = raw.read_predictions(spark, data_dir).groupBy(spec.ID).agg(F.min("fold").alias("fold")).where("fold is not null")
    labelled = base.where((F.col(spec.SOURCE) == "train") & F.col(spec.LABEL).isNotNull()).join(folds, spec.ID)
    return encoders.smoothing_errors(labelled, spec.TARGET_ENCODED, strengths)


def oof_target_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven encodings per row; a labelled row uses only labels outside its fold of five."""
    base = with_folds(_encoded_base(clean_columns(spark, data_dir, ENCODER_INPUTS, written=True))).withColumnRenamed("fold_5", "fold")
    return encoders.oof_target_encoding(base, spec.TARGET_ENCODED, "fold")


def label_stats_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outlet, type and item label statistics (own label included) on every row."""
    out = label_stats.label_stats_features(clean_columns(spark, data_dir, LABEL_STAT_INPUTS, written=True))
    return out.select(spec.ID, *label_stats.LABEL_STAT_COLUMNS)


def label_stats_oof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label statistics without self-leakage: each labelled row uses other folds of ten."""
    df = with_folds(clean_columns(spark, data_dir, LABEL_STAT_INPUTS, written=True)).withColumnRenamed("fold_10", "fold")
    out = label_stats.label_stats_oof(df, "fold", spec.MODEL_FOLDS)
    return out.select(spec.ID, "fold", *label_stats.LABEL_STAT_COLUMNS)


def feature_matrix_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and test row counts and the number of model features including indicators."""
    df = category_keys(clean_columns(spark, data_dir, INDICATOR_INPUTS))
    counts = df.agg(
        F.count_if(F.col(spec.SOURCE) == "train").alias("train_rows_n"),
        F.count_if(F.col(spec.SOURCE) == "test").alias("test_rows_n"),
    )
    levels = encoders.level_counts(df, spec.ONE_HOT).agg(
        F.coalesce(F.sum(F.greatest(F.col("levels") - 1, F.lit(0))), F.lit(0)).cast("bigint")
    ).scalar()
    out = counts.withColumns(
        {"indicator_columns": levels, "numeric_columns": F.lit(len(spec.NUMERIC_FEATURES))}
    )
    return out.select(
        "train_rows_n", "test_rows_n", "numeric_columns", "indicator_columns",
        (F.col("numeric_columns") + F.col("indicator_columns")).cast("bigint").alias("features"),
    )


# ------------------------------------------------------------- feature table

def feature_table(clean: DataFrame, label_features: bool = True, also: Sequence[str] = ()) -> DataFrame:
    """All 48 numeric features plus the categorical columns behind the indicators.

    One row per row_id with source, Y, fold_5 and fold_10. Every group statistic
    is aggregated from the cleaned rows, one aggregate per key set, and
    joined back once: outlet (price mean and std, item count, visibility
    mean, label stats), item type (visibility mean, label stats), item (price
    stats, label stats), (item, outlet) and (type, outlet). Target encodings
    join per column from one lookup of (value, fold) rows. The keys with the most
    values are joined first and row-level features (codes, transforms, deciles,
    folds) are added after that, so rows have few columns while they are shuffled. The base is
    referenced a fixed number of times, so the plan does not grow with the
    number of features. Without ``label_features``, those that labels go into are
    left out. ``also`` names cleaned columns to keep beside the features.
    """
    edges = binning.quantile_edges(clean, "X6")
    coded = lambda rows: with_folds(_codes(rows).withColumn("MRP_bin", binning.bin_by_edges(F.col("X6"), edges)))
    base = coded(clean)
    lab = (F.col(spec.SOURCE) == "train") & F.col(spec.LABEL).isNotNull()
    y = F.when(lab, F.col(spec.LABEL))
    outlet = grouped.group_aggregate(base, ["X7"], [
        F.avg("X6").alias("_om"),
        F.coalesce(F.stddev_samp("X6"), F.when(F.count("X6") > 0, F.lit(0.0))).alias("_os"),
        F.count("X1").alias("Outlet_item_count"),
        F.avg("X4").alias("_ov"),
    ] + ([] if not label_features else [
        F.avg(y).alias("Out_Y_mean"), F.stddev_samp(y).alias("Out_Y_std"),
    ]))
    itype = grouped.group_aggregate(base, ["X5"], [F.avg("X4").alias("_tv")] + ([] if not label_features else [
        F.avg(y).alias("Item_Y_mean"), F.stddev_samp(y).alias("Item_Y_std"),
    ]))
    item = grouped.group_aggregate(base, ["X1"], [
        F.avg("X6").alias("Item_MRP_mean"), F.stddev_samp("X6").alias("Item_MRP_std"),
        F.min("X6").alias("Item_MRP_min"), F.max("X6").alias("Item_MRP_max"),
    ] + ([] if not label_features else [
        F.avg(y).alias("ItemID_Y_mean"), F.stddev_samp(y).alias("ItemID_Y_std"), F.count(y).alias("ItemID_count"),
    ]))
    item_outlet = grouped.group_aggregate(base, ["X1", "X7"], [F.count("X6").alias("Item_Outlet_freq")])
    type_outlet = grouped.group_aggregate(base, ["X5", "X7"], [F.avg("X6").alias("_tom")])
    rank = grouped.pct_rank_lookup(base, "X6", "X7", "MRP_pct_in_outlet")
    out = (
        clean.join(item_outlet, ["X1", "X7"], "left")
        .join(item, "X1", "left")
        .join(rank, ["X7", "X6"], "left")
        .join(type_outlet, ["X5", "X7"], "left")
        .join(outlet, "X7", "left")
        .join(itype, "X5", "left")
    )
    out = _transforms(coded(out))
    if label_features:
        out = out.join(medians(base.where(lab), ["X7"], spec.LABEL, "Out_Y_med"), "X7", "left")
        out = encoders.attach_oof_encodings(
            out.withColumn("fold", F.col("fold_5")), spec.TARGET_ENCODED, "fold",
            stats_from=base.withColumn("fold", F.col("fold_5")),
        ).drop("fold")
    x6 = F.col("X6")
    out = out.withColumns({
        "MRP_dev_outlet": x6 - F.col("_om"),
        "MRP_ratio_outlet": safe_ratio(x6, F.col("_om"), spec.EPS),
        "Outlet_price_diversity": safe_ratio(F.col("_os"), F.col("_om"), spec.EPS),
        "Vis_dev_outlet": F.col("X4") - F.col("_ov"),
        "MRP_dev_type_outlet": x6 - F.col("_tom"),
        "Vis_Ratio": safe_ratio("X4", "_tv", spec.EPS),
        "MRP_dev_from_item_mean": x6 - F.col("Item_MRP_mean"),
    })
    if label_features:
        out = out.withColumns({
            "ItemID_Y_std": F.coalesce(F.col("ItemID_Y_std"), F.lit(0.0)),
            "ItemID_count": F.coalesce(F.col("ItemID_count"), F.lit(0)).cast("bigint"),
        })
    numeric = [c for c in spec.NUMERIC_FEATURES if label_features or c not in spec.LABEL_FEATURES]
    keep = [spec.ID, spec.SOURCE, spec.LABEL, "fold_5", "fold_10", *numeric, *spec.ONE_HOT]
    return out.select(*dict.fromkeys([*keep, *also]))


def write_feature_table(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Builds the feature table from the landing tables, writes it and reads it back.

    ``indicators`` lists the positions of a row's values in the dictionary of
    levels, which stands beside the table, in ``<path>_levels``.
    """
    path = out_path or run_dir(spark, "feature_table")
    clean = write_clean_rows(spark, data_dir)
    encoders.level_dictionary(category_keys(clean), spec.ONE_HOT).write.parquet(f"{path}_levels")
    table = encoders.indicator_positions(feature_table(clean), spark.read.parquet(f"{path}_levels"), spec.ONE_HOT)
    table.write.parquet(path)
    return spark.read.parquet(path)


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw training and test rows to the model-ready feature table (written)."""
    return write_feature_table(spark, data_dir)


def split_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training inputs with labels and test inputs without: numbers and indicators, no text.

    Returned as one table with a ``split`` column ('train' or 'test') and the same
    columns in the same order on both sides; test rows carry a NULL label. Training
    rows without a label are on neither side.
    """
    test = F.col(spec.SOURCE) == "test"
    rows = build_feature_table(spark, data_dir).where(test | F.col(spec.LABEL).isNotNull())
    rows = rows.withColumns({"split": F.when(test, "test").otherwise("train"), spec.LABEL: F.when(~test, F.col(spec.LABEL))})
    return align_columns(rows, ["split", spec.ID, *spec.NUMERIC_FEATURES, "indicators", spec.LABEL])


# ------------------------------------------- the same results in DuckDB SQL, for tests

_CODES_SQL = """
coded AS (
  SELECT *,
    CAST(2026 - X8 AS INTEGER) AS Outlet_Age,
    substr(X1, 1, 2) AS Item_Cat,
    CAST(CASE X9 WHEN 'Small' THEN 0 WHEN 'Medium' THEN 1 WHEN 'High' THEN 2 END AS INTEGER) AS X9_ord,
    CAST(CASE X10 WHEN 'Tier 1' THEN 0 WHEN 'Tier 2' THEN 1 WHEN 'Tier 3' THEN 2 END AS INTEGER) AS X10_ord,
    CAST(CASE X11 WHEN 'Grocery Store' THEN 0 WHEN 'Supermarket Type1' THEN 1
                  WHEN 'Supermarket Type2' THEN 2 WHEN 'Supermarket Type3' THEN 3 END AS INTEGER) AS X11_ord,
    CAST(CASE WHEN X11 = 'Grocery Store' THEN 1 ELSE 0 END AS INTEGER) AS Is_Grocery,
    concat(coalesce(substr(X1, 1, 2), 'nan'), '_', coalesce(X11, 'nan')) AS Cat_x_Outlet
  FROM cleaned
),
edges AS (
  SELECT list_sort(list_distinct(quantile_cont(X6, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]))) AS e
  FROM cleaned
),
binned AS (
  SELECT coded.*,
    CAST(CASE WHEN X6 IS NULL OR len(e) < 2 THEN NULL
              ELSE len(list_filter(e[2:len(e) - 1], lambda x: x < X6)) END AS INTEGER) AS MRP_bin
  FROM coded CROSS JOIN edges
)"""

FEATURE_CTES_SQL = f"{CLEAN_STEPS_SQL},{_CODES_SQL}"

CATEGORY_CODES_SQL = f"""WITH {FEATURE_CTES_SQL}
SELECT row_id, Outlet_Age, Item_Cat, X9_ord, X10_ord, X11_ord, Is_Grocery, Cat_x_Outlet FROM coded"""

PRICE_TRANSFORMS_SQL = f"""WITH {FEATURE_CTES_SQL}
SELECT row_id,
  X6 * X11_ord AS MRP_x_OutletType, X6 * Is_Grocery AS MRP_x_Grocery, X6 * Outlet_Age AS MRP_x_OutletAge,
  X6 * X10_ord AS MRP_x_Tier, X6 * X9_ord AS MRP_x_Size, X2 * X6 AS Weight_x_MRP, X6 * X6 AS MRP_squared,
  CASE WHEN X6 > -1 THEN ln(1 + X6) END AS Log_MRP,
  CASE WHEN X6 >= 0 THEN sqrt(X6) END AS Sqrt_MRP,
  CASE WHEN X2 + 0.001 <> 0 THEN X6 / (X2 + 0.001) END AS Price_Per_Weight
FROM coded"""

ASSIGN_FOLDS_SQL = f"""WITH {CURRENT_CTES_SQL}
SELECT row_id, {fold_sql('row_id', 5)} AS fold_5, {fold_sql('row_id', 10)} AS fold_10
FROM tr WHERE Y IS NOT NULL"""

PRICE_DECILES_SQL = f"""WITH {FEATURE_CTES_SQL}
SELECT row_id, MRP_bin FROM binned"""

OUTLET_PRICE_FEATURES_SQL = f"""WITH {FEATURE_CTES_SQL},
o AS (
  SELECT X7, avg(X6) AS m, coalesce(stddev_samp(X6), CASE WHEN count(X6) > 0 THEN 0.0 END) AS s,
         count(X1) AS c
  FROM cleaned WHERE X7 IS NOT NULL GROUP BY X7
),
t AS (SELECT X5, X7, avg(X6) AS tm FROM cleaned WHERE X5 IS NOT NULL AND X7 IS NOT NULL GROUP BY X5, X7)
SELECT cleaned.row_id, X6 - o.m AS MRP_dev_outlet,
  CASE WHEN o.m + 0.001 <> 0 THEN X6 / (o.m + 0.001) END AS MRP_ratio_outlet,
  CASE WHEN o.m + 0.001 <> 0 THEN o.s / (o.m + 0.001) END AS Outlet_price_diversity,
  o.c AS Outlet_item_count,
  X6 - t.tm AS MRP_dev_type_outlet
FROM cleaned LEFT JOIN o ON cleaned.X7 = o.X7 LEFT JOIN t ON cleaned.X5 = t.X5 AND cleaned.X7 = t.X7"""

PRICE_RANK_IN_OUTLET_SQL = f"""WITH {FEATURE_CTES_SQL},
r AS (
  SELECT row_id,
    (rank() OVER (PARTITION BY X7 ORDER BY X6) + (count(*) OVER (PARTITION BY X7, X6) - 1) / 2.0)
      / count(*) OVER (PARTITION BY X7) AS p
  FROM cleaned WHERE X6 IS NOT NULL AND X7 IS NOT NULL
)
SELECT cleaned.row_id, CAST(r.p AS DOUBLE) AS MRP_pct_in_outlet FROM cleaned LEFT JOIN r USING (row_id)"""

ITEM_PRICE_STATS_SQL = f"""WITH {FEATURE_CTES_SQL},
i AS (
  SELECT X1, avg(X6) AS mean, stddev_samp(X6) AS std, min(X6) AS mn, max(X6) AS mx
  FROM cleaned WHERE X1 IS NOT NULL GROUP BY X1
),
f AS (SELECT X1, X7, count(X6) AS c FROM cleaned WHERE X1 IS NOT NULL AND X7 IS NOT NULL GROUP BY X1, X7)
SELECT cleaned.row_id, i.mean AS Item_MRP_mean, i.std AS Item_MRP_std, i.mn AS Item_MRP_min,
  i.mx AS Item_MRP_max, cleaned.X6 - i.mean AS MRP_dev_from_item_mean, f.c AS Item_Outlet_freq
FROM cleaned LEFT JOIN i ON cleaned.X1 = i.X1 LEFT JOIN f ON cleaned.X1 = f.X1 AND cleaned.X7 = f.X7"""

VISIBILITY_FEATURES_SQL = f"""WITH {FEATURE_CTES_SQL},
t AS (SELECT X5, avg(X4) AS m FROM cleaned WHERE X5 IS NOT NULL GROUP BY X5),
o AS (SELECT X7, avg(X4) AS m FROM cleaned WHERE X7 IS NOT NULL GROUP BY X7)
SELECT cleaned.row_id, CASE WHEN t.m + 0.001 <> 0 THEN X4 / (t.m + 0.001) END AS Vis_Ratio,
  X4 - o.m AS Vis_dev_outlet
FROM cleaned LEFT JOIN t ON cleaned.X5 = t.X5 LEFT JOIN o ON cleaned.X7 = o.X7"""

_LONG_SQL = """
longv AS (
  SELECT row_id, 'X3' AS "column", X3 AS value FROM coded
  UNION ALL SELECT row_id, 'X5', X5 FROM coded
  UNION ALL SELECT row_id, 'X7', X7 FROM coded
  UNION ALL SELECT row_id, 'X11', X11 FROM coded
  UNION ALL SELECT row_id, 'Item_Cat', Item_Cat FROM coded
  UNION ALL SELECT row_id, 'Cat_x_Outlet', Cat_x_Outlet FROM coded
)"""

ONE_HOT_INDICATORS_SQL = f"""WITH {FEATURE_CTES_SQL},{_LONG_SQL},
firsts AS (SELECT "column", min(value COLLATE "C") AS f FROM longv WHERE value IS NOT NULL GROUP BY "column")
SELECT row_id, concat(longv."column", '_', value) AS feature
FROM longv JOIN firsts ON longv."column" = firsts."column"
WHERE value IS NOT NULL AND value <> f"""

_LABELLED_LONG_SQL = """
lab AS (SELECT * FROM binned WHERE source = 'train' AND Y IS NOT NULL),
mu AS (SELECT avg(Y) AS mu FROM lab),
lablong AS (
  SELECT row_id, Y, 'X7' AS "column", X7 AS value FROM lab
  UNION ALL SELECT row_id, Y, 'X5', X5 FROM lab
  UNION ALL SELECT row_id, Y, 'X11', X11 FROM lab
  UNION ALL SELECT row_id, Y, 'Item_Cat', Item_Cat FROM lab
  UNION ALL SELECT row_id, Y, 'X10', X10 FROM lab
  UNION ALL SELECT row_id, Y, 'MRP_bin', CAST(MRP_bin AS VARCHAR) FROM lab
  UNION ALL SELECT row_id, Y, 'Cat_x_Outlet', Cat_x_Outlet FROM lab
)"""

SMOOTHED_TARGET_ENCODING_SQL = f"""WITH {FEATURE_CTES_SQL},{_LABELLED_LONG_SQL}
SELECT "column", value, count(*) AS n, avg(Y) AS y_mean,
  (count(*) * avg(Y) + 20 * any_value(mu)) / (count(*) + 20) AS enc, any_value(mu) AS prior
FROM lablong CROSS JOIN mu WHERE value IS NOT NULL GROUP BY "column", value"""

OOF_TARGET_ENCODING_SQL = f"""WITH {FEATURE_CTES_SQL},{_LABELLED_LONG_SQL},
allrows AS (
  SELECT *, CASE WHEN source = 'train' AND Y IS NOT NULL THEN {fold_sql('row_id', 5)} END AS fold FROM binned
),
alllong AS (
  SELECT row_id, source, fold, 'X7' AS "column", X7 AS value FROM allrows
  UNION ALL SELECT row_id, source, fold, 'X5', X5 FROM allrows
  UNION ALL SELECT row_id, source, fold, 'X11', X11 FROM allrows
  UNION ALL SELECT row_id, source, fold, 'Item_Cat', Item_Cat FROM allrows
  UNION ALL SELECT row_id, source, fold, 'X10', X10 FROM allrows
  UNION ALL SELECT row_id, source, fold, 'MRP_bin', CAST(MRP_bin AS VARCHAR) FROM allrows
  UNION ALL SELECT row_id, source, fold, 'Cat_x_Outlet', Cat_x_Outlet FROM allrows
),
labf AS (SELECT l.*, {fold_sql('l.row_id', 5)} AS fold FROM lablong l),
tot AS (SELECT "column", value, sum(Y) AS S, count(*) AS N FROM labf WHERE value IS NOT NULL GROUP BY ALL),
own AS (SELECT "column", value, fold, sum(Y) AS s, count(*) AS n FROM labf WHERE value IS NOT NULL GROUP BY ALL)
SELECT a.row_id, a.source, a.fold, a."column",
  coalesce(
    CASE WHEN a.fold IS NULL THEN (tot.S + 20 * mu.mu) / (tot.N + 20)
         ELSE (tot.S - coalesce(own.s, 0) + 20 * mu.mu) / (tot.N - coalesce(own.n, 0) + 20) END,
    mu.mu) AS enc
FROM alllong a CROSS JOIN mu
LEFT JOIN tot ON a."column" = tot."column" AND a.value = tot.value
LEFT JOIN own ON a."column" = own."column" AND a.value = own.value AND a.fold = own.fold"""

_LABEL_STATS_CTES_SQL = """
lab AS (SELECT * FROM cleaned WHERE source = 'train' AND Y IS NOT NULL),
o AS (SELECT X7, avg(Y) AS m, stddev_samp(Y) AS s, median(Y) AS md FROM lab WHERE X7 IS NOT NULL GROUP BY X7),
t AS (SELECT X5, avg(Y) AS m, stddev_samp(Y) AS s FROM lab WHERE X5 IS NOT NULL GROUP BY X5),
i AS (SELECT X1, avg(Y) AS m, stddev_samp(Y) AS s, count(*) AS c FROM lab WHERE X1 IS NOT NULL GROUP BY X1)"""

LABEL_STATS_FEATURES_SQL = f"""WITH {CLEAN_STEPS_SQL},{_LABEL_STATS_CTES_SQL}
SELECT cleaned.row_id, o.m AS Out_Y_mean, o.s AS Out_Y_std, o.md AS Out_Y_med, t.m AS Item_Y_mean,
  t.s AS Item_Y_std, i.m AS ItemID_Y_mean, coalesce(i.s, 0.0) AS ItemID_Y_std,
  CAST(coalesce(i.c, 0) AS BIGINT) AS ItemID_count
FROM cleaned LEFT JOIN o ON cleaned.X7 = o.X7 LEFT JOIN t ON cleaned.X5 = t.X5 LEFT JOIN i ON cleaned.X1 = i.X1"""

LABEL_STATS_OOF_SQL = f"""WITH {CLEAN_STEPS_SQL},{_LABEL_STATS_CTES_SQL},
rowsf AS (
  SELECT *, CASE WHEN source = 'train' AND Y IS NOT NULL THEN {fold_sql('row_id', 10)} END AS fold FROM cleaned
),
labf AS (SELECT * FROM rowsf WHERE fold IS NOT NULL),
folds AS (SELECT CAST(range AS INTEGER) AS f FROM range(10)),
oo AS (SELECT X7, f, avg(Y) AS m, stddev_samp(Y) AS s, median(Y) AS md
       FROM labf JOIN folds ON labf.fold <> folds.f WHERE X7 IS NOT NULL GROUP BY X7, f),
ot AS (SELECT X5, f, avg(Y) AS m, stddev_samp(Y) AS s
       FROM labf JOIN folds ON labf.fold <> folds.f WHERE X5 IS NOT NULL GROUP BY X5, f),
oi AS (SELECT X1, f, avg(Y) AS m, stddev_samp(Y) AS s, count(*) AS c
       FROM labf JOIN folds ON labf.fold <> folds.f WHERE X1 IS NOT NULL GROUP BY X1, f)
SELECT r.row_id, r.fold,
  CASE WHEN r.fold IS NULL THEN o.m ELSE oo.m END AS Out_Y_mean,
  CASE WHEN r.fold IS NULL THEN o.s ELSE oo.s END AS Out_Y_std,
  CASE WHEN r.fold IS NULL THEN o.md ELSE oo.md END AS Out_Y_med,
  CASE WHEN r.fold IS NULL THEN t.m ELSE ot.m END AS Item_Y_mean,
  CASE WHEN r.fold IS NULL THEN t.s ELSE ot.s END AS Item_Y_std,
  CASE WHEN r.fold IS NULL THEN i.m ELSE oi.m END AS ItemID_Y_mean,
  coalesce(CASE WHEN r.fold IS NULL THEN i.s ELSE oi.s END, 0.0) AS ItemID_Y_std,
  CAST(coalesce(CASE WHEN r.fold IS NULL THEN i.c ELSE oi.c END, 0) AS BIGINT) AS ItemID_count
FROM rowsf r
LEFT JOIN o ON r.X7 = o.X7 LEFT JOIN t ON r.X5 = t.X5 LEFT JOIN i ON r.X1 = i.X1
LEFT JOIN oo ON r.X7 = oo.X7 AND r.fold = oo.f
LEFT JOIN ot ON r.X5 = ot.X5 AND r.fold = ot.f
LEFT JOIN oi ON r.X1 = oi.X1 AND r.fold = oi.f"""

FEATURE_MATRIX_SHAPE_SQL = f"""WITH {FEATURE_CTES_SQL},{_LONG_SQL},
lv AS (SELECT "column", count(DISTINCT value) AS levels FROM longv WHERE value IS NOT NULL GROUP BY "column")
SELECT (SELECT count(*) FROM coded WHERE source = 'train') AS train_rows_n,
  (SELECT count(*) FROM coded WHERE source = 'test') AS test_rows_n,
  CAST(48 AS INTEGER) AS numeric_columns,
  CAST((SELECT coalesce(sum(greatest(levels - 1, 0)), 0) FROM lv) AS BIGINT) AS indicator_columns,
  CAST(48 + (SELECT coalesce(sum(greatest(levels - 1, 0)), 0) FROM lv) AS BIGINT) AS features"""
