"""Feature jobs against their DuckDB statements, plus hand-sized cases."""

from __future__ import annotations

import pytest

from shelfcast.operators import binning, encoders
from shelfcast.plans import features as P

from frame_checks import assert_same_rows, duck_frame

CASES = [
    (P.category_codes, P.CATEGORY_CODES_SQL, ["row_id"]),
    (P.price_transforms, P.PRICE_TRANSFORMS_SQL, ["row_id"]),
    (P.assign_folds, P.ASSIGN_FOLDS_SQL, ["row_id"]),
    (P.price_deciles, P.PRICE_DECILES_SQL, ["row_id"]),
    (P.outlet_price_features, P.OUTLET_PRICE_FEATURES_SQL, ["row_id"]),
    (P.price_rank_in_outlet, P.PRICE_RANK_IN_OUTLET_SQL, ["row_id"]),
    (P.item_price_stats, P.ITEM_PRICE_STATS_SQL, ["row_id"]),
    (P.visibility_features, P.VISIBILITY_FEATURES_SQL, ["row_id"]),
    (P.one_hot_indicators, P.ONE_HOT_INDICATORS_SQL, ["row_id", "feature"]),
    (P.smoothed_target_encoding, P.SMOOTHED_TARGET_ENCODING_SQL, ["column", "value"]),
    (P.oof_target_encoding, P.OOF_TARGET_ENCODING_SQL, ["row_id", "column"]),
    (P.label_stats_features, P.LABEL_STATS_FEATURES_SQL, ["row_id"]),
    (P.label_stats_oof, P.LABEL_STATS_OOF_SQL, ["row_id"]),
    (P.feature_matrix_shape, P.FEATURE_MATRIX_SHAPE_SQL, ["train_rows_n"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql, key):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), duck_frame(data_dir, sql), key, rel=1e-7, abs_=1e-9)


def test_quantile_bins_examples(spark):
    df = spark.createDataFrame([(i, float(i)) for i in range(1, 12)], "row_id long, X6 double")
    out = binning.quantile_bin(df, "X6", "b").orderBy("row_id")
    assert [r.b for r in out.collect()] == [0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 9]
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate([1, 1, 1, 1, 2, 3, 4, 5])], "row_id long, X6 double")
    out = binning.quantile_bin(df, "X6", "b", q=4).orderBy("row_id")
    assert [r.b for r in out.collect()] == [0, 0, 0, 0, 1, 1, 2, 2]
    df = spark.createDataFrame([(i, 3.0) for i in range(3)], "row_id long, X6 double")
    assert [r.b for r in binning.quantile_bin(df, "X6", "b").collect()] == [None] * 3


def test_one_hot_drops_first_level(spark):
    df = spark.createDataFrame([(1, "b"), (2, "a"), (3, "c"), (4, None)], "row_id long, X3 string")
    out = encoders.one_hot_long(df, ["X3"]).orderBy("row_id")
    assert [(r.row_id, r.feature) for r in out.collect()] == [(1, "X3_b"), (3, "X3_c")]


def test_target_encoding_examples(spark):
    lab = spark.createDataFrame([(1, "a", 1.0), (2, "a", 3.0), (3, "b", 8.0)], "row_id long, c string, Y double")
    table = {r.value: r.enc for r in encoders.target_encoding_table(lab, ["c"]).collect()}
    assert table["a"] == pytest.approx(84 / 22) and table["b"] == pytest.approx(88 / 21)
    rows = spark.createDataFrame(
        [(1, "train", 0, "a", 1.0), (2, "train", 1, "a", 3.0), (3, "train", 0, "b", 8.0)],
        "row_id long, source string, fold int, c string, Y double",
    )
    enc = {r.row_id: r.enc for r in encoders.oof_target_encoding(rows, ["c"], "fold").collect()}
    assert enc[1] == pytest.approx(83 / 21) and enc[2] == pytest.approx(81 / 21) and enc[3] == pytest.approx(4)
