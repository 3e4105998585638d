"""Cleaning jobs against their DuckDB statements, plus hand-sized cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfcast.operators import clean as C
from shelfcast.plans import cleaning as P

from frame_checks import assert_same_rows, duck_frame

CASES = [
    (P.union_tagged_rows, P.UNION_TAGGED_ROWS_SQL, ["row_id"]),
    (P.normalize_fat_labels, P.NORMALIZE_FAT_LABELS_SQL, ["row_id"]),
    (P.impute_item_weight, P.IMPUTE_ITEM_WEIGHT_SQL, ["row_id"]),
    (P.fix_zero_visibility, P.FIX_ZERO_VISIBILITY_SQL, ["row_id"]),
    (P.impute_outlet_size, P.IMPUTE_OUTLET_SIZE_SQL, ["row_id"]),
    (P.clean_rows, P.CLEAN_ROWS_SQL, ["row_id"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql, key):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), duck_frame(data_dir, sql), key)


def test_impute_median_stages(spark):
    df = spark.createDataFrame(
        [(1, "a", "T", 1.0), (2, "a", "T", None), (3, "a", "T", None), (4, "b", "T", 9.0),
         (5, "c", "T", None), (6, "d", "U", None)],
        "row_id long, X1 string, X5 string, X2 double",
    )
    out = C.impute_median(df, "X2", [["X1"], ["X5"], []]).orderBy("row_id")
    assert [r.X2 for r in out.collect()] == [1.0, 1.0, 1.0, 9.0, 1.0, 1.0]


def test_approx_median_is_a_group_value(spark):
    df = spark.createDataFrame(
        [(i, "a", "T", float(v)) for i, v in enumerate([1, 2, 3, 10])] + [(9, "a", "T", None)],
        "row_id long, X1 string, X5 string, X2 double",
    )
    out = C.impute_median(df, "X2", [["X1"], ["X5"], []], exact=False).where("row_id = 9").first()
    assert out.X2 in (2.0, 3.0)


def test_replace_sentinel_counts_zeros(spark):
    df = spark.createDataFrame(
        [(1, "T", 0.0), (2, "T", 2.0), (3, "T", 4.0), (4, "T", None), (5, None, 0.0)],
        "row_id long, X5 string, X4 double",
    )
    out = C.replace_sentinel(df, "X4", "X5").orderBy("row_id")
    assert [r.X4 for r in out.collect()] == [2.0, 2.0, 4.0, None, None]


def test_impute_from_key_first_in_order(spark):
    df = spark.createDataFrame(
        [(1, "a", None), (2, "a", "High"), (3, "a", "Medium"), (4, "b", None)],
        "row_id long, X7 string, X9 string",
    )
    out = C.impute_from_key(df, "X9", "X7", [F.col("row_id")], "Small").orderBy("row_id")
    assert [r.X9 for r in out.collect()] == ["High", "High", "Medium", "Small"]


def test_normalize_is_idempotent(spark, small_dir):
    once = P.normalize_fat_labels(spark, small_dir)
    twice = C.normalize_labels(once, "X3")
    assert once.exceptAll(twice).count() == 0


def test_only_rows_without_a_weight_are_joined_with_medians(spark):
    df = spark.createDataFrame([(1, "a", 2.0), (2, "a", None), (3, "b", None), (4, None, None), (5, "c", 4.0)], "row_id long, X1 string, X2 double")
    out = C.impute_median(df, "X2", [["X1"], []])
    assert {r["row_id"]: r["X2"] for r in out.collect()} == {1: 2.0, 2: 2.0, 3: 2.0, 4: 2.0, 5: 4.0}
    plan = out._jdf.queryExecution().optimizedPlan().toString().splitlines()
    join = next(i for i, line in enumerate(plan) if "Join LeftOuter" in line)
    assert "isnull(X2" in plan[join + 1] and any("isnotnull(X2" in line for line in plan[:join])
