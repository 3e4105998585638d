"""The wide feature table agrees with every single-purpose feature job."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfcast import spec
from shelfcast.operators import encoders
from shelfcast.plans import cleaning, features

from frame_checks import _norm


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_feature_table_matches_jobs(spark, request, which):
    data_dir = request.getfixturevalue(which)
    ft = features.build_feature_table(spark, data_dir).toPandas().set_index("row_id")
    clean = cleaning.clean_rows(spark, data_dir).toPandas().set_index("row_id")
    assert len(ft) == len(clean) and set(ft.index) == set(clean.index)
    jobs = [
        features.category_codes, features.price_transforms, features.price_deciles,
        features.outlet_price_features, features.price_rank_in_outlet, features.item_price_stats,
        features.visibility_features, features.label_stats_features,
    ]
    for job in jobs:
        exp = job(spark, data_dir).toPandas().set_index("row_id")
        for col in exp.columns:
            if col not in ft.columns:
                continue
            for rid in exp.index:
                a, b = _norm(ft.at[rid, col]), _norm(exp.at[rid, col])
                if a is None or b is None:
                    assert a is None and b is None, (job.__name__, col, rid, a, b)
                elif isinstance(a, float) or isinstance(b, float):
                    assert a == pytest.approx(b, rel=1e-9, abs=1e-9), (job.__name__, col, rid)
                else:
                    assert a == b, (job.__name__, col, rid)
    enc = features.oof_target_encoding(spark, data_dir).toPandas()
    wide = enc.pivot(index="row_id", columns="column", values="enc")
    for c in wide.columns:
        assert ft.loc[wide.index, f"{c}_bte"].to_numpy() == pytest.approx(wide[c].to_numpy(), rel=1e-12)
    for c in ["X2", "X4", "X6"]:
        assert ft[c].fillna(-1e9).equals(clean.loc[ft.index, c].fillna(-1e9))


def test_rows_are_joined_before_they_get_row_level_features(spark, small_dir):
    clean = cleaning.clean_rows(spark, small_dir)
    plan = features.feature_table(clean, label_features=False)._jdf.queryExecution().optimizedPlan().toString()
    assert " AS MRP_squared" in plan and " AS MRP_squared" not in plan[plan.index("Join LeftOuter"):]


def test_model_inputs_have_the_same_columns_on_both_sides(spark, odd_dir):
    got = features.split_model_inputs(spark, odd_dir)
    clean = {r["row_id"]: r for r in cleaning.clean_rows(spark, odd_dir).collect()}
    assert got.columns == ["split", "row_id", *spec.NUMERIC_FEATURES, "indicators", "Y"]
    rows = got.select("split", "row_id", "Y", F.size("indicators").alias("ones")).collect()
    assert {r["row_id"]: (r["split"], r["Y"]) for r in rows} == {
        i: (r["source"], r["Y"]) for i, r in clean.items() if r["source"] == "test" or r["Y"] is not None
    }
    ones = features.one_hot_indicators(spark, odd_dir).groupBy("row_id").count().collect()
    assert {r["row_id"]: r["ones"] for r in rows if r["ones"]} == {r["row_id"]: r["count"] for r in ones if r["row_id"] in {x["row_id"] for x in rows}}


def test_later_rows_get_the_same_indicators(spark):
    seen = spark.createDataFrame([("b", "x"), ("a", "y"), ("c", None), (None, "x")], "p string, q string")
    levels = encoders.level_dictionary(seen, ["p", "q"])
    assert {(r["column"], r["value"]): r["position"] for r in levels.collect()} == {("p", "b"): 0, ("p", "c"): 1, ("q", "y"): 2}
    later = spark.createDataFrame([(1, "c", "y"), (2, "new", "y"), (3, "a", "new"), (4, None, None)], "row_id long, p string, q string")
    got = encoders.indicator_positions(later, levels, ["p", "q"]).collect()
    assert {r["row_id"]: r["indicators"] for r in got} == {1: [1, 2], 2: [2], 3: [], 4: []}
