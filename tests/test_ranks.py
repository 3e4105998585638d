"""Quantiles and ranks that no task needs a whole group for give the same numbers as those that do."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.operators import ranks


@pytest.fixture
def sliced(monkeypatch):
    """Every table counts as large, and so does every group with more than five values."""
    for name, value in (("FEW_ROWS", 0), ("LARGE", 5), ("SLICES", 7)):
        monkeypatch.setattr(ranks, name, value)


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(8)
    # One group has a third of the rows, one a single value, one only nulls.
    lines = [("big", float(x)) for x in rng.integers(-50, 50, 300)] + [(f"g{i % 40}", float(x)) for i, x in enumerate(rng.normal(size=600))]
    lines += [("same", 2.5)] * 9 + [("none", None), (None, 1.0)]
    return spark.createDataFrame(lines, "g string, x double")


def test_quantiles_of_groups(rows, sliced):
    probs = [0.0, 0.1, 0.5, 0.77, 1.0]
    got = {r["g"]: (r["_all"], r["_q"]) for r in ranks.group_quantiles(rows, ["g"], "x", probs).collect()}
    values = {}
    for g, x in rows.where("g is not null and x is not null").collect():
        values.setdefault(g, []).append(x)
    assert got.keys() == values.keys()
    for g, own in values.items():
        assert got[g][0] == len(own) and np.allclose(got[g][1], np.quantile(own, probs), atol=1e-12)
    assert ranks.overall_quantiles(rows.where("false"), "x", probs) is None


def test_medians_without_a_fold_copy_no_rows(rows, sliced):
    folded = rows.withColumn("fold", F.pmod(F.hash("x"), F.lit(3)))
    found = ranks.medians_by_fold_left_out(folded, "g", "x", "fold", 3, "m")
    values = [r for r in folded.collect() if r["g"] is not None and r["x"] is not None]
    expected = {}
    for g, f in {(r["g"], f) for r in values for f in range(3)}:
        if kept := [r["x"] for r in values if r["g"] == g and r["fold"] != f]:
            expected[g, f] = np.median(kept)
    assert {(r["g"], r["fold"]): r["m"] for r in found.collect()} == pytest.approx(expected)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" not in plan[: plan.index("Generate")] and plan.count("Generate") == 1


def test_no_window_sorts_a_whole_large_group(rows, sliced):
    plan = ranks.ranked_values(rows, "g", "x")._jdf.queryExecution().optimizedPlan().toString()
    windows = [line for line in plan.splitlines() if "Window" in line and "x#" in line.split("], [")[-1]]
    assert windows and all("_slice" in line for line in windows)
