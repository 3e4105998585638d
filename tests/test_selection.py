"""Comparisons that guide the next run: blend members, encoding strengths, train-test shift, CSV deliveries."""

from __future__ import annotations

import tempfile

import numpy as np
import pandas as pd
import pytest

from shelfcast.operators import encoders, ensemble
from shelfcast.plans import features, predictions
from shelfcast.plans.ingest import load_delivered_rows


def test_members_join_by_error(spark):
    rows = spark.createDataFrame([(0.0, 1.0, -1.0, 2.0)] * 2, "label double, a double, b double, c double")
    got = ensemble.select_members(rows, ["c", "b", "a"])
    assert [(m, step, keep) for m, step, _, keep in got] == [("a", 1, True), ("b", 2, True), ("c", 3, False)]
    assert [e for _, _, e, _ in got] == pytest.approx([1, 0, 2 / 3])
    assert len(ensemble.select_members(rows.where("false"), ["a", "b"])) == 2


def test_first_member_is_the_best_model(spark, small_dir):
    steps = predictions.select_blend_members(spark, small_dir).toPandas().sort_values("step")
    assert len(steps) == 10 and steps["keep"].iloc[0] and steps["mae"].min() == steps[steps["keep"]]["mae"].iloc[-1]


def test_smoothing_errors_equal_plain_loops(spark):
    rng = np.random.default_rng(4)
    pdf = pd.DataFrame({"c": rng.choice(["a", "b", "d", ""], 200), "fold": rng.integers(0, 4, 200), "Y": rng.normal(9, 3, 200)})
    rows = spark.createDataFrame(pdf).selectExpr("nullif(c, '') as c", "fold", "Y")
    got = encoders.smoothing_errors(rows, ["c"], (1, 20)).toPandas().set_index("m")
    for m in (1, 20):
        errors = {f: [] for f in range(4)}
        for c, f, y in pdf.itertuples(index=False):
            other = pdf[(pdf["c"] == c) & (pdf["fold"] != f)]["Y"] if c else pdf["Y"][:0]
            errors[f].append(abs(y - (other.sum() + m * pdf["Y"].mean()) / (len(other) + m)))
        assert got.loc[m, "mae"] == pytest.approx(np.mean([np.mean(e) for e in errors.values()]))
    assert got["best"].sum() == 1 and got["best"][got["mae"].idxmin()]


def test_strengths_of_all_encoded_columns(spark, small_dir):
    got = features.encoding_strengths(spark, small_dir).toPandas()
    assert len(got) == 49 and (got.groupby("column")["best"].sum() == 1).all()


def test_csv_text_survives(spark):
    # Made-up deliveries with characters that CSV treats specially; columns in another order.
    root = tempfile.mkdtemp(prefix="shelfcast-csv-")
    for name, head in (("train", "Y,row_id"), ("test", "note,row_id")):
        with open(f"{root}/{name}.csv", "w", newline="") as f:
            f.write(f'{head},X1,X5,X7,received_at\n1.5,7," a,""b""\r\nc\\ ", lead\\,,2026-01-02 03:04:05.000006\n')
    train, test = load_delivered_rows(spark, f"{root}/train.csv", f"{root}/test.csv").orderBy("Y").collect()[::-1]
    assert (train.source, train.Y, test.source, test.Y) == ("train", 1.5, "test", None)
    assert train.X1 == test.X1 == ' a,"b"\r\nc\\ ' and train.X5 == " lead\\" and train.X7 is None
    assert train.received_at.microsecond == 6
