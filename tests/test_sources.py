"""Reading CSV landing files with an explicit schema, and small column operators."""

from __future__ import annotations

import os
import tempfile

from shelfcast.operators.ensemble import top_weights
from shelfcast.operators.features import align_columns
from shelfcast.sources import raw


def test_csv_with_missing_label_column(spark):
    folder = tempfile.mkdtemp(prefix="shelfcast-csv-")
    path = os.path.join(folder, "test.csv")
    # A made-up landing row for the test: no label column, a NaN weight, an empty size.
    with open(path, "w") as f:
        f.write("row_id,X1,X2,X3,X4,X5,X6,X7,X8,X9,X10,X11,received_at\n")
        f.write("7,AB01,NaN,LF,0.0,Snacks,12.5,OUT1,1999,,Tier 1,Grocery Store,2026-01-02 03:04:05\n")
    df = raw.read_rows(spark, path, labelled=True)
    r = df.first()
    assert df.columns == [f.name for f in raw.TRAIN_SCHEMA.fields]
    assert r.row_id == 7 and r.X2 is None and r.Y is None and r.X8 == 1999 and r.X9 is None


def test_align_columns(spark):
    df = spark.createDataFrame([(1, 2.0, "x")], "a long, b double, extra string")
    out = align_columns(df, ["b", "c", "a"])
    assert out.columns == ["b", "c", "a"] and out.first().c == 0.0


def test_top_weights(spark):
    w = spark.createDataFrame([("a", 0.5), ("b", 0.005), ("c", 0.495)], "model string, weight double")
    assert [r.model for r in top_weights(w).collect()] == ["a", "c"]
