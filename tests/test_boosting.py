"""Boosted trees against brute force, early stopping, tuning, pseudo-labels, and a full run that is stopped and goes on."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfcast import spec
from shelfcast.plans import modelling as PM
from shelfcast.plans import predictions as PP


@pytest.fixture(scope="module")
def data(spark, small_dir):
    table = PM.model_table(spark, small_dir, spec.ENCODING_FOLDS)
    yield table
    table.unpersist()


def binned_rows(spark, bins, labels, folds):
    label_bins = bytes(3 * len(spec.LABEL_FEATURES))  # two folds, all in the first bin
    rows = [(i, "train", int(f), float(y), i, bytes(b), label_bins) for i, (b, y, f) in enumerate(zip(bins, labels, folds, strict=True))]
    return spark.createDataFrame(rows, "row_id long, source string, fold int, label double, draw int, plain binary, by_fold binary")


def test_pseudo_label_rounds_mix_in_a_tenth(spark, small_dir, monkeypatch):
    written = {}
    write = PP.write_submission
    monkeypatch.setattr(PP, "write_submission", lambda *a, **k: written.setdefault(k["name"], write(*a, **k)))
    monkeypatch.setattr(PM, "PSEUDO_LEARNER", replace(PM.PSEUDO_LEARNER, rounds=2))
    rows = {(r["round"], r["row_id"]): r for r in PM.refine_with_pseudo_labels(spark, small_dir).collect()}
    base = {r["row_id"]: r["prediction"] for r in PP.average_blend(spark, small_dir).where("source = 'test'").collect()}
    labels = [r["label"] for r in PP.labels(spark, small_dir).collect()]
    assert rows.keys() == {(turn, i) for turn in (1, 2) for i in base}
    for (turn, i), row in rows.items():
        before = base[i] if turn == 1 else rows[1, i]["prediction"]
        new = (row["prediction"] - 0.9 * row["base"]) / 0.1
        assert row["base"] == before and min(labels) - 1e-6 <= new <= max(*labels, *base.values()) + 1e-6
    for turn in (1, 2):
        table = written[f"submission_pseudo_r{turn}"].collect()
        assert {r["row_id"]: r["Y"] for r in table} == pytest.approx({i: r["prediction"] for (t, i), r in rows.items() if t == turn})
        assert [r["row_id"] for r in table] == sorted(base)
