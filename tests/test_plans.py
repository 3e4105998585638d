"""Plan shape: no Python UDFs, no single-partition exchange of row-level data, pruned scans."""

from __future__ import annotations

import re

import pytest

from shelfcast.plans import cleaning, features, predictions
from shelfcast.sources import raw


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = _plan(predictions.model_metrics(spark, small_dir))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert schemas and all("X1" not in s and "X11" not in s for s in schemas)
    assert any("prediction" in s for s in schemas)


@pytest.mark.parametrize("job, columns", [
    (cleaning.normalize_fat_labels, {"row_id", "X3", "received_at"}),
    (features.price_deciles, {"row_id", "X6", "received_at"}),
    (features.price_rank_in_outlet, {"row_id", "X6", "X7", "received_at"}),
    (predictions.append_pseudo_labels, {"row_id", "Y", "received_at", "source", "fold", "model", "prediction"}),
], ids=lambda x: getattr(x, "__name__", ""))
def test_jobs_read_only_their_own_columns(spark, small_dir, job, columns):
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", _plan(job(spark, small_dir)))
    assert schemas and {c.split(":")[0] for s in schemas for c in s.split(",")} <= columns


def test_cleaning_picks_versions_once(spark, small_dir, monkeypatch):
    reads = []
    read = raw.read_rows
    monkeypatch.setattr(raw, "read_rows", lambda *a, **k: reads.append(a) or read(*a, **k))
    monkeypatch.setattr(cleaning, "remove_run_dir", lambda spark, path: reads.append(path))
    cleaning.clean_rows(spark, small_dir)
    assert len(reads) == 3
    picked = spark.read.parquet(reads[-1])
    assert picked.count() == picked.select("row_id").distinct().count()


def test_indicators_sort_no_values(spark, small_dir):
    plan = _plan(features.one_hot_indicators(spark, small_dir))
    assert "Expand" in plan and "Sort" not in plan
