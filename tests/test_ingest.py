"""Ingest, quarantine and merges: DuckDB statements and merge laws."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfcast.plans import ingest as P
from shelfcast.session import run_dir
from shelfcast.sources import raw
from shelfcast.sources.ingest import CuratedStore

from frame_checks import assert_same_rows, duck_frame

CASES = [
    (P.ingest_train_rows, P.INGEST_TRAIN_ROWS_SQL, ["row_id"]),
    (P.ingest_test_rows, P.INGEST_TEST_ROWS_SQL, ["row_id"]),
    (P.quarantine_bad_rows, P.QUARANTINE_BAD_ROWS_SQL, ["source", "row_id", "reason"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql, key):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), duck_frame(data_dir, sql), key)


def test_merge_order_and_repeats_do_not_matter(spark, odd_dir):
    rows = raw.read_train(spark, odd_dir)
    whole = P.ingest(spark, rows, labelled=True).table()
    # Newest arrivals first, then the oldest batch again: the result must not change.
    store = CuratedStore(spark, run_dir(spark, "merge-law"), labelled=True)
    cut = dt.datetime(2026, 5, 1)
    store.merge_batch(rows.where(F.col("received_at") >= F.lit(cut)))
    store.merge_batch(rows.where(F.col("received_at") < F.lit(cut)))
    store.merge_batch(rows.where(F.col("received_at") < F.lit(cut)))
    got = store.table()
    assert got.count() == whole.count()
    assert got.exceptAll(whole).count() == 0 and whole.exceptAll(got).count() == 0


def test_invalid_newer_version_removes_row(spark):
    schema = raw.TRAIN_SCHEMA
    t0, t1 = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2)
    good = (1, "A1", 1.0, "LF", 0.1, "T", 10.0, "O1", 2000, "Small", "Tier 1", "Grocery Store", 5.0, t0)
    bad = (1, "A1", 1.0, "LF", 0.1, "T", -1.0, "O1", 2000, "Small", "Tier 1", "Grocery Store", 5.0, t1)
    store = CuratedStore(spark, run_dir(spark, "invalid-newer"), labelled=True)
    store.merge_batch(spark.createDataFrame([good], schema))
    store.merge_batch(spark.createDataFrame([bad], schema))
    assert store.table().count() == 0
    assert [r.reason for r in store.quarantine("train").collect()] == ["bad_price"]
    # A late older version never wins.
    store.merge_batch(spark.createDataFrame([good], schema))
    assert store.table().count() == 0


def test_upsert_equals_ingest(spark, small_dir):
    got = P.upsert_train_rows(spark, small_dir)
    exp = P.ingest_train_rows(spark, small_dir)
    assert got.exceptAll(exp).count() == 0 and exp.exceptAll(got).count() == 0


def test_small_batches_do_not_rewrite_the_table(spark, small_dir):
    rows = raw.read_train(spark, small_dir)
    store = CuratedStore(spark, run_dir(spark, "small-batches"), labelled=True)
    first = store.merge_batch(rows)
    whole = store.snapshots.size("state", first)
    few = rows.where(F.col("row_id") % 100 == 0).withColumn("received_at", F.col("received_at") + F.expr("INTERVAL 1 YEAR"))
    versions = [store.merge_batch(few) for _ in range(3)]
    assert all(store.snapshots.size("changes", v) < whole / 4 for v in versions)
    expected = P.ingest(spark, rows.unionByName(few), labelled=True).table()
    assert store.table().exceptAll(expected).count() == 0 and expected.exceptAll(store.table()).count() == 0


def test_changes_are_folded_into_the_table_once_they_have_grown(spark, small_dir):
    rows = raw.read_train(spark, small_dir)
    store = CuratedStore(spark, run_dir(spark, "folded-batches"), labelled=True)
    for part in range(6):
        last = store.merge_batch(rows.where(F.col("row_id") % 6 == part))
        assert len(store._layers()[0]) <= 3
    assert last == 5
    expected = P.ingest(spark, rows, labelled=True).table()
    assert store.table().exceptAll(expected).count() == 0 and expected.exceptAll(store.table()).count() == 0
