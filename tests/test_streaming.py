"""Streaming jobs over small landing folders: restart, replays, retraction and deduplication.

All rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time

from shelfcast.plans import ingest
from shelfcast.sources import raw
from shelfcast.streaming import jobs


def _t(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2026, 1, day, hour)


def _row(rid, x7, y, when, price=10.0):
    return (rid, "AB01", 1.0, "LF", 0.1, "Snacks", price, x7, 2000, "Small", "Tier 1", "Grocery Store", y, when)


BATCHES = [
    [_row(1, "O1", 5.0, _t(1)), _row(2, "O1", 7.0, _t(1)), _row(2, "O1", 7.0, _t(1)), _row(3, "O2", 1.0, _t(1))],
    [_row(1, "O2", 6.0, _t(2)), _row(3, "O2", 2.0, _t(2), price=-1.0), _row(4, "O2", None, _t(2))],
    [_row(1, "O1", 9.0, _t(1, 5)), _row(5, "O1", 3.0, _t(3)), _row(2, "O1", 7.0, _t(1))],
]


def _land(spark, folder: str, batches) -> None:
    for i, rows in enumerate(batches):
        path = os.path.join(folder, f"b{i}")
        spark.createDataFrame(rows, raw.TRAIN_SCHEMA).coalesce(1).write.mode("overwrite").parquet(path)


def _move(folder: str, landing: str, indexes) -> None:
    os.makedirs(landing, exist_ok=True)
    for i in indexes:
        src = os.path.join(folder, f"b{i}")
        part = [f for f in os.listdir(src) if f.endswith(".parquet")][0]
        dst = os.path.join(landing, f"part-{i:03d}.parquet")
        os.rename(os.path.join(src, part), dst)
        stamp = time.time() + i
        os.utime(dst, (stamp, stamp))


def _run(start):
    q = start()
    q.awaitTermination()


def test_ingest_stream_restart_equals_batch(spark):
    root = tempfile.mkdtemp(prefix="shelfcast-stream-")
    staging, landing = os.path.join(root, "staging"), os.path.join(root, "landing")
    sink, ck = os.path.join(root, "sink"), os.path.join(root, "ck")
    _land(spark, staging, BATCHES)
    _move(staging, landing, [0, 1])
    _run(lambda: jobs.start_ingest(spark, landing, sink, ck, labelled=True))
    _move(staging, landing, [2])
    _run(lambda: jobs.start_ingest(spark, landing, sink, ck, labelled=True))
    # A third start finds nothing new and changes nothing.
    _run(lambda: jobs.start_ingest(spark, landing, sink, ck, labelled=True))
    got = jobs.CuratedStore(spark, sink, True).table()
    everything = spark.createDataFrame([r for b in BATCHES for r in b], raw.TRAIN_SCHEMA)
    exp = ingest.ingest(spark, everything, labelled=True).table()
    assert sorted(got.collect()) == sorted(exp.collect())
    # Row 1: the later version (day 2, outlet O2) wins over the late older one; row 3 is invalid; row 4 unlabelled.
    ids = {r.row_id: r for r in got.collect()}
    assert set(ids) == {1, 2, 5} and ids[1].X7 == "O2" and ids[1].Y == 6.0


def test_outlet_stats_retract_replaced_versions(spark):
    root = tempfile.mkdtemp(prefix="shelfcast-outlet-")
    staging, landing = os.path.join(root, "staging"), os.path.join(root, "landing")
    sink, ck = os.path.join(root, "sink"), os.path.join(root, "ck")
    _land(spark, staging, BATCHES)
    _move(staging, landing, [0])
    _run(lambda: jobs.start_outlet_label_stats(spark, landing, sink, ck))
    _move(staging, landing, [1, 2])
    _run(lambda: jobs.start_outlet_label_stats(spark, landing, sink, ck))
    got = {r.X7: r for r in jobs.outlet_label_stats(spark, sink).collect()}
    # Current versions: 1 -> (O2, 6), 2 -> (O1, 7), 3 -> (O2, 2), 4 -> (O2, null), 5 -> (O1, 3).
    assert got["O1"].n == 2 and abs(got["O1"].y_mean - 5.0) < 1e-12
    assert got["O2"].n == 2 and abs(got["O2"].y_mean - 4.0) < 1e-12
    assert abs(got["O2"].y_std - (8.0 ** 0.5)) < 1e-9


def test_model_metrics_count_each_prediction_once(spark):
    root = tempfile.mkdtemp(prefix="shelfcast-metrics-")
    landing, sink, ck = os.path.join(root, "landing"), os.path.join(root, "sink"), os.path.join(root, "ck")
    rows = [(1, "train", 0, "m", 2.0), (2, "train", 1, "m", 5.0), (3, "test", None, "m", 1.0)]
    for i, part in enumerate([rows, rows[:1]]):
        spark.createDataFrame(part, raw.PREDICTION_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        if i == 0:
            labels = spark.createDataFrame([(1, 1.0), (2, 1.0)], "row_id long, label double")
            _run(lambda: jobs.start_model_metrics(spark, landing, labels, sink, ck))
    _run(lambda: jobs.start_model_metrics(spark, landing, labels, sink, ck))
    r = jobs.model_metrics(spark, sink).first()
    assert r.n == 2 and abs(r.mae - 2.5) < 1e-12 and abs(r.rmse - (8.5 ** 0.5)) < 1e-12
    # The seen keys stand on disk, and the session's own settings are as before.
    assert any(name.endswith(".zip") for _, _, names in os.walk(os.path.join(ck, "state")) for name in names)
    assert "RocksDB" not in spark.conf.get("spark.sql.streaming.stateStore.providerClass")
