"""Clusters, whitening and web archives against brute force and round trips. All vectors and pages are made up for the tests."""

from __future__ import annotations

import random
from hashlib import sha1

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.llm import clustering, jobs, warc, whitening
from shelfcast.session import run_dir, shared_dir


@pytest.fixture(scope="module", autouse=True)
def shared_folder(spark):
    shared_dir(spark)


def nearest_by_hand(values, centroids):
    every = [[sum((int(a) - int(b)) ** 2 for a, b in zip(v, c, strict=True)) for c in centroids] for v in values]
    return [(row.index(min(row)), min(row)) for row in every]


@pytest.mark.parametrize("reach", [50, 2**40])
def test_nearest_is_exact(reach):
    rng = np.random.default_rng(1)
    values, centroids = rng.integers(-reach, reach, (60, 5)), rng.integers(-reach, reach, (7, 5))
    centroids[4] = centroids[2]
    best, distance = clustering.nearest(values, centroids)
    assert list(zip(best.tolist(), map(int, distance), strict=True)) == nearest_by_hand(values, centroids)


def test_clusters_match_brute_force(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.integers(-40, 40, 4).tolist(), 1, "x") for i in range(300)]
    rows += [(300 + i, rows[5][1], 1, "x") for i in range(100)] + [(None, rows[6][1], 1, "x"), (401, [10**9, -(10**9), 0, 0], 1, "x")]
    odd = [(500, None, 1, "x"), (501, [], 1, "x"), (502, [1, 2, 3], 1, "x"), (503, [1, None, 2, 3], 1, "x")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<long>, cluster int, distance string")
    got = clustering.cluster_vectors(table, F.col("vec_id") % 100, k=9, rounds=3, width=4).collect()
    values = [v for _, v, _, _ in rows]
    turn = sorted(range(len(rows)), key=lambda i: (rows[i][0] is None, (rows[i][0] or 0) % 100, values[i]))
    centroids = [values[i] for i in turn[:9]]
    for _ in range(3):
        at = [c for c, _ in nearest_by_hand(values, centroids)]
        held = [[v for v, a in zip(values, at, strict=True) if a == c] for c in range(9)]
        centroids = [[sum(x) // len(own) for x in zip(*own, strict=True)] if own else old for own, old in zip(held, centroids, strict=True)]
    final = nearest_by_hand(values, centroids)
    inertia = sum(d for _, d in final)
    expected = sorted((i if i is not None else -1, c, d, sum(e for b, e in final if b == c), inertia, centroids[c]) for (i, *_), (c, d) in zip(rows, final, strict=True))
    assert sorted((-1 if r["id"] is None else r["id"], *r[1:]) for r in got) == expected


def test_clusters_of_few_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [5, 5]), (2, [7, 8])], "vec_id long, embedding array<long>")
    got = clustering.cluster_vectors(table, F.col("vec_id"), k=40, width=2).collect()
    assert {(r["id"], r["cluster"], int(r["distance"])) for r in got} == {(1, 0, 0), (2, 1, 0)}
    assert clustering.cluster_vectors(table.where("false"), F.col("vec_id"), width=2).count() == 0


def test_whitening_matches_numpy(spark, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK_ROWS", 16)
    rng = np.random.default_rng(3)
    mixed = (rng.normal(size=(400, 6)) @ rng.normal(size=(6, 6)) * 50).astype("int64") + 1000
    rows = [(i, v.tolist(), "x") for i, v in enumerate(mixed)]
    # A third of the rows are one vector; the model counts it once.
    rows += [(400 + i, rows[0][1], "x") for i in range(200)] + [(None, rows[1][1], "x"), (700, [1000], "x")]
    table = spark.createDataFrame([*rows, (800, None, "x"), (801, [1, None], "x")], "vec_id long, embedding array<long>, row string")
    got, model, error = whitening.whiten(table.repartition(5), components=4)
    values = np.array([v + [0] * (6 - len(v)) for _, v, _ in rows], dtype="float64")
    distinct = np.unique(values, axis=0)
    centre = distinct.mean(axis=0)
    covariance = (distinct - centre).T @ (distinct - centre) / len(distinct)
    strengths, directions = (x[..., ::-1][..., :4] for x in np.linalg.eigh(covariance))
    white = {i: w for (i, _, _), w in zip(rows, (values - centre) @ directions / np.sqrt(strengths), strict=True)}
    found = {r["id"]: np.array(r["whitened"]) for r in got.collect()}
    sign = np.sign(found[5] * white[5])
    assert got.count() == len(rows) and found.keys() == white.keys()
    assert all(np.allclose(found[i] * sign, white[i], rtol=1e-6, atol=1e-6) for i in white)
    assert model.n == len(distinct) and np.allclose(model.explained, strengths / np.trace(covariance)) and error < 1e-6


def test_whitening_without_variance(spark):
    table = spark.createDataFrame([(1, [3, 4]), (2, [3, 4]), (3, [3, 4])], "vec_id long, embedding array<long>")
    same, model, _ = whitening.whiten(table)
    assert [r["whitened"] for r in same.collect()] == [[]] * 3 and model.n == 1
    line, model, error = whitening.whiten(spark.createDataFrame([(1, [0, 4]), (2, [2, 4])], "vec_id long, embedding array<long>"))
    assert sorted(abs(r["whitened"][0]) for r in line.collect()) == [1.0, 1.0] and len(model.explained) == 1 and error < 1e-9
    none, model, error = whitening.whiten(table.where("false"))
    assert none.count() == 0 and (model.n, error) == (0, 0.0)


def test_whitened_embeddings_carry_exact_deviations(spark, tmp_path):
    values = [[0.5, -1.25], [2.0, 0.1], [0.5, -1.25], [1e7, 3.0], [float("nan"), 1.0]]
    spark.createDataFrame(list(enumerate(values)), "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = {r["vec_id"]: r["deviation"] for r in jobs.whitened_vectors(spark, str(tmp_path)).collect()}
    whole = [[int(np.floor(np.float32(x).astype("float64") * 64)) + 10**6 for x in v] for v in values[:4]]
    n, sums = 3, [sum(x) for x in zip(*{tuple(v) for v in whole}, strict=True)]
    assert got == {i: sum((n * x - s) ** 2 for x, s in zip(v, sums, strict=True)) for i, v in enumerate(whole)}


def test_fixed_point(spark):
    row = spark.createDataFrame([([0.1, -0.1, 1e7, 1e300, float("inf"), float("nan"), None],)], "v array<double>").select(jobs.fixed_point(F.col("v"), 256)).first()
    assert row[0] == [25, -26, 2_560_000_000, 2**53, None, None, None]


# Payloads that hold the archive's own separator, whole or in part, and a record of their own.
SEPARATORS = ["\r\n\r\n", "\r\n", "\n\r\n\r", "\r\r\n\r\n", "a\r\n\r\n\r\nb\r\n", "WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n", "é\x00ß\r"]


@pytest.fixture(scope="module")
def pages(spark):
    rng = random.Random(4)
    bodies = [None, "", *SEPARATORS, *("".join(rng.choices(SEPARATORS + ["text "], k=rng.randint(1, 900))) for _ in range(40))]
    bodies += ["copy " * 300] * 60 + ["short"] * 9 + ["long\r\n\r\n" * 100_000]
    urls = ["http://a.example.com/x?q#f", "http://b.example.com/", "http://example.org/\r\nWARC-Type: revisit", None, ""]
    rows = [(i, urls[i % 5] if i % 3 else urls[0], b, "x") for i, b in enumerate(bodies)]
    rows += [rows[-1], (None, urls[0], "copy " * 300, "x"), (None, None, None, "x")]
    return spark.createDataFrame(rows, "page_id long, url string, html string, record string").repartition(4)


def test_archives_round_trip(spark, pages, monkeypatch):
    monkeypatch.setattr(warc, "MERGE_ROWS", 20)
    rows, got = pages.collect(), warc.capture_histories(pages).collect()
    payloads = [(r["page_id"], (r["html"] or "").encode()) for r in rows]
    largest = {}
    for i, body in payloads:
        largest[body] = max(largest.get(body, -1), -1 if i is None else i)
    revisits = lambda i, body: len(body) >= 1000 and largest[body] != (-1 if i is None else i)
    expected = [(i, len(b), sha1(b).hexdigest(), "revisit" if revisits(i, b) else "response", largest[b] if revisits(i, b) else None) for i, b in payloads]
    key = lambda r: tuple((x is not None, x) for x in r)
    assert sorted(((r["id"], r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"]) for r in got), key=key) == sorted(expected, key=key)
    assert {r["url"] for r in got} == {u if u is None else u.replace("\r\n", "%0D%0A") for u in (r["url"] for r in rows)}
    order = [(r["url_key"], r["captured_at"], r["record"]) for r in got]
    assert order == sorted(order) and [r["place"] for r in got] == sorted({r["place"] for r in got})
    assert warc.capture_histories(pages.where("false")).count() == 0


def test_capture_times_survive(spark, pages):
    timed = pages.withColumn("seen", F.timestamp_seconds(F.col("page_id") * 86_399).cast("timestamp"))
    folder = run_dir(spark, "warc-test")
    warc.write_archives(timed.where("page_id is not null"), folder, time_col="seen")
    got = {int(r["id"]): r["captured_at"] for r in warc.read_archives(spark, folder).collect()}
    assert got == {r["page_id"]: r["seen"] for r in timed.where("page_id is not null").collect()}


def test_broken_archives_are_reported():
    head = b"WARC/1.1\r\nContent-Length: 8"
    assert [b for _, b in warc.records(iter([head, b"ab", b"cd", head, b"\r\n\r\nefgh"]))] == [b"ab\r\n\r\ncd", b"\r\n\r\nefgh"]
    with pytest.raises(ValueError, match="within a record"):
        list(warc.records(iter([head, b"ab"])))


@pytest.mark.parametrize("k", [0, 1, 2, 3, 7, 16])
def test_runs_merge_in_order(k):
    rng = random.Random(k)
    runs = [sorted((rng.randint(0, 9), run, i) for i in range(rng.choice((0, 1, 50)))) for run in range(k)]
    assert list(warc.merge_runs(runs)) == sorted(item for run in runs for item in run)
