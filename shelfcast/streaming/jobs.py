"""Structured Streaming jobs over landing folders of Parquet files.

Every job reads its landing folder as a file stream with an explicit schema,
keeps progress in a checkpoint folder and can be stopped and restarted from
it. Sinks that merge (curated tables, encodings, outlet statistics) use
``foreachBatch`` writing numbered snapshots named by the batch id: a batch
replayed after a failure finds its snapshot already committed and is
skipped, so nothing is applied twice. Running model metrics use Spark's own
streaming deduplication and aggregation state instead.

Each ``start_*`` function returns the started query; with ``available_now``
it processes what has landed, in batches of ``max_files`` files, and stops.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfcast import spec
from shelfcast.operators import encoders
from shelfcast.sources import raw
from shelfcast.sources.ingest import CuratedStore, SnapshotStore

__all__ = ["CuratedStore", "SnapshotStore"]


def _reader(spark: SparkSession, landing: str, schema, max_files: int) -> DataFrame:
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files)
        .parquet(landing)
    )


def _start(df: DataFrame, fn, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = df.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _already_applied(store: SnapshotStore, batch_id: int) -> bool:
    latest = store.latest_version()
    return latest is not None and latest >= batch_id


# ------------------------------------------------------------------ ingest

def start_ingest(spark: SparkSession, landing: str, store_root: str, checkpoint: str, labelled: bool,
                 max_files: int = 1, available_now: bool = True) -> StreamingQuery:
    """Validates and merges arriving rows into a curated store (greatest received_at wins)."""
    store = CuratedStore(spark, store_root, labelled)
    schema = raw.TRAIN_SCHEMA if labelled else raw.TEST_SCHEMA

    def apply(batch: DataFrame, batch_id: int) -> None:
        if _already_applied(store.snapshots, batch_id):
            return
        store.merge_batch(batch, version=batch_id)

    return _start(_reader(spark, landing, schema, max_files), apply, checkpoint, available_now)


# ------------------------------------------------------ target encodings

ENCODED_STREAM_COLUMNS = ["X7", "X5", "X11", "X10"]


def start_test_encoding(spark: SparkSession, landing: str, lookup: DataFrame, store_root: str, checkpoint: str,
                        cols: Sequence[str] = tuple(ENCODED_STREAM_COLUMNS), max_files: int = 1,
                        available_now: bool = True) -> StreamingQuery:
    """Enriches arriving test rows with smoothed encodings from a static lookup.

    ``lookup`` is a target-encoding table (column, value, enc, prior). Per row
    id the version with the greatest received_at is kept in the sink.
    """
    store = SnapshotStore(spark, store_root)
    cols = list(cols)
    lookup = lookup.where(F.col("column").isin(cols)).cache()
    out_cols = [spec.ID, spec.RECEIVED_AT] + [f"enc_{c}" for c in cols]

    def apply(batch: DataFrame, batch_id: int) -> None:
        if _already_applied(store, batch_id):
            return
        cur = raw.current_versions(batch.select(spec.ID, spec.RECEIVED_AT, *cols))
        enriched = encoders.encode_with_table(cur, lookup, cols).select(*out_cols)
        prev = store.read("rows")
        merged = enriched if prev is None else raw.current_versions(prev.unionByName(enriched))
        store.commit({"rows": merged.select(*out_cols)}, batch_id)

    return _start(_reader(spark, landing, raw.TEST_SCHEMA, max_files), apply, checkpoint, available_now)


def encoded_rows(spark: SparkSession, store_root: str, cols: Sequence[str] = tuple(ENCODED_STREAM_COLUMNS)) -> DataFrame:
    rows = SnapshotStore(spark, store_root).read("rows")
    return rows.select(spec.ID, *[f"enc_{c}" for c in cols])


# ------------------------------------------------ outlet label statistics

def _contributions(rows: DataFrame, sign: float) -> DataFrame:
    lab = rows.where(F.col("X7").isNotNull() & F.col(spec.LABEL).isNotNull())
    return lab.groupBy("X7").agg(
        (F.lit(sign) * F.count(F.lit(1))).alias("d_n"),
        (F.lit(sign) * F.sum(spec.LABEL)).alias("d_s"),
        (F.lit(sign) * F.sum(F.col(spec.LABEL) * F.col(spec.LABEL))).alias("d_q"),
    )


def start_outlet_label_stats(spark: SparkSession, landing: str, store_root: str, checkpoint: str,
                             max_files: int = 1, available_now: bool = True) -> StreamingQuery:
    """Keeps per-outlet label count, sum and sum of squares over current versions.

    Per batch: the batch's newest version per row id is compared with the
    stored one; replaced versions are retracted (their contribution
    subtracted) and new versions added, then the per-outlet totals and the
    row versions are committed together.
    """
    store = SnapshotStore(spark, store_root)
    cols = [spec.ID, "X7", spec.LABEL, spec.RECEIVED_AT]

    def apply(batch: DataFrame, batch_id: int) -> None:
        if _already_applied(store, batch_id):
            return
        incoming = raw.current_versions(raw.clean_nans(batch.select(*cols)))
        prev_rows = store.read("rows")
        prev_tot = store.read("totals")
        if prev_rows is None:
            winners = incoming
            retracted = None
        else:
            old = prev_rows.alias("o")
            joined = incoming.alias("i").join(old, spec.ID, "left")
            wins = F.col(f"o.{spec.RECEIVED_AT}").isNull() | (
                F.col(f"i.{spec.RECEIVED_AT}") > F.col(f"o.{spec.RECEIVED_AT}")
            )
            winners = joined.where(wins).select(*[F.col(f"i.{c}").alias(c) for c in cols])
            retracted = joined.where(wins & F.col(f"o.{spec.RECEIVED_AT}").isNotNull()).select(
                *[F.col(f"o.{c}").alias(c) for c in cols]
            )
        deltas = _contributions(winners, 1.0)
        if retracted is not None:
            deltas = deltas.unionByName(_contributions(retracted, -1.0))
        if prev_tot is not None:
            deltas = deltas.unionByName(prev_tot.select("X7", F.col("n").alias("d_n"), F.col("s").alias("d_s"),
                                                        F.col("q").alias("d_q")))
        totals = deltas.groupBy("X7").agg(F.sum("d_n").alias("n"), F.sum("d_s").alias("s"), F.sum("d_q").alias("q"))
        new_rows = winners if prev_rows is None else raw.current_versions(prev_rows.unionByName(winners))
        store.commit({"rows": new_rows.select(*cols), "totals": totals}, batch_id)

    return _start(_reader(spark, landing, raw.TRAIN_SCHEMA, max_files), apply, checkpoint, available_now)


def outlet_label_stats(spark: SparkSession, store_root: str) -> DataFrame:
    """(X7, n, y_mean, y_std) from the committed totals; outlets without labels are left out."""
    tot = SnapshotStore(spark, store_root).read("totals")
    n = F.col("n")
    var = (F.col("q") - F.col("s") * F.col("s") / n) / (n - F.lit(1.0))
    return tot.where(n > F.lit(0.5)).select(
        "X7",
        F.round(n).cast("bigint").alias("n"),
        (F.col("s") / n).alias("y_mean"),
        F.when(n > F.lit(1.5), F.sqrt(F.greatest(var, F.lit(0.0)))).alias("y_std"),
    )


# ------------------------------------------------------ running metrics

#: Seen keys grow with the stream, so they are kept on disk, within this much memory of an executor.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "500",
}


def start_model_metrics(spark: SparkSession, landing: str, labels: DataFrame, store_root: str, checkpoint: str,
                        max_files: int = 1, available_now: bool = True) -> StreamingQuery:
    """Per-model n, absolute and squared error sums of streamed out-of-fold predictions.

    A prediction counts once per (row_id, model) however often it arrives:
    Spark's streaming deduplication keeps the seen keys in the state store,
    on disk and restored from the checkpoint on restart. Labels are a static table joined
    to the stream; the complete aggregate is committed per batch.
    """
    store = SnapshotStore(spark, store_root)
    preds = _reader(spark, landing, raw.PREDICTION_SCHEMA, max_files)
    scored = (
        preds.where(F.col("source") == "train")
        .dropDuplicates(["row_id", "model"])
        .join(labels, "row_id")
    )
    e = F.col("label") - F.col("prediction")
    agg = scored.groupBy("model").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.abs(e)).alias("abs_sum"), F.sum(e * e).alias("sq_sum")
    )

    def apply(batch: DataFrame, batch_id: int) -> None:
        if _already_applied(store, batch_id):
            return
        store.commit({"metrics": batch}, batch_id)

    writer = agg.writeStream.outputMode("complete").foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    before = {name: spark.conf.get(name, None) for name in STATE_ON_DISK}
    try:
        # A query takes a copy of the settings when it starts.
        for name, value in STATE_ON_DISK.items():
            spark.conf.set(name, value)
        return writer.start()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def model_metrics(spark: SparkSession, store_root: str) -> DataFrame:
    m = SnapshotStore(spark, store_root).read("metrics")
    return m.select(
        "model", F.col("n").cast("bigint").alias("n"), (F.col("abs_sum") / F.col("n")).alias("mae"),
        F.sqrt(F.col("sq_sum") / F.col("n")).alias("rmse"),
    )
