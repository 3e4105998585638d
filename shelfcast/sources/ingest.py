"""Curated tables: validation, current versions, quarantine and merges.

A landing table may repeat a delivery and hold several versions of a row
id. The curated table keeps, per row id, the version with the greatest
``received_at`` when that version is valid; an invalid current version
removes the row id and goes to quarantine instead. Because "greatest
received_at wins" is a max, merging batches in any grouping, and merging a
batch twice, gives the same table as ingesting everything at once.

The merge state keeps the current version of every row id seen, valid or
not, so a late older version can never win over a newer invalid one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast import spec
from shelfcast.sources.raw import TEST_SCHEMA, TRAIN_SCHEMA, clean_nans, current_versions

TRAIN_COLUMNS = [f.name for f in TRAIN_SCHEMA.fields]
TEST_COLUMNS = [f.name for f in TEST_SCHEMA.fields]


def _blank(c: str) -> Column:
    return F.col(c).isNull() | (F.regexp_replace(F.col(c), r"^\s+|\s+$", "") == F.lit(""))


def failed_rules(labelled: bool) -> Column:
    """Array of the validation rules a row fails (empty when valid)."""
    rules = [
        F.when(_blank("X1"), F.lit("missing_item")),
        F.when(_blank("X7"), F.lit("missing_outlet")),
        F.when(F.col("X6").isNull() | (F.col("X6") <= F.lit(0.0)), F.lit("bad_price")),
        F.when(
            F.col("X8").isNull() | (F.col("X8") < F.lit(spec.MIN_YEAR)) | (F.col("X8") > F.lit(spec.MAX_YEAR)),
            F.lit("bad_year"),
        ),
    ]
    if labelled:
        rules += [
            F.when(F.col("Y").isNull(), F.lit("missing_label")),
            F.when(F.col("Y") < F.lit(0.0), F.lit("negative_label")),
        ]
    return F.filter(F.array(*rules), lambda r: r.isNotNull())


def validated_current(rows: DataFrame, labelled: bool) -> DataFrame:
    """Current version per row id with its failed rules in ``_reasons``."""
    cols = TRAIN_COLUMNS if labelled else TEST_COLUMNS
    cur = current_versions(clean_nans(rows.select(*cols)))
    return cur.select(*cols).withColumn("_reasons", failed_rules(labelled))


def curated(state: DataFrame, labelled: bool) -> DataFrame:
    cols = TRAIN_COLUMNS if labelled else TEST_COLUMNS
    return state.where(F.size("_reasons") == 0).select(*cols)


def quarantined(state: DataFrame, source: str) -> DataFrame:
    """(source, row_id, reason, received_at), one row per failed rule of a current version."""
    return state.where(F.size("_reasons") > 0).select(
        F.lit(source).alias("source"), spec.ID, F.explode("_reasons").alias("reason"), spec.RECEIVED_AT
    )


class SnapshotStore:
    """Tables kept as numbered snapshots in one folder: ``<root>/v<NNNNNN>/<table>``.

    A snapshot counts once its ``_COMMITTED`` marker exists, written after all
    of its tables, so a failure mid-write leaves the previous snapshot as the
    current one. Writers number snapshots themselves (a stream uses its batch
    id), which makes a replayed batch detectable. The store removes only
    snapshots it wrote itself, keeping the last two and all that a writer still needs.
    """

    MARKER = "_COMMITTED"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: list[str] = []

    def _path(self, *parts: str):
        jvm = self.spark.sparkContext._jvm
        jpath = jvm.org.apache.hadoop.fs.Path("/".join([self.root, *parts]))
        return jpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), jpath

    def versions(self) -> list[int]:
        fs, root = self._path()
        if not fs.exists(root):
            return []
        out = []
        for st in fs.listStatus(root):
            name = st.getPath().getName()
            if name.startswith("v") and name[1:].isdigit():
                mfs, marker = self._path(name, self.MARKER)
                if mfs.exists(marker):
                    out.append(int(name[1:]))
        return sorted(out)

    def latest_version(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def read(self, table: str, version: int | None = None) -> DataFrame | None:
        v = self.latest_version() if version is None else version
        if v is None:
            return None
        return self.spark.read.parquet(f"{self.root}/v{v:06d}/{table}")

    def size(self, table: str, version: int) -> int | None:
        """Bytes of a snapshot's table, or None if the snapshot lacks it."""
        fs, path = self._path(f"v{version:06d}", table)
        return fs.getContentSummary(path).getLength() if fs.exists(path) else None

    def commit(self, tables: dict[str, DataFrame], version: int | None = None, needed_from: int | None = None) -> int:
        """Writes a snapshot. Those from ``needed_from`` on are kept."""
        latest = self.latest_version()
        version = version if version is not None else (0 if latest is None else latest + 1)
        vdir = f"v{version:06d}"
        for name, df in tables.items():
            df.write.mode("overwrite").parquet(f"{self.root}/{vdir}/{name}")
        fs, marker = self._path(vdir, self.MARKER)
        fs.create(marker, True).close()
        self._written.append(vdir)
        while len(self._written) > 2 and (needed_from is None or int(self._written[0][1:]) < needed_from):
            ofs, old = self._path(self._written.pop(0))
            ofs.delete(old, True)
        return version


class CuratedStore:
    """The curated table of one landing source, merged batch by batch.

    The state holds the current version of every row id seen with its failed
    rules; the curated table is its valid part and the quarantine its invalid
    part. A merge writes only its batch, as ``changes`` to the last whole
    ``state``; once the changes have grown to half of that, the next merge writes
    a whole state again. So many small batches cost about as much as a few large ones.
    """

    def __init__(self, spark: SparkSession, root: str, labelled: bool):
        self.snapshots = SnapshotStore(spark, root)
        self.labelled = labelled

    def _layers(self) -> tuple[list[str], list[int]]:
        """Paths and sizes of the last whole state and of the changes since, newest first."""
        paths, sizes = [], []
        for version in reversed(self.snapshots.versions()):
            whole = self.snapshots.size("state", version)
            table = "changes" if whole is None else "state"
            paths.append(f"{self.snapshots.root}/v{version:06d}/{table}")
            sizes.append(self.snapshots.size(table, version) if whole is None else whole)
            if whole is not None:
                break
        return paths, sizes

    def _current(self, rows: DataFrame) -> DataFrame:
        cols = TRAIN_COLUMNS if self.labelled else TEST_COLUMNS
        return current_versions(rows.select(*cols, "_reasons")).select(*cols, "_reasons")

    def state(self) -> DataFrame | None:
        paths, _ = self._layers()
        if not paths:
            return None
        rows = self.snapshots.spark.read.parquet(*paths)
        return rows if len(paths) == 1 else self._current(rows)

    def latest_version(self) -> int | None:
        return self.snapshots.latest_version()

    def merge_batch(self, batch: DataFrame, version: int | None = None) -> int:
        incoming = validated_current(batch, self.labelled)
        paths, sizes = self._layers()
        if not paths:
            return self.snapshots.commit({"state": incoming}, version)
        whole = int(paths[-1].split("/")[-2][1:])
        if 2 * sum(sizes[:-1]) < sizes[-1]:
            return self.snapshots.commit({"changes": incoming}, version, needed_from=whole)
        rows = self.snapshots.spark.read.parquet(*paths).unionByName(incoming)
        return self.snapshots.commit({"state": self._current(rows)}, version, needed_from=whole)

    def table(self) -> DataFrame:
        st = self.state()
        if st is None:
            raise ValueError("the store has no snapshot yet")
        return curated(st, self.labelled)

    def quarantine(self, source: str) -> DataFrame:
        st = self.state()
        if st is None:
            raise ValueError("the store has no snapshot yet")
        return quarantined(st, source)
