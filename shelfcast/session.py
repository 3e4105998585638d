"""Session helpers: a tuned local session for tests and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_WORK_ROOT: str | None = None


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "shelfcast") -> SparkSession:
    """A local session configured the way the jobs expect (UTC, AQE on, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The folder the cluster shares for checkpoints and intermediate tables.

    It is read from ``spark.checkpoint.dir``. Only a local-mode session without
    that setting gets a folder of its own (one machine, so a local path is
    shared by every executor thread); a cluster session must name one.
    """
    global _LOCAL_WORK_ROOT
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    context_dir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if not spark.sparkContext.master.startswith("local"):
        if context_dir.isDefined():
            return str(context_dir.get()).rstrip("/")
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    if _LOCAL_WORK_ROOT is None:
        if context_dir.isDefined():
            return str(context_dir.get()).rstrip("/")
        _LOCAL_WORK_ROOT = tempfile.mkdtemp(prefix="shelfcast-")
    if not context_dir.isDefined():
        # The setting itself is fixed once the session runs; the context's checkpoint folder is not.
        spark.sparkContext.setCheckpointDir(os.path.join(_LOCAL_WORK_ROOT, "rdd"))
    return _LOCAL_WORK_ROOT


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def remove_run_dir(spark: SparkSession, path: str) -> None:
    """Removes an intermediate table of the running job: a folder that it got from ``run_dir`` itself."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"
