"""Spark session construction and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(app_name: str = "covertlens", master: str | None = None,
                  shuffle_partitions: int | None = None, driver_memory: str = "8g",
                  work_folder: str | None = None) -> SparkSession:
    """Session with the settings every job here relies on.

    AQE stays on so shuffle partitions coalesce at runtime and skewed join
    partitions split; UTC keeps timestamps engine-independent; the web UI is
    off for batch runs.  ``work_folder`` names the shared folder for written
    tables where the cluster's own settings don't.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if master and master.startswith("local"):
        builder = builder.config("spark.driver.memory", driver_memory)
    if work_folder:
        builder = builder.config(CHECKPOINT_KEY, work_folder)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints and written tables.

    Taken from ``spark.checkpoint.dir``, which every executor must be able to
    reach.  A session without that setting fails here: a folder of this machine
    would lose the tables that other executors write.
    """
    folder = spark.conf.get(CHECKPOINT_KEY, None)
    if not folder:
        raise ValueError(f"set {CHECKPOINT_KEY} to a folder that all executors share when the session is built")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_output_path(spark: SparkSession, name: str) -> str:
    """A fresh, never reused path under the work folder for one written table."""
    return os.path.join(work_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the work folder and read it back.

    Cuts the lineage: whatever reads the result later, on whichever executor,
    neither repeats the work nor depends on the executors that did it.
    """
    path = new_output_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_SHIPPED: set[str] = set()
_SHIPPING = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per SparkContext).

    Jobs that run Python inside tasks (pandas UDFs, applyInPandas) need the
    package on the executors; it is zipped from the driver's copy and handed
    to ``addPyFile`` so Spark distributes it.  Spark refuses a second copy, so
    jobs that start side by side wait for the first one's.
    """
    import shutil

    sc = spark.sparkContext
    key = sc.applicationId
    with _SHIPPING:
        if key in _SHIPPED:
            return
        pkg_dir = os.path.dirname(os.path.abspath(__file__))
        out_dir = tempfile.mkdtemp(prefix="covertlens-pkg-")
        archive = shutil.make_archive(os.path.join(out_dir, "covertlens"), "zip",
                                      root_dir=os.path.dirname(pkg_dir), base_dir="covertlens")
        sc.addPyFile(archive)
        _SHIPPED.add(key)
