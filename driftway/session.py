"""Spark session settings and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC timestamps, adaptive execution for join
# strategy, partition coalescing and skewed partitions.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def build_session(master: str | None = None, app_name: str = "driftway",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """A session with the recommended settings; on a cluster pass ``master=None``."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in RECOMMENDED_CONF.items():
        b = b.config(k, v)
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in (extra or {}).items():
        b = b.config(k, v)
    return b.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint dir). Only
    a local session without one gets a fresh temporary folder; a cluster must
    name a shared folder, since executors may be lost and lineage is cut by
    writing there.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir")
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
        root = tempfile.mkdtemp(prefix="driftway-")
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job under the work root."""
    root = work_root(spark)
    path = f"{root.rstrip('/')}/{job}/{uuid.uuid4().hex[:12]}"
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def materialized_path(spark: SparkSession, label: str) -> str:
    return f"{work_root(spark).rstrip('/')}/materialized/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df, label: str = "table", path: str | None = None):
    """Write ``df`` as Parquet under the shared work folder and return it read back.

    Cuts lineage like a reliable checkpoint, but computes the data once (an
    RDD checkpoint that is not cached computes it twice) and keeps the
    columnar format for the next stage.
    """
    spark = df.sparkSession
    path = path or materialized_path(spark, label)
    df.write.parquet(path)
    return spark.read.parquet(path)


def remove_materialized(spark: SparkSession, path: str) -> None:
    """Delete a folder written by ``materialize`` in this run once nothing reads it any more."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, in whatever store it lies."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(hpath).isDirectory()
