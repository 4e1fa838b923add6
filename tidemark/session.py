"""Session settings and the shared working folder used by the jobs."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall-clock for rendering and parsing, adaptive
# execution for runtime re-planning of joins and skewed partitions.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs rely on to an existing session."""
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and staged tables.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only when the session names none and runs in local mode, as in a test, is a
    fresh local folder created and registered; on a cluster a local folder would
    not be seen by the executors, so a missing setting is an error there.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on storage shared by the cluster")
        root = tempfile.mkdtemp(prefix="tidemark-ckpt-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path below the shared checkpoint folder for one run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stage(spark: SparkSession, df, name: str):
    """Write ``df`` once as Parquet below the checkpoint folder and read it back.

    For an expensive intermediate that a plan reads more than once: it is
    computed a single time, later scans get column pruning and filter pushdown,
    and the lineage is cut, so a lost executor costs a re-read, not a recompute.
    """
    path = work_dir(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


@contextmanager
def staged(spark: SparkSession, df, name: str) -> Iterator:
    """Like :func:`stage`, for a copy that is of no use after the block: its folder is removed at the end."""
    path = work_dir(spark, name)
    df.write.mode("overwrite").parquet(path)
    try:
        yield spark.read.parquet(path)
    finally:
        remove_own(spark, path)


@contextmanager
def without_old_shuffles(spark: SparkSession) -> Iterator[None]:
    """In the block, Spark removes the shuffle files of each query when it ends, not when memory is next cleaned."""
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.unset(key) if before is None else spark.conf.set(key, before)


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a staging folder this run created, once nothing needs it."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
