"""Keyed replacement in a date-partitioned Parquet table.

Rows of an update replace the stored rows with the same key (or, given a group
list, every stored row of those groups). Only the partitions the update
touches are read and rewritten: the merged rows are staged in the shared
checkpoint folder, then published with a dynamic partition overwrite. The
merge is idempotent, so a replayed micro-batch or a rerun leaves the same table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.session import remove_own, staged, work_dir


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def _write_marker(spark: SparkSession, path: str, text: str) -> None:
    fs, jpath = _fs(spark, path)
    out = fs.create(jpath, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def _read_marker(spark: SparkSession, path: str) -> str | None:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(jpath)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def publish(spark: SparkSession, table_path: str, staged_path: str, write) -> None:
    """Replace the table's partitions with the staged rows, surviving a crash.

    Before ``write(staged_path)`` replaces the partitions, a marker naming the
    complete staged copy is written under ``_publishing`` in the table folder (a
    name Spark's readers skip), and removed when it is done. A load that finds a
    marker first finishes that publish, so partitions half-replaced by a crash
    are restored from the staged copy before anything reads them. What one load
    finishes for another it records under ``_published``.
    """
    base = table_path.rstrip("/")
    token = uuid.uuid4().hex
    _write_marker(spark, f"{base}/_publishing/{token}", staged_path)
    write(staged_path)
    remove_own(spark, f"{base}/_publishing/{token}")


def finish_pending(spark: SparkSession, table_path: str, write) -> None:
    """Complete every publish that a crash interrupted, oldest first."""
    base = table_path.rstrip("/")
    fs, started = _fs(spark, f"{base}/_publishing")
    if not fs.exists(started):
        return
    pending = sorted((st.getModificationTime(), st.getPath().getName()) for st in fs.listStatus(started))
    for _, token in pending:
        done_fs, done = _fs(spark, f"{base}/_published/{token}")
        if not done_fs.exists(done):
            write(_read_marker(spark, f"{base}/_publishing/{token}").strip())
            _write_marker(spark, f"{base}/_published/{token}", "")


def replace_rows(spark: SparkSession, updates: DataFrame, path: str, keys: list[str], partition: str,
                 groups: DataFrame | None = None) -> int:
    """Merge ``updates`` into the table at ``path`` partitioned by ``partition``.

    Stored rows whose ``keys`` match an update row (or, with ``groups``, match a
    row of ``groups``) are dropped, and the update rows are added. ``partition``
    must be a function of the keys. Returns the number of partitions rewritten.
    """
    def write(src: str) -> None:
        (spark.read.parquet(src).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(partition).parquet(path))

    if path_exists(spark, path):
        finish_pending(spark, path, write)
    with staged(spark, updates, "merge-stage") as fresh:
        clear = fresh.select(*keys) if groups is None else groups
        changed = fresh.select(partition)
        if partition in clear.columns:
            changed = changed.unionByName(clear.select(partition))
        with staged(spark, changed.distinct().withColumnRenamed(partition, "_touched"), "touched-partitions") as parts:
            touched = parts.count()
            if not touched:
                return 0
            if not path_exists(spark, path):
                fresh.write.mode("overwrite").partitionBy(partition).parquet(path)
                return touched
            stored = spark.read.schema(fresh.schema).parquet(path).join(
                parts, F.col(partition).eqNullSafe(F.col("_touched")), "left_semi")
            kept = stored.join(clear.select(*[c for c in clear.columns if c in keys]).distinct(),
                               [c for c in clear.columns if c in keys], "left_anti")
            merged_path = work_dir(spark, "merge-out")
            kept.unionByName(fresh).write.mode("overwrite").parquet(merged_path)
            publish(spark, path, merged_path, write)
            remove_own(spark, merged_path)
            return touched
