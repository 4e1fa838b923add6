"""Bronze news files: JSON arrays as the downloader lands them, or JSON lines."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from tidemark.schemas import BRONZE_NEWS

log = logging.getLogger(__name__)

CORRUPT = "_corrupt_record"
BRONZE_NEWS_WITH_CORRUPT = T.StructType(BRONZE_NEWS.fields + [T.StructField(CORRUPT, T.StringType())])


def read_news_json(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Read bronze news, one row per JSON array element (or per line).

    A file that cannot be parsed yields one row with all fields null and its
    text in ``_corrupt_record`` instead of failing the job.
    """
    return (spark.read.schema(BRONZE_NEWS_WITH_CORRUPT)
            .option("multiLine", "true" if multiline else "false")
            .option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", CORRUPT)
            .option("recursiveFileLookup", "true")
            .json(path))


def count_corrupt(df: DataFrame) -> int:
    """Rows that could not be parsed, counted before any filter hides them."""
    row = df.agg(F.count(F.when(F.col(CORRUPT).isNotNull(), 1)).alias("bad"),
                 F.count("ingestion_date").alias("_any")).first()
    bad = int(row["bad"])
    if bad:
        log.warning("%d bronze news rows could not be parsed", bad)
    return bad


def write_news_json(df: DataFrame, path: str) -> bool:
    """Replace the bronze news folder with ``df`` as JSON lines.

    Null fields are written as ``null`` rather than dropped. One object per
    line keeps the files splittable. An empty batch leaves the previous
    files and returns False.
    """
    if df.isEmpty():
        return False
    (df.select(*[f.name for f in BRONZE_NEWS.fields])
       .write.mode("overwrite").option("ignoreNullFields", "false").json(path))
    return True
