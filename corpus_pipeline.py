"""Turns raw documents into packed training sequences, stage by stage.

Each stage reads what the one before it kept and decides on all of it. Ids may be
missing or repeated, so every row has a key of its own that decisions go by.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import decontaminate, jaccard_join, packing, personal_data, toxicity
from tidemark.session import stage
from tidemark.sources.tables import read_table

#: Documents at or over this toxicity score are rejected.
TOXIC_SCORE = 0.3
#: The column that tells rows apart, stored with them.
ROW = "corpus_row"
#: Up to this many decided rows are sent to the texts; more are joined by a shuffle.
BROADCAST_ROWS = 2_000_000


def _keyed(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with ``ROW``; a new key is stored first, since computed anew it could change."""
    if ROW in docs.columns:
        return docs
    return stage(spark, docs.withColumn(ROW, F.monotonically_increasing_id()), "corpus-rows")


def _decided(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Decisions about rows, stored, and broadcast if they are few, so that texts need no shuffle."""
    rows = stage(spark, rows, "decided-rows")
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def _without(spark: SparkSession, docs: DataFrame, rows: DataFrame) -> DataFrame:
    return docs.join(_decided(spark, rows.select(ROW).distinct()), ROW, "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the rows that score below ``TOXIC_SCORE``, and gives them their keys."""
    lexicon = toxicity.train(docs, read_table(spark, sf_dir, "labels"))
    scored = toxicity.with_scores(docs.withColumnsRenamed({"score": "_score"}), lexicon)
    kept = scored.where(F.col("score") < TOXIC_SCORE).drop("score").withColumnsRenamed({"_score": "score"}).select(docs.columns)
    return kept if ROW in docs.columns else kept.withColumn(ROW, F.monotonically_increasing_id())


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one row of each group of similar ones: that with the smallest id, if any has one."""
    docs = _keyed(spark, docs)
    ranked = docs.select(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW).alias("place"), "text")
    groups = jaccard_join.similar_components(ranked, "place")
    return _without(spark, docs, groups.where("place <> component_id").select(f"place.{ROW}"))


def drop_leaked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the rows without benchmark items."""
    docs = _keyed(spark, docs)
    return _without(spark, docs, decontaminate.find_leaks(docs, read_table(spark, sf_dir, "benchmark"), id_column=ROW))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps all rows, with personal data in their texts replaced by its kind."""
    docs = _keyed(spark, docs)
    found = personal_data.find_personal_data(docs, id_column=ROW).where(F.size("spans") > 0)
    marked = docs.join(_decided(spark, found.select(ROW, "spans")), ROW, "left").select(*docs.columns, "spans")
    masked = personal_data.mask_texts(marked.where("spans is not null")).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return marked.where("spans is null").select(docs.columns).union(masked.select(docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assigns every document's tokens to sequences of 2,048."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [("toxicity", drop_toxic), ("near duplicates", drop_near_duplicates), ("benchmark decontamination", drop_leaked),
          ("personal data", mask_personal_data), ("packing", pack_sequences)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents below ``sf_dir``; each result is stored before the next stage reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, step in STAGES:
        docs = stage(spark, step(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
