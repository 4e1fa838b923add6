"""The corpus jobs over a folder of tables, each with its production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (decontaminate, grouped_packing, html_text, jaccard_join, packing, personal_data, quality, token_alignment,
                          toxicity, url_rules, warc)
from tidemark.session import work_dir
from tidemark.sources.tables import read_table

#: Host, path and verdict of the address rules in force.
URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Groups documents whose three-word shingle sets are at least 90% similar."""
    return jaccard_join.similar_components(read_table(spark, tables, "documents"), shingle_words=3, similar=90)


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Lists the documents that contain benchmark items, with how much of each."""
    return decontaminate.find_leaks(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))


def archive_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Archives every page, storing equal payloads once, and lists the records read back."""
    folder = work_dir(spark, "archives")
    warc.write_archives(read_table(spark, tables, "pages"), folder, id_column="page_id", uri_column="url", payload_column="html")
    records = warc.read_archives(spark, folder, payloads=False)

    def page(urn: str):
        return F.regexp_extract(urn, "<urn:page:(.*)>", 1).try_cast("long")

    return records.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          page("refers_to").alias("refers_to"))


def judge_page_urls(spark: SparkSession, tables: str) -> DataFrame:
    """Decides for every page whether its address is allowed, by rule or by alias."""
    pages = read_table(spark, tables, "pages").select("page_id", "url", "html")
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    verdicts = url_rules.judge_urls(pages, rules, url_rules.link_edges(pages)).withColumnRenamed("url", "judged")
    return (pages.join(verdicts, F.col("url").eqNullSafe(F.col("judged")), "left")
            .select("page_id", url_rules.host(F.col("url")).alias("host"), url_rules.path(F.col("url")).alias("path"),
                    "rule", "verdict"))


def pack_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Packs all documents into sequences of 2,048 tokens."""
    return packing.pack(read_table(spark, tables, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def personal_data_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Finds personal data in every document, with counts and digests of the spans."""
    found = personal_data.find_personal_data(read_table(spark, tables, "documents"))
    names = F.array(*map(F.lit, personal_data.KINDS))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    def number(kind: int):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    counts = [number(kind).alias(f"n_{name}") for kind, name in enumerate(personal_data.KINDS[:4])]
    return found.select("doc_id", *counts, F.sha2(joined(F.filter("spans", lambda s: s["kind"] < 4)), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"))


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Scores every document, learning from three quarters of the labelled ones."""
    docs, held_out = read_table(spark, tables, "documents"), F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    lexicon = toxicity.train(docs, read_table(spark, tables, "labels").where(~held_out))
    return toxicity.score_texts(docs, lexicon).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def main_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Extracts the main text of every page."""
    return html_text.extract_text(read_table(spark, tables, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Judges every document by repetition and by likeness to documents labelled as good."""
    trusted = read_table(spark, tables, "labels").where("quality = 1")
    return quality.judge_documents(read_table(spark, tables, "documents"), trusted)


def tokenizer_links(spark: SparkSession, tables: str) -> DataFrame:
    """Aligns every document's tokens between a byte-level and a piece vocabulary, with a digest of its groups."""
    folder = os.environ["TOKENIZER_DIR"]
    documents, _ = token_alignment.align(read_table(spark, tables, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                                         os.path.join(folder, "piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return documents.withColumn("groups_sha256", digest).drop("groups")


def pack_whole_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Packs all documents into as few sequences of 4,096 tokens as possible, cutting only longer ones."""
    return grouped_packing.pack(read_table(spark, tables, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
