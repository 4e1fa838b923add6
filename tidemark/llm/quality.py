"""Quality rules for texts: plain repetition counts and likeness to trusted text.

Likeness is the log-likelihood ratio of a text's hashed word n-grams between two
multinomials, one counted over trusted documents and one over the whole corpus,
divided by the number of n-grams. Both are counted over all documents by the full
64-bit hash, so that n-grams stay apart however many there are, and only Spark's
own functions are used.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.session import stage, without_old_shuffles

_SPACES = r"[\x20\x09-\x0D]+"
_WINDOW = 5

#: Up to this many trusted ids are broadcast to mark their texts; more are joined by a shuffle.
BROADCAST_IDS = 1_000_000
#: Up to this many of the most frequent n-grams are broadcast; the others are joined by a shuffle.
FREQUENT = 1 << 20
#: N-grams are counted and looked up in this many parts, one after the other, so that only a part is on disk at a time.
PARTS = 2


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeated_words(windows: Column) -> Column:
    """Words inside windows whose hash occurs twice or more."""
    def covered(at: Column) -> Column:
        step = F.transform(at, lambda x, j: F.least(F.lit(_WINDOW), F.coalesce(F.get(at, j + 1) - x, F.lit(_WINDOW))))
        return F.aggregate(step, F.lit(0), lambda a, b: a + b)

    def places(ranked: Column) -> Column:
        twice = F.filter(ranked, lambda x, j: (x["h"] == F.get(ranked, j - 1)["h"]).eqNullSafe(True)
                         | (x["h"] == F.get(ranked, j + 1)["h"]).eqNullSafe(True))
        return F.sort_array(F.transform(twice, lambda x: x["i"]))

    ranked = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    some = F.size(F.array_distinct(windows)) < F.size(windows)
    return F.when(some, _let(_let(ranked, places), covered)).otherwise(0)


def with_counts(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``.

    Null texts count as empty.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    def joined(left: str, right: str, by: int) -> Column:
        return F.zip_with(left, F.slice(right, by + 1, 1 << 30), lambda a, b: F.xxhash64(a, b))

    n = F.size("_words")
    return (docs.withColumn("_words", F.array_remove(F.split(text, _SPACES), ""))
            .withColumns({
                "n_words": n.cast("long"), "word_chars": F.length(F.array_join("_words", "")).cast("long"),
                "n_symbols": (F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]+", ""))).cast("long"),
                "n_dup_lines": _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
                "_one": F.transform("_words", lambda w: F.xxhash64(w))})
            # Five words as two pairs and one, each hashed from the shorter ones.
            .withColumn("_two", joined("_one", "_one", 1)).withColumn("_four", joined("_two", "_two", 2))
            .withColumn("_windows", F.slice(joined("_four", "_one", 4), 1, F.greatest(n - (_WINDOW - 1), F.lit(0))))
            .withColumn("n_repeat_words", _repeated_words(F.col("_windows")).cast("long"))
            .drop("_words", "_one", "_two", "_four", "_windows"))


def _grams(text: Column) -> Column:
    """Hashes of all single tokens and pairs of neighbours."""
    tokens = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"([\p{L}\p{N}]+|[^\s\p{L}\p{N}]+)"))

    def with_pairs(single: Column) -> Column:
        pairs = F.zip_with(single, F.slice(single, 2, 1 << 30), lambda a, b: F.when(b.isNotNull(), F.xxhash64(a, b)))
        return F.array_compact(F.concat(single, pairs))

    return _let(F.transform(tokens, lambda t: F.xxhash64(t)), with_pairs)


def _each_gram(docs: DataFrame, text_column: str, *beside: Column) -> DataFrame:
    """``beside`` and ``gram``, one row per n-gram of a text."""
    # All columns are computed before texts are taken apart, or they would be computed for each n-gram.
    # Unlike explode, explode_outer has no filter put before it that would compute all n-grams once more.
    texts = docs.select(*beside, _grams(F.col(text_column)).alias("_grams"))
    return texts.select(*texts.columns[:-1], F.explode_outer("_grams").alias("gram")).where("gram is not null")


def _in_parts(grams: DataFrame, result, name: str) -> DataFrame:
    """``result`` of each part of ``grams``, stored part by part; all rows of an n-gram are in one part."""
    spark = grams.sparkSession
    with without_old_shuffles(spark):
        return reduce(DataFrame.union, [stage(spark, result(grams.where(F.pmod("gram", F.lit(PARTS)) == part)), name)
                                        for part in range(PARTS)])


def _mark_trusted(rows: DataFrame, trusted: DataFrame, id_column: str) -> DataFrame:
    """``rows`` with ``_trusted``, which is 1 for ids in ``trusted`` and null for others."""
    ids = trusted.select(F.col(id_column).alias("_id"), F.lit(1).alias("_trusted")).distinct()
    if ids.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)
    return rows.join(ids, F.col(id_column) == F.col("_id"), "left").drop("_id")


def likelihood_ratios(docs: DataFrame, trusted: DataFrame, *, id_column: str, text_column: str) -> tuple[DataFrame, float, float]:
    """Log-odds of n-grams in trusted against all text.

    Returns ``(gram, weight, frequent)`` for n-grams that occur twice or more, and
    the weight of any that occurs once, in other and in trusted text. ``trusted``
    holds the ids of trusted documents. Counts start at one, so an n-gram they
    lack, or an empty ``trusted``, has a finite weight.
    """
    texts = _mark_trusted(docs.select(id_column, text_column), trusted, id_column)

    def counted(part: DataFrame) -> DataFrame:
        # Most n-grams occur once and need no hash any more, as their weight is known without it.
        return (part.groupBy("gram").agg(F.count("*").alias("raw"), F.count("_trusted").alias("good"))
                .withColumn("gram", F.when(F.col("raw") > 1, F.col("gram"))))

    counts = _in_parts(_each_gram(texts, text_column, F.col("_trusted")), counted, "ngram-counts")
    by_count = counts.groupBy("raw").agg(F.count("*").alias("kinds"), F.sum("good").alias("good")).orderBy(F.desc("raw")).collect()
    kinds, good = sum(r["kinds"] for r in by_count), sum(r["good"] for r in by_count)
    in_all, in_good = max(1.0, sum(r["raw"] * r["kinds"] for r in by_count) + kinds), max(1.0, good + kinds)
    ranked = accumulate(r["kinds"] for r in by_count)
    least = min((r["raw"] for r, n in zip(by_count, ranked) if n <= FREQUENT), default=math.inf)
    weight = F.log((F.col("good") + 1) / F.lit(in_good)) - F.log((F.col("raw") + 1) / F.lit(in_all))
    weights = counts.where("gram is not null").select("gram", weight.alias("weight"), (F.col("raw") >= F.lit(least)).alias("frequent"))
    return weights, *(math.log((n + 1) / in_good) - math.log(2 / in_all) for n in (0, 1))


def likeness(docs: DataFrame, weights: DataFrame, text_column: str = "text") -> DataFrame:
    """``(digest, weight, grams, weighed)`` of each distinct text that has n-grams.

    ``weight`` sums those of its ``weighed`` n-grams in ``weights``, out of ``grams``.
    """
    spread = _each_gram(docs, text_column, F.xxhash64(text_column).alias("digest"))
    frequent = F.broadcast(weights.where("frequent").select("gram", "weight"))
    rare = weights.where("not frequent").select("gram", "weight")

    def summed(part: DataFrame, grams: Column) -> DataFrame:
        return part.groupBy("digest").agg(F.sum("weight").alias("weight"), grams.alias("grams"), F.count("weight").alias("weighed"))

    # Repeated texts add to all sums alike.
    both = summed(spread.join(frequent, "gram", "left"), F.count("*")).union(
        _in_parts(spread, lambda part: summed(part.join(frequent, "gram", "left_anti").join(rare, "gram"), F.lit(0).cast("long")),
                  "ngram-sums"))
    return both.groupBy("digest").agg(F.coalesce(F.sum("weight"), F.lit(0.0)).alias("weight"), F.sum("grams").alias("grams"),
                                      F.sum("weighed").alias("weighed"))


def judge_documents(docs: DataFrame, trusted: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
                    least_ratio: float = -0.5) -> DataFrame:
    """Counts, rule verdicts and likeness ``ratio`` of every document.

    ``base_failed`` holds for fewer than 10 words or more than 20% repeated
    words. ``kept`` is true when that does not hold and ``ratio`` is at least
    ``least_ratio``. Null texts are empty and fail; repeated rows stay.
    """
    weights, once, once_trusted = likelihood_ratios(docs, trusted, id_column=id_column, text_column=text_column)
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    counted = (with_counts(docs.select(id_column, text_column), text_column)
               .select(id_column, *measures, F.xxhash64(text_column).alias("digest")))
    # N-grams without a weight occur once, so they stand in this document only.
    single = (F.col("grams") - F.col("weighed")) * F.when(F.col("_trusted") == 1, once_trusted).otherwise(once)
    scored = (_mark_trusted(counted, trusted, id_column).join(likeness(docs, weights, text_column), "digest", "left")
              .select(id_column, *measures, F.coalesce((F.col("weight") + single) / F.col("grams"), F.lit(0.0)).alias("ratio")))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (scored.withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("ratio") >= least_ratio)))
