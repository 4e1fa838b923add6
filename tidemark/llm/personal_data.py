"""Finds personal data in texts, and the words that give it away.

Addresses, numbers and the like are found by form. Other words can reveal them
just as well: a word that the corpus hardly shows in texts without one certain
address tells a reader whose it is. Words that stand next to an address anywhere
are tried. How strongly they disclose it is estimated from co-occurrence in whole
texts over all documents, and words over the threshold are treated as personal
data too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import split_words, text_runs
from tidemark.session import stage

KINDS = ("email", "ip", "card", "phone", "term")
#: Words on either side of personal data that are tried for disclosing it.
CONTEXT_WORDS = 5
#: Size of the bit table that lets a task pass over words that are no candidates.
FILTER_BITS = 1 << 22

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A number starts where its digits start, so the look-behind changes no match.
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_SIGN = np.zeros(256, bool)
_SIGN[[ord(c) for c in "@0123456789"]] = True


def _luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Works outward from each @, so that long words without one cost nothing."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            done = domain.end()
        at = text.find("@", max(at + 1, done))


def find_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` in code points, sorted; kinds are places in ``KINDS``."""
    found = [(a, 0, b) for a, b in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        digits = re.sub("[^0-9]", "", m[0])
        if 14 <= len(digits) <= 19 and _luhn(digits):
            found.append((m.start(), 2, m.end()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 10 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
                found.append((m.start(), 3, m.end()))
    return sorted(found)


def _code_points(data: np.ndarray) -> np.ndarray:
    """The code point that each byte offset belongs to."""
    return np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))


def _marked_texts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Texts with a digit or an @, the only ones that can hold personal data."""
    hits = np.concatenate(([0], np.cumsum(_SIGN[data])))[offsets]
    return np.flatnonzero(hits[1:] > hits[:-1])


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())]))
_PAIRS = pa.list_(pa.struct([("entity", pa.int64()), ("term", pa.int64())]))


def _digest(value: str) -> bytes:
    return blake2b(value.encode("utf-8", "replace"), digest_size=8).digest()


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Base spans, their hashes, and ``entity, term`` hashes of their context, for texts that have any."""
    for batch in batches:
        for a, _, data, offsets in text_runs(batch["text"]):
            rows, spans, entities, contexts = [], [], [], []
            for i in _marked_texts(data, offsets).tolist():
                raw = data[offsets[i]:offsets[i + 1]]
                text = raw.tobytes().decode("utf-8", "replace")
                found = find_spans(text)
                if not found:
                    continue
                words = split_words(raw, np.array([0, len(raw)])).trimmed()
                names = words.hashes(lower=True).view(np.int64)
                points = _code_points(raw)
                start, end = points[words.start], points[words.end]
                own, pairs = set(), set()
                for s, _, e in found:
                    entity = int.from_bytes(_digest(text[s:e]), "little", signed=True)
                    own.add(entity)
                    low, high = np.searchsorted(end, s, "right"), np.searchsorted(start, e)
                    near = [*range(max(0, low - CONTEXT_WORDS), low), *range(high, min(len(start), high + CONTEXT_WORDS))]
                    pairs.update((entity, int(names[k])) for k in near)
                rows.append(a + i)
                spans.append([{"start": s, "kind": k, "end": e} for s, k, e in found])
                entities.append(sorted(own))
                contexts.append([{"entity": x, "term": t} for x, t in sorted(pairs)])
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].take(pa.array(rows)), batch["digest"].take(pa.array(rows)),
                     pa.array(spans, _SPANS), pa.array(entities, pa.list_(pa.int64())), pa.array(contexts, _PAIRS)],
                    ["id", "digest", "spans", "entities", "context"])


def _bit_table(terms: DataFrame) -> np.ndarray:
    """Which hash values occur among ``terms``: a table of fixed size, whatever their number."""
    # As an unsigned number a term has the same low bits, since the table's size is a power of two.
    bit = F.col("term").bitwiseAND(FILTER_BITS - 1)
    table = np.zeros(FILTER_BITS // 64, np.uint64)
    rows = (terms.select(bit.alias("bit")).select(F.expr("bit div 64").alias("cell"), F.expr("shiftleft(1L, cast(bit % 64 as int))").alias("bit"))
            .groupBy("cell").agg(F.bit_or("bit").alias("bits")).collect())
    for cell, bits in rows:
        table[cell] = bits & 0xFFFFFFFFFFFFFFFF
    return np.unpackbits(table.view(np.uint8), bitorder="little").astype(bool)


def _occurring(table: np.ndarray, places: bool):
    """Words that pass the table: the number of texts with each, or all their places."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, _, data, offsets in text_runs(batch["text"]):
                words = split_words(data, offsets).trimmed()
                name = words.hashes(lower=True)
                hit = np.flatnonzero(table[(name % np.uint64(FILTER_BITS)).astype(np.int64)])
                text = np.searchsorted(words.first, hit, "right") - 1
                term = name[hit].view(np.int64)
                if not places:
                    once = np.unique(np.stack((text, term)), axis=1)[1] if len(hit) else term
                    value, count = np.unique(once, return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(value), pa.array(count)], ["term", "texts"])
                    continue
                points = _code_points(data)
                base = points[offsets[text]]
                row = pa.array(a + text)
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].take(row), batch["digest"].take(row), pa.array(term),
                     pa.array(points[words.start[hit]] - base), pa.array(points[words.end[hit]] - base)],
                    ["id", "digest", "term", "start", "end"])
    return run


def find_personal_data(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
                       least_texts: int = 3, least_share: float = 0.9, least_bits: float = 5.0) -> DataFrame:
    """``(id, text, spans)``: sorted spans ``(start, kind, end)`` of every document.

    Places are code points, kinds places in ``KINDS``. A word that stands next to
    some item of personal data in any text discloses it when both share at least
    ``least_texts`` texts, at whatever distance, these are ``least_share`` of the
    word's texts, and their pointwise mutual information is at least ``least_bits``. It is then marked as a term
    wherever it occurs outside other spans. Null texts have no spans; repeated
    rows all stay.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.xxhash64(text_column).alias("digest"))
    kind = source.schema["id"].dataType.simpleString()
    span = "array<struct<start: long, kind: int, end: long>>"
    found = stage(spark, source.mapInArrow(
        _search, f"id {kind}, digest long, spans {span}, entities array<long>, context array<struct<entity: long, term: long>>"), "spans")

    # What two share is at most all texts of either, which rules most pairs out before texts are compared.
    total = F.lit(float(docs.count()))
    owners = found.select("digest", F.explode("entities").alias("entity"))
    entities = (owners.groupBy("entity").agg(F.count("*").alias("entity_texts"))
                .where((F.col("entity_texts") >= least_texts) & (F.log2(total / F.col("entity_texts")) >= least_bits)))
    near = found.select(F.explode("context").alias("c")).select("c.entity", "c.term")
    tried = stage(spark, near.join(entities, "entity").distinct(), "contexts")
    base = found.select("id", "digest", "spans").dropDuplicates(["id", "digest"])
    if not tried.isEmpty():
        counts = (source.select("text").mapInArrow(_occurring(_bit_table(tried.select("term")), False), "term long, texts long")
                  .groupBy("term").agg(F.sum("texts").alias("texts")))
        likely = stage(spark, tried.join(counts, "term").where(
            (F.col("texts") >= least_texts) & (F.col("entity_texts") >= least_share * F.col("texts"))), "pairs")
        places = stage(spark, source.mapInArrow(
            _occurring(_bit_table(likely.select("term")), True), f"id {kind}, digest long, term long, start long, end long")
            .join(likely.select("term").distinct(), "term"), "places")
        rows = owners.groupBy("digest", "entity").agg(F.count("*").alias("rows"))
        together = (places.select("digest", "term").distinct().join(likely, "term").join(rows, ["digest", "entity"])
                    .groupBy("entity", "term", "texts", "entity_texts").agg(F.sum("rows").alias("both")))
        bits = F.log2(total * F.col("both") / (F.col("texts") * F.col("entity_texts")))
        telling = (together.where((F.col("both") >= least_texts) & (F.col("both") >= least_share * F.col("texts")) & (bits >= least_bits))
                   .select("term").distinct())
        places = (places.join(telling, "term").select("id", "digest", F.struct("start", F.lit(4).alias("kind"), "end").alias("span")).distinct()
                  .groupBy("id", "digest").agg(F.collect_list("span").alias("terms")))
        same = base["id"].eqNullSafe(places["id"]) & (base["digest"] == places["digest"])
        free = F.filter("terms", lambda t: ~F.exists(F.coalesce("spans", F.array().cast(span)), lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"])))
        base = base.join(places, same, "full").select(
            F.coalesce(base["id"], places["id"]).alias("id"), F.coalesce(base["digest"], places["digest"]).alias("digest"),
            F.sort_array(F.concat(F.coalesce("spans", F.array().cast(span)), F.coalesce(free, F.array().cast(span)))).alias("spans"))
    base = base.withColumnsRenamed({"id": "_id", "digest": "_digest"})
    return (source.join(base, F.col("id").eqNullSafe(F.col("_id")) & (F.col("digest") == F.col("_digest")), "left")
            .select(F.col("id").alias(id_column), F.col("text").alias(text_column),
                    F.coalesce("spans", F.array().cast(span)).alias("spans")))


def mask_texts(found: DataFrame, *, text_column: str = "text") -> DataFrame:
    """``found`` without its ``spans``, with each of them replaced in the text by its kind, as in ``<email>``.

    Of overlapping spans the first one names the kind. Null texts stay null, and
    so do all other columns.
    """
    columns = [c for c in found.columns if c != "spans"]

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, spans in zip(batch[text_column].to_pylist(), batch["spans"].to_pylist()):
                if text and spans:
                    pieces, at = [], 0
                    for s in spans:
                        if s["start"] >= at:
                            pieces += [text[at:s["start"]], f"<{KINDS[s['kind']]}>"]
                        at = max(at, s["end"])
                    text = "".join([*pieces, text[at:]])
                out.append(text)
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.string()) if c == text_column else batch[c] for c in columns], columns)

    return found.mapInArrow(mask, found.select(columns).schema)


def sanitise(found: DataFrame, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, text)`` with every span of :func:`find_personal_data` replaced by its kind."""
    return mask_texts(found.select(id_column, text_column, "spans"), text_column=text_column)
