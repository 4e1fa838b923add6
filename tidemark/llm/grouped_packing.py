"""Packs tokenised documents into as few fixed-length sequences as it can.

Linear grouping: long pieces are ranked by length and cut into groups of equal
number, each rounded up to its longest piece. So few sizes remain that all ways
to fill a sequence with them can be listed, and a linear program says how often
each is used. The actual pieces then take the places of their groups, which
leaves room, and all other pieces go, longest first, where they fit best.

All this is decided on the number of pieces of each length, so the work does not
grow with the corpus. Its result says which ranks of each length go where; Spark
ranks the pieces and looks their places up.
"""

from __future__ import annotations

import zlib
from collections import defaultdict, deque
from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.packing import WordEncoder
from tidemark.llm.words import text_runs
from tidemark.session import stage

#: Ways to group, of which the best is taken: pieces longer than 1/part of a sequence are cut into so many groups.
GROUPINGS = ((3, 200), (4, 60))


def _cut(tokenizer: str, length: int, end_id: int):
    """Pieces with their place among those of equal length from the same task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = WordEncoder(tokenizer), TaskContext.get().partitionId()
        seen = np.zeros(length + 1, np.int64)
        for batch in batches:
            for a, b, data, offsets in text_runs(batch["text"]):
                ids, at = encode(data, offsets)
                at = at + np.arange(b - a + 1)
                own = np.full(at[-1], end_id, "<u4")
                own[np.delete(np.arange(at[-1]), at[1:] - 1)] = ids
                tokens = np.diff(at)
                pieces = -(-tokens // length)
                doc = np.repeat(np.arange(b - a), pieces)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                size = np.minimum(length, tokens[doc] - piece * length)
                begin = at[doc] + piece * length
                crc = [zlib.crc32(own[s:e]) for s, e in zip(begin.tolist(), (begin + size).tolist())]
                order = np.argsort(size, kind="stable")
                ranked = size[order]
                place = np.empty(len(size), np.int64)
                place[order] = seen[ranked] + np.arange(len(size)) - np.searchsorted(ranked, ranked)
                seen += np.bincount(size, minlength=length + 1)
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].slice(a, b - a).take(pa.array(doc)), pa.array(piece, pa.int32()),
                     *(pa.array(c, pa.int64()) for c in (piece * length, size, crc, np.full(len(doc), part), place))],
                    ["id", "piece", "start", "length", "ids_crc32", "part", "place"])
    return run


def fill_long(size: np.ndarray, demand: np.ndarray, capacity: int, part: int) -> list[tuple[int, tuple[int, ...]]]:
    """``(times, groups)``: how often to fill a sequence with pieces of which groups.

    ``size`` is each group's rounded length, more than 1/``part`` of ``capacity``.
    The simplex method runs over all fillings; uses are rounded down, so some
    pieces stay over, at most one filling's worth for each group.
    """
    n = len(size)
    fillings = [c for k in range(1, part) for c in combinations_with_replacement(range(n), k) if size[list(c)].sum() <= capacity]
    counts = np.zeros((len(fillings), n))
    for i, filling in enumerate(fillings):
        for g in filling:
            counts[i, g] += 1
    basis, inverse, use = np.arange(n), np.eye(n), demand.astype(float)
    while True:
        worth = counts @ inverse.sum(axis=0)
        best = int(worth.argmax())
        if worth[best] <= 1 + 1e-9:
            break
        change = inverse @ counts[best]
        ratio = np.where(change > 1e-9, use / np.where(change > 1e-9, change, 1), np.inf)
        out = int(ratio.argmin())
        use -= ratio[out] * change
        use[out] = ratio[out]
        basis[out] = best
        inverse[out] /= change[out]
        change[out] = 0
        inverse -= np.outer(change, inverse[out])
    return [(int(t), fillings[b]) for t, b in zip(np.floor(np.maximum(use, 0) + 1e-6), basis.tolist()) if t]


def plan_sequences(pieces: dict[int, int], capacity: int, part: int, most_groups: int) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go: ``(length, first, number, each, sequence, offset)``.

    ``pieces`` says how many there are of each length. Of those of one length,
    ``number`` from rank ``first`` on fill sequences from ``sequence`` on, ``each``
    in every one, behind ``offset`` tokens. Every rank is named once. Pieces longer
    than 1/``part`` of ``capacity`` are dealt into up to ``most_groups`` groups.
    """
    rows: list[tuple[int, int, int, int, int, int]] = []
    room: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free tokens -> (first sequence, number)
    is_open = bytearray(capacity + 1)
    sequences = pieces.get(capacity, 0)
    if sequences:
        rows.append((capacity, 0, sequences, 1, 0, 0))

    def leave(free: int, sequence: int, number: int) -> None:
        if free and number:
            room[free].append((sequence, number))
            is_open[free] = 1

    # Long pieces, longest first, dealt into groups of equal number as runs (length, first, number).
    long = sorted((s for s in pieces if capacity < s * part and s < capacity), reverse=True)
    total = sum(pieces[s] for s in long)
    n_groups = min(most_groups, total)
    bounds = [total * g // n_groups for g in range(n_groups + 1)] if total else []
    groups: list[deque] = [deque() for _ in range(n_groups)]
    at = g = 0
    for s in long:
        first = 0
        while first < pieces[s]:
            number = min(pieces[s] - first, bounds[g + 1] - at)
            groups[g].append((s, first, number))
            first, at = first + number, at + number
            g += at == bounds[g + 1]

    def take(group: deque, number: int) -> tuple[int, int]:
        s, first, left = group.popleft()
        if left > number:
            group.appendleft((s, first + number, left - number))
        return s, first

    for times, filling in fill_long(np.array([group[0][0] for group in groups]), np.diff(bounds), capacity, part) if total else []:
        while times:
            # As many sequences at once as hold equally long pieces in each place.
            number = max(1, min(times, *(groups[g][0][2] // filling.count(g) for g in filling)))
            used = 0
            for g in filling:
                s, first = take(groups[g], number)
                rows.append((s, first, number, 1, sequences, used))
                used += s
            leave(capacity - used, sequences, number)
            sequences, times = sequences + number, times - number

    rest = [run for group in groups for run in group] + [(s, 0, n) for s, n in pieces.items() if s * part <= capacity]
    for s, first, number in sorted(rest, key=lambda run: -run[0]):
        while number:
            free = is_open.find(1, s)
            if free < 0:
                free = capacity
                sequence, count = sequences, -(-number // (capacity // s))
                sequences += count
            else:
                sequence, count = room[free].pop()
                is_open[free] = bool(room[free])
            each = free // s
            full = min(count, number // each)
            if full:
                rows.append((s, first, full * each, each, sequence, capacity - free))
                leave(free - each * s, sequence, full)
                first, number = first + full * each, number - full * each
            if number and full < count:
                rows.append((s, first, number, number, sequence + full, capacity - free))
                leave(free - number * s, sequence + full, 1)
                number, full = 0, full + 1
            leave(free, sequence + full, count - full)
    return rows


def _place(plan: np.ndarray):
    """Looks up every ranked piece in the plan, sorted by length and first rank."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        begin = np.searchsorted(plan[:, 0], np.arange(plan[-1, 0] + 2)) if len(plan) else None
        for batch in batches:
            size, rank = batch["length"].to_numpy(), batch["rank"].to_numpy()
            row = np.empty(len(size), np.int64)
            for s in np.unique(size).tolist():
                own = np.flatnonzero(size == s)
                row[own] = begin[s] + np.searchsorted(plan[begin[s]:begin[s + 1], 1], rank[own], "right") - 1
            _, first, _, each, sequence, offset = plan[row].T
            along = rank - first
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in ("id", "piece", "start", "length", "ids_crc32")),
                 pa.array(sequence + along // each), pa.array(offset + along % each * size)],
                ["id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])
    return run


def pack(docs: DataFrame, tokenizer: str, *, id_column: str = "doc_id", text_column: str = "text",
         length: int = 4096, end_id: int = 1) -> DataFrame:
    """One row per piece: ``id, piece, start, length, ids_crc32, sequence_id, offset``.

    ``tokenizer`` is a tokenizers file that every machine has. A document's ids
    are its text's, then ``end_id``; a null or empty text has only that one. Only
    documents of more than ``length`` tokens are cut, into pieces of that length
    and a last one. A sequence's pieces follow each other without a gap. Repeated
    rows and ids are packed like any others.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    pieces = stage(spark, source.mapInArrow(
        _cut(tokenizer, length, end_id),
        f"id {kind}, piece int, start long, length long, ids_crc32 long, part long, place long"), "pieces")

    # A piece's rank among all of its length: those of earlier tasks, then its place in its own.
    counted = stage(spark, pieces.groupBy("length", "part").agg(F.count("*").alias("number")), "lengths")
    earlier = F.sum("number").over(Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    ranked = (pieces.join(counted.select("length", "part", F.coalesce(earlier, F.lit(0)).alias("earlier")), ["length", "part"])
              .withColumn("rank", F.col("earlier") + F.col("place")).drop("part", "place", "earlier"))
    # At most one row per length reaches the driver.
    number = {r["length"]: r["number"] for r in counted.groupBy("length").agg(F.sum("number").alias("number")).collect()}
    plans = [np.array(sorted(plan_sequences(number, length, *way)), np.int64).reshape(-1, 6) for way in GROUPINGS]
    plan = min(plans, key=lambda p: int((p[:, 4] - (-p[:, 2] // p[:, 3])).max(initial=0)))
    return ranked.mapInArrow(
        _place(plan), f"id {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long",
    ).withColumnRenamed("id", id_column)
