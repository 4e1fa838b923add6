"""Packs tokenised documents into fixed-length sequences with little padding.

A document is cut into full-length pieces and one rest. Full pieces are
sequences of their own; the rests are a cutting-stock problem. Its linear
program runs over patterns (how many rests of each length class share a
sequence) and only needs the histogram of lengths, so it stays small at any
corpus size. A knapsack finds the pattern that would help most until none does.
Rounded down, the patterns name ranges of ranked rests; Spark joins them.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.words import Words, split_words, text_runs
from tidemark.session import stage

#: Rests are ranked in this many parts per length class, so that a common length is no single task.
RANK_PARTS = 64
_STEPS = 256

_LETTER = np.array([chr(c).isalpha() and c < 128 for c in range(256)])
_MARK = np.array([32 < c < 127 and not chr(c).isalnum() and chr(c) != "'" for c in range(256)])


def _split_tails(words: Words) -> Words:
    """Makes the punctuation after a word's last letter a word of its own.

    Only after a plain or accented Latin letter, and never at an apostrophe.
    """
    data, end = words.data, words.end.copy()
    while (more := _MARK[data[end - 1]] & (end - words.start > 1)).any():
        end -= more
    last = data[end - 1]
    accented = (end - words.start > 1) & (data[end - 2] == 0xC3) & (last >= 0x80) & (last != 0x97) & (last != 0xB7)
    tail = (end < words.end) & (_LETTER[last] | accented)
    shift = np.concatenate(([0], np.cumsum(tail)))
    place = np.arange(len(tail)) + shift[:-1]
    start, stop = np.empty(len(tail) + shift[-1], np.int64), np.empty(len(tail) + shift[-1], np.int64)
    start[place], stop[place] = words.start, np.where(tail, end, words.end)
    start[place[tail] + 1], stop[place[tail] + 1] = end[tail], words.end[tail]
    return Words(data, start, stop, words.first + shift[words.first])


class WordEncoder:
    """Token ids of whole texts, encoding each distinct word only once.

    Right for tokenizers that ignore the case of letters and never join
    characters across white space, or letters and punctuation but apostrophes.
    The memory is bounded: after ``most`` words it starts anew.
    """

    def __init__(self, path: str, most: int = 1_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self._encode, self._most = Tokenizer.from_file(path), most
        vocabulary = self._encode.get_vocab()
        self._ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends[[i for t, i in vocabulary.items() if t.endswith("</w>")]] = True
        self._clear()

    def _clear(self) -> None:
        self._key = np.zeros(1 << 21, np.uint64)
        self._entry = np.zeros(1 << 21, np.int32)
        self._ids = np.zeros(0, np.uint32)
        self._at = np.zeros(1, np.int64)

    def _encode_words(self, texts: list[str]) -> list[list[int]]:
        """The ids of each word. Words of letters go in long lines, which is faster.

        Such a line is split again behind each id that ends a word; if their
        number is not that of the words, the words are encoded one by one.
        """
        out: list = [None] * len(texts)
        plain = [i for i, t in enumerate(texts) if t.isalpha()]
        for k in range(0, len(plain), 1000):
            group = plain[k:k + 1000]
            ids = np.array(self._encode.encode_batch_fast(
                [" ".join([texts[i] for i in group])], add_special_tokens=False)[0].ids)
            cut = np.flatnonzero(self._ends[ids]) + 1 if len(ids) else []
            if len(cut) == len(group) and cut[-1] == len(ids):
                for i, x in zip(group, np.split(ids, cut[:-1])):
                    out[i] = x.tolist()
        left = [i for i, x in enumerate(out) if x is None]
        for i, e in zip(left, self._encode.encode_batch_fast([texts[i] for i in left], add_special_tokens=False)):
            out[i] = e.ids
        return out

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a run of texts, and where each text's begin."""
        if len(self._at) > self._most:
            self._clear()
        words = _split_tails(split_words(data, offsets))
        name = words.hashes(lower=True)
        slot = (name & np.uint64((1 << 21) - 1)).astype(np.int64)
        entry = self._entry[slot]
        new = np.flatnonzero(self._key[slot] != name)
        if len(new):
            _, first, back = np.unique(name[new], return_index=True, return_inverse=True)
            first = new[first]
            raw = data.tobytes()
            texts = [raw[a:b].decode("utf-8", "replace") for a, b in zip(words.start[first].tolist(), words.end[first].tolist())]
            ids = self._encode_words(texts)
            known = len(self._at) - 1
            self._at = np.concatenate((self._at, self._at[-1] + np.cumsum([len(x) for x in ids])))
            self._ids = np.concatenate((self._ids, np.array([i for x in ids for i in x], np.uint32)))
            entry[new] = known + back
            self._key[slot[first]] = name[first]
            self._entry[slot[first]] = known + np.arange(len(first), dtype=np.int32)
        size = self._at[entry + 1] - self._at[entry]
        begin = np.concatenate(([0], np.cumsum(size)))
        ids = self._ids[np.arange(begin[-1]) + np.repeat(self._at[entry] - begin[:-1], size)]
        return ids, begin[words.first]


def _cut(tokenizer: str, length: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = WordEncoder(tokenizer)
        for batch in batches:
            for a, b, data, offsets in text_runs(batch["text"]):
                ids, at = encode(data, offsets)
                text, start, size, crc, total = [], [], [], [], []
                for i, (x, y) in enumerate(zip(at[:-1].tolist(), at[1:].tolist())):
                    own = np.append(ids[x:y], np.uint32(end_id)).astype("<u4")
                    for s in range(0, len(own), length):
                        piece = own[s:s + length]
                        text.append(i)
                        start.append(s)
                        size.append(len(piece))
                        crc.append(zlib.crc32(piece))
                        total.append(len(own))
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].slice(a, b - a).take(pa.array(text, pa.int64())),
                     *(pa.array(c, pa.int64()) for c in (start, size, crc, total))],
                    ["id", "start", "length", "ids_crc32", "doc_tokens"])
    return run


def _best_pattern(price: np.ndarray) -> tuple[float, np.ndarray]:
    """The most valuable way to fill a sequence: an unbounded knapsack by dynamic programming.

    ``price[w]`` is the worth of a piece of width w, 0 where there is none.
    """
    capacity = len(price) - 1
    value, taken = np.zeros(capacity + 1), [0] * (capacity + 1)
    reverse = np.ascontiguousarray(price[::-1])
    for room in range(1, capacity + 1):
        # piece of width room - i on top of the best filling of i
        worth = reverse[capacity - room:capacity] + value[:room]
        i = int(worth.argmax())
        value[room], taken[room] = worth[i], room - i
    pattern, room = np.zeros(capacity + 1), capacity
    while room:
        pattern[taken[room]] += price[taken[room]] > 0
        room -= taken[room]
    return float(value[capacity]), pattern


def cutting_patterns(width: np.ndarray, demand: np.ndarray, capacity: int, gap: float = 2e-3) -> list[tuple[int, np.ndarray]]:
    """``(times, pieces of each width)`` patterns that cover ``demand`` exactly.

    Solves the linear relaxation by column generation to within ``gap`` of its
    bound, rounds every pattern's use down and packs the few pieces left over by
    best fit, longest first.
    """
    n = len(width)
    if not n:
        return []
    columns = np.diag((capacity // width).astype(float))
    inverse = np.diag(1 / np.diag(columns))
    use = inverse @ demand
    while True:
        price = inverse.sum(axis=0)
        worths = np.zeros(capacity + 1)
        worths[width] = np.maximum(price, 0)
        worth, pattern = _best_pattern(worths)
        pattern = pattern[width]
        if worth <= 1 + 1e-9 or use.sum() <= (1 + gap) * (price @ demand) / worth:
            break
        change = inverse @ pattern
        ratio = np.where(change > 1e-9, use / np.where(change > 1e-9, change, 1), np.inf)
        out = int(ratio.argmin())
        use -= ratio[out] * change
        use[out] = ratio[out]
        columns[:, out] = pattern
        inverse[out] /= change[out]
        change[out] = 0
        inverse -= np.outer(change, inverse[out])
    times = np.floor(np.maximum(use, 0) + 1e-6).astype(np.int64)
    left = demand.astype(np.int64).copy()
    found = []
    for k in np.flatnonzero(times):
        pieces = np.rint(columns[:, k]).astype(np.int64)
        held = pieces > 0
        count = min(int(times[k]), int((left[held] // pieces[held]).min()))
        if count:
            found.append((count, pieces))
            left -= count * pieces
    bins: list[list] = []
    for i in np.argsort(-width, kind="stable"):
        for _ in range(int(left[i])):
            best = min((b for b in bins if b[0] >= width[i]), key=lambda b: b[0], default=None)
            if best is None:
                bins.append(best := [capacity, np.zeros(n, np.int64)])
            best[0] -= width[i]
            best[1][i] += 1
    return found + [(1, b[1]) for b in bins]


def pack(docs: DataFrame, tokenizer: str, *, id_column: str = "doc_id", text_column: str = "text",
         length: int = 2048, end_id: int = 1) -> DataFrame:
    """One row per piece: ``id, start, length, ids_crc32, doc_tokens, sequence_id, offset``.

    ``tokenizer`` is a tokenizers file that every machine has. A document's ids
    are its text's, then ``end_id``; a null or empty text has only that one.
    Each id lies in exactly one piece, and a sequence's pieces follow each other
    without a gap. Repeated rows and ids are packed like any others.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    pieces = stage(spark, source.mapInArrow(
        _cut(tokenizer, length, end_id),
        f"id {kind}, start long, length long, ids_crc32 long, doc_tokens long"), "pieces")

    grain = max(1, length // _STEPS)
    part = F.pmod(F.xxhash64("id", "start"), F.lit(RANK_PARTS))
    classed = pieces.withColumn("class", F.ceil(F.col("length") / grain)).withColumn("part", part)
    counted = classed.groupBy("class", "part").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("class").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    ranked = (classed.withColumn("place", F.row_number().over(Window.partitionBy("class", "part").orderBy("id", "start")) - 1)
              .join(counted.select("class", "part", F.coalesce(before, F.lit(0)).alias("before")), ["class", "part"])
              .withColumn("rank", F.col("before") + F.col("place")))

    # At most one row per length class reaches the driver.
    demand = {r["class"]: r["n"] for r in counted.groupBy("class").agg(F.sum("n").alias("n")).collect()}
    width = np.array(sorted(demand), np.int64)
    patterns = cutting_patterns(width, np.array([demand[w] for w in width.tolist()], float), length // grain)
    used, sequence, slots = dict.fromkeys(width.tolist(), 0), 0, []
    for times, held in patterns:
        slot = 0
        for w, n in zip(width.tolist(), held.tolist()):
            if n:
                slots.append((w, used[w], used[w] + n * times, n, sequence, slot))
                used[w] += n * times
                slot += n
        sequence += times
    plan = F.broadcast(spark.createDataFrame(
        slots, "class long, first long, stop long, each long, sequence long, slot long"))
    along = F.col("rank") - F.col("first")
    placed = (ranked.join(plan, "class").where("rank >= first and rank < stop")
              .withColumn("sequence_id", F.col("sequence") + F.floor(along / F.col("each")))
              .withColumn("slot", F.col("slot") + along % F.col("each")))
    ahead = Window.partitionBy("sequence_id").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    return placed.select(F.col("id").alias(id_column), "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
                         F.coalesce(F.sum("length").over(ahead), F.lit(0)).alias("offset"))
