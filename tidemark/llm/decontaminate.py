"""Finds benchmark items inside documents, also when their passages are reordered.

Greedy string tiling: word windows shared with an item are seeds; seeds in a row
make matches; the longest matches that do not overlap are marked first, and an
item counts as leaked when marked tiles cover enough of it, in whatever order.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import mix, split_words, text_runs

#: Benchmark text sent to the tasks at once; a larger benchmark is worked through in blocks.
BLOCK_CHARS = 20_000_000
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _windows(words: np.ndarray, size: int) -> np.ndarray:
    """The Karp-Rabin hash of every window of ``size`` words."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for j in range(size):
        total = total * _BASE + words[j:j + n]
    return mix(total)


def _word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(data, offsets).trimmed()
    return words.hashes(lower=True), words.first


def tile(text: np.ndarray, item: np.ndarray, seeds: list[tuple[int, int]], least: int) -> list[tuple[int, int, int]]:
    """Tiles ``(text position, item position, words)``, longest first, none overlapping.

    ``seeds`` are positions whose windows of ``least`` words are equal.
    """
    by_shift = defaultdict(list)
    for i, j in seeds:
        by_shift[i - j].append(j)
    matches = []
    for shift, places in by_shift.items():
        places.sort()
        start = last = places[0]
        for j in places[1:] + [None]:
            if j is None or j > last + 1:
                matches.append((last - start + least, start + shift, start))
                start = j
            last = j
    tiles, text_marks, item_marks = [], set(), np.zeros(len(item), bool)
    while matches:
        matches.sort(key=lambda m: (-m[0], m[1], m[2]))
        rest = []
        longest = matches[0][0]
        for n, i, j in matches:
            free = [not item_marks[j + k] and i + k not in text_marks for k in range(n)]
            if n == longest and all(free):
                tiles.append((i, j, n))
                item_marks[j:j + n] = True
                text_marks.update(range(i, i + n))
                continue
            run = 0
            for k, open_ in enumerate([*free, False]):
                if open_:
                    run += 1
                else:
                    if run >= least:
                        rest.append((run, i + k - run, j + k - run))
                    run = 0
        matches = rest
    return tiles


def _joined(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    raw = [t.encode() for t in texts]
    return np.frombuffer(b"".join(raw), np.uint8), np.concatenate(([0], np.cumsum([len(r) for r in raw], dtype=np.int64)))


def _search(items: list[tuple], least: int, coverage: float):
    """A task function that compares texts with the given ``(id, text)`` items."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        data, offsets = _joined([text for _, text in items])
        hashes, first = _word_hashes(data, offsets)
        own = [hashes[a:b] for a, b in zip(first[:-1], first[1:])]
        windows = [_windows(w, least) for w in own]
        seed = np.concatenate(windows)
        owner = np.repeat(np.arange(len(items)), [len(w) for w in windows])
        place = np.concatenate([np.arange(len(w)) for w in windows])
        order = np.argsort(seed, kind="stable")
        seed, owner, place = seed[order], owner[order], place[order]
        maybe = np.zeros(1 << 22, bool)
        maybe[(seed >> np.uint64(42)).astype(np.int64)] = True
        for batch in batches:
            found: list[tuple] = []
            for a, _, data, offsets in text_runs(batch["text"]):
                hashes, first = _word_hashes(data, offsets)
                window = _windows(hashes, least)
                hit = np.flatnonzero(maybe[(window >> np.uint64(42)).astype(np.int64)])
                low = np.searchsorted(seed, window[hit])
                high = np.searchsorted(seed, window[hit], "right")
                text = np.searchsorted(first, hit, "right") - 1
                good = (high > low) & (hit + least <= first[text + 1])
                pairs = defaultdict(list)
                for i, t, x, y in zip(hit[good].tolist(), text[good].tolist(), low[good].tolist(), high[good].tolist()):
                    for k in range(x, y):
                        pairs[t, int(owner[k])].append((i - int(first[t]), int(place[k])))
                for (t, item), seeds in pairs.items():
                    if len({j for _, j in seeds}) * least < coverage * len(own[item]):
                        continue
                    tiles = tile(hashes[first[t]:first[t + 1]], own[item], seeds, least)
                    covered = sum(n for *_, n in tiles)
                    if covered >= coverage * len(own[item]):
                        found.append((a + t, item, covered, len(own[item]), len(tiles)))
            if found:
                row, item, covered, words, tiles = map(list, zip(*found))
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].take(pa.array(row)), pa.array([str(items[i][0]) for i in item]),
                     *(pa.array(c, pa.int64()) for c in (covered, words, tiles))],
                    ["id", "item", "covered_words", "item_words", "tiles"])
    return run


def find_leaks(docs: DataFrame, benchmark: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
               item_column: str = "item_id", item_text_column: str = "text",
               least_words: int = 5, coverage: float = 0.5) -> DataFrame:
    """``(id, item, covered_words, item_words, tiles)`` per document and leaked item.

    An item has leaked into a document when tiles of at least ``least_words``
    equal words cover ``coverage`` of the item. Case of A-Z and punctuation at
    word ends do not matter. Items with fewer words, null texts and an empty
    benchmark match nothing; repeated rows are all reported. ``item`` is text.
    """
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    schema = f"id {kind}, item string, covered_words long, item_words long, tiles long"
    items = benchmark.select(F.col(item_column).alias("item"), F.col(item_text_column).alias("text")).where("text is not null").distinct()
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-chars // BLOCK_CHARS)
    found = docs.sparkSession.createDataFrame([], schema)
    for block in range(blocks):
        own = [tuple(r) for r in items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()]
        if own:
            found = found.union(source.mapInArrow(_search(own, least_words, coverage), schema))
    return found.withColumnRenamed("id", id_column)
