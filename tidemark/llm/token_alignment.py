"""Aligns two tokenizers: which ids of one stand for the same bytes as which of the other.

Both tokenizers cut the same bytes. Where tokens of both end, a group ends; the
ids of a group are linked with each other. Most groups are one token on each
side, so a table made once from the vocabularies names the partner: these are
counted in a vector as long as the vocabulary. Only ids of irregular groups are
counted as pairs in a shuffle.

Neither tokenizer joins characters across a space that follows a letter or sign,
so a text's alignment is that of its words, and each distinct word is encoded
once per block of texts.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import Words, text_runs
from tidemark.session import stage


#: Texts are encoded in blocks of about this many bytes, each one row until it is measured.
BLOCK_BYTES = 1_000_000
#: Up to this many irregular pairs are sent to all tasks; more are joined with the blocks by a shuffle.
BROADCAST_PAIRS = 4_000_000
#: Groups with more pairs of tokens than this are counted by distinct ids.
_LARGE_GROUP = 4096


def byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: itself if visible, else one from U+0100 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Alignment:
    """Encodes words with a byte-level BPE file (A) and a sentencepiece model (B), and keeps what it learned.

    A word stands for a space and its text. Each has its groups as text
    (``a1,a2|b1;a3|b2``), four counts, and its links: how often ids a and b share
    a group, under the key ``a * n_b + b``. After ``most`` words the memory is
    emptied, which bounds it.
    """

    def __init__(self, byte_level: str, pieces: str, most: int = 200_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer
        self._a, self._b, self._most = Tokenizer.from_file(byte_level), SentencePieceProcessor(model_file=pieces), most
        self._a.encode_special_tokens = True
        letters = byte_letters()
        vocabulary = self._a.get_vocab()
        self.a_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.a_bytes[i] = bytes(letters.get(c, 63) for c in token)
        self.n_b = self._b.get_piece_size()
        names = [self._b.id_to_piece(i) for i in range(self.n_b)]
        single = [self._b.is_byte(i) for i in range(self.n_b)]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if one else p.replace("▁", " ").encode() for p, one in zip(names, single)]
        # Of two ids for the same bytes the one that is no bare byte is used by the model.
        partner = {self.b_bytes[i]: i for i in sorted(range(self.n_b), key=lambda i: (not single[i], -i))}
        #: For each id of A the id of B for the same bytes, or -1.
        self.same = np.array([partner.get(t, -1) for t in self.a_bytes], np.int64)
        self._a_size, self._b_size = (np.array([len(t) for t in side], np.int64) for side in (self.a_bytes, self.b_bytes))
        self._clear()

    def _clear(self) -> None:
        self._known: dict[int, int] = {}
        self.text: list[str | None] = []
        self.counts, self.first, self.key, self.times = array("q"), array("q", [0]), array("q"), array("q")

    def _add(self, names: list[int], texts: list[str], lines: list[list[int]]) -> None:
        """Encodes and aligns new words. Those of a line are joined by spaces and encoded as one text."""
        joined = [" ".join([texts[i] for i in line]) for line in lines]
        a = [e.ids for e in self._a.encode_batch_fast([" " + t for t in joined], add_special_tokens=False)]
        b = self._b.encode(joined, num_threads=1)
        right = [b"".join([self.a_bytes[x] for x in own]) == b" " + t.encode() == b"".join([self.b_bytes[y] for y in other])
                 for own, other, t in zip(a, b, joined)]
        wrong = [i for line, ok in zip(lines, right) if not ok for i in line]
        if len(wrong) > right.count(False):
            self._add(names, texts, [[i] for i in wrong])
        else:
            for i in wrong:
                self._known[names[i]] = len(self.text)
                self.text.append(None)
                self.counts.extend((0, 0, 0, 0))
                self.first.append(self.first[-1])
        words = [i for line, ok in zip(lines, right) if ok for i in line]
        if words:
            self._known.update(zip([names[i] for i in words], range(len(self.text), len(self.text) + len(words))))
            self._align([texts[i] for i in words], *(np.array([i for ids, ok in zip(side, right) if ok for i in ids], np.int64) for side in (a, b)))

    def _align(self, texts: list[str], a: np.ndarray, b: np.ndarray) -> None:
        """Stores the groups and links of words whose ids, one after the other, cover the same bytes."""
        end_a, end_b, word_end = np.cumsum(self._a_size[a]), np.cumsum(self._b_size[b]), np.cumsum([len(t.encode()) + 1 for t in texts])
        size_a, size_b = (np.diff(np.searchsorted(end, word_end, "right"), prepend=0) for end in (end_a, end_b))
        ends = np.intersect1d(end_a, end_b, assume_unique=True)
        group_a, group_b = np.searchsorted(ends, end_a), np.searchsorted(ends, end_b)
        n_a, n_b = np.bincount(group_a, minlength=len(ends)), np.bincount(group_b, minlength=len(ends))
        word = np.searchsorted(word_end, ends)

        first_a, first_b = np.cumsum(n_a) - n_a, np.cumsum(n_b) - n_b
        all_pairs = n_a * n_b
        large = all_pairs > _LARGE_GROUP
        made = np.where(large, 0, all_pairs)
        group = np.repeat(np.arange(len(ends)), made)
        step = np.arange(len(group)) - np.repeat(np.cumsum(made) - made, made)
        key = [a[first_a[group] + step // n_b[group]] * self.n_b + b[first_b[group] + step % n_b[group]]]
        owner, times = [word[group]], [np.ones(len(group), np.int64)]
        for g in np.flatnonzero(large):  # ids that repeat are paired once, with their number
            (x, n), (y, m) = (np.unique(ids[f[g]:f[g] + k[g]], return_counts=True) for ids, f, k in ((a, first_a, n_a), (b, first_b, n_b)))
            key.append((x[:, None] * self.n_b + y).ravel())
            times.append((n[:, None] * m).ravel())
            owner.append(np.full(len(key[-1]), word[g]))
        key, owner, times = (np.concatenate(c) for c in (key, owner, times))
        span = len(self.a_bytes) * self.n_b
        link, which = np.unique(owner * span + key, return_inverse=True)
        self.key.frombytes((link % span).tobytes())
        self.times.frombytes(np.bincount(which, times, len(link)).astype(np.int64).tobytes())
        self.first.frombytes((self.first[-1] + np.searchsorted(link // span, np.arange(len(texts)), "right")).tobytes())
        links = np.bincount(word, all_pairs, len(texts)).astype(np.int64)
        self.counts.frombytes(np.column_stack((size_a, size_b, np.bincount(word, minlength=len(texts)), links)).tobytes())

        # Each id is followed by its sign: , inside a list, | between A and B, ; between groups, and a line break between words.
        order = np.argsort(np.concatenate((2 * group_a, 2 * group_b + 1)), kind="stable")
        sign = np.zeros(len(order), np.int64)
        sign[np.cumsum(n_a) - 1] = 1
        sign[len(a) + np.cumsum(n_b) - 1] = 2
        sign[len(a) + np.cumsum(size_b) - 1] = 3
        pieces = [""] * (2 * len(order))
        pieces[::2] = map(str, np.concatenate((a, b))[order].tolist())
        pieces[1::2] = map(",|;\n".__getitem__, sign[order].tolist())
        self.text.extend("".join(pieces).split("\n")[:-1])

    def entries(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """The entries of all distinct ``words``, and for each word which of them it is."""
        names, at, which = np.unique(words.hashes(), return_index=True, return_inverse=True)
        if len(self.text) > self._most:
            self._clear()
        names = names.tolist()
        new = [k for k, name in enumerate(names) if name not in self._known]
        raw = words.data.tobytes()
        texts = [raw[s:e].decode("utf-8", "replace") for s, e in zip(words.start[at[new]].tolist(), words.end[at[new]].tolist())]
        # Words that end in a letter or sign keep their tokens when others follow.
        last = words.data[words.end[at[new]] - 1], words.data[np.maximum(words.end[at[new]] - 2, 0)]
        closed = ((last[0] > 32) & (last[0] < 127)) | ((last[1] == 0xC3) & (words.end[at[new]] - words.start[at[new]] > 1))
        plain, names_new = np.flatnonzero(closed).tolist(), [names[k] for k in new]
        lines = [plain[k:k + 500] for k in range(0, len(plain), 500)] + [[i] for i in np.flatnonzero(~closed).tolist()]
        for k in range(0, len(lines), 50):
            self._add(names_new, texts, lines[k:k + 50])
        return np.array([self._known[n] for n in names], np.int64), which


def split_at_spaces(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Cuts every text before each space that follows a letter or sign, unless it ends the text.

    The space itself is in no word, as none is before a text's first word.
    """
    solid = (data > 32) & (data < 127)
    solid[1:] |= data[:-1] == 0xC3  # the second byte of an accented Latin letter
    cut = np.zeros(len(data), bool)
    cut[1:] = (data[1:] == 32) & solid[:-1]
    filled = offsets[1:] > offsets[:-1]
    cut[offsets[:-1][filled]] = False
    cut[offsets[1:][filled] - 1] = False
    inner = np.flatnonzero(cut)
    begin = np.concatenate((offsets[:-1][filled], inner))
    order = np.argsort(begin, kind="stable")
    begin, skip = begin[order], (order >= filled.sum())
    return Words(data, begin + skip, np.concatenate((begin[1:], offsets[-1:]))[:len(begin)], np.searchsorted(begin, offsets))


def _slices(first: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of all items of the lists ``which``, and where each list's begin; ``first`` says where lists are stored."""
    size = first[which + 1] - first[which]
    begin = np.concatenate(([0], np.cumsum(size)))
    return np.arange(begin[-1]) + np.repeat(first[which] - begin[:-1], size), begin


def _lists(*columns: tuple[np.ndarray | list, pa.DataType]) -> list[pa.Array]:
    """Each column as an array with one row: a list of its values."""
    return [pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values, kind)) for values, kind in columns]


_PAIR = pa.struct([("place", pa.int64()), ("a", pa.int64()), ("b", pa.int64()), ("docs", pa.int64())])
_BLOCK = ("block long, ids array<{kind}>, content binary, pairs array<struct<place: long, a: long, b: long, docs: long>>, vector array<long>")
_COLUMNS = ["block", "ids", "content", "pairs", "vector"]


def _packed(**columns: pa.Array) -> pa.Array:
    """One row that holds all columns, each a list, compressed."""
    batch = pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in columns.values()], list(columns))
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_batch(batch)
    return pa.array([sink.getvalue().to_pybytes()], pa.binary())


def _encode(byte_level: str, pieces: str):
    """Blocks of encoded texts; the last row of a task has its vector of regular pairs instead."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = Alignment(byte_level, pieces)
        vector = np.zeros(len(encode.same), np.int64)
        block, id_kind = TaskContext.get().partitionId() << 32, None
        for batch in batches:
            id_kind = batch.schema.field("id").type
            for a, b, data, offsets in text_runs(batch["text"], BLOCK_BYTES):
                words = split_at_spaces(data, offsets)
                entry, which = encode.entries(words)
                # A text with a word that either tokenizer changes has no tokens at all.
                odd = np.array([encode.text[e] is None for e in entry.tolist()], bool)
                text = np.repeat(np.arange(b - a), np.diff(words.first))
                keep = ~np.isin(text, text[odd[which]])
                text, which = text[keep], which[keep]
                first = np.searchsorted(text, np.arange(b - a + 1))

                place, link_first = _slices(np.frombuffer(encode.first, np.int64), entry)
                key, pair = np.unique(np.frombuffer(encode.key, np.int64)[place] if len(place) else np.zeros(0, np.int64), return_inverse=True)
                once = np.unique(text * len(entry) + which)
                own, begin = _slices(link_first, once % max(1, len(entry)))
                held = np.unique(np.repeat(once // max(1, len(entry)), np.diff(begin)) * max(1, len(key)) + pair[own])
                docs = np.bincount(held % max(1, len(key)), minlength=len(key))

                x, y = key // encode.n_b, key % encode.n_b
                regular = encode.same[x] == y
                vector[x[regular]] += docs[regular]  # an id has one partner, so none stands here twice
                other = np.flatnonzero(~regular)
                pairs = pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in (other, x[other], y[other], docs[other])], fields=list(_PAIR))
                counts = np.frombuffer(encode.counts, np.int64).reshape(-1, 4)[entry] if len(entry) else np.zeros((0, 4), np.int64)
                times = np.frombuffer(encode.times, np.int64)[place] if len(place) else place
                content = _packed(
                    first=pa.array(first, pa.int32()), words=pa.array(which, pa.int32()), texts=pa.array([encode.text[e] for e in entry.tolist()], pa.string()),
                    counts=pa.array(counts.ravel()), link_first=pa.array(link_first), link_place=pa.array(pair, pa.int32()),
                    link_times=pa.array(times), regular=pa.array(np.where(regular, x, -1)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block], pa.int64()), pa.ListArray.from_arrays(pa.array([0, b - a], pa.int32()), batch["id"].slice(a, b - a)),
                     content, pa.ListArray.from_arrays(pa.array([0, len(other)], pa.int32()), pairs), pa.nulls(1, pa.list_(pa.int64()))], _COLUMNS)
                block += 1
        if id_kind is not None:
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(1, pa.int64()), pa.nulls(1, pa.list_(id_kind)), pa.nulls(1, pa.binary()), pa.nulls(1, pa.list_(_PAIR)),
                 pa.ListArray.from_arrays(pa.array([0, len(vector)], pa.int32()), pa.array(vector))], _COLUMNS)
        # The process goes on to other tasks, which would find this memory still taken.
        pa.default_memory_pool().release_unused()
    return run


def _measure(regular_docs: np.ndarray, most_docs: np.ndarray, known: np.ndarray | None):
    """Per text its groups and counts, from a block and the counts of its irregular pairs.

    These come from ``known``, sorted ``a, b, docs`` rows, or else with the block.
    """
    names = known[:, 0] << 32 | known[:, 1] if known is not None else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in range(len(batch)):
                content = pa.ipc.open_stream(batch["content"][r].as_buffer()).read_next_batch()

                def column(name: str) -> np.ndarray:
                    return content[name].values.to_numpy()

                first, words, texts = column("first"), column("words"), content["texts"].values.to_pylist()
                regular, pairs = column("regular"), batch["pairs"][r].values
                docs = np.where(regular >= 0, regular_docs[regular], 0)
                top = most_docs[regular]
                if len(pairs):
                    place, a, b = (pairs.field(c).to_numpy() for c in ("place", "a", "b"))
                    if known is not None:
                        docs[place] = known[np.searchsorted(names, a << 32 | b), 2]
                    else:
                        looked = batch["looked"][r].values
                        docs[looked.field("place").to_numpy()] = looked.field("docs").to_numpy()
                    top[place] = most_docs[a]
                link, times = column("link_place"), column("link_times")
                best = (docs == top)[link] * times
                sums = [np.concatenate(([0], np.cumsum(c)))[column("link_first")] for c in (best, docs[link] * times)]
                per_word = np.column_stack((column("counts").reshape(-1, 4), *(np.diff(s) for s in sums)))
                totals = [np.concatenate(([0], np.cumsum(c[words])))[first] for c in per_word.T]
                words = words.tolist()
                groups = [";".join([texts[w] for w in words[a:b]]) for a, b in zip(first[:-1].tolist(), first[1:].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [batch["ids"][r].values, *(pa.array(np.diff(t), pa.int64()) for t in totals), pa.array(groups, pa.string())],
                    ["id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"])
    return run


def align(docs: DataFrame, byte_level: str, pieces: str, *, id_column: str = "doc_id", text_column: str = "text",
          broadcast_pairs: int = BROADCAST_PAIRS) -> tuple[DataFrame, DataFrame]:
    """Aligns the tokens of all texts: ``(documents, pairs)``.

    ``byte_level`` is a byte-level BPE file (A), which reads a space and the text,
    and ``pieces`` a sentencepiece model (B), which adds that space itself; every
    machine has both. ``pairs`` has ``a, b, docs``: in how many documents these ids
    share a group. ``documents`` has per row ``id, n_a, n_b, n_groups, n_links,
    n_best, count_sum, groups``: tokens, groups, links, those links whose pair is in
    the most documents for its A id (ties included), the sum of the links' ``docs``,
    and the groups as ``a1,a2|b1;a3|b2``.

    A text that is null or empty, or that a tokenizer changes, has no tokens:
    zeros and empty ``groups``. Repeated rows count as documents of their own.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    blocks = stage(spark, source.mapInArrow(_encode(byte_level, pieces), _BLOCK.format(kind=kind)), "aligned")
    encoded = blocks.where("block is not null")

    # At most one row per id of A reaches the driver, here and below.
    model = Alignment(byte_level, pieces)
    regular_docs = np.zeros(len(model.same), np.int64)
    for a, n in (blocks.where("vector is not null").select(F.posexplode("vector").alias("a", "docs")).where("docs > 0")
                 .groupBy("a").agg(F.sum("docs")).collect()):
        regular_docs[a] = n
    spread = encoded.select("block", F.inline("pairs"))
    irregular = stage(spark, spread.groupBy("a", "b").agg(F.sum("docs").alias("docs")), "id-pairs")
    most_docs = regular_docs.copy()
    for a, n in irregular.groupBy("a").agg(F.max("docs")).collect():
        most_docs[a] = max(most_docs[a], n)

    blocks, known = encoded.drop("vector"), None
    if irregular.count() <= broadcast_pairs:
        table = irregular.orderBy("a", "b").toArrow()
        known = np.column_stack([table[c].to_numpy() for c in ("a", "b", "docs")])
    else:
        blocks = blocks.join(spread.select("block", "place", "a", "b").join(irregular, ["a", "b"])
                             .groupBy("block").agg(F.collect_list(F.struct("place", "docs")).alias("looked")), "block", "left")
    measured = blocks.mapInArrow(
        _measure(regular_docs, most_docs, known),
        f"id {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string").withColumnRenamed("id", id_column)
    found = np.flatnonzero(regular_docs)
    regular = spark.createDataFrame(list(zip(found.tolist(), model.same[found].tolist(), regular_docs[found].tolist())), "a long, b long, docs long")
    return measured, regular.union(irregular)
