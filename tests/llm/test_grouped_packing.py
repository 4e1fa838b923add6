"""Packing of whole documents: every token once, no gaps, few sequences. Texts and lengths are made up."""

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tidemark.llm import queries
from tidemark.llm.grouped_packing import pack, plan_sequences

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def lengths(kind):
    random = np.random.default_rng(7)
    made = {"short": random.integers(1, 90, 4000), "mixed": np.minimum(256, random.lognormal(4, 1, 5000).astype(int) + 1),
            "long": random.integers(70, 170, 3000), "one": np.array([256]), "equal": np.full(1000, 100), "none": np.zeros(0, int)}[kind]
    return dict(Counter(made.tolist()))


@pytest.mark.parametrize("kind, spare", [("short", 1), ("mixed", 1.02), ("long", 1.1), ("one", 1), ("equal", 1.29), ("none", 1)])
@pytest.mark.parametrize("part, groups", [(3, 50), (4, 20)])
def test_plan_holds_every_piece_without_gaps(kind, spare, part, groups):
    pieces, ranks, held = lengths(kind), defaultdict(list), defaultdict(list)
    for s, first, number, each, sequence, offset in plan_sequences(pieces, 256, part, groups):
        ranks[s] += range(first, first + number)
        for k in range(number):
            held[sequence + k // each].append((offset + k % each * s, s))
    assert {s: sorted(r) for s, r in ranks.items()} == {s: list(range(n)) for s, n in pieces.items()}
    for own in held.values():
        at = 0
        for offset, s in sorted(own):
            assert offset == at
            at += s
        assert at <= 256
    assert len(held) <= spare * -(-sum(s * n for s, n in pieces.items()) // 256) + (len(held) > 0)


def check(rows, texts, length):
    from tokenizers import Tokenizer
    model = Tokenizer.from_file(TOKENIZER)
    ids = {i: [*model.encode(t or "", add_special_tokens=False).ids, 1] for i, t in texts.items()}
    want = {(i, k, k * length, len(own[k * length:][:length]), zlib.crc32(np.array(own[k * length:][:length], "<u4")))
            for i, own in ids.items() for k in range(-(-len(own) // length))}
    got = [(r["doc_id"], r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in rows]
    assert len(got) == len(want) and set(got) == want
    held = defaultdict(list)
    for r in rows:
        held[r["sequence_id"]].append((r["offset"], r["length"]))
    for own in held.values():
        own.sort()
        assert [o for o, _ in own] == [sum(s for _, s in own[:k]) for k in range(len(own))] and sum(s for _, s in own) <= length
    return len(held)


def test_pieces_are_the_documents_tokens(spark):
    texts = {0: None, 1: "", 2: "one two three", 3: "one two three", 4: "word " * 700, 5: "Don't stop, é!", 6: " \n ", **{i: "a b c " * (i % 9) for i in range(7, 90)}}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, length string").repartition(3)
    check(pack(docs, TOKENIZER, length=64).collect(), texts, 64)
    assert pack(docs.limit(0), TOKENIZER).count() == 0


def test_query_over_a_snapshot(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    texts = dict(map(tuple, spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", "text").collect()))
    rows = queries.pack_whole_documents(spark, folder).collect()
    assert check(rows, texts, 4096) <= 1.01 * sum(r["length"] for r in rows) / 4096 + 1
