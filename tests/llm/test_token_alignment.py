"""Token alignment against whole texts encoded at once. All texts are made up for the tests."""

import os
from bisect import bisect_right
from collections import Counter, defaultdict

import pytest

from tidemark.llm import queries
from tidemark.llm.token_alignment import align, byte_letters

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
TEXTS = ["Hello worthless world, hello again", "Hello worthless world, hello again", None, "", " ", "   two  spaces   ", "a\n\n b\tc\r\n",
         "Zürich café naïve 東京タワー 😀😀 Ａ", "has ▁ a piece sign", "say <s> </s> <|endoftext|> <0x0A>", "=" * 3000 + "ab" * 500,
         "nul \x00 and   hard 　 spaces", "it's we'll 's  's 12345 67", "long " * 4000, "1 + 1 = 2; x!=y -- \"q\" ..."]


def expected(texts):
    """Every link by itself, from texts encoded whole."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    a_model, b_model = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    a_model.encode_special_tokens = True
    letters = byte_letters()
    a_bytes = {i: bytes(letters.get(c, 63) for c in t) for t, i in a_model.get_vocab().items()}

    def piece(i):
        name = b_model.id_to_piece(i)
        return bytes([int(name[3:5], 16)]) if b_model.is_byte(i) else name.replace("▁", " ").encode()

    groups = []
    for text in texts:
        a, b = a_model.encode(" " + (text or ""), add_special_tokens=False).ids, b_model.encode(text or "")
        raw, found = (" " + (text or "")).encode(), []
        if text and b"".join(map(a_bytes.get, a)) == raw == b"".join(map(piece, b)):
            ends = []
            for tokens, size in ((a, lambda i: len(a_bytes[i])), (b, lambda i: len(piece(i)))):
                at, own = 0, []
                for i in tokens:
                    at += size(i)
                    own.append(at)
                ends.append(own)
            start = 0, 0
            for end in sorted(set(ends[0]) & set(ends[1])):
                stop = bisect_right(ends[0], end), bisect_right(ends[1], end)
                found.append([a[start[0]:stop[0]], b[start[1]:stop[1]]])
                start = stop
        groups.append(found)
    docs = Counter(pair for found in groups for pair in {(x, y) for a, b in found for x in a for y in b})
    most = defaultdict(int)
    for (x, _), n in docs.items():
        most[x] = max(most[x], n)
    rows = []
    for found in groups:
        n_links = n_best = total = 0
        for a, b in found:
            for (x, n), (y, m) in ((i, j) for i in Counter(a).items() for j in Counter(b).items()):
                n_links += n * m
                n_best += n * m * (docs[x, y] == most[x])
                total += n * m * docs[x, y]
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in found)
        rows.append((sum(len(a) for a, _ in found), sum(len(b) for _, b in found), len(found), n_links, n_best, total, text))
    return rows, docs


@pytest.mark.parametrize("broadcast_pairs", [0, 1000])
def test_counts_equal_those_of_whole_texts(spark, broadcast_pairs):
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS)], "doc_id long, text string, docs int").repartition(3)
    documents, pairs = align(docs, *FILES, broadcast_pairs=broadcast_pairs)
    rows, docs_of = expected(TEXTS)
    assert {r["doc_id"]: tuple(r)[1:] for r in documents.collect()} == dict(enumerate(rows))
    assert {(r["a"], r["b"]): r["docs"] for r in pairs.collect()} == dict(docs_of)


def test_no_documents(spark):
    documents, pairs = align(spark.createDataFrame([], "doc_id long, text string"), *FILES)
    assert documents.count() == pairs.count() == 0


@pytest.mark.parametrize("tables", ["odd"])
def test_query_over_a_snapshot(spark, data_root, tables):
    from hashlib import sha256
    folder = os.path.join(data_root, tables)
    stored = [(r["doc_id"], r["text"]) for r in spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", "text").collect()]
    rows, _ = expected([t for _, t in stored])
    want = Counter((i, *r[:6], sha256(r[6].encode()).hexdigest() if r[6] else "") for (i, _), r in zip(stored, rows))
    assert Counter(map(tuple, queries.tokenizer_links(spark, folder).collect())) == want
