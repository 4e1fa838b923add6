"""The text jobs against brute force, on rows made up for the tests."""

import os
import re
import tracemalloc
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tidemark.llm import decontaminate, jaccard_join, packing, personal_data, quality, toxicity
from tidemark.llm.words import split_words
from tidemark.session import stage

WORDS = "river stone cloud paper green lamp window table song bread north quiet seven metal garden".split()
SCHEMA = "doc_id long, text string, a long, node string"


def prose(rng, n):
    return " ".join(f"{a}{b}" for a, b in zip(rng.choice(WORDS, n), rng.integers(0, 40, n)))


def frame(spark, texts):
    """Documents with extra columns whose names clash with working columns."""
    return spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(5)
    out = [None, "", "  \n", "one", "one two", "ONE two", "one two"]
    for _ in range(25):
        base = prose(rng, int(rng.integers(5, 300))).split()
        out.append(" ".join(base))
        for edits in (0, 1, 2, 4, 9):
            copy = list(base)
            for i in rng.integers(0, len(copy), edits):
                copy[i] = "changed"
            out.append(" ".join(copy))
    return out + [prose(rng, 30_000)]


@pytest.mark.parametrize("size, similar", [(3, 90), (5, 80)])
def test_components_equal_those_of_all_pairs(spark, texts, size, similar):
    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()

    sets = [shingles(t) for t in texts]
    root = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= similar * len(sets[a] | sets[b]) and root[a] != root[b]:
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    got = jaccard_join.similar_components(frame(spark, texts), shingle_words=size, similar=similar).collect()
    assert sorted(map(tuple, got)) == [(i, len(s), r) for i, (s, r) in enumerate(zip(sets, root))]


def test_long_texts_link_across_bitmap_lengths(spark):
    # Made-up texts of 4,080 and 4,110 words, whose wide bitmaps hold 128 and 256 longs, and an unlike one.
    base = [f"w{i}" for i in range(4110)]
    texts = [" ".join(base[:4080]), " ".join(base), " ".join(base[:2000] + [f"v{i}" for i in range(2100)])]
    rows = jaccard_join.similar_components(frame(spark, texts)).orderBy("doc_id").collect()
    assert [r.component_id for r in rows] == [0, 0, 2]


def test_a_large_tile_is_compared_in_blocks(spark, texts, monkeypatch):
    whole = sorted(map(tuple, jaccard_join.similar_components(frame(spark, texts)).collect()))
    monkeypatch.setattr(jaccard_join, "CELL_NODES", 2)
    assert sorted(map(tuple, jaccard_join.similar_components(frame(spark, texts)).collect())) == whole


def test_leaks_are_found_whole_reordered_and_not_in_clean_text(spark):
    rng = np.random.default_rng(6)
    items = [prose(rng, 40), prose(rng, 60), "too short", None]
    first, second = items[1].split()[:30], items[1].split()[30:]
    docs = frame(spark, [prose(rng, 50) + "\n" + items[0].upper() + ". " + prose(rng, 9), " ".join(second + ["and"] + first),
                         prose(rng, 200), " ".join(first[:10]), None, "", "too short"])
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = decontaminate.find_leaks(docs, bench).collect()
    assert sorted((r.doc_id, r["item"], r.covered_words) for r in got) == [(0, "0", 40), (1, "1", 60)]
    assert decontaminate.find_leaks(docs, bench.limit(0)).count() == 0


def test_packing_keeps_every_id_once(spark, texts):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encode = tokenizers.Tokenizer.from_file(path)
    texts = texts + ["it's, 'tis (so) Été, naïve—yes! 12,5% a b İx '", "x" * 5000]
    rows = packing.pack(frame(spark, texts), path, length=512).collect()
    want = []
    for i, text in enumerate(texts):
        ids = np.array([*encode.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        want += [(i, s, len(ids[s:s + 512]), zlib.crc32(ids[s:s + 512].tobytes()), len(ids)) for s in range(0, len(ids), 512)]
    assert sorted(tuple(r)[:5] for r in rows) == want
    filled = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert filled.get(r.sequence_id, 0) == r.offset
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 512 and sum(filled.values()) > 0.95 * 512 * (len(filled) - 1)


def test_cutting_patterns_cover_the_demand():
    rng = np.random.default_rng(7)
    width, demand = np.unique(rng.integers(1, 65, 4000), return_counts=True)
    found = packing.cutting_patterns(width, demand.astype(float), 64)
    assert (sum(n * p for n, p in found) == demand).all() and all(p @ width <= 64 for _, p in found)
    assert sum(n for n, _ in found) <= 1.01 * (width @ demand) / 64 + 1


def test_personal_data_by_form_and_by_disclosure(spark):
    # All addresses and numbers here are made up for the test.
    rng = np.random.default_rng(8)
    shared = [f"{prose(rng, 20)} zorblat wrote from jo.doe@mail.example.org, {prose(rng, 20)}" for _ in range(5)]
    forms = "é a@b.c@d.e.f 10.0.0.256 10.20.30.40 4111 1111 1111 1111 4111 1111 1111 1112 +49 (30) 1234-5678 +1 2 zorblat"
    docs = frame(spark, [*shared, forms, None, "", *(prose(rng, 40) for _ in range(300))])
    rows = {r.doc_id: r for r in personal_data.find_personal_data(docs, least_share=0.8).collect()}
    named = {i: [(personal_data.KINDS[s.kind], (r.text or "")[s.start:s.end]) for s in r.spans] for i, r in rows.items()}
    assert len(rows) == 308
    assert all([("term", "zorblat"), ("email", "jo.doe@mail.example.org")] == [x for x in named[i] if x[1] in ("zorblat", "jo.doe@mail.example.org")] for i in range(5))
    assert ("ip", "10.20.30.40") in named[5] and ("term", "zorblat") in named[5] and ("phone", "+49 (30) 1234-5678") in named[5]
    assert not any(named[i] for i in range(6, 308))
    clean = {r.doc_id: r.text for r in personal_data.sanitise(personal_data.find_personal_data(docs, least_share=0.8)).collect()}
    assert "jo.doe" not in clean[0] and "<email>" in clean[0] and "<term>" in clean[0]
    assert clean[6] is None and clean[7] == "" and clean[9] == rows[9].text


def test_names_far_from_their_address_are_counted_in_whole_texts(spark):
    # The name and the address are made up for the test.
    rng = np.random.default_rng(12)
    shared = [f"zorblat {prose(rng, 3 if i < 8 else 30)} jo.doe@mail.example.org {prose(rng, 20)}" for i in range(10)]
    found = personal_data.find_personal_data(frame(spark, [*shared, *(prose(rng, 40) for _ in range(400))])).collect()
    assert sorted(r.doc_id for r in found if "zorblat" in [r.text[s.start:s.end] for s in r.spans]) == list(range(10))


def test_threats_count_without_an_insult_and_clauses_are_read_whole(spark):
    # The threats and the insult are made up for the test.
    rng = np.random.default_rng(13)
    toxic = [f"{prose(rng, 12)} grumpfer {prose(rng, 12)}" for _ in range(80)]
    lexicon = toxicity.learn(toxic, [prose(rng, 25) for _ in range(80)])
    far = prose(rng, 50)
    docs = frame(spark, ["I will kill you", "I will never kill you", "They kill time", f"he is not {far} a grumpfer", f"he is {far} a grumpfer",
                         "Kill them . You came"])
    score = {r.doc_id: r.score for r in toxicity.score_texts(docs, lexicon).collect()}
    assert score[0] > 0.5 and score[1] == score[2] == score[5] == 0
    assert 0 < score[3] < score[4]


def test_toxicity_weighs_clauses(spark):
    # The insult is invented for the test.
    rng = np.random.default_rng(9)
    toxic = [f"{prose(rng, 12)} grumpf{rng.choice(['er', 'ing', 'ish'])} {prose(rng, 12)}" for _ in range(80)]
    lexicon = toxicity.learn(toxic, [prose(rng, 25) for _ in range(80)])
    docs = frame(spark, ["What a grumpfer!", "You grumpfish one", "she said he is not a grumpfer", prose(rng, 20), None, ""])
    score = {r.doc_id: r.score for r in toxicity.score_texts(docs, lexicon).collect()}
    assert score[1] >= score[0] > 0.5 and score[2] < score[1]
    assert score[3] == score[4] == score[5] == 0
    assert toxicity.score_texts(docs, toxicity.learn([], [])).where("score > 0").count() == 0


def test_quality_counts_equal_brute_force(spark, texts):
    texts = texts + ["a b c d e f a b c d e\nx # |\nx # |\n\n \n", "ab " * 40, "### $$ %%% !! " * 9 + prose(np.random.default_rng(1), 60)]

    def counts(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [x for x in (text or "").split("\n") if x.split()]
        seen, marked = {}, set()
        for i in range(len(words) - 4):
            seen.setdefault(tuple(words[i:i + 5]), []).append(i)
        for places in seen.values():
            if len(places) > 1:
                marked.update(i + k for i in places for k in range(5))
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(marked)

    docs = frame(spark, texts)
    rows = quality.judge_documents(docs, docs.where("doc_id % 2 = 0")).orderBy("doc_id").collect()
    assert [tuple(r)[1:6] for r in rows] == [counts(t) for t in texts]
    assert all(r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words) and not (r.base_failed and r.kept) for r in rows)


@pytest.mark.parametrize("frequent", [1 << 20, 50])
def test_likeness_keeps_all_ngrams_apart(spark, texts, monkeypatch, frequent):
    monkeypatch.setattr(quality, "FREQUENT", frequent)
    texts = texts + [" ".join(f"w{i}" for i in range(80_000))]
    grams = []
    for text in texts:
        tokens = re.findall(r"[^\W_]+|(?:[^\w\s]|_)+", (text or "").lower())
        grams.append([*tokens, *zip(tokens, tokens[1:])])
    raw, good = Counter(g for own in grams for g in own), Counter(g for own in grams[::2] for g in own)
    high, low = good.total() + len(raw), raw.total() + len(raw)
    want = [np.mean([np.log((good[g] + 1) / high) - np.log((raw[g] + 1) / low) for g in own]) if own else 0 for own in grams]
    docs = frame(spark, texts)
    rows = quality.judge_documents(docs, docs.where("doc_id % 2 = 0")).orderBy("doc_id").collect()
    assert [r.ratio for r in rows] == pytest.approx(want)


def test_only_repeated_ngrams_are_looked_up(spark):
    docs = frame(spark, ["a b c", "a b d", None])
    weights, *once = quality.likelihood_ratios(docs, docs.where("doc_id = 0"), id_column="doc_id", text_column="text")
    # Repeated are a, b and both in a row; 10 n-grams of 7 kinds in all, 5 of them in the trusted text.
    assert [r.weight for r in weights.collect()] == pytest.approx([np.log(2 / 12) - np.log(3 / 17)] * 3)
    assert once == pytest.approx([np.log(1 / 12) - np.log(2 / 17), np.log(2 / 12) - np.log(2 / 17)])


def test_bitmaps_never_hide_a_possible_partner():
    # Made-up bitmaps that differ in the first and last bit of one long, a negative number.
    bits = np.zeros((2, jaccard_join._BITMAP_LONGS), np.int64)
    bits[1, 0] = np.iinfo(np.int64).min + 1
    cell = pa.RecordBatch.from_pydict({"cell": [1, 1], "tile": [5, 5], "block": [0, 0], "node": [7, 8], "component": [7, 8], "size": [100, 100],
                                       "bits": bits.tolist()})
    found = [row for batch in jaccard_join._meetings(80, 100, 2)(iter([cell])) for row in batch.to_pylist()]
    assert {(r["a"], r["b"]) for r in found} == {(7, 8)}


def test_learning_takes_little_memory_beside_its_texts():
    # Made up for the test: long texts of a few hundred words that repeat.
    texts = [" ".join(f"word{(i * 31 + j * j) % 700}" for j in range(20_000)) + f" you idiot{i % 50}" for i in range(50)]
    tracemalloc.start()
    toxicity.learn(texts[:25], [t.rsplit(" ", 2)[0] for t in texts[25:]])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 25 * sum(map(len, texts))


def test_hashing_words_takes_little_memory_beside_the_text():
    data = np.frombuffer(b"word " * 400_000, np.uint8)
    found = split_words(data, np.array([0, len(data)]))
    tracemalloc.start()
    hashes = found.hashes()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(set(hashes.tolist())) == 1 and peak < 15 * len(data)


def test_ngrams_are_counted_in_parts(spark, texts, monkeypatch):
    parts = []
    monkeypatch.setattr(quality, "stage", lambda *of: parts.append(stage(*of)) or parts[-1])
    docs = frame(spark, texts)
    quality.likelihood_ratios(docs, docs.where("doc_id = 0"), id_column="doc_id", text_column="text")
    kinds = [part.count() for part in parts]
    assert max(kinds) < 0.6 * sum(kinds)
