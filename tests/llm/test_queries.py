"""The corpus queries over a snapshot with nulls and repeated rows, against plain Python."""

import os
import re
from base64 import b32encode
from collections import Counter
from hashlib import sha1, sha256

import pytest

from tidemark.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def stored(spark, odd):
    def rows(table, *columns):
        return [tuple(r) for r in spark.read.parquet(os.path.join(odd, f"{table}.parquet")).select(*columns).collect()]
    return rows


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(n - 9 * (n > 9) for n in doubled) % 10 == 0


def base_spans(text):
    """``(start, kind, end)`` by the plain patterns of each kind."""
    def digits(m):
        return re.sub("[^0-9]", "", m[0])

    kinds = [(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
             (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
             (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15)]
    return sorted((m.start(), k, m.end()) for k, (pattern, fits) in enumerate(kinds) for m in re.finditer(pattern, text) if fits(m))


def test_personal_data_counts_and_digest(spark, odd, stored):
    names = ("email", "ip", "card", "phone")
    want = []
    for doc_id, text in stored("documents", "doc_id", "text"):
        spans = base_spans(text or "")
        joined = ",".join(f"{names[k]}:{a}:{b}" for a, k, b in spans)
        want.append((doc_id, *(sum(k == kind for _, kind, _ in spans) for k in range(4)), sha256(joined.encode()).hexdigest()))
    got = queries.personal_data_spans(spark, odd)
    assert Counter(map(tuple, got.drop("spans").collect())) == Counter(want)
    for row in got.collect():
        kinds = Counter(s.split(":")[0] for s in row["spans"].split(",") if s)
        assert all(kinds[k] == row[f"n_{k}"] for k in names)


def test_archived_pages(spark, odd, stored):
    pages = {i: (html or "").encode() for i, html in stored("pages", "page_id", "html")}
    last = {}
    for i, payload in pages.items():
        last[payload] = max(i, last.get(payload, i))
    want = {(i, len(p), b32encode(sha1(p).digest()).decode(), *(("response", None) if last[p] == i else ("revisit", last[p])))
            for i, p in pages.items()}
    assert set(map(tuple, queries.archive_pages(spark, odd).collect())) == want


def test_document_counts(spark, odd, stored):
    def counts(text):
        words = WORD.findall(text or "")
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        windows = Counter(zip(*(words[i:] for i in range(5))))
        repeated = {i + k for i, w in enumerate(zip(*(words[i:] for i in range(5)))) if windows[w] > 1 for k in range(5)}
        failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated), failed)

    got = queries.document_quality(spark, odd).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept").collect()
    assert Counter(tuple(r)[:-1] for r in got) == Counter((i, *counts(t)) for i, t in stored("documents", "doc_id", "text"))
    assert not any(r["kept"] and r["base_failed"] for r in got)


def test_near_duplicate_groups(spark, odd, stored):
    def shingles(text):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return frozenset(zip(*(words[i:] for i in range(3)))) if len(words) > 2 else frozenset([tuple(words)] if words else [])

    sets = {i: shingles(t) for i, t in stored("documents", "doc_id", "text")}
    component = {i: i for i in sets}

    def root(i):
        while component[i] != i:
            i = component[i]
        return i

    holders = {}
    for i, own in sets.items():
        for s in own:
            holders.setdefault(s, []).append(i)
    for i, own in sets.items():
        for j, n in Counter(j for s in own for j in holders[s] if j > i).items():
            if 100 * n >= 90 * (len(own) + len(sets[j]) - n):
                a, b = sorted((root(i), root(j)))
                component[b] = a
    got = {tuple(r) for r in queries.near_duplicate_groups(spark, odd).select("doc_id", "n_shingles", "component_id").collect()}
    assert got == {(i, len(own), root(i)) for i, own in sets.items()}
