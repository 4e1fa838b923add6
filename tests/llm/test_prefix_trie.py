"""The trie of shared beginnings against one built turn by turn. All turns are made up for the tests."""

import hashlib
import random
from collections import Counter, defaultdict

from tidemark.llm.prefix_trie import describe_trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def expected(conversations):
    """``conversations``: id -> list of (role, text)."""
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
            if d:
                children[tuple(turns[:d - 1])].add(tuple(turns[:d]))
        ends[tuple(turns)].append(c)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[k] for k in children[node]) or 1
        saved[node] = sum(saved[k] for k in children[node]) + ((len(members[node]) - 1) * len(node[-1][1]) if node else 0)
    return Counter((min(own), len(node), min(members[node[:-1]]) if node else None, len(own), len(children[node]), leaves[node], saved[node],
                    hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()) for node, own in members.items())


def as_rows(conversations):
    return [row for c, turns in conversations.items()
            for row in ([(c, i, *t) for i, t in enumerate(turns, 1)] or [(c, None, None, None)])]


def test_nodes_equal_those_built_turn_by_turn(spark):
    pick = random.Random(5)
    said = [("user", "hi"), ("assistant", "hi"), ("user", ""), ("", "hello there 😀"), ("user", "x" * 5000)]
    conversations = {c * 7: [said[min(4, int(pick.expovariate(1)))] for _ in range(pick.choice([0, 1, 2, 3, 8, 9, 16, 17, 30]))] for c in range(300)}
    for c in range(10_000, 10_040):  # copies of one long conversation, some cut short
        conversations[c] = [said[i % 3] for i in range(c % 5 * 8 + 3)]
    turns = spark.createDataFrame(as_rows(conversations), "conv_id long, position long, role string, text string").repartition(5)
    got = Counter(map(tuple, describe_trie(turns).select(COLUMNS).collect()))
    assert got == expected(conversations)


def test_odd_rows(spark):
    kind = "conv_id long, position int, role string, text string, depth string, saved string"
    turns = spark.createDataFrame([(1, 1, None, None, "a", "b"), (2, 1, "", "", None, None), (None, 1, "user", "lost", "", "")], kind)
    got = Counter(map(tuple, describe_trie(turns).select(COLUMNS).collect()))
    assert got == expected({1: [("", "")], 2: [("", "")]})
    assert describe_trie(turns.limit(0)).count() == 0
