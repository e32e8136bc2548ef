"""The tree of conversation beginnings against a plain computation. All turns are made up for the test."""

import hashlib
import random
from collections import defaultdict

from countwise.llm.trie import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string"


def _expected(rows, more=()):
    said = defaultdict(list)
    for conv in more:
        said[conv] = []
    for conv, turn, role, text in rows:
        if conv is not None:
            said[conv].append((turn is not None, turn or 0, role or "", text or ""))
    members = defaultdict(list)
    for conv, turns in said.items():
        turns = [t[2:] for t in sorted(turns)]
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append((conv, len(turns)))
    out = []
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        has_child = {n[:-1] for n in members if n}
        ends = ",".join(str(c) for c, n in sorted(convs) if n == len(node))
        out.append((
            min(convs)[0], len(node), min(members[node[:-1]])[0] if node else None, len(convs),
            sum(len(n) == len(node) + 1 for n in below), sum(n not in has_child for n in below),
            sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n),
            hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(out, key=str)


def _found(spark, rows, more=None):
    ids = None if more is None else spark.createDataFrame([(c,) for c in more], "conv_id long")
    return sorted((tuple(r) for r in prefix_trie(spark.createDataFrame(rows, SCHEMA), conversations=ids).collect()), key=str)


def test_matches_a_plain_computation_at_any_depth(spark):
    rng = random.Random(3)
    rows = []
    for conv in range(-3, 60):
        # Long shared beginnings, some of them through three layers of bands.
        length = rng.choice([1, 2, 7, 8, 9, 17, 70])
        switch = rng.randrange(length + 1)
        rows += [(conv, t, "user", "a b" if t < switch else f"c {rng.randrange(2)}") for t in range(length)]
    rows += [(100, None, None, None), (100, 1, "user", "x"), (100, 1, "user", "x"), (100, 1, "bot", "x"), (None, 1, "user", "lost")]
    more = [7, 8000, 9000, -5]
    assert _found(spark, rows, more) == _expected(rows, more)


def test_many_equal_conversations_end_at_one_node(spark):
    rows = [(conv, 0, "user", "hello there") for conv in range(5000, 0, -1)]
    assert _found(spark, rows) == _expected(rows)


def test_tables_without_turns(spark):
    assert _found(spark, []) == []
    assert _found(spark, [], [4, 2]) == _expected([], [4, 2])
