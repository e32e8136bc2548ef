"""The exact similarity join against comparing all pairs of texts."""

import random
import re

import numpy as np
import pytest

from countwise.llm import similar_sets
from countwise.llm.similar_sets import similar_texts


def _expected(rows, shingle, percent):
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + shingle]) for i in range(max(len(words) - shingle + 1, 1))} if words else set())
    group = list(range(len(rows)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= percent * len(a | b):
                group[root(i)] = root(j)
    keys = {}
    for i, (key, _) in enumerate(rows):
        keys.setdefault(root(i), []).append(key)
    names = {r: min((k for k in own if k is not None), default=None) for r, own in keys.items()}
    return sorted(((key, len(s), names[root(i)]) for i, ((key, _), s) in enumerate(zip(rows, sets))), key=str)


def _found(spark, rows, shingle, percent):
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    return sorted((tuple(r) for r in similar_texts(df, "doc_id", shingle=shingle, percent=percent).collect()), key=str)


def _texts(rng, n):
    """Made-up texts: edited copies, copies of copies, a passage that many share, and texts by chance."""
    words = [f"w{i}" for i in range(60)]
    passage = rng.choices(words, k=40)
    texts = [rng.choices(words, k=rng.randrange(1, 120)) for _ in range(n // 10)]
    while len(texts) < n:
        text = list(rng.choice(texts))
        for _ in range(rng.randrange(4)):
            text[rng.randrange(len(text))] = rng.choice(words)
        if rng.random() < 0.3:
            text = passage + rng.choices(words, k=rng.randrange(60))
        texts.append(text)
    return [" ".join(t) for t in texts]


@pytest.mark.parametrize("shingle,percent,small", [(4, 85, False), (2, 60, True), (1, 100, True)])
def test_matches_comparing_all_pairs(spark, monkeypatch, shingle, percent, small):
    if small:  # every limit is passed, as it would be by large tables
        for name, value in (("RARE", 3), ("BLOCK", 4), ("LONGEST", 30), ("TOGETHER", 3000)):
            monkeypatch.setattr(similar_sets, name, value)
    rng = random.Random(shingle)
    rows = list(enumerate(_texts(rng, 400)))
    rows += [(1000, None), (1001, ""), (1002, " \t\n"), (1003, "A b"), (1004, "a  B"), (1005, "a b "), (None, "a b"), (None, None)]
    rows += [(7, rows[7][1]), (7, "another text under a key that is taken"), (2000, "x y z " * 500), (2001, "x y z " * 400)]
    assert _found(spark, rows, shingle, percent) == _expected(rows, shingle, percent)


def test_chained_links_join_exactly_the_similar_sets():
    rng = np.random.default_rng(2)
    base = np.arange(100)
    sets = [np.unique(np.where(rng.random(100) < 0.07, rng.integers(200, 400, 100), base)).astype(np.uint64) for _ in range(80)]
    links = {frozenset((a, b)) for a, near in similar_sets.chained_links(sets, 80) for b in near.tolist()}
    similar = {
        frozenset((i, j)) for i, a in enumerate(sets) for j, b in enumerate(sets[:i])
        if 100 * len(np.intersect1d(a, b)) >= 80 * len(np.union1d(a, b))
    }
    assert links <= similar

    def groups(edges):
        label = list(range(len(sets)))
        for _ in sets:
            for a, b in edges:
                label[a] = label[b] = min(label[a], label[b])
        return label

    assert groups(links) == groups(similar)


def test_empty_table(spark):
    assert _found(spark, [], 4, 85) == []
