"""Source divergence against a plain computation over small texts."""

import random
import re
from collections import Counter, defaultdict

import pytest

from countwise.llm.divergence import source_divergence

SCHEMA = "lang string, source string, text string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _terms(text):
    return re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text.translate(LOWER))


def _expected(rows, least_docs=3, top=200):
    rows = [tuple(x or "" for x in r) for r in rows]
    out = []
    for lang in {r[0] for r in rows}:
        docs = Counter(w for r in rows if r[0] == lang for w in set(_terms(r[2])))
        kept = {w for w, n in docs.items() if n >= least_docs}
        counts = defaultdict(Counter)
        for _, source, text in (r for r in rows if r[0] == lang):
            counts[source].update(w for w in _terms(text) if w in kept)
        whole = sum(counts.values(), Counter())

        def chance(c, w):
            return 1 + 10**9 * (c[w] + 1) // (sum(c.values()) + len(kept))

        def ranked(source, part, found):
            for rank, (value, item) in enumerate(sorted(found, key=lambda x: (-x[0], x[1].encode())), 1):
                out.append((lang, source, part, item, value, rank))

        for source, c in counts.items():
            others = [(h, d) for h, d in counts.items() if h != source]
            far = [(sum((chance(c, w) - chance(d, w)) ** 2 // chance(d, w) for w in kept), h) for h, d in others]
            ranked(source, "pair", far)
            own = [((chance(c, w) - chance(whole, w)) ** 2 // chance(whole, w), w) for w in kept if c[w] and chance(c, w) > chance(whole, w)]
            ranked(source, "term", sorted(own, key=lambda x: (-x[0], x[1].encode()))[:top])
    return sorted(out)


def _found(spark, rows, **options):
    return sorted(tuple(r) for r in source_divergence(spark.createDataFrame(rows, SCHEMA), **options).collect())


def test_matches_a_plain_computation(spark):
    rng = random.Random(5)
    words = [a + b for a in ("ka", "Lo", "é", "mи") for b in ("t", "r", "ß", "zz", "o")]
    rows = [
        (rng.choice(["en", "fr", None]), f"s{int(rng.random() ** 2 * 40)}", " ".join(rng.choices(words, k=rng.randrange(0, 30))))
        for _ in range(300)
    ]
    rows += [("en", None, None), ("en", "empty", ""), ("xx", "alone", "seen once"), ("xx", "other", "1 2 3")]
    rows += [("en", "s1", "Ka-t ka't KAT")] * 5
    assert _found(spark, rows) == _expected(rows)
    assert _found(spark, rows, top=2, least_docs=1) == _expected(rows, 1, 2)


def test_many_terms_fill_several_tiles(spark):
    text = " ".join("w" + chr(97 + i % 26) + chr(97 + i // 26 % 26) + chr(97 + i // 676) for i in range(2500))
    rows = [("en", "a", text), ("en", "b", text[:4000]), ("en", "c", text[3000:] + text[9000:])]
    assert _found(spark, rows, least_docs=1) == _expected(rows, 1)


def test_empty_table_and_clashing_columns(spark):
    assert _found(spark, []) == []
    df = spark.createDataFrame([("en", "a", "x y", 1, 2), ("en", "b", "x", 3, 4)], SCHEMA + ", value long, `term.n` long")
    assert source_divergence(df, least_docs=1).where("part = 'pair'").count() == 2


@pytest.mark.parametrize("least", [1, 9])
def test_one_source_has_no_pairs(spark, least):
    rows = [("en", "a", "x y")]
    assert _found(spark, rows, least_docs=least) == _expected(rows, least)
