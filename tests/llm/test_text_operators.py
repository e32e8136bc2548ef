"""Token counts, packing, decontamination, near duplicates, quality and toxicity against plain versions."""

import collections
import os
import re
import time

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from countwise.llm import decontaminate
from countwise.llm.components import connected_components
from countwise.llm.decontaminate import find_contamination
from countwise.llm.packing import pack_documents, write_buckets
from countwise.llm.quality import add_measures, fit_votes, keep_good, score_quality
from countwise.llm.queries import tokenizer_path
from countwise.llm.simhash import Ring, keep_first_of_each_group, near_duplicates
from countwise.llm.token_counts import Transducer, count_tokens
from countwise.llm.toxicity import fit_toxicity, score_toxicity

ODD = [
    None, "", "   ", "a", "it's 'sound ''s we'll I'M", "İstanbul ΣΑΣ é J̌ Ä ẞ ǅ", "x\x1cy \x85z\xa0q　w", "\x00a\x00 b",
    "<|endoftext|>a<|startoftext|><|endoftext|>", "q" * 3000, "你好" * 900 + " ok", "12345 9a9 %%%.&&&,", "".join(map(chr, range(256))), " a".join(map(chr, range(256))), "ab" * 700 + " " + "zx" * 800,
]


@pytest.fixture(scope="module")
def documents(spark, data_dir):
    real = spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet")).select("doc_id", "text")
    return real.unionByName(spark.createDataFrame([(-1 - i, t) for i, t in enumerate(ODD)], "doc_id long, text string")).cache()


def test_token_counts_and_packed_ids_equal_the_tokenizer(spark, documents):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    ids = {r.doc_id: tokenizer.encode(r.text or "", add_special_tokens=False).ids for r in documents.collect()}
    counted = {r.doc_id: r.n_tokens for r in count_tokens(documents, tokenizer_path()).collect()}
    assert counted == {k: len(v) for k, v in ids.items()}
    pieces = collections.defaultdict(list)
    for r in pack_documents(documents, tokenizer_path(), longest=512, keep=["doc_id"]).collect():
        assert r.length & (r.length - 1) == 0 and r.length <= 512 and len(r.ids) == 4 * r.length and r.offset == 0
        pieces[r.doc_id].append((r.start, r.ids))
    for key, want in ids.items():
        assert np.frombuffer(b"".join(i for _, i in sorted(pieces[key])), dtype="<u4").tolist() == [*want, 1]


def test_texts_with_more_transitions_than_there_is_room_for():
    # Made-up random letters, like encoded binary data, with and without word ends.
    letters = np.random.default_rng(3).choice(list("abcdefghijklmnopqrstuvwxyz"), 30_000)
    texts = ["".join(letters), " ".join("".join(letters[i : i + 70]) for i in range(0, 30_000, 70)), "", "a b"]
    with open(tokenizer_path(), encoding="utf-8") as file:
        small = Transducer(file.read(), slot_bits=12)
    want = [Tokenizer.from_file(tokenizer_path()).encode(t, add_special_tokens=False).ids for t in texts]
    assert small.count(texts).tolist() == [len(w) for w in want]
    assert [np.frombuffer(ids, dtype="<u4").tolist() for ids in small.encode(texts)] == want


def test_words_far_longer_than_any_token_are_read_in_time():
    # Made-up long words, as encoded binary data has them, with letters that change when normalized twice.
    random = np.random.default_rng(4)
    words = ["".join(random.choice(list("abcXYZéJ̌你Σ"), n)) for n in (255, 256, 257, 2000)]
    texts = ["a " + " it's ".join(words) + " b", "%" * 700 + "x<|endoftext|>" + words[3], None, *words]
    tokenizer = Tokenizer.from_file(tokenizer_path())
    want = [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    with open(tokenizer_path(), encoding="utf-8") as file:
        machine = Transducer(file.read())
    assert machine.count(texts).tolist() == [len(w) for w in want]
    assert [np.frombuffer(ids, dtype="<u4").tolist() for ids in machine.encode(texts)] == want
    start = time.process_time()
    assert machine.count(["".join(random.choice(list("abcdefgh"), 1_000_000))])[0] > 100_000
    assert time.process_time() - start < 15


def test_buckets_hold_sequences_of_one_length(spark, tmp_path):
    df = spark.createDataFrame([(i, "word " * i) for i in (0, 1, 6, 40)], "id long, text string")
    pieces = pack_documents(df, tokenizer_path(), longest=16, keep=["id"])
    write_buckets(pieces, f"{tmp_path}/packed")
    for length, n in {1: 3, 2: 2, 4: 1, 8: 1, 16: 2}.items():
        ids = spark.read.parquet(f"{tmp_path}/packed/length={length}").select("ids").collect()
        assert [len(r.ids) for r in ids] == [4 * length] * n


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_contamination_equals_a_plain_search(spark, documents, data_dir):
    items = spark.read.parquet(os.path.join(data_dir, "sf0.001", "benchmark.parquet")).select("item_id", "text")
    first = items.first()
    extra = [(900, "12345 9a9"), (901, None), (902, "x"), (first.item_id, first.text), (None, "it s sound s we ll")]
    items = items.unionByName(spark.createDataFrame(extra, "item_id long, text string"))
    words = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = collections.defaultdict(set)
    for r in items.collect():
        w = words.findall(_lower(r.text))
        for i in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[i : i + 10])].add("" if r.item_id is None else str(r.item_id))
    found = {r.doc_id: r for r in find_contamination(documents, items).collect()}
    some = 0
    for r in documents.collect():
        w, hit, ids = words.findall(_lower(r.text)), set(), set()
        for n in {len(k) for k in windows}:
            for i in range(len(w) - n + 1):
                if tuple(w[i : i + n]) in windows:
                    hit.update(range(i, i + n))
                    ids |= windows[tuple(w[i : i + n])]
        got = found[r.doc_id]
        assert (got.n_words, got.n_hit, {m.item_id for m in got.matches}, got.n_items) == (len(w), len(hit), ids, len(ids))
        some += bool(hit)
    assert some > 3
    # The longest match is one span, wherever it begins in the item.
    text = "zz " + " ".join(words.findall(_lower(first.text))[2:]) + " zz"
    one = find_contamination(spark.createDataFrame([(text,)], "text string"), items.limit(1)).first()
    assert [(m.start, m.length) for m in one.matches] == [(1, one.n_words - 2)]


def test_short_items_are_found_at_the_end_of_a_text(spark):
    items = spark.createDataFrame(
        [("short", "red fox"), ("long", "one two three four five six seven eight nine ten eleven")], "item_id string, text string"
    )
    for texts in (["red fox"], ["the red fox"], ["the red fox", "a red fox"], ["red fox", "zebra"]):
        df = spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1)
        got = [(r.n_hit, r.n_items, r.contaminated) for r in find_contamination(df, items).collect()]
        assert got == [(2, 1, True) if "fox" in t else (0, 0, False) for t in texts]


def test_a_benchmark_of_several_blocks_is_searched_whole(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "BENCHMARK_BYTES", 60)
    monkeypatch.setattr(decontaminate, "_SEARCHED", 2)
    text = lambda name: " ".join(f"{name}{i}" for i in range(14))
    items = spark.createDataFrame([(n, text(n)) for n in "abcde"], "item_id string, text string")
    rows = [(f"x {text(n)} y {text('b')}", n, 7) for n in "abcdez"] + [(None, None, None)]
    df = spark.createDataFrame(rows, "text string, _searched_text string, n_hit long")
    found = find_contamination(df, items)
    assert found.columns == ["text", "_searched_text", "n_words", "matches", "n_hit", "n_items", "contaminated"]
    got = {r["_searched_text"]: (r.n_words, r.n_hit, r.n_items) for r in found.collect()}
    assert got == {**dict.fromkeys("acde", (30, 28, 2)), "b": (30, 28, 1), "z": (30, 14, 1), None: (0, 0, 0)}


def _fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", _lower(text))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _components(prints, distance):
    parent = {k: k for k in prints}

    def root(k):
        while parent[k] != k:
            k = parent[k]
        return k

    keys = sorted(prints)
    for i, a in enumerate(keys):
        for b in keys[i + 1 :]:
            if (prints[a] ^ prints[b]).bit_count() <= distance:
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {k: root(k) for k in keys}


def test_near_duplicates_equal_a_comparison_of_all_pairs(spark, documents):
    prints = {r.doc_id: _fingerprint(r.text) for r in documents.collect()}
    got = near_duplicates(documents, "doc_id").collect()
    assert {r.doc_id: r.simhash % 2**64 for r in got} == prints
    want = _components(prints, 4)
    assert {r.doc_id: r.component for r in got} == want
    assert {r.doc_id for r in keep_first_of_each_group(documents, "doc_id").collect()} == set(want.values())


def test_only_near_duplicates_go_whatever_their_keys(spark):
    one, two, three, four = (" ".join(f"{w}{i}" for i in range(40)) for w in ("ab", "cd", "ef", "gh"))
    rows = [(None, one), (None, two), (None, two), (5, three), (5, four), (7, one.upper()), (5, None), (None, "")]
    df = spark.createDataFrame([(k, t, {"a": 1}) for k, t in rows], "id long, text string, m map<string,int>")
    got = [(r.id, r.text or "") for r in keep_first_of_each_group(df, "id").collect()]
    assert sorted(got, key=str) == sorted([(7, one.upper()), (None, two), (5, three), (5, four), (5, "")], key=str)


def test_the_rows_that_stay_keep_all_their_columns(spark):
    df = spark.createDataFrame([(2, "a b", 5, "x"), (1, "a b", 6, None), (3, "c", 7, "y")], "id long, text string, _row long, `place.key` string")
    kept = keep_first_of_each_group(df, "id")
    assert kept.columns == df.columns and sorted(map(tuple, kept.collect())) == [(1, "a b", 6, None), (3, "c", 7, "y")]


@pytest.mark.parametrize("distance", [0, 1, 4, 7])
def test_crowded_buckets_lose_no_link(distance):
    ring, random = Ring(distance), np.random.default_rng(distance)
    values = np.unique(random.integers(0, 2**63, dtype=np.uint64) ^ (np.uint64(1) << random.integers(0, 64, (60, 6)).astype(np.uint64)).sum(axis=1))
    edges = {}
    for kind, key in enumerate(ring.keys):
        for bucket in np.unique(values & np.uint64(key)):
            for a, b in ring.groups(kind, values[values & np.uint64(key) == bucket]):
                edges.update({(int(x), int(y)): 1 for x, y in zip(a, b)})
    parent = _components({int(v): int(v) for v in values}, distance)
    joined = {int(v): int(v) for v in values}
    for _ in values:
        for a, b in edges:
            joined[a] = joined[b] = min(joined[a], joined[b])
    assert joined == parent


def test_components_of_chains_and_odd_edges(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 99), (5, 5), (None, 3), (7, None), (99, 100)]
    got = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.root for r in got} == {**{i: 0 for i in range(1, 41)}, 100: 99}


def test_quality_measures_equal_plain_counts(spark, documents):
    repeated = "one two three four five six seven eight nine\n"
    rows = documents.unionByName(spark.createDataFrame([(-50, repeated * 3), (-51, "a # b\n\n \na # b")], documents.schema))
    got = {r.doc_id: r for r in add_measures(rows).collect()}
    for r in rows.collect():
        text = r.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = collections.Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        twice = {i + k for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(8)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(twice))
        row = got[r.doc_id]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == want, text[:50]


def test_votes_find_the_poor_texts_without_labels(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    scored = score_quality(spark.read.parquet(f"{tables}/documents.parquet"))
    rows = scored.join(spark.read.parquet(f"{tables}/labels.parquet"), "doc_id").where("NOT base_failed").collect()
    kept = {q: np.mean([r.kept for r in rows if r.quality == q]) for q in (0, 1)}
    assert kept[0] < 0.15 and kept[1] > 0.98
    own = spark.createDataFrame([("word " * 5, 1), (None, 2)], "text string, kept int")
    assert keep_good(own).collect() == [] and keep_good(own).columns == own.columns
    assert fit_votes(np.zeros((0, 3)), np.zeros(0), ["a", "b", "c"]).good > 0.5


def test_toxicity_finds_changed_insults_in_texts_it_has_not_seen(spark):
    # Made-up texts; the invented word "grobnak" stands for an insult.
    random = np.random.default_rng(1)
    word = lambda: "".join(random.choice(["th", "er", "in", "on", "ed", "at"], 3))
    text = lambda *more: " ".join(random.permutation([*(word() for _ in range(60)), *more]))
    texts = [text() for _ in range(200)] + [text("grobnak") for _ in range(60)]
    model = fit_toxicity(texts, [False] * 200 + [True] * 60)
    new = [text() for _ in range(50)] + [text("grobnak") for _ in range(20)] + [text("Grobxnak") for _ in range(20)]
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate([*new, None, ""])], "id long, text string, score int")
    got = {r.id: r for r in score_toxicity(df, model).collect()}
    assert np.mean([got[i].predicted for i in range(50)]) < 0.05
    assert np.mean([got[i].predicted for i in range(50, 70)]) > 0.95
    assert min(got[i].score for i in range(70, 90)) > max(got[i].score for i in range(50))
    changes = ["Grobxnak", "gro.bnak", "g.r.o.b.n.a.k", "g r o b n a k"]
    assert {c: np.mean(model.score([text(c) for _ in range(50)]) >= 0.7) > 0.85 for c in changes} == dict.fromkeys(changes, True)
    assert got[90].score == got[91].score < 0.5
    assert fit_toxicity([], []).score(["x"]).tolist() == [0.5]


@pytest.mark.parametrize("letters,insult", [("абвгдежзиклмнопрстуфхцчшщыьэюя", "гробнак"), ("".join(map(chr, range(0x4E00, 0x4F00))), "丕乓丩乄")])
def test_toxicity_is_learnt_in_any_script(letters, insult):
    # Made-up texts of random letters; the invented words stand for insults.
    random = np.random.default_rng(2)
    words = ["".join(random.choice(list(letters), len(insult))) for _ in range(400)]
    text = lambda *more: " ".join(random.permutation([*random.choice(words, 60), *more]))
    model = fit_toxicity([text() for _ in range(200)] + [text(insult) for _ in range(60)], [False] * 200 + [True] * 60)
    assert np.mean(model.score([text() for _ in range(100)]) >= 0.7) < 0.05
    assert np.mean(model.score([text(insult.upper()) for _ in range(50)]) >= 0.7) > 0.95
