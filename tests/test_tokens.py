from countwise.functions.tokens import token_count, tokens
from countwise.operators.text import explode_tokens, tokenize, word_count

CASES = [
    ("a b a", ["a", "b", "a"]),
    ("  a \t b  ", ["a", "b"]),
    ("", []),
    ("\t \f", []),
    ("a\fb\rc\nd", ["a", "b", "c", "d"]),
    ("a\x0bb", ["a\x0bb"]),
    ("a\xa0b c　d", ["a\xa0b", "c　d"]),
    ("The the the,", ["The", "the", "the,"]),
    ("사과 배 사과", ["사과", "배", "사과"]),
    ("\xe9 é", ["\xe9", "é"]),
    ("x﻿y \U0001f600", ["x﻿y", "\U0001f600"]),
]


def test_tokens_match_the_five_delimiters(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(CASES)], "id int, text string")
    got = {r.id: (r.t, r.n) for r in df.select("id", tokens("text").alias("t"), token_count("text").alias("n")).collect()}
    for i, (_, expected) in enumerate(CASES):
        assert got[i] == (expected, len(expected))


def test_null_text_has_null_tokens_and_no_rows(spark):
    df = spark.createDataFrame([(1, None), (2, "a")], "id int, text string")
    t = {r.id: (r.tokens, r.n) for r in tokenize(df, "text", count="n").collect()}
    assert t[1] == (None, None)
    assert t[2] == (["a"], 1)
    assert [(r.id, r.word, r.cnt) for r in explode_tokens(df, "text", keep=("id",)).collect()] == [(2, "a", 1)]


def test_word_count_end_to_end_fixture(spark):
    df = spark.createDataFrame([("to be or not to be\n\n  To be,\tor\fnot  \n",)], "text string")
    got = {r.word: r.cnt for r in word_count(df, "text").collect()}
    assert got == {"To": 1, "be": 2, "be,": 1, "not": 2, "or": 2, "to": 2}
    assert dict(word_count(df, "text").dtypes)["cnt"] == "bigint"


def test_whole_document_counts_equal_line_counts(spark):
    doc = "a b\r\nc  a\rb\n\nd"
    lines = doc.replace("\r\n", "\n").replace("\r", "\n").split("\n")
    whole = {r.word: r.cnt for r in word_count(spark.createDataFrame([(doc,)], "t string"), "t").collect()}
    split = {r.word: r.cnt for r in word_count(spark.createDataFrame([(x,) for x in lines], "t string"), "t").collect()}
    assert whole == split


def test_word_count_by_group(spark):
    df = spark.createDataFrame([("p", "a a"), ("q", "a"), ("p", None)], "path string, line string")
    got = sorted((r.path, r.word, r.cnt) for r in word_count(df, "line", by=("path",)).collect())
    assert got == [("p", "a", 2), ("q", "a", 1)]
