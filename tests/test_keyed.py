import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from countwise.operators.keyed import merge_counts, number_by_key, sort_by_key, sum_by_key
from countwise.operators.text import word_count

ORDERED = ["10", "9", "B", "a", "b", "\xe9", "가", "～", "\U0001f600"]


def test_sum_is_a_sum_not_a_count(spark):
    df = spark.createDataFrame([("a", 2), ("a", 3), ("b", -1), ("b", 1)], "word string, cnt long")
    assert sorted(sum_by_key(df, "word", "cnt", out="cnt").collect()) == [("a", 5), ("b", 0)]


def test_sum_widens_past_32_bits(spark):
    df = spark.createDataFrame([("a", 2147483647), ("a", 1)], "word string, cnt int")
    assert sum_by_key(df, "word", "cnt").collect()[0].total == 2147483648


def test_null_keys_group_and_null_values_are_ignored(spark):
    df = spark.createDataFrame([(None, 1), (None, 2), ("x", None)], "k string, v int")
    got = {r.k: r.total for r in sum_by_key(df, "k", "v").collect()}
    assert got == {None: 3, "x": None}


def test_merge_keeps_identical_partial_rows(spark):
    a = spark.createDataFrame([("a", 2), ("b", 1)], "word string, cnt long")
    b = spark.createDataFrame([("a", 2), ("c", 4)], "word string, cnt long")
    assert sorted(merge_counts(a, b).collect()) == [("a", 4), ("b", 1), ("c", 4)]


def test_sort_is_utf8_byte_order(spark):
    shuffled = ORDERED[:]
    random.Random(7).shuffle(shuffled)
    df = spark.createDataFrame([(w,) for w in shuffled], "word string").repartition(3)
    assert [r.word for r in sort_by_key(df, "word").collect()] == ORDERED


def test_positions_follow_byte_order_across_partitions(spark):
    words = [f"w{i:04d}" for i in range(500)] + ORDERED
    random.Random(3).shuffle(words)
    df = spark.createDataFrame([(w, i) for i, w in enumerate(words)], "word string, cnt long").repartition(5)
    got = [(r.pos, r.word) for r in number_by_key(df, "word").orderBy("pos").collect()]
    expected = sorted(words, key=lambda w: w.encode("utf-8"))
    assert [p for p, _ in got] == list(range(1, len(words) + 1))
    assert [w for _, w in got] == expected


@settings(max_examples=15, deadline=None)
@given(
    st.lists(st.text(alphabet=st.sampled_from(list("ab \t\nC,\x0b\xa0")), max_size=12), min_size=1, max_size=12),
    st.integers(min_value=0, max_value=12),
)
def test_counting_split_input_and_merging_equals_counting_whole(spark, lines, cut):
    rows = [(x,) for x in lines]
    whole = spark.createDataFrame(rows, "line string")
    left = spark.createDataFrame(rows[:cut] or [(None,)], "line string")
    right = spark.createDataFrame(rows[cut:] or [(None,)], "line string")
    merged = merge_counts(word_count(left, "line"), word_count(right, "line"))
    assert sorted(merged.collect()) == sorted(word_count(whole, "line").collect())
    total = sum(r.cnt for r in merged.collect())
    assert total == sum(len([t for t in re.split(r"[ \t\n\r\f]+", x) if t]) for x in lines)


@settings(max_examples=10, deadline=None)
@given(
    st.lists(st.one_of(st.none(), st.text(alphabet=st.sampled_from(list("ab \t\r\nC\x0c\xa0")), max_size=10)), max_size=15),
    st.integers(min_value=1, max_value=7),
)
def test_word_count_does_not_depend_on_partitioning(spark, lines, parts):
    df = spark.createDataFrame([(x,) for x in lines] or [(None,)], "line string")
    base = sorted(word_count(df, "line").collect())
    assert sorted(word_count(df.repartition(parts), "line").collect()) == base
    assert sorted(word_count(df.coalesce(1), "line").collect()) == base


@pytest.mark.parametrize("partitions", [1, 3])
def test_sums_are_exact_when_partial_sums_leave_64_bits(spark, partitions):
    rows = spark.createDataFrame([("w", 2**63 - 1), ("w", 1), ("w", -5)], "word string, cnt long").repartition(partitions)
    assert [tuple(r) for r in sum_by_key(rows, "word", "cnt").collect()] == [("w", 2**63 - 5)]
