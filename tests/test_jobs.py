import os

from hypothesis import given, settings
from hypothesis import strategies as st

from countwise.operators.joins import inner_join, inner_join_partitioned
from countwise.plans.jobs import word_count_job

F1_INPUT = b"to be or not to be\n\n  To be,\tor\x0cnot  \n"
F1_OUTPUT = b"To\t1\nbe\t2\nbe,\t1\nnot\t2\nor\t2\nto\t2\n"


def _concat(folder):
    names = sorted(n for n in os.listdir(folder) if n.startswith("part-"))
    return names, b"".join(open(os.path.join(folder, n), "rb").read() for n in names)


def test_word_count_job_end_to_end(spark, scratch):
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    with open(os.path.join(src, "a.txt"), "wb") as fh:
        fh.write(F1_INPUT)
    word_count_job(spark, src, os.path.join(scratch, "out"))
    _, data = _concat(os.path.join(scratch, "out"))
    assert data == F1_OUTPUT
    assert os.path.exists(os.path.join(scratch, "out", "_SUCCESS"))


def test_single_file_equals_concatenated_parts(spark, scratch):
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    words = [f"w{i % 97}x{i % 13}" for i in range(5000)] + ["10", "9", "B", "a", "가", "\U0001f600"]
    for part in range(4):
        with open(os.path.join(src, f"p{part}.txt"), "w", encoding="utf-8") as fh:
            fh.write(" ".join(words[part::4]) + "\n")
    word_count_job(spark, src, os.path.join(scratch, "many"))
    word_count_job(spark, src, os.path.join(scratch, "one"), single_file=True)
    names, many = _concat(os.path.join(scratch, "many"))
    single_names, one = _concat(os.path.join(scratch, "one"))
    assert len(single_names) == 1
    assert one == many
    keys = [line.split(b"\t")[0] for line in one.splitlines()]
    assert keys == sorted(keys)


pairs = st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 5)), st.sampled_from(["a", "b", None])), max_size=25)


@settings(max_examples=8, deadline=None)
@given(pairs, pairs, st.sampled_from([1, 2, 4, 8, 12]))
def test_join_is_sum_of_products_for_any_partitioning(spark, left, right, n):
    matches = [(lk, lv, rv) for lk, lv in left for rk, rv in right if lk is not None and lk == rk]
    expected = sorted(matches, key=str)
    ldf = spark.createDataFrame(left, "k long, lv string")
    rdf = spark.createDataFrame(right, "k long, rv string")
    assert sorted((tuple(r) for r in inner_join(ldf, rdf, "k").collect()), key=str) == expected
    got = inner_join_partitioned(ldf, rdf, "k", n)
    assert sorted((tuple(r) for r in got.collect()), key=str) == expected
    if any(k is not None for k, _ in left) and any(k is not None for k, _ in right):
        # A side with no non-NULL key is known empty when planning small local
        # inputs, and the optimizer replaces the join by an empty relation.
        assert got.rdd.getNumPartitions() == n


def test_command_line_word_count(spark, scratch):
    from countwise.__main__ import main

    src = os.path.join(scratch, "in")
    os.makedirs(src)
    with open(os.path.join(src, "a.txt"), "wb") as fh:
        fh.write(F1_INPUT)
    main(["wordcount", src, os.path.join(scratch, "out"), "--single-file"])
    names, data = _concat(os.path.join(scratch, "out"))
    assert len(names) == 1 and data == F1_OUTPUT
