import pytest

from countwise.functions.countlines import parse_count_line

VALID = [
    ("a\t1", ("a", 1)),
    ("a b\t-0", ("a b", 0)),
    ("x\t-12", ("x", -12)),
    ("w\t9223372036854775807", ("w", 9223372036854775807)),
    ("w\t-9223372036854775808", ("w", -9223372036854775808)),
    ("w\t0007", ("w", 7)),
    ("\x0bq\t3", ("\x0bq", 3)),
]
# Malformed count-file lines, made up for the test.
INVALID = [
    None, "", "a", "a\t", "\t1", "a\t1\t2", "a\t 1", "a\t1 ", "a\t+1", "a\t1\r", "a\t1\n",
    "a\t1.5", "a\t9223372036854775808", "a\t-9223372036854775809", "a\t--1", "a\t١",
]


@pytest.mark.parametrize("line,expected", VALID)
def test_valid_lines(spark, line, expected):
    r = spark.createDataFrame([(line,)], "line string").select(parse_count_line("line").alias("p")).first().p
    assert (r.word, r.cnt) == expected


def test_invalid_lines(spark):
    df = spark.createDataFrame([(x,) for x in INVALID], "line string")
    assert [r.p for r in df.select(parse_count_line("line").alias("p")).collect()] == [None] * len(INVALID)
