"""Expected values worked out by hand, on small tables made up for the test."""

import math
import random

from countwise.operators.running import running_max
from countwise.plans.events import latest_error_before
from countwise.plans.messages import bursts
from countwise.plans.vocabulary import likely_misspellings, next_word_probabilities, word_forms
from pyspark.sql import functions as F


def test_misspellings_are_one_letter_away_from_a_frequent_word(spark):
    counts = {"letter": 1000, "leter": 10, "lettter": 3, "lettar": 9, "latter": 11, "lette": 1, "lerret": 1, "ßetter": 2, "better": 1000}
    found = likely_misspellings(spark.createDataFrame(list(counts.items()), "word string, cnt long")).collect()
    assert {r.word: (r.suggestion, r.suggestion_cnt) for r in found} == {
        w: (("better" if w == "ßetter" else "letter"), 1000) for w in ("leter", "lettter", "lettar", "lette", "ßetter")
    }


def test_next_word_probabilities_sum_to_one(spark):
    pairs = [("a", "b", 3), ("a", "c", 1), ("b", "a", 2), ("c", "b", 1)]
    rows = next_word_probabilities(spark.createDataFrame(pairs, "first string, second string, cnt long")).collect()
    any_word = {r.second: r.prob for r in rows if r.first is None}
    seen = {(r.first, r.second): r for r in rows if r.first is not None}
    assert any_word == {"a": 0.25, "b": 0.5, "c": 0.25}
    assert math.isclose(seen["a", "b"].prob, (3 - 0.75) / 4 + 0.75 * 2 / 4 * 0.5)
    for first in "abc":
        backoff = next(r.backoff for (a, _), r in seen.items() if a == first)
        assert math.isclose(sum(seen[first, b].prob if (first, b) in seen else backoff * p for b, p in any_word.items()), 1)


def test_word_forms_gather_what_a_reader_takes_for_one_word(spark):
    counts = [("Kato", 2), ("kato,", 5), ("(KATO)", 5), ("--", 1), ("Café", 1), ("café", 1), ("it's", 4), ("🙂", 2), ("é", 1), ("x2!", 1)]
    rows = word_forms(spark.createDataFrame(counts, "word string, cnt long")).collect()
    assert sorted(map(tuple, rows)) == sorted([
        ("kato", 12, 3, "(KATO)"), ("--", 1, 1, "--"), ("café", 2, 2, "Café"), ("it's", 4, 1, "it's"),
        ("🙂", 2, 1, "🙂"), ("é", 1, 1, "é"), ("x2", 1, 1, "x2!"),
    ])


def test_running_maximum_across_spans_and_null_keys(spark):
    rng = random.Random(1)
    rows = [(rng.choice([None, 1, 2]), rng.choice([None, *range(40)]), rng.choice([None, *range(99)]), i) for i in range(300)]
    df = spark.createDataFrame(rows, "k int, t int, v int, i int").withColumn("at", F.timestamp_seconds("t"))
    for inclusive in (False, True):
        got = {r.i: r.top for r in running_max(df, "k", "at", F.col("v"), "top", inclusive, span=7_000_000).collect()}
        want = {}
        for k, t, _, i in rows:
            before = [w for l, u, w, _ in rows if l == k and None not in (t, u, w) and (u <= t if inclusive else u < t)]
            want[i] = max(before, default=None)
        assert got == want


def test_latest_error_is_strictly_earlier_and_of_the_same_user(spark):
    rows = [
        (1, 0, 7, "error"), (2, 0, 7, "error"), (3, 0, 7, "view"), (4, 10, 7, "error"), (5, 90_000, 7, "click"), (6, 5, 8, "view"),
        (7, None, 7, "error"), (8, 20, None, "error"), (9, 30, None, "view"), (4, 10, 7, "error"), (10, 20, 7, None),
    ]
    events = spark.createDataFrame(rows, "event_id long, s long, user_id long, event_type string").withColumn("ts", F.timestamp_seconds("s"))
    got = sorted((r.event_id, r.error_id, r.seconds_since_error) for r in latest_error_before(events).collect())
    assert got[:3] == [(1, None, None), (2, None, None), (3, None, None)]
    assert [g for g in got[3:] if g[1] is not None] == [(4, 2, 10.0), (4, 2, 10.0), (5, 4, 89_990.0), (10, 4, 10.0)]
    assert len(got) == len(rows)


def test_bursts_end_at_pauses_longer_than_half_an_hour(spark):
    minutes = [("a", 1, 0), ("a", 2, 30), ("a", 2, 30), ("a", 3, 61), ("a", 2, 62), (None, 4, 1439), (None, 5, 1441), ("b", 6, 5)]
    rows = spark.createDataFrame(minutes, "source string, event_id long, m long").withColumn("event_time", F.timestamp_seconds(F.col("m") * 60))
    got = bursts(rows).select("source", F.unix_seconds("burst_start") / 60, F.unix_seconds("burst_end") / 60, "n_messages").collect()
    assert sorted(map(tuple, got), key=str) == sorted([("a", 0, 30, 2), ("a", 61, 62, 2), (None, 1439, 1441, 2), ("b", 5, 5, 1)], key=str)
