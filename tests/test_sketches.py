"""Estimates stay within their stated bounds of the exact answers."""

import os

from pyspark.sql import functions as F

from countwise.functions.tokens import tokens
from countwise.plans import corpus, joins, sketches


def test_estimates_within_bounds(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    lines = spark.read.parquet(f"{tables}/text_lines.parquet")
    exact_words = lines.select(F.explode(tokens("line")).alias("w")).distinct().count()
    assert abs(sketches.approx_distinct_words(spark, tables).first().n_words / exact_words - 1) <= 0.02

    right = spark.read.parquet(f"{tables}/right_records.parquet")
    exact_keys = right.where("k IS NOT NULL").select("k").distinct().count()
    assert abs(sketches.approx_distinct_join_keys(spark, tables).first().n_keys / exact_keys - 1) <= 0.02

    pairs = joins.join_cardinality(spark, tables).first().n_pairs
    assert abs(sketches.approx_join_cardinality(spark, tables).first().n_pairs / pairs - 1) <= 0.05

    counts = {r.word: r.cnt for r in corpus.distinct_lines_word_count(spark, tables).collect()}
    n = sum(counts.values())
    c100 = sorted(counts.values(), reverse=True)[99]
    top = {r.word: r.est_cnt for r in sketches.approx_top_k_words(spark, tables).collect()}
    assert len(top) <= 100
    assert all(counts[w] <= e <= counts[w] + 0.001 * n for w, e in top.items())
    assert all(w in top for w, c in counts.items() if c >= c100 + 0.002 * n)
    assert all(counts[w] >= c100 - 0.002 * n for w in top)


def test_quantiles_within_rank_error(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    q = sketches.approx_tokens_per_line_quantiles(spark, tables).first()
    sizes = [r.n for r in corpus._line_sizes(spark, tables).where("NOT _null").select(F.col("_n").alias("n")).collect()]
    total = len(sizes)
    assert q.max_tokens == max(sizes)
    for frac, v in ((0.5, q.p50), (0.9, q.p90), (0.99, q.p99)):
        assert sum(s < v for s in sizes) <= (frac + 0.01) * total
        assert sum(s <= v for s in sizes) >= (frac - 0.01) * total


def test_frequent_items_counts_are_upper_bounds_when_saturated(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    lines = spark.read.parquet(f"{tables}/text_lines.parquet").select("path", "line_no", "line").distinct()
    words = lines.select(F.explode(tokens("line")).alias("word"))
    exact = {r.word: r.cnt for r in corpus.distinct_lines_word_count(spark, tables).collect()}
    total = sum(exact.values())
    # 256 tracked items against about 20,000 distinct words: the sketch must evict.
    top = words.agg(F.expr("approx_top_k(word, 100, 256)").alias("t")).first()["t"]
    for item in top:
        assert exact[item["item"]] <= item["count"] <= exact[item["item"]] + 3.5 * total / 256


def test_arrival_lag_report(spark, data_dir):
    from countwise.plans.messages import arrival_lag_report

    tables = os.path.join(data_dir, "sf0.01")
    rows = spark.read.parquet(f"{tables}/line_stream.parquet").select(
        F.expr("unix_date(to_date(event_time))").alias("d"),
        ((F.unix_micros("arrival_time") - F.unix_micros("event_time")) / 1e6).alias("lag"),
    ).collect()
    by_day = {}
    for r in rows:
        by_day.setdefault(r.d, []).append(r.lag)
    report = arrival_lag_report(spark, tables).collect()
    assert len(report) == len(by_day)
    for r in report:
        lags = by_day[(r.day - __import__("datetime").date(1970, 1, 1)).days]
        assert r.n_rows == len(lags)
        assert r.max_lag_s == max(lags)
        assert r.n_over_1h == sum(x > 3600 for x in lags)
        assert r.n_early == sum(x < 0 for x in lags)
        for frac, v in ((0.5, r.p50_lag_s), (0.9, r.p90_lag_s), (0.99, r.p99_lag_s)):
            assert sum(x < v for x in lags) <= (frac + 0.01) * len(lags) + 1
            assert sum(x <= v for x in lags) >= (frac - 0.01) * len(lags)
