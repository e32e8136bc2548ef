"""Estimates that read every row once and keep bounded state per task.

Sketches are merged in two steps: the tasks' sketches first go to ``MERGERS`` groups, and one
last task merges those, so its input does not grow with the number of scan tasks.

* distinct counts: a HyperLogLog sketch with 2^16 buckets (relative standard
  error about 0.4 %), kept as one binary buffer per task;
* frequent words: a mergeable frequent-items sketch, so no per-word shuffle;
* quantiles: Greenwald-Khanna summaries with rank error 1/10000;
* join size: the exact sum of per-key products over per-key counts, which never
  pairs rows (one row per key per side reaches the join).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countwise.functions.tokens import token_count, tokens
from countwise.operators.joins import join_cardinality
from countwise.operators.text import distinct_lines
from countwise.sources.tables import read_table

# Log2 of the number of buckets of the distinct-count sketch.
DISTINCT_LG_K = 16
# Items tracked by the frequent-items sketch; its a-priori error is about 3.5 N / this.
TOP_K_ITEMS_TRACKED = 100_000
# Accuracy of the quantile summaries (rank error about 1 / this).
QUANTILE_ACCURACY = 10_000
# Groups that the tasks' sketches are merged in before the last merge.
MERGERS = 64


def _sketch_per_group(df: DataFrame, sketch: Column) -> DataFrame:
    group = F.pmod(F.spark_partition_id(), F.lit(MERGERS))
    return df.withColumn("_group", group).groupBy("_group").agg(sketch.alias("_sketch"))


def _approx_distinct(df: DataFrame, col: str, out: str) -> DataFrame:
    sketches = _sketch_per_group(df, F.hll_sketch_agg(F.col(col), DISTINCT_LG_K))
    # Without any sketch the union is NULL: an empty table has no distinct values.
    estimate = F.hll_sketch_estimate(F.hll_union_agg("_sketch"))
    return sketches.agg(F.coalesce(estimate, F.lit(0)).cast("long").alias(out))


def approx_distinct_words(spark: SparkSession, tables: str) -> DataFrame:
    """One row: ``n_words``, an estimate of the number of distinct tokens of ``text_lines``."""
    lines = read_table(spark, tables, "text_lines").select("line")
    words = lines.select(F.explode(tokens("line")).alias("word"))
    return _approx_distinct(words, "word", "n_words")


def approx_top_k_words(spark: SparkSession, tables: str, k: int = 100) -> DataFrame:
    """Up to ``k`` rows ``word, est_cnt``: the most frequent tokens of the distinct lines, by estimate."""
    lines = distinct_lines(read_table(spark, tables, "text_lines").select("path", "line_no", "line"))
    words = lines.select(F.explode(tokens("line")).alias("word"))
    sketches = _sketch_per_group(words, F.expr(f"approx_top_k_accumulate(word, {TOP_K_ITEMS_TRACKED})"))
    top = sketches.agg(F.expr(f"approx_top_k_estimate(approx_top_k_combine(_sketch, {TOP_K_ITEMS_TRACKED}), {int(k)})").alias("_top"))
    return top.select(F.explode("_top").alias("_t")).select(
        F.col("_t.item").alias("word"), F.col("_t.count").cast("long").alias("est_cnt")
    )


def approx_tokens_per_line_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """One row: ``p50, p90, p99`` estimates of tokens per distinct non-NULL line, and the exact ``max_tokens``."""
    lines = distinct_lines(read_table(spark, tables, "text_lines").select("path", "line_no", "line"))
    n = lines.where(F.col("line").isNotNull()).select(token_count("line").alias("n"))
    q = n.agg(
        F.percentile_approx("n", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("_q"),
        F.max("n").alias("max_tokens"),
    )
    return q.select(
        F.col("_q")[0].cast("long").alias("p50"),
        F.col("_q")[1].cast("long").alias("p90"),
        F.col("_q")[2].cast("long").alias("p99"),
        F.col("max_tokens").cast("long").alias("max_tokens"),
    )


def approx_join_cardinality(spark: SparkSession, tables: str) -> DataFrame:
    """One row: ``n_pairs``, the size of the inner join on ``k``, from per-key counts (no pairs are formed)."""
    left = read_table(spark, tables, "left_records").select("k")
    right = read_table(spark, tables, "right_records").select("k")
    return join_cardinality(left, right, "k").select("n_pairs")


def approx_distinct_join_keys(spark: SparkSession, tables: str) -> DataFrame:
    """One row: ``n_keys``, an estimate of the distinct non-NULL ``k`` of ``right_records``."""
    right = read_table(spark, tables, "right_records").select("k")
    return _approx_distinct(right, "k", "n_keys")
