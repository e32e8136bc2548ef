"""Jobs over ``count_parts``: the lines of count files written by earlier runs.

``count_parts`` has ``path, line_no, line`` with paths like
``/counts/run-YYYY-MM-DD/part-r-NNNNN``.  Rows repeating a ``(path, line_no)``
are one line.  Lines are parsed by :func:`countwise.functions.parse_count_line`;
valid and invalid lines together cover every distinct line exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countwise.functions.countlines import parse_count_line
from countwise.operators.keyed import sum_by_key as sum_values
from countwise.operators.text import distinct_lines
from countwise.sources.tables import read_table

# The same results in SQL over one view per table, for checking with another engine (DuckDB).
_VALID = (
    "line IS NOT NULL AND len(string_split(line, chr(9))) = 2 AND split_part(line, chr(9), 1) <> '' "
    "AND regexp_full_match(split_part(line, chr(9), 2), '-?[0-9]+') "
    "AND TRY_CAST(split_part(line, chr(9), 2) AS BIGINT) IS NOT NULL"
)
_LINES = "(SELECT DISTINCT path, line_no, line FROM count_parts)"
VALID_COUNT_LINES_SQL = (
    f"SELECT path, line_no, split_part(line, chr(9), 1) AS word, CAST(split_part(line, chr(9), 2) AS BIGINT) AS cnt "
    f"FROM {_LINES} WHERE {_VALID}"
)
INVALID_COUNT_LINES_SQL = f"SELECT path, line_no, line FROM {_LINES} WHERE NOT coalesce({_VALID}, false)"
RUN_WORD_TOTALS_SQL = (
    "SELECT regexp_extract(path, '^(.*)/', 1) AS run, word, CAST(sum(cnt) AS BIGINT) AS total "
    f"FROM ({VALID_COUNT_LINES_SQL}) GROUP BY 1, 2"
)
MERGED_WORD_TOTALS_SQL = f"SELECT word, CAST(sum(cnt) AS BIGINT) AS cnt FROM ({VALID_COUNT_LINES_SQL}) GROUP BY word"
WORDS_OVER_INT32_SQL = (
    f"SELECT word, cnt FROM ({MERGED_WORD_TOTALS_SQL}) WHERE cnt > 2147483647 OR cnt < -2147483648"
)
RUN_DELTA_SQL = (
    "SELECT word, CAST(coalesce(sum(cnt) FILTER (WHERE path LIKE '/counts/run-2026-03-23/%'), 0) AS BIGINT) AS cnt_prev, "
    "CAST(coalesce(sum(cnt) FILTER (WHERE path LIKE '/counts/run-2026-03-30/%'), 0) AS BIGINT) AS cnt_curr, "
    "cnt_curr - cnt_prev AS delta "
    f"FROM ({VALID_COUNT_LINES_SQL}) WHERE path LIKE '/counts/run-2026-03-23/%' OR path LIKE '/counts/run-2026-03-30/%' "
    "GROUP BY word"
)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Distinct count-file lines with their parse: ``path, line_no, line, _parsed`` (NULL when invalid)."""
    return distinct_lines(lines.select("path", "line_no", "line")).withColumn("_parsed", parse_count_line("line"))


def valid_lines(lines: DataFrame) -> DataFrame:
    """``path, line_no, word, cnt`` for every valid distinct line."""
    return parse_lines(lines).where(F.col("_parsed").isNotNull()).select(
        "path", "line_no", F.col("_parsed.word").alias("word"), F.col("_parsed.cnt").alias("cnt")
    )


def invalid_lines(lines: DataFrame) -> DataFrame:
    """``path, line_no, line`` for every invalid distinct line, NULL lines included."""
    return parse_lines(lines).where(F.col("_parsed").isNull()).select("path", "line_no", "line")


def run_of(path: str = "path"):
    """The run a count file belongs to: its path up to, not including, the last ``/``."""
    return F.regexp_extract(F.col(path), r"^(.*)/", 1)


def merged_totals(lines: DataFrame) -> DataFrame:
    """One ``word, cnt`` total per word over all valid lines of all files and runs."""
    return sum_values(valid_lines(lines), "word", "cnt", out="cnt")


def count_file_parse(spark: SparkSession, tables: str) -> DataFrame:
    """Valid count-file lines as typed rows: ``path, line_no, word, cnt``."""
    return valid_lines(read_table(spark, tables, "count_parts"))


def count_file_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Malformed count-file lines set aside for inspection: ``path, line_no, line``."""
    return invalid_lines(read_table(spark, tables, "count_parts"))


def sum_by_key(spark: SparkSession, tables: str) -> DataFrame:
    """Per run and word, the sum of the valid counts: ``run, word, total``."""
    valid = valid_lines(read_table(spark, tables, "count_parts")).withColumn("run", run_of())
    return sum_values(valid, ["run", "word"], "cnt", out="total")


def counts_over_int32(spark: SparkSession, tables: str) -> DataFrame:
    """Words whose merged total leaves the signed 32-bit range: ``word, cnt``."""
    totals = merged_totals(read_table(spark, tables, "count_parts"))
    return totals.where((F.col("cnt") > 2147483647) | (F.col("cnt") < -2147483648))


def run_count_delta(
    spark: SparkSession,
    tables: str,
    previous: str = "/counts/run-2026-03-23/",
    current: str = "/counts/run-2026-03-30/",
) -> DataFrame:
    """Per word of either run: ``word, cnt_prev, cnt_curr, delta`` (0 when absent from a run).

    The two runs are selected by path prefix, which reaches the Parquet scan as
    a pushed filter, and both sums come out of one aggregation.
    """
    lines = read_table(spark, tables, "count_parts")
    lines = lines.where(F.col("path").startswith(previous) | F.col("path").startswith(current))
    valid = valid_lines(lines)
    is_prev = F.col("path").startswith(previous)
    is_curr = F.col("path").startswith(current)
    res = valid.groupBy("word").agg(
        F.coalesce(F.sum(F.when(is_prev, F.col("cnt").cast("decimal(28,0)"))), F.lit(0)).cast("long").alias("cnt_prev"),
        F.coalesce(F.sum(F.when(is_curr, F.col("cnt").cast("decimal(28,0)"))), F.lit(0)).cast("long").alias("cnt_curr"),
    )
    return res.withColumn("delta", (F.col("cnt_curr") - F.col("cnt_prev")).cast("long"))


RUN_SUMMARY_SQL = (
    f"WITH d AS (SELECT path, line_no, line, coalesce({_VALID}, false) AS ok FROM {_LINES}) "
    "SELECT regexp_extract(path, '^(.*)/', 1) AS run, count(DISTINCT path) AS n_files, count(*) AS n_lines, "
    "count(*) FILTER (WHERE ok) AS n_valid, count(*) FILTER (WHERE NOT ok) AS n_invalid, "
    "count(DISTINCT CASE WHEN ok THEN split_part(line, chr(9), 1) END) AS n_words, "
    "CAST(coalesce(sum(CASE WHEN ok THEN CAST(split_part(line, chr(9), 2) AS BIGINT) END), 0) AS BIGINT) AS total "
    "FROM d GROUP BY 1"
)


def count_file_run_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per run of count files: ``run, n_files, n_lines, n_valid, n_invalid, n_words, total``.

    A data-quality view of earlier runs: how many files and distinct lines each
    run has, how many lines parse, how many distinct words they hold and the sum
    of their counts.
    """
    parsed = parse_lines(read_table(spark, tables, "count_parts")).withColumn("run", run_of())
    ok = F.col("_parsed").isNotNull()
    return parsed.groupBy("run").agg(
        F.countDistinct("path").alias("n_files"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(ok).alias("n_valid"),
        F.count_if(~ok).alias("n_invalid"),
        F.countDistinct(F.col("_parsed.word")).alias("n_words"),
        F.coalesce(F.sum(F.col("_parsed.cnt").cast("decimal(28,0)")), F.lit(0)).cast("long").alias("total"),
    )
