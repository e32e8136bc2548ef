"""File-to-file jobs: sorted count files from text, merged count files, and written joins.

Count files are UTF-8 lines ``word<TAB>cnt<LF>`` in UTF-8 byte order of word
across part files taken in name order.  The sort is the last step before the
write: Spark range-partitions the distinct words, so each part file holds one
key range and no single task sorts all words (unless one file is asked for).
Every job fails if its output folder exists and leaves a ``_SUCCESS`` marker.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from countwise.operators.joins import inner_join, inner_join_partitioned
from countwise.operators.keyed import sort_by_key
from countwise.operators.text import distinct_lines, word_count
from countwise.plans import countfiles
from countwise.plans.corpus import search_index
from countwise.plans.joins import join_rejects
from countwise.session import fresh_dir
from countwise.sinks.kv_text import kv_text_sink, read_kv_text, read_written_lines
from countwise.sources.tables import read_table
from countwise.sources.text import text_scan


def write_word_counts(counts: DataFrame, output: str, single_file: bool = False) -> None:
    """Write ``word, cnt`` rows as count files ordered by word into the new folder ``output``."""
    kv_text_sink(sort_by_key(counts, "word"), output, "word", "cnt", single_file=single_file)


def word_count_job(
    spark: SparkSession,
    input: str | Sequence[str],
    output: str,
    single_file: bool = False,
    recursive: bool = False,
) -> None:
    """Count every token of the text files at ``input`` and write sorted count files to ``output``."""
    lines = text_scan(spark, input, recursive=recursive)
    write_word_counts(word_count(lines, "line"), output, single_file=single_file)


def table_word_count_job(lines: DataFrame, output: str, col: str = "line", keys: Sequence[str] = ("path", "line_no")) -> None:
    """Drop repeated line keys, count every token of ``col``, and write sorted count files to ``output``."""
    write_word_counts(word_count(distinct_lines(lines, keys, col), col), output)


def merge_count_files_job(count_lines: DataFrame, output: str, quarantine: str) -> None:
    """Parse count-file lines, write the invalid ones to ``quarantine`` (Parquet), and the merged totals to ``output``."""
    countfiles.invalid_lines(count_lines).write.mode("errorifexists").parquet(quarantine)
    write_word_counts(countfiles.merged_totals(count_lines), output)


def inner_join_job(left: DataFrame, right: DataFrame, on: str | Sequence[str], output: str, n: int | None = None) -> None:
    """Inner equi-join written as Parquet to the new folder ``output``; ``n`` fixes the join parallelism."""
    joined = inner_join(left, right, on) if n is None else inner_join_partitioned(left, right, on, n)
    joined.write.mode("errorifexists").parquet(output)


def table_word_count(spark: SparkSession, tables: str) -> DataFrame:
    """``text_lines`` counted into sorted count files, read back as ``word, cnt``."""
    out = fresh_dir(spark, "table-word-count")
    table_word_count_job(read_table(spark, tables, "text_lines").select("path", "line_no", "line"), out)
    return read_kv_text(spark, out)


def kv_text_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Word counts of the distinct lines written as raw count lines, read back one row per file line."""
    out = fresh_dir(spark, "kv-text")
    table_word_count_job(read_table(spark, tables, "text_lines").select("path", "line_no", "line"), out)
    return read_written_lines(spark, out)


def merge_count_files(spark: SparkSession, tables: str) -> DataFrame:
    """Merged valid counts of the earlier runs' count files, written sorted and read back as ``word, cnt``."""
    out = fresh_dir(spark, "merged-counts")
    merge_count_files_job(read_table(spark, tables, "count_parts"), out, out + "-quarantine")
    return read_kv_text(spark, out)


def _join_sides(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    return (
        read_table(spark, tables, "left_records").select("k", "lv"),
        read_table(spark, tables, "right_records").select("k", "rv"),
    )


def inner_join_written(spark: SparkSession, tables: str) -> DataFrame:
    """The inner join of ``left_records`` and ``right_records`` written to a new folder and read back."""
    out = fresh_dir(spark, "inner-join")
    left, right = _join_sides(spark, tables)
    inner_join_job(left, right, "k", out)
    return spark.read.parquet(out).select("k", "lv", "rv")


def inner_join_partitioned_written(spark: SparkSession, tables: str, n: int = 4) -> DataFrame:
    """The same join with exactly ``n`` join tasks, written to a new folder and read back."""
    out = fresh_dir(spark, f"inner-join-{n}")
    left, right = _join_sides(spark, tables)
    inner_join_job(left, right, "k", out, n=n)
    return spark.read.parquet(out).select("k", "lv", "rv")


def search_index_job(lines: DataFrame, output: str) -> None:
    """Write the search index of ``lines`` to the new Parquet folder ``output``, in UTF-8 byte order of word."""
    search_index(lines).orderBy("word", "path").write.mode("errorifexists").parquet(output)


def search_index_written(spark: SparkSession, tables: str) -> DataFrame:
    """The search index of ``text_lines``, written to a new folder and read back: ``word, path, line_nos``."""
    out = fresh_dir(spark, "search-index")
    search_index_job(read_table(spark, tables, "text_lines"), out)
    return spark.read.parquet(out)


def join_rejects_written(spark: SparkSession, tables: str) -> DataFrame:
    """The rows that the join of ``left_records`` and ``right_records`` drops, written to a new folder and read back."""
    out = fresh_dir(spark, "join-rejects")
    join_rejects(*_join_sides(spark, tables)).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)
