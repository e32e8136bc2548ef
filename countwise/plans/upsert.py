"""Folding the token counts of a new text batch into an existing word-count table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from countwise.operators.text import distinct_lines, word_count
from countwise.plans import countfiles
from countwise.session import fresh_dir
from countwise.sinks.batches import fold_sums, read_batches, write_batch
from countwise.sources.tables import read_table

# The same result in SQL over one view per table: existing totals plus the batch's counts.
UPSERTED_TOTALS_SQL = (
    f"WITH e AS ({countfiles.MERGED_WORD_TOTALS_SQL}), "
    r"b AS (SELECT word, count(*) AS cnt FROM (SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word "
    "FROM (SELECT DISTINCT path, line_no, line FROM text_lines)) GROUP BY word) "
    "SELECT word, CAST(coalesce(e.cnt, 0) + coalesce(b.cnt, 0) AS BIGINT) AS cnt FROM e FULL OUTER JOIN b USING (word)"
)


def upsert_text_batch(table: str, batch: str, lines: DataFrame, col: str = "line") -> None:
    """Add the token counts of ``lines`` (one row per line) to the count table ``table`` as one batch.

    The same batch may be applied again: it replaces itself.
    """
    write_batch(word_count(lines, col), table, batch)


def word_totals(spark: SparkSession, table: str) -> DataFrame:
    """``word, cnt``: the table's totals over all batches."""
    return fold_sums(read_batches(spark, table, "word string, cnt long"), ["word"], ["cnt"])


def incremental_word_count_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Existing totals from the count files, with the ``text_lines`` batch folded in exactly once.

    The table starts from the merged valid counts of ``count_parts``; the batch
    is the distinct lines of ``text_lines``.  An upsert writes its batch only, so its
    cost does not grow with the table.
    """
    table = fresh_dir(spark, "word-count-table")
    write_batch(countfiles.merged_totals(read_table(spark, tables, "count_parts")), table, "existing-count-files")
    lines = distinct_lines(read_table(spark, tables, "text_lines").select("path", "line_no", "line"))
    upsert_text_batch(table, "text-lines", lines)
    return word_totals(spark, table)
