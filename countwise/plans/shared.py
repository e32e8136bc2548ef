"""Jobs over the shared ``documents`` and ``lineitem`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from countwise.operators.keyed import sum_by_key
from countwise.operators.text import word_count
from countwise.sources.tables import read_table

# The same results in SQL over one view per table, for checking with another engine (DuckDB).
DOCUMENTS_WORD_COUNT_SQL = (
    r"SELECT word, count(*) AS cnt FROM (SELECT unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word "
    "FROM documents) GROUP BY word"
)
LINEITEM_SUM_BY_SUPPLIER_SQL = (
    "SELECT l_suppkey, CAST(sum(l_linenumber) AS BIGINT) AS total FROM lineitem GROUP BY l_suppkey"
)


def documents_word_count(spark: SparkSession, tables: str) -> DataFrame:
    """Occurrences of every distinct token of ``documents.text``: ``word, cnt``."""
    return word_count(read_table(spark, tables, "documents").select("text"), "text")


def lineitem_sum_by_supplier(spark: SparkSession, tables: str) -> DataFrame:
    """``l_suppkey, total``: the sum of ``l_linenumber`` per supplier, a sum rather than a row count."""
    return sum_by_key(read_table(spark, tables, "lineitem").select("l_suppkey", "l_linenumber"), "l_suppkey", "l_linenumber")
