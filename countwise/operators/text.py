"""Tokenizing and counting words.

The plan for a word count has one shuffle and no Python:

    Scan -> Generate explode(regexp_extract_all) -> HashAggregate(partial_count)
         -> Exchange hashpartitioning(word) -> HashAggregate(count)

The partial aggregate before the exchange plays the part of a combiner: each
task ships one row per distinct word it saw, so even a word holding a third of
all tokens costs one row per task on the wire.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countwise.functions.tokens import tokens


def distinct_lines(df: DataFrame, keys: Sequence[str] = ("path", "line_no"), col: str = "line") -> DataFrame:
    """``[*keys], col``: one row per line key, for tables where rows repeating a key are exact copies.

    Because the copies are identical, a distinct over these columns keeps
    exactly one row per key.  It plans as a hash aggregate with no aggregate
    buffer (partial, shuffle, final), where ``dropDuplicates(keys)`` would carry
    the text in a ``first()`` buffer and sort every row on both sides of the
    shuffle.
    """
    return df.select(*keys, col).distinct()


def tokenize(df: DataFrame, col: Column | str, out: str = "tokens", count: str | None = None) -> DataFrame:
    """Add ``out`` (ARRAY<STRING> of tokens in order, repeats kept) and optionally ``count`` (BIGINT)."""
    res = df.withColumn(out, tokens(col))
    if count is not None:
        res = res.withColumn(count, F.array_size(F.col(out)).cast("long"))
    return res


def explode_tokens(df: DataFrame, col: Column | str, keep: Sequence[str] = ()) -> DataFrame:
    """One row ``[*keep], word, cnt`` per token occurrence, with ``cnt`` the BIGINT constant 1.

    Blank and NULL text give no rows (``explode``, not ``explode_outer``).
    """
    return df.select(*keep, F.explode(tokens(col)).alias("word"), F.lit(1).cast("long").alias("cnt"))


def word_count(df: DataFrame, col: Column | str, by: Sequence[str] = ()) -> DataFrame:
    """Occurrences of every distinct token of ``col``: ``[*by], word, cnt``.

    ``by`` groups the count further (per file, per source, per day, ...).
    """
    words = df.select(*by, F.explode(tokens(col)).alias("word"))
    return words.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("cnt"))
