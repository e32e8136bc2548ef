"""What the words of a corpus tell: misspellings, common forms, and which word comes next."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countwise.operators.keyed import sum_by_key
from countwise.plans.corpus import BIGRAM_COUNT_SQL, DISTINCT_LINES_WORD_COUNT_SQL, bigram_count, distinct_lines_word_count
from countwise.session import fresh_dir

#: A word is suspect if another one, a letter away, is at least this many times as frequent.
TIMES_AS_FREQUENT = 100

# The same results in SQL over one view per table, for checking with another engine (DuckDB).
# DuckDB's lower() maps one character to one; a capital I with a dot becomes two.
_LOWER = "lower(replace(word, chr(304), 'i' || chr(775)))"
MISSPELT_WORDS_SQL = (
    f"WITH w AS (SELECT {_LOWER} AS word, CAST(sum(cnt) AS BIGINT) AS cnt FROM ({DISTINCT_LINES_WORD_COUNT_SQL}) "
    rf"WHERE regexp_full_match({_LOWER}, '[\p{{L}}\p{{M}}]{{4,}}') GROUP BY 1), "
    "p AS (SELECT word, cnt, i, substr(word, 1, i - 1) AS a, substr(word, i + 1) AS b FROM w, range(1, length(word) + 1) r(i)), "
    "e AS (SELECT x.word, x.cnt, y.word AS other, y.cnt AS n FROM p x JOIN p y ON x.i = y.i AND x.a = y.a AND x.b = y.b AND x.word != y.word "
    "UNION SELECT p.word, p.cnt, w.word, w.cnt FROM p JOIN w ON w.word = p.a || p.b "
    "UNION SELECT w.word, w.cnt, p.word, p.cnt FROM p JOIN w ON w.word = p.a || p.b) "
    "SELECT DISTINCT ON (word) word, cnt, other AS suggestion, n AS suggestion_cnt FROM e "
    f"WHERE n >= {TIMES_AS_FREQUENT} * cnt ORDER BY word, n DESC, other"
)
NEXT_WORD_SQL = (
    f"WITH b AS ({BIGRAM_COUNT_SQL}), f AS (SELECT first, sum(cnt) AS c, count(*) AS f FROM b GROUP BY first), "
    "g AS (SELECT second, count(*) / (SELECT count(*) FROM b) AS share FROM b GROUP BY second) "
    "SELECT first, second, (cnt - 0.75::DOUBLE) / c + 0.75::DOUBLE * f / c * share AS prob, 0.75::DOUBLE * f / c AS backoff "
    "FROM b JOIN f USING (first) JOIN g USING (second) UNION ALL SELECT NULL, second, share, NULL FROM g"
)
WORD_FORMS_SQL = (
    f"WITH n AS (SELECT word, cnt, nfc_normalize({_LOWER}) AS whole FROM ({DISTINCT_LINES_WORD_COUNT_SQL})), "
    r"b AS (SELECT word, cnt, whole, regexp_replace(whole, '^[^\p{L}\p{M}\p{N}]+|[^\p{L}\p{M}\p{N}]+$', '', 'g') AS bare FROM n) "
    "SELECT CASE WHEN bare = '' THEN whole ELSE bare END AS word, CAST(sum(cnt) AS BIGINT) AS cnt, count(*) AS n_forms, "
    "first(b.word ORDER BY cnt DESC, b.word) AS top_form FROM b GROUP BY 1"
)


def _written(df: DataFrame, label: str) -> DataFrame:
    folder = fresh_dir(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def likely_misspellings(counts: DataFrame, times: int = TIMES_AS_FREQUENT) -> DataFrame:
    """``word, cnt, suggestion, suggestion_cnt``: words one letter away from one at least ``times`` as frequent.

    ``counts`` has one row per ``word`` with its ``cnt``.  Words meet at what is left of
    them without one letter: at the same place for a replaced letter, or at a whole word for one
    that is missing or too many.  No two words are compared that do not meet there.
    The suggestion is the most frequent such word, of equally frequent ones the first in byte order.
    """
    place = F.explode(F.expr("sequence(1, char_length(word))"))
    cut = counts.select("word", "cnt", place.alias("i")).select(
        "word", "cnt", "i", F.expr("concat(substring(word, 1, i - 1), substring(word, i + 1))").alias("rest")
    )
    whole = counts.select("word", "cnt", F.lit(0).alias("i"), F.col("word").alias("rest"))
    without = cut.withColumn("i", F.lit(0)).distinct()
    # Only a frequent word can be a suggestion, so that side of every join is short.
    frequent = F.col("cnt") >= times

    def meet(rare: DataFrame, common: DataFrame) -> DataFrame:
        common = common.where(frequent).select("i", "rest", F.col("word").alias("suggestion"), F.col("cnt").alias("suggestion_cnt"))
        return rare.join(common, on=["i", "rest"]).where(
            (F.col("word") != F.col("suggestion")) & (F.col("suggestion_cnt") >= times * F.col("cnt"))
        )

    pairs = meet(cut, cut).unionByName(meet(whole, without)).unionByName(meet(without, whole))
    best = F.min(F.struct((-F.col("suggestion_cnt")).alias("n"), F.col("suggestion").alias("word"))).alias("best")
    return pairs.groupBy("word", "cnt").agg(best).select(
        "word", "cnt", F.col("best.word").alias("suggestion"), (-F.col("best.n")).alias("suggestion_cnt")
    )


def misspelt_words(spark: SparkSession, tables: str) -> DataFrame:
    """Likely misspellings among the words of ``text_lines``: four letters or more, in lower case."""
    tokens = distinct_lines_word_count(spark, tables).select(F.lower("word").alias("word"), "cnt")
    words = sum_by_key(tokens.where(F.col("word").rlike(r"\A[\p{L}\p{M}]{4,}\z")), "word", "cnt", out="cnt")
    return likely_misspellings(_written(words, "words"))


def next_word_probabilities(pairs: DataFrame, discount: float = 0.75) -> DataFrame:
    """``first, second, prob, backoff``: how likely each word follows another (interpolated Kneser-Ney smoothing).

    ``pairs`` has ``first, second, cnt``, one row per pair, and is read several times.  A pair that never occurred has the
    probability ``backoff`` of its first word times ``prob`` of its second word in the rows whose
    ``first`` is NULL, so the probabilities after each word sum to 1.
    """
    firsts = pairs.groupBy("first").agg(F.sum("cnt").alias("_c"), F.count(F.lit(1)).alias("_f"))
    n_pairs = F.lit(float(pairs.count()))
    seconds = pairs.groupBy("second").agg((F.count(F.lit(1)) / n_pairs).alias("_share"))
    backoff = F.lit(discount) * F.col("_f") / F.col("_c")
    seen = pairs.join(firsts, on="first").join(seconds, on="second").select(
        "first", "second", ((F.col("cnt") - discount) / F.col("_c") + backoff * F.col("_share")).alias("prob"), backoff.alias("backoff")
    )
    any_word = seconds.select(
        F.lit(None).cast("string").alias("first"), "second", F.col("_share").alias("prob"), F.lit(None).cast("double").alias("backoff")
    )
    return seen.unionByName(any_word)


def next_word_model(spark: SparkSession, tables: str) -> DataFrame:
    """Next-word probabilities learnt from the lines of ``text_lines``, for suggesting words."""
    return next_word_probabilities(_written(bigram_count(spark, tables), "pair-counts"))


def _composed(words: pd.Series) -> pd.Series:
    """Unicode normalisation form C, for which Spark has no function of its own."""
    return words.map(lambda word: unicodedata.normalize("NFC", word))


def word_forms(counts: DataFrame) -> DataFrame:
    """``word, cnt, n_forms, top_form``: all spellings of a word under the form a reader sees.

    ``counts`` has one row per token ``word`` with its ``cnt``.  The base form is in lower case, with composed accents
    and without the signs around it; a token of signs alone stays as it is.  ``top_form`` is the
    most frequent spelling, of equally frequent ones the first in byte order.
    """
    lower = F.lower("word")
    plain = counts.where(lower.rlike(r"\A\p{ASCII}*\z")).withColumn("_base", lower)
    others = counts.where(~lower.rlike(r"\A\p{ASCII}*\z")).withColumn("_base", F.pandas_udf(_composed, "string")(lower))
    inner = F.regexp_replace("_base", r"\A[^\p{L}\p{M}\p{N}]+|[^\p{L}\p{M}\p{N}]+\z", "")
    based = plain.unionByName(others).withColumn("_base", F.when(inner == "", F.col("_base")).otherwise(inner))
    top = F.min(F.struct((-F.col("cnt")).alias("n"), F.col("word").alias("word"))).alias("_top")
    grouped = based.groupBy("_base").agg(F.sum("cnt").alias("cnt"), F.count(F.lit(1)).alias("n_forms"), top)
    return grouped.select(F.col("_base").alias("word"), "cnt", "n_forms", F.col("_top.word").alias("top_form"))


def word_forms_written(spark: SparkSession, tables: str) -> DataFrame:
    """The word list of ``text_lines``, written to a new folder and read back."""
    return _written(word_forms(distinct_lines_word_count(spark, tables)), "word-forms")
