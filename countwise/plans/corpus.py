"""Jobs over the ``text_lines`` corpus: lines of text files, already split.

``text_lines`` has ``path, line_no, line``.  Rows repeating a ``(path,
line_no)`` are copies of one line; jobs described as "over distinct lines" drop
the copies first (one hash-distinct shuffle on the line), jobs "over every row" do not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countwise.functions.tokens import token_count, tokens
from countwise.operators.keyed import number_by_key
from countwise.operators.ranking import top_k, top_k_per_group
from countwise.operators.text import distinct_lines, word_count as count_words
from countwise.operators.text import explode_tokens as explode_tokens_op
from countwise.session import fresh_dir
from countwise.sources.tables import read_table

# The same results in SQL over one view per table, for checking with another engine (DuckDB).
_TOK = r"regexp_extract_all(line, '[^ \t\n\r\f]+')"
_DISTINCT = "(SELECT DISTINCT path, line_no, line FROM text_lines)"

WORD_COUNT_SQL = f"SELECT word, count(*) AS cnt FROM (SELECT unnest({_TOK}) AS word FROM text_lines) GROUP BY word"
DISTINCT_LINES_WORD_COUNT_SQL = (
    f"SELECT word, count(*) AS cnt FROM (SELECT unnest({_TOK}) AS word FROM {_DISTINCT}) GROUP BY word"
)
TOKENIZE_SQL = (
    f"SELECT path, line_no, {_TOK} AS tokens, CAST(len({_TOK}) AS BIGINT) AS n_tokens FROM text_lines"
)
EXPLODE_TOKENS_SQL = f"SELECT path, line_no, unnest({_TOK}) AS word, CAST(1 AS BIGINT) AS cnt FROM text_lines"
SORTED_WORD_POSITIONS_SQL = (
    f"SELECT CAST(row_number() OVER (ORDER BY word) AS BIGINT) AS pos, word, cnt FROM ({DISTINCT_LINES_WORD_COUNT_SQL})"
)
KV_LINES_SQL = f"SELECT word || chr(9) || CAST(cnt AS VARCHAR) AS line FROM ({DISTINCT_LINES_WORD_COUNT_SQL})"
WORD_COUNT_BY_FILE_SQL = (
    f"SELECT path, word, count(*) AS cnt FROM (SELECT path, unnest({_TOK}) AS word FROM {_DISTINCT}) GROUP BY path, word"
)
DOCUMENT_FREQUENCY_SQL = (
    f"SELECT word, count(DISTINCT path) AS n_files FROM (SELECT path, unnest({_TOK}) AS word FROM {_DISTINCT}) GROUP BY word"
)
TOP_WORDS_SQL = (
    f"SELECT CAST(row_number() OVER (ORDER BY cnt DESC, word) AS BIGINT) AS rank, word, cnt "
    f"FROM ({DISTINCT_LINES_WORD_COUNT_SQL}) ORDER BY cnt DESC, word LIMIT 100"
)
TOP_WORDS_PER_FILE_SQL = (
    f"SELECT path, rank, word, cnt FROM (SELECT path, word, cnt, "
    f"CAST(row_number() OVER (PARTITION BY path ORDER BY cnt DESC, word) AS BIGINT) AS rank "
    f"FROM ({WORD_COUNT_BY_FILE_SQL})) WHERE rank <= 10"
)
TF_IDF_SQL = (
    f"WITH c AS ({WORD_COUNT_BY_FILE_SQL}), "
    "t AS (SELECT path, sum(cnt) AS total FROM c GROUP BY path), "
    "d AS (SELECT word, count(*) AS df FROM c GROUP BY word), "
    "n AS (SELECT count(DISTINCT path) AS n FROM text_lines) "
    "SELECT c.path, c.word, c.cnt / t.total AS tf, ln(n.n / d.df) AS idf, (c.cnt / t.total) * ln(n.n / d.df) AS tf_idf "
    "FROM c JOIN t USING (path) JOIN d USING (word) CROSS JOIN n"
)
CORPUS_STATS_SQL = (
    f"WITH d AS (SELECT line, CASE WHEN line IS NULL THEN NULL ELSE len({_TOK}) END AS n FROM {_DISTINCT}) "
    "SELECT (SELECT count(*) FROM text_lines) AS n_rows, "
    "(SELECT count(DISTINCT path) FROM text_lines) AS n_files, "
    "(SELECT count(*) FROM d) AS n_lines, "
    "(SELECT count(*) FROM d WHERE line IS NULL) AS n_null_lines, "
    "(SELECT count(*) FROM d WHERE line IS NOT NULL AND n = 0) AS n_blank_lines, "
    "(SELECT CAST(coalesce(sum(n), 0) AS BIGINT) FROM d) AS n_tokens, "
    f"(SELECT count(*) FROM ({DISTINCT_LINES_WORD_COUNT_SQL})) AS n_words"
)
FILE_LINE_STATS_SQL = (
    f"SELECT path, count(*) AS n_lines, count(*) FILTER (WHERE line IS NULL) AS n_null_lines, "
    f"count(*) FILTER (WHERE line IS NOT NULL AND len({_TOK}) = 0) AS n_blank_lines, "
    f"CAST(coalesce(sum(len({_TOK})), 0) AS BIGINT) AS n_tokens, "
    f"CAST(coalesce(max(len({_TOK})), 0) AS BIGINT) AS max_tokens FROM {_DISTINCT} GROUP BY path"
)
TOKENS_PER_LINE_HISTOGRAM_SQL = (
    f"SELECT CAST(len({_TOK}) AS BIGINT) AS n_tokens, count(*) AS n_lines FROM {_DISTINCT} "
    "WHERE line IS NOT NULL GROUP BY 1"
)
COUNT_OF_COUNTS_SQL = f"SELECT cnt, count(*) AS n_words FROM ({DISTINCT_LINES_WORD_COUNT_SQL}) GROUP BY cnt"
BIGRAM_COUNT_SQL = (
    f"WITH t AS (SELECT {_TOK} AS tk FROM {_DISTINCT}), "
    "p AS (SELECT tk[i] AS first, tk[i + 1] AS second FROM t, range(1, len(tk)) r(i) WHERE len(tk) >= 2) "
    "SELECT first, second, count(*) AS cnt FROM p GROUP BY first, second"
)

# The smallest log-likelihood ratio that chance explains in fewer than one case in a thousand.
SIGNIFICANT = 10.83
_TERMS = " + ".join(
    f"CASE WHEN {o} = 0 THEN 0 ELSE ({o}) * ln(({o}) / ({e})) END"
    for o, e in [
        ("c", "r * s / n"),
        ("r - c", "r * (n - s) / n"),
        ("s - c", "(n - r) * s / n"),
        ("n - r - s + c", "(n - r) * (n - s) / n"),
    ]
)
COLLOCATIONS_SQL = (
    f"WITH b AS ({BIGRAM_COUNT_SQL}), f AS (SELECT first, sum(cnt) AS r FROM b GROUP BY first), "
    "g AS (SELECT second, sum(cnt) AS s FROM b GROUP BY second), "
    "t AS (SELECT first, second, cnt, CAST(cnt AS DOUBLE) AS c, CAST(r AS DOUBLE) AS r, CAST(s AS DOUBLE) AS s, "
    "CAST((SELECT sum(cnt) FROM b) AS DOUBLE) AS n FROM b JOIN f USING (first) JOIN g USING (second)) "
    f"SELECT * FROM (SELECT first, second, cnt, 2 * ({_TERMS}) AS score FROM t WHERE c * n > r * s) WHERE score >= {SIGNIFICANT}"
)
SEARCH_INDEX_SQL = (
    f"SELECT word, path, list(DISTINCT line_no ORDER BY line_no) AS line_nos "
    f"FROM (SELECT path, line_no, unnest({_TOK}) AS word FROM text_lines) GROUP BY word, path"
)


def _lines(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "text_lines")


def _distinct(spark: SparkSession, tables: str) -> DataFrame:
    return distinct_lines(_lines(spark, tables).select("path", "line_no", "line"))


def word_count(spark: SparkSession, tables: str) -> DataFrame:
    """Occurrences of every distinct token of ``text_lines.line``, every row as given."""
    return count_words(_lines(spark, tables).select("line"), "line")


def distinct_lines_word_count(spark: SparkSession, tables: str) -> DataFrame:
    """Occurrences of every distinct token over the distinct lines of ``text_lines``."""
    return count_words(_distinct(spark, tables), "line")


def tokenize(spark: SparkSession, tables: str) -> DataFrame:
    """Per row: ``path, line_no, tokens, n_tokens``; NULL text gives NULL for both."""
    t = tokens("line")
    return _lines(spark, tables).select("path", "line_no", t.alias("tokens"), F.array_size(t).cast("long").alias("n_tokens"))


def explode_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """One ``path, line_no, word, cnt=1`` row per token occurrence, every row as given."""
    return explode_tokens_op(_lines(spark, tables), "line", keep=("path", "line_no"))


def sort_by_key(spark: SparkSession, tables: str) -> DataFrame:
    """Word counts of the distinct lines numbered 1, 2, ... in UTF-8 byte order of word: ``pos, word, cnt``."""
    counts = distinct_lines_word_count(spark, tables)
    return number_by_key(counts, "word", out="pos").select("pos", "word", "cnt")


def word_count_by_file(spark: SparkSession, tables: str) -> DataFrame:
    """Per file and word of the distinct lines: ``path, word, cnt``."""
    return count_words(_distinct(spark, tables), "line", by=("path",))


def document_frequency(spark: SparkSession, tables: str) -> DataFrame:
    """Per word, the number of files with at least one line containing it: ``word, n_files``.

    Counting per ``(path, word)`` first collapses repeats inside a file before
    the per-word count, so no distinct-aggregate is needed.
    """
    per_file = word_count_by_file(spark, tables)
    return per_file.groupBy("word").agg(F.count_if(F.col("cnt") > 0).alias("n_files"))


def top_k_words(spark: SparkSession, tables: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words of the distinct lines: ``rank, word, cnt``; ties by word."""
    return top_k(distinct_lines_word_count(spark, tables), k).select("rank", "word", "cnt")


def top_k_words_per_file(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """Per file, its ``k`` most frequent words: ``path, rank, word, cnt``; ties by word."""
    return top_k_per_group(word_count_by_file(spark, tables), "path", k).select("path", "rank", "word", "cnt")


def _written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to a new shared folder, for plans that read it several times."""
    folder = fresh_dir(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def tf_idf(spark: SparkSession, tables: str) -> DataFrame:
    """``path, word, tf, idf, tf_idf`` with tf = c(p, w) / T(p) and idf = ln(N / df(w)).

    The text is tokenized and counted once; the counts are written, since the
    per-file totals and per-word file counts are further aggregates of them,
    joined back on their key.  Adaptive skew handling splits the partitions of a
    hot word or file.  N, the number of files, is one scalar of the path column.
    """
    n_files = _lines(spark, tables).select("path").distinct().count()
    per_file = _written(word_count_by_file(spark, tables), "file-word-counts")
    totals = per_file.groupBy("path").agg(F.sum("cnt").alias("_total"))
    dfreq = per_file.groupBy("word").agg(F.count(F.lit(1)).alias("_df"))
    tf = F.col("cnt") / F.col("_total")
    idf = F.log(F.lit(float(n_files)) / F.col("_df"))
    return (
        per_file.join(totals, on="path").join(dfreq, on="word")
        .select("path", "word", tf.alias("tf"), idf.alias("idf"), (tf * idf).alias("tf_idf"))
    )


def _line_sizes(spark: SparkSession, tables: str) -> DataFrame:
    return _distinct(spark, tables).select("path", "line_no", F.col("line").isNull().alias("_null"), token_count("line").alias("_n"))


def corpus_stats(spark: SparkSession, tables: str) -> DataFrame:
    """One row: rows, files, distinct lines, NULL and blank lines, tokens and distinct words.

    Three independent one-row aggregates (raw rows, distinct lines, distinct
    words) are stacked with a union, each filling its own columns, and folded
    into one row by a final aggregate over those three rows.
    """
    names = ["n_rows", "n_files", "n_lines", "n_null_lines", "n_blank_lines", "n_tokens", "n_words"]

    def fill(df: DataFrame) -> DataFrame:
        return df.select(*[(F.col(c) if c in df.columns else F.lit(None)).cast("long").alias(c) for c in names])

    raw = _lines(spark, tables).agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("path").alias("n_files"))
    per_line = _line_sizes(spark, tables).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("_null"), 1)).alias("n_null_lines"),
        F.count(F.when(~F.col("_null") & (F.col("_n") == 0), 1)).alias("n_blank_lines"),
        F.coalesce(F.sum("_n"), F.lit(0)).alias("n_tokens"),
    )
    words = distinct_lines_word_count(spark, tables).agg(F.count(F.lit(1)).alias("n_words"))
    stacked = fill(raw).unionByName(fill(per_line)).unionByName(fill(words))
    return stacked.agg(*[F.max(c).cast("long").alias(c) for c in names])


def file_line_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Per file: ``path, n_lines, n_null_lines, n_blank_lines, n_tokens, max_tokens``."""
    return _line_sizes(spark, tables).groupBy("path").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("_null"), 1)).alias("n_null_lines"),
        F.count(F.when(~F.col("_null") & (F.col("_n") == 0), 1)).alias("n_blank_lines"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("n_tokens"),
        F.coalesce(F.max("_n"), F.lit(0)).cast("long").alias("max_tokens"),
    )


def tokens_per_line_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """``n_tokens, n_lines``: how many distinct non-NULL lines have exactly that many tokens."""
    return (
        _line_sizes(spark, tables).where(~F.col("_null"))
        .groupBy(F.col("_n").alias("n_tokens")).agg(F.count(F.lit(1)).alias("n_lines"))
    )


def count_of_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Frequency spectrum: ``cnt, n_words``, the number of distinct words occurring exactly cnt times."""
    return distinct_lines_word_count(spark, tables).groupBy("cnt").agg(F.count(F.lit(1)).alias("n_words"))


def bigram_count(spark: SparkSession, tables: str) -> DataFrame:
    """Occurrences of each ordered pair of adjacent tokens within a distinct line: ``first, second, cnt``.

    Pairs are built inside each line's token array (a line with t tokens gives
    t - 1 pairs), so they never span rows, and counted like words.
    """
    pairs = _distinct(spark, tables).select(tokens("line").alias("_t")).select(
        F.explode(
            F.expr(
                "transform(slice(_t, 2, greatest(array_size(_t) - 1, 0)), "
                "(x, i) -> named_struct('first', _t[i], 'second', x))"
            )
        ).alias("_p")
    )
    return pairs.groupBy(F.col("_p.first").alias("first"), F.col("_p.second").alias("second")).agg(
        F.count(F.lit(1)).alias("cnt")
    )


def collocations(spark: SparkSession, tables: str) -> DataFrame:
    """Set phrases: adjacent words standing together more often than chance explains.

    ``first, second, cnt, score`` for every pair of the distinct lines whose count
    exceeds its expectation with a log-likelihood ratio of at least ``SIGNIFICANT``.
    The pair counts are written once; the totals per first and per second word
    are aggregates of them, so a frequent word costs one row per partner.
    """
    pairs = _written(bigram_count(spark, tables), "pair-counts")
    n = F.lit(float(pairs.agg(F.sum("cnt")).first()[0] or 0))
    firsts = pairs.groupBy("first").agg(F.sum("cnt").cast("double").alias("_r"))
    seconds = pairs.groupBy("second").agg(F.sum("cnt").cast("double").alias("_s"))
    c, r, s = F.col("cnt").cast("double"), F.col("_r"), F.col("_s")

    def term(seen: Column, expected: Column) -> Column:
        return F.when(seen == 0, F.lit(0.0)).otherwise(seen * F.log(seen / expected))

    score = 2 * (
        term(c, r * s / n)
        + term(r - c, r * (n - s) / n)
        + term(s - c, (n - r) * s / n)
        + term(n - r - s + c, (n - r) * (n - s) / n)
    )
    return (
        pairs.join(firsts, on="first").join(seconds, on="second").where(c * n > r * s)
        .select("first", "second", "cnt", score.alias("score")).where(F.col("score") >= SIGNIFICANT)
    )


def search_index(lines: DataFrame) -> DataFrame:
    """Where every word stands: ``word, path, line_nos``, the line numbers ascending and each once.

    ``lines`` has ``path, line_no, line``; repeated rows add nothing.
    """
    words = lines.select("path", "line_no", F.explode(F.array_distinct(tokens("line"))).alias("word"))
    return words.groupBy("word", "path").agg(F.array_sort(F.collect_set("line_no")).alias("line_nos"))


def common_words(a: DataFrame, b: DataFrame) -> DataFrame:
    """Words counted in both tables ``a`` and ``b`` (each ``word, cnt``): ``word, cnt_lines, cnt_files``.

    Both sides are already one row per word, so the join pairs at most one row
    with one row per word and cannot blow up on a frequent word.
    """
    return a.select("word", F.col("cnt").alias("cnt_lines")).join(
        b.select("word", F.col("cnt").alias("cnt_files")), on="word", how="inner"
    )
