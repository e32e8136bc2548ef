"""Batch jobs over ``line_stream``, the messages of a stream kept as a table.

``line_stream`` has ``event_id, event_time, arrival_time, source, line``.  A
message may be delivered more than once; rows sharing an ``event_id`` carry the
same text and source, so a message is counted once by keeping one row per id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countwise.operators.keyed import merge_counts as merge
from countwise.operators.running import running_max
from countwise.operators.text import distinct_lines, word_count
from countwise.functions.tokens import tokens
from countwise.session import fresh_dir
from countwise.sinks.batches import fold_sums, read_batches, write_batch
from countwise.sources.tables import read_table

# The same results in SQL over one view per table, for checking with another engine (DuckDB).
_TOK = r"regexp_extract_all(line, '[^ \t\n\r\f]+')"
_MESSAGES = "(SELECT DISTINCT ON (event_id) event_id, event_time, source, line FROM line_stream)"
WORD_COUNT_BY_SOURCE_SQL = (
    f"SELECT source, word, count(*) AS cnt FROM (SELECT source, unnest({_TOK}) AS word FROM {_MESSAGES}) "
    "GROUP BY source, word"
)
DAILY_WORD_COUNT_SQL = (
    f"SELECT day, word, count(*) AS cnt FROM (SELECT CAST(timezone('UTC', event_time) AS DATE) AS day, "
    f"unnest({_TOK}) AS word FROM {_MESSAGES}) GROUP BY day, word"
)
MERGED_CORPUS_STREAM_COUNTS_SQL = (
    f"SELECT word, count(*) AS cnt FROM (SELECT unnest({_TOK}) AS word FROM "
    f"(SELECT line FROM (SELECT DISTINCT path, line_no, line FROM text_lines) "
    f"UNION ALL SELECT line FROM {_MESSAGES})) GROUP BY word"
)

_LATE = "arrival_time > date_trunc('hour', event_time) + INTERVAL 2 HOUR"
LATE_WINDOW_REPAIR_SQL = (
    "SELECT date_trunc('hour', event_time) AS window_start, word, count(*) FILTER (WHERE NOT late) AS cnt_before, "
    f"count(*) AS cnt_after FROM (SELECT event_time, {_LATE} AS late, unnest({_TOK}) AS word FROM line_stream) "
    "GROUP BY 1, 2 HAVING bool_or(late)"
)


def distinct_messages(stream_rows: DataFrame) -> DataFrame:
    """One row per ``event_id``: its first delivery, with ``first_arrival`` the earliest arrival time.

    Redeliveries carry the same text and source; should copies ever disagree,
    the first one delivered (earliest arrival, then smallest fields) is kept,
    so the choice never depends on partitioning.  Message groups are a few rows
    each, so the aggregate never concentrates work on one key.
    """
    cols = [c for c in ("event_time", "source", "line") if c in stream_rows.columns]
    first = F.min(F.struct("arrival_time", *cols)).alias("_m")
    return stream_rows.groupBy("event_id").agg(first).select(
        "event_id", *[F.col(f"_m.{c}").alias(c) for c in cols], F.col("_m.arrival_time").alias("first_arrival")
    )


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(t) / F.lit(86_400_000_000)).cast("int"))


def word_count_by_source(spark: SparkSession, tables: str) -> DataFrame:
    """Per source channel (NULL as one group) and word, occurrences over distinct messages."""
    msgs = distinct_messages(read_table(spark, tables, "line_stream").select("event_id", "arrival_time", "source", "line"))
    return word_count(msgs, "line", by=("source",))


def daily_word_count(spark: SparkSession, tables: str) -> DataFrame:
    """Per UTC day of event time and word, occurrences over distinct messages, late ones included."""
    msgs = distinct_messages(read_table(spark, tables, "line_stream").select("event_id", "arrival_time", "event_time", "line"))
    return word_count(msgs.withColumn("day", utc_day("event_time")), "line", by=("day",))


def merge_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Word counts of the distinct lines of ``text_lines`` and of the distinct messages, merged per word."""
    corpus = word_count(distinct_lines(read_table(spark, tables, "text_lines").select("path", "line_no", "line")), "line")
    stream = word_count(distinct_messages(read_table(spark, tables, "line_stream").select("event_id", "arrival_time", "line")), "line")
    return merge(corpus, stream)


REDELIVERY_REPORT_SQL = (
    "WITH m AS (SELECT event_id, arg_min(source, arrival_time) AS source, count(*) AS n, "
    "epoch_us(max(arrival_time)) - epoch_us(min(arrival_time)) AS spread FROM line_stream GROUP BY event_id) "
    "SELECT source, count(*) AS n_messages, CAST(sum(n) AS BIGINT) AS n_deliveries, "
    "count(*) FILTER (WHERE n > 1) AS n_redelivered, max(spread) / 1e6 AS max_redelivery_delay_s FROM m GROUP BY source"
)


def _seconds_between(later: str, earlier: str) -> Column:
    return (F.unix_micros(F.col(later)) - F.unix_micros(F.col(earlier))) / F.lit(1_000_000.0)


def redelivery_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per source: ``source, n_messages, n_deliveries, n_redelivered, max_redelivery_delay_s``.

    How often each channel delivers a message again and how long after the
    first delivery: the figure to size how long streaming deduplication must
    remember message ids.  A message belongs to the source of its first
    delivery; messages are aggregated per id first, then per source.
    """
    rows = read_table(spark, tables, "line_stream").select("event_id", "arrival_time", "source")
    per_msg = rows.groupBy("event_id").agg(
        F.min(F.struct("arrival_time", "source")).alias("_first"),
        F.count(F.lit(1)).alias("_n"),
        F.max("arrival_time").alias("_last"),
        F.min("arrival_time").alias("_earliest"),
    )
    per_msg = per_msg.select(F.col("_first.source").alias("source"), "_n", _seconds_between("_last", "_earliest").alias("_spread"))
    return per_msg.groupBy("source").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.sum("_n").cast("long").alias("n_deliveries"),
        F.count_if(F.col("_n") > 1).alias("n_redelivered"),
        F.max("_spread").alias("max_redelivery_delay_s"),
    )


def arrival_lag_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per UTC day of event time, how late rows arrive, in seconds (arrival minus event time).

    ``day, n_rows, p50_lag_s, p90_lag_s, p99_lag_s, max_lag_s, n_over_1h, n_early``:
    every delivered row, with approximate quantiles (rank error 1/10000), the
    exact maximum, rows arriving more than an hour after their event time, and
    rows arriving before it (clock skew).  These are the figures to choose a
    watermark delay and a clock-skew allowance from.
    """
    rows = read_table(spark, tables, "line_stream").select("event_time", "arrival_time")
    lag = _seconds_between("arrival_time", "event_time")
    timed = rows.select(utc_day("event_time").alias("day"), lag.alias("_lag"))
    q = timed.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.percentile_approx("_lag", [0.5, 0.9, 0.99], 10_000).alias("_q"),
        F.max("_lag").alias("max_lag_s"),
        F.count_if(F.col("_lag") > 3600).alias("n_over_1h"),
        F.count_if(F.col("_lag") < 0).alias("n_early"),
    )
    return q.select(
        "day", "n_rows",
        F.col("_q")[0].alias("p50_lag_s"), F.col("_q")[1].alias("p90_lag_s"), F.col("_q")[2].alias("p99_lag_s"),
        "max_lag_s", "n_over_1h", "n_early",
    )


def window_word_counts(stream_rows: DataFrame, late: bool) -> DataFrame:
    """``window_start, word, cnt`` per UTC hour of event time, over its late rows or over all others.

    A row is late when it arrives more than two hours after its window's start.
    """
    rows = stream_rows.withColumn("window_start", F.window("event_time", "1 hour").start)
    is_late = F.col("arrival_time") > F.col("window_start") + F.expr("INTERVAL 2 HOURS")
    words = rows.where(is_late if late else ~is_late).select("window_start", F.explode(tokens("line")).alias("word"))
    return words.groupBy("window_start", "word").agg(F.count(F.lit(1)).alias("cnt"))


def repair_windows(spark: SparkSession, published: str, batch: str, late_counts: DataFrame, changes: str) -> DataFrame:
    """Add ``late_counts`` to the window counts ``published`` as one batch, and list every count that changes.

    The new Parquet folder ``changes`` gets ``window_start, word, cnt_before, cnt_after``.  A batch that is
    applied again replaces itself and lists the same changes.
    """
    counted = read_batches(spark, published, "window_start timestamp, word string, cnt long", without=batch)
    before = fold_sums(counted, ["window_start", "word"], ["cnt"]).withColumnRenamed("cnt", "_before")
    known = F.coalesce(F.col("_before"), F.lit(0))
    late_counts.join(before, on=["window_start", "word"], how="left").select(
        "window_start", "word", known.alias("cnt_before"), (known + F.col("cnt")).alias("cnt_after")
    ).write.mode("errorifexists").parquet(changes)
    listed = spark.read.parquet(changes)
    write_batch(listed.select("window_start", "word", (F.col("cnt_after") - F.col("cnt_before")).alias("cnt")), published, batch)
    return listed


def late_window_repair(spark: SparkSession, tables: str) -> DataFrame:
    """Late rows of ``line_stream`` folded into the hourly word counts published without them.

    ``window_start, word, cnt_before, cnt_after`` for every count that changes.
    """
    root = fresh_dir(spark, "window-repair")
    rows = read_table(spark, tables, "line_stream").select("event_time", "arrival_time", "line")
    write_batch(window_word_counts(rows, late=False), f"{root}/published", "on-time")
    return repair_windows(spark, f"{root}/published", "late", window_word_counts(rows, late=True), f"{root}/changes")


MESSAGE_BURSTS_SQL = (
    "WITH m AS (SELECT DISTINCT source, event_id, event_time AS t FROM line_stream), "
    "g AS (SELECT *, coalesce(t - lag(t) OVER w > INTERVAL 30 MINUTE, true) AS starts FROM m WINDOW w AS (PARTITION BY source ORDER BY t)), "
    "n AS (SELECT *, sum(CAST(starts AS INT)) OVER (PARTITION BY source ORDER BY t, starts DESC ROWS UNBOUNDED PRECEDING) AS burst FROM g) "
    "SELECT source, min(t) AS burst_start, max(t) AS burst_end, count(DISTINCT event_id) AS n_messages FROM n GROUP BY source, burst"
)


def bursts(messages: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """Each source's messages split at pauses longer than ``gap``: ``source, burst_start, burst_end, n_messages``.

    NULL is a source like any other, and a message delivered more than once counts once.  A busy
    source is cut into days, which separate tasks work on.
    """
    rows = messages.select("source", "event_id", "event_time").distinct()
    timed = running_max(rows, "source", "event_time", F.col("event_time"), "_previous")
    starts = F.col("_previous").isNull() | (F.col("event_time") > F.col("_previous") + F.expr(f"INTERVAL {gap}"))
    placed = running_max(timed, "source", "event_time", F.when(starts, F.col("event_time")), "burst_start", inclusive=True)
    # One row per message first, so that a long burst is counted by many tasks.
    once = placed.groupBy("source", "burst_start", "event_id").agg(F.max("event_time").alias("_last"))
    return once.groupBy("source", "burst_start").agg(F.max("_last").alias("burst_end"), F.count(F.lit(1)).alias("n_messages"))


def message_bursts(spark: SparkSession, tables: str) -> DataFrame:
    """When each channel of ``line_stream`` was active, with pauses of over 30 minutes between bursts."""
    return bursts(read_table(spark, tables, "line_stream"))


# The smallest log-likelihood ratio that chance explains in fewer than one case in a thousand.
SIGNIFICANT = 10.83
_CELLS = [("n", "m", "n + p"), ("m - n", "m", "m - n + q - p"), ("p", "q", "n + p"), ("q - p", "q", "m - n + q - p")]
_TREND = "2 * (" + " + ".join(
    f"CASE WHEN {o} = 0 THEN 0 ELSE ({o}) * ln(CAST({o} AS DOUBLE) * (m + q) / (CAST({row} AS DOUBLE) * ({column}))) END"
    for o, row, column in _CELLS
) + ")"
TRENDING_WORDS_SQL = (
    f"WITH r AS (SELECT CAST(timezone('UTC', event_time) AS DATE) AS day, event_id, {_TOK} AS t FROM line_stream), "
    "a AS (SELECT day, word, count(DISTINCT event_id) AS n FROM (SELECT day, event_id, unnest(t) AS word FROM r) GROUP BY 1, 2), "
    "b AS (SELECT day, count(DISTINCT event_id) AS m FROM r GROUP BY 1), "
    "c AS (SELECT a.day, word, n, m, CAST(coalesce((SELECT sum(x.n) FROM a x WHERE x.word = a.word AND x.day BETWEEN a.day - 7 AND a.day - 1), 0) AS BIGINT) AS p, "
    "CAST(coalesce((SELECT sum(y.m) FROM b y WHERE y.day BETWEEN a.day - 7 AND a.day - 1), 0) AS BIGINT) AS q FROM a JOIN b USING (day)) "
    f"SELECT * FROM (SELECT day, word, n AS n_messages, p AS n_before, {_TREND} AS score FROM c WHERE q > 0 AND n * q > p * m) "
    f"WHERE score >= {SIGNIFICANT}"
)


def trending_words(spark: SparkSession, tables: str) -> DataFrame:
    """Words that clearly more messages of a day use than in the week before: ``day, word, n_messages, n_before, score``.

    ``score`` is the log-likelihood ratio of the two shares, at least ``SIGNIFICANT``.  A message counts once
    per day and word, however often it is delivered or repeats the word.
    """
    rows = read_table(spark, tables, "line_stream").select(utc_day("event_time").alias("day"), "event_id", "line")
    words = rows.select("day", "event_id", F.explode(F.array_distinct(tokens("line"))).alias("word")).distinct()
    used = words.groupBy("day", "word").agg(F.count(F.lit(1)).alias("n"))
    sent = rows.select("day", "event_id").distinct().groupBy("day").agg(F.count(F.lit(1)).alias("m"))
    number = F.unix_date("day")
    week = Window.partitionBy("word").orderBy(number).rangeBetween(-7, -1)
    used = used.withColumn("p", F.coalesce(F.sum("n").over(week), F.lit(0)))
    # One row per day and offset: the messages of the seven days before each day.
    after = sent.select(F.explode(F.expr("transform(sequence(1, 7), i -> date_add(day, i))")).alias("day"), F.col("m").alias("q"))
    before = after.groupBy("day").agg(F.sum("q").alias("q"))
    joined = used.join(sent.join(before, on="day"), on="day").where("q > 0 AND n * q > p * m")
    scored = joined.select("day", "word", F.col("n").alias("n_messages"), F.col("p").alias("n_before"), F.expr(_TREND).alias("score"))
    return scored.where(F.col("score") >= SIGNIFICANT)
