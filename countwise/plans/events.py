"""Jobs over ``events (event_id, ts, user_id, event_type, value)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from countwise.operators.running import running_max
from countwise.sources.tables import read_table

# The same results in SQL over one view per table, for checking with another engine (DuckDB).
LATEST_ERROR_SQL = (
    "SELECT event_id, user_id, event_type, last.event_id AS error_id, (epoch_us(ts) - epoch_us(last.ts)) / 1e6 AS seconds_since_error "
    "FROM (SELECT event_id, user_id, event_type, ts, CASE WHEN user_id IS NOT NULL AND ts IS NOT NULL THEN "
    "max(CASE WHEN event_type = 'error' AND ts IS NOT NULL THEN {'ts': ts, 'event_id': event_id} END) OVER (PARTITION BY user_id ORDER BY ts "
    "RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) END AS last FROM events)"
)


def latest_error_before(events: DataFrame) -> DataFrame:
    """Beside each event the latest error that the same user met before it.

    ``event_id, user_id, event_type, error_id, seconds_since_error``; the last two are NULL
    without such an error, and for events without a user or time.  Of several errors at the
    same time the one with the largest id is named.  Every row stays, repeated ones too.
    """
    is_error = F.when(
        F.col("event_type") == "error", F.struct(F.unix_micros("ts").alias("at"), F.col("event_id").alias("id"))
    )
    known = events.where("user_id IS NOT NULL AND ts IS NOT NULL")
    # Events of nobody would all meet at one key, so they never enter the search.
    others = events.where("user_id IS NULL OR ts IS NULL").withColumn("_error", F.lit(None).cast("struct<at: bigint, id: bigint>"))
    found = running_max(known, "user_id", "ts", is_error, "_error").unionByName(others)
    return found.select(
        "event_id", "user_id", "event_type", F.col("_error.id").alias("error_id"),
        ((F.unix_micros("ts") - F.col("_error.at")) / F.lit(1_000_000.0)).alias("seconds_since_error"),
    )


def read_events(spark: SparkSession, tables: str) -> DataFrame:
    """The table ``events``; times stored without a zone are taken as UTC, whatever the session's zone."""
    events = read_table(spark, tables, "events")
    if isinstance(events.schema["ts"].dataType, TimestampNTZType):
        events = events.withColumn("ts", F.to_timestamp(F.concat(F.col("ts").cast("string"), F.lit("Z"))))
    return events


def event_as_of_join(spark: SparkSession, tables: str) -> DataFrame:
    """What users do after errors: each event of ``events`` with the user's latest earlier error."""
    return latest_error_before(read_events(spark, tables).select("event_id", "user_id", "event_type", "ts"))
