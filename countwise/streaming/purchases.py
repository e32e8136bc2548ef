"""Clicks and purchases, joined while both stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

# The same pairs in SQL over ``events``, for checking with another engine (DuckDB).
CLICK_PURCHASES_SQL = (
    "SELECT c.user_id, c.event_id AS click_id, p.event_id AS purchase_id, (epoch_us(p.ts) - epoch_us(c.ts)) / 1e6 AS delay_seconds, "
    "p.value FROM events c JOIN events p ON c.user_id = p.user_id AND p.ts > c.ts AND p.ts <= c.ts + INTERVAL 24 HOUR "
    "WHERE c.event_type = 'click' AND p.event_type = 'purchase'"
)


def start_click_purchases(
    events: DataFrame, output: str, checkpoint: str, within: str = "24 hours", lateness: str = "1 hour", name: str | None = None
) -> StreamingQuery:
    """Append every purchase with each of the user's clicks of the time ``within`` before it to the Parquet table ``output``.

    ``events`` streams ``event_id, ts, user_id, event_type, value``.  The output has ``user_id, click_id,
    purchase_id, delay_seconds, value``, one row per pair, as soon as both are there.  State holds only
    rows that can still pair: events may come up to ``lateness`` behind the newest one, and later ones are dropped.
    Events without a user, time or type pair with nothing.
    """

    def side(kind: str, prefix: str, *more: str) -> DataFrame:
        rows = events.withWatermark("ts", lateness).where((F.col("event_type") == kind) & F.col("user_id").isNotNull())
        return rows.select(*[F.col(c).alias(f"{prefix}_{c}") for c in ("user_id", "event_id", "ts", *more)])

    clicks, purchases = side("click", "click"), side("purchase", "bought", "value")
    soon = F.expr(f"click_user_id = bought_user_id AND bought_ts > click_ts AND bought_ts <= click_ts + INTERVAL {within}")
    pairs = clicks.join(purchases, soon).select(
        F.col("click_user_id").alias("user_id"),
        F.col("click_event_id").alias("click_id"),
        F.col("bought_event_id").alias("purchase_id"),
        ((F.unix_micros("bought_ts") - F.unix_micros("click_ts")) / F.lit(1_000_000.0)).alias("delay_seconds"),
        F.col("bought_value").alias("value"),
    )
    writer = pairs.writeStream.outputMode("append").format("parquet").option("path", output)
    writer = writer.option("checkpointLocation", checkpoint)
    return (writer.queryName(name) if name else writer).start()
