"""Structured Streaming jobs over a stream of text messages.

The input is a streaming DataFrame with the columns of ``line_stream``:
``event_id, event_time, arrival_time, source, line``.  A row whose
``event_id`` is NULL is a heartbeat: it moves event time forward (so closed
windows are emitted) but is never counted.  Every job keeps its progress and
state in a checkpoint folder and resumes from it after a stop, and every sink
is exactly-once: Spark's file sink, or ``foreachBatch`` writers that are
idempotent per batch id.
"""

from countwise.streaming.purchases import start_click_purchases

__all__ = [
    "start_click_purchases",
]
