"""Writers: tab-separated count files, and tables written batch by batch."""

from countwise.sinks.batches import fold_running_totals, fold_sums, read_batches, write_batch
from countwise.sinks.kv_text import kv_lines, kv_text_sink, read_kv_text, read_written_lines

__all__ = [
    "fold_running_totals",
    "fold_sums",
    "kv_lines",
    "kv_text_sink",
    "read_batches",
    "read_kv_text",
    "read_written_lines",
    "write_batch",
]
