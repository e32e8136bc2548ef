"""Formatting conversations as training text with a loss mask.

Every turn becomes ``<|im_start|>role``, a line end, its text, ``<|im_end|>`` and a line end.
Control strings inside a text could be taken for the template's own, so every ``<|`` in it gets
a backslash in the middle (and one more if it has some already).  Reading takes one away again.

A batch of conversations is assembled by columns: the lengths of all segments give each one's
offset, and their bytes are copied into one buffer that becomes the Arrow result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countwise.llm.batches import BLOCK_BYTES, blocks, quoted

START, END = "<|im_start|>", "<|im_end|>"
_SPAN = "struct<start: bigint, length: bigint>"


def _escape(column: str) -> F.Column:
    return F.regexp_replace(F.coalesce(column, F.lit("")), r"<(\\*)\|", r"<$1\\|")


def unescape(text: str) -> str:
    """A turn's own text from its part of the formatted text."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _segments(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string array without NULLs, and the offsets of its values."""
    values = pa.concat_arrays([values.cast(pa.large_string())])  # starts at offset 0
    offsets = np.frombuffer(values.buffers()[1], dtype=np.int64, count=len(values) + 1)
    data = values.buffers()[2]
    return np.frombuffer(data, dtype=np.uint8) if data else np.empty(0, dtype=np.uint8), offsets


def assemble(roles: pa.Array, texts: pa.Array, turns: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Formatted conversations, and where each turn's text begins and how long it is, in bytes.

    ``turns[i]:turns[i + 1]`` are the turns of conversation ``i``.
    """
    fixed = [np.frombuffer(s.encode(), dtype=np.uint8) for s in (START, "\n", END + "\n")]
    (role_bytes, role_at), (text_bytes, text_at) = _segments(roles), _segments(texts)
    n = len(roles)
    # Segments of a turn: mark, role, line end, text, end mark.
    lengths = np.empty((n, 5), dtype=np.int64)
    lengths[:, 0], lengths[:, 2], lengths[:, 4] = (len(f) for f in fixed)
    lengths[:, 1], lengths[:, 3] = np.diff(role_at), np.diff(text_at)
    offsets = np.zeros(5 * n + 1, dtype=np.int64)
    np.cumsum(lengths.ravel(), out=offsets[1:])
    places = offsets[:-1].reshape(n, 5)
    buffer = np.empty(int(offsets[-1]), dtype=np.uint8)
    for column, segment in zip((0, 2, 4), fixed):
        buffer[places[:, column, None] + np.arange(len(segment))] = segment
    for column, data, at in ((1, role_bytes, role_at), (3, text_bytes, text_at)):
        shift = np.repeat(places[:, column] - at[:-1], lengths[:, column])
        buffer[np.arange(at[0], at[-1]) + shift] = data[at[0] : at[-1]]
    ends = offsets[::5][turns]
    result = pa.LargeStringArray.from_buffers(len(turns) - 1, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(buffer))
    return result, places[:, 3] - np.repeat(ends[:-1], np.diff(turns)), lengths[:, 3]


def format_conversations(
    df: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row per conversation: its id, ``formatted``, ``turns`` and ``loss``.

    Turns stand in the order of ``turn``, then role and text, so equal numbers have a fixed
    order; repeated rows stay.  ``turns`` and ``loss`` list where texts lie in ``formatted``,
    in UTF-8 bytes from 0: those of all turns, and those of the assistant, which are the only
    parts to learn from.  NULL roles and texts are empty, and NULL is a conversation like any
    other.  In roles, line ends and backslashes are written as ``\\n`` and ``\\\\``, and ``<|`` as
    ``<\\|``.

    All turns of a conversation meet in one task, as its text is one value.
    """
    plain_role = F.regexp_replace(F.coalesce(quoted(role), F.lit("")), r"\\", r"\\\\")
    plain_role = F.regexp_replace(plain_role, r"<\|", r"<\\|")
    rows = df.select(
        F.col(quoted(conversation)).alias("id"),
        F.struct(
            F.col(quoted(turn)).alias("turn"),
            F.regexp_replace(plain_role, "\n", r"\\n").alias("role"),
            _escape(quoted(text)).alias("text"),
            (F.col(quoted(role)) == "assistant").alias("learn"),
        ).alias("turn"),
    )
    grouped = rows.groupBy("id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    source = grouped.select("id", "turns.role", "turns.text", "turns.learn")
    schema = f"id {source.schema['id'].dataType.simpleString()}, formatted string, turns array<{_SPAN}>, loss array<{_SPAN}>"

    def spans(start: np.ndarray, length: np.ndarray, offsets: np.ndarray) -> pa.Array:
        values = pa.StructArray.from_arrays([pa.array(start), pa.array(length)], names=["start", "length"])
        return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), values)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(2)
            turns = lists.offsets.to_numpy() - lists.offsets[0].as_py()
            sizes = np.append(0, np.cumsum(pc.binary_length(lists.flatten()).to_numpy(zero_copy_only=False)))[turns]
            for start, end in blocks(np.diff(sizes), BLOCK_BYTES):
                part = batch.slice(start, end - start)
                own = turns[start : end + 1] - turns[start]
                roles, texts, learn = (part.column(i).flatten() for i in (1, 2, 3))
                formatted, at, length = assemble(roles, texts, own)
                chosen = pc.fill_null(learn, False).to_numpy(zero_copy_only=False)
                loss = spans(at[chosen], length[chosen], np.append(0, np.cumsum(chosen))[own])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), formatted.cast(pa.string()), spans(at, length, own), loss],
                    names=["id", "formatted", "turns", "loss"],
                )

    return source.mapInArrow(run, schema).withColumnRenamed("id", conversation)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts of a formatted conversation."""
    turns = []
    for part in formatted.split(START)[1:]:
        role, _, rest = part.partition("\n")
        role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], role)
        turns.append((role, unescape(rest.removesuffix(END + "\n"))))
    return turns
