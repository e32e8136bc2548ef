"""Packing documents into training sequences without padding or crossing documents.

Each document's token ids end with an end mark.  Their number is split into powers of two: as
many full sequences as fit, then one piece for every bit of the remainder.  Every piece is a
sequence of its own, so no sequence needs padding and none holds tokens of two documents.
Sequences of one length form a bucket.  ``write_buckets`` keeps each bucket in a folder of its
own, from which batches of equal length are read.
"""

from __future__ import annotations

from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countwise.llm.batches import add_columns, quoted
from countwise.llm.token_counts import compiled


def encode_documents(
    df: DataFrame, tokenizer: str, text: str = "text", end_id: int = 1, keep: Sequence[str] | None = None
) -> DataFrame:
    """``df`` with ``ids``: the text's token ids and ``end_id``, as little-endian 32-bit numbers."""
    spec = df.sparkSession.sparkContext.broadcast(Path(tokenizer).read_text(encoding="utf-8"))
    end = end_id.to_bytes(4, "little")

    def compute(texts: list[str | None]) -> list[pa.Array]:
        return [pa.array([ids + end for ids in compiled(spec.value).encode(texts)], pa.binary())]

    return add_columns(df, text, compute, "ids binary", keep)


def pack_documents(
    df: DataFrame,
    tokenizer: str,
    text: str = "text",
    longest: int = 2048,
    end_id: int = 1,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """One row per piece: the kept columns and ``start, length, ids, doc_tokens, sequence_id, offset``.

    ``longest`` is the longest sequence and must be a power of two.  ``ids`` holds the piece's
    token ids as little-endian 32-bit numbers; ``length`` names its bucket.  A piece fills its
    sequence, so ``offset`` is always 0.  NULL and empty texts give one piece with the end mark
    alone.  Repeated rows are packed as often as they occur.  A kept column with the name of a
    result is replaced.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    results = {"start", "length", "ids", "doc_tokens", "sequence_id", "offset"}
    kept = [c for c in (df.columns if keep is None else keep) if c.lower() not in results]
    encoded = encode_documents(df, tokenizer, text, end_id, kept)
    bits = longest.bit_length() - 1
    full = f"""if(doc_tokens >= {longest},
                  transform(sequence(0L, doc_tokens div {longest} - 1), k -> struct(k * {longest}L AS start, {longest}L AS length)),
                  array())"""
    rest = f"""transform(
                  filter(sequence({bits}, 0, -1), b -> b < {bits} AND shiftright(doc_tokens, b) % 2 = 1),
                  b -> struct(doc_tokens - doc_tokens % shiftleft(2L, b) AS start, shiftleft(1L, b) AS length))"""
    pieces = F.expr(f"""transform(concat({full}, {rest}), p -> struct(
        p.start AS start, p.length AS length, substring(ids, int(4 * p.start + 1), int(4 * p.length)) AS ids))""")
    return (
        encoded.withColumn("doc_tokens", (F.octet_length("ids") / 4).cast("long"))
        .select(*[F.col(quoted(c)) for c in kept], "doc_tokens", F.explode(pieces).alias("_piece"))
        .select(
            *[F.col(quoted(c)) for c in kept],
            "_piece.start",
            "_piece.length",
            "_piece.ids",
            "doc_tokens",
            F.monotonically_increasing_id().alias("sequence_id"),
            F.lit(0).cast("long").alias("offset"),
        )
    )


def write_buckets(pieces: DataFrame, folder: str) -> None:
    """Write packed pieces as Parquet to a new ``folder``, with one sub-folder for every length.

    Reading the folder ``length=512``, for example, gives sequences of 512 tokens alone.  No rows
    are shuffled: each task adds its own file to every bucket it has pieces for.
    """
    pieces.write.partitionBy("length").parquet(folder)
