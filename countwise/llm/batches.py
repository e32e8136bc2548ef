"""Adding columns computed in Python to a table, in blocks of bounded size.

Spark hands a task its rows as Arrow batches.  A batch may hold thousands of long texts, so
it is cut into blocks of about a megabyte before any work that needs several times the text's
size.  All other columns pass through untouched, without leaving Arrow.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BLOCK_BYTES = 1 << 20


def quoted(name: str) -> str:
    """A column name as Spark reads it literally, dots and all."""
    return "`" + name.replace("`", "``") + "`"


def blocks(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Row ranges whose sizes sum to at most ``limit``; a larger row stands alone."""
    start, total = 0, 0
    for row, size in enumerate(sizes.tolist()):
        if row > start and total + size > limit:
            yield start, row
            start, total = row, 0
        total += size
    if start < len(sizes):
        yield start, len(sizes)


def add_columns(
    df: DataFrame,
    text: str,
    compute: Callable[[list[str | None]], Sequence[pa.Array]],
    added: str,
    keep: Sequence[str] | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """``df`` with the columns ``added`` (a DDL string) that ``compute`` derives from ``text``.

    ``compute`` gets the texts of one block and returns one Arrow array per added column.
    ``keep`` names the columns to pass through (default: all).  A kept column that has the
    name of an added one, in any case, is replaced by it.
    """
    new = StructType.fromDDL(added)
    taken = {f.name.lower() for f in new.fields}
    kept = [c for c in (df.columns if keep is None else keep) if c.lower() not in taken]
    # Plain names on the way through Python, where a dot in a name would not be found again.
    passed = [F.col(quoted(c)).alias(f"_{i}") for i, c in enumerate(kept)]
    source = df.select(*passed, F.col(quoted(text)).cast("string").alias("_text"))
    schema = StructType(source.schema.fields[:-1] + new.fields)
    names = schema.fieldNames()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(len(kept))
            sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
            for start, end in blocks(sizes, block_bytes):
                part = batch.slice(start, end - start)
                arrays = compute(texts.slice(start, end - start).to_pylist())
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *arrays], names=names)

    return source.mapInArrow(run, schema).toDF(*kept, *new.fieldNames())


def keep_rows(df: DataFrame, text: str, judge: Callable[[DataFrame], DataFrame], condition: str) -> DataFrame:
    """The rows of ``df`` whose judged text meets ``condition``, with exactly the columns of ``df``.

    ``judge`` gets the columns ``row`` (the whole row) and ``text`` and returns ``row`` with its
    results, so no column of ``df`` can clash with them.
    """
    row = F.struct(*[F.col(quoted(c)) for c in df.columns]).alias("row")
    judged = judge(df.select(row, F.col(quoted(text)).alias("text"))).where(condition)
    return judged.select(*[F.col("row")[c].alias(c) for c in df.columns])
