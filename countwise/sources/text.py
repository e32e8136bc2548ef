"""Text files as one row per line, by the rules of Hadoop's line reader.

Spark's ``text`` source already follows those rules, so the scan is a thin,
declarative plan over it:

* the path may be a file, a directory, a glob or a list of them; a missing path
  is an error and an empty directory gives no rows;
* LF, CR and CRLF all end a line and the last line needs no terminator (no
  ``lineSep`` is set on purpose);
* names starting with ``_`` or ``.`` are skipped, ``.gz`` files are decompressed;
* a UTF-8 byte-order mark is dropped at the very start of a file only.

The reader hands over raw bytes; ``make_valid_utf8`` turns each invalid byte
sequence into U+FFFD, the way a UTF-8 decoder does.  Plain files are split into
several tasks by ``spark.sql.files.maxPartitionBytes``; gzip files are read by
one task each.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def text_scan(
    spark: SparkSession,
    path: str | Sequence[str],
    recursive: bool = False,
    with_path: bool = False,
) -> DataFrame:
    """Lines of the text files at ``path``: ``[path,] line``.

    ``recursive=True`` descends into sub-directories (without it, Spark skips a
    plain sub-directory that sits beside files).  ``with_path=True`` adds the
    full URI of each line's file from the scan's file metadata (URI-encoded,
    so a space in a name reads ``%20``).  Only the line
    is selected, so ``k=v`` directory names never turn into extra columns.
    """
    paths = [path] if isinstance(path, str) else list(path)
    reader = spark.read
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    raw = reader.text(paths)
    # Spark's listing still takes _metadata, _common_metadata and "_k=v" names,
    # which the line reader skips; the file-name filter prunes them before reading.
    name = F.col("_metadata.file_name")
    raw = raw.where(~(name.startswith("_") | name.startswith(".")))
    line = F.make_valid_utf8(F.col("value")).alias("line")
    if with_path:
        return raw.select(F.col("_metadata.file_path").alias("path"), line)
    return raw.select(line)
