"""Count files: UTF-8 lines ``key<TAB>value<LF>``, no header, quoting or escaping.

Spark's text writer is used, not the CSV writer, which would quote ``"q"`` and
trim a leading vertical tab.  The output folder must not exist; a successful job
leaves a ``_SUCCESS`` marker.  A NULL field, or a key holding a tab, CR or LF,
fails the job (``concat_ws`` would silently drop a NULL).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countwise.session import shared_dir


def kv_lines(df: DataFrame, key: str, value: str) -> DataFrame:
    """One ``line`` per row: ``key``, a tab, then ``value`` as a decimal string; invalid rows raise."""
    k = F.col(key)
    v = F.col(value)
    line: Column = (
        F.when(k.isNull() | v.isNull(), F.raise_error(F.lit(f"count file: NULL {key} or {value}")))
        .when(k.rlike(r"[\t\r\n]"), F.raise_error(F.concat(F.lit(f"count file: {key} holds a tab, CR or LF: "), k)))
        .otherwise(F.concat(k, F.lit("\t"), v.cast("string")))
    )
    return df.select(line.alias("line"))


def kv_text_sink(df: DataFrame, path: str, key: str = "word", value: str = "cnt", single_file: bool = False) -> None:
    """Write ``df`` as count lines to the new folder ``path``, in the row order of ``df``.

    With ``single_file=True`` one task sorts the rows by ``key`` and writes one part
    file, whose bytes equal the concatenation of a sorted multi-file output.
    """
    if single_file:
        df = df.repartition(1).sortWithinPartitions(key)
    kv_lines(df, key, value).write.mode("errorifexists").text(path)


def read_written_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of uncompressed LF files at ``path`` exactly as written: one column ``line``.

    Spark's line reader takes U+FEFF at the start of a file for a byte-order mark and drops it, though
    there it begins the first word.  Such a file yields three bytes less than its size; its first line gets them back.
    """
    raw = spark.read.text(path).select(
        F.col("value").alias("line"), "_metadata.file_path", "_metadata.file_size", "_metadata.file_block_start"
    )
    sizes = raw.groupBy("file_path", "file_size").agg(F.sum(F.octet_length("line") + 1).alias("seen"))
    cut = [r.file_path for r in sizes.where("file_size = seen + 3").select("file_path").collect()]
    if not cut:
        return raw.select("line")
    shared_dir(spark)  # the checkpoint, which fixes the row numbers, goes to the session's shared folder
    marked = raw.where(F.col("file_path").isin(cut)).withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    first = marked.where("file_block_start = 0").groupBy("file_path").agg(F.min("_row").alias("_row"))
    mended = marked.join(first.select("_row", F.lit("\ufeff").alias("_mark")), on="_row", how="left")
    whole = raw.where(~F.col("file_path").isin(cut)).select("line")
    return whole.unionByName(mended.select(F.concat(F.coalesce("_mark", F.lit("")), "line").alias("line")))


def read_kv_text(spark: SparkSession, path: str, key: str = "word", value: str = "cnt") -> DataFrame:
    """Read count files back: each file line is split on its first tab into ``key, value`` (BIGINT)."""
    return read_written_lines(spark, path).where(F.instr("line", "\t") > 0).select(
        F.expr("substring(line, 1, instr(line, '\t') - 1)").alias(key),
        F.expr("substring(line, instr(line, '\t') + 1)").cast("long").alias(value),
    )
