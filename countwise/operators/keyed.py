"""Keyed sums, merging of count tables, and ordering by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from countwise.session import shared_dir


def sum_by_key(df: DataFrame, keys: Sequence[str] | str, value: str, out: str = "total") -> DataFrame:
    """``[*keys], out``: the BIGINT sum of ``value`` per key group.

    This adds the values, it does not count rows, which is what lets the same
    function merge partial sums.  SQL rules for NULL: NULL keys form one group,
    NULL values are ignored, and a group with no non-NULL value sums to NULL.
    Partial sums may leave the 64-bit range as long as the total fits, so they are decimals.
    Spark aggregates partially before the shuffle, so a hot key is collapsed in
    every task before it reaches its reducer.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy(*keys).agg(F.sum(F.col(value).cast("decimal(28,0)")).cast("long").alias(out))


def merge_counts(*tables: DataFrame, key: str = "word", value: str = "cnt") -> DataFrame:
    """One ``key, value`` total per key over count tables computed separately.

    The union keeps duplicate rows (``unionByName``, not a set union), so a key
    with identical partial counts in two tables counts twice.  The result equals
    one count over the union of the inputs the tables were counted from.
    """
    if not tables:
        raise ValueError("merge_counts needs at least one table")
    union = tables[0].select(key, value)
    for t in tables[1:]:
        union = union.unionByName(t.select(key, value))
    return sum_by_key(union, key, value, out=value)


def sort_by_key(df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Rows ordered by ``key`` ascending, strings in UTF-8 byte order.

    Spark range-partitions on the key and sorts each range, so partitions taken
    in order are globally ordered and no single task sorts everything.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return df.orderBy(*[F.col(k).asc() for k in keys])


def number_by_key(df: DataFrame, key: str, out: str = "pos") -> DataFrame:
    """Add ``out``, the 1-based BIGINT position of each row in ascending ``key`` order.

    A window without a partition would pull every row into one task.  Instead
    the rows are range-partitioned and sorted, tagged with their partition and
    an id that is consecutive inside the partition, and written once as a
    checkpoint so the numbering is fixed.  A second, tiny aggregate gives each
    partition's row count; their running sum (one row per partition, broadcast)
    is each partition's offset.  Requires the session's checkpoint folder.
    """
    shared_dir(df.sparkSession)  # the checkpoint goes to the session's shared folder
    ordered = (
        df.repartitionByRange(F.col(key).asc())
        .sortWithinPartitions(F.col(key).asc())
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
    )
    first_id = F.shiftleft(F.col("_part").cast("long"), 33)
    return (
        ordered.join(F.broadcast(offsets), on="_part", how="inner")
        .withColumn(out, (F.coalesce(F.col("_before"), F.lit(0)) + (F.col("_row") - first_id) + 1).cast("long"))
        .drop("_part", "_row", "_before")
    )
