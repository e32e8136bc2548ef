"""Tables that take their rows batch by batch, each batch in a partition of its own.

A batch that is written again, after a failure or a restart, replaces its own partition and
leaves all others alone, so no batch ever counts twice.  Totals per key are folded when the table is read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_batch(rows: DataFrame, folder: str, batch: str) -> None:
    """Write ``rows`` as the batch named ``batch`` of the Parquet table ``folder``."""
    named = rows.withColumn("batch", F.lit(batch))
    named.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(folder)


def read_batches(spark: SparkSession, folder: str, schema: str, without: str | None = None) -> DataFrame:
    """The rows of all batches, or of all but one; ``schema`` is a DDL string without the batch."""
    rows = spark.read.schema(f"{schema}, batch string").parquet(folder)
    return (rows if without is None else rows.where(F.col("batch") != without)).drop("batch")


def fold_sums(rows: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """One row per key (NULL is a key) with the sum of each value over all batches."""
    # Partial sums may leave the 64-bit range as long as the total fits.
    return rows.groupBy(*keys).agg(*[F.sum(F.col(v).cast("decimal(28,0)")).cast("long").alias(v) for v in values])


def fold_running_totals(rows: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """One row per key with its latest total, for batches that hold totals so far; such totals only grow."""
    return rows.groupBy(*keys).agg(*[F.max(v).alias(v) for v in values])
