"""The published join benchmark, rerun over the join tables.

The published runs joined inputs of 0.8, 1.6, 2.4, 3.2 and 4.0 GB with 1 to 12
partitions.  Here the inputs are copies of ``left_records`` and ``right_records``,
as many as reach the asked size, in the published 1 : 2 : 3 : 4 : 5 ratio.  A
copy number is a second join key, so copies never join each other and the
output grows with the copies.  Each configuration runs the partitioned join to
completion (no-op sink) and is timed; the bytes and rows reported are those of
that run, and the published seconds are listed beside it.

A task never sorts more than about ``TASK_BYTES`` of input.  Inputs too large for that are
first written in slices of their keys, and a configuration joins some slices or copies after
another, each time with its number of partitions; its seconds are those of all its joins.
"""

from __future__ import annotations

import math
import time
from collections.abc import Iterator

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

from countwise.operators.joins import inner_join_partitioned
from countwise.session import fresh_dir
from countwise.sources.tables import read_table

#: Input bytes that one join task gets; sorted rows take about three times as much memory.
TASK_BYTES = 256 << 20

# The published Spark runs: (input size in GB, partitions, seconds).
PUBLISHED_RUNS = [
    (0.8, 1, 78), (0.8, 2, 77), (0.8, 4, 70),
    (1.6, 4, 125), (1.6, 8, 112),
    (2.4, 4, 176), (2.4, 8, 162), (2.4, 12, 153),
    (3.2, 4, 226), (3.2, 8, 220), (3.2, 12, 195),
    (4.0, 4, 269), (4.0, 8, 260), (4.0, 12, 248),
]

RESULT_SCHEMA = StructType(
    [
        StructField("published_gb", DoubleType(), False),
        StructField("partitions", IntegerType(), False),
        StructField("copies", IntegerType(), False),
        StructField("input_bytes", LongType(), False),
        StructField("input_rows", LongType(), False),
        StructField("output_rows", LongType(), False),
        StructField("seconds", DoubleType(), False),
        StructField("published_seconds", DoubleType(), False),
    ]
)


def copies_of(df: DataFrame, copies: int) -> DataFrame:
    """``df`` repeated ``copies`` times, each copy tagged by ``_copy`` in 0..copies-1."""
    return df.withColumn("_copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))


def _size(df: DataFrame, payload: str) -> tuple[int, int]:
    """Rows of ``df`` and their bytes: eight per key, and the payload in UTF-8."""
    rows, text = df.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length(payload)), F.lit(0))).first()
    return rows, 8 * rows + text


def _sliced(df: DataFrame, slices: int, folder: str) -> DataFrame:
    """``df`` with its ``slice`` from 0, which equal keys share, written so that a slice can be read alone."""
    if slices == 1:
        return df.withColumn("slice", F.lit(0))
    df.withColumn("slice", F.pmod(F.xxhash64("k"), F.lit(slices)).cast("int")).write.partitionBy("slice").parquet(folder)
    return df.sparkSession.read.parquet(folder)


def _rounds(slices: int, copies: int, slice_bytes: float, partitions: int) -> Iterator[tuple[int, int, int]]:
    """What to join at a time so that no task gets too much: the first slice, the one after the last, and the copies."""
    fitting = max(1, int(partitions * TASK_BYTES // max(slice_bytes, 1)))
    some_copies = min(copies, fitting)
    some_slices = fitting // some_copies
    for first in range(0, slices, some_slices):
        for done in range(0, copies, some_copies):
            yield first, min(first + some_slices, slices), min(some_copies, copies - done)


def timed_join_workload(spark: SparkSession, tables: str, unit_bytes: int | None = None) -> DataFrame:
    """One row per published configuration: its partitions, the bytes and rows really joined, and seconds.

    ``unit_bytes`` is the input size that stands for the published 0.8 GB: pass 800_000_000 to run at
    the published sizes.  By default it is the size of the tables themselves.
    """
    left = read_table(spark, tables, "left_records").select("k", "lv")
    right = read_table(spark, tables, "right_records").select("k", "rv")
    rows, size = (a + b for a, b in zip(_size(left, "lv"), _size(right, "rv")))
    slices = max(1, math.ceil(size / TASK_BYTES))
    folder = fresh_dir(spark, "join-slices") if slices > 1 else ""
    left, right = _sliced(left, slices, f"{folder}/left"), _sliced(right, slices, f"{folder}/right")
    results = []
    for gb, partitions, published in PUBLISHED_RUNS:
        step = round(gb / 0.8)
        copies = step if unit_bytes is None else max(1, round(step * unit_bytes / max(size, 1)))
        seconds, output_rows = 0.0, 0
        for first, end, some in _rounds(slices, copies, size / slices, partitions):
            sides = [copies_of(side.where(F.col("slice").between(first, end - 1)).drop("slice"), some) for side in (left, right)]
            joined = inner_join_partitioned(*sides, ["k", "_copy"], partitions)
            pairs = Observation()
            start = time.perf_counter()
            joined.observe(pairs, F.count(F.lit(1)).alias("n")).write.format("noop").mode("append").save()
            seconds += time.perf_counter() - start
            output_rows += pairs.get["n"]
        results.append(
            (gb, partitions, copies, size * copies, rows * copies, output_rows, round(seconds, 3), float(published))
        )
    return spark.createDataFrame(results, RESULT_SCHEMA)
