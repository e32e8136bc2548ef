"""Running maxima over time, for keys that may hold any share of the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY = 86_400_000_000


def running_max(
    rows: DataFrame, key: str, at: str, value: Column, out: str, inclusive: bool = False, span: int = DAY
) -> DataFrame:
    """``rows`` with ``out``: the largest ``value`` among the key's rows before each row, or NULL.

    "Before" means an earlier timestamp ``at``; with ``inclusive``, rows at the same time
    count too, the row itself among them.  NULL is a key like any other; NULL values and rows
    without a time are passed over.

    A key's rows are cut into spans of time (microseconds), so a key with very many rows is worked on by many
    tasks: each span's maximum is carried into the later spans, one row per key and span.
    """
    # A structure equals another if their fields do, NULLs included, so NULL keys find each other.
    own = F.struct(F.col(key).alias("key"), F.floor(F.unix_micros(F.col(at)) / F.lit(span)).alias("span"))
    timed = rows.withColumn("_own", own).withColumn("_value", value)
    tops = timed.where(F.col(at).isNotNull()).groupBy("_own").agg(F.max("_value").alias("_top"))
    earlier = Window.partitionBy("_own.key").orderBy("_own.span").rowsBetween(Window.unboundedPreceding, -1)
    carried = tops.select("_own", F.max("_top").over(earlier).alias("_carried"))
    inside = Window.partitionBy("_own").orderBy(F.unix_micros(F.col(at)))
    inside = inside.rangeBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    # Values only grow within the frame, so the later of the two maxima is the larger one.
    largest = F.greatest(F.max("_value").over(inside), F.col("_carried"))
    found = F.when(F.col(at).isNotNull(), largest)
    return timed.join(carried, on="_own", how="left").withColumn(out, found).select(*rows.columns, out)
