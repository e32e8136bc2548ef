"""Top-k reports, globally and per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, value: str = "cnt", tie: str = "word", out: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``value`` descending, ties by ``tie`` ascending, numbered 1..k in ``out``.

    ``orderBy(...).limit(k)`` plans as a take-ordered: every task keeps its own
    best ``k`` and only those reach the final merge, so no task sees more than
    ``k`` rows per input partition.  Ranks are then assigned over at most ``k`` rows.
    """
    best = df.orderBy(F.col(value).desc(), F.col(tie).asc()).limit(k)
    w = Window.orderBy(F.col(value).desc(), F.col(tie).asc())
    return best.withColumn(out, F.row_number().over(w).cast("long"))


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str] | str,
    k: int,
    value: str = "cnt",
    tie: str = "word",
    out: str = "rank",
) -> DataFrame:
    """Per group, the first ``k`` rows by ``value`` descending, ties by ``tie`` ascending.

    ``row_number() <= k`` over a partitioned window lets Spark insert a partial
    window group limit before the shuffle, so a group with many rows sends at
    most ``k`` rows per task.
    """
    groups = [group] if isinstance(group, str) else list(group)
    w = Window.partitionBy(*groups).orderBy(F.col(value).desc(), F.col(tie).asc())
    return df.withColumn(out, F.row_number().over(w).cast("long")).where(F.col(out) <= k)
