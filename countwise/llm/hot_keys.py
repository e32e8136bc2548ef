"""Joining rows to a table with one row per key, where a few keys may hold most of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is hot if it holds more than one row in this many, so at most this many keys are hot.
HOT_SHARE = 1000


def look_up(rows: DataFrame, table: DataFrame, on: Sequence[str], count: str) -> DataFrame:
    """``rows`` joined to ``table`` on the columns ``on``; rows without a match are left out.

    ``table`` has one row per key, and in ``count`` how many of ``rows`` have that key.  Hot keys,
    of which there are at most ``HOT_SHARE``, are broadcast, so their rows stay where they are.
    All other rows are shuffled by key.  Both tables are read twice and should be written ones.
    """
    total = table.agg(F.sum(count)).first()[0] or 0
    is_hot = F.col(count) * HOT_SHARE > total
    hot = F.broadcast(table.where(is_hot).drop(count))
    others = rows.join(hot.select(*on), list(on), "left_anti")
    return rows.join(hot, list(on)).unionByName(others.join(table.where(~is_hot).drop(count), list(on)))
