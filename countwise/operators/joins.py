"""Inner equi-joins and their size, without producing pairs where only the size is needed.

Semantics are SQL bag semantics: a key with m left rows and n right rows gives
m x n rows; NULL keys and keys missing on one side give nothing; the key column
appears once.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _check_names(left: DataFrame, right: DataFrame, on: Sequence[str]) -> None:
    clash = (set(left.columns) & set(right.columns)) - set(on)
    if clash:
        raise ValueError(f"columns on both sides besides the join key: {sorted(clash)}")


def inner_join(left: DataFrame, right: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Inner equi-join on the columns ``on``, which appear once in the result.

    Spark picks the strategy: a broadcast hash join only when adaptive execution
    measures one side under the broadcast threshold, a sort-merge join
    otherwise, with skewed partitions (a key holding a tenth of one side) split
    at run time by adaptive skew-join handling.
    """
    keys = [on] if isinstance(on, str) else list(on)
    _check_names(left, right, keys)
    return left.join(right, on=keys, how="inner")


#: Name of a column added while joining: the hash of a row's key.
_KEY = "_key_hash"


def _heavy_keys(left: DataFrame, right: DataFrame, n: int) -> tuple[list[int], list[int]]:
    """Hashes of the keys that hold over 1/(2n) of a side's rows: those heavier on the left, and those on the right.

    One pass finds at most a few keys per task that could be this frequent, and misses none.
    Only those are then counted, so no side's keys are ever shuffled.
    """
    support = max(1 / (2 * n), 1e-4)
    sides = [side.select(_KEY).dropna() for side in (left, right)]
    likely = sides[0].freqItems([_KEY], support).unionByName(sides[1].freqItems([_KEY], support)).collect()
    likely = sorted({key for row in likely for key in row[0]})
    if not likely:
        return [], []
    tagged = sides[0].select(_KEY, F.lit(1).alias("l"), F.lit(0).alias("r")).unionByName(
        sides[1].select(_KEY, F.lit(0).alias("l"), F.lit(1).alias("r"))
    )
    # All other keys fall into one group, which completes the totals.
    group = F.when(F.col(_KEY).isin(likely), F.col(_KEY)).alias("key")
    rows = tagged.groupBy(group).agg(F.sum("l").alias("l"), F.sum("r").alias("r")).collect()
    left_total, right_total = sum(r.l for r in rows), sum(r.r for r in rows)
    heavy = [r for r in rows if r.key is not None and (r.l * 2 * n > left_total or r.r * 2 * n > right_total)]
    return [r.key for r in heavy if r.l > r.r], [r.key for r in heavy if r.l <= r.r]


def inner_join_partitioned(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], n: int, salt_heavy_keys: bool = True
) -> DataFrame:
    """The same inner join, run by exactly ``n`` join tasks.

    Repartitioning the inputs is not enough: when ``n`` is below
    ``spark.sql.shuffle.partitions`` the planner re-shuffles both sides of a
    sort-merge join to the session value.  So the join is planned in a child
    session (same SparkContext, own SQL settings) with ``n`` shuffle partitions,
    no broadcast, and adaptive coalescing and skew splitting off, so the join
    stage has exactly ``n`` tasks.  The inputs reach the child through global
    temporary views.  The caller's session settings are left unchanged; the
    returned DataFrame belongs to the child session.

    With skew splitting off, a key holding a large share of one side would land
    in one task.  With ``salt_heavy_keys``, keys holding
    more than 1/(2n) of either side are salted: on the side where the key is
    heavier its rows get a salt in [0, n), equal rows different ones, on the other side its rows
    are repeated once per salt, and the join matches on (key, salt).  Every pair
    still meets exactly once; the key's work spreads over the n tasks.  Without such keys
    the inputs are joined as they are.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    keys = [on] if isinstance(on, str) else list(on)
    _check_names(left, right, keys)
    child = left.sparkSession.newSession()
    for name, value in (
        ("spark.sql.shuffle.partitions", str(n)),
        ("spark.sql.autoBroadcastJoinThreshold", "-1"),
        ("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1"),
        ("spark.sql.adaptive.coalescePartitions.enabled", "false"),
        ("spark.sql.adaptive.skewJoin.enabled", "false"),
    ):
        child.conf.set(name, value)
    tag = uuid.uuid4().hex
    left_view, right_view = f"countwise_left_{tag}", f"countwise_right_{tag}"
    left.createGlobalTempView(left_view)
    right.createGlobalTempView(right_view)
    db = child.conf.get("spark.sql.globalTempDatabase", "global_temp")
    l2 = child.table(f"{db}.{left_view}")
    r2 = child.table(f"{db}.{right_view}")
    # Keys of different types that compare as equal must have equal hashes too.
    common = left.select(*keys).unionByName(right.select(*keys)).schema
    own_hash = F.when(
        reduce(and_, [F.col(k).isNotNull() for k in keys]), F.xxhash64(*[F.col(k).cast(common[k].dataType) for k in keys])
    )
    hashed = [side.withColumn(_KEY, own_hash) for side in (left, right)]
    on_left, on_right = _heavy_keys(*hashed, n) if salt_heavy_keys and n > 1 else ([], [])
    if on_left or on_right:
        salted_left = _salted(l2.withColumn(_KEY, own_hash), on_left, on_right, n)
        salted_right = _salted(r2.withColumn(_KEY, own_hash), on_right, on_left, n)
        joined = salted_left.hint("merge").join(salted_right, on=[*keys, "_salt"], how="inner").drop("_salt")
    else:
        joined = l2.hint("merge").join(r2, on=keys, how="inner")
    joined.columns  # resolve the plan before the views go away
    child.catalog.dropGlobalTempView(left_view)
    child.catalog.dropGlobalTempView(right_view)
    return joined


def _salted(rows: DataFrame, spread: list[int], repeated: list[int], n: int) -> DataFrame:
    """``rows`` with ``_salt``: 0 to n - 1 by turns for the keys ``spread``, each of them for ``repeated``, else 0."""
    columns = [c for c in rows.columns if c != _KEY]
    every = F.when(F.col(_KEY).isin(repeated), F.sequence(F.lit(0), F.lit(n - 1))).otherwise(F.array(F.lit(0)))
    others = rows.where(~F.col(_KEY).isin(spread)).select(*columns, F.explode(every).alias("_salt"))
    if not spread:
        return others
    # A retried task must give its rows the same salts again, so equal rows are counted, not numbered as they come.
    counted = rows.where(F.col(_KEY).isin(spread)).groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
    turn = F.explode(F.sequence(F.lit(1).cast("long"), F.col("_n")))
    dealt = counted.select(*columns, turn.alias("_turn"))
    salt = F.pmod(F.xxhash64(*columns) % n + F.col("_turn"), F.lit(n)).cast("int")
    return others.unionByName(dealt.select(*columns, salt.alias("_salt")))


def _key_counts(df: DataFrame, keys: Sequence[str], out: str) -> DataFrame:
    nonnull = F.lit(True)
    for k in keys:
        nonnull = nonnull & F.col(k).isNotNull()
    return df.where(nonnull).groupBy(*keys).agg(F.count(F.lit(1)).alias(out))


def join_key_multiplicity(left: DataFrame, right: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Per key present on both sides: ``[*on], n_left, n_right, n_pairs`` (all BIGINT).

    Each side is aggregated to one row per key before the join (partial
    aggregation absorbs hot keys), so the join meets one row per key per side and
    never materialises the m x n pairs.
    """
    keys = [on] if isinstance(on, str) else list(on)
    lc = _key_counts(left, keys, "n_left")
    rc = _key_counts(right, keys, "n_right")
    return lc.join(rc, on=keys, how="inner").withColumn(
        "n_pairs", (F.col("n_left") * F.col("n_right")).cast("long")
    )


def join_cardinality(left: DataFrame, right: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """One row: ``n_keys`` (distinct non-NULL keys on both sides) and ``n_pairs`` (rows of the inner join)."""
    per_key = join_key_multiplicity(left, right, on)
    return per_key.agg(
        F.count(F.lit(1)).cast("long").alias("n_keys"),
        F.coalesce(F.sum("n_pairs"), F.lit(0)).cast("long").alias("n_pairs"),
    )
