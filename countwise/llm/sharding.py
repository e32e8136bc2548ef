"""Assigning rows to shards on a consistent-hash ring with bounded loads.

Every shard owns many points (virtual nodes) on a ring, and a row belongs to the first point
clockwise from its key's hash.  A shard takes no more than its share of the rows.  Keys that
find their shard full continue clockwise to the next point whose shard has room.  Shares
differ by one row at most, so balance is exact, while only the surplus of the fuller shards
leaves its home.  When a shard is added, most rows therefore stay where they are.

The ring is cut into a fixed number of cells.  One aggregation counts the rows per cell, the
walk around the ring happens on those counts (their number does not grow with the data), and
each row then finds its shard from its rank inside its cell.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countwise.llm.batches import quoted

CELLS = 1 << 14
#: Parts of a cell that are numbered by different tasks, so that one repeated key is split.
PARTS = 8


def ring(spark: SparkSession, n_shards: int, virtual_nodes: int) -> DataFrame:
    """``cell, point, home``: each cell's next point clockwise and the shard that owns it.

    Cells after the last point belong to the first one, which they count a full turn later.
    """
    points = (
        spark.range(n_shards * virtual_nodes)
        .select(
            (F.col("id") % n_shards).cast("int").alias("shard"),
            F.expr(f"pmod(xxhash64('ring point', id % {n_shards}, id div {n_shards}), {CELLS})").alias("cell"),
        )
        .groupBy("cell")
        .agg(F.min(F.struct(F.xxhash64("cell", "shard"), "shard"))["shard"].alias("shard"))
        .withColumn("next", F.struct(F.col("cell").alias("point"), "shard"))
    )
    onward = Window.orderBy(F.desc("cell")).rowsBetween(Window.unboundedPreceding, 0)
    everywhere = Window.orderBy("cell").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (
        spark.range(CELLS)
        .select(F.col("id").alias("cell"))
        .join(points, "cell", "left")
        .withColumn("ahead", F.last("next", ignorenulls=True).over(onward))
        .withColumn("around", F.first("next", ignorenulls=True).over(everywhere))
        .select(
            "cell",
            F.coalesce("ahead.point", F.col("around.point") + CELLS).alias("point"),
            F.coalesce("ahead.shard", "around.shard").alias("home"),
        )
    )


def _share(shard: Column, n_shards: int) -> Column:
    """The rows that a shard is to hold of ``total``."""
    return F.expr(f"total div {n_shards}") + F.when(shard < F.col("total") % n_shards, 1).otherwise(0)


def _walk(arcs: DataFrame, n_shards: int) -> DataFrame:
    """One row, ``moves``: which shards take the surplus, in the order the walk meets it.

    The arcs between points are folded clockwise, twice around.  The fold carries the rows still without a
    shard and the room left in every shard; each move takes waiting rows ``lo`` to ``hi - 1``
    into a shard from slot ``slot`` on.  A shard whose points all fell on taken places comes last.
    """
    turn = F.sort_array(F.collect_list(F.struct("point", "home", "surplus")))
    room = F.sort_array(F.collect_set(F.struct("home", "size", "room")))
    none = F.lit(0).cast("long")
    every_shard = F.transform(
        F.sequence(F.lit(0), F.lit(n_shards - 1)),
        lambda s: F.struct(none.alias("point"), s.alias("home"), none.alias("surplus")),
    )
    state = arcs.agg(turn.alias("arcs"), room.alias("known"), F.max("total").alias("total")).select(
        F.concat("arcs", F.transform("arcs", lambda a: a.withField("surplus", none)), every_shard).alias("arcs"),
        F.transform(
            F.sequence(F.lit(0), F.lit(n_shards - 1)),
            lambda s: F.coalesce(
                F.get(F.filter("known", lambda k: k["home"] == s), F.lit(0)),
                F.struct(s.alias("home"), _share(s, n_shards).alias("size"), _share(s, n_shards).alias("room")),
            ),
        ).alias("known"),
    )
    return state.select(
        F.expr(f"""
        aggregate(
          arcs,
          named_struct(
            'room', known.room, 'size', known.size,
            'waiting', 0L, 'placed', 0L,
            'moves', cast(array() AS array<struct<shard: int, lo: bigint, hi: bigint, slot: bigint>>)),
          (walk, arc) -> named_struct(
            'room', transform(walk.room, (r, s) -> if(s = arc.home, r - least(r, walk.waiting + arc.surplus), r)),
            'size', walk.size,
            'waiting', walk.waiting + arc.surplus - least(walk.room[arc.home], walk.waiting + arc.surplus),
            'placed', walk.placed + least(walk.room[arc.home], walk.waiting + arc.surplus),
            'moves', if(
              least(walk.room[arc.home], walk.waiting + arc.surplus) > 0,
              concat(walk.moves, array(named_struct(
                'shard', arc.home,
                'lo', walk.placed,
                'hi', walk.placed + least(walk.room[arc.home], walk.waiting + arc.surplus),
                'slot', walk.size[arc.home] - walk.room[arc.home]))),
              walk.moves)),
          walk -> walk.moves)""").alias("moves")
    )


def assign_shards(df: DataFrame, key: str | Sequence[str], n_shards: int, virtual_nodes: int = 64) -> DataFrame:
    """``df`` with ``shard`` (0 to ``n_shards - 1``) and ``slot`` (gapless from 0 in each shard).

    Row counts of any two shards differ by at most one.  The result depends on the rows alone,
    not on their order or partitions; rows that are equal in every column are interchangeable.
    NULL is a key like any other, and an empty table gives an empty result.  Existing columns
    ``shard`` and ``slot`` are replaced.  ``df`` is read twice, once for counts, so pass only
    the columns that the assignment needs to carry.  All columns must be comparable.
    """
    if n_shards < 1 or virtual_nodes < 1:
        raise ValueError("n_shards and virtual_nodes must be at least 1")
    spark = df.sparkSession
    keys = [key] if isinstance(key, str) else list(key)
    names = [c for c in df.columns if c.lower() not in ("shard", "slot")]
    row = F.xxhash64(*[F.col(quoted(c)) for c in names])
    placed = df.select(
        F.struct(*[F.col(quoted(c)) for c in names]).alias("row"),
        F.pmod(F.xxhash64(*[F.col(quoted(c)) for c in keys]), F.lit(CELLS)).alias("cell"),
        F.pmod(row, F.lit(PARTS)).cast("int").alias("part"),
    )
    counts = placed.groupBy("cell", "part").agg(F.count(F.lit(1)).alias("n"))
    n_rows = Window.partitionBy()
    earlier = Window.partitionBy("home").orderBy("cell", "part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        ring(spark, n_shards, virtual_nodes)
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
        .join(counts, ["cell", "part"], "left")
        .withColumn("n", F.coalesce("n", F.lit(0).cast("long")))
        .withColumn("total", F.sum("n").over(n_rows))
        .withColumn("share", _share(F.col("home"), n_shards))
        .withColumn("slot", F.least("share", F.coalesce(F.sum("n").over(earlier), F.lit(0).cast("long"))))
        .withColumn("stay", F.least("n", F.col("share") - F.col("slot")))
        .withColumn("surplus", F.col("n") - F.col("stay"))
        .withColumn("room", F.col("share") - F.sum("stay").over(Window.partitionBy("home")))
        .withColumn(
            "waiting",
            F.coalesce(
                F.sum("surplus").over(Window.orderBy("cell", "part").rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0).cast("long"),
            ),
        )
    )
    arcs = parts.groupBy("point", "home", F.col("share").alias("size"), "room", "total").agg(F.sum("surplus").alias("surplus"))
    places = parts.where("n > 0").select("cell", "part", "home", "slot", "stay", "waiting")
    rank = F.row_number().over(Window.partitionBy("cell", "part").orderBy("row")).cast("long") - 1
    return (
        placed.withColumn("rank", rank)
        .join(F.broadcast(places), ["cell", "part"])  # CELLS * PARTS rows at most
        .withColumn("turn", F.col("waiting") + F.col("rank") - F.col("stay"))
        .withColumn("moves", F.when(F.col("rank") >= F.col("stay"), _walk(arcs, n_shards).scalar()))
        .withColumn("move", F.expr("filter(moves, m -> turn < m.hi)[0]"))
        .select(
            *[F.col("row")[c].alias(c) for c in names],
            F.coalesce(F.col("move.shard"), F.col("home")).cast("int").alias("shard"),
            F.coalesce(F.col("move.slot") + F.col("turn") - F.col("move.lo"), F.col("slot") + F.col("rank")).alias("slot"),
        )
    )
