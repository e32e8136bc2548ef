"""The tree of beginnings that conversations share, with totals of every branch.

Every distinct sequence of first turns is a node.  A node is known by its depth and by the
smallest conversation that begins with it.

Totals of whole branches are gathered in bands of ``BAND`` levels.  Inside a band, every node adds
its own figures to its ancestors up to the band's top, all bands at once.  The tops form a tree of
their own that is ``BAND`` times lower, and are gathered in the same way.  At last the complete totals
of each band's lower neighbours go to their ancestors inside the band.  So no node is copied more
than ``BAND`` times, and the number of rounds grows with the logarithm of the longest conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from countwise.llm.batches import quoted
from countwise.llm.hot_keys import look_up
from countwise.session import fresh_dir

#: Levels of a band.
BAND = 8
#: Conversation ids that are joined to one text before their digest is taken.
IDS_TOGETHER = 4096


def _with_ancestors(paths: DataFrame, step: int) -> DataFrame:
    """The nodes at every ``step``-th depth, with ``up``: their ancestors there, nearest last.

    A band's top gets the whole band above it, any other node the levels of its own band.
    """
    before = Window.partitionBy("conv").orderBy("depth").rowsBetween(-BAND, -1)
    level = paths.where(F.col("depth") % step == 0).withColumn("_all", F.collect_list("node").over(before))
    above = F.when(F.col("depth") == 0, 0).otherwise((F.col("depth") / step - 1).cast("int") % BAND + 1)
    return level.where("conv = node").select("node", "depth", F.slice("_all", -F.greatest(above, F.lit(1)), above).alias("up"))


def _added(nodes: DataFrame, step: int, figures: Sequence[str], include_self: bool) -> DataFrame:
    """The figures of every node, one row for each node of ``up`` and, if asked, for itself."""
    size = F.size("up")
    targets = F.transform(
        "up", lambda node, i: F.struct(node.alias("node"), (F.col("depth") - (size - i) * step).alias("depth"))
    )
    if include_self:
        targets = F.concat(F.array(F.struct("node", "depth")), targets)
    return nodes.select(F.explode(targets).alias("to"), *figures).select("to.*", *figures)


def _summed(rows: DataFrame, figures: Sequence[str]) -> DataFrame:
    return rows.groupBy("node", "depth").agg(*[F.sum(f).alias(f) for f in figures])


def branch_totals(paths: DataFrame, own: DataFrame, figures: Sequence[str], deepest: int) -> DataFrame:
    """``node, depth`` and the sum of each figure of ``own`` over the node and all nodes below it.

    ``paths`` has ``conv, depth, node`` for every conversation and depth.  It is read once per round
    and should be a written table.
    """
    rounds, step, totals = [], 1, own
    while True:
        nodes = _with_ancestors(paths, step).join(totals, ["node", "depth"])
        top = F.col("depth") % (step * BAND) == 0
        inside = nodes.withColumn("up", F.when(top, F.array().cast("array<bigint>")).otherwise(F.col("up")))
        totals = _summed(_added(inside, step, figures, True), figures).checkpoint()
        rounds.append((step, totals))
        if step * BAND > deepest:
            break
        step *= BAND
        totals = totals.where(F.col("depth") % step == 0)
    done = rounds.pop()[1]
    for step, totals in reversed(rounds):
        tops = _with_ancestors(paths, step).where(F.col("depth") % (step * BAND) == 0).join(done, ["node", "depth"])
        done = _summed(totals.unionByName(_added(tops, step, figures, False)), figures).checkpoint()
    return done


def _id_digests(ends: DataFrame) -> DataFrame:
    """``node, depth, ends_sha256`` from ``node, depth, conv``: the digest of the ids in order, joined by commas.

    Ids are joined in ranges first, in parallel; the digest then reads the joined ranges one after another.
    """
    part = F.floor(F.col("conv") / IDS_TOGETHER)
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv")), lambda c: c.cast("string")), ",")
    ranges = ends.groupBy("node", "depth", part.alias("part")).agg(ids.alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, digest = None, None
        for batch in batches:
            out = []
            for node, depth, ids in zip(*(batch.column(c).to_pylist() for c in ("node", "depth", "ids"))):
                if (node, depth) == key:
                    digest.update(b",")
                else:
                    if key:
                        out.append((*key, digest.hexdigest()))
                    key, digest = (node, depth), hashlib.sha256()
                digest.update(ids.encode())
            if out:
                yield table(out)
        if key:
            yield table([(*key, digest.hexdigest())])

    def table(out: list[tuple]) -> pa.RecordBatch:
        kinds = (pa.int64(), pa.int64(), pa.string())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names=["node", "depth", "ends_sha256"])

    ordered = ranges.repartition("node", "depth").sortWithinPartitions("node", "depth", "part")
    return ordered.select("node", "depth", "ids").mapInArrow(run, "node long, depth long, ends_sha256 string")


def prefix_trie(
    df: DataFrame,
    conversation: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    conversations: DataFrame | None = None,
) -> DataFrame:
    """One row for every distinct beginning of the conversations, the empty one included.

    ``conv_id`` (the smallest conversation with this beginning) and ``depth`` (its turns) name a
    node; ``parent_conv_id`` and ``depth - 1`` name its parent (NULL for the root).  ``n_convs``
    conversations begin like this, and ``n_children`` different turns follow.  Over the node and all below it,
    ``n_leaves`` counts those without children and ``saved_tokens`` the words that need no second
    reading: each node's last text, once for every conversation but the first.  ``ends_sha256`` is the digest of
    the ids, in order and joined by commas, of the conversations that end here.

    Conversation ids are whole numbers.  Turns stand in the order of ``turn``, NULL first; equal numbers are ordered
    by role and text, so repeated rows are turns of their own.  NULL roles and texts are empty, and
    rows without an id are left out.  ``conversations`` may name more ids in its column
    ``conversation``; those without any turn belong to the root alone.  Without any conversation there are no rows.
    """
    spark = df.sparkSession
    folder = fresh_dir(spark, "trie")

    def written(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    said = [F.coalesce(F.col(quoted(c)).cast("string"), F.lit("")) for c in (role, text)]
    turns = df.select(
        F.col(quoted(conversation)).cast("long").alias("conv"),
        F.col(quoted(turn)).alias("turn"),
        *[s.alias(name) for s, name in zip(said, ("role", "text"))],
    ).where("conv IS NOT NULL")
    order = Window.partitionBy("conv").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    turns = turns.select(
        "conv",
        F.row_number().over(order).cast("long").alias("depth"),
        F.xxhash64("role", "text").alias("x"),
        F.xxhash64(F.lit("second"), "text", "role").alias("y"),
        F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"),
    )
    # A beginning is known by its depth and 128 bits that combine its turns and their places.
    so_far = Window.partitionBy("conv").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    beginnings = turns.select(
        "conv",
        "depth",
        "words",
        F.bit_xor(F.xxhash64("depth", "x", "y")).over(so_far).alias("x"),
        F.bit_xor(F.xxhash64("y", "depth", "x")).over(so_far).alias("y"),
        F.lead("depth").over(Window.partitionBy("conv").orderBy("depth")).isNull().alias("last"),
    )
    beginnings = written(beginnings, "beginnings")
    ids = beginnings.where("depth = 1").select("conv")
    if conversations is not None:
        more = conversations.select(F.col(quoted(conversation)).cast("long").alias("conv")).where("conv IS NOT NULL")
        ids = ids.unionByName(more).distinct()
    ids = written(ids, "ids")
    deepest = beginnings.agg(F.max("depth")).first()[0] or 0
    root, n_root = ids.agg(F.min("conv"), F.count(F.lit(1))).first()

    key = ["depth", "x", "y"]
    nodes = beginnings.groupBy(*key).agg(
        F.min("conv").alias("node"), F.count(F.lit(1)).alias("n_convs"), F.max("words").alias("words"), F.count_if("last").alias("n_ends")
    )
    nodes = written(nodes, "nodes")
    named = look_up(beginnings.select("conv", "last", *key), nodes.select(*key, "node", F.col("n_convs").alias("rows")), key, "rows")
    at_root = ids.select("conv", F.lit(0).cast("long").alias("depth"), F.lit(root).cast("long").alias("node"))
    endless = ids.join(beginnings.where("depth = 1").select("conv"), "conv", "left_anti")
    paths = written(named.select("conv", "depth", "node").unionByName(at_root), "paths")
    ends = named.where("last").select("node", "depth", "conv").unionByName(
        endless.select(F.lit(root).cast("long").alias("node"), F.lit(0).cast("long").alias("depth"), "conv")
    )

    top = ids.groupBy().agg(F.min("conv").alias("node"), F.count(F.lit(1)).alias("n_convs")).where("node IS NOT NULL").select(
        "node", F.lit(0).cast("long").alias("depth"), "n_convs",
        F.lit(0).cast("long").alias("words"), F.lit(int(deepest == 0) * n_root).cast("long").alias("n_ends"),
    )
    nodes = nodes.select(*top.columns).unionByName(top)
    own = nodes.select(
        "node", "depth",
        (F.col("n_ends") == F.col("n_convs")).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"),
    )
    totals = branch_totals(paths, own, ["n_leaves", "saved_tokens"], deepest)
    family = written(_with_ancestors(paths, 1).select("node", "depth", F.try_element_at("up", F.lit(-1)).alias("parent")), "family")
    children = family.where("depth > 0").groupBy(F.col("parent").alias("node"), (F.col("depth") - 1).alias("depth")).count()
    place = ["node", "depth"]
    joined = nodes.join(family, place).join(totals, place).join(children, place, "left").join(_id_digests(ends), place, "left")
    return joined.select(
        F.col("node").alias("conv_id"),
        "depth",
        F.col("parent").alias("parent_conv_id"),
        "n_convs",
        F.coalesce("count", F.lit(0)).cast("long").alias("n_children"),
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )
