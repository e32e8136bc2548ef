"""Groups of texts that share most of their word sequences (an exact Jaccard join).

A text is the set of its shingles, runs of a few words.  Two sets are linked if they have at least
``percent`` of their joint shingles in common.  Then they also share one of the first few shingles
of each, in any order that is the same for all sets; frequent shingles stand last, so that
sets seldom meet by chance.

Sets that meet at a shingle stand in a list, ordered by size.  The place of the shingle in
either set caps how much the two can still share, so whole blocks of the list are skipped.  Sets
that may be linked are brought together, and the links are found in a chain: what a
set shares with all others is counted once, and for a set much like it only the few shingles
in which the two differ are counted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countwise.llm.batches import add_columns, blocks, quoted
from countwise.llm.components import connected_components
from countwise.llm.hot_keys import look_up
from countwise.llm.words import byte_table, find_words, mix
from countwise.session import fresh_dir

#: White space separates words; A-Z are read as a-z.
WORD_BYTES = byte_table(b"\x20\x09\x0a\x0b\x0c\x0d", lower=True)
#: The most frequent shingles, at most this many and each in more than ``RARE`` texts, stand last.
MOST_FREQUENT = 1 << 17
RARE = 64
#: Shingles that are counted at once.
COUNTED = 1 << 21
#: Sets of a list that are compared at once, and the longest list in which pairs are ruled out at all.
BLOCK = 64
LONGEST = 1 << 15
#: Shingles that meet in one task, where every set counts for some more.
TOGETHER = 1 << 21
PER_SET = 512


def shingle_sets(texts: list[str | None], size: int = 4) -> list[np.ndarray]:
    """The distinct shingles of each text as sorted hashes; a text of fewer words is one shingle."""
    words = find_words(texts, WORD_BYTES)
    padded = np.append(words.hashes, np.zeros(size, dtype=np.uint64))
    hashes = np.full(len(words.hashes), size, dtype=np.uint64)
    for k in range(size):
        hashes = mix(hashes + padded[k : k + len(hashes)])
    sets = []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if b - a >= size:
            sets.append(np.unique(hashes[a : b - size + 1]))
        elif b > a:
            sets.append(np.array([xxhash.xxh64_intdigest(words.hashes[a:b].tobytes())], dtype=np.uint64))
        else:
            sets.append(hashes[:0])
    return sets


def _set_id(shingles: np.ndarray) -> int:
    return xxhash.xxh64_intdigest(shingles.tobytes())


def frequent_shingles(df: DataFrame, text: str, size: int) -> np.ndarray:
    """The most frequent shingles, rarest first.  Only repeats within a few megabytes of text are counted.

    Which shingles are found changes how fast sets are joined, not the result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            lengths = pc.fill_null(pc.binary_length(batch.column(0)), 0).to_numpy(zero_copy_only=False)
            for start, end in blocks(lengths, 1 << 20):
                found = np.concatenate([*shingle_sets(batch.column(0).slice(start, end - start).to_pylist(), size)])
                held.append(found)
                n += len(found)
                if n > COUNTED:
                    yield repeated(held)
                    held, n = [], 0
        if held:
            yield repeated(held)

    def repeated(held: list[np.ndarray]) -> pa.RecordBatch:
        shingles, counts = np.unique(np.concatenate(held), return_counts=True)
        more = counts > 1
        return pa.RecordBatch.from_arrays([pa.array(shingles[more].view(np.int64)), pa.array(counts[more])], names=["shingle", "n"])

    counted = df.select(F.col(quoted(text)).cast("string").alias("text")).mapInArrow(run, "shingle long, n long")
    frequent = counted.groupBy("shingle").agg(F.sum("n").alias("n")).where(F.col("n") > RARE)
    rows = frequent.orderBy(F.col("n").desc(), "shingle").limit(MOST_FREQUENT).select("shingle").toArrow()
    return rows["shingle"].to_numpy()[::-1].view(np.uint64)


def _candidates(size: np.ndarray, left: np.ndarray, ends: np.ndarray, percent: int) -> np.ndarray:
    """Which entries of the lists may be linked to another entry of their list.

    Entries are ordered by list and ``size``.  ``left`` is how many shingles a set has from this one on,
    ``ends`` where the entry's list ends.
    """

    def possible(i: np.ndarray, j: np.ndarray) -> np.ndarray:
        return np.minimum(left[i], left[j]) * (100 + percent) >= percent * (size[i] + size[j])

    found = np.zeros(len(size), dtype=bool)
    begins = np.flatnonzero(np.append(True, ends[1:] != ends[:-1])) if len(ends) else ends
    lengths = ends[begins] - begins
    at = np.flatnonzero(np.repeat(lengths <= BLOCK, lengths))
    for step in range(1, BLOCK):
        at = at[at + step < ends[at]]
        near = at[possible(at, at + step)]
        found[near] = found[near + step] = True
    for begin, length in zip(begins[lengths > BLOCK].tolist(), lengths[lengths > BLOCK].tolist()):
        cuts = np.arange(begin, begin + length, BLOCK)
        most = np.maximum.reduceat(left[: begin + length], cuts)
        for i, a in enumerate(cuts.tolist()):
            # A block is skipped if even its best places leave too little to share with its smallest set.
            open_ = np.minimum(most[i], most[i:]) * (100 + percent) >= percent * (size[a] + size[cuts[i:]])
            for b in cuts[i:][open_].tolist():
                x, y = np.arange(a, min(a + BLOCK, begin + length)), np.arange(b, min(b + BLOCK, begin + length))
                near = possible(x[:, None], y[None, :]) & (x[:, None] != y[None, :])
                found[x] |= near.any(axis=1)
                found[y] |= near.any(axis=0)
    return found


def _meetings(places: DataFrame, percent: int) -> DataFrame:
    """``meeting, set_id, size``: sets that may be linked have a meeting in common, named after one of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((4, 0), dtype=np.int64)  # the last list, which may go on
        host = None  # where the sets of a very long list meet
        for batch in batches:
            rows = np.concatenate([held, np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])], axis=1)
            last = np.searchsorted(rows[0], rows[0, -1]) if rows.shape[1] else 0
            if host is not None:
                same = np.searchsorted(rows[0], host[0], side="right")
                yield meet(rows[:, :same], host[1])
                rows, last = rows[:, same:], max(last - same, 0)
                if rows.shape[1]:
                    host = None
            if last:
                yield meet(rows[:, :last])
            held = rows[:, last:]
            if held.shape[1] > LONGEST:
                host = held[0, 0], held[2, 0]
                yield meet(held, host[1])
                held = held[:, :0]
        yield meet(held)

    def meet(rows: np.ndarray, host: int | None = None) -> pa.RecordBatch:
        shingle, size, set_id, left = rows
        if host is None:
            ends = np.searchsorted(shingle, shingle, side="right")
            several = ends - np.searchsorted(shingle, shingle) > 1
            shingle, size, set_id, left = rows[:, several]
            ends = np.searchsorted(shingle, shingle, side="right")
            shingle, size, set_id = (x[_candidates(size, left, ends, percent)] for x in (shingle, size, set_id)) if len(size) else (shingle, size, set_id)
            # Where sizes leap, no set before can be linked to one behind.
            new = np.ones(len(size), dtype=bool)
            new[1:] = (shingle[1:] != shingle[:-1]) | (100 * size[:-1] < percent * size[1:])
            meeting = set_id[np.flatnonzero(new)[np.cumsum(new) - 1]] if len(size) else set_id
        else:
            meeting = np.full(len(set_id), host)
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (meeting, set_id, size)], names=["meeting", "set_id", "size"])

    dealt = places.repartition("shingle").sortWithinPartitions("shingle", "size", "set_id")
    return dealt.select("shingle", "size", "set_id", "left").mapInArrow(run, "meeting long, set_id long, size long").distinct()


def chained_links(sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """Links that hold each group of similar sets together: the place of one set and those of others."""
    n = len(sets)
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    holders = np.repeat(np.arange(n), sizes)[np.argsort(codes, kind="stable")]
    begins = np.append(0, np.cumsum(np.bincount(codes)))
    own = np.split(codes, np.cumsum(sizes)[:-1])

    def count(chosen: np.ndarray) -> np.ndarray:
        """How many of the chosen shingles each set has."""
        lengths = begins[chosen + 1] - begins[chosen]
        before = np.cumsum(lengths) - lengths
        at = np.arange(lengths.sum()) + np.repeat(begins[chosen] - before, lengths)
        return np.bincount(holders[at], minlength=n).astype(np.int32)

    rest = np.ones(n, dtype=bool)
    for root in range(n):
        if not rest[root]:
            continue
        rest[root] = False
        waiting = [(root, None, None)]
        while waiting and rest.any():
            one, like, shared = waiting.pop()
            if like is None:
                shared = count(own[one])
            else:
                gained = np.setdiff1d(own[one], own[like], assume_unique=True)
                lost = np.setdiff1d(own[like], own[one], assume_unique=True)
                shared = shared + count(gained) - count(lost)
            near = np.flatnonzero(rest & (shared.astype(np.int64) * (100 + percent) >= percent * (sizes[one] + sizes)))
            if len(near):
                rest[near] = False
                yield one, near
                waiting += [(z, one, shared) for z in near.tolist()]


def _links(texts: DataFrame, size: int, percent: int) -> DataFrame:
    """``a, b``: links between the ids of the sets that meet, from ``meeting, first, second, text``."""
    key = ["meeting", "first", "second"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, sets = None, {}
        for batch in batches:
            keys = list(zip(*(batch.column(c).to_pylist() for c in range(3))))
            lengths = pc.fill_null(pc.binary_length(batch.column(3)), 0).to_numpy(zero_copy_only=False)
            for start, end in blocks(lengths, 1 << 20):
                found = shingle_sets(batch.column(3).slice(start, end - start).to_pylist(), size)
                for own, shingles in zip(keys[start:end], found):
                    if own != group:
                        yield from linked(sets)
                        group, sets = own, {}
                    sets[_set_id(shingles)] = shingles
        yield from linked(sets)

    def linked(sets: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        if len(sets) > 1:
            ids = np.array(list(sets), dtype=np.uint64).view(np.int64)
            for one, others in chained_links(list(sets.values()), percent):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(others), ids[one])), pa.array(ids[others])], names=["a", "b"])

    dealt = texts.repartition(*key).sortWithinPartitions(*key)
    return dealt.select(*key, "text").mapInArrow(run, "a long, b long")


def similar_texts(df: DataFrame, key: str, text: str = "text", shingle: int = 5, percent: int = 80) -> DataFrame:
    """``key, n_shingles, component``: the size of each row's set and the smallest key it is linked to.

    Rows are linked if their sets share at least ``percent`` of their joint shingles, directly or
    through other rows.  Words are runs of anything but white space, A-Z read as a-z.  A text of
    fewer words than a shingle is one shingle.  NULL texts and those without words have no shingles
    and are linked to nothing, so their component is their own key.  A row with a NULL key never names a group,
    unless all keys of the group are NULL.  Repeated rows stay.  Other columns are not carried.

    No pair is missed: frequent shingles, groups of copies and long texts are all compared in full.
    Different sets are taken for equal only if their 64-bit hashes are.
    """
    spark = df.sparkSession
    folder = fresh_dir(spark, "similar")

    def written(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    frequent = frequent_shingles(df, text, shingle)
    by_hash = np.argsort(frequent)
    shared = spark.sparkContext.broadcast((frequent[by_hash], by_hash))

    def first_shingles(shingles: np.ndarray) -> np.ndarray:
        known, rank = shared.value
        if len(known):
            at = np.minimum(np.searchsorted(known, shingles), len(known) - 1)
            common = known[at] == shingles
            last = shingles[common][np.argsort(rank[at[common]])]
            shingles = np.concatenate([shingles[~common], last])
        return shingles[: len(shingles) - -(-percent * len(shingles) // 100) + 1].view(np.int64)

    def describe(texts: list[str | None]) -> list[pa.Array]:
        sets = shingle_sets(texts, shingle)
        ids = np.array([_set_id(s) for s in sets], dtype=np.uint64).view(np.int64)
        sizes = np.array([len(s) for s in sets], dtype=np.int64)
        first = [first_shingles(s) if len(s) else s.view(np.int64) for s in sets]
        offsets = np.append(0, np.cumsum([len(f) for f in first])).astype(np.int32)
        return [pa.array(sizes), pa.array(ids, mask=sizes == 0), pa.ListArray.from_arrays(offsets, np.concatenate(first))]

    rows = df.select(F.col(quoted(key)).alias("key"), F.col(quoted(text)).cast("string").alias("text"))
    rows = rows.withColumn("text_hash", F.xxhash64("text"))
    described = add_columns(rows, "text", describe, "n_shingles long, set_id long, first array<long>", ["key", "text_hash"])
    described = written(described, "rows")
    sets = described.where("set_id IS NOT NULL").groupBy("set_id").agg(
        F.min("key").alias("name"),
        F.count(F.lit(1)).alias("copies"),
        F.min(F.struct("key", "text_hash")).alias("example"),
        F.any_value("n_shingles").alias("size"),
        F.any_value("first").alias("first"),
    )
    sets = written(sets, "sets")

    places = sets.select("set_id", "size", F.posexplode("first").alias("place", "shingle"))
    meetings = written(_meetings(places.withColumn("left", F.col("size") - F.col("place")), percent), "meetings")
    # Meetings that are too large for one task are dealt in parts, and every two parts meet.
    weights = meetings.groupBy("meeting").agg(F.ceil(F.sum(F.col("size") + PER_SET) / TOGETHER).alias("parts"))
    split = meetings.join(weights, "meeting").withColumn("part", F.pmod(F.xxhash64("set_id"), "parts"))
    split = split.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    invited = split.join(sets.select("set_id", "example"), "set_id").select(
        "meeting", F.least("part", "other").alias("first"), F.greatest("part", "other").alias("second"), "example.*"
    )
    invited = written(invited.withColumnsRenamed({"key": "_key", "text_hash": "_hash"}), "invited")
    texts = rows.join(invited, F.col("key").eqNullSafe(F.col("_key")) & (F.col("text_hash") == F.col("_hash")))
    roots = connected_components(_links(texts.select("meeting", "first", "second", "text"), shingle, percent))

    members = sets.select("set_id", "name", "copies").join(roots, F.col("set_id") == F.col("node"), "left")
    members = written(members.withColumn("group", F.coalesce("root", "set_id")).drop("node", "root"), "members")
    groups = written(members.groupBy("group").agg(F.min("name").alias("component"), F.count(F.lit(1)).alias("sets")), "groups")
    named = written(look_up(members.select("set_id", "copies", "group"), groups, ["group"], "sets"), "named")
    found = look_up(described.select("key", "n_shingles", "set_id"), named.select("set_id", "component", "copies"), ["set_id"], "copies")
    alone = described.where("set_id IS NULL").select("key", "n_shingles", F.col("key").alias("component"))
    return found.select("key", "n_shingles", "component").unionByName(alone).withColumnRenamed("key", key)
