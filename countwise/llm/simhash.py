"""Near-duplicate documents by SimHash fingerprints, with pigeonring filtering.

A fingerprint has a bit for the majority of the document's shingle hashes.  Two documents are
linked if few bits differ.  The 64 bits are cut into segments that form a ring.  If at most d
bits differ in all, there is a segment from which every chain of k following segments differs
in no more than its proportional budget, k * d / (number of segments).  So fingerprints only
meet if they agree in a whole segment and in two of the four halves that follow, and a pair is
dropped as soon as a longer chain exceeds its budget.  For a distance of 4, that makes 2^26
buckets of each kind, so even billions of different fingerprints leave them small.  The last
chain is the full Hamming distance.

Only distinct fingerprints are compared, and inside a crowded bucket a search outwards from
one member after another finds the groups without listing their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countwise.llm.batches import add_columns, quoted
from countwise.llm.components import connected_components
from countwise.llm.hot_keys import look_up
from countwise.session import shared_dir

#: Buckets of at most this many fingerprints are compared pair by pair, side by side.
SMALL = 8


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """The 64-bit SimHash of the shingles of a text, A-Z read as a-z; 0 without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.append(0, ends[:-1] + 1)
    last = max(len(words) - shingle, 0)
    spans = zip(starts[: last + 1].tolist(), ends[min(shingle, len(words)) - 1 :].tolist())
    digests = b"".join([xxhash.xxh64_digest(joined[a:b], 42) for a, b in spans])
    total = np.zeros(64, dtype=np.int64)
    for at in range(0, len(digests), 1 << 19):  # 65,536 shingles at a time
        part = np.frombuffer(digests, dtype=np.uint8, count=min(1 << 19, len(digests) - at), offset=at)
        total += np.unpackbits(part).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(total * 2 > len(digests) // 8).tobytes(), "big")


def add_fingerprints(df: DataFrame, text: str = "text", shingle: int = 4, keep: Sequence[str] | None = None) -> DataFrame:
    """``df`` with ``simhash``, the fingerprint of ``text`` as a signed BIGINT; NULL is the empty text."""

    def compute(texts: list[str | None]) -> list[pa.Array]:
        prints = np.array([fingerprint(t, shingle) for t in texts], dtype=np.uint64)
        return [pa.array(prints.view(np.int64), pa.int64())]

    return add_columns(df, text, compute, "simhash long", keep)


class Ring:
    """Segments of 64-bit fingerprints and the budgets of their chains, for a maximum distance."""

    def __init__(self, distance: int) -> None:
        n = distance + 1
        cuts = [64 * i // n for i in range(n + 1)]
        bits = lambda a, b: sum(1 << bit for bit in range(a, b))
        segments = [bits(a, b) for a, b in zip(cuts, cuts[1:])]
        halves = [(bits(a, (a + b) // 2), bits((a + b) // 2, b)) for a, b in zip(cuts, cuts[1:])]
        self.chains, self.keys = [], []
        self.budgets = [k * distance // n for k in range(1, n + 1)]
        for i in range(n):
            chain = [sum(segments[(i + j) % n] for j in range(k)) for k in range(1, n + 1)]
            after = [half for j in range(1, min(n, 3)) for half in halves[(i + j) % n]]
            # The second segment of a chain may differ in one bit, so one of its halves agrees.
            # With the third it may differ in two, so two of the four halves agree, one of them
            # in the second segment.
            agreeing = [x | y for x, y in combinations(after, 2)][:-1] if n > 2 else after or [0]
            for more in agreeing:
                self.chains.append(chain)
                self.keys.append(segments[i] | more)
        self.masks = np.array(self.chains, dtype=np.uint64)

    def linked(self, kind: np.ndarray | int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether each pair keeps every budget of the chains from its segment on."""
        different, good = a ^ b, np.ones(np.broadcast(a, b).shape, dtype=bool)
        for k, budget in enumerate(self.budgets):
            good &= np.bitwise_count(different & self.masks[kind, k]) <= budget
        return good

    def groups(self, kind: int, members: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Links that hold each group of a crowded bucket together: members and their first one."""
        rest = np.sort(members)
        while len(rest):
            root, frontier, rest = rest[0], [rest[0]], rest[1:]
            while frontier and len(rest):
                near = self.linked(kind, frontier.pop(), rest)
                if near.any():
                    yield rest[near], np.full(int(near.sum()), root)
                    frontier.extend(rest[near])
                    rest = rest[~near]


def near_links(prints: DataFrame, distance: int = 4) -> DataFrame:
    """Links ``a, b`` that connect all distinct values of ``simhash`` within ``distance`` bits.

    Every link joins fingerprints of one group, directly or through others of their bucket.
    """
    ring = Ring(distance)
    signed = [int(np.uint64(k).astype(np.int64)) for k in ring.keys]
    masks = F.array(*[F.lit(k).cast("long") for k in signed])
    bucket = F.col("simhash").bitwiseAND(F.element_at(masks, F.col("kind") + 1))
    spread = prints.select("simhash", F.explode(F.sequence(F.lit(0), F.lit(len(signed) - 1))).alias("kind"))
    dealt = spread.repartition("kind", bucket).sortWithinPartitions("kind", bucket)
    keys = np.array(ring.keys, dtype=np.uint64)

    def links(kind: np.ndarray, value: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        key = value & keys[kind]
        new = np.ones(len(value), dtype=bool)
        new[1:] = (np.diff(kind) != 0) | (key[1:] != key[:-1])
        begins = np.flatnonzero(new)
        sizes = np.diff(np.append(begins, len(value)))
        for begin, size in zip(begins[sizes > SMALL].tolist(), sizes[sizes > SMALL].tolist()):
            yield from ring.groups(int(kind[begin]), value[begin : begin + size])
        small = np.repeat(sizes <= SMALL, sizes)
        ends = np.repeat(begins + sizes, sizes)
        for step in range(1, SMALL):
            at = np.flatnonzero(small & (np.arange(len(value)) + step < ends))
            at = at[ring.linked(kind[at], value[at], value[at + step])]
            yield value[at], value[at + step]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result(kind: list[np.ndarray], value: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
            if kind:
                for a, b in links(np.concatenate(kind), np.concatenate(value)):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x.view(np.int64), pa.int64()) for x in (a, b)], names=["a", "b"]
                    )

        kinds, values = [], []  # rows of a bucket that may go on in the next batch
        for batch in batches:
            value = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            kind = batch.column(1).to_numpy(zero_copy_only=False)
            if not len(kind):
                continue
            key = value & keys[kind]
            other = np.flatnonzero((kind != kind[-1]) | (key != key[-1]))
            last = int(other[-1]) + 1 if len(other) else 0  # where the last bucket begins
            if kinds and (last or kinds[-1][-1] != kind[0] or (values[-1][-1] & keys[kind[0]]) != key[0]):
                yield from result([*kinds, kind[:last]], [*values, value[:last]])
                kinds, values = [], []
            elif last:
                yield from result([kind[:last]], [value[:last]])
            kinds.append(kind[last:])
            values.append(value[last:])
        yield from result(kinds, values)

    return dealt.mapInArrow(run, "a long, b long")


def _grouped(rows: DataFrame, first: Column, distance: int) -> DataFrame:
    """``simhash, first, copies, group``: every fingerprint's smallest ``first``, its rows and its group."""
    prints = rows.groupBy("simhash").agg(F.min(first).alias("first"), F.count(F.lit(1)).alias("copies"))
    roots = connected_components(near_links(prints.select("simhash"), distance))
    group = F.coalesce("root", "simhash")
    return prints.join(roots, prints["simhash"] == roots["node"], "left").select(
        "simhash", "first", "copies", group.alias("group")
    )


def near_duplicates(
    df: DataFrame, key: str, text: str = "text", shingle: int = 4, distance: int = 4
) -> DataFrame:
    """``key, simhash, component``: each row's fingerprint and the smallest key it is linked to.

    Rows are linked if their fingerprints differ in at most ``distance`` bits, directly or
    through other rows.  Texts without words have fingerprint zero and are linked like any
    other; so are equal rows.  A row with a NULL key keeps its place in a group but never names
    it, unless all keys of the group are NULL.  Other columns are not carried.
    """
    shared_dir(df.sparkSession)
    source = df.select(F.col(quoted(key)).alias("key"), F.col(quoted(text)).alias("text"))
    rows = add_fingerprints(source, "text", shingle, keep=["key"]).checkpoint()
    members = _grouped(rows, F.col("key"), distance).checkpoint()
    named = members.groupBy("group").agg(F.min("first").alias("component"), F.count(F.lit(1)).alias("members"))
    # One group may hold most fingerprints, and one fingerprint most rows.
    prints = look_up(members.select("simhash", "copies", "group"), named.checkpoint(), ["group"], "members")
    found = look_up(rows, prints.select("simhash", "copies", "component").checkpoint(), ["simhash"], "copies")
    return found.select(F.col("key").alias(key), "simhash", "component")


def keep_first_of_each_group(
    df: DataFrame, key: str, text: str = "text", shingle: int = 4, distance: int = 4
) -> DataFrame:
    """One row of every group of near duplicates, with all its columns: the one with the smallest ``key``.

    A NULL key comes after all others.  Keys may repeat: rows with equal keys are told apart by
    a hash of the whole row, so no row goes that has no near duplicate.
    """
    shared_dir(df.sparkSession)
    # Hashing skips NULLs, so each value is followed by whether it is there. Maps have no hash;
    # rows that differ in nothing else have equal texts, and one of them stays.
    hashed = [F.col(quoted(f.name)) for f in df.schema if "map<" not in f.dataType.simpleString()]
    row = F.xxhash64(*[c for value in hashed for c in (value, value.isNull())])
    name = F.col(quoted(key))
    place = F.struct(name.isNull().alias("missing"), name.alias("key"), row.alias("row"))
    rows = add_fingerprints(df.select(place.alias("place"), F.col(quoted(text)).alias("text")), "text", shingle, keep=["place"])
    first = _grouped(rows.checkpoint(), F.col("place"), distance).groupBy("group").agg(F.min("first").alias("first"))
    # The whole row travels as one value, so no column of ``df`` can clash with a new one.
    whole = df.select(F.struct(*[F.col(quoted(c)) for c in df.columns]).alias("whole"), place.alias("place"))
    chosen = whole.join(first, F.col("place") == F.col("first"), "left_semi").dropDuplicates(["place"])
    return chosen.select(*[F.col("whole")[c].alias(c) for c in df.columns])
