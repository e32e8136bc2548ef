"""How far the sources of each language differ in the words they use.

Every source of a language is a row of a matrix, every term of the language a column, and a cell
holds how likely the source is to use the term.  Most cells stand for a term that the source never
uses; they all have the row's smallest probability.  Two rows are compared by the sum of
(p - q)^2 / q over all columns.

The matrix is cut into squares, and each square into quadrants down to single cells, noting which
quadrants hold nothing but unused terms (a k-squared tree with k = 2).  Pairs of rows go down the
tree together.  Where both have an empty quadrant they stop, and those columns are priced by
one multiplication.  All arithmetic is in whole numbers: probabilities are counted in billionths.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from countwise.llm.batches import quoted
from countwise.operators.ranking import top_k_per_group
from countwise.session import fresh_dir

#: Rows and columns of the squares at the top of the trees, as a power of two.
LEVELS = 5
SIDE = 1 << LEVELS
#: Columns that one step compares at once.
TILE = SIDE * SIDE
#: Distinct words that a task counts before it passes them on.
MOST_WORDS = 500_000

# Letters become lower case, all other ASCII characters separate terms, other bytes stay.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def count_terms(df: DataFrame, group: str, part: str, text: str) -> DataFrame:
    """``lang, source, term, n, docs``: occurrences of every term in each part of each group, and rows with it."""
    # An empty group still gets a row, with an empty term that occurs nowhere.
    source = df.select(*[F.coalesce(F.col(quoted(c)).cast("string"), F.lit("")) for c in (group, part, text)])
    source = source.toDF("lang", "source", "text")

    def rows(counted: dict) -> pa.RecordBatch:
        out = [(*key, term, n, docs[term]) for key, (words, docs) in counted.items() for term, n in words.items()]
        lang, part_, terms, n, docs = zip(*out)
        arrays = [pa.array(lang), pa.array(part_), pa.array(terms, pa.binary()).cast(pa.string())]
        return pa.RecordBatch.from_arrays(
            [*arrays, pa.array(n, pa.int64()), pa.array(docs, pa.int64())], names=["lang", "source", "term", "n", "docs"]
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counted: dict = {}
        held = 0
        for batch in batches:
            for lang, part_, value in zip(*(column.to_pylist() for column in batch.columns)):
                words, docs = counted.setdefault((lang, part_), (Counter({b"": 0}), Counter()))
                found = value.encode("utf-8", "replace").translate(_LETTERS).split()
                held -= len(words)
                words.update(found)
                docs.update(set(found))
                held += len(words)
                if held > MOST_WORDS:
                    yield rows(counted)
                    counted, held = {}, 0
        if counted:
            yield rows(counted)

    counts = source.mapInArrow(run, "lang string, source string, term string, n long, docs long")
    return counts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _chance(n: Column, total: Column, terms: Column) -> Column:
    """``1 + floor(10^9 (n + 1) / (total + terms))``; NULL without terms."""
    billionths = F.lit(10**9).cast("decimal(10,0)") * (n + 1).cast("decimal(19,0)")
    return 1 + F.call_function("div", billionths, F.nullif(total + terms, F.lit(0)).cast("decimal(19,0)"))


def _distance(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def _pyramid(used: np.ndarray) -> list[np.ndarray]:
    """Which quadrants of each size hold a used term, from single cells to whole squares."""
    levels = [used]
    for _ in range(LEVELS):
        u = levels[-1]
        levels.append(u[0::2, 0::2] | u[1::2, 0::2] | u[0::2, 1::2] | u[1::2, 1::2])
    return levels


def compare_rows(p: np.ndarray, p_used: np.ndarray, q: np.ndarray, q_used: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every row of ``p`` and of ``q``: the summed distances where either uses the term, and how many such terms.

    Both have ``SIDE`` rows and the same columns, a multiple of ``SIDE``.
    """
    p_tree, q_tree = _pyramid(p_used), _pyramid(q_used)
    column = np.arange(p.shape[1] // SIDE)
    a = b = np.zeros_like(column)
    for level in range(LEVELS, -1, -1):
        both_empty = ~(p_tree[level][a, column] | q_tree[level][b, column])
        a, b, column = (x[~both_empty] for x in (a, b, column))
        if level:
            step = np.arange(8)
            a, b, column = ((2 * x[:, None] + (step >> bit & 1)).ravel() for bit, x in enumerate((a, b, column)))
    x, y = p[a, column], q[b, column]
    pair = a * SIDE + b
    total = np.zeros(SIDE * SIDE, dtype=np.int64)
    np.add.at(total, pair, (x - y) * (x - y) // y)
    return total, np.bincount(pair, minlength=SIDE * SIDE)


def _compared(cells: DataFrame) -> DataFrame:
    """``lang, g, h, value, seen`` for all pairs of rows, from ``lang, tile, a, b, side, row, term, p``.

    Rows ``g`` lie in band ``a`` (side 0), rows ``h`` in band ``b`` (side 1).  A cell without a term holds the
    probability of its row's unused terms.
    """
    key = ["lang", "tile", "a", "b"]
    names = ["lang", "g", "h", "value", "seen"]

    def pairs(group: list, part: pa.Table) -> pa.RecordBatch:
        side, row, p = (part[c].to_numpy() for c in ("side", "row", "p"))
        term = part["term"].combine_chunks().dictionary_encode()
        code = term.indices.fill_null(-1).to_numpy(zero_copy_only=False)
        # Terms that many rows use come first, which leaves larger empty quadrants to the others.
        order = np.argsort(-np.bincount(code[code >= 0], minlength=len(term.dictionary)), kind="stable")
        place = np.empty(len(order) + 1, dtype=np.int64)
        place[order] = np.arange(len(order))
        width = -(-max(len(order), 1) // SIDE) * SIDE
        chance = np.ones((2, SIDE, width), dtype=np.int64)
        used = np.zeros((2, SIDE, width), dtype=bool)
        rest = code < 0
        chance[side[rest], row[rest] % SIDE] = p[rest, None]
        at = (side[~rest], row[~rest] % SIDE, place[code[~rest]])
        chance[at], used[at] = p[~rest], True
        value, seen = compare_rows(chance[0], used[0], chance[1], used[1])
        g, h = (np.unique(row[rest & (side == s)]) for s in (0, 1))
        g, h = np.repeat(g, len(h)), np.tile(h, len(g))
        pair = g % SIDE * SIDE + h % SIDE
        return pa.RecordBatch.from_arrays(
            [pa.array([group[0]] * len(g), pa.string()), *(pa.array(x, pa.int64()) for x in (g, h, value[pair], seen[pair]))],
            names=names,
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, group = [], None
        for batch in batches:
            keys = list(zip(*(batch.column(c).to_pylist() for c in key)))
            begin = 0
            for i, own in enumerate(keys):
                if own != group:
                    if i > begin:
                        held.append(batch.slice(begin, i - begin))
                    if held:
                        yield pairs(group, pa.Table.from_batches(held))
                    held, group, begin = [], own, i
            if len(keys) > begin:
                held.append(batch.slice(begin))
        if held:
            yield pairs(group, pa.Table.from_batches(held))

    dealt = cells.repartition(*key).sortWithinPartitions(*key)
    parts = dealt.mapInArrow(run, "lang string, g long, h long, value long, seen long")
    return parts.groupBy("lang", "g", "h").agg(F.sum("value").alias("value"), F.sum("seen").alias("seen"))


def source_divergence(
    df: DataFrame, group: str = "lang", part: str = "source", text: str = "text", least_docs: int = 3, top: int = 200
) -> DataFrame:
    """``lang, source, part, item, value, rank``: what sets every source of a language apart.

    ``part`` is ``pair`` for the distance to each other source of the language (``item``), and
    ``term`` for the ``top`` terms that the source uses more than the whole language does.  Ranks count
    from 1 for the largest ``value``; equal values stand in the order of ``item``.

    A term is a run of letters, A-Z read as a-z; all characters beyond ASCII count as letters.  Only
    terms in at least ``least_docs`` rows of the language are compared.  NULL group, part and text are
    empty ones.  A source without terms is compared like any other, and without any terms in the
    language all distances are 0.  An empty table gives no rows.  Other columns are not read.
    """
    spark = df.sparkSession
    folder = fresh_dir(spark, "divergence")

    def written(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    counts = written(count_terms(df, group, part, text), "counts")
    terms = counts.where("term != ''").groupBy("lang", "term").agg(F.sum("n").alias("n_lang"), F.sum("docs").alias("docs"))
    terms = written(terms.where(F.col("docs") >= least_docs).drop("docs"), "terms")
    langs = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("n_lang").alias("total_lang"))
    kept = counts.drop("docs").join(terms, ["lang", "term"])
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = counts.where("term = ''").select("lang", "source").join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    sources = sources.fillna(0, ["total", "terms", "total_lang"])
    number = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    unused = F.coalesce(_chance(F.lit(0), F.col("total"), F.col("terms")), F.lit(1))
    sources = written(sources.select("*", number.cast("long").alias("row"), unused.alias("unused")), "sources")
    cells = written(
        kept.where("n > 0").join(sources, ["lang", "source"]).select(
            "lang", "source", "term", "row", "terms",
            _chance(F.col("n"), F.col("total"), F.col("terms")).alias("p"),
            _chance(F.col("n_lang"), F.col("total_lang"), F.col("terms")).alias("q"),
        ),
        "cells",
    )

    own = cells.where("p > q").select("lang", "source", F.col("term").alias("item"), _distance(F.col("p"), F.col("q")).alias("value"))
    typical = top_k_per_group(own, ["lang", "source"], top, "value", "item", "rank").withColumn("part", F.lit("term"))

    # Tiles of columns and bands of rows bound what one step holds. Every row opens each of its tiles
    # with a cell that has no term.
    tiles = F.greatest(F.ceil(F.col("terms") / TILE), F.lit(1))
    every_tile = F.explode(F.sequence(F.lit(0).cast("long"), tiles - 1))
    opening = sources.select("lang", every_tile.alias("tile"), "row", F.lit(None).cast("string").alias("term"), F.col("unused").alias("p"))
    filled = cells.select("lang", F.pmod(F.xxhash64("term"), tiles).alias("tile"), "row", "term", "p")
    bands = sources.groupBy("lang").agg(F.floor(F.max("row") / SIDE).alias("last_band"))
    placed = opening.unionByName(filled).join(bands, "lang").withColumn("band", F.floor(F.col("row") / SIDE))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("last_band"))))
    first = placed.select("lang", "tile", F.col("band").alias("a"), F.col("other").alias("b"), F.lit(0).alias("side"), "row", "term", "p")
    second = placed.select("lang", "tile", F.col("other").alias("a"), F.col("band").alias("b"), F.lit(1).alias("side"), "row", "term", "p")

    def named(row: str, source: str, chance: str) -> DataFrame:
        return sources.select("lang", F.col("row").alias(row), F.col("source").alias(source), F.col("unused").alias(chance), "terms")

    pairs = _compared(first.unionByName(second)).where("g != h")
    pairs = pairs.join(named("g", "source", "_p"), ["lang", "g"]).join(named("h", "item", "_q").drop("terms"), ["lang", "h"])
    value = F.col("value") + (F.col("terms") - F.col("seen")) * _distance(F.col("_p"), F.col("_q"))
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", value.alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    ranked = pairs.withColumn("rank", F.row_number().over(order))
    columns = ["lang", "source", "part", "item", "value", F.col("rank").cast("int").alias("rank")]
    return ranked.select(*columns).unionByName(typical.select(*columns))
