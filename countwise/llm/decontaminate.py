"""Finding benchmark text inside documents with suffix arrays over the documents.

The documents of a block are read as one long sequence of words, and the places where they
could match a benchmark are sorted by the words that follow (a suffix array).  Every suffix of
every benchmark item is then looked up by binary search.  Places whose next words start no
benchmark window are left out of the array, since no search could end there.  Neighbouring
matches are joined into the longest verbatim matches, with their locations.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from countwise.llm.batches import add_columns, quoted
from countwise.llm.words import Words, byte_table, find_words
from countwise.session import shared_dir

#: Letters A-Z become lower case; digits, letters and all non-ASCII characters form words.
WORD_BYTES = byte_table(bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]), lower=True)
#: Bytes of benchmark text that a pass looks for. A Python worker holds about four times as much.
BENCHMARK_BYTES = 32 << 20
#: Benchmark windows that are looked up at once.
_SEARCHED = 1 << 16
_FILTER_WORDS = 4
_FILTER_BITS = 20
_MATCH = "struct<item_id: string, start: bigint, length: bigint>"


def _padded(hashes: np.ndarray, n: int) -> np.ndarray:
    """The hashes as bytes that sort like the numbers, with ``n`` zeros after the last."""
    return np.append(hashes, np.zeros(n, dtype=np.uint64)).astype(">u8")


def _next_words(padded: np.ndarray, at: np.ndarray, n: int) -> np.ndarray:
    """The hashes of the ``n`` words from each position on, as one value each."""
    return np.lib.stride_tricks.sliding_window_view(padded, n)[at].copy().view(f"S{8 * n}").ravel()


def _start_codes(hashes: np.ndarray) -> np.ndarray:
    """A small number from the first words at each position, for a filter table."""
    padded = np.append(hashes, np.zeros(_FILTER_WORDS, dtype=np.uint64))
    code = np.zeros(len(hashes), dtype=np.uint64)
    for k in range(_FILTER_WORDS):
        code = code * np.uint64(0xD6E8FEB86659FD93) + padded[k : k + len(hashes)]
    return (code >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)


def _separated(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The hashes with a zero after each text, and where each text begins among them."""
    first = words.first + np.arange(len(words.first))
    return np.insert(words.hashes, words.first[1:], np.uint64(0)), first


class Windows:
    """Every window of consecutive words of the benchmark items, ready to be looked up.

    An item shorter than a window is one window by itself.  Only places are kept for each
    window; its words are put together when a text may hold it.
    """

    def __init__(self, ids: list[str], texts: list[str | None], window: int) -> None:
        words = find_words(texts, WORD_BYTES)
        hashes, first = _separated(words)
        sizes = np.diff(words.first)
        per_item = np.where(sizes >= window, sizes - window + 1, np.minimum(sizes, 1))
        self.ids = np.array(ids, dtype=object)
        self.window = window
        self.words = _padded(hashes, window)
        self.first = first[:-1]
        self.sizes = np.minimum(sizes, window)
        self.item = np.repeat(np.arange(len(ids), dtype=np.int32), per_item)
        before = np.repeat(self.first - np.cumsum(per_item) + per_item, per_item)
        self.at = (np.arange(len(self.item)) + before).astype(np.int32)
        self.codes = _start_codes(hashes)[self.at].astype(np.int32)
        length = self.sizes[self.item]
        self.starts = np.zeros(1 << _FILTER_BITS, dtype=bool)
        self.starts[self.codes[length >= _FILTER_WORDS]] = True
        self.tiny = np.flatnonzero(length < _FILTER_WORDS)
        self.tiny_starts = np.unique(hashes[self.at[self.tiny]])

    def _places(self, windows: np.ndarray, suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the sorted ``suffixes`` begin with each window: the first one, and how many."""
        low = _next_words(self.words, self.at[windows], self.window)
        high, length = low, self.sizes[self.item[windows]]
        if (length < self.window).any():
            # A short item matches whatever follows it, so its range leaves the bytes beyond it open.
            beyond = np.arange(8 * self.window) >= 8 * length[:, None]
            low.view(np.uint8).reshape(-1, 8 * self.window)[beyond] = 0
            high = low.copy()
            high.view(np.uint8).reshape(-1, 8 * self.window)[beyond] = 255
        begin = np.searchsorted(suffixes, low, side="left")
        return begin, np.searchsorted(suffixes, high, side="right") - begin

    def search(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The longest matches: text, item, first word in the text, and number of words."""
        hashes, first = _separated(words)
        codes = _start_codes(hashes)
        possible = self.starts[codes]
        if len(self.tiny):
            possible |= np.isin(hashes, self.tiny_starts)
        at = np.flatnonzero(possible & (hashes != 0))
        suffixes = _next_words(_padded(hashes, self.window), at, self.window)
        order = np.argsort(suffixes, kind="stable")
        suffixes, at = suffixes[order], at[order]
        # Windows whose first words begin no suffix cannot be found, so they are not looked up.
        present = np.zeros(1 << _FILTER_BITS, dtype=bool)
        present[codes[at]] = True
        wanted = present[self.codes]
        wanted[self.tiny] = True
        searched = np.flatnonzero(wanted)
        parts = [self._places(searched[i : i + _SEARCHED], suffixes) for i in range(0, len(searched), _SEARCHED)]
        low, found = (np.concatenate([np.zeros(0, dtype=np.int64), *p]) for p in (zip(*parts) if parts else ((), ())))
        window = np.repeat(searched, found)
        place = at[np.arange(len(window)) - np.repeat(np.cumsum(found) - found - low, found)]
        # Windows that follow each other in both the item and the text are one match.
        item = self.item[window]
        shift = place - self.at[window] + self.first[item]
        order = np.lexsort((place, shift, item))
        item, shift, place = item[order], shift[order], place[order]
        new = np.ones(len(place), dtype=bool)
        new[1:] = (np.diff(item) != 0) | (np.diff(shift) != 0) | (np.diff(place) != 1)
        begins = np.flatnonzero(new)
        lasts = np.append(begins[1:], len(place))[: len(begins)] - 1
        text = np.searchsorted(first, place[begins], side="right") - 1
        length = place[lasts] - place[begins] + self.sizes[item[lasts]]
        return text, item[begins], place[begins] - first[text], length


def _benchmark_blocks(benchmark: DataFrame, item_id: str, text: str) -> Iterator[list[Row]]:
    """The items in blocks of bounded size, one block on the driver at a time."""
    block, size = [], 0
    for row in benchmark.select(
        F.coalesce(F.col(quoted(item_id)).cast("string"), F.lit("")).alias("item_id"), F.col(quoted(text)).alias("text")
    ).toLocalIterator():
        block.append(row)
        size += len((row.text or "").encode("utf-8", "replace"))
        if size >= BENCHMARK_BYTES:
            yield block
            block, size = [], 0
    yield block


def find_contamination(
    df: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = 10,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """``df`` with ``n_words, matches, n_hit, n_items, contaminated``.

    Words are runs of letters, digits and non-ASCII characters; A-Z count as a-z.  ``matches``
    lists the longest verbatim matches of at least ``window`` words (or of a whole shorter
    item): the item's id, the first matching word in the document (from 0) and the number of
    words.  ``n_hit`` counts the document's words inside any match, and ``n_items`` the
    different ids.  NULL texts and items have no words and match nothing.  Repeated rows get
    equal results.  An item id of NULL counts as the empty string.

    The benchmark may have any size.  A pass over the documents looks for one block of it, so
    memory stays bounded; only a benchmark larger than ``BENCHMARK_BYTES`` needs several passes,
    with the documents written to the session's shared folder in between.
    """
    results = {"n_words", "matches", "n_hit", "n_items", "contaminated"}
    kept = [c for c in (df.columns if keep is None else keep) if c.lower() not in results]
    # Numbered names on the way, so that no column can clash with the new ones.
    passed = [F.col(quoted(c)).alias(f"_{i}") for i, c in enumerate(kept)]
    found = df.select(*passed, F.col(quoted(text)).alias("text"))
    blocks = 0
    for block in _benchmark_blocks(benchmark, item_id, item_text):
        if blocks:
            shared_dir(df.sparkSession)
            found = found.checkpoint()
        windows = df.sparkSession.sparkContext.broadcast(
            Windows([r.item_id for r in block], [r.text for r in block], window)
        )

        def compute(texts: list[str | None], windows=windows) -> list[pa.Array]:
            words = find_words(texts, WORD_BYTES)
            text_of, item, start, length = windows.value.search(words)
            order = np.lexsort((start, text_of))
            rows = pa.StructArray.from_arrays(
                [
                    pa.array(windows.value.ids[item[order]], pa.string()),
                    pa.array(start[order], pa.int64()),
                    pa.array(length[order], pa.int64()),
                ],
                names=["item_id", "start", "length"],
            )
            offsets = np.searchsorted(text_of[order], np.arange(len(texts) + 1)).astype(np.int32)
            return [pa.array(np.diff(words.first), pa.int64()), pa.ListArray.from_arrays(pa.array(offsets), rows)]

        added = f"n_words long, matches_{blocks} array<{_MATCH}>"
        found = add_columns(found, "text", compute, added, keep=[c for c in found.columns if c != "n_words"])
        blocks += 1
    covered = F.expr("""aggregate(
        array_sort(transform(matches, m -> struct(m.start AS start, m.start + m.length AS stop))),
        struct(0L AS words, 0L AS stop),
        (a, m) -> struct(a.words + greatest(0L, m.stop - greatest(m.start, a.stop)) AS words, greatest(a.stop, m.stop) AS stop),
        a -> a.words)""")
    return (
        found.withColumn("matches", F.concat(*[f"matches_{b}" for b in range(blocks)]))
        .select(*[F.col(f"_{i}").alias(c) for i, c in enumerate(kept)], "n_words", "matches")
        .withColumn("n_hit", covered)
        .withColumn("n_items", F.size(F.array_distinct("matches.item_id")).cast("long"))
        .withColumn("contaminated", F.size("matches") > 0)
    )
