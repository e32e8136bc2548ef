"""Words of many texts at once, as hashes in one numpy array.

The texts' UTF-8 bytes are joined into one array.  A table of 256 entries says which bytes
belong to words and how each is rewritten (lower case, for example).  All bytes of multi-byte
characters are word bytes, so a word never ends inside a character.  Equal words have equal
hashes; different words differ but for a chance of about one in 2^64 per pair.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_STEP = 0x9E3779B97F4A7C15
_powers = np.ones(1, dtype=np.uint64)


class Words(NamedTuple):
    """Words of several texts in order: ``first[i]:first[i + 1]`` are those of text ``i``."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray


def byte_table(separators: bytes, lower: bool = False) -> np.ndarray:
    """For each byte what it becomes inside a word, or 0 if it separates words."""
    table = np.arange(256, dtype=np.uint16)
    table[0] = 256
    if lower:
        table[65:91] += 32
    table[np.frombuffer(separators, dtype=np.uint8)] = 0
    return table


def mix(values: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _step_powers(n: int) -> np.ndarray:
    """The hash step to the powers 0 to n - 1, modulo 2^64."""
    global _powers
    if len(_powers) < n:
        steps = np.full(max(n, 1 << 16), _STEP, dtype=np.uint64)
        steps[0] = 1
        _powers = np.cumprod(steps, dtype=np.uint64)
    return _powers[:n]


def find_words(texts: list[str | None], table: np.ndarray) -> Words:
    """The words of ``texts``; a NULL text has none."""
    encoded = [(t or "").encode("utf-8", "replace") for t in texts]
    offsets = np.zeros(len(texts) + 1, dtype=np.int64)
    np.cumsum([len(e) + 1 for e in encoded], out=offsets[1:])
    data = np.frombuffer(b"\x00".join([*encoded, b""]), dtype=np.uint8)
    rewritten = table[data]
    rewritten[offsets[1:] - 1] = 0  # texts are kept apart even where a zero byte is a word byte
    inside = np.zeros(len(data) + 1, dtype=np.int8)
    inside[1:] = rewritten != 0
    edges = np.flatnonzero(np.diff(inside, append=0))
    starts, ends = edges[0::2], edges[1::2]
    lengths = ends - starts
    hashes = np.zeros(len(starts), dtype=np.uint64)
    if len(starts):
        # Each word byte times the step to the power of its distance from the word's start.
        kept = np.flatnonzero(inside[1:])
        before = np.cumsum(lengths) - lengths
        distance = np.arange(len(kept)) - np.repeat(before, lengths)
        values = rewritten[kept].astype(np.uint64) * _step_powers(int(lengths.max()) + 1)[distance]
        hashes = mix(np.add.reduceat(values, before))
    return Words(data, offsets, starts, ends, hashes, np.searchsorted(starts, offsets))


def per_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of ``values`` over each range ``first[i]:first[i + 1]``."""
    total = np.zeros(len(values) + 1, dtype=np.int64)
    np.cumsum(values, out=total[1:])
    return total[first[1:]] - total[first[:-1]]
