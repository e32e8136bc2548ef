"""Counting the tokens of whole texts with a tokenizer compiled to a finite-state transducer.

A byte-pair tokenizer merges the bytes of each word by rank.  The last token of a word's every
prefix follows from the last tokens of a few shorter prefixes, so a word can be read byte by
byte with finite memory.  The compiled machine is deterministic.  Each transition says by how
much the number of tokens changes (it may fall, when a byte completes a longer token), and the
sum along a word is its number of tokens.

States are compiled when a text first reaches them.  Texts are cut into chunks that run side
by side as lanes of numpy arrays.  The end of a word resets the machine, so a chunk that holds
such an end maps every entry state to the same exit state.  A running maximum (a prefix scan)
composes these maps and gives each chunk its entry state.  What remains is to rerun the piece
of a word that a boundary has cut off.

The compiled states have room for a limited number of transitions.  Long input is read in parts
that cannot fill it.  Between parts all states but the current one may be forgotten.

A word longer than a chunk (encoded binary data, say) has no end to compose at and seldom repeats
a state.  The tokenizer library reads such words, each by itself.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from countwise.llm.batches import add_columns
from countwise.llm.words import per_text

WORD_END = "</w>"
CHUNK = 256
SLOT_BITS = 21
MOST_STATES = 150_000
_SPREAD = 0x9E3779B97F4A7C15
_LATIN = "".join(map(chr, range(256)))


def _byte_characters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(rest)) for b in range(256)]


def _is_latin(text: str) -> bool:
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


class Transducer:
    """Token counts for a lower-casing byte-pair tokenizer with word-end tokens.

    ``spec`` is the text of a ``tokenizer.json`` whose normalizers are NFC, white space and
    lower case, and whose pre-tokenizer keeps the matches of one pattern.  There is room for
    two to the power of ``slot_bits`` transitions.
    """

    def __init__(self, spec: str, slot_bits: int = SLOT_BITS) -> None:
        self.slots, self.shift = 1 << slot_bits, 64 - slot_bits
        spec = json.loads(spec)
        self.spec, self.library = spec, None
        model, normalizer, splitter = spec["model"], spec["normalizer"], spec["pre_tokenizer"]
        if (
            model["type"] != "BPE"
            or model["end_of_word_suffix"] != WORD_END
            or [n["type"] for n in normalizer["normalizers"]] != ["NFC", "Replace", "Lowercase"]
            or [p["type"] for p in splitter["pretokenizers"]] != ["Split", "ByteLevel"]
        ):
            raise ValueError("only lower-casing byte-pair tokenizers with word-end tokens are supported")
        pattern = splitter["pretokenizers"][0]["pattern"]["Regex"]
        self.pieces = regex.compile(pattern)
        # The same pattern for texts in Latin-1, which the standard library reads faster.
        latin = pattern
        for kind in (r"\p{L}", r"\p{N}", r"\s"):
            latin = latin.replace(kind, re.escape("".join(regex.findall(kind, _LATIN))))
        self.latin_pieces = re.compile(latin)
        self.marks = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special = regex.compile("|".join(map(regex.escape, self.marks)) or r"(?!)")
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(model["merges"])}
        self.characters = _byte_characters()
        # A trie over the tokens' bytes. Node 0 is its root; a node may complete a token inside
        # a word, one at a word's end, or both.
        self.children: dict[tuple[int, str], int] = {}
        self.inner: dict[int, str] = {}
        self.final: dict[int, str] = {}
        self.parents: set[int] = set()
        self.ids: dict[str, int] = model["vocab"]
        self.sizes = np.zeros(max(self.ids.values()) + 1, dtype=np.int64)
        for token in model["vocab"]:
            self.sizes[self.ids[token]] = len(token.removesuffix(WORD_END))
            node = 0
            for character in token.removesuffix(WORD_END):
                self.parents.add(node)
                node = self.children.setdefault((node, character), len(self.children) + 1)
            (self.final if token.endswith(WORD_END) else self.inner)[node] = token
        self._forget()

    def _forget(self) -> None:
        self.adjacent: dict[tuple[str | None, str], bool] = {}
        # A state lists the places where a token may still begin: how far the trie has been
        # followed since, the last token before, and that prefix's count less the current one.
        start = ((0, None, 0),)
        self.states = [(), start]
        self.numbers = {start: 1}
        self.table = np.zeros(self.slots, dtype=np.int64)
        self.change = np.zeros(self.slots, dtype=np.int8)
        self.token = np.zeros(self.slots, dtype=np.int32)
        self.learned = 0

    def _number(self, state: tuple) -> int:
        number = self.numbers.setdefault(state, len(self.states))
        if number == len(self.states):
            self.states.append(state)
        return number

    def _merged(self, parts: list[str]) -> list[str]:
        ranks = self.ranks
        while len(parts) > 1:
            found = [(ranks[pair], i) for i, pair in enumerate(zip(parts, parts[1:])) if pair in ranks]
            if not found:
                break
            at = min(found)[1]
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _follows(self, last: str | None, token: str) -> bool:
        """Whether the tokenizer leaves ``token`` whole right after ``last``."""
        known = self.adjacent.get((last, token))
        if known is None:
            body = token.removesuffix(WORD_END)
            parts = [*(last or ""), *body]
            if token != body:
                parts[-1] += WORD_END
            known = self.adjacent[last, token] = self._merged(parts) == ([token] if last is None else [last, token])
        return known

    def _learn(self, key: int) -> None:
        """Compile the transition of ``key``: a state and a byte, with 256 added at a word's end."""
        state, symbol = self.states[key >> 9], key & 511
        character, ends = self.characters[symbol & 255], symbol > 255
        alive, token, change = [], None, 0
        for node, last, count in state:
            node = self.children.get((node, character))
            if node is None:
                continue
            if token is None:
                complete = (self.final if ends else self.inner).get(node)
                if complete is not None and self._follows(last, complete):
                    token, change = complete, count + 1
            alive.append((node, last, count))
        if ends:
            number = 1
        else:
            state = (*((n, last, count - change) for n, last, count in alive if n in self.parents), (0, token, 0))
            number = self._number(state)
        slot = (key * _SPREAD & 0xFFFFFFFFFFFFFFFF) >> self.shift
        while self.table[slot]:
            slot = (slot + 1) % self.slots
        self.table[slot], self.change[slot], self.token[slot] = key << 24 | number, change, self.ids[token]
        self.learned += 1

    def _slots(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the transitions of ``keys`` lie in the hash table, and their entries; new ones are compiled."""
        slots = ((keys.astype(np.uint64) * np.uint64(_SPREAD)) >> np.uint64(self.shift)).astype(np.int64)
        found = self.table[slots]
        wrong = np.flatnonzero(found >> 24 != keys)
        while len(wrong):
            empty = found[wrong] == 0
            for key in np.unique(keys[wrong[empty]]).tolist():
                self._learn(key)
            slots[wrong] = np.where(empty, slots[wrong], (slots[wrong] + 1) % self.slots)
            found[wrong] = self.table[slots[wrong]]
            wrong = wrong[found[wrong] >> 24 != keys[wrong]]
        return slots, found

    def _run(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        states: np.ndarray,
        output: np.ndarray,
        written: np.ndarray,
    ) -> np.ndarray:
        """Read ranges of ``symbols`` side by side, write each transition's output, return the exit states."""
        order = np.argsort(-lengths, kind="stable")
        at, states = starts[order], states[order]
        lanes = np.searchsorted(-lengths[order], -np.arange(int(lengths.max(initial=0))), side="left")
        for n in lanes.tolist():
            here = at[:n]
            slots, found = self._slots(states[:n] << 9 | symbols[here])
            written[here] = output[slots]
            states[:n] = found & 0xFFFFFF
            at[:n] += 1
        exits = np.empty_like(states)
        exits[order] = states
        return exits

    def _read(self, symbols: np.ndarray, state: int, output: np.ndarray, written: np.ndarray) -> int:
        """Read ``symbols`` from ``state`` on, write each transition's output, return the exit state."""
        starts = np.arange(0, len(symbols), CHUNK)
        lengths = np.minimum(CHUNK, len(symbols) - starts)
        entries = np.ones(len(starts), dtype=np.int64)
        entries[0] = state
        exits = self._run(symbols, starts, lengths, entries, output, written)
        # The first word end in each chunk makes its map constant; compose the maps in order.
        ends = np.flatnonzero(symbols > 255)
        first = np.append(ends, len(symbols))[np.searchsorted(ends, starts)]
        constant = first < starts + lengths
        latest = np.maximum.accumulate(np.where(constant, np.arange(len(starts)), 0))
        # Each word cut by a boundary is read again, from the last constant map's exit to its end
        # or to the end of the symbols.
        after = np.flatnonzero(constant)
        after = after[after > 0]
        source = np.append(latest[after - 1], latest[-1])
        begin = starts[source] + lengths[source]
        stop = np.append(first[after] + 1, len(symbols))
        return int(self._run(symbols, begin, stop - begin, exits[source], output, written)[-1])

    def _library_ids(self, word: np.ndarray) -> np.ndarray:
        """The token ids of one word, given as its symbols, from the tokenizer library."""
        if self.library is None:
            # The word is normalized already, and doing it again could change it.
            self.library = Tokenizer.from_str(json.dumps({**self.spec, "normalizer": None}))
        text = word.astype(np.uint8).tobytes().decode("utf-8")
        return np.array(self.library.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype=np.int64)

    def _outputs(self, symbols: np.ndarray, kind: str) -> np.ndarray:
        """The output of each symbol's transition, from ``change`` or ``token``.

        In words longer than a chunk only the last symbol of each token has one.
        """
        ends = np.flatnonzero(symbols > 255) + 1
        lengths = np.diff(ends, prepend=0)
        long = lengths > CHUNK
        if not long.any():
            return self._transitions(symbols, kind)
        written = np.zeros(len(symbols), dtype=getattr(self, kind).dtype)
        short = ~np.repeat(long, lengths)
        written[short] = self._transitions(symbols[short], kind)
        for begin, end in zip((ends - lengths)[long].tolist(), ends[long].tolist()):
            ids = self._library_ids(symbols[begin:end])
            written[begin - 1 + np.cumsum(self.sizes[ids])] = 1 if kind == "change" else ids
        return written

    def _transitions(self, symbols: np.ndarray, kind: str) -> np.ndarray:
        """Read ``symbols`` with the compiled machine."""
        written = np.zeros(len(symbols), dtype=getattr(self, kind).dtype)
        state, at = 1, 0
        while at < len(symbols):
            state = self._make_room(state)
            # A symbol is read twice at most and teaches one transition each time.
            stop = at + (self.slots // 8 * 7 - self.learned) // 2
            state = self._read(symbols[at:stop], state, getattr(self, kind), written[at:stop])
            at = stop
        return written

    def _symbols(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The texts' word bytes, with 256 added at each word's end, and the bounds of each text."""
        streams = []
        for text in texts:
            text = text or ""
            if _is_latin(text):  # and so in NFC
                pieces = self.latin_pieces.findall(text.lower())
            else:
                pieces = self.pieces.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())
            streams.append(" ".join([*pieces, ""]).encode("utf-8", "replace"))
        data = np.frombuffer(b"".join(streams), dtype=np.uint8)
        bounds = np.zeros(len(texts) + 1, dtype=np.int64)
        np.cumsum([len(s) for s in streams], out=bounds[1:])
        gaps = data == 32
        symbols = data.astype(np.int64)
        symbols[:-1][gaps[1:]] += 256
        kept = np.zeros(len(data) + 1, dtype=np.int64)
        np.cumsum(~gaps, out=kept[1:])
        return symbols[~gaps], kept[bounds]

    def _make_room(self, state: int) -> int:
        """Forget all states but ``state`` if there are many; return its number from now on."""
        if len(self.states) > MOST_STATES or self.learned > self.slots // 4:
            current = self.states[state]
            self._forget()
            return self._number(current)
        return state

    def _has_special(self, text: str | None) -> bool:
        return bool(text) and any(mark in text for mark in self.marks)

    def count(self, texts: Sequence[str | None]) -> np.ndarray:
        """Tokens of each text, as the tokenizer itself gives them without special tokens added."""
        special = np.zeros(len(texts), dtype=np.int64)
        texts = list(texts)
        for i, text in enumerate(texts):
            if self._has_special(text):
                texts[i], special[i] = self.special.subn(" ", text)
        symbols, bounds = self._symbols(texts)
        return per_text(self._outputs(symbols, "change"), bounds) + special

    def encode(self, texts: Sequence[str | None]) -> list[bytes]:
        """Token ids of each text, as little-endian 32-bit numbers; NULL is the empty text."""
        parts, first, between = [], [], {}
        for i, text in enumerate(texts):
            first.append(len(parts))
            if self._has_special(text):
                between[i] = [self.marks[m].to_bytes(4, "little") for m in self.special.findall(text)]
                parts.extend(self.special.split(text))
            else:
                parts.append(text)
        ids = self._encode_plain(parts)
        encoded = [ids[at] for at in first]
        for i, marks in between.items():
            rest = ids[first[i] + 1 : first[i] + 1 + len(marks)]
            encoded[i] += b"".join(mark + part for mark, part in zip(marks, rest))
        return encoded

    def _encode_plain(self, texts: Sequence[str | None]) -> list[bytes]:
        """Token ids of texts without special strings.

        Each symbol's output is the last token of the word so far.  Stepping back by that
        token's size from each word's end finds the word's tokens.
        """
        symbols, bounds = self._symbols(texts)
        last = self._outputs(symbols, "token")
        ends = np.flatnonzero(symbols > 255)
        starts = np.append(0, ends[:-1] + 1)[: len(ends)]
        chosen = np.zeros(len(symbols), dtype=bool)
        while len(ends):
            chosen[ends] = True
            ends = ends - self.sizes[last[ends]]
            more = ends >= starts
            ends, starts = ends[more], starts[more]
        ids = last[chosen].astype("<u4").tobytes()
        cuts = (4 * np.searchsorted(np.flatnonzero(chosen), bounds)).tolist()
        return [ids[a:b] for a, b in zip(cuts, cuts[1:])]


@lru_cache(maxsize=1)
def compiled(spec: str) -> Transducer:
    return Transducer(spec)


def count_tokens(
    df: DataFrame, tokenizer: str, text: str = "text", limit: int = 2048, keep: Sequence[str] | None = None
) -> DataFrame:
    """``df`` with ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    ``tokenizer`` is the path of a ``tokenizer.json`` on the driver.  Its text (a few
    megabytes at most) is sent to the tasks.  NULL counts as the empty text: no bytes, no
    tokens.  Special strings inside a text are single tokens, as in the tokenizer's default.
    Texts are counted whole, whatever their length; equal rows give equal results.
    """
    spec = df.sparkSession.sparkContext.broadcast(Path(tokenizer).read_text(encoding="utf-8"))

    def compute(texts: list[str | None]) -> list[pa.Array]:
        n_tokens = compiled(spec.value).count(texts)
        n_bytes = [len((t or "").encode("utf-8", "replace")) for t in texts]
        return [pa.array(n_bytes, pa.int64()), pa.array(n_tokens, pa.int64()), pa.array(n_tokens > limit)]

    return add_columns(df, text, compute, "n_bytes long, n_tokens long, over_limit boolean", keep)
