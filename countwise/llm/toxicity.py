"""Scoring texts for toxicity with a subsequence string kernel.

Two phrases are similar if they share letter sequences, even if other characters stand in
between: each shared sequence of four symbols counts, and counts less the more it is stretched.
So an insult is still found with letters inserted, left out or spaced apart.

A support vector machine is trained on phrases.  A label belongs to a whole text, so in a toxic
text the phrase that looks worst stands for it, and training and choosing alternate.  The
kernel is approximated with landmarks (the Nyström method).  As it is a sum over shared
sequences, the trained machine reduces to one weight per sequence, and a text of any length is
scored by adding up weights.  A text's score is that of its worst phrase.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countwise.llm.batches import add_columns, blocks, quoted

#: Most characters skipped inside a sequence, and how much each one takes off its weight.
MOST_SKIPPED = 3
DECAY = 0.85
#: Places in a phrase at which a sequence may begin.
PHRASE = 8
_GAPS = [g for g in product(range(MOST_SKIPPED + 1), repeat=3) if sum(g) <= MOST_SKIPPED]
_REACH = PHRASE + 3 + MOST_SKIPPED
_NONE = 31

# Symbols: letters 1 to 26, white space 27, the rest of ASCII 28. Other characters are their own symbols.
_SYMBOLS = np.full(128, 28, dtype=np.uint32)
_SYMBOLS[65:91] = _SYMBOLS[97:123] = np.arange(1, 27)
_SYMBOLS[[9, 10, 11, 12, 13, 32]] = 27

# Two symbols make a pair, two pairs a sequence. Pairs below 1024 are exact, the others hashed.
_PAIR_BITS = 11
_CODES = 1 << 2 * _PAIR_BITS
_EMPTY_PAIR = _NONE << 5 | _NONE

#: Sequences that hold an empty symbol, which stands between texts.
_EMPTY = np.zeros(1 << _PAIR_BITS, dtype=bool)
_EMPTY[_NONE << 5 : (_NONE + 1) << 5] = _EMPTY[_NONE : 1024 : 32] = True
_EMPTY = (_EMPTY[:, None] | _EMPTY).ravel()


def _pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The pairs of two arrays of symbols."""
    pairs = first << np.uint32(5) | second
    wide = (first | second) > 31
    a, b = first[wide], second[wide]
    hashed = (a * np.uint32(0x85EBCA6B) + b) * np.uint32(0x9E3779B1) >> np.uint32(22) | np.uint32(1024)
    pairs[wide] = np.where((a == _NONE) | (b == _NONE), np.uint32(_EMPTY_PAIR), hashed)
    return pairs


def _sequences(symbols: np.ndarray) -> Iterator[tuple[float, np.ndarray]]:
    """For every way to skip characters: its weight and the sequence from each place on."""
    n = len(symbols) - 3 - MOST_SKIPPED
    pairs = [_pairs(symbols[: len(symbols) - 1 - g], symbols[1 + g :]) for g in range(MOST_SKIPPED + 1)]
    for a, b, c in _GAPS:
        yield DECAY ** (a + b + c), pairs[a][:n] << np.uint32(_PAIR_BITS) | pairs[c][2 + a + b :][:n]


def _symbols(text: str) -> np.ndarray:
    """One symbol for each character of a text, upper and lower case alike."""
    if text.isascii():
        return _SYMBOLS[np.frombuffer(text.encode(), dtype=np.uint8)]
    points = np.frombuffer(text.casefold().encode("utf-32-le", "replace"), dtype="<u4")
    return np.where(points < 128, _SYMBOLS[np.minimum(points, 127)], points)


def _closed_up(symbols: np.ndarray) -> np.ndarray:
    """The symbols without single marks inside words, and then without the gaps between letters that stand alone.

    So an insult reads the same if its letters are parted by dots, and nearly so if by spaces.
    """
    letter = (symbols != 27) & (symbols != 28)
    inside = np.zeros(len(symbols), dtype=bool)
    inside[1:-1] = letter[:-2] & letter[2:]
    symbols = symbols[~inside | (symbols != 28)]
    letter = np.concatenate([[False] * 3, (symbols != 27) & (symbols != 28), [False] * 3])
    # A gap goes if the letters on both of its sides have no other neighbour.
    gap = letter[2:-4] & ~letter[1:-5] & ~letter[3:-3] & letter[4:-2] & ~letter[5:-1]
    return symbols[~gap]


def _with_letters_inserted(text: str, chooser: np.random.Generator) -> str:
    """The text with a chance letter in the middle of every word of more than three characters."""

    def changed(word: re.Match) -> str:
        at = int(chooser.integers(1, len(word[0])))
        return word[0][:at] + chr(int(chooser.integers(97, 123))) + word[0][at:]

    return re.sub(r"[^\W\d_]{4,}", changed, text)


def _joined(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The texts' symbols with enough empty ones between them, and where each text begins."""
    parts, starts, at = [], [], 0
    gap = np.full(_REACH, _NONE, dtype=np.uint32)
    for text in texts:
        symbols = _closed_up(_symbols(text or ""))
        parts += [symbols, gap]
        starts.append(at)
        at += len(symbols) + _REACH
    return np.concatenate([*parts, gap]), np.array(starts, dtype=np.int64)


def _worst(symbols: np.ndarray, starts: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's highest phrase score and where that phrase begins."""
    total = np.zeros(len(symbols) - 3 - MOST_SKIPPED, dtype=np.float32)
    for decay, codes in _sequences(symbols):
        total += np.float32(decay) * weights[codes]
    sums = np.append(0.0, np.cumsum(total, dtype=np.float64))
    phrases = sums[PHRASE:] - sums[:-PHRASE]
    best = np.maximum.reduceat(phrases, starts)
    text = np.searchsorted(starts, np.arange(len(phrases)), side="right") - 1
    at = np.flatnonzero(phrases == best[text])
    return best, at[np.searchsorted(at, starts)]


def _phrase_codes(symbols: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sequences of phrases, one row per phrase, and the weight of each column."""
    cut = symbols[at[:, None] + np.arange(_REACH)]
    codes, decays = [], []
    for place in range(PHRASE):
        for a, b, c in _GAPS:
            i, j, k = place + 1 + a, place + 2 + a + b, place + 3 + a + b + c
            codes.append(_pairs(cut[:, place], cut[:, i]) << np.uint32(_PAIR_BITS) | _pairs(cut[:, j], cut[:, k]))
            decays.append(DECAY ** (a + b + c))
    rows = np.stack(codes, axis=1)
    rows[_EMPTY[rows]] = _NONE
    return rows, np.array(decays, dtype=np.float32)


def _support_vector_machine(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights of a linear machine with squared hinge loss; the last column of ``x`` should be 1.

    Both classes count the same in all, however many phrases each has.  ``ridge`` is measured in
    toxic phrases: a trait that fewer of them share hardly counts.
    """
    cost = np.where(y > 0, (y < 0).sum() / (y > 0).sum(), 1.0)
    weights, inside = np.zeros(x.shape[1]), np.ones(len(y), dtype=bool)
    for _ in range(50):
        own = x[inside]
        weighed = (own * cost[inside, None]).T
        weights = np.linalg.solve(weighed @ own + ridge * cost.max() * np.eye(x.shape[1]), weighed @ y[inside])
        now = y * (x @ weights) < 1
        if (now == inside).all():
            break
        inside = now
    return weights


class ToxicityModel(NamedTuple):
    """A weight for each sequence of four symbols, and how a phrase's score becomes a probability."""

    weights: np.ndarray
    slope: float
    shift: float

    def score(self, texts: Sequence[str | None]) -> np.ndarray:
        """The probability, from 0 to 1, that each text is toxic."""
        best, _ = _worst(*_joined(texts), self.weights)
        return 1 / (1 + np.exp(-np.clip(self.slope * best + self.shift, -500, 500)))


def _first_weights(texts: Sequence[str | None], toxic: np.ndarray) -> np.ndarray:
    """Weigh unbroken sequences by how many toxic texts hold them, and how much rarer others do."""
    holds = np.zeros((2, _CODES), dtype=np.float32)
    for text, label in zip(texts, toxic.tolist()):
        symbols, _ = _joined([text])
        holds[int(label)][np.unique(next(_sequences(symbols))[1])] += 1
    share = (holds + 0.5) / (np.array([[(~toxic).sum()], [toxic.sum()]], dtype=np.float32) + 1)
    return np.where(_EMPTY, 0, np.maximum(0, share[1] * np.log(share[1] / share[0]))).astype(np.float32)


def fit_toxicity(
    texts: Sequence[str | None], toxic: Sequence[bool], landmarks: int = 256, rounds: int = 4, seed: int = 7
) -> ToxicityModel:
    """Train on whole texts with a label each.

    Two texts of three train the machine; the rest set the probabilities.  Without texts of
    both labels every text scores one half.
    """
    toxic = np.asarray(toxic, dtype=bool)
    order = np.random.default_rng(seed).permutation(len(toxic))
    texts, toxic = [texts[i] for i in order], toxic[order]
    held = np.arange(len(toxic)) % 3 == 2
    # Toxic texts count a second time with letters inserted, so that such changes are learnt too.
    changer = np.random.default_rng(seed)
    texts += [_with_letters_inserted(t or "", changer) for t, bad in zip(texts, toxic.tolist()) if bad]
    held, toxic = np.append(held, held[toxic]), np.append(toxic, toxic[toxic])
    fit = [t for t, h in zip(texts, held) if not h]
    labels = toxic[~held]
    if labels.all() or not labels.any():
        return ToxicityModel(np.zeros(_CODES, dtype=np.float32), 1.0, 0.0)
    chooser = np.random.default_rng(seed)
    weights = _first_weights(fit, labels)
    sizes = np.array([len(t or "") for t in texts])
    harmless: list[np.ndarray] = []
    for _ in range(rounds):
        worst, other = [], []
        for start, end in blocks(sizes[~held], 1 << 20):
            symbols, starts = _joined(fit[start:end])
            worst.append(_phrase_codes(symbols, _worst(symbols, starts, weights)[1])[0])
            room = np.diff(np.append(starts, len(symbols) - _REACH)) - _REACH
            anywhere = starts + (chooser.random(len(starts)) * np.maximum(room, 1)).astype(np.int64)
            other.append(_phrase_codes(symbols, anywhere)[0][~labels[start:end]])
        decays = _phrase_codes(np.full(_REACH, 1, dtype=np.uint32), np.zeros(1, dtype=np.int64))[1]
        codes = np.concatenate(worst)
        # Harmless phrases: the worst ones of clean texts, from earlier rounds too, and any others.
        harmless += [codes[~labels], np.concatenate(other)]
        phrases = np.concatenate([codes[labels], *harmless])
        y = np.where(np.arange(len(phrases)) < labels.sum(), 1.0, -1.0)
        half = [chooser.permutation(np.flatnonzero(y == s))[: landmarks // 2] for s in (1, -1)]
        marks = phrases[np.concatenate(half)]
        kernel = np.empty((len(phrases), len(marks)), dtype=np.float32)
        table = np.zeros(_CODES, dtype=np.float32)
        for j, mark in enumerate(marks):
            np.add.at(table, mark, decays)
            table[_NONE] = 0
            kernel[:, j] = table[phrases] @ decays
            table[mark] = 0
        values, vectors = np.linalg.eigh(kernel[np.concatenate(half)].astype(np.float64))
        kept = values > 1e-3 * values[-1]
        root = vectors[:, kept] / np.sqrt(values[kept])
        scale = np.sqrt(values[-1] / len(marks))
        x = np.column_stack([kernel @ root / scale, np.ones(len(phrases))])
        machine = _support_vector_machine(x, y)
        weights = np.zeros(_CODES, dtype=np.float32)
        for mark, a in zip(marks, root @ machine[:-1] / scale):
            np.add.at(weights, mark, a * decays)
        weights[_EMPTY] = 0  # no phrase reaches beyond its text
    raw = np.zeros(len(texts))
    for start, end in blocks(sizes, 1 << 20):
        raw[start:end] = _worst(*_joined(texts[start:end]), weights)[0]
    return ToxicityModel(weights, *_probabilities(raw[held], toxic[held]))


def _probabilities(raw: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a logistic curve through the held-back scores."""
    if toxic.all() or not toxic.any():
        return 4.0, -2.0
    low = np.median(raw[~toxic])
    width = max(np.quantile(raw[toxic], 0.75) - low, raw.std(), 1e-6)
    x = np.column_stack([(raw - low) / width, np.ones(len(raw))])
    target = np.where(toxic, (toxic.sum() + 1) / (toxic.sum() + 2), 1 / ((~toxic).sum() + 2))
    usual = np.array([8.0, -4.0])  # keeps the curve steady where few scores are held back

    def loss(line: np.ndarray) -> float:
        odds = x @ line
        return float((np.logaddexp(0, odds) - target * odds).sum() + 0.025 * ((line - usual) ** 2).sum())

    line = usual
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(x @ line, -50, 50)))
        bend = (x.T * (chance * (1 - chance))) @ x + 0.05 * np.eye(2)
        step = np.linalg.solve(bend, x.T @ (target - chance) - 0.05 * (line - usual))
        while loss(line + step) > loss(line) and np.abs(step).max() > 1e-9:
            step = step / 2
        line = line + step
    slope = max(line[0], 1e-3) / width
    return float(slope), float(line[1] - slope * low)


def labelled_sample(documents: DataFrame, labels: DataFrame, key: str, label: str, text: str, most: int = 2000) -> DataFrame:
    """``text, toxic`` for at most ``most`` labelled documents of each class, chosen by a hash of the key.

    Labels that are NULL are left out.  The keys are chosen first, so only the chosen
    documents' texts move.
    """
    order = F.xxhash64(F.col(quoted(key)))
    chosen = None
    for value in (0, 1):
        some = labels.where(F.col(quoted(label)) == value).orderBy(order, quoted(key)).limit(most)
        chosen = some if chosen is None else chosen.unionByName(some)
    chosen = chosen.select(F.col(quoted(key)).alias("_chosen"), (F.col(quoted(label)) == 1).alias("toxic"))
    rows = documents.select(F.col(quoted(key)).alias("_key"), F.col(quoted(text)).alias("text"))
    return rows.join(F.broadcast(chosen), F.col("_key") == F.col("_chosen")).orderBy("_key", "text").select("text", "toxic")


def learn_toxicity(sample: DataFrame) -> ToxicityModel:
    """Train on a bounded table of ``text, toxic``, which is collected to the driver."""
    rows = sample.collect()
    return fit_toxicity([r.text for r in rows], [r.toxic for r in rows])


def score_toxicity(
    df: DataFrame, model: ToxicityModel, text: str = "text", least: float = 0.7, keep: Sequence[str] | None = None
) -> DataFrame:
    """``df`` with ``score`` (0 to 1) and ``predicted`` (1 from ``least`` on, else 0).

    Whole texts are scored, from the text alone.  NULL and empty texts get the score of a text
    without any known phrase.  Existing columns with these names are replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(tuple(model))

    def compute(texts: list[str | None]) -> list[pa.Array]:
        score = ToxicityModel(*shared.value).score(texts)
        return [pa.array(score, pa.float64()), pa.array((score >= least).astype(np.int32), pa.int32())]

    return add_columns(df, text, compute, "score double, predicted int", keep)
