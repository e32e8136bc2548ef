"""Filtering documents by quality with rules that vote, weighed by weak supervision.

Each rule looks at one property of a text and votes to keep it, to reject it, or abstains.  No
rule decides alone.  Expectation-maximisation estimates from the votes over the whole corpus
how often each rule is right, without any labels, and a document's votes then give its
probability of being good.

Only the counts of distinct vote patterns are needed for the estimate.  There are at most
3 to the power of the number of rules, however large the corpus is.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countwise.llm.batches import add_columns, keep_rows
from countwise.llm.words import byte_table, find_words, mix, per_text

WORD_BYTES = byte_table(b"\x20\x09\x0a\x0b\x0c\x0d")
SPACES = " \t\n\v\f\r"
#: Words of a window that counts as repeated if a text holds it twice.
WINDOW = 8
_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", dtype=np.uint8))
_CAPITAL = (np.arange(256) >= 65) & (np.arange(256) <= 90)
#: ASCII letters, and the first byte of every other character beyond ASCII.
_LETTER = _CAPITAL | ((np.arange(256) >= 97) & (np.arange(256) <= 122)) | (np.arange(256) >= 0xC0)
_MARK = np.isin(np.arange(256), np.frombuffer(b"!?", dtype=np.uint8))

MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_letters long, n_capitals long, n_marks long, n_plain_words long"
)

BASE_FAILED = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"


def measure(texts: Sequence[str | None]) -> list[pa.Array]:
    """The columns of ``MEASURES`` for each text."""
    words = find_words(list(texts), WORD_BYTES)
    data, bounds, first = words.data, words.offsets, words.first
    in_words = np.zeros(len(data) + 1, dtype=np.int8)
    in_words[words.starts] += 1
    in_words[words.ends] -= 1
    characters = (np.cumsum(in_words[:-1]) > 0) & (data & 0xC0 != 0x80)
    # A window's hash holds its text's number, so only repeats within a text are equal.
    n_words = np.diff(first)
    text = np.repeat(np.arange(len(texts)), n_words)
    repeated = np.zeros(len(text), dtype=np.int64)
    n = len(text) - WINDOW + 1
    if n > 0:
        window = mix(text[:n].astype(np.uint64) + np.uint64(1))
        for k in range(WINDOW):
            window = window * np.uint64(0xD6E8FEB86659FD93) + words.hashes[k : k + n]
        at = np.flatnonzero(text[:n] == text[WINDOW - 1 :])
        order = at[np.argsort(window[at], kind="stable")]
        same = window[order[1:]] == window[order[:-1]]
        twice = np.union1d(order[1:][same], order[:-1][same])
        change = np.zeros(len(text) + 1, dtype=np.int64)
        change[twice] += 1
        np.subtract.at(change, twice + WINDOW, 1)
        repeated = (np.cumsum(change[:-1]) > 0).astype(np.int64)
    copies = []
    for t in texts:
        lines = [line for line in (t or "").split("\n") if line.strip(SPACES)]
        copies.append(len(lines) - len(set(lines)))
    counts = [per_text(x, bounds) for x in (characters, _SYMBOL[data], _LETTER[data], _CAPITAL[data], _MARK[data])]
    letters = np.append(0, np.cumsum(_LETTER[data]))
    points = np.append(0, np.cumsum(characters))
    inner = (points[words.ends] - points[words.starts]) - (letters[words.ends] - letters[words.starts])
    plain = per_text((inner <= 1) & (letters[words.ends] > letters[words.starts]), first)
    columns = [n_words, counts[0], counts[1], copies, per_text(repeated, first), *counts[2:], plain]
    return [pa.array(c, pa.int64()) for c in columns]


def _vote(value: str, keep: str | None, reject: str) -> Column:
    """1 where ``value`` is within ``keep``, -1 within ``reject``, and 0 elsewhere."""
    kept = f"WHEN {value} {keep} THEN 1 " if keep else ""
    return F.expr(f"CASE WHEN {value} {reject} THEN -1 {kept}ELSE 0 END")


def default_rules() -> dict[str, Column]:
    """Each rule's vote from a text's measures: 1 keeps, -1 rejects, 0 abstains.

    The first three judge what prose looks like.  The others know one fault each, whose
    absence says nothing.
    """
    return {
        "few_symbols": _vote("n_symbols / greatest(n_words, 1)", "<= 0.05", ">= 0.2"),
        "mostly_letters": _vote("n_letters / greatest(word_chars, 1)", ">= 0.94", "<= 0.88"),
        "plain_words": _vote("n_plain_words / greatest(n_words, 1)", ">= 0.9", "<= 0.75"),
        "long_words": _vote("word_chars / greatest(n_words, 1)", None, ">= 12"),
        "equal_lines": _vote("n_dup_lines / greatest(n_words, 1)", None, ">= 0.05"),
        "capitals": _vote("n_capitals / greatest(n_letters, 1)", None, ">= 0.4"),
        "marks": _vote("n_marks / greatest(n_words, 1)", None, ">= 0.3"),
    }


class VoteModel(NamedTuple):
    """The share of good texts, and how often each rule casts each vote on good and bad ones."""

    good: float
    votes: dict[str, dict[int, tuple[float, float]]]

    def log_odds(self, rules: Mapping[str, Column]) -> Column:
        """Logarithm of the odds that a text is good, from its votes.  An abstention says nothing."""
        total = F.lit(math.log(self.good / (1 - self.good)))
        for name, vote in rules.items():
            chances = self.votes[name]
            total = total + F.when(vote == 1, math.log(chances[1][0] / chances[1][1])).when(
                vote == -1, math.log(chances[-1][0] / chances[-1][1])
            ).otherwise(0.0)
        return total


def fit_votes(patterns: np.ndarray, counts: np.ndarray, names: Sequence[str], rounds: int = 100) -> VoteModel:
    """Estimate a ``VoteModel`` from distinct rows of votes and how often each occurs.

    Rules start out as right in four votes of five.  They are assumed to be right more often
    than not, so accuracies stay above one half; that keeps good and bad from trading places.
    Every count starts with one imagined vote, so no chance is 0 or 1.
    """
    good, accuracy = 0.8, np.full((len(names), 2), 0.8)  # on good texts, on bad texts
    keeps, rejects = patterns == 1, patterns == -1
    for _ in range(rounds):
        odds = math.log(good / (1 - good))
        odds = odds + keeps @ np.log(accuracy[:, 0] / (1 - accuracy[:, 1]))
        odds = odds + rejects @ np.log((1 - accuracy[:, 0]) / accuracy[:, 1])
        chance = 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
        on_good, on_bad = counts * chance, counts * (1 - chance)
        good = (on_good.sum() + 4) / (counts.sum() + 5)
        accuracy[:, 0] = (on_good @ keeps + 4) / (on_good @ (keeps | rejects) + 5)
        accuracy[:, 1] = (on_bad @ rejects + 4) / (on_bad @ (keeps | rejects) + 5)
        accuracy = np.clip(accuracy, 0.51, 1 - 1e-6)
    votes = {
        name: {1: (float(a), float(1 - b)), -1: (float(1 - a), float(b))} for name, (a, b) in zip(names, accuracy)
    }
    return VoteModel(float(good), votes)


def learn_votes(measured: DataFrame, rules: Mapping[str, Column]) -> VoteModel:
    """Fit the model to the votes on all rows of ``measured`` that do not fail outright.

    ``measured`` is a table with the columns of ``MEASURES``.
    """
    votes = [vote.cast("int").alias(name) for name, vote in rules.items()]
    patterns = measured.where(f"NOT ({BASE_FAILED})").select(*votes).groupBy(*rules).count().collect()  # at most 3 ^ rules rows
    found = np.array([[row[name] for name in rules] for row in patterns], dtype=np.int64).reshape(-1, len(rules))
    return fit_votes(found, np.array([row["count"] for row in patterns], dtype=float), list(rules))


def add_measures(df: DataFrame, text: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """``df`` with the columns of ``MEASURES`` for ``text``; a NULL text measures 0 throughout."""
    return add_columns(df, text, measure, MEASURES, keep)


def add_verdict(measured: DataFrame, model: VoteModel, rules: Mapping[str, Column], least: float = 0.5) -> DataFrame:
    """``measured`` with ``base_failed, p_good, kept``.

    A text of fewer than 20 words, or with more than 30 % of its words in repeated windows,
    fails whatever the votes say.  Others are kept if they are good with a probability of
    ``least`` or more.
    """
    return (
        measured.withColumn("base_failed", F.expr(BASE_FAILED))
        .withColumn("p_good", 1 / (1 + F.exp(-model.log_odds(rules))))
        .withColumn("kept", ~F.col("base_failed") & (F.col("p_good") >= least))
    )


def score_quality(df: DataFrame, text: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """``df`` with each text's measures and the verdict of the default rules.

    The votes are counted over all rows of ``df`` before any row is judged.  The measures are
    kept in a checkpoint meanwhile, so every text is read once; ``keep`` should leave long
    columns out.  Kept columns with the name of a result are replaced.  An empty table gives
    an empty result.
    """
    rules = default_rules()
    results = {"base_failed", "p_good", "kept"}
    kept = [c for c in (df.columns if keep is None else keep) if c.lower() not in results]
    measured = add_measures(df, text, kept).checkpoint()
    return add_verdict(measured, learn_votes(measured, rules), rules)


def keep_good(df: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``df`` that ``score_quality`` keeps, with their own columns only.

    The texts are measured twice, once for the votes and once for the verdict, which is
    cheaper than writing them or moving them through a shuffle.
    """
    rules = default_rules()
    model = learn_votes(add_measures(df, text, keep=[]), rules)
    return keep_rows(df, text, lambda rows: add_verdict(add_measures(rows, "text", ["row"]), model, rules), "kept")
