"""Whitespace tokenizer with exactly five delimiters.

A token is a maximal run of characters other than space (U+0020), tab (U+0009),
line feed (U+000A), carriage return (U+000D) and form feed (U+000C).  Tokens are
kept exactly as written: no case folding, punctuation stripping or Unicode
normalisation, and vertical tab, no-break space and ideographic space stay inside
a token.  Because LF and CR are delimiters, a whole document tokenizes to the same
tokens as its lines.

``split(col, r"\\s+")`` is deliberately not used: it yields empty tokens at the
edges and also splits on vertical tab.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The tokenizer's delimiters: space, tab, LF, CR, form feed.
TOKEN_PATTERN = r"[^ \t\n\r\f]+"


def _as_col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def tokens(col: Column | str) -> Column:
    """ARRAY<STRING> of the tokens of ``col`` in order, repeats kept; NULL for NULL."""
    return F.regexp_extract_all(_as_col(col), F.lit(TOKEN_PATTERN), 0)


def token_count(col: Column | str) -> Column:
    """BIGINT number of tokens of ``col``; NULL for NULL text, 0 for blank text."""
    return F.array_size(tokens(col)).cast("long")
