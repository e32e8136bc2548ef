"""Parsing of count-file lines written as ``word<TAB>count``.

A line is valid when it is not NULL, holds exactly one tab, the text before the
tab is non-empty, and the text after it is an optional ``-`` followed by ASCII
digits only, with a value that fits a signed 64-bit integer.  Everything else
(no tab, two tabs, empty word, empty count, a space or ``+`` around the count, a
trailing CR, a decimal count, a count beyond 64 bits, an empty line) is invalid.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional minus sign, then ASCII digits to the very end (\z, so a trailing
# line terminator does not match the way "$" would).
COUNT_VALUE_PATTERN = r"^-?[0-9]+\z"


def parse_count_line(col: Column | str) -> Column:
    """STRUCT<word STRING, cnt BIGINT> for a valid line, NULL for an invalid one.

    The digits are checked by pattern before the cast, because a string-to-long
    cast alone would accept surrounding white space and a leading ``+``.  The
    cast is a ``try_cast`` so that a value beyond 64 bits becomes NULL (invalid)
    instead of failing the job.
    """
    line = F.col(col) if isinstance(col, str) else col
    parts = F.split(line, "\t", -1)
    # try_element_at: the count may be missing, and under ANSI rules a plain
    # element_at would fail the job even though the size check rejects the line.
    word = F.try_element_at(parts, F.lit(1))
    digits = F.try_element_at(parts, F.lit(2))
    parsed = digits.try_cast("long")
    valid = (
        line.isNotNull()
        & (F.size(parts) == 2)
        & (word != "")
        & digits.rlike(COUNT_VALUE_PATTERN)
        & parsed.isNotNull()
    )
    return F.when(valid, F.struct(word.alias("word"), parsed.alias("cnt")))
