"""Column expressions shared by the operators."""

from countwise.functions.tokens import TOKEN_PATTERN, token_count, tokens
from countwise.functions.countlines import COUNT_VALUE_PATTERN, parse_count_line

__all__ = ["TOKEN_PATTERN", "tokens", "token_count", "COUNT_VALUE_PATTERN", "parse_count_line"]
