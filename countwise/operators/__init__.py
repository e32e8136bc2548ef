"""Operators: plain functions from DataFrames to DataFrames."""

from countwise.operators.text import distinct_lines, explode_tokens, tokenize, word_count
from countwise.operators.keyed import merge_counts, sort_by_key, sum_by_key
from countwise.operators.joins import (
    inner_join,
    inner_join_partitioned,
    join_cardinality,
    join_key_multiplicity,
)
from countwise.operators.ranking import top_k, top_k_per_group

__all__ = [
    "distinct_lines",
    "tokenize",
    "explode_tokens",
    "word_count",
    "sum_by_key",
    "merge_counts",
    "sort_by_key",
    "inner_join",
    "inner_join_partitioned",
    "join_cardinality",
    "join_key_multiplicity",
    "top_k",
    "top_k_per_group",
]
