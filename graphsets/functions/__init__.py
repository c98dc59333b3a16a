"""Column-expression helpers.  All but the word normaliser are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from graphsets.functions.numbers import (
    ceil_times,
    is_decimal_text,
    is_integer_text,
    plain_decimal,
    ratio_at_least,
    threshold_fraction,
)
from graphsets.functions.text import split_fields

__all__ = [
    "ceil_times",
    "is_decimal_text",
    "is_integer_text",
    "plain_decimal",
    "ratio_at_least",
    "split_fields",
    "threshold_fraction",
]
