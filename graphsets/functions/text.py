"""Splitting text lines into fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of spaces, tabs, carriage returns, line feeds, vertical tabs and form feeds.
WHITESPACE = r"[ \t\r\n\x0B\f]+"


def split_fields(line: Column) -> Column:
    """The whitespace-separated fields of a line, ignoring leading and trailing
    white space.  A blank or all-space line gives an empty array."""
    # Leading or trailing white space leaves an empty first or last piece; drop them.
    return F.filter(F.split(line, WHITESPACE), lambda x: x != "")


def with_fields(df, line_col: str = "line", name: str = "_f"):
    """``df`` plus ``name``: the fields of each line, computed once per row.

    The split sits in a generator (one-element ``explode``), which the optimizer does
    not inline into later projections and filters, so every field reference reads the
    same array instead of splitting the line again.
    """
    return df.select("*", F.explode(F.array(split_fields(F.col(line_col)))).alias(name))
