"""Parsing edge-list text lines ``edge_id src dst weight`` into a typed edge table.

Lines are split on runs of white space; blank lines are neither edges nor errors.
A line is an edge when it has 3 or 4 fields, integer source and destination, and,
with 4 fields, a decimal weight.  A 3-field line is an edge with a NULL weight.
The first field is an optional identifier: NULL when it is not an integer.
Every other non-blank line goes to the quarantine with a reason.

Reachability ignores weights, so it uses a looser rule (:func:`parse_unweighted_edges`):
any line with at least 3 fields whose fields 2 and 3 are integers is an edge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphsets.functions.numbers import is_decimal_text, is_integer_text
from graphsets.functions.text import with_fields

TOO_FEW = "too_few_fields"
TOO_MANY = "too_many_fields"
BAD_NUMBER = "bad_number"


def _with_fields(lines: DataFrame) -> DataFrame:
    return with_fields(lines).withColumn("_n", F.size("_f")).where(F.col("_n") > 0)


def _reason(f, n):
    src_ok = is_integer_text(F.get(f, 1))
    dst_ok = is_integer_text(F.get(f, 2))
    weight_ok = (n == 3) | is_decimal_text(F.get(f, 3))
    return F.when(n < 3, F.lit(TOO_FEW)) \
        .when(n > 4, F.lit(TOO_MANY)) \
        .when(~(src_ok & dst_ok & weight_ok), F.lit(BAD_NUMBER))


def classify_edge_lines(lines: DataFrame) -> DataFrame:
    """Every non-blank line with its fields and ``reason`` (NULL for a valid edge)."""
    df = _with_fields(lines)
    return df.withColumn("reason", _reason(F.col("_f"), F.col("_n")))


def _typed(df: DataFrame) -> DataFrame:
    f = F.col("_f")
    first = F.get(f, 0)
    return df.select(
        "file", "line_no",
        F.when(is_integer_text(first), first.try_cast("bigint")).alias("edge_id"),
        F.get(f, 1).cast("bigint").alias("src"),
        F.get(f, 2).cast("bigint").alias("dst"),
        F.when(F.col("_n") == 4, F.get(f, 3).cast("double")).alias("weight"),
    )


def parse_edge_lines(lines: DataFrame) -> DataFrame:
    """Typed edges ``file, line_no, edge_id, src, dst, weight``, one per valid line."""
    return _typed(classify_edge_lines(lines).where(F.col("reason").isNull()))


def quarantine_edge_lines(lines: DataFrame) -> DataFrame:
    """Non-blank lines that are not edges: ``file, line_no, line, reason``."""
    return classify_edge_lines(lines).where(F.col("reason").isNotNull()) \
        .select("file", "line_no", "line", "reason")


def split_edge_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both outputs from one classification: ``(edges, quarantine)``.  Persist
    ``lines`` first when both are written, so the text is parsed once."""
    classified = classify_edge_lines(lines)
    good = _typed(classified.where(F.col("reason").isNull()))
    bad = classified.where(F.col("reason").isNotNull()).select("file", "line_no", "line", "reason")
    return good, bad


def classify_unweighted_edge_lines(lines: DataFrame) -> DataFrame:
    """Lines for reachability: valid with >= 3 fields and integer fields 2 and 3."""
    df = _with_fields(lines)
    f, n = F.col("_f"), F.col("_n")
    reason = F.when(n < 3, F.lit(TOO_FEW)) \
        .when(~(is_integer_text(F.get(f, 1)) & is_integer_text(F.get(f, 2))), F.lit(BAD_NUMBER))
    return df.withColumn("reason", reason)


def parse_unweighted_edges(lines: DataFrame) -> DataFrame:
    """``file, line_no, src, dst`` for every line that names two integer endpoints."""
    df = classify_unweighted_edge_lines(lines).where(F.col("reason").isNull())
    return df.select("file", "line_no",
                     F.get(F.col("_f"), 1).cast("bigint").alias("src"),
                     F.get(F.col("_f"), 2).cast("bigint").alias("dst"))


def quarantine_unweighted_edge_lines(lines: DataFrame) -> DataFrame:
    return classify_unweighted_edge_lines(lines).where(F.col("reason").isNotNull()) \
        .select("file", "line_no", "line", "reason")
