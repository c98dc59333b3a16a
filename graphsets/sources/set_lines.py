"""Parsing set-record text lines ``record_id token token ...``.

Lines are split on runs of white space; blank lines are skipped.  A record line is
an integer id followed by zero or more integer tokens, kept in line order with
repeats.  A line with any other field goes to the quarantine: ``bad_record_id`` when
the first field is not an integer, otherwise ``bad_token``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphsets.functions.numbers import is_integer_text
from graphsets.functions.text import with_fields

BAD_RECORD_ID = "bad_record_id"
BAD_TOKEN = "bad_token"


def classify_set_lines(lines: DataFrame) -> DataFrame:
    df = with_fields(lines).where(F.size("_f") > 0)
    tokens = F.slice(F.col("_f"), 2, F.greatest(F.size("_f") - 1, F.lit(1)))
    tokens_ok = F.forall(tokens, lambda x: is_integer_text(x))
    reason = F.when(~is_integer_text(F.get(F.col("_f"), 0)), F.lit(BAD_RECORD_ID)) \
        .when((F.size("_f") > 1) & ~tokens_ok, F.lit(BAD_TOKEN))
    return df.withColumn("_tokens", F.when(F.size("_f") > 1, tokens)
                         .otherwise(F.array().cast("array<string>"))) \
        .withColumn("reason", reason)


def parse_set_lines(lines: DataFrame) -> DataFrame:
    """Typed records ``file, line_no, record_id, tokens`` (array<bigint>), one per valid line."""
    df = classify_set_lines(lines).where(F.col("reason").isNull())
    return df.select("file", "line_no",
                     F.get(F.col("_f"), 0).cast("bigint").alias("record_id"),
                     F.col("_tokens").cast("array<bigint>").alias("tokens"))


def quarantine_set_lines(lines: DataFrame) -> DataFrame:
    """Non-blank lines that are not records: ``file, line_no, line, reason``."""
    return classify_set_lines(lines).where(F.col("reason").isNotNull()) \
        .select("file", "line_no", "line", "reason")
