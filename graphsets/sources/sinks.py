"""Text outputs: node averages, shortest routes and similar pairs.

Each writer sorts globally (a range-partitioned sort, so every task writes one
ordered file and file-name order is line order), formats numbers as plain decimals,
and writes a new version folder under the given path (see
:mod:`graphsets.sources.text_lines`).  Writers return the folder written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphsets.functions.numbers import plain_decimal
from graphsets.sources.text_lines import read_numbered_folder, write_text_folder


def node_average_lines(averages: DataFrame) -> DataFrame:
    """``node<TAB>average`` lines in ascending node order."""
    return averages.orderBy("node").select(
        F.concat_ws("\t", F.col("node").cast("string"), plain_decimal(F.col("avg_weight"))).alias("line"))


def write_node_averages(averages: DataFrame, path: str) -> str:
    """Write ``node, avg_weight`` rows as ``node<TAB>average`` lines in node order."""
    return write_text_folder(node_average_lines(averages), path)


def shortest_path_lines(paths: DataFrame) -> DataFrame:
    """``node<TAB>distance<TAB>path`` lines in ascending node order."""
    return paths.orderBy("node").select(F.concat_ws(
        "\t", F.col("node").cast("string"), plain_decimal(F.col("distance")), F.col("path")).alias("line"))


def write_shortest_paths(paths: DataFrame, path: str) -> str:
    """Write ``node, distance, path`` rows as ``node<TAB>distance<TAB>path`` lines."""
    return write_text_folder(shortest_path_lines(paths), path)


def similar_pair_lines(pairs: DataFrame) -> DataFrame:
    """``(a,b)<TAB>similarity`` lines in ascending ``(a, b)`` order."""
    return pairs.orderBy("id_a", "id_b").select(F.concat(
        F.lit("("), F.col("id_a").cast("string"), F.lit(","), F.col("id_b").cast("string"),
        F.lit(")\t"), plain_decimal(F.col("similarity"))).alias("line"))


def write_similar_pairs(pairs: DataFrame, path: str) -> str:
    """Write ``id_a, id_b, similarity`` rows as ``(a,b)<TAB>similarity`` lines."""
    return write_text_folder(similar_pair_lines(pairs), path)


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """A written folder read back as ``line_no, line`` in folder order."""
    return read_numbered_folder(spark, folder)
