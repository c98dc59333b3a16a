"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents that the stage before left, and the folder of
tables, and returns documents again, the last one the packed pieces.  ``run`` writes what a
stage returns as Parquet under the session's checkpoint folder and reads it back for the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphsets.config import join_path, new_run_folder
from graphsets.llm.contamination import find_items
from graphsets.llm.near_duplicates import near_duplicates
from graphsets.llm.packing import pack_documents
from graphsets.llm.quality_rules import judge_quality
from graphsets.llm.repeated_passages import remove_repeats
from graphsets.sources.tables import read_table

#: Bytes from which on a passage that occurs twice is removed; fifty words have more.
PASSAGE_BYTES = 200
#: A document goes when this share of its words stands in benchmark items.
MOST_OVERLAP = 0.05
SEQUENCE_TOKENS = 2048


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the quality rules keep."""
    return judge_quality(docs).where("kept").select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, and all others.

    The one with the smallest id stays, those without an id coming last; of rows that share
    this id, the one whose text has the smallest hash.  Rows are grouped by their texts only,
    so unrelated texts under one id all stay, and so do documents without words.
    """
    has_words = F.coalesce(F.col("text"), F.lit("")).rlike("[^ \\t\\n\\x0B\\f\\r]")
    keyed = docs.where(has_words).withColumn(
        "_key", F.struct(F.isnull("doc_id").alias("nameless"), "doc_id", F.xxhash64("text").alias("text_key")))
    kept = near_duplicates(keyed.select(F.col("_key").alias("doc_id"), "text")).where("kept").select(F.col("doc_id").alias("_key")).distinct()
    return keyed.dropDuplicates(["_key"]).join(kept, "_key", "left_semi").select(*docs.columns).unionByName(docs.where(~has_words))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents without the passages that occur more than once.

    A character of which only some bytes would be left goes as a whole.
    """
    left = remove_repeats(docs, PASSAGE_BYTES)
    text = F.when(F.size("spans") == 0, F.col("text")).otherwise(
        F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("�"), F.lit("")))
    return left.withColumn("text", text).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) \
        .select(*docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of which less than ``MOST_OVERLAP`` stands in benchmark items.

    Each row is judged by its own text, whatever its ``doc_id``.
    """
    keyed = docs.withColumn("_key", F.xxhash64("text"))
    found = find_items(keyed.select(F.col("_key").alias("doc_id"), "text"), read_table(spark, sf_dir, "benchmark"))
    n_hit = F.aggregate("hits", F.lit(0).cast("bigint"), lambda n, h: n + h["end"] - h["begin"])
    copies = found.where((n_hit > 0) & (n_hit >= MOST_OVERLAP * F.col("n_words"))).select(F.col("doc_id").alias("_key")).distinct()
    return keyed.join(copies, "_key", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents and their places in the training sequences."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(docs, vocabulary, end_id=0, size=SEQUENCE_TOKENS)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", drop_repeated_passages),
    ("benchmark copies", drop_benchmark_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take the table ``documents`` of a folder through all stages."""
    folder, docs = new_run_folder(spark, "corpus"), read_table(spark, sf_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(join_path(folder, f"stage={i}"))
        docs = spark.read.parquet(join_path(folder, f"stage={i}"))
    return docs
