"""The corpus operators applied to the tables ``documents``, ``pages`` and ``benchmark`` of
a folder, each over all rows.

Vocabulary files are looked for in the folder that ``TOKENIZER_DIR`` names, unless one is
given; every executor must be able to read them.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphsets.config import join_path, new_run_folder
from graphsets.llm import alignment, contamination, license_scan, main_text, near_duplicates, packing, personal_data, quality_rules, repeated_passages, token_counts, token_files, url_filter, whitening
from graphsets.sources.tables import read_table

#: Verdicts for whole domains and parts of sites.
URL_RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
             ("allow", "com/fr/"), ("block", "com/de/"))
#: Hosts with such a word in their name are on the block list.
UNWANTED_HOST_WORDS = ("ads", "adult", "bets", "casino", "pills", "porn", "spam", "track", "xxx")

#: The most tokens that a document may have to fit a model's context.
TOKEN_LIMIT = 4096


def _vocabulary(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """``page_id, host, path, rule, verdict``: which pages may be used, by host and path rules,
    then by the block list of hosts."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    listed = url_filter.hosts_named(pages, UNWANTED_HOST_WORDS)
    return url_filter.url_verdicts(pages, listed, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document names or states.

    ``n_base`` counts the places of licence names, ``first_word`` and ``last_word`` are the
    first and last of them, ``base_labels`` what they name; ``labels`` adds the licences whose
    notice a block of the text resembles, ``score`` being the best resemblance.
    """
    found = license_scan.scan_licenses(read_table(spark, folder, "documents"))
    labels = lambda *lists: F.array_join(F.array_sort(F.array_distinct(F.concat(*lists))), ",")
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("bigint").alias("n_base"),
        F.array_min("phrases.word").alias("first_word"), F.array_max("phrases.word").alias("last_word"),
        labels(F.col("phrases.label")).alias("base_labels"),
        labels(F.col("phrases.label"), F.col("notices.label")).alias("labels"),
        F.coalesce(F.array_max("notices.score"), F.lit(0.0)).alias("score"))


def token_file_checksums(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of all documents, read back from the token file
    that they are written to."""
    files = new_run_folder(spark, "token-files")
    token_files.write_token_files(read_table(spark, folder, "documents"), _vocabulary("byte_bpe_50k.json", tokenizers), files, end_id=2)
    return token_files.checksums(token_files.read_token_files(spark, files))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    docs = read_table(spark, folder, "documents")
    judged = quality_rules.judge_quality(docs.select([c for c in ("doc_id", "text", "lang") if c in docs.columns]))
    return judged.select("doc_id", *[F.col("stats")[c].alias(c) for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")], "base_failed", "kept")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """``page_id, url, text, n_chars``: the main text of every page."""
    return main_text.extract_main_text(read_table(spark, folder, "pages"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents grouped by a similarity of 0.85 or more of their shingles of three words."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"), shingle_words=3, percent=85)


def packed_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, one row per piece."""
    return packing.pack_documents(read_table(spark, folder, "documents"), _vocabulary("byte_bpe_50k.json", tokenizers), end_id=0)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What removing every passage of 400 bytes or more that occurs twice leaves of each document."""
    left = repeated_passages.remove_repeats(read_table(spark, folder, "documents").select("doc_id", "text"), length=400)
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    return left.select("doc_id", n_bytes.alias("n_bytes"), (n_bytes - F.octet_length("kept")).alias("n_removed"),
                       F.size("spans").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands in benchmark items: ``n_hit`` of its ``n_words`` lie in
    shared windows of 13 words; it is ``contaminated`` when that is a twentieth or more."""
    found = contamination.find_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    n_hit = F.aggregate("hits", F.lit(0).cast("bigint"), lambda n, h: n + h["end"] - h["begin"])
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ",").cast("binary"), 256).alias("items_sha256"),
        ((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).alias("contaminated"))


def document_token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Exact token counts of all documents, and which exceed ``TOKEN_LIMIT``."""
    return token_counts.count_tokens(read_table(spark, folder, "documents"), _vocabulary("piece_bpe_32k.model", tokenizers), TOKEN_LIMIT)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error``: every embedding along
    the eight directions of greatest variance.

    Entries are first rounded down to steps of 1/1024 and stored as positive integers, so that sums are
    exact and do not depend on the order of rows.  Embeddings with missing or infinite entries are left out.
    """
    table = read_table(spark, folder, "embeddings")
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * 1024) + 100_000)
    found, facts = whitening.whiten(
        table.select("vec_id", F.when(whitening.usable(F.col("embedding")), steps).alias("embedding")), components=8)
    number = lambda value, kind: F.lit(value).cast(kind)
    explained = F.array(*map(F.lit, facts["explained"])).cast("array<double>")
    return found.select("vec_id", "deviation", F.posexplode("whitened").alias("i", "whitened")).select(
        "vec_id", (F.col("i") + 1).alias("component"), number(facts["n"], "long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("i")).alias("explained"), number(facts["identity_error"], "double").alias("identity_error"))


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def aligned_tokenizers(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How two tokenizers cut every document: ``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum`` and a checksum of
    the groups of tokens between the places where both cut."""
    return alignment.align_tokens(
        read_table(spark, folder, "documents"), _vocabulary("byte_bpe_50k.json", tokenizers), _vocabulary("piece_bpe_32k.model", tokenizers),
        groups_as=_sha256).withColumnRenamed("groups", "groups_sha256")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document has personal data.

    ``n_email, n_ip, n_card, n_phone`` count addresses and numbers and ``base_sha256`` is a checksum of their places;
    ``spans`` lists these and the names that would give them away as ``kind:start:end``.
    """
    found = personal_data.mask_personal_data(read_table(spark, folder, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["kind"] != personal_data.NAME)
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, personal_data.KINDS), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
