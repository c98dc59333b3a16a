"""Quality rules for documents: text statistics in one projection, and a table of
thresholds on them compiled into one boolean expression.  Everything runs as Spark's own
expressions on single rows, so nothing is shuffled and long texts stay where they are.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Consecutive words that count as a repeated phrase when they occur again.
WINDOW = 8
SYMBOLS = "[#*$%&|<>]"
SPACES = "[ \\t\\n\\x0B\\f\\r]+"

#: Frequent short words of English, German, French and Spanish; running text has some.
STOP_WORDS = ("the", "of", "and", "to", "in", "is", "that", "was", "for", "with",
              "der", "die", "und", "das", "den", "von", "zu", "mit", "ist", "ein",
              "de", "la", "le", "les", "et", "des", "un", "une", "est", "que",
              "el", "los", "en", "por", "las", "del", "se", "con", "para", "su")
#: The languages of these words as ``lang`` states them, and letters that none of them uses.
STOP_WORD_LANGUAGES = "(?i)^\\s*(en|eng|english|de|deu|ger|german|fr|fra|fre|french|es|spa|spanish)([-_].*)?\\s*$"
FOREIGN_LETTERS = "[\\p{L}&&[^A-Za-zÀÂÄÆÇÈÉÊËÎÏÔÖÙÛÜŸŒÁÍÓÚÑàâäæçèéêëîïôöùûüÿœáíóúñßẞªº]]"
#: With more of their letters among these, in percent, a text is in another language.
MOST_FOREIGN = 1

#: (statistic, smallest allowed value, largest allowed value); None: no bound.
BASE_RULES = (
    ("n_words", 20, None),
    ("repeat_percent", None, 30),
)
RULES = (
    ("word_length", 2.0, 15.0),
    ("symbols_per_word", None, 0.2),
    ("dup_line_share", None, 0.5),
    ("echo_share", None, 0.5),
    ("words_without_stop_word", None, 50),
)


def _later(items: Column, by: int) -> Column:
    """``items`` without its first ``by`` entries."""
    return F.slice(items, by + 1, F.greatest(F.size(items), F.lit(1)))


def _has_stop_words(docs: DataFrame, text: str) -> Column:
    """Whether running text in the language of a document has some of ``STOP_WORDS``: by its
    ``lang`` where that is known, else by its letters."""
    letters = 100 * F.regexp_count(docs[text], F.lit(FOREIGN_LETTERS)) <= MOST_FOREIGN * F.regexp_count(docs[text], F.lit("\\p{L}"))
    if "lang" not in docs.columns:
        return letters
    return F.when(F.trim(docs["lang"]).isin("", "und", "unknown") | docs["lang"].isNull(), letters).otherwise(docs["lang"].rlike(STOP_WORD_LANGUAGES))


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a struct column ``stats`` added (replacing one of that name).

    A null text counts as empty: it has no words and every count is 0.  Fields:
    ``n_words``; ``word_chars``, the characters in them; ``n_symbols``, the characters of
    ``SYMBOLS``; ``n_lines`` with a word, ``n_dup_lines`` of them equal to an earlier one;
    ``n_stop_words``; ``n_echo_words``, equal to the next word; ``n_repeat_words``, the words inside phrases of ``WINDOW`` words that
    occur twice or more in the text; and the ratios that the rules name.
    ``words_without_stop_word`` is 0 for texts in languages that ``STOP_WORDS`` doesn't cover.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    pair = lambda a, b: F.xxhash64(a, b)
    # Phrases are compared by hash: of each word, then of 2, 4 and 8 words in a row.
    step = docs.withColumns({
        "_words": F.array_remove(F.split(body, SPACES), ""),
        "_lines": F.filter(F.split(body, "\n"), lambda x: x.rlike("[^ \\t\\x0B\\f\\r]"))})
    step = step.withColumn("_h1", F.transform("_words", lambda w: F.xxhash64(w)))
    for n in (1, 2, 4):
        step = step.withColumn(f"_h{2 * n}", F.zip_with(f"_h{n}", _later(F.col(f"_h{n}"), n), pair))
    step = step.withColumn("_phrases", F.slice("_h8", 1, F.greatest(F.size("_h8") - (WINDOW - 1), F.lit(0))))
    # Sorted by hash, equal phrases are neighbours; only texts that have some are sorted.
    step = step.withColumn("_sorted", F.when(
        F.size(F.array_distinct("_phrases")) < F.size("_phrases"),
        F.array_sort(F.transform("_phrases", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    step = step.withColumn("_starts", F.array_sort(F.array_distinct(F.flatten(F.filter(
        F.zip_with("_sorted", _later(F.col("_sorted"), 1),
                   lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"]))),
        lambda x: x.isNotNull())))))
    covered = F.aggregate(
        F.zip_with("_starts", _later(F.col("_starts"), 1), lambda a, b: F.least(F.lit(WINDOW), F.coalesce(b - a, F.lit(WINDOW)))),
        F.lit(0).cast("bigint"), lambda total, n: total + n)
    count = lambda c: c.cast("bigint")
    step = step.withColumn("_counts", F.struct(
        count(F.size("_words")).alias("n_words"),
        count(F.length(F.array_join("_words", ""))).alias("word_chars"),
        count(F.regexp_count(body, F.lit(SYMBOLS))).alias("n_symbols"),
        count(F.size("_lines")).alias("n_lines"),
        count(F.size("_lines") - F.size(F.array_distinct("_lines"))).alias("n_dup_lines"),
        count(F.size(F.filter("_words", lambda w: w.isin(*STOP_WORDS)))).alias("n_stop_words"),
        count(F.size(F.filter(F.zip_with("_h1", _later(F.col("_h1"), 1), lambda a, b: a == b), lambda x: x))).alias("n_echo_words"),
        F.coalesce(covered, F.lit(0)).cast("bigint").alias("n_repeat_words")))
    # The generator keeps later filters on the statistics from computing them once more.
    found = step.select(*[F.col(f"`{c}`") for c in docs.columns if c != "stats"], F.explode(F.array("_counts")).alias("_c"))
    per = lambda a, b: F.coalesce(F.try_divide(found["_c"][a], found["_c"][b]), F.lit(0.0))
    return found.withColumn("stats", F.struct(
        "_c.*", per("word_chars", "n_words").alias("word_length"), per("n_symbols", "n_words").alias("symbols_per_word"),
        per("n_dup_lines", "n_lines").alias("dup_line_share"), per("n_echo_words", "n_words").alias("echo_share"),
        F.when((found["_c"]["n_stop_words"] == 0) & _has_stop_words(found, text), found["_c"]["n_words"]).otherwise(F.lit(0)).alias("words_without_stop_word"),
        F.coalesce(F.try_divide(100 * found["_c"]["n_repeat_words"], found["_c"]["n_words"]), F.lit(0.0)).alias("repeat_percent"))).drop("_c")


def breaks(rules: Sequence[tuple[str, float | None, float | None]]) -> Column:
    """Whether the document's ``stats`` break any of ``rules``."""
    tests = [F.col("stats")[name] < low for name, low, _ in rules if low is not None]
    tests += [F.col("stats")[name] > high for name, _, high in rules if high is not None]
    return reduce(or_, tests, F.lit(False))


def judge_quality(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``stats``, ``base_failed`` and ``kept`` added: a document is kept when
    it breaks neither ``BASE_RULES`` nor ``RULES``.  A null or empty text is not kept."""
    return text_statistics(docs, text).withColumns({
        "base_failed": breaks(BASE_RULES), "kept": ~breaks((*BASE_RULES, *RULES))})
