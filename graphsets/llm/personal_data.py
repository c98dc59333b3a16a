"""Personal data in texts: addresses and numbers, and the names that give them away.

E-mail addresses, IP addresses, card and phone numbers follow patterns.  Masking them is not enough if a name that
stays in the text always stands near the same address elsewhere.  How much a name t reveals of an entity c is
their pointwise mutual information, log2 p(c|t) / p(c); the entity itself holds -log2 p(c) bits, so
-log2 p(c|t) bits stay hidden.  Probabilities are estimated from the whole corpus: names near an entity against all
places of the name.  A name that leaves too few bits hidden is masked next to the entity as well.

Copies of a text say nothing new about a name, so its places are told apart by the characters that follow, and
places with the same continuation count once.

Everything is Spark expressions, joins and aggregations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from graphsets.operators.rounds import RoundTables

#: What follows a pattern, in the order in which spans at the same place are listed.  Quantifiers that cannot give anything
#: back (``++``) and starts at the end of the last match (``\\G``) or of another run of characters keep long texts fast.
KINDS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?=[0-9])(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9]){13,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Texts without these cannot match.
_NEEDS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
NAME = "name"

#: Characters on each side of an entity in which names are looked for.
NEAR = 100
#: Characters after a name that tell its places apart.
AFTER = 16
#: A capitalised word and what follows, without taking characters from the next.
_NAME_PLACE = rf"(?s)(?=\p{{Lu}})(?<![\p{{L}}\p{{N}}@._%+-])(?=(\p{{Lu}}[\p{{L}}\p{{M}}]{{2,}}+(?![\p{{N}}@_%+-]).{{{AFTER}}}))"


def mask_personal_data(docs: DataFrame, hidden_bits: float = 1.0, places: int = 3) -> DataFrame:
    """``doc_id, spans, masked`` for every document.

    ``spans`` are ``start, kind, end, covered`` in code points (the end is exclusive), by start and then in the order
    email, ip, card, phone, name; spans of different kinds may overlap, and ``covered`` is where those before end.
    ``masked`` is the text with each of them replaced by its kind in brackets.  IP addresses have parts up to 255, card numbers 14 to
    19 digits and a valid check digit, phone numbers 10 to 15 digits.

    A name (a capitalised word of three letters or more) is masked near an entity if it stands near that entity in
    at least ``places`` different places and leaves less than ``hidden_bits`` of it unknown.

    Null texts count as empty and have no spans.  Repeated rows get the same result each.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text.alias("text"), F.xxhash64(text, "doc_id").alias("k1"), F.xxhash64("doc_id", text).alias("k2"))
    entities = RoundTables(docs.sparkSession, label="personal-data").write(_entities(rows), 0, "entities")
    spans = entities.select("k1", "k2", "start", "kind", "end").unionByName(_revealing_names(rows, entities, hidden_bits, places)).distinct()
    order = F.array_position(F.array(*map(F.lit, [*KINDS, NAME])), F.col("kind"))
    before = Window.partitionBy("k1", "k2").orderBy("start", order).rowsBetween(Window.unboundedPreceding, -1)
    listed = spans.withColumn("covered", F.coalesce(F.max("end").over(before), F.lit(0))).groupBy("k1", "k2") \
        .agg(F.array_sort(F.collect_list(F.struct("start", order.alias("order"), "kind", "end", "covered"))).alias("spans"))
    found = rows.join(listed, ["k1", "k2"], "left").withColumn("spans", F.coalesce("spans", F.array().cast(listed.schema["spans"].dataType)))
    piece = lambda s: F.concat(F.substring("text", s["covered"] + 1, F.greatest(s["start"] - s["covered"], F.lit(0))),
                               F.when(s["start"] >= s["covered"], F.concat(F.lit("["), s["kind"], F.lit("]"))).otherwise(""))
    rest = F.substring("text", F.coalesce(F.array_max(F.transform("spans", lambda s: s["end"])), F.lit(0)) + 1, F.length("text"))
    return found.select("doc_id", F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"), s["covered"].alias("covered"))).alias("spans"),
                        F.concat(F.array_join(F.transform("spans", piece), ""), rest).alias("masked"))


def _padded(text: Column) -> Column:
    """The text with room for what follows its last word."""
    return F.concat(text, F.lit(" " * AFTER))


def _entities(rows: DataFrame) -> DataFrame:
    """``k1, k2, kind, start, end, value, before, after`` for each address and number; the last two are the text on
    both sides, up to the next match and ``NEAR`` characters at most."""
    def matches(kind: str) -> Column:
        pattern, text = KINDS[kind], _padded(F.col("text"))
        gaps, values = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
        found = F.transform(F.arrays_zip(values.alias("v"), gaps.alias("g"), F.slice(gaps, 2, F.size(gaps)).alias("h")), lambda m: F.struct(
            m["v"].alias("value"), F.length(m["g"]).alias("gap"), F.right(m["g"], F.lit(NEAR)).alias("before"), F.left(m["h"], F.lit(NEAR)).alias("after")))
        found = F.transform(found, lambda m, i: F.struct(F.lit(kind).alias("kind"), i.alias("i"), m.alias("m")))
        # Most texts have no match; one look at them is enough.
        there = F.contains("text", F.lit(_NEEDS[kind])) & F.col("text").rlike(pattern)
        return F.when(there, F.filter(found, lambda f: f["m"]["value"].isNotNull()))

    none = F.array().cast("array<struct<kind:string,i:int,m:struct<value:string,gap:int,before:string,after:string>>>")
    every = rows.select("k1", "k2", F.explode(F.concat(*[F.coalesce(matches(k), none) for k in KINDS])).alias("f")) \
        .select("k1", "k2", "f.kind", "f.i", "f.m.*").distinct()
    so_far = Window.partitionBy("k1", "k2", "kind").orderBy("i")
    end = F.sum(F.col("gap") + F.length("value")).over(so_far).cast("int")
    return every.withColumn("end", end).withColumn("start", F.col("end") - F.length("value")).where(_valid()) \
        .select("k1", "k2", "kind", "start", "end", "value", "before", "after")


def _valid() -> Column:
    digits = F.regexp_replace("value", "[^0-9]", "")
    n = F.length(digits)
    small = F.forall(F.split("value", r"\."), lambda part: F.length(F.ltrim(part, F.lit("0"))) <= 3) \
        & F.forall(F.split("value", r"\."), lambda part: F.right(part, F.lit(3)).cast("int") <= 255)
    # Every second digit from the right is doubled, and the digits of the result are added.
    doubled = F.aggregate(F.sequence(F.lit(1), n), F.lit(0), lambda total, i: total + F.substring(digits, n - i + 1, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
                          - F.when((i % 2 == 0) & (F.substring(digits, n - i + 1, F.lit(1)) > "4"), 9).otherwise(0))
    return F.when(F.col("kind") == "ip", small).when(F.col("kind") == "card", F.when(n.between(14, 19), doubled % 10 == 0).otherwise(False)) \
        .when(F.col("kind") == "phone", n.between(10, 15)).otherwise(True)


def _name_places(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_NAME_PLACE), F.lit(1))


def _name(place: Column) -> Column:
    return F.left(place, F.length(place) - AFTER)


def _revealing_names(rows: DataFrame, entities: DataFrame, hidden_bits: float, places: int) -> DataFrame:
    """``k1, k2, start, kind, end`` of the names that reveal an entity next to them."""
    window = F.concat("before", "value", "after")
    near = entities.withColumn("window", window).withColumn("place", F.explode(F.array_distinct(_name_places(F.col("window"))))) \
        .withColumn("name", _name(F.col("place")))
    together = near.groupBy("kind", "value", "name").agg(F.count_distinct(F.xxhash64("place")).alias("n_near")).where(F.col("n_near") >= places)
    # Copies of a text have the same places, which are combined before they are shuffled.
    everywhere = rows.select(F.explode(_name_places(_padded(F.col("text")))).alias("place")) \
        .select(_name(F.col("place")).alias("name"), F.xxhash64("place").alias("place")).distinct().groupBy("name").agg(F.count("place").alias("n"))
    revealing = together.join(everywhere, "name").where(-F.log2(F.col("n_near") / F.col("n")) < hidden_bits).select("kind", "value", "name")
    begin = F.col("start") - F.length("before")
    # The same place may stand in a window more than once.
    at = F.explode(F.filter(F.sequence(F.lit(1), F.length("window")), lambda i: F.substring("window", i, F.length("place")) == F.col("place")))
    return near.join(revealing, ["kind", "value", "name"], "left_semi").withColumn("at", at) \
        .select("k1", "k2", (begin + F.col("at") - 1).alias("start"), F.lit(NAME).alias("kind"),
                (begin + F.col("at") - 1 + F.length("name")).alias("end"))
