"""Groups of near-duplicate documents.

A document's set of word shingles gets a signature: for each of ``COORDINATES`` hash
functions, the smallest value over the set.  Two sets of Jaccard similarity J agree in each
coordinate with chance J, so pairs at the threshold agree in ``least_matches`` coordinates or
more but for one in a hundred thousand.  Documents are posted under their coordinate-value
pairs, and as two signatures with that many common pairs must share one of their rarest, only
the rarest are posted; very common ones, such as those of a widespread passage, are skipped.

Documents with equal sets count as one.  In every posting list each document is compared
with one pivot, the member whose values are the most widespread, the links found are joined to components, and lists that hold several
components are gone through again with pivots of the largest.  What is then still apart in
some list is compared pair by pair, so no link is lost, while a group of many copies costs as
many comparisons as it has members.  Every link is confirmed on the full sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphsets.config import join_path, new_run_folder
from graphsets.llm.texts import BY_SPACE, map_batches, mixed, runs, split_words, text_slices
from graphsets.operators.components import connected_components

COORDINATES = 32
#: The chance at which a pair right at the threshold may have too few matches.
MISSED = 1e-5
#: Passes with pivots before what is still apart is compared pair by pair.
PIVOT_ROUNDS = 2

#: Bits of a sketch that flip once for each shingle.  Where two sets' sketches differ, the sets
#: do, so with too many such bits a pair is out.
FLIPS = 512

_FACTORS = np.random.default_rng(7).integers(1, 2**63, COORDINATES, dtype=np.uint64) | np.uint64(1)


def least_matches(similarity: float) -> int:
    """The most coordinates that pairs of this similarity have in common almost surely."""
    chance = 0.0
    for n in range(COORDINATES + 1):
        chance += math.comb(COORDINATES, n) * similarity**n * (1 - similarity)**(COORDINATES - n)
        if chance > MISSED:
            return max(n, 1)
    return COORDINATES


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The distinct shingles (hashes of ``size`` words in a row) of each text; a shorter text
    is one shingle, one without words has none."""
    words, first = split_words(texts, BY_SPACE)
    every = runs(words, size)
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= size:
            yield np.unique(every[a:b - size + 1])
        else:
            yield runs(words[a:b], b - a) if b > a else every[:0]


def _signatures(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id, text_key, set_id, n_shingles, signature, sketch``.

    The sketch is two words with four bits of every coordinate, then ``FLIPS`` bits.
    """
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shift = np.arange(COORDINATES // 2, dtype=np.uint64) * np.uint64(4)
        for part in text_slices(batches):
            sets = list(shingle_sets(part["text"], size))
            lengths = np.array([len(s) for s in sets], np.int64)
            full = np.flatnonzero(lengths)
            least = np.zeros((len(sets), COORDINATES), np.uint64)
            ids = np.zeros(len(sets), np.uint64)
            if len(full):
                every = np.concatenate(sets)
                start = (np.cumsum(lengths) - lengths)[full]
                for i, factor in enumerate(_FACTORS):
                    least[full, i] = np.minimum.reduceat(every * factor ^ every >> np.uint64(31), start)
                ids[full] = mixed(np.add.reduceat(mixed(every + _FACTORS[0]), start) ^ lengths[full].astype(np.uint64))
            least = mixed(least + np.arange(COORDINATES, dtype=np.uint64))  # the number of the coordinate goes in
            row = np.repeat(np.arange(len(sets)), lengths)
            flips = np.bincount(row * FLIPS + (np.concatenate(sets) >> np.uint64(55)).astype(np.int64), minlength=len(sets) * FLIPS) & 1
            bits = (least >> np.uint64(60)).reshape(len(sets), 2, -1)
            sketch = np.hstack([np.bitwise_or.reduce(bits << shift, axis=2).astype(np.int64),
                                np.packbits(flips.astype(np.uint8).reshape(len(sets), FLIPS), axis=1).view(np.int64)])
            lists = lambda table: pa.ListArray.from_arrays(pa.array(np.arange(len(table) + 1) * table.shape[1], pa.int32()), pa.array(table.ravel()))
            yield pa.RecordBatch.from_arrays([
                part["doc_id"], part["text_key"], pa.array(ids.astype(np.int64), mask=lengths == 0), pa.array(lengths),
                lists(least.astype(np.int64)), lists(sketch)],
                ["doc_id", "text_key", "set_id", "n_shingles", "signature", "sketch"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")), sign,
                       f"doc_id {kind}, text_key long, set_id long, n_shingles long, signature array<long>, sketch array<long>")


def _confirm(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs ``a, b`` of sets whose similarity is ``percent`` or more."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text_a"):
            keep = []
            for x, y in zip(shingle_sets(part["text_a"], size), shingle_sets(part["text_b"], size)):
                union = len(np.unique(np.concatenate([x, y])))
                keep.append(100 * (len(x) + len(y) - union) >= percent * union)
            yield part.select(["a", "b"]).filter(pa.array(keep))

    both = pairs.join(texts.select(F.col("set_id").alias("a"), F.col("text").alias("text_a")), "a") \
        .join(texts.select(F.col("set_id").alias("b"), F.col("text").alias("text_b")), "b")
    return map_batches(both.select("a", "b", "text_a", "text_b"), compare, "a long, b long")


def _may_match(x: str, y: str, matches: int, percent: int) -> Column:
    """Whether two posted sets can be similar enough, by their sizes and sketches."""
    n_x, n_y = F.col(f"{x}.n_shingles"), F.col(f"{y}.n_shingles")
    differ = [F.col(f"{x}.sketch")[i].bitwiseXOR(F.col(f"{y}.sketch")[i]) for i in range(2 + FLIPS // 64)]
    # Of each four bits, one that says whether any differs.
    other = [F.bit_count(reduce(Column.bitwiseOR, [F.shiftrightunsigned(d, i) for i in range(4)])
                         .bitwiseAND(F.lit(0x1111111111111111))) for d in differ[:2]]
    # The sets differ in that share of their sizes at most.
    return (100 * F.least(n_x, n_y) >= percent * F.greatest(n_x, n_y)) & (sum(other) <= COORDINATES - matches) \
        & ((100 + percent) * sum(map(F.bit_count, differ[2:])) <= (100 - percent) * (n_x + n_y))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80, text: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every document.

    Documents are linked when the Jaccard similarity of their sets of shingles (A-Z
    lower-cased, words separated by white space) is ``percent`` / 100 or more.
    ``component_id`` is the smallest ``doc_id`` that links lead to, and ``kept`` marks the
    document of that id.  A document of fewer words than a shingle has one shingle, all its
    words; a null text or one without words has none and is linked with nothing.  Rows that
    repeat a ``doc_id`` stay, each marked as kept if its id is the smallest; a null ``doc_id``
    is never smaller than another, and kept only without one.
    """
    spark = docs.sparkSession
    folder = new_run_folder(spark, "near-duplicates")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(join_path(folder, name))
        return spark.read.parquet(join_path(folder, name))

    source = docs.select("doc_id", docs[text].alias("text"))
    signed = written(_signatures(source, shingle_words), "signed")
    matches = least_matches(percent / 100)
    sets = signed.where("set_id is not null").groupBy("set_id").agg(
        F.min(F.struct("text_key", "n_shingles", "sketch", "signature")).alias("s")).select("set_id", "s.*")

    # A value that only one set has links nothing, but counts as its rarest.
    posts = written(sets.select("set_id", "text_key", "n_shingles", "sketch", F.explode("signature").alias("value")), "values")
    common = written(posts.groupBy("value").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "common")
    posts = written(
        posts.join(common, "value").groupBy("set_id", "text_key", "n_shingles", "sketch")
        .agg(F.array_sort(F.collect_list(F.struct("n", "value"))).alias("values"))
        .where(F.size("values") >= matches)
        .withColumn("weight", F.aggregate("values.n", F.lit(0).cast("bigint"), lambda total, n: total + n))
        .withColumn("value", F.explode(F.slice("values.value", F.lit(1), F.size("values") - (matches - 1)))).drop("values"), "posts")
    texts = written(
        source.select(F.xxhash64("text").alias("text_key"), "text")
        .join(posts.select("text_key", "set_id").distinct(), "text_key").dropDuplicates(["set_id"]).select("set_id", "text"), "texts")

    links = groups = None
    for turn in range(PIVOT_ROUNDS + 1):
        if links is None:
            members = posts.withColumns({"component": F.col("set_id"), "size": F.lit(1).cast("bigint")})
        else:
            groups = connected_components(links, "a", "b")
            named = groups.select(F.col("node").alias("set_id"), F.col("component_id").alias("found"), F.col("component_size").alias("n"))
            members = posts.join(named, "set_id", "left").select(
                posts["*"], F.coalesce("found", "set_id").alias("component"), F.coalesce("n", F.lit(1)).alias("size"))
        members = written(members, f"members={turn}")
        # The first time the most typical member, later also others for each list.
        luck = F.pmod(F.xxhash64("set_id", "value", F.lit(turn)), F.lit(100)) / 1000 * turn
        apart = members.groupBy("value").agg(
            F.min("component").alias("low"), F.max("component").alias("high"),
            F.max(F.struct("size", (F.col("weight") * (1 - luck)).alias("rank"), "set_id", "component", "n_shingles", "sketch")).alias("pivot")) \
            .where("low < high").select("value", "pivot.*")
        if turn < PIVOT_ROUNDS:
            other = written(apart, f"pivots={turn}")
        else:
            other = members.join(apart.select("value"), "value", "left_semi")
        x, y = members.alias("x"), other.alias("y")
        differ = F.col("x.component") != F.col("y.component") if turn < PIVOT_ROUNDS else F.col("x.component") < F.col("y.component")
        pairs = x.join(y, (F.col("x.value") == F.col("y.value")) & differ & _may_match("x", "y", matches, percent)) \
            .select(F.least("x.set_id", "y.set_id").alias("a"), F.greatest("x.set_id", "y.set_id").alias("b")).distinct()
        found = written(_confirm(pairs, texts, shingle_words, percent), f"links={turn}")
        # What was joined before needs one link for each member only.
        links = found if groups is None else found.unionByName(groups.select(F.col("node").alias("a"), F.col("component_id").alias("b")))

    groups = connected_components(links, "a", "b").select(F.col("node").alias("set_id"), F.col("component_id").alias("found"))
    member = signed.select("doc_id", "n_shingles", "set_id").join(groups, "set_id", "left") \
        .withColumn("component", F.coalesce("found", "set_id"))
    least = written(member.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id")), "least")
    return member.join(least, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        F.col("doc_id").eqNullSafe(F.coalesce("component_id", "doc_id")).alias("kept"))
