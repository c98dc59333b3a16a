"""Passages that occur more than once in a corpus, found with a sparse suffix array.

Every string of ``length`` bytes has an anchor: the place in it where the hash of the next
``length // 4`` bytes is smallest.  Equal strings have their anchors at the same distance from
their start, so repeats are sought only among anchors with equal bytes there, about one in
150 of all places.  What can matter around an anchor is its context, the bytes of all strings
of that length that hold it.  A context that occurs twice is repeated as a whole.

The others of an anchor are sorted by what follows, as in a suffix array, and a stack scan
of their common prefixes visits the tree of prefix intervals from the leaves up.  Where two
intervals join, each context of the smaller one meets the contexts that are next to it in the
order of what stands before the anchor: a different context to the left is what makes a repeat
maximal.  So every context learns how far it is repeated to both sides by any other, in
comparisons that grow little faster than their number.  An anchor with more than ``GROUP``
different contexts isn't gathered in one task; all strings of its contexts are counted by hash.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from functools import cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from graphsets.config import join_path, new_run_folder
from graphsets.llm.texts import map_batches, mixed, text_slices, utf8_bytes

#: Most contexts of one anchor that are sorted in one task; at ``length`` 400 they take 70 MB.
#: Counting strings instead makes a row for each of the 300 strings of a context.
GROUP = 100_000
#: Bytes of a long text that are hashed at one time; places in it must fit 24 bits.
PIECE = 4 << 20

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_VALUES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)
_SPANS = "array<struct<begin:long,end:long>>"


@cache
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers of the base and of its inverse, for hashes of any part of ``n`` bytes."""
    return tuple(np.multiply.accumulate(np.append(_U(1), np.full(n, _U(b)))) for b in (_BASE, pow(_BASE, -1, 2**64)))


def _hasher(data: np.ndarray):
    """A function that gives the hashes of ``data[begin:end]`` for arrays of both."""
    up, down = _powers(1 << max(21, len(data).bit_length()))
    total = np.append(_U(0), np.cumsum(_VALUES[data] * up[:len(data)]))
    return lambda begin, end: mixed((total[end] - total[begin]) * down[begin] + (end - begin).astype(_U))


def find_anchors(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(place, hash of its bytes, hash of its context) of the anchors in texts in a row;
    ``starts`` says where each text begins and the last ends."""
    size = length // 4
    per, n = length - size + 1, len(data)  # places in a string
    if n < length:
        return (np.zeros(0, np.int64),) + (np.zeros(0, _U),) * 2
    hashed, place = _hasher(data), np.arange(n - size + 1)
    key = hashed(place, place + size)
    # Smallest key in each string, by minima from the left and right of fixed blocks.
    ranked = np.full(-(-len(key) // per) * per, _U(2**64 - 1))
    ranked[:len(key)] = (key & _U(2**64 - 2**24)) | place.astype(_U)
    blocks = ranked.reshape(-1, per)
    left = np.minimum.accumulate(blocks, axis=1).ravel()
    right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    string = np.arange(n - length + 1)
    whole = np.repeat(starts[1:], np.diff(starts))[:len(string)] >= string + length
    least = np.minimum(right[string], left[string + per - 1])[whole]
    at = np.unique((least & _U(2**24 - 1)).astype(np.int64))
    begin, end = _context(at, starts, length)
    return at, key[at], hashed(begin, end) + mixed((at - begin).astype(_U))


def _context(at: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    text = np.searchsorted(starts, at, "right") - 1
    return np.maximum(starts[text], at - (length - length // 4)), np.minimum(starts[text + 1], at + length)


def _anchors(docs: DataFrame, length: int) -> DataFrame:
    """``text_key, place, anchor, context, before, after``: the last two are the bytes of the
    context on both sides of the place."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            data, starts = utf8_bytes(part["text"])
            found = []
            for first in range(0, max(len(data), 1), PIECE) if len(part) == 1 else [0]:
                # A piece of a long text, with enough around it to know its own anchors.
                a, b = (max(0, first - 2 * length), first + PIECE + 2 * length) if len(part) == 1 else (0, len(data))
                at, key, context = find_anchors(data[a:b], np.clip(starts, a, min(b, len(data))) - a, length)
                own = (at + a >= first) & ((at + a < first + PIECE) | (len(part) > 1))
                found.append((at[own] + a, key[own], context[own]))
            at, key, context = map(np.concatenate, zip(*found))
            text = np.searchsorted(starts, at, "right") - 1
            begin, end = _context(at, starts, length)
            yield pa.RecordBatch.from_arrays([
                part["text_key"].take(pa.array(text)), pa.array(at - starts[text]), pa.array(key.view(np.int64)), pa.array(context.view(np.int64)),
                pa.array((at - begin).astype(np.int32)), pa.array((end - at).astype(np.int32))],
                ["text_key", "place", "anchor", "context", "before", "after"])

    return map_batches(docs.select("text", F.xxhash64("text").alias("text_key")), scan,
                       "text_key long, place long, anchor long, context long, before int, after int")


def _shared(a: bytes, b: bytes) -> int:
    """Length of the common prefix."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def repeat_extents(contexts: list[tuple[bytes, bytes]], length: int) -> list[tuple[int, int]]:
    """How far each context is repeated before and after the anchor, by others that share
    ``length`` bytes or more with it around there; (0, 0) if none does.  A context is (what
    stands before the anchor, backwards; what follows)."""
    n = len(contexts)
    order = sorted(range(n), key=lambda i: contexts[i][1])
    by_left = sorted(range(n), key=lambda i: contexts[i][0])
    rank = {i: r for r, i in enumerate(by_left)}
    before, after = [0] * n, [0] * n

    def join(one: list[int], two: list[int], depth: int) -> list[int]:
        large, small = (one, two) if len(one) >= len(two) else (two, one)
        for r in small:
            k = bisect_left(large, r)
            for other in large[max(k - 1, 0):k + 1]:
                i, j = by_left[r], by_left[other]
                same = _shared(contexts[i][0], contexts[j][0])
                if same + depth >= length:
                    for x in (i, j):
                        before[x], after[x] = max(before[x], same), max(after[x], depth)
            large.insert(k, r)
        return large

    stack: list[tuple[int, list[int]]] = []  # (prefix shared with the interval below, members by rank)
    for k, i in enumerate(order):
        depth = _shared(contexts[order[k - 1]][1], contexts[i][1]) if k else 0
        while len(stack) > 1 and stack[-1][0] > depth:
            shared, members = stack.pop()
            stack[-1] = stack[-1][0], join(stack[-1][1], members, shared)
        stack.append((depth, [rank[i]]))
    while len(stack) > 1:
        shared, members = stack.pop()
        stack[-1] = stack[-1][0], join(stack[-1][1], members, shared)
    return list(zip(before, after))


def _sorted_extents(contexts: DataFrame, length: int) -> DataFrame:
    """``anchor, context, before, after`` for anchors whose contexts fit one task."""
    def rows(batches):
        for batch in batches:
            yield from zip(*(batch[c].to_pylist() for c in ("anchor", "context", "left", "right")))

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = []
        for anchor, group in groupby(rows(batches), key=lambda r: r[0]):
            group = list(group)
            extents = repeat_extents([(left[::-1], right) for _, _, left, right in group], length)
            out += [(anchor, r[1], b, a) for r, (b, a) in zip(group, extents) if a]
            if len(out) > 50_000:
                yield _extent_batch(out)
                out = []
        yield _extent_batch(out)

    return map_batches(contexts.select("anchor", "context", "left", "right").repartition("anchor").sortWithinPartitions("anchor"),
                       extend, "anchor long, context long, before int, after int")


def _extent_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"anchor": pa.int64(), "context": pa.int64(), "before": pa.int32(), "after": pa.int32()}
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds.values())], list(kinds))


def _counted_extents(contexts: DataFrame, length: int, folder: str) -> DataFrame:
    """The same for any number of contexts, by counting all their strings of ``length`` bytes."""
    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "right", limit=1 << 17):
            data = [a + b for a, b in zip(part["left"].to_pylist(), part["right"].to_pylist())]
            sizes = np.array([max(0, len(d) - length + 1) for d in data])
            ends = np.cumsum([len(d) for d in data])
            row = np.repeat(np.arange(len(data)), sizes)
            start = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            begin = start + (ends - [len(d) for d in data])[row]
            hashes = _hasher(np.frombuffer(b"".join(data), np.uint8))(begin, begin + length)
            place = np.array([len(x) for x in part["left"].to_pylist()])[row]
            yield pa.RecordBatch.from_arrays([
                part["anchor"].take(pa.array(row)), part["context"].take(pa.array(row)), pa.array(hashes.view(np.int64)),
                pa.array((place - start).astype(np.int32)), pa.array((start + length - place).astype(np.int32))],
                ["anchor", "context", "string", "before", "after"])

    every = map_batches(contexts.select("anchor", "context", "left", "right"), strings,
                        "anchor long, context long, string long, before int, after int")
    # At another distance from the anchor, it may be the same place in the text once more.
    same = ["anchor", "before", "string"]
    every.groupBy(*same).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(*same).write.parquet(folder)
    return every.join(contexts.sparkSession.read.parquet(folder), same) \
        .groupBy("anchor", "context").agg(F.max("before").alias("before"), F.max("after").alias("after"))


def repeated_spans(docs: DataFrame, length: int, text: str = "text") -> DataFrame:
    """``text_key, spans`` for every distinct text with repeats: the runs of bytes (from 0,
    end excluded) that lie in a string of ``length`` bytes which also starts anywhere else in
    the column, the same text included.  ``text_key`` is ``xxhash64`` of the text."""
    spark = docs.sparkSession
    folder = new_run_folder(spark, "repeated-passages")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(join_path(folder, name))
        return spark.read.parquet(join_path(folder, name))

    source = docs.select(docs[text].alias("text"))
    anchors = written(_anchors(source, length), "anchors")
    contexts = written(anchors.groupBy("anchor", "context").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("text_key", "place", "before", "after")).alias("at")), "contexts")
    # Anchors with several contexts, unless all of them are repeated as a whole.
    groups = written(contexts.groupBy("anchor").agg(F.count(F.lit(1)).alias("n_contexts"), F.min("n").alias("least"))
                     .where("n_contexts > 1 and least = 1").select("anchor", "n_contexts"), "groups")
    places = contexts.join(groups, "anchor").select("at.text_key", F.struct("anchor", "context", "n_contexts", "at.place", "at.before", "at.after").alias("c")) \
        .groupBy("text_key").agg(F.collect_list("c").alias("places"))
    part = lambda begin, size: F.substring(F.col("text").cast("binary"), begin, size)
    cut = written(
        source.select(F.xxhash64("text").alias("text_key"), "text").join(places, "text_key").dropDuplicates(["text_key"])
        .select("text", F.explode("places").alias("c")).select(
            "c.anchor", "c.context", "c.n_contexts",
            part((F.col("c.place") - F.col("c.before") + 1).cast("int"), F.col("c.before")).alias("left"),
            part((F.col("c.place") + 1).cast("int"), F.col("c.after")).alias("right")), "cut")
    extents = written(
        contexts.where("n > 1").select("anchor", "context", "at.before", "at.after").where(F.col("before") + F.col("after") >= length)
        .unionByName(_sorted_extents(cut.where(F.col("n_contexts") <= GROUP), length))
        .unionByName(_counted_extents(cut.where(F.col("n_contexts") > GROUP), length, join_path(folder, "strings")))
        .groupBy("anchor", "context").agg(F.max("before").alias("_before"), F.max("after").alias("_after")), "extents")
    spans = anchors.join(extents, ["anchor", "context"]).select(
        "text_key", (F.col("place") - F.col("_before")).alias("begin"), (F.col("place") + F.col("_after")).alias("end")).distinct()
    order = Window.partitionBy("text_key").orderBy("begin", "end")
    reach = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return spans.withColumn("_new", F.coalesce((F.col("begin") > reach).cast("int"), F.lit(1))) \
        .withColumn("_run", F.sum("_new").over(order)) \
        .groupBy("text_key", "_run").agg(F.min("begin").alias("begin"), F.max("end").alias("end")) \
        .groupBy("text_key").agg(F.array_sort(F.collect_list(F.struct("begin", "end"))).alias("spans"))


def remove_repeats(docs: DataFrame, length: int = 400, text: str = "text") -> DataFrame:
    """``docs`` with ``spans``, its repeated runs of bytes, and ``kept``, the bytes that are left.

    Strings are judged on the texts as they come, so all copies of a passage go, the first
    included.  A null text counts as empty; a text shorter than ``length`` is kept whole; of
    texts that several rows share, nothing is left if they are that long.
    """
    found = repeated_spans(docs, length, text)
    data = F.coalesce(F.col(text), F.lit("")).cast("binary")
    joined = docs.drop("spans", "kept").withColumn("_key", F.xxhash64(text)) \
        .join(found.withColumnRenamed("text_key", "_key"), "_key", "left").drop("_key") \
        .withColumn("spans", F.coalesce("spans", F.array().cast(_SPANS)))
    # The gaps before, between and after the spans.
    ends = F.concat(F.array(F.lit(0).cast("bigint")), F.col("spans.end"))
    begins = F.concat(F.col("spans.begin"), F.array(F.octet_length(data).cast("bigint")))
    gaps = F.zip_with(ends, begins, lambda a, b: F.substring(data, (a + 1).cast("int"), (b - a).cast("int")))
    return joined.withColumn("kept", F.when(F.size("spans") == 0, data).otherwise(
        F.aggregate(gaps, F.lit(b""), lambda all_, gap: F.concat(all_, gap))))
