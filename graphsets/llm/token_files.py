"""Token ids of a corpus in compact files.

Ids are packed into 64-bit words: the top four bits of a word name one of fourteen layouts,
from sixty 1-bit ids to one 60-bit id, and each word takes as many ids as fit.  A larger id
escapes into two words.  Packing starts anew every ``BLOCK`` ids, and the number of words
of each block is kept beside them, so blocks are found without reading those before, and
all words of a layout are decoded at once.

A token file is a Parquet data set with one row per document in ascending order of
``doc_id``; each of its files covers one range of ids.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from graphsets.llm.texts import map_batches, text_slices
from graphsets.llm.tokenizing import id_encoder

BLOCK = 256
#: Ids in a word and bits of each, by selector.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS = 60 // COUNTS
#: The selectors of an escaped id: its upper 34 bits, then its lower 30.
UPPER, LOWER = 14, 15

_U = np.uint64


def block_ends(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where blocks end, over texts of ``lengths`` ids in a row, and how many each text has."""
    per = -(-lengths // BLOCK)
    first = np.repeat(np.cumsum(lengths) - lengths, per)
    number = np.arange(per.sum()) - np.repeat(np.cumsum(per) - per, per)
    return np.minimum(first + (number + 1) * BLOCK, np.repeat(np.cumsum(lengths), per)), per


def pack(ids: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(64-bit words, words of each block) for unsigned ``ids``; ``ends`` closes the blocks."""
    n = len(ids)
    # For each width, the next place with an id that needs more bits.
    wide, most, every = [], int(ids.max(initial=0)), np.arange(n + 1, dtype=np.int32)
    for bits in BITS:
        stop = np.full(n + 1, n, np.int32)
        if most >> int(bits):
            np.copyto(stop[:-1], every[:-1], where=ids > _U(2**int(bits) - 1))
            stop = np.minimum.accumulate(stop[::-1])[::-1]
        wide.append(stop)
    at, end = np.append(0, ends[:-1]), ends
    places, kinds, stops = [], [], []
    while len(at):  # the next word of every unfinished block
        kind = np.full(len(at), UPPER)
        for s in reversed(range(len(COUNTS))):
            kind[wide[s][at] >= np.minimum(at + COUNTS[s], end)] = s
        places.append(at), kinds.append(kind), stops.append(end)
        at = at + np.append(COUNTS, 1)[kind]
        at, end = at[at < end], end[at < end]
    if not places:
        return np.zeros(0, _U), np.zeros(0, np.int64)
    at, kind, end = map(np.concatenate, (places, kinds, stops))
    order = np.argsort(at)
    at, kind, end = at[order], kind[order], end[order]
    words = kind.astype(_U) << _U(60)
    for s, (count, bits) in enumerate(zip(COUNTS, BITS)):
        own = np.flatnonzero(kind == s)
        for j in range(count if len(own) else 0):
            place = at[own] + j
            words[own] |= np.where(place < end[own], ids[np.minimum(place, n - 1)], _U(0)) << _U(bits * j)
    far = np.flatnonzero(kind == UPPER)
    words[far] |= ids[at[far]] >> _U(30)
    words = np.insert(words, far + 1, _U(LOWER) << _U(60) | ids[at[far]] & _U(2**30 - 1))
    per_word = np.bincount(np.searchsorted(ends, at, "right"), weights=1 + (kind == UPPER), minlength=len(ends))
    return words, per_word.astype(np.int64)


def unpack(words: np.ndarray, n_words: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The ids that :func:`pack` was given, from its results and the same ``ends``."""
    ids = np.zeros(ends[-1] if len(ends) else 0, _U)
    kind = (words >> _U(60)).astype(np.int64)
    count = np.append(COUNTS, [0, 1])[kind]
    block = np.repeat(np.arange(len(n_words)), n_words)
    before = np.cumsum(count) - count
    first_word = np.cumsum(n_words) - n_words
    at = before - before[first_word][block] + np.append(0, ends[:-1])[block]
    for s, (size, bits) in enumerate(zip(COUNTS, BITS)):
        own = np.flatnonzero(kind == s)
        for j in range(size if len(own) else 0):
            real = at[own] + j < ends[block[own]]
            ids[at[own][real] + j] = words[own][real] >> _U(bits * j) & _U(2**bits - 1)
    low = np.flatnonzero(kind == LOWER)
    ids[at[low]] = (words[low - 1] & _U(2**34 - 1)) << _U(30) | words[low] & _U(2**30 - 1)
    return ids


def write_token_files(docs: DataFrame, vocabulary: str, folder: str, end_id: int, text: str = "text") -> None:
    """Write the ids of every document and ``end_id`` after each to ``folder``.

    ``vocabulary`` is a file of the tokenizers library that every executor can read.  A null
    text counts as empty; documents of equal ``doc_id`` (null comes first) follow in the
    order of a hash of their text.
    """
    last = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, start = id_encoder(vocabulary), TaskContext.get().partitionId(), 0
        for part in text_slices(batches):
            raw = [encoder(t or "") + last for t in part["text"].to_pylist()]
            lengths = np.array([len(r) // 4 for r in raw], np.int64)
            ends, per = block_ends(lengths)
            words, n_words = pack(np.frombuffer(b"".join(raw), "<u4").astype(_U), ends)
            blocks = np.cumsum(per)
            edges = np.append(0, np.cumsum(n_words))[np.append(0, blocks)]
            yield pa.RecordBatch.from_arrays([
                part["doc_id"], pa.array(np.full(len(raw), shard)), pa.array(start + np.cumsum(lengths) - lengths), pa.array(lengths),
                pa.array([n_words[b - k:b].astype("<u4").tobytes() for b, k in zip(blocks, per)], pa.binary()),
                pa.array([words[a:b].astype("<u8").tobytes() for a, b in zip(edges[:-1], edges[1:])], pa.binary())],
                ["doc_id", "shard", "start", "n_tokens", "block_words", "words"])
            start += int(lengths.sum())

    kind = docs.schema["doc_id"].dataType.simpleString()
    # Encoding takes long for the size of the texts, so small partitions aren't merged.
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select("doc_id", docs[text].alias("text")) \
        .repartitionByRange(n, "doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", F.xxhash64("text"))
    map_batches(ordered, encode, f"doc_id {kind}, shard long, start long, n_tokens long, block_words binary, words binary") \
        .write.parquet(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, block_words, words`` of a token file; ``start`` counts the
    ids of all documents before."""
    rows = spark.read.parquet(folder)
    # One row per file of the data set.
    sizes = rows.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before"))
    return rows.join(sizes, "shard").withColumn("start", F.col("start") + F.col("_before")).drop("shard", "_before")


def token_ids(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """All ids of some rows of a token file, one document after the other, and where each ends."""
    lengths = part["n_tokens"].to_numpy()
    join = lambda name, kind: np.frombuffer(b"".join(part[name].to_pylist()), kind)
    ids = unpack(join("words", "<u8").astype(_U), join("block_words", "<u4").astype(np.int64), block_ends(lengths)[0])
    return ids, np.cumsum(lengths)


def checksums(tokens: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of the rows of a token file; the checksum is of
    the decoded ids as little-endian unsigned 32-bit integers."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "words"):
            ids, ends = token_ids(part)
            crcs = [zlib.crc32(x.astype("<u4").tobytes()) for x in np.split(ids, ends[:-1])]
            yield pa.RecordBatch.from_arrays([part["doc_id"], part["start"], part["n_tokens"], pa.array(crcs, pa.int64())],
                                             ["doc_id", "start", "n_tokens", "ids_crc32"])

    kind = tokens.schema["doc_id"].dataType.simpleString()
    return map_batches(tokens, digest, f"doc_id {kind}, start long, n_tokens long, ids_crc32 long")
