"""Packing documents into training sequences of a fixed number of tokens.

Only documents longer than a sequence are cut.  Every piece goes to the open sequence whose
choice makes the sum of squares smallest: of the numbers of open sequences for each amount
of room left.  That keeps sequences with all kinds of room at hand, so later pieces find one
that they fill exactly.  Only lengths travel; sequences are filled in groups of about
``GROUP`` pieces dealt out by hash, long pieces first, and a group wastes at most what is
left in its last few sequences.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphsets.config import new_run_folder
from graphsets.llm.texts import map_batches, text_slices
from graphsets.llm.tokenizing import id_encoder

GROUP = 1 << 15


class OpenSequences:
    """Places pieces one by one; remembers only sequences that still have room."""

    def __init__(self, size: int):
        self.size = size
        self.open = defaultdict(list)  # room left -> sequences
        self.count = np.zeros(size + 1, np.int64)  # of them, by room left
        self.made = 0

    def place(self, length: int) -> tuple[int, int]:
        """(sequence, place in it) for a piece of ``length`` tokens."""
        # Moving a sequence from room r to r - length adds 2 * (count[r - length] - count[r] + 1)
        # to the sum, and 2 * count[r - length] + 1 less if it is then full or is a new one.
        after = self.count[:self.size + 1 - length]
        cost = 2 * (after - self.count[length:]) + 2
        cost[0] -= 1  # full sequences aren't counted
        cost[self.count[length:] == 0] = np.iinfo(np.int64).max
        room = length + int(np.argmin(cost))
        if not self.count[room]:
            room, sequence = self.size, self.made
            self.made += 1
        else:
            sequence = self.open[room].pop()
            self.count[room] -= 1
        if left := room - length:
            self.open[left].append(sequence)
            self.count[left] += 1
        return sequence, self.size - room


def document_pieces(docs: DataFrame, vocabulary: str, end_id: int, size: int, text: str = "text") -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32``: each document's ids and ``end_id``, in
    pieces of ``size`` ids of which the first may be shorter."""
    last = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = id_encoder(vocabulary)
        for part in text_slices(batches):
            rows = []
            for i, text in enumerate(part["text"].to_pylist()):
                ids = memoryview(encoder(text or "") + last)
                n = len(ids) // 4
                edges = [0, *range(n % size or size, n + 1, size)]
                rows += [(i, k, a, b - a, zlib.crc32(ids[4 * a:4 * b])) for k, (a, b) in enumerate(zip(edges, edges[1:]))]
            row, piece, start, length, crc = map(pa.array, zip(*rows))
            yield pa.RecordBatch.from_arrays([part["doc_id"].take(row), piece.cast(pa.int32()), start, length, crc],
                                             ["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs.select("doc_id", docs[text].alias("text")), cut,
                       f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def pack_documents(docs: DataFrame, vocabulary: str, end_id: int, size: int = 2048, text: str = "text") -> DataFrame:
    """The pieces of :func:`document_pieces` with ``sequence_id`` and ``offset``, their
    sequence and place in it.  A null text is a document of ``end_id`` alone; documents may
    share a ``doc_id``."""
    spark = docs.sparkSession
    folder = new_run_folder(spark, "packing")
    document_pieces(docs, vocabulary, end_id, size, text).write.parquet(folder)
    pieces = spark.read.parquet(folder)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, sequences = TaskContext.get().partitionId() << 36, OpenSequences(size)
        for batch in batches:
            placed = np.array([sequences.place(n) for n in batch["length"].to_pylist()], np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(group + placed[:, 0]), pa.array(placed[:, 1])],
                                             [*batch.schema.names, "sequence_id", "offset"])

    groups = max(1, round(pieces.where(F.col("length") < size).count() / GROUP))
    kind = pieces.schema["doc_id"].dataType.simpleString()
    order = [F.desc("length"), "doc_id", "piece", "ids_crc32"]
    dealt = pieces.repartition(groups, F.xxhash64("doc_id", "piece", "ids_crc32")).sortWithinPartitions(*order)
    return map_batches(dealt, place, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
