"""Whole texts as arrays of word hashes, for operators that compare words in Python.

Texts arrive as Arrow batches.  :func:`text_slices` cuts a batch into pieces of bounded
size, and :func:`split_words` finds every word of such a piece at once with numpy: words
are runs of bytes of one class, and each gets a 64-bit hash of its lower-cased bytes.
Two different words share a hash with a chance of about one in 10**19, which these
operators take as equality.
"""

from __future__ import annotations

import os
import shutil
import tempfile
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame

#: Bytes of text that are held as arrays at one time (a longer text is taken whole).
SLICE_BYTES = 1 << 21

_BYTES = np.arange(256)
#: Words are what white space (space, tab, line feed, \v, \f, carriage return) separates.
BY_SPACE = ~np.isin(_BYTES, [0x20, *range(0x09, 0x0E)])
#: Words are runs of letters, digits and characters beyond ASCII.
BY_LETTER = np.isin(_BYTES, [*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)])

_LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES)
_RANDOM = np.random.default_rng(20240229)
_BYTE_VALUE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)[_LOWER]
_BASE = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """``hash`` of every word; text ``i`` has the words ``first[i]`` to ``first[i + 1]``."""

    hash: np.ndarray
    first: np.ndarray


@cache
def _ship(context: SparkContext) -> None:
    """Give the executors this package, so that what its functions remember in a Python
    worker outlives a task."""
    package = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    into = os.path.join(tempfile.mkdtemp(prefix="graphsets-package-"), "graphsets")
    context.addPyFile(shutil.make_archive(into, "zip", os.path.dirname(package), os.path.basename(package)))


def map_batches(df: DataFrame, function: Callable, schema: str) -> DataFrame:
    """``df.mapInArrow`` for functions that import this package."""
    _ship(df.sparkSession.sparkContext)
    return df.mapInArrow(function, schema)


def map_group_pairs(left: DataFrame, right: DataFrame, key: str, function: Callable, schema: str) -> DataFrame:
    """``function`` of two Arrow tables, the rows of ``left`` and of ``right`` with the same ``key``, for each key;
    it may import this package."""
    _ship(left.sparkSession.sparkContext)
    return left.groupBy(key).cogroup(right.groupBy(key)).applyInArrow(function, schema)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` again, in batches of about ``limit`` bytes of ``column``."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch[column]).fill_null(0).to_numpy(zero_copy_only=False))
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(at, to - at)
            at = to


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of ``texts`` in a row, and where each text starts (with the end at last);
    a null counts as empty."""
    texts = texts.fill_null("")
    wide = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, wide)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64) \
        if len(texts) else np.zeros(1, np.int64)
    if data is None:
        return np.zeros(0, np.uint8), starts * 0
    return np.frombuffer(data, np.uint8)[starts[0]:starts[-1]], starts - starts[0]


def split_words(texts: pa.Array, kind: np.ndarray) -> Words:
    """The words of every text; ``kind`` says which bytes belong to words."""
    data, starts = utf8_bytes(texts)
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = kind[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    edges = starts[starts < len(data)]
    opens[edges] = inside[edges]  # no word reaches from one text into the next
    begin = np.flatnonzero(opens)
    if not len(begin):
        return Words(np.zeros(0, np.uint64), np.zeros(len(starts), np.int64))
    span = np.diff(np.append(begin, len(data)))  # up to the next word
    place = np.arange(begin[0], len(data), dtype=np.int32) - np.repeat(begin.astype(np.int32), span)
    value = np.where(inside[begin[0]:-1], _BYTE_VALUE[data[begin[0]:]], np.uint64(0))
    powers = np.multiply.accumulate(np.full(int(span.max()), _BASE))
    value *= powers[place]
    return Words(mixed(np.add.reduceat(value, begin - begin[0])), np.searchsorted(begin, starts))


def words_of(text: str, kind: np.ndarray) -> np.ndarray:
    """The word hashes of one text."""
    return split_words(pa.array([text]), kind).hash


def runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of ``length`` consecutive entries."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = hashes[:n].copy()
    for i in range(1, length):
        total = total * _BASE + hashes[i:i + n]
    return mixed(total)


class Vocabulary:
    """Finds the places of a few words among many."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.unique(hashes)
        self._mask = np.uint64((1 << max(16, 4 + len(self.hashes).bit_length())) - 1)
        self._maybe = np.zeros(int(self._mask) + 1, bool)
        self._maybe[self.hashes & self._mask] = True

    def __len__(self) -> int:
        return len(self.hashes)

    def number(self, hashes: np.ndarray) -> np.ndarray:
        """The numbers of words that are all in the vocabulary."""
        return np.searchsorted(self.hashes, hashes)

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(places in ``words``, numbers of the vocabulary's words there)."""
        at = np.flatnonzero(self._maybe[words & self._mask])
        number = np.minimum(np.searchsorted(self.hashes, words[at]), max(len(self) - 1, 0))
        real = self.hashes[number] == words[at] if len(self) else np.zeros(0, bool)
        return at[real], number[real]


def corpus_counts(docs: DataFrame, vocabulary: Vocabulary, kind: np.ndarray) -> np.ndarray:
    """How often each word of the vocabulary occurs in the column ``text`` of ``docs``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary), np.int64)
        for part in text_slices(batches):
            total += np.bincount(vocabulary.find(split_words(part["text"], kind).hash)[1], minlength=len(vocabulary))
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["word", "n"])

    counts = np.zeros(len(vocabulary), np.int64)
    # One row for each word of the vocabulary at most.
    for word, n in map_batches(docs.select("text"), count, "word long, n long").groupBy("word").sum("n").collect():
        counts[word] = n
    return counts


def grouped(row: np.ndarray, n_rows: int, **fields: np.ndarray | pa.Array) -> pa.ListArray:
    """A list of structs for each of ``n_rows`` rows; entry ``i`` belongs to ``row[i]``, and
    ``row`` ascends."""
    values = pa.StructArray.from_arrays([pa.array(f) for f in fields.values()], list(fields))
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(n_rows + 1)), pa.int32()), values)
