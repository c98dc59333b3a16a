"""Finding benchmark items inside documents.

An item is cut into windows of consecutive words (a shorter item is one window).  A window
can only occur where its rarest word does, so documents are searched for the rarest words of
all windows, as counted over the whole corpus; the few places found are checked for room
and compared word by word.  The windows travel to the tasks; a large benchmark is taken in
blocks of bounded size, each with a pass of its own over the documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphsets.config import join_path, new_run_folder
from graphsets.llm.texts import BY_LETTER, Vocabulary, corpus_counts, grouped, map_batches, split_words, text_slices

WINDOW = 13
#: Bytes of item texts that are searched for at one time.
BLOCK_BYTES = 8 << 20

HITS = "array<struct<begin:long,end:long>>"


class Windows:
    """The distinct windows of some items, by length, and the items each comes from."""

    def __init__(self, items: list[tuple[str | None, str]], size: int = WINDOW):
        self.items = [*sorted({item for item, _ in items if item is not None}), None]
        number = {item: i for i, item in enumerate(self.items)}
        words = split_words(pa.array([text for _, text in items], pa.string()), BY_LETTER)
        self.vocabulary = Vocabulary(words.hash)
        found: dict[int, list] = {}
        for (item, _), a, b in zip(items, words.first[:-1], words.first[1:]):
            length = min(size, b - a)
            if length:
                rows = np.lib.stride_tricks.sliding_window_view(words.hash[a:b], length)
                found.setdefault(length, []).append((rows, np.full(len(rows), number[item])))
        #: length -> (word hashes of each window, item of each)
        self.by_length = {length: tuple(map(np.concatenate, zip(*parts))) for length, parts in found.items()}

    def index(self, counts: np.ndarray) -> None:
        """Order the windows by their rarest word, ``counts`` being those of the vocabulary."""
        self.rarest = {}
        for length, (rows, items) in self.by_length.items():
            numbers = self.vocabulary.number(rows)
            # The rarest word; of equally rare ones the one with the lowest number.
            place = np.argmin(counts[numbers] * len(self.vocabulary) + numbers, axis=1)
            key = Vocabulary(rows[np.arange(len(rows)), place])
            owner = key.number(rows[np.arange(len(rows)), place])
            order = np.argsort(owner, kind="stable")
            self.by_length[length] = rows[order], items[order]
            self.rarest[length] = key, place[order], np.searchsorted(owner[order], np.arange(len(key) + 1))

    def search(self, words: np.ndarray, first: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        """(where windows begin in ``words``, their items, their length)."""
        for length, (rows, items) in self.by_length.items():
            key, place, owned = self.rarest[length]
            at, number = key.find(words)
            many = owned[number + 1] - owned[number]
            window = np.repeat(owned[number] - np.cumsum(many) + many, many) + np.arange(many.sum())
            at = np.repeat(at, many)
            begin = at - place[window]
            text = np.searchsorted(first, at, "right") - 1
            fits = (begin >= first[text]) & (begin + length <= first[text + 1])
            begin, window = begin[fits], window[fits]
            for i in range(length):
                same = words[begin + i] == rows[window, i]
                begin, window = begin[same], window[same]
            yield begin, items[window], length


def _merged(begin: np.ndarray, end: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The spans of words that some of the given spans cover, touching ones joined."""
    depth = np.bincount(begin, minlength=n + 1) - np.bincount(end, minlength=n + 1)
    edge = np.diff(np.cumsum(depth) > 0, prepend=False).astype(np.int8)
    edges = np.flatnonzero(edge)
    return edges[::2], edges[1::2]


def find_items(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, text: str = "text") -> DataFrame:
    """``doc_id, n_words, hits, items`` for every document.

    ``benchmark`` has ``item_id, text``.  Words are runs of letters and digits, with A-Z
    lower-cased.  ``hits`` are the spans of words (from 0, end excluded) inside occurrences
    of windows, overlapping and touching ones joined within a document; ``items`` are the
    distinct ids, as strings, of items with a window that occurs; items without an id only add
    to ``hits``.  A null or empty text has no words, and such an item is never found.
    """
    spark = docs.sparkSession
    folder = new_run_folder(spark, "contamination")
    benchmark = benchmark.select(F.col("item_id").cast("string"), "text").where("text is not null")
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = 1 + size // BLOCK_BYTES
    found = docs.select("doc_id", docs[text].alias("text"), F.lit(0).cast("bigint").alias("n_words"),
                        F.array().cast(HITS).alias("hits"), F.array().cast("array<string>").alias("items"))
    for block in range(n_blocks):
        items = benchmark.where(F.pmod(F.xxhash64("text"), F.lit(n_blocks)) == block).collect()
        windows = Windows([tuple(row) for row in items], window)
        windows.index(corpus_counts(found, windows.vocabulary, BY_LETTER))
        found = _search(found, windows, more=block < n_blocks - 1)
        if block < n_blocks - 1:
            found.write.parquet(join_path(folder, f"block={block}"))
            found = spark.read.parquet(join_path(folder, f"block={block}"))
    return found.select("doc_id", "n_words", "hits", "items")


def _search(docs: DataFrame, windows: Windows, more: bool) -> DataFrame:
    """``docs`` with the places of ``windows`` added to its ``hits`` and ``items``, and with
    its texts if there are ``more`` windows to come."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            words, first = split_words(part["text"], BY_LETTER)
            own = lambda lists: np.repeat(np.arange(len(part)), np.diff(lists.offsets.to_numpy()))
            before = part["hits"].flatten()
            base = first[own(part["hits"])]
            begins, ends = [before.field("begin").to_numpy() + base], [before.field("end").to_numpy() + base]
            items = [set(x) for x in part["items"].to_pylist()]
            for begin, item, length in windows.search(words, first):
                begins.append(begin), ends.append(begin + length)
                text = np.searchsorted(first, begin, "right") - 1
                for t, i in np.unique(np.stack([text, item]), axis=1).T:
                    items[t].add(windows.items[i])
            begin, end = _merged(np.concatenate(begins), np.concatenate(ends), len(words))
            # A span that reaches into the next text is cut there.
            cuts = first[1:-1]
            inner = np.unique(cuts[_inside(cuts, begin, end)])
            begin, end = np.sort(np.append(begin, inner)), np.sort(np.append(end, inner))
            text = np.searchsorted(first, begin, "right") - 1
            yield pa.RecordBatch.from_arrays([
                *([part["text"]] if more else []), part["doc_id"], pa.array(np.diff(first)),
                grouped(text, len(part), begin=begin - first[text], end=end - first[text]),
                pa.array([sorted(x - {None}) for x in items], pa.list_(pa.string()))],
                [*(["text"] if more else []), "doc_id", "n_words", "hits", "items"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs, search, "text string, " * more + f"doc_id {kind}, n_words long, hits {HITS}, items array<string>")


def _inside(at: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Whether each place lies strictly inside one of the spans."""
    if not len(begin):
        return np.zeros(len(at), bool)
    span = np.maximum(np.searchsorted(begin, at) - 1, 0)
    return (begin[span] < at) & (at < end[span])
