"""Alignment of two tokenizers over the same texts.

Both tokenizers cut a text into pieces of bytes.  Where a token of each ends at the same byte,
both agree on a boundary; the tokens between two such places form a group, and the two that end
there are linked.  Counted over a corpus, the links tell which token of one vocabulary stands for
which of the other.

The boundaries are found by merging the two ascending lists of token ends.  A merge is a path
through a grid, and the point where it crosses a diagonal can be found by binary search, so the
path is cut into pieces of equal length that are walked all at once.  What the pieces find, put
in a row, gives the groups, also those that reach from one piece into the next.

No token reaches from one word over the following space, so both tokenizers and the merge only
see words that were not met before.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphsets.config import join_path, new_run_folder
from graphsets.llm.texts import grouped, map_batches, map_group_pairs, text_slices
from graphsets.llm.tokenizing import MAX_LENGTH, words_between_spaces

#: Bytes of text whose links share one table of token pairs.
BLOCK_BYTES = 1 << 21
#: Words given to the tokenizers at once; what they return takes a hundred times the memory of the text.
WORDS_AT_ONCE = 1 << 11
#: Words remembered in a Python worker before it starts afresh; about 25 MB.
MAX_WORDS = 50_000
#: Places that tell whether a word was met before; most words never come again and are not worth remembering.
MET = 1 << 22
#: Steps of each piece of a merge.
PIECE = 64
#: Pairs of tokens in one row.  Parquet is written and read many rows at a time, so no row may be large.
PAIRS_IN_ROW = 1 << 10
#: A pair of tokens as one number: the id of the first vocabulary, times this, and the other.
PAIR = 1 << 32


def common_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places ``i`` and ``j`` where ``a[i] == b[j]``, for two strictly ascending arrays."""
    n, m = len(a), len(b)
    if not n or not m:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    start = np.arange(0, n + m, PIECE)
    # On each diagonal, how many entries of a come before the piece begins.
    low, high = np.maximum(start - m, 0), np.minimum(start, n)
    while (open_ := low < high).any():
        middle = (low + high) // 2
        early = open_ & (a[np.minimum(middle, n - 1)] <= b[np.clip(start - 1 - middle, 0, m - 1)])
        low, high = np.where(early, middle + 1, low), np.where(open_ & ~early, middle, high)
    i, j = low, start - low
    a, b = np.append(a, np.iinfo(a.dtype).max), np.append(b, np.iinfo(b.dtype).max)
    met, at_a, at_b = (np.zeros((PIECE, len(start)), kind) for kind in (bool, np.int64, np.int64))
    for step in range(PIECE):
        left, right = a[np.minimum(i, n)], b[np.minimum(j, m)]
        met[step], at_a[step], at_b[step] = (left == right) & (i < n), i, j
        take = left <= right
        i, j = i + take, j + ~take
    return at_a.T[met.T], at_b.T[met.T]


class Aligned(NamedTuple):
    """A word's tokens: their numbers, the groups as text, and the linked pairs as 64-bit integers."""

    n_a: int
    n_b: int
    groups: str
    links: bytes


class Aligner(dict):
    """word -> :class:`Aligned`, or None where the tokenizers do not give back the word's bytes."""

    def __init__(self, path_a: str, path_b: str):
        super().__init__()
        self.met = bytearray(MET)
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a, self.b = Tokenizer.from_file(path_a), SentencePieceProcessor(model_file=path_b)
        self.a.encode_special_tokens = True  # their strings are ordinary text here
        pieces = list(map(self.b.id_to_piece, range(self.b.get_piece_size())))
        if any("▁" in p.lstrip("▁") for p in pieces):
            raise ValueError("the model has pieces that reach over a space")
        self.bytes_a = _byte_level(self.a)
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(pieces)]
        self.length_a, self.length_b = (np.array([len(t) for t in table], np.int64) for table in (self.bytes_a, self.bytes_b))
        # How each id is written inside a group and at the end of its side.
        self.names_a, self.names_b = (np.array([[f"{i},", f"{i}{end}"] for i in range(len(table))], object)
                                      for table, end in ((self.bytes_a, "|"), (self.bytes_b, ";")))

    def learn(self, words: list[str]) -> dict[str, Aligned | None]:
        """Align ``words`` and remember the short ones that were met before."""
        ids_a = [e.ids for e in self.a.encode_batch([" " + w for w in words], add_special_tokens=False)]
        ids_b = self.b.encode(words, num_threads=1)
        spelled = lambda table, ids: b"".join(map(table.__getitem__, chain.from_iterable(ids)))
        found: dict[str, Aligned | None] = dict.fromkeys(words)
        same = range(len(words))
        if not spelled(self.bytes_a, ids_a) == spelled(self.bytes_b, ids_b) == "".join([" " + w for w in words]).encode():
            same = [k for k, w in enumerate(words) if spelled(self.bytes_a, ids_a[k:k + 1]) == spelled(self.bytes_b, ids_b[k:k + 1]) == b" " + w.encode()]
            ids_a, ids_b = [ids_a[k] for k in same], [ids_b[k] for k in same]
        n_a, n_b = list(map(len, ids_a)), list(map(len, ids_b))
        flat_a, flat_b = (np.fromiter(chain.from_iterable(ids), np.int64, sum(n)) for ids, n in ((ids_a, n_a), (ids_b, n_b)))
        i, j = common_ends(np.cumsum(self.length_a[flat_a]), np.cumsum(self.length_b[flat_b]))
        pairs = (flat_a[i] * PAIR + flat_b[j]).tobytes()
        # Each group's tokens of a stand before its tokens of b.
        last_a, last_b = np.zeros(len(flat_a), np.int64), np.zeros(len(flat_b), np.int64)
        last_a[i], last_b[j] = 1, 1
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        written = np.empty(len(flat_a) + len(flat_b), object)
        written[np.arange(len(flat_a)) + np.append(0, j + 1)[group_a]] = self.names_a[flat_a, last_a]
        written[np.arange(len(flat_b)) + (i + 1)[group_b]] = self.names_b[flat_b, last_b]
        written = written.tolist()
        at, begin = 0, 0
        for k, a, b, end in zip(same, n_a, n_b, np.append(0, np.cumsum(last_a))[np.cumsum(n_a, dtype=np.int64)].tolist()):
            found[words[k]] = Aligned(a, b, "".join(written[at:at + a + b])[:-1], pairs[8 * begin:8 * end])
            at, begin = at + a + b, end
        if len(self) + len(found) > MAX_WORDS:
            self.clear()
            self.met = bytearray(MET)
        for word, aligned in found.items():
            place = hash(word) % MET
            if self.met[place] and len(word) <= MAX_LENGTH:
                self[word] = aligned
            self.met[place] = 1
        return found


def _byte_level(tokenizer) -> list[bytes]:
    """The bytes of every token of a byte-level vocabulary.

    Such vocabularies write each byte as one printable character: the printable ones of
    Latin-1 as they are, all others in order from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    value = {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}
    tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
    return [bytes(value[c] for c in t) if all(c in value for c in t) else t.encode() for t in tokens]


@cache
def _aligner(path_a: str, path_b: str) -> Aligner:
    """One for each Python worker, so that its words outlive a task."""
    return Aligner(path_a, path_b)


_BLOCKS = ("block long, doc_id {id}, n_a long, n_b long, n_groups long, groups string, links binary, "
           "pairs array<struct<pair: long, n: long>>")


def align_tokens(docs: DataFrame, path_a: str, path_b: str, groups_as: Callable[[str], str] = str) -> DataFrame:
    """``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups`` for every document.

    ``path_a`` is a byte-level vocabulary of the tokenizers library, which gets each text after a space,
    and ``path_b`` a sentencepiece model, which puts one there itself; every executor must be able to read them.
    ``groups`` lists the groups as ``a1,a2|b1;a3|b2,b3``, with the token ids of both sides in order, and is passed
    through ``groups_as`` before it is stored.  A pair's count is its links in all documents: ``count_sum`` adds up the
    counts of a document's links, and ``n_best`` is how many of them link a token of b to the one of a that it is
    linked with most often (ties included).

    Texts that are null or empty, or whose bytes a tokenizer does not give back, have no tokens: zeros
    and an empty string.  Repeated rows count each time.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo, block = _aligner(path_a, path_b), TaskContext.get().partitionId() << 32
        for part in text_slices(batches, limit=BLOCK_BYTES):
            yield from _align_block(memo, block, part, groups_as)
            block += 1

    folder = join_path(new_run_folder(docs.sparkSession, "alignment"), "blocks")
    map_batches(docs.select("doc_id", "text"), align, _BLOCKS.format(id=kind)).write.parquet(folder)
    blocks, aligned = (docs.sparkSession.read.parquet(folder) for _ in range(2))
    # Each block asks once for every pair in it.
    asked = blocks.select("block", F.inline("pairs"))
    counts = asked.groupBy("pair").agg(F.sum("n").alias("count"))
    most = counts.groupBy((F.col("pair") % PAIR).alias("b")).agg(F.max("count").alias("most"))
    judged = counts.withColumn("b", F.col("pair") % PAIR).join(most, "b").select("pair", "count", (F.col("count") == F.col("most")).alias("best"))
    tables = asked.select("block", "pair").join(judged, "pair").select("block", "pair", "count", "best")
    return map_group_pairs(aligned.where("links IS NOT NULL").drop("pairs"), tables, "block", _sum_up,
                           f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string")


def _align_block(memo: Aligner, block: int, part: pa.RecordBatch, groups_as: Callable[[str], str]) -> Iterator[pa.RecordBatch]:
    """A row for each document of a block, and rows with the block's distinct ``pairs`` in ascending order.  ``links``
    holds a document's links in order, as places among these pairs; it is null in the rows of pairs."""
    numbers: dict[str, int] = {}
    texts = [[numbers.setdefault(w, len(numbers)) for w in words_between_spaces(t)] if t else [] for t in part["text"].to_pylist()]
    known = [memo.get(w) for w in numbers]
    new = [w for w, f in zip(numbers, known) if f is None]
    for at in range(0, len(new), WORDS_AT_ONCE):
        for word, found in memo.learn(new[at:at + WORDS_AT_ONCE]).items():
            known[numbers[word]] = found
    rejected = {k for k, f in enumerate(known) if f is None}
    if rejected:
        texts = [[] if not rejected.isdisjoint(words) else words for words in texts]
    words_at = np.fromiter(chain.from_iterable(texts), np.int64)
    used = np.zeros(len(known), bool)
    used[words_at] = True  # words that only rejected texts have count for nothing
    links = [f.links if f and u else b"" for f, u in zip(known, used)]
    size = np.array([len(x) // 8 for x in links], np.int64)
    begin = np.cumsum(size) - size
    pairs, place = np.unique(np.frombuffer(b"".join(links), np.int64), return_inverse=True)
    n = size[words_at]
    at = np.repeat(begin[words_at] - (np.cumsum(n) - n), n) + np.arange(n.sum())
    flat = place[at].astype(np.int32)
    n_a, n_b = (np.array([0 if f is None else f[side] for f in known], np.int64)[words_at] for side in (0, 1))
    edges = np.cumsum([0, *map(len, texts)])
    total = lambda values: np.diff(np.append(0, np.cumsum(values))[edges])
    written = ["" if f is None else f.groups for f in known]
    groups = [groups_as(";".join(map(written.__getitem__, words))) if words else "" for words in texts]
    ends = 4 * np.append(0, np.cumsum(n))[edges]
    links = pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(flat)])
    docs = {"block": np.full(len(texts), block), "doc_id": part["doc_id"], "n_a": total(n_a), "n_b": total(n_b),
            "n_groups": total(n), "groups": pa.array(groups, pa.string()), "links": links}
    n_rows = -(-len(pairs) // PAIRS_IN_ROW)
    known = grouped(np.arange(len(pairs)) // PAIRS_IN_ROW, n_rows, pair=pairs, n=np.bincount(flat, minlength=len(pairs)))
    docs = pa.RecordBatch.from_pydict(docs | {"pairs": pa.nulls(len(texts), known.type)})
    yield docs
    yield pa.RecordBatch.from_pydict({c.name: pa.nulls(n_rows, c.type) for c in docs.schema} | {"block": np.full(n_rows, block), "pairs": known})


def _sum_up(docs: pa.Table, pairs: pa.Table) -> pa.Table:
    """A row for each document of one block."""
    order = np.argsort(pairs["pair"].to_numpy())
    flat = order[np.frombuffer(b"".join(docs["links"].to_pylist()), np.int32)]
    edges = np.append(0, np.cumsum(docs["n_groups"].to_numpy()))
    total = lambda name: np.diff(np.append(0, np.cumsum(pairs[name].to_numpy().astype(np.int64)[flat]))[edges])
    return pa.table({c: docs[c] for c in ("doc_id", "n_a", "n_b", "n_groups")}
                    | {"n_links": np.diff(edges), "n_best": total("best"), "count_sum": total("count"), "groups": docs["groups"]})  # one link ends each group
