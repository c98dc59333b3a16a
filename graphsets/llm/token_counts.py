"""Exact token counts of whole texts and of their prefixes.

The count of a text up to the end of a word is the count up to the word before plus the
pieces of the word itself, so one pass over a text fills a table of the counts at all word
ends.  From that table, questions about length limits and truncation are answered by a
search instead of by encoding the text again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from graphsets.llm.texts import map_batches, text_slices
from graphsets.llm.tokenizing import piece_counter


class PrefixCounts:
    """Token counts at every word end of ``text``, and at any other place on demand."""

    def __init__(self, text: str, model: str):
        self.text, self._memo = text, piece_counter(model)
        pieces, counts = self._memo.parts(text)
        self.counts = np.cumsum(np.array(counts, np.int64))
        self.ends = np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces)) + 1) - 1

    def total(self) -> int:
        return int(self.counts[-1])

    def upto(self, n_chars: int) -> int:
        """Tokens of ``text[:n_chars]``."""
        k = int(np.searchsorted(self.ends, min(n_chars, len(self.text)), "right"))
        known, begin = (int(self.counts[k - 1]), int(self.ends[k - 1])) if k else (0, 0)
        rest = self.text[begin:n_chars]
        if not rest:
            return known
        return known + (self._memo.make(rest[1:]) if k and len(rest) > 1 else self._edge(begin, n_chars, k))

    def _edge(self, begin: int, end: int, k: int) -> int:
        # A space at the very end joins no word; it can only join the piece before it.
        start = int(self.ends[k - 2]) + 1 if k > 1 else 0
        before = int(self.counts[k - 2]) if k > 1 else 0
        known = int(self.counts[k - 1]) if k else 0
        return before + self._memo.make_first(self.text[start:end]) - known

    def within(self, budget: int) -> int:
        """Characters of the longest run of whole words from the start that has at most
        ``budget`` tokens."""
        k = int(np.searchsorted(self.counts, budget, "right"))
        return int(self.ends[k - 1]) if k else 0


def count_tokens(docs: DataFrame, model: str, limit: int, text: str = "text") -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit, fitting_chars`` for every document.

    ``model`` is the path of a sentencepiece model that every executor can read.  Tokens
    are counted over the whole text, without begin and end marks.  ``fitting_chars`` is the
    length of the longest run of whole words from the start within ``limit`` tokens.  A
    null text counts as empty and has no tokens; repeated rows are counted each.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            texts = [t or "" for t in part["text"].to_pylist()]
            found = [PrefixCounts(t, model) for t in texts]
            tokens = np.array([f.total() for f in found], np.int64)
            yield pa.RecordBatch.from_arrays([
                part["doc_id"], pa.array([len(t.encode()) for t in texts], pa.int64()), pa.array(tokens),
                pa.array(tokens > limit), pa.array([f.within(limit) for f in found], pa.int64())],
                ["doc_id", "n_bytes", "n_tokens", "over_limit", "fitting_chars"])

    return map_batches(
        docs.select("doc_id", docs[text].alias("text")), count, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long, "
        "over_limit boolean, fitting_chars long")
