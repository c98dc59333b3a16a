"""Tokenizers that remember words.

Tokenizing every text afresh spends most of its time on words that were met before.  In
both kinds of vocabulary used here no token reaches from one word over the following
space, so a text's tokens are those of its words, each with the space before it, and a word
needs the tokenizer only once in a while.  Texts where white space meets white space are
cut at single spaces between two other characters only.
"""

from __future__ import annotations

import os
import re
from functools import cache, partial

import numpy as np

#: Words remembered in a Python worker before it starts afresh; about 250 MB.
MAX_WORDS = 1_000_000
#: Longer words are not remembered.
MAX_LENGTH = 64

#: ▁ is how sentencepiece writes a space.
_GAP = re.compile(r"(?<=[^\s▁]) (?=[^\s▁])")
#: A text's words, each with what white space it holds besides the single spaces around it.
words_between_spaces = _GAP.split
_LOOSE_END = re.compile(r"\A[\s▁]|[\s▁]\Z")

_MARKS = ".,;:!?#*$%&"


class _Irregular(Exception):
    """A word that begins or ends with white space, so its neighbours matter."""


class WordMemo(dict):
    """word -> ``make(word)`` for a word after a space; ``make_first`` is for how a text begins."""

    def __init__(self, make, make_first):
        super().__init__()
        self.make, self.make_first = make, make_first

    def __missing__(self, word: str):
        if not word or _LOOSE_END.search(word):
            raise _Irregular
        made = self.make(word)
        if len(word) <= MAX_LENGTH:
            if len(self) >= MAX_WORDS:
                self.clear()
            self[word] = made
        return made

    def parts(self, text: str) -> tuple[list[str], list]:
        """The text's words, which single spaces separate, and what each of them gives."""
        first, *words = pieces = text.split(" ")
        try:
            if _LOOSE_END.search(first) or not first and words:
                raise _Irregular
            return pieces, [self.make_first(first), *map(self.__getitem__, words)]
        except _Irregular:
            first, *words = pieces = _GAP.split(text)
            return pieces, [self.make_first(first), *(self.get(w) or self.make(w) for w in words)]


def _token_bytes(tokenizer, before: str, text: str) -> bytes:
    return np.array(tokenizer.encode(before + text, add_special_tokens=False).ids, "<u4").tobytes()


@cache
def id_encoder(path: str):
    """A function from a text to its token ids as little-endian unsigned 32-bit integers.
    ``path`` is a byte-level vocabulary file of the tokenizers library."""
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)
    marks = cache(partial(_token_bytes, tokenizer, ""))

    def encode(word: str) -> bytes:
        # Marks after letters are tokens of their own, so the letters may be known already.
        letters = word.rstrip(_MARKS)
        if letters != word and letters.isalpha() and len(word) <= MAX_LENGTH:
            return memo[letters] + marks(word[len(letters):])
        return _token_bytes(tokenizer, " ", word)

    memo = WordMemo(encode, partial(_token_bytes, tokenizer, ""))
    return lambda text: b"".join(memo.parts(text)[1])


@cache
def piece_counter(path: str) -> WordMemo:
    """A memo of the number of pieces of each word, for a sentencepiece model."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    space = "▁"
    if any(space in piece.lstrip(space) for piece in map(model.id_to_piece, range(model.get_piece_size()))):
        raise ValueError("the model has pieces that reach over a space")
    # The model itself puts a space before every text, so words go to it without theirs.
    count = lambda text: len(model.encode(text, num_threads=1))
    return WordMemo(count, count)
