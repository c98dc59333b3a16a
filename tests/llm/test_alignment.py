"""Alignment of two tokenizers against a plain comparison of token ends, text by text."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from graphsets.llm import alignment, queries

TEXTS = [
    "The quick brown fox, 42 times; don't stop!", "", None, " ", "  two  spaces\n\nand\tlines \n", "Größe ça señor Ωμέγα жук 漢字かな 🎉🎉",
    "<|endoftext|> and </s> are plain <0x0A> text <unk>", "a▁b", "▁", " lead", "trail ", "x" * 300 + " " + "éü" * 200, "no break wide",
    "the the the the cat sat", "The quick brown fox, 42 times; don't stop!", "漢字" * 500, "\r\n\x00\x7f end",
]


def expected(texts):
    folder = os.environ["TOKENIZER_DIR"]
    a, b = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json"), SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    a.encode_special_tokens = True
    rows, counts = [], Counter()
    for text in texts:
        whole = " " + (text or "")
        encoded, ids_b = a.encode(whole, add_special_tokens=False), b.encode(text or "")
        table = alignment._byte_level(a)
        bytes_a = [table[i] for i in encoded.ids]
        bytes_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
        if not text or b"".join(bytes_a) != whole.encode() or b"".join(bytes_b) != whole.encode():
            rows.append((0, 0, [], ""))
            continue
        ends_a, ends_b = np.cumsum([len(t) for t in bytes_a]).tolist(), np.cumsum([len(t) for t in bytes_b]).tolist()
        groups, links, p, q = [], [], 0, 0
        for end in sorted(set(ends_a) & set(ends_b)):
            i, j = ends_a.index(end) + 1, ends_b.index(end) + 1
            groups.append(",".join(map(str, encoded.ids[p:i])) + "|" + ",".join(map(str, ids_b[q:j])))
            links.append((encoded.ids[i - 1], ids_b[j - 1]))
            p, q = i, j
        counts.update(links)
        rows.append((len(bytes_a), len(bytes_b), links, ";".join(groups)))
    most = defaultdict(int)
    for (_, j), n in counts.items():
        most[j] = max(most[j], n)
    return [(na, nb, len(links), len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links),
             hashlib.sha256(g.encode()).hexdigest() if g else "") for na, nb, links, g in rows]


def test_query_equals_text_by_text_alignment(spark, tmp_path):
    draw = random.Random(4)
    words = ["alpha", "beta", "naïve", "2024", "...", "http://x.org/a?b=c", "Zürich", "\n"]
    texts = TEXTS + [" ".join(draw.choices(words, k=60)) for _ in range(8)]
    rows = [(i, t, "x", "y") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, groups string, pairs string").write.parquet(f"{tmp_path}/documents.parquet")
    got = queries.aligned_tokenizers(spark, str(tmp_path)).collect()
    assert [tuple(r)[1:] for r in sorted(got)] == expected(texts)


def test_no_row_between_the_steps_grows_with_the_block():
    """Thousands of rows are held at once when they are written and read."""
    folder = os.environ["TOKENIZER_DIR"]
    draw = random.Random(7)
    texts = ["".join(draw.choices("abcdefghijklmnopqrstuvwxyz ", k=400)) for _ in range(500)]
    part = pa.RecordBatch.from_pydict({"doc_id": list(range(500)), "text": texts})
    memo = alignment.Aligner(f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    batches = list(alignment._align_block(memo, 3, part, str))
    assert sum(b.num_rows - b["links"].null_count for b in batches) == 500
    assert max(b.slice(i, 1).nbytes for b in batches for i in range(b.num_rows)) < 20_000
    pairs = [p["pair"] for b in batches for row in b["pairs"].to_pylist() for p in row or []]
    assert len(pairs) > alignment.PAIRS_IN_ROW and pairs == sorted(set(pairs))


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert queries.aligned_tokenizers(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize("size", [(0, 5), (1, 1), (5, 900), (900, 900), (1000, 3)])
def test_merge_finds_all_common_ends(size):
    draw = np.random.default_rng(sum(size))
    a, b = (np.sort(draw.choice(2000, n, replace=False)) for n in size)
    i, j = alignment.common_ends(a, b)
    both, at_a, at_b = np.intersect1d(a, b, return_indices=True)
    assert i.tolist() == at_a.tolist() and j.tolist() == at_b.tolist()
