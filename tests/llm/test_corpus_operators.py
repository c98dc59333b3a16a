"""Corpus operators against plain Python on small tables with odd rows: nulls, empty texts,
repeated rows, and columns whose names the operators use themselves."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from graphsets.llm import (contamination, license_scan, main_text, near_duplicates, packing, quality_rules,
                           repeated_passages, token_counts, token_files, url_filter)
from graphsets.llm.tokenizing import id_encoder

LOWER = {i: i + 32 for i in range(65, 91)}
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, stats string, kept string, items string, length int"


def table(spark, texts):
    """Documents with these texts, and further columns that clash with results."""
    return spark.createDataFrame([(i, t, "en", "src", len(t or ""), "x", "x", "x", 1) for i, t in enumerate(texts)], SCHEMA)


def words(text, pattern=r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"):
    return re.findall(pattern, (text or "").translate(LOWER))


@pytest.fixture(scope="module")
def texts():
    """Texts of made-up words: copies, near copies, shared passages and odd ones."""
    dice = random.Random(3)
    vocabulary = ["".join(dice.choices("abcdeé", k=dice.randint(1, 7))) for _ in range(400)]
    some = lambda n: " ".join(dice.choices(vocabulary, k=n))
    base, passage = some(120), some(90)
    near = [" ".join(w if dice.random() > 0.01 else "new" for w in base.split()) for _ in range(12)]
    return [None, "", " \n ", "One", "two words", "ß", base, base, *near, *(some(30) + " " + passage + "\n" + some(40) for _ in range(4)),
            "Echo echo\n" * 300, some(3000), *(some(60) for _ in range(6)),
            "Under the MIT License. " + some(20), some(5) + " CC-BY apache  license", "  two  spaces \n lead\t"]


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_url_verdicts_follow_rules_then_list(spark):
    urls = [None, "", "no host", "http://A.Example.org/en/1?x", "http://example.org", "https://notexample.org/es/", "x://bad.net/a#b",
            "x://good.net/a", "x://good.net/a", "x://sub.fr.com/fr/2"]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id long, url string, verdict string")
    listed = spark.createDataFrame([("bad.net",), (None,), ("bad.net",), ("elsewhere.net",)], "host string")
    rules = [("allow", "org/"), ("block", "example.org/en/1"), ("allow", "com/fr/")]
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.url_verdicts(pages, listed, rules).collect()}
    assert got == {0: ("", "", None, "allow"), 1: ("", "", None, "allow"), 2: ("", "", None, "allow"),
                   3: ("a.example.org", "/en/1", "example.org/en/1", "block"), 4: ("example.org", "", None, "allow"),
                   5: ("notexample.org", "/es/", "org/", "allow"), 6: ("bad.net", "/a", None, "block"),
                   7: ("good.net", "/a", None, "allow"), 8: ("good.net", "/a", None, "allow"), 9: ("sub.fr.com", "/fr/2", "com/fr/", "allow")}


def test_filter_cascade_is_exact(spark):
    keys = spark.range(20_000).select(F.concat(F.lit("host"), "id").alias("key"), (F.col("id") % 7 == 0).alias("listed"))
    cascade = url_filter.Cascade(keys, url_filter.new_run_folder(spark, "cascade"))
    assert len(cascade.filters) > 1
    assert keys.where(cascade.contains(F.col("key")) != F.col("listed")).count() == 0


def test_quality_statistics(spark, texts):
    got = {r.doc_id: r for r in quality_rules.judge_quality(table(spark, texts)).collect()}
    for i, text in enumerate(texts):
        found, places, seen, same = re.findall(r"[^\x20\x09-\x0D]+", text or ""), defaultdict(list), set(), 0
        for k in range(len(found) - 7):
            places[tuple(found[k:k + 8])].append(k)
        repeated = {k + j for at in places.values() if len(at) > 1 for k in at for j in range(8)}
        for line in (text or "").split("\n"):
            if line.strip(" \t\n\v\f\r"):
                same += line in seen
                seen.add(line)
        s = got[i].stats
        assert (s.n_words, s.word_chars, s.n_dup_lines, s.n_repeat_words) == (len(found), sum(map(len, found)), same, len(repeated))
        assert got[i].base_failed == (len(found) < 20 or 100 * len(repeated) > 30 * len(found))
        assert not (got[i].kept and got[i].base_failed)


def test_stop_words_are_asked_of_their_languages_only(spark):
    """Made-up running text of 64 different words in several languages and scripts."""
    prose = lambda letters: " ".join(a + b + c for a in letters[:4] for b in letters[4:8] for c in letters[8:12])
    plain, polish, russian = prose("bdfgaiouklmp"), prose("bdfgaioułśżp"), prose("бвгдаеиоклмн")
    rows = [(plain, "en"), (plain, "de-AT"), (plain, None), (plain, "id"), (polish, "pl"), (polish, None), (russian, "ru"), (russian, None), (russian, "en")]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string, lang string")
    kept = lambda df: [r.kept for r in quality_rules.judge_quality(df).orderBy("doc_id").collect()]
    assert kept(docs) == [False, False, False, True, True, True, True, True, False]
    assert kept(docs.drop("lang")) == [False] * 4 + [True] * 5


def test_licenses(spark, texts):
    got = {r.doc_id: r for r in license_scan.scan_licenses(table(spark, texts)).collect()}
    for i, text in enumerate(texts):
        found = words(text)
        places = [(k, label) for phrase, label in license_scan.PHRASES.items()
                  for k in range(len(found)) if found[k:k + len(phrase.split())] == phrase.split()]
        assert [(p.word, p.label) for p in got[i].phrases] == sorted(places) and got[i].n_words == len(found)


def test_license_notice_inside_a_text(spark, texts):
    notice = license_scan.TEMPLATES["mpl"][0]
    docs = table(spark, [texts[6] + "\n" + notice.upper() + "\n" + texts[6], texts[6], notice[:40]])
    got = [{n.label for n in r.notices} for r in license_scan.scan_licenses(docs).orderBy("doc_id").collect()]
    assert got == [{"mpl"}, set(), set()]


def test_notices_of_similar_licences_are_told_apart(spark):
    docs = table(spark, ["Licensed under CC BY 4.0", "Released under the BSD License", "Licensed under CC BY-NC 4.0", "Released under the MIT License",
                         "Licensed under the Mozilla Public License, Version 2.0", "Released under an MIT License"])
    got = [{n.label for n in r.notices} for r in license_scan.scan_licenses(docs).orderBy("doc_id").collect()]
    assert got == [set(), set(), {"cc-by-nc"}, {"mit"}, set(), {"mit"}]


def test_benchmark_items(spark, texts):
    items = [("a", " ".join(words(texts[22])[10:60])), ("b", "two WORDS"), ("b", None), (None, texts[6]), ("c", texts[6][:200]), ("d", "")]
    got = {r.doc_id: r for r in contamination.find_items(
        table(spark, texts), spark.createDataFrame(items, "item_id string, text string")).collect()}
    for i, text in enumerate(texts):
        found, hit, ids = words(text), set(), set()
        for item, body in items:
            body = words(body)
            size = min(13, len(body))
            for a in range(len(body) - size + 1 if size else 0):
                for k in range(len(found) - size + 1):
                    if found[k:k + size] == body[a:a + size]:
                        hit.update(range(k, k + size))
                        ids.update({item} - {None})
        assert {k for h in got[i].hits for k in range(h.begin, h.end)} == hit and got[i]["items"] == sorted(ids)


def test_near_duplicates(spark, texts):
    docs = table(spark, texts)
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(docs, shingle_words=3, percent=85).collect()}
    sets = []
    for text in texts:
        found = words(text, r"[^\x20\x09-\x0D]+")
        sets.append({tuple(found[k:k + 3]) for k in range(max(1, len(found) - 2))} if found else set())
    parent = list(range(len(texts)))

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 85 * len(a | b):
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    assert {i: (len(s), root(i)) for i, s in enumerate(sets)} == {i: (r.n_shingles, r.component_id) for i, r in got.items()}
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("group", [2000, 1])
def test_repeated_passages(spark, texts, group, monkeypatch):
    monkeypatch.setattr(repeated_passages, "GROUP", group)
    got = {r.doc_id: r for r in repeated_passages.remove_repeats(table(spark, texts), 100).collect()}
    data = [(t or "").encode() for t in texts]
    times = Counter(d[k:k + 100] for d in data for k in range(len(d) - 99))
    for i, d in enumerate(data):
        gone = {k + j for k in range(len(d) - 99) if times[d[k:k + 100]] > 1 for j in range(100)}
        assert bytes(got[i].kept) == bytes(b for k, b in enumerate(d) if k not in gone)


def test_repeats_in_a_text_of_several_pieces(spark, monkeypatch):
    data = np.frombuffer(random.Random(5).randbytes(9000).hex().encode(), np.uint8)
    whole = repeated_passages.find_anchors(data, np.array([0, len(data)]), 80)
    assert len(np.unique(whole[0])) == len(whole[0]) and np.diff(whole[0]).max() <= 61


def test_ids_survive_packing_into_words():
    dice = np.random.default_rng(1)
    for _ in range(60):
        lengths = dice.integers(0, 900, dice.integers(1, 5))
        bits = dice.integers(0, 64, lengths.sum()).astype(np.uint64)
        ids = dice.integers(0, 2**63, lengths.sum(), dtype=np.uint64) * np.uint64(2) + np.uint64(1) >> np.uint64(63) - bits
        ends, _ = token_files.block_ends(lengths)
        assert (token_files.unpack(*token_files.pack(ids, ends), ends) == ids).all()


def test_token_files(spark, texts, vocabulary, scratch_dir):
    token_files.write_token_files(table(spark, texts), vocabulary, scratch_dir + "/ids", end_id=2)
    rows = token_files.checksums(token_files.read_token_files(spark, scratch_dir + "/ids")).orderBy("doc_id").collect()
    start = 0
    for row, text in zip(rows, texts, strict=True):
        ids = id_encoder(vocabulary)(text or "") + b"\2\0\0\0"
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids) // 4, zlib.crc32(ids))
        start += row.n_tokens


def test_remembered_words_give_the_same_tokens(vocabulary):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    plain, pieces, dice = Tokenizer.from_file(vocabulary), SentencePieceProcessor(model_file=model), random.Random(9)
    parts = [" ", " ", "  ", "\n", "\t", "a", "The", "'ll", ".", "12", "é", "漢", "🙂", "<s>", "<|endoftext|>", "▁", "\x1c", "\xa0"]
    for _ in range(1500):
        text = "".join(dice.choices(parts, k=dice.randint(0, 12)))
        assert id_encoder(vocabulary)(text) == np.array(plain.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        counts = token_counts.PrefixCounts(text, model)
        assert counts.total() == len(pieces.encode(text))
        assert [counts.upto(k) for k in range(len(text) + 1)] == [len(pieces.encode(text[:k])) for k in range(len(text) + 1)]


def test_packing_fills_sequences_without_gaps(spark, texts, vocabulary):
    rows = packing.pack_documents(table(spark, texts * 3), vocabulary, end_id=0, size=64).collect()
    sequences, documents = defaultdict(list), defaultdict(int)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
        documents[r.doc_id] += r.length
        assert r.length == 64 or r.piece == 0
    assert all(sum(n for _, n in s[:k]) == at for s in map(sorted, sequences.values()) for k, (at, _) in enumerate(s))
    assert documents == {i: len(id_encoder(vocabulary)(t or "")) // 4 + 1 for i, t in enumerate(texts * 3)}
    room = []  # first fit, longest first
    for n in sorted((r.length for r in rows), reverse=True):
        i = next((i for i, free in enumerate(room) if free >= n), None)
        if i is None:
            room.append(64 - n)
        else:
            room[i] -= n
    assert len(sequences) <= len(room)


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("plain <b>te</b>xt", "plain text"),
    ("<title>t</title><nav><a href=/>Home</a></nav><article><h1>A&amp;B</h1><p>One  two<br>three<div class=ad>Buy this now</div>"
     "<p>Hi<script>no</script></article><div id=comments><p>I liked this very much and want to say so</div><footer>f</footer>", "A&B\nOne two three\nHi"),
])
def test_main_text(html, text):
    assert main_text.main_text(html) == text


@pytest.mark.parametrize("name", ["page has-sidebar", "no-sidebar", "layout with-right-sidebar", "header-fixed", "sidebar-page", "widget social"])
def test_layout_names_around_an_article_do_not_count(name):
    other = "<p>Words of somebody else that are many more than those of the article itself, on and on they go"
    html = (f"<div class='{name}'><div id=header>Logo</div><article><h1>Title</h1><p>One two three<div class=ad>Buy this now</div></article>"
            f"<div class=related><article><p>Next one</article></div><div id=comments><article class=comment>{other}</article></div></div>")
    assert main_text.main_text(html) == "Title\nOne two three"


def test_layout_names_without_an_article():
    text = "One two three four five six"
    assert [main_text.main_text(f"<div class='{name}'><p>{text}</div>") for name in ("page has-sidebar", "header-fixed", "sidebar", "ad no-1")] \
        == [text, text, "", ""]


def test_cut_is_minimal():
    dice = random.Random(4)
    for _ in range(60):
        n = dice.randint(1, 8)
        values = [dice.randint(-5, 5) for _ in range(n)]
        links = [(i, j, dice.randint(0, 3)) for i in range(n) for j in range(i) if dice.random() < 0.5]
        cost = lambda side: sum(abs(v) for v, s in zip(values, side) if (v > 0) != s and v) + sum(c for a, b, c in links if side[a] != side[b])
        best = min(cost([k >> i & 1 == 1 for i in range(n)]) for k in range(2**n))
        assert cost(main_text.content_side(values, links)) == pytest.approx(best)


def test_pipeline_stages_keep_columns_and_clean_documents(spark, texts):
    docs = table(spark, texts)
    one = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert one.columns == docs.columns and one.where("doc_id between 6 and 19").count() < 14 and one.where("doc_id > 24").count() == len(texts) - 25
    left = corpus_pipeline.drop_repeated_passages(spark, docs, "")
    assert left.columns == docs.columns and left.count() == len(texts)
    assert left.where("doc_id = 26").first().text == texts[26]


def test_near_duplicates_are_dropped_by_text_not_by_id(spark, texts):
    a, b, c = texts[6], texts[27], texts[26]
    rows = [(1, a), (1, b), (2, b), (None, a), (None, c), (None, c + " end"), (None, c), (3, ""), (3, ""), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = [tuple(r) for r in corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()]
    last = [r for r in left if r[1] and r[1].startswith(c)]
    assert len(last) == 1 and last[0][0] is None
    assert Counter(r for r in left if r not in last) == Counter([(1, a), (1, b), (3, ""), (3, ""), (None, None)])


def test_benchmark_copies_are_dropped_by_text_not_by_id(spark, texts, scratch_dir):
    item, clean = texts[6], texts[24]
    spark.createDataFrame([("a", item)], "item_id string, text string").write.parquet(scratch_dir + "/benchmark.parquet")
    rows = [(None, item), (None, clean), (None, None), (7, clean + " end"), (7, item), (8, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = corpus_pipeline.drop_benchmark_copies(spark, docs, scratch_dir).collect()
    assert Counter(map(tuple, left)) == Counter(r for r in rows if r[1] != item)
