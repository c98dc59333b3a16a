"""Personal data against Python's regular expressions; all people, addresses and numbers are made up."""

from __future__ import annotations

import hashlib
import random
import re

from graphsets.llm import personal_data, queries

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def spans_of(text):
    found = []
    for order, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            good = {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else None,
                    "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]
            if good:
                found.append((m.start(), order, f"{kind}:{m.start()}:{m.end()}"))
    return [s for _, _, s in sorted(found)]


PIECES = ["ann.lee@mail.example.com", "a@b.c_x@d.e", "a@b..c@d.e", "@x.y", "10.0.0.1", "1.2.3.4.5.6.7.8", "256.1.1.1", "0001.002.3.0255", "4111 1111 1111 1111",
          "4111-1111-1111-1112", "5500005555555559", "+1 (499) 555-6503", "+44 20 7946 0958.", "+1", "+12", "é", "🎉", " ", " ", "\n", "  ", "-", ".", "12", "x", "9" * 40, "%", "_"]
TABLE = "doc_id long, text string, spans string, kind string, start int"


def test_query_equals_plain_regular_expressions(spark, tmp_path):
    draw = random.Random(8)
    texts = [None, "", " "] + ["".join(draw.choices(PIECES, k=draw.randrange(1, 25))) for _ in range(300)] + ["a" * 20_000, "1." * 50_000, "+1 " * 30_000]
    rows = [(i, t, "x", None, 1) for i, t in enumerate(texts)] + [(3, texts[3], "x", None, 1), (None, "me@here.example", "y", None, 2)]
    spark.createDataFrame(rows, TABLE).write.parquet(f"{tmp_path}/documents.parquet")
    got = queries.personal_data_spans(spark, str(tmp_path)).collect()
    assert sorted((-1 if r.doc_id is None else r.doc_id) for r in got) == sorted([*range(len(texts)), 3, -1])
    for r in got:
        expected = spans_of("me@here.example" if r.doc_id is None else texts[r.doc_id])
        assert r.spans == ",".join(expected), texts[r.doc_id]
        assert r.base_sha256 == hashlib.sha256(r.spans.encode()).hexdigest()
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s.startswith(k) for s in expected) for k in PATTERNS]


def test_names_that_always_stand_near_an_address_are_masked(spark):
    near = ["Please ask Marlowe about it: office@firm.example today", "Our manager Marlowe (office@firm.example) will help",
            "Thanks, Marlowe, office@firm.example", "Write to office@firm.example. Yours, Marlowe of sales"]
    other = ["The weather in Paris was fine", "From Paris to Rome", "We love Paris and more", "Is Paris far?", "To Paris then"]
    paris = [f"{a} Paris {b} office@firm.example" for a, b in (("in", "by"), ("near", "at"), ("for", "or"))]
    copies = ["Only here Smithson writes to office@firm.example"] * 9
    rows = [(i, t) for i, t in enumerate(near + other + paris + copies)]
    got = {r.doc_id: r for r in personal_data.mask_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, text in rows:
        assert got[i].masked == text.replace("office@firm.example", "[email]").replace("Marlowe", "[name]")


def test_empty_table(spark):
    assert personal_data.mask_personal_data(spark.createDataFrame([], "doc_id long, text string")).collect() == []
