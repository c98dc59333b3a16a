"""Parsing raw lines, number formatting, and text output order."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from graphsets.functions.numbers import plain_decimal
from graphsets.sources import edge_lines, set_lines, sinks
from graphsets.sources.text_lines import read_numbered_folder, read_text_lines


def lines(spark, rows):
    return spark.createDataFrame([("f", i + 1, r) for i, r in enumerate(rows)],
                                 "file string, line_no bigint, line string")


def test_edge_lines_odd_rows(spark):
    rows = ["1 2 3 4.5", "", "   ", " 7\t8  9 10 \r", "0 1 2", "0 1 x 2.0", "0 1", "1 2 3 4 5",
            "x 5 6 1e3", "3 4 5 7m", "3 4 5 1,5", "3 4 5 12.5.1", "3 4 5 NULL", "3 4 5 -"]
    good, bad = edge_lines.split_edge_lines(lines(spark, rows))
    got = {r.line_no: (r.edge_id, r.src, r.dst, r.weight) for r in good.collect()}
    assert got == {1: (1, 2, 3, 4.5), 4: (7, 8, 9, 10.0), 5: (0, 1, 2, None), 9: (None, 5, 6, 1000.0)}
    reasons = {r.line_no: r.reason for r in bad.collect()}
    assert reasons == {6: "bad_number", 7: "too_few_fields", 8: "too_many_fields", 10: "bad_number",
                       11: "bad_number", 12: "bad_number", 13: "bad_number", 14: "bad_number"}


def test_unweighted_rule_ignores_the_weight_field(spark):
    rows = ["1 2 3 x", "1 2 3", "1 2", "1 a 3"]
    got = [(r.src, r.dst) for r in edge_lines.parse_unweighted_edges(lines(spark, rows)).collect()]
    assert sorted(got) == [(2, 3), (2, 3)]


def test_set_lines_odd_rows(spark):
    rows = ["10 1 2 2 3", "", "11", "12a 1", "13 1 x", "14\t5  6 \r", "15 3.5"]
    parsed = {r.line_no: (r.record_id, r.tokens) for r in set_lines.parse_set_lines(lines(spark, rows)).collect()}
    assert parsed == {1: (10, [1, 2, 2, 3]), 3: (11, []), 6: (14, [5, 6])}
    bad = {r.line_no: r.reason for r in set_lines.quarantine_set_lines(lines(spark, rows)).collect()}
    assert bad == {4: "bad_record_id", 5: "bad_token", 7: "bad_token"}


def python_plain(x: float) -> str:
    from decimal import Decimal
    text = format(Decimal(repr(x)), "f")
    return text if "." in text else text + ".0"


def test_plain_decimal_matches_shortest_round_trip(spark):
    random.seed(7)
    values = [0.0, -0.0, 2.5, 120.0, 1e7, 1.5e7, 123456789.25, 1e-4, 0.001, -3.25e-5, 1e21, 0.1 + 0.2]
    values += [random.randint(1, 10 ** 6) * 0.5 / random.randint(1, 97) for _ in range(300)]
    values += [random.uniform(-1e9, 1e9) for _ in range(100)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for row in df.select("x", plain_decimal(F.col("x")).alias("s")).collect():
        assert float(row.s) == row.x
        assert row.s == python_plain(row.x), (row.x, row.s)


def test_written_folder_keeps_global_order(spark, scratch_dir):
    averages = spark.createDataFrame([(n, n / 4) for n in range(500, 0, -1)], "node bigint, avg_weight double") \
        .repartition(7)
    folder = sinks.write_node_averages(averages, scratch_dir)
    back = read_numbered_folder(spark, folder).orderBy("line_no").collect()
    assert [r.line_no for r in back] == list(range(1, 501))
    assert back[0].line == "1\t0.25" and back[-1].line == "500\t125.0"


def test_text_files_read_with_line_numbers(spark, scratch_dir):
    import os
    for name, body in [("a.txt", "1 2 3 4.0\n\n5 6 7\n"), ("b.txt", "x\n8 9 10 1.5\n")]:
        with open(os.path.join(scratch_dir, name), "w") as fh:
            fh.write(body)
    got = {(os.path.basename(r.file), r.line_no): r.line for r in read_text_lines(spark, scratch_dir).collect()}
    assert got == {("a.txt", 1): "1 2 3 4.0", ("a.txt", 2): "", ("a.txt", 3): "5 6 7",
                   ("b.txt", 1): "x", ("b.txt", 2): "8 9 10 1.5"}
