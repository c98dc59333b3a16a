"""Second runs, tables of several files, and letters that folding takes apart."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from frames import rows_differ
from graphsets.operators import rounds
from graphsets.plans import jobs, set_queries
from graphsets.sources.text_lines import new_version


def test_routes_of_a_second_run_are_its_own(spark, scratch_dir):
    lines = lambda *rows: spark.createDataFrame([("f", i, r) for i, r in enumerate(rows)], "file string, line_no long, line string")
    roads = lines("1 0 1 2.0", "2 1 2 3.0")
    run = lambda rows, target: {r.node: r.distance for r in jobs.shortest_paths_to_target_job(rows, scratch_dir, target)[0].collect()}
    first, second, third = run(roads, 2), run(roads, 1), run(lines("1 0 1 7.0"), 1)
    assert first[0] == 5.0 and second[0] == 2.0 and third[0] == 7.0


def test_versions_sort_by_age():
    names = [new_version() for _ in range(50)]
    assert names == sorted(names)


def test_stopped_routes_resume_from_the_command_line(spark, scratch_dir, monkeypatch, capsys):
    text, state = os.path.join(scratch_dir, "roads.txt"), os.path.join(scratch_dir, "state")
    with open(text, "w") as f:
        f.writelines(f"{i} {i + 1} {i} 1.5\n" for i in range(8))
        f.write("9 x 3 1.0\n")
    run = lambda *more: jobs.main(["shortest-paths", text, os.path.join(scratch_dir, "out"), "--state", state, *more])
    written, write = [], rounds.RoundTables.write

    def stop_at_five(self, df, number, name="round"):
        if number == 5 and len(written) < 6:
            raise KeyboardInterrupt
        written.append((name, number))
        return write(self, df, number, name)

    monkeypatch.setattr(rounds.RoundTables, "write", stop_at_five)
    with pytest.raises(KeyboardInterrupt):
        run("--target", "0")
    before = len(written)
    written += [("stopped", 0)] * 6
    assert run("--target", "0") == 0
    assert [n for name, n in written[before:] if name == "round"] == [5, 6, 7, 8, 9]
    with pytest.raises(rounds.OtherJobError):
        run("--target", "3")
    assert jobs.main(["reachable-count", text, "--source", "8"]) == 0
    shown = capsys.readouterr()
    assert shown.out.strip().endswith("8")
    assert spark.read.parquet(shown.err.split("unreadable lines: ")[1].strip() + "/v-*").count() == 1


def test_pairs_of_a_day_are_appended_once(spark, small, scratch_dir):
    table = os.path.join(scratch_dir, "pairs")
    first = set_queries.similarity_join_new_batch(spark, small, table).collect()
    assert set_queries.similarity_join_new_batch(spark, small, table).count() == len(first)
    assert rows_differ(set_queries.similar_pair_table(spark, table).collect(), first) is None
