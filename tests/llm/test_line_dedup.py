"""Repeated runs of lines: long ones always go, short ones and first copies stay."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from cohortlens.llm.line_dedup import remove_repeated_runs, repeated_runs


def invented_lines(draw, n, words):
    return [" ".join("".join(draw.choices("abcdefghijklmnop", k=5)) for _ in range(words)) for _ in range(n)]


def clean(spark, rows, **more):
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("removed_lines", F.lit("clash"))
    found = remove_repeated_runs(docs.repartition(3), **more)
    assert found.columns == ["doc_id", "text", "removed_lines"]
    return {r.doc_id: (r.text, r.removed_lines) for r in found.collect()}


def test_later_copies_of_passages_go(spark):
    draw = random.Random(1)
    rows, want = [], {}
    for words, n in ((60, 1), (13, 5), (3, 20), (1, 70)):
        passage = invented_lines(draw, n, words)
        for copy in range(6):
            own = invented_lines(draw, 4, 12)
            i = len(rows)
            rows.append((i, "\n".join(own[:2] + passage + own[2:])))
            want[i] = (rows[-1][1], 0) if copy == 0 else ("\n".join(own), n)
    assert clean(spark, rows) == want


def test_short_repeats_stay(spark):
    draw = random.Random(2)
    shared = invented_lines(draw, 1, 20)
    rows = [(i, "\n".join(invented_lines(draw, 2, 30) + shared + invented_lines(draw, 2, 30))) for i in range(5)]
    assert clean(spark, rows) == {i: (t, 0) for i, t in rows}


def test_repeats_within_a_text_and_odd_rows(spark):
    line = invented_lines(random.Random(3), 1, 55)[0]
    rows = [(1, f"{line}\n\nend\n{line}"), (2, f"  {line}\r"), (3, None), (4, ""), (5, "\n\n"), (6, "word " * 50_000)]
    want = {1: (f"{line}\n\nend", 1), 2: ("", 1), 3: (None, 0), 4: ("", 0), 5: ("\n\n", 0), 6: ("word " * 50_000, 0)}
    assert clean(spark, rows) == want
    assert remove_repeated_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_every_line_keeps_a_copy(spark):
    draw = random.Random(5)
    pool = invented_lines(draw, 30, 10)
    rows = []
    for i in range(60):
        at = draw.randrange(22)
        rows.append((i, "\n".join(pool[at : at + 8] + invented_lines(draw, 1, 9) + pool[:3])))
    found = clean(spark, rows)
    left = {line for text, _ in found.values() for line in text.split("\n")}
    assert left == {line for _, text in rows for line in text.split("\n")}
    assert sum(n for _, n in found.values()) > 200


def test_runs_go_whatever_surrounds_the_first_copies_of_their_lines(spark):
    a, b = invented_lines(random.Random(7), 2, 30)
    for first in (f"{a}\nother", f"other\n{b}", f"{a}\nother\n{b}"):
        rows = [(1, first), (2, f"{a}\n{b}"), (3, f"{a}\n{b}\nend")]
        assert clean(spark, rows)[3] == ("end", 2)


def frequent_lines():
    draw = random.Random(8)
    pool = [line for words in (1, 4, 11, 26, 40) for line in invented_lines(draw, 3, words)] + [""]
    return [(i, "\n".join(draw.choices(pool, k=draw.randrange(1, 14)))) for i in range(400)]


def test_only_runs_with_an_earlier_copy_go(spark):
    rows = frequent_lines()
    first_place = {}
    for i, text in rows:
        lines = text.split("\n")
        for lo in range(len(lines)):
            for hi in range(lo + 1, len(lines) + 1):
                first_place.setdefault(tuple(lines[lo:hi]), (i, lo))
    texts, runs = dict(rows), repeated_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(runs) > 200
    for r in runs:
        run = tuple(texts[r.doc_id].split("\n")[r.first : r.last + 1])
        assert first_place[run] < (r.doc_id, r.first)
        assert len(" ".join(run).split()) >= 25


def test_repeated_rows_missing_ids_and_clashing_names(spark):
    line, end = invented_lines(random.Random(9), 2, 60)
    rows = [(None, line), (1, line), (2, f"{line}\n{end}"), (2, f"{line}\n{end}"), (3, end), (None, end)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    names = ["gone", "_gone", "_id", "runs", "first", "a.b"]
    found = remove_repeated_runs(docs.select("*", *[F.lit(n).alias(n) for n in names]))
    assert found.columns == ["doc_id", "text", *names, "removed_lines"]
    want = [(None, line, 0), (None, end, 0), (1, line, 0), (2, end, 1), (2, end, 1), (3, "", 1)]
    key = lambda r: (r[0] or 0, r[1])
    assert sorted(map(tuple, found.collect()), key=key) == sorted(((i, t, *names, n) for i, t, n in want), key=key)


def test_no_word_of_a_long_repeated_run_stays(spark):
    rows = frequent_lines()
    seen, long_runs = set(), 0
    found = clean(spark, rows)
    for i, text in rows:
        lines, repeated = text.split("\n"), set()
        for lo in range(len(lines)):
            for hi in range(lo + 1, len(lines) + 1):
                run = tuple(lines[lo:hi])
                if len(" ".join(run).split()) >= 50:
                    if run in seen:
                        repeated.update(range(lo, hi))
                    seen.add(run)
        long_runs += bool(repeated)
        may_stay = [line for k, line in enumerate(lines) if line and k not in repeated]
        left = iter(may_stay)
        assert all(line in left for line in found[i][0].split("\n") if line), i
    assert long_runs > 50
