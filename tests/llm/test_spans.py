"""Spans and redaction against plain Python, also in texts with very many
matches."""

from __future__ import annotations

import random
import re
import time

from pyspark.sql import functions as F

from fundbook.llm import pii
from fundbook.llm.expressions import find_spans, run_along

SPANS = "array<struct<kind:string,start:int,end:int>>"


def test_running_values(spark):
    rng = random.Random(1)
    lists = [[rng.randint(0, 99) for _ in range(n)] for n in (0, 1, 63, 64, 65, 200)]
    rows = spark.createDataFrame([(v,) for v in lists], "v array<int>")
    for row in rows.select("v", run_along(F.col("v"), lambda a, b: a + b).alias("sums"), run_along(F.col("v"), F.greatest).alias("most")).collect():
        assert row.sums == [sum(row.v[:i]) for i in range(len(row.v) + 1)]
        assert row.most == [max([0, *row.v[:i]]) for i in range(len(row.v) + 1)]


def test_spans_match_plain_python(spark):
    rng = random.Random(2)
    texts = ["".join(rng.choices("aé1 𝄞", k=n)) for n in (0, 5, 300, 3000)]
    found = spark.createDataFrame([(t,) for t in texts], "text string").select("text", find_spans(F.col("text"), "[0-9a]+", "x").alias("s"))
    for row in found.collect():
        assert [(s.start, s.end, s.text) for s in row.s] == [(*m.span(), m[0]) for m in re.finditer("[0-9a]+", row.text)]


def test_overlaps_and_redaction_match_plain_python(spark):
    rng = random.Random(3)

    def some(n, size):
        return sorted(("k", a, a + rng.randint(1, size)) for a in (rng.randint(0, 1990) for _ in range(n)))

    text = "".join(rng.choices("abcé", k=2000))
    cases = [(text, some(n, 9), some(m, 30)) for n, m in ((0, 3), (5, 0), (40, 200), (150, 150))]
    rows = spark.createDataFrame(cases, f"text string, base {SPANS}, loose {SPANS}")
    free = pii._apart_from(F.col("loose"), F.col("base"))
    got = rows.select("base", "loose", free.alias("free"), pii._without_overlaps(F.col("loose")).alias("kept"), pii.redact(F.col("text"), F.col("loose")).alias("out"))
    for r in got.collect():
        assert sorted(r.free) == sorted(c for c in r.loose if not any(b.start < c.end and c.start < b.end for b in r.base))
        kept, out, at = [], "", 0
        for s in sorted(r.loose, key=lambda s: (s.start, -s.end)):
            if not kept or s.start >= kept[-1].end:
                kept.append(s)
            out += text[at : max(at, s.start)] + ("[K]" if s.end > at else "")
            at = max(at, s.end)
        assert r.kept == kept and r.out == out + text[at:]


def test_many_matches_take_linear_time(spark):
    model = pii.train_pii_model(pii.labelled_candidates(spark))

    def seconds(n: int) -> float:
        # Addresses made up for the test.
        docs = spark.createDataFrame([("mail a@b.example or call +1 555 010 4477, " * n,)], "text string")
        start = time.perf_counter()
        row = pii.find_pii(docs, model).select(F.size("pii").alias("n"), F.length(pii.redact(F.col("text"), F.col("pii"))).alias("m")).first()
        assert row.n == 2 * n and row.m == len("mail [EMAIL] or call [PHONE], ") * n
        return time.perf_counter() - start

    seconds(100)
    assert seconds(16_000) < 5 * seconds(8_000)
