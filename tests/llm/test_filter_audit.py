"""Filter chains in every order, against running each chain row by row."""

from __future__ import annotations

import itertools
import random

from fundbook.llm import filter_audit

ROWS = "part string, A boolean, B boolean, C boolean, good boolean, toxic boolean, mask int"


def plain_steps(rows, letters):
    table = {}
    for part in {r[0] or "" for r in rows}:
        own = [(set(l for l, f in zip(letters, r[1:4]) if f), bool(r[4]), bool(r[5])) for r in rows if (r[0] or "") == part]
        total = dict.fromkeys(letters, 0)
        for order in itertools.permutations(letters):
            left = own
            for step, name in enumerate(order, 1):
                here = [d for d in left if name in d[0]]
                left = [d for d in left if name not in d[0]]
                total[name] += len(here)
                table[part, "".join(order), step] = [
                    len(left), len(here), sum(name in d[0] for d in own) - len(here), sum(d[0] == {name} for d in own),
                    sum(d[1] for d in here), sum(d[2] for d in here),
                ]
        for (p, order, step), values in table.items():
            if p == part:
                values.append(total[order[step - 1]])
    return table


def test_steps_match_row_by_row_chains(spark):
    rng = random.Random(4)
    flag = lambda: rng.choice([True, False, False, None])
    rows = [(rng.choice(["x", "y", "", None]), *[flag() for _ in range(5)], 1) for _ in range(400)]
    got = filter_audit.audit(spark.createDataFrame(rows, ROWS), "part", list("ABC"), "good", "toxic").collect()
    assert {tuple(r[:3]): list(r[3:]) for r in got} == plain_steps(rows, "ABC") and len(got) == 3 * 6 * 3
    assert filter_audit.audit(spark.createDataFrame([], ROWS), "part", list("ABC"), "good", "toxic").count() == 0


def test_swaps_visit_every_order():
    for n in range(1, 6):
        order, seen = list(range(n)), {tuple(range(n))}
        for s in filter_audit.neighbour_swaps(n):
            order[s], order[s + 1] = order[s + 1], order[s]
            seen.add(tuple(order))
        assert len(seen) == len(filter_audit.neighbour_swaps(n)) + 1 == len(list(itertools.permutations(range(n))))


def test_text_failures(spark):
    long = " ".join(f"w{i}" for i in range(200))
    rows = [
        (5, "s", long), (3, "s", long), (3, "t", long), (None, "s", long), (7, None, None), (8, "s", ""), (9, "s", "a a a A\n#"),
        (10, "s", "W" * 5 + long), (11, "s", "no " * 300),
    ]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, source string, text string, same string")
    fails = {(r.doc_id, r.source): "".join(c for c in "ABCDE" if r[c]) for r in filter_audit.text_failures(docs).collect()}
    assert fails == {
        (5, "s"): "E", (3, "s"): "", (3, "t"): "", (None, "s"): "E", (7, None): "A", (8, "s"): "AE", (9, "s"): "ACD",
        (10, "s"): "", (11, "s"): "B",
    }
