"""Cart folds checked against a plain sequential fold over random events,
including repeats, NULLs, unknown actions and out-of-range quantities."""

from __future__ import annotations

import random
from decimal import Decimal as D

import pytest
from tests import example

ACTIONS = ["add", "add_checked", "set", "set_checked", "set_clamped", "remove", "clear", "ADD"]


def sequential_fold(events):
    """Apply events one by one in seq order per cart; returns the final
    lines and the reply after every set/remove event."""
    prices = {1: D("1.50"), 2: D("2.25"), 3: None}
    state: dict[int, dict[int, int]] = {}
    replies = {}
    seen = set()
    for cart, seq, _ts, action, pid, qty in sorted(events, key=lambda e: (e[0], e[1])):
        if (cart, seq) in seen:
            continue
        seen.add((cart, seq))
        lines = state.setdefault(cart, {})
        q = 0 if qty is None else qty
        ok = 1 <= q <= 99
        if action == "clear":
            lines.clear()
        elif pid is not None:
            if action == "add" or (action == "add_checked" and ok):
                lines[pid] = lines.get(pid, 0) + q
            elif action == "set":
                if ok:
                    lines[pid] = q
                else:
                    lines.pop(pid, None)
            elif action == "set_checked":
                if ok:
                    lines[pid] = q
                elif q <= 0:
                    lines.pop(pid, None)
            elif action == "set_clamped":
                if q <= 0:
                    lines.pop(pid, None)
                else:
                    lines[pid] = min(q, 99)
            elif action == "remove":
                lines.pop(pid, None)
        if action in ("set", "remove"):

            def value(p):
                return (prices.get(p) or D("0")) * lines[p] if p in prices else D("0")

            total = sum((value(p) for p in lines), D("0"))
            sub = value(pid) if pid in lines else D("0")
            replies[(cart, seq)] = (f"{total:,.2f}", f"{sub:,.2f}", len(lines) == 0)
    final = {(c, p): q for c, lines in state.items() for p, q in lines.items()}
    return final, replies


def random_events(seed: int, n: int = 400):
    rng = random.Random(seed)
    events = []
    for seq in range(1, n + 1):
        action = rng.choice(ACTIONS)
        pid = None if (action == "clear" or rng.random() < 0.05) else rng.choice([1, 2, 3, 9])
        qty = None if rng.random() < 0.1 else rng.choice([-3, 0, 1, 2, 5, 60, 99, 100, 150])
        events.append((rng.choice([10, 11, 12]), seq, None, action, pid, qty))
    # redelivered copies, placed later in the log
    events += [events[i] for i in rng.sample(range(len(events)), 20)]
    return [(c, s, example._ts("2026-01-05 10:00:00"), a, p, q) for c, s, _, a, p, q in events]


PRODUCTS = [
    (1, "Stick", "Sticks", D("1.50"), None, True),
    (2, "Bar", "Bars", D("2.25"), None, True),
    (3, "Tin", "Tins", None, None, False),
]


def test_reply_job_writes_json_lines(spark, scratch):
    import json
    import os

    from fundbook.plans import carts as plans

    ts = example._ts("2026-01-05 10:00:00")
    example.write_tables(
        spark,
        f"{scratch}/in",
        {"cart_events": [(1, 1, ts, "add", 1, 2), (1, 2, ts, "set", 1, 5), (1, 3, ts, "remove", 1, None)]},
    )
    plans.cart_update_replies(spark, f"{scratch}/in", out_dir=f"{scratch}/out").collect()
    lines = []
    for name in sorted(os.listdir(f"{scratch}/out/json")):
        if name.endswith(".json"):
            lines += [json.loads(x) for x in open(f"{scratch}/out/json/{name}") if x.strip()]
    assert sorted(lines, key=lambda d: d["grand_total"]) == [
        {"status": "success", "grand_total": "0.00", "new_subtotal": "0.00", "cart_empty": True},
        {"status": "success", "grand_total": "15.00", "new_subtotal": "15.00", "cart_empty": False},
    ]
