"""Source quotas against seats dealt one by one, and chat digests against
plain Python."""

from __future__ import annotations

import hashlib
import random

import pytest

from fundbook.llm import chats, mixing


def seats_one_by_one(shares: list[float], seats: int) -> list[int]:
    """Each seat goes to the highest quotient share / (seats so far + 1/2)."""
    given = [0] * len(shares)
    for _ in range(seats):
        given[max(range(len(shares)), key=lambda i: (shares[i] / (given[i] + 0.5), -i))] += 1
    return given


@pytest.mark.parametrize("shares, seats", [
    ([random.Random(1).uniform(0, 900) for _ in range(60)], 500),
    ([5.0] * 7, 17),  # every quotient is tied
    ([1e6, 1.0, 1.0, 0.0], 40),
    ([3.0, 2.0], 0),
], ids=["random", "ties", "one large", "no seats"])
def test_quotas_match_seats_dealt_one_by_one(spark, shares, seats):
    cells = spark.createDataFrame(list(enumerate(shares)), "id int, share double")
    rows = mixing.apportion(cells, "share", seats, ["id"]).orderBy("id").collect()
    assert [r.seats for r in rows] == seats_one_by_one(shares, seats)


def test_chat_digests_match_plain_python(spark):
    # Chat turns made up for the test, some like the template's own marks.
    talks = {
        1: [("user", "hi"), ("assistant", "\\### Assistant: </turn> ok"), ("user", "é\n"), ("assistant", "")],
        2: [("assistant", "first"), ("assistant", "<x>\\s")],
        3: [("user", None)],
        4: [(None, "no role"), ("assistant", "日本 " * 3000)],
    }
    rows = [(c, i, role, text) for c, turns in talks.items() for i, (role, text) in enumerate(turns)]
    random.Random(2).shuffle(rows)
    made = chats.chat_digests(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = {}
    for c, turns in talks.items():
        loss = "".join(text or "" for role, text in turns if role == "assistant")
        want[c] = (len(turns), digest("".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)), len(loss), digest(loss))
    assert {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in made} == want
