"""Each stage of the corpus pipeline on rows with nulls, repeats and copies,
and on no rows.  Texts and addresses are made up for the test."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

STAGES = dict(corpus_pipeline.STAGES)
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, n: int = 120) -> str:
    some = random.Random(seed)
    return " ".join(some.choice(["the", "and", "of", "to", "in", "a"]) if i % 3 == 0 else f"w{some.randrange(5000)}" for i in range(n))


def docs(spark):
    texts = [
        (1, prose(1), "a"), (2, prose(2), "b"), (3, prose(1), None), (4, prose(4) + " mail ana@example.org now", "a"),
        (4, prose(4) + " mail ana@example.org now", "a"), (5, None, "b"), (6, "", "a"), (7, "too short", None), (None, prose(8), "a"),
    ]
    return spark.createDataFrame([(i, t, None, s, len(t) if t else None) for i, t, s in texts], SCHEMA)


def ids(df):
    return sorted((r.doc_id for r in df.collect()), key=lambda i: (i is None, i))


def test_rules_drop_short_and_missing_texts(spark):
    out = STAGES["quality rules"](spark, docs(spark), "")
    assert not {5, 6, 7} & set(ids(out)) and out.columns == list(corpus_pipeline.COLUMNS)


def test_one_document_of_each_group_stays(spark):
    assert ids(STAGES["near-duplicates"](spark, docs(spark), "")) == [1, 2, 4, 5, 6, 7, None]


def test_redaction_keeps_every_row(spark):
    out = STAGES["personal data"](spark, docs(spark), "").collect()
    assert len(out) == 9
    assert [r.text[-len(" mail [EMAIL] now"):] for r in out if r.doc_id == 4] == [" mail [EMAIL] now"] * 2
    assert [r.text for r in out if r.doc_id == 1] == [prose(1)]


def test_mix_and_packing_lose_no_text(spark):
    mixed = STAGES["source mix"](spark, docs(spark), "")
    assert not {5, 6} & set(ids(mixed)) and mixed.count()
    packed = STAGES["packing"](spark, docs(spark), "").collect()
    assert {r.doc_id for r in packed} == {1, 2, 3, 4, 5, 6, 7, None} and len(packed) == 9


@pytest.mark.parametrize("name", STAGES)
def test_no_rows(spark, name):
    assert STAGES[name](spark, spark.createDataFrame([], SCHEMA), "").count() == 0
