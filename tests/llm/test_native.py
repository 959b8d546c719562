"""Quality rules, chats, URLs, personal data and secrets, against plain
Python over texts made up for the tests."""

from __future__ import annotations

import collections
import re

from pyspark.sql import functions as F

from fundbook.llm import chats, pii, quality, secret_scan, urls
from fundbook.llm.expressions import spans_text, word_count
from fundbook.sources.storage import run_dir

WORDS = "the cat and the dog sat on the old mat in the sun while it was warm".split()


def test_quality_counts_match_plain_python(spark):
    texts = [None, "", " \n\t ", "one", "a b a b a b", "x\nx\n\ny x\nx", "#1 & <b>\x0b$5", " ".join(WORDS * 9), "the end " * 3000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    rows = {r.doc_id: r for r in quality.judge(docs).select("doc_id", "quality.*", word_count(F.col("text")).alias("wc")).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = list(zip(words, words[1:], words[2:]))
        seen = collections.Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if seen[w] > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        r = rows[i]
        assert (r.n_words, r.wc, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered)
        )
    assert not rows[0].kept and not rows[8].kept


def test_good_text_is_kept(spark):
    text = " ".join(w + str(i) if i % 3 else w for i, w in enumerate(WORDS * 5))
    assert quality.judge(spark.createDataFrame([(text,)], "text string")).first().quality.kept


def test_chats_read_back_whatever_they_hold(spark):
    # Texts made up to look like the template's own marks.
    tricky = ["\\### Assistant: </turn> ok", "\\", "####", "\\s\\h\\l", "<</turn></turn>\n", "", None]
    rows = [(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(tricky)] + [(2, 0, "odd: #<role>%3A", "x"), (2, None, None, "y")]
    made = chats.format_chats(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string"))
    read = {r.conv_id: r for r in made.withColumn("turns", chats.read_turns(F.col("formatted"))).collect()}
    assert [t.text for t in read[1].turns] == [t or "" for t in tricky]
    assert [tuple(t) for t in read[2].turns] == [("odd: #<role>%3A", "x"), ("", "y")]
    assert read[1].valid and read[2].first_bad_turn == 0
    assert [s.text for s in read[1].segments if s.loss] == ["\\", "\\ss\\sh\\sl", ""]


def test_url_parts_rules_and_classifier(spark):
    model = urls.train_url_model(urls.labelled_urls(spark))
    pages = [None, "no-scheme", "http://A.Example.ORG/es/x?q=1", "http://x.com", "https://casino-bets.example.net/en/3", "https://museum.example.net/en/3", "http://notcom/de/1"]
    rows = urls.filter_urls(spark.createDataFrame([(p,) for p in pages], "url string"), urls.PAGE_RULES, model).collect()
    assert [(r.host, r.path, r.rule) for r in rows] == [
        ("", "", None), ("", "", None), ("a.example.org", "/es/x", "example.org/es/"), ("x.com", "", None),
        ("casino-bets.example.net", "/en/3", None), ("museum.example.net", "/en/3", None), ("notcom", "/de/1", None),
    ]
    assert [r.verdict for r in rows][:3] + [r.verdict for r in rows][4:6] == ["allow", "allow", "block", "block", "allow"]


def test_personal_data_spans_and_redaction(spark):
    # Addresses and numbers made up for the test.
    texts = ["to a@b.c_d@e.fg, 1.2.3.4.5 or 999.1.1.1 or 10.0.0.01", "call (555) 010-4477 or +1 (555) 010-4477", "order 555-010-4477", None, "", "9" * 60000 + " " + "a" * 60000 + "@b" + ".c" * 40000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = pii.find_pii(docs, pii.train_pii_model(pii.labelled_candidates(spark)))
    rows = found.select(spans_text(F.col("base_pii")).alias("base"), spans_text(F.col("pii")).alias("every"), pii.redact(F.col("text"), F.col("pii")).alias("clean")).collect()
    assert [r.base for r in rows] == ["email:3:8,email:8:15,ip:17:24,ip:43:52", "phone:23:40", "", "", "", "email:60001:200003"]
    assert rows[1].every == "phone:5:19,phone:23:40" and rows[1].clean == "call [PHONE] or [PHONE]"
    assert rows[2].clean == texts[2] and rows[3].clean is None


def test_personal_data_candidates_by_check_digit_and_context(spark):
    # Numbers and addresses made up for the test.
    texts = {
        "the 6011000990139425 of": "the 6011000990139425 of",
        "the 12 5555555555554444 of": "the 12 [CARD] of",
        "my card 6011000990139425 expires": "my card [CARD] expires",
        "call 5550192836 today": "call [PHONE] today",
        "and 5550192836 the": "and 5550192836 the",
        "we look at every dot under it": "we look at every dot under it",
        "mail sam at example dot org": "mail [EMAIL]",
    }
    model = pii.train_pii_model(pii.labelled_candidates(spark))
    found = pii.find_pii(spark.createDataFrame([(t,) for t in texts], "text string"), model)
    assert {r.text: r.clean for r in found.select("text", pii.redact(F.col("text"), F.col("pii")).alias("clean")).collect()} == texts


def test_threshold_keeps_the_precision():
    scored = [(0.9, 1.0), (0.8, 1.0), (0.7, 0.0), (0.6, 1.0), (0.5, 0.0)]
    assert [pii.threshold(scored, p) for p in (0.6, 0.75, 0.9)] == [0.5, 0.6, 0.8]
    assert pii.threshold([(0.9, 0.0)], 0.9) == float("inf")


def test_ledger_scans_each_blob_once(spark):
    # A token made up for the test.
    secret = 'token = "0123456789abcdef01234567"'
    ledger = run_dir(spark, "test_ledger")
    table = lambda *rows: spark.createDataFrame(rows, "path string, text string").withColumn("secrets", F.lit("replaced"))
    first = secret_scan.find_secrets(table(("a", secret), ("b", secret), ("c", None)), ledger).collect()
    assert {r.path: len(r.secrets) for r in first} == {"a": 2, "b": 2, "c": 0}
    n = spark.read.parquet(ledger).count()
    assert n == 2 * len(secret_scan.SECRET_RULES)
    again = secret_scan.find_secrets(table(("d", secret), ("e", "new")), ledger).collect()
    assert {r.path: len(r.secrets) for r in again} == {"d": 2, "e": 0}
    assert spark.read.parquet(ledger).count() == n + len(secret_scan.SECRET_RULES)
