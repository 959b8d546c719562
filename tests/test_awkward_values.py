"""Values that break naive handling: carriage returns in exports, hours that
the session's zone skips, exotic white space, and names in mixed case."""

from __future__ import annotations

from pyspark.sql import functions as F

from fundbook.functions.dates import local_text
from fundbook.operators.quality import EMAIL_PATTERN
from fundbook.operators.relational import number_rows
from fundbook.sources.exports import read_ordered_csv, write_ordered_csv
from fundbook.sources.storage import run_dir


def test_carriage_returns_survive_an_export(spark):
    rows = spark.range(1, 401).select(
        F.col("id").alias("position"), F.concat(F.lit("1 Elm St\r\nFlat "), F.col("id").cast("string")).alias("address")
    )
    path = run_dir(spark, "crlf")
    write_ordered_csv(rows, "position", ["address"], ["address"], path)
    read = read_ordered_csv(spark, path, ["address"]).orderBy("position").collect()
    assert [r.address for r in read] == [f"1 Elm St\r\nFlat {i}" for i in range(1, 401)]


def test_local_time_in_a_session_zone_that_skips_the_hour(spark):
    spark.conf.set("spark.sql.session.timeZone", "Europe/London")
    try:
        at = F.lit("2026-03-29 08:30:00").cast("timestamp_ntz")
        assert spark.range(1).select(local_text(at)).first()[0] == "Mar 29, 2026 1:30 AM"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_email_ending_in_a_next_line_sign_is_bad(spark):
    emails = spark.range(1).select(F.lit("a@b.org\u0085").alias("bad"), F.lit("a@b.org").alias("good"))
    pattern = "(?U)" + EMAIL_PATTERN
    assert tuple(emails.select(F.col("bad").rlike(pattern), F.col("good").rlike(pattern)).first()) == (False, True)


def test_positions_with_more_partitions_than_task_slots(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        numbered = number_rows(spark.range(1000), [F.col("id").desc()]).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert all(r.position == 1000 - r.id for r in numbered)
