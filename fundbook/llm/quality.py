"""Quality rules: keep or reject documents by simple measures of the text.

A threshold table names a measure and the range in which it must lie.
:func:`judge` compiles the table into one projection, so a document's
verdict takes one pass, no shuffle and no user function.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundbook.llm.expressions import WORD, let, words

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the be to of and that have with is was for on it as are this from by at or in a "
    "der die das und ist von zu den mit sich des auf für nicht ein eine dem im als auch "
    "le la les et des est dans que qui pour une un du au en pas sur par ce il avec de "
    "el los las y por con para no se su al lo como más del"
).split()


@dataclass(frozen=True)
class Threshold:
    """A document passes if ``least <= measure <= most``; None: no bound."""

    measure: str
    least: float | None = None
    most: float | None = None


#: Mean word length and the shares are computed over the whole text.
DEFAULT_RULES = (
    Threshold("n_words", least=50),
    Threshold("repeat_share", most=0.5),
    Threshold("mean_word_chars", least=2.0, most=12.0),
    Threshold("symbol_share", most=0.05),
    Threshold("stop_word_share", least=0.06),
    Threshold("dup_line_share", most=0.4),
)


#: Bits of a packed window key that hold its position; more words than this
#: allows (67 million) don't fit one row's array.
POSITION_BITS = 26


def repeated_windows(words_: Column, size: int = 3) -> Column:
    """Number of words that lie in a window of ``size`` words which occurs
    at least twice in the text, its first occurrence included.

    Windows are compared by 64-bit hash.  Part of the hash and the position
    are packed into one integer each; sorted, they put possible repeats side
    by side.  Only those are sorted again by their whole hash, and the
    positions of true repeats give the covered words.
    """

    def covered(places: Column) -> Column:
        steps = F.transform(places, lambda p, i: F.least(F.coalesce(F.get(places, i + 1) - p, F.lit(size)), F.lit(size)))
        return F.aggregate(steps, F.lit(0), lambda total, s: total + s)

    def with_equal_neighbour(ordered: Column, key) -> Column:
        same = lambda x, i: F.coalesce(key(F.get(ordered, i)) == key(x), F.lit(False))
        return F.filter(ordered, lambda x, i: same(x, i + 1) | same(x, i - 1))

    def repeats(hashes: Column) -> Column:
        packed = F.sort_array(
            F.transform(hashes, lambda h, i: F.shiftleft(h, POSITION_BITS).bitwiseOR(i.cast("long")))
        )
        place = lambda x: x.bitwiseAND(F.lit(2**POSITION_BITS - 1)).cast("int")
        possible = let(packed, lambda o: with_equal_neighbour(o, lambda x: F.shiftright(x, POSITION_BITS)))
        whole = F.sort_array(
            F.transform(possible, lambda x: F.struct(F.get(hashes, place(x)).alias("h"), place(x).alias("p")))
        )
        true = let(whole, lambda o: with_equal_neighbour(o, lambda x: x["h"]))
        return let(F.sort_array(F.transform(true, lambda x: x["p"])), covered)

    def count(w: Column) -> Column:
        hashes = F.transform(
            F.sequence(F.lit(0), F.size(w) - size),
            lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(size)]),
        )
        return F.when(F.size(w) < size, F.lit(0)).otherwise(let(hashes, repeats))

    return let(words_, count)


def measures(text: Column) -> Column:
    """The counts behind the rules as one struct, over the whole text (null:
    empty)."""
    body = F.coalesce(text, F.lit(""))
    stops = sorted({form for w in STOP_WORDS for form in (w, w.capitalize())})
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(WORD))
    word_counts = let(
        words(body),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.size(F.filter(w, lambda x: x.isin(stops))).cast("long").alias("n_stop_words"),
            repeated_windows(w).cast("long").alias("n_repeat_words"),
        ),
    )
    line_counts = let(
        lines,
        lambda x: F.struct(
            F.size(x).cast("long").alias("n_lines"),
            (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        ),
    )
    return let(
        F.struct(word_counts.alias("w"), line_counts.alias("l")),
        lambda c: F.struct(
            c["w"]["n_words"].alias("n_words"),
            (F.length(body) - F.regexp_count(body, F.lit(r"[\x20\x09-\x0D]"))).cast("long").alias("word_chars"),
            F.regexp_count(body, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
            c["l"]["n_dup_lines"].alias("n_dup_lines"),
            c["w"]["n_repeat_words"].alias("n_repeat_words"),
            c["w"]["n_stop_words"].alias("n_stop_words"),
            c["l"]["n_lines"].alias("n_lines"),
        ),
    )


def _share(part: Column, whole: Column) -> Column:
    return F.when(whole > 0, part / whole).otherwise(0.0)


#: What a threshold can name, from the counts of :func:`measures`.
MEASURES = {
    "n_words": lambda c: c["n_words"],
    "mean_word_chars": lambda c: _share(c["word_chars"], c["n_words"]),
    "symbol_share": lambda c: _share(c["n_symbols"], c["word_chars"]),
    "stop_word_share": lambda c: _share(c["n_stop_words"], c["n_words"]),
    "dup_line_share": lambda c: _share(c["n_dup_lines"], c["n_lines"]),
    "repeat_share": lambda c: _share(c["n_repeat_words"], c["n_words"]),
}


def passes(counts: Column, rules: Sequence[Threshold]) -> Column:
    """Whether the counts meet every rule of the table."""
    verdict = F.lit(True)
    for rule in rules:
        value = MEASURES[rule.measure](counts)
        if rule.least is not None:
            verdict = verdict & (value >= rule.least)
        if rule.most is not None:
            verdict = verdict & (value <= rule.most)
    return verdict


def judge(docs: DataFrame, rules: Sequence[Threshold] = DEFAULT_RULES) -> DataFrame:
    """Add ``quality``, a struct of the counts and ``kept``, to each row.

    A null or empty text has no words, so the length rule rejects it.
    Repeated rows are judged alike; other columns pass through, except that
    a column named ``quality`` is replaced.
    """
    judged = let(measures(F.col("text")), lambda c: c.withField("kept", passes(c, rules)))
    return docs.withColumn("quality", judged)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and verdict for every document.

    ``base_failed``: under 50 words, or more than half of the words in
    repeated three-word windows.  ``kept``: the whole threshold table.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    counted = judge(docs).select("doc_id", "quality.*")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return counted.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (F.col("kept") & ~failed).alias("kept"),
        "n_stop_words", "n_lines",
    )
