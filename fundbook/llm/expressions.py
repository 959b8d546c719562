"""Column expressions shared by the text jobs; all run inside the JVM.

* :func:`let`         evaluate a value once and use it several times
* :func:`word_count` / :func:`words`   words between ASCII white space
* :func:`lower_ascii` lower-case A-Z and nothing else
* :func:`run_along`   a running sum or maximum along an array
* :func:`find_spans`  where a pattern matches, in code points
* :func:`spans_text`  spans as one comma-joined string
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Code points of surrounding text kept with a span.
CONTEXT = 24
#: Elements of an array that a running value passes at a time.
BLOCK = 64
SPAN_TYPE = "array<struct<kind:string,start:int,end:int,text:string,before:string,after:string>>"


def no_spans() -> Column:
    return F.array().cast(SPAN_TYPE)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    The optimizer copies an expression to every place that uses it, also
    into lambdas that run once per array element.  A lambda's own argument
    is never copied, so the value goes through a one-element array.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    """The words of a text: runs of anything but ASCII white space.

    Literal replacements and a one-character split cost a third of a
    regular expression here."""
    plain = F.coalesce(text, F.lit(""))
    for space in SPACES[1:]:
        plain = F.replace(plain, F.lit(space), F.lit(" "))
    return F.array_remove(F.split(plain, " "), "")


def word_count(text: Column) -> Column:
    return F.size(words(text)).cast("long")


def lower_ascii(text: Column) -> Column:
    return F.translate(text, UPPER, LOWER)


def in_blocks(values: Column) -> Column:
    """An array cut into arrays of ``BLOCK`` elements, empty for an empty one."""
    firsts = F.sequence(F.lit(0), F.greatest(F.size(values) - 1, F.lit(0)), F.lit(BLOCK))
    return F.transform(firsts, lambda first: F.slice(values, first + 1, BLOCK))


def run_along(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """``combine`` over 0 and all whole numbers before each element; a last
    entry covers all of them.

    Appending to an array copies it, so long arrays go block by block: first
    each block's total, then the entries inside each block.
    """

    def entries(part: Column, start: Column) -> Column:
        step = lambda acc, x: F.struct(
            combine(acc["at"], x).alias("at"), F.concat(acc["seen"], F.array(acc["at"])).alias("seen")
        )
        return F.aggregate(part, F.struct(start.alias("at"), F.array().cast("array<int>").alias("seen")), step)["seen"]

    def joined(blocks: Column) -> Column:
        totals = F.transform(blocks, lambda b: F.aggregate(b, F.lit(0), lambda x, y: combine(x, y)))
        return F.flatten(F.zip_with(blocks, entries(totals, F.lit(0)), entries))

    return let(F.concat(values, F.array(F.lit(0))), lambda v: let(in_blocks(v), joined))


def find_spans(text: Column, pattern: str, kind: str) -> Column:
    """Leftmost non-overlapping matches of ``pattern`` with their positions
    in code points (end exclusive), and a little of the text around them.

    Matches and the gaps between them alternate, so the positions are sums
    of their lengths.  A text without a match costs one search.
    """

    def located(gaps: Column) -> Column:
        def spans(hits: Column) -> Column:
            def span(before: Column) -> Callable[[Column, Column], Column]:
                def made(hit: Column, i: Column) -> Column:
                    gap = F.get(gaps, i)
                    start = F.get(before, i) + F.length(gap)
                    return F.struct(
                        F.lit(kind).alias("kind"),
                        start.alias("start"),
                        (start + F.length(hit)).alias("end"),
                        hit.alias("text"),
                        F.substring(gap, -CONTEXT, CONTEXT).alias("before"),
                        F.substring(F.get(gaps, i + 1), 1, CONTEXT).alias("after"),
                    )

                return made

            sizes = F.transform(hits, lambda hit, i: F.length(hit) + F.length(F.get(gaps, i)))
            return let(run_along(sizes, lambda a, b: a + b), lambda before: F.transform(hits, span(before)))

        return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), spans)

    return F.when(text.rlike(pattern), let(F.split(text, pattern, -1), located)).otherwise(no_spans())


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas in the given order."""
    return F.array_join(
        F.transform(
            spans,
            lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")),
        ),
        ",",
    )
