"""Text expressions: trimming, escaping, encoding and hashing.

All of these are built-in Spark expressions, so they run inside
whole-stage code generation with no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters the shop strips from both ends of form input: space, tab,
# line feed, carriage return, NUL and vertical tab.
ENTRY_TRIM_CHARS = " \t\n\r\x00\x0b"
# Characters stripped before form validation: spaces, tabs and line breaks.
FORM_TRIM_CHARS = " \t\n\r"
# Escaped characters, the ampersand first.
HTML_ENTITIES = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#039;"))


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_chars(col: str | Column, chars: str = FORM_TRIM_CHARS) -> Column:
    """Remove any of ``chars`` from both ends; inner text is untouched.

    Spark's plain ``trim`` removes only spaces, hence the explicit set.
    """
    return F.btrim(_c(col), F.lit(chars))


def is_blank(col: str | Column, chars: str = FORM_TRIM_CHARS) -> Column:
    """NULL, or empty once ``chars`` are stripped from both ends."""
    return F.coalesce(strip_chars(col, chars) == F.lit(""), F.lit(True))


def text_or_empty(col: str | Column) -> Column:
    return F.coalesce(_c(col).cast("string"), F.lit(""))


def html_escape(col: str | Column) -> Column:
    """HTML-escape text the way it is escaped before an order is stored.

    The ampersand goes first so that the entities added afterwards are not
    escaped twice; text that was already escaped is escaped again.
    NULL stays NULL.
    """
    out = _c(col)
    for raw, entity in HTML_ENTITIES:
        out = F.replace(out, F.lit(raw), F.lit(entity))
    return out


def html_unescape(col: str | Column) -> Column:
    """Undo :func:`html_escape` once."""
    out = _c(col)
    for raw, entity in reversed(HTML_ENTITIES):
        out = F.replace(out, F.lit(entity), F.lit(raw))
    return out


def url_component(col: str | Column) -> Column:
    """Percent-encode text for a URL query value.

    Keeps ``A-Z a-z 0-9 - _ . ~`` and writes every other UTF-8 byte as
    ``%XX``.  Spark's ``url_encode`` is form encoding (space as ``+``,
    ``*`` kept, ``~`` encoded); the three replacements turn it into the
    strict form.  A literal ``+`` is already ``%2B`` there, so every
    remaining ``+`` came from a space.
    """
    out = F.url_encode(_c(col))
    out = F.replace(out, F.lit("+"), F.lit("%20"))
    out = F.replace(out, F.lit("*"), F.lit("%2A"))
    return F.replace(out, F.lit("%7E"), F.lit("~"))


def md5_hex(col: str | Column) -> Column:
    """Lowercase hexadecimal MD5 of the text's UTF-8 bytes."""
    return F.md5(_c(col).cast("binary"))


def sql_literal(col: str | Column) -> Column:
    """A value as a single-quoted SQL literal, or bare ``NULL``.

    Backslash and single quote are escaped with a backslash.
    """
    text = _c(col).cast("string")
    escaped = F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("'"), F.lit("\\'"))
    return F.when(text.isNull(), F.lit("NULL")).otherwise(F.concat(F.lit("'"), escaped, F.lit("'")))


def insert_statement(table: str | Column, columns: list[str], values: list[Column]) -> Column:
    """``INSERT INTO <table> (c1, ...) VALUES (v1, ...);`` for one row.

    ``values`` are already-rendered column expressions, one per column;
    each is quoted by :func:`sql_literal`.
    """
    table_col = F.lit(table) if isinstance(table, str) else table
    rendered = F.array_join(F.array(*[sql_literal(v) for v in values]), ", ")
    return F.concat(
        F.lit("INSERT INTO "),
        table_col,
        F.lit(f" ({', '.join(columns)}) VALUES ("),
        rendered,
        F.lit(");"),
    )
