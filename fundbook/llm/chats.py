"""Chat formatting: conversations as marked-up training text with a loss mask.

A :class:`ChatTemplate` declares the roles with their labels, which of them
are trained on, and which role may follow which.  From it
:func:`format_chats` builds, with DataFrame functions only,

* ``segments``: the text in pieces, each flagged for the loss,
* ``formatted``: the pieces joined,
* ``valid`` and ``first_bad_turn``: the verdict of the turn-order machine.

Marks that occur inside a text are escaped, so a text can't open or close a
turn, and :func:`read_turns` gets every role and text back unchanged.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundbook.llm.expressions import let


#: The marks around a turn: head, label, colon, text, end.
HEAD, COLON, END = "### ", ": ", "</turn>\n"


@dataclass(frozen=True)
class ChatTemplate:
    """``labels`` names each known role in the text.  ``follows`` maps a
    state ("start" or the last role) to the roles that may come next."""

    labels: Mapping[str, str] = field(
        default_factory=lambda: {"system": "System", "user": "User", "assistant": "Assistant"}
    )
    trained: tuple[str, ...] = ("assistant",)
    follows: Mapping[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            "start": ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user",),
        }
    )


#: Escapes: a mark's first character, where the mark follows, and a backslash
#: that would read as an escape.
_ESCAPES = ((r"\\(?=[shl])", r"\\s"), (r"#(?=##)", r"\\h"), (r"<(?=/turn>)", r"\\l"))


def escape(text: Column) -> Column:
    for pattern, code in _ESCAPES:
        text = F.regexp_replace(text, pattern, code)
    return text


def unescape(text: Column) -> Column:
    for code, char in (("\\h", "#"), ("\\l", "<"), ("\\s", "\\")):
        text = F.replace(text, F.lit(code), F.lit(char))
    return text


#: For roles outside the template; percent first, so that it is undone last.
_LABEL_ESCAPES = (("%", "%25"), (":", "%3A"), ("<", "%3C"), ("#", "%23"))


def _lookup(table: Mapping[str, str], key: Column) -> Column:
    return F.coalesce(*[F.when(key == k, F.lit(v)) for k, v in table.items()])


def _label(template: ChatTemplate, role: Column) -> Column:
    """A known role's label; any other role after a question mark, with the
    characters that end a label escaped."""
    other = role
    for char, code in _LABEL_ESCAPES:
        other = F.replace(other, F.lit(char), F.lit(code))
    return F.coalesce(_lookup(template.labels, role), F.concat(F.lit("?"), other))


def _role(template: ChatTemplate, label: Column) -> Column:
    other = F.substring(label, 2, 2**31 - 1)
    for char, code in reversed(_LABEL_ESCAPES):
        other = F.replace(other, F.lit(code), F.lit(char))
    return F.coalesce(_lookup({v: k for k, v in template.labels.items()}, label), other)


def _first_bad_turn(turns: Column, template: ChatTemplate) -> Column:
    """Position (from 0) of the first turn whose role may not follow, or null."""
    allowed = [f"{state}>{role}" for state, roles in template.follows.items() for role in roles]

    def step(acc: Column, turn: Column) -> Column:
        ok = F.concat(acc["state"], F.lit(">"), turn["role"]).isin(allowed)
        return F.struct(
            turn["role"].alias("state"),
            (acc["at"] + 1).alias("at"),
            F.coalesce(acc["bad"], F.when(~ok, acc["at"])).alias("bad"),
        )

    start = F.struct(F.lit("start").alias("state"), F.lit(0).alias("at"), F.lit(None).cast("int").alias("bad"))
    return F.aggregate(turns, start, step)["bad"]


def format_chats(rows: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """One row per conversation from rows of (conv_id, turn, role, text).

    Turns are taken in order of ``turn`` (null last); equal turns follow by
    role, then text, and repeated rows stay.  A null role or text counts as
    empty.  Rows without a conv_id form one conversation with a null id.
    Conversations that break the turn order are formatted too, with
    ``valid`` false.  Other columns are ignored.

    A conversation is one value of the result, so its turns meet in one
    task; nothing larger than a conversation does.
    """
    template = template or ChatTemplate()
    turn = F.struct(
        F.col("turn").isNull().alias("unplaced"),
        F.col("turn").alias("turn"),
        F.coalesce(F.col("role"), F.lit("")).alias("role"),
        F.coalesce(F.col("text"), F.lit("")).alias("text"),
    )
    turns = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def pieces(t: Column) -> Column:
        piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        return F.array(
            piece(F.concat(F.lit(HEAD), _label(template, t["role"]), F.lit(COLON)), F.lit(False)),
            piece(escape(t["text"]), t["role"].isin(*template.trained)),
            piece(F.lit(END), F.lit(False)),
        )

    bad = _first_bad_turn(F.col("turns"), template)
    return turns.select(
        "conv_id",
        F.flatten(F.transform("turns", pieces)).alias("segments"),
        bad.isNull().alias("valid"),
        bad.alias("first_bad_turn"),
    ).withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))


def read_turns(formatted: Column, template: ChatTemplate | None = None) -> Column:
    """The turns, as (role, text), that a formatted conversation holds."""
    template = template or ChatTemplate()
    pieces = F.split(formatted, END, -1)
    skip = len(HEAD)

    def turn(piece: Column) -> Column:
        def parts(label: Column) -> Column:
            start = F.lit(skip + len(COLON) + 1) + F.length(label)
            return F.struct(
                _role(template, label).alias("role"),
                unescape(F.substr(piece, start)).alias("text"),
            )

        return let(F.substring_index(F.substring(piece, skip + 1, 2**31 - 1), COLON, 1), parts)

    return let(pieces, lambda p: F.transform(F.slice(p, F.lit(1), F.size(p) - 1), turn))


def chat_digests(rows: DataFrame) -> DataFrame:
    """Formats conversations and reads them back, to check a release: turn
    count and digest from the formatted text, digest of what the loss
    covers, and lengths."""
    chats = format_chats(rows)
    # Unescaped piece by piece: the end of one and the start of the next could read as an escape.
    loss = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
    read = chats.select(
        "conv_id", "valid", "first_bad_turn", "formatted", loss.alias("loss"), read_turns(F.col("formatted")).alias("turns")
    )
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(told, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "valid",
        "first_bad_turn",
    )
