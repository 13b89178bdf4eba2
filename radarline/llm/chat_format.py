"""Chat formatting: conversations become text segments with a loss flag each, by a declarative template.

A finite-state machine over the roles checks the order of turns. Control
strings that occur inside a text are escaped by one backslash after their first
character, and one more where backslashes already stand there, so the original
can be restored exactly and no text can imitate a turn's borders.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from radarline.llm.quality_rules import bound_to


@dataclass(frozen=True)
class Template:
    """Borders of each role's turns, the roles whose text is trained on, and the order of turns.

    Turns of roles without borders of their own name their role between ``other``'s
    first two strings. ``moves`` maps a state and a role to the next state.
    """

    borders: dict[str, tuple[str, str]] = field(default_factory=lambda: {
        "system": ("[SYS]", "[/SYS]"), "user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>")})
    other: tuple[str, str, str] = ("[TURN]", "[TEXT]", "[/TURN]")
    trained: tuple[str, ...] = ("assistant",)
    moves: dict[tuple[str, str], str] = field(default_factory=lambda: {
        ("start", "system"): "briefed", ("start", "user"): "asked", ("briefed", "user"): "asked",
        ("asked", "assistant"): "answered", ("answered", "user"): "asked"})
    final: tuple[str, ...] = ("answered",)

    def controls(self) -> list[str]:
        return [*self.other, *(x for pair in self.borders.values() for x in pair)]


CHAT = Template()


def _hazard(template: Template) -> tuple[str, str]:
    """Patterns of the first characters of control strings, and of what follows them behind any backslashes."""
    controls = template.controls()
    firsts = "".join(sorted({c[0] for c in controls}))
    if any(set(c[1:]) & set(firsts) or "\\" in c for c in controls):
        raise ValueError("a control string may hold no backslash, nor the first character of any control string but at its start")
    return "[" + re.escape(firsts) + "]", "(?:" + "|".join(re.escape(c[1:]) for c in controls) + ")"


def escape(text: Column, template: Template = CHAT) -> Column:
    first, rest = _hazard(template)
    return F.regexp_replace(text, f"({first})(?=\\\\*{rest})", r"$1\\")


def unescape(text: Column, template: Template = CHAT) -> Column:
    first, rest = _hazard(template)
    return F.regexp_replace(text, f"({first})\\\\(?=\\\\*{rest})", "$1")


def _segments(turn: Column, template: Template) -> Column:
    """A turn's opening, text and closing, each with its loss flag."""
    piece = lambda text, loss=False: F.struct(text.alias("text"), F.lit(loss).alias("loss"))
    body = escape(turn["text"], template)
    a, b, c = template.other
    out = F.array(piece(F.concat(F.lit(a), escape(turn["role"], template), F.lit(b))), piece(body), piece(F.lit(c)))
    for role, (start, end) in template.borders.items():
        out = F.when(turn["role"] == role, F.array(piece(F.lit(start)), piece(body, role in template.trained), piece(F.lit(end)))).otherwise(out)
    return out


def format_conversations(turns: DataFrame, template: Template = CHAT, conversation: str = "conv_id", turn: str = "turn",
                         role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: ``conversation, n_turns, valid, segments, formatted``.

    Rows are put in the order of ``turn``; rows with equal turn numbers follow in
    order of role and text, and repeated rows count as turns of their own. Null
    roles and texts count as empty, rows with a null turn come first, and rows
    with a null conversation form one conversation. ``valid`` tells whether the
    machine accepts the order of roles. ``formatted`` is the text of all segments.
    """
    rows = turns.select(F.col(conversation).alias("conversation"), F.struct(
        F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text")).alias("t"))
    moves = F.create_map(*[F.lit(x) for (state, by), to in template.moves.items() for x in (f"{state} {by}", to)])
    state = F.aggregate("turns", F.lit("start"), lambda s, t: F.coalesce(F.element_at(moves, F.concat(s, F.lit(" "), t["role"])), F.lit("rejected")))
    return (rows.groupBy("conversation").agg(F.sort_array(F.collect_list("t")).alias("turns"))
            .select("conversation", F.size("turns").cast("long").alias("n_turns"), state.isin(*template.final).alias("valid"),
                    F.flatten(F.transform("turns", lambda t: _segments(t, template))).alias("segments"))
            .withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), "")))


def read_turns(formatted: Column, template: Template = CHAT) -> Column:
    """The turns of a formatted conversation: an array of structs of ``role`` and ``text``, as they were."""
    a, b, c = template.other
    borders = [*template.borders.values(), (a, c)]
    found = F.regexp_extract_all(formatted, F.lit("(?s)" + "|".join(f"{re.escape(x)}.*?{re.escape(y)}" for x, y in borders)), F.lit(0))

    def inner(turn: Column, start: str, end: str) -> Column:
        return F.substring(turn, F.lit(len(start) + 1), F.length(turn) - len(start) - len(end))

    def parse(turn: Column) -> Column:
        struct = lambda r, t: F.struct(r.alias("role"), unescape(t, template).alias("text"))
        parts = lambda p: struct(unescape(F.substring_index(p, b, 1), template), F.substring(p, F.length(F.substring_index(p, b, 1)) + len(b) + 1, F.length(p)))
        out = bound_to(inner(turn, a, c), parts)
        for role, (start, end) in template.borders.items():
            out = F.when(F.startswith(turn, F.lit(start)), struct(F.lit(role), inner(turn, start, end))).otherwise(out)
        return out

    return F.transform(found, parse)


def trained_text(segments: Column, template: Template = CHAT) -> Column:
    """All text under the loss flag, as it was before escaping, with nothing between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"], template)), "")
