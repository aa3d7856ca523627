"""Chat formatting: conversations as marked-up text with a loss flag for each segment."""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """What surrounds each role and text, which roles may follow each other, and which are learned.

    A conversation is valid if its roles lead from ``start`` along ``follows`` to one of ``ends``. The three
    marks begin with the same character. A mark inside a text gets one more backslash after that character than it had,
    so texts never hold a mark, and the change can be undone.
    """

    turn: str = "<turn>"
    says: str = "<says>"
    over: str = "</turn>"
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "start": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",),
    })
    ends: tuple[str, ...] = ("assistant",)
    learned: tuple[str, ...] = ("assistant",)


def _marks(template: Template) -> tuple[str, str]:
    """The first character of all marks and a pattern of what may follow it."""
    marks = (template.turn, template.says, template.over)
    if len({m[0] for m in marks}) > 1:
        raise ValueError("the marks of a template must begin with the same character")
    return re.escape(marks[0][0]), "(" + "|".join(re.escape(m[1:]) for m in marks) + ")"


def escape(text: Column, template: Template) -> Column:
    first, rest = _marks(template)
    return F.regexp_replace(text, rf"({first})(\\*){rest}", r"$1\\$2$3")


def unescape(text: Column, template: Template) -> Column:
    first, rest = _marks(template)
    return F.regexp_replace(text, rf"({first})\\(\\*){rest}", r"$1$2$3")


def format_conversations(rows: DataFrame, template: Template | None = None) -> DataFrame:
    """``conv_id``, ``segments`` (``text``, ``loss``) and ``valid`` for each conversation of ``rows``.

    ``rows`` needs ``conv_id``, ``turn``, ``role`` and ``text``. Turns go by ``turn``, null first, then by role and text, and
    repeated rows are repeated turns. Null roles and texts count as empty. Conversations whose roles are out of
    order are formatted like others, with ``valid`` false. The segments joined without a separator are the formatted text.
    """
    t = template or Template()
    steps = F.create_map(*[F.lit(x) for a, bs in t.follows.items() for b in bs for x in (f"{a}>{b}", b)])
    fixed = lambda text: F.struct(text.alias("text"), F.lit(False).alias("loss"))
    turns = F.array_sort(F.collect_list(F.struct(
        F.coalesce("turn", F.lit(-(1 << 63))).alias("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )))
    segments = F.flatten(F.transform("turns", lambda x: F.array(
        fixed(F.concat(F.lit(t.turn), escape(x["role"], t), F.lit(t.says))),
        F.struct(escape(x["text"], t).alias("text"), x["role"].isin(*t.learned).alias("loss")),
        fixed(F.lit(t.over)),
    )))
    state = F.aggregate("turns", F.lit("start"), lambda s, x: F.coalesce(F.try_element_at(steps, F.concat(s, F.lit(">"), x["role"])), F.lit("")))
    return rows.groupBy("conv_id").agg(turns.alias("turns")).select("conv_id", segments.alias("segments"), state.isin(*t.ends).alias("valid"))


def read_conversations(formatted: DataFrame, template: Template | None = None) -> DataFrame:
    """Undo the format: ``conv_id``, ``turns`` (``role``, ``text``), ``learned`` (all text under the loss) and ``formatted``."""
    t = template or Template()
    text = F.array_join(F.transform("segments", lambda s: s["text"]), "")
    # Without the last mark, which nothing follows, each part is one turn.
    parts = F.split(F.substring("formatted", F.lit(1), F.length("formatted") - len(t.over)), re.escape(t.over), -1)
    turns = F.transform(parts, lambda p: F.struct(
        unescape(F.substring_index(F.substring(p, F.lit(len(t.turn) + 1), F.length(p)), t.says, 1), t).alias("role"),
        unescape(F.substring_index(p, t.says, -1), t).alias("text"),
    ))
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"], t)), "")
    return formatted.withColumns({"formatted": text, "learned": learned}).select("conv_id", turns.alias("turns"), "learned", "formatted")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Sizes and SHA-256 digests of the turns and of the learned text of each formatted conversation."""
    told = F.array_join(F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))), "")
    return read_conversations(formatted).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(told, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
