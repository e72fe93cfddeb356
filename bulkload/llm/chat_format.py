"""Format conversations for training: one text each, with the segments that bear loss.

A template declares what stands around each role's text, whether that text bears loss,
and which role may follow which. Markers begin with ``<``. Inside texts and role names
``&``, ``<`` and ``>`` are written as entities, so no text can forge a marker, and
``read_turns`` gets every turn back as it was.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ESCAPES = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"))


@dataclass(frozen=True)
class Template:
    """``{role}`` in ``before`` stands for the role's name; a turn ends with ``after``.

    ``follows`` maps each role to the roles it may come after; "" is the conversation's start.
    """

    before: str = "<turn {role}>\n"
    after: str = "</turn>\n"
    loss: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {"system": ("",), "user": ("", "system", "assistant"), "assistant": ("user",)}
    )


def escape(text: Column) -> Column:
    for plain, written in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(written))
    return text


def unescape(text: Column) -> Column:
    for plain, written in reversed(ESCAPES):
        text = F.replace(text, F.lit(written), F.lit(plain))
    return text


def format_conversations(
    turns: DataFrame, template: Template | None = None,
    conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
) -> DataFrame:
    """One row a conversation: its id, formatted, segments (text, loss) and valid.

    ``formatted`` is the concatenation of the segments' texts. ``valid`` tells whether the
    template's state machine accepts the order of roles; other conversations are formatted
    all the same. NULL texts and roles count as empty. Rows are ordered by turn, NULL
    first, then by role and text; repeated rows are repeated turns. A conversation is one
    output text, so its turns meet in one row. Other columns are ignored.
    """
    template = template or Template()
    said = F.struct(
        F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text")
    )
    head, tail = template.before.split("{role}")

    def segments(t: Column) -> Column:
        before = F.concat(F.lit(head), escape(t["role"]), F.lit(tail))
        pieces = ((before, F.lit(False)), (escape(t["text"]), t["role"].isin(*template.loss)), (F.lit(template.after), F.lit(False)))
        return F.array(*(F.struct(p.alias("text"), loss.alias("loss")) for p, loss in pieces))

    # The state is the last role, or NULL once a role came where it may not.
    moves = F.array(*(F.lit(f"{old}\n{new}") for new, olds in template.follows.items() for old in olds))
    step = lambda state, t: F.when(F.array_contains(moves, F.concat_ws("\n", state, t["role"])) & state.isNotNull(), t["role"])
    grouped = turns.groupBy(conversation).agg(F.sort_array(F.collect_list(said)).alias("turns"))
    return grouped.select(
        conversation,
        F.flatten(F.transform("turns", segments)).alias("segments"),
        F.aggregate("turns", F.lit(""), step).isNotNull().alias("valid"),
    ).select(conversation, F.array_join("segments.text", "").alias("formatted"), "segments", "valid")


def read_turns(formatted: Column, template: Template | None = None) -> Column:
    """The turns (role, text) of a formatted conversation, as they were before formatting."""
    template = template or Template()
    head, tail = template.before.split("{role}")
    pattern = F.lit(rf"\Q{head}\E([^<>]*)\Q{tail}\E([^<]*)\Q{template.after}\E")
    roles, texts = (F.regexp_extract_all(formatted, pattern, F.lit(i)) for i in (1, 2))
    return F.zip_with(roles, texts, lambda r, t: F.struct(unescape(r).alias("role"), unescape(t).alias("text")))


def loss_text(segments: Column) -> Column:
    """All text that bears loss, in order, as it was before formatting."""
    return unescape(F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: s["text"]), ""))
