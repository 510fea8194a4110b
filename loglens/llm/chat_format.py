"""Format conversations for training, with DataFrame functions only.

A declarative template names the markers, the roles whose text is learned, and
the turn orders that are allowed.  A finite-state machine over the roles checks
each conversation, and the output is a list of text segments, each with a flag
that says whether it counts towards the loss.  Marker strings inside texts are
escaped, so a text can never open or close a turn, and reading the output back
gives every turn as it was.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Markers around turns (each starts with ``<|``), learned roles, and next roles by the role before (``""`` at the start)."""

    turn_start: str = "<|im_start|>"
    turn_end: str = "<|im_end|>"
    learned: tuple[str, ...] = ("assistant",)
    order: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    last: tuple[str, ...] = ("assistant",)


CHAT = ChatTemplate()


def escape(text: Column) -> Column:
    """Put a backslash into every ``<|``, and one more where there are some already."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def _escape_role(role: Column) -> Column:
    """A role on one line: the line break after it ends it."""
    return escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _unescape_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def follows_order(roles: Column, template: ChatTemplate = CHAT) -> Column:
    """Whether an array of roles is accepted by the template's state machine."""

    def walk(state: Column, role: Column) -> Column:
        steps = [(state == before) & role.isin(list(after)) for before, after in template.order.items()]
        return F.when(reduce(or_, steps), role)  # null, for good, after a step that is not allowed

    return F.coalesce(F.aggregate(roles, F.lit(""), walk).isin(list(template.last)), F.lit(False))


def format_conversations(turns: DataFrame, template: ChatTemplate = CHAT) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text; one row per turn).

    Columns: conv_id, segments (array of text and loss; joined, they are the formatted
    conversation), valid (whether the roles follow the template's order).  Conversations
    in another order are formatted all the same.  Turns are ordered by turn, then role
    and text, nulls first; repeated rows are repeated turns.  A null role or text is
    empty; rows without conv_id form one conversation.  No turns, no row.  Other columns
    are ignored.  A conversation is one row of output, so it must fit in memory.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    formatted = F.flatten(F.transform("turns", lambda t: F.array(
        segment(F.concat(F.lit(template.turn_start), _escape_role(t["role"]), F.lit("\n")), F.lit(False)),
        segment(escape(t["text"]), t["role"].isin(list(template.learned))),
        segment(F.lit(f"{template.turn_end}\n"), F.lit(False)),
    )))
    return whole.select("conv_id", formatted.alias("segments"), follows_order(F.col("turns.role"), template).alias("valid"))


def formatted_text(segments: Column) -> Column:
    """The whole formatted conversation."""
    return F.array_join(segments["text"], "")


def learned_text(segments: Column) -> Column:
    """All text under the loss mask, as it was before it was escaped."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def read_turns(formatted: Column, template: ChatTemplate = CHAT) -> Column:
    """The turns of a formatted conversation: array of role and text."""
    end = f"\\Q{template.turn_end}\\E\n"
    parts = F.filter(F.split(formatted, end), lambda p: p != "")
    start = len(template.turn_start) + 1

    def turn(part: Column) -> Column:
        line = F.instr(part, F.lit("\n"))
        role, text = part.substr(F.lit(start), line - start), part.substr(line + 1, F.length(part))
        return F.struct(_unescape_role(role).alias("role"), unescape(text).alias("text"))

    return F.transform(parts, turn)
