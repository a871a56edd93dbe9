"""Chat formatting: turns to one training text with a loss flag per segment, and back.

Everything is built from DataFrame functions.  A template is declarative: the
marks around a turn, the roles whose text is learnt and the allowed turn order
as the transitions of a finite-state machine.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, INVALID = "", "!"


@dataclass(frozen=True)
class Template:
    """``opening`` + role + ``>`` + text + ``closing`` for each turn.

    ``order`` maps a state to the roles that may follow; a role that has been
    read is the next state.  Marks must begin with ``<``, which texts and roles
    never hold once escaped.
    """

    opening: str = "<turn "
    closing: str = "</turn>\n"
    learnt: tuple[str, ...] = ("assistant",)
    order: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        START: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})


CHAT = Template()
# Text -> escaped text, applied in this order and undone in reverse.
ESCAPES = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"))


def escape(text: Column) -> Column:
    for plain, escaped in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    return text


def unescape(text: Column) -> Column:
    for plain, escaped in reversed(ESCAPES):
        text = F.replace(text, F.lit(escaped), F.lit(plain))
    return text


def in_order(roles: Column, template: Template = CHAT) -> Column:
    """Run the machine over an array of roles: true if every turn may follow the one before."""
    step = F.create_map(*[F.lit(x) for state, after in template.order.items() for role in after
                          for x in (f"{state}>{role}", role)])
    end = F.aggregate(roles, F.lit(START), lambda state, role: F.coalesce(
        F.try_element_at(step, F.concat(state, F.lit(">"), role)), F.lit(INVALID)))
    return end != INVALID


def format_conversations(turns: DataFrame, template: Template = CHAT) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text).

    Returns conv_id, valid (turn order), segments (text, loss) and formatted,
    the segments' texts joined.  Turns are ordered by turn, then role and text,
    so ties have a fixed order; repeated rows are repeated turns.  Null roles and
    texts count as empty.  Conversations out of order are formatted too, with
    ``valid`` false.
    """
    blank = lambda name: F.coalesce(F.col(name), F.lit("")).alias(name)
    rows = turns.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", blank("role"), blank("text")))).alias("turns"))
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    segments = F.flatten(F.transform("turns", lambda t: F.array(
        segment(F.concat(F.lit(template.opening), escape(t["role"]), F.lit(">")), F.lit(False)),
        segment(escape(t["text"]), t["role"].isin(*template.learnt)),
        segment(F.lit(template.closing), F.lit(False)))))
    return (rows.select("conv_id", in_order(F.transform("turns", lambda t: t["role"]), template).alias("valid"),
                        segments.alias("segments"))
            .withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), "")))


def read_turns(formatted: Column, template: Template = CHAT) -> Column:
    """Parse a formatted text back into its turns: an array of (role, text)."""
    parts = F.split(formatted, F.lit(template.closing))
    turns = F.slice(parts, F.lit(1), F.size(parts) - 1)
    return F.transform(turns, lambda turn: F.struct(
        unescape(F.substring_index(F.substring(turn, F.lit(len(template.opening) + 1), F.length(turn)), ">", 1)).alias("role"),
        unescape(F.substring(turn, F.instr(turn, F.lit(">")) + 1, F.length(turn))).alias("text")))


def conversation_digests(turns: DataFrame, template: Template = CHAT) -> DataFrame:
    """Format ``turns`` and return checksums of what reads back from the output."""
    learnt = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
    back = (format_conversations(turns, template)
            .withColumn("back", read_turns(F.col("formatted"), template)).withColumn("learnt", learnt))
    spoken = F.array_join(F.transform("back", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select("conv_id", F.size("back").cast("bigint").alias("n_turns"),
                       F.sha2(spoken, 256).alias("turns_sha256"), F.length("learnt").cast("bigint").alias("loss_chars"),
                       F.sha2("learnt", 256).alias("loss_sha256"),
                       F.length("formatted").cast("bigint").alias("formatted_chars"), "valid")
