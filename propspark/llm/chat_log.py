"""Chat training text rebuilt from event logs.

A log holds events of conversations: streamed text deltas, edits that replace a
message, regenerations that discard what was streamed so far, and deletions.
Events are grouped by message, folded in sequence order into the final text,
and the messages of a conversation are rendered with a template that marks
every turn.  Control strings inside texts are escaped, so the rendered string
can be read back without loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
TRAINED_ROLE = "assistant"
DELTA, EDIT, REGENERATE, DELETE = "delta", "edit", "regenerate", "delete"


def escape(text: Column) -> Column:
    """Texts never hold ``<|`` afterwards: ``\\`` doubles and ``<|`` becomes ``<\\|``."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\([\\|])", "$1")


def fold_messages(events: DataFrame) -> DataFrame:
    """Final messages from ``conv_id, message, seq, kind, role, text`` events.

    Per message, in ``seq`` order (ties by kind and text, nulls first): a delta
    adds its text, an edit replaces the message, a regeneration empties it for
    the deltas that follow, and a deletion removes the message unless later
    events fill it again.  Null text is empty, unknown kinds count as deltas,
    and the first role that is not null names the speaker.
    """
    event = F.struct("seq", "kind", F.coalesce("text", F.lit("")).alias("text"), "role")
    logs = events.groupBy("conv_id", "message").agg(F.array_sort(F.collect_list(event)).alias("log"))
    resets = F.transform("log", lambda e, i: F.when(e["kind"].isin(EDIT, REGENERATE, DELETE), i))
    start = F.coalesce(F.array_max(resets), F.lit(0))
    live = F.slice("log", start + 1, F.size("log") - start)
    said = F.filter(live, lambda e: ~F.coalesce(e["kind"].isin(REGENERATE, DELETE), F.lit(False)))
    gone = (F.get(live, F.lit(0))["kind"] == DELETE) & (F.size(live) == 1)
    role = F.get(F.filter(F.transform("log", lambda e: e["role"]), lambda r: r.isNotNull()), F.lit(0))
    return logs.where(~F.coalesce(gone, F.lit(False))).select("conv_id", "message", role.alias("role"), F.array_join(F.transform(said, lambda e: e["text"]), "").alias("text"))


def render(messages: DataFrame) -> DataFrame:
    """One row per conversation: ``formatted`` text of its messages in order.

    Each turn is ``<|im_start|>role``, a line feed, the escaped text and
    ``<|im_end|>``.  A null role is written as an empty one; line feeds in a
    role become spaces.
    """
    role = F.translate(F.coalesce("role", F.lit("")), "\n", " ")
    turn = F.concat(F.lit(START), escape(role), F.lit("\n"), escape(F.coalesce("text", F.lit(""))), F.lit(END))
    turns = F.array_sort(F.collect_list(F.struct("message", turn.alias("turn"))))
    return messages.groupBy("conv_id").agg(F.array_join(turns["turn"], "").alias("formatted"))


def parse(formatted: Column) -> Column:
    """The turns of a rendered conversation: role, text and whether the loss covers the text."""
    pieces = F.split(formatted, r"<\|im_start\|>", -1)
    parts = F.slice(pieces, F.lit(2), F.size(pieces) - 1)

    def turn(part: Column) -> Column:
        line = F.instr(part, "\n")
        role = F.substring(part, F.lit(1), line - 1)
        text = F.substring(part, line + 1, F.length(part) - line - len(END))
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"), (role == TRAINED_ROLE).alias("trained"))

    return F.transform(parts, turn)


def format_chats(events: DataFrame) -> DataFrame:
    """Conversations rebuilt from ``events``: ``conv_id``, ``formatted`` and its ``turns`` read back."""
    return render(fold_messages(events)).withColumn("turns", parse(F.col("formatted")))
