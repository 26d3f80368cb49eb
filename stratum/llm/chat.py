"""Chat logs to training text, and back.

A log is a stream of events.  Each belongs to a turn of a conversation and has a
sequence number:

* ``message`` opens a message of a role, with its first text (which may be empty);
* ``delta`` adds streamed text to the turn's message;
* ``edit`` replaces the text, ``regenerate`` discards it and starts anew; later
  deltas add to what they leave.

The log is partitioned by conversation and sorted by sequence, the events of each
message are folded into its final text, and the conversation is rendered with
control strings between the texts.  Control strings inside a text are escaped by
a rule that can be undone, so that no text can end its turn or open another.  All
steps are DataFrame expressions, after one shuffle by conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

OPEN, BODY, CLOSE = "<|open|>", "<|body|>", "<|close|>"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Put a backslash between ``<`` and ``|``, one more if there are some already."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def rebuild(events: DataFrame) -> DataFrame:
    """Final messages: conv_id, turn, number, role and text.

    ``events`` has conv_id, turn, seq, kind, role and text.  A turn that is opened
    twice holds two messages, numbered in order; events before any opening of
    their turn make a message of their own, without a role.  Events of one sequence number apply in the order
    of kind (``message`` last), role and text.  Null texts and roles are empty.
    """
    opens = F.col("kind") == "message"
    # One window per conversation, so that all steps share the shuffle by conversation.
    in_order = W.partitionBy("conv_id").orderBy("turn", "seq", opens, "kind", "role", "text")
    placed = events.withColumns({
        "number": F.count_if(opens).over(in_order.rowsBetween(W.unboundedPreceding, 0)),
        "step": F.row_number().over(in_order),
    })
    entry = F.struct("step", (F.col("kind") == "delta").alias("adds"), F.coalesce("text", F.lit("")).alias("text"))
    folded = placed.groupBy("conv_id", "turn", "number").agg(
        F.max(F.when(opens, F.coalesce("role", F.lit("")))).alias("role"), F.sort_array(F.collect_list(entry)).alias("log")
    )
    start = F.array_max(F.transform("log", lambda event, i: F.when(event["adds"], 0).otherwise(i)))
    final = F.slice("log", start + 1, F.size("log"))
    text = F.array_join(F.transform(final, lambda event: event["text"]), "")
    return folded.select("conv_id", "turn", "number", F.coalesce("role", F.lit("")).alias("role"), text.alias("text"))


def render(messages: DataFrame) -> DataFrame:
    """conv_id, ``formatted`` text and ``loss_spans`` of each conversation.

    ``messages`` is what ``rebuild`` returns; null turns come first.  The spans (start, length; code points of ``formatted``, from
    0) cover the texts of the assistant, on which a model is trained.
    """
    message = F.struct("turn", "number", "role", "text")
    turns = messages.groupBy("conv_id").agg(F.sort_array(F.collect_list(message)).alias("turns"))
    parts = F.transform("turns", lambda t: F.struct(
        t["role"].alias("role"), F.concat(F.lit(OPEN), escape(t["role"]), F.lit(BODY)).alias("head"), escape(t["text"]).alias("body")
    ))
    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def add(state: Column, part: Column) -> Column:
        start, length = state["at"] + F.length(part["head"]), F.length(part["body"])
        span = F.struct(start.alias("start"), length.alias("length"))
        return F.struct(
            (start + length + len(CLOSE)).alias("at"),
            F.when(part["role"] == TRAINED_ROLE, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"),
        )

    return turns.withColumn("parts", parts).select(
        "conv_id",
        F.array_join(F.transform("parts", lambda p: F.concat(p["head"], p["body"], F.lit(CLOSE))), "").alias("formatted"),
        F.aggregate("parts", empty, add)["spans"].alias("loss_spans"),
    )


def parse(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation."""
    pieces = F.filter(F.split(formatted, CLOSE.replace("|", r"\|")), lambda piece: piece != "")
    halves = F.transform(pieces, lambda piece: F.split(F.substr(piece, F.lit(len(OPEN) + 1)), BODY.replace("|", r"\|"), 2))
    return F.transform(halves, lambda half: F.struct(unescape(half[0]).alias("role"), unescape(half[1]).alias("text")))


def digests(rendered: DataFrame) -> DataFrame:
    """Read rendered conversations back and digest their turns and their trained text."""
    trained = F.array_join(
        F.transform("loss_spans", lambda span: unescape(F.substr("formatted", span["start"] + 1, span["length"]))), ""
    )
    read = rendered.withColumns({"turns": parse(F.col("formatted")), "trained": trained})
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def format_log(events: DataFrame) -> DataFrame:
    """conv_id, ``formatted`` text and ``loss_spans`` of each conversation of a log."""
    return render(rebuild(events))
