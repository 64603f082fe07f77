"""Render multi-party conversations once for every participant.

Each participant in turn becomes the assistant; all others are users under their own names. Only what the
chosen participant says is trained on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlake.llm.storage import stored

# A conversation is cut into parts of so many turns, so that no row or group grows without bound.
PART_TURNS = 256
SYSTEM = "system"
UNNAMED = "unknown"


def rotate_perspectives(messages: DataFrame, conversation: str = "conv_id", turn: str = "turn", speaker: str = "role",
                        text: str = "text", part_turns: int = PART_TURNS) -> DataFrame:
    """One row per conversation, part and participant, with the dialogue as that participant has it.

    Columns: the conversation's id, ``part`` (turn number divided by ``part_turns``), ``participant``,
    ``dialogue``, ``spans`` (start and end, in characters, of what to train on) and ``messages``. A message
    reads ``<|assistant|>``, ``<|user|> name`` or ``<|system|>``, then a new line, the text and another one.

    System messages belong to no participant. Those of the first turn that has any begin every later part, too, since
    they hold for the whole conversation. Messages without a speaker come from a user named "unknown",
    who gets no row of its own; without a turn they count as turn 0 and come first; a null text is empty.
    Messages of one turn follow by speaker, then text, and a repeated row is one message. Rows without a
    conversation are left out, and so is a conversation without participants. Other columns are ignored.
    """
    rows = messages.select(F.col(conversation).alias("id"), F.col(turn).cast("long").alias("turn"),
                           F.col(speaker).cast("string").alias("speaker"), F.coalesce(F.col(text), F.lit("")).alias("text")
                           ).where("id is not null")
    people = stored(rows.where(F.col("speaker") != SYSTEM).select("id", F.col("speaker").alias("participant")).distinct(), "participants")
    part = F.floor(F.coalesce("turn", F.lit(0)) / part_turns)
    message = F.struct("turn", F.coalesce("speaker", F.lit(UNNAMED)).alias("speaker"), "text")
    parts = rows.groupBy("id", part.alias("part")).agg(F.array_sort(F.collect_set(message)).alias("said"))
    rules = rows.where(F.col("speaker") == SYSTEM).groupBy("id", F.coalesce("turn", F.lit(0)).alias("at")).agg(
        F.array_sort(F.collect_set(message)).alias("rules")).groupBy("id").agg(F.min(F.struct("at", "rules")).alias("first"))
    later = F.col("part") > F.floor(F.col("first.at") / part_turns)
    parts = parts.join(rules, "id", "left").select("id", "part", F.when(later, F.concat("first.rules", "said")).otherwise(F.col("said")).alias("said"))
    seen = parts.join(people, "id").withColumn("said", F.transform("said", _message))
    dialogue = F.array_join(F.transform("said", lambda m: F.concat(m.head, m.text, F.lit("\n"))), "")
    spans = F.aggregate("said", F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans")), _add_span)
    return seen.select(F.col("id").alias(conversation), "part", "participant", dialogue.alias("dialogue"),
                       spans.spans.alias("spans"), F.size("said").alias("messages"))


def _message(m: Column) -> Column:
    own = m.speaker == F.col("participant")
    head = F.when(own, "<|assistant|>\n").when(m.speaker == SYSTEM, "<|system|>\n").otherwise(
        F.concat(F.lit("<|user|> "), m.speaker, F.lit("\n")))
    return F.struct(head.alias("head"), m.text.alias("text"), own.alias("own"))


def _add_span(done: Column, m: Column) -> Column:
    start = done.at + F.length(m.head)
    end = start + F.length(m.text) + 1
    span = F.array(F.struct(start.alias("start"), end.alias("end")))
    return F.struct(end.alias("at"), F.when(m.own, F.concat(done.spans, span)).otherwise(done.spans).alias("spans"))
