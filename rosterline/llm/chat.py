"""Chat training texts from dialogues, once from the view of each participant.

For every participant of a conversation the whole dialogue is rendered with that speaker as
the assistant and everybody else as a named user. What the assistant says is what a model
learns; ``spans`` marks it. System messages keep their role in every view and belong to no
participant.

A conversation is rendered in sections of ``SECTION_TURNS`` turn numbers. If turns repeat a number, or have none, a section
can hold more of them and is cut into parts of ``SECTION_TURNS`` messages, so no row grows with the conversation. The sections
and parts of a view, in order, are the whole text.

Defined cases: a null text is an empty message; a null or blank role speaks as ``unknown``; a null
turn comes first; rows that repeat a turn follow each other by role, then text; exact
repeats of a row are said again; rows with a null conversation id form one conversation; a
conversation of system messages alone has no view.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SECTION_TURNS = 256
SYSTEM = "system"
OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"


def _unmarked(text: Column) -> Column:
    """Markers inside a message or a name are broken up, so that no message can pose as another speaker."""
    return F.regexp_replace(text, r"<\|(im_start|im_end)\|>", "<| $1 |>")


def _message(turn: Column, view: Column) -> Column:
    """Header, body and trained length of one message as seen by one participant."""
    own = turn["speaker"] == view
    header = F.when(own, F.lit("assistant")).when(turn["speaker"] == SYSTEM, F.lit(SYSTEM)).otherwise(
        F.concat(F.lit("user name="), F.regexp_replace(_unmarked(turn["speaker"]), r"\s+", " ")))  # a header is one line
    return F.struct(F.concat(F.lit(OPEN), header, F.lit("\n")).alias("head"),
                    F.concat(_unmarked(turn["text"]), F.lit(CLOSE)).alias("body"), own.alias("trained"))


def _spans(messages: Column) -> Column:
    """Start and end, in characters, of each trained body."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def step(state: Column, m: Column) -> Column:
        begin = state["at"] + F.char_length(m["head"])
        end = begin + F.char_length(m["body"])
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(m["trained"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    return F.aggregate(messages, start, step, lambda state: state["spans"])


def rotate_perspectives(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                        text_col: str = "text") -> DataFrame:
    """``conv_id``, ``assistant`` (whose view it is), ``section``, ``part``, ``n_turns``, ``text`` and ``spans``."""
    speaker = F.coalesce(F.nullif(F.trim(role_col), F.lit("")), F.lit("unknown"))
    said = turns.select(
        F.col(conv_col).alias("conv_id"), F.floor(F.coalesce(F.col(turn_col), F.lit(0)) / SECTION_TURNS).alias("section"),
        F.struct(F.col(turn_col).alias("turn"), speaker.alias("speaker"),
                 F.coalesce(F.col(text_col), F.lit("")).alias("text")).alias("said"))
    views = said.select("conv_id", F.col("said.speaker").alias("assistant")).filter(F.col("assistant") != SYSTEM).distinct()
    number = F.row_number().over(Window.partitionBy("conv_id", "section").orderBy("said")) - 1
    sections = (said.withColumn("part", F.floor(number / SECTION_TURNS)).groupBy("conv_id", "section", "part")
                .agg(F.array_sort(F.collect_list("said")).alias("turns")))
    same = sections["conv_id"].eqNullSafe(views["conv_id"])
    messages = F.transform("turns", lambda turn: _message(turn, F.col("assistant")))
    return (sections.join(views, same).select(sections["conv_id"], "assistant", "section", "part", F.size("turns").alias("n_turns"),
                                              messages.alias("messages"))
            .select("conv_id", "assistant", "section", "part", "n_turns",
                    F.array_join(F.transform("messages", lambda m: F.concat(m["head"], m["body"])), "").alias("text"),
                    _spans(F.col("messages")).alias("spans")))
