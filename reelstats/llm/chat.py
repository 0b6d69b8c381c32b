"""Conversations as training text, formatted with Spark expressions only.

The turns of a conversation are sorted, adjacent turns of one role become one
message, and the messages are written between control strings::

    <|im_start|>user
    first text<|im_part|>second text<|im_end|>
    <|im_start|>assistant
    answer<|im_end|>

A control string inside a text or role is escaped, so that it can't end a
message and the turns can be read back exactly.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END, PART = "<|im_start|>", "<|im_end|>", "<|im_part|>"
# Stands for a line break inside a role, which would end the role.
BREAK = "<|im_break|>"


def escape(text: Column) -> Column:
    r"""``text`` in which no control string begins: ``<|`` becomes ``<\|``.

    Where back slashes stand between the two characters already, one more is
    put there, so that ``unescape`` gives back any text.
    """
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def conversation_messages(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id`` with its ``messages``, an array of ``role`` and
    ``texts``; adjacent turns of the same role share a message.

    Turns are ordered by ``turn``, then role, then text; null turns come first.
    Null roles and texts count as empty. Rows without ``conv_id`` form one
    conversation. Other columns are left out.
    """
    collected = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")))).alias("turns"))

    def begins(i: Column) -> Column:
        return (i == 0) | (F.col("turns")[i]["role"] != F.get("turns", i - 1)["role"])

    starts = F.filter(F.sequence(F.lit(0), F.size("turns") - 1), begins)

    def message(start: Column, i: Column) -> Column:
        after = F.coalesce(F.get("starts", i + 1), F.size("turns"))
        return F.struct(F.col("turns")[start]["role"].alias("role"),
                        F.slice("turns", start + 1, after - start)["text"].alias("texts"))

    return (collected.withColumn("starts", starts)
            .select("conv_id", F.transform("starts", message).alias("messages")))


def format_conversations(turns: DataFrame, learn_role: str = "assistant") -> DataFrame:
    """One row per ``conv_id`` with its ``segments``, which joined are the
    formatted text.

    A segment has ``text`` and ``loss``: whether a model should learn to write
    it. That holds for the texts of ``learn_role``, not for what stands around
    them.
    """
    def segments(message: Column) -> Column:
        learn = message["role"] == learn_role
        role = F.replace(escape(message["role"]), F.lit("\n"), F.lit(BREAK))

        def segment(text: Column, i: Column) -> Column:
            before = F.when(i == 0, F.concat(F.lit(START), role, F.lit("\n"))).otherwise(F.lit(PART))
            return F.array(F.struct(before.alias("text"), F.lit(False).alias("loss")),
                           F.struct(escape(text).alias("text"), learn.alias("loss")))

        end = F.array(F.struct(F.lit(END + "\n").alias("text"), F.lit(False).alias("loss")))
        return F.concat(F.flatten(F.transform(message["texts"], segment)), end)

    return conversation_messages(turns).select(
        "conv_id", F.flatten(F.transform("messages", segments)).alias("segments"))


def formatted_text(segments: Column) -> Column:
    """The formatted conversation as one string."""
    return F.array_join(segments["text"], "")


def learned_text(segments: Column) -> Column:
    """All text that counts for the loss, as it was before formatting."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, an array of ``role`` and ``text``."""
    blocks = F.split(formatted, re.escape(END) + "\n")

    def turns(block: Column) -> Column:
        role = F.substring_index(block, "\n", 1)
        texts = F.substring(block, F.length(role) + 2, F.length(block))
        name = unescape(F.replace(F.substring(role, len(START) + 1, F.length(role)), F.lit(BREAK), F.lit("\n")))
        return F.transform(F.split(texts, re.escape(PART)),
                           lambda text: F.struct(name.alias("role"), unescape(text).alias("text")))

    return F.flatten(F.transform(F.slice(blocks, 1, F.size(blocks) - 1), turns))
