"""Rebuild conversations from their event logs and write them as training text.

A log holds numbered events.  A ``message`` starts a turn, a ``delta`` appends
to its text, an ``edit`` replaces it, and ``regenerate`` takes back the turn
and all after it, so that later events write them anew.  What remains of a
turn depends only on later regenerations in its conversation and on its own
events, so windows and groups fold the log without holding a conversation in
memory.

A turn is written as ``<s>role``, a line break, its text and ``</s>``.  Control
strings inside a text get a backslash after their first character, and those
that already have backslashes there get one more, which makes the step
reversible.  The loss mask covers assistant texts.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<s>", "</s>"
#: Strings that steer common chat models: <s> </s> [INST] [/INST] <<SYS>> <</SYS>>, with any backslashes after the first character.
_CONTROL = r"(/?s>|/?INST\]|</?SYS>>)"
_TO_ESCAPE = rf"([<\[])(\\*){_CONTROL}"
_ESCAPED = re.compile(rf"([<\[])\\(\\*){_CONTROL}")


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _TO_ESCAPE, r"$1\\$2$3")


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def escape_role(role: Column) -> Column:
    """``role`` on one line: line breaks and backslashes are written as ``\\n`` and ``\\\\``."""
    return escape(F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def message_events(messages: DataFrame) -> DataFrame:
    """Finished messages (conv_id, turn, role, text) as an event log.

    Rows are ordered by turn, and each is a turn of its own, also when a turn
    number repeats; equal numbers are ordered by role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return messages.select("conv_id", F.row_number().over(order).cast("long").alias("seq"), "role", "text").select(
        "conv_id", "seq", F.col("seq").alias("turn"), F.lit("message").alias("kind"), "role", "text")


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages (conv_id, turn, role, text) of an event log (conv_id, seq, turn, kind, role, text).

    A null text counts as empty and a null role as ``""``.  A turn without any
    text-bearing event left is gone.
    """
    later = Window.partitionBy("conv_id").orderBy(F.desc("seq")).rowsBetween(Window.unboundedPreceding, -1)
    taken_back = F.min(F.when(F.col("kind") == "regenerate", F.col("turn"))).over(later)
    left = events.withColumn("_cut", taken_back).filter(
        (F.col("kind") != "regenerate") & (F.col("_cut").isNull() | (F.col("turn") < F.col("_cut"))))
    part = F.struct("seq", (F.col("kind") != "delta").alias("resets"), F.coalesce("text", F.lit("")).alias("text"))
    turns = left.groupBy("conv_id", "turn").agg(
        F.coalesce(F.max_by("role", F.when(F.col("role").isNotNull(), F.col("seq"))), F.lit("")).alias("role"),
        F.array_sort(F.collect_list(part)).alias("parts"))
    start = F.array_max(F.transform("parts", lambda p: F.when(p["resets"], p["seq"])))
    parts = F.filter("parts", lambda p: p["seq"] >= F.coalesce(F.col("start"), F.lit(-1)))
    return turns.withColumn("start", start).select(
        "conv_id", "turn", "role", F.array_join(F.transform(parts, lambda p: p["text"]), "").alias("text"))


def render(messages: DataFrame) -> DataFrame:
    """The training text of every turn; a conversation's text is that of its turns in order.

    ``loss_from`` and ``loss_to`` are the characters of ``formatted`` under the
    loss mask, an empty range outside assistant turns.
    """
    head = F.concat(F.lit(START), escape_role(F.col("role")), F.lit("\n"))
    parts = messages.select("conv_id", "turn", "role", head.alias("head"), escape(F.col("text")).alias("body"))
    size = F.when(F.col("role") == "assistant", F.length("body")).otherwise(0)
    return parts.select(
        "conv_id", "turn", F.concat("head", "body", F.lit(END)).alias("formatted"),
        F.length("head").alias("loss_from"), (F.length("head") + size).alias("loss_to"))


class _Digest:
    """Running digests of one conversation, read back from its formatted turns."""

    def __init__(self, conv_id: int):
        self.conv_id, self.n_turns, self.loss_chars, self.chars = conv_id, 0, 0, 0
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, formatted: str, loss_from: int, loss_to: int) -> None:
        role, _, text = formatted[len(START) : -len(END)].partition("\n")
        self.turns.update(f"{unescape_role(role)}\n{unescape(text)}\n".encode("utf-8", "surrogatepass"))
        learned = unescape(formatted[loss_from:loss_to])
        self.loss.update(learned.encode("utf-8", "surrogatepass"))
        self.n_turns, self.chars, self.loss_chars = self.n_turns + 1, self.chars + len(formatted), self.loss_chars + len(learned)

    def row(self) -> tuple:
        return self.conv_id, self.n_turns, self.turns.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars


DIGESTS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def conversation_digests(rendered: DataFrame) -> DataFrame:
    """Sizes and SHA-256 digests of every conversation, read back from its rendered turns.

    ``turns_sha256`` covers role, line break, text and line break of each turn;
    ``loss_sha256`` covers the text under the loss mask.  Turns stream through
    in order, so memory does not grow with a conversation.
    """

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now = None
        for batch in batches:
            done = []
            for conv_id, formatted, low, high in zip(batch["conv_id"], batch["formatted"], batch["loss_from"], batch["loss_to"]):
                if now is None or now.conv_id != conv_id:
                    done += [now.row()] if now else []
                    now = _Digest(conv_id)
                now.add(formatted, low, high)
            yield pd.DataFrame(done, columns=[c.split()[0] for c in DIGESTS.split(", ")])
        if now:
            yield pd.DataFrame([now.row()], columns=[c.split()[0] for c in DIGESTS.split(", ")])

    ordered = rendered.repartition("conv_id").sortWithinPartitions("conv_id", "turn")
    return ordered.mapInPandas(digest, DIGESTS)


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Digests of all conversations (conv_id, turn, role, text) after formatting."""
    return conversation_digests(render(fold_events(message_events(conversations))))
