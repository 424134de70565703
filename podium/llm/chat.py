"""Writing conversations as training text with a reversible chat template.

A run of turns by one role is one block::

    <|im_start|>role
    text<|im_next|>text<|im_end|>

Texts may hold anything. Wherever ``<`` and ``|`` stand together, or with only
backslashes between them, one backslash is added, so control strings in a text
never act as template and :func:`read_turns` gives every text back unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, NEXT, END = "<|im_start|>", "<|im_next|>", "<|im_end|>\n"
#: The role whose texts are trained on.
TRAINED = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _role(role: Column) -> Column:
    """A role on one line; its line breaks become a marker that no text can hold."""
    return F.replace(escape(role), F.lit("\n"), F.lit("<|nl|>"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``segments``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    not looked at. ``segments`` cuts ``formatted`` into pieces, each with
    ``loss`` true if it is the text of a trained turn. Turns are sorted by
    ``turn``, then role and text; null turns come first, and null roles and
    texts count as empty. Repeated rows are turns of their own. Rows without a
    ``conv_id`` form one conversation. An empty table gives no rows.
    """
    turn = F.struct(
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    sorted_turns = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))

    def pieces(t: Column, i: Column) -> Column:
        same = F.coalesce(F.get("turns", i - 1)["role"] == t["role"], F.lit(False))
        opening = F.concat(F.when(i > 0, END).otherwise(""), F.lit(START), _role(t["role"]), F.lit("\n"))
        return F.array(
            F.struct(F.when(same, NEXT).otherwise(opening).alias("text"), F.lit(False).alias("loss")),
            F.struct(escape(t["text"]).alias("text"), (t["role"] == TRAINED).alias("loss")),
        )

    closing = F.array(F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")))
    merged = sorted_turns.select("conv_id", F.concat(F.flatten(F.transform("turns", pieces)), closing).alias("segments"))
    return merged.select("conv_id", F.array_join("segments.text", "").alias("formatted"), "segments")


def read_turns(formatted: Column) -> Column:
    """The turns (``role``, ``text``) that a formatted conversation was made from."""

    def turns(block: Column) -> Column:
        role = unescape(F.replace(F.substring_index(block, "\n", 1), F.lit("<|nl|>"), F.lit("\n")))
        texts = F.split(F.substr(block, F.instr(block, "\n") + 1), r"<\|im_next\|>")
        return F.transform(texts, lambda x: F.struct(role.alias("role"), unescape(x).alias("text")))

    blocks = F.split(formatted, r"<\|im_end\|>\n")
    blocks = F.slice(blocks, F.lit(1), F.size(blocks) - 1)
    return F.flatten(F.transform(blocks, lambda b: turns(F.replace(b, F.lit(START), F.lit("")))))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What the formatted conversations hold when read back, as counts and digests.

    Columns: ``conv_id``, ``n_turns``, ``turns_sha256`` (role, line break, text,
    line break per turn), ``loss_chars`` and ``loss_sha256`` (all text under the
    loss mask), ``formatted_chars``.
    """
    back = format_conversations(turns).select(
        "conv_id",
        read_turns(F.col("formatted")).alias("turns"),
        F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "").alias("loss"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return back.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
