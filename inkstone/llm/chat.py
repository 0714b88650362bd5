"""Conversations as training text, built from relational turns with Spark expressions only.

A conversation becomes ``<|turn|>role<|says|>text<|end|>`` for each run of turns
of one role; the texts of turns that were merged are parted by ``<|more|>``.
Inside roles and texts, a backslash is put behind each backslash and between
``<`` and ``|``, so they never hold a mark, and reading takes exactly those
backslashes out again.

Turns sort by number, then role and text, which settles ties; repeated rows are
turns of their own. A null role or text counts as empty; a null turn number
comes first, and rows without a conversation id form one conversation. One
conversation is one row of the result, so its turns meet in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, SAYS, MORE, END = "<|turn|>", "<|says|>", "<|more|>", "<|end|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\|<(?=\|)", r"$0\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([\\<])\\", "$1")


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """``conv_id``, the ``formatted`` text, and the same text as ``pieces`` with the loss mask.

    ``pieces`` is an array of (text, loss); joined, they are the formatted text,
    and ``loss`` is true for the texts of ``trained_role``, without their marks.
    """
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    collected = turns.select("conv_id", row.alias("row")).groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("turns"))

    def written(turn: Column, i: Column) -> Column:
        before, after = F.get("turns", i - 1)["role"], F.get("turns", i + 1)["role"]
        opening = F.when(before.eqNullSafe(turn["role"]), MORE).otherwise(F.concat(F.lit(TURN), escape(turn["role"]), F.lit(SAYS)))
        closing = F.when(after.eqNullSafe(turn["role"]), "").otherwise(END)
        piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        return F.array(
            piece(opening, F.lit(False)), piece(escape(turn["text"]), turn["role"] == trained_role), piece(closing, F.lit(False))
        )

    pieces = collected.select("conv_id", F.flatten(F.transform("turns", written)).alias("pieces"))
    return pieces.select("conv_id", F.array_join("pieces.text", "").alias("formatted"), "pieces")


def read_turns(formatted: Column) -> Column:
    """The (role, text) of every turn in a formatted text, in order."""
    runs = F.slice(F.split(formatted, r"<\|turn\|>"), 2, F.size(F.split(formatted, r"<\|turn\|>")))

    def turns_of(run: Column) -> Column:
        role = unescape(F.substring_index(run, SAYS, 1))
        said = F.split(F.regexp_extract(run, r"(?s)<\|says\|>(.*)<\|end\|>$", 1), r"<\|more\|>")
        return F.transform(said, lambda text: F.struct(role.alias("role"), unescape(text).alias("text")))

    return F.flatten(F.transform(runs, turns_of))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations and describe what can be read back from the result."""
    read = format_conversations(turns).select(
        "conv_id",
        "formatted",
        read_turns(F.col("formatted")).alias("turns"),
        F.array_join(F.transform(F.filter("pieces", lambda p: p["loss"]), lambda p: unescape(p["text"])), "").alias("loss"),
    )
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        digest(said).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        digest(F.col("loss")).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
