"""Turn conversations into training examples, with DataFrame functions only.

Every reply of the assistant becomes an example of its own: all turns before it are its context, and only
the reply counts in the loss. A turn reads ``<|role|>``, a line feed, its text and ``<|end|>``. Each
backslash and bar in a text gets a backslash before it, so no text can imitate a marker.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END = "<|end|>\n"
REPLY = "assistant"


def escaped(text: Column) -> Column:
    """The text as it stands in an example; null becomes empty."""
    text = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    return F.replace(text, F.lit("|"), F.lit("\\|"))


def unescaped(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One example per reply, in order, from rows that each hold a turn.

    Returns ``conversation``, ``example`` (counted from 0), ``formatted``, and where the reply stands in
    it: ``loss_start`` and ``loss_length``, in characters. Turns after the last reply, or a conversation
    without any, end in an example with nothing to learn (a length of 0 and ``trainable`` false), so
    that no turn is lost. Rows go by turn, then role and text; null turns come first, a repeated row is
    a turn of its own, null roles and texts count as empty and null conversations form one. An empty
    table gives an empty table.
    """
    said = F.struct(F.col(f"`{turn}`").alias("turn"), F.coalesce(F.col(f"`{role}`"), F.lit("")).alias("role"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    talks = turns.groupBy(F.col(f"`{conversation}`").alias("conversation")).agg(F.sort_array(F.collect_list(said)).alias("turns"))
    head = lambda t: F.concat(F.lit("<|"), escaped(t["role"]), F.lit("|>\n"))
    marked = F.transform("turns", lambda t: F.struct(head(t).alias("head"), escaped(t["text"]).alias("body"), (t["role"] == REPLY).alias("reply")))
    talks = talks.select("conversation", marked.alias("marked"))
    ends = F.filter(F.sequence(F.lit(1), F.size("marked")), lambda i: F.element_at("marked", i)["reply"] | (i == F.size("marked")))
    examples = talks.select("conversation", "marked", F.posexplode(ends).alias("example", "last"))
    before = F.transform(F.slice("marked", F.lit(1), F.col("last") - 1), lambda m: F.concat(m["head"], m["body"], F.lit(END)))
    examples = examples.select("conversation", "example", F.array_join(before, "").alias("context"), F.element_at("marked", F.col("last")).alias("own"))
    return examples.select(
        "conversation",
        "example",
        F.concat("context", "own.head", "own.body", F.lit(END)).alias("formatted"),
        (F.length("context") + F.length("own.head")).alias("loss_start"),
        F.when(F.col("own.reply"), F.length("own.body")).otherwise(0).alias("loss_length"),
        F.col("own.reply").alias("trainable"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of an example as an array of (role, text)."""
    parts = F.filter(F.split(formatted, r"<\|end\|>\n"), lambda p: p != "")
    header = r"(?s)^<\|((?:[^|\\]|\\.)*+)\|>\n"
    return F.transform(parts, lambda p: F.struct(unescaped(F.regexp_extract(p, header, 1)).alias("role"), unescaped(F.regexp_replace(p, header, "")).alias("text")))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations and sum up what the examples hold, read back from their text.

    ``turns_sha256`` covers role and text of every turn, each followed by a line feed; ``loss_chars`` and
    ``loss_sha256`` cover all text that counts in the loss.
    """
    examples = format_conversations(turns)
    learnt = F.when(F.col("trainable"), unescaped(F.substring("formatted", F.col("loss_start") + 1, F.col("loss_length")))).otherwise("")
    by_talk = examples.select("conversation", "example", "formatted", learnt.alias("learnt")).groupBy("conversation").agg(
        F.max_by("formatted", "example").alias("whole"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("example", "learnt"))), lambda x: x["learnt"]), "").alias("learnt"),
        F.sum(F.length("formatted")).alias("formatted_chars"),
    )
    read = by_talk.select("*", read_turns(F.col("whole")).alias("read"))
    told = F.array_join(F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        F.col("conversation").alias("conv_id"),
        F.size("read").cast("long").alias("n_turns"),
        F.sha2(told, 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        "formatted_chars",
    )
