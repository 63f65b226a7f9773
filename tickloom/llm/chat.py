"""Formatting conversations as training text, with typed content parts.

A turn's content is a list of parts.  Text parts are written out, with every
control string escaped; images, audio and documents become placeholders, and
what they refer to is listed in the same order with the tokens that each will
take.  The loss mask covers the assistant's words only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Tokens that a unit of an attachment expands to: an image's tile, a second of audio, a document's page.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 768}
PARTS = "array<struct<type: string, text: string, ref: string, units: int>>"
TURN, CLOSE, END = "<|turn:", "|>", "<|end|>\n"


def escape(text: Column) -> Column:
    """Break up `<|` and `|>` with a backslash, and double the backslashes that were there."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.replace(F.replace(text, F.lit("<|"), F.lit("<\\|")), F.lit("|>"), F.lit("|\\>"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\([\\|>])", "$1")


def text_parts(text: Column) -> Column:
    """Plain text as a list of one text part."""
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), F.lit(None).cast("string").alias("ref"), F.lit(0).alias("units"))).cast(PARTS)


def flatten(parts: Column) -> Column:
    """Visit the parts in order: text is escaped, anything else leaves a placeholder with its type."""
    return F.array_join(
        F.transform(parts, lambda p: F.when(p["type"] == "text", escape(F.coalesce(p["text"], F.lit("")))).otherwise(F.concat(F.lit("<|"), escape(F.coalesce(p["type"], F.lit("unknown"))), F.lit("|>")))), ""
    )


def attachments(parts: Column) -> Column:
    """What the placeholders stand for, in order: type, ref and expanded tokens (0 for an unknown type or size)."""
    rate = F.create_map(*(F.lit(x) for pair in TOKENS_PER_UNIT.items() for x in pair))
    others = F.filter(parts, lambda p: ~p["type"].eqNullSafe("text"))
    return F.transform(others, lambda p: F.struct(p["type"].alias("type"), p["ref"].alias("ref"), F.coalesce(p["units"] * rate[F.coalesce(p["type"], F.lit(""))], F.lit(0)).alias("tokens")))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation from rows of conv_id, turn, role and parts.

    Returns conv_id, formatted, loss (start and length of each masked span, in
    code points), attachments and attachment_tokens.  Turns go by number, null
    first; equal numbers by role and content.  Repeated rows are repeated turns.
    Null roles and parts count as empty; other columns are left out.
    """
    parts = F.coalesce("parts", F.array().cast(PARTS))
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), flatten(parts).alias("body"), attachments(parts).alias("attachments"))
    head = F.concat(F.lit(TURN), escape(F.col("role")), F.lit(CLOSE))
    before = Window.partitionBy("conv_id").orderBy("turn", "role", "body").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumns({"written": F.concat(head, "body", F.lit(END)), "head": F.length(head)})
    placed = rows.withColumn("at", F.coalesce(F.sum(F.length("written")).over(before), F.lit(0).cast("long")))
    spans = F.when((F.col("role") == "assistant") & (F.length("body") > 0), F.struct((F.col("at") + F.col("head")).alias("start"), F.length("body").cast("long").alias("length")))
    whole = placed.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("at", "written", "attachments"))).alias("turns"), F.sort_array(F.collect_list(spans)).alias("loss"))
    listed = F.flatten("turns.attachments")
    return whole.select(
        "conv_id", F.array_join("turns.written", "").alias("formatted"), "loss", listed.alias("attachments"),
        F.aggregate(listed, F.lit(0).cast("long"), lambda a, x: a + x["tokens"]).alias("attachment_tokens"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: role and text, unescaped; placeholders stay as they are."""
    pattern = r"(?s)\A(.*?)\|>(.*)<\|end\|>\n\z"
    written = F.slice(F.split(formatted, r"<\|turn:"), 2, 1 << 30)
    return F.transform(written, lambda t: F.struct(unescape(F.regexp_extract(t, pattern, 1)).alias("role"), unescape(F.regexp_extract(t, pattern, 2)).alias("text")))


def read_loss(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, unescaped."""
    return F.array_join(F.transform(loss, lambda s: unescape(F.substr(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")


def digests(conversations: DataFrame) -> DataFrame:
    """Read formatted conversations back and describe them: turns, masked text and length."""
    turns, loss = read_turns(F.col("formatted")), read_loss(F.col("formatted"), F.col("loss"))
    plain = F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return conversations.select(
        "conv_id", F.size(turns).cast("long").alias("n_turns"), F.sha2(plain, 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"),
    )
