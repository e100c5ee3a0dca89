"""Conversations as training text with typed content parts, a loss mask and reversible escapes.

A turn's content is a list of typed parts. Text goes in as it is; an image, audio
clip or document becomes a placeholder in its place, and its reference and the
tokens that it will expand to are recorded in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PART = "struct<kind:string,text:string,uri:string,units:bigint>"
# Tokens that one unit of a part expands to: image tiles, seconds of audio, document pages.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 800}
OPEN, CLOSE, END = "<|", "|>", "<|end|>\n"


def escaped(text: Column) -> Column:
    """Text without a vertical bar, which all marks have: neither it nor any neighbours can make up a mark."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\s")), F.lit("|"), F.lit("\\p"))


def unescaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\p"), F.lit("|")), F.lit("\\s"), F.lit("\\"))


def text_part(text: Column) -> Column:
    """Content that is only text, as a list of one part."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), F.lit(None).cast("string").alias("uri"), F.lit(None).cast("long").alias("units"))).cast(f"array<{PART}>")


def visited(part: Column) -> Column:
    """What a part adds to its turn: escaped text or a placeholder."""
    placeholder = F.concat(F.lit(OPEN), part["kind"], F.lit(CLOSE))
    return F.when(part["kind"].isin(*TOKENS_PER_UNIT), placeholder).otherwise(escaped(F.coalesce(part["text"], F.lit(""))))


def expanded_tokens(part: Column) -> Column:
    per_unit = F.create_map(*[F.lit(x) for pair in TOKENS_PER_UNIT.items() for x in pair])
    return (per_unit[part["kind"]] * F.coalesce(part["units"], F.lit(1))).cast("long")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation from rows (conv_id, turn, role, parts): conv_id, segments, attachments.

    ``segments`` joined give the formatted text; those with ``loss`` hold the assistant's
    texts and nothing else. ``attachments`` lists kind, uri and expanded tokens in the order of their
    placeholders. Turns are ordered by turn, then by role and text where turns tie; repeated rows
    stay. Null roles, parts and texts are empty. Parts of an unknown kind count as text.
    """
    content = F.coalesce("parts", F.array().cast(f"array<{PART}>"))
    role = F.coalesce("role", F.lit(""))
    body = F.array_join(F.transform(content, visited), "")
    attached = F.transform(F.filter(content, lambda p: p["kind"].isin(*TOKENS_PER_UNIT)),
                           lambda p: F.struct(p["kind"].alias("kind"), p["uri"].alias("uri"), expanded_tokens(p).alias("tokens")))
    rows = turns.select("conv_id", F.struct(F.col("turn"), role.alias("role"), body.alias("body"), attached.alias("attached")).alias("row"))

    def segments(row: Column) -> Column:
        head = F.concat(F.lit(OPEN + "turn:"), escaped(row["role"]), F.lit(CLOSE + "\n"))
        return F.array(F.struct(head.alias("text"), F.lit(False).alias("loss")),
                       F.struct(row["body"].alias("text"), (row["role"] == "assistant").alias("loss")),
                       F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")))

    return rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("rows")).select(
        "conv_id", F.flatten(F.transform("rows", segments)).alias("segments"), F.flatten(F.col("rows.attached")).alias("attachments"))


def formatted_text(segments: Column) -> Column:
    return F.array_join(segments["text"], "")


def loss_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between."""
    return unescaped(F.array_join(F.filter(segments, lambda s: s["loss"])["text"], ""))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text as structs of role and unescaped text; attachments stay placeholders."""
    ended = F.split(formatted, r"<\|end\|>\n")
    turns = F.slice(ended, F.lit(1), F.size(ended) - 1)
    start = len(OPEN + "turn:") + 1
    return F.transform(turns, lambda t: F.struct(
        unescaped(F.substr(t, F.lit(start), F.instr(t, F.lit(CLOSE + "\n")) - start)).alias("role"),
        unescaped(F.substr(t, F.instr(t, F.lit(CLOSE + "\n")) + len(CLOSE) + 1)).alias("text")))
