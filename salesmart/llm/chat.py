"""Chat logs to training text: final messages from event logs, rendered with a loss mask.

Everything is a DataFrame expression. A turn is rendered as

    ### <role>: <text></turn>

and a backslash before a character takes away its meaning, so control strings inside roles and texts
are told from real ones and come back unchanged when the text is parsed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE = "### ", "</turn>\n"


def fold_events(log: DataFrame) -> DataFrame:
    """Final messages from a log of `conv_id`, `seq`, `kind`, `role`, `text`.

    Events of a conversation apply in order of `seq`. `message` opens a message; the others change
    the one last opened: `delta` appends a streamed piece, `edit` replaces the text and `regenerate`
    drops it, so that later deltas build it anew. Null texts are empty. Events before the first
    message belong to a message without a role. Events with equal `seq` apply in order of role and text;
    messages are never merged. Returns `conv_id`, `message` (from 1), `role`, `text`.
    """
    order = Window.partitionBy("conv_id").orderBy("seq", F.col("kind") != "message", "role", "text")
    opens = F.coalesce(F.col("kind") == "message", F.lit(False))
    starts = F.coalesce(F.col("kind") != "delta", F.lit(True))
    numbered = log.select(
        "conv_id",
        F.row_number().over(order).alias("at"),
        F.sum(opens.cast("long")).over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("message"),
        starts.alias("starts"),
        F.when(opens, F.col("role")).alias("role"),
        F.when(F.col("kind") == "regenerate", "").otherwise(F.coalesce("text", F.lit(""))).alias("text"),
    )
    folded = numbered.groupBy("conv_id", "message").agg(
        F.max("role").alias("role"),
        F.max(F.when(F.col("starts"), F.col("at"))).alias("from"),
        F.sort_array(F.collect_list(F.struct("at", "text"))).alias("parts"),
    )
    live = F.filter("parts", lambda p: p["at"] >= F.coalesce(F.col("from"), F.lit(0)))
    return folded.select("conv_id", "message", "role", F.array_join(F.transform(live, lambda p: p["text"]), "").alias("text"))


def escape(text: Column) -> Column:
    """Puts a backslash into control strings and before every backslash, so that none is left whole."""
    plain = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.replace(F.regexp_replace(plain, "(?<=##)#", r"\\#"), F.lit("</turn>"), F.lit("<\\/turn>"))


def unescape(text: Column) -> Column:
    """Undoes `escape`."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def render(messages: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """One row per conversation: `conv_id`, `formatted`, and `segments` (`text`, `loss`).

    The segments joined are the formatted text; those with `loss` are what a model learns to write:
    the texts of the role `learn_from`. A conversation's turns are gathered, since they form one text.
    """
    role = F.replace(escape(F.coalesce("role", F.lit(""))), F.lit(":"), F.lit("\\:"))
    pieces = F.array(
        F.struct(F.concat(F.lit(OPEN), role, F.lit(": ")).alias("text"), F.lit(False).alias("loss")),
        F.struct(escape(F.col("text")).alias("text"), F.coalesce(F.col("role") == learn_from, F.lit(False)).alias("loss")),
        F.struct(F.lit(CLOSE).alias("text"), F.lit(False).alias("loss")),
    )
    turns = messages.select("conv_id", F.struct("message", pieces.alias("pieces")).alias("turn"))
    gathered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    segments = gathered.select("conv_id", F.flatten(F.transform("turns", lambda t: t["pieces"])).alias("segments"))
    return segments.select("conv_id", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"), "segments")


def parse(formatted: Column) -> Column:
    """The turns of a formatted text: an array of `role` and `text`."""
    head = r"(?s)^### ((?:[^\\:]|\\.)*+): (.*)$"
    turns = F.slice(F.split(formatted, CLOSE), 1, F.size(F.split(formatted, CLOSE)) - 1)
    return F.transform(
        turns,
        lambda t: F.struct(
            unescape(F.regexp_extract(t, head, 1)).alias("role"), unescape(F.regexp_extract(t, head, 2)).alias("text")
        ),
    )


def learned_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped and joined."""
    return unescape(F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: s["text"]), ""))
