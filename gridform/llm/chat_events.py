"""Chat logs rebuilt from their events and formatted for training.

A log row is an event of one message: ``message`` starts it, ``delta`` appends
streamed text, ``edit`` replaces what it says so far, and ``regenerate`` starts
it anew and makes all later messages of that time void. Events are folded
into final messages per message, so a long conversation is spread over tasks
until its text is put together. Everything is DataFrame operations.

The format marks each turn as ``<|im_start|>role`` line break text
``<|im_end|>`` line break. A backslash goes before every backslash, before
the bar of ``<|`` and before a line break in a role, so that no text can pass
for a control string and every text can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

START, END = "<|im_start|>", "<|im_end|>\n"
RESETS = ["message", "edit", "regenerate"]


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\([\s\S])", "$1")


def final_messages(events: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``role``, ``text`` of each message that the log ends with.

    ``events`` has ``conv_id``, ``turn`` (place of the message), ``seq`` (order
    of the log), ``kind``, ``role`` and ``text``. Null roles and texts are
    empty. Events with equal ``seq`` are taken in the order of kind, then text.
    The role is that of the last event that names one.
    """
    step = F.struct("seq", F.when(F.col("kind").isin(RESETS), 0).otherwise(1).alias("rank"), "role", F.coalesce("text", F.lit("")).alias("text"))
    folded = (
        events.groupBy("conv_id", "turn")
        .agg(F.sort_array(F.collect_list(step)).alias("steps"), F.max(F.when(F.col("kind") == "regenerate", F.col("seq"))).alias("regenerated"), F.max("seq").alias("last"))
        .withColumn("from", F.greatest(F.lit(1), F.array_position(F.reverse(F.transform("steps", lambda s: s["rank"])), 0)))
        .withColumn("live", F.when(F.array_contains(F.transform("steps", lambda s: s["rank"]), 0), F.slice("steps", -F.col("from"), F.col("from"))).otherwise(F.col("steps")))
    )
    earlier = W.partitionBy("conv_id").orderBy("turn").rowsBetween(W.unboundedPreceding, -1)
    void = F.coalesce(F.max("regenerated").over(earlier) > F.col("last"), F.lit(False))
    roles = F.filter(F.transform("steps", lambda s: s["role"]), lambda r: r.isNotNull())
    return folded.withColumn("void", void).where(~F.col("void")).select(
        "conv_id", "turn",
        F.coalesce(F.try_element_at(roles, F.lit(-1)), F.lit("")).alias("role"),
        F.array_join(F.transform("live", lambda s: s["text"]), "").alias("text"),
    )


def formatted(messages: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """``conv_id``, ``formatted`` and ``parts`` of each conversation.

    ``parts`` is the formatted text cut at the edges of the loss mask: an array
    of (text, loss), whose texts join to ``formatted``. The loss covers what
    the role ``learn_from`` says and no control string. Messages go by turn.
    """
    role = F.replace(escape(F.col("role")), F.lit("\n"), F.lit("\\\n"))
    head = F.concat(F.lit(START), role, F.lit("\n"))
    parts = F.array(
        F.struct(head.alias("text"), F.lit(False).alias("loss")),
        F.struct(escape(F.col("text")).alias("text"), (F.col("role") == learn_from).alias("loss")),
        F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")),
    )
    turns = messages.select("conv_id", "turn", parts.alias("parts")).groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "parts"))).alias("turns"))
    joined = turns.select("conv_id", F.flatten(F.transform("turns", lambda t: t["parts"])).alias("parts"))
    return joined.select("conv_id", F.array_join(F.transform("parts", lambda p: p["text"]), "").alias("formatted"), "parts")


def parsed_turns(text: Column) -> Column:
    """Array of (role, text) read back from a formatted conversation."""
    body = F.split(text, r"<\|im_start\|>")
    head = r"^(?:[^\\\n]++|\\[\s\S])*+"

    def turn(part: Column) -> Column:
        role = F.regexp_extract(part, head, 0)
        said = F.substring(part, F.length(role) + 2, F.length(part) - F.length(role) - 1 - len(END))
        return F.struct(unescape(role).alias("role"), unescape(said).alias("text"))

    return F.transform(F.slice(body, 2, F.greatest(F.size(body) - 1, F.lit(0))), turn)


def loss_text(parts: Column) -> Column:
    """All text under the loss mask as it was said."""
    return F.array_join(F.transform(F.filter(parts, lambda p: p["loss"]), lambda p: unescape(p["text"])), "")


def whole_turns(rows: DataFrame) -> DataFrame:
    """Events for a table that has a row for each whole turn (``conv_id``, ``turn``, ``role``, ``text``).

    Every row is a message of its own, repeated rows and repeated or null turn
    numbers too; these go by role, then text.
    """
    place = F.row_number().over(W.partitionBy("conv_id").orderBy("turn", "role", "text"))
    return rows.select("conv_id", place.alias("turn"), "role", "text").withColumns({"seq": F.col("turn"), "kind": F.lit("message")})
