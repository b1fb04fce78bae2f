"""Conversations from unordered turn rows: ordered message lists and prompts for a chat model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def assemble(turns: DataFrame) -> DataFrame:
    """(conv_id, messages array<struct<role, content>>, n_messages) per conversation.

    Identical rows count once (``collect_set``, which also runs map-side, so the dedup and the
    grouping share one shuffle on conv_id). Messages are ordered by turn, then role and content
    with nulls first; gaps in turn numbers are ignored; role and content are kept unchanged."""
    grouped = turns.groupBy("conv_id").agg(
        F.array_sort(F.collect_set(F.struct("turn", "role", "content"))).alias("_turns")
    )
    messages = F.transform("_turns", lambda t: F.struct(t["role"].alias("role"), t["content"].alias("content")))
    return grouped.select("conv_id", messages.alias("messages"), F.size(messages).cast("int").alias("n_messages"))


def prompts(conversations: DataFrame) -> DataFrame:
    """Conversations cut after their last user message, roles trimmed and lower-cased.
    Conversations without a user message are dropped."""
    norm = F.transform(
        "messages", lambda m: F.struct(F.lower(F.trim(m["role"])).alias("role"), m["content"].alias("content"))
    )
    with_norm = conversations.select("conv_id", norm.alias("m"))
    from_end = F.array_position(F.reverse(F.transform("m", lambda x: x["role"])), F.lit("user"))
    cut = F.size("m") - from_end + 1
    kept = with_norm.filter(from_end > 0).select("conv_id", F.slice("m", 1, cut).alias("messages"))
    return kept.withColumn("n_messages", F.size("messages").cast("int"))
