"""Streaming chat jobs: reply extraction, and answering conversations as turns arrive."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tabvec.operators.models import EchoChatModel, first_choice_content
from tabvec.plans.chat import extract_replies
from tabvec.streaming.sources import stream_table
from tabvec.workspace import run_dir


def start_reply_content(replies: DataFrame, out_path: str, checkpoint: str):
    """Extract reply text row by row into a Parquet file sink; invalid JSON gives nulls."""
    return extract_replies(replies).writeStream.format("parquet").option("path", out_path) \
        .option("checkpointLocation", checkpoint).outputMode("append").trigger(availableNow=True).start()


def stream_reply_content(spark: SparkSession, data_dir: str) -> DataFrame:
    out, cp = run_dir(spark, "stream_replies"), run_dir(spark, "checkpoint")
    start_reply_content(stream_table(spark, data_dir, "chat_replies"), out, cp).awaitTermination()
    return spark.read.parquet(out).select("reply_id", "conv_id", "content", "n_choices")


ANSWER_SCHEMA = T.StructType([
    T.StructField("conv_id", T.LongType()),
    T.StructField("n_turns", T.IntegerType()),
    T.StructField("n_messages", T.IntegerType()),
    T.StructField("reply", T.StringType()),
    T.StructField("ok", T.BooleanType()),
    T.StructField("error", T.StringType()),
])
_TURNS_STATE = T.StructType([
    T.StructField("turns", T.StringType()),
    T.StructField("answered", T.StringType()),
])


def _prompt(turns: list[tuple]) -> list[dict]:
    """Ordered messages cut after the last user message (roles trimmed, lower-cased)."""
    ordered = sorted(turns, key=lambda t: (t[0], t[1], t[2] is not None, t[2] or ""))
    messages = [{"role": r.strip().lower(), "content": c} for _, r, c in ordered]
    last = max((i for i, m in enumerate(messages) if m["role"] == "user"), default=-1)
    return messages[: last + 1]


def _answerer(model: Callable):
    def answer(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        stored, answered = state.get if state.exists else ("[]", None)
        known = {tuple(t) for t in json.loads(stored)}
        for pdf in frames:
            for turn, role, content in zip(pdf["turn"], pdf["role"], pdf["content"]):
                known.add((int(turn), role, None if content is None or content != content else content))
        messages = _prompt(list(known))
        prompt_key = hashlib.sha256(json.dumps(messages).encode("utf-8")).hexdigest() if messages else None
        turns = json.dumps(sorted(known, key=lambda t: (t[0], t[1], t[2] is not None, t[2] or "")))
        state.update((turns, prompt_key or answered))
        if prompt_key is None or prompt_key == answered:
            return  # no user message yet, or the prompt is unchanged since the last answer
        try:
            reply, ok, error = first_choice_content(model(messages)), True, None
        except Exception as e:  # recorded, never retried; the stream goes on
            reply, ok, error = None, False, f"{type(e).__name__}: {e}"
        yield pd.DataFrame([{"conv_id": key[0], "n_turns": len(known), "n_messages": len(messages),
                             "reply": reply, "ok": ok, "error": error}])

    return answer


def start_answer_conversations(turns: DataFrame, model: Callable, out_path: str, checkpoint: str):
    """Each conversation's distinct turns are kept in its state; whenever new turns arrive the
    prompt is rebuilt and answered once, and the answer appended to a Parquet file sink."""
    answers = turns.groupBy("conv_id").applyInPandasWithState(
        _answerer(model), ANSWER_SCHEMA, _TURNS_STATE, "append", GroupStateTimeout.NoTimeout
    )
    return answers.writeStream.format("parquet").option("path", out_path) \
        .option("checkpointLocation", checkpoint).outputMode("append").trigger(availableNow=True).start()


def latest_answers(spark: SparkSession, path: str) -> DataFrame:
    """The newest answer per conversation (the one built from the most turns)."""
    answers = spark.read.schema(ANSWER_SCHEMA).parquet(path)
    rn = F.row_number().over(Window.partitionBy("conv_id").orderBy(F.desc("n_turns")))
    return answers.withColumn("_rn", rn).filter("_rn = 1").select("conv_id", "reply", "ok", "error")


def stream_answer_conversations(spark: SparkSession, data_dir: str, model: Callable | None = None) -> DataFrame:
    out, cp = run_dir(spark, "stream_answers"), run_dir(spark, "checkpoint")
    start_answer_conversations(stream_table(spark, data_dir, "chat_turns"), model or EchoChatModel(), out, cp) \
        .awaitTermination()
    return latest_answers(spark, out)
