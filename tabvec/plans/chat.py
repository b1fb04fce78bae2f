"""Chat jobs over ``chat_turns (conv_id, turn, role, content)`` and stored responses
``chat_replies (reply_id, conv_id, response, received_at)``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tabvec.functions.json_paths import choice_count, parse_response, reply_text
from tabvec.operators.conversations import assemble, prompts
from tabvec.operators.models import EchoChatModel, complete_chats
from tabvec.sources.parquet import write_parquet
from tabvec.sources.tables import read_table
from tabvec.workspace import run_dir


def assemble_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return assemble(read_table(spark, data_dir, "chat_turns"))


def chat_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    return prompts(assemble(read_table(spark, data_dir, "chat_turns")))


def chat_complete(spark: SparkSession, data_dir: str, model: Callable | None = None,
                  calls_per_second: float | None = None) -> DataFrame:
    """Next assistant message per prompt conversation from a pluggable chat model.

    The answers are stored before they are returned, so using them twice calls the model once."""
    return answer_conversations(spark, data_dir, model, calls_per_second)


def answer_conversations(spark: SparkSession, data_dir: str, model: Callable | None = None,
                         calls_per_second: float | None = None) -> DataFrame:
    """The whole chat job: prompts to the model once each, replies stored as a table."""
    out = run_dir(spark, "answers")
    done = complete_chats(chat_prompts(spark, data_dir), "messages", model or EchoChatModel(), calls_per_second)
    write_parquet(done.select("conv_id", "reply", "ok", "error"), out)
    return spark.read.parquet(out)


def extract_replies(replies: DataFrame) -> DataFrame:
    parsed = parse_response("response")
    return replies.select("reply_id", "conv_id", reply_text(parsed).alias("content"),
                          choice_count(parsed).alias("n_choices"))


def reply_content(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_replies(read_table(spark, data_dir, "chat_replies"))


ASSEMBLE_MESSAGES_SQL = """
SELECT conv_id, list({'role': role, 'content': content} ORDER BY turn, role, content NULLS FIRST) AS messages,
       CAST(count(*) AS INTEGER) AS n_messages
FROM (SELECT DISTINCT conv_id, turn, role, content FROM chat_turns) t GROUP BY conv_id
"""

CHAT_PROMPTS_SQL = """
WITH a AS (
  SELECT conv_id, list({'role': lower(trim(role)), 'content': content} ORDER BY turn, role, content NULLS FIRST) AS m
  FROM (SELECT DISTINCT conv_id, turn, role, content FROM chat_turns) t GROUP BY conv_id),
c AS (SELECT conv_id, m, list_transform(m, lambda x: x.role) AS roles FROM a)
SELECT conv_id, m[1:len(m) - list_position(list_reverse(roles), 'user') + 1] AS messages,
       CAST(len(m) - list_position(list_reverse(roles), 'user') + 1 AS INTEGER) AS n_messages
FROM c WHERE list_contains(roles, 'user')
"""

REPLY_CONTENT_SQL = """
SELECT reply_id, conv_id,
  CASE WHEN json_valid(response) THEN json_extract_string(response, '$.choices[0].message.content') END AS content,
  CASE WHEN json_valid(response) AND json_type(response, '$.choices') = 'ARRAY'
       THEN CAST(json_array_length(response, '$.choices') AS INTEGER) END AS n_choices
FROM chat_replies
"""

ANSWERED_CONVERSATIONS_SQL = f"SELECT conv_id, true AS ok FROM ({CHAT_PROMPTS_SQL}) p"
