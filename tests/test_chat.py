"""Chat jobs: assembling, cutting, extracting replies, and calling a model once per conversation."""

from __future__ import annotations

import pytest

from tabvec.operators.models import first_choice_content
from tabvec.plans import chat
from tests.conftest import assert_same_bag

CASES = {
    "assemble_messages": (chat.assemble_messages, chat.ASSEMBLE_MESSAGES_SQL),
    "chat_prompts": (chat.chat_prompts, chat.CHAT_PROMPTS_SQL),
    "reply_content": (chat.reply_content, chat.REPLY_CONTENT_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(name, spark, data_dir, duck):
    job, sql = CASES[name]
    assert_same_bag(job(spark, data_dir), duck, sql)


class Flaky:
    """Made-up chat model for the test: fails for conversations whose last message mentions 'a'."""

    def __call__(self, messages):
        if "a" in (messages[-1]["content"] or ""):
            raise ConnectionError("reset by peer")
        return {"choices": [{"message": {"content": str(len(messages))}}]}


def test_answers_one_row_per_prompt(spark, data_dir, duck):
    got = chat.answer_conversations(spark, data_dir)
    assert_same_bag(got.select("conv_id", "ok"), duck, chat.ANSWERED_CONVERSATIONS_SQL)


def test_failures_are_recorded(spark, data_dir):
    rows = {r.conv_id: r for r in chat.chat_complete(spark, data_dir, Flaky()).collect()}
    prompts = {r.conv_id: r for r in chat.chat_prompts(spark, data_dir).collect()}
    assert set(rows) == set(prompts)
    for cid, r in rows.items():
        last = prompts[cid].messages[-1]["content"] or ""
        if "a" in last:
            assert r.ok is False and r.reply is None and r.error.startswith("ConnectionError")
        else:
            assert r.ok and r.reply == str(prompts[cid].n_messages)


def test_reply_content_agrees_with_python_parser(spark, data_dir):
    import json
    for r in chat.reply_content(spark, data_dir).join(
        chat.read_table(spark, data_dir, "chat_replies"), ["reply_id", "conv_id"]
    ).collect():
        try:
            want = first_choice_content(r.response) if r.response is not None else None
        except json.JSONDecodeError:
            want = None
        assert r.content == want
