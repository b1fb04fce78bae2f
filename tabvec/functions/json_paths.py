"""Reading stored model responses (JSON text) with Spark's JSON parser."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Only the path that is read: choices[].message.content.
RESPONSE_SCHEMA = "choices array<struct<message:struct<content:string>>>"


def parse_response(c: Column | str) -> Column:
    """Parsed response struct; null unless the text is one valid JSON document and nothing else.

    The text is read as the only element of an array, as the parser ignores what follows a document."""
    alone = F.concat(F.lit("["), F.col(c) if isinstance(c, str) else c, F.lit("]"))
    parsed = F.from_json(alone, f"array<struct<{RESPONSE_SCHEMA.replace(' ', ':', 1)}>>", {"allowSingleQuotes": "false"})
    return F.when(F.size(parsed) == 1, F.get(parsed, 0))


def reply_text(parsed: Column) -> Column:
    """``choices[0].message.content``; null when any step is missing or the JSON is invalid."""
    return F.get(parsed["choices"], 0)["message"]["content"]


def choice_count(parsed: Column) -> Column:
    """Length of ``choices``; null when the response is invalid or has no choices array."""
    choices = parsed["choices"]
    return F.when(choices.isNotNull(), F.size(choices)).cast("int")
