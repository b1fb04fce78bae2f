"""Streaming jobs equal their batch counterparts once the whole table has arrived, and a
restart from the same checkpoint neither loses nor repeats rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tabvec.plans import chat, films
from tabvec.streaming import chat as schat
from tabvec.streaming import questions as squestions
from tabvec.streaming import ratings as sratings
from tabvec.workspace import path_exists, run_dir
from tests.conftest import assert_same_bag, bag

CASES = {
    "stream_genre_ratings": (sratings.stream_genre_ratings, films.GENRE_RATINGS_SQL),
    "stream_film_rating_counts": (sratings.stream_film_rating_counts, sratings.STREAM_FILM_RATING_COUNTS_SQL),
    "stream_distinct_ratings": (sratings.stream_distinct_ratings, films.DISTINCT_RATINGS_SQL),
    "stream_reply_content": (schat.stream_reply_content, chat.REPLY_CONTENT_SQL),
    "stream_user_rating_stats": (sratings.stream_user_rating_stats, films.USER_RATING_STATS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(name, spark, data_dir, duck):
    job, sql = CASES[name]
    assert_same_bag(job(spark, data_dir), duck, sql)


def test_embed_questions_once_per_id(spark, data_dir, duck):
    got = squestions.stream_embed_questions(spark, data_dir).collect()
    ids = [r.id for r in got]
    assert len(ids) == len(set(ids))
    assert set(ids) == {r[0] for r in duck.execute(squestions.STREAM_EMBED_QUESTIONS_IDS_SQL).fetchall()}


def test_stream_answers_equal_batch_answers(spark, data_dir):
    s = {r.conv_id: (r.reply, r.ok) for r in schat.stream_answer_conversations(spark, data_dir).collect()}
    b = {r.conv_id: (r.reply, r.ok) for r in chat.answer_conversations(spark, data_dir).collect()}
    assert s == b


def _split_source(spark, data_dir, parts):
    """Ratings cut into several files in a folder made for the test, written one by one."""
    src = run_dir(spark, "t-stream-src")
    rows = films.read_table(spark, data_dir, "film_ratings").withColumn("_p", F.pmod(F.xxhash64("userId", "timestamp"), F.lit(parts)))
    return src, rows


def test_restart_neither_loses_nor_repeats(spark, data_dir, duck):
    src, rows = _split_source(spark, data_dir, 4)
    out, cp = run_dir(spark, "t-distinct"), run_dir(spark, "t-cp")
    partials, cp2 = run_dir(spark, "t-partials"), run_dir(spark, "t-cp")
    users, cp3 = run_dir(spark, "t-users"), run_dir(spark, "t-cp")
    for p in range(4):
        rows.filter(F.col("_p") == p).drop("_p").coalesce(1).write.mode("append").parquet(src)
        stream = spark.readStream.schema(rows.drop("_p").schema).parquet(src)
        sratings.start_distinct_ratings(stream, out, cp).awaitTermination()
        sratings.start_film_day_counts(stream, partials, cp2).awaitTermination()
        sratings.start_user_activity(stream, users, cp3).awaitTermination()
    got = spark.read.parquet(out).select("userId", "movieId", "rating", "timestamp").collect()
    assert bag(got) == bag(duck.execute(films.DISTINCT_RATINGS_SQL).fetchall())
    assert bag(sratings.user_activity(spark, users).collect()) == bag(duck.execute(films.USER_RATING_STATS_SQL).fetchall())
    counts = sratings.film_day_counts(spark, partials).collect()
    assert bag(counts) == bag(duck.execute(sratings.STREAM_FILM_RATING_COUNTS_SQL).fetchall())


def test_genre_stream_restarts_without_double_counting(spark, data_dir, duck):
    src, rows = _split_source(spark, data_dir, 3)
    out, cp = run_dir(spark, "t-genre"), run_dir(spark, "t-cp")
    f, l = films.read_table(spark, data_dir, "films"), films.read_table(spark, data_dir, "film_links")
    for p in range(3):
        rows.filter(F.col("_p") == p).drop("_p").coalesce(1).write.mode("append").parquet(src)
        stream = spark.readStream.schema(rows.drop("_p").schema).parquet(src)
        sratings.start_genre_ratings(stream, f, l, out, cp).awaitTermination()
    assert bag(spark.read.parquet(out).collect()) == bag(duck.execute(films.GENRE_RATINGS_SQL).fetchall())


def test_chat_stream_answers_after_turns_arrive_in_parts(spark, data_dir):
    from tabvec.operators.models import EchoChatModel

    turns = films.read_table(spark, data_dir, "chat_turns")
    src, out, cp = run_dir(spark, "t-turns"), run_dir(spark, "t-answers"), run_dir(spark, "t-cp")
    for p in range(3):
        turns.filter(F.pmod(F.xxhash64("conv_id", "turn", "content"), F.lit(3)) == p) \
            .coalesce(1).write.mode("append").parquet(src)
        stream = spark.readStream.schema(turns.schema).parquet(src)
        schat.start_answer_conversations(stream, EchoChatModel(), out, cp).awaitTermination()
    got = {r.conv_id: (r.reply, r.ok) for r in schat.latest_answers(spark, out).collect()}
    want = {r.conv_id: (r.reply, r.ok) for r in chat.answer_conversations(spark, data_dir).collect()}
    assert got == want


def test_seen_rows_are_kept_in_the_table_not_in_memory(spark):
    nan = float("nan")
    first = [(1, 2, 3.5, 10), (1, 2, 3.5, 10), (1, 2, None, None), (1, 3, nan, 10)]  # made up, like all rows here
    second = [(1, 2, None, None), (1, 2, 3.5, 10), (1, 3, nan, 10), (1, 2, 3.5, 11), (1, 2, 3.5, 11)]
    src, out, cp = run_dir(spark, "t-src"), run_dir(spark, "t-out"), run_dir(spark, "t-cp")
    for rows in (first, second):
        rows = spark.createDataFrame(rows, "userId long, movieId long, rating double, timestamp long")
        rows.coalesce(1).write.mode("append").parquet(src)
        sratings.start_distinct_ratings(spark.readStream.schema(rows.schema).parquet(src), out, cp).awaitTermination()
    assert bag(spark.read.parquet(out).drop("batch_id").collect()) == bag([*first[1:], (1, 2, 3.5, 11)])
    assert not path_exists(spark, f"{cp}/state")


def test_seen_questions_are_kept_in_the_table_not_in_memory(spark):
    schema = "id long, title string, body string"
    src, out, cp = run_dir(spark, "t-src"), run_dir(spark, "t-out"), run_dir(spark, "t-cp")
    for rows in ([(1, "a", "b"), (1, "later", "b"), (2, None, "b")], [(2, "late", "b"), (1, "late", "b"), (3, "c", "d")]):  # made up
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(src)
        squestions.start_embed_questions(spark.readStream.schema(schema).parquet(src), lambda texts: [[float(len(t))] for t in texts], out, cp).awaitTermination()
    got = {r.id: (r.embedding, r.ok) for r in spark.read.parquet(out).collect()}
    assert got == {1: ([3.0], True), 2: (None, False), 3: ([3.0], True)} and spark.read.parquet(out).count() == 3
    assert not path_exists(spark, f"{cp}/state")
