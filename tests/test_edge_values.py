"""Values that the stored tables lack but a user may have."""

from pyspark.sql import functions as F

from tabvec.functions.json_paths import parse_response, reply_text
from tabvec.functions.scalars import lenient_int, trailing_year
from tabvec.plans.pages import page_chunk_stats


def test_only_one_valid_json_document_is_a_response(spark):
    good = '{"choices":[{"message":{"content":"a"}}]}'
    rows = [(good,), (good + "\n",), (good + " tail",), (good + "," + good,), (good.replace('"', "'"),), (good[:9],), (None,)]
    got = spark.createDataFrame(rows, "x string").select(reply_text(parse_response("x"))).collect()
    assert [r[0] for r in got] == ["a", "a", None, None, None, None, None]


def test_a_line_feed_ends_no_number_and_no_title(spark):
    row = spark.createDataFrame([("30\n", "X (1999)\n")], "a string, t string").select(lenient_int("a"), trailing_year("t")).first()
    assert tuple(row) == (None, None)


def test_chunk_stats_cover_every_page(spark, data_dir):
    got = page_chunk_stats(spark, data_dir)
    assert got.count() == spark.read.parquet(f"{data_dir}/web_pages.parquet").count()
    assert got.where((F.col("n_chunks") > 0) & ~F.col("max_chars").between(1, 500)).count() == 0
    assert got.where((F.col("n_chunks") == 0) & F.col("min_chars").isNotNull()).count() == 0
