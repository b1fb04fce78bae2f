from pyspark.sql import functions as F

import corpus_pipeline
from tabvec.operators.materialize import materialize


def test_stages_keep_clean_documents_and_columns(spark, data_dir):
    docs = start = spark.read.parquet(f"{data_dir}/documents.parquet")
    left = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir), name)
        assert docs.dtypes == start.dtypes
        left.append(docs.count())
    assert left[1] == start.where(r"text rlike '\\p{L}'").count()
    assert left[0] >= left[1] > left[2] >= left[3] > 0.5 * left[0]
    assert docs.where("text is null or text = ''").count() == 0
    pieces = corpus_pipeline.pack_windows(spark, docs, data_dir)
    assert pieces.select("id").distinct().count() == docs.select("doc_id").distinct().count()


def test_rows_without_language_go_and_repeated_rows_count_once(spark, data_dir):
    """The added rows are made up: tables of numbers with one letter, and clean documents delivered three times."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    made = docs.limit(20).withColumn("doc_id", F.col("doc_id") + 10_000_000).withColumn("text", F.concat(F.repeat(F.lit("12 3.5 7\n"), 40), F.lit("x"))).withColumn("lang", F.lit(None).cast("string"))
    clean = docs.where("n_chars > 200 and lang is not null").limit(50)
    rows = materialize(docs.join(clean, "doc_id", "left_anti").select(docs.columns).unionByName(clean).unionByName(clean).unionByName(clean).unionByName(made), "rows")
    kept = materialize(corpus_pipeline.keep_written_language(spark, rows, data_dir), "kept")
    assert kept.where("doc_id >= 10000000").count() == 0
    assert kept.count() == kept.select("doc_id").distinct().count()
    assert clean.join(kept, "doc_id", "left_anti").count() == 0
    assert corpus_pipeline.keep_written_language(spark, rows.limit(0), data_dir).count() == 0
