"""Jobs over the exported question vectors ``question_vectors (id string, embedding array<string>)``:
validation, dimension audit, JSON rendering and exact nearest-neighbour search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabvec.operators.knn_regions import knn_by_region
from tabvec.operators.materialize import materialize
from tabvec.operators.vectors import dimension_counts, quarantine, tag_records, to_export_json, valid_vectors
from tabvec.sources.parquet import write_parquet
from tabvec.sources.tables import read_table
from tabvec.workspace import run_dir

DIMENSIONS = 768
LINK_TEMPLATE = "https://questions.example/questions/{id}"


def checked_vectors(records: DataFrame, dimensions: int = DIMENSIONS) -> tuple[DataFrame, DataFrame]:
    """Validate export records once: returns (valid vectors, quarantine). The tagged records are
    written first so both outputs read them instead of parsing the records twice."""
    tagged = materialize(tag_records(records, dimensions), "tagged_vectors")
    return valid_vectors(tagged), quarantine(tagged)


def load_valid_vectors(spark: SparkSession, data_dir: str, dimensions: int = DIMENSIONS,
                       reused: bool = True) -> DataFrame:
    """Valid vectors of ``question_vectors``; written to the shared folder first when the
    caller reads them more than once (``reused``), so they are validated once."""
    valid = valid_vectors(tag_records(read_table(spark, data_dir, "question_vectors"), dimensions))
    return materialize(valid, "valid_vectors") if reused else valid


def scan_embeddings_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and validate export records; store the quarantine with reasons, return valid vectors."""
    valid, bad = checked_vectors(read_table(spark, data_dir, "question_vectors"))
    write_parquet(bad, run_dir(spark, "vector_quarantine"))
    return valid


def vector_quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many export records are quarantined, per reason (id, null, dimension, element, conflict)."""
    _, bad = checked_vectors(read_table(spark, data_dir, "question_vectors"))
    return bad.groupBy("reason").agg(F.count(F.lit(1)).alias("n_records"))


def filter_embedded(spark: SparkSession, data_dir: str) -> DataFrame:
    records = read_table(spark, data_dir, "question_vectors")
    return records.filter(F.col("embedding").isNotNull()).select("id", "embedding")


def vector_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimension_counts(read_table(spark, data_dir, "question_vectors"))


def embedding_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_export_json(load_valid_vectors(spark, data_dir, reused=False))


def exact_neighbours(vectors: DataFrame, k: int, metric: str) -> DataFrame:
    """Every vector searched against all vectors (itself included)."""
    corpus = vectors.select("id", F.col("embedding").alias("vector"))
    queries = vectors.select(F.col("id").alias("query_id"), F.col("embedding").alias("vector"))
    return knn_by_region(corpus, queries, k=k, metric=metric)


def knn_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    return exact_neighbours(load_valid_vectors(spark, data_dir), k=20, metric="dot")


def knn_exact_l2(spark: SparkSession, data_dir: str) -> DataFrame:
    return exact_neighbours(load_valid_vectors(spark, data_dir), k=20, metric="l2")


def link_neighbours(neighbours: DataFrame, template: str = LINK_TEMPLATE) -> DataFrame:
    url = F.replace(F.lit(template), F.lit("{id}"), F.col("id").cast("string"))
    return neighbours.select("query_id", "rank", "id", url.alias("url"))


def neighbour_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return link_neighbours(exact_neighbours(load_valid_vectors(spark, data_dir), k=10, metric="dot"))


def titles_by_id(questions: DataFrame) -> DataFrame:
    """One title per question id (the smallest if its rows disagree)."""
    return questions.groupBy("id").agg(F.min("title").alias("title"))


def neighbour_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    hits = exact_neighbours(load_valid_vectors(spark, data_dir), k=20, metric="dot")
    titles = titles_by_id(read_table(spark, data_dir, "questions"))
    q_titles = titles.select(F.col("id").alias("query_id"), F.col("title").alias("query_title"))
    return (
        hits.join(q_titles, "query_id", "left").join(titles, "id", "left")
        .select("query_id", "query_title", "rank", "id", "title", "score")
    )


VALID_VECTORS_SQL = r"""
    SELECT id, min(vec) AS embedding FROM (
      SELECT DISTINCT id, vec FROM (
        SELECT TRY_CAST(trim(id) AS BIGINT) AS id,
               list_transform(embedding, lambda e: TRY_CAST(trim(e) AS FLOAT)) AS vec,
               embedding
        FROM question_vectors
        WHERE regexp_full_match(trim(id), '[+-]?[0-9]+') AND embedding IS NOT NULL
          AND len(embedding) = 768
          AND list_bool_and(list_transform(embedding, lambda e:
                coalesce(regexp_full_match(trim(e), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                         AND isfinite(TRY_CAST(trim(e) AS FLOAT)), false)))
      ) p WHERE id IS NOT NULL
    ) d GROUP BY id HAVING count(*) = 1
"""

SCAN_EMBEDDINGS_JSONL_SQL = VALID_VECTORS_SQL

FILTER_EMBEDDED_SQL = "SELECT id, embedding FROM question_vectors WHERE embedding IS NOT NULL"

VECTOR_DIMENSIONS_SQL = """
SELECT CAST(len(embedding) AS INTEGER) AS dimension, count(*) AS n_rows FROM question_vectors GROUP BY 1
"""

_PAIR_SCORES_SQL = """
    SELECT q.id AS query_id, c.id AS id,
      list_reduce(list_prepend(0.0::DOUBLE, list_transform(range(1, 769), lambda i:
          {term})), lambda a, b: a + b) AS s
    FROM v q, v c
"""


def knn_sql(k: int, metric: str) -> str:
    if metric == "dot":
        term, score, order = "CAST(q.embedding[i] AS DOUBLE) * CAST(c.embedding[i] AS DOUBLE)", "s", "score DESC"
    else:
        term = "(CAST(q.embedding[i] AS DOUBLE) - CAST(c.embedding[i] AS DOUBLE)) * (CAST(q.embedding[i] AS DOUBLE) - CAST(c.embedding[i] AS DOUBLE))"
        score, order = "sqrt(s)", "score ASC"
    return f"""
WITH v AS ({VALID_VECTORS_SQL}),
p AS (SELECT query_id, id, {score} AS score FROM ({_PAIR_SCORES_SQL.format(term=term)}) x),
r AS (SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY {order}, id) - 1 AS INTEGER) AS rank,
             id, score FROM p)
SELECT query_id, rank, id, score FROM r WHERE rank < {k}
"""


KNN_EXACT_SQL = knn_sql(20, "dot")
KNN_EXACT_L2_SQL = knn_sql(20, "l2")
NEIGHBOUR_LINKS_SQL = f"""
SELECT query_id, rank, id, 'https://questions.example/questions/' || CAST(id AS VARCHAR) AS url
FROM ({knn_sql(10, "dot")}) k
"""
NEIGHBOUR_TITLES_SQL = f"""
WITH k AS ({KNN_EXACT_SQL}), t AS (SELECT id, min(title) AS title FROM questions GROUP BY id)
SELECT k.query_id, qt.title AS query_title, k.rank, k.id, t.title, k.score
FROM k LEFT JOIN t qt ON k.query_id = qt.id LEFT JOIN t ON k.id = t.id
"""
EMBEDDING_TO_JSON_SQL = f"""
SELECT id, to_json({{'id': CAST(id AS VARCHAR), 'embedding': list_transform(embedding, lambda x: CAST(x AS VARCHAR))}}) AS record
FROM ({VALID_VECTORS_SQL}) v
"""

_ELEMENT_OK = (
    "coalesce(regexp_full_match(trim(e), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
    "AND isfinite(TRY_CAST(trim(e) AS FLOAT)), false)"
)
VECTOR_QUARANTINE_SUMMARY_SQL = f"""
WITH t AS (
  SELECT id AS raw_id, embedding,
    CASE WHEN regexp_full_match(trim(id), '[+-]?[0-9]+') THEN TRY_CAST(trim(id) AS BIGINT) END AS vid,
    list_transform(embedding, lambda e: TRY_CAST(trim(e) AS FLOAT)) AS vec
  FROM question_vectors),
r AS (
  SELECT *, CASE WHEN vid IS NULL THEN 'id' WHEN embedding IS NULL THEN 'null'
                 WHEN len(embedding) <> 768 THEN 'dimension'
                 WHEN NOT list_bool_and(list_transform(embedding, lambda e: {_ELEMENT_OK})) THEN 'element' END AS reason
  FROM t),
c AS (SELECT vid FROM (SELECT DISTINCT vid, vec FROM r WHERE reason IS NULL) d GROUP BY vid HAVING count(*) > 1)
SELECT reason, count(*) AS n_records FROM (
  SELECT reason FROM r WHERE reason IS NOT NULL
  UNION ALL SELECT 'conflict' FROM r WHERE reason IS NULL AND vid IN (SELECT vid FROM c)) q
GROUP BY reason
"""
