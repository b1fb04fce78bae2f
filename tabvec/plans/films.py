"""Film rating jobs: the genre ETL and its variants, joins, per-film and per-user summaries.

Tables: ``films (movieId, title, genres)``, ``film_ratings (userId, movieId, rating,
timestamp)``, ``film_links (movieId, imdbId, tmdbId)``. Repeated rows are kept everywhere
unless a job says otherwise, so joins multiply them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabvec.functions.scalars import first_paren_year, trailing_year
from tabvec.operators.materialize import materialize
from tabvec.operators.ratings import mean_of, weighted_film_sums
from tabvec.sources.parquet import write_parquet
from tabvec.sources.tables import read_table
from tabvec.workspace import run_dir

VALID_RATINGS = [x / 2 for x in range(1, 11)]  # half stars 0.5 .. 5.0

# DuckDB spelling of the lenient integer rule on a text expression X (see functions.scalars).
LENIENT_INT_SQL = (
    "CASE WHEN regexp_full_match(trim(X), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)') THEN "
    "TRY_CAST(regexp_extract(trim(X), '^([+-]?)', 1) || "
    "CASE WHEN regexp_extract(trim(X), '^[+-]?([0-9]*)', 1) = '' THEN '0' "
    "ELSE regexp_extract(trim(X), '^[+-]?([0-9]*)', 1) END AS INTEGER) END"
)
_FIRST_PAREN_SQL = LENIENT_INT_SQL.replace(
    "X", "string_split(string_split(title, '(')[2], ')')[1]"
)
_TRAILING_SQL = (
    "CASE WHEN regexp_matches(title, '\\(([0-9]{4})\\) *$') "
    "THEN CAST(regexp_extract(title, '\\(([0-9]{4})\\) *$', 1) AS INTEGER) END"
)


def _tables(spark: SparkSession, data_dir: str):
    return (
        read_table(spark, data_dir, "films"),
        read_table(spark, data_dir, "film_ratings"),
        read_table(spark, data_dir, "film_links"),
    )


# ---------------------------------------------------------------- genre ETL

def genre_mean_ratings(films: DataFrame, ratings: DataFrame, links: DataFrame, year=first_paren_year) -> DataFrame:
    """Mean rating per exact genres string over the films x ratings x links join, year > 2000."""
    rows = weighted_film_sums(films, ratings, links, year=year)
    return rows.groupBy("genres").agg(mean_of().alias("avg_rating"))


def per_genre_mean_ratings(films: DataFrame, ratings: DataFrame, links: DataFrame) -> DataFrame:
    """Mean rating per single genre: each joined rating counts once per distinct genre of its film."""
    rows = weighted_film_sums(films, ratings, links)
    pieces = F.array_distinct(F.filter(F.split("genres", r"\|"), lambda g: g != ""))
    exploded = rows.select(F.explode(pieces).alias("genre"), "rating_sum", "n_ratings")
    return exploded.groupBy("genre").agg(
        F.sum("n_ratings").cast("bigint").alias("n_ratings"), mean_of().alias("avg_rating")
    )


def genre_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The film ETL: mean rating per genre string for films after 2000, stored as Parquet."""
    films, ratings, links = _tables(spark, data_dir)
    out = run_dir(spark, "genre_ratings")
    write_parquet(genre_mean_ratings(films, ratings, links), out)
    return spark.read.parquet(out)


def genre_ratings_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    films, ratings, links = _tables(spark, data_dir)
    out = run_dir(spark, "genre_ratings_per_genre")
    write_parquet(per_genre_mean_ratings(films, ratings, links), out)
    return spark.read.parquet(out)


def genre_ratings_trailing_year(spark: SparkSession, data_dir: str) -> DataFrame:
    films, ratings, links = _tables(spark, data_dir)
    out = run_dir(spark, "genre_ratings_trailing_year")
    write_parquet(genre_mean_ratings(films, ratings, links, year=trailing_year), out)
    return spark.read.parquet(out)


_JOINED_SQL = """
    SELECT f.movieId, f.title, f.genres, r.rating
    FROM films f JOIN film_ratings r ON f.movieId = r.movieId
                 JOIN film_links l ON f.movieId = l.movieId
"""

GENRE_RATINGS_SQL = f"""
SELECT genres, avg(rating) AS avg_rating
FROM ({_JOINED_SQL}) j
WHERE {_FIRST_PAREN_SQL} > 2000
GROUP BY genres
"""

GENRE_RATINGS_TRAILING_YEAR_SQL = f"""
SELECT genres, avg(rating) AS avg_rating
FROM ({_JOINED_SQL}) j
WHERE {_TRAILING_SQL} > 2000
GROUP BY genres
"""

GENRE_RATINGS_PER_GENRE_SQL = f"""
WITH j AS (SELECT row_number() OVER () AS rid, genres, rating
           FROM ({_JOINED_SQL}) x WHERE {_FIRST_PAREN_SQL} > 2000),
g AS (SELECT DISTINCT rid, genre, rating
      FROM (SELECT rid, unnest(string_split(genres, '|')) AS genre, rating FROM j) u
      WHERE genre <> '')
SELECT genre, CAST(count(rating) AS BIGINT) AS n_ratings, avg(rating) AS avg_rating
FROM g GROUP BY genre
"""


# ---------------------------------------------------------------- title years

def title_year(spark: SparkSession, data_dir: str) -> DataFrame:
    films = read_table(spark, data_dir, "films")
    return films.select("movieId", "title", first_paren_year("title").alias("year"))


def title_year_trailing(spark: SparkSession, data_dir: str) -> DataFrame:
    films = read_table(spark, data_dir, "films")
    return films.select("movieId", "title", trailing_year("title").alias("year"))


TITLE_YEAR_SQL = f"SELECT movieId, title, {_FIRST_PAREN_SQL} AS year FROM films"
TITLE_YEAR_TRAILING_SQL = f"SELECT movieId, title, {_TRAILING_SQL} AS year FROM films"


# ---------------------------------------------------------------- joins

def join_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rating paired with its film rows; ratings of unknown films drop out.

    The film side is the small dimension: Spark broadcasts it when its size estimate is under
    the broadcast threshold and otherwise sort-merge joins, where adaptive execution splits the
    partition of a hot film (skew join)."""
    films, ratings, _ = _tables(spark, data_dir)
    return films.join(ratings, "movieId").select(
        "movieId", "title", "genres", "userId", "rating", "timestamp"
    )


def join_multiway(spark: SparkSession, data_dir: str) -> DataFrame:
    """films x ratings x links on movieId. The two small tables are joined and stored first, so the
    big rating table takes part in a single join whose hot film adaptive execution can split."""
    films, ratings, links = _tables(spark, data_dir)
    dims = materialize(films.join(links, "movieId"), "linked_films")
    return dims.join(ratings, "movieId").select(
        "movieId", "title", "genres", "userId", "rating", "timestamp", "imdbId", "tmdbId"
    )


JOIN_INNER_SQL = """
SELECT f.movieId, f.title, f.genres, r.userId, r.rating, r.timestamp
FROM films f JOIN film_ratings r ON f.movieId = r.movieId
"""

JOIN_MULTIWAY_SQL = """
SELECT f.movieId, f.title, f.genres, r.userId, r.rating, r.timestamp, l.imdbId, l.tmdbId
FROM films f JOIN film_ratings r ON f.movieId = r.movieId
             JOIN film_links l ON f.movieId = l.movieId
"""


# ---------------------------------------------------------------- per film / per user

def group_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    ratings = read_table(spark, data_dir, "film_ratings")
    return ratings.groupBy("movieId").agg(F.avg("rating").alias("avg_rating"))


def film_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    ratings = read_table(spark, data_dir, "film_ratings")
    return ratings.groupBy("movieId").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("rating").alias("n_ratings"),
        F.avg("rating").alias("avg_rating"),
        F.stddev_pop("rating").alias("std_rating"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )


def user_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    ratings = read_table(spark, data_dir, "film_ratings")
    return ratings.groupBy("userId").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("movieId").alias("n_films"),
        F.avg("rating").alias("avg_rating"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )


def distinct_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "film_ratings").distinct()


def top_rated(ratings: DataFrame, films: DataFrame, min_ratings: int = 50, n: int = 100) -> DataFrame:
    """The ``n`` films with the highest mean rating among those with ``min_ratings`` ratings.

    The top-n is a distributed take-ordered (per-partition top-n, then a merge of n rows per
    partition), stored once so the rating table is aggregated once. Only the n chosen ids, a
    proven bound, are broadcast: they semi-filter the film table before its titles are looked
    up, so the film table is never broadcast or shuffled whole."""
    stats = ratings.groupBy("movieId").agg(
        F.count("rating").alias("n_ratings"), F.avg("rating").alias("avg_rating")
    )
    top = materialize(
        stats.filter(F.col("n_ratings") >= min_ratings).orderBy(F.desc("avg_rating"), F.asc("movieId")).limit(n),
        "top_rated",
    )
    chosen = films.join(F.broadcast(top.select("movieId")), "movieId", "left_semi")
    titles = chosen.groupBy("movieId").agg(F.min("title").alias("title"))
    named = top.join(titles, "movieId", "left")
    order = Window.orderBy(F.desc("avg_rating"), F.asc("movieId"))
    return named.select(
        F.row_number().over(order).cast("int").alias("rank"),
        "movieId", "title", "n_ratings", "avg_rating",
    )


def top_rated_films(spark: SparkSession, data_dir: str) -> DataFrame:
    films, ratings, _ = _tables(spark, data_dir)
    return top_rated(ratings, films)


def ratings_per_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    films, ratings, links = _tables(spark, data_dir)
    rows = weighted_film_sums(films, ratings, links, min_year_exclusive=None)
    return rows.groupBy("year").agg(
        F.sum("n_rows").cast("bigint").alias("n_rows"), mean_of().alias("avg_rating")
    )


GROUP_MEAN_SQL = "SELECT movieId, avg(rating) AS avg_rating FROM film_ratings GROUP BY movieId"

FILM_RATING_STATS_SQL = """
SELECT movieId, count(*) AS n_rows, count(rating) AS n_ratings, avg(rating) AS avg_rating,
       stddev_pop(rating) AS std_rating, min(rating) AS min_rating, max(rating) AS max_rating,
       min(timestamp) AS first_ts, max(timestamp) AS last_ts
FROM film_ratings GROUP BY movieId
"""

USER_RATING_STATS_SQL = """
SELECT userId, count(*) AS n_rows, count(DISTINCT movieId) AS n_films, avg(rating) AS avg_rating,
       min(timestamp) AS first_ts, max(timestamp) AS last_ts
FROM film_ratings GROUP BY userId
"""

DISTINCT_RATINGS_SQL = "SELECT DISTINCT userId, movieId, rating, timestamp FROM film_ratings"

TOP_RATED_FILMS_SQL = """
WITH s AS (SELECT movieId, count(rating) AS n_ratings, avg(rating) AS avg_rating
           FROM film_ratings GROUP BY movieId HAVING count(rating) >= 50),
t AS (SELECT movieId, min(title) AS title FROM films GROUP BY movieId),
r AS (SELECT CAST(row_number() OVER (ORDER BY s.avg_rating DESC, s.movieId) AS INTEGER) AS rank,
             s.movieId, t.title, s.n_ratings, s.avg_rating
      FROM s LEFT JOIN t ON s.movieId = t.movieId)
SELECT * FROM r WHERE rank <= 100
"""

RATINGS_PER_RELEASE_YEAR_SQL = f"""
SELECT year, count(*) AS n_rows, avg(rating) AS avg_rating
FROM (SELECT {_FIRST_PAREN_SQL} AS year, rating FROM ({_JOINED_SQL}) j) y
GROUP BY year
"""


# ---------------------------------------------------------------- whole-table statistics

def global_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "film_ratings").agg(F.avg("rating").alias("mean_rating"))


def global_sum_count(spark: SparkSession, data_dir: str) -> DataFrame:
    ratings = read_table(spark, data_dir, "film_ratings")
    agg = ratings.agg(F.sum("rating").alias("s"), F.count("rating").alias("n"))
    return agg.select(
        F.coalesce(F.col("s"), F.lit(0.0)).alias("total"),
        F.col("n"),
        F.try_divide(F.col("s"), F.col("n").cast("double")).alias("mean"),
    )


def global_stddev(spark: SparkSession, data_dir: str) -> DataFrame:
    ratings = read_table(spark, data_dir, "film_ratings")
    return ratings.agg(F.stddev_pop("rating").alias("std_rating"))


GLOBAL_MEAN_SQL = "SELECT avg(rating) AS mean_rating FROM film_ratings"
GLOBAL_SUM_COUNT_SQL = """
SELECT coalesce(sum(rating), 0.0) AS total, count(rating) AS n,
       sum(rating) / nullif(count(rating), 0) AS mean
FROM film_ratings
"""
GLOBAL_STDDEV_SQL = "SELECT stddev_pop(rating) AS std_rating FROM film_ratings"


# ---------------------------------------------------------------- validation

def flag_ratings(ratings: DataFrame, films: DataFrame) -> DataFrame:
    """Every rating row with ``valid`` and ``reason`` ('rating', 'timestamp' or 'film', the first
    failing check). The known-film lookup is a left join on distinct film ids, stored first so that
    adaptive execution can split a hot film."""
    known = materialize(films.select("movieId").distinct(), "known_films").withColumn("_known", F.lit(True))
    joined = ratings.join(known, "movieId", "left")
    reason = (
        F.when(~F.coalesce(F.col("rating").isin(VALID_RATINGS), F.lit(False)), F.lit("rating"))
        .when(F.col("timestamp").isNull(), F.lit("timestamp"))
        .when(F.col("_known").isNull(), F.lit("film"))
    )
    return joined.select(
        "userId", "movieId", "rating", "timestamp",
        reason.isNull().alias("valid"), reason.alias("reason"),
    )


def validate_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split ratings into a ratings table and a quarantine table in one pass: the flagged rows
    are written once, partitioned by destination, so ``table=ratings`` holds the valid rows and
    ``table=quarantine`` the others with their reasons; each folder reads as a table of its own."""
    films, ratings, _ = _tables(spark, data_dir)
    out = run_dir(spark, "validate_ratings")
    flagged = flag_ratings(ratings, films)
    dest = F.when(F.col("valid"), F.lit("ratings")).otherwise(F.lit("quarantine"))
    write_parquet(flagged.withColumn("table", dest), out, partition_by=["table"])
    schema = T.StructType(flagged.schema.fields + [T.StructField("table", T.StringType())])
    return spark.read.schema(schema).parquet(out).select(
        "userId", "movieId", "rating", "timestamp", "valid", "reason"
    )


VALIDATE_RATINGS_SQL = """
WITH k AS (SELECT DISTINCT movieId FROM films),
f AS (SELECT r.*, CASE
        WHEN r.rating IS NULL OR r.rating NOT IN (0.5,1.0,1.5,2.0,2.5,3.0,3.5,4.0,4.5,5.0) THEN 'rating'
        WHEN r.timestamp IS NULL THEN 'timestamp'
        WHEN k.movieId IS NULL THEN 'film' END AS reason
      FROM film_ratings r LEFT JOIN k ON r.movieId = k.movieId)
SELECT userId, movieId, rating, timestamp, reason IS NULL AS valid, reason FROM f
"""


def rating_quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many rating rows fail validation, per reason (the quarantine's audit line)."""
    films, ratings, _ = _tables(spark, data_dir)
    flagged = flag_ratings(ratings, films).filter(~F.col("valid"))
    return flagged.groupBy("reason").agg(F.count(F.lit(1)).alias("n_rows"))


RATING_QUARANTINE_SUMMARY_SQL = f"""
SELECT reason, count(*) AS n_rows FROM ({VALIDATE_RATINGS_SQL}) v WHERE NOT valid GROUP BY reason
"""
