"""Streaming rating jobs: genre means, per-film daily counts, and de-duplicated delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabvec.functions.scalars import first_paren_year
from tabvec.operators.ratings import link_counts
from tabvec.sources.tables import read_table
from tabvec.streaming.parts import add_part, read_parts, unseen
from tabvec.streaming.sources import stream_table
from tabvec.workspace import run_dir


# ------------------------------------------------------------------ genre means

FILM_SUMS_SCHEMA = T.StructType([
    T.StructField("movieId", T.LongType()),
    T.StructField("rating_sum", T.DoubleType()),
    T.StructField("n_ratings", T.LongType()),
])


def add_film_sums(parts: DataFrame) -> DataFrame:
    return parts.groupBy("movieId").agg(F.sum("rating_sum").alias("rating_sum"), F.sum("n_ratings").alias("n_ratings"))


def start_genre_ratings(ratings: DataFrame, films: DataFrame, links: DataFrame, result_path: str,
                        checkpoint: str, available_now: bool = True):
    """Keep ``result_path`` equal to the genre means over all ratings seen so far.

    Each micro-batch is reduced to one row per film, stored beside the result as
    ``<result_path>_films``. The sums of all batches are then joined with the film rows (year >
    2000) and their link counts, so no join ever meets the many ratings of a popular film."""
    dims = (
        films.select("movieId", "genres", first_paren_year("title").alias("year"))
        .filter(F.col("year") > 2000).join(link_counts(links), "movieId")
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        sums = batch.groupBy("movieId").agg(F.sum("rating").alias("rating_sum"), F.count("rating").alias("n_ratings"))
        add_part(sums, f"{result_path}_films", batch_id, add_film_sums)
        films_so_far = add_film_sums(read_parts(batch.sparkSession, f"{result_path}_films", FILM_SUMS_SCHEMA))
        films_so_far.join(dims, "movieId").groupBy("genres").agg(
            F.try_divide(F.sum(F.col("rating_sum") * F.col("n_links")), F.sum(F.col("n_ratings") * F.col("n_links"))).alias("avg_rating")
        ).write.mode("overwrite").parquet(result_path)

    writer = ratings.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def stream_genre_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    out, cp = run_dir(spark, "stream_genre_ratings"), run_dir(spark, "checkpoint")
    query = start_genre_ratings(
        stream_table(spark, data_dir, "film_ratings"),
        read_table(spark, data_dir, "films"), read_table(spark, data_dir, "film_links"), out, cp,
    )
    query.awaitTermination()
    return spark.read.parquet(out)


# ------------------------------------------------------------------ daily counts per film

def daily_partials(ratings: DataFrame) -> DataFrame:
    """(movieId, day, n_rows, n_ratings, rating_sum) of one batch of ratings; null times left out."""
    day = F.date_from_unix_date(F.floor(F.col("timestamp") / 86400).cast("int"))  # UTC calendar day
    return ratings.filter(F.col("timestamp").isNotNull()).groupBy("movieId", day.alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("rating").alias("n_ratings"), F.sum("rating").alias("rating_sum"),
    )


def start_film_day_counts(ratings: DataFrame, partials_path: str, checkpoint: str):
    """Append each micro-batch's per-(film, day) partial counts to ``partials_path``.

    No state store is needed: counts and sums are decomposable, so every batch aggregates only
    its own rows (late rows land in their own day, however late) and the totals are the sums of
    the partials. A batch replayed after a failure replaces its own part."""

    def append_partials(batch: DataFrame, batch_id: int) -> None:
        add_part(daily_partials(batch), partials_path, batch_id, add_days)

    return ratings.writeStream.foreachBatch(append_partials).option("checkpointLocation", checkpoint) \
        .trigger(availableNow=True).start()


def add_days(parts: DataFrame) -> DataFrame:
    return parts.groupBy("movieId", "day").agg(*(F.sum(c).alias(c) for c in ("n_rows", "n_ratings", "rating_sum")))


PARTIALS_SCHEMA = T.StructType([
    T.StructField("movieId", T.LongType()),
    T.StructField("day", T.DateType()),
    T.StructField("n_rows", T.LongType()),
    T.StructField("n_ratings", T.LongType()),
    T.StructField("rating_sum", T.DoubleType()),
])


def film_day_counts(spark: SparkSession, partials_path: str) -> DataFrame:
    """Current totals from the stored partials (none yet gives an empty result)."""
    return read_parts(spark, partials_path, PARTIALS_SCHEMA).groupBy("movieId", "day").agg(
        F.sum("n_rows").cast("bigint").alias("n_rows"),
        F.try_divide(F.sum("rating_sum"), F.sum("n_ratings")).alias("avg_rating"),
    )


def stream_film_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    partials, cp = run_dir(spark, "film_day_partials"), run_dir(spark, "checkpoint")
    start_film_day_counts(stream_table(spark, data_dir, "film_ratings"), partials, cp).awaitTermination()
    return film_day_counts(spark, partials)


# ------------------------------------------------------------------ de-duplicated delivery

def start_distinct_ratings(ratings: DataFrame, out_path: str, checkpoint: str):
    """Emit each distinct rating row the first time it arrives, however far apart its repeats are.

    The stored rows tell what has been seen, so nothing is held in memory between batches. Each
    batch has a folder of its own, which a replayed batch replaces: a restart never emits a row twice."""

    def store(batch: DataFrame, batch_id: int) -> None:
        unseen(batch.distinct(), batch.columns, out_path, batch_id).write.mode("overwrite").parquet(f"{out_path}/batch_id={batch_id}")

    return ratings.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def stream_distinct_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    out, cp = run_dir(spark, "stream_distinct_ratings"), run_dir(spark, "checkpoint")
    start_distinct_ratings(stream_table(spark, data_dir, "film_ratings"), out, cp).awaitTermination()
    schema = read_table(spark, data_dir, "film_ratings").schema
    return spark.read.schema(schema).parquet(out).select(*schema.names)


STREAM_FILM_RATING_COUNTS_SQL = """
SELECT movieId, DATE '1970-01-01' + CAST(floor(timestamp / 86400) AS INTEGER) AS day, count(*) AS n_rows,
       avg(rating) AS avg_rating
FROM film_ratings WHERE timestamp IS NOT NULL GROUP BY 1, 2
"""


# ------------------------------------------------------------------ per-user activity

USER_PARTIALS_SCHEMA = T.StructType([
    T.StructField("userId", T.LongType()),
    T.StructField("n_rows", T.LongType()),
    T.StructField("n_ratings", T.LongType()),
    T.StructField("rating_sum", T.DoubleType()),
    T.StructField("first_ts", T.LongType()),
    T.StructField("last_ts", T.LongType()),
])
USER_FILMS_SCHEMA = T.StructType([
    T.StructField("userId", T.LongType()),
    T.StructField("movieId", T.LongType()),
])


def add_users(parts: DataFrame) -> DataFrame:
    return parts.groupBy("userId").agg(
        *(F.sum(c).alias(c) for c in ("n_rows", "n_ratings", "rating_sum")),
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))


def start_user_activity(ratings: DataFrame, path: str, checkpoint: str):
    """Per micro-batch, append each user's partial counts, sums and time range to
    ``path/partials`` and the batch's distinct (user, film) pairs to ``path/films``, each in its
    own part, which a replayed batch replaces.
    Distinct films are counted when reading, over the union of the pairs."""

    def append(batch: DataFrame, batch_id: int) -> None:
        partials = batch.groupBy("userId").agg(
            F.count(F.lit(1)).alias("n_rows"), F.count("rating").alias("n_ratings"),
            F.sum("rating").alias("rating_sum"), F.min("timestamp").alias("first_ts"),
            F.max("timestamp").alias("last_ts"),
        )
        pairs = batch.select("userId", "movieId").distinct()
        add_part(partials, f"{path}/partials", batch_id, add_users)
        add_part(pairs, f"{path}/films", batch_id, DataFrame.distinct)

    return ratings.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint) \
        .trigger(availableNow=True).start()


def user_activity(spark: SparkSession, path: str) -> DataFrame:
    """(userId, n_rows, n_films, avg_rating, first_ts, last_ts) from the stored partials."""
    totals = read_parts(spark, f"{path}/partials", USER_PARTIALS_SCHEMA).groupBy("userId").agg(
        F.sum("n_rows").cast("bigint").alias("n_rows"),
        F.try_divide(F.sum("rating_sum"), F.sum("n_ratings")).alias("avg_rating"),
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"),
    )
    films = read_parts(spark, f"{path}/films", USER_FILMS_SCHEMA).distinct() \
        .groupBy("userId").agg(F.count(F.lit(1)).alias("n_films"))
    return totals.join(films, "userId").select("userId", "n_rows", "n_films", "avg_rating", "first_ts", "last_ts")


def stream_user_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user activity kept up to date over the rating stream; after the whole table it equals
    the batch per-user summary."""
    path, cp = run_dir(spark, "user_activity"), run_dir(spark, "checkpoint")
    start_user_activity(stream_table(spark, data_dir, "film_ratings"), path, cp).awaitTermination()
    return user_activity(spark, path)
