"""People cleaning jobs over ``people (first_name, last_name, age, gender)``, all strings.

One output row per input row everywhere (there is no key; repeats stay repeated)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabvec.functions.scalars import join_with, lenient_int, recode_gender
from tabvec.plans.films import LENIENT_INT_SQL
from tabvec.sources.parquet import write_parquet
from tabvec.sources.tables import read_table
from tabvec.workspace import run_dir

_AGE_SQL = LENIENT_INT_SQL.replace("X", "age")
_GENDER_SQL = "CASE WHEN gender = 'M' THEN 'Male' WHEN gender = 'F' THEN 'Female' ELSE 'Unknown' END"
_FULL_NAME_SQL = "first_name || ' ' || last_name"


def clean(people: DataFrame) -> DataFrame:
    """(age int, gender, full_name): lenient age, recoded gender, joined name; parts dropped."""
    return (
        people.withColumn("age", lenient_int("age"))
        .withColumn("gender", recode_gender("gender"))
        .withColumn("full_name", join_with(" ", "first_name", "last_name"))
        .drop("first_name", "last_name")
    )


def clean_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """The people ETL: clean every row and store the result as Parquet."""
    out = run_dir(spark, "clean_people")
    write_parquet(clean(read_table(spark, data_dir, "people")), out)
    return spark.read.parquet(out)


def cast_int(spark: SparkSession, data_dir: str) -> DataFrame:
    people = read_table(spark, data_dir, "people")
    return people.select(F.col("age").alias("age_text"), lenient_int("age").alias("age"))


def recode_gender_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    people = read_table(spark, data_dir, "people")
    return people.select(F.col("gender").alias("gender_code"), recode_gender("gender").alias("gender"))


def concat_full_name(spark: SparkSession, data_dir: str) -> DataFrame:
    people = read_table(spark, data_dir, "people")
    return people.select("first_name", "last_name", join_with(" ", "first_name", "last_name").alias("full_name"))


def older_than_30(spark: SparkSession, data_dir: str) -> DataFrame:
    people = read_table(spark, data_dir, "people")
    parsed = people.select("first_name", "last_name", lenient_int("age").alias("age"))
    return parsed.filter(F.col("age") > 30)


def people_age_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    people = read_table(spark, data_dir, "people")
    age = lenient_int("age")
    return people.agg(
        F.count(age).alias("n_aged"),
        F.avg(age.cast("double")).alias("mean_age"),
        F.count_if(age > 30).alias("n_over_30"),
    )


def people_gender_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned = clean(read_table(spark, data_dir, "people"))
    return cleaned.groupBy("gender").agg(
        F.count(F.lit(1)).alias("n_people"),
        F.count("age").alias("n_aged"),
        F.avg(F.col("age").cast("double")).alias("mean_age"),
    )


CLEAN_PEOPLE_SQL = f"SELECT {_AGE_SQL} AS age, {_GENDER_SQL} AS gender, {_FULL_NAME_SQL} AS full_name FROM people"
CAST_INT_SQL = f"SELECT age AS age_text, {_AGE_SQL} AS age FROM people"
RECODE_GENDER_SQL = f"SELECT gender AS gender_code, {_GENDER_SQL} AS gender FROM people"
CONCAT_FULL_NAME_SQL = f"SELECT first_name, last_name, {_FULL_NAME_SQL} AS full_name FROM people"
FILTER_GREATER_SQL = f"""
SELECT first_name, last_name, age FROM (SELECT first_name, last_name, {_AGE_SQL} AS age FROM people) p
WHERE age > 30
"""
PEOPLE_AGE_SUMMARY_SQL = f"""
SELECT count(age) AS n_aged, avg(CAST(age AS DOUBLE)) AS mean_age, count(*) FILTER (WHERE age > 30) AS n_over_30
FROM (SELECT {_AGE_SQL} AS age FROM people) p
"""
PEOPLE_GENDER_SUMMARY_SQL = f"""
SELECT gender, count(*) AS n_people, count(age) AS n_aged, avg(CAST(age AS DOUBLE)) AS mean_age
FROM ({CLEAN_PEOPLE_SQL}) c GROUP BY gender
"""
