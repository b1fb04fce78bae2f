"""Each job against an independent DuckDB statement over the same tables (sf0.01)."""

from __future__ import annotations

import pytest

from tabvec.plans import arrays, films, people
from tests.conftest import assert_same_bag

CASES = {
    "genre_ratings": (films.genre_ratings, films.GENRE_RATINGS_SQL),
    "genre_ratings_per_genre": (films.genre_ratings_per_genre, films.GENRE_RATINGS_PER_GENRE_SQL),
    "genre_ratings_trailing_year": (films.genre_ratings_trailing_year, films.GENRE_RATINGS_TRAILING_YEAR_SQL),
    "title_year": (films.title_year, films.TITLE_YEAR_SQL),
    "title_year_trailing": (films.title_year_trailing, films.TITLE_YEAR_TRAILING_SQL),
    "join_inner": (films.join_inner, films.JOIN_INNER_SQL),
    "join_multiway": (films.join_multiway, films.JOIN_MULTIWAY_SQL),
    "group_mean": (films.group_mean, films.GROUP_MEAN_SQL),
    "film_rating_stats": (films.film_rating_stats, films.FILM_RATING_STATS_SQL),
    "user_rating_stats": (films.user_rating_stats, films.USER_RATING_STATS_SQL),
    "distinct_ratings": (films.distinct_ratings, films.DISTINCT_RATINGS_SQL),
    "top_rated_films": (films.top_rated_films, films.TOP_RATED_FILMS_SQL),
    "ratings_per_release_year": (films.ratings_per_release_year, films.RATINGS_PER_RELEASE_YEAR_SQL),
    "global_mean": (films.global_mean, films.GLOBAL_MEAN_SQL),
    "global_sum_count": (films.global_sum_count, films.GLOBAL_SUM_COUNT_SQL),
    "global_stddev": (films.global_stddev, films.GLOBAL_STDDEV_SQL),
    "validate_ratings": (films.validate_ratings, films.VALIDATE_RATINGS_SQL),
    "rating_quarantine_summary": (films.rating_quarantine_summary, films.RATING_QUARANTINE_SUMMARY_SQL),
    "clean_people": (people.clean_people, people.CLEAN_PEOPLE_SQL),
    "cast_int": (people.cast_int, people.CAST_INT_SQL),
    "recode_gender": (people.recode_gender_codes, people.RECODE_GENDER_SQL),
    "concat_full_name": (people.concat_full_name, people.CONCAT_FULL_NAME_SQL),
    "filter_greater": (people.older_than_30, people.FILTER_GREATER_SQL),
    "people_age_summary": (people.people_age_summary, people.PEOPLE_AGE_SUMMARY_SQL),
    "people_gender_summary": (people.people_gender_summary, people.PEOPLE_GENDER_SUMMARY_SQL),
    "columns_to_rows": (arrays.columns_to_rows, arrays.COLUMNS_TO_ROWS_SQL),
    "array_add": (arrays.array_add, arrays.ARRAY_ADD_SQL),
    "array_multiply": (arrays.array_multiply, arrays.ARRAY_MULTIPLY_SQL),
    "array_mean_std": (arrays.array_mean_std, arrays.ARRAY_MEAN_STD_SQL),
    "dot_product": (arrays.dot_product, arrays.DOT_PRODUCT_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(name, spark, data_dir, duck):
    job, sql = CASES[name]
    assert_same_bag(job(spark, data_dir), duck, sql)
