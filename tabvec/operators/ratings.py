"""Rating aggregates that are computed per film *before* joining with the film tables.

The rating table is the largest input by far and one film may hold a large share of it.
Joining every rating row to the film and link tables and then aggregating shuffles the whole
rating table twice and sends the hot film to one task. Since count and sum are decomposable,
the jobs here first reduce ratings to one row per film (partial aggregation runs map-side,
so the hot film collapses inside each map task), then join the small per-film rows with the
film rows and link counts, weighting each film's sums by the number of joined copies. For
half-star ratings the sums are exact, so the result equals aggregating the joined rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabvec.functions.scalars import first_paren_year


def per_film_sums(ratings: DataFrame) -> DataFrame:
    """(movieId, rating_sum, n_ratings, n_rows) over all rating rows, repeats counted."""
    return ratings.groupBy("movieId").agg(
        F.sum("rating").alias("rating_sum"),
        F.count("rating").alias("n_ratings"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def link_counts(links: DataFrame) -> DataFrame:
    """(movieId, n_links): how many link rows each film has, so joined ratings repeat that often."""
    return links.groupBy("movieId").agg(F.count(F.lit(1)).alias("n_links"))


def weighted_film_sums(
    films: DataFrame,
    ratings: DataFrame,
    links: DataFrame,
    year: Callable[[Column], Column] = first_paren_year,
    min_year_exclusive: int | None = 2000,
) -> DataFrame:
    """One row per film row that survives the three-way inner join, carrying the rating sums
    of the joined rows: (movieId, genres, year, rating_sum, n_ratings, n_rows) where every
    per-film sum is multiplied by the film's link count (the join fan-out)."""
    dated = films.select("movieId", "genres", year(F.col("title")).alias("year"))
    if min_year_exclusive is not None:
        dated = dated.filter(F.col("year") > min_year_exclusive)
    joined = dated.join(link_counts(links), "movieId").join(per_film_sums(ratings), "movieId")
    w = F.col("n_links")
    return joined.select(
        "movieId",
        "genres",
        "year",
        (F.col("rating_sum") * w).alias("rating_sum"),
        (F.col("n_ratings") * w).alias("n_ratings"),
        (F.col("n_rows") * w).alias("n_rows"),
    )


def mean_of(sum_col: str = "rating_sum", n_col: str = "n_ratings") -> Column:
    """sum / count from pre-aggregated parts; null when there is no value (never divides by 0)."""
    return F.try_divide(F.sum(sum_col), F.sum(n_col))
