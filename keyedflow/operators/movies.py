"""Filters and counts over movie records.

Years and genres are text: ``"1997"``, ``" 1997"`` and ``"01997"`` are three
years, and a genre matches only an element of the ``|``-separated list that
equals it exactly (``"Dark Comedy"`` is not ``"Comedy"``).  Counts are of
records, and a null grouping value is skipped rather than forming a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def genre_list(genre_col: str = "GENRE"):
    return F.split(F.col(genre_col), "\\|", -1)


def filter_year(movies: DataFrame, year: str = "1997") -> DataFrame:
    """Records whose YEAR equals ``year`` exactly."""
    return movies.where(F.col("YEAR") == F.lit(year))


def count_by_year(movies: DataFrame) -> DataFrame:
    """Record count per YEAR text; null years are skipped."""
    return (movies.where(F.col("YEAR").isNotNull())
            .groupBy(F.col("YEAR").alias("year"))
            .agg(F.count(F.lit(1)).alias("count")))


def count_with_genre(movies: DataFrame, genre: str = "Comedy") -> DataFrame:
    """One row (genre, count) of records listing ``genre``; none if no match."""
    return (movies.where(F.array_contains(genre_list(), genre))
            .groupBy(F.lit(genre).alias("genre"))
            .agg(F.count(F.lit(1)).alias("count")))
