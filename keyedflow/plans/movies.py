"""Named queries over the movie CSV log.

Movies are read as a stream of records, so a movie sent on two lines counts
twice wherever records are counted; only the latest-by-key table keeps one
row per movie.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.operators.movies import (count_by_year, count_with_genre,
                                        filter_year)
from keyedflow.operators.tables import latest_movies
from keyedflow.session import written
from keyedflow.sources.delimited import movie_records, rejects
from keyedflow.sources.tables import read_table

# ---------------------------------------------------------------- DuckDB SQL
# Split at commas outside double quotes; then unquote and null empty fields.
_SPLIT = """regexp_extract_all(',' || raw, ',((?:[^,"]|"[^"]*(?:"|$))*)', 1)"""
_UNQUOTE = """list_transform(rf, lambda f: CASE WHEN f = '' THEN NULL
    WHEN regexp_full_match(f, '(?s)".*"') THEN replace(substr(f, 2, length(f) - 2), '""', '"')
    ELSE f END)"""

MOVIES_CTE = f"""WITH
mparsed AS (SELECT line_id, raw, {_SPLIT} AS rf FROM movie_lines),
mfields AS (SELECT line_id, {_UNQUOTE} AS fs FROM mparsed WHERE len(rf) = 4),
movies AS (SELECT line_id, fs[1] AS MOVIEID, fs[2] AS TITLE, fs[3] AS GENRE,
                  fs[4] AS "YEAR" FROM mfields),
movie_latest AS (
  SELECT MOVIEID, TITLE, GENRE, "YEAR", line_id FROM (
    SELECT *, row_number() OVER (PARTITION BY MOVIEID ORDER BY line_id DESC) AS rn
    FROM movies WHERE MOVIEID IS NOT NULL) WHERE rn = 1)"""

INGEST_DELIMITED_MOVIES_SQL = MOVIES_CTE + """
SELECT line_id, MOVIEID, TITLE, GENRE, "YEAR" FROM movies"""

MOVIE_LINES_REJECTS_SQL = MOVIES_CTE + """
SELECT line_id, raw, CAST(len(rf) AS INTEGER) AS fields FROM mparsed WHERE len(rf) <> 4"""

MOVIES_FILTER_YEAR_SQL = MOVIES_CTE + """
SELECT line_id, MOVIEID, TITLE, GENRE, "YEAR" FROM movies WHERE "YEAR" = '1997'"""

MOVIE_COUNT_BY_YEAR_SQL = MOVIES_CTE + """
SELECT "YEAR" AS year, count(*) AS count FROM movies WHERE "YEAR" IS NOT NULL
GROUP BY "YEAR\""""

MOVIE_COUNT_FILTERED_SQL = MOVIES_CTE + """
SELECT "YEAR" AS year, count(*) AS count FROM movies WHERE "YEAR" = '1997'
GROUP BY "YEAR\""""

MOVIE_COUNT_GENRE_SQL = MOVIES_CTE + """
SELECT 'Comedy' AS genre, count(*) AS count FROM movies
WHERE list_contains(string_split(GENRE, '|'), 'Comedy') HAVING count(*) > 0"""

MOVIE_TABLE_LATEST_SQL = MOVIES_CTE + """
SELECT MOVIEID, TITLE, GENRE, "YEAR", line_id FROM movie_latest"""


# ------------------------------------------------------------------- queries
def movies(spark: SparkSession, base: str) -> DataFrame:
    """Movie records parsed from the CSV log: line_id and the four fields."""
    return movie_records(read_table(spark, base, "movie_lines"))


def ingest_delimited_movies_query(spark: SparkSession, base: str) -> DataFrame:
    """Movie CSV lines parsed into line_id and the four string fields."""
    return movies(spark, base)


def movie_lines_rejects_query(spark: SparkSession, base: str) -> DataFrame:
    """Movie lines that do not give four fields, with their field count, written to a reject output."""
    return written(rejects(read_table(spark, base, "movie_lines"), 4), "movie-rejects")


def movies_filter_year_query(spark: SparkSession, base: str,
                             year: str = "1997") -> DataFrame:
    """Movie records whose YEAR equals ``year`` as text."""
    return filter_year(movies(spark, base), year)


def movie_count_by_year_query(spark: SparkSession, base: str) -> DataFrame:
    """Movie records per YEAR text; null years skipped."""
    return count_by_year(movies(spark, base))


def movie_count_filtered_query(spark: SparkSession, base: str,
                               year: str = "1997") -> DataFrame:
    """The record count of one year, or no row when none matches."""
    return count_by_year(filter_year(movies(spark, base), year))


def movie_count_genre_query(spark: SparkSession, base: str,
                            genre: str = "Comedy") -> DataFrame:
    """Records whose genre list holds ``genre`` exactly, or no row."""
    return count_with_genre(movies(spark, base), genre)


def movie_table_latest_query(spark: SparkSession, base: str) -> DataFrame:
    """The movie stream read as a table: latest record per MOVIEID."""
    return latest_movies(movies(spark, base))


def movie_table(spark: SparkSession, base: str) -> DataFrame:
    """Current movie table used for lookups: MOVIEID, TITLE, GENRE, YEAR."""
    return latest_movies(movies(spark, base)).select(
        "MOVIEID", "TITLE", "GENRE", "YEAR")


def with_genres(table: DataFrame) -> DataFrame:
    """Movie table with its distinct genre elements exploded, one per row."""
    return table.where(F.col("GENRE").isNotNull()).select(
        "MOVIEID", F.explode(F.array_distinct(F.split("GENRE", "\\|", -1))).alias("genre"))
