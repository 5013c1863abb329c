"""Named queries over the rating log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.functions.render import decimal_key
from keyedflow.operators import sketches
from keyedflow.operators.ratings import count_by_movie, count_changelog
from keyedflow.operators.records import rekey_by_field
from keyedflow.session import fresh_path
from keyedflow.sources.tables import read_records, read_table, table_log
from keyedflow.streaming import jobs

# ---------------------------------------------------------------- DuckDB SQL
REKEY_BY_FIELD_SQL = """
SELECT DISTINCT event_seq, CAST(ruid AS VARCHAR) AS key, ruid, rmid, rating, "timestamp"
FROM rating_events"""

RATING_COUNT_BY_MOVIE_SQL = """
SELECT CAST(rmid AS VARCHAR) AS movie_id, count(DISTINCT event_seq) AS count
FROM rating_events GROUP BY rmid"""

COUNT_CHANGELOG_SQL = """
WITH r AS (SELECT DISTINCT event_seq, rmid FROM rating_events)
SELECT event_seq, CAST(rmid AS VARCHAR) AS movie_id,
       row_number() OVER (PARTITION BY rmid ORDER BY event_seq) AS count
FROM r"""

RATING_EVENTS_VALIDATE_SQL = """
WITH r AS (SELECT DISTINCT event_seq, record_key, ruid, rmid, rating, "timestamp"
           FROM rating_events),
c AS (
  SELECT event_seq, list_filter([
      CASE WHEN ruid NOT BETWEEN 1 AND 6040 THEN 'ruid_range' END,
      CASE WHEN rmid NOT BETWEEN 1 AND 3952 THEN 'rmid_range' END,
      CASE WHEN rating NOT BETWEEN 1 AND 5 THEN 'rating_range' END,
      CASE WHEN "timestamp" NOT BETWEEN 1487715775521 AND 1519273364600
           THEN 'timestamp_range' END,
      CASE WHEN record_key IS NULL OR record_key <> CAST(rmid AS VARCHAR)
           THEN 'key_mismatch' END], lambda x: x IS NOT NULL) AS reasons
  FROM r)
SELECT event_seq, len(reasons) = 0 AS valid, reasons FROM c"""


# ------------------------------------------------------------------- queries
def ratings(spark: SparkSession, base: str) -> DataFrame:
    """Rating records, each once."""
    return read_records(spark, base, "rating_events")


def rekey_by_field_query(spark: SparkSession, base: str) -> DataFrame:
    """Each rating keyed by its user id as text, the whole record kept."""
    return rekey_by_field(ratings(spark, base), "ruid",
                          ["ruid", "rmid", "rating", "timestamp"], "event_seq")


def rating_count_by_movie_query(spark: SparkSession, base: str) -> DataFrame:
    """Distinct rating records per movie id text."""
    return count_by_movie(ratings(spark, base).select("event_seq", "rmid"))


def count_changelog_query(spark: SparkSession, base: str) -> DataFrame:
    """Every rating with its movie's new running total."""
    return count_changelog(ratings(spark, base).select("event_seq", "rmid"))


def rating_events_validate_query(spark: SparkSession, base: str) -> DataFrame:
    """Every rating checked against the declared ranges, with its reasons.

    The validation job writes valid records to a clean output and the others
    to a quarantine; the result lists both.
    """
    root = fresh_path(spark, "rating-validate")
    jobs.rating_validate_job(spark, table_log(base, "rating_events"), f"{root}/out", f"{root}/ckpt")
    clean = spark.read.parquet(f"{root}/out/clean").select(
        "event_seq", F.lit(True).alias("valid"), F.array().cast("array<string>").alias("reasons"))
    quarantine = spark.read.parquet(f"{root}/out/quarantine").select(
        "event_seq", F.lit(False).alias("valid"), "reasons")
    return clean.union(quarantine)


def approx_distinct_raters_per_movie_query(spark: SparkSession, base: str,
                                           lg_k: int = 14) -> DataFrame:
    """Estimated distinct users per movie.

    Repeated rows cannot change an HLL sketch, so no de-duplication shuffle
    is needed; the per-movie sketches merge map-side, which keeps the hot
    movie cheap.
    """
    rows = read_table(spark, base, "rating_events").select(
        decimal_key("rmid").alias("movie_id"), "ruid")
    return sketches.approx_distinct_by(rows, "movie_id", "ruid", lg_k, "raters")
