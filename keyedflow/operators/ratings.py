"""Rating records: counts per movie, their change log and validation.

Counts group by the movie id as decimal text.  Grouping is a hash aggregate
with a map-side partial count, so the movie holding a tenth (or a third) of
all ratings is reduced in every map task and sends one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyedflow.functions.render import decimal_key
from keyedflow.operators.asof import running_number

# Declared value ranges of the rating schema, inclusive, in check order.
RATING_RANGES = [
    ("ruid_range", "ruid", 1, 6040),
    ("rmid_range", "rmid", 1, 3952),
    ("rating_range", "rating", 1, 5),
    ("timestamp_range", "timestamp", 1487715775521, 1519273364600),
]


def count_by_movie(ratings: DataFrame) -> DataFrame:
    """Rating records per movie id text: movie_id, count."""
    return (ratings.groupBy(decimal_key("rmid").alias("movie_id"))
            .agg(F.count(F.lit(1)).alias("count")))


def count_changelog(ratings: DataFrame, rows_per_task: int = 1_000_000) -> DataFrame:
    """Each record with its movie's running total: event_seq, movie_id, count.

    Totals, not deltas: the n-th record of a movie along event_seq carries n.
    Numbering runs per (movie, event_seq bucket) with carried-in offsets; a
    movie with more than ``rows_per_task`` records is cut into buckets of
    about that size, so a hot movie is spread over many tasks.
    """
    keyed = ratings.select("event_seq", decimal_key("rmid").alias("movie_id"))
    return running_number(keyed, key="movie_id", order="event_seq",
                          rows_per_task=rows_per_task, result="count"
                          ).select("event_seq", "movie_id", "count")


def failed_checks(ratings: DataFrame) -> DataFrame:
    """Adds ``reasons``, the failed check codes in check order, and ``valid``."""
    checks = [F.when(~F.col(c).between(lo, hi), F.lit(code))
              for code, c, lo, hi in RATING_RANGES]
    key_ok = F.col("record_key").isNotNull() & (F.col("record_key") == decimal_key("rmid"))
    checks.append(F.when(~key_ok, F.lit("key_mismatch")))
    reasons = F.filter(F.array(*checks), lambda x: x.isNotNull())
    return (ratings.withColumn("reasons", reasons)
            .withColumn("valid", F.size("reasons") == 0))


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """Records whose ids and rating lie in the declared ranges."""
    cond = F.lit(True)
    for _, c, lo, hi in RATING_RANGES[:3]:
        cond = cond & F.col(c).between(lo, hi)
    return ratings.where(cond)


def in_declared_time(column: str) -> Column:
    """Whether a time in epoch milliseconds lies in the declared range."""
    _, _, low, high = RATING_RANGES[3]
    return F.col(column).between(low, high)
