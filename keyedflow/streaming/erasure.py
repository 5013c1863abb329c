"""A stored rating log from which the ratings of deleted accounts can be erased.

The log is stored in buckets by user id, so the ratings of one user lie in few
files.  Erasing looks up which buckets hold ratings to erase, rewrites only
those and commits the result as the next version; the files it replaced are
removed one commit later.  Erasing again finds nothing and commits nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.functions.render import decimal_key
from keyedflow.sources.tables import SCHEMAS, distinct_records
from keyedflow.streaming import snapshots

COLUMNS = SCHEMAS["rating_events"].names


def store_ratings(spark: SparkSession, path: str, ratings: DataFrame) -> None:
    """Write rating records, each once, as the next version of a stored log."""
    base = snapshots.latest_version(spark, path)
    snapshots.merge(spark, path, ratings.select(*COLUMNS), base.number + 1 if base else 0, keys=["ruid"],
                    combine=lambda rows: distinct_records(rows, "event_seq"))


def stored_ratings(spark: SparkSession, path: str) -> DataFrame:
    """All ratings of the stored log."""
    rows = snapshots.latest_snapshot(spark, path)
    return rows if rows is not None else spark.createDataFrame([], SCHEMAS["rating_events"])


def last_deletes(updates: DataFrame) -> DataFrame:
    """When each account was last deleted: key, deleted_at.  A rating before that is to be erased."""
    return (updates.where(F.col("value").isNull() & F.col("uid").isNotNull())
            .groupBy(F.col("uid").alias("key")).agg(F.max("log_time").alias("deleted_at")))


def _with_deletes(ratings: DataFrame, deletes: DataFrame) -> DataFrame:
    # one row per deleted account: Spark broadcasts it while it is small, and splits hot users beyond that
    return ratings.withColumn("key", decimal_key("ruid")).join(deletes, "key", "left")


def erase_deleted_accounts(spark: SparkSession, path: str, updates: DataFrame) -> list[str]:
    """Erase from the log what users rated before their account was deleted.

    Returns the buckets that were rewritten; none if there was nothing to erase.
    """
    version = snapshots.latest_version(spark, path)
    if version is None:
        return []
    deletes = last_deletes(updates)
    bucket = snapshots.hash_bucket(["ruid"], version.buckets)
    erased = F.coalesce(F.col("log_time") < F.col("deleted_at"), F.lit(False))
    touched = snapshots.touched_buckets(
        _with_deletes(snapshots.stored_rows(spark, path, version).select("ruid", "log_time"), deletes).where(erased),
        bucket)
    if touched:
        kept = _with_deletes(snapshots.stored_rows(spark, path, version, touched), deletes).where(~erased)
        snapshots.commit(spark, path, kept.select(*COLUMNS).repartition(bucket), version.number + 1,
                         bucket=bucket, touched=touched, buckets=version.buckets)
    return touched
