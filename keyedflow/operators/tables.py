"""Change logs read as tables: latest value per key, deletes, user log.

A change log holds (key, order, value) records; read as a table, the record
with the highest order per key wins and a null value deletes the key.  The
winner is found with ``max(struct(order, ...))`` per key: a hash aggregate
with a map-side partial step, so a key that changes very often (one user can
hold a large share of all changes) is reduced inside each map task before
anything is shuffled.  Re-delivered copies carry the same order and value,
so they need no separate de-duplication.

The deleting record must win first and be dropped second, or an older value
of a deleted key would come back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyedflow.sources.delimited import MOVIE_FIELDS, USER_FIELDS


def latest_by_key(log: DataFrame, *, key: str, order: list[str],
                  value_cols: list[str], deleted: str | None = None,
                  keep_deleted: bool = False) -> DataFrame:
    """One row per key with the fields of its highest-ordered record.

    ``order`` columns are compared left to right.  Rows with a null key are
    ignored.  A key whose winning record has a true ``deleted`` column gives
    no row, unless ``keep_deleted`` is set: then it is kept with
    ``deleted = true`` and null values.
    """
    del_col = F.coalesce(F.col(deleted), F.lit(False)) if deleted else F.lit(False)
    winner = (log.where(F.col(key).isNotNull())
              .groupBy(key)
              .agg(F.max(F.struct(*[F.col(c) for c in order],
                                  del_col.alias("_deleted"),
                                  *[F.col(c) for c in value_cols])).alias("_w")))
    out = winner.select(key, *[F.col(f"_w.{c}").alias(c) for c in order],
                        F.col("_w._deleted").alias("deleted"),
                        *[F.col(f"_w.{c}").alias(c) for c in value_cols])
    if keep_deleted:
        return out
    return out.where(~F.col("deleted")).drop("deleted")


def profile_changes(updates: DataFrame) -> DataFrame:
    """Profile change log as versions: key, time, seq, deleted, user fields."""
    return updates.select(
        F.col("uid").alias("key"),
        F.col("log_time").alias("vtime"),
        F.col("change_seq").alias("seq"),
        F.lit(1).alias("phase"),
        F.col("value").isNull().alias("deleted"),
        *[F.col(f"value.{c}").alias(c) for c in USER_FIELDS],
    )


def imported_users(users: DataFrame) -> DataFrame:
    """Parsed user CSV records as versions that precede every change.

    They carry no time (null means before all time) and are ordered by line.
    """
    return users.select(
        F.col("UID").alias("key"),
        F.lit(None).cast("timestamp").alias("vtime"),
        F.col("line_id").alias("seq"),
        F.lit(0).alias("phase"),
        F.lit(False).alias("deleted"),
        *[F.col(c) for c in USER_FIELDS],
    )


def user_log(users: DataFrame, updates: DataFrame) -> DataFrame:
    """The whole user log: imported records first, then profile changes."""
    return imported_users(users).unionByName(profile_changes(updates))


def user_table(log: DataFrame, keep_deleted: bool = False) -> DataFrame:
    """Final state of a user log: last record per key by (phase, seq)."""
    return latest_by_key(log, key="key", order=["phase", "seq"], value_cols=USER_FIELDS,
                         deleted="deleted", keep_deleted=keep_deleted
                         ).drop("phase", "seq")


def latest_user_lines(users: DataFrame) -> DataFrame:
    """Users keyed by UID as the CSV import leaves them: highest line wins."""
    return (latest_by_key(users, key="UID", order=["line_id"],
                          value_cols=[c for c in USER_FIELDS if c != "UID"])
            .select(*USER_FIELDS))


def latest_movies(movies: DataFrame) -> DataFrame:
    """Movies keyed by MOVIEID: the record on the highest line wins."""
    return (latest_by_key(movies, key="MOVIEID", order=["line_id"],
                          value_cols=[c for c in MOVIE_FIELDS if c != "MOVIEID"])
            .select(*MOVIE_FIELDS, "line_id"))
