"""Named queries over the user CSV log and the profile change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.operators.asof import ROWS_PER_TASK, validity_spans
from keyedflow.operators.records import partition_by_key
from keyedflow.operators.tables import (latest_by_key, latest_user_lines,
                                        user_log, user_table)
from keyedflow.session import written
from keyedflow.sources.delimited import USER_FIELDS, records, rejects, user_records
from keyedflow.sources.tables import read_records, read_table

# ---------------------------------------------------------------- DuckDB SQL
_SPLIT = """regexp_extract_all(',' || raw, ',((?:[^,"]|"[^"]*(?:"|$))*)', 1)"""
_UNQUOTE = """list_transform(rf, lambda f: CASE WHEN f = '' THEN NULL
    WHEN regexp_full_match(f, '(?s)".*"') THEN replace(substr(f, 2, length(f) - 2), '""', '"')
    ELSE f END)"""

USERS_CTE = f"""WITH
uparsed AS (SELECT line_id, raw, log_time, {_SPLIT} AS rf FROM user_lines),
ufields AS (SELECT line_id, log_time, {_UNQUOTE} AS fs FROM uparsed WHERE len(rf) = 5),
users AS (SELECT line_id, log_time, fs[1] AS UID, fs[2] AS GENDER, fs[3] AS AGE,
                 fs[4] AS OCCUPATION, fs[5] AS ZIP FROM ufields),
users_latest AS (
  SELECT UID, GENDER, AGE, OCCUPATION, ZIP FROM (
    SELECT *, row_number() OVER (PARTITION BY UID ORDER BY line_id DESC) AS rn
    FROM users WHERE UID IS NOT NULL) WHERE rn = 1),
ulog AS (
  SELECT UID AS key, 0 AS phase, line_id AS seq, CAST(NULL AS TIMESTAMPTZ) AS vtime,
         false AS deleted, UID, GENDER, AGE, OCCUPATION, ZIP
  FROM users WHERE UID IS NOT NULL
  UNION ALL
  SELECT DISTINCT uid, 1, change_seq, log_time, value IS NULL, value.UID, value.GENDER,
         value.AGE, value.OCCUPATION, value.ZIP
  FROM profile_updates WHERE uid IS NOT NULL),
user_final AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY key ORDER BY phase DESC, seq DESC) AS rn
    FROM ulog) WHERE rn = 1)"""

INGEST_DELIMITED_USERS_SQL = USERS_CTE + """
SELECT line_id, UID, GENDER, AGE, OCCUPATION, ZIP FROM users"""

USER_LINES_REJECTS_SQL = USERS_CTE + """
SELECT line_id, raw, CAST(len(rf) AS INTEGER) AS fields FROM uparsed WHERE len(rf) <> 5"""

TABLE_LATEST_BY_KEY_SQL = """
WITH ch AS (SELECT DISTINCT change_seq, uid, value FROM profile_updates WHERE uid IS NOT NULL),
w AS (SELECT *, row_number() OVER (PARTITION BY uid ORDER BY change_seq DESC) AS rn FROM ch)
SELECT uid, value.UID AS UID, value.GENDER AS GENDER, value.AGE AS AGE,
       value.OCCUPATION AS OCCUPATION, value.ZIP AS ZIP
FROM w WHERE rn = 1 AND value IS NOT NULL"""

TABLE_REPLICATED_SQL = USERS_CTE + """
SELECT key, UID, GENDER, AGE, OCCUPATION, ZIP FROM user_final WHERE NOT deleted"""

USER_HISTORY_JOB_SQL = USERS_CTE + """,
h AS (SELECT key, phase, seq, deleted, u.UID, u.GENDER, u.AGE, u.OCCUPATION, u.ZIP,
             coalesce(vtime, l.log_time) AS valid_from
      FROM ulog u LEFT JOIN users l ON phase = 0 AND l.line_id = seq),
v AS (SELECT *, CAST(sum(CAST(NOT deleted AS INTEGER)) OVER w AS BIGINT) AS version,
             lead(valid_from) OVER w AS valid_to
      FROM h WINDOW w AS (PARTITION BY key ORDER BY phase, CASE WHEN phase = 1 THEN valid_from END, seq))
SELECT key, version, UID, GENDER, AGE, OCCUPATION, ZIP, valid_from, valid_to FROM v WHERE NOT deleted"""


# ------------------------------------------------------------------- queries
def users(spark: SparkSession, base: str) -> DataFrame:
    """User records parsed from the CSV log: line_id and the five fields."""
    return user_records(read_table(spark, base, "user_lines"))


def profile_updates(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "profile_updates")


def ingest_delimited_users_query(spark: SparkSession, base: str) -> DataFrame:
    """User CSV lines parsed into line_id and the five string fields."""
    return users(spark, base)


def user_lines_rejects_query(spark: SparkSession, base: str) -> DataFrame:
    """User lines that do not give five fields, with their field count, written to a reject output."""
    return written(rejects(read_table(spark, base, "user_lines"), 5), "user-rejects")


def project_partition_by_query(spark: SparkSession, base: str,
                               partitions: int = 2) -> DataFrame:
    """User records keyed by UID and assigned one of ``partitions`` parts."""
    return partition_by_key(users(spark, base), "UID", USER_FIELDS, partitions)


def table_latest_by_key_query(spark: SparkSession, base: str) -> DataFrame:
    """The profile change log read as a table keyed by uid.

    The key ``uid`` and the value field ``UID`` are two columns.  To select,
    write or read them back, a session must tell names apart by case, so this
    sets ``spark.sql.caseSensitive`` for the session.
    """
    spark.conf.set("spark.sql.caseSensitive", "true")
    updates = profile_updates(spark, base)
    changes = updates.select("uid", "change_seq", F.col("value").isNull().alias("deleted"),
                             *[F.col(f"value.{c}").alias(c) for c in USER_FIELDS])
    return latest_by_key(changes, key="uid", order=["change_seq"], value_cols=USER_FIELDS,
                         deleted="deleted").select("uid", *USER_FIELDS)


def user_log_query(spark: SparkSession, base: str) -> DataFrame:
    """The user log: imported CSV records, then the profile changes."""
    return user_log(users(spark, base), profile_updates(spark, base))


def table_replicated_query(spark: SparkSession, base: str) -> DataFrame:
    """The complete current user table: key and the five fields."""
    return user_table(user_log_query(spark, base))


def loaded_users(spark: SparkSession, base: str) -> DataFrame:
    """Users as the CSV import alone leaves them, highest line per UID."""
    return latest_user_lines(users(spark, base))


def user_history_job_query(spark: SparkSession, base: str, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Every version of every user's profile with the time span in which it was current."""
    imported = records(read_table(spark, base, "user_lines"), USER_FIELDS, keep=("line_id", "log_time"))
    first = imported.select(F.col("UID").alias("key"), F.lit(-(2 ** 63)).alias("at"), F.col("line_id").alias("seq"),
                            "log_time", F.lit(False).alias("deleted"), *USER_FIELDS)
    changes = read_records(spark, base, "profile_updates").select(
        F.col("uid").alias("key"), F.unix_micros("log_time").alias("at"), F.col("change_seq").alias("seq"),
        "log_time", F.col("value").isNull().alias("deleted"), *[F.col(f"value.{c}").alias(c) for c in USER_FIELDS])
    log = first.unionByName(changes).where(F.col("key").isNotNull())
    spans = validity_spans(log, key="key", order="at", seq="seq", time="log_time", deleted="deleted",
                           rows_per_task=rows_per_task)
    return spans.where(~F.col("deleted")).select("key", "version", *USER_FIELDS, F.col("log_time").alias("valid_from"),
                                                 F.col("until").alias("valid_to"))
