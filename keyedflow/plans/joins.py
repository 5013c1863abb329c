"""Named queries that enrich ratings from the user and movie tables.

Ratings are keyed by user id as decimal text and matched to user keys as
exact text.  Three user tables are in play:

* the loaded table: the CSV import alone, highest line per UID;
* the final table: the whole user log (import, then profile changes in
  change order), last record per key, deletes removed;
* the table as of each rating: the import, then profile changes ordered by
  log time, as they stood at the rating's log time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.functions.render import decimal_key, render_pair
from keyedflow.operators.asof import asof_latest
from keyedflow.operators.joins import join_replicated, join_table
from keyedflow.operators.ratings import count_by_movie
from keyedflow.operators.tables import profile_changes, user_table
from keyedflow.plans import movies as movie_plans
from keyedflow.plans import users as user_plans
from keyedflow.plans.movies import MOVIES_CTE
from keyedflow.plans.users import USERS_CTE
from keyedflow.session import written
from keyedflow.sources.delimited import USER_FIELDS
from keyedflow.sources.tables import read_records

RATING_FIELDS = ["ruid", "rmid", "rating", "timestamp"]
JOINED = ["event_seq", "key", *RATING_FIELDS, *USER_FIELDS]

# ---------------------------------------------------------------- DuckDB SQL
_RATINGS = """
ratings AS (SELECT DISTINCT event_seq, record_key, ruid, rmid, rating, "timestamp", log_time
            FROM rating_events)"""


def _render_sql(r: str, u: str) -> str:
    def js(x: str) -> str:
        return f"coalesce(CAST(to_json({x}) AS VARCHAR), 'null')"
    rating = (f"""'{{"ruid": ' || {r}.ruid || ', "rmid": ' || {r}.rmid || """
              f"""', "rating": ' || {r}.rating || ', "timestamp": ' || {r}."timestamp" || '}}'""")
    user = " || ', ' || ".join(f"""'"{c}": ' || {js(f'{u}.{c}')}""" for c in USER_FIELDS)
    return f"""'Rating=' || {rating} || ',user=[{{' || {user} || '}}]'"""


# Latest version per rating along (time, side, seq) over the union of the
# user versions and the ratings, as a plain per-key window.
def _asof_sql(versions: str) -> str:
    return f""",
v AS ({versions}),
u AS (
  SELECT key, vtime AS t, 0 AS side, seq,
         struct_pack(deleted := deleted, UID := UID, GENDER := GENDER, AGE := AGE,
                     OCCUPATION := OCCUPATION, ZIP := ZIP) AS val, NULL::BIGINT AS eseq
  FROM v
  UNION ALL
  SELECT CAST(ruid AS VARCHAR), log_time, 1, event_seq, NULL, event_seq FROM ratings),
w AS (
  SELECT eseq, side, last_value(val IGNORE NULLS) OVER (
           PARTITION BY key ORDER BY t ASC NULLS FIRST, side, seq
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cur
  FROM u),
matched AS (
  SELECT r.event_seq, CAST(r.ruid AS VARCHAR) AS key, r.ruid, r.rmid, r.rating, r."timestamp",
         cur.UID AS UID, cur.GENDER AS GENDER, cur.AGE AS AGE,
         cur.OCCUPATION AS OCCUPATION, cur.ZIP AS ZIP
  FROM w JOIN ratings r ON w.eseq = r.event_seq
  WHERE w.side = 1 AND cur IS NOT NULL AND NOT cur.deleted)"""


_CHANGES = """SELECT DISTINCT uid AS key, log_time AS vtime, change_seq AS seq,
         value IS NULL AS deleted, value.UID AS UID, value.GENDER AS GENDER,
         value.AGE AS AGE, value.OCCUPATION AS OCCUPATION, value.ZIP AS ZIP
  FROM profile_updates WHERE uid IS NOT NULL"""
_USER_LOG_BY_TIME = """SELECT key, vtime, seq, deleted, UID, GENDER, AGE, OCCUPATION, ZIP
  FROM ulog WHERE phase = 0
  UNION ALL """ + _CHANGES

JOIN_STREAM_TABLE_SQL = USERS_CTE + "," + _RATINGS + """
SELECT r.event_seq, CAST(r.ruid AS VARCHAR) AS key, r.ruid, r.rmid, r.rating, r."timestamp",
       u.UID, u.GENDER, u.AGE, u.OCCUPATION, u.ZIP
FROM ratings r JOIN users_latest u ON CAST(r.ruid AS VARCHAR) = u.UID"""

JOIN_RENDER_SQL = USERS_CTE + "," + _RATINGS + f"""
SELECT r.event_seq, CAST(r.ruid AS VARCHAR) AS key, {_render_sql('r', 'u')} AS value
FROM ratings r JOIN users_latest u ON CAST(r.ruid AS VARCHAR) = u.UID"""

JOIN_GLOBAL_TABLE_SQL = USERS_CTE + "," + _RATINGS + """
SELECT r.event_seq, r.record_key AS key, r.ruid, r.rmid, r.rating, r."timestamp",
       u.UID, u.GENDER, u.AGE, u.OCCUPATION, u.ZIP
FROM ratings r JOIN user_final u ON CAST(r.ruid AS VARCHAR) = u.key AND NOT u.deleted"""

JOIN_GLOBAL_TABLE_STREAM_KEY_SQL = USERS_CTE + "," + _RATINGS + """
SELECT r.event_seq, r.record_key AS key, r.ruid, r.rmid, r.rating, r."timestamp",
       u.UID, u.GENDER, u.AGE, u.OCCUPATION, u.ZIP
FROM ratings r JOIN user_final u ON r.record_key = u.key AND NOT u.deleted"""

RATING_USER_GLOBAL_JOIN_JOB_SQL = USERS_CTE + "," + _RATINGS + f"""
SELECT r.event_seq, r.record_key AS key, {_render_sql('r', 'u')} AS value
FROM ratings r JOIN user_final u ON CAST(r.ruid AS VARCHAR) = u.key AND NOT u.deleted"""

RATING_JOIN_UNMATCHED_SQL = USERS_CTE + "," + _RATINGS + """
SELECT r.event_seq, r.ruid, CASE WHEN u.key IS NULL THEN 'unknown' ELSE 'deleted' END AS reason
FROM ratings r LEFT JOIN user_final u ON CAST(r.ruid AS VARCHAR) = u.key
WHERE u.key IS NULL OR u.deleted"""

JOIN_STREAM_TABLE_ASOF_SQL = "WITH" + _RATINGS + _asof_sql(_CHANGES) + """
SELECT * FROM matched"""

RATING_USER_JOIN_JOB_SQL = USERS_CTE + "," + _RATINGS + _asof_sql(_USER_LOG_BY_TIME) + f"""
SELECT m.event_seq, m.key, {_render_sql('m', 'm')} AS value FROM matched m"""

RATING_COUNT_BY_AGE_SQL = USERS_CTE + "," + _RATINGS + _asof_sql(_USER_LOG_BY_TIME) + """
SELECT AGE AS age, count(*) AS count FROM matched GROUP BY AGE"""

RATINGS_WITH_MOVIE_SQL = MOVIES_CTE + "," + _RATINGS + """
SELECT r.event_seq, r.rmid, r.ruid, r.rating, m.TITLE, m.GENRE, m."YEAR"
FROM ratings r JOIN movie_latest m ON CAST(r.rmid AS VARCHAR) = m.MOVIEID"""

RATING_COUNT_BY_GENRE_SQL = MOVIES_CTE + "," + _RATINGS + """,
g AS (SELECT DISTINCT MOVIEID, unnest(string_split(GENRE, '|')) AS genre
      FROM movie_latest WHERE GENRE IS NOT NULL)
SELECT g.genre, count(*) AS count
FROM ratings r JOIN g ON CAST(r.rmid AS VARCHAR) = g.MOVIEID GROUP BY g.genre"""

RATING_COUNT_BY_MOVIE_YEAR_SQL = MOVIES_CTE + "," + _RATINGS + """
SELECT m."YEAR" AS year, count(*) AS count
FROM ratings r JOIN movie_latest m ON CAST(r.rmid AS VARCHAR) = m.MOVIEID
WHERE m."YEAR" IS NOT NULL GROUP BY m."YEAR\""""


# ------------------------------------------------------------------- queries
def keyed_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Distinct ratings keyed by user id text, with their log time."""
    return read_records(spark, base, "rating_events").select(
        "event_seq", decimal_key("ruid").alias("key"), "record_key",
        *RATING_FIELDS, "log_time")


def join_stream_table_query(spark: SparkSession, base: str) -> DataFrame:
    """Ratings joined to the loaded user table by user id."""
    table = user_plans.loaded_users(spark, base)
    r = keyed_ratings(spark, base)
    return join_table(r, table, r["key"], "UID").select(*JOINED)


def join_render_query(spark: SparkSession, base: str) -> DataFrame:
    """Joined rating and user pairs rendered as one text value."""
    joined = join_stream_table_query(spark, base)
    return joined.select("event_seq", "key",
                         render_pair(RATING_FIELDS, USER_FIELDS).alias("value"))


def final_users(spark: SparkSession, base: str, keep_deleted: bool = False) -> DataFrame:
    return user_table(user_plans.user_log_query(spark, base), keep_deleted=keep_deleted)


def _global_join(spark: SparkSession, base: str, by_record_key: bool) -> DataFrame:
    r = keyed_ratings(spark, base).drop("key")
    table = final_users(spark, base)
    lookup = r["record_key"] if by_record_key else decimal_key(r["ruid"])
    joined = join_replicated(r, table, lookup, "key")
    return joined.select("event_seq", F.col("record_key").alias("key"),
                         *RATING_FIELDS, *USER_FIELDS)


def join_global_table_query(spark: SparkSession, base: str) -> DataFrame:
    """Ratings looked up by user id in the replicated final user table."""
    return _global_join(spark, base, by_record_key=False)


def join_global_table_stream_key_query(spark: SparkSession, base: str) -> DataFrame:
    """Ratings looked up by their own record key (a movie id) in the user table."""
    return _global_join(spark, base, by_record_key=True)


def rating_user_global_join_job_query(spark: SparkSession, base: str) -> DataFrame:
    """Rendered pairs of the replicated-table join, keyed by the rating's key."""
    joined = join_global_table_query(spark, base)
    return joined.select("event_seq", "key",
                         render_pair(RATING_FIELDS, USER_FIELDS).alias("value"))


def rating_join_unmatched_query(spark: SparkSession, base: str) -> DataFrame:
    """Ratings the user join drops, written to an audit output: user never known, or deleted."""
    r = keyed_ratings(spark, base)
    states = final_users(spark, base, keep_deleted=True).select("key", "deleted")
    joined = r.join(states, r["key"] == states["key"], "left")
    dropped = (joined.where(states["key"].isNull() | states["deleted"])
               .select("event_seq", "ruid",
                       F.when(states["key"].isNull(), F.lit("unknown"))
                       .otherwise(F.lit("deleted")).alias("reason")))
    return written(dropped, "ratings-without-user")


def _asof_users(spark: SparkSession, base: str, with_import: bool,
                rows_per_task: int) -> DataFrame:
    r = keyed_ratings(spark, base).drop("record_key")
    changes = profile_changes(user_plans.profile_updates(spark, base)
                              ).where(F.col("key").isNotNull())
    if with_import:
        imported = user_plans.user_log_query(spark, base).where(
            (F.col("phase") == 0) & F.col("key").isNotNull())
        changes = imported.unionByName(changes)
    joined = asof_latest(r, changes, key="key", probe_time="log_time", version_time="vtime",
                         version_seq="seq", value_cols=USER_FIELDS, deleted="deleted",
                         rows_per_task=rows_per_task)
    return joined.where("matched").select(*JOINED)


def join_stream_table_asof_query(spark: SparkSession, base: str,
                                 rows_per_task: int = 1_000_000) -> DataFrame:
    """Each rating with its user's profile version current at its log time."""
    return _asof_users(spark, base, with_import=False, rows_per_task=rows_per_task)


def rating_user_join_job_query(spark: SparkSession, base: str,
                               rows_per_task: int = 1_000_000) -> DataFrame:
    """Rendered pairs of each rating and its user version at its log time, from the output log.

    The user log starts with the CSV import, which precedes every rating,
    and continues with the profile changes in log-time order.
    """
    joined = _asof_users(spark, base, with_import=True, rows_per_task=rows_per_task)
    return written(joined.select("event_seq", "key", render_pair(RATING_FIELDS, USER_FIELDS).alias("value")),
                   "rating-user-pairs")


def rating_count_by_age_query(spark: SparkSession, base: str,
                              rows_per_task: int = 1_000_000) -> DataFrame:
    """Ratings per AGE text of the user version current at each rating."""
    joined = _asof_users(spark, base, with_import=True, rows_per_task=rows_per_task)
    return joined.groupBy(F.col("AGE").alias("age")).agg(F.count(F.lit(1)).alias("count"))


def ratings_with_movie_query(spark: SparkSession, base: str) -> DataFrame:
    """Ratings enriched with their movie's title, genres and year."""
    r = read_records(spark, base, "rating_events")
    table = movie_plans.movie_table(spark, base)
    joined = join_replicated(r, table, decimal_key(r["rmid"]), "MOVIEID")
    return joined.select("event_seq", "rmid", "ruid", "rating", "TITLE", "GENRE", "YEAR")


def _per_movie(spark: SparkSession, base: str) -> DataFrame:
    """Distinct ratings counted per movie id text before any join.

    The count is one row per movie, so the joins after it move movies, not
    ratings, and the hot movie is reduced map-side first.
    """
    return count_by_movie(read_records(spark, base, "rating_events").select("event_seq", "rmid"))


def rating_count_by_genre_query(spark: SparkSession, base: str) -> DataFrame:
    """Ratings per genre; a rating counts once for each genre of its movie."""
    genres = movie_plans.with_genres(movie_plans.movie_table(spark, base))
    counts = _per_movie(spark, base)
    return (counts.join(genres, counts["movie_id"] == genres["MOVIEID"])
            .groupBy("genre").agg(F.sum("count").alias("count")))


def rating_count_by_movie_year_query(spark: SparkSession, base: str) -> DataFrame:
    """Ratings per movie YEAR text, via each rating's movie."""
    table = movie_plans.movie_table(spark, base).where(F.col("YEAR").isNotNull())
    counts = _per_movie(spark, base)
    return (counts.join(table, counts["movie_id"] == table["MOVIEID"])
            .groupBy(F.col("YEAR").alias("year")).agg(F.sum("count").alias("count")))
