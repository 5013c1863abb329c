"""Named queries that run the streaming jobs over a folder of tables.

Each query runs a job from :mod:`keyedflow.streaming.jobs` over the logs in
``base`` with an available-now trigger, into a fresh folder under the
session's shared checkpoint folder, and returns a batch read of what the
job wrote (or of its state).  Queries whose result depends on how input
arrives replay the log by calendar month of log time, one micro-batch per
month, or cut it at a date into two runs.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.plans.movies import (MOVIE_COUNT_BY_YEAR_SQL, MOVIE_COUNT_GENRE_SQL,
                                    MOVIES_CTE, MOVIES_FILTER_YEAR_SQL)
from keyedflow.plans.ratings import RATING_COUNT_BY_MOVIE_SQL
from keyedflow.plans.text import (WORD_COUNT_SQL, WORDS_FILTER_PREFIX_SQL, WORDS_LOWER_CTE,
                                  WORDS_UPPERCASE_SQL)
from keyedflow.plans.users import TABLE_REPLICATED_SQL
from keyedflow.session import fresh_path, written
from keyedflow.sources.delimited import MOVIE_FIELDS, USER_FIELDS, user_records
from keyedflow.sources.tables import read_table, table_log
from keyedflow.streaming import erasure, jobs, snapshots, standings, state
from keyedflow.streaming.replay import (month_of, quarter_of, replay_by_period,
                                       replay_in_slices, stage_split)
from keyedflow.streaming.sinks import AVRO

NESTED = jobs.NESTED
# The date that cuts the text log into a first and a second run.
RESTART_CUT = datetime(2017, 8, 22, 0, 0, 0, tzinfo=timezone.utc)

# ---------------------------------------------------------------- DuckDB SQL
# What the streaming queries return, over the same tables.
WORDS_FILTER_JOB_SQL = WORDS_FILTER_PREFIX_SQL
WORDS_UPPERCASE_JOB_SQL = WORDS_UPPERCASE_SQL
SINK_APPEND_SQL = WORDS_LOWER_CTE + """
SELECT line_id, pos, record_key AS key, word AS value FROM words WHERE starts_with(word, 'a')"""
SINK_FAN_OUT_SQL = WORDS_LOWER_CTE + """
SELECT o.output, w.line_id, w.pos, w.word
FROM words w, (VALUES ('log'), ('print')) o(output) WHERE starts_with(w.word, 'a')"""
WORD_COUNT_JOB_SQL = WORD_COUNT_SQL
STATE_SCAN_SQL = WORD_COUNT_SQL
STATE_RESUME_SQL = WORD_COUNT_SQL
SINK_COMPACTED_SQL = WORD_COUNT_SQL
STATE_LOOKUP_SQL = WORDS_LOWER_CTE + """
SELECT word, count(*) AS count FROM words WHERE word = 'test' GROUP BY word"""
STATE_RESTART_FRESH_SQL = WORDS_LOWER_CTE + """
SELECT word, count(*) AS count FROM words
WHERE log_time >= TIMESTAMPTZ '2017-08-22 00:00:00+00' GROUP BY word"""
SINK_COUNT_UPDATES_SQL = WORDS_LOWER_CTE + """,
m AS (SELECT strftime(timezone('UTC', log_time), '%Y-%m') AS batch, word, count(*) AS n
      FROM words GROUP BY 1, 2)
SELECT batch, word, CAST(sum(n) OVER (PARTITION BY word ORDER BY batch) AS BIGINT) AS count
FROM m"""
RATING_COUNT_UPDATE_LOG_SQL = """
WITH r AS (SELECT DISTINCT event_seq, rmid, log_time FROM rating_events),
m AS (SELECT strftime(timezone('UTC', log_time), '%Y-%m') AS batch,
             CAST(rmid AS VARCHAR) AS movie_id, count(*) AS n FROM r GROUP BY 1, 2)
SELECT batch, movie_id,
       CAST(sum(n) OVER (PARTITION BY movie_id ORDER BY batch) AS BIGINT) AS count
FROM m"""
MOVIE_FILTER_JOB_SQL = MOVIES_FILTER_YEAR_SQL
MOVIE_COUNT_JOB_SQL = MOVIE_COUNT_BY_YEAR_SQL
COMEDY_COUNT_JOB_SQL = MOVIE_COUNT_GENRE_SQL
CONVERT_TO_AVRO_SQL = MOVIES_CTE + """
SELECT line_id, MOVIEID AS key, MOVIEID, TITLE, GENRE, "YEAR" FROM movies"""
SOURCE_TEXT_STREAM_SQL = """
SELECT DISTINCT line_id, topic_part, record_key, value FROM text_lines"""
SOURCE_AVRO_STREAM_SQL = """
SELECT DISTINCT event_seq, record_key AS key, ruid, rmid, rating, "timestamp"
FROM rating_events"""
RATINGS_DEDUP_SQL = """
SELECT DISTINCT event_seq, topic_part, record_key, ruid, rmid, rating, "timestamp", log_time
FROM rating_events"""
RATING_COUNT_JOB_SQL = RATING_COUNT_BY_MOVIE_SQL
USERS_TABLE_UPSERT_SQL = TABLE_REPLICATED_SQL
WORD_COUNT_CHANGES_SQL = WORDS_LOWER_CTE + """,
months AS (SELECT word, strftime(timezone('UTC', log_time), '%Y-%m') AS month FROM words)
SELECT word, nullif(count(*) FILTER (month <= '2017-08'), 0) AS count_before, count(*) AS count_after
FROM months WHERE month <= '2017-11' GROUP BY word HAVING count(*) FILTER (month > '2017-08') > 0"""

MOVIE_SCORE_JOB_SQL = """
WITH r AS (SELECT rmid, ruid, arg_max(rating, event_seq) AS rating FROM rating_events
           WHERE ruid BETWEEN 1 AND 6040 AND rmid BETWEEN 1 AND 3952 AND rating BETWEEN 1 AND 5
           GROUP BY rmid, ruid)
SELECT rmid, count(*) AS raters, avg(rating) AS mean_rating FROM r GROUP BY rmid"""
TRENDING_MOVIES_JOB_SQL = """
WITH r AS (SELECT DISTINCT event_seq, rmid, CAST(timezone('UTC', to_timestamp("timestamp" / 1000.0)) AS DATE) AS day
           FROM rating_events WHERE "timestamp" BETWEEN 1487715775521 AND 1519273364600),
c AS (SELECT day, rmid, count(*) AS ratings FROM r GROUP BY day, rmid)
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY ratings DESC, rmid) AS INTEGER) AS rank, rmid, ratings
FROM c QUALIFY rank <= 10"""
USER_ERASURE_JOB_SQL = """
WITH d AS (SELECT uid, max(log_time) AS deleted_at FROM profile_updates
           WHERE value IS NULL AND uid IS NOT NULL GROUP BY uid)
SELECT DISTINCT event_seq, topic_part, record_key, ruid, rmid, rating, "timestamp", log_time
FROM rating_events LEFT JOIN d ON uid = CAST(ruid AS VARCHAR)
WHERE deleted_at IS NULL OR log_time >= deleted_at"""


def _run_dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    root = fresh_path(spark, name)
    return f"{root}/out", f"{root}/ckpt"


def _batches(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


# ------------------------------------------------------------------ words
def _words_filter_run(spark: SparkSession, base: str, prefix: str) -> str:
    out, ckpt = _run_dirs(spark, "words-filter")
    jobs.words_filter_job(spark, table_log(base, "text_lines"), out, ckpt, prefix=prefix)
    return out


def words_filter_job_query(spark: SparkSession, base: str, prefix: str = "a") -> DataFrame:
    """The words kept by the streaming prefix filter, read from its log."""
    out = _words_filter_run(spark, base, prefix)
    return _batches(spark, f"{out}/log").select(
        "line_id", "pos", F.col("key").alias("record_key"), F.col("value").alias("word"))


def sink_append_query(spark: SparkSession, base: str, prefix: str = "a") -> DataFrame:
    """The append log of kept words read back: line_id, pos, key, value."""
    out = _words_filter_run(spark, base, prefix)
    return _batches(spark, f"{out}/log").select("line_id", "pos", "key", "value")


def sink_fan_out_query(spark: SparkSession, base: str, prefix: str = "a") -> DataFrame:
    """Both outputs of the filter job, fed from one read per micro-batch."""
    out = _words_filter_run(spark, base, prefix)
    log = _batches(spark, f"{out}/log").select(
        F.lit("log").alias("output"), "line_id", "pos", F.col("value").alias("word"))
    shown = _batches(spark, f"{out}/print").select(
        F.lit("print").alias("output"), "line_id", "pos", "word")
    return log.unionByName(shown)


def words_uppercase_job_query(spark: SparkSession, base: str) -> DataFrame:
    """Upper-cased words written by the streaming job, read from its log."""
    out, ckpt = _run_dirs(spark, "words-uppercase")
    jobs.words_uppercase_job(spark, table_log(base, "text_lines"), out, ckpt)
    return _batches(spark, f"{out}/log").select(
        "line_id", "pos", F.col("key").alias("record_key"), F.col("value").alias("word"))


def _word_count_run(spark: SparkSession, base: str, name: str = "word-count"
                    ) -> tuple[str, str]:
    out, ckpt = _run_dirs(spark, "word-count")
    jobs.word_count_job(spark, table_log(base, "text_lines"), out, ckpt, name=name)
    return out, f"{ckpt}/{name}"


def compacted(spark: SparkSession, out: str, key: str) -> DataFrame:
    """The compacted table of a count job: latest count per key; empty if nothing was counted."""
    table = snapshots.latest_snapshot(spark, f"{out}/compacted")
    if table is None:
        return spark.createDataFrame([], f"{key} string, count long")
    return table.select(key, "count")


def word_count_job_query(spark: SparkSession, base: str) -> DataFrame:
    """The compacted word-count table after the whole text log."""
    out, _ = _word_count_run(spark, base)
    return compacted(spark, out, "word")


def word_count_state_query_job_query(spark: SparkSession, base: str) -> DataFrame:
    """All words and counts read from the count job's durable state."""
    _, store = _word_count_run(spark, base)
    return state.scan(spark, store)


def state_scan_query(spark: SparkSession, base: str) -> DataFrame:
    """Every word and count held in the word-count state."""
    _, store = _word_count_run(spark, base)
    return state.scan(spark, store)


def state_lookup_query(spark: SparkSession, base: str, word: str = "test") -> DataFrame:
    """One word's count from the state, compared exactly; no row if unseen."""
    _, store = _word_count_run(spark, base)
    return state.lookup(spark, store, word)


def state_resume_query(spark: SparkSession, base: str) -> DataFrame:
    """A word count stopped at the cut date and resumed under the same name."""
    root = fresh_path(spark, "state-resume")
    stage, out, ckpt = f"{root}/in", f"{root}/out", f"{root}/ckpt"
    text = read_table(spark, base, "text_lines")

    def run() -> None:
        jobs.word_count_job(spark, stage, out, ckpt, name="word-count", glob=NESTED)
    stage_split(text, F.col("log_time") < F.lit(RESTART_CUT), stage, run, run)
    return state.scan(spark, f"{ckpt}/word-count")


def state_restart_fresh_query(spark: SparkSession, base: str) -> DataFrame:
    """After a stop, a count under a new name sees only what it reads itself."""
    root = fresh_path(spark, "state-fresh")
    text = read_table(spark, base, "text_lines")
    before = F.col("log_time") < F.lit(RESTART_CUT)
    text.where(before).write.parquet(f"{root}/in1")
    jobs.word_count_job(spark, f"{root}/in1", f"{root}/out1", f"{root}/ckpt",
                        name="count-one", glob=NESTED)
    text.where(~before).write.parquet(f"{root}/in2")
    jobs.word_count_job(spark, f"{root}/in2", f"{root}/out2", f"{root}/ckpt",
                        name="count-two", glob=NESTED)
    return state.scan(spark, f"{root}/ckpt/count-two")


def _monthly_word_counts(spark: SparkSession, base: str, outputs: tuple[str, ...]) -> str:
    """Replays the text log month by month; compacts once after the last month."""
    root = fresh_path(spark, "word-count-monthly")
    stage, out, ckpt = f"{root}/in", f"{root}/out", f"{root}/ckpt"
    text = read_table(spark, base, "text_lines")
    replay_by_period(text, month_of(F.col("log_time")), stage,
                     lambda _: jobs.word_count_job(spark, stage, out, ckpt, glob=NESTED,
                                                   period_col="month", outputs=outputs,
                                                   compact_at_end=False))
    if "compacted" in outputs:
        jobs.compact_counts(spark, out, "word")
    return out


def sink_count_updates_query(spark: SparkSession, base: str) -> DataFrame:
    """The word-count update log with one micro-batch per month."""
    out = _monthly_word_counts(spark, base, ("updates",))
    return _batches(spark, f"{out}/updates").select("batch", "word", "count")


def sink_compacted_query(spark: SparkSession, base: str) -> DataFrame:
    """The compacted word-count table after monthly micro-batches."""
    out = _monthly_word_counts(spark, base, ("updates", "compacted"))
    return compacted(spark, out, "word")


def word_count_changes_query(spark: SparkSession, base: str, first: str = "2017-08",
                             second: str = "2017-11") -> DataFrame:
    """Words whose stored count changed between the ends of two months (``yyyy-MM``)."""
    root = fresh_path(spark, "word-count-changes")
    stage, ckpt = f"{root}/in", f"{root}/ckpt"
    committed: dict[str, int] = {}

    def count(month: str) -> None:
        query = jobs.word_count_job(spark, stage, f"{root}/out", ckpt, glob=NESTED,
                                    outputs=("updates",), compact_at_end=False)
        committed[month] = query.lastProgress["batchId"]
    replay_by_period(read_table(spark, base, "text_lines"), month_of(F.col("log_time")), stage, count)
    before, after = (max((batch for month, batch in committed.items() if month <= end), default=None)
                     for end in (first, second))
    store = f"{ckpt}/word-count"
    if after is None:  # nothing was counted by then
        return spark.createDataFrame([], "word string, count_before long, count_after long")
    if before is None:
        return state.read_counts(spark, store, batch_id=after).select(
            "word", F.lit(None).cast("long").alias("count_before"), F.col("count").alias("count_after"))
    return state.changes(spark, store, before, after)


# ----------------------------------------------------------------- movies
def movie_filter_job_query(spark: SparkSession, base: str, year: str = "1997") -> DataFrame:
    """Movie records of the year, as the streaming filter job logged them."""
    out, ckpt = _run_dirs(spark, "movie-filter")
    jobs.movie_filter_job(spark, table_log(base, "movie_lines"), out, ckpt, year=year)
    return _batches(spark, f"{out}/log").select("line_id", *MOVIE_FIELDS)


def movie_count_job_query(spark: SparkSession, base: str) -> DataFrame:
    """The compacted per-year movie count table of the streaming job."""
    out, ckpt = _run_dirs(spark, "movie-count")
    jobs.movie_count_job(spark, table_log(base, "movie_lines"), out, ckpt)
    return compacted(spark, out, "year")


def comedy_count_job_query(spark: SparkSession, base: str, genre: str = "Comedy") -> DataFrame:
    """The running count of records listing the genre, after all input."""
    out, ckpt = _run_dirs(spark, "comedy-count")
    jobs.comedy_count_job(spark, table_log(base, "movie_lines"), out, ckpt, genre=genre)
    return compacted(spark, out, "genre")


def _import_records(spark: SparkSession, out: str, fields: list[str]) -> DataFrame:
    recs = spark.read.format(AVRO).load(f"{out}/records")
    return recs.select("line_id", "key", *fields, F.col("part").cast("int").alias("part"))


def movie_import_job_query(spark: SparkSession, base: str) -> DataFrame:
    """Movie records written as Avro by the import job, read back."""
    out, ckpt = _run_dirs(spark, "movie-import")
    jobs.movie_import_job(spark, table_log(base, "movie_lines"), out, ckpt)
    return _import_records(spark, out, MOVIE_FIELDS)


def user_import_job_query(spark: SparkSession, base: str) -> DataFrame:
    """User records written as Avro by the import job, read back."""
    out, ckpt = _run_dirs(spark, "user-import")
    jobs.user_import_job(spark, table_log(base, "user_lines"), out, ckpt)
    return _import_records(spark, out, USER_FIELDS)


def convert_to_avro_query(spark: SparkSession, base: str) -> DataFrame:
    """The Avro movie record stream read back."""
    out, ckpt = _run_dirs(spark, "movies-avro")
    jobs.convert_to_avro_job(spark, table_log(base, "movie_lines"), out, ckpt)
    return spark.read.format(AVRO).load(f"{out}/avro").select(
        "line_id", "key", *MOVIE_FIELDS)


# ------------------------------------------------------------------- logs
def source_text_stream_query(spark: SparkSession, base: str) -> DataFrame:
    """The text log read as a stream, each record once, exactly as stored."""
    out, ckpt = _run_dirs(spark, "text-source")
    jobs.log_copy_job(spark, table_log(base, "text_lines"), out, ckpt, table="text_lines")
    return _batches(spark, f"{out}/log").select("line_id", "topic_part", "record_key", "value")


def source_avro_stream_query(spark: SparkSession, base: str) -> DataFrame:
    """The rating log as typed records with their key, each record once."""
    out, ckpt = _run_dirs(spark, "rating-source")
    jobs.log_copy_job(spark, table_log(base, "rating_events"), out, ckpt, table="rating_events")
    return _batches(spark, f"{out}/log").select(
        "event_seq", F.col("record_key").alias("key"), "ruid", "rmid", "rating", "timestamp")


def ratings_dedup_query(spark: SparkSession, base: str) -> DataFrame:
    """The rating log written once per record by the streaming dedup job.

    The log arrives in three slices, so a copy can come in a later
    micro-batch than its first delivery and must be dropped there.
    """
    root = fresh_path(spark, "ratings-dedup")
    stage, out, ckpt = f"{root}/in", f"{root}/out", f"{root}/ckpt"
    ratings = read_table(spark, base, "rating_events")
    replay_in_slices(ratings, 3, stage,
                     lambda _: jobs.ratings_dedup_job(spark, stage, out, ckpt, glob=NESTED))
    return _batches(spark, f"{out}/log").select(
        "event_seq", "topic_part", "record_key", "ruid", "rmid", "rating", "timestamp",
        "log_time")


# ---------------------------------------------------------------- ratings
def rating_count_job_query(spark: SparkSession, base: str) -> DataFrame:
    """Final totals of the streaming rating count: latest total per movie."""
    out, ckpt = _run_dirs(spark, "rating-count")
    jobs.rating_count_job(spark, table_log(base, "rating_events"), out, ckpt)
    updates = _batches(spark, f"{out}/updates")
    return (updates.groupBy("movie_id")
            .agg(F.max(F.struct("batch_id", "count")).alias("m"))
            .select("movie_id", F.col("m.count").alias("count")))


def rating_count_update_log_query(spark: SparkSession, base: str) -> DataFrame:
    """The rating-count update log with one micro-batch per month of log time."""
    root = fresh_path(spark, "rating-count-monthly")
    stage, out, ckpt = f"{root}/in", f"{root}/out", f"{root}/ckpt"
    ratings = read_table(spark, base, "rating_events")
    replay_by_period(ratings, month_of(F.col("log_time")), stage,
                     lambda _: jobs.rating_count_job(spark, stage, out, ckpt, glob=NESTED,
                                                     period_col="month", outputs=("updates",)))
    return _batches(spark, f"{out}/updates").select("batch", "movie_id", "count")


def movie_score_job_query(spark: SparkSession, base: str) -> DataFrame:
    """Raters and mean stars per movie, each user's latest rating counting."""
    out, ckpt = _run_dirs(spark, "movie-scores")
    standings.movie_score_job(spark, table_log(base, "rating_events"), out, ckpt)
    return standings.movie_scores(spark, out)


def trending_movies_job_query(spark: SparkSession, base: str) -> DataFrame:
    """The ten most rated movies of each day on which ratings were made."""
    out, ckpt = _run_dirs(spark, "trending-movies")
    standings.trending_movies_job(spark, table_log(base, "rating_events"), out, ckpt)
    return standings.trending_movies(spark, out)


def user_erasure_job_query(spark: SparkSession, base: str) -> DataFrame:
    """The stored rating log after erasing what users rated before they deleted their account."""
    log = f"{fresh_path(spark, 'stored-ratings')}/log"
    erasure.store_ratings(spark, log, read_table(spark, base, "rating_events"))
    erasure.erase_deleted_accounts(spark, log, read_table(spark, base, "profile_updates"))
    return erasure.stored_ratings(spark, log)


# ------------------------------------------------------------------ users
def users_table_upsert_query(spark: SparkSession, base: str) -> DataFrame:
    """The stored user table after merging the change log quarter by quarter."""
    root = fresh_path(spark, "users-upsert")
    stage, out, ckpt = f"{root}/in", f"{root}/out", f"{root}/ckpt"
    seed = user_records(read_table(spark, base, "user_lines"))
    changes = read_table(spark, base, "profile_updates")
    replay_by_period(changes, quarter_of(F.col("log_time")), stage,
                     lambda _: jobs.users_upsert_job(spark, stage, out, ckpt, glob=NESTED,
                                                     seed=seed))
    return jobs.current_users(spark, out)


def users_table_upsert_replay_query(spark: SparkSession, base: str) -> DataFrame:
    """The stored user table after every month of changes was delivered twice.

    Raises an error if the second delivery changed the table.
    """
    root = fresh_path(spark, "users-upsert-replay")
    stage, out, ckpt = f"{root}/in", f"{root}/out", f"{root}/ckpt"
    seed = user_records(read_table(spark, base, "user_lines"))
    updates = read_table(spark, base, "profile_updates")

    def merge(_: str) -> None:
        jobs.users_upsert_job(spark, stage, out, ckpt, glob=NESTED, seed=seed)
    month = month_of(F.col("log_time"))
    replay_by_period(updates, month, stage, merge)
    before = written(jobs.current_users(spark, out), "users-before-replay")
    replay_by_period(updates, F.concat(month, F.lit("-again")), stage, merge)
    after = jobs.current_users(spark, out)
    if not (before.exceptAll(after).isEmpty() and after.exceptAll(before).isEmpty()):
        raise RuntimeError("delivering the changes again altered the stored user table")
    return after


# ------------------------------------------------------------------ joins
def join_stream_table_asof_streaming_query(spark: SparkSession, base: str) -> DataFrame:
    """Ratings joined to their user's profile version as received so far.

    Ratings and profile changes are read as two streams from their logs and
    joined by one stateful operator keyed by user; the current version of
    every user is kept in state between micro-batches.
    """
    out, ckpt = _run_dirs(spark, "asof-stream")
    jobs.rating_user_join_job(spark, table_log(base, "rating_events"), None,
                              table_log(base, "profile_updates"), out, ckpt)
    return _batches(spark, f"{out}/joined").drop("batch_id")


def rating_user_join_stream_query(spark: SparkSession, base: str) -> DataFrame:
    """Rendered pairs of the streaming rating-user join over the whole logs."""
    out, ckpt = _run_dirs(spark, "rating-user-join")
    jobs.rating_user_join_job(spark, table_log(base, "rating_events"), table_log(base, "user_lines"),
                              table_log(base, "profile_updates"), out, ckpt)
    return _batches(spark, f"{out}/log").drop("batch_id")
