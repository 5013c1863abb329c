"""Long-running streaming jobs, each runnable on its own.

Every job reads one or more logs (folders of Parquet files) from the
earliest record on, keeps its progress and state in a checkpoint folder and
writes to an output folder.  Stopping a job and starting it again with the
same checkpoint resumes where it left off: committed input is not read
again and committed output is not written again.  A job run with
``available_now=True`` processes everything that is there and stops, which
is how a backfill or a scheduled catch-up run works; otherwise it keeps
running.

Run one from the command line::

    python -m keyedflow.streaming.jobs word_count --input IN --output OUT \\
        --checkpoint CKPT [--name word-count]

Output layout per job (under ``--output``):

* ``log/``        append log of records (Parquet, file-sink commit log), or
                  ``log/batch_id=N`` per micro-batch when fanned out
* ``print/``      labelled print lines, ``batch_id=N`` per micro-batch
* ``updates/``    new totals per micro-batch, ``batch_id=N``
* ``compacted/``  latest value per key, a stored table (see ``snapshots``)
* ``records/``    Avro records, ``batch_id=N/part=P``; ``rejects/`` bad lines
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from keyedflow.functions.render import decimal_key, render_pair
from keyedflow.operators.joins import replicated
from keyedflow.operators.movies import count_with_genre, filter_year
from keyedflow.operators.ratings import failed_checks
from keyedflow.operators.records import part_of
from keyedflow.operators.tables import profile_changes
from keyedflow.operators.words import (explode_words, words_lowercase, words_uppercase,
                                       words_with_prefix)
from keyedflow.sources.delimited import (MOVIE_FIELDS, USER_FIELDS, movie_records,
                                         rejects, user_records)
from keyedflow.sources.avro import string_record_schema
from keyedflow.sources.tables import RECORD_ID, SCHEMAS, read_stream
from keyedflow.streaming import snapshots
from keyedflow.streaming.dedup import drop_redelivered
from keyedflow.streaming.replay import month_of
from keyedflow.streaming.sinks import (AVRO, STATE_PARTITIONS, fan_out, print_line, run_to_end, start,
                                       write_batch)

RATING_FIELDS = ["ruid", "rmid", "rating", "timestamp"]


NESTED = "**"
MAX_FILES = "keyedflow.maxFilesPerTrigger"


def _source(spark: SparkSession, source: str | DataFrame, name: str, glob: str | None) -> DataFrame:
    """A log's stream; ``glob="**"`` reads every file in nested folders.

    ``source`` is the log's folder or a stream from any other source, such as
    ``spark.readStream.format("kafka")``, already brought to the log's columns.
    The session setting ``keyedflow.maxFilesPerTrigger`` bounds the files of a
    micro-batch, so a long backlog passes in many small ones.
    """
    if isinstance(source, DataFrame):
        return source.select(*SCHEMAS[name].names)
    files = spark.conf.get(MAX_FILES, None)
    return read_stream(spark, source, name, None if glob == NESTED else glob,
                       max_files_per_trigger=int(files) if files else None, recursive=glob == NESTED)


def _p(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *parts])


def _finish(query, available_now: bool):
    if available_now:
        run_to_end(query)
    return query


# ------------------------------------------------------------------ words
def _word_outputs(output: str, label: str) -> Callable[[DataFrame, int], None]:
    """Writes a batch of words to the append log and the print log."""
    def log(batch: DataFrame, bid: int) -> None:
        write_batch(batch.select("line_id", "pos", F.col("record_key").alias("key"),
                                 F.col("word").alias("value")), _p(output, "log"), bid)

    def show(batch: DataFrame, bid: int) -> None:
        write_batch(batch.select("line_id", "pos", "word",
                                 print_line(label, F.col("record_key"), F.col("word"))
                                 .alias("line")), _p(output, "print"), bid)
    return fan_out([log, show])


def words_filter_job(spark: SparkSession, input_dir: str, output: str, checkpoint: str, *,
                     prefix: str = "a", glob: str | None = None,
                     available_now: bool = True):
    """Lower-cased words starting with ``prefix`` to an append log and a print log."""
    lines = drop_redelivered(_source(spark, input_dir, "text_lines", glob), "line_id")
    kept = words_with_prefix(words_lowercase(lines), prefix)
    q = start(kept, checkpoint, each_batch=_word_outputs(output, "words-filtered"),
              available_now=available_now)
    return _finish(q, available_now)


def words_uppercase_job(spark: SparkSession, input_dir: str, output: str, checkpoint: str, *,
                        glob: str | None = None, available_now: bool = True):
    """One upper-cased word per output record, logged and printed."""
    lines = drop_redelivered(_source(spark, input_dir, "text_lines", glob), "line_id")
    q = start(words_uppercase(lines), checkpoint,
              each_batch=_word_outputs(output, "words-uppercase"), available_now=available_now)
    return _finish(q, available_now)


COUNT_OUTPUTS = ("updates", "print", "compacted")


def _count_outputs(output: str, key: str, label: str, compact: bool,
                   extra: list[str] | None = None,
                   outputs: tuple[str, ...] = COUNT_OUTPUTS,
                   compact_every: int = 1) -> Callable[[DataFrame, int], None]:
    """Writes each batch's new totals to the update log and the print log,
    and (if ``compact``) folds the update log into the compacted table
    every ``compact_every`` batches.  ``outputs`` picks the outputs a run
    keeps; compaction reads the update log, so it implies ``updates``.

    Compaction works like a log cleaner: it folds the log batches since the
    last version into the compacted table and rewrites only the buckets whose
    keys they hold, not the whole vocabulary.
    """
    extra = extra or []

    def updates(batch: DataFrame, bid: int) -> None:
        write_batch(batch.select(key, "count", *extra), _p(output, "updates"), bid)

    def show(batch: DataFrame, bid: int) -> None:
        write_batch(batch.select(print_line(label, F.col(key), F.col("count")).alias("line")),
                    _p(output, "print"), bid, fmt="text")

    def compacted(batch: DataFrame, bid: int) -> None:
        if (bid + 1) % compact_every == 0:
            compact_counts(batch.sparkSession, output, key, upto=bid)
    wanted = set(outputs) | ({"updates"} if compact and "compacted" in outputs else set())
    writers = [updates] if "updates" in wanted else []
    writers += [show] if "print" in wanted else []
    writers += [compacted] if compact and "compacted" in wanted else []
    return fan_out(writers)


def compact_counts(spark: SparkSession, output: str, key: str, upto: int | None = None):
    """Brings ``compacted/`` up to date with ``updates/`` (latest count per key)."""
    return snapshots.compact_log(spark, _p(output, "updates"), _p(output, "compacted"),
                                 key=key, value_cols=["count"], upto=upto)


def _finish_counts(spark: SparkSession, query, available_now: bool, output: str, key: str,
                   outputs: tuple[str, ...] = COUNT_OUTPUTS, compact_at_end: bool = True):
    """Ends an available-now count run by compacting what it appended."""
    _finish(query, available_now)
    if available_now and compact_at_end and "compacted" in outputs:
        compact_counts(spark, output, key)
    return query


def word_counts(lines: DataFrame, period_col: str | None = None) -> DataFrame:
    """Running count per lower-cased word (a stateful aggregate).

    With ``period_col`` the latest period label of each word's lines is kept
    beside its count, which labels each micro-batch's new totals.
    """
    keep = (period_col,) if period_col else ()
    words = explode_words(lines, F.lower, keep=keep).select(*keep, "word")
    aggs = [F.count(F.lit(1)).alias("count")]
    if period_col:
        aggs.append(F.max(period_col).alias("batch"))
    return words.groupBy("word").agg(*aggs)


def word_count_job(spark: SparkSession, input_dir: str, output: str, checkpoint: str, *,
                   name: str = "word-count", glob: str | None = None,
                   period_col: str | None = None, available_now: bool = True,
                   outputs: tuple[str, ...] = COUNT_OUTPUTS,
                   compact_at_end: bool = True):
    """Running, restartable word count.

    The counts live in durable state under ``checkpoint/name``: restarting
    with the same name resumes them, a new name starts from zero.  Every
    micro-batch appends its new totals to ``updates/`` and prints them;
    ``compacted/`` folds the update log into the latest count per word.  The state can be read at
    any time with :mod:`keyedflow.streaming.state`.
    """
    lines = drop_redelivered(_source(spark, input_dir, "text_lines", glob), "line_id")
    if period_col:
        lines = lines.withColumn(period_col, month_of(F.col("log_time")))
    counts = word_counts(lines, period_col)
    each = _count_outputs(output, "word", "wordcount", compact=True,
                          extra=["batch"] if period_col else None, outputs=outputs)
    q = start(counts, _p(checkpoint, name), mode="update", each_batch=each,
              available_now=available_now, name=None)
    return _finish_counts(spark, q, available_now, output, "word", outputs, compact_at_end)


# ----------------------------------------------------------------- movies
def movie_stream(spark: SparkSession, input_dir: str, glob: str | None = None) -> DataFrame:
    return movie_records(_source(spark, input_dir, "movie_lines", glob))


def movie_filter_job(spark: SparkSession, input_dir: str, output: str, checkpoint: str, *,
                     year: str = "1997", glob: str | None = None,
                     available_now: bool = True):
    """Movies of one year, printed, with a running count per year.

    Both outputs come from one read: each micro-batch prints its kept
    records and adds its per-year counts to the running totals stored in
    ``totals/``, printing the new totals.
    """
    kept = filter_year(movie_stream(spark, input_dir, glob), year)

    def records(batch: DataFrame, bid: int) -> None:
        write_batch(batch, _p(output, "log"), bid)
        write_batch(batch.select(print_line(f"movies-{year}", F.col("MOVIEID"), F.col("TITLE"))
                                 .alias("line")), _p(output, "print"), bid, fmt="text")

    def totals(batch: DataFrame, bid: int) -> None:
        spark = batch.sparkSession
        counts = batch.groupBy(F.col("YEAR").alias("year")).agg(F.count(F.lit(1)).alias("count"))
        snapshots.merge(spark, _p(output, "totals"), counts, bid, keys=["year"],
                        combine=lambda rows: rows.groupBy("year").agg(F.sum("count").alias("count")))
        new = snapshots.latest_snapshot(spark, _p(output, "totals"))
        touched = new.join(counts.select("year"), "year", "left_semi")
        write_batch(touched.select(print_line(f"count-{year}", F.col("year"), F.col("count"))
                                   .alias("line")), _p(output, "print_counts"), bid, fmt="text")
    q = start(kept, checkpoint, each_batch=fan_out([records, totals]),
              available_now=available_now)
    return _finish(q, available_now)


def movie_count_job(spark: SparkSession, input_dir: str, output: str, checkpoint: str, *,
                    name: str = "movie-count", glob: str | None = None,
                    available_now: bool = True):
    """Running count of movie records per year text, logged and compacted."""
    movies = movie_stream(spark, input_dir, glob).where(F.col("YEAR").isNotNull())
    counts = movies.groupBy(F.col("YEAR").alias("year")).agg(F.count(F.lit(1)).alias("count"))
    q = start(counts, _p(checkpoint, name), mode="update",
              each_batch=_count_outputs(output, "year", "movie-count", compact=True),
              available_now=available_now)
    return _finish_counts(spark, q, available_now, output, "year")


def comedy_count_job(spark: SparkSession, input_dir: str, output: str, checkpoint: str, *,
                     genre: str = "Comedy", name: str = "comedy-count-v1",
                     glob: str | None = None, available_now: bool = True):
    """Running count of movie records listing ``genre``.

    The state lives under ``checkpoint/name``; after a change of the
    counting rule, run under a new name to count again from zero.
    """
    counts = count_with_genre(movie_stream(spark, input_dir, glob), genre)
    q = start(counts, _p(checkpoint, name), mode="update",
              each_batch=_count_outputs(output, "genre", "comedy-count", compact=True),
              available_now=available_now)
    return _finish_counts(spark, q, available_now, output, "genre")


# ---------------------------------------------------------------- imports
def _import_job(spark: SparkSession, input_dir: str, output: str, checkpoint: str,
                table: str, fields: list[str], parse: Callable[[DataFrame], DataFrame],
                partitions: int, glob: str | None, available_now: bool):
    lines = _source(spark, input_dir, table, glob)
    key_field = fields[0]

    def records(batch: DataFrame, bid: int) -> None:
        recs = parse(batch).withColumn("key", F.col(key_field))
        recs = recs.select("line_id", "key", *fields, part_of("key", partitions).alias("part"))
        # every task writes its records into the part folders directly; no
        # shuffle funnels a part through one writer
        write_batch(recs, _p(output, "records"), bid, fmt=AVRO, partition_by=["part"])

    def rejected(batch: DataFrame, bid: int) -> None:
        write_batch(rejects(batch, len(fields)), _p(output, "rejects"), bid)
    q = start(lines, checkpoint, each_batch=fan_out([records, rejected]),
              available_now=available_now)
    return _finish(q, available_now)


def movie_import_job(spark: SparkSession, input_dir: str, output: str, checkpoint: str, *,
                     partitions: int = 2, glob: str | None = None, available_now: bool = True):
    """Movie CSV lines to Avro records keyed and partitioned by MOVIEID."""
    return _import_job(spark, input_dir, output, checkpoint, "movie_lines", MOVIE_FIELDS,
                       movie_records, partitions, glob, available_now)


def user_import_job(spark: SparkSession, input_dir: str, output: str, checkpoint: str, *,
                    partitions: int = 2, glob: str | None = None, available_now: bool = True):
    """User CSV lines to Avro records keyed and partitioned by UID."""
    return _import_job(spark, input_dir, output, checkpoint, "user_lines", USER_FIELDS,
                       user_records, partitions, glob, available_now)


def convert_to_avro_job(spark: SparkSession, input_dir: str, output: str, checkpoint: str, *,
                        glob: str | None = None, available_now: bool = True):
    """Parsed movie records rewritten continuously as an Avro stream."""
    movies = movie_stream(spark, input_dir, glob).withColumn("key", F.col("MOVIEID"))
    out = movies.select("key", *MOVIE_FIELDS, "line_id")
    w = (out.writeStream.outputMode("append").format(AVRO)
         .option("avroSchema", string_record_schema("movie", ["key", *MOVIE_FIELDS],
                                                    {"line_id": "long"}))
         .option("path", _p(output, "avro")).option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w
    return _finish(w.start(), available_now)


# ------------------------------------------------------------------- logs
def log_copy_job(spark: SparkSession, input_dir: str, output: str, checkpoint: str, *,
                 table: str, glob: str | None = None, available_now: bool = True):
    """A log read as a stream, each record once, appended to a Parquet log."""
    unique = drop_redelivered(_source(spark, input_dir, table, glob), RECORD_ID[table])
    q = start(unique, checkpoint, fmt="parquet", path=_p(output, "log"),
              available_now=available_now)
    return _finish(q, available_now)


# ---------------------------------------------------------------- ratings
def rating_stream(spark: SparkSession, input_dir: str, glob: str | None = None,
                  dedup: bool = True) -> DataFrame:
    """The rating log as a stream, each record once (see ``drop_redelivered``)."""
    s = _source(spark, input_dir, "rating_events", glob)
    return drop_redelivered(s, "event_seq") if dedup else s


def rating_count_job(spark: SparkSession, input_dir: str, output: str, checkpoint: str, *,
                     name: str = "rating-count", glob: str | None = None,
                     period_col: str | None = None, available_now: bool = True,
                     outputs: tuple[str, ...] = ("updates", "print")):
    """Running count of distinct rating records per movie id text.

    Each micro-batch appends its new totals to ``updates/`` (not compacted)
    and prints them.  Every record's id is stored, so the stored rows are not
    counted on each write; the sum of the totals is the number of ids.
    """
    ratings = rating_stream(spark, input_dir, glob)
    keyed = ratings.select(decimal_key("rmid").alias("movie_id"),
                           *([month_of(F.col("log_time")).alias(period_col)]
                             if period_col else []))
    aggs = [F.count(F.lit(1)).alias("count")]
    if period_col:
        aggs.append(F.max(period_col).alias("batch"))
    counts = keyed.groupBy("movie_id").agg(*aggs)
    each = _count_outputs(output, "movie_id", "ratings-by-movie", compact=False,
                          extra=["batch"] if period_col else None, outputs=outputs)
    q = start(counts, _p(checkpoint, name), mode="update", each_batch=each,
              available_now=available_now, count_state_rows=False)
    return _finish(q, available_now)


def ratings_dedup_job(spark: SparkSession, input_dir: str, output: str, checkpoint: str, *,
                      glob: str | None = None,
                      available_now: bool = True):
    """The rating log written once per record to an append-only table."""
    s = _source(spark, input_dir, "rating_events", glob)
    unique = drop_redelivered(s, "event_seq")
    q = start(unique, checkpoint, fmt="parquet", path=_p(output, "log"),
              available_now=available_now)
    return _finish(q, available_now)


def rating_validate_job(spark: SparkSession, input_dir: str, output: str, checkpoint: str, *,
                        glob: str | None = None, available_now: bool = True):
    """Valid ratings to ``clean/``, failing ones with reasons to ``quarantine/``."""
    checked = failed_checks(rating_stream(spark, input_dir, glob))

    def clean(batch: DataFrame, bid: int) -> None:
        write_batch(batch.where("valid").drop("valid", "reasons"), _p(output, "clean"), bid)

    def quarantine(batch: DataFrame, bid: int) -> None:
        write_batch(batch.where(~F.col("valid")).drop("valid"), _p(output, "quarantine"), bid)
    q = start(checked, checkpoint, each_batch=fan_out([clean, quarantine]),
              available_now=available_now)
    return _finish(q, available_now)


# ------------------------------------------------------------------ users
def users_upsert_job(spark: SparkSession, input_dir: str, output: str, checkpoint: str, *,
                     glob: str | None = None, seed: DataFrame | None = None,
                     available_now: bool = True):
    """Merges profile changes into the stored user table, batch by batch.

    ``seed`` (imported user records: line_id and the five fields) starts
    the table when it is still empty.  Each change replaces its key's row
    whole or removes it; rows keep their (phase, seq) order so a replayed
    batch leaves the table unchanged.
    """
    table = _p(output, "users")
    if seed is not None and snapshots.latest_snapshot(spark, table) is None:
        first = seed.where(F.col("UID").isNotNull()).select(
            F.col("UID").alias("key"), F.lit(0).alias("phase"),
            F.col("line_id").alias("seq"), F.lit(False).alias("deleted"), *USER_FIELDS)
        snapshots.upsert(spark, table, first, -1, key="key", order=["phase", "seq"],
                         value_cols=USER_FIELDS, deleted="deleted")
    changes = profile_changes(_source(spark, input_dir, "profile_updates", glob)
                              ).where(F.col("key").isNotNull())

    def merge(batch: DataFrame, bid: int) -> None:
        snapshots.upsert(batch.sparkSession, table, batch, bid, key="key",
                         order=["phase", "seq"], value_cols=USER_FIELDS, deleted="deleted")
    q = start(changes.drop("vtime"), checkpoint, each_batch=merge, available_now=available_now)
    return _finish(q, available_now)


def current_users(spark: SparkSession, output: str) -> DataFrame:
    """The latest committed snapshot of the upserted user table."""
    snap = snapshots.latest_snapshot(spark, _p(output, "users"))
    return snap.select("key", *USER_FIELDS)


# ------------------------------------------------------------------ joins
def _print_ratings(batch: DataFrame, output: str, bid: int, labels: dict[str, str]) -> None:
    """Prints ratings as text, once per label with the key that the label names."""
    for label, key in labels.items():
        shown = print_line(label, F.col(key), F.to_json(F.struct(*RATING_FIELDS)))
        write_batch(batch.select(shown.alias("line")), _p(output, f"print_{label}"), bid, fmt="text")


_JOIN_STATE = T.StructType([T.StructField("t", T.LongType()), T.StructField("seq", T.LongType()),
                            T.StructField("deleted", T.BooleanType()),
                            *[T.StructField(c, T.StringType()) for c in USER_FIELDS]])
_JOIN_OUT = T.StructType([
    T.StructField("event_seq", T.LongType()), T.StructField("key", T.StringType()),
    T.StructField("ruid", T.IntegerType()), T.StructField("rmid", T.IntegerType()),
    T.StructField("rating", T.IntegerType()), T.StructField("timestamp", T.LongType()),
    *[T.StructField(c, T.StringType()) for c in USER_FIELDS]])


def _asof_stepper():
    """The per-key step of the streaming as-of join.

    Built inside a function so that Spark ships it to Python workers by
    value, with no need for this package to be installed there.
    """
    def _asof_step(key, chunks, state: GroupState):
        """Per user key and micro-batch: apply versions, emit ratings in time order.

        The key's rows of this micro-batch are sorted by (time, side, seq);
        a rating (side 1) takes the latest version (side 0) before it, be that
        from this micro-batch or the one kept in state.  State keeps a version
        with its time and seq, and only a later one replaces it: an old change
        that arrives late changes nothing.
        """
        frames = list(chunks)
        rows = frames[0] if len(frames) == 1 else pd.concat(frames, ignore_index=True)
        order = np.lexsort((rows["seq"].to_numpy(), rows["side"].to_numpy(),
                            rows["t"].to_numpy()))
        is_version = rows["side"].to_numpy()[order] == 0
        gone = rows["deleted"].astype("boolean").fillna(False).to_numpy(dtype=bool)[order]
        fields = {c: rows[c].to_numpy(dtype=object)[order] for c in USER_FIELDS}
        positions = np.where(is_version, np.arange(len(order)), -1)
        latest = np.maximum.accumulate(positions) if len(order) else positions
        times, seqs = rows["t"].to_numpy()[order], rows["seq"].to_numpy()[order]
        if state.exists:
            known_t, known_seq, deleted, *values = state.get
        else:
            known_t, known_seq, deleted, values = None, None, True, [None] * len(USER_FIELDS)
        newer = np.ones(len(order), dtype=bool)
        if known_t is not None:
            newer = (times > known_t) | ((times == known_t) & (seqs > known_seq))
        last = int(np.flatnonzero(is_version)[-1]) if is_version.any() else 0
        if is_version.any() and newer[last]:
            state.update((int(times[last]), int(seqs[last]), bool(gone[last]),
                          *[None if pd.isna(fields[c][last]) else str(fields[c][last])
                            for c in USER_FIELDS]))
        at = latest[~is_version]
        pick = np.where(at >= 0, at, 0)
        from_batch = (at >= 0) & newer[pick]
        live = np.where(from_batch, ~gone[pick], known_t is not None and not bool(deleted))
        if not live.any():
            return
        rating_rows = order[~is_version][live]
        chosen = pick[live]
        use_batch = from_batch[live]
        user = {c: np.where(use_batch, fields[c][chosen], values[i])
                for i, c in enumerate(USER_FIELDS)}
        yield pd.DataFrame({
            "event_seq": rows["seq"].to_numpy()[rating_rows].astype("int64"),
            "key": rows["key"].to_numpy()[rating_rows],
            "ruid": rows["ruid"].to_numpy()[rating_rows].astype("int32"),
            "rmid": rows["rmid"].to_numpy()[rating_rows].astype("int32"),
            "rating": rows["rating"].to_numpy()[rating_rows].astype("int32"),
            "timestamp": rows["ts_ms"].to_numpy()[rating_rows].astype("int64"),
            **user,
        })
    return _asof_step


def asof_join_stream(ratings: DataFrame, versions: DataFrame) -> DataFrame:
    """Each arriving rating joined to its user's version as received so far.

    ``ratings`` and ``versions`` are streams; they are unioned by user key
    into one stateful operator that keeps the current version per key.
    Within a micro-batch a key's rows are taken in time order, so while the
    two logs arrive in time order the result equals the batch as-of join; a
    rating arriving after a later change meets the version current on
    arrival.  State is one small row per user.
    """
    def common(df: DataFrame) -> DataFrame:
        return df.select("key", "t", "side", "seq", "deleted", *USER_FIELDS,
                         *RATING_FIELDS[:3], "ts_ms")

    none_s = F.lit(None).cast("string")
    none_i = F.lit(None).cast("int")
    r = common(ratings.select(
        F.col("key"), F.unix_micros("log_time").alias("t"), F.lit(1).alias("side"),
        F.col("event_seq").alias("seq"), F.lit(None).cast("boolean").alias("deleted"),
        *[none_s.alias(c) for c in USER_FIELDS], "ruid", "rmid", "rating",
        F.col("timestamp").alias("ts_ms")))
    v = common(versions.select(
        "key", F.coalesce(F.unix_micros("vtime"), F.lit(-(2 ** 63))).alias("t"),
        F.lit(0).alias("side"), "seq", "deleted", *USER_FIELDS,
        none_i.alias("ruid"), none_i.alias("rmid"), none_i.alias("rating"),
        F.lit(None).cast("long").alias("ts_ms")))
    both = r.unionByName(v)
    return both.groupBy("key").applyInPandasWithState(
        _asof_stepper(), _JOIN_OUT, _JOIN_STATE, "append", GroupStateTimeout.NoTimeout)


def rating_user_join_job(spark: SparkSession, ratings_dir: str, users_dir: str | None,
                         changes_dir: str, output: str, checkpoint: str, *,
                         ratings_glob: str | None = None, users_glob: str | None = None,
                         changes_glob: str | None = None, available_now: bool = True):
    """Ratings enriched with their user's version on arrival, rendered.

    The user log is the imported user CSV (before everything; left out when
    ``users_dir`` is None) followed by the profile change stream.  Ratings
    are re-keyed by user id; the joined rows go to ``joined/``, the rendered
    pairs to ``log/`` keyed by user id, and the pairs are printed to
    ``print/``.  A second query with a checkpoint of its own prints every
    rating, with a user or not, before and after re-keying.
    """
    ratings = rating_stream(spark, ratings_dir, ratings_glob)
    keyed = ratings.select("event_seq", decimal_key("ruid").alias("key"), "record_key",
                           *RATING_FIELDS, "log_time")
    versions = profile_changes(drop_redelivered(
        _source(spark, changes_dir, "profile_updates", changes_glob), "change_seq")
    ).where(F.col("key").isNotNull()).drop("phase")
    if users_dir is not None:
        imported = user_records(_source(spark, users_dir, "user_lines", users_glob)).select(
            F.col("UID").alias("key"), F.lit(None).cast("timestamp").alias("vtime"),
            F.col("line_id").alias("seq"), F.lit(False).alias("deleted"), *USER_FIELDS
        ).where(F.col("key").isNotNull())
        versions = imported.unionByName(versions)
    joined = asof_join_stream(keyed, versions)

    def log(batch: DataFrame, bid: int) -> None:
        write_batch(batch, _p(output, "joined"), bid)
        rendered = batch.select("event_seq", "key",
                                render_pair(RATING_FIELDS, USER_FIELDS).alias("value"))
        write_batch(rendered, _p(output, "log"), bid)
        write_batch(rendered.select(print_line("joined", F.col("key"), F.col("value"))
                                    .alias("line")), _p(output, "print"), bid, fmt="text")

    def show(batch: DataFrame, bid: int) -> None:
        _print_ratings(batch, output, bid, {"ratings-raw": "record_key", "ratings-by-user": "key"})
    printed = start(keyed, _p(checkpoint, "printed-ratings"), each_batch=fan_out([show]), available_now=available_now)
    q = start(joined, checkpoint, each_batch=fan_out([log]), available_now=available_now)
    _finish(printed, available_now)
    return _finish(q, available_now)


def rating_user_global_join_job(spark: SparkSession, ratings_dir: str, users: DataFrame,
                                output: str, checkpoint: str, *,
                                ratings_glob: str | None = None,
                                available_now: bool = True):
    """Ratings looked up by user id in a user table broadcast to every task.

    ``users`` is the whole current table (key and the five fields), loaded
    before the stream starts; ratings keep their own key and are never
    shuffled for the lookup.  Every rating is printed, then the joined pairs.
    """
    table = replicated(users)
    ratings = rating_stream(spark, ratings_dir, ratings_glob)
    joined = ratings.join(table, decimal_key(ratings["ruid"]) == table["key"], "left")

    def log(batch: DataFrame, bid: int) -> None:
        _print_ratings(batch, output, bid, {"ratings": "record_key"})
        rendered = batch.where(F.col("key").isNotNull()).select(
            "event_seq", F.col("record_key").alias("key"), render_pair(RATING_FIELDS, USER_FIELDS).alias("value"))
        write_batch(rendered, _p(output, "log"), bid)
        write_batch(rendered.select(print_line("joined", F.col("key"), F.col("value"))
                                 .alias("line")), _p(output, "print"), bid, fmt="text")
    q = start(joined, checkpoint, each_batch=fan_out([log]), available_now=available_now)
    return _finish(q, available_now)


# -------------------------------------------------------------------- CLI
def _user_join(spark: SparkSession, ratings_dir: str, output: str, checkpoint: str, *, changes: str,
               users: str | None = None, glob: str | None = None, available_now: bool = True):
    return rating_user_join_job(spark, ratings_dir, users, changes, output, checkpoint,
                                ratings_glob=glob, available_now=available_now)


def _user_global_join(spark: SparkSession, ratings_dir: str, output: str, checkpoint: str, *,
                      users: str, glob: str | None = None, available_now: bool = True):
    return rating_user_global_join_job(spark, ratings_dir, current_users(spark, users), output,
                                       checkpoint, ratings_glob=glob, available_now=available_now)


JOBS = {
    "words_filter": words_filter_job,
    "words_uppercase": words_uppercase_job,
    "word_count": word_count_job,
    "movie_filter": movie_filter_job,
    "movie_count": movie_count_job,
    "comedy_count": comedy_count_job,
    "movie_import": movie_import_job,
    "user_import": user_import_job,
    "convert_to_avro": convert_to_avro_job,
    "rating_count": rating_count_job,
    "ratings_dedup": ratings_dedup_job,
    "rating_validate": rating_validate_job,
    "users_upsert": users_upsert_job,
    "rating_user_join": _user_join,
    "rating_user_global_join": _user_global_join,
}


def main(argv: list[str] | None = None) -> None:
    from keyedflow.session import build_session
    ap = argparse.ArgumentParser(description="Run one keyedflow streaming job.")
    ap.add_argument("job", choices=sorted(JOBS))
    ap.add_argument("--input", required=True, help="folder of the input log")
    ap.add_argument("--output", required=True)
    ap.add_argument("--checkpoint", required=True)
    ap.add_argument("--glob", default=None, help="file name filter inside --input")
    ap.add_argument("--name", default=None, help="state name (counting jobs)")
    ap.add_argument("--users", default=None,
                    help="rating_user_join: folder of the user CSV log; "
                         "rating_user_global_join: output folder of users_upsert")
    ap.add_argument("--changes", default=None,
                    help="folder of the profile change log (rating_user_join)")
    ap.add_argument("--continuous", action="store_true",
                    help="keep running instead of stopping when caught up")
    ap.add_argument("--max-files", type=int, default=None,
                    help="most input files of one micro-batch; bounds a catch-up run's batches")
    ap.add_argument("--state-partitions", type=int, default=None,
                    help="partitions of the job's state, fixed at its first start")
    args = ap.parse_args(argv)
    kwargs = {"glob": args.glob, "available_now": not args.continuous}
    accepted = inspect.signature(JOBS[args.job]).parameters
    for option in ("name", "users", "changes"):
        value = getattr(args, option)
        if value and option not in accepted:
            ap.error(f"--{option} does not apply to {args.job}")
        if value:
            kwargs[option] = value
        elif option in accepted and accepted[option].default is inspect.Parameter.empty:
            ap.error(f"{args.job} needs --{option}")
    spark = build_session(f"keyedflow-{args.job}")
    for setting, value in ((MAX_FILES, args.max_files), (STATE_PARTITIONS, args.state_partitions)):
        if value:
            spark.conf.set(setting, str(value))
    q = JOBS[args.job](spark, args.input, args.output, args.checkpoint, **kwargs)
    if args.continuous:
        q.awaitTermination()


if __name__ == "__main__":
    main()
