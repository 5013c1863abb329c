"""Movie scores and daily charts kept current over the live rating log.

Both jobs keep stored tables (:mod:`keyedflow.streaming.snapshots`) instead of
recomputing from the whole log, and both give the same tables whatever order
the ratings arrive in.

* ``movie_score_job``: a user's newer rating of a movie takes the older one back.
  The latest rating of every (movie, user) is stored; a micro-batch is compared
  with it, and only the differences are added to the movies' sums.
* ``trending_movies_job``: ratings count on the day they were made.  The counts
  and the top ten are stored by day, and a micro-batch rewrites only the days
  it has ratings of, however long ago these are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyedflow.operators.ratings import in_declared_time, valid_ratings
from keyedflow.streaming import snapshots
from keyedflow.streaming.jobs import rating_stream
from keyedflow.streaming.sinks import run_to_end, start

PAIR = ["rmid", "ruid"]


def _latest_per_pair(rows: DataFrame) -> DataFrame:
    return (rows.groupBy(*PAIR).agg(F.max(F.struct("event_seq", "rating")).alias("m"))
            .select(*PAIR, "m.event_seq", "m.rating"))


def score_changes(new: DataFrame, known: DataFrame | None) -> DataFrame:
    """What the latest ratings of (movie, user) pairs add to their movies: rmid, raters, stars.

    A pair rated before adds no rater and only the difference in stars; a rating
    older than the known one adds nothing.
    """
    if known is None:
        changes = new.select("rmid", F.lit(1).alias("raters"), F.col("rating").alias("stars"))
    else:
        old = known.select(*PAIR, F.col("event_seq").alias("old_seq"), F.col("rating").alias("old_rating"))
        changes = new.join(old, PAIR, "left").where("old_seq is null or event_seq > old_seq").select(
            "rmid", F.col("old_seq").isNull().cast("int").alias("raters"),
            (F.col("rating") - F.coalesce("old_rating", F.lit(0))).alias("stars"))
    return changes.groupBy("rmid").agg(F.sum("raters").alias("raters"), F.sum("stars").alias("stars"))


def movie_score_job(spark: SparkSession, input_dir: str, output: str, checkpoint: str, *,
                    glob: str | None = None, available_now: bool = True):
    """Keeps ``latest/`` (rating per movie and user) and ``scores/`` (raters and stars per movie).

    Copies of a record need no memory of their own: they are no newer than the
    stored rating.  A batch repeated after a failure starts from the tables
    before it, so nothing is added twice.
    """
    latest, scores = f"{output}/latest", f"{output}/scores"

    def update(batch: DataFrame, bid: int) -> None:
        session = batch.sparkSession
        new = _latest_per_pair(valid_ratings(batch)).persist()
        try:
            base = snapshots.latest_version(session, latest, before=bid)
            known = None
            if base is not None:
                touched = snapshots.touched_buckets(new, snapshots.hash_bucket(PAIR, base.buckets))
                known = snapshots.stored_rows(session, latest, base, touched)
            snapshots.merge(session, scores, score_changes(new, known), bid, keys=["rmid"],
                            combine=lambda rows: rows.groupBy("rmid").agg(
                                F.sum("raters").alias("raters"), F.sum("stars").alias("stars")))
            snapshots.merge(session, latest, new, bid, keys=PAIR, combine=_latest_per_pair)
        finally:
            new.unpersist()

    query = start(rating_stream(spark, input_dir, glob, dedup=False), checkpoint, each_batch=update,
                  available_now=available_now)
    if available_now:
        run_to_end(query)
    return query


def movie_scores(spark: SparkSession, output: str) -> DataFrame:
    """Current score of every movie: rmid, raters, mean_rating."""
    scores = snapshots.latest_snapshot(spark, f"{output}/scores")
    if scores is None:
        return spark.createDataFrame([], "rmid int, raters long, mean_rating double")
    return scores.select("rmid", "raters", (F.col("stars") / F.col("raters")).alias("mean_rating"))


def day_of(millis: Column) -> Column:
    """UTC day of a time in epoch milliseconds."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(millis / 86_400_000).cast("int"))


def day_charts(counts: DataFrame, places: int) -> DataFrame:
    """The ``places`` most rated movies of each day: day, rank, rmid, ratings; ties by lower id."""
    order = Window.partitionBy("day").orderBy(F.desc("ratings"), "rmid")
    return (counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= places)
            .select("day", "rank", "rmid", "ratings"))


def trending_movies_job(spark: SparkSession, input_dir: str, output: str, checkpoint: str, *,
                        places: int = 10, glob: str | None = None, available_now: bool = True):
    """Keeps ``counts/`` (ratings per day and movie) and ``charts/`` (the top of each day).

    The counts of a batch are kept while they are merged, which needs them twice:
    working them out again would look up every record id in the state again.
    A day's counts, at most one row per movie, are summed up and written by one
    task, so that the files of ``counts/`` grow with the days and not with the tasks.
    """
    counts, charts = f"{output}/counts", f"{output}/charts"
    day = F.col("day").cast("string")

    def update(batch: DataFrame, bid: int) -> None:
        session = batch.sparkSession
        new = batch.groupBy(day_of(F.col("timestamp")).alias("day"), "rmid").agg(F.count("*").alias("ratings")).persist()
        try:
            touched = snapshots.merge(
                session, counts, new, bid, keys=["day", "rmid"], bucket=day,
                combine=lambda rows: rows.repartition("day").groupBy("day", "rmid").agg(
                    F.sum("ratings").alias("ratings")))
        finally:
            new.unpersist()
        current = snapshots.latest_version(session, counts, before=bid + 1)
        snapshots.commit(session, charts, day_charts(snapshots.stored_rows(session, counts, current, touched), places),
                         bid, bucket=day, touched=touched)

    ratings = rating_stream(spark, input_dir, glob).where(in_declared_time("timestamp")).select("timestamp", "rmid")
    query = start(ratings, checkpoint, each_batch=update, available_now=available_now, count_state_rows=False)
    if available_now:
        run_to_end(query)
    return query


def trending_movies(spark: SparkSession, output: str) -> DataFrame:
    """Current charts of all days: day, rank, rmid, ratings."""
    charts = snapshots.latest_snapshot(spark, f"{output}/charts")
    return charts if charts is not None else spark.createDataFrame([], "day date, rank int, rmid int, ratings long")
