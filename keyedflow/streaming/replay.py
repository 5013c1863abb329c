"""Replaying a stored log into a streaming job, one period at a time.

A backfill runs a streaming job over history as if it had arrived live:
the log's records are copied into the job's input folder one period (for
example one calendar month of log time) at a time, and the job runs one
available-now trigger after each copy, so each period becomes one
micro-batch, in period order.  Records are copied unchanged; nothing is
made up or altered.  The list of periods is the only thing brought to the
driver, a few hundred values at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyedflow import storage
from keyedflow.session import fresh_path

_PERIOD = "_period"


def utc_wall_clock(ts: Column) -> Column:
    """The timestamp shifted so that session-zone functions read UTC fields.

    Months and quarters of log time are UTC calendar periods whatever the
    session time zone is.
    """
    return F.to_utc_timestamp(ts, F.current_timezone())


def month_of(ts: Column) -> Column:
    """UTC calendar month of a timestamp, ``yyyy-MM``."""
    return F.date_format(utc_wall_clock(ts), "yyyy-MM")


def quarter_of(ts: Column) -> Column:
    """UTC calendar quarter of a timestamp, ``yyyy-Qn``."""
    wall = utc_wall_clock(ts)
    return F.concat(F.year(wall).cast("string"), F.lit("-Q"), F.quarter(wall).cast("string"))


def replay_by_period(log: DataFrame, period: Column, stage_dir: str,
                     run_once: Callable[[str], None]) -> list[str]:
    """Stages each period of ``log`` into ``stage_dir`` and runs the job.

    ``run_once(period)`` is called after each period is staged; it should
    run the streaming job with an available-now trigger.  Returns the
    periods in the order they were fed.  The log is read once and sorted into
    periods, so many periods don't mean many passes over it.
    """
    spark = log.sparkSession
    sorted_log = fresh_path(spark, "log-by-period")
    log.withColumn(_PERIOD, period).where(F.col(_PERIOD).isNotNull()).write.partitionBy(_PERIOD).parquet(sorted_log)
    try:
        schema = T.StructType([*log.schema.fields, T.StructField(_PERIOD, T.StringType())])
        parts = spark.read.schema(schema).parquet(sorted_log)
        fed = sorted(r[0] for r in parts.select(_PERIOD).distinct().collect())
        for p in fed:
            parts.where(F.col(_PERIOD) == p).drop(_PERIOD).write.mode("overwrite").parquet(
                f"{stage_dir.rstrip('/')}/period={p}")
            run_once(p)
    finally:
        storage.remove(spark, sorted_log)
    return fed


def stage_split(log: DataFrame, first: Column, stage_dir: str,
                run_first: Callable[[], None], run_rest: Callable[[], None]) -> None:
    """Feeds the rows matching ``first``, runs, then the rest, runs again."""
    log.where(first).write.mode("overwrite").parquet(f"{stage_dir.rstrip('/')}/part=1")
    run_first()
    log.where(~first | first.isNull()).write.mode("overwrite").parquet(
        f"{stage_dir.rstrip('/')}/part=2")
    run_rest()


def replay_in_slices(log: DataFrame, slices: int, stage_dir: str,
                     run_once: Callable[[int], None]) -> None:
    """Stages the log in ``slices`` consecutive slices of its rows and runs
    the job after each, so copies of one record can arrive in different
    micro-batches.  Slices follow the rows' position in the scan; the cut
    points are approximate quantiles of that position (a few numbers on
    the driver).
    """
    placed = log.withColumn("_pos", F.monotonically_increasing_id()).persist()
    try:
        cuts = placed.approxQuantile("_pos", [i / slices for i in range(1, slices)], 0.001)
        bounds = [None, *cuts, None]
        for i in range(slices):
            lo, hi = bounds[i], bounds[i + 1]
            cond = F.lit(True)
            if lo is not None:
                cond = cond & (F.col("_pos") >= F.lit(lo))
            if hi is not None:
                cond = cond & (F.col("_pos") < F.lit(hi))
            (placed.where(cond).drop("_pos").write.mode("overwrite")
             .parquet(f"{stage_dir.rstrip('/')}/slice={i}"))
            run_once(i)
    finally:
        placed.unpersist()
