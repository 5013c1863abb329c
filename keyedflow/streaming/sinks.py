"""Sinks for streaming jobs.

* append log: Spark's file sink in append mode; its commit log makes every
  micro-batch land exactly once, also across restarts;
* batch log: ``foreachBatch`` writing each micro-batch to its own
  ``batch_id=N`` folder with overwrite, so replaying a batch after a failure
  rewrites the same folder instead of adding duplicates (used for update
  logs, where one key appears once per batch);
* print log: records as labelled text lines ``[label]: key, value``;
* fan-out: one read of the input feeds several outputs per micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyedflow.session import STATE_STORE_ROCKSDB
from keyedflow.sources.avro import AVRO

STATE_PARTITIONS = "keyedflow.statePartitions"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
STATE_ROWS = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"

__all__ = ["AVRO", "STATE_PARTITIONS", "fan_out", "print_line", "run_to_end", "start", "write_batch"]


def print_line(label: str, key: Column, value: Column) -> Column:
    """``[label]: key, value``; a null key or value prints as null."""
    return F.concat(F.lit(f"[{label}]: "), F.coalesce(key.cast("string"), F.lit("null")),
                    F.lit(", "), F.coalesce(value.cast("string"), F.lit("null")))


def write_batch(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet",
                partition_by: list[str] | None = None) -> None:
    """Writes one micro-batch to ``path/batch_id=N``, replacing a replay."""
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(f"{path.rstrip('/')}/batch_id={batch_id}")


def start(df: DataFrame, checkpoint: str, *, mode: str = "append",
          fmt: str | None = None, path: str | None = None,
          each_batch: Callable[[DataFrame, int], None] | None = None,
          partition_by: list[str] | None = None, name: str | None = None,
          available_now: bool = True, interval: str | None = None,
          state_partitions: int | None = None, count_state_rows: bool = True) -> StreamingQuery:
    """Starts a streaming query with a checkpoint and the chosen sink.

    ``available_now`` processes what is there and stops (a catch-up run);
    otherwise the query keeps running with ``interval`` triggers.

    ``state_partitions`` sets how many partitions the query's state and
    shuffles use; it is fixed in the checkpoint at the first start.  By
    default it is the cluster's default parallelism (its total cores), not
    the session's batch shuffle setting: every state partition is a state
    store that each micro-batch opens and commits, so hundreds of them on a
    few cores cost far more than the data.  Where executors come and go, set
    the number, here or as session setting ``keyedflow.statePartitions``.

    State lies in RocksDB unless the session names another store: Spark's own
    default holds all of it in memory, and ids seen and counts never expire.

    ``count_state_rows=False`` leaves the number of stored rows out of the
    query's progress reports.  To keep that number, RocksDB looks up every key
    once more when it is written, which is felt where each record adds a key.
    A session that sets the option itself is left as it is.
    """
    spark = df.sparkSession
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    if each_batch is not None:
        w = w.foreachBatch(each_batch)
    else:
        w = w.format(fmt or "parquet").option("path", path)
        if partition_by:
            w = w.partitionBy(*partition_by)
    if available_now:
        w = w.trigger(availableNow=True)
    elif interval:
        w = w.trigger(processingTime=interval)
    parts = (state_partitions or spark.conf.get(STATE_PARTITIONS, None)
             or spark.sparkContext.defaultParallelism)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    own_store = spark.conf.get(STATE_STORE, None)
    uncounted = not count_state_rows and spark.conf.get(STATE_ROWS, None) is None
    spark.conf.set("spark.sql.shuffle.partitions", str(parts))
    spark.conf.set(STATE_STORE, own_store or STATE_STORE_ROCKSDB)
    if uncounted:
        spark.conf.set(STATE_ROWS, "false")
    try:
        return w.start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        if own_store is None:
            spark.conf.unset(STATE_STORE)
        if uncounted:
            spark.conf.unset(STATE_ROWS)


def run_to_end(query: StreamingQuery) -> None:
    """Waits for an available-now query and re-raises its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def fan_out(writers: list[Callable[[DataFrame, int], None]]
            ) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function feeding every writer from one batch.

    The batch is cached so that the input is read and transformed once,
    whatever the number of outputs.
    """
    def each(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for w in writers:
                w(batch, batch_id)
        finally:
            batch.unpersist()
    return each
