"""Queries on the durable state of a running or stopped streaming count.

A count job keeps one row per key in its state store, and the store is
checkpointed under the job's checkpoint folder.  Spark's ``statestore``
reader loads that state as of the last committed batch without touching the
job, so a lookup or a scan is a separate batch job that never changes the
state.  An unseen key gives no row.

``python -m keyedflow.streaming.state CHECKPOINT [WORD]`` prints the count of
one word, or of every word, as lines of JSON; ``--output`` writes them there.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def aggregate_operator(spark: SparkSession, checkpoint: str) -> int:
    """Id of the aggregation's state operator in a checkpoint."""
    meta = spark.read.format("state-metadata").load(checkpoint)
    row = (meta.where(F.col("operatorName") == "stateStoreSave")
           .select("operatorId").first())
    if row is None:
        raise ValueError(f"no aggregation state in {checkpoint}")
    return int(row[0])


def read_counts(spark: SparkSession, checkpoint: str, key: str = "word",
                value: str = "count", batch_id: int | None = None) -> DataFrame:
    """Every key and its count held in the state: key, count.

    ``batch_id`` reads the counts as that micro-batch committed them, by
    default the last one; Spark keeps the latest 100 unless set otherwise.
    """
    op = aggregate_operator(spark, checkpoint)
    reader = spark.read.format("statestore").option("operatorId", op)
    if batch_id is not None:
        reader = reader.option("batchId", batch_id)
    state = reader.load(checkpoint)
    return state.select(F.col(f"key.{key}").alias(key), F.col(f"value.{value}").alias(value))


def scan(spark: SparkSession, checkpoint: str, key: str = "word") -> DataFrame:
    """All keys and counts of the store."""
    return read_counts(spark, checkpoint, key)


def lookup(spark: SparkSession, checkpoint: str, word: str, key: str = "word") -> DataFrame:
    """The count of exactly ``word`` (no case folding or trimming), or no row."""
    return read_counts(spark, checkpoint, key).where(F.col(key) == F.lit(word))


def changes(spark: SparkSession, checkpoint: str, before: int, after: int,
            key: str = "word") -> DataFrame:
    """Keys whose count differs between two committed micro-batches, with both counts.

    Keys not yet counted by the first have a null ``count_before``.  Both
    versions are read from the state store and meet in one shuffle by key.
    """
    old = read_counts(spark, checkpoint, key, batch_id=before).select(
        key, F.col("count").alias("count_before"))
    new = read_counts(spark, checkpoint, key, batch_id=after).select(
        key, F.col("count").alias("count_after"))
    return new.join(old, key, "left").where(~F.col("count_before").eqNullSafe(F.col("count_after"))
                                            ).select(key, "count_before", "count_after")


def main(argv: list[str] | None = None) -> None:
    from keyedflow.session import build_session

    ap = argparse.ArgumentParser(description="Look up the counts that a counting job holds.")
    ap.add_argument("checkpoint", help="checkpoint folder of the job")
    ap.add_argument("word", nargs="?", default=None, help="exactly this key; all keys if left out")
    ap.add_argument("--key", default="word", help="name of the counted column")
    ap.add_argument("--output", default=None, help="folder for the lines instead of printing them")
    args = ap.parse_args(argv)
    spark = build_session("keyedflow-state")
    found = (scan(spark, args.checkpoint, args.key) if args.word is None
             else lookup(spark, args.checkpoint, args.word, args.key))
    if args.output:
        found.write.json(args.output)
        return
    for line in found.select(F.to_json(F.struct("*"))).toLocalIterator():
        print(line[0])


if __name__ == "__main__":
    main()
