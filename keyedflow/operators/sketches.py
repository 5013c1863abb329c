"""Bounded-memory summaries: distinct counts and frequent items.

``approx_distinct`` uses Spark's HLL sketch aggregates (Apache DataSketches):
a fixed-size sketch per group, merged map-side, so its cost does not depend
on the number of distinct values and repeated rows cannot change it.  Small
groups stay exact lists inside the sketch.

``frequent_items`` finds every item with at least a given share of all rows
in two passes:

1. Each task keeps a Misra-Gries summary of at most ``counters`` items over
   its rows (vectorised per Arrow batch).  An item is undercounted by at most
   ``n_task / (counters + 1)``, so after the per-task summaries are summed,
   every item whose true count reaches ``support * N`` still shows at least
   ``(support - 1 / (counters + 1)) * N``.  At most ``1 / that share`` items
   pass, which bounds the candidate set whatever the data.
2. The candidates (a proven-small set, broadcast) are counted exactly with a
   semi-join and a partial aggregate, so the reported counts are exact and
   the result holds exactly the items at or above the support.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def approx_distinct(df: DataFrame, col: str, lg_k: int = 16, fan_in: int = 256) -> DataFrame:
    """One row: ``distinct``, an HLL sketch estimate of the distinct ``col``.

    Sketches are built per input partition and merged in two levels: first
    into ``fan_in`` groups (by input partition), then into one.  A single
    global merge would send every task's sketch to one reducer; two levels
    keep each merge small.  With ``lg_k`` 16 the relative standard error is
    about 0.4%.
    """
    level1 = (df.groupBy((F.spark_partition_id() % F.lit(fan_in)).alias("_g"))
              .agg(F.hll_sketch_agg(F.col(col), lg_k).alias("_h")))
    return level1.agg(
        F.hll_sketch_estimate(F.hll_union_agg("_h")).cast("double").alias("distinct"))


def approx_distinct_by(df: DataFrame, key: str, col: str, lg_k: int = 14,
                       name: str = "distinct") -> DataFrame:
    """Per ``key``, an HLL sketch estimate of the distinct ``col``.

    Each map task keeps one sketch per key and sends it once, so a key with
    a third of all rows costs one sketch per task.  Small groups are held
    as exact lists inside the sketch, so a key with a handful of values is
    counted without error; large groups carry a relative standard error of
    about 0.8% at ``lg_k`` 14.
    """
    return df.groupBy(key).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lg_k)).cast("double").alias(name))


_SUMMARY = T.StructType([
    T.StructField("item", T.StringType()),
    T.StructField("n", T.LongType()),
    T.StructField("is_total", T.BooleanType()),
])


def _misra_gries(counters: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        total = 0
        for batch in batches:
            items = batch["item"]
            total += len(items)
            summary = summary.add(items.value_counts(dropna=True), fill_value=0)
            if len(summary) > counters:
                cut = summary.nlargest(counters + 1).iloc[-1]
                summary = summary - cut
                summary = summary[summary > 0]
        out = pd.DataFrame({"item": summary.index.astype(object),
                            "n": summary.values.astype("int64"),
                            "is_total": False})
        tail = pd.DataFrame({"item": [None], "n": [total], "is_total": [True]})
        yield pd.concat([out, tail], ignore_index=True)
    return summarize


def frequent_items(df: DataFrame, col: str, support: float = 0.001,
                   counters: int = 4000) -> DataFrame:
    """Items of ``col`` with count >= ``support`` * rows, with exact counts.

    Returns ``col`` and ``est_count`` (double).  ``counters`` must exceed
    ``1 / support``; the default leaves a factor of four.
    """
    if counters * support <= 1:
        raise ValueError("counters must exceed 1 / support")
    items = df.select(F.col(col).cast("string").alias("item"))
    summaries = items.mapInPandas(_misra_gries(counters), _SUMMARY)
    # the merged summaries are read twice (total, candidates); checkpointing
    # them runs the Misra-Gries pass once and survives executor loss
    merged = (summaries.groupBy("item", "is_total").agg(F.sum("n").alias("n"))
              .checkpoint(eager=True))
    total = merged.where("is_total").agg(F.sum("n")).first()[0] or 0
    floor = (support - 1.0 / (counters + 1)) * total
    candidates = merged.where(~F.col("is_total") & (F.col("n") >= floor)).select("item")
    exact = (items.join(F.broadcast(candidates), "item", "left_semi")
             .groupBy("item").agg(F.count(F.lit(1)).alias("n")))
    result = exact.where(F.col("n") >= F.lit(support * total)).select(
        F.col("item").alias(col), F.col("n").cast("double").alias("est_count"))
    return result
