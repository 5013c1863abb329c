"""Splitting a table into parts that follow each other in id order."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOWEST = -(1 << 63)


def part_bounds(table: DataFrame, column: str) -> list[int]:
    """Ids that cut the table into about equal parts, one per shuffle partition.

    Every bound is an id of the table, so no part is empty.  The list has at
    most as many entries as ``spark.sql.shuffle.partitions``, whatever the
    table's size.
    """
    parts = int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / parts for i in range(1, parts)] or [1.0]
    found = table.agg(
        F.percentile_approx(column, shares, 100 * max(parts, 100)).alias("cuts"),
        F.min(column).alias("lowest")).first()
    cuts = sorted({c for c in found["cuts"] or () if c is not None})
    return [c for c in cuts if c > found["lowest"]] if parts > 1 else []


def part_of(column: Column, bounds: list[int]) -> Column:
    """Number of the part that an id falls into, by binary search."""
    cuts = np.array(bounds, dtype=np.int64)

    @F.pandas_udf("int")
    def find(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, ids.to_numpy(), side="right").astype(np.int32))

    return find(column)
