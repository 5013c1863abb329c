"""Enriching a record stream from a table.

Three shapes, all inner equi-joins on exact key text, where only the stream
side causes output and an unmatched stream record is dropped:

* ``join_table``: the stream is re-keyed and joined to a loaded table.  Spark
  chooses the join from the sizes it sees, and AQE splits skewed partitions,
  so a hot user does not stall one task.
* ``join_replicated``: the whole table is copied to every task and looked up
  by a key computed from each record; the stream is never shuffled.  A table
  too large to copy is refused with an error.
* ``asof_join`` (in :mod:`keyedflow.operators.asof`): the table changes while
  the stream runs, and each record meets the version current at its time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Tables up to this many bytes are copied to every task.
REPLICATED_MAX_BYTES = 512 * 1024 * 1024


def table_bytes(table: DataFrame) -> int:
    """Bytes of the table's text plus eight for every value and row."""
    text = sum((F.coalesce(F.octet_length(c), F.lit(0)) for c, kind in table.dtypes if kind == "string"),
               F.lit(8 * (len(table.columns) + 1)))
    return table.agg(F.sum(text.cast("long"))).first()[0] or 0


def replicated(table: DataFrame, max_bytes: int = REPLICATED_MAX_BYTES) -> DataFrame:
    """The table marked to be copied to every task, after a check of its size.

    Nothing is cached: each use reads the table as it then stands.
    """
    size = table_bytes(table)
    if size > max_bytes:
        raise ValueError(f"a table of {size} bytes is too large to copy to every task "
                         f"(at most {max_bytes}); use join_table")
    return F.broadcast(table)


def join_table(stream: DataFrame, table: DataFrame, stream_key: Column, table_key: str) -> DataFrame:
    """Inner join of each stream record to the table row with equal key text."""
    return stream.join(table, stream_key == table[table_key], "inner")


def join_replicated(stream: DataFrame, table: DataFrame, lookup: Column, table_key: str,
                    max_bytes: int = REPLICATED_MAX_BYTES) -> DataFrame:
    """Looks each record up in a table copied whole to every task.

    ``lookup`` computes the key from the record; the record keeps its own
    columns, its key included.
    """
    side = replicated(table, max_bytes)
    return stream.join(side, lookup == side[table_key], "inner")
