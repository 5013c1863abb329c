"""Dropping records delivered more than once.

Logs deliver at least once: after a producer or consumer restart, records
come again with the same id.  ``drop_redelivered`` keeps the first delivery
of each id across all micro-batches.

The operator remembers every id seen, so it is exact however late a copy
comes; its state grows with the log and lies in the RocksDB state store, which
spills to disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def drop_redelivered(stream: DataFrame, id_col: str) -> DataFrame:
    return stream.dropDuplicates([id_col])
