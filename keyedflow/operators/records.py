"""Re-keying and partitioning of records.

A record key is an ordinary string column.  Integer fields become keys as
plain decimal text (``7``, never ``007``; negative ids keep their sign), so a
key compares as text: ``"007"`` never meets ``7``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyedflow.functions.render import decimal_key


def rekey_by_field(records: DataFrame, field: str, keep: list[str],
                   id_col: str) -> DataFrame:
    """Each record keyed by ``field`` as decimal text; the old key is dropped."""
    return records.select(id_col, decimal_key(field).alias("key"), *keep)


def part_of(key: str, partitions: int):
    """The output partition of a key: Murmur3 hash modulo the count.

    Depends on the key text alone, so it is the same in every run and on
    every machine; a null key goes to the part of the hash seed.
    """
    return F.pmod(F.hash(F.col(key)), F.lit(partitions)).cast("int")


def partition_by_key(records: DataFrame, key_field: str, fields: list[str],
                     partitions: int, id_col: str = "line_id") -> DataFrame:
    """Records keyed by ``key_field`` with their output ``part``."""
    keyed = records.select(id_col, F.col(key_field).alias("key"), *fields)
    return keyed.withColumn("part", part_of("key", partitions))
