"""Avro record logs: declared record schemas, batch and stream readers, writer.

Spark's Avro support is built in but registered under its class name in
this build, so the format is named by ``AVRO``.  Readers take the record
schema as an Avro JSON schema: fields are read by name and typed as
declared, and a file missing a declared field without a default fails.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

AVRO = "org.apache.spark.sql.avro.AvroFileFormat"

# The rating record: user id, movie id, stars and the epoch-millisecond
# time of the rating, none of them nullable.
RATING_AVRO_SCHEMA = json.dumps({
    "type": "record",
    "name": "rating",
    "fields": [
        {"name": "ruid", "type": "int"},
        {"name": "rmid", "type": "int"},
        {"name": "rating", "type": "int"},
        {"name": "timestamp", "type": "long"},
    ],
})


def string_record_schema(name: str, fields: list[str], extra: dict[str, str] | None = None) -> str:
    """An Avro record of nullable strings (plus ``extra`` name -> type)."""
    cols = [{"name": c, "type": ["null", "string"], "default": None} for c in fields]
    cols += [{"name": c, "type": t} for c, t in (extra or {}).items()]
    return json.dumps({"type": "record", "name": name, "fields": cols})


def write_avro(df: DataFrame, path: str, schema: str | None = None,
               partition_by: list[str] | None = None, mode: str = "append") -> None:
    writer = df.write.mode(mode).format(AVRO)
    if schema:
        writer = writer.option("avroSchema", schema)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def read_avro(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    reader = spark.read.format(AVRO)
    if schema:
        reader = reader.option("avroSchema", schema)
    return reader.load(path)


def read_avro_stream(spark: SparkSession, directory: str, schema: str) -> DataFrame:
    """A stream of Avro records typed by the declared record ``schema``."""
    sample = spark.read.format(AVRO).option("avroSchema", schema).load(directory)
    return (spark.readStream.format(AVRO).option("avroSchema", schema)
            .schema(sample.schema).load(directory))
