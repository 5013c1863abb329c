"""Declared schemas of the input logs and their batch and stream readers.

Every reader selects the declared columns by name, so a missing column fails
at analysis instead of turning into nulls, and only the declared columns are
read from Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PROFILE_VALUE = T.StructType([
    T.StructField("UID", T.StringType()),
    T.StructField("GENDER", T.StringType()),
    T.StructField("AGE", T.StringType()),
    T.StructField("OCCUPATION", T.StringType()),
    T.StructField("ZIP", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    # Free text typed into the input log; the key is almost always null.
    "text_lines": T.StructType([
        T.StructField("line_id", T.LongType()),
        T.StructField("topic_part", T.IntegerType()),
        T.StructField("record_key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("log_time", T.TimestampType()),
    ]),
    # Rating records keyed by movie id; the value follows the rating schema.
    "rating_events": T.StructType([
        T.StructField("event_seq", T.LongType()),
        T.StructField("topic_part", T.IntegerType()),
        T.StructField("record_key", T.StringType()),
        T.StructField("ruid", T.IntegerType()),
        T.StructField("rmid", T.IntegerType()),
        T.StructField("rating", T.IntegerType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("log_time", T.TimestampType()),
    ]),
    # Change log of the user table keyed by user id; a null value deletes.
    "profile_updates": T.StructType([
        T.StructField("change_seq", T.LongType()),
        T.StructField("topic_part", T.IntegerType()),
        T.StructField("uid", T.StringType()),
        T.StructField("value", PROFILE_VALUE),
        T.StructField("log_time", T.TimestampType()),
    ]),
    # Client requests for the current count of one word.
    "word_lookups": T.StructType([
        T.StructField("request_id", T.LongType()),
        T.StructField("word", T.StringType()),
        T.StructField("asked_at", T.TimestampType()),
    ]),
    # The movie CSV file, one log record per line.
    "movie_lines": T.StructType([
        T.StructField("line_id", T.LongType()),
        T.StructField("topic_part", T.IntegerType()),
        T.StructField("log_time", T.TimestampType()),
        T.StructField("raw", T.StringType()),
    ]),
    # The user CSV file, one log record per line.
    "user_lines": T.StructType([
        T.StructField("line_id", T.LongType()),
        T.StructField("topic_part", T.IntegerType()),
        T.StructField("log_time", T.TimestampType()),
        T.StructField("raw", T.StringType()),
    ]),
}

# The column that identifies a record in each log; equal ids are copies of
# one record delivered more than once.
RECORD_ID = {
    "text_lines": "line_id",
    "rating_events": "event_seq",
    "profile_updates": "change_seq",
    "word_lookups": "request_id",
    "movie_lines": "line_id",
    "user_lines": "line_id",
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def _declared(df: DataFrame, name: str) -> DataFrame:
    schema = SCHEMAS[name]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                       for f in schema.fields])


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Batch read of one log, restricted to its declared columns."""
    return _declared(spark.read.parquet(table_path(base, name)), name)


def distinct_records(df: DataFrame, id_col: str) -> DataFrame:
    """One row per record id.

    Copies of a record are identical rows, so which copy survives does not
    matter.  This is one shuffle on the id; it hashes evenly however skewed
    the other keys are.
    """
    return df.dropDuplicates([id_col])


def read_records(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Batch read of one log with re-delivered copies removed."""
    return distinct_records(read_table(spark, base, name), RECORD_ID[name])


def read_stream(spark: SparkSession, directory: str, name: str,
                glob: str | None = None,
                max_files_per_trigger: int | None = None,
                recursive: bool = False) -> DataFrame:
    """Stream the Parquet files of one log from the earliest file on.

    The declared schema is checked against the files before the stream is
    defined, so a missing field fails at analysis.  ``glob`` limits the files
    read from ``directory`` (for a folder holding several logs); with
    ``recursive`` files in nested folders are read too.
    """
    reader = spark.read
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    found = reader.parquet(directory).schema
    present = {f.name for f in found.fields}
    missing = [f.name for f in SCHEMAS[name].fields if f.name not in present]
    if missing:
        raise ValueError(f"{name}: declared fields missing from input: {missing}")
    stream = spark.readStream.schema(SCHEMAS[name])
    if glob:
        stream = stream.option("pathGlobFilter", glob)
    if recursive:
        stream = stream.option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        stream = stream.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _declared(stream.parquet(directory), name)


def table_log(base: str, name: str) -> str:
    """Path by which a stream reads one table of a folder of tables.

    A table is a file or a folder of files.  Spark takes the plain path of a
    stream for a folder; a pattern that only this table matches fits both.
    """
    return f"{base.rstrip('/')}/{{{name}.parquet}}"


def stream_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Stream one table of a folder of tables as a log."""
    return read_stream(spark, table_log(base, name), name)
