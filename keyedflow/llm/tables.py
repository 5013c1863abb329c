"""Reading the corpus tables of a folder and keeping intermediate ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyedflow.session import fresh_path


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of a folder that holds one Parquet file or folder per table."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def kept(table: DataFrame, name: str, folder: str | None = None) -> DataFrame:
    """Write a table to the shared folder and read it back.

    Later steps then start from files that outlive any executor instead of
    computing the table again.  With ``folder`` it goes there, so that the
    caller can remove what it needs no more.
    """
    path = f"{folder}/{name}" if folder else fresh_path(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
