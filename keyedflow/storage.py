"""Small files and folders on the storage that Spark reads, local or remote.

Stored tables need a commit record that appears whole or not at all, and a way
to remove data they replaced.  Spark's Hadoop file system does both wherever
the session can read.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _at(spark: SparkSession, path: str):
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def names(spark: SparkSession, folder: str) -> list[str]:
    """Names in a folder; none if it doesn't exist."""
    files, place = _at(spark, folder)
    return sorted(s.getPath().getName() for s in files.listStatus(place)) if files.exists(place) else []


def read_text(spark: SparkSession, path: str) -> str:
    files, place = _at(spark, path)
    stream = files.open(place)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file under another name, then move it into place in one step."""
    files, place = _at(spark, path)
    _, hidden = _at(spark, f"{path}.writing")
    stream = files.create(hidden, True)
    stream.write(bytearray(text, "utf-8"))
    stream.close()
    if files.exists(place):  # left by an earlier try of the same commit
        files.delete(place, False)
    if not files.rename(hidden, place):
        raise OSError(f"could not write {path}")


def remove(spark: SparkSession, path: str) -> None:
    """Remove a file or folder.  Only for what the caller wrote itself in this run."""
    files, place = _at(spark, path)
    files.delete(place, True)
