"""Tables kept current by streaming merges, stored in buckets with a commit record.

Plain file formats cannot update rows in place.  A stored table is therefore
cut into buckets, by a hash of its key or by a label such as a day, and every
bucket is a folder of files that never change::

    data/VERSION-RUN/bucket=B/    rows of bucket B as of that version
    commits/VERSION.json          which folder holds each bucket now

A micro-batch rewrites only the buckets it touches and then commits by writing
one small record.  Files without a record don't count, so a crash at any point
leaves the last committed table whole, and the batch is simply merged again:
batch ``N`` always starts from the latest version before ``N``.  Folders that a
run replaced are removed by the same run one commit later, when neither a
reader of the last version nor a repeated batch needs them.

For upserts the row with the highest order per key wins.  Deleted keys stay
stored, marked, and are left out on reading: an old change delivered again
after a delete must lose against it.  Because rows carry their order, merging
the same changes twice keeps the table as it is.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from keyedflow import storage
from keyedflow.operators.tables import latest_by_key

BUCKETS = "keyedflow.tableBuckets"
_BUCKET = "bucket"

_made: set[str] = set()  # folders and records that this process wrote
_replaced: dict[str, list[tuple[int, str]]] = {}  # per table: (version that replaced it, folder)


@dataclass
class Version:
    """A committed version of a table: its schema and the folder of each bucket."""

    number: int
    schema: T.StructType
    buckets: int
    places: dict[str, str] = field(default_factory=dict)


def latest_version(spark: SparkSession, path: str, before: int | None = None) -> Version | None:
    """The highest committed version (below ``before`` if given), or None."""
    found = [int(n.removesuffix(".json")) for n in storage.names(spark, f"{path}/commits") if n.endswith(".json")]
    number = max((n for n in found if before is None or n < before), default=None)
    if number is None:
        return None
    record = json.loads(storage.read_text(spark, f"{path}/commits/{number}.json"))
    return Version(number, T.StructType.fromJson(record["schema"]), record["buckets"], record["places"])


def latest_snapshot_id(spark: SparkSession, path: str, before: int | None = None) -> int | None:
    """Number of the highest committed version (below ``before`` if given), or None."""
    version = latest_version(spark, path.rstrip("/"), before)
    return version.number if version else None


def stored_rows(spark: SparkSession, path: str, version: Version, buckets: list[str] | None = None) -> DataFrame:
    """Rows of a version, of the given buckets only if any are given."""
    labels = version.places if buckets is None else [b for b in buckets if b in version.places]
    if not labels:
        return spark.createDataFrame([], version.schema)
    folders = [f"{path}/{version.places[b]}" for b in labels]
    return spark.read.schema(version.schema).parquet(*folders)


def latest_snapshot(spark: SparkSession, path: str, before: int | None = None,
                    keep_deleted: bool = False) -> DataFrame | None:
    """The table as of its latest version (below ``before`` if given), or None if there is none.

    With ``keep_deleted`` removed keys come too, with ``deleted`` true.
    """
    path = path.rstrip("/")
    version = latest_version(spark, path, before)
    if version is None:
        return None
    rows = stored_rows(spark, path, version)
    if keep_deleted or "deleted" not in rows.columns:
        return rows
    return rows.where(~F.col("deleted")).drop("deleted")


def hash_bucket(keys: list[str], buckets: int) -> Column:
    """Label of the bucket that a key belongs to."""
    return F.pmod(F.hash(*keys), F.lit(buckets)).cast("string")


def bucket_count(spark: SparkSession, base: Version | None) -> int:
    """Buckets of a table: fixed at its first commit, by default the cluster's parallelism.

    Set ``keyedflow.tableBuckets`` for tables that will outgrow one file of a
    few hundred megabytes per core.
    """
    return base.buckets if base else int(spark.conf.get(BUCKETS, None) or spark.sparkContext.defaultParallelism)


def touched_buckets(changes: DataFrame, bucket: Column) -> list[str]:
    """Labels of the buckets that changes belong to; at most one per bucket."""
    return [r[0] for r in changes.select(bucket.alias(_BUCKET)).distinct().collect()]


def commit(spark: SparkSession, path: str, rows: DataFrame, number: int, *, bucket: Column,
           touched: list[str], buckets: int = 0) -> None:
    """Replaces the ``touched`` buckets by ``rows`` and commits version ``number``.

    The other buckets stay as in the latest version before ``number``.
    """
    path = path.rstrip("/")
    base = latest_version(spark, path, before=number)
    tried = latest_version(spark, path, before=number + 1)
    folder = f"data/{number}-{uuid.uuid4().hex[:8]}"
    _made.add(f"{path}/{folder}")
    rows.withColumn(_BUCKET, bucket).write.partitionBy(_BUCKET).parquet(f"{path}/{folder}")
    written = [n for n in storage.names(spark, f"{path}/{folder}") if n.startswith(f"{_BUCKET}=")]
    old = base.places if base else {}
    places = {b: p for b, p in old.items() if b not in set(touched)}
    places |= {n.removeprefix(f"{_BUCKET}="): f"{folder}/{n}" for n in written}
    record = {"schema": rows.schema.jsonValue(), "buckets": buckets, "places": places}
    storage.write_text(spark, f"{path}/commits/{number}.json", json.dumps(record))
    _made.add(f"{path}/commits/{number}.json")
    gone = [(number, f"{path}/{p}") for b, p in old.items() if places.get(b) != p]
    gone += [(number, f"{path}/commits/{base.number}.json")] if base else []
    if tried and tried.number == number:  # the same batch again
        gone += [(number, f"{path}/{p}") for p in set(tried.places.values()) - set(old.values())]
    _clean(spark, path, number, gone)


def _clean(spark: SparkSession, path: str, number: int, gone: list[tuple[int, str]]) -> None:
    """Removes what this run wrote and an earlier commit than ``number`` replaced."""
    waiting = _replaced.setdefault(path, [])
    for replaced_at, place in [w for w in waiting if w[0] < number]:
        folder = place.rsplit("/", 1)[0] if f"/{_BUCKET}=" in place else place
        if folder in _made:
            storage.remove(spark, place)
    _replaced[path] = [w for w in waiting if w[0] >= number] + gone


def merge(spark: SparkSession, path: str, changes: DataFrame, number: int, *, keys: list[str],
          combine: Callable[[DataFrame], DataFrame], bucket: Column | None = None) -> list[str]:
    """Merges ``changes`` into the table as version ``number``; returns the buckets it rewrote.

    ``combine`` turns the rows of the touched buckets and the changes, which
    have the same columns, into the rows to store.  It must group by ``keys``.
    Rows meet by bucket in one shuffle, which also serves the grouping.
    """
    path = path.rstrip("/")
    base = latest_version(spark, path, before=number)
    count = bucket_count(spark, base)
    bucket = hash_bucket(keys, count) if bucket is None else bucket
    touched = touched_buckets(changes, bucket)
    rows = changes
    if base is not None:
        rows = stored_rows(spark, path, base, touched).select(*changes.columns).unionByName(changes)
    commit(spark, path, combine(rows), number, bucket=bucket, touched=touched, buckets=count)
    return touched


def upsert(spark: SparkSession, path: str, batch: DataFrame, version: int, *,
           key: str, order: list[str], value_cols: list[str],
           deleted: str | None = None) -> None:
    """Merges ``batch`` into the table, the highest order per key winning, as ``version``.

    ``batch`` has ``key``, the ``order`` columns, the ``value_cols`` and, if
    given, the ``deleted`` flag.  The table keeps the order columns so later
    merges can tell newer rows from replays.
    """
    def newest(rows: DataFrame) -> DataFrame:
        return latest_by_key(rows, key=key, order=order, value_cols=value_cols, deleted="deleted",
                             keep_deleted=True)

    flag = F.coalesce(F.col(deleted), F.lit(False)) if deleted else F.lit(False)
    changes = newest(batch.where(F.col(key).isNotNull()).select(key, *order, *value_cols, flag.alias("deleted")))
    merge(spark, path, changes, version, keys=[key], combine=newest)


def compact_log(spark: SparkSession, log_path: str, table_path: str, *, key: str,
                value_cols: list[str], upto: int | None = None) -> int | None:
    """Folds an update log (``batch_id=N`` folders) into the compacted table.

    Only the log batches after the table's latest version (and up to ``upto``)
    are read, thanks to partition pruning on ``batch_id``; their latest row per
    key replaces the stored one, and the result is committed as the version
    numbered by the last batch folded in.  With nothing new it does nothing, so
    compacting twice changes nothing.  Returns the version now current.
    """
    last = latest_snapshot_id(spark, table_path)
    try:
        log = spark.read.parquet(log_path)
    except AnalysisException:
        return last
    fresh = log if last is None else log.where(F.col("batch_id") > F.lit(last))
    if upto is not None:
        fresh = fresh.where(F.col("batch_id") <= F.lit(upto))
    top = fresh.agg(F.max("batch_id")).first()[0]
    if top is None:
        return last
    rows = fresh.select(key, F.col("batch_id").cast("long").alias("batch_id"), *value_cols)
    upsert(spark, table_path, rows, int(top), key=key, order=["batch_id"],
           value_cols=value_cols)
    return int(top)
