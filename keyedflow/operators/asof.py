"""As-of operators: values and running totals as they stood at a given time.

Spark has no as-of join, and the plain ways to write one fail at scale:

* an equi-join on the key plus ``version_time <= probe_time`` compares every
  probe of a key with every version of that key;
* a single window ``partitionBy(key).orderBy(time)`` over the union of both
  sides puts all rows of one key into one task, and one user or one word can
  hold a third of all rows.

The operators here partition by ``(key, bucket)``.  A key with at most
``rows_per_task`` rows (probes plus versions) keeps one bucket, so most keys
need no extra work.  A hot key's time range is cut at approximate quantiles
into about ``rows / rows_per_task`` buckets with as many rows each, so its rows
spread over that many tasks.  Inside a bucket one sort of the union gives each probe the latest
version (or the running total) before it; what happened in earlier buckets
of the key is carried in through a small summary with one row per (key,
bucket): the last version of the bucket, or its total, aggregated map-side.

The hot-key table has at most ``total_rows / rows_per_task`` rows, a bound
that follows from its definition, so it is broadcast to the tasks that
assign buckets.  The work stays linear in the input; no pairs are formed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_MIN_LONG = -(2 ** 63)
ROWS_PER_TASK = 1_000_000
MOST_CUTS = 256


def _order(df: DataFrame, name: str) -> Column:
    """A long that orders ``name``: microseconds for timestamps, else itself."""
    if df.schema[name].dataType.typeName() in ("timestamp", "timestamp_ntz"):
        return F.unix_micros(F.col(name).cast("timestamp"))
    return F.col(name).cast("long")


def _materialize(df: DataFrame, materialize: bool) -> DataFrame:
    """The frame written once to the checkpoint folder and read back.

    Each input of an as-of operator feeds three passes (key statistics,
    per-bucket summary and the main sort).  Without this, every pass would
    recompute the input's whole lineage (scans, parsing, de-duplication
    shuffles).  ``checkpoint`` writes it to the shared checkpoint folder, so
    it also survives the loss of the executors that computed it.
    """
    return df.checkpoint(eager=True) if materialize else df


def hot_key_cuts(frames: list[DataFrame], rows_per_task: int) -> DataFrame:
    """Where to cut each key with more than ``rows_per_task`` rows: ``_k`` and ``_cuts``.

    ``frames`` hold ``_k`` and ``_t`` (order values; ``_MIN_LONG`` means
    before all time and is left out).  The cuts are approximate quantiles of
    ``_t``, so each bucket between two of them holds about as many rows, however
    unevenly these are spread over time.  Keys are counted first, and quantiles
    are taken of hot keys only.  A key with over ``MOST_CUTS`` times as many
    rows gets larger buckets.
    """
    keys = frames[0].select("_k", "_t")
    for f in frames[1:]:
        keys = keys.unionByName(f.select("_k", "_t"))
    counts = keys.groupBy("_k").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > rows_per_task)
    fractions = [i / MOST_CUTS for i in range(1, MOST_CUTS)]
    marks = (keys.where(F.col("_t") > F.lit(_MIN_LONG)).join(F.broadcast(counts), "_k")
             .groupBy("_k").agg(F.max("_n").alias("_n"),
                                F.percentile_approx("_t", fractions, 20 * MOST_CUTS).alias("_marks")))
    # every step-th mark, so that the buckets between them hold about rows_per_task rows
    step = F.greatest(F.lit(1), F.floor(F.lit(float(MOST_CUTS * rows_per_task)) / F.col("_n"))).cast("int")
    cuts = F.array_distinct(F.filter("_marks", lambda m, i: (i + 1) % step == 0))
    return marks.select("_k", cuts.alias("_cuts"))


def with_buckets(frame: DataFrame, cuts: DataFrame) -> DataFrame:
    """Adds ``_b``: 0 for ordinary keys, the number of cuts at or before ``_t`` for hot keys."""
    joined = frame.join(F.broadcast(cuts), "_k", "left")
    bucket = F.when(F.col("_cuts").isNull(), F.lit(0)).otherwise(
        F.size(F.filter("_cuts", lambda c: c <= F.col("_t"))))
    return joined.withColumn("_b", bucket.cast("long")).drop("_cuts")


def asof_latest(probes: DataFrame, versions: DataFrame, *, key: str,
                probe_time: str, version_time: str, version_seq: str,
                value_cols: list[str], deleted: str | None = None,
                rows_per_task: int = ROWS_PER_TASK, materialize: bool = True) -> DataFrame:
    """Each probe with the latest version of its key at or before its time.

    ``versions`` holds ``key``, ``version_time`` (a timestamp or a number;
    null means before all time), ``version_seq`` (orders versions at the
    same time) and the ``value_cols``; a true ``deleted`` column marks a
    delete.  A version at the same instant as a probe counts as earlier.

    Returns every probe column plus the value columns and ``matched``: false
    when the key had no version yet or its latest version is a delete, and
    then the value columns are null.
    """
    probe_cols = probes.columns
    deleted_expr = F.col(deleted) if deleted else F.lit(False)
    v = versions.select(
        F.col(key).alias("_k"),
        F.coalesce(_order(versions, version_time), F.lit(_MIN_LONG)).alias("_t"),
        F.col(version_seq).cast("long").alias("_seq"),
        F.struct(F.coalesce(deleted_expr, F.lit(False)).alias("_del"),
                 *[F.col(c) for c in value_cols]).alias("_v"))
    p = probes.select(F.col(key).alias("_k"), _order(probes, probe_time).alias("_t"),
                      F.struct(*[F.col(c) for c in probe_cols]).alias("_p"))
    v = _materialize(v, materialize)
    p = _materialize(p, materialize)
    cuts = hot_key_cuts([p, v], rows_per_task)
    v = with_buckets(v, cuts)
    p = with_buckets(p, cuts)

    # Latest version per (key, bucket); the struct orders by time, then seq.
    per_bucket = (v.groupBy("_k", "_b")
                  .agg(F.max(F.struct("_t", "_seq", "_v")).alias("_m"))
                  .select("_k", "_b", F.col("_m._v").alias("_v"), F.lit(False).alias("_probe")))
    probe_buckets = p.select("_k", "_b").distinct().select(
        "_k", "_b", F.lit(None).cast(per_bucket.schema["_v"].dataType).alias("_v"),
        F.lit(True).alias("_probe"))
    before = Window.partitionBy("_k").orderBy("_b").rangeBetween(Window.unboundedPreceding, -1)
    carry = (per_bucket.unionByName(probe_buckets)
             .withColumn("_carry", F.last("_v", ignorenulls=True).over(before))
             .where(F.col("_probe") & F.col("_carry").isNotNull())
             .select("_k", "_b", F.lit(_MIN_LONG).alias("_t"), F.lit(-1).alias("_side"),
                     F.lit(_MIN_LONG).alias("_seq"), F.col("_carry").alias("_v"),
                     F.lit(None).cast(p.schema["_p"].dataType).alias("_p")))

    null_p = F.lit(None).cast(p.schema["_p"].dataType)
    null_v = F.lit(None).cast(v.schema["_v"].dataType)
    rows = (v.select("_k", "_b", "_t", F.lit(0).alias("_side"), "_seq", "_v", null_p.alias("_p"))
            .unionByName(p.select("_k", "_b", "_t", F.lit(1).alias("_side"),
                                  F.lit(0).cast("long").alias("_seq"), null_v.alias("_v"), "_p"))
            .unionByName(carry))
    upto = (Window.partitionBy("_k", "_b").orderBy("_t", "_side", "_seq")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    current = (rows.withColumn("_cur", F.last("_v", ignorenulls=True).over(upto))
               .where(F.col("_side") == 1))
    live = F.col("_cur").isNotNull() & ~F.col("_cur._del")
    return current.select(
        *[F.col(f"_p.{c}").alias(c) for c in probe_cols],
        *[F.when(live, F.col(f"_cur.{c}")).alias(c) for c in value_cols],
        F.coalesce(live, F.lit(False)).alias("matched"),
    )


def asof_running_count(probes: DataFrame, events: DataFrame, *, key: str,
                       probe_time: str, event_time: str, weight: str,
                       rows_per_task: int = ROWS_PER_TASK,
                       result: str = "count", materialize: bool = True) -> DataFrame:
    """Each probe with the total ``weight`` of its key's events up to its time.

    Events at the same instant as a probe are included.  Times may be
    timestamps or numbers.  Returns every probe column plus ``result`` (0
    when nothing happened yet).
    """
    probe_cols = probes.columns
    e = events.select(F.col(key).alias("_k"), _order(events, event_time).alias("_t"),
                      F.col(weight).cast("long").alias("_w"))
    p = probes.select(F.col(key).alias("_k"), _order(probes, probe_time).alias("_t"),
                      F.struct(*[F.col(c) for c in probe_cols]).alias("_p"))
    e = _materialize(e, materialize)
    p = _materialize(p, materialize)
    cuts = hot_key_cuts([p, e], rows_per_task)
    e = with_buckets(e, cuts)
    p = with_buckets(p, cuts)

    per_bucket = (e.groupBy("_k", "_b").agg(F.sum("_w").alias("_n"))
                  .select("_k", "_b", "_n", F.lit(False).alias("_probe")))
    probe_buckets = p.select("_k", "_b").distinct().select(
        "_k", "_b", F.lit(0).cast("long").alias("_n"), F.lit(True).alias("_probe"))
    before = Window.partitionBy("_k").orderBy("_b").rangeBetween(Window.unboundedPreceding, -1)
    carry = (per_bucket.unionByName(probe_buckets)
             .withColumn("_carry", F.coalesce(F.sum("_n").over(before), F.lit(0)))
             .where("_probe").select("_k", "_b", "_carry"))

    null_p = F.lit(None).cast(p.schema["_p"].dataType)
    rows = (e.select("_k", "_b", "_t", F.lit(0).alias("_side"), "_w", null_p.alias("_p"))
            .unionByName(p.select("_k", "_b", "_t", F.lit(1).alias("_side"),
                                  F.lit(0).cast("long").alias("_w"), "_p")))
    upto = (Window.partitionBy("_k", "_b").orderBy("_t", "_side")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    within = (rows.withColumn("_in", F.sum("_w").over(upto)).where(F.col("_side") == 1))
    return (within.join(carry, ["_k", "_b"], "left")
            .select(*[F.col(f"_p.{c}").alias(c) for c in probe_cols],
                    (F.coalesce(F.col("_carry"), F.lit(0)) + F.col("_in")).alias(result)))


def running_number(df: DataFrame, *, key: str, order: str,
                   rows_per_task: int = ROWS_PER_TASK, result: str = "count",
                   materialize: bool = True) -> DataFrame:
    """Numbers the rows of each key 1, 2, 3, ... along ``order``.

    ``order`` must be unique within a key.  Rows are partitioned by (key,
    bucket of ``order``): each bucket is numbered on its own and offset by
    the row count of the key's earlier buckets, so a key with a third of all
    rows is still spread over many tasks.
    """
    framed = _materialize(df.withColumn("_k", F.col(key)).withColumn("_t", _order(df, order)),
                          materialize)
    cuts = hot_key_cuts([framed], rows_per_task)
    rows = with_buckets(framed, cuts)
    per_bucket = rows.groupBy("_k", "_b").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("_k").orderBy("_b").rangeBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select("_k", "_b", F.coalesce(F.sum("_n").over(before), F.lit(0))
                              .alias("_carry"))
    within = Window.partitionBy("_k", "_b").orderBy("_t")
    numbered = rows.withColumn("_in", F.row_number().over(within))
    return (numbered.join(carry, ["_k", "_b"])
            .withColumn(result, (F.col("_carry") + F.col("_in")).cast("long"))
            .drop("_k", "_t", "_b", "_carry", "_in"))


def validity_spans(log: DataFrame, *, key: str, order: str, seq: str, time: str, deleted: str,
                   rows_per_task: int = ROWS_PER_TASK, materialize: bool = True) -> DataFrame:
    """Each record of a change log with the number of its version and the time of the next record.

    Records of a key follow each other by ``order``, then ``seq`` (both
    numbers or timestamps, not null).  Adds ``version``, counting the key's
    records that aren't ``deleted`` from 1, and ``until``, the ``time`` of its
    next record, null for the last one.  Deletes come too, with the number of
    the version they end.  A hot key is numbered bucket by bucket: the versions
    in earlier buckets are added, and the time of the first record in a later
    bucket is carried back.
    """
    framed = _materialize(log.withColumns({
        "_k": F.col(key), "_t": _order(log, order), "_s": F.col(seq),
        "_live": (~F.coalesce(F.col(deleted), F.lit(False))).cast("int")}), materialize)
    rows = with_buckets(framed, hot_key_cuts([framed], rows_per_task))
    first = F.min(F.struct("_t", "_s", F.col(time).alias("_time")))
    buckets = rows.groupBy("_k", "_b").agg(F.sum("_live").alias("_n"), first.alias("_first"))
    along = Window.partitionBy("_k").orderBy("_b")
    carry = buckets.select(
        "_k", "_b", F.lead("_first._time").over(along).alias("_after"),
        F.coalesce(F.sum("_n").over(along.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"))
    within = Window.partitionBy("_k", "_b").orderBy("_t", "_s")
    numbered = rows.withColumns({
        "_in": F.sum("_live").over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        "_next": F.lead(F.struct(F.col(time).alias("_time"))).over(within)})
    return (numbered.join(carry, ["_k", "_b"])
            .withColumns({"version": (F.col("_before") + F.col("_in")).cast("long"),
                          "until": F.when(F.col("_next").isNull(), F.col("_after")).otherwise(F.col("_next._time"))})
            .select(*log.columns, "version", "until"))
