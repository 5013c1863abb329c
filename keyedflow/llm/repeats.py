"""Removing long passages that occur more than once in a corpus, byte by byte.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts
anywhere else, in the same text or another.  Strings never cross texts, and all
are judged on the input.

Suffixes only need to be compared if they begin alike, so each window of
``LENGTH`` bytes is filed under an anchor: of the ``GRAM``-byte strings in it,
the one with the smallest hash.  Equal windows have equal anchors.  A run of
windows with one anchor is a context.  Anchors that occur once are done with,
and so are those whose contexts are all equal; that is settled by counting
hashes.  What is left, the edges of repeated passages, is decided by a suffix
sort: prefix polynomial hashes give the hash of any substring, binary search
over them finds the common extension of two suffixes, and so a merge sort
compares suffixes in logarithmic time.  Neighbours that agree over the whole
length are repeats; the outermost ones are compared byte by byte, so a hash
collision can't remove text.

Null texts are empty.  Rows with one id and text count as repeats of each other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.llm.tables import kept, read
from keyedflow.llm.textbytes import mix, prefix_hashes, runs, span_hashes

LENGTH = 400
GRAM = 200
WINDOW = LENGTH - GRAM + 1  # grams in a window
PLACE_BITS = 28  # a text may have 256 MB
SORTED_CONTEXTS = 2_000  # of one anchor that a task sorts; more are counted by window


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` neighbours."""
    blocks = np.concatenate((values, np.full(-len(values) % width, ~np.uint64(0)))).reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).reshape(-1)
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    n = len(values) - width + 1
    return np.minimum(back[:n], ahead[width - 1:width - 1 + n])


def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per anchor: its hash, the hash of its context, and where the context lies."""
    places = np.uint64((1 << PLACE_BITS) - 1)
    for batch in batches:
        keys = batch.column("key").to_numpy()
        for first, data, offsets in runs(batch.column("text")):
            prefixes = prefix_hashes(data)
            found = []
            for i in np.flatnonzero(np.diff(offsets) >= LENGTH):
                begin, end = offsets[i], offsets[i + 1]
                at = np.arange(begin, end - GRAM + 1)
                grams = span_hashes(prefixes, at, at + GRAM)
                least = sliding_least(grams & ~places | (at - begin).astype(np.uint64), WINDOW) & places
                starts = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
                anchor = least[starts].astype(np.int64)
                ends = np.concatenate((starts[1:], [len(least)])) - 1 + LENGTH
                whole = span_hashes(prefixes, begin + starts, begin + ends)
                found.append((grams[anchor], mix(whole ^ (anchor - starts).astype(np.uint64)),
                              np.full(len(starts), keys[first + i]), starts, ends, anchor))
            if found:
                anchors, whole, key, starts, ends, anchor = (np.concatenate(x) for x in zip(*found, strict=True))
                yield pa.RecordBatch.from_pydict({
                    "anchor": anchors.view(np.int64), "context": whole.view(np.int64), "key": key,
                    "first": starts.astype(np.int32), "last": ends.astype(np.int32),
                    "middle": anchor.astype(np.int32)})


def common_extension(prefixes: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many bytes, up to ``LENGTH``, the suffixes at a and b share."""
    shared = np.zeros(len(a), np.int64)
    step = 1 << (LENGTH.bit_length() - 1)
    while step:
        fits = np.flatnonzero(shared + step <= LENGTH)
        x, y = a[fits] + shared[fits], b[fits] + shared[fits]
        shared[fits[span_hashes(prefixes, x, x + step) == span_hashes(prefixes, y, y + step)]] += step
        step >>= 1
    return shared


def sort_suffixes(data: np.ndarray, prefixes: np.ndarray, starts: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Order of suffixes by (group, first ``LENGTH`` bytes); ``groups`` must be ascending.

    A merge sort that merges all runs of one width at once: each suffix finds
    its place in the neighbouring run by binary search.
    """
    n = len(starts)
    order = np.arange(n)
    begins = np.searchsorted(groups, groups, side="left")
    ends = np.searchsorted(groups, groups, side="right")
    place = np.arange(n) - begins
    width, largest = 1, int((ends - begins).max(initial=0))
    while width < largest:
        run = place // width
        low = np.minimum(begins + (run ^ 1) * width, ends)
        other, high = low.copy(), np.minimum(low + width, ends)
        left = run % 2 == 0  # equal suffixes of the left run come first
        while len(open_ := np.flatnonzero(low < high)):
            middle = (low[open_] + high[open_]) // 2
            mine, theirs = starts[order[open_]], starts[order[middle]]
            shared = common_extension(prefixes, mine, theirs)
            differ = shared < LENGTH
            offset = np.where(differ, shared, 0)
            before = np.where(differ, data[theirs + offset] < data[mine + offset], ~left[open_])
            low[open_] = np.where(before, middle + 1, low[open_])
            high[open_] = np.where(before, high[open_], middle)
        target = begins + (run - run % 2) * width + (place - run * width) + (low - other)
        merged = np.empty(n, np.int64)
        merged[target] = order
        order, width = merged, 2 * width
    return order


def repeated_part(texts: list[bytes], middles: np.ndarray, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For distinct contexts sorted by anchor: where repeated windows begin and end in each.

    Windows of one anchor can only be equal if they begin equally far before
    it, so suffixes are sorted in groups of (anchor, distance).
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(t) for t in texts])
    base = np.cumsum(sizes) - sizes
    prefixes = prefix_hashes(data)
    windows = sizes - LENGTH + 1
    owner = np.repeat(np.arange(len(texts)), windows)
    offset = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
    number = np.cumsum(np.concatenate(([0], anchors[1:] != anchors[:-1])))
    group = number[owner] * (WINDOW + 1) + (middles[owner] - offset)
    by_group = np.argsort(group, kind="stable")
    owner, offset, group = owner[by_group], offset[by_group], group[by_group]
    starts = base[owner] + offset
    order = sort_suffixes(data, prefixes, starts, group)
    a, b = order[:-1], order[1:]
    same = (group[a] == group[b]) & (common_extension(prefixes, starts[a], starts[b]) == LENGTH)
    a, b = a[same], b[same]
    mine, twin = np.concatenate((a, b)), np.concatenate((b, a))
    while True:
        left, right = np.full(len(texts), 1 << 30), np.full(len(texts), -1)
        np.minimum.at(left, owner[mine], offset[mine])
        np.maximum.at(right, owner[mine], offset[mine])
        edge = (offset[mine] == left[owner[mine]]) | (offset[mine] == right[owner[mine]])
        wrong = [i for i in np.flatnonzero(edge) if
                 not np.array_equal(data[starts[mine[i]]:starts[mine[i]] + LENGTH],
                                    data[starts[twin[i]]:starts[twin[i]] + LENGTH])]
        if not wrong:
            return left, right + LENGTH
        mine, twin = np.delete(mine, wrong), np.delete(twin, wrong)


EDGES = "anchor long, context long, begins int, ends int"


def sorted_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated part of each context; rows come sorted by anchor."""
    held: list[dict] = []

    def settle(rows: list[dict]) -> pa.RecordBatch:
        anchors = np.array([r["anchor"] for r in rows])
        begins, ends = repeated_part([r["bytes"] for r in rows], np.array([r["middle"] for r in rows]), anchors)
        some = ends >= LENGTH
        return pa.RecordBatch.from_pydict({
            "anchor": anchors[some], "context": np.array([r["context"] for r in rows])[some],
            "begins": begins[some].astype(np.int32), "ends": ends[some].astype(np.int32)})

    for batch in batches:
        for at in range(0, batch.num_rows, SORTED_CONTEXTS):
            held += batch.slice(at, SORTED_CONTEXTS).to_pylist()
            cut = len(held)  # the last anchor may go on
            while cut and held[cut - 1]["anchor"] == held[-1]["anchor"]:
                cut -= 1
            if cut:
                yield settle(held[:cut])
                held = held[cut:]
    if held:
        yield settle(held)


def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash and place of every window of each context."""
    for batch in batches:
        for row in batch.to_pylist():
            data = np.frombuffer(row["bytes"], np.uint8)
            at = np.arange(len(data) - LENGTH + 1)
            yield pa.RecordBatch.from_pydict({
                "anchor": np.full(len(at), row["anchor"]), "context": np.full(len(at), row["context"]),
                "at": at.astype(np.int32),
                "window": span_hashes(prefix_hashes(data), at, at + LENGTH).view(np.int64)})


def counted_edges(rows: DataFrame) -> DataFrame:
    """As ``sorted_edges``, for anchors with too many contexts for one task.

    Windows are counted by hash, so work on one anchor spreads over the cluster.
    """
    all_windows = rows.mapInArrow(windows, "anchor long, context long, at int, window long")
    repeated = (all_windows.groupBy("anchor", "window")
                .agg(F.min("context").alias("low"), F.max("context").alias("high"))
                .filter("low != high").select("anchor", "window"))
    return (all_windows.join(repeated, ["anchor", "window"]).groupBy("anchor", "context")
            .agg(F.min("at").alias("begins"), (F.max("at") + LENGTH).cast("int").alias("ends")))


def repeated_spans(texts: DataFrame) -> DataFrame:
    """(key, spans): the repeated parts of each text of (key, text), in order, maybe overlapping."""
    found = texts.mapInArrow(
        contexts, "anchor long, context long, key long, first int, last int, middle int")
    groups = (found.groupBy("anchor").agg(F.count("*").alias("n"), F.min("context").alias("low"),
                                          F.max("context").alias("high"))
              .filter("n > 1").select("anchor", (F.col("low") != F.col("high")).alias("mixed")))
    found = kept(found.join(groups, "anchor"), "anchors")
    distinct = (found.filter("mixed").groupBy("anchor", "context")
                .agg(F.count("*").alias("n"), F.min(F.struct("key", "first", "last", "middle")).alias("at")))
    sizes = distinct.groupBy("anchor").agg(F.count("*").alias("contexts"))
    cut = kept(distinct.join(sizes, "anchor").select("anchor", "context", "n", "contexts", "at.*")
               .join(texts, "key")
               .select("anchor", "context", "n", "contexts", (F.col("middle") - F.col("first")).alias("middle"),
                       F.expr("substring(cast(text as binary), first + 1, last - first)").alias("bytes"))
               .withColumn("size", F.length("bytes")), "contexts")
    few = (cut.filter(F.col("contexts") <= SORTED_CONTEXTS).select("anchor", "context", "middle", "bytes")
           .repartition("anchor").sortWithinPartitions("anchor", "context").mapInArrow(sorted_edges, EDGES))
    many = counted_edges(cut.filter(F.col("contexts") > SORTED_CONTEXTS).select("anchor", "context", "bytes"))
    edges = (cut.filter("n > 1").select("anchor", "context", F.lit(0).alias("begins"), F.col("size").alias("ends"))
             .union(few).union(many).groupBy("anchor", "context")
             .agg(F.min("begins").alias("begins"), F.max("ends").alias("ends")))
    spans = found.filter("not mixed").select("key", "first", "last").union(
        found.filter("mixed").join(edges, ["anchor", "context"])
        .select("key", (F.col("first") + F.col("begins")).alias("first"), (F.col("first") + F.col("ends"))))
    return spans.groupBy("key").agg(F.sort_array(F.collect_set(F.struct("first", "last"))).alias("spans"))


def merged(spans: list[dict] | None) -> list[tuple[int, int]]:
    """Maximal runs covered by sorted spans."""
    out: list[tuple[int, int]] = []
    for span in spans or ():
        if out and span["first"] <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], span["last"]))
        else:
            out.append((span["first"], span["last"]))
    return out


def without_repeats(documents: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, spans removed, bytes kept) of every document."""
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"),
                             F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "key", F.xxhash64("doc_id", "text"))
    spans = repeated_spans(texts.select("key", "text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                removed = [merged(s) for s in part.column("spans").to_pylist()]
                texts = [t.as_py().encode() for t in part.column("text")]
                left = [b"".join(t[a:b] for a, b in zip([0, *(e for _, e in gone)],
                                                        [*(s for s, _ in gone), len(t)], strict=True))
                        for t, gone in zip(texts, removed, strict=True)]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part.column("doc_id"), "n_bytes": pa.array(map(len, texts), pa.int64()),
                    "removed": pa.array([[{"first": a, "last": b} for a, b in gone] for gone in removed],
                                        pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))),
                    "kept": pa.array(left, pa.binary())})

    return texts.join(spans, "key", "left").select("doc_id", "text", "spans").mapInArrow(
        cut, "doc_id long, n_bytes long, removed array<struct<first: int, last: int>>, kept binary")


def without_repeats_query(spark: SparkSession, tables: str) -> DataFrame:
    """How much of each document repeats, and a digest of what is left."""
    return without_repeats(read(spark, tables, "documents")).select(
        "doc_id", "n_bytes",
        F.coalesce(F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"]),
                   F.lit(0)).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
