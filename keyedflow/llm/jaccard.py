"""Similarity join of documents on their sets of five-word shingles.

Two documents are linked when their sets overlap by at least four fifths
(Jaccard).  The shingles of a set are ordered from rare to common, and linked
sets must share one among the first fifth (the prefix), so only those are
joined.  Pairs that meet there are cut down by bounds on their overlap: the
sizes of the sets (length), the places of the first shared shingle (position),
the shingles that no other set has, and how the sets spread over ranges of
hashes (suffix).  What is left is compared once per pair, whole set against
whole set.

Equal sets are one node.  A few copies are compared all with all; in a larger
group every set is first compared with the most typical one, and only sets
that this leaves in different components are compared further.  No link between
components is lost, and a group of near copies costs one comparison per copy.

Words are runs of bytes other than ASCII white space, A-Z as a-z.  A text with
fewer than five words has one shingle, all its words; null texts and texts
without words are linked with nothing.  Rows that share an id are one document
and so in one component; rows without an id get the component of the documents
with the same set, or null if there are none.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.llm.components import components
from keyedflow.llm.tables import kept, read
from keyedflow.llm.textbytes import mix, runs, shingle_hashes, small_batches, word_hashes

LEAST_PERCENT = 80
COUNTERS = 1 << 24  # shared by all shingles; more make the order finer, none changes the result
COUNTER_SLICES = 256
RANGES = 64  # of hashes, for the suffix bound
SMALL_GROUP = 32


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text, sorted."""
    for _, data, offsets in runs(texts):
        found, counts = shingle_hashes(*word_hashes(data, offsets))
        ends = np.cumsum(counts)
        for start, end in zip(ends - counts, ends, strict=True):
            yield np.unique(found[start:end])


def shingle_levels(documents: DataFrame) -> np.ndarray:
    """Roughly how common shingles are: log2 of the count of each hash's counter.

    All shingles of all texts are counted in a fixed number of counters, added
    up in two steps so that no task gets the counters of all others.
    """
    width = COUNTERS // COUNTER_SLICES
    pack = lambda counts: zlib.compress(np.minimum(counts, (1 << 32) - 1).astype("<u4").tobytes(), 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(COUNTERS, np.uint32)
        for batch in small_batches(batches):
            for _, data, offsets in runs(batch.column("text")):
                found, _ = shingle_hashes(*word_hashes(data, offsets))
                np.add.at(totals, (found % np.uint64(COUNTERS)).astype(np.int64), np.uint32(1))
        if totals.any():
            yield pa.RecordBatch.from_pydict({
                "slice": pa.array(range(COUNTER_SLICES), pa.int32()),
                "counts": pa.array(map(pack, totals.reshape(COUNTER_SLICES, width)), pa.binary())})

    def add(group: pa.Table) -> pa.Table:
        total = np.zeros(width, np.int64)
        for counts in group.column("counts"):
            total += np.frombuffer(zlib.decompress(counts.as_buffer()), "<u4")
        return pa.table({"slice": group.column("slice")[:1], "counts": pa.array([pack(total)], pa.binary())})

    shape = "slice int, counts binary"
    counts = (documents.select("text").mapInArrow(count, shape)
              .withColumn("some", F.spark_partition_id() % 256)
              .groupBy("slice", "some").applyInArrow(lambda group: add(group), shape)
              .groupBy("slice").applyInArrow(lambda group: add(group), shape))
    levels = np.zeros((COUNTER_SLICES, width), np.uint8)
    for row in counts.toLocalIterator():
        total = np.frombuffer(zlib.decompress(row["counts"]), "<u4")
        levels[row["slice"]] = np.ceil(np.log2(total.astype(np.float32) + 1))
    return levels.reshape(-1)


def signatures(documents: DataFrame, levels: np.ndarray) -> DataFrame:
    """Per document: set size, hash of the set, how common it is, its spread and its prefix.

    ``most`` is the set's size without the shingles whose counter stands at one.
    No other set has those, so no overlap is larger.
    """
    shared = documents.sparkSession.sparkContext.broadcast(levels)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            n, most, whole, common, spread, prefix = [], [], [], [], [], []
            for found in shingle_sets(batch.column("text")):
                level = shared.value[(found % np.uint64(COUNTERS)).astype(np.int64)]
                first = len(found) - -(-len(found) * LEAST_PERCENT // 100) + 1 if len(found) else 0
                n.append(len(found))
                most.append(int(np.count_nonzero(level != 1)))
                whole.append(int(mix(mix(found).sum(dtype=np.uint64)[None]).view(np.int64)[0]))
                common.append(float(level.mean()) if len(found) else 0.0)
                spread.append(np.minimum(np.bincount((found >> np.uint64(58)).astype(np.int64),
                                                     minlength=RANGES), 255).astype(np.uint8).tobytes())
                prefix.append(found[np.lexsort((found, level))[:first]].view(np.int64))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "n": pa.array(n, pa.int32()),
                "most": pa.array(most, pa.int32()), "whole": pa.array(whole, pa.int64()), "common": pa.array(common, pa.float32()),
                "spread": pa.array(spread, pa.binary()), "prefix": pa.array(prefix, pa.list_(pa.int64()))})

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        sign, "doc_id long, n int, most int, whole long, common float, spread binary, prefix array<long>")


def shared_prefixes(signed: DataFrame) -> DataFrame:
    """(shingle, set, place) for prefix shingles that more than one distinct set has."""
    places = signed.select("whole", F.posexplode("prefix").alias("place", "shingle"))
    common = (places.groupBy("shingle").agg(F.min("whole").alias("low"), F.max("whole").alias("high"))
              .filter("low != high").select("shingle"))
    return places.join(common, "shingle").groupBy("shingle", "whole").agg(F.min("place").alias("place"))


def needed(n_a: Column, n_b: Column) -> Column:
    """Least overlap of two sets of these sizes that links them: o / (n_a + n_b - o) is the similarity."""
    return F.ceil((n_a + n_b) * LEAST_PERCENT / (100 + LEAST_PERCENT) - 1e-9)


def meeting(rows: DataFrame, one: str, other: str) -> DataFrame:
    """Pairs (a, b) of the sets in two columns whose overlap can still be enough.

    If few shingles of a set are in any other (``most``), or the first one that
    two sets share comes late in either, too few are left.
    """
    x, y = F.col(one), F.col(other)
    left = F.least(x["n"] - x["place"], y["n"] - y["place"], x["most"], y["most"])
    swap = x["node"] > y["node"]
    return (rows.filter((x["node"] != y["node"]) & (left >= needed(x["n"], y["n"])))
            .select(F.when(swap, y["node"]).otherwise(x["node"]).alias("a"),
                    F.when(swap, x["node"]).otherwise(y["node"]).alias("b")).distinct())


def spread_alike(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The pairs whose sets spread over the ranges of hashes closely enough."""
    for side in "ab":
        pairs = pairs.join(nodes.select(F.col("node").alias(side), F.col("n").alias(f"n_{side}"),
                                        F.col("spread").alias(f"spread_{side}")), side)

    @F.pandas_udf("long")
    def apart(a, b):
        import pandas as pd

        return pd.Series([int(np.abs(np.frombuffer(x, np.uint8).astype(int) - np.frombuffer(y, np.uint8)).sum())
                          for x, y in zip(a, b, strict=True)], dtype="int64")

    total = F.col("n_a") + F.col("n_b")
    return pairs.filter(apart("spread_a", "spread_b") <= total - 2 * needed(F.col("n_a"), F.col("n_b"))
                        ).select("a", "b")


def verified(pairs: DataFrame, documents: DataFrame) -> DataFrame:
    """The pairs whose whole sets overlap enough.  Only their documents' texts are read."""
    wanted = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            yield pa.RecordBatch.from_pydict({
                "id": batch.column("doc_id"), "shingles": pa.array(
                    [s.tobytes() for s in shingle_sets(batch.column("text"))], pa.binary())})

    found = kept(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
                 .join(wanted, "doc_id", "left_semi").mapInArrow(sets, "id long, shingles binary"), "sets")

    @F.pandas_udf("boolean")
    def alike(a, b):
        import pandas as pd

        out = []
        for x, y in zip(a, b, strict=True):
            x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
            both = len(np.intersect1d(x, y, assume_unique=True))
            out.append(100 * both >= LEAST_PERCENT * (len(x) + len(y) - both))
        return pd.Series(out, dtype=bool)

    return (pairs.join(found.select(F.col("id").alias("a"), F.col("shingles").alias("left")), "a")
            .join(found.select(F.col("id").alias("b"), F.col("shingles").alias("right")), "b")
            .filter(alike("left", "right")).select("a", "b").distinct())


def links(documents: DataFrame, signed: DataFrame, nodes: DataFrame) -> DataFrame:
    """Links (a, b) between distinct sets that connect all components."""
    members = kept(shared_prefixes(signed).join(nodes.select("whole", "node", "n", "most", "common"), "whole").select(
        "shingle", F.struct((-F.col("common")).alias("rare"), "node", "n", "most", "place").alias("set")), "shared")
    groups = members.groupBy("shingle").agg(F.count("*").alias("size"), F.min("set").alias("hub"))
    sized = kept(members.join(groups, "shingle"), "members")
    small = sized.filter(F.col("size") <= SMALL_GROUP).select("shingle", "set")
    large = sized.filter(F.col("size") > SMALL_GROUP).select("shingle", "set", "hub")
    near = meeting(small.join(small.withColumnRenamed("set", "other"), "shingle")
                   .filter("set.node < other.node"), "set", "other")
    tried = kept(near.union(meeting(large, "set", "hub")).distinct(), "pairs")
    found = kept(verified(spread_alike(tried, nodes), documents), "similar")

    # large groups: what isn't in the hub's component yet meets the other components
    labels = components(found)
    placed = (large.withColumns({"node": F.col("set.node"), "hub_node": F.col("hub.node")})
              .join(labels.withColumnRenamed("id", "node"), "node", "left")
              .join(labels.select(F.col("id").alias("hub_node"), F.col("component").alias("hub_component")),
                    "hub_node", "left")
              .select("shingle", "set", F.coalesce("component", "node").alias("component"),
                      F.coalesce("hub_component", "hub_node").alias("hub_component")))
    placed = kept(placed, "placed")
    strays = placed.filter("component != hub_component").select(
        "shingle", F.col("set").alias("stray"), F.col("component").alias("apart"))
    x, y = F.col("stray"), F.col("set")
    enough = F.least(x["most"], y["most"], x["n"] - x["place"], y["n"] - y["place"]) >= needed(x["n"], y["n"])
    met = strays.join(placed, (strays["shingle"] == placed["shingle"])
                      & (F.col("component") != F.col("apart")) & enough)
    untried = kept(spread_alike(meeting(met, "stray", "set").join(tried, ["a", "b"], "left_anti"), nodes), "pairs")
    if untried.isEmpty():
        return found
    return found.union(kept(verified(untried, documents), "similar"))


def similar_documents(documents: DataFrame) -> DataFrame:
    """doc_id, size of its set and the smallest id that links reach, for every document."""
    signed = kept(signatures(documents, shingle_levels(documents)), "signatures")
    nodes = signed.filter("n > 0 and doc_id is not null").groupBy("whole").agg(
        F.min("doc_id").alias("node"), F.first("n").alias("n"), F.first("most").alias("most"),
        F.first("common").alias("common"), F.first("spread").alias("spread"))
    labels = components(links(documents, signed, nodes)
                        .union(signed.filter("n > 0").join(nodes.select("whole", "node"), "whole")
                               .filter("doc_id != node").select("doc_id", "node")))
    without_id = signed.filter("doc_id is null").join(nodes.select("whole", "node"), "whole", "left")
    rows = (signed.filter("doc_id is not null").select("doc_id", "n", F.col("doc_id").alias("id"))
            .union(without_id.select("doc_id", "n", F.col("node").alias("id"))))
    return rows.join(labels, "id", "left").select(
        "doc_id", F.col("n").cast("long").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))


def similar_documents_query(spark: SparkSession, tables: str) -> DataFrame:
    """Components of near-duplicate documents."""
    return similar_documents(read(spark, tables, "documents"))
