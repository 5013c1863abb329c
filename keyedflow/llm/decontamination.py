"""Benchmark decontamination with spaced seeds.

A spaced seed is a fixed mask over a window of words; the words under the mask
are hashed, the others are ignored, so a changed word between them doesn't
hide a copied passage.  Seeds of the benchmark and of the corpus are joined.
Around each hit the words under the mask are known to be equal, at one shift
between the texts; the hits of neighbouring shifts together say how many words
of the item a document holds.  A document that holds at least half of an
item's words this way, or a long unbroken run of them, is contaminated by it.

Words are runs of letters and digits in lower case.  Items of fewer than four
words say too little to be told apart and match nothing, like null and empty
texts in either table.  Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.llm.tables import read

CLOSE = (0, 1, 2, 3)
SPACED = (0, 1, 3, 4)  # the third word may be any
LEAST_SHARE = 0.5
LEAST_RUN = 13  # words copied without a gap, whatever share of the item they are
SHIFT_BAND = 16  # words put in or left out within a passage shift the rest by less
BROADCAST_SEEDS = 2_000_000  # rows of three numbers each, some 64 MB


def with_seeds(table: DataFrame, text: str) -> DataFrame:
    """Add ``close`` and ``spaced``, the hashes under both masks at each place, and ``n_words``."""
    def paired(column: str, step: int):
        """Hash of each entry with the one ``step`` places on."""
        size = F.greatest(F.size(column) - step, F.lit(0))
        return F.zip_with(F.slice(column, 1, size), F.slice(column, F.lit(1 + step), size),
                          lambda a, b: F.xxhash64(a, b))

    words = F.array_remove(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))),
                                   r"[^\p{L}\p{N}]+"), "")
    return (table.withColumn("hashes", F.transform(words, lambda w: F.xxhash64(w)))
            .withColumn("n_words", F.size("hashes"))
            .withColumn("pairs", paired("hashes", 1))
            .withColumns({"close": paired("pairs", 2), "spaced": paired("pairs", 3)}))


def benchmark_seeds(benchmark: DataFrame) -> DataFrame:
    """One row per item, mask and place."""
    items = with_seeds(benchmark.filter("item_id is not null").select("item_id", "text"), "text")
    return reduce(DataFrame.union, [
        items.select("item_id", "n_words", F.lit(mask == "spaced").alias("spaced_mask"),
                     F.posexplode(mask).alias("item_at", "seed")) for mask in ("close", "spaced")])


def contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold a benchmark item: doc_id, item_id, words found and their share.

    The seeds of the benchmark are broadcast if there are at most
    ``BROADCAST_SEEDS``; beyond that, both sides are shuffled by seed.
    """
    items = benchmark_seeds(benchmark)
    if items.count() <= BROADCAST_SEEDS:
        items = F.broadcast(items)
    places = (with_seeds(documents.filter("doc_id is not null").select("doc_id", "text"), "text")
              .select("doc_id", F.size("close").alias("n_close"),
                      F.posexplode(F.concat("close", "spaced")).alias("doc_at", "seed")))
    # entries after the close seeds are spaced ones; seeds of different masks never mean the same
    spaced = F.col("doc_at") >= F.col("n_close")
    hits = places.join(items, "seed").filter(F.col("spaced_mask") == spaced)
    shift = F.when(spaced, F.col("doc_at") - F.col("n_close")).otherwise(F.col("doc_at")) - F.col("item_at")
    covered = F.when(spaced, F.array(*map(F.lit, SPACED))).otherwise(F.array(*map(F.lit, CLOSE)))
    # bands overlap by half, so hits whose shifts differ by less than half a band share one
    bands = F.array(F.floor(F.col("shift") / SHIFT_BAND) * 2,
                    F.floor((F.col("shift") + SHIFT_BAND // 2) / SHIFT_BAND) * 2 + 1)
    words = (hits.select("doc_id", "item_id", "n_words", "item_at", shift.alias("shift"), covered.alias("covered"))
             .select("doc_id", "item_id", "n_words", "shift",
                     F.explode(F.transform("covered", lambda p: p + F.col("item_at"))).alias("word")))
    # the words found at one shift, at most those of the item
    shifts = (words.groupBy("doc_id", "item_id", "n_words", "shift")
              .agg(F.sort_array(F.collect_set("word")).alias("words")))
    far = F.zip_with(F.slice("words", LEAST_RUN, F.size("words")), "words", lambda last, first: last - first)
    unbroken = F.coalesce(F.array_contains(far, LEAST_RUN - 1), F.lit(False))
    return (shifts.withColumns({"unbroken": unbroken, "band": F.explode(bands)})
            .select("doc_id", "item_id", "n_words", "band", "unbroken", F.explode("words").alias("word"))
            .groupBy("doc_id", "item_id", "n_words", "band")
            .agg(F.count_distinct("word").alias("found"), F.max("unbroken").alias("unbroken"))
            .groupBy("doc_id", "item_id", "n_words")
            .agg(F.max("found").alias("words_found"), F.max("unbroken").alias("unbroken"))
            .withColumn("share", F.col("words_found") / F.col("n_words"))
            .filter((F.col("share") >= LEAST_SHARE) | F.col("unbroken")).drop("n_words", "unbroken"))


def contaminated_query(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that hold items of the benchmark, and how much of them."""
    return contaminated(read(spark, tables, "documents"), read(spark, tables, "benchmark"))
