"""Movies that share most of their raters.

The raters of a movie are kept as bitmaps, one per block of 32,768 user ids,
built by a map-side aggregate: a repeated rating sets the same bit again, and a
hot movie is reduced in every map task.  Movies are dealt into tiles of a few
hundred.  A task takes the bitmaps of two tiles for one block of users and
counts the common bits of all their movies with one matrix product, so it holds
a bounded piece whatever a single movie or user has, and nothing is ever
emitted per rating and pair of movies.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TILE = 512  # movies of a tile
USERS_AT_ONCE = 8192


def rater_sets(ratings: DataFrame) -> DataFrame:
    """(rmid, block, users): bitmap of the movie's raters in each block of user ids."""
    return (ratings.groupBy("rmid", F.bitmap_bucket_number("ruid").alias("block"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("ruid")).alias("users")))


def _common_bits():
    """Counts common raters within a pair of tiles; built here so that it ships to workers by value."""
    step = USERS_AT_ONCE // 8

    def count(table: pa.Table) -> pa.Table:
        movies, tiles = table.column("rmid").to_numpy(), table.column("tile").to_numpy()
        low, high = table.column("low")[0].as_py(), table.column("high")[0].as_py()
        bits = np.stack([np.frombuffer(b.as_buffer(), np.uint8) for b in table.column("users")])
        first, second = np.flatnonzero(tiles == low), np.flatnonzero(tiles == high)
        common = np.zeros((len(first), len(second)), np.float32)  # exact: far below 2**24
        for start in range(0, bits.shape[1], step):
            part = bits[:, start:start + step]
            part = np.unpackbits(part[:, part.any(axis=0)], axis=1).astype(np.float32)
            common += part[first] @ part[second].T
        if low == high:
            common = np.triu(common, 1)
        i, j = np.nonzero(common)
        return pa.table({"a": movies[first[i]], "b": movies[second[j]], "n": common[i, j].astype(np.int64)})
    return count


def similar_movies(ratings: DataFrame, top: int = 10, tile: int = TILE) -> DataFrame:
    """The ``top`` movies by common raters over all raters of either: one row per movie and rank.

    Among equal similarities the lower id comes first; movies without common
    raters aren't listed.
    """
    sets = rater_sets(ratings).checkpoint()
    tiles = -(-sets.select("rmid").distinct().count() // tile) or 1
    placed = sets.withColumn("tile", F.pmod(F.hash("rmid"), F.lit(tiles))).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))))
    pairs = (placed.select("rmid", "block", "users", "tile", F.least("tile", "other").alias("low"),
                           F.greatest("tile", "other").alias("high"))
             .groupBy("low", "high", "block").applyInArrow(_common_bits(), "a int, b int, n long")
             .groupBy("a", "b").agg(F.sum("n").alias("common_users")))
    sizes = sets.groupBy("rmid").agg(F.sum(F.bitmap_count("users")).alias("size"))
    sized = pairs.join(sizes.select(F.col("rmid").alias("a"), F.col("size").alias("size_a")), "a").join(
        sizes.select(F.col("rmid").alias("b"), F.col("size").alias("size_b")), "b")
    similarity = F.col("common_users") / (F.col("size_a") + F.col("size_b") - F.col("common_users"))
    ways = F.explode(F.array(F.struct(F.col("a").alias("rmid"), F.col("b").alias("similar_rmid")),
                             F.struct(F.col("b").alias("rmid"), F.col("a").alias("similar_rmid")))).alias("way")
    order = Window.partitionBy("rmid").orderBy(F.desc("similarity"), "similar_rmid")
    return (sized.select("common_users", similarity.alias("similarity"), ways)
            .select("way.*", "common_users", "similarity")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("rmid", "rank", "similar_rmid", "common_users", "similarity"))
