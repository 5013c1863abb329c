"""Recommending movies that a user has not rated yet.

A rating is predicted as the biases of its user and movie (see
:mod:`keyedflow.operators.predict`) plus the product of latent factors, which
alternating least squares learns from what the biases leave over.  The model is
stored as tables and loaded again for scoring.

Every user is scored against every movie in blocks: a task takes a block of
users and one of movies, leaves out what the users have rated and keeps each
user's best few, so only these are shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyedflow.operators import predict

FACTORS = 8
PENALTY = 0.2
ROUNDS = 6
USER_BLOCK, MOVIE_BLOCK = 1024, 8192


@dataclass
class FactorModel:
    """Rows of (id, bias, features) for users and movies, and the mean rating."""

    mean: float
    users: DataFrame
    movies: DataFrame

    def save(self, path: str) -> None:
        spark = self.users.sparkSession
        spark.createDataFrame([(self.mean,)], "mean double").write.parquet(f"{path}/mean")
        self.users.write.parquet(f"{path}/users")
        self.movies.write.parquet(f"{path}/movies")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "FactorModel":
        mean = spark.read.parquet(f"{path}/mean").first()
        return FactorModel(mean[0], spark.read.parquet(f"{path}/users"), spark.read.parquet(f"{path}/movies"))


def fit(train: DataFrame) -> FactorModel:
    """Learn from rows of (ruid, rmid, rating); several ratings of a pair count as their mean."""
    pairs = train.groupBy("ruid", "rmid").agg(F.avg("rating").alias("rating")).checkpoint()
    bias = predict.fit(pairs)
    mean = float(bias.mean.first()[0])
    left = (pairs.join(bias.users, "ruid").join(bias.movies, "rmid")
            .select("ruid", "rmid", (F.col("rating") - mean - F.col("b_user") - F.col("b_movie")).cast("float")
                    .alias("left")))
    factors = ALS(userCol="ruid", itemCol="rmid", ratingCol="left", rank=FACTORS, regParam=PENALTY,
                  maxIter=ROUNDS, seed=5).fit(left)
    users = bias.users.join(factors.userFactors.withColumnRenamed("id", "ruid"), "ruid")
    movies = bias.movies.join(factors.itemFactors.withColumnRenamed("id", "rmid"), "rmid")
    return FactorModel(mean, users.select("ruid", F.col("b_user").alias("bias"), "features"),
                       movies.select("rmid", F.col("b_movie").alias("bias"), "features"))


def _best_of_block(mean: float, top: int):
    """Each user's best unrated movies of one block, shipped to workers by value."""
    def best(users: pa.Table, movies: pa.Table) -> pa.Table:
        out = {"ruid": np.zeros(0, np.int32), "rmid": np.zeros(0, np.int32), "raw": np.zeros(0)}
        if len(users) and len(movies):
            order = np.argsort(movies.column("rmid").to_numpy())  # ties go to the lower id
            ids = movies.column("rmid").to_numpy()[order]
            traits = np.stack(movies.column("features").to_pylist()).astype(float)[order]
            tastes = np.stack(users.column("features").to_pylist()).astype(float)
            scores = (mean + users.column("bias").to_numpy()[:, None]
                      + movies.column("bias").to_numpy()[order] + tastes @ traits.T)
            for row, rated in enumerate(users.column("rated").to_pylist()):
                places = np.minimum(np.searchsorted(ids, rated), len(ids) - 1)
                scores[row, places[ids[places] == rated]] = -np.inf
            chosen = np.argsort(-scores, axis=1, kind="stable")[:, :top]
            found = np.take_along_axis(scores, chosen, axis=1)
            row, place = np.nonzero(found > -np.inf)
            out = {"ruid": users.column("ruid").to_numpy()[row], "rmid": ids[chosen[row, place]],
                   "raw": found[row, place]}
        return pa.table(out)
    return best


def recommend(model: FactorModel, train: DataFrame, top: int = 10, user_block: int = USER_BLOCK,
              movie_block: int = MOVIE_BLOCK, low: float = 1.0, high: float = 5.0) -> DataFrame:
    """The ``top`` movies that each user of ``train`` hasn't rated: ruid, rank, rmid, score.

    ``score`` is the predicted rating, cut to the rating range; ranks follow
    the prediction before the cut.
    """
    user_blocks = -(-model.users.count() // user_block) or 1
    movie_blocks = -(-model.movies.count() // movie_block) or 1
    rated = train.groupBy("ruid").agg(F.collect_set("rmid").alias("rated"))  # at most all movies

    def every(count: int, name: str):
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias(name)

    users = model.users.join(rated, "ruid").select(
        "*", F.pmod(F.hash("ruid"), F.lit(user_blocks)).alias("u"), every(movie_blocks, "m"))
    movies = model.movies.select(
        "*", F.pmod(F.hash("rmid"), F.lit(movie_blocks)).alias("m"), every(user_blocks, "u"))
    best = users.groupBy("u", "m").cogroup(movies.groupBy("u", "m")).applyInArrow(
        _best_of_block(model.mean, top), "ruid int, rmid int, raw double")
    rank = F.row_number().over(Window.partitionBy("ruid").orderBy(F.desc("raw"), "rmid"))
    return (best.withColumn("rank", rank).where(F.col("rank") <= top)
            .select("ruid", "rank", "rmid", F.least(F.lit(high), F.greatest(F.lit(low), "raw")).alias("score")))
