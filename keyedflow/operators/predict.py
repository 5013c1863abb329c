"""Rating prediction from past ratings: a regularised bias model.

A rating is predicted as the training mean plus a user bias plus a movie
bias (Koren, "Factor in the Neighbors", 2008, baseline predictors)::

    b_user  = sum(r - mean)          / (n_user  + reg_user)
    b_movie = sum(r - mean - b_user) / (n_movie + reg_movie)

Fitting is two grouped aggregates over the training ratings (map-side
partial sums, so a hot movie or user costs nothing extra) and two joins with
tables of one row per user and per movie.  The prediction is clipped to the
rating range; a user or movie never seen in training contributes 0.  The
model is three small tables, stored as Parquet and reloaded for reuse.
Deterministic: no sampling or random initialisation, and every sum over rows
is one of whole numbers or decimals, which no order of rows can change.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass
class BiasModel:
    mean: DataFrame      # one row: mean
    users: DataFrame     # ruid, b_user
    movies: DataFrame    # rmid, b_movie

    def save(self, path: str) -> None:
        self.mean.write.mode("overwrite").parquet(f"{path}/mean")
        self.users.write.mode("overwrite").parquet(f"{path}/users")
        self.movies.write.mode("overwrite").parquet(f"{path}/movies")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "BiasModel":
        return BiasModel(spark.read.parquet(f"{path}/mean"),
                         spark.read.parquet(f"{path}/users"),
                         spark.read.parquet(f"{path}/movies"))


def fit(train: DataFrame, reg_user: float = 5.0, reg_movie: float = 5.0) -> BiasModel:
    """Fits the biases on ``train`` (ruid, rmid, rating).

    The mean is one number, brought to the driver and used as a literal.
    """
    spark = train.sparkSession
    mu = train.agg(F.avg("rating")).first()[0]
    mu = float(mu) if mu is not None else 0.0
    mean = spark.createDataFrame([(mu,)], "mean double")
    n = F.count("rating")
    residuals = F.sum("rating") - n * F.lit(mu)
    users = train.groupBy("ruid").agg((residuals / (n + reg_user)).alias("b_user"))
    user_part = F.sum(F.col("b_user").cast("decimal(12,8)")).cast("double")
    movies = (train.join(users, "ruid").groupBy("rmid")
              .agg(((residuals - user_part) / (n + reg_movie)).alias("b_movie")))
    return BiasModel(mean, users, movies)


def predict(model: BiasModel, rows: DataFrame, low: float = 1.0, high: float = 5.0,
            out: str = "prediction") -> DataFrame:
    """Adds the clipped prediction to rows with ruid and rmid."""
    mu = float(model.mean.first()[0])
    scored = rows.join(model.users, "ruid", "left").join(model.movies, "rmid", "left")
    raw = F.lit(mu) + F.coalesce("b_user", F.lit(0.0)) + F.coalesce("b_movie", F.lit(0.0))
    return (scored.withColumn(out, F.least(F.lit(high), F.greatest(F.lit(low), raw)))
            .drop("b_user", "b_movie"))
