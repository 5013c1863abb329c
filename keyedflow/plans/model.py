"""Named queries that learn from the rating log: predictions, recommendations and similar movies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.operators import predict, recommend
from keyedflow.operators.ratings import RATING_RANGES, valid_ratings
from keyedflow.operators.similar import similar_movies
from keyedflow.session import fresh_path
from keyedflow.sources.tables import read_records, read_table


def held_out(event_seq) -> "F.Column":
    """The held-out rule: records whose event_seq is divisible by 10."""
    return (event_seq % 10) == 0


def rating_predictor_query(spark: SparkSession, base: str,
                           model_path: str | None = None) -> DataFrame:
    """Trains on valid ratings outside the held-out set, predicts the rest.

    The trained model is stored at ``model_path`` (a fresh folder under the
    shared checkpoint folder by default) and the predictions come from the
    stored copy, as a scoring job reusing it would.
    """
    # Training reads the ratings three times (mean, user and movie biases)
    # and scoring once more; checkpointing the de-duplicated, validated rows
    # runs their de-duplication shuffle once.
    ratings = valid_ratings(read_records(spark, base, "rating_events")).select(
        "event_seq", "ruid", "rmid", "rating").checkpoint(eager=True)
    test = held_out(F.col("event_seq"))
    model = predict.fit(ratings.where(~test))
    path = model_path or fresh_path(spark, "rating-model")
    model.save(path)
    stored = predict.BiasModel.load(spark, path)
    scored = predict.predict(stored, ratings.where(test))
    return scored.select("event_seq", "prediction")


def movie_recommend_job_query(spark: SparkSession, base: str, model_path: str | None = None) -> DataFrame:
    """Ten unrated movies for every user, from a stored model of the ratings outside the held-out set."""
    train = valid_ratings(read_records(spark, base, "rating_events")).where(
        ~held_out(F.col("event_seq"))).select("ruid", "rmid", "rating").checkpoint()
    path = model_path or fresh_path(spark, "factor-model")
    recommend.fit(train).save(path)
    return recommend.recommend(recommend.FactorModel.load(spark, path), train)


MOVIE_SIMILARITY_JOB_SQL = """
WITH r AS (SELECT DISTINCT ruid, rmid FROM rating_events WHERE ruid BETWEEN 1 AND 6040 AND rmid BETWEEN 1 AND 3952),
s AS (SELECT rmid, count(*) AS size FROM r GROUP BY rmid),
p AS (SELECT a.rmid, b.rmid AS similar_rmid, count(*) AS common_users
      FROM r a JOIN r b ON a.ruid = b.ruid AND a.rmid <> b.rmid GROUP BY ALL),
j AS (SELECT p.*, common_users / (x.size + y.size - common_users) AS similarity
      FROM p JOIN s x ON x.rmid = p.rmid JOIN s y ON y.rmid = similar_rmid)
SELECT rmid, CAST(row_number() OVER (PARTITION BY rmid ORDER BY similarity DESC, similar_rmid) AS INTEGER) AS rank,
       similar_rmid, common_users, similarity
FROM j QUALIFY rank <= 10"""


def movie_similarity_job_query(spark: SparkSession, base: str) -> DataFrame:
    """For each movie the ten others that share most of its raters."""
    rows = read_table(spark, base, "rating_events").select("ruid", "rmid")
    for _, column, low, high in RATING_RANGES[:2]:
        rows = rows.where(F.col(column).between(low, high))
    return similar_movies(rows)
