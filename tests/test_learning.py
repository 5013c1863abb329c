"""Recommendations, similar movies and profile histories."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from conftest import assert_same, rows_of
from keyedflow.operators import recommend
from keyedflow.operators.asof import validity_spans
from keyedflow.operators.ratings import valid_ratings
from keyedflow.operators.similar import similar_movies
from keyedflow.plans import model as M
from keyedflow.plans import users as U
from keyedflow.session import fresh_path
from keyedflow.sources.tables import read_records


@pytest.mark.parametrize("query,sql", [(M.movie_similarity_job_query, M.MOVIE_SIMILARITY_JOB_SQL),
                                       (U.user_history_job_query, U.USER_HISTORY_JOB_SQL)])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_queries_match_sql(spark, query, sql, folder, request):
    base = request.getfixturevalue(folder)
    assert_same(query(spark, base), base, sql)


def test_similar_movies_with_a_hot_movie_and_a_heavy_rater(spark):
    chance = random.Random(4)
    raters = {m: {chance.choice([1, 2, 3, 40_000, 70_000]) + chance.randint(0, 30) for _ in range(chance.randint(1, 9))}
              for m in range(1, 60)}
    raters[1] = set(range(1, 400)) | {99_999}
    for m in range(1, 50):
        raters[m].add(7)
    raters[60] = {500_000}  # shares no rater
    rows = [(m, u) for m, users in raters.items() for u in users]
    found = rows_of(similar_movies(spark.createDataFrame(rows + rows[:50], "rmid int, ruid int"), tile=16))
    want = []
    for m, users in raters.items():
        near = sorted((-len(users & others) / len(users | others), o, len(users & others))
                      for o, others in raters.items() if o != m and users & others)[:10]
        want += [(m, i + 1, o, n, round(-s, 6)) for i, (s, o, n) in enumerate(near)]
    assert found == sorted(want, key=repr)


def test_recommendations_are_new_ranked_and_better_than_the_mean(spark, sf001):
    path = fresh_path(spark, "model")
    found = M.movie_recommend_job_query(spark, sf001, path).cache()
    ratings = valid_ratings(read_records(spark, sf001, "rating_events"))
    train, test = (ratings.where(M.held_out(F.col("event_seq")) == kept).cache() for kept in (False, True))
    assert found.count() == 10 * train.select("ruid").distinct().count()
    assert found.join(train, ["ruid", "rmid"]).isEmpty()
    assert found.select("rmid").subtract(train.select("rmid")).isEmpty()
    assert found.where("score < 1 or score > 5").isEmpty()
    assert found.select("ruid", "rmid").distinct().count() == found.count()
    ranked = found.alias("a").join(found.alias("b"), F.expr("a.ruid = b.ruid and b.rank = a.rank + 1"))
    assert ranked.where("b.score > a.score").isEmpty()
    stars = test.groupBy("rmid").agg(F.avg("rating").alias("stars"))
    assert found.join(stars, "rmid").agg(F.avg("stars")).first()[0] > test.agg(F.avg("rating")).first()[0] + 0.2
    again = recommend.recommend(recommend.FactorModel.load(spark, path), train, user_block=100, movie_block=300)
    scores = [df.select("ruid", "rank", F.round("score", 6)) for df in (again, found)]
    assert scores[0].exceptAll(scores[1]).isEmpty()  # whatever the blocks


def test_few_movies_are_all_recommended(spark):
    rows = [(1, 1, 5), (1, 2, 1), (2, 1, 4), (2, 3, 2), (3, 1, 3), (3, 2, 3), (3, 3, 3)]
    train = spark.createDataFrame(rows, "ruid int, rmid int, rating int")
    found = recommend.recommend(recommend.fit(train), train).select("ruid", "rank", "rmid")
    assert rows_of(found) == [(1, 1, 3), (2, 1, 2)]


@pytest.mark.parametrize("rows_per_task", [20, 1000])
def test_spans_of_a_busy_key_with_deletes_and_equal_times(spark, rows_per_task):
    chance, start = random.Random(9), datetime(2017, 1, 1)
    rows = [(chance.choice(["busy", "busy", "a", "b"]), i, start + timedelta(seconds=chance.randint(0, 300)),
             chance.random() < 0.2) for i in range(900)]
    log = spark.createDataFrame(rows, "key string, seq long, at timestamp, gone boolean")
    found = rows_of(validity_spans(log, key="key", order="at", seq="seq", time="at", deleted="gone",
                                   rows_per_task=rows_per_task))
    want = []
    for key in ("busy", "a", "b"):
        mine, version = sorted((t, s, gone) for k, s, t, gone in rows if k == key), 0
        for i, (t, s, gone) in enumerate(mine):
            version += not gone
            want.append((key, s, t, gone, version, mine[i + 1][0] if i + 1 < len(mine) else None))
    assert found == sorted(want, key=repr)
