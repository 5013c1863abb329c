"""Stored movie scores, daily charts and the erasable rating log."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from conftest import assert_same, rows_of
from keyedflow.plans import streams as S
from keyedflow.session import fresh_path
from keyedflow.sources.tables import SCHEMAS, read_table
from keyedflow.streaming import erasure, snapshots, standings

DAY = 86_400_000
START = 1_487_800_000_000
T0 = datetime(2017, 3, 1)


@pytest.mark.parametrize("query,sql", [
    (S.movie_score_job_query, S.MOVIE_SCORE_JOB_SQL),
    (S.trending_movies_job_query, S.TRENDING_MOVIES_JOB_SQL),
    (S.user_erasure_job_query, S.USER_ERASURE_JOB_SQL)])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_jobs_match_sql(spark, query, sql, folder, request):
    base = request.getfixturevalue(folder)
    assert_same(query(spark, base), base, sql)


def made_ratings(n: int) -> list[tuple]:
    """Made-up ratings with copies, repeated (movie, user) pairs and records out of range."""
    chance = random.Random(n)
    rows = [(i, 0, None, chance.randint(1, 30), chance.choice([1, 1, 1, 2, 3, 4, 9000]), chance.randint(0, 6),
             START + chance.randint(0, 5 * DAY), T0 + timedelta(minutes=i)) for i in range(n)]
    return rows + chance.sample(rows, n // 10)


def run_in_batches(spark, job, rows: list[tuple], order: int) -> str:
    root = fresh_path(spark, "standings")
    rows = random.Random(order).sample(rows, len(rows))
    for i in range(3):
        part = rows[i::3] if order else rows[i * len(rows) // 3:(i + 1) * len(rows) // 3]
        spark.createDataFrame(part, SCHEMAS["rating_events"]).write.parquet(f"{root}/in/part={i}")
        job(spark, f"{root}/in", f"{root}/out", f"{root}/ckpt", glob="**")
    return f"{root}/out"


def test_any_order_of_arrival_gives_the_same_scores_and_charts(spark):
    rows = made_ratings(900)
    latest = {}
    for seq, _, _, user, movie, stars, _, _ in sorted(rows):
        if movie <= 3952 and 1 <= stars <= 5:
            latest[movie, user] = stars
    want = []
    for movie in {m for m, _ in latest}:
        stars = [s for (m, _), s in latest.items() if m == movie]
        want.append((movie, len(stars), round(sum(stars) / len(stars), 6)))
    charts = []
    for order in (0, 1):
        out = run_in_batches(spark, standings.movie_score_job, rows, order)
        assert rows_of(standings.movie_scores(spark, out)) == sorted(want, key=repr)
        out = run_in_batches(spark, standings.trending_movies_job, rows, order)
        charts.append(rows_of(standings.trending_movies(spark, out)))
    assert charts[0] == charts[1]
    assert sum(r[3] for r in charts[0]) == 900


def test_charts_look_up_every_record_once(spark, capsys):
    root = fresh_path(spark, "once")
    spark.createDataFrame(made_ratings(500), SCHEMAS["rating_events"]).write.parquet(f"{root}/in")
    query = standings.trending_movies_job(spark, f"{root}/in", f"{root}/out", f"{root}/ckpt")
    states = [state for p in query.recentProgress for state in p["stateOperators"]]
    assert sum(state["numRowsUpdated"] for state in states) == 500
    assert max(state["numRowsTotal"] for state in states) <= 0  # counting them would take a second lookup
    query.explain()
    assert "ReadSchema: struct<event_seq:bigint,rmid:int,timestamp:bigint>" in capsys.readouterr().out


def test_a_days_counts_are_one_file(spark):
    rows = [(i, 0, None, 1, i % 50 + 1, 3, START + i % 3 * DAY, T0) for i in range(600)]
    out = run_in_batches(spark, standings.trending_movies_job, rows, order=1)
    files = snapshots.latest_snapshot(spark, f"{out}/counts").inputFiles()
    assert len(files) == len({f.rsplit("/", 1)[0] for f in files}) == 3


def test_only_days_with_new_ratings_are_rewritten(spark):
    root = fresh_path(spark, "days")

    def run(part: int, days: list[int]) -> dict:
        rows = [(part * 100 + i, 0, None, 1, 1, 3, START + d * DAY, T0) for i, d in enumerate(days)]
        spark.createDataFrame(rows, SCHEMAS["rating_events"]).write.parquet(f"{root}/in/part={part}")
        standings.trending_movies_job(spark, f"{root}/in", f"{root}/out", f"{root}/ckpt", glob="**")
        return snapshots.latest_version(spark, f"{root}/out/charts").places

    before, after = run(0, [0, 1, 2, 3]), run(1, [1, 1])
    assert [day for day in before if before[day] != after[day]] == [sorted(before)[1]]


def test_erasing_rewrites_few_buckets_and_is_repeatable(spark, sf001):
    log = fresh_path(spark, "log")
    erasure.store_ratings(spark, log, read_table(spark, sf001, "rating_events"))
    user = erasure.stored_ratings(spark, log).select("ruid").first()[0]
    # made-up deletes: one that matches a user, keys that don't, and one before all ratings
    late, early = datetime(2030, 1, 1), datetime(2001, 1, 1)
    deletes = spark.createDataFrame([(1, 0, str(user), None, late), (2, 0, f"0{user}", None, late),
                                     (3, 0, f"{user + 1}", None, early), (4, 0, None, None, late)],
                                    SCHEMAS["profile_updates"])
    before = erasure.stored_ratings(spark, log).where(F.col("ruid") != user)
    want = before.count()
    places = snapshots.latest_version(spark, log).places
    assert len(erasure.erase_deleted_accounts(spark, log, deletes)) == 1
    after = snapshots.latest_version(spark, log)
    assert sum(places[b] != after.places.get(b) for b in places) == 1
    assert erasure.stored_ratings(spark, log).count() == want
    assert erasure.stored_ratings(spark, log).where(F.col("ruid") == user).isEmpty()
    assert erasure.erase_deleted_accounts(spark, log, deletes) == []
    assert snapshots.latest_version(spark, log).number == after.number
