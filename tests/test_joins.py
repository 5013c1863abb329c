"""Joins: loaded table, replicated table, as-of versions; their SQL statements."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from conftest import assert_same, rows_of
from keyedflow.functions.render import render_pair
from keyedflow.operators.asof import asof_latest, asof_running_count
from keyedflow.operators.joins import join_replicated, join_table
from keyedflow.plans import joins as J
from keyedflow.session import fresh_path

T0 = datetime(2017, 3, 1)


def _t(seconds: int) -> datetime:
    return T0 + timedelta(seconds=seconds)


def test_keys_match_as_exact_text(spark):
    ratings = spark.createDataFrame([(1, 7)], "event_seq long, ruid int")
    users = spark.createDataFrame([("007", "F"), (" 7", "M")], "UID string, GENDER string")
    joined = join_table(ratings, users, F.col("ruid").cast("string"), "UID")
    assert joined.count() == 0


def test_replicated_lookup_by_record_key_or_user_id(spark):
    ratings = spark.createDataFrame([(1, "2", 1, 2)],
                                    "event_seq long, record_key string, ruid int, rmid int")
    users = spark.createDataFrame([("1", "one"), ("2", "two")], "key string, name string")
    by_key = join_replicated(ratings, users, ratings["record_key"], "key")
    by_user = join_replicated(ratings, users, ratings["ruid"].cast("string"), "key")
    assert [r.name for r in by_key.collect()] == ["two"]
    assert [r.name for r in by_user.collect()] == ["one"]
    plan = by_user._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan


def test_asof_example_sequence(spark):
    """rating@1, A@2, rating@2, B@3, rating@4, delete@5, rating@6."""
    probes = spark.createDataFrame([(i, "u", _t(s)) for i, s in [(1, 1), (2, 2), (3, 4), (4, 6)]],
                                   "id long, key string, at timestamp")
    versions = spark.createDataFrame(
        [("u", _t(2), 1, False, "A"), ("u", _t(3), 2, False, "B"), ("u", _t(5), 3, True, None)],
        "key string, vt timestamp, seq long, gone boolean, v string")
    for rows in (1, 2, 1000):
        got = asof_latest(probes, versions, key="key", probe_time="at", version_time="vt",
                          version_seq="seq", value_cols=["v"], deleted="gone",
                          rows_per_task=rows)
        assert sorted((r.id, r.v) for r in got.where("matched").collect()) == [(2, "A"), (3, "B")]


def _brute_asof(probes, versions):
    out = {}
    for pid, key, pt in probes:
        best = None
        for vkey, vt, seq, gone, v in versions:
            if vkey == key and (vt is None or vt <= pt):
                order = (vt or datetime.min, seq)
                if best is None or order > best[0]:
                    best = (order, gone, v)
        out[pid] = best[2] if best and not best[1] else None
    return out


def test_asof_matches_brute_force_on_random_input(spark):
    rng = random.Random(7)
    keys = ["a", "b", "c", "hot"]
    versions = []
    for seq in range(300):
        key = "hot" if rng.random() < 0.5 else rng.choice(keys)
        vt = None if rng.random() < 0.05 else _t(rng.randrange(0, 5000))
        versions.append((key, vt, seq, rng.random() < 0.15, f"v{seq}"))
    probes = [(i, "hot" if rng.random() < 0.4 else rng.choice(keys + ["none"]),
               _t(rng.randrange(0, 5000))) for i in range(500)]
    pdf = spark.createDataFrame(probes, "id long, key string, at timestamp")
    vdf = spark.createDataFrame(versions, "key string, vt timestamp, seq long, gone boolean, "
                                          "v string")
    want = _brute_asof(probes, versions)
    for rows in (3, 40, 100000):
        got = asof_latest(pdf, vdf, key="key", probe_time="at", version_time="vt",
                          version_seq="seq", value_cols=["v"], deleted="gone",
                          rows_per_task=rows)
        assert {r.id: r.v for r in got.collect()} == want


def test_running_count_matches_brute_force(spark):
    rng = random.Random(3)
    events = [(rng.choice("xyz"), _t(rng.randrange(0, 1000)), rng.randrange(1, 4))
              for _ in range(400)]
    probes = [(i, rng.choice("xyzw"), _t(rng.randrange(0, 1000))) for i in range(200)]
    edf = spark.createDataFrame(events, "k string, t timestamp, n long")
    pdf = spark.createDataFrame(probes, "id long, k string, at timestamp")
    want = {i: sum(n for k2, t, n in events if k2 == k and t <= at) for i, k, at in probes}
    for rows in (3, 40, 100000):
        got = asof_running_count(pdf, edf, key="k", probe_time="at", event_time="t",
                                 weight="n", rows_per_task=rows, result="c")
        assert {r.id: r.c for r in got.collect()} == want


def test_render_escapes_and_prints_null(spark):
    df = spark.createDataFrame([(8, 12, 4, 1487715970636, "8", None, 'a"b\\', "x\ny", "ü")],
                               "ruid int, rmid int, rating int, timestamp long, UID string, "
                               "GENDER string, AGE string, OCCUPATION string, ZIP string")
    line = df.select(render_pair(["ruid", "rmid", "rating", "timestamp"],
                                 ["UID", "GENDER", "AGE", "OCCUPATION", "ZIP"])).first()[0]
    assert line == ('Rating={"ruid": 8, "rmid": 12, "rating": 4, "timestamp": 1487715970636},'
                    'user=[{"UID": "8", "GENDER": null, "AGE": "a\\"b\\\\", '
                    '"OCCUPATION": "x\\ny", "ZIP": "ü"}]')


QUERIES = [
    (J.join_stream_table_query, J.JOIN_STREAM_TABLE_SQL),
    (J.join_render_query, J.JOIN_RENDER_SQL),
    (J.join_global_table_query, J.JOIN_GLOBAL_TABLE_SQL),
    (J.join_global_table_stream_key_query, J.JOIN_GLOBAL_TABLE_STREAM_KEY_SQL),
    (J.rating_user_global_join_job_query, J.RATING_USER_GLOBAL_JOIN_JOB_SQL),
    (J.rating_join_unmatched_query, J.RATING_JOIN_UNMATCHED_SQL),
    (J.join_stream_table_asof_query, J.JOIN_STREAM_TABLE_ASOF_SQL),
    (J.rating_user_join_job_query, J.RATING_USER_JOIN_JOB_SQL),
    (J.rating_count_by_age_query, J.RATING_COUNT_BY_AGE_SQL),
    (J.ratings_with_movie_query, J.RATINGS_WITH_MOVIE_SQL),
    (J.rating_count_by_genre_query, J.RATING_COUNT_BY_GENRE_SQL),
    (J.rating_count_by_movie_year_query, J.RATING_COUNT_BY_MOVIE_YEAR_SQL),
]


@pytest.mark.parametrize("query,sql", QUERIES, ids=[q.__name__ for q, _ in QUERIES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_join_queries_match_sql(spark, query, sql, folder, request):
    base = request.getfixturevalue(folder)
    assert_same(query(spark, base), base, sql)


def test_unmatched_and_matched_cover_every_rating(spark, odd):
    matched = {r[0] for r in J.join_global_table_query(spark, odd).select("event_seq").collect()}
    dropped = {r[0] for r in J.rating_join_unmatched_query(spark, odd)
               .select("event_seq").collect()}
    every = {r[0] for r in spark.read.parquet(f"{odd}/rating_events.parquet")
             .select("event_seq").distinct().collect()}
    assert matched.isdisjoint(dropped) and matched | dropped == every


def test_asof_hot_key_split_does_not_change_result(spark, sf001):
    """Cutting every user into buckets of 50 rows gives the same join."""
    a = rows_of(J.join_stream_table_asof_query(spark, sf001, rows_per_task=50))
    b = rows_of(J.join_stream_table_asof_query(spark, sf001))
    assert a == b


def test_hot_key_table_is_bounded_by_rows_over_rows_per_task(spark):
    """Only keys above the threshold get cuts, so at most N / rows_per_task."""
    from keyedflow.operators.asof import hot_key_cuts
    rng = random.Random(5)
    rows = [("hot" if rng.random() < 0.4 else f"k{rng.randrange(50)}", rng.randrange(10**6))
            for _ in range(3000)]
    frame = spark.createDataFrame(rows, "_k string, _t long")
    for per_task in (10, 100, 1000):
        cuts = dict(hot_key_cuts([frame], per_task).collect())
        assert len(cuts) <= len(rows) // per_task
        counts = {}
        for k, _ in rows:
            counts[k] = counts.get(k, 0) + 1
        assert set(cuts) == {k for k, n in counts.items() if n > per_task}


def test_a_hot_key_is_cut_by_rows_whatever_their_times(spark):
    """Early outliers and a burst don't put most of a key's rows into one bucket."""
    from keyedflow.operators.asof import hot_key_cuts, with_buckets
    rng = random.Random(6)
    times = [-10 ** 15, 0, *[10 ** 12 + int(rng.expovariate(1e-3)) for _ in range(10_000)]]
    frame = spark.createDataFrame([("hot", t) for t in times] + [("cold", 5)], "_k string, _t long")
    for per_task in (100, 1000):
        found = with_buckets(frame, hot_key_cuts([frame], per_task)).groupBy("_k", "_b").count().collect()
        assert max(r["count"] for r in found) <= 2 * per_task
        assert len(found) <= 3 * len(times) / per_task


def test_joins_see_files_added_between_calls_and_refuse_large_tables(spark):
    path = fresh_path(spark, "t-table")
    stream = spark.createDataFrame([("1",), ("2",)], "k string")
    for i in (1, 2):
        spark.createDataFrame([(str(i), "v")], "key string, v string").write.mode("append").parquet(path)
        for join in (join_table, join_replicated):
            assert join(stream, spark.read.parquet(path), stream["k"], "key").count() == i
    with pytest.raises(ValueError, match="join_table"):
        join_replicated(stream, spark.read.parquet(path), stream["k"], "key", max_bytes=10)
