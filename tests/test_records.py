"""CSV parsing, movie and user queries, ratings queries."""

from __future__ import annotations

import csv
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from conftest import assert_same, rows_of
from keyedflow.operators.movies import count_by_year, count_with_genre, filter_year
from keyedflow.operators.ratings import count_changelog, failed_checks
from keyedflow.operators.tables import latest_by_key
from keyedflow.plans import model
from keyedflow.plans import movies as M
from keyedflow.plans import ratings as R
from keyedflow.plans import users as U
from keyedflow.session import fresh_path
from keyedflow.sources.delimited import (MOVIE_FIELDS, movie_records, parse_fields,
                                         rejects)
from keyedflow.sources.tables import SCHEMAS


def _lines(spark, raws):
    return spark.createDataFrame([(i, r) for i, r in enumerate(raws)], "line_id long, raw string")


def test_csv_hand_cases(spark):
    # made-up CSV lines for the test, including short, long and blank ones
    raws = ['1,"A, The",Comedy,1997', "2,B,Drama", "3,C,D,1997,x", "", ",,,",
            '4,"say ""hi""",Drama|Comedy,1997\r', "   "]
    recs = rows_of(movie_records(_lines(spark, raws)))
    assert recs == sorted([(0, "1", "A, The", "Comedy", "1997"),
                           (4, None, None, None, None),
                           (5, "4", 'say "hi"', "Drama|Comedy", "1997\r")], key=repr)
    rej = rows_of(rejects(_lines(spark, raws), 4))
    assert rej == sorted([(1, "2,B,Drama", 3), (2, "3,C,D,1997,x", 5), (3, "", 1),
                          (6, "   ", 1)], key=repr)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_csv_split_matches_python_csv(spark, folder, request):
    """Python's csv module drops a final carriage return; the split keeps it."""
    base = request.getfixturevalue(folder)
    for table in ["movie_lines", "user_lines"]:
        rows = spark.read.parquet(f"{base}/{table}.parquet").select(
            "raw", parse_fields(F.col("raw")).alias("f")).collect()
        for r in rows:
            raw = r.raw
            cr = raw.endswith("\r")
            want = next(csv.reader([raw])) if raw else [""]
            want = [x if x != "" else None for x in want]
            if cr:
                want[-1] = (want[-1] or "") + "\r"
            assert list(r.f) == want, raw


def test_year_filter_and_counts_are_text(spark):
    movies = spark.createDataFrame(
        [(1, "1", "A", "Comedy", "1997"), (2, "1", "A", "Comedy", "1997"),
         (3, "2", "B", "Dark Comedy", " 1997"), (4, "3", "C", "comedy", "01997"),
         (5, "4", "D", None, None)], "line_id long, MOVIEID string, TITLE string, "
        "GENRE string, YEAR string")
    assert rows_of(count_by_year(filter_year(movies, "1997"))) == [("1997", 2)]
    assert rows_of(count_by_year(filter_year(movies, "1888"))) == []
    assert sorted(rows_of(count_by_year(movies))) == sorted(
        [("1997", 2), (" 1997", 1), ("01997", 1)])
    assert rows_of(count_with_genre(movies, "Comedy")) == [("Comedy", 2)]
    assert rows_of(count_with_genre(movies, "Western")) == []


def test_latest_by_key_deletes_win_first(spark):
    log = spark.createDataFrame(
        [("u1", 1, False, "A"), ("u1", 2, False, "B"), ("u2", 3, False, "C"),
         ("u2", 4, True, None), ("u3", 5, True, None), ("u3", 6, False, "D"),
         (None, 7, False, "E")], "k string, seq int, del boolean, v string")
    table = latest_by_key(log, key="k", order=["seq"], value_cols=["v"], deleted="del")
    assert rows_of(table.select("k", "v")) == [("u1", "B"), ("u3", "D")]


def test_count_changelog_small_buckets(spark):
    """Totals run 1, 2, 3 per movie along event_seq, across bucket edges."""
    rows = [(i, 7 if i % 3 else 8) for i in range(1, 40)]
    df = spark.createDataFrame(rows, "event_seq long, rmid int")
    got = rows_of(count_changelog(df, rows_per_task=4))
    seen = {}
    for seq, movie, n in sorted(got):
        seen[movie] = seen.get(movie, 0) + 1
        assert n == seen[movie]


def test_validate_reasons_in_order(spark):
    # made-up rating records with values outside the declared ranges
    df = spark.createDataFrame(
        [(1, "5", 1, 5, 3, 1487715775521), (2, "0123", 0, 123, 6, 0),
         (3, None, 6041, 3953, 0, 1519273364601)],
        "event_seq long, record_key string, ruid int, rmid int, rating int, timestamp long")
    got = {r.event_seq: (r.valid, list(r.reasons))
           for r in failed_checks(df).collect()}
    assert got[1] == (True, [])
    assert got[2] == (False, ["ruid_range", "rating_range", "timestamp_range",
                              "key_mismatch"])
    assert got[3] == (False, ["ruid_range", "rmid_range", "rating_range",
                              "timestamp_range", "key_mismatch"])


QUERIES = [
    (M.ingest_delimited_movies_query, M.INGEST_DELIMITED_MOVIES_SQL),
    (M.movie_lines_rejects_query, M.MOVIE_LINES_REJECTS_SQL),
    (M.movies_filter_year_query, M.MOVIES_FILTER_YEAR_SQL),
    (M.movie_count_by_year_query, M.MOVIE_COUNT_BY_YEAR_SQL),
    (M.movie_count_filtered_query, M.MOVIE_COUNT_FILTERED_SQL),
    (M.movie_count_genre_query, M.MOVIE_COUNT_GENRE_SQL),
    (M.movie_table_latest_query, M.MOVIE_TABLE_LATEST_SQL),
    (U.ingest_delimited_users_query, U.INGEST_DELIMITED_USERS_SQL),
    (U.user_lines_rejects_query, U.USER_LINES_REJECTS_SQL),
    (U.table_latest_by_key_query, U.TABLE_LATEST_BY_KEY_SQL),
    (U.table_replicated_query, U.TABLE_REPLICATED_SQL),
    (R.rekey_by_field_query, R.REKEY_BY_FIELD_SQL),
    (R.rating_count_by_movie_query, R.RATING_COUNT_BY_MOVIE_SQL),
    (R.count_changelog_query, R.COUNT_CHANGELOG_SQL),
    (R.rating_events_validate_query, R.RATING_EVENTS_VALIDATE_SQL),
]


@pytest.mark.parametrize("query,sql", QUERIES, ids=[q.__name__ for q, _ in QUERIES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_record_queries_match_sql(spark, query, sql, folder, request):
    base = request.getfixturevalue(folder)
    assert_same(query(spark, base), base, sql)


def test_records_and_rejects_cover_every_line(spark, odd):
    recs = {r[0] for r in rows_of(M.ingest_delimited_movies_query(spark, odd).select("line_id"))}
    rej = {r[0] for r in rows_of(M.movie_lines_rejects_query(spark, odd).select("line_id"))}
    lines = {r[0] for r in rows_of(spark.read.parquet(f"{odd}/movie_lines.parquet")
                                   .select("line_id"))}
    assert recs.isdisjoint(rej) and recs | rej == lines


def test_partition_by_key_is_stable(spark, sf001):
    parts = U.project_partition_by_query(spark, sf001)
    per_key = parts.groupBy("key").agg(F.countDistinct("part").alias("n"))
    assert per_key.where("n > 1").count() == 0
    assert {r[0] for r in parts.select("part").distinct().collect()} <= {0, 1}
    again = U.project_partition_by_query(spark, sf001)
    assert rows_of(parts) == rows_of(again)
    assert parts.count() == U.users(spark, sf001).count()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approx_raters_within_five_percent(spark, folder, request):
    base = request.getfixturevalue(folder)
    est = dict(rows_of(R.approx_distinct_raters_per_movie_query(spark, base)))
    exact = dict(rows_of(spark.read.parquet(f"{base}/rating_events.parquet")
                         .groupBy(F.col("rmid").cast("string"))
                         .agg(F.countDistinct("ruid"))))
    assert set(est) == set(exact)
    for k, n in exact.items():
        assert abs(est[k] - n) <= 0.05 * n, k


def test_latest_changes_can_be_stored(spark):
    """The key ``uid`` and the field ``UID`` are both written and read back (made-up users)."""
    base = fresh_path(spark, "t-latest-changes")
    when = datetime(2017, 8, 1, tzinfo=timezone.utc)
    changes = [(1, 0, "7", ("7", "F", "25", "1", "0123"), when), (2, 0, "7", ("07", "F", "35", "1", "0123"), when),
               (3, 0, "8", ("8", "M", "18", "2", "0456"), when), (4, 0, "8", None, when)]
    spark.createDataFrame(changes, SCHEMAS["profile_updates"]).write.parquet(f"{base}/profile_updates.parquet")
    U.table_latest_by_key_query(spark, base).write.parquet(f"{base}/latest")
    stored = spark.read.parquet(f"{base}/latest")
    assert stored.columns == ["uid", "UID", "GENDER", "AGE", "OCCUPATION", "ZIP"]
    assert rows_of(stored) == [("7", "07", "F", "35", "1", "0123")]


def test_movie_fields_declared():
    assert MOVIE_FIELDS == ["MOVIEID", "TITLE", "GENRE", "YEAR"]


def test_rating_predictor_beats_the_mean_and_repeats(spark, sf001):
    first = model.rating_predictor_query(spark, sf001)
    ratings = spark.read.parquet(f"{sf001}/rating_events.parquet").select("event_seq", "rating").distinct()
    error = F.sqrt(F.avg((F.col("rating") - F.col("prediction")) ** 2))
    mean = ratings.where("event_seq % 10 != 0 and rating between 1 and 5").agg(F.avg("rating")).first()[0]
    found = first.join(ratings, "event_seq").agg(
        error.alias("error"), F.sqrt(F.avg((F.col("rating") - mean) ** 2)).alias("plain"),
        F.min("prediction").alias("low"), F.max("prediction").alias("high")).first()
    assert found["error"] < 0.97 * found["plain"]
    assert 1 <= found["low"] <= found["high"] <= 5
    again = model.rating_predictor_query(spark, sf001)
    assert first.exceptAll(again).isEmpty()
