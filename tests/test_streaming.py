"""Streaming jobs: restart, replay, de-duplication, state reads, sinks."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from conftest import assert_same, rows_of
from keyedflow.plans import joins as J
from keyedflow.plans import streams as S
from keyedflow.session import fresh_path
from keyedflow.sources.tables import SCHEMAS
from keyedflow.streaming import jobs, snapshots, state
from keyedflow.streaming.replay import replay_by_period
from keyedflow.streaming.sinks import STATE_ROWS, write_batch

T0 = datetime(2017, 3, 1)
NESTED = jobs.NESTED


def _text(spark, rows):
    data = [(i, 0, None, v, T0 + timedelta(minutes=i)) for i, v in rows]
    return spark.createDataFrame(data, SCHEMAS["text_lines"])


def _stage(df, folder: str, part: int) -> None:
    df.write.mode("overwrite").parquet(f"{folder}/part={part}")


def test_word_count_resumes_and_new_name_starts_over(spark):
    root = fresh_path(spark, "t-wc")
    inp, out, ckpt = f"{root}/in", f"{root}/out", f"{root}/ckpt"
    _stage(_text(spark, [(1, "a test"), (2, "Test b")]), inp, 1)
    jobs.word_count_job(spark, inp, out, ckpt, name="wc", glob=NESTED)
    assert dict(rows_of(state.scan(spark, f"{ckpt}/wc"))) == {"a": 1, "b": 1, "test": 2}
    # the same record delivered again, and one new line
    _stage(_text(spark, [(2, "Test b"), (3, "test c")]), inp, 2)
    jobs.word_count_job(spark, inp, out, ckpt, name="wc", glob=NESTED)
    assert dict(rows_of(state.scan(spark, f"{ckpt}/wc"))) == {
        "a": 1, "b": 1, "test": 3, "c": 1}
    assert rows_of(state.lookup(spark, f"{ckpt}/wc", "test")) == [("test", 3)]
    assert rows_of(state.lookup(spark, f"{ckpt}/wc", "Test")) == []
    assert dict(rows_of(S.compacted(spark, out, "word"))) == {
        "a": 1, "b": 1, "test": 3, "c": 1}
    updates = rows_of(spark.read.parquet(f"{out}/updates").select("batch_id", "word", "count"))
    assert (1, "test", 3) in updates and (0, "test", 2) in updates
    # a new name reads the log from the start into empty state
    jobs.word_count_job(spark, inp, f"{root}/out2", ckpt, name="wc-new", glob=NESTED)
    assert dict(rows_of(state.scan(spark, f"{ckpt}/wc-new"))) == {
        "a": 1, "b": 1, "test": 3, "c": 1}


def test_replayed_batch_writes_no_duplicates(spark):
    path = fresh_path(spark, "t-replay")
    df = spark.createDataFrame([("a", 1), ("b", 2)], "word string, count long")
    write_batch(df, path, 0)
    write_batch(df, path, 0)
    assert spark.read.parquet(path).count() == 2


def test_snapshot_upsert_is_idempotent(spark):
    path = fresh_path(spark, "t-snap")
    first = spark.createDataFrame([("1", 0, 1, False, "A"), ("2", 0, 2, False, "B")],
                                  "key string, phase int, seq long, deleted boolean, v string")
    changes = spark.createDataFrame([("1", 1, 5, False, "A2"), ("2", 1, 6, True, None),
                                     ("3", 1, 7, False, "C")],
                                    "key string, phase int, seq long, deleted boolean, v string")
    kw = dict(key="key", order=["phase", "seq"], value_cols=["v"], deleted="deleted")
    snapshots.upsert(spark, path, first, 0, **kw)
    snapshots.upsert(spark, path, changes, 1, **kw)
    once = rows_of(snapshots.latest_snapshot(spark, path).select("key", "v"))
    snapshots.upsert(spark, path, changes, 1, **kw)
    snapshots.upsert(spark, path, changes, 2, **kw)
    twice = rows_of(snapshots.latest_snapshot(spark, path).select("key", "v"))
    assert once == twice == [("1", "A2"), ("3", "C")]


def test_an_old_change_after_a_delete_does_not_bring_the_key_back(spark):
    path = fresh_path(spark, "t-snap-delete")
    shape = "key string, phase int, seq long, deleted boolean, v string"
    kw = dict(key="key", order=["phase", "seq"], value_cols=["v"], deleted="deleted")
    for version, change in enumerate([("1", 1, 5, False, "A"), ("1", 1, 6, True, None),
                                      ("1", 1, 5, False, "A")]):
        snapshots.upsert(spark, path, spark.createDataFrame([change], shape), version, **kw)
        # the last key is gone from the second snapshot on, and readers must see that
        assert snapshots.latest_snapshot(spark, path).count() == (1 if version == 0 else 0)


def test_counts_without_a_match_give_an_empty_table(spark):
    found = S.compacted(spark, fresh_path(spark, "t-nothing"), "genre")
    assert found.columns == ["genre", "count"] and found.count() == 0


def test_dedup_drops_copies_from_later_batches(spark):
    root = fresh_path(spark, "t-dedup")
    inp, out, ckpt = f"{root}/in", f"{root}/out", f"{root}/ckpt"
    rows = [(1, 0, "5", 1, 5, 3, 1487715775521, T0), (2, 0, "6", 2, 6, 4, 1487715775522, T0)]
    df = spark.createDataFrame(rows, SCHEMAS["rating_events"])
    _stage(df, inp, 1)
    jobs.ratings_dedup_job(spark, inp, out, ckpt, glob=NESTED)
    _stage(df.where("event_seq = 2"), inp, 2)
    jobs.ratings_dedup_job(spark, inp, out, ckpt, glob=NESTED)
    assert sorted(r[0] for r in spark.read.parquet(f"{out}/log").select("event_seq")
                  .collect()) == [1, 2]


def test_streaming_asof_equals_batch_over_batches(spark, sf001):
    """Ratings and changes fed month by month give the batch as-of result."""
    root = fresh_path(spark, "t-asof")
    out, ckpt = f"{root}/out", f"{root}/ckpt"
    ratings = spark.read.parquet(f"{sf001}/rating_events.parquet")
    changes = spark.read.parquet(f"{sf001}/profile_updates.parquet")
    month = F.date_format("log_time", "yyyy-MM")
    cut = ["2017-06", "2017-10", "2099-01"]
    low = "0000-00"
    for i, high in enumerate(cut):
        sel = (month > F.lit(low)) & (month <= F.lit(high))
        ratings.where(sel).write.parquet(f"{root}/r/part={i}")
        changes.where(sel).write.parquet(f"{root}/c/part={i}")
        jobs.rating_user_join_job(spark, f"{root}/r", None, f"{root}/c", out, ckpt,
                                  ratings_glob=NESTED, changes_glob=NESTED)
        low = high
    streamed = rows_of(spark.read.parquet(f"{out}/joined").drop("batch_id"))
    assert streamed == rows_of(J.join_stream_table_asof_query(spark, sf001))


STREAM_QUERIES = [
    (S.words_filter_job_query, S.WORDS_FILTER_JOB_SQL),
    (S.sink_append_query, S.SINK_APPEND_SQL),
    (S.sink_fan_out_query, S.SINK_FAN_OUT_SQL),
    (S.words_uppercase_job_query, S.WORDS_UPPERCASE_JOB_SQL),
    (S.word_count_job_query, S.WORD_COUNT_JOB_SQL),
    (S.word_count_state_query_job_query, S.STATE_SCAN_SQL),
    (S.state_lookup_query, S.STATE_LOOKUP_SQL),
    (S.state_resume_query, S.STATE_RESUME_SQL),
    (S.state_restart_fresh_query, S.STATE_RESTART_FRESH_SQL),
    (S.movie_filter_job_query, S.MOVIE_FILTER_JOB_SQL),
    (S.movie_count_job_query, S.MOVIE_COUNT_JOB_SQL),
    (S.comedy_count_job_query, S.COMEDY_COUNT_JOB_SQL),
    (S.convert_to_avro_query, S.CONVERT_TO_AVRO_SQL),
    (S.source_text_stream_query, S.SOURCE_TEXT_STREAM_SQL),
    (S.source_avro_stream_query, S.SOURCE_AVRO_STREAM_SQL),
    (S.rating_count_job_query, S.RATING_COUNT_JOB_SQL),
    (S.join_stream_table_asof_streaming_query, J.JOIN_STREAM_TABLE_ASOF_SQL),
]


@pytest.mark.parametrize("query,sql", STREAM_QUERIES, ids=[q.__name__ for q, _ in STREAM_QUERIES])
def test_stream_queries_match_sql(spark, query, sql, odd):
    assert_same(query(spark, odd), odd, sql)


MONTHLY = [
    (S.sink_count_updates_query, S.SINK_COUNT_UPDATES_SQL),
    (S.sink_compacted_query, S.SINK_COMPACTED_SQL),
    (S.rating_count_update_log_query, S.RATING_COUNT_UPDATE_LOG_SQL),
    (S.ratings_dedup_query, S.RATINGS_DEDUP_SQL),
    (S.users_table_upsert_query, S.USERS_TABLE_UPSERT_SQL),
    (S.users_table_upsert_replay_query, S.USERS_TABLE_UPSERT_SQL),
    (S.word_count_changes_query, S.WORD_COUNT_CHANGES_SQL),
]


@pytest.mark.parametrize("query,sql", MONTHLY, ids=[q.__name__ for q, _ in MONTHLY])
def test_monthly_replays_match_sql(spark, query, sql, sf001):
    assert_same(query(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job", [S.movie_import_job_query, S.user_import_job_query])
def test_import_parts_follow_keys(spark, job, sf001):
    recs = job(spark, sf001)
    assert recs.groupBy("key").agg(F.countDistinct("part").alias("n")).where("n > 1").count() == 0
    assert {r[0] for r in recs.select("part").distinct().collect()} <= {0, 1}


def test_avro_rating_stream_round_trip(spark, sf001):
    """Ratings written as Avro under the declared schema stream back typed."""
    from keyedflow.sources.avro import RATING_AVRO_SCHEMA, read_avro_stream, write_avro
    root = fresh_path(spark, "t-avro")
    ratings = spark.read.parquet(f"{sf001}/rating_events.parquet").select(
        "ruid", "rmid", "rating", "timestamp")
    write_avro(ratings, f"{root}/in", RATING_AVRO_SCHEMA)
    stream = read_avro_stream(spark, f"{root}/in", RATING_AVRO_SCHEMA)
    assert [f.name for f in stream.schema.fields] == ["ruid", "rmid", "rating", "timestamp"]
    q = (stream.writeStream.format("parquet").option("path", f"{root}/out")
         .option("checkpointLocation", f"{root}/ckpt").trigger(availableNow=True).start())
    q.awaitTermination()
    assert rows_of(spark.read.parquet(f"{root}/out")) == rows_of(ratings)


def test_month_is_utc_whatever_the_session_zone(spark):
    from keyedflow.streaming.replay import month_of, quarter_of
    df = spark.createDataFrame([(datetime(2017, 3, 1, 2, 0, tzinfo=timezone.utc),),
                                (datetime(2017, 3, 31, 23, 0, tzinfo=timezone.utc),)],
                               "t timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("America/New_York", "Asia/Tokyo", "UTC"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = [tuple(r) for r in df.select(month_of(F.col("t")), quarter_of(F.col("t")))
                   .collect()]
            assert got == [("2017-03", "2017-Q1"), ("2017-03", "2017-Q1")], zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_compaction_folds_only_new_batches_and_is_idempotent(spark):
    root = fresh_path(spark, "t-compact")
    log, table = f"{root}/updates", f"{root}/compacted"
    for bid, rows in enumerate([[("a", 1), ("b", 1)], [("a", 2)], [("c", 1), ("a", 3)]]):
        write_batch(spark.createDataFrame(rows, "word string, count long"), log, bid)
        if bid == 1:
            assert snapshots.compact_log(spark, log, table, key="word",
                                         value_cols=["count"]) == 1
    assert snapshots.compact_log(spark, log, table, key="word", value_cols=["count"]) == 2
    once = rows_of(snapshots.latest_snapshot(spark, table).select("word", "count"))
    assert snapshots.compact_log(spark, log, table, key="word", value_cols=["count"]) == 2
    twice = rows_of(snapshots.latest_snapshot(spark, table).select("word", "count"))
    assert once == twice == [("a", 3), ("b", 1), ("c", 1)]


def test_copies_are_dropped_however_late_and_backlogs_pass_in_small_batches(spark):
    root = fresh_path(spark, "t-late-copy")
    inp, out, ckpt = f"{root}/in", f"{root}/out", f"{root}/ckpt"
    # made-up rating records; the second arrives hours after its log time
    rows = [(1, 0, "5", 1, 5, 3, 1487715775521, T0),
            (2, 0, "6", 2, 6, 4, 1487715775522, T0 - timedelta(hours=9))]
    df = spark.createDataFrame(rows, SCHEMAS["rating_events"])
    for part, chosen in enumerate(("event_seq = 1", "event_seq = 2", "event_seq = 1")):
        _stage(df.where(chosen), inp, part)
    spark.conf.set(jobs.MAX_FILES, "1")
    try:
        query = jobs.ratings_dedup_job(spark, inp, out, ckpt, glob=NESTED)
    finally:
        spark.conf.unset(jobs.MAX_FILES)
    assert len([p for p in query.recentProgress if p["numInputRows"]]) >= 3
    assert sorted(r[0] for r in spark.read.parquet(f"{out}/log").select("event_seq").collect()) == [1, 2]


def test_validation_job_routes_failures_to_quarantine(spark):
    root = fresh_path(spark, "t-validate")
    inp, out, ckpt = f"{root}/in", f"{root}/out", f"{root}/ckpt"
    # made-up rating records: one valid, one out of range with a padded key
    rows = [(1, 0, "5", 1, 5, 3, 1487715775521, T0), (2, 0, "0123", 0, 123, 6, 0, T0)]
    _stage(spark.createDataFrame(rows, SCHEMAS["rating_events"]), inp, 1)
    jobs.rating_validate_job(spark, inp, out, ckpt, glob=NESTED)
    clean = [r.event_seq for r in spark.read.parquet(f"{out}/clean").collect()]
    bad = {r.event_seq: list(r.reasons) for r in spark.read.parquet(f"{out}/quarantine").collect()}
    assert clean == [1]
    assert bad == {2: ["ruid_range", "rating_range", "timestamp_range", "key_mismatch"]}


def test_a_late_older_change_does_not_replace_the_current_version(spark):
    """Made-up users and ratings, in two runs of the join."""
    root = fresh_path(spark, "t-late")
    out, ckpt = f"{root}/out", f"{root}/ckpt"

    def run(part: int, change: tuple[int, int, str], rating: tuple[int, int]) -> None:
        seq, minute, age = change
        value = {"UID": "7", "GENDER": "F", "AGE": age, "OCCUPATION": "1", "ZIP": "2"}
        rows = {"profile_updates": {"change_seq": seq, "uid": "7", "value": value, "minute": minute},
                "rating_events": {"event_seq": rating[0], "record_key": "3", "ruid": 7, "rmid": 3, "rating": 4,
                                  "timestamp": 1, "minute": rating[1]}}
        for name, row in rows.items():
            row["log_time"] = T0 + timedelta(minutes=row.pop("minute"))
            schema = SCHEMAS[name]
            table = spark.createDataFrame([tuple(row.get(f.name) for f in schema.fields)], schema)
            _stage(table, f"{root}/{name}", part)
        jobs.rating_user_join_job(spark, f"{root}/rating_events", None, f"{root}/profile_updates", out, ckpt,
                                  ratings_glob=NESTED, changes_glob=NESTED)

    run(1, (2, 10, "new"), (1, 11))
    run(2, (1, 5, "old"), (2, 12))
    assert rows_of(spark.read.parquet(f"{out}/joined").select("event_seq", "AGE")) == [(1, "new"), (2, "new")]


@pytest.mark.parametrize("args", [["words_filter", "--name", "x"], ["word_count", "--users", "u"],
                                  ["rating_user_join"], ["rating_user_global_join"]])
def test_entry_point_names_options_that_do_not_fit(args, capsys):
    with pytest.raises(SystemExit):
        jobs.main([*args, "--input", "i", "--output", "o", "--checkpoint", "c"])
    assert args[0] in capsys.readouterr().err


def test_state_entry_point_writes_counts(spark):
    root = fresh_path(spark, "t-state-main")
    _stage(_text(spark, [(1, "a test"), (2, "Test b")]), f"{root}/in", 1)
    jobs.word_count_job(spark, f"{root}/in", f"{root}/out", f"{root}/ckpt", name="wc", glob=NESTED)
    state.main([f"{root}/ckpt/wc", "test", "--output", f"{root}/found"])
    assert rows_of(spark.read.json(f"{root}/found").select("word", "count")) == [("test", 2)]


def test_stored_tables_rewrite_touched_buckets_and_survive_a_crash(spark):
    path = tempfile.mkdtemp(prefix="keyedflow-test-")
    shape, kw = "key string, seq long, v string", {"key": "key", "order": ["seq"], "value_cols": ["v"]}
    first = spark.createDataFrame([(f"k{i}", 1, "old") for i in range(200)], shape)
    change = spark.createDataFrame([("k7", 2, "new")], shape)
    snapshots.upsert(spark, path, first, 0, **kw)
    before = snapshots.latest_version(spark, path).places
    # a crash after the data was written but before the commit: files without a record
    change.withColumn("deleted", F.lit(False)).write.parquet(f"{path}/data/1-crashed/bucket=0")
    assert snapshots.latest_snapshot(spark, path).where("v = 'old'").count() == 200
    snapshots.upsert(spark, path, change, 1, **kw)
    after = snapshots.latest_version(spark, path).places
    assert len(before) > 1 and sum(before[b] != after[b] for b in before) == 1
    want = sorted([(f"k{i}", "old") for i in range(200) if i != 7] + [("k7", "new")])
    assert rows_of(snapshots.latest_snapshot(spark, path).select("key", "v")) == want
    # the same batch again starts from the version before it
    snapshots.upsert(spark, path, change, 1, **kw)
    assert rows_of(snapshots.latest_snapshot(spark, path).select("key", "v")) == want
    replaced = {f"{path}/{before[b]}" for b in before if before[b] != after[b]}
    assert all(os.path.exists(p) for p in replaced)  # still read by those who opened version 0
    snapshots.upsert(spark, path, change, 2, **kw)
    assert not any(os.path.exists(p) for p in replaced)
    assert os.path.exists(f"{path}/data/1-crashed")  # not written by this run, so left alone
    assert rows_of(snapshots.latest_snapshot(spark, path).select("key", "v")) == want


def test_state_lies_in_rocksdb_unless_the_session_names_a_store(spark):
    root, setting = fresh_path(spark, "t-store"), "spark.sql.streaming.stateStore.providerClass"
    _stage(_text(spark, [(1, "a b")]), f"{root}/in", 1)
    before = spark.conf.get(setting)
    spark.conf.unset(setting)
    try:
        jobs.word_count_job(spark, f"{root}/in", f"{root}/out", f"{root}/ckpt", glob=NESTED)
        assert spark.conf.get(setting, None) in (None, before)
    finally:
        spark.conf.set(setting, before)
    started = spark.read.text(f"{root}/ckpt/word-count/offsets/0").where("value like '%providerClass%'").first()[0]
    assert "RocksDBStateStoreProvider" in started


def test_rating_counts_go_on_without_counting_stored_rows(spark):
    root = fresh_path(spark, "t-uncounted")

    def run(part: int, ids: list[int]) -> list[int]:
        # made-up ratings: odd ids rate movie 1, even ids movie 2
        rows = [(i, 0, None, i, 1 if i % 2 else 2, 3, 1487715775521, T0) for i in ids]
        _stage(spark.createDataFrame(rows, SCHEMAS["rating_events"]), f"{root}/in", part)
        query = jobs.rating_count_job(spark, f"{root}/in", f"{root}/out", f"{root}/ckpt", glob=NESTED)
        return [state["numRowsTotal"] for p in query.recentProgress for state in p["stateOperators"]]

    spark.conf.set(STATE_ROWS, "true")
    try:
        assert max(run(0, [1, 2, 3])) == 3
    finally:
        spark.conf.unset(STATE_ROWS)
    assert max(run(1, [3, 4, 5, 5])) <= 0
    assert spark.conf.get(STATE_ROWS, None) is None
    updates = spark.read.parquet(f"{root}/out/updates").select("batch_id", "movie_id", "count")
    assert rows_of(updates) == [(0, "1", 2), (0, "2", 1), (1, "1", 3), (1, "2", 2)]


def test_replay_feeds_periods_in_order_and_whole(spark):
    root, fed = fresh_path(spark, "t-periods"), []
    log = spark.createDataFrame([(i, m) for i, m in enumerate(["2017-10", "2017-09", None, "2017-10"])], "id long, m string")
    before = log.columns

    def look(period: str) -> None:
        fed.append((period, rows_of(spark.read.parquet(f"{root}/in/period={period}"))))
    assert replay_by_period(log, F.col("m"), f"{root}/in", look) == ["2017-09", "2017-10"]
    assert fed == [("2017-09", [(1, "2017-09")]), ("2017-10", [(0, "2017-10"), (3, "2017-10")])]
    assert log.columns == before


def test_changed_counts_between_two_batches(spark):
    root = fresh_path(spark, "changed-counts")
    for part, line in enumerate(["a b b", "b c", "a c"]):
        _stage(_text(spark, [(part, line)]), f"{root}/in", part)
        jobs.word_count_job(spark, f"{root}/in", f"{root}/out", f"{root}/ckpt", glob=S.NESTED)
    store = f"{root}/ckpt/word-count"
    assert rows_of(state.changes(spark, store, 0, 1)) == rows_of(spark.createDataFrame(
        [("b", 2, 3), ("c", None, 1)], "word string, count_before long, count_after long"))
    assert state.changes(spark, store, 1, 1).isEmpty()


def test_join_jobs_print_every_rating_and_log_only_pairs(spark):
    """Made-up ratings: one by a known user, one by an unknown user."""
    root = fresh_path(spark, "printed-ratings")
    when = datetime(2017, 8, 1, tzinfo=timezone.utc)
    ratings = [(1, 0, "20", 7, 20, 5, 1, when), (2, 0, "30", 8, 30, 4, 2, when)]
    spark.createDataFrame(ratings, SCHEMAS["rating_events"]).write.parquet(f"{root}/ratings")
    spark.createDataFrame([(1, 0, when, "7,F,25,1,0123")], SCHEMAS["user_lines"]).write.parquet(f"{root}/users")
    spark.createDataFrame([], SCHEMAS["profile_updates"]).write.parquet(f"{root}/changes")
    jobs.rating_user_join_job(spark, f"{root}/ratings", f"{root}/users", f"{root}/changes", f"{root}/a", f"{root}/ca")
    table = spark.createDataFrame([("7", "7", "F", "25", "1", "0123")],
                                  "key string, UID string, GENDER string, AGE string, OCCUPATION string, ZIP string")
    jobs.rating_user_global_join_job(spark, f"{root}/ratings", table, f"{root}/b", f"{root}/cb")

    def starts(path: str) -> list[str]:
        return sorted(r.value.split(", ")[0] for r in spark.read.text(f"{root}/{path}").collect())
    assert starts("a/print_ratings-raw") == ["[ratings-raw]: 20", "[ratings-raw]: 30"]
    assert starts("a/print_ratings-by-user") == ["[ratings-by-user]: 7", "[ratings-by-user]: 8"]
    assert starts("b/print_ratings") == ["[ratings]: 20", "[ratings]: 30"]
    assert starts("a/print") == ["[joined]: 7"] and starts("b/print") == ["[joined]: 20"]
    assert [r.key for r in spark.read.parquet(f"{root}/b/log").collect()] == ["20"]
