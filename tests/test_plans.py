"""Physical plans: broadcast lookups, pruning, pushdown and no Python rows."""

from __future__ import annotations

import pytest

from keyedflow.plans import joins as J
from keyedflow.plans import movies as M
from keyedflow.plans import ratings as R
from keyedflow.plans import text as T
from keyedflow.plans import users as U


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_replicated_lookup_never_shuffles_ratings(spark, sf001):
    plan = _plan(J.join_global_table_query(spark, sf001))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_movie_lookups_are_broadcast(spark, sf001):
    for q in (J.ratings_with_movie_query, J.rating_count_by_genre_query,
              J.rating_count_by_movie_year_query):
        assert "BroadcastHashJoin" in _plan(q(spark, sf001))


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(R.rating_count_by_movie_query(spark, sf001))
    assert "ReadSchema: struct<event_seq:bigint,rmid:int>" in plan
    plan = _plan(M.movies_filter_year_query(spark, sf001))
    assert "ReadSchema: struct<line_id:bigint,raw:string>" in plan


@pytest.mark.parametrize("query", [
    T.word_count_query, T.words_filter_prefix_query, T.word_count_as_of_lookup_query,
    R.count_changelog_query, R.rating_events_validate_query, J.join_stream_table_asof_query,
    J.rating_user_join_job_query, U.table_replicated_query, M.movie_table_latest_query,
])
def test_batch_queries_stay_in_the_jvm(spark, sf001, query):
    plan = _plan(query(spark, sf001))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas",
                        "FlatMapGroupsInPandas"):
        assert python_node not in plan


def test_counts_aggregate_map_side(spark, sf001):
    plan = _plan(R.rating_count_by_movie_query(spark, sf001))
    assert plan.count("HashAggregate") >= 2


@pytest.mark.parametrize("query", [
    J.join_stream_table_query, J.join_global_table_query, J.join_stream_table_asof_query,
    J.rating_user_join_job_query, J.rating_join_unmatched_query, J.rating_count_by_genre_query,
    T.word_lookup_batch_query, T.word_count_as_of_lookup_query, R.count_changelog_query,
    T.approx_word_frequency_query,
])
def test_no_pairs_are_formed(spark, sf001, query):
    """No cartesian products or nested-loop joins anywhere in the plans."""
    plan = _plan(query(spark, sf001))
    assert "CartesianProduct" not in plan
    assert "NestedLoopJoin" not in plan
