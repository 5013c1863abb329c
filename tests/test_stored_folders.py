"""Streaming queries read a table alike, be it stored as one file or as a folder of files."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq
import pytest

from conftest import rows_of
from keyedflow.plans import ratings as R
from keyedflow.plans import streams as S
from keyedflow.sources.tables import SCHEMAS

T0 = datetime(2017, 3, 1, tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def stored(spark) -> tuple[str, str]:
    """The same made-up tables as single files and as folders of two files."""
    times = [T0 + timedelta(days=i) for i in range(4)]
    tables = {
        "text_lines": [(i, 0, None, line, times[i]) for i, line in enumerate(["A test", "a", "b and", "test"])],
        "rating_events": [(i, 0, "20", 7, 20, i + 1, 1_500_000_000_000, times[i]) for i in range(4)],
        "profile_updates": [(i, 0, "7", ("7", "F", str(i), "1", "0123"), times[i]) for i in range(4)],
        "movie_lines": [(i, 0, times[i], f"{i},Film {i},Comedy|Drama,1997") for i in range(4)],
        "user_lines": [(i, 0, times[i], f"{i + 5},F,25,1,0123") for i in range(4)],
    }
    root = tempfile.mkdtemp(prefix="keyedflow-test-")
    os.makedirs(f"{root}/files")
    for name, rows in tables.items():
        table = spark.createDataFrame(rows, SCHEMAS[name]).toArrow()
        pq.write_table(table, f"{root}/files/{name}.parquet")
        os.makedirs(f"{root}/folders/{name}.parquet")
        for part in range(2):
            pq.write_table(table.slice(2 * part, 2), f"{root}/folders/{name}.parquet/part-{part}.parquet")
    return f"{root}/files", f"{root}/folders"


QUERIES = [
    S.comedy_count_job_query,
    S.convert_to_avro_query,
    S.join_stream_table_asof_streaming_query,
    S.movie_filter_job_query,
    S.movie_count_job_query,
    S.movie_import_job_query,
    S.movie_score_job_query,
    R.rating_events_validate_query,
    S.rating_count_job_query,
    S.rating_user_join_stream_query,
    S.sink_fan_out_query,
    S.sink_append_query,
    S.source_avro_stream_query,
    S.source_text_stream_query,
    S.state_lookup_query,
    S.state_scan_query,
    S.user_import_job_query,
    S.trending_movies_job_query,
    S.word_count_job_query,
    S.word_count_state_query_job_query,
    S.words_filter_job_query,
    S.words_uppercase_job_query,
]


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_a_table_may_be_a_folder_of_files(spark, stored, query):
    files, folders = stored
    found = rows_of(query(spark, folders))
    assert found and found == rows_of(query(spark, files))
