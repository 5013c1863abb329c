"""Tokenizing, word queries and their SQL statements."""

from __future__ import annotations

import re
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from conftest import assert_same, rows_of, sql_rows
from keyedflow.functions.text import lower_tokens, split_tokens, upper_tokens
from keyedflow.operators.words import (count_words, lookup_counts, words_lowercase,
                                       words_with_prefix)
from keyedflow.plans import text as P
from keyedflow.session import fresh_path
from keyedflow.sources.delimited import movie_records
from keyedflow.sources.tables import SCHEMAS

_WS = re.compile(r"[ \t\n\x0b\f\r]+")


def python_tokens(line):
    """The cutting rule written out in plain Python, as a brute-force check."""
    if line is None or re.fullmatch(r"[ \t\n\x0b\f\r]+", line):
        return []
    return _WS.split(re.sub(r"[ \t\n\x0b\f\r]+\Z", "", line))


# made-up lines for the test: whitespace runs, blank, null, no-break space,
# dotted capital I, final sigma and vertical tab / form feed separators
CASES = [
    ("A  b\tC", ["a", "b", "c"]),
    (" a", ["", "a"]),
    ("a ", ["a"]),
    ("", [""]),
    (" ", []),
    (None, []),
    ("a b", ["a b"]),
    ("An apple, a Banana", ["an", "apple,", "a", "banana"]),
    ("\r\n", []),
    ("x\r", ["x"]),
    ("İstanbul", ["i̇stanbul"]),
    ("ΣΑΣ x", ["σας", "x"]),
    ("a\x0bb\x0cc", ["a", "b", "c"]),
]


def test_lower_tokens_hand_cases(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(CASES)], "i int, v string")
    got = {r.i: list(r.t) for r in df.select("i", lower_tokens(F.col("v")).alias("t")).collect()}
    for i, (_, want) in enumerate(CASES):
        assert got[i] == want, CASES[i]


def test_upper_tokens_full_mapping(spark):
    df = spark.createDataFrame([("straße ok",), ("ﬁx ﬀ",)], "v string")
    got = [list(r.t) for r in df.select(upper_tokens(F.col("v")).alias("t")).collect()]
    assert got == [["STRASSE", "OK"], ["FIX", "FF"]]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_tokens_match_python_on_every_line(spark, folder, request):
    base = request.getfixturevalue(folder)
    lines = spark.read.parquet(f"{base}/text_lines.parquet").select("value")
    got = lines.select("value", lower_tokens(F.col("value")).alias("l"),
                       upper_tokens(F.col("value")).alias("u")).collect()
    for r in got:
        low = None if r.value is None else r.value.lower()
        up = None if r.value is None else r.value.upper()
        assert list(r.l) == python_tokens(low)
        assert list(r.u) == python_tokens(up)


def test_prefix_keeps_positions_and_no_accent_folding(spark):
    lines = spark.createDataFrame(
        [(1, None, "An apple, a Banana"), (2, "k", "árbol ant"), (3, None, " ")],
        "line_id long, record_key string, value string")
    got = rows_of(words_with_prefix(words_lowercase(lines), "a"))
    assert got == sorted([(1, 0, None, "an"), (1, 1, None, "apple,"), (1, 2, None, "a"),
                          (2, 1, "k", "ant")], key=repr)


def test_word_count_laws_and_lookup(spark):
    lines = spark.createDataFrame(
        [(1, None, "a Test test."), (2, None, ""), (3, None, "test")],
        "line_id long, record_key string, value string")
    counts = count_words(words_lowercase(lines))
    assert dict(rows_of(counts)) == {"a": 1, "test": 2, "test.": 1, "": 1}
    requests = spark.createDataFrame(
        [(1, "test"), (2, "TEST"), (3, ""), (4, None), (5, " test")],
        "request_id long, word string")
    got = rows_of(lookup_counts(requests, counts))
    assert got == sorted([(1, "test", 2), (2, "TEST", None), (3, "", 1), (4, None, None),
                          (5, " test", None)], key=repr)


QUERIES = [
    (P.words_lowercase_query, P.WORDS_LOWERCASE_SQL),
    (P.words_uppercase_query, P.WORDS_UPPERCASE_SQL),
    (P.words_filter_prefix_query, P.WORDS_FILTER_PREFIX_SQL),
    (P.rekey_by_value_query, P.REKEY_BY_VALUE_SQL),
    (P.word_count_query, P.WORD_COUNT_SQL),
    (P.prefix_word_count_query, P.A_WORD_COUNT_SQL),
    (P.word_lookup_batch_query, P.WORD_LOOKUP_BATCH_SQL),
    (P.word_count_as_of_lookup_query, P.WORD_COUNT_AS_OF_LOOKUP_SQL),
    (P.approx_word_frequency_query, P.APPROX_WORD_FREQUENCY_SQL),
    (P.sink_print_query, P.SINK_PRINT_SQL),
]


@pytest.mark.parametrize("query,sql", QUERIES, ids=[q.__name__ for q, _ in QUERIES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_text_queries_match_sql(spark, query, sql, folder, request):
    base = request.getfixturevalue(folder)
    assert_same(query(spark, base), base, sql)


def test_printed_files_stay_small(spark):
    """Many words give many files, not large ones; made-up lines, one with a line break in its key."""
    base, when = fresh_path(spark, "t-printed-words"), datetime(2017, 3, 1, tzinfo=timezone.utc)
    lines = [(1, 0, "k\n1", "a b c", when), (2, 0, None, "d e f g", when)]
    spark.createDataFrame(lines, SCHEMAS["text_lines"]).coalesce(1).write.parquet(f"{base}/text_lines.parquet")
    printed = P.sink_print_query(spark, base, rows_per_file=2)
    assert max(r["count"] for r in printed.groupBy(F.input_file_name()).count().collect()) <= 2
    assert rows_of(printed) == [(1, i, f"[words-uppercase]: k\n1, {w}") for i, w in enumerate("ABC")] + [
        (2, i, f"[words-uppercase]: null, {w}") for i, w in enumerate("DEFG")]


def test_as_of_lookup_never_exceeds_final_count(spark, sf001):
    asof = dict((r[0], r[2]) for r in rows_of(P.word_count_as_of_lookup_query(spark, sf001)))
    final = dict((r[0], r[2]) for r in rows_of(P.word_lookup_batch_query(spark, sf001)))
    for rid, n in asof.items():
        if n is not None:
            assert final[rid] is not None and n <= final[rid]


def test_as_of_lookup_hot_word_split_agrees(spark, sf001):
    """Cutting frequent words into small buckets changes the plan, not the answer."""
    whole = rows_of(P.word_count_as_of_lookup_query(spark, sf001))
    split = rows_of(P.word_count_as_of_lookup_query(spark, sf001, rows_per_task=20))
    assert whole == split


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approx_distinct_words_within_two_percent(spark, folder, request):
    base = request.getfixturevalue(folder)
    est = P.approx_distinct_words_query(spark, base).collect()[0][0]
    exact = len(sql_rows(base, P.WORD_COUNT_SQL))
    assert abs(est - exact) <= 0.02 * exact


def test_frequent_items_with_tight_summaries_match_brute_force(spark):
    """Few counters force the Misra-Gries reduction in every task."""
    import random
    from collections import Counter

    from keyedflow.operators.sketches import frequent_items
    rng = random.Random(11)
    vocab = [f"w{i}" for i in range(400)]
    weights = [1.0 / (i + 1) for i in range(400)]
    items = rng.choices(vocab, weights=weights, k=20000)
    df = spark.createDataFrame([(w,) for w in items], "word string").repartition(6)
    support = 0.03
    got = dict(rows_of(frequent_items(df, "word", support=support, counters=40)))
    counts = Counter(items)
    want = {w: float(n) for w, n in counts.items() if n >= support * len(items)}
    assert got == want


def test_long_fields_and_long_runs_of_spaces_parse_quickly(spark):
    long, quoted = "x" * 100_000, '"' + '""' * 50_000 + '"'
    lines = spark.createDataFrame([(1, f"1,{long},{quoted},1999")], "line_id long, raw string")
    row = movie_records(lines).first()
    assert row.TITLE == long and row.GENRE == '"' * 50_000
    spaced = spark.createDataFrame([("a" + " " * 100_000 + "b \t",)], "line string")
    assert spaced.select(split_tokens(F.col("line"))).first()[0] == ["a", "b"]
