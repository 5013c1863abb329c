"""Named queries over the text input log and the word lookups.

Each function takes a session and the folder holding the tables and returns
a DataFrame.  Beside each query whose result SQL can state exactly sits a
DuckDB statement over the same tables, used by the test suite as an
independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.operators import sketches
from keyedflow.operators.words import (count_words, explode_words, lookup_counts,
                                       rekey_by_value,
                                       words_lowercase, words_uppercase,
                                       words_with_prefix)
from keyedflow.operators.asof import asof_running_count
from keyedflow.session import fresh_path
from keyedflow.sources.tables import read_records, read_table

# ---------------------------------------------------------------- DuckDB SQL
# Whitespace of the tokenizer, as an RE2 character class.
_WS = "[ \\t\\n\\v\\f\\r]"
# DuckDB maps case one code point at a time; these are the characters of the
# text whose full Unicode mapping differs: İ lower-cases to i plus a combining
# dot above; ß, ﬀ and ﬁ upper-case to two letters.
_LOWER = "lower(replace(value, 'İ', 'i̇'))"
_UPPER = ("upper(replace(replace(replace(value, 'ß', 'SS'), 'ﬀ', 'FF'), "
          "'ﬁ', 'FI'))")


def _words_cte(case_expr: str) -> str:
    return f"""
lines AS (SELECT DISTINCT line_id, record_key, value, log_time FROM text_lines),
toks AS (
  SELECT line_id, record_key, log_time,
         CASE WHEN value IS NULL OR regexp_full_match(value, '{_WS}+')
              THEN []::VARCHAR[]
              ELSE regexp_split_to_array(
                     regexp_replace({case_expr}, '{_WS}+$', ''), '{_WS}+')
         END AS ws
  FROM lines),
words AS (
  SELECT line_id, record_key, log_time, unnest(ws) AS word,
         CAST(unnest(range(len(ws))) AS INTEGER) AS pos
  FROM toks)"""


WORDS_LOWER_CTE = "WITH " + _words_cte(_LOWER)
WORDS_UPPER_CTE = "WITH " + _words_cte(_UPPER)

WORDS_LOWERCASE_SQL = WORDS_LOWER_CTE + """
SELECT line_id, pos, record_key, word FROM words"""

WORDS_UPPERCASE_SQL = WORDS_UPPER_CTE + """
SELECT line_id, pos, record_key, word FROM words"""

WORDS_FILTER_PREFIX_SQL = WORDS_LOWER_CTE + """
SELECT line_id, pos, record_key, word FROM words WHERE starts_with(word, 'a')"""

REKEY_BY_VALUE_SQL = WORDS_LOWER_CTE + """
SELECT line_id, pos, word AS key, word FROM words"""

WORD_COUNT_SQL = WORDS_LOWER_CTE + """
SELECT word, count(*) AS count FROM words GROUP BY word"""

A_WORD_COUNT_SQL = WORDS_LOWER_CTE + """
SELECT word, count(*) AS count FROM words WHERE starts_with(word, 'a')
GROUP BY word"""

WORD_LOOKUP_BATCH_SQL = WORDS_LOWER_CTE + """,
counts AS (SELECT word, count(*) AS count FROM words GROUP BY word)
SELECT r.request_id, r.word, c.count
FROM word_lookups r LEFT JOIN counts c ON r.word = c.word"""

WORD_COUNT_AS_OF_LOOKUP_SQL = WORDS_LOWER_CTE + """
SELECT r.request_id, r.word,
       (SELECT nullif(count(*), 0) FROM words w
        WHERE w.word = r.word AND w.log_time <= r.asked_at) AS count
FROM word_lookups r"""

APPROX_WORD_FREQUENCY_SQL = WORDS_LOWER_CTE + """,
counts AS (SELECT word, count(*) AS n FROM words GROUP BY word)
SELECT word, CAST(n AS DOUBLE) AS est_count FROM counts
WHERE n >= 0.001 * (SELECT sum(n) FROM counts)"""

SINK_PRINT_SQL = WORDS_UPPER_CTE + """
SELECT line_id, pos,
       '[words-uppercase]: ' || coalesce(record_key, 'null') || ', ' || word AS line
FROM words"""


# ------------------------------------------------------------------- queries
def lines(spark: SparkSession, base: str) -> DataFrame:
    """Text lines, each record once."""
    return read_records(spark, base, "text_lines")


def words_lowercase_query(spark: SparkSession, base: str) -> DataFrame:
    """Lower-cased words of every line: line_id, pos, record_key, word."""
    return words_lowercase(lines(spark, base))


def words_uppercase_query(spark: SparkSession, base: str) -> DataFrame:
    """Upper-cased words of every line: line_id, pos, record_key, word."""
    return words_uppercase(lines(spark, base))


def words_filter_prefix_query(spark: SparkSession, base: str,
                              prefix: str = "a") -> DataFrame:
    """Lower-cased words starting with ``prefix``."""
    return words_with_prefix(words_lowercase(lines(spark, base)), prefix)


def rekey_by_value_query(spark: SparkSession, base: str) -> DataFrame:
    """Each lower-cased word keyed by itself."""
    return rekey_by_value(words_lowercase(lines(spark, base)))


def word_count_query(spark: SparkSession, base: str) -> DataFrame:
    """Occurrences of every lower-cased word over all lines."""
    return count_words(words_lowercase(lines(spark, base)))


def prefix_word_count_query(spark: SparkSession, base: str,
                            prefix: str = "a") -> DataFrame:
    """Occurrences of each lower-cased word starting with ``prefix``.

    The prefix filter runs before the aggregate, so only matching words are
    shuffled.
    """
    return count_words(words_with_prefix(words_lowercase(lines(spark, base)), prefix))


def word_lookup_batch_query(spark: SparkSession, base: str) -> DataFrame:
    """Every client lookup answered from the final word counts.

    Only the asked words are counted: the words of all lines are semi-joined
    to the distinct asked words before the aggregate, so the shuffle carries asked words, not the whole vocabulary.
    """
    requests = read_table(spark, base, "word_lookups")
    asked = requests.where(F.col("word").isNotNull()).select("word").distinct()
    words = words_lowercase(lines(spark, base)).join(asked, "word", "left_semi")
    return lookup_counts(requests, count_words(words))


def word_count_as_of_lookup_query(spark: SparkSession, base: str,
                                  rows_per_task: int = 1_000_000) -> DataFrame:
    """Each lookup answered with the count as it stood at the request time.

    Only occurrences of asked words matter, so words are first semi-joined
    to the distinct asked words, then counted per (word, log time).  The
    running count at each request comes from an as-of sum that cuts a very
    frequent word into time buckets of about ``rows_per_task`` rows, so it is
    spread over many tasks instead of one.
    """
    requests = read_table(spark, base, "word_lookups")
    asked = requests.where(F.col("word").isNotNull()).select("word").distinct()
    ls = lines(spark, base)
    occurrences = explode_words(ls, F.lower, keep=("log_time",))
    per_time = (occurrences.join(asked, "word", "left_semi")
                .groupBy("word", "log_time").agg(F.count(F.lit(1)).alias("n")))
    probes = requests.where(F.col("word").isNotNull())
    counted = asof_running_count(
        probes, per_time, key="word", probe_time="asked_at", event_time="log_time",
        weight="n", rows_per_task=rows_per_task, result="count")
    answered = counted.select("request_id", F.when(F.col("count") > 0, F.col("count"))
                              .alias("count"))
    return (requests.join(answered, "request_id", "left")
            .select("request_id", "word", "count"))


def approx_distinct_words_query(spark: SparkSession, base: str,
                                lg_k: int = 16) -> DataFrame:
    """Estimated number of distinct lower-cased words.

    An HLL sketch is insensitive to repeats, so re-delivered lines need not
    be removed first: that saves the shuffle on line_id.
    """
    words = words_lowercase(read_table(spark, base, "text_lines"))
    return sketches.approx_distinct(words, "word", lg_k).withColumnRenamed(
        "distinct", "distinct_words")


def approx_word_frequency_query(spark: SparkSession, base: str,
                                support: float = 0.001,
                                counters: int = 4000) -> DataFrame:
    """Frequent words (at least ``support`` of all words) and their counts."""
    words = words_lowercase(lines(spark, base))
    return sketches.frequent_items(words, "word", support=support, counters=counters)


def print_lines(words: DataFrame, label: str) -> DataFrame:
    """Records as printed lines ``[label]: key, value``; a null key prints null."""
    line = F.concat(F.lit(f"[{label}]: "), F.coalesce(F.col("record_key"), F.lit("null")),
                    F.lit(", "), F.coalesce(F.col("word"), F.lit("null")))
    return words.select("line_id", "pos", line.alias("line"))


def sink_print_query(spark: SparkSession, base: str,
                     label: str = "words-uppercase", rows_per_file: int = 1_000_000) -> DataFrame:
    """The upper-cased words printed to text files as labelled lines, read back.

    A printed row is tab-separated: line id, position, labelled line.  A key may
    hold line breaks, so a file can only be read whole: ``rows_per_file`` keeps
    what one task reads small however long the log is.
    """
    printed = print_lines(words_uppercase(lines(spark, base)), label)
    path = fresh_path(spark, "printed-words")
    layout = {"sep": "\t", "escape": '"', "lineSep": "\n", "ignoreLeadingWhiteSpace": False,
              "ignoreTrailingWhiteSpace": False}
    printed.write.option("maxRecordsPerFile", rows_per_file).csv(path, **layout)
    return spark.read.csv(path, schema=printed.schema, multiLine=True, **layout)
