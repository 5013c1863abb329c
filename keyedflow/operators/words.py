"""Words of text lines: tokens, re-keying, prefix filter and counts.

All functions take a DataFrame of lines with ``line_id``, ``record_key`` and
``value`` and work on batch and streaming input alike.  Re-delivered copies
of a line must be removed first (see ``sources.tables.distinct_records`` and
``streaming.dedup``).

Counting is a hash aggregate with a map-side partial count, so the very
skewed word frequencies collapse before the shuffle: a word used in a third
of all lines sends one row per map task, not one row per use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyedflow.functions.text import starts_with, strip_trailing, tokens_of_stripped


def explode_words(lines: DataFrame, case, keep: tuple[str, ...] = ("line_id", "record_key")
                  ) -> DataFrame:
    """One row per token of ``value`` after ``case`` (``F.lower``/``F.upper``).

    The case mapping and the trailing-whitespace strip are projected once
    before the explode, so each line is scanned by one regular expression
    for the strip and one for the split.
    """
    cased = lines.select(*keep, case(F.col("value")).alias("_line"))
    stripped = cased.select(*keep, "_line", strip_trailing(F.col("_line")).alias("_stripped"))
    return stripped.select(
        *keep, F.posexplode(tokens_of_stripped(F.col("_line"), F.col("_stripped")))
        .alias("pos", "word"))


def _explode(lines: DataFrame, case) -> DataFrame:
    return explode_words(lines, case).select(
        "line_id", F.col("pos").cast("int").alias("pos"), "record_key", "word")


def words_lowercase(lines: DataFrame) -> DataFrame:
    """One row per lower-cased token: line_id, pos, record_key, word."""
    return _explode(lines, F.lower)


def words_uppercase(lines: DataFrame) -> DataFrame:
    """One row per upper-cased token: line_id, pos, record_key, word."""
    return _explode(lines, F.upper)


def words_with_prefix(words: DataFrame, prefix: str = "a") -> DataFrame:
    """Words that start with ``prefix``; ``pos`` still counts every word."""
    return words.where(starts_with(F.col("word"), prefix))


def rekey_by_value(words: DataFrame) -> DataFrame:
    """Makes each word the key of its record; the old key is dropped."""
    return words.select("line_id", "pos", F.col("word").alias("key"), "word")


def count_words(words: DataFrame) -> DataFrame:
    """Occurrences per word, the empty word included."""
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def lookup_counts(requests: DataFrame, counts: DataFrame) -> DataFrame:
    """Each request with the count of exactly the asked text, or null.

    The asked word is not normalised, so ``"TEST"`` finds nothing when the
    counted words are lower case.  The join is a left outer join on the
    word; the counts side is at most one row per distinct word.
    """
    return (requests.join(counts, requests["word"] == counts["word"], "left")
            .select(requests["request_id"], requests["word"], counts["count"]))
