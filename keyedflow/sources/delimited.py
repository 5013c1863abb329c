"""Comma-separated lines into declared string columns.

The movie and user files arrive as logs with one CSV line per record.  A line
is split at commas outside double quotes; a field wrapped in quotes loses
them and a doubled quote inside stands for one quote.  Fields are kept as
they are: no trimming, leading zeros and a trailing carriage return stay, and
nothing is inferred as a number.  An empty field is null.  A line that does
not give exactly the declared number of fields is rejected, blank lines
included (a blank line is one empty field).  No header is skipped: the header
line is an ordinary record.

The split runs as JVM regular expressions, so it stays in generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Movie and user fields as the import declares them.
MOVIE_FIELDS = ["MOVIEID", "TITLE", "GENRE", "YEAR"]
USER_FIELDS = ["UID", "GENDER", "AGE", "OCCUPATION", "ZIP"]

# One field after its leading comma: plain characters, or quoted runs that
# may hold commas, or an unterminated quote running to the end of the line.
# The quantifiers never give back, so a field may be of any length.
_FIELD = ',((?:[^,"]++|"[^"]*+(?:"|\\z))*+)'
_QUOTED = '(?s)\\A"(.*)"\\z'


def split_fields(raw: Column) -> Column:
    """Raw fields of a CSV line, quotes still on; a blank line is one field."""
    return F.regexp_extract_all(F.concat(F.lit(","), raw), F.lit(_FIELD), 1)


def _unquote(field: Column) -> Column:
    inner = F.regexp_replace(F.regexp_replace(field, _QUOTED, "$1"), '""', '"')
    value = F.when(field.rlike(_QUOTED), inner).otherwise(field)
    return F.when(value == "", F.lit(None).cast("string")).otherwise(value)


def parse_fields(raw: Column) -> Column:
    """Unquoted fields of a CSV line; empty fields become null."""
    return F.transform(split_fields(raw), _unquote)


def with_fields(lines: DataFrame, raw_col: str = "raw") -> DataFrame:
    """Adds ``fields`` (the parsed array) to each line."""
    return lines.withColumn("fields", parse_fields(F.col(raw_col)))


def records(lines: DataFrame, names: list[str], raw_col: str = "raw",
            keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Lines that give exactly ``len(names)`` fields, as named columns."""
    parsed = with_fields(lines, raw_col)
    return (parsed.where(F.size("fields") == len(names))
            .select(*keep, *[F.get(F.col("fields"), i).alias(n) for i, n in enumerate(names)]))


def rejects(lines: DataFrame, n_fields: int, raw_col: str = "raw",
            keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Lines that do not give exactly ``n_fields`` fields, with their count."""
    counted = lines.select(*keep, raw_col,
                           F.size(split_fields(F.col(raw_col))).alias("fields"))
    return counted.where(F.col("fields") != n_fields)


def movie_records(lines: DataFrame) -> DataFrame:
    return records(lines, MOVIE_FIELDS)


def user_records(lines: DataFrame) -> DataFrame:
    return records(lines, USER_FIELDS)
