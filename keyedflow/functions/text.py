"""Tokenizing and case mapping of text lines.

A line is cut the way ``String.split("\\\\s+")`` cuts it on the JVM:

* whitespace is only space, tab, LF, VT, FF and CR; a no-break space or any
  other Unicode space is part of a word;
* a line of whitespace only gives no tokens;
* otherwise trailing whitespace is dropped and every whitespace run cuts, so
  an empty line gives one empty token and leading whitespace gives an empty
  first token;
* a null line gives no tokens.

Case mapping uses Spark's ``lower``/``upper``, which apply the full Unicode
mapping with no locale: ``İ`` lower-cases to ``i`` plus a combining dot, ``ß``
upper-cases to ``SS`` and ``ﬁ`` to ``FI``, so a token may grow longer.
Everything here is a JVM expression and stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six whitespace characters, as a Java regex character class.
WHITESPACE = "[ \\t\\n\\x0B\\f\\r]"


def strip_trailing(line: Column) -> Column:
    """The line without its trailing whitespace."""
    return F.rtrim(line, F.lit(" \t\n\x0b\f\r"))


def tokens_of_stripped(line: Column, stripped: Column) -> Column:
    """Tokens from a line and its stripped form (see ``strip_trailing``).

    A non-empty line that strips to nothing is whitespace only: no tokens.
    Taking both as inputs lets a caller compute the strip once, in a
    projection, before the array is exploded.
    """
    blank = (stripped == "") & (line != "")
    return (F.when(line.isNull() | blank, F.array().cast("array<string>"))
            .otherwise(F.split(stripped, f"{WHITESPACE}+", -1)))


def split_tokens(line: Column) -> Column:
    """Array of tokens of a line, cut at whitespace runs (see module doc)."""
    return tokens_of_stripped(line, strip_trailing(line))


def lower_tokens(line: Column) -> Column:
    return split_tokens(F.lower(line))


def upper_tokens(line: Column) -> Column:
    return split_tokens(F.upper(line))


def starts_with(word: Column, prefix: str) -> Column:
    """Code-point prefix test; no case or accent folding."""
    return word.startswith(prefix)
