"""Record rendering: keys as decimal text and records as printed text.

A joined rating and user print as::

    Rating={"ruid": 8, "rmid": 12, "rating": 4, "timestamp": 1487715970636},user=[{"UID": "8", ...}]

Fields appear in declaration order as ``"name": value`` separated by a comma
and a space; numbers print in plain decimal; strings print JSON-quoted with
quotes, backslashes and control characters escaped and other characters kept
as they are; a null prints as ``null``.  ``to_json`` of a one-element array
gives exactly that quoting, and the brackets are cut off.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def decimal_key(col: str | Column) -> Column:
    """An integer as plain decimal text, the form record keys take."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("string")


def _json_value(c: Column) -> Column:
    inner = F.to_json(F.array(c))
    return F.substring(inner, F.lit(2), F.length(inner) - F.lit(2))


def render_record(fields: list[str]) -> Column:
    """``{"a": 1, "b": "x"}`` for the named columns, in order."""
    parts = []
    for i, name in enumerate(fields):
        sep = "" if i == 0 else ", "
        parts.append(F.lit(f'{sep}"{name}": '))
        parts.append(_json_value(F.col(name)))
    return F.concat(F.lit("{"), *parts, F.lit("}"))


def render_pair(left_fields: list[str], right_fields: list[str],
                left_label: str = "Rating", right_label: str = "user") -> Column:
    """``Rating={...},user=[{...}]``, the joined-pair text."""
    return F.concat(F.lit(f"{left_label}="), render_record(left_fields),
                    F.lit(f",{right_label}=["), render_record(right_fields), F.lit("]"))
