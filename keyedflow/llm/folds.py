"""Which rows a classifier may learn from, and a bounded sample of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(doc_id: str, folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold kept for evaluation.

    The fold is crc32 of the id's decimal text modulo ``folds``.  Rows without
    an id count as kept for evaluation, so nothing is learnt from them.
    """
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold, F.lit(True))


def in_sample(key: str, total: int, limit: int) -> Column:
    """Whether a row is among about ``limit`` of ``total`` rows, by a hash of its key.

    The choice depends only on the key, so it is the same in every run, task
    and table; with at most ``limit`` rows all are chosen.
    """
    if total <= limit:
        return F.lit(True)
    steps = 1 << 30
    return F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(steps)) < int(steps * limit / total)


def labelled_sample(documents: DataFrame, known: DataFrame, limit: int) -> DataFrame:
    """Ids and texts of about ``limit`` documents joined with their row of ``known``.

    ``known`` has a non-null ``doc_id`` and the labels.  The sample is taken
    on both sides, so only the chosen texts meet the join.
    """
    chosen = in_sample("doc_id", known.select("doc_id").count(), limit)
    return documents.select("doc_id", "text").filter(chosen).join(known.filter(chosen), "doc_id")
