"""Document fingerprints: one-permutation MinHash with packed low-order bits.

The hash of each five-word shingle picks one of ``BINS`` bins and a value
there; a bin keeps its smallest value.  Empty bins borrow from a filled bin
chosen by hashing (bin, attempt), so two texts with the same filled bins
borrow alike.  Only ``BITS`` low-order bits of each bin are stored; chance
agreement of those bits is corrected for in ``likeness``.

Null texts count as empty.  Texts without words have the empty fingerprint,
which is like itself (1.0) and unlike any other (0.0).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.llm import ordering, textbytes
from keyedflow.llm.tables import read

BINS = 512
BITS = 2
ATTEMPTS = 64
EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def densify(bins: np.ndarray) -> np.ndarray:
    """Fill the empty bins of each row that has a filled one."""
    filled = bins != EMPTY
    out = bins.copy()
    row, column = np.nonzero(~filled & filled.any(axis=1)[:, None])
    for attempt in range(1, ATTEMPTS + 1):
        if not len(row):
            return out
        source = (textbytes.mix((column * ATTEMPTS + attempt).astype(np.uint64))
                  % np.uint64(BINS)).astype(np.int64)
        found = filled[row, source]
        out[row[found], column[found]] = bins[row[found], source[found]]
        row, column = row[~found], column[~found]
    # rows with very few filled bins: each empty bin takes the one with the least common hash
    for i in np.unique(row):
        empty, full = column[row == i], np.flatnonzero(filled[i])
        ranks = textbytes.mix((empty[:, None] * BINS + full).astype(np.uint64))
        out[i, empty] = bins[i, full[ranks.argmin(axis=1)]]
    return out


def pack(bins: np.ndarray) -> np.ndarray:
    """Low-order bits of each bin, as many to a byte as fit.

    The bin's number is hashed in first: bins that borrowed the same value
    then agree with another text's by chance one by one, not all at once.
    """
    own = textbytes.mix(np.arange(1, BINS + 1, dtype=np.uint64))
    low = (textbytes.mix(bins ^ own) & np.uint64((1 << BITS) - 1)).astype(np.uint8)
    each = 8 // BITS
    out = np.zeros((len(bins), BINS // each), dtype=np.uint8)
    for i in range(each):
        out |= low[:, i::each] << np.uint8(i * BITS)
    return out


def sketch(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(packed fingerprint of each text, whether it has words)."""
    packed, wordy = [], []
    for _, data, offsets in textbytes.runs(texts):
        words, counts = textbytes.word_hashes(data, offsets)
        shingles, counts = textbytes.shingle_hashes(words, counts)
        bins = np.full((len(counts), BINS), EMPTY)
        place = np.repeat(np.arange(len(counts)) * BINS, counts)
        place += (shingles >> np.uint64(64 - 9)).astype(np.int64) % BINS
        np.minimum.at(bins.reshape(-1), place, textbytes.mix(shingles) >> np.uint64(1))
        packed.append(pack(densify(bins)))
        wordy.append(counts > 0)
    if not packed:
        return np.zeros((0, BINS * BITS // 8), np.uint8), np.zeros(0, bool)
    return np.concatenate(packed), np.concatenate(wordy)


def agreement(a: np.ndarray, b: np.ndarray, a_wordy: np.ndarray, b_wordy: np.ndarray) -> np.ndarray:
    """Estimated shingle overlap of fingerprint pairs, 0 to 1."""
    differing = np.zeros(len(a))
    both = a ^ b
    for i in range(8 // BITS):
        differing += np.count_nonzero((both >> np.uint8(i * BITS)) & ((1 << BITS) - 1), axis=1)
    chance = 1 / (1 << BITS)
    found = np.clip((1 - differing / BINS - chance) / (1 - chance), 0, 1)
    return np.where(a_wordy & b_wordy, found, (a_wordy == b_wordy).astype(float))


def likeness(a: str, b: str) -> float:
    """Estimated overlap of the shingle sets behind two stored fingerprints."""
    if not a or not b:
        return float(a == b)
    rows = [np.frombuffer(bytes.fromhex(x), np.uint8)[None] for x in (a, b)]
    return float(agreement(*rows, np.ones(1, bool), np.ones(1, bool))[0])


def _texts(packed: np.ndarray, wordy: np.ndarray) -> list[str]:
    return [row.tobytes().hex() if has else "" for row, has in zip(packed, wordy, strict=True)]


def add_fingerprints(table: DataFrame, text: str = "text", to: str = "fingerprint") -> DataFrame:
    """The table with each text's fingerprint in column ``to`` (replaced if it exists)."""
    @F.pandas_udf("string")
    def find(column):
        import pandas as pd
        return pd.Series(_texts(*sketch(pa.array(column, pa.string(), from_pandas=True))))

    return table.withColumn(to, find(F.col(f"`{text}`")))


SPLICED = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
           "edited_fingerprint string, near_edited double, near_next double")


def spliced_fingerprints(documents: DataFrame) -> DataFrame:
    """Fingerprint each document and a copy spliced with its successor.

    The spliced copy replaces the last half of the text by the beginning of
    the next document in id order (the last document's successor is the
    first).  ``near_edited`` and ``near_next`` are the likeness to that copy
    and to the next document, so they show how fingerprints fall off.

    The texts are dealt by ranges of ids, once; the first row of each range
    is also sent to the range before it, so no task needs another's rows.
    Rows with one id follow in text order; a null id comes first.
    """
    rows = documents.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(ordering.LOWEST)).alias("place"),
        F.coalesce("text", F.lit("")).alias("text"))
    ids = rows.select("place")
    bounds = ordering.part_bounds(ids, "place")
    lowest = ids.agg(F.min("place")).first()[0]
    parts = len(bounds) + 1
    own = F.struct(F.col("part"), F.lit(False).alias("ahead"))
    before = F.struct(F.when(F.col("part") == 0, parts - 1).otherwise(F.col("part") - 1)
                      .cast("int").alias("part"), F.lit(True).alias("ahead"))
    heads = [*bounds, lowest] if lowest is not None else []
    dealt = (
        rows.withColumn("part", ordering.part_of(F.col("place"), bounds))
        .withColumn("to", F.explode(F.when(F.col("place").isin(heads), F.array(own, before))
                                    .otherwise(F.array(own))))
        .select("to.part", "to.ahead", "place", "text")
        .repartitionById(parts, "part")
        .sortWithinPartitions("ahead", "place", "text"))
    return (dealt.mapInArrow(_splice, SPLICED)
            .withColumn("doc_id", F.when(F.col("doc_id") != ordering.LOWEST, F.col("doc_id"))))


def _splice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    last = None  # the row whose successor hasn't come yet
    over = False  # the look-ahead row has come
    for batch in batches:
        for at in range(0, 0 if over else batch.num_rows, 1000):
            part = batch.slice(at, 1000)
            column = part.column("text")
            packed, wordy = sketch(column)
            ids, ahead = part.column("place").to_pylist(), part.column("ahead").to_pylist()
            texts = column.to_pylist()
            if last is not None:
                ids, ahead, texts = [last[0], *ids], [False, *ahead], [last[1], *texts]
                packed = np.concatenate((last[2][None], packed))
                wordy = np.concatenate(([last[3]], wordy))
            n = sum(1 for x in ahead[:-1] if not x)  # rows that have a successor here
            if n:
                edited = [t[:len(t) - len(t) // 2] + after[:len(t) // 2]
                          for t, after in zip(texts[:n], texts[1:n + 1], strict=True)]
                new, new_wordy = sketch(pa.array(edited, pa.large_string()))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(ids[:n], pa.int64()),
                    "n_chars": pa.array([len(t) for t in texts[:n]], pa.int64()),
                    "edited_sha256": [hashlib.sha256(t.encode()).hexdigest() for t in edited],
                    "fingerprint": _texts(packed[:n], wordy[:n]),
                    "edited_fingerprint": _texts(new, new_wordy),
                    "near_edited": agreement(packed[:n], new, wordy[:n], new_wordy),
                    "near_next": agreement(packed[:n], packed[1:n + 1], wordy[:n], wordy[1:n + 1]),
                })
            if ahead[-1]:
                over = True
                break
            last = (ids[-1], texts[-1], packed[-1], wordy[-1])


def spliced_fingerprints_query(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of all documents and of their spliced copies."""
    return spliced_fingerprints(read(spark, tables, "documents"))
