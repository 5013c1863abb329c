"""Language identification with bit-sliced Bloom filters of n-grams.

One Bloom filter per language holds the n-grams usual in it.  The filters are
sliced: entry i holds bit i of every language, so one look-up per hash returns
all languages that have an n-gram.  A text's n-grams are counted per language,
the count is corrected for the filter's share of false positives, and the
language with the most n-grams wins.

Null texts and texts without a letter are ``und`` with score 0.  A text with
letters but no known n-gram gets the commonest language with score 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.llm.folds import in_fold, in_sample
from keyedflow.llm.tables import read
from keyedflow.llm.textbytes import mix, release_memory, runs, slices, small_batches

GRAM = 4  # bytes
HASHES = 3
SAMPLE_DOCUMENTS = 20_000  # of each language
USUAL = 0.3  # an n-gram belongs to a language at this share of its highest rate in any
UNKNOWN = "und"

LETTERS = np.arange(256, dtype=np.uint8)  # other ASCII bytes become spaces
LETTERS[[i for i in range(128) if not chr(i).isalpha()]] = 32


def grams(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, n-grams as integers, number of them per row) for runs of rows."""
    edge, none = (pa.scalar(x, pa.large_string()) for x in ("  ", ""))
    for start, part in slices(texts.cast(pa.large_string())):
        padded = pc.binary_join_element_wise(edge, pc.utf8_lower(pc.fill_null(part, "")), edge, none)
        yield from ((start + first, *found) for first, *found in _grams(padded))


def _grams(padded: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for first, data, offsets in runs(padded):
        data = LETTERS[data].astype(np.uint64)
        found = np.zeros(len(data) - GRAM + 1, np.uint64)
        for i in range(GRAM):
            found = found << np.uint64(8) | data[i:len(data) - GRAM + 1 + i]
        keep = found != np.uint64(int.from_bytes(b" " * GRAM, "big"))
        for end in offsets[1:-1]:  # n-grams that reach into the next row
            keep[end - GRAM + 1:end] = False
        totals = np.concatenate(([0], np.cumsum(keep), np.full(GRAM - 1, keep.sum())))
        yield first, found[keep], np.diff(totals[offsets])


@dataclass
class LanguageFilters:
    """``slices[i]`` has bit j set if language j's Bloom filter has bit i set."""

    languages: list[str]
    slices: np.ndarray
    false_share: np.ndarray

    @staticmethod
    def build(languages: list[str], members: list[np.ndarray]) -> "LanguageFilters":
        size = 1 << max(12, int(8 * max(map(len, members), default=1)).bit_length())
        if len(languages) > 64:
            raise ValueError("at most 64 languages fit one filter")
        slices = np.zeros(size, np.uint64)
        for j, found in enumerate(members):
            for place in LanguageFilters.places(found, size):
                np.bitwise_or.at(slices, place, np.uint64(1 << j))
        filled = np.array([np.count_nonzero(slices >> np.uint64(j) & np.uint64(1))
                           for j in range(len(languages))]) / size
        return LanguageFilters(languages, slices, filled ** HASHES)

    @staticmethod
    def places(found: np.ndarray, size: int) -> Iterator[np.ndarray]:
        mixed = mix(found + np.uint64(1))
        for i in range(HASHES):
            yield (mixed >> np.uint64(20 * i)).astype(np.int64) & (size - 1)

    def holding(self, found: np.ndarray) -> np.ndarray:
        """Bit mask of the languages that have each n-gram."""
        out = None
        for place in self.places(found, len(self.slices)):
            out = self.slices[place] if out is None else out & self.slices[place]
        return out

    def shares(self, texts: pa.Array) -> np.ndarray:
        """Share of each text's n-grams in each language, without the false positives."""
        out = np.zeros((len(texts), len(self.languages)))
        for first, found, counts in grams(texts):
            masks = self.holding(found)
            ends = np.cumsum(counts)
            for j, false in enumerate(self.false_share):
                hits = np.concatenate(([0], np.cumsum(masks >> np.uint64(j) & np.uint64(1))))
                hits = hits[ends].astype(float) - hits[ends - counts]
                share = (hits / np.maximum(counts, 1) - false) / (1 - false)
                out[first:first + len(counts), j] = np.clip(share, 0, 1)
        return out


def learn_languages(documents: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> LanguageFilters:
    """Learn the filters from documents with a known ``lang``.

    Of each language about ``sample`` documents are read, or all if it has no
    more, chosen by a hash of their id; the size of the filters follows from
    that bound.
    """
    known = documents.filter("lang is not null and text is not null and doc_id is not null")
    chosen = F.lit(False)
    for row in known.groupBy("lang").count().collect():
        chosen = F.when(F.col("lang") == row["lang"], in_sample("doc_id", row["count"], sample)).otherwise(chosen)
    rows = known.select("doc_id", "text", "lang").filter(chosen)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, dict[int, int]] = {}
        for batch in small_batches(batches):
            langs = np.array(batch.column("lang").to_pylist(), dtype=object)
            for lang in set(langs):
                mine = totals.setdefault(lang, {})
                for _, found, _ in grams(batch.column("text").filter(pa.array(langs == lang))):
                    for gram, n in zip(*(x.tolist() for x in np.unique(found, return_counts=True)),
                                       strict=True):
                        mine[gram] = mine.get(gram, 0) + n
        for lang, mine in totals.items():
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([lang] * len(mine)), "gram": pa.array(list(mine), pa.int64()),
                "n": pa.array(list(mine.values()), pa.int64())})

    counts = (rows.mapInArrow(count, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")).filter("n > 2").toPandas())
    totals = counts.groupby("lang")["n"].sum()
    if not len(totals):
        return LanguageFilters([], np.zeros(1, np.uint64), np.zeros(0))
    counts["rate"] = counts["n"] / counts["lang"].map(totals)
    usual = counts[counts["rate"] >= USUAL * counts.groupby("gram")["rate"].transform("max")]
    languages = totals.sort_values(ascending=False, kind="stable").index.tolist()
    members = [usual.loc[usual["lang"] == lang, "gram"].to_numpy().astype(np.uint64) for lang in languages]
    del counts, usual
    release_memory()
    return LanguageFilters.build(languages, members)


def add_languages(documents: DataFrame, filters: LanguageFilters, text: str = "text",
                  language: str = "lang_pred", score: str = "score") -> DataFrame:
    """The documents with each text's language and its share of n-grams in it."""
    @F.arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        names, scores = pa.array([UNKNOWN] * len(texts), pa.string()), np.zeros(len(texts))
        if filters.languages and len(texts):
            shares = filters.shares(texts)
            best = shares.argmax(axis=1)
            names, scores = pa.array(filters.languages, pa.string()).take(pa.array(best)), shares.max(axis=1)
        release_memory()
        return pa.StructArray.from_arrays([names, pa.array(scores)], names=["lang", "score"])

    column = F.col(f"`{text}`")
    lettered = F.coalesce(column.rlike(r"\p{L}"), F.lit(False))
    found = F.col("__found")
    return (documents.withColumns({"__lettered": lettered, "__found": predict(column)})
            .withColumns({language: F.when(F.col("__lettered"), found["lang"]).otherwise(UNKNOWN),
                          score: F.when(F.col("__lettered"), found["score"]).otherwise(0.0)})
            .drop("__found", "__lettered"))


def identified_documents(documents: DataFrame) -> DataFrame:
    """Predict every document's language, learning from four fifths of the labelled ones."""
    held_out = in_fold("doc_id", 5, 0)
    filters = learn_languages(documents.filter(~held_out))
    return add_languages(documents.select("doc_id", "text", held_out.alias("held_out")), filters
                         ).drop("text")


def identified_documents_query(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document."""
    return identified_documents(read(spark, tables, "documents"))
