"""From raw documents to packed training tokens, one written table per stage.

Each stage takes the documents that the stage before kept and returns those
that it keeps, with the columns of ``documents``; the last one packs their
tokens and lists the packed documents.  Tables are written under the folder
that ``spark.checkpoint.dir`` names, so a stage can be repeated without the
ones before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.llm import decontamination, jaccard, languages, mixing, packing
from keyedflow.llm.folds import in_fold
from keyedflow.llm.tables import kept, read

LEAST_LANGUAGE_SCORE = 0.4  # share of a text's n-grams that its language must know


def in_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those written in no known language."""
    filters = languages.learn_languages(docs.filter(~in_fold("doc_id", 5, 0)))
    found = languages.add_languages(docs, filters, language="_language", score="_language_score")
    return found.filter((F.col("_language") != languages.UNKNOWN)
                        & (F.col("_language_score") >= LEAST_LANGUAGE_SCORE)).select(docs.columns)


def with_row_keys(docs: DataFrame) -> DataFrame:
    """Add ``_row``, which tells all rows apart: the id, or a number in the order of ids if some lack or share one."""
    rows, ids = docs.agg(F.count("*"), F.count_distinct("doc_id")).first()
    if rows == ids:
        return docs.withColumn("_row", F.col("doc_id"))
    ordered = docs.orderBy(F.col("doc_id").asc_nulls_last(), F.xxhash64("text"))
    return kept(ordered.withColumn("_row", F.monotonically_increasing_id()), "rows")  # written, so numbers stay


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    rows = with_row_keys(docs)
    copies = (jaccard.similar_documents(rows.withColumn("doc_id", F.col("_row")))
              .filter("doc_id != component_id").select(F.col("doc_id").alias("_row")))
    return rows.join(copies, "_row", "left_anti").select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold items of the benchmark."""
    rows = with_row_keys(docs)
    found = decontamination.contaminated(rows.withColumn("doc_id", F.col("_row")), read(spark, sf_dir, "benchmark"))
    return rows.join(found.select(F.col("doc_id").alias("_row")).distinct(), "_row", "left_anti").select(docs.columns)


def mixed_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Thin out junk and toxic text to their target shares."""
    return mixing.mixed(docs, mixing.labelled_domains(read(spark, sf_dir, "labels")))


def packed_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the documents, write the packed blocks and list what they hold."""
    return packing.encoded_documents(docs, packing.word_tokenizer())


STAGES = [
    ("language identification", in_known_language),
    ("near-duplicate removal", without_near_copies),
    ("benchmark decontamination", without_benchmark),
    ("mixing to target weights", mixed_to_targets),
    ("packed token output", packed_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = kept(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
