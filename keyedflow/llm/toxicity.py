"""Toxicity scores from averaged subword vectors and a linear softmax.

See ``subwords`` for the model.  Null texts count as empty; texts without a
word get the score of the classifier's bias alone.  Without labels of both
kinds every score is 0.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.llm.folds import in_fold, labelled_sample
from keyedflow.llm.subwords import SubwordClassifier, bags, train
from keyedflow.llm.tables import read

SAMPLE_DOCUMENTS = 2_000  # of each kind
TOXIC = 0.7  # scores from here on count as toxic


def learn_toxicity(documents: DataFrame, labels: DataFrame) -> SubwordClassifier:
    """Train on about ``SAMPLE_DOCUMENTS`` toxic and as many other labelled documents."""
    known = labels.filter("toxic is not null and doc_id is not null").select("doc_id", "toxic")
    rows = []
    for kind in (0, 1):
        rows += bags(labelled_sample(documents, known.filter(F.col("toxic") == kind), SAMPLE_DOCUMENTS),
                     "toxic")
    return train(rows)


def add_toxicity(documents: DataFrame, model: SubwordClassifier, text: str = "text",
                 score: str = "score") -> DataFrame:
    """The documents with the probability that each text is toxic."""
    @F.pandas_udf("double")
    def predict(texts):
        import pandas as pd

        if "1" not in model.classes:
            return pd.Series(np.zeros(len(texts)))
        found = model.probabilities(pa.array(texts, pa.large_string(), from_pandas=True))
        return pd.Series(found[:, model.classes.index("1")])

    return documents.withColumn(score, predict(F.col(f"`{text}`")))


def scored_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document; a third is held out and its labels are never read."""
    held_out = in_fold("doc_id", 3, 1)
    model = learn_toxicity(documents, labels.filter(~held_out))
    return (add_toxicity(documents.select("doc_id", "text", held_out.alias("held_out")), model)
            .drop("text").withColumn("predicted", (F.col("score") >= TOXIC).cast("int")))


def scored_documents_query(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity score of every document."""
    return scored_documents(read(spark, tables, "documents"), read(spark, tables, "labels"))
