"""Mixing a corpus to target weights with soft domain membership.

A classifier learnt from a table of labelled documents says how likely each
document belongs to each domain.  Every document then gets a rate, the number
of times it should be used, such that the expected tokens of each domain match
a target: non-negative least squares, solved by projected gradient steps.
Texts are classified once and the probabilities are written to a table; a step
needs only the domain totals under the current rates, one aggregate over it.

A null text has no tokens and so no influence.  A domain without documents
can't meet its target and is left out of account.  Without labels for two
domains every rate is 1.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.llm.folds import labelled_sample
from keyedflow.llm.subwords import SubwordClassifier, bag_rows, train, train_in_task
from keyedflow.llm.tables import kept, read
from keyedflow.llm.textbytes import release_memory

SAMPLE_DOCUMENTS = 1_200  # of each domain
STEPS = 25
CLOSE_ENOUGH = 0.002  # of a domain's target
MOST = 1.0  # times a document may be used

# Shares of the tokens of a mixed corpus.  The first domain is used once; the
# others are thinned to their share of it.
TARGETS = {"clean": 0.93, "junk": 0.05, "toxic": 0.02}


def labelled_domains(labels: DataFrame) -> DataFrame:
    """(doc_id, domain) from quality and toxicity labels."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "clean").when(
        F.col("quality") == 0, "junk")
    return labels.select("doc_id", domain.alias("domain")).filter("doc_id is not null and domain is not null")


def learn_domains(documents: DataFrame, labelled: DataFrame) -> SubwordClassifier:
    """Train on about ``SAMPLE_DOCUMENTS`` labelled documents of each domain."""
    names = sorted(r[0] for r in labelled.select("domain").distinct().collect())
    samples = [bag_rows(labelled_sample(documents, labelled.filter(F.col("domain") == name), SAMPLE_DOCUMENTS),
                        "domain", fold_case=False) for name in names]
    return train_in_task(reduce(DataFrame.union, samples), fold_case=False) if samples else train([], fold_case=False)


@dataclass
class Mixture:
    """Gradient steps that lead from rate 1 to each document's rate."""

    domains: list[str]
    most: float = MOST
    steps: list[np.ndarray] = field(default_factory=list)
    expected: dict[str, float] = field(default_factory=dict)
    missed: dict[str, float] = field(default_factory=dict)

    def rates(self, members: np.ndarray) -> np.ndarray:
        """Rate of each document from its probabilities of the domains, one row per document."""
        rates = np.full(len(members), min(1.0, self.most))
        for step in self.steps:
            rates = np.clip(rates - members @ step, 0.0, self.most)
        return rates

    def rate(self, member: str) -> Column:
        """Rate of a document from its ``member`` column."""
        @F.arrow_udf("double")
        def rate(members: pa.Array) -> pa.Array:
            return pa.array(self.rates(_matrix(members, len(self.domains))))

        return rate(F.col(member))


def _matrix(members: pa.Array, domains: int) -> np.ndarray:
    """Probabilities of the domains, one row per document."""
    return members.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(members), domains)


def tokens(text: str = "text") -> Column:
    """Number of words, the measure of a document's size."""
    return F.coalesce(F.regexp_count(F.col(f"`{text}`"), F.lit(r"\S+")), F.lit(0)).cast("long")


def with_members(rows: DataFrame, model: SubwordClassifier) -> DataFrame:
    """Rows of (doc_id, text, ...) with ``tokens``, ``member`` and ``chance``, to be written before use.

    ``member`` has the probability of each of the model's classes.  ``chance``
    is spread evenly over 0 to 1: a hash of id and text, or a random number for
    a row without an id, which is why the rows must be written once.
    """
    @F.arrow_udf("array<float>")
    def members(texts: pa.Array) -> pa.Array:
        found = model.probabilities(texts)
        release_memory()
        ends = np.arange(len(found) + 1, dtype=np.int32) * found.shape[1]
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(found.reshape(-1), pa.float32()))

    hashed = F.pmod(F.xxhash64("doc_id", "text", F.lit("mix")), F.lit(1 << 30)) / float(1 << 30)
    chance = F.when(F.col("doc_id").isNotNull(), hashed).otherwise(F.rand(7))
    return rows.withColumns({"tokens": tokens(), "member": members("text"), "chance": chance})


def fit_mixture(sized: DataFrame, domains: list[str], targets: dict[str, float], most: float = MOST) -> Mixture:
    """Find rates under which the domains' expected tokens stand in the proportions ``targets``.

    ``sized`` has ``tokens`` and ``member``.  A domain that stays further from
    its target than ``CLOSE_ENOUGH`` is named in ``missed``, with a warning.
    """
    mixture = Mixture(domains, most)
    if len(domains) < 2:
        return mixture

    def totals() -> np.ndarray:
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                members = _matrix(batch.column("member"), len(domains))
                found = (mixture.rates(members) * batch.column("tokens").to_numpy()) @ members
                yield pa.RecordBatch.from_pydict({"domain": pa.array(np.arange(len(domains))), "used": pa.array(found)})

        found = (sized.select("tokens", "member").mapInArrow(add, "domain long, used double")
                 .groupBy("domain").agg(F.sum("used").alias("used")).collect())
        out = np.zeros(len(domains))
        for row in found:
            out[row.domain] = row.used
        return out

    available = totals()
    shares = np.array([targets.get(name, 0.0) for name in domains])
    main = domains.index(next(iter(targets))) if next(iter(targets)) in domains else int(available.argmax())
    wanted = shares * available[main] / max(shares[main], 1e-9)
    near = CLOSE_ENOUGH * np.maximum(wanted, available / 100)
    now = available
    for _ in range(STEPS):
        gap = np.where(available > 0, now - wanted, 0.0)
        if np.all(np.abs(gap) <= near):
            break
        mixture.steps.append(gap / np.maximum(available, 1.0))  # scaled by each domain's size
        before, now = now, totals()
        if np.all(np.abs(now - before) <= near / 10):  # the rest is out of reach
            break
    mixture.expected = dict(zip(domains, now.tolist(), strict=True))
    gap = np.where(available > 0, now - wanted, 0.0)
    mixture.missed = {name: float(g) for name, g, n in zip(domains, gap, near, strict=True) if abs(g) > n}
    if mixture.missed:
        warnings.warn(f"domains off their target tokens: {mixture.missed}", stacklevel=2)
    return mixture


def with_copies(sized: DataFrame, mixture: Mixture) -> DataFrame:
    """Add ``rate`` and ``copies``, the rate rounded up or down by the row's ``chance``.

    Over many documents the copies add up to the rates.
    """
    return (sized.withColumn("rate", mixture.rate("member"))
            .withColumn("copies", F.floor(F.col("rate") + F.col("chance")).cast("int")))


def mixed(documents: DataFrame, labelled: DataFrame, targets: dict[str, float] | None = None) -> DataFrame:
    """The documents of the mixed corpus, each as often as its copies say, with their own columns."""
    model = learn_domains(documents, labelled)
    own = F.struct(*[F.col(f"`{c}`") for c in documents.columns])
    rows = with_members(documents.select(own.alias("row"), "doc_id", "text"), model)
    sized = kept(rows.drop("doc_id", "text"), "members")
    copies = with_copies(sized, fit_mixture(sized, model.classes, targets or TARGETS)).filter("copies > 0")
    return copies.select("row", F.explode(F.sequence(F.lit(1), "copies")).alias("copy")).select("row.*")


def document_rates(documents: DataFrame, labelled: DataFrame, targets: dict[str, float]) -> DataFrame:
    """Size, membership, rate and copies of every document."""
    model = learn_domains(documents, labelled)
    sized = kept(with_members(documents.select("doc_id", "text"), model).drop("text"), "members")
    return with_copies(sized, fit_mixture(sized, model.classes, targets)).select(
        "doc_id", F.col("tokens").alias("n_tokens"),
        *[F.col("member")[k].alias(f"p_{name}") for k, name in enumerate(model.classes)], "rate", "copies")


def document_rates_query(spark: SparkSession, tables: str) -> DataFrame:
    """Rates that mix all documents to the target weights."""
    return document_rates(read(spark, tables, "documents"),
                          labelled_domains(read(spark, tables, "labels")), TARGETS)
