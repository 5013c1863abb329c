"""Quality scores from a sparse ensemble of rules over text statistics.

Small trees are grown over statistics of labelled texts; every path from a
root is a rule, a conjunction of thresholds.  Logistic regression with a lasso
penalty weighs the rules and drops most.  What is left is compiled into one
Spark expression, so scoring runs inside the engine and each score can be read
as a list of rules.

Null texts count as empty and get a score like any other text.  Without
labels every score is 0.5.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.llm.folds import in_fold, labelled_sample
from keyedflow.llm.tables import read

SAMPLE_DOCUMENTS = 20_000
TREES = 30
DEPTH = 3
LEAST_ROWS = 20
PENALTY = 0.001
GOOD = 0.3  # scores from here on count as good


def add_statistics(documents: DataFrame, text: str = "text") -> tuple[DataFrame, list[str]]:
    """Add the statistics that rules may test; also returns their names."""
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    share = lambda part, whole: F.col(part) / F.greatest(F.col(whole), F.lit(1))
    counted = documents.withColumns({
        "_chars": F.char_length(body), "_words": F.split(F.trim(body), r"\s+"),
        "_lines": F.split(body, "\n"),
        "_upper": F.regexp_count(body, F.lit(r"\p{Lu}")),
        "_digits": F.regexp_count(body, F.lit("[0-9]")),
        "_marks": F.regexp_count(body, F.lit(r"[^\p{L}\p{N}\s]")),
        "_ends": F.regexp_count(body, F.lit(r"[.!?](?:\s|\z)"))})
    sized = counted.withColumns({
        "_n_words": F.size("_words"), "_n_distinct": F.size(F.array_distinct("_words")),
        "_n_lines": F.size("_lines"), "_n_distinct_lines": F.size(F.array_distinct("_lines"))})
    statistics = {
        "stat_words": F.col("_n_words").cast("double"),
        "stat_word_length": share("_chars", "_n_words"),
        "stat_distinct_words": share("_n_distinct", "_n_words"),
        "stat_distinct_lines": share("_n_distinct_lines", "_n_lines"),
        "stat_upper": share("_upper", "_chars"),
        "stat_digits": share("_digits", "_chars"),
        "stat_marks": share("_marks", "_chars"),
        "stat_sentences": share("_ends", "_n_words")}
    out = sized.withColumns(statistics).drop(
        *[c for c in sized.columns if c.startswith("_") and c not in documents.columns])
    return out, list(statistics)


Rule = tuple[tuple[str, str, float], ...]  # (statistic, "<=" or ">", threshold)


def _best_split(values: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """(impurity left, threshold) of the best cut of one statistic."""
    order = np.argsort(values, kind="stable")
    values, ones = values[order], np.cumsum(labels[order])
    n, at = len(values), np.arange(1, len(values))
    open_ = (values[1:] > values[:-1]) & (at >= LEAST_ROWS) & (n - at >= LEAST_ROWS)
    if not open_.any():
        return np.inf, 0.0
    left, right = ones[:-1] / at, (ones[-1] - ones[:-1]) / (n - at)
    impurity = np.where(open_, at * left * (1 - left) + (n - at) * right * (1 - right), np.inf)
    i = int(impurity.argmin())
    return float(impurity[i]), float((values[i] + values[i + 1]) / 2)


def tree_rules(table: np.ndarray, labels: np.ndarray, names: list[str], chance: np.random.Generator,
               path: Rule = ()) -> list[Rule]:
    """Rules of all paths of one tree; each split looks at a random half of the statistics."""
    share = labels.mean() if len(labels) else 0.0
    if len(path) == DEPTH or share in (0.0, 1.0):
        return []
    tried = chance.choice(len(names), (len(names) + 1) // 2, replace=False)
    (_, cut), column = min((_best_split(table[:, c], labels), int(c)) for c in tried)
    side = table[:, column] <= cut
    if side.all() or not side.any():
        return []
    rules = []
    for sign, rows in (("<=", side), (">", ~side)):
        longer = (*path, (names[column], sign, cut))
        rules += [longer, *tree_rules(table[rows], labels[rows], names, chance, longer)]
    return rules


def lasso_logistic(table: np.ndarray, labels: np.ndarray, penalty: float = PENALTY,
                   steps: int = 1500) -> tuple[float, np.ndarray]:
    """(intercept, weights) by accelerated proximal gradient steps."""
    n = max(len(labels), 1)
    with_one = np.column_stack((np.ones(len(table)), table))
    rate = 4 * n / max(np.linalg.norm(with_one, 2) ** 2, 1e-9)
    weights = ahead = np.zeros(with_one.shape[1])
    for step in range(steps):
        slope = with_one.T @ (1 / (1 + np.exp(-with_one @ ahead)) - labels) / n
        moved = ahead - rate * slope
        moved[1:] = np.sign(moved[1:]) * np.maximum(np.abs(moved[1:]) - rate * penalty, 0)
        ahead, weights = moved + step / (step + 3) * (moved - weights), moved
    return float(weights[0]), weights[1:]


@dataclass
class RuleEnsemble:
    """An intercept and weighted rules; the score is the logistic of their sum."""

    intercept: float
    rules: list[tuple[Rule, float]]

    def score(self) -> Column:
        total = F.lit(self.intercept)
        for rule, weight in self.rules:
            holds = F.lit(True)
            for name, sign, cut in rule:
                holds = holds & (F.col(name) <= cut if sign == "<=" else F.col(name) > cut)
            total = total + F.when(holds, weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def learn_rules(table: np.ndarray, labels: np.ndarray, names: list[str], seed: int = 7) -> RuleEnsemble:
    """Grow trees over bootstrap samples and keep the rules that the lasso keeps."""
    if not len(labels):
        return RuleEnsemble(0.0, [])
    chance = np.random.default_rng(seed)
    rules: dict[Rule, None] = {}
    for _ in range(TREES):
        rows = chance.integers(0, len(labels), len(labels))
        rules |= dict.fromkeys(tree_rules(table[rows], labels[rows], names, chance))
    found, seen = [], set()
    for rule in rules:
        holds = np.ones(len(table), bool)
        for name, sign, cut in rule:
            column = table[:, names.index(name)]
            holds &= column <= cut if sign == "<=" else column > cut
        if (key := holds.tobytes()) not in seen:
            seen.add(key)
            found.append((rule, holds))
    kept = np.array([h for _, h in found], dtype=float).T.reshape(len(table), len(found))
    intercept, weights = lasso_logistic(kept, labels)
    return RuleEnsemble(intercept, [(rule, float(w)) for (rule, _), w in
                                    zip(found, weights, strict=True) if abs(w) > 1e-6])


def scored_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document, learning from about ``SAMPLE_DOCUMENTS`` labelled ones.

    A fifth of the documents is held out: their labels are never read.
    """
    held_out = in_fold("doc_id", 5, 0)
    known = labels.filter(~held_out).filter("quality is not null").select("doc_id", "quality")
    sample, names = add_statistics(labelled_sample(documents, known, SAMPLE_DOCUMENTS))
    rows = sample.select(F.col("quality").cast("double"), *names).toPandas()
    model = learn_rules(rows[names].to_numpy(), rows["quality"].to_numpy(), names)
    scored, _ = add_statistics(documents.select("doc_id", "text", held_out.alias("held_out")))
    return (scored.select("doc_id", "held_out", model.score().alias("score"))
            .withColumn("predicted", (F.col("score") >= GOOD).cast("int")))


def scored_documents_query(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document."""
    return scored_documents(read(spark, tables, "documents"), read(spark, tables, "labels"))
