"""A linear softmax over averaged subword vectors, trained in numpy.

A text is the bag of the byte n-grams of its lower-case words, word edges
included.  Each n-gram is hashed to a row of a table of vectors; a text is the
average of its rows, and a linear layer turns that into class probabilities.
N-grams that are spread over the classes as chance would have it get no vector.
Vectors and layer are trained together, so a misspelt word gets its meaning
from the n-grams it shares with known ones.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from keyedflow.llm.textbytes import mix, release_memory, runs, slices, small_batches

SIZES = (3, 4, 5, 6)
BUCKETS = 1 << 20
WIDTH = 8
TELLING = 11.0  # least chi-squared of an n-gram against the classes
LEAST_TEXTS = 3
SCALE = 300.0  # a few telling words in a long text must be able to decide
EPOCHS = 12
BATCH = 64

LETTERS = np.arange(256, dtype=np.uint8)
LETTERS[[i for i in range(128) if not chr(i).isalpha()]] = 32


def subwords(texts: pa.Array, fold_case: bool = True) -> Iterator[tuple[int, list[tuple[np.ndarray, np.ndarray]]]]:
    """For runs of rows: (first row, [(buckets in text order, first bucket of each row)] per size)."""
    edge, none = (pa.scalar(x, pa.large_string()) for x in (" ", ""))
    for start, part in slices(texts.cast(pa.large_string())):
        part = pc.fill_null(part, "")
        part = pc.utf8_lower(part) if fold_case else part
        padded = pc.binary_join_element_wise(edge, part, edge, none)
        yield from ((start + first, found) for first, found in _subwords(padded, fold_case))


def _subwords(padded: pa.Array, fold_case: bool) -> Iterator[tuple[int, list[tuple[np.ndarray, np.ndarray]]]]:
    for first, data, offsets in runs(padded):
        data = LETTERS[data] if fold_case else data
        spaces = np.concatenate(([0], np.cumsum(data == 32)))
        grown = data.astype(np.uint64)
        out = []
        for size in range(2, max(SIZES) + 1):
            n = max(len(data) - size + 1, 0)
            grown = grown[:n] << np.uint64(8) | data[size - 1:]
            if size not in SIZES:
                continue
            inner = spaces[size - 1:size - 1 + n] == spaces[1:n + 1]  # spaces only at the edges
            at = np.flatnonzero(inner)
            buckets = (mix(grown[at] + np.uint64(size)) % np.uint64(BUCKETS)).astype(np.int32)
            out.append((buckets, np.searchsorted(at, offsets)))
        yield first, out


@dataclass
class SubwordClassifier:
    """``weights[i]`` is what bucket ``buckets[i]`` adds to each class, its vector times the linear layer."""

    classes: list
    buckets: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    fold_case: bool = True

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        out = np.zeros((len(texts), len(self.classes)))
        if len(self.classes) < 2:
            return out + 1.0
        # classes are compared with the first, so that needs no column
        relative = np.zeros((len(self.classes) - 1, BUCKETS), np.float32)
        relative[:, self.buckets] = (self.weights - self.weights[:, :1])[:, 1:].T
        for first, found in subwords(texts, self.fold_case):
            rows = len(found[0][1]) - 1
            totals, counts = np.zeros((rows, len(self.classes))), np.zeros(rows)
            for buckets, starts in found:
                counts += np.diff(starts)
                for j, column in enumerate(relative):
                    sums = np.concatenate(([0.0], np.cumsum(column[buckets], dtype=np.float64)))
                    totals[:, j + 1] += np.diff(sums[starts])
            logits = totals / np.maximum(counts, 1)[:, None] + self.bias
            logits -= logits.max(axis=1, keepdims=True)
            shares = np.exp(logits)
            out[first:first + rows] = shares / shares.sum(axis=1, keepdims=True)
        return out


def bag_rows(labelled: DataFrame, label: str, fold_case: bool = True) -> DataFrame:
    """(label, distinct buckets, their shares of the text) of each row; a text becomes a few kilobytes."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = []
            for _, sizes in subwords(batch.column("text"), fold_case):
                for i in range(len(sizes[0][1]) - 1):
                    mine, n = np.unique(np.concatenate([b[s[i]:s[i + 1]] for b, s in sizes]),
                                        return_counts=True)
                    found.append((mine.astype("<i4").tobytes(),
                                  (n / max(n.sum(), 1)).astype("<f2").tobytes()))
            yield pa.RecordBatch.from_pydict({
                "label": batch.column(label).cast(pa.string()),
                "buckets": pa.array([b for b, _ in found], pa.binary()),
                "shares": pa.array([s for _, s in found], pa.binary())})

    return labelled.select("text", label).mapInArrow(count, "label string, buckets binary, shares binary")


def in_order(rows: Iterable[tuple[str | None, bytes, bytes]]) -> list[tuple]:
    """Rows of ``bag_rows`` as ``train`` takes them, in an order that doesn't depend on partitions."""
    rows = sorted((row for row in rows if row[0] is not None), key=lambda row: (row[0], bytes(row[1])))
    return [(label, np.frombuffer(buckets, "<i4"), np.frombuffer(shares, "<f2")) for label, buckets, shares in rows]


def bags(labelled: DataFrame, label: str, fold_case: bool = True) -> list[tuple]:
    """The rows of ``bag_rows`` on the driver.  Only for bounded samples."""
    return in_order(bag_rows(labelled, label, fold_case).collect())


def telling_buckets(rows: list[tuple], target: np.ndarray, classes: int) -> np.ndarray:
    """Buckets that some class has clearly more or less often than the others."""
    in_class = np.zeros((classes, BUCKETS), np.float32)
    for j in range(classes):
        for i in np.flatnonzero(target == j):
            in_class[j, rows[i][1]] += 1  # a row's buckets are distinct
    texts = in_class.sum(axis=0)
    keep = np.zeros(BUCKETS, bool)
    for j in range(classes):
        share = np.mean(target == j)
        spread = texts * share * (1 - share) * (1 - texts / len(rows))
        keep |= (in_class[j] - texts * share) ** 2 >= TELLING * np.maximum(spread, 1e-3)
    return np.flatnonzero(keep & (texts >= LEAST_TEXTS))


def train(rows: list[tuple], fold_case: bool = True, seed: int = 11) -> SubwordClassifier:
    """Fit vectors and softmax with AdaGrad; all classes weigh the same."""
    classes = sorted({label for label, _, _ in rows})
    bias = np.zeros(len(classes))
    if len(classes) < 2:
        return SubwordClassifier(classes, np.zeros(0, int), np.zeros((0, len(classes))), bias, fold_case)
    chance = np.random.default_rng(seed)
    target = np.array([classes.index(label) for label, _, _ in rows])
    weight = len(rows) / len(classes) / np.bincount(target)[target]
    chosen = telling_buckets(rows, target, len(classes))
    number = np.full(BUCKETS, -1)
    number[chosen] = np.arange(len(chosen))
    texts = []
    for _, buckets, shares in rows:
        mine = number[buckets]
        texts.append((mine[mine >= 0], shares[mine >= 0].astype(float) * SCALE))
    vectors = chance.normal(0, 0.01, (len(chosen), WIDTH))
    layer = chance.normal(0, 0.3, (WIDTH, len(classes)))
    seen = [np.full(x.shape, 1e-6) for x in (vectors, layer, bias)]
    for epoch in range(EPOCHS):
        order = chance.permutation(len(rows))
        rate = 0.1 * (1 - epoch / EPOCHS)
        for at in range(0, len(rows), BATCH):
            picked = order[at:at + BATCH]
            buckets = np.concatenate([texts[i][0] for i in picked])
            shares = np.concatenate([texts[i][1] for i in picked])
            owner = np.repeat(np.arange(len(picked)), [len(texts[i][0]) for i in picked])
            means = np.stack([np.bincount(owner, shares * vectors[buckets, k], len(picked))
                              for k in range(WIDTH)], axis=1)
            logits = means @ layer + bias
            guess = np.exp(logits - logits.max(axis=1, keepdims=True))
            guess /= guess.sum(axis=1, keepdims=True)
            guess[np.arange(len(picked)), target[picked]] -= 1
            guess *= weight[picked, None] / len(picked)
            back = guess @ layer.T
            slopes = (np.stack([np.bincount(buckets, shares * back[owner, k], len(chosen))
                                for k in range(WIDTH)], axis=1), means.T @ guess, guess.sum(axis=0))
            for value, slope, total in zip((vectors, layer, bias), slopes, seen, strict=True):
                total += slope ** 2
                value -= rate * slope / np.sqrt(total)
    return SubwordClassifier(classes, chosen, SCALE * vectors @ layer, bias, fold_case)


def train_in_task(rows: DataFrame, fold_case: bool = True) -> SubwordClassifier:
    """``train`` on the rows of ``bag_rows`` in one task; only the model comes to the driver.

    Only for bounded samples, like ``bags``.
    """
    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = in_order(row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        model = train(found, fold_case)
        yield pa.RecordBatch.from_pydict({
            "classes": pa.array([model.classes], pa.list_(pa.string())),
            "buckets": pa.array([model.buckets.astype("<i8").tobytes()], pa.binary()),
            "weights": pa.array([model.weights.astype("<f8").tobytes()], pa.binary()),
            "bias": pa.array([model.bias.astype("<f8").tobytes()], pa.binary())})
        del found, model
        release_memory()

    fitted = rows.repartition(1).mapInArrow(
        fit, "classes array<string>, buckets binary, weights binary, bias binary").collect()
    if not fitted:  # Spark runs no task for a table it knows to be empty
        return train([], fold_case)
    model = fitted[0]
    buckets = np.frombuffer(model.buckets, "<i8")
    return SubwordClassifier(list(model.classes), buckets, np.frombuffer(model.weights, "<f8").reshape(
        len(buckets), len(model.classes)), np.frombuffer(model.bias, "<f8"), fold_case)
