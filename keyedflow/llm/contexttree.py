"""Scoring texts with a context-tree weighted byte model learnt from the corpus.

A text is coded as its words in lower case with one space between them and an
end mark.  Each byte is eight binary decisions; a decision is predicted from
the bytes before it.  For every context of up to ``DEPTH`` bytes the
Krichevsky-Trofimov estimator counts how the decision went, and context-tree
weighting mixes the estimates of all depths by how well each would have coded
the corpus.  The sum of the logarithms is the code length of the text.

A byte's probability depends only on itself and the bytes of its context.  So
the corpus is reduced to its different n-grams, which are dealt out by the two
bytes next to the coded one; each task works out the part of the tree below
them, and the result is a table of n-gram probabilities.  The commonest ones, a fixed number, are sent to every
task, which looks most bytes up in place; the rest are joined.  The same is
done with the word counts of the unigram baseline.  The tables grow with the
corpus and are never cut.

* A null text counts as empty; an empty one has only its end mark.
* Rows with the same or no id are scored each on its own.
* N-grams that only texts kept out of training hold take part with count 0.
* Without any training text every bit is as likely as not.
* Words are told apart by 64-bit hashes.  Long texts are cut between words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.llm.folds import in_fold
from keyedflow.llm.tables import kept, read
from keyedflow.llm.textbytes import LOWER, SPACE, release_memory, runs, small_batches, word_hashes

DEPTH = 5
COMMON = 1 << 19  # n-grams, and words, that every task looks up in place
PIECE_BYTES = 1 << 18
HELD_KEYS = 1 << 21  # different n-grams a task counts before it passes them on
BLOCK = 1 << 18  # n-grams whose contexts are worked out at once, or more if they share two bytes
END = 255  # no byte of UTF-8; ends a text and stands before it
END_WORD = 0


def tidy(step: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable:
    """The step of a task, which gives memory back to the system at its end."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from step(batches)
        release_memory()
    return run


def pieces(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, bool, bool]]:
    """Runs of whole texts, or parts of a long one cut after a word.

    Yields (first row, bytes, offsets, starts a text, ends a text).
    """
    for first, data, offsets in runs(texts, PIECE_BYTES):
        if len(data) <= 2 * PIECE_BYTES:
            yield first, data, offsets, True, True
            continue
        inside = ~SPACE[data]
        ends = np.flatnonzero(inside[:-1] & ~inside[1:]) + 1
        places = np.searchsorted(ends, np.arange(PIECE_BYTES, len(data), PIECE_BYTES))
        cuts = [0, *np.unique(ends[places[places < len(ends)]]).tolist(), len(data)]
        for start, end in zip(cuts[:-1], cuts[1:], strict=True):
            yield first, data[start:end], np.array([0, end - start]), start == 0, end == len(data)


def coded_bytes(data: np.ndarray, offsets: np.ndarray, before: np.ndarray, ends: bool
                ) -> tuple[np.ndarray, np.ndarray]:
    """The bytes to code, after ``before``, and where each row's begin and end.

    Each row is followed by ``DEPTH`` end marks; the first is coded, and all
    are the context in which the next row starts.
    """
    offsets = offsets - offsets[0]
    if ends:
        data = np.insert(data, np.repeat(offsets[1:], DEPTH), END)
        offsets = offsets + DEPTH * np.arange(len(offsets))
    data = np.concatenate((before, np.where(SPACE[data], np.uint8(32), LOWER[data])))
    offsets = offsets + len(before)
    for drop_before_end in (False, True):  # repeated and leading spaces, then trailing ones
        space = data == 32
        keep = np.ones(len(data), bool)
        if drop_before_end:
            keep[:-1] = ~(space[:-1] & (data[1:] == END))
        else:
            keep[1:] = ~(space[1:] & (space[:-1] | (data[:-1] == END)))
        keep[:len(before)] = True
        offsets = np.concatenate(([0], np.cumsum(keep)))[offsets]
        data = data[keep]
    return data, offsets


def ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(n-gram of each coded byte, its row, hash of each word, its row) for pieces of a column."""
    before = np.full(DEPTH, END, np.uint8)
    for first, raw, offsets, starts, ends in pieces(texts):
        if starts:
            before = np.full(DEPTH, END, np.uint8)
        data, places = coded_bytes(raw, offsets, before, ends)
        before = data[-DEPTH:]
        found = np.zeros(len(data) - DEPTH, np.int64)
        for i in range(DEPTH + 1):
            found = found << 8 | data[i:len(data) - DEPTH + i]
        rows = np.repeat(np.arange(first, first + len(offsets) - 1), np.diff(places))
        if ends:
            coded = np.ones(len(found), bool)
            for i in range(1, DEPTH):
                coded[places[1:] - DEPTH - i] = False
            found, rows = found[coded], rows[coded]
        words, counts = word_hashes(raw, offsets)
        yield found, rows, words.view(np.int64), np.repeat(np.arange(first, first + len(counts)), counts)


class Counter:
    """Counts of whole numbers, merged whenever many have gathered."""

    def __init__(self) -> None:
        self.keys, self.counts, self.size = [], [], 0

    def add(self, keys: np.ndarray, weight: int) -> None:
        keys, counts = np.unique(keys, return_counts=True)
        self.keys.append(keys)
        self.counts.append(counts * weight)
        self.size += len(keys)

    def merged(self) -> tuple[np.ndarray, np.ndarray]:
        """Take out the different keys and their counts."""
        keys, where = np.unique(np.concatenate([np.zeros(0, np.int64), *self.keys]), return_inverse=True)
        counts = np.bincount(where, np.concatenate([np.zeros(0), *self.counts]), len(keys)).astype(np.int64)
        self.keys, self.counts, self.size = [], [], 0
        return keys, counts


def count_keys(documents: DataFrame, learn: str) -> DataFrame:
    """(is_word, key, n): n-grams and words of all texts, counted in those marked ``learn``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = {False: Counter(), True: Counter()}

        def out(is_word: bool) -> pa.RecordBatch:
            keys, counts = counters[is_word].merged()
            return pa.RecordBatch.from_pydict({"is_word": pa.array(np.full(len(keys), is_word)),
                                               "key": pa.array(keys), "n": pa.array(counts)})

        for batch in batches:
            learns = batch.column("learn").to_numpy(zero_copy_only=False).astype(bool)
            counters[True].add(np.full(learns.sum(), END_WORD), 1)
            for found, rows, words, word_rows in ngrams(batch.column("text")):
                used = learns[rows]
                counters[False].add(found[used], 1)
                counters[False].add(found[~used], 0)
                counters[True].add(words[learns[word_rows]], 1)
                for is_word, counter in counters.items():
                    if counter.size > 2 * HELD_KEYS:
                        keys, counts = counter.merged()
                        counter.keys, counter.counts, counter.size = [keys], [counts], len(keys)
                    if counter.size > HELD_KEYS:
                        yield out(is_word)
        for is_word in counters:
            yield out(is_word)

    return (documents.select("text", F.col(learn).alias("learn"))
            .mapInArrow(tidy(count), "is_word boolean, key long, n long")
            .groupBy("is_word", "key").agg(F.sum("n").alias("n")))


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function by Stirling's series, from 7 on."""
    z = x + 7
    low = x.copy()
    for i in range(1, 7):
        low *= x + i
    square = z * z
    series = (1 / 12 - (1 / 360 - (1 / 1260 - 1 / (1680 * square)) / square) / square) / z
    return (z - 0.5) * np.log(z) - z + 0.5 * np.log(2 * np.pi) + series - np.log(low)


@dataclass
class Level:
    """Nodes of one depth: how their decisions went and how the depths below coded them."""

    nodes: np.ndarray  # bits of the byte so far, then the context from its last byte back
    zeros: np.ndarray
    ones: np.ndarray
    below: np.ndarray | None  # sum of the log weighted probabilities of the children; None: no children

    def __post_init__(self) -> None:
        total = self.zeros + self.ones
        self.own = np.where(total > 0, _log_gamma(self.zeros + 0.5) + _log_gamma(self.ones + 0.5)
                            - _log_gamma(total + 1.0) - np.log(np.pi), 0.0)

    def above(self) -> tuple["Level", np.ndarray]:
        """The level one byte of context shorter, and the place there of each node's parent."""
        weighted = self.own if self.below is None else np.logaddexp(self.own, self.below) - np.log(2)
        parents = self.nodes >> 8
        first = np.concatenate(([True], parents[1:] != parents[:-1]))
        starts = np.flatnonzero(first)
        sums = [np.add.reduceat(c, starts) for c in (self.zeros, self.ones, weighted)]
        return Level(parents[starts], *sums), np.cumsum(first) - 1

    def mixed(self, known: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of a one by the depths down to this one, and the weight left for deeper ones."""
        share = 1.0 if self.below is None else 1 / (1 + np.exp(np.minimum(self.below - self.own, 700)))
        estimate = (self.ones + 0.5) / (self.zeros + self.ones + 1.0)
        return known + left * share * estimate, left * (1 - share)


def whole_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """A task's n-grams and counts, sorted by ``near``, in blocks that hold all of each ``near``."""
    held, size, limit = [], 0, BLOCK
    for batch in batches:
        held.append([batch.column(c).to_numpy() for c in ("near", "key", "n")])
        size += len(batch)
        if size >= limit:
            near, keys, counts = (np.concatenate(c) for c in zip(*held, strict=True))
            cut = int(np.searchsorted(near, near[-1]))
            if cut:
                yield keys[:cut], counts[:cut]
            held, size = [[near[cut:], keys[cut:], counts[cut:]]], len(near) - cut
            limit = max(BLOCK, 2 * size)
    if size:
        _, keys, counts = (np.concatenate(c) for c in zip(*held, strict=True))
        yield keys, counts


def subtrees(keys: np.ndarray, counts: np.ndarray
             ) -> Iterator[tuple[np.ndarray, list[tuple[Level, np.ndarray]], Level]]:
    """The tree below depth 1 over whole contexts, for each of the eight bits of the coded byte.

    Yields (which way each n-gram goes, levels from ``DEPTH`` up with the place
    in each of the n-grams or of the level before, the level of depth 1).
    """
    context = np.zeros(len(keys), np.int64)
    for i in range(1, DEPTH + 1):
        context = context << 8 | keys >> 8 * i & 255
    for k in range(8):
        bit = keys >> 7 - k & 1
        bits = 1 << k | (keys & 255) >> 8 - k
        nodes, places = np.unique(bits << 8 * DEPTH | context, return_inverse=True)
        zeros, ones = (np.bincount(places, np.where(bit == side, counts, 0), len(nodes)) for side in (0, 1))
        level, levels = Level(nodes, zeros, ones, None), []
        for _ in range(DEPTH - 1):
            levels.append((level, places))
            level, places = level.above()
        yield bit, [*levels, (level, places)], level


def _tops(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for keys, counts in whole_contexts(batches):
        for _, _, top in subtrees(keys, counts):
            yield pa.RecordBatch.from_pydict({"node": top.nodes, "zeros": top.zeros, "ones": top.ones,
                                              "below": top.below})


def context_tree(grams: DataFrame) -> DataFrame:
    """(key, n, log10): probability of the last byte of each n-gram after the others.

    A node stands for a context and the first bits of the next byte.  All nodes
    below depth 1 that share the two bytes next to the coded one are worked out
    in one task, so only the n-grams are shuffled, never the tree.  The depths
    above have at most 2^16 nodes; they are added up over all tasks and sent back.
    """
    near = F.shiftright("key", 8).bitwiseAND(0xFFFF)
    grouped = grams.select(near.alias("near"), "key", "n").repartition("near").sortWithinPartitions("near")
    tops = (grouped.mapInArrow(tidy(_tops), "node long, zeros double, ones double, below double")
            .groupBy("node").agg(*[F.sum(c).alias(c) for c in ("zeros", "ones", "below")]).orderBy("node").toArrow())
    known, left = np.zeros(1 << 16), np.zeros(1 << 16)
    if len(tops):
        first = Level(*(c.to_numpy() for c in tops.columns))
        root, places = first.above()
        mixed, rest = root.mixed(np.zeros(len(root.nodes)), np.ones(len(root.nodes)))
        known[first.nodes], left[first.nodes] = first.mixed(mixed[places], rest[places])
    above = grams.sparkSession.sparkContext.broadcast((known, left))

    def probabilities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, left = above.value
        for keys, counts in whole_contexts(batches):
            total = np.zeros(len(keys))
            for bit, levels, top in subtrees(keys, counts):
                mixed, rest = known[top.nodes], left[top.nodes]
                for level, places in reversed(levels):
                    if level is not top:
                        mixed, rest = level.mixed(mixed, rest)
                    mixed, rest = mixed[places], rest[places]
                total += np.log10(np.where(bit == 1, mixed, 1 - mixed))
            yield pa.RecordBatch.from_pydict({"key": keys, "n": counts, "log10": total})

    return grouped.mapInArrow(tidy(probabilities), "key long, n long, log10 double")


class Common:
    """The commonest keys of a table and their values, hashed for looking up in place.

    A key has one slot in each of two tables.  Those that find both taken are
    left out, like keys that aren't common.
    """

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.rows = keys, values
        self.bits = max(4, int(4 * len(keys)).bit_length())
        self.keys = np.full((2, 1 << self.bits), -1)
        self.values = np.zeros((2, 1 << self.bits))
        for turn in range(2):
            slots, first = np.unique(self.slots(keys, turn), return_index=True)
            self.keys[turn, slots], self.values[turn, slots] = keys[first], values[first]
            keys, values = np.delete(keys, first), np.delete(values, first)

    def __reduce__(self) -> tuple:
        """Only the rows are sent to tasks; the tables, many times larger, are built there."""
        return Common, self.rows

    def slots(self, keys: np.ndarray, turn: int) -> np.ndarray:
        factor = np.uint64((0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)[turn])
        return ((keys.view(np.uint64) * factor) >> np.uint64(64 - self.bits)).view(np.int64)

    @staticmethod
    def of(table: DataFrame, value: str) -> "Common":
        """Keys from the count on that at most ``COMMON`` keys reach, in steps of a few percent."""
        step = F.floor(F.log2("n") * 16)
        least, room = None, COMMON
        for count in table.filter("n > 0").groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():
            room -= count["count"]
            if room < 0:
                break
            least = count["step"]
        rows = table.filter((F.col("n") > 0) & (step >= F.lit(least))).select("key", F.col(value).cast("double"))
        return Common(*(c.to_numpy() for c in rows.toArrow().columns))

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Value of each key (0 if it isn't here) and whether it is here."""
        slots = self.slots(keys, 0)
        here = self.keys[0][slots] == keys
        values = self.values[0][slots]
        rest = np.flatnonzero(~here)
        slots = self.slots(keys[rest], 1)
        here[rest] = self.keys[1][slots] == keys[rest]
        values[rest] = np.where(here[rest], self.values[1][slots], 0.0)
        return values, here


PARTS = ("row long, doc_id long, held_out boolean, n_tokens long, n_bytes long, n_known long, base_score double, "
         "score double, is_word boolean, key long")


@dataclass
class ByteModel:
    """Tables of n-gram probabilities and word counts, and their totals."""

    grams: DataFrame  # key, n, log10
    words: DataFrame  # key, n
    train_tokens: int
    vocabulary: int
    train_texts: int

    def word_score(self, count):
        """log10 of a token's smoothed share of the training tokens."""
        total = float(np.log10(self.train_tokens + self.vocabulary + 1))
        return (F.log10(count + 1) if isinstance(count, Column) else np.log10(count + 1)) - total


def learn_model(documents: DataFrame, learn: str) -> ByteModel:
    """Learn from the texts marked ``learn``; the tables cover the n-grams of all."""
    counts = kept(count_keys(documents, learn), "counts")
    grams, words = (counts.filter(F.col("is_word") == is_word).select("key", "n") for is_word in (False, True))
    words = words.filter("n > 0")
    texts = F.sum(F.when(F.col("key") == END_WORD, F.col("n")))
    tokens, vocabulary, texts = words.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.coalesce(texts, F.lit(0))).first()
    return ByteModel(kept(context_tree(grams), "grams"), words, tokens, vocabulary, texts)


def score_texts(documents: DataFrame, model: ByteModel) -> DataFrame:
    """Code length and unigram baseline of every text of (doc_id, text, held_out)."""
    spark = documents.sparkSession
    common = spark.sparkContext.broadcast(
        (Common.of(model.grams, "log10"), Common.of(model.words, "n")))
    tokens, vocabulary, texts = model.train_tokens, model.vocabulary, model.train_texts

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, words = common.value
        of_word = ByteModel(None, None, tokens, vocabulary, texts).word_score
        row = TaskContext.get().partitionId() << 33
        schema = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("held_out", pa.bool_()),
                            *[(c, pa.int64()) for c in ("n_tokens", "n_bytes", "n_known")],
                            ("base_score", pa.float64()), ("score", pa.float64()),
                            ("is_word", pa.bool_()), ("key", pa.int64())])

        def out(size: int, **columns) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [columns.get(f.name, pa.nulls(size, f.type)) for f in schema], schema=schema)

        for batch in small_batches(batches):
            size = len(batch)
            n_tokens, n_bytes = np.ones(size, np.int64), np.zeros(size, np.int64)
            known = np.full(size, int(texts > 0))
            base, total = np.full(size, of_word(texts)), np.zeros(size)
            for found, rows, words_here, word_rows in ngrams(batch.column("text")):
                values, here = grams.find(found)
                n_bytes += np.bincount(rows, minlength=size)
                total += np.bincount(rows, values, size)
                counts, word_here = words.find(words_here)
                n_tokens += np.bincount(word_rows, minlength=size)
                known += np.bincount(word_rows[word_here], minlength=size)
                base += np.bincount(word_rows[word_here], of_word(counts[word_here]), size)
                for is_word, keys, where in ((False, found[~here], rows[~here]),
                                             (True, words_here[~word_here], word_rows[~word_here])):
                    if len(keys):
                        yield out(len(keys), row=pa.array(row + where), key=pa.array(keys),
                                  is_word=pa.array(np.full(len(keys), is_word)))
            yield out(size, row=pa.array(row + np.arange(size)), doc_id=batch.column("doc_id"),
                      held_out=batch.column("held_out"), n_tokens=pa.array(n_tokens), n_bytes=pa.array(n_bytes),
                      n_known=pa.array(known), base_score=pa.array(base), score=pa.array(total))
            row += size

    parts = kept(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "held_out")
                 .mapInArrow(tidy(score), PARTS), "scores")
    rare = parts.filter("key is not null").select("row", "is_word", "key")
    rare_grams = rare.filter("not is_word").join(model.grams, "key").select("row", "log10")
    count = F.coalesce("n", F.lit(0))
    rare_words = rare.filter("is_word").join(model.words, "key", "left").select("row", count.alias("n"))
    nothing = [F.lit(None).cast(t).alias(c) for c, t in (("doc_id", "long"), ("held_out", "boolean"),
                                                         ("n_tokens", "long"), ("n_bytes", "long"))]
    every = (parts.filter("key is null").drop("is_word", "key")
             .unionByName(rare_grams.select("row", *nothing, F.lit(0).alias("n_known"), F.lit(0.0).alias("base_score"),
                                            F.col("log10").alias("score")))
             .unionByName(rare_words.select("row", *nothing, (F.col("n") > 0).cast("int").alias("n_known"),
                                            model.word_score(F.col("n")).alias("base_score"),
                                            F.lit(0.0).alias("score"))))
    return (every.groupBy("row").agg(
        *[F.max(c).alias(c) for c in ("doc_id", "held_out", "n_tokens", "n_bytes")],
        *[F.sum(c).alias(c) for c in ("n_known", "base_score", "score")])
        .select("doc_id", "held_out", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
                "base_score", "score", "n_bytes",
                (-F.col("score") * float(np.log2(10)) / F.col("n_bytes")).alias("bits_per_byte")))


def scored_documents(documents: DataFrame) -> DataFrame:
    """Score every document, learning from six sevenths of them."""
    rows = documents.select("doc_id", "text", in_fold("doc_id", 7, 2).alias("held_out")
                            ).withColumn("learn", ~F.col("held_out"))
    return score_texts(rows, learn_model(rows, "learn"))


def scored_documents_query(spark: SparkSession, tables: str) -> DataFrame:
    """Code length and unigram baseline of all documents."""
    return scored_documents(read(spark, tables, "documents"))
