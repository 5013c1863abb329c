"""Context-tree scores against the definition of the weighted probability."""

from __future__ import annotations

import math
import pickle
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from keyedflow.llm import contexttree

SHAPE = "doc_id long, text string, held_out boolean, learn boolean, score string"
DEPTH = contexttree.DEPTH


def words_of(text: str | None) -> list[bytes]:
    plain = re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode())
    return re.findall(rb"[^\x20\x09-\x0D]+", plain)


def decisions(text: str | None):
    """(bytes before, latest first; bits of the byte so far; bit) for every decision of a text."""
    coded = b" ".join(words_of(text)) + b"\xff"
    for i, byte in enumerate(coded):
        before = (b"\xff" * DEPTH + coded)[i:i + DEPTH][::-1]
        bits = f"{byte:08b}"
        for k in range(8):
            yield before, bits[:k], int(bits[k])


class Tree:
    """Counts and weighted probabilities, each computed from its definition."""

    def __init__(self, texts: list[str | None]):
        self.counts: dict = {}
        self.children: dict = {}
        for text in texts:
            for decision in decisions(text):
                self.add(*decision)

    def add(self, before: bytes, bits: str, bit: int, n: int = 1) -> None:
        for depth in range(DEPTH + 1):
            self.counts.setdefault((before[:depth], bits), [0, 0])[bit] += n
            if depth < DEPTH:
                self.children.setdefault((before[:depth], bits), set()).add((before[:depth + 1], bits))

    def weighted(self, node: tuple) -> float:
        zeros, ones = self.counts.get(node, (0, 0))
        own = math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.lgamma(zeros + ones + 1) - math.log(math.pi)
        if len(node[0]) == DEPTH:
            return own
        return float(np.logaddexp(own, sum(map(self.weighted, self.children.get(node, ()))))) - math.log(2)

    def log10(self, text: str | None) -> float:
        """Each decision's probability is what adding it does to the weighted probability of all."""
        total = 0.0
        for before, bits, bit in decisions(text):
            without = self.weighted((b"", bits))
            self.add(before, bits, bit)
            total += self.weighted((b"", bits)) - without
            self.add(before, bits, bit, -1)
        return total / math.log(10)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    learnt = ["ab ba", "Abba  ab\n", "", None, "bé ab", "ab ba", "cab"]
    fresh = ["abba", " ab zz ", "", None, "\t\n", "日"]
    return [(i, t, False, True, "x") for i, t in enumerate(learnt)] + [
        (5 if i else None, t, True, False, None) for i, t in enumerate(fresh)]


@pytest.mark.parametrize("common", [1 << 20, 3, 0])
def test_scores_follow_the_definition(spark, rows, common, monkeypatch):
    monkeypatch.setattr(contexttree, "COMMON", common)
    table = spark.createDataFrame(rows, SHAPE).repartition(3)
    found = contexttree.score_texts(table, contexttree.learn_model(table, "learn")).collect()
    tree = Tree([r[1] for r in rows if r[3]])
    tokens = [w for r in rows if r[3] for w in [*words_of(r[1]), None]]
    total, size = len(tokens), len(set(tokens))
    want = []
    for doc_id, text, held_out, _, _ in rows:
        counts = [tokens.count(w) for w in [*words_of(text), None]]
        want.append((doc_id, held_out, len(counts), sum(c > 0 for c in counts), total,
                     sum(math.log10((c + 1) / (total + size + 1)) for c in counts), tree.log10(text)))
    assert len(found) == len(want)
    order = lambda r: (r[0] is None, r[0] or 0, r[1], round(r[6], 6))
    for got, expected in zip(sorted((tuple(r)[:7] for r in found), key=order), sorted(want, key=order), strict=True):
        assert got[:5] == expected[:5]
        assert got[5:] == pytest.approx(expected[5:], abs=1e-9)


def test_scores_do_not_depend_on_blocks(spark, rows, monkeypatch):
    table = spark.createDataFrame(rows, SHAPE)

    def grams() -> list:
        return contexttree.context_tree(contexttree.count_keys(table, "learn").filter("not is_word")).orderBy("key").collect()
    whole = grams()
    monkeypatch.setattr(contexttree, "BLOCK", 2)
    assert [r.key for r in grams()] == [r.key for r in whole]
    assert [r.log10 for r in grams()] == pytest.approx([r.log10 for r in whole])


def test_only_ngrams_are_shuffled_and_sent(spark):
    grams = spark.range(1000).selectExpr("id * 7919 as key", "1L as n")
    plan = contexttree.context_tree(grams)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    keys = np.arange(50_000)
    common = contexttree.Common(keys, keys + 0.5)
    sent = pickle.dumps(common)
    assert len(sent) < 17 * len(keys)
    for got, want in zip(pickle.loads(sent).find(keys), common.find(keys), strict=True):
        assert (got == want).all()


def test_pieces_of_long_texts_give_the_same_ngrams(monkeypatch):
    chance = random.Random(2)
    text = "".join(chance.choice(["ab", "c", " ", "  ", "\n", "é", "defgh" * 9]) for _ in range(4000)) + " \n" * 300
    texts = pa.array([text, None, text[:50], "", " " * 5000, "x" * 3000])

    def found() -> list:
        grams, words = {}, {}
        for g, rows, w, word_rows in contexttree.ngrams(texts):
            for gram, row in zip(g.tolist(), rows.tolist(), strict=True):
                grams.setdefault(row, []).append(gram)
            for word, row in zip(w.tolist(), word_rows.tolist(), strict=True):
                words.setdefault(row, []).append(word)
        return [grams, words]

    whole = found()
    assert [len(whole[0][i]) for i in range(6)] == [
        len(b" ".join(words_of(t))) + 1 for t in texts.to_pylist()]
    monkeypatch.setattr(contexttree, "PIECE_BYTES", 64)
    assert found() == whole


def test_without_texts_to_learn_from_every_bit_is_even(spark):
    table = spark.createDataFrame([(1, "ab", True, False, "x"), (2, None, True, False, "x")], SHAPE)
    found = contexttree.score_texts(table, contexttree.learn_model(table, "learn")).orderBy("doc_id").collect()
    assert [r.score / math.log10(2) for r in found] == pytest.approx([-24, -8])
    assert [(r.base_score, r.train_tokens, r.n_known) for r in found] == [(0.0, 0, 0)] * 2
    empty = table.limit(0)
    assert contexttree.score_texts(empty, contexttree.learn_model(empty, "learn")).count() == 0


def test_unseen_documents_are_coded_in_few_bits(spark, sf001):
    found = contexttree.scored_documents_query(spark, sf001).toPandas()
    unseen = found[found["held_out"]]
    assert unseen["n_bytes"].sum() * 2.3 > -unseen["score"].sum() / math.log10(2)
    assert found["bits_per_byte"].min() > 0
