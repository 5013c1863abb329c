"""Each corpus operator against a brute-force version, a round trip or held-out labels."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from keyedflow.llm import (components, decontamination, fingerprints, jaccard, languages, mixing, packing,
                           quality, repeats, subwords, toxicity)

SHAPE = "doc_id long, text string, lang string, source string, n_chars long"


def words(chance: random.Random, n: int) -> str:
    return " ".join("".join(chance.choices("abcdefgh", k=chance.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Made-up texts: copies, near copies, shared passages, and odd ones."""
    chance = random.Random(5)
    base = [words(chance, n) for n in (300, 300, 120, 40, 7)]
    passage = words(chance, 90)
    out = dict(enumerate(base))
    out |= {10: base[0], 11: base[0].upper(), 12: base[0] + " one more word", 13: base[1][:-40] + words(chance, 5)}
    out |= {20: words(chance, 50) + " " + passage, 21: passage + " " + words(chance, 60), 22: passage[3:] + "!"}
    out |= {30: None, 31: "", 32: " \n\t ", 33: "é", 34: "a b", 35: "A B", 36: "ab " * 3000, 37: "日本語 テキスト",
            38: words(chance, 30_000), 39: " x\x1fy"}
    return out


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, "en", None, None) for i, t in texts.items()]
    return spark.createDataFrame(rows, SHAPE).repartition(5)


def lowered(text: str | None) -> list[bytes]:
    plain = (text or "").encode()
    return re.findall(rb"[^\x20\x09-\x0D]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), plain))


def shingles(text: str | None) -> set:
    found = lowered(text)
    return {tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def alike(a: set, b: set) -> float:
    return len(a & b) / len(a | b) if a | b else 1.0


def test_fingerprints_estimate_the_overlap_with_the_spliced_text(documents, texts):
    rows = {r.doc_id: r for r in fingerprints.spliced_fingerprints(documents).collect()}
    order = sorted(texts)
    assert sorted(rows) == order
    for doc, after in zip(order, order[1:] + order[:1], strict=True):
        text, following, row = texts[doc] or "", texts[after] or "", rows[doc]
        edited = text[:len(text) - len(text) // 2] + following[:len(text) // 2]
        assert row.n_chars == len(text)
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert abs(row.near_edited - alike(shingles(text), shingles(edited))) < 0.15
        assert abs(row.near_next - alike(shingles(text), shingles(following))) < 0.15
    assert rows[0].fingerprint == rows[10].fingerprint == rows[11].fingerprint
    assert fingerprints.likeness(rows[0].fingerprint, rows[12].fingerprint) > 0.85
    assert fingerprints.likeness("", rows[0].fingerprint) == 0.0


@pytest.mark.parametrize("bits", [1, 7, 8, 13, 16, 17, 31])
def test_packed_ids_come_back_from_any_slice(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 999).astype(np.uint32)
    packed = packing.pack_ids(ids, bits)
    assert len(packed) == (999 * bits + 7) // 8
    for start, end in ((0, 999), (0, 0), (5, 6), (17, 998)):
        assert np.array_equal(packing.unpack_ids(packed, bits, start, end), ids[start:end])


def test_packed_corpus_equals_the_tokenizer(spark, documents, texts):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(packing.word_tokenizer())
    path = packing.fresh_path(spark, "tokens")
    packing.write_tokens(documents, path, packing.word_tokenizer())
    rows = {r.doc_id: r for r in packing.read_documents(spark, path).collect()}
    whole, start = [], 0
    for doc in sorted(texts):
        ids = [*plain.encode(texts[doc] or "", add_special_tokens=False).ids, packing.END_ID]
        assert (rows[doc].start, rows[doc].n_tokens) == (start, len(ids))
        assert rows[doc].ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        whole, start = whole + ids, start + len(ids)
    for a, b in ((0, 10), (777, 2000), (start - 3, start)):
        assert packing.read_slice(spark, path, a, b).tolist() == whole[a:b]


@pytest.mark.parametrize("text", ["it's Don'T, x9y; ...", "é≠ <|endoftext|>. a<|endoftext|>", "İß,ﬁ! ½. ²;",
                                  "a b\x0bc", "…,x", "ΑΣ. ΑΣ,"])
def test_word_encoder_equals_the_tokenizer_on_odd_words(text):
    encoder = packing.WordEncoder(packing.word_tokenizer(), most_words=3)
    for _ in range(2):
        ids, counts = encoder.encode(pa.array([text, "", text]))
        want = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert ids.tolist() == want * 2 and counts.tolist() == [len(want), 0, len(want)]


def test_long_texts_are_encoded_in_pieces(monkeypatch):
    monkeypatch.setattr(packing, "RUN_CHARS", 20)
    texts = ["", "one two three  four five six seven, eight", "x" * 50 + " y", "short"]
    batch = pa.RecordBatch.from_pydict({"doc_id": [1, 2, 3, 4], "text": texts})
    runs = list(packing._runs(batch))
    assert [row for _, closes in runs for row in closes if row is not None] == [0, 1, 2, 3]
    assert " ".join(p for pieces, _ in runs for p in pieces).split() == " ".join(texts).split()
    assert max(len(p) for pieces, _ in runs for p in pieces) == 50


def removed_by_force(texts: dict[int, str | None], length: int) -> dict[int, tuple]:
    seen: dict[bytes, int] = {}
    data = {i: (t or "").encode() for i, t in texts.items()}
    for t in data.values():
        for j in range(len(t) - length + 1):
            seen[t[j:j + length]] = seen.get(t[j:j + length], 0) + 1
    out = {}
    for i, t in data.items():
        gone = np.zeros(len(t) + 1, bool)
        for j in range(len(t) - length + 1):
            if seen[t[j:j + length]] > 1:
                gone[j:j + length] = True
        left = bytes(np.frombuffer(t, np.uint8)[~gone[:-1]])
        spans = int(np.count_nonzero(gone[:-1] & ~np.concatenate(([False], gone[:-2])))) if t else 0
        out[i] = (len(t), spans, left)
    return out


@pytest.mark.parametrize("most_sorted", [repeats.SORTED_CONTEXTS, 1])
def test_repeated_passages_go_byte_by_byte(documents, texts, monkeypatch, most_sorted):
    monkeypatch.setattr(repeats, "SORTED_CONTEXTS", most_sorted)  # 1: all edges are counted, none sorted
    small = {i: t for i, t in texts.items() if i != 38}
    got = {r.doc_id: (r.n_bytes, len(r.removed), bytes(r.kept)) for r in
           repeats.without_repeats(documents.filter("doc_id != 38")).collect()}
    assert got == removed_by_force(small, repeats.LENGTH)


def test_suffixes_sort_like_their_bytes():
    chance = np.random.default_rng(3)
    data = chance.integers(97, 99, 3000).astype(np.uint8)
    data[1500:2500] = data[:1000]
    starts, groups = np.arange(0, 2500, 5), np.repeat([0, 4], 250)
    order = repeats.sort_suffixes(data, repeats.prefix_hashes(data), starts, groups)
    key = [(g, data[s:s + repeats.LENGTH].tobytes()) for s, g in zip(starts, groups, strict=True)]
    assert [key[i] for i in order] == sorted(key)


def test_similar_documents_equal_all_pairs(documents, texts):
    sets = {i: shingles(t) for i, t in texts.items()}
    smallest = {i: i for i in texts}
    for _ in texts:
        for a, b in itertools.combinations(texts, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.similar_documents(documents).collect()}
    assert got == {i: (len(sets[i]), smallest[i]) for i in texts}


def test_lengthened_copies_are_linked(spark):
    chance = random.Random(12)
    texts = {}
    for size, percent in itertools.product((94, 284, 504), (5, 11, 12, 14, 20, 25, 30)):
        base = words(chance, size)
        texts |= {len(texts): base, len(texts) + 1: f"{base} {words(chance, size * percent // 100)}"}
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    test_similar_documents_equal_all_pairs(rows, texts)


def test_large_groups_of_near_copies_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "SMALL_GROUP", 2)  # every group goes through its hub
    chance = random.Random(8)
    base = words(chance, 100).split()
    texts = {}
    for i in range(60):
        own = list(base)
        for place in chance.sample(range(100), i % 5):
            own[place] = f"w{i}x{place}"
        texts[i] = " ".join(own)
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    test_similar_documents_equal_all_pairs(rows, texts)


def test_rows_without_an_id_of_their_own_are_removed_too(spark, tmp_path):
    chance = random.Random(14)
    a, b, c, d, item = (words(chance, n) for n in (60, 60, 60, 60, 30))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(3, a), (None, a), (None, f"{a} more"), (5, b), (5, b), (None, c), (7, d), (7, item), (None, f"{item} x y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = corpus_pipeline.without_near_copies(spark, docs, str(tmp_path))
    assert sorted(map(repr, map(tuple, left.collect()))) == sorted(map(repr, [
        (3, a), (5, b), (None, c), (7, d), (7, item)]))
    left = corpus_pipeline.without_benchmark(spark, docs, str(tmp_path))
    assert sorted(map(repr, map(tuple, left.collect()))) == sorted(map(repr, rows[:7]))
    found = jaccard.similar_documents(docs.limit(2)).collect()
    assert [r.component_id for r in found] == [3, 3]


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    found = components.components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.id: r.component for r in found} == (
        {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 140)})


def test_contaminated_documents_are_found_despite_changed_words(spark):
    chance = random.Random(9)
    items = [words(chance, n) for n in (16, 40, 59)]
    changed = items[1].split()
    changed[::7] = ["other"] * len(changed[::7])
    rows = [(1, f"{words(chance, 80)} {items[0]}, {words(chance, 9)}"), (2, " ".join(changed)),
            (3, items[2].upper().replace(" ", " - ")), (4, words(chance, 500)), (5, None), (6, ""),
            (7, " ".join(items[2].split()[:12]) + words(chance, 30))]
    benchmark = [*enumerate(items), (8, None), (9, "two words"), (None, items[0])]
    found = decontamination.contaminated(
        spark.createDataFrame(rows, "doc_id long, text string").withColumn("seed", F.lit("own")),
        spark.createDataFrame(benchmark, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(1, 0), (2, 1), (3, 2)]


def test_long_copied_runs_contaminate_whatever_their_share(spark):
    chance = random.Random(10)
    item = words(chance, 200).split()
    gapped = item[50:74]
    gapped[12] = "other"  # 12 words, a changed one and 11 words
    rows = [(i, " ".join([words(chance, 40), *part, words(chance, 40)])) for i, part in
            enumerate([item[:29], item[100:113], item[100:112], gapped, item[187:]])]
    found = decontamination.contaminated(spark.createDataFrame(rows, "doc_id long, text string"),
                                         spark.createDataFrame([(1, " ".join(item))], "item_id long, text string"))
    assert {r.doc_id: r.words_found for r in found.collect()} == {0: 29, 1: 13, 4: 13}


def test_rare_languages_are_learnt_from_all_their_documents(spark):
    chance = random.Random(6)
    common, rare = ([words(chance, 1) for _ in range(300)] for _ in range(2))  # words of two made-up languages
    rows = [(i, " ".join(chance.choices(common, k=30)), "aa") for i in range(4000)]
    rows += [(i, " ".join(chance.choices(rare, k=30)), "bb") for i in range(4000, 4100)]
    filters = languages.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), 200)
    shares = filters.shares(pa.array([" ".join(chance.choices(rare, k=30)) for _ in range(50)]))
    assert shares[:, filters.languages.index("bb")].min() > 0.7


def held_out(spark, folder: str, found, label: str) -> list[tuple]:
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    return found.join(labels, "doc_id").filter(f"held_out and {label} is not null").select(label, "predicted").collect()


def test_classifiers_on_held_out_documents(spark, sf001):
    folder = os.path.join(os.path.dirname(sf001), "sf0.1")
    rows = held_out(spark, folder, quality.scored_documents_query(spark, folder), "quality")
    assert np.mean([a == b for a, b in rows]) > 0.98
    rows = held_out(spark, folder, toxicity.scored_documents_query(spark, folder), "toxic")
    assert np.mean([b for a, b in rows if a]) > 0.85 and np.mean([b for a, b in rows if not a]) < 0.02
    documents = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    rows = languages.identified_documents(documents).join(documents, "doc_id").filter("held_out").select(
        "lang", "lang_pred").collect()
    assert np.mean([a == b for a, b in rows]) > 0.99


def test_training_in_a_task_gives_the_same_model(spark):
    chance = random.Random(8)
    known = {name: [words(chance, 1) for _ in range(40)] for name in ("aa", "bb")}
    rows = [(" ".join(chance.choices(known[name], k=20)), name) for name in known for _ in range(60)]
    table = spark.createDataFrame([*rows, ("no label", None), (None, "aa")], "text string, label string").repartition(5)
    here = subwords.train(subwords.bags(table, "label"))
    there = subwords.train_in_task(subwords.bag_rows(table, "label"))
    assert here.classes == there.classes == ["aa", "bb"] and np.array_equal(here.buckets, there.buckets)
    assert np.allclose(here.weights, there.weights) and np.allclose(here.bias, there.bias)
    assert subwords.train_in_task(subwords.bag_rows(table.limit(0), "label")).classes == []


def test_rates_meet_their_targets(spark, sf001):
    folder = os.path.join(os.path.dirname(sf001), "sf0.1")  # enough labels to tell the domains apart
    documents, labels = (spark.read.parquet(os.path.join(folder, f"{n}.parquet")) for n in ("documents", "labels"))
    targets = {"clean": 0.9, "junk": 0.06, "toxic": 0.04}
    rates = mixing.document_rates(documents, mixing.labelled_domains(labels), targets).toPandas()
    assert rates["rate"].between(0, 1).all() and len(rates) == documents.count()
    totals = {k: (rates[f"p_{k}"] * rates["n_tokens"] * rates["rate"]).sum() for k in targets}
    for name, share in targets.items():
        assert abs(totals[name] / sum(totals.values()) - share) < 0.02


def test_shingle_hashes_of_short_texts():
    words_, counts = jaccard.word_hashes(*next(jaccard.runs(pa.array(["a b", "A\tB", "b a", "", None])))[1:])
    found, per_row = jaccard.shingle_hashes(words_, counts)
    assert per_row.tolist() == [1, 1, 1, 0, 0] and found[0] == found[1] != found[2]


def test_rows_without_an_id_are_thinned_one_by_one(spark):
    chance = random.Random(8)

    def made(letters: str) -> str:
        return " ".join("".join(chance.choices(letters, k=4)) for _ in range(40))

    rows = [(i, made("abcd" if i % 2 else "wxyz"), None, None, None) for i in range(400)]
    rows += [(None, made("wxyz"), None, None, None) for _ in range(400)]
    table = spark.createDataFrame(rows, SHAPE).repartition(3)
    labelled = spark.createDataFrame([(i, "clean" if i % 2 else "junk") for i in range(400)], "doc_id long, domain string")
    # 200 clean texts against 600 of junk: half of the junk is to stay
    rates = mixing.document_rates(table, labelled, {"clean": 0.4, "junk": 0.6}).toPandas()
    lost = rates[rates["doc_id"].isna()]
    assert len(lost) == 400 and abs(lost["rate"] - 0.5).max() < 0.1
    assert 150 < lost["copies"].sum() < 250
    assert rates.loc[rates["doc_id"] % 2 == 1, "copies"].eq(1).all()


def test_a_target_out_of_reach_is_reported(spark):
    sized = spark.createDataFrame([(10, [1.0, 0.0]), (10, [0.0, 1.0])], "tokens long, member array<float>")
    with pytest.warns(UserWarning, match="junk"):
        mixture = mixing.fit_mixture(sized, ["clean", "junk"], {"clean": 0.2, "junk": 0.8})
    assert mixture.missed["junk"] == pytest.approx(-30)
