"""Token ids as fixed-width packed blocks, and reading them back.

An encoded corpus is a Parquet folder with one row per block of whole
documents, in ascending id order.  ``payload`` holds the block's token ids,
each in the fewest bits that fit the vocabulary, little-endian and without
gaps; id i of a block starts at bit ``i * bits``, so any slice of a block can
be unpacked with numpy alone.  ``token_ends`` says where each document ends.

part        id of the first document of the block's part; parts and blocks
            sort by (part, block)
block       number of the block in its part
doc_ids     documents of the block
token_ends  running number of tokens after each document, within the block
part_start  tokens of the part before this block
n_tokens    tokens of the block
bits        width of an id
payload     the packed ids

A null text is an empty one and has only the end id.  Documents with one id
follow each other in text order; a null id comes first.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyedflow.llm.ordering import LOWEST
from keyedflow.llm.tables import read
from keyedflow.llm.textbytes import small_batches
from keyedflow.session import fresh_path

BLOCK_TOKENS = 1 << 16
RUN_CHARS = 1 << 20  # text encoded at a time
BLANK = re.compile(r"[\t-\r ]")
WORD_VOCABULARY = "word_bpe_49k.json"
END_ID = 1

BLOCKS = ("part long, block int, doc_ids array<long>, token_ends array<long>, part_start long, "
          "n_tokens long, bits int, payload binary")


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """Ids as little-endian fields of ``bits`` bits each."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    packed = []
    for start in range(0, len(ids), 1 << 16):  # a multiple of 8 ids fills whole bytes
        run = ids[start:start + (1 << 16)].astype(np.uint32)
        spread = (run[:, None] >> np.arange(bits, dtype=np.uint32)) & np.uint32(1)
        packed.append(np.packbits(spread.astype(np.uint8).reshape(-1), bitorder="little").tobytes())
    return b"".join(packed)


def unpack_ids(payload: bytes, bits: int, start: int, end: int) -> np.ndarray:
    """Ids start to end (exclusive) of a packed block, reading only their bytes."""
    if end <= start:
        return np.zeros(0, np.uint32)
    first = start * bits
    raw = np.frombuffer(payload, np.uint8)[first // 8:(end * bits + 7) // 8]
    if bits in (8, 16, 32):
        return raw.view(f"<u{bits // 8}").astype(np.uint32)
    flat = np.unpackbits(raw, bitorder="little")[first % 8:first % 8 + (end - start) * bits]
    weights = np.uint32(1) << np.arange(bits, dtype=np.uint32)
    return (flat.reshape(-1, bits) * weights).sum(axis=1, dtype=np.uint32)


class WordEncoder:
    """Encodes texts word by word, keeping the ids of words already seen.

    Only for tokenizers that drop white space and never join what it parts:
    their ids for a text are those of its words in turn.  ASCII punctuation
    after a letter or digit must be a token boundary too, and case must not
    matter, so that ``Word,`` and ``word`` share an entry.  The table of words
    is emptied when it reaches its limit, so memory stays bounded.
    """

    STEM_AND_ENDING = r"^(?P<stem>[^<]*[A-Za-z0-9À-ÖØ-öø-įı-ɏ])(?P<ending>[!-&(-/:-@\[-`{-~]+)$"

    def __init__(self, path: str, most_words: int = 400_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.bits = max(1, (self.tokenizer.get_vocab_size() - 1).bit_length())
        self.most_words = most_words
        # normalized words of letters alone can skip the tokenizer's patterns
        self.letters = Tokenizer(self.tokenizer.model)
        self.letters.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        probe = ["straße", "été", "the", "qzxv", "слово"]
        if self._encode(self.letters, probe)[0].tolist() != self._encode(self.tokenizer, probe)[0].tolist():
            self.letters = self.tokenizer
        self._clear()

    def _clear(self) -> None:
        self.slots: dict[str, int] = {}
        self.ids, self.sizes = np.zeros(0, np.uint32), np.zeros(0, np.int64)

    @staticmethod
    def _encode(tokenizer, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all words in a row, number of ids of each)."""
        found = tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False)
        return (np.array(found.ids, np.uint32),
                np.bincount(np.array(found.word_ids, np.int64), minlength=len(words)))

    def _learn(self, words: list[str]) -> None:
        letters = [w for w in words if w.isalpha()]
        normal = letters
        if letters and self.tokenizer.normalizer is not None:
            normal = self.tokenizer.normalizer.normalize_str(" ".join(letters)).split(" ")
        plain = {w: n for w, n in zip(letters, normal, strict=True) if n.isalpha()}
        rest = [w for w in words if w not in plain]
        for tokenizer, names, forms in ((self.letters, list(plain), list(plain.values())),
                                        (self.tokenizer, rest, rest)):
            if names:
                ids, sizes = self._encode(tokenizer, forms)
                self.slots.update(zip(names, range(len(self.slots), len(self.slots) + len(names)), strict=True))
                self.ids, self.sizes = np.append(self.ids, ids), np.append(self.sizes, sizes)

    def _find(self, words: pa.Array) -> np.ndarray:
        """Places of the words in the table, which learns the new ones."""
        words = words.dictionary_encode()
        names = words.dictionary.to_pylist()
        self._learn([w for w in names if w not in self.slots])
        places = np.fromiter(map(self.slots.__getitem__, names), np.int64, len(names))
        return places[words.indices.to_numpy()]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts in a row, number of ids of each)."""
        if len(self.slots) > self.most_words:
            self._clear()
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        names = words.dictionary
        parts = pc.extract_regex(names, self.STEM_AND_ENDING)
        stems = pc.coalesce(pc.struct_field(parts, "stem"), names)
        any_case = pc.and_(pc.string_is_ascii(stems), pc.invert(pc.match_substring(stems, "<")))
        stems = self._find(pc.if_else(any_case, pc.ascii_lower(stems), stems))
        endings = self._find(pc.coalesce(pc.struct_field(parts, "ending"), pa.scalar("")))
        ids, sizes = _gather(self.ids, self.sizes, np.column_stack((stems, endings)).reshape(-1))
        ids, sizes = _gather(ids, sizes.reshape(-1, 2).sum(axis=1), words.indices.to_numpy())
        ends = np.concatenate(([0], np.cumsum(sizes)))
        bounds = np.concatenate(([0], np.cumsum(pc.list_value_length(split).to_numpy())))
        return ids, np.diff(ends[bounds])


def _gather(values: np.ndarray, sizes: np.ndarray, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chosen runs of ``values``, which holds runs of the given sizes in a row: (values, sizes)."""
    starts, chosen = np.cumsum(sizes) - sizes, sizes[runs]
    ends = np.cumsum(chosen)
    return values[np.arange(chosen.sum()) + np.repeat(starts[runs] - ends + chosen, chosen)], chosen


_encoders: dict[str, WordEncoder] = {}


def _encoder(path: str) -> WordEncoder:
    """One per Python worker, so later tasks find the words of earlier ones."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def _pieces(text: str) -> Iterator[str]:
    """A text cut at white space into pieces of about ``RUN_CHARS`` or one word."""
    start = 0
    while len(text) - start > RUN_CHARS:
        space = BLANK.search(text, start + RUN_CHARS)
        if space is None:
            break
        yield text[start:space.start()]
        start = space.end()
    yield text[start:]


def _runs(batch: pa.RecordBatch) -> Iterator[tuple[list[str], list[int | None]]]:
    """Pieces of the batch's texts, about ``RUN_CHARS`` at a time, with the place of each text that ends."""
    pieces, closes, size = [], [], 0
    for row, text in enumerate(batch.column("text")):
        for piece in _pieces(text.as_py()):
            if size + len(piece) > RUN_CHARS and pieces:
                yield pieces, closes
                pieces, closes, size = [], [], 0
            pieces.append(piece)
            closes.append(None)
            size += len(piece)
        closes[-1] = row
    if pieces:
        yield pieces, closes


def _blocks(tokenizer: str, end_id: int) -> Callable:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer)
        bits = max(encoder.bits, end_id.bit_length())
        end = np.array([end_id], np.uint32)
        part, block, done = None, 0, 0
        ids, held, ends, n_held = [], [], [], 0

        def out() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([{
                "part": part, "block": block, "doc_ids": ids, "token_ends": ends,
                "part_start": done, "n_tokens": n_held, "bits": bits,
                "payload": pack_ids(np.concatenate(held), bits)}], schema=ARROW_BLOCKS)

        for batch in small_batches(batches):
            doc_ids = batch.column("doc_id").to_pylist()
            for pieces, closes in _runs(batch):
                found, counts = encoder.encode(pa.array(pieces, pa.large_string()))
                for tokens, row in zip(np.split(found, np.cumsum(counts)[:-1]), closes, strict=True):
                    held.append(tokens)
                    n_held += len(tokens)
                    if row is None:
                        continue
                    part = doc_ids[row] if part is None else part
                    held.append(end)
                    n_held += 1
                    ids.append(doc_ids[row])
                    ends.append(n_held)
                    if n_held >= BLOCK_TOKENS:
                        yield out()
                        block, done = block + 1, done + n_held
                        ids, held, ends, n_held = [], [], [], 0
        if ids:
            yield out()

    return encode


ARROW_BLOCKS = pa.schema([
    ("part", pa.int64()), ("block", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
    ("token_ends", pa.list_(pa.int64())), ("part_start", pa.int64()), ("n_tokens", pa.int64()),
    ("bits", pa.int32()), ("payload", pa.binary())])


def write_tokens(documents: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Encode every text and write the packed blocks under ``path``.

    ``tokenizer`` is the file of a tokenizer that drops white space (see
    ``WordEncoder``), readable on every executor.  The texts are sorted by id
    over the whole cluster; each task packs its range on its own.
    """
    (documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(LOWEST)).alias("doc_id"),
                      F.coalesce("text", F.lit("")).alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(_blocks(tokenizer, end_id), BLOCKS).write.parquet(path))


def read_blocks(spark: SparkSession, path: str) -> DataFrame:
    """The blocks with ``start``, the number of tokens in all blocks before.

    Only the size of each part is summed in one task and broadcast: one small
    row per writing task, so at most ``spark.sql.shuffle.partitions`` rows.
    """
    blocks = spark.read.schema(BLOCKS).parquet(path)
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    return (blocks.join(F.broadcast(starts), "part")
            .withColumn("start", F.col("before") + F.col("part_start")).drop("before"))


def read_slice(spark: SparkSession, path: str, start: int, end: int) -> np.ndarray:
    """Token ids start to end (exclusive) of the corpus; reads only the blocks they are in."""
    found = (read_blocks(spark, path)
             .filter((F.col("start") < end) & (F.col("start") + F.col("n_tokens") > start))
             .select("start", "n_tokens", "bits", "payload").orderBy("start").collect())
    return np.concatenate([np.zeros(0, np.uint32)] + [
        unpack_ids(b.payload, b.bits, max(0, start - b.start), min(b.n_tokens, end - b.start))
        for b in found])


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Per document: its place among all tokens, its length and a checksum of its ids."""
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for b in batch.to_pylist():
                ids = unpack_ids(b["payload"], b["bits"], 0, b["n_tokens"]).astype("<u4")
                ends = b["token_ends"]
                starts = [0, *ends[:-1]]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array([None if d == LOWEST else d for d in b["doc_ids"]], pa.int64()),
                    "start": pa.array([b["start"] + s for s in starts], pa.int64()),
                    "n_tokens": pa.array([e - s for s, e in zip(starts, ends, strict=True)], pa.int64()),
                    "ids_crc32": pa.array([zlib.crc32(ids[s:e].tobytes())
                                           for s, e in zip(starts, ends, strict=True)], pa.int64())})

    return read_blocks(spark, path).mapInArrow(
        unpack, "doc_id long, start long, n_tokens long, ids_crc32 long")


def encoded_documents(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Write the packed corpus to the shared folder and list its documents from there."""
    path = fresh_path(documents.sparkSession, "tokens")
    write_tokens(documents, path, tokenizer)
    return read_documents(documents.sparkSession, path)


def word_tokenizer() -> str:
    """The word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], WORD_VOCABULARY)


def encoded_documents_query(spark: SparkSession, tables: str) -> DataFrame:
    """Encode all documents with the word-level vocabulary and read them back."""
    return encoded_documents(read(spark, tables, "documents"), word_tokenizer())
