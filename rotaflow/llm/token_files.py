"""Token ids in compact files: canonical Huffman codes in independent blocks.

The code of an id comes from its count in the whole corpus and has a bounded
length, so one table decodes every token in one look-up. A file is Parquet
with a row for each block: some whole documents in ascending doc_id order, the
coded bits, and the bit offset of every 64th token. These checkpoints let a
reader start anywhere in a block and decode all stretches of it at once.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rotaflow.llm.bpe import PlainText, Remembered, byte_letters, runs

MAX_BITS = 20
STRIDE = 64                # tokens between checkpoints
BLOCK_TOKENS = 1 << 17     # a block is closed once it has as many
REMEMBERED = 400_000       # runs of text, and words in them, whose ids a task keeps at hand
SLICE = 500                # texts encoded before they leave the process
_BLOCKS = ("start long, doc_ids array<long>, sizes array<int>, n_tokens long, bits binary, checkpoints binary")


class LibraryEncoder:
    """Encodes texts with the tokenizers library, each word of plain texts once.

    Other texts go to the library as they are.
    """

    def __init__(self, content: str):
        self._plain, self._tokenizer = PlainText(json.loads(content)), Tokenizer.from_str(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokens_of = self._tokenizer.model.tokenize
        self._letters = byte_letters()
        self._known = Remembered(self._encode_run, REMEMBERED)

    def _encode_run(self, run: str) -> bytes:
        words = [run] if run.isalpha() else self._plain.words(run)
        if words != [run]:
            return b"".join([self._known[w] for w in words])
        word = run if run.isascii() and run.isprintable() else "".join([self._letters[b] for b in run.encode()])
        return b"".join([t.id.to_bytes(4, "little") for t in self._tokens_of(word)])

    def encode(self, text: str) -> bytes:
        """Packed little-endian unsigned 32-bit ids of a whole text."""
        lowered = self._plain.lowered(text)
        if lowered is None:
            return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return b"".join(map(self._known.__getitem__, runs(lowered)))


@lru_cache(2)
def library_encoder(content: str) -> LibraryEncoder:
    """The encoder of a vocabulary file's content, built once in each process."""
    return LibraryEncoder(content)


def code_lengths(counts: np.ndarray) -> np.ndarray:
    """Bits of each symbol's Huffman code, ``MAX_BITS`` at most; 0 for symbols that don't occur."""
    symbols = np.flatnonzero(counts)
    weights = counts[symbols].astype(np.int64)
    lengths = np.zeros(len(counts), np.uint8)
    if len(symbols) < 2:
        lengths[symbols] = 1
        return lengths
    while True:
        heap = [(int(w), i) for i, w in enumerate(weights)]
        heapq.heapify(heap)
        parents = np.zeros(2 * len(weights) - 1, np.int64)
        for node in range(len(weights), len(parents)):
            (a, i), (b, j) = heapq.heappop(heap), heapq.heappop(heap)
            parents[i] = parents[j] = node
            heapq.heappush(heap, (a + b, node))
        depth = np.zeros(len(parents), np.int64)
        for node in range(len(parents) - 2, -1, -1):
            depth[node] = depth[parents[node]] + 1
        if depth.max() <= MAX_BITS:
            lengths[symbols] = depth[:len(weights)]
            return lengths
        weights = (weights + 1) // 2  # flatter weights give a flatter tree


class HuffmanCode:
    """A canonical code, fully given by the code lengths of its symbols."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths
        symbols = np.flatnonzero(lengths)
        symbols = symbols[np.argsort(lengths[symbols], kind="stable")]
        spans = np.int64(1) << (MAX_BITS - lengths[symbols].astype(np.int64))
        starts = np.cumsum(spans) - spans
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[symbols] = (starts >> (MAX_BITS - lengths[symbols].astype(np.int64))).astype(np.uint64)
        self._symbol = np.zeros(1 << MAX_BITS, np.uint32)
        self._symbol[:spans.sum()] = np.repeat(symbols, spans)

    def encode(self, ids: np.ndarray) -> tuple[bytes, bytes]:
        """The coded bits in big-endian words, and the bit offset of every ``STRIDE``-th token."""
        if not len(ids):
            return b"", b""
        sizes = self.lengths[ids].astype(np.int64)
        ends = np.cumsum(sizes)
        at = ends - sizes
        placed = self.codes[ids] << (64 - sizes - (at & 31)).astype(np.uint64)
        word = at >> 5
        firsts = np.flatnonzero(np.diff(word, prepend=-1))
        joined = np.bitwise_or.reduceat(placed, firsts)
        words = np.zeros((int(ends[-1]) >> 5) + 3, np.uint32)
        words[word[firsts]] |= (joined >> np.uint64(32)).astype(np.uint32)
        words[word[firsts] + 1] |= joined.astype(np.uint32)
        return words.astype(">u4").tobytes(), at[::STRIDE].astype("<u4").tobytes()

    def decode(self, bits: bytes, checkpoints: bytes, n_tokens: int) -> np.ndarray:
        """All ids of a block, stretch by stretch side by side."""
        words = np.frombuffer(bits, ">u4").astype(np.uint64)
        pairs = (words[:-1] << np.uint64(32)) | words[1:] if len(words) else words
        at = np.frombuffer(checkpoints, "<u4").astype(np.int64)
        out = np.zeros((STRIDE, len(at)), np.uint32)
        for k in range(min(STRIDE, n_tokens)):
            peek = (pairs[np.minimum(at >> 5, len(pairs) - 1)] >> (64 - MAX_BITS - (at & 31)).astype(np.uint64)) & np.uint64((1 << MAX_BITS) - 1)
            out[k] = self._symbol[peek]
            at = at + self.lengths[out[k]]
        return out.T.reshape(-1)[:n_tokens]


def _blocks(batches: Iterator[pd.DataFrame], code: HuffmanCode, start: int) -> Iterator[pd.DataFrame]:
    ids, docs, held, unpack = [], [], 0, zstandard.ZstdDecompressor().decompress

    def closed() -> pd.DataFrame:
        joined = np.concatenate(ids)
        bits, checkpoints = code.encode(joined)
        return pd.DataFrame({"start": [start], "doc_ids": [docs], "sizes": [[len(x) for x in ids]],
                             "n_tokens": [len(joined)], "bits": [bits], "checkpoints": [checkpoints]})

    for batch in batches:
        for doc_id, packed in zip(batch["doc_id"].astype("Int64"), batch["ids"]):
            ids.append(np.frombuffer(unpack(packed), "<u4"))
            docs.append(None if doc_id is pd.NA else int(doc_id))
            held += len(ids[-1])
            if held >= BLOCK_TOKENS:
                yield closed()
                start, ids, docs, held = start + held, [], [], 0
    if ids:
        yield closed()


def write_token_files(docs: DataFrame, vocabulary_file: str, end_id: int, path: str) -> None:
    """Encode whole texts, end each with ``end_id`` and write the ids below ``path``, which must not exist.

    ``path/blocks`` holds the documents in ascending doc_id order (rows without
    an id first, repeated ones side by side), ``path/code`` the length of each
    id's code. Null and blank texts are written as their end id.
    """
    spark = docs.sparkSession
    with open(vocabulary_file, encoding="utf-8") as f:  # a few MB, sent to each executor once
        content = spark.sparkContext.broadcast(f.read())
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own, pack = library_encoder(content.value), zstandard.ZstdCompressor(1).compress
        for batch in batches:
            for at in range(0, len(batch), SLICE):
                rows = batch.iloc[at:at + SLICE]
                yield pd.DataFrame({"doc_id": rows["doc_id"], "ids": [pack(own.encode(t) + end) for t in rows["text"]]})

    ids = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")).repartitionByRange("doc_id")
           .sortWithinPartitions("doc_id").mapInPandas(encode, "doc_id long, ids binary").checkpoint())

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts, unpack = np.zeros(0, np.int64), zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for at in range(0, len(batch), SLICE):
                ids = np.frombuffer(b"".join(map(unpack, batch["ids"].iloc[at:at + SLICE])), "<u4")
                more = np.bincount(ids, minlength=len(counts))
                more[:len(counts)] += counts
                counts = more
        found = np.flatnonzero(counts)
        yield pd.DataFrame({"id": found, "n": counts[found]})
        yield pd.DataFrame({"id": [-1 - TaskContext.get().partitionId()], "n": [counts.sum()]})  # the partition's own total

    totals = ids.select("ids").mapInPandas(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    parts, totals = totals[totals["id"] < 0].sort_values("id", ascending=False), totals[totals["id"] >= 0]
    starts = dict(zip(-1 - parts["id"], parts["n"].cumsum() - parts["n"]))  # one number for each partition
    counts = np.zeros(int(totals["id"].max()) + 1 if len(totals) else 1, np.int64)  # one for each id of the vocabulary
    counts[totals["id"]] = totals["n"]
    lengths = code_lengths(counts)
    shared = spark.sparkContext.broadcast(lengths)

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from _blocks(batches, HuffmanCode(shared.value), int(starts.get(TaskContext.get().partitionId(), 0)))

    ids.mapInPandas(blocks, _BLOCKS).write.option("compression", "none").parquet(f"{path}/blocks")
    code = pd.DataFrame({"id": np.arange(len(lengths)), "bits": lengths.astype(int)})
    spark.createDataFrame(code, "id long, bits int").coalesce(1).write.parquet(f"{path}/code")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read files of ``write_token_files``: ``doc_id``, ``start`` (ids of all documents before) and ``ids``, packed."""
    code = spark.read.parquet(f"{path}/code").toPandas()
    lengths = np.zeros(len(code), np.uint8)
    lengths[code["id"]] = code["bits"]
    shared = spark.sparkContext.broadcast(lengths)

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = HuffmanCode(shared.value)
        for batch in batches:
            for row in batch.itertuples():
                ids = own.decode(row.bits, row.checkpoints, row.n_tokens).astype("<u4")
                ends = np.cumsum(row.sizes)
                docs = pd.array([None if x is None or x != x else int(x) for x in row.doc_ids], "Int64")
                yield pd.DataFrame({"doc_id": docs, "start": row.start + ends - row.sizes,
                                    "ids": [ids[e - n:e].tobytes() for e, n in zip(ends, row.sizes)]})

    return spark.read.parquet(f"{path}/blocks").mapInPandas(decode, "doc_id long, start long, ids binary")
