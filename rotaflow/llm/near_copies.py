"""Near copies among documents, by MinHash.

Documents are compared by their sets of five-word shingles. One pass over the
texts gives each document the minima of many universal hash functions; bands
of these minima put similar documents into common buckets. Buckets that share
documents form clusters, and every pair with a Jaccard similarity of at least
the threshold meets in one cluster. There the signatures pick the likely pairs
and the full sets confirm them, in blocks of bounded size. Connected components
of the confirmed pairs are the groups of near copies.

Exact copies (equal sets) are one node from the start, so a text that makes up
a third of all rows costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotaflow.llm.components import connected_components
from rotaflow.llm.storage import saved

SHINGLE_WORDS = 5
BANDS, BAND_ROWS = 51, 5          # a pair at 0.75 misses all bands once in a million
MINIMA = BANDS * BAND_ROWS
ESTIMATE_SLACK = 0.15             # over five standard deviations of the estimate at 0.75
BLOCK = 400                       # distinct texts of a cluster compared at once with as many
_WORDS_KEPT = 200_000             # words whose hashes a task remembers

_RNG = np.random.default_rng(20240107)
_FACTORS = _RNG.integers(0, 1 << 31, MINIMA, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _RNG.integers(0, 1 << 32, MINIMA, dtype=np.uint32)
_PLACES = _RNG.integers(0, 1 << 63, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BAND_PLACES = _RNG.integers(0, 1 << 63, (BANDS, BAND_ROWS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= _WORDS_KEPT:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


_word_hashes = _WordHashes()


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def shingle_hashes(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of a whole text.

    A-Z count as a-z; words end at ASCII white space. A text of fewer words
    than a shingle is one shingle; no words give no shingles.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(_word_hashes.__getitem__, words), np.uint64, len(words))
    size = min(SHINGLE_WORDS, len(words))
    total = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        total += hashes[k:k + len(total)] * _PLACES[k]
    return np.unique(_mixed(total))


def minima(shingles: np.ndarray) -> np.ndarray:
    """The least value of each hash function over a set of shingles."""
    x, least = (shingles >> np.uint64(32)).astype(np.uint32), None
    for start in range(0, len(x), 1024):  # pieces that stay in the processor's cache
        part = (x[None, start:start + 1024] * _FACTORS[:, None] + _SHIFTS[:, None]).min(axis=1)
        least = part if least is None else np.minimum(least, part)
    return least


def _set_id(shingles: np.ndarray) -> int:
    return xxhash.xxh64_intdigest(shingles.tobytes()) - (1 << 63)


def _signed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        sizes, sets, buckets, sketches = [], [], [], []
        for text in batch["text"]:
            shingles = shingle_hashes(text)
            sizes.append(len(shingles))
            if len(shingles):
                least = minima(shingles)
                banded = _mixed((least.reshape(BANDS, BAND_ROWS).astype(np.uint64) * _BAND_PLACES).sum(axis=1))
                sets.append(_set_id(shingles))
                buckets.append(banded.view(np.int64))
                sketches.append((least >> np.uint32(8)).astype(np.uint8).tobytes())
            else:
                sets.append(None)
                buckets.append(None)
                sketches.append(None)
        yield pd.DataFrame({"doc_id": batch["doc_id"], "n_shingles": sizes, "set_id": pd.array(sets, "Int64"),
                            "buckets": buckets, "sketch": sketches})
    _word_hashes.clear()  # the process lives on for other tasks


def _linked(threshold: float):
    percent = round(threshold * 100)

    def links(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        """Confirmed pairs between two blocks of a cluster that join what no earlier pair has joined."""
        _, first, second = key
        rows = rows.assign(shingles=[shingle_hashes(t) for t in rows["text"]])
        own = [_set_id(x) == y for x, y in zip(rows["shingles"], rows["set_id"])]  # a repeated doc_id brings other texts
        rows = rows[own].drop_duplicates("set_id")
        sets, ids, home = list(rows["shingles"]), rows["set_id"].to_numpy(), rows["block"].to_numpy()
        sketches = np.frombuffer(b"".join(rows["sketch"]), np.uint8).reshape(len(rows), MINIMA)
        others = np.flatnonzero(home == second)
        group = np.arange(len(rows))
        found = []
        for i in np.flatnonzero(home == first):
            js = others[others > i] if first == second else others
            alike = (sketches[js] == sketches[i]).sum(axis=1)
            best = np.argsort(-alike, kind="stable")
            for j in js[best[alike[best] >= (threshold - ESTIMATE_SLACK) * MINIMA]]:
                if group[i] != group[j]:
                    both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                    if 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
                        group[group == group[j]] = group[i]
                        found.append((ids[i], ids[j]))
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return links


def near_copy_groups(docs: DataFrame, threshold: float = 0.75) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``threshold`` or more.

    ``docs`` needs ``doc_id`` (integer) and ``text``; other columns are ignored.
    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest doc_id that can be reached over links, its own included) and
    ``kept`` (doc_id = component_id).

    Null texts and texts without words have no shingles and link with nothing.
    Repeated rows share their component. Rows without a doc_id can't be named:
    they link with nothing, their component is null, and they are kept.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = saved(docs.mapInPandas(
        _signed, "doc_id long, n_shingles long, set_id long, buckets array<long>, sketch binary"), "signatures")
    sets = saved(signed.where("set_id is not null and doc_id is not null").groupBy("set_id")
                 .agg(F.min("doc_id").alias("doc_id"), F.first("buckets").alias("buckets"),
                      F.first("sketch").alias("sketch")), "sets")

    members = sets.select("set_id", F.explode("buckets").alias("bucket"))
    shared = (members.groupBy("bucket").agg(F.min("set_id").alias("least"), F.max("set_id").alias("most"))
              .where("least < most").select("bucket", "least"))
    clusters = connected_components(
        members.join(shared, "bucket").where("set_id != least").select("set_id", "least").distinct(), "set_id", "least")

    clustered = saved(sets.join(clusters, sets["set_id"] == clusters["node"])
                      .select("set_id", "doc_id", "sketch", F.col("component").alias("cluster")), "clusters")
    sizes = clustered.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    placed = (clustered.join(sizes, "cluster")
              .withColumn("block", F.pmod(F.xxhash64("set_id"), F.col("blocks")))
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))))
    pairs = (docs.join(placed, "doc_id")
             .select("cluster", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"),
                     "block", "set_id", "sketch", "text")
             .groupBy("cluster", "first", "second").applyInPandas(_linked(threshold), "a long, b long"))
    groups = connected_components(pairs, "a", "b")

    named = (sets.select("set_id", "doc_id").join(groups, F.col("set_id") == F.col("node"), "left")
             .select("set_id", "doc_id", F.coalesce("component", "set_id").alias("component")))
    least = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    names = named.join(least, "component").select("set_id", "component_id")
    return (signed.select("doc_id", "n_shingles", "set_id").join(names, "set_id", "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
                    .alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
