"""Phrases whose words keep company more often than chance: counts of all word sequences, and a score.

Words get ids by frequency, so the pairs of frequent words lie close together
in the table of all pairs. A task cuts that table into square tiles. It counts
a well-filled tile in place, in a dense array, and sorts the pairs of all other
tiles. Frequent pairs then get ids by frequency in turn, and pairs of such a
pair and a word are the sequences of three words. Spark adds up what the tasks
counted.

The words and pairs that tasks know by id are bounded in number. Sequences
with rarer words are counted by their text, so nothing is lost.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from functools import cached_property
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rotaflow.llm.storage import saved

BITS = 18                  # of a word's id
MOST_PAIRS = 1 << 20       # pairs with an id of their own
TILE = 1 << 10             # ids on a tile's side
DENSE = TILE * TILE // 8   # pairs from which a tile is counted in place
SLICE = 1 << 20            # tokens counted at once
SENT = 1 << 16             # rows that leave the process at once
WORDS_HELD = 150_000       # distinct words counted before they leave the process
WORD_MARKS = 1 << 24       # marks of rarer words, by checksum
PAIR_MARKS = (1 << 26) - 5  # marks of frequent pairs, by remainder; a prime number
_BREAK, _RARE = -1, -2     # stand for the end of a piece and for words without an id
_BREAKS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r", b"\n" * 10)


def tokens(text: str | None) -> list[bytes]:
    """The lower-case words of a text in UTF-8, with ``.``, which no word holds, between its pieces."""
    return (text or "").encode().lower().translate(_BREAKS).replace(b"\n", b" . ").split()


def _sent(columns: dict) -> Iterator[pa.RecordBatch]:
    batch = pa.RecordBatch.from_pydict(columns)
    for start in range(0, len(batch), SENT):
        yield batch.slice(start, SENT)


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    for batch in batches:
        for lang, text in zip(batch.column("lang"), batch.column("text")):
            yield lang.as_py(), tokens(text.as_py())


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, Counter] = {}

    def taken() -> Iterator[pa.RecordBatch]:
        for lang, found in counts.items():
            found.pop(b".", None)
            yield from _sent({"lang": [lang] * len(found), "word": [w.decode() for w in found], "n": pa.array(found.values(), pa.int64())})
        counts.clear()

    for lang, words in _texts(batches):
        counts.setdefault(lang, Counter()).update(words)
        if sum(map(len, counts.values())) > WORDS_HELD:
            yield from taken()
    yield from taken()


def most_frequent(counts: DataFrame, most: int) -> tuple[DataFrame, DataFrame]:
    """``counts`` in two parts: at most ``most`` rows, each with a larger ``n`` than all the others, and these."""
    size = F.floor(16 * F.log2("n"))
    kept, least = 0, np.inf
    for row in counts.groupBy(size.alias("size")).count().orderBy(F.desc("size")).toLocalIterator():  # under 1,000 rows
        kept += row["count"]
        if kept > most:
            break
        least = row["size"]
    return counts.where(size >= F.lit(float(least))), counts.where(size < F.lit(float(least)))


def _marks(counts: DataFrame, mark, size: int) -> np.ndarray:
    """A table of ``size`` bits with those set that ``mark`` gives for the rows; its size doesn't depend on theirs."""
    longs = (counts.select(mark.alias("mark")).groupBy(F.floor(F.col("mark") / 64).cast("int").alias("at"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(mark % 64 as int)))").alias("bits")).toArrow())
    table = np.zeros(size // 64 + 1, "<i8")
    table[longs["at"].to_numpy()] = longs["bits"].to_numpy()
    return table.view(np.uint8)


def _marked(table: np.ndarray, mark):
    return table[mark >> 3] >> (mark & 7) & 1


def count_pairs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each pair of ids that occurs, and how often."""
    side = (1 << BITS) // TILE
    tile, found = left // TILE * side + right // TILE, []
    for dense in np.flatnonzero(np.bincount(tile) >= DENSE):
        inside = tile == dense
        cells = np.bincount(left[inside] % TILE * TILE + right[inside] % TILE)
        at = np.flatnonzero(cells)
        found.append((dense // side * TILE + at // TILE, dense % side * TILE + at % TILE, cells[at]))
        left, right, tile = left[~inside], right[~inside], tile[~inside]
    pairs, counts = np.unique(left << BITS | right, return_counts=True)
    found.append((pairs >> BITS, pairs & ((1 << BITS) - 1), counts))
    return tuple(map(np.concatenate, zip(*found)))


class Lexicon:
    """The words that have an id, and marks of the others that are frequent enough for a phrase.

    The driver holds them as columns only; each worker builds what it looks up.
    """

    def __init__(self, words: DataFrame):
        top, rest = most_frequent(words, 1 << BITS)
        self._known = top.toArrow().sort_by([("n", "descending"), ("lang", "ascending"), ("word", "ascending")])
        self._marks = _marks(rest, F.crc32(F.concat("lang", F.lit(" "), "word").cast("binary")) % WORD_MARKS, WORD_MARKS)

    @cached_property
    def langs(self) -> list[str]:
        return self._known["lang"].to_pylist()

    @cached_property
    def words(self) -> list[str]:
        return self._known["word"].to_pylist()

    @cached_property
    def ids(self) -> dict[str, dict[bytes, int]]:
        found: dict[str, dict[bytes, int]] = {}
        for i, (lang, word) in enumerate(zip(self._known["lang"].to_pylist(), self._known["word"].to_pylist())):
            found.setdefault(lang, {b".": _BREAK})[word.encode()] = i
        return found

    def read(self, lang: str, words: list[bytes]) -> np.ndarray:
        """Ids of a text's tokens, with a break at the end."""
        own = self.ids.get(lang, {b".": _BREAK})
        return np.fromiter(map(own.get, [*words, b"."], repeat(_RARE)), np.int64, len(words) + 1)

    def rare_phrases(self, lang: str, words: list[bytes], ids: np.ndarray) -> Iterator[bytes]:
        """The phrases of a text with at least one word that has no id but may be frequent enough."""
        begun = zlib.crc32(lang.encode() + b" ")
        rare = {i for i in np.flatnonzero(ids == _RARE).tolist() if _marked(self._marks, zlib.crc32(words[i], begun) % WORD_MARKS)}
        fits = lambda i: 0 <= i < len(words) and (ids[i] >= 0 or i in rare)
        for size in (2, 3):
            for start in sorted({i - back for i in rare for back in range(size)}):
                if all(fits(i) for i in range(start, start + size)):
                    yield b" ".join(words[start:start + size])


def _slices(batches: Iterator[pa.RecordBatch], lexicon: Lexicon, rare: Counter | None = None) -> Iterator[np.ndarray]:
    """The ids of many texts in a row; phrases with rare words are counted aside if asked."""
    held, size = [], 0
    for lang, words in _texts(batches):
        ids = lexicon.read(lang, words)
        if rare is not None and (ids == _RARE).any():
            rare.update((lang, phrase) for phrase in lexicon.rare_phrases(lang, words, ids))
        held.append(ids)
        size += len(ids)
        if size >= SLICE:
            yield np.concatenate(held)
            held, size = [], 0
    if held:
        yield np.concatenate(held)


def _pairs(texts: DataFrame, lexicon) -> DataFrame:
    """Counts of pairs by ``key``, and of phrases with rare words by ``lang`` and ``phrase``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rare: Counter = Counter()
        for ids in _slices(batches, lexicon.value, rare):
            known = (ids[:-1] >= 0) & (ids[1:] >= 0)
            left, right, n = count_pairs(ids[:-1][known], ids[1:][known])
            yield from _sent({"key": left << BITS | right, "lang": pa.nulls(len(n), pa.string()), "phrase": pa.nulls(len(n), pa.string()), "n": n})
            yield from _sent({"key": pa.nulls(len(rare), pa.int64()), "lang": pa.array([lang for lang, _ in rare], pa.string()),
                              "phrase": pa.array([phrase.decode() for _, phrase in rare], pa.string()), "n": pa.array(rare.values(), pa.int64())})
            rare.clear()

    return texts.mapInArrow(count, "key long, lang string, phrase string, n long").groupBy("key", "lang", "phrase").agg(F.sum("n").alias("n"))


def _triples(texts: DataFrame, lexicon, pairs) -> DataFrame:
    """Counts of three words in a row that have ids, by ``key``, where both pairs in them may be frequent."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, ranks, by_rank, marks = pairs.value
        for ids in _slices(batches, lexicon.value):
            at = np.flatnonzero((ids[:-2] >= 0) & (ids[1:-1] >= 0) & (ids[2:] >= 0))
            first, second = (ids[at + k] << BITS | ids[at + k + 1] for k in (0, 1))
            likely = (_marked(marks, first % PAIR_MARKS) & _marked(marks, second % PAIR_MARKS)).astype(bool)
            first, last = first[likely], ids[at + 2][likely]
            place = np.minimum(np.searchsorted(keys, first), max(len(keys) - 1, 0))
            ranked = keys[place] == first if len(keys) else np.zeros(len(first), bool)
            left, right, n = count_pairs(ranks[place[ranked]], last[ranked])
            others, n_others = np.unique(first[~ranked] << BITS | last[~ranked], return_counts=True)
            yield from _sent({"key": np.concatenate([by_rank[left] << BITS | right, others]), "n": np.concatenate([n, n_others])})

    return texts.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _spelled(counts: DataFrame, lexicon, size: int) -> DataFrame:
    """The texts of counted keys of ``size`` words."""

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = lexicon.value
        for batch in batches:
            keys = batch.column("key").to_numpy()
            ids = [(keys >> BITS * k & ((1 << BITS) - 1)).tolist() for k in reversed(range(size))]
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([known.langs[i] for i in ids[0]], pa.string()),
                "phrase": pa.array([" ".join([known.words[i] for i in row]) for row in zip(*ids)], pa.string()),
                "n": batch.column("n")})

    return counts.select("key", "n").mapInArrow(spell, "lang string, phrase string, n long")


def phrase_counts(docs: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """Counts of words and phrases of a corpus, for each language.

    Returns ``lang`` and ``n``, the number of all words, and a table of the
    sequences of one to three words that occur ``least`` times or more: ``lang``,
    ``phrase``, ``size`` and ``n``. Nothing is counted across ``. , ; : ! ?`` and line ends.
    Null texts are empty, and a null language is ``und``.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    words = saved(texts.mapInArrow(_count_words, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n")), "words")
    frequent = words.where(F.col("n") >= least)
    lexicon = spark.sparkContext.broadcast(Lexicon(frequent))  # 2 ** BITS words at most
    found = saved(_pairs(texts, lexicon).where(F.col("n") >= least), "pairs")
    pairs = found.where("key is not null").select("key", "n")
    by_rank = most_frequent(pairs, MOST_PAIRS)[0].toArrow().sort_by([("n", "descending"), ("key", "ascending")])["key"].to_numpy()
    ranks = np.argsort(by_rank)
    marks = _marks(pairs, F.col("key") % PAIR_MARKS, PAIR_MARKS)
    triples = _triples(texts, lexicon, spark.sparkContext.broadcast((by_rank[ranks], ranks, by_rank, marks)))
    phrases = (_spelled(pairs, lexicon, 2).unionByName(_spelled(triples.where(F.col("n") >= least), lexicon, 3))
               .unionByName(found.where("key is null").select("lang", "phrase", "n"))
               .unionByName(frequent.select("lang", F.col("word").alias("phrase"), "n")))
    size = F.size(F.split("phrase", " "))
    return words.groupBy("lang").agg(F.sum("n").alias("n")), saved(phrases.withColumn("size", size), "phrases")


def collocations(docs: DataFrame, least: int = 10, share: int = 50, most: int = 2000) -> DataFrame:
    """The ``most`` strongest phrases of two or three words in each language.

    Cutting a phrase in two after its first words compares its count ``a`` with
    those of the parts, ``l`` and ``r``: floor(1,000,000 a a / (l r)). The score is that of
    the weakest cut, ties to the earliest. Phrases seen under ``least`` times are
    left out, and so are those that lie in a longer one with ``share`` percent
    of their count or more. Equal scores go by count, then by text. Returns
    ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the language) and ``score``.
    """
    totals, counts = phrase_counts(docs, least)
    parts = F.split("phrase", " ")
    joined = lambda start, size: F.array_join(F.slice(parts, start, size), " ")
    longer = counts.where("size = 3")
    inside = (longer.select("lang", "n", F.explode(F.array(joined(1, 2), joined(2, 2))).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("n").alias("within")))
    kept = (counts.where("size > 1").join(inside, ["lang", "phrase"], "left")
            .where(100 * F.coalesce("within", F.lit(0)) < F.lit(share) * F.col("n")))
    cuts = kept.select("lang", "phrase", F.col("n").alias("a"), "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
    cuts = cuts.withColumns({"first": joined(F.lit(1), F.col("cut")), "rest": joined(F.col("cut") + 1, F.col("size"))})
    of = lambda part, count: counts.select("lang", F.col("phrase").alias(part), F.col("n").alias(count))
    exact = {c: F.col(c).cast("decimal(15,0)") for c in "alr"}
    scored = (cuts.join(of("first", "l"), ["lang", "first"]).join(of("rest", "r"), ["lang", "rest"])
              .withColumns({"top": exact["a"] * exact["a"] * F.lit(1_000_000).cast("decimal(7,0)"), "bottom": exact["l"] * exact["r"]})
              .withColumn("score", F.expr("top div bottom"))
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("s")).select("lang", "phrase", "a", "s.*"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
