"""Language-model scores of documents, by a weighted backoff automaton.

The model is learned from all training texts. Its states are words; an arc for
each pair of neighbouring words holds the pair's share of its first word,
mixed with the second word's own probability, and a failure arc leads to the
root with the weight that is left for all other words. Frequent words keep
less of it, as (count + 1)^-0.1.

The part of the automaton for the most frequent words and pairs has a fixed
bound and is sent to every executor. Each other word or pair of a text goes to
the partition of its key, where all its occurrences meet and are counted, so
every word and pair of the training texts counts at any size.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rotaflow.llm.storage import saved

MAX_WORDS = 150_000        # words that every executor holds
MAX_PAIRS = 300_000        # pairs that every executor holds
PAIR_WORDS = 1 << 13       # most frequent words, whose pairs may be held
FALLOFF = 0.1              # how fast the failure weight falls with a word's count
END = ""                   # the token after the last word
_HELD = 500_000            # different words or pairs that a task counts before it passes them on
_HASHED = 1 << 62          # codes of words that aren't held begin here
_STEP = (1 << 20) + 1      # odd and above all codes of held words, so their pairs have numbers of their own


def words_of(text: str | None) -> list[bytes]:
    """Words of a text between ASCII white space, A-Z as a-z."""
    return (text or "").encode("utf-8", "replace").lower().split()


def _word_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts: Counter[bytes] = Counter()
    for batch in batches:
        for text in batch["text"]:
            counts.update(words_of(text))
            if len(counts) >= _HELD:
                yield pd.DataFrame({"word": [w.decode() for w in counts], "n": list(counts.values())})
                counts.clear()
        counts[END.encode()] += len(batch)
    if counts:
        yield pd.DataFrame({"word": [w.decode() for w in counts], "n": list(counts.values())})


def _least_count(counts: DataFrame, most: int) -> int:
    """The least count that at most ``most`` rows reach."""
    sizes = counts.groupBy("n").agg(F.count("*").alias("rows")).toPandas().sort_values("n", ascending=False)
    fitting = sizes["n"][sizes["rows"].cumsum() <= most]
    return int(fitting.min()) if len(fitting) else 1 << 62


class _Codes(dict):
    """Codes of the held words; any other word has a hash."""

    def __missing__(self, word: bytes) -> int:
        return _HASHED | int.from_bytes(blake2b(word, digest_size=8).digest(), "little") >> 2


class BackoffAutomaton:
    """Frequent words, coded by falling count, and arcs of frequent pairs of the first of them."""

    def __init__(self, words: pd.DataFrame, least: int, size: int):
        words = words.sort_values(["n", "word"], ascending=[False, True])
        counts = words["n"].to_numpy(float)
        self.codes = _Codes((w.encode(), i) for i, w in enumerate(words["word"]))
        self.share = (counts + 1) / size
        self.fail = (counts + 1) ** -FALLOFF
        # Odds of an arc for each time its pair was seen, by first word. Words that aren't held have those of the
        # least count that is, and so the failure weight 1 / (1 + count * odds); the start of a text has no arcs.
        least_fail = (least + 1.0) ** -FALLOFF
        self.other_odds = (1 - least_fail) / (least * least_fail)
        self.odds = np.append((1 - self.fail) / (counts * self.fail), [self.other_odds, 0.0])
        self.arcs, self.gains = np.empty(0, np.int64), np.empty(0)

    def _coded(self, text: str | None) -> np.ndarray:
        tokens = [*words_of(text), END.encode()]
        return np.fromiter(map(self.codes.__getitem__, tokens), np.int64, len(tokens))

    def frequent_pairs(self, text: str | None) -> np.ndarray:
        """Numbers of the pairs of neighbouring tokens that are both among the most frequent."""
        codes = self._coded(text)
        left, right = codes[:-1], codes[1:]
        both = (left < PAIR_WORDS) & (right < PAIR_WORDS)
        return left[both] * _STEP + right[both]

    def add_arcs(self, pairs: np.ndarray, counts: np.ndarray) -> None:
        """Hold arcs of pairs: what each adds to the log-probability by the failure arc."""
        order = np.argsort(pairs)
        self.arcs = pairs[order]
        self.gains = np.log10(1 + counts[order] * self.odds[self.arcs // _STEP] / self.share[self.arcs % _STEP])

    def traverse(self, text: str | None) -> tuple[tuple[int, int, float, float], tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Walk through a whole text, as far as the held part leads.

        Returns the number of tokens and of held ones, with their base and model
        score, and for each other word or pair: the key it is counted by, the
        word before it (-1 for pairs of held words) and the odds of its arc.
        """
        right = self._coded(text)
        held = right < _HASHED
        states = np.where(held, right, len(self.share))
        before = np.append(len(self.share) + 1, states[:-1])
        left = np.append(_STEP - 1, right[:-1])
        known = right[held]
        base = float(np.log10(self.share[known]).sum())
        score = base + float(np.log10(self.fail[right[:-1][held[:-1]]]).sum())
        pairs, odds = left * _STEP + right, self.odds[before]
        open_pair = held & (odds > 0)
        if len(self.arcs):
            at = np.minimum(np.searchsorted(self.arcs, pairs), len(self.arcs) - 1)
            found = open_pair & (self.arcs[at] == pairs)
            score += float(self.gains[at[found]].sum())
            open_pair &= ~found
        ends = right[open_pair]
        return (len(right), len(known), base, score), (
            np.concatenate([pairs[open_pair], right[~held]]), np.concatenate([np.full(len(ends), -1), left[~held]]),
            np.concatenate([odds[open_pair] / self.share[ends], odds[~held]]))


_DOC = pa.struct([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base", pa.float64()), ("score", pa.float64())])
_FOUND = pa.schema([("row", pa.int64()), ("key", pa.int64()), ("before", pa.int64()), ("odds", pa.float32()), ("learned", pa.bool_()), ("doc", _DOC)])


def score_texts(docs: DataFrame, learn_from: Column, max_words: int = MAX_WORDS, max_pairs: int = MAX_PAIRS) -> DataFrame:
    """Score every whole text with a model of the rows that meet ``learn_from``.

    Returns one row per row of ``docs``: ``doc_id``, ``n_tokens`` (words and one
    end), ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (log10 probability by add-one word counts) and ``score``
    (that of the automaton). Null texts count as empty and have only an end.
    Words never seen share the add-one probability of a new word. Every
    executor holds at most ``max_words`` words and an end, and ``max_pairs`` pairs.
    """
    spark = docs.sparkSession
    texts = docs.where(learn_from).select("text")
    counts = saved(texts.mapInPandas(_word_counts, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    size, least = total + distinct + 1, _least_count(counts, max_words)
    model = BackoffAutomaton(counts.where((F.col("n") >= least) | (F.col("word") == END)).toPandas(), least, size)
    words = spark.sparkContext.broadcast(model)

    def pair_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            for text in batch["text"]:
                held.append(words.value.frequent_pairs(text))
                size += len(held[-1])
                if size >= 8 * _HELD:
                    pairs, n = np.unique(np.concatenate(held), return_counts=True)
                    yield pd.DataFrame({"pair": pairs, "n": n})
                    held, size = [], 0
        if held:
            pairs, n = np.unique(np.concatenate(held), return_counts=True)
            yield pd.DataFrame({"pair": pairs, "n": n})

    pairs = saved(texts.mapInPandas(pair_counts, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")), "pair-counts")
    frequent = pairs.where(F.col("n") >= _least_count(pairs, max_pairs)).toPandas()
    model.add_arcs(frequent["pair"].to_numpy(np.int64), frequent["n"].to_numpy(np.int64))
    automaton = spark.sparkContext.broadcast(model)

    def traversed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33

        def passed_on(rows: list, lengths: list, learned: list, parts: list) -> pa.RecordBatch:
            n = sum(lengths)
            return pa.RecordBatch.from_arrays([
                pa.array(np.repeat(rows, lengths)), *(pa.array(np.concatenate(p), t) for p, t in zip(zip(*parts), (pa.int64(), pa.int64(), pa.float32()))),
                pa.array(np.repeat(learned, lengths)), pa.nulls(n, _DOC)], schema=_FOUND)

        for batch in batches:
            whole, rows, lengths, learned, parts = [], [], [], [], []
            first = row
            for doc_id, text, learn in zip(*(batch.column(k).to_pylist() for k in ("doc_id", "text", "learned"))):
                sums, part = automaton.value.traverse(text)
                whole.append(dict(zip(_DOC.names, (doc_id, *sums))))
                for kept, value in ((rows, row), (lengths, len(part[0])), (learned, learn), (parts, part)):
                    kept.append(value)
                row += 1
                if len(parts) == 500:
                    yield passed_on(rows, lengths, learned, parts)
                    rows, lengths, learned, parts = [], [], [], []
            if parts:
                yield passed_on(rows, lengths, learned, parts)
            numbers = np.arange(first, row)
            yield pa.RecordBatch.from_arrays([
                pa.array(numbers), pa.array(~numbers), pa.array(np.full(len(whole), -1)), pa.array(np.zeros(len(whole), np.float32)),
                pa.array(np.zeros(len(whole), bool)), pa.array(whole, _DOC)], schema=_FOUND)

    found = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(learn_from, F.lit(False)).alias("learned"))
             .mapInArrow(traversed, "row long, key long, before long, odds float, learned boolean, "
                                    "doc struct<doc_id:long,n_tokens:long,n_known:long,base:double,score:double>")
             .repartition("key").sortWithinPartitions("key", "before")
             .withColumn("n", F.count_if("learned").over(Window.partitionBy("key")))
             .withColumn("n_after", F.count_if("learned").over(Window.partitionBy("key", "before"))))
    word, share = F.col("before") >= 0, (F.col("n") + 1) / F.lit(float(size))
    own = F.when(word, F.log10(share)).otherwise(0.0)
    arc = F.log10(1 + F.col("n_after") * F.col("odds") / F.when(word, share).otherwise(1.0))
    fail = F.when(word, F.log10(1 + F.col("n") * F.lit(model.other_odds))).otherwise(0.0)
    return found.select(
        "row", "doc.doc_id", "doc.n_tokens", F.coalesce("doc.n_known", (word & (F.col("n") > 0)).cast("long")).alias("n_known"),
        F.coalesce("doc.base", own).alias("base"), F.coalesce("doc.score", own + arc - fail).alias("score"),
    ).groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.sum("n_tokens").alias("n_tokens"), F.sum("n_known").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), F.sum("base").alias("base_score"), F.sum("score").alias("score")).drop("row")
