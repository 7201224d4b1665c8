"""Toxicity of documents, by two class-conditional Kneser-Ney letter models.

One model learns how words are spelled in toxic documents and one how they are
spelled in ordinary ones. Both back off to the same continuation counts, so
an expression that neither class has shown says nothing, while unseen
inflections of a known insult still stand out. A document's evidence is how
much likelier it is under the toxic model for each of its words: over the whole
text, over its most suspicious words alone, and beyond a margin that chance
differences don't reach. A fitted curve weighs the three, so a few weak signs
add up, and a single insult in a long text still counts.
"""

from __future__ import annotations

import heapq
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotaflow.llm.labels import labelled_sample, log_odds_shift

ORDER = 5                  # letters of a word seen at once
DISCOUNT = 0.75
MARGIN = 6.0               # natural log of a word's likelihood ratio that chance hardly reaches
STRONGEST = 3              # words that count as a text's most suspicious ones
MAX_TRAIN_DOCS = 4_000     # labelled documents of each class that the models learn from, at most
START, END = "\x02", "\x03"
_WORD = re.compile(r"[^\W\d_]+")
REMEMBERED = 200_000       # words, and grams, whose values a task keeps at hand


@dataclass
class SpellingModels:
    """Letter n-gram counts of both classes, and a logistic curve from evidence to score."""

    counts: list[dict[str, int]]
    slopes: tuple[float, ...] = (1.0, 1.0, 1.0)
    offset: float = 0.0

    def __post_init__(self) -> None:
        self._histories = [self._history(c) for c in self.counts]
        self._levels, grams = [], set().union(*self.counts)
        for _ in range(ORDER - 1):
            continued = Counter(g[1:] for g in grams)
            self._levels.append((continued, self._history(continued)))
            grams = set(continued)
        self._letters = len(grams) + 1
        self._words: dict[str, float] = {}
        self._grams: dict[str, float] = {}

    @staticmethod
    def _history(counts: dict[str, int]) -> dict[str, tuple[int, int]]:
        """For each history: the sum of its counts, and how many letters follow it."""
        out: dict[str, tuple[int, int]] = {}
        for gram, n in counts.items():
            total, kinds = out.get(gram[:-1], (0, 0))
            out[gram[:-1]] = total + n, kinds + 1
        return out

    @staticmethod
    def _smoothed(gram: str, counts, histories, below: float) -> float:
        total, kinds = histories.get(gram[:-1], (0, 0))
        return (max(counts.get(gram, 0) - DISCOUNT, 0) + DISCOUNT * kinds * below) / total if total else below

    def _ratio(self, gram: str) -> float:
        """Log-likelihood of a gram's last letter in toxic words less that in ordinary ones."""
        below = 1 / self._letters
        for k in range(ORDER - 1, 0, -1):
            below = self._smoothed(gram[k:], *self._levels[k - 1], below)
        toxic, ordinary = (self._smoothed(gram, c, h, below) for c, h in zip(self.counts, self._histories))
        return math.log(toxic / ordinary)

    def advantage(self, word: str) -> float:
        """Log-likelihood of a word under the toxic model less that under the ordinary one."""
        value = self._words.get(word)
        if value is None:
            padded, value = START * (ORDER - 1) + word + END, 0.0
            for start in range(len(word) + 1):
                gram = padded[start:start + ORDER]
                ratio = self._grams.get(gram)
                if ratio is None:
                    if len(self._grams) >= REMEMBERED:
                        self._grams.clear()
                    ratio = self._grams[gram] = self._ratio(gram)
                value += ratio
            if len(self._words) >= REMEMBERED:
                self._words.clear()
            self._words[word] = value
        return value

    def evidence(self, text: str | None) -> tuple[float, float, float]:
        """Excess of toxic over ordinary log-likelihood for each word of a whole text, of its strongest words, and beyond the margin.

        All are 0 without words, and where the ordinary model fits better.
        """
        found = list(map(self.advantage, _WORD.findall((text or "").lower())))
        n = max(len(found), 1)
        beyond = sum(v - MARGIN for v in found if v > MARGIN) / n
        return max(sum(found) / n, 0.0), max(sum(heapq.nlargest(STRONGEST, found)) / STRONGEST, 0.0), math.log1p(100 * beyond)

    def forget(self) -> None:
        """Drop the values kept at hand, as the process lives on for other tasks."""
        self._words.clear()
        self._grams.clear()

    def score(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.offset + np.asarray(evidence, float).reshape(-1, 3) @ np.array(self.slopes))))

    def calibrate(self, evidence: np.ndarray, toxic: np.ndarray) -> None:
        """Fit the curve by ridge-regularised logistic regression (Newton steps)."""
        x = np.column_stack([np.ones(len(evidence)), evidence])
        w, ridge = np.zeros(4), np.diag([1e-3, 0.05, 0.05, 0.05])
        for _ in range(50):
            p = 1 / (1 + np.exp(-x @ w))
            w = w + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (toxic - p) - ridge @ w)
        self.offset, self.slopes = float(w[0]), tuple(map(float, w[1:]))


def _gram_counts(texts: DataFrame) -> list[dict[str, int]]:
    """Counts of letter n-grams in toxic texts, and in ordinary ones."""
    words = (texts.select("toxic", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), 1)).alias("word"))
             .groupBy("word").agg(F.count_if(F.col("toxic") == 0).alias("ordinary"), F.count_if(F.col("toxic") == 1).alias("toxic")))
    padded = F.concat(F.lit(START * (ORDER - 1)), "word", F.lit(END))
    grams = (words.select(padded.alias("padded"), "ordinary", "toxic", F.explode(F.sequence(F.lit(1), F.length("word") + 1)).alias("at"))
             .groupBy(F.col("padded").substr(F.col("at"), F.lit(ORDER)).alias("gram"))
             .agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic")).toPandas())
    return [{g: int(n) for g, n in zip(grams["gram"], grams[c]) if n} for c in ("toxic", "ordinary")]


def fit_models(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None) -> SpellingModels:
    """Learn from at most ``MAX_TRAIN_DOCS`` labelled documents of each class.

    ``labels`` has ``doc_id`` and ``toxic`` (1 or 0; others are ignored);
    ``learn_from`` is a condition on ``doc_id`` that the rows must meet. Of more
    labelled rows, those with the smallest hash of their id are taken. What
    reaches the driver is the counts of these texts' letter n-grams. A quarter of
    the documents sets the curve only. Without toxic documents to learn from
    nothing is known to be toxic, and every text scores 0.
    """
    texts = (labelled_sample(docs, labels, "toxic", MAX_TRAIN_DOCS, learn_from)
             .withColumn("fold", F.pmod(F.xxhash64("doc_id", F.lit("curve")), F.lit(4))).persist())
    models = SpellingModels(_gram_counts(texts.where("fold > 0")))

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"toxic": b["toxic"], "evidence": [models.evidence(t) for t in b["text"]]})

    seen = texts.where("fold = 0").select("toxic", "text").mapInPandas(measured, "toxic int, evidence array<double>").toPandas()
    texts.unpersist()
    if not models.counts[0]:
        models.offset, models.slopes = -math.inf, (0.0, 0.0, 0.0)
        return models
    models.calibrate(np.array(seen["evidence"].tolist(), float).reshape(-1, 3), seen["toxic"].to_numpy(float))
    models.offset += log_odds_shift(labels, "toxic", MAX_TRAIN_DOCS, learn_from)
    return models


def with_toxicity(docs: DataFrame, models: SpellingModels, column: str = "score") -> DataFrame:
    """``docs`` with a score from 0 to 1 added, higher: more likely toxic; replaces a column of that name.

    Whole texts are scored. Null or empty texts, and texts without letters,
    show no evidence and get the lowest score.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(shared.value.score([shared.value.evidence(t) for t in texts]))
        shared.value.forget()

    return docs.withColumn(column, scored(F.coalesce("text", F.lit(""))))
