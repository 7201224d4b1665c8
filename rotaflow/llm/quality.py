"""Quality of documents, by a regularised quadratic discriminant.

A document is described by a few statistics of its whole text: shares of
capitals, punctuation and digits, how varied its words and lines are, how well
it compresses. Good and poor documents each get a normal distribution over
these, with a covariance shrunk towards its diagonal. The score comes from the
difference of the two log-densities, computed from Mahalanobis distances with
Cholesky factors that are inverted once.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotaflow.llm.labels import labelled_sample, log_odds_shift

MAX_TRAIN_DOCS = 5_000     # labelled documents of each class that are learned from, at most
SHRINKAGE = 0.1            # weight of the diagonal in a class's covariance
LIMIT = 8.0                # standard deviations beyond which a statistic says no more
_CAPITAL, _MARK, _DIGIT = re.compile("[A-ZÀ-ÖØ-Þ]+"), re.compile(r"[^\w\s]+"), re.compile(r"\d+")


def _share(pattern: re.Pattern, text: str) -> float:
    return sum(map(len, pattern.findall(text))) / max(len(text), 1)


def statistics(text: str | None) -> list[float]:
    """Transformed statistics of a whole text; a null or blank one has those of no words."""
    text = text or ""
    words, lines = text.split(), [x for x in text.split("\n") if x.strip()]
    n, counts, raw = max(len(words), 1), Counter(words), text.encode("utf-8", "replace")
    return [
        np.log1p(len(text)), np.log(n / max(len(text), 1) + 0.01),
        _share(_CAPITAL, text), _share(_MARK, text), _share(_DIGIT, text),
        len(counts) / n, max(counts.values(), default=0) / n,
        1 - len(set(lines)) / max(len(lines), 1), np.log1p(100 * len(lines) / n),
        text.count("|") / n, text.count("!") / n,
        len(zlib.compress(raw, 1)) / (len(raw) + 20),
    ]


class QuadraticDiscriminant:
    """Two normal distributions and a logistic curve from their log-density difference to a score."""

    def __init__(self, rows: np.ndarray, good: np.ndarray):
        self.centre, self.scale = rows.mean(axis=0), rows.std(axis=0) + 1e-6
        x = self._scaled(rows)
        self.classes = []
        for wanted in (1, 0):
            own = x[good == wanted] if (good == wanted).sum() > 1 else x
            spread = np.cov(own.T)
            spread = (1 - SHRINKAGE) * spread + SHRINKAGE * np.diag(np.diag(spread)) + 1e-2 * np.eye(len(spread))
            factor = np.linalg.cholesky(spread)
            self.classes.append((own.mean(axis=0), np.linalg.inv(factor), np.log(np.diag(factor)).sum()))
        self.curve = np.array([0.0, 1.0])
        d = np.column_stack([np.ones(len(x)), self.difference(rows)])
        w, ridge = np.array([0.0, 0.1]), np.diag([1e-3, 1e-2])
        for _ in range(100):
            p = 1 / (1 + np.exp(-d @ w))
            w = w + np.linalg.solve((d * (p * (1 - p))[:, None]).T @ d + ridge, d.T @ (good - p) - ridge @ w)
        self.curve = w

    def _scaled(self, rows: np.ndarray) -> np.ndarray:
        return np.clip((rows - self.centre) / self.scale, -LIMIT, LIMIT)

    def difference(self, rows: np.ndarray) -> np.ndarray:
        """Log-density among good documents less that among poor ones, squeezed far from zero."""
        x = self._scaled(rows)
        good, poor = (-0.5 * (((x - mean) @ inverse.T) ** 2).sum(axis=1) - log_det for mean, inverse, log_det in self.classes)
        return np.arcsinh((good - poor) / 4)

    def score(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.curve[0] + self.curve[1] * self.difference(rows))))


def fit_quality(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None) -> QuadraticDiscriminant:
    """Learn from at most ``MAX_TRAIN_DOCS`` labelled documents of each class.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 poor). Only the
    statistics of the sample reach the driver. A class with fewer than two
    documents is given the distribution of all. With fewer than two labelled
    documents there is nothing to learn, and every text scores 0.5.
    """
    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"quality": b["quality"], "found": [statistics(t) for t in b["text"]]})

    seen = (labelled_sample(docs, labels, "quality", MAX_TRAIN_DOCS, learn_from).select("quality", "text")
            .mapInPandas(measured, "quality int, found array<double>").toPandas())
    if len(seen) < 2:
        model = QuadraticDiscriminant(np.array([statistics(""), statistics("a")], float), np.array([0.0, 1.0]))
        model.curve = np.zeros(2)
        return model
    model = QuadraticDiscriminant(np.array(seen["found"].tolist(), float), seen["quality"].to_numpy(float))
    model.curve[0] += log_odds_shift(labels, "quality", MAX_TRAIN_DOCS, learn_from)
    return model


def with_quality(docs: DataFrame, model: QuadraticDiscriminant, column: str = "score") -> DataFrame:
    """``docs`` with a score from 0 to 1 added, higher: more likely good; replaces a column of that name.

    Whole texts are measured; null ones count as empty.
    """
    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.score(np.array([statistics(t) for t in texts], float)) if len(texts) else np.empty(0))

    return docs.withColumn(column, scored(F.coalesce("text", F.lit(""))))
