"""A bounded sample of labelled documents, for fitting classifiers."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _usable(labels: DataFrame, label: str, learn_from: Column | None) -> DataFrame:
    """One row for each id that may be learned from; an id with both labels counts as 1."""
    usable = labels.select("doc_id", F.col(label).cast("int").alias(label)).where("doc_id is not null")
    return (usable if learn_from is None else usable.where(learn_from)).groupBy("doc_id").agg(F.max(label).alias(label))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int, learn_from: Column | None = None) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` of at most ``most`` documents for each of the labels 0 and 1.

    Of more labelled rows that meet ``learn_from``, a condition on ``doc_id``,
    those with the least hash of their id are taken. Other labels and rows
    without an id are ignored; an id with both labels counts as 1.
    """
    usable = _usable(labels, label, learn_from)
    zeros, ones = (usable.where(F.col(label) == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) for value in (0, 1))
    return docs.select("doc_id", "text").join(F.broadcast(zeros.unionByName(ones)), "doc_id")  # 2 * most short rows


def log_odds_shift(labels: DataFrame, label: str, most: int, learn_from: Column | None = None) -> float:
    """What to add to log-odds fitted on a ``labelled_sample``, so that they hold for all labelled documents.

    The bound makes a large class rarer in the sample than it is. Without a
    document of either label there are no odds to correct.
    """
    zeros, ones = _usable(labels, label, learn_from).agg(*(F.count_if(F.col(label) == value) for value in (0, 1))).first()
    return math.log(ones / min(ones, most)) - math.log(zeros / min(zeros, most)) if zeros and ones else 0.0
