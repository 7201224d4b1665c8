"""How the filters of a corpus overlap: what each one removes at each place of every order.

A filter that runs late seems to do little, as filters before it took the same
documents. To tell its own worth, documents are counted by which filters they
fail. For each part of the corpus a decision diagram holds these counts, with
one level for each filter. Swapping adjacent levels leads from one order to
the next, and the path on which every filter passes gives the steps of an
order. The diagrams grow with the number of filters only, never with the
number of documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotaflow.llm.storage import saved

_SPACE = " \t\n\x0b\x0c\r"
_WEIGHTS = ("documents", "good", "toxic")
_STEPS = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
          "good_lost long, toxic_lost long, shapley long")


class FailureDiagram:
    """A decision diagram over sets of failed filters, whose leaves hold counts of documents.

    A node on level ``i`` leads to one node for the documents that pass filter
    ``order[i]`` and to one for those that fail it. Equal nodes are shared.
    ``counts`` gives the numbers for a mask, whose bit ``f`` is set if filter ``f`` fails.
    """

    def __init__(self, counts: dict[int, tuple[int, ...]], filters: int, width: int):
        leaves: dict[tuple[int, ...], int] = {}
        nodes = [leaves.setdefault(counts.get(mask, (0,) * width), len(leaves)) for mask in range(1 << filters)]
        self.order = list(range(filters))
        self.totals = list(leaves)
        self._next: list[tuple[int, int]] = [(-1, -1)] * len(leaves)
        self._levels: list[list[int]] = []
        while len(nodes) > 1:  # the upper half of the masks fails the last filter left
            half, level = len(nodes) // 2, {}
            nodes = [self._node(level, passing, failing) for passing, failing in zip(nodes[:half], nodes[half:])]
            self._levels.insert(0, list(level.values()))
        self._root = nodes[0]

    def _node(self, level: dict[tuple[int, int], int], passing: int, failing: int) -> int:
        if (passing, failing) not in level:
            level[passing, failing] = len(self._next)
            self._next.append((passing, failing))
            self.totals.append(tuple(a + b for a, b in zip(self.totals[passing], self.totals[failing])))
        return level[passing, failing]

    def swap(self, place: int) -> None:
        """Exchange the filters at ``place`` and the next one; nodes on other levels stay."""
        below: dict[tuple[int, int], int] = {}
        for node in self._levels[place]:
            (pp, pf), (fp, ff) = (self._next[n] for n in self._next[node])
            self._next[node] = self._node(below, pp, fp), self._node(below, pf, ff)
        self._levels[place + 1] = list(below.values())
        self.order[place:place + 2] = reversed(self.order[place:place + 2])

    def steps(self) -> Iterator[tuple[int, tuple[int, ...], tuple[int, ...]]]:
        """For each filter in order: itself, what passes it and what it removes of those that passed all before."""
        node = self._root
        for tested in self.order:
            node, failing = self._next[node]
            yield tested, self.totals[node], self.totals[failing]


def adjacent_swaps(n: int) -> Iterator[int]:
    """Places to swap with the next one, one after the other, to pass through all orders of ``n`` things."""
    if n < 2:
        return
    others, back = adjacent_swaps(n - 1), True
    while True:  # the last thing wanders through the others, which then move on by one swap
        yield from range(n - 2, -1, -1) if back else range(n - 1)
        step = next(others, None)
        if step is None:
            return
        yield step + 1 if back else step
        back = not back


def part_steps(part: str, counts: dict[int, tuple[int, ...]], names: str) -> pd.DataFrame:
    """The steps of every order of the filters called ``names``, one letter each, for one part."""
    diagram, rows = FailureDiagram(counts, len(names), len(_WEIGHTS)), []

    def walk() -> None:
        order = "".join(names[f] for f in diagram.order)
        rows.extend((order, place, names[f], *kept[:1], *removed) for place, (f, kept, removed) in enumerate(diagram.steps(), 1))

    walk()
    for place in adjacent_swaps(len(names)):
        diagram.swap(place)
        walk()
    found = pd.DataFrame(rows, columns=["filter_order", "step", "name", "kept", "removed", "good_lost", "toxic_lost"])
    by_name = found.groupby("name")["removed"]
    # The first place removes all that fail a filter, the last one only those that fail no other.
    found["redundant"] = by_name.transform("max") - found["removed"]
    found["unique_fails"] = by_name.transform("min")
    found["shapley"] = by_name.transform("sum")
    return found.assign(part=part)


def filter_steps(failures: DataFrame, names: str) -> DataFrame:
    """What each filter does at each place of every order, for each part of the corpus.

    ``failures`` has a row for each document: ``part``, a boolean column for
    each letter of ``names`` that says whether the document fails that filter,
    and the booleans ``good`` and ``toxic``. Nulls count as false, a null part as ''.
    """
    failed = [F.when(F.col(name), F.lit(1 << i)).otherwise(F.lit(0)) for i, name in enumerate(names)]
    masks = (failures.groupBy(F.coalesce("part", F.lit("")).alias("part"), sum(failed[1:], failed[0]).alias("mask"))
             .agg(F.count(F.lit(1)).alias("documents"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")))

    def steps(group: pd.DataFrame) -> pd.DataFrame:  # one row for each mask, 2 ** len(names) at most
        counts = {row.mask: (row.documents, row.good, row.toxic) for row in group.itertuples()}
        return part_steps(group["part"].iloc[0], counts, names)[[c.split()[0] for c in _STEPS.split(", ")]]

    return masks.groupBy("part").applyInPandas(steps, _STEPS)


def document_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Which of five common filters each document fails, by ``source`` as its part, and its labels.

    A: under 200 words. B: fewer than half of its words are distinct. C: over
    2% of its characters are capitals A-Z. D: it holds one of ``#$%&*|``.
    E: a document with a smaller id has the same text. A null text is an empty
    one. Rows without an id are never copies, and rows that repeat an id and
    its text are no copies of each other. An id with several labels has each of them.
    """
    text = F.coalesce("text", F.lit(""))
    trimmed = F.btrim(text, F.lit(_SPACE))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[ \t-\r]+"))
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    split = docs.select("doc_id", F.col("source").alias("part"), text.alias("text"), words.alias("words"))
    judged = saved(split.select(
        "doc_id", "part", F.sha2("text", 256).alias("same"),
        (F.size("words") < 200).alias("A"), (100 * F.size(F.array_distinct("words")) < 50 * F.size("words")).alias("B"),
        (100 * capitals > 2 * F.length("text")).alias("C"), F.col("text").rlike("[#$%&*|]").alias("D")), "filter-failures")
    first = judged.where("doc_id is not null").groupBy("same").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    known = (labels.where("doc_id is not null").groupBy("doc_id")
             .agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")))
    return (judged.join(first, ["doc_id", "same"], "left").join(known, "doc_id", "left")
            .withColumn("E", F.col("doc_id").isNotNull() & F.col("first").isNull()).drop("same", "first"))
