"""Near-duplicate embeddings, by a forest of random-projection trees.

Each tree splits space again and again by a random projection. Vectors close
to a border go to both sides, so near neighbours rarely part, and a pair that
one tree parts meets in another. Only vectors of one leaf are compared, with
exact cosines; the links found are united into components.

The trees are grown on a bounded sample on the driver and sent to the
executors; every vector is then put into its leaves. Splits avoid dense places,
and a group so close that every border would run through it stays one leaf.
Leaves of any size are compared in pairs of blocks, each pair a task of its
own, which returns a count for each vector and the edges of a spanning forest
instead of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotaflow.llm.components import connected_components
from rotaflow.llm.storage import saved

TREES = 6
MAX_SAMPLE = 50_000        # vectors that the trees are grown on, at most
LEAF_VECTORS = 400         # vectors of the whole table that a leaf should get
MIN_SAMPLE_LEAF = 4        # a sample this small isn't split further
SPILL = 0.03               # width of the border that goes to both sides, for unit vectors
MAX_SPILLED = 0.5          # share of a sample that a border may send to both sides
BLOCK = 8_000              # vectors of a leaf that a task compares with as many
TILE = 1_000               # vectors whose cosines a task holds at once with those of as many


@dataclass
class Split:
    direction: np.ndarray
    at: float
    low: Split | int
    high: Split | int


def _border(sample: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, float] | None:
    """A direction and a place on it with few vectors near by, or None in a group too close to split."""
    for _ in range(4):
        a, b = sample[rng.integers(len(sample), size=2)]
        direction = a - b + 0.1 * rng.normal(size=sample.shape[1]) / np.sqrt(sample.shape[1])
        direction /= np.linalg.norm(direction)
        along = np.sort(sample @ direction)
        places = np.quantile(along, np.linspace(0.1, 0.9, 17))
        spilled = (np.searchsorted(along, places + SPILL) - np.searchsorted(along, places - SPILL)) / len(along)
        uneven = np.abs(np.linspace(-0.4, 0.4, 17))
        best = np.argmin(spilled + 0.5 * uneven)
        if spilled[best] <= MAX_SPILLED and along[0] <= places[best] < along[-1]:
            return direction, float(places[best])
    return None


def grow_tree(sample: np.ndarray, leaf: float, rng: np.random.Generator, numbers: Iterator[int]) -> Split | int:
    """Split a sample of unit vectors at random projections until leaves are small or too close to split."""
    border = _border(sample, rng) if len(sample) > max(leaf, MIN_SAMPLE_LEAF) else None
    if border is None:
        return next(numbers)
    direction, at = border
    low = sample @ direction <= at
    return Split(direction, at, grow_tree(sample[low], leaf, rng, numbers), grow_tree(sample[~low], leaf, rng, numbers))


def leaves_of(vectors: np.ndarray, tree: Split | int) -> list[list[int]]:
    """Numbers of the leaves that each unit vector falls into."""
    out: list[list[int]] = [[] for _ in vectors]
    todo = [(tree, np.arange(len(vectors)))]
    while todo:
        node, rows = todo.pop()
        if isinstance(node, Split):
            along = vectors[rows] @ node.direction - node.at
            todo += [(node.low, rows[along <= SPILL]), (node.high, rows[along > -SPILL])]
        else:
            for row in rows:
                out[row].append(node)
    return out


def _unit(vectors: pd.Series) -> np.ndarray:
    x = np.array(vectors.tolist(), np.float64)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _met(leaves: list[np.ndarray], first: slice, second: slice) -> np.ndarray:
    """Which vectors of two tiles share one of their ``leaves``."""
    sides = [leaves[first], leaves[second]]
    common = np.intersect1d(*(np.concatenate(side) for side in sides))
    held = []
    for side in sides:
        flat, row = np.concatenate(side), np.repeat(np.arange(len(side)), [len(x) for x in side])
        known = np.isin(flat, common)
        held.append(np.zeros((len(side), len(common)), np.float32))
        held[-1][row[known], np.searchsorted(common, flat[known])] = 1
    return held[0] @ held[1].T > 0


def _compared(threshold: float):
    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        """Links between two blocks of a leaf whose vectors no earlier leaf has held together."""
        _, leaf, first, second = key
        rows = rows.sort_values(["block", "node"])
        x, nodes, times = _unit(rows["embedding"]), rows["node"].to_numpy(), rows["times"].to_numpy()
        earlier = [np.asarray(leaves)[np.asarray(leaves) < leaf] for leaves in rows["leaves"]]
        linked, root, edges = np.zeros(len(rows), np.int64), np.arange(len(rows)), []
        border = int((rows["block"] == first).sum())
        for i in range(0, border, TILE):
            for j in range(i if first == second else border, len(rows), TILE):
                one, other = slice(i, min(i + TILE, border)), slice(j, j + TILE)
                fresh = x[one] @ x[other].T >= threshold
                if i == j:
                    fresh = np.triu(fresh, 1)
                if not fresh.any():
                    continue
                fresh &= ~_met(earlier, one, other)
                linked[one] += fresh @ times[other]
                linked[other] += times[one] @ fresh
                for a in np.flatnonzero(fresh.any(axis=1)):
                    near = np.flatnonzero(fresh[a]) + j
                    groups, at = np.unique(root[near], return_index=True)
                    new = groups != root[a + i]
                    if new.any():
                        edges += [(nodes[a + i], nodes[b], 0) for b in near[at[new]]]
                        root[np.isin(root, groups[new])] = root[a + i]
        found = np.flatnonzero(linked)
        return pd.concat([pd.DataFrame(edges, columns=["a", "b", "n"], dtype="int64"),
                          pd.DataFrame({"a": nodes[found], "b": nodes[found], "n": linked[found]})])

    return compare


def near_vectors(table: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Link vectors whose cosine is ``threshold`` or more, as far as a leaf holds both.

    ``table`` has ``vec_id`` and ``embedding``; other columns are ignored.
    Returns one row per input row: ``vec_id``, ``n_links``, ``component_id``
    (smallest vec_id reachable over links) and ``kept`` (vec_id = component_id).

    No pair below the threshold is linked. Equal vectors are compared once and
    counted with their number, and only vectors of the same length are compared.
    Vectors that are null, zero, or hold null or non-finite components link with
    nothing, as do rows without a vec_id; these have no component and are kept.
    """
    spark = table.sparkSession
    square = F.aggregate("embedding", F.lit(0.0), lambda s, v: s + v.cast("double") * v.cast("double"))
    rows = table.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    usable = (square > 0) & (square < float("inf")) & F.col("vec_id").isNotNull()
    rows = rows.withColumn("node", F.when(usable, F.xxhash64("embedding")))
    distinct = saved(rows.where("node is not null").groupBy("node").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("times"), F.first("embedding").alias("embedding")), "vectors")

    most = distinct.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").first()
    length, number = most or (1, 0)
    sample = distinct.select("embedding").where(F.size("embedding") == length).where(
        F.pmod(F.xxhash64("node"), F.lit(1_000_000)) < int(1_000_000 * min(1.0, 0.9 * MAX_SAMPLE / max(number, 1)))).limit(MAX_SAMPLE).toPandas()
    unit, rng, numbers = _unit(sample["embedding"]) if len(sample) else np.empty((0, 1)), np.random.default_rng(7), iter(range(1 << 31))
    forest = spark.sparkContext.broadcast(
        [grow_tree(unit, LEAF_VECTORS * len(unit) / max(number, 1), rng, numbers) for _ in range(TREES)])

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, b in batch.groupby(batch["embedding"].map(len)):
                x = np.zeros((len(b), length))  # vectors of rarer lengths are cut or filled up to find their leaves
                x[:, :size] = _unit(b["embedding"])[:, :length]
                yield b.assign(size=size, leaves=[sum(parts, []) for parts in zip(*(leaves_of(x, t) for t in forest.value))])

    members = saved(distinct.select("node", "times", "embedding")
                    .mapInPandas(placed, "node long, times long, embedding array<double>, size int, leaves array<int>"), "vector-leaves")
    leaf = members.select("*", F.explode("leaves").alias("leaf"))
    blocks = leaf.groupBy("size", "leaf").agg(F.ceil(F.count("*") / BLOCK).alias("blocks")).where("blocks > 1")
    block = F.pmod(F.xxhash64(F.lit("block"), "node"), F.coalesce("blocks", F.lit(1)))
    others = F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("blocks", F.lit(1)) - 1))
    found = saved(leaf.join(blocks, ["size", "leaf"], "left").withColumn("block", block).withColumn("other", others)
                  .withColumns({"first": F.least("block", "other"), "second": F.greatest("block", "other")})
                  .groupBy("size", "leaf", "first", "second").applyInPandas(_compared(threshold), "a long, b long, n long"), "vector-links")
    groups = connected_components(found.where("a != b"), "a", "b")
    links = found.where("a = b").groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n"))
    named = (distinct.select("node", "vec_id", "times").join(groups, "node", "left")
             .withColumn("component", F.coalesce("component", "node")))
    least = named.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    known = named.join(least, "component").join(links, "node", "left").select(
        "node", "component_id", (F.coalesce("n", F.lit(0)) + F.col("times") - 1).alias("n_links"))
    return (rows.select("vec_id", "node").join(known, "node", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))
