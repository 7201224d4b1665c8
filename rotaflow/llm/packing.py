"""Packing documents into training sequences of a fixed length with as little padding as can be.

How well documents fit together depends on their lengths only. There are no
more different lengths than a sequence has places, so their counts are a small
table for any corpus, and one plan covers all of it. A plan lists fillings: the
lengths that share a sequence, and how many sequences are filled that way.

Best fit gives the first plan. Bin completion looks for better ones: it takes
the longest document left, lists the fillings around it that no other one
dominates, and turns back once the places wasted so far rule out a better plan.
Spark then numbers the documents of each length and looks up their places.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rotaflow.llm.storage import saved
from rotaflow.llm.token_files import SLICE, library_encoder

TRIES = 5_000              # fillings tried in search of a better plan than best fit; all documents are packed in any case
CHOICES = 4                # fillings tried around each document before the search turns back

Filling = tuple[tuple[int, int], ...]     # lengths and how many documents have each
Plan = list[tuple[int, Filling]]          # fillings and how many sequences have each


def fewest(counts: np.ndarray, room: int) -> int:
    """A number of sequences that no plan can go below; ``counts`` has the documents of each length up to ``room``."""
    number = np.concatenate([[0], np.cumsum(counts)])
    tokens = np.concatenate([[0], np.cumsum(counts * np.arange(room + 1))])
    best, half = 0, room // 2
    for small in range(half + 1):  # documents under ``small`` are left out; those over half the room never share
        alone = number[-1] - number[room - small + 1]
        beside, beside_tokens = number[room - small + 1] - number[half + 1], tokens[room - small + 1] - tokens[half + 1]
        more = (tokens[half + 1] - tokens[small]) - (beside * room - beside_tokens)
        best = max(best, int(alone + beside + max(0, -(-more // room))))
    return best


def best_fit(counts: np.ndarray, room: int) -> Plan:
    """Put each document, longest first, into the fullest sequence that has room for it."""
    spaces: list[int] = []                              # places left in open sequences, ascending
    begun: dict[int, list[tuple[int, Filling]]] = {}

    def put(times: int, filling: Filling, space: int) -> None:
        if times:
            if not begun.setdefault(space, []):
                insort(spaces, space)
            begun[space].append((times, filling))

    for size in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[size])
        while left:
            at = bisect_left(spaces, size)
            space = spaces[at] if at < len(spaces) else room
            times, filling = begun[space].pop() if at < len(spaces) else (left, ())
            if at < len(spaces) and not begun[space]:
                del spaces[at]
            each = space // size
            full = min(times, left // each)
            put(full, (*filling, (size, each)), space - each * size)
            left -= full * each
            last = left if full < times else 0          # one more sequence takes fewer than the others
            put(int(last > 0), (*filling, (size, last)), space - last * size)
            left -= last
            if filling:
                put(times - full - (last > 0), filling, space)
    return [group for groups in begun.values() for group in groups]


def fillings(left: np.ndarray, room: int) -> list[tuple[int, Filling]]:
    """Fillings around the longest document left, with the places they waste, least first.

    There is one for each choice of the next document; then follow the largest
    that fit. A filling is dominated, and left out, if a longer document could
    replace one of its own.
    """
    sizes = np.flatnonzero(left).tolist()
    longest, found = sizes[-1], {}
    for second in reversed(sizes[:bisect_right(sizes, room - longest)]):
        used, space, size = {longest: 1}, room - longest, second
        while True:
            free = int(left[size]) - used.get(size, 0)
            if free:
                each = min(free, space // size)
                used[size] = used.get(size, 0) + each
                space -= each * size
            at = bisect_right(sizes, min(space, size - 1)) - 1
            if at < 0:
                break
            size = sizes[at]
        longer = ((s, sizes[bisect_right(sizes, s)]) for s in used if s != longest)
        if space == 0 or not any(t <= s + space and left[t] > used.get(t, 0) for s, t in longer):
            found[tuple(used.items())] = space
        if list(found.values()).count(0) >= CHOICES:
            break
    if not found:
        found[(longest, 1),] = room - longest
    return sorted((space, filling) for filling, space in found.items())[:CHOICES]


def plan_sequences(counts: np.ndarray, room: int) -> Plan:
    """A plan with as few sequences as the search finds, for documents counted by length."""
    plan = best_fit(counts, room)
    best, bound = sum(times for times, _ in plan), fewest(counts, room)
    total, left = int(counts @ np.arange(room + 1)), counts.copy()
    taken: list[tuple[int, Filling, int]] = []
    ahead = [iter(fillings(left, room))] if best > bound else []
    wasted = tries = 0
    while ahead and best > bound and tries < TRIES:
        tries += 1
        space, filling = next(ahead[-1], (room, ()))
        spare = (best - 1) * room - total - wasted      # places that a better plan may still waste
        if space > spare or not filling:                # later fillings waste no less: turn back
            ahead.pop()
            if taken:
                times, filling, space = taken.pop()
                wasted -= times * space
                for size, each in filling:
                    left[size] += times * each
            continue
        times = min(int(left[size]) // each for size, each in filling)
        times = min(times, spare // space) if space else times
        for size, each in filling:
            left[size] -= times * each
        taken.append((times, filling, space))
        wasted += times * space
        if left.any():
            ahead.append(iter(fillings(left, room)))
        else:
            plan = [(times, filling) for times, filling, _ in taken]
            best = sum(times for times, _ in plan)
            ahead.append(iter(()))
    return plan


class Places:
    """Where a plan puts the documents of each length, numbered from 0."""

    def __init__(self, plan: Plan, room: int):
        rows, first = [], 0
        for times, filling in plan:
            offset = 0
            for size, each in filling:
                rows.append((size, each, first, offset, times * each))
                offset += size * each
            first += times
        table = np.array(sorted(rows), np.int64).reshape(-1, 5)
        self._size, self._each, self._first, self._offset, number = table.T
        self._begin = np.cumsum(number) - number
        at = np.searchsorted(self._size, np.arange(room + 1))
        self._of_size = np.append(self._begin, number.sum())[at]

    def find(self, size: np.ndarray, nth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The sequence of the ``nth`` document of each size, and its offset there."""
        overall = self._of_size[size] + nth
        row = np.searchsorted(self._begin, overall, "right") - 1
        sequence, place = np.divmod(overall - self._begin[row], self._each[row])
        return self._first[row] + sequence, self._offset[row] + place * size


def token_pieces(docs: DataFrame, vocabulary_file: str, end_id: int, room: int) -> DataFrame:
    """The token ids of whole documents, each ended by ``end_id``, in pieces of ``room`` ids; the last may be shorter.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document before the
    piece), ``length`` and ``ids``, packed as little-endian unsigned 32-bit integers.
    Null and empty texts are a piece with the end id alone.
    """
    with open(vocabulary_file, encoding="utf-8") as f:  # a few MB, sent to each executor once
        content = docs.sparkSession.sparkContext.broadcast(f.read())
    end = end_id.to_bytes(4, "little")

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = library_encoder(content.value)
        for batch in batches:
            for at in range(0, len(batch), SLICE):
                rows = []
                for doc_id, text in batch.iloc[at:at + SLICE].itertuples(index=False):
                    ids = own.encode(text) + end
                    rows += [(doc_id, k, k * room, ids[4 * k * room:4 * (k + 1) * room]) for k in range(-(-len(ids) // (4 * room)))]
                yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "ids"]).astype({"doc_id": "Int64"})

    pieces = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return (pieces.mapInPandas(encode, "doc_id long, piece int, start long, ids binary")
            .withColumn("length", F.floor(F.octet_length("ids") / 4).cast("long")))


def packed(pieces: DataFrame, room: int) -> DataFrame:
    """``pieces`` with the sequence that each one goes to, ``sequence_id``, and its ``offset`` there.

    Only ``length`` counts, from 1 to ``room``; other pieces and those without
    a length get nulls. Sequences are numbered from 0 and filled without gaps.
    """
    fits = F.coalesce(F.col("length").between(1, room), F.lit(False))
    rows = saved(pieces.select(F.struct("*").alias("row"), F.when(fits, F.col("length")).cast("int").alias("size"),
                               F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at")), "pieces")
    by_part = rows.where("size is not null").groupBy("size", "part").agg(F.count(F.lit(1)).alias("n"))
    counts = np.zeros(room + 1, np.int64)
    for row in by_part.groupBy("size").agg(F.sum("n").alias("n")).collect():  # one row for each length, ``room`` at most
        counts[row.size] = row.n
    places = rows.sparkSession.sparkContext.broadcast(Places(plan_sequences(counts, room), room))

    @F.pandas_udf("sequence_id long, offset long")
    def place(size: pd.Series, nth: pd.Series) -> pd.DataFrame:
        sequence, offset = places.value.find(size.to_numpy(np.int64), nth.to_numpy(np.int64))
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    # Numbers within a length: those of earlier partitions, then those before in the same one.
    before = F.sum("n").over(Window.partitionBy("size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    begun = by_part.select("size", "part", F.coalesce(before, F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("size", "part").orderBy("at")) - 1
    placed = (rows.where("size is not null").withColumn("within", within).join(begun, ["size", "part"])
              .withColumn("place", place("size", F.col("before") + F.col("within"))))
    columns = [F.col("row")[c].alias(c) for c in pieces.columns if c not in ("sequence_id", "offset")]
    rest = rows.where("size is null").select(*columns, F.lit(None).cast("long").alias("sequence_id"), F.lit(None).cast("long").alias("offset"))
    return placed.select(*columns, "place.sequence_id", "place.offset").unionByName(rest)
