"""Packing, filter overlap and phrases against brute-force versions. All texts are made up for the tests."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rotaflow.llm import phrases
from rotaflow.llm.filter_audit import document_failures, filter_steps
from rotaflow.llm.jobs import vocabulary_file
from rotaflow.llm.packing import best_fit, fewest, packed, plan_sequences, token_pieces

DOCUMENTS = "doc_id long, text string, lang string, source string"
LABELS = "doc_id long, quality int, toxic int"


def _texts(seed: int, n: int) -> list[str | None]:
    """Texts of few words, with capitals, line ends, repeats, copies and odd ones."""
    pick = random.Random(seed)
    words = ["sea", "Sea", "salt", "wind", "of", "the", "of the", "ü", "a$b", "STOP", "x.y", "no; no", "tea\ttime", "end\n", "sea salt wind"]
    made = [" ".join(pick.choices(words, k=pick.choice((0, 1, 3, 30, 150, 400)))) for _ in range(n)]
    return [*made, made[0], made[3], made[3], None, "", " \n\t", "Ünï cödé, 東京 東京."]


# ---- packing ---------------------------------------------------------------------------------

@pytest.mark.parametrize("room,lengths", [(12, [7, 7, 6, 5, 5, 4, 3, 3, 2, 2]), (10, [10] * 3), (10, [1] * 25), (10, []),
                                          (100, [6] * 7 + [51, 49, 34, 33, 33, 17] * 5), (9, [5, 5, 4, 4, 3, 3, 3])])
def test_plans_hold_every_document_once(room, lengths):
    counts = np.bincount(lengths, minlength=room + 1).astype(np.int64)
    for plan in (best_fit(counts, room), plan_sequences(counts, room)):
        held = Counter()
        for times, filling in plan:
            assert times > 0 and sum(size * each for size, each in filling) <= room
            held.update({size: times * each for size, each in filling})
        assert held == Counter(lengths)
        assert sum(times for times, _ in plan) >= fewest(counts, room)


def _least(lengths: list[int], room: int) -> int:
    """The fewest sequences for a handful of documents, by trying everything."""
    if not lengths:
        return 0
    first, *rest = lengths
    subsets = (s for k in range(len(rest) + 1) for s in itertools.combinations(range(len(rest)), k) if first + sum(rest[i] for i in s) <= room)
    return 1 + min(_least([x for i, x in enumerate(rest) if i not in s], room) for s in subsets)


def test_plans_of_few_documents_are_the_best():
    pick = random.Random(5)
    for _ in range(60):
        lengths = [pick.randint(2, 9) for _ in range(8)]
        counts = np.bincount(lengths, minlength=13).astype(np.int64)
        assert sum(times for times, _ in plan_sequences(counts, 12)) == _least(sorted(lengths, reverse=True), 12)


def test_completion_beats_best_fit():
    """Best fit puts 6 and 4 together first and then needs a third sequence of 12."""
    counts = np.bincount([6, 4, 4, 4, 3, 3], minlength=13).astype(np.int64)
    assert sum(times for times, _ in best_fit(counts, 12)) == 3
    assert sum(times for times, _ in plan_sequences(counts, 12)) == 2


def test_packed_sequences_have_no_gaps(spark):
    texts = [*_texts(1, 40), "long " * 700]
    docs = spark.createDataFrame([(i, t, "en", "a") for i, t in enumerate(texts)], DOCUMENTS).repartition(5)
    rows = packed(token_pieces(docs, vocabulary_file(), 1, 64).withColumn("row", F.lit("clash")), 64).collect()
    own, by_doc, by_sequence = Tokenizer.from_file(vocabulary_file()), {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(by_doc.setdefault(r.doc_id, b"")) // 4 and len(r.ids) == 4 * r.length and r.row == "clash"
        by_doc[r.doc_id] += r.ids
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, text in enumerate(texts):
        assert np.frombuffer(by_doc[i], "<u4").tolist() == own.encode(text or "", add_special_tokens=False).ids + [1]
    for places in by_sequence.values():
        ends = list(itertools.accumulate(n for _, n in sorted(places)))
        assert [at for at, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 64
    tokens = sum(r.length for r in rows)
    assert len(by_sequence) <= -(-tokens // 64) + 1


def test_pieces_without_a_place(spark):
    rows = packed(spark.createDataFrame([(1, 5), (2, None), (3, 11), (4, 0), (5, 5)], "id long, length long"), 10).collect()
    assert {r.id: r.offset for r in rows} in ({1: 0, 5: 5, 2: None, 3: None, 4: None}, {1: 5, 5: 0, 2: None, 3: None, 4: None})
    assert packed(spark.createDataFrame([], "id long, length long"), 10).count() == 0


# ---- filter overlap --------------------------------------------------------------------------

def _failures(texts: list[tuple[int, str | None]]) -> dict[int, str]:
    found = {}
    for i, text in texts:
        text = text or ""
        words = re.findall("[^\x20\x09-\x0d]+", text)
        tests = (len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
                 re.search("[#$%&*|]", text), any(j < i and (t or "") == text for j, t in texts))
        found[i] = "".join(name for name, fails in zip("ABCDE", tests) if fails)
    return found


def test_filter_steps_match_brute_force(spark):
    texts = list(enumerate(_texts(2, 60)))
    part = {i: ("a", "b", None)[i % 3] for i, _ in texts}
    good, toxic = {i for i, _ in texts if i % 2}, {i for i, _ in texts if i % 5 == 0}
    docs = spark.createDataFrame([(i, t, "en", part[i]) for i, t in texts], DOCUMENTS)
    labels = spark.createDataFrame([(i, int(i in good), int(i in toxic)) for i, _ in texts if i % 7], LABELS)
    good, toxic = ({i for i in s if i % 7} for s in (good, toxic))
    rows = filter_steps(document_failures(docs, labels), "ABCDE").collect()
    fails, expected, removed_at = _failures(texts), {}, Counter()
    for p in ("a", "b", None):
        ids = [i for i in part if part[i] == p]
        for order in map("".join, itertools.permutations("ABCDE")):
            left = ids
            for step, f in enumerate(order, 1):
                gone = [i for i in left if f in fails[i]]
                left = [i for i in left if f not in fails[i]]
                removed_at[p or "", f] += len(gone)
                expected[p or "", order, step] = (
                    len(left), len(gone), sum(f in fails[i] for i in ids) - len(gone), sum(fails[i] == f for i in ids),
                    len(good.intersection(gone)), len(toxic.intersection(gone)))
    assert len(rows) == len(expected) == 3 * 120 * 5
    for r in rows:
        assert (r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost) == expected[r.part, r.filter_order, r.step]
        assert r.shapley == removed_at[r.part, r.filter_order[r.step - 1]]


def test_filter_steps_of_odd_tables(spark):
    empty = document_failures(spark.createDataFrame([], DOCUMENTS), spark.createDataFrame([], LABELS))
    assert filter_steps(empty, "ABCDE").count() == 0
    docs = spark.createDataFrame([(None, "x", None, None), (None, "x", None, None), (4, "x", None, ""), (4, "x", None, "")], DOCUMENTS)
    found = document_failures(docs.withColumn("same", F.lit(1)), spark.createDataFrame([(4, None, 1), (4, 1, 0), (None, 1, 1)], LABELS))
    assert {(r.doc_id, r.E, r.good, r.toxic) for r in found.collect()} == {(None, False, None, None), (4, False, True, True)}


# ---- phrases ---------------------------------------------------------------------------------

def _strongest(texts: list[tuple[str, str | None]], least: int, most: int) -> dict[str, list[tuple]]:
    counts: dict[str, Counter] = {}
    for lang, text in texts:
        own = counts.setdefault(lang or "und", Counter())
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered):
            words = re.findall("[^\x20\x09]+", piece)
            own.update(tuple(words[i:i + size]) for size in (1, 2, 3) for i in range(len(words) - size + 1))
    found = {}
    for lang, own in counts.items():
        longer = [p for p in own if len(p) == 3 and own[p] >= least]
        rows = []
        for p, a in own.items():
            if len(p) == 1 or a < least or len(p) == 2 and any(p in (q[:2], q[1:]) and 100 * own[q] >= 50 * a for q in longer):
                continue
            score, _, l, r = min((10**6 * a * a // (own[p[:k]] * own[p[k:]]), k, own[p[:k]], own[p[k:]]) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), l, r))
        n = sum(c for p, c in own.items() if len(p) == 1)
        found[lang] = [(k, p.decode(), -a, l, r, n, -s) for k, (s, a, p, l, r) in enumerate(sorted(rows)[:most], 1)]
    return {lang: rows for lang, rows in found.items() if rows}


@pytest.mark.parametrize("bits,pairs,dense", [(18, 1 << 20, 1 << 17), (18, 3, 5), (3, 4, 2), (1, 1, 1)])
def test_phrases_match_brute_force(spark, monkeypatch, bits, pairs, dense):
    """With hardly any words or pairs known by id, the rest is counted by text and gives the same."""
    real = phrases.most_frequent
    bounds = {1 << phrases.BITS: 1 << bits, phrases.MOST_PAIRS: pairs}
    monkeypatch.setattr(phrases, "most_frequent", lambda counts, most: real(counts, bounds[most]))
    texts = [(("en", "de", None)[i % 3], t) for i, t in enumerate(_texts(3, 90))]
    docs = spark.createDataFrame([(i, t, lang, "a") for i, (lang, t) in enumerate(texts)], DOCUMENTS)
    found: dict[str, list[tuple]] = {}
    for r in phrases.collocations(docs.repartition(4), 10, 50, 40).orderBy("lang", "rank").collect():
        found.setdefault(r.lang, []).append(tuple(r)[1:])
    assert found == _strongest(texts, 10, 40)


def test_pairs_are_counted_in_place_and_sorted():
    pick = np.random.default_rng(1)
    left, right = (np.minimum(pick.geometric(0.002, 400_000), 4000) * pick.choice([1, 60], 400_000) for _ in range(2))
    found = {(a, b): n for a, b, n in zip(*map(np.ndarray.tolist, phrases.count_pairs(left, right)))}
    assert found == Counter(zip(left.tolist(), right.tolist()))


def test_no_phrases_in_empty_tables(spark):
    assert phrases.collocations(spark.createDataFrame([], DOCUMENTS)).count() == 0
    assert phrases.collocations(spark.createDataFrame([(1, None, None, None), (None, "", "en", "")], DOCUMENTS)).count() == 0
