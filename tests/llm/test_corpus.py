"""Corpus operators against brute force, exact round trips and held-out rows.

All texts, insults and credentials here are made up for the tests.
"""

from __future__ import annotations

import math
import os
import random
import re
import textwrap
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rotaflow.llm import benchmark_leaks, quality, toxicity, vectors
from rotaflow.llm.benchmark_leaks import find_leaks
from rotaflow.llm.bpe import decoded, encoded
from rotaflow.llm.components import connected_components
from rotaflow.llm.credentials import KINDS, redacted, spans_text, with_credentials
from rotaflow.llm.jobs import vocabulary_file
from rotaflow.llm.language_model import score_texts
from rotaflow.llm.licenses import TEMPLATES, LicenceScanner, licence_notices
from rotaflow.llm.near_copies import near_copy_groups
from rotaflow.llm.quality import fit_quality, with_quality
from rotaflow.llm.token_files import read_token_files, write_token_files
from rotaflow.llm.toxicity import fit_models, with_toxicity
from rotaflow.llm.vectors import near_vectors

COLUMNS = "doc_id long, text string, lang string, score double, component_id string"
PARTS = "ba ne li tor mas ke du vin sol pra et un".split()


def prose(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices(PARTS, k=rng.randint(1, 3))) for _ in range(n))


def changed(rng: random.Random, text: str, times: int) -> str:
    words = text.split()
    for _ in range(times):
        words[rng.randrange(len(words))] = "changed" + str(rng.random())
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    base = prose(rng, 200)
    out = [base, base, base.upper(), *(changed(rng, base, k) for k in (1, 2, 3, 4, 5, 6, 8, 20) for _ in range(3))]
    out += [prose(rng, n) for n in (1, 3, 4, 5, 6, 40, 3000)]
    return [*out, "one two", "one two", None, "", "  \n\t", "Éé ß 12½ don't <|endoftext|>x", "x" * 20_000]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Documents with nulls, blanks, a long text, repeated rows, a null id and columns whose names clash with results."""
    rows = [(i, t, "en", 0.5, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[5], rows[-3], (None, "no id at all here", None, None, None)], COLUMNS)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], COLUMNS)


def shingles(text):
    words = [w for w in re.split("[ \t-\r]+", (text or "").lower()) if w]
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def test_components(spark):
    rng = random.Random(1)
    edges = [(i, i + 1) for i in range(0, 60)] + [(rng.randint(100, 180), rng.randint(100, 180)) for _ in range(50)] + [(7, None)]
    root = {}
    for a, b in edges:
        if b is not None:
            group = {x for x in root if root[x] in (root.get(a, a), root.get(b, b))} | {a, b}
            root |= dict.fromkeys(group, min(group))
    found = connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()
    alone = {a for a, b in edges if a == b} - {x for a, b in edges if a != b for x in (a, b)}
    assert {r.node: r.component for r in found} == {k: v for k, v in root.items() if k not in alone}


def test_near_copies_match_brute_force(docs, texts, nothing):
    sets = [shingles(t) for t in texts]
    root = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                root = [min(root[i], root[j]) if r in (root[i], root[j]) else r for r in root]
    rows = near_copy_groups(docs).collect()
    assert len(rows) == docs.count()
    named = [r for r in rows if r.doc_id is not None]
    assert all((r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), root[r.doc_id], root[r.doc_id] == r.doc_id) for r in named)
    assert [(r.component_id, r.kept) for r in rows if r.doc_id is None] == [(None, True)]
    assert near_copy_groups(nothing).count() == 0


def test_leaks_match_brute_force(spark, docs, texts, nothing, monkeypatch):
    rng = random.Random(5)
    items = {i: " ".join(texts[k].split()[:n]) for i, (k, n) in enumerate([(0, 12), (0, 60), (0, 190), (33, 25), (33, 900), (30, 5)])}
    items |= {10: prose(rng, 30), 11: None, 12: "", 13: "one two", 14: " ".join(texts[33].split()[700:703])}
    table = spark.createDataFrame([*items.items(), (0, items[0])], "item_id long, text string")
    padded = lambda t: f" {' '.join((t or '').lower().split())} "
    expected = {(d, i) for d, t in enumerate(texts) for i, x in items.items()
                if shingles(x) and (len(shingles(x) & shingles(t)) >= 0.75 * len(shingles(x)) or len(x.split()) < 5 and padded(x) in padded(t))}
    found = [(r.doc_id, r.item_id) for r in find_leaks(docs, table).collect()]
    assert set(found) == expected and len(found) == len(expected) and {i for _, i in found} >= {13, 14}
    monkeypatch.setattr(benchmark_leaks, "BROADCAST_ROWS", 0)
    longer = {(r.doc_id, r.item_id) for r in find_leaks(docs, table, min_words=5).collect()}
    assert longer == {(d, i) for d, i in expected if i < 13}, "a table too large to be sent gives the same"
    assert find_leaks(nothing, table).count() == 0 and find_leaks(docs, table.limit(0)).count() == 0


def test_credentials(spark, nothing):
    key, digest = "AKIA" + "Q7" * 8, "0af3" * 8  # made up
    rows = [
        (1, f"é token: token: abcdefgh {key} and {digest}"),
        (2, f'password="{digest}" {key}'),
        (3, "login: someone"), (4, "login: someone, secret = abc123xyz"),
        (5, "secret = abc123xyz" + " -" * 2_000 + " login: someone"), (6, None), (7, ""),
    ]
    found = with_credentials(spark.createDataFrame(rows, "doc_id long, text string"))
    got = {r[0]: r[1:] for r in found.select("doc_id", spans_text(F.col("base_spans")), spans_text(F.col("linked_spans"))).collect()}
    text = rows[0][1]
    assert got[1][0] == f"access:{text.index(key)}:{text.index(key) + 20},hex:{text.index(digest)}:{text.index(digest) + 32}"
    assert got[2][0].startswith("assign:0:42,hex:10:42,access:")
    assert got[3] == ("", "") and got[6] == got[7] == ("", "")
    assert got[4][1] == "identifier:0:14" and got[5][1] == ""
    clean = {r.doc_id: r.text for r in redacted(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert clean[2] == '[redacted]" [redacted]' and clean[3] == rows[2][1] and clean[6] is None
    assert with_credentials(nothing).count() == 0 and len(KINDS) == 6


def test_token_ids_match_the_library(docs, texts, nothing):
    library = Tokenizer.from_file(vocabulary_file())
    both = decoded(encoded(docs, vocabulary_file()), vocabulary_file()).where("doc_id is not null").collect()
    for row in both:
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.token_ids, "<u4").tolist() == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)
    assert encoded(nothing, vocabulary_file()).count() == 0


def test_token_files_round_trip(spark, docs, texts, nothing, scratch_dir):
    library = Tokenizer.from_file(vocabulary_file())
    write_token_files(docs, vocabulary_file(), 2, os.path.join(scratch_dir, "files"))
    at = 0
    rows = sorted(read_token_files(spark, os.path.join(scratch_dir, "files")).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows[1:]] == sorted(r.doc_id for r in rows[1:]) and rows[0].doc_id is None
    for row in rows:
        text = "no id at all here" if row.doc_id is None else texts[row.doc_id]
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row.start, np.frombuffer(row.ids, "<u4").tolist()) == (at, ids)
        at += len(ids)
    write_token_files(nothing, vocabulary_file(), 2, os.path.join(scratch_dir, "none"))
    assert read_token_files(spark, os.path.join(scratch_dir, "none")).count() == 0


def test_language_model(docs, texts, nothing):
    words = lambda t: (t or "").encode().lower().split() + [b""]
    learned = lambda i: i % 3 > 0
    counts = Counter(w for i in [*range(len(texts)), 5, len(texts) - 3] if learned(i) for w in words(texts[i]))
    total, distinct = sum(counts.values()), len(counts)
    rows = [r for r in score_texts(docs, F.col("doc_id") % 3 > 0).collect() if r.doc_id is not None]
    for r in rows:
        own = words(texts[r.doc_id])
        base = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and r.score <= 0
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows)
    assert score_texts(nothing, F.lit(True)).count() == 0


@pytest.mark.parametrize("held", [{}, {"max_words": 25, "max_pairs": 10}])
def test_every_pair_counts_in_the_language_model(spark, held):
    rng = random.Random(8)
    texts = [prose(rng, rng.randint(0, 60)) for _ in range(60)] + ["once met", "once met again", None]
    tokens = [(t or "").split() + [""] for t in texts]
    counts = Counter(w for t in tokens[:-2] for w in t)
    pairs = Counter(p for t in tokens[:-2] for p in zip(t, t[1:]))
    size = sum(counts.values()) + len(counts) + 1
    least = min(n for n in counts.values() if sum(m >= n for m in counts.values()) <= held.get("max_words", len(counts)))

    def fail(word):
        shared = (least + 1) ** -0.1
        return (counts[word] + 1) ** -0.1 if counts[word] >= least else 1 / (1 + counts[word] * (1 - shared) / (least * shared))

    def likelihood(left, right):
        own = (counts[right] + 1) / size
        return own if left is None else (1 - fail(left)) * pairs[left, right] / max(counts[left], 1) + fail(left) * own

    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.score for r in score_texts(table, F.col("doc_id") < len(texts) - 2, **held).collect()}
    for i, t in enumerate(tokens):
        assert math.isclose(found[i], sum(math.log10(likelihood(*p)) for p in zip([None, *t], t)), rel_tol=1e-6)


def test_classifiers_on_held_out_rows(spark, nothing):
    rng = random.Random(9)
    rows = []
    for i in range(600):
        words, toxic, poor = prose(rng, 80).split(), i % 4 == 0, i % 5 == 0
        if toxic:
            words[::20] = ["grumf" + rng.choice(PARTS) for _ in words[::20]]  # a made-up insult with endings
        rows.append((i, " | ".join(words).upper() if poor else " ".join(words), int(toxic), int(not poor)))
    table = spark.createDataFrame([*rows, (None, None, None, None)], "doc_id long, text string, toxic int, quality int")
    learn = F.col("doc_id") < 400
    for label, scored in (("toxic", with_toxicity(table, fit_models(table, table, learn))),
                          ("quality", with_quality(table, fit_quality(table, table, learn)))):
        held = scored.where("doc_id >= 400").select((F.col(label) == (F.col("score") >= 0.3).cast("int")).alias("right")).collect()
        assert sum(r.right for r in held) >= 0.97 * len(held)
        assert scored.where("score is null").count() == 0
    assert with_toxicity(nothing, fit_models(table, table)).count() == 0
    for unlabelled in (table.limit(0), table.withColumn("toxic", F.lit(0)).withColumn("quality", F.lit(None).cast("int"))):
        assert {r.score for r in with_toxicity(table, fit_models(table, unlabelled)).collect()} == {0.0}, "nothing is known to be toxic"
        assert {r.score for r in with_quality(table, fit_quality(table, unlabelled)).collect()} == {0.5}


def test_scores_keep_the_shares_of_all_labels(spark, monkeypatch):
    for module in (toxicity, quality):
        monkeypatch.setattr(module, "MAX_TRAIN_DOCS", 40)
    rng = random.Random(2)
    rows = [(i, prose(rng, 50), int(i % 10 == 0), int(i % 10 == 0)) for i in range(1_000)]  # texts that say nothing about their labels
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int, quality int")
    for scored in (with_toxicity(table, fit_models(table, table)), with_quality(table, fit_quality(table, table))):
        assert scored.agg(F.percentile("score", F.lit(0.5))).first()[0] < 0.3


def test_vectors_match_brute_force(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(60, 16))
    x = np.concatenate([centres, np.repeat(centres[:6], 40, axis=0) + 0.05 * rng.normal(size=(240, 16)), np.repeat(centres[:1], 30, axis=0)])
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [1.0, None] * 8, [1.0] * 3]
    table = spark.createDataFrame([(i, v) for i, v in enumerate([*x.tolist(), *odd])], "vec_id long, embedding array<double>")
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    found = {r.vec_id: r for r in near_vectors(table).collect()}
    got = np.array([found[i].n_links for i in range(len(x))])
    assert (got <= links).all() and got.sum() >= 0.9 * links.sum()
    assert all(found[i].n_links == 0 and found[i].kept for i in range(len(x), len(x) + len(odd)))
    assert near_vectors(table.limit(0)).count() == 0


def test_a_third_of_all_vectors_lie_close_together(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK", 700)
    rng = np.random.default_rng(5)
    close = rng.normal(size=32) + 0.01 * rng.normal(size=(2_000, 32))
    x = np.concatenate([close, rng.normal(size=(4_000, 32))])
    rare = [[1.0, 2.0, 3.0], [1.0, 2.0, 3.0], [1.0, 2.0, 3.1], [3.0, -2.0, 0.0], [1.0] * 40, [1.0] * 39 + [1.1]]
    table = spark.createDataFrame(list(enumerate([*x.tolist(), *rare])), "vec_id long, embedding array<double>")
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    found = {r.vec_id: r for r in near_vectors(table).collect()}
    assert [found[i].n_links for i in range(len(x))] == ((unit @ unit.T >= 0.9).sum(axis=1) - 1).tolist()
    assert {found[i].component_id for i in range(2_000)} == {0}
    assert [(found[i].n_links, found[i].component_id - 6_000) for i in range(6_000, 6_006)] == [(2, 0), (2, 0), (2, 0), (0, 3), (1, 4), (1, 4)]


def test_licences(spark, nothing):
    texts = ["Some prose.\nReleased under the MIT License.\nMore.", "Licensed under the Apache License, Version 9.0.",
             "This work is licensed under the GNU General Public License, version 3.", "The driver lost his license.", None, ""]
    found = licence_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [(r.doc_id, r.licence) for r in sorted(found)] == [(0, "MIT"), (2, "GPL-3.0")]
    assert texts[0][found[0].start:found[0].end] == "Released under the MIT License."
    assert licence_notices(nothing).count() == 0


def test_wrapped_and_neighbouring_licences():
    def wrapped(name, mark, k=0):
        notice = [t for n, t in TEMPLATES if n == name][k]
        return "\n".join(mark + line for line in textwrap.wrap(notice, 60))

    names = lambda text: [f[0] for f in LicenceScanner().scan(text)]
    for name, k in (("MIT", 1), ("BSD-3-Clause", 0), ("Apache-2.0", 1), ("GPL-2.0-or-later", 0), ("GPL-3.0-or-later", 0), ("AGPL-3.0-or-later", 0), ("ISC", 0)):
        for mark in ("", " * ", "# ", "// "):
            text = f"{mark}Some words before.\n{wrapped(name, mark, k)}\n\nint x;"
            assert names(text) == [name]
    assert names("Released under the MIT License. Licensed under the Apache License, Version 2.0.") == ["MIT", "Apache-2.0"]
    assert names("// SPDX-License-Identifier: (GPL-2.0-only WITH Classpath-exception-2.0) OR MIT */") == ["GPL-2.0-only", "MIT"]
    clauses = wrapped("BSD-3-Clause", "") + "\n1. Redistributions of source code ...\n2. Redistributions in binary form ...\n"
    assert names(clauses) == ["BSD-2-Clause"]
    assert names(clauses + "3. Neither the name ... to endorse or promote products") == ["BSD-3-Clause"]


def test_pipeline(spark, data_root):
    from corpus_pipeline import STAGES, run

    folder = os.path.join(data_root, "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = run(spark, folder)
    assert 0.5 * docs.count() < out.count() < docs.count() and len(STAGES) == 5
    assert out.where("token_ids is null").count() == 0
