"""Credential spans and redaction against plain regex searches.

All credentials here are made up for the tests.
"""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from rotaflow.llm.credentials import ACCESS, ASSIGN, HEX, KINDS, SCOPE, WEAK, redacted, spans_text, with_credentials

PIECES = ["token: ", "password=", "abc123xyz", "short", '"', "AKIA" + "Z9" * 9, "0af3" * 7, "login: someone", "é", "\n", "𝄞 ",
          "AccountKey=", "aB3" * 9 + "==", "https://host.example/path ", " and then some words ", "." * 300, " - " * 200]


def spans_by_search(text):
    """Base and linked spans by Python's own search and one comparison for every pair."""
    assign = [(m.start(), 0, m.end()) for m in re.finditer(ASSIGN, text) if len(m[2]) >= 6]
    base = sorted([*assign, *((m.start(), k, m.end()) for k, p in ((1, ACCESS), (2, HEX)) for m in re.finditer(p, text))])
    weak = [(m.start(), 3 if "://" in m[0] else 5 if re.fullmatch("[A-Za-z0-9+/_]+=*", m[0]) else 4, m.end()) for m in re.finditer(WEAK, text)]
    scopes = lambda s: {s[0] // SCOPE, s[0] // SCOPE + 1}
    parts = lambda *kinds: set().union(*(scopes(s) for s in base + weak if KINDS[s[1]] in kinds))
    shared = parts("assign", "hex", "key") & parts("access", "identifier", "endpoint")
    return base, [s for s in weak if scopes(s) & shared]


def redacted_by_search(text):
    at, out = 0, ""
    for start, _, end in sorted(sum(spans_by_search(text), [])):
        out += text[at:start] + "[redacted]" if start >= at else ""
        at = max(at, end)
    return out + text[at:]


def test_random_texts_match_plain_searches(spark):
    rng = random.Random(6)
    texts = ["".join(rng.choices(PIECES, k=rng.randint(0, 60))) for _ in range(300)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in with_credentials(table).collect():
        base, linked = spans_by_search(texts[row.doc_id])
        assert [tuple(s) for s in row.base_spans] == base and [tuple(s) for s in row.linked_spans] == linked
    assert {r.doc_id: r.text for r in redacted(table).collect()} == {i: redacted_by_search(t) for i, t in enumerate(texts)}


def test_parts_of_any_length_are_linked(spark):
    rows = [(1, "AccountName=storeone;AccountKey=" + "aB3" * 28 + "xy=="), (2, "aB3" * 28 + " alone")]
    found = with_credentials(spark.createDataFrame(rows, "doc_id long, text string"))
    assert [r[0] for r in found.orderBy("doc_id").select(spans_text(F.col("linked_spans"))).collect()] == ["identifier:0:20,key:32:120", ""]


def test_names_of_secrets_are_found_in_every_case_of_their_letters(spark):
    texts = ["PaSsWoRd=hunter22", "pa\u017fsword=hunter22", "to\u212aen: hunter22", "token=hunter\u212a\u017f2"]
    found = with_credentials(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert [r[0] for r in found.orderBy("doc_id").select(spans_text(F.col("base_spans"))).collect()] == [f"assign:0:{len(t)}" for t in texts]


def test_very_many_matches_and_clashing_names(spark):
    text = " ".join(["0af3" * 7 + " user: someone"] * 20_000)
    rows = spark.createDataFrame([(text, "kept", 5, "row"), (None, None, None, None)], "text string, _hex string, n_chars long, row string")
    first, second = redacted(rows).collect()
    assert first.text == " ".join(["[redacted] [redacted]"] * 20_000) and first.n_chars == len(first.text)
    assert (first["_hex"], first["row"]) == ("kept", "row") and tuple(second) == (None,) * 4
