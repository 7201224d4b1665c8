"""Byte-pair encoding and decoding of documents with a given vocabulary file.

Merging pairs by rank is one way to encode a word; this module finds the same
ids left to right. Each prefix of a word has one last token in the encoding of
that prefix. It is a vocabulary token that ends there and is compatible with
the last token of the prefix before it, which means that the two, put
together, would not merge across their border. An automaton over the
vocabulary names the tokens that end at each place, and following the last
tokens back from the end of the word gives its ids.

Reads word-level vocabularies in the JSON format of the tokenizers library,
which also normalises a text and splits it into words of byte letters.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

_BLANK = "\t\n\x0b\x0c\r \x85\xa0  -     　"
RUN = re.compile(f"[^{_BLANK}]+")
_END = "\x00"              # stands for the vocabulary's mark at the end of a word
REMEMBERED = 250_000       # runs of text, and words in them, whose ids a task keeps at hand
SLICE = 500                # rows converted at once


def byte_letters() -> list[str]:
    """The letter that stands for each byte: itself if printable, else the next one from 256 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in shown else next(spare)) for b in range(256)]


def runs(text: str) -> list[str]:
    """The parts of a text between white space; ``split`` is faster, but also splits at four control characters."""
    return RUN.findall(text) if any(c in text for c in "\x1c\x1d\x1e\x1f") else text.split()


class Remembered(dict):
    """What a function gives for each key, worked out once; at most ``limit`` keys, of which those used lately stay."""

    def __init__(self, work_out: Callable[[str], bytes], limit: int):
        super().__init__()
        self._work_out, self._half, self._older = work_out, limit // 2, {}

    def __missing__(self, key: str) -> bytes:
        value = self._older.get(key)
        if value is None:
            value = self._work_out(key)
        if len(self) >= self._half:
            self._older.clear()
            self._older.update(self)
            self.clear()
        self[key] = value
        return value


class PlainText:
    """Splits texts for which a few simple rules give the same words as the vocabulary's own.

    These are the texts in Latin-1 without special tokens.
    """

    def __init__(self, spec: dict):
        self._added = [t["content"] for t in spec["added_tokens"]]
        self.split_added = re.compile(f"({'|'.join(map(re.escape, self._added)) or '(?!)'})").split
        # The pattern's classes for letters, numbers and the rest, as far as lower-case Latin-1 goes.
        self.words = re.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
                                .replace(r"\p{L}", "a-zªµºß-öø-ÿ").replace(r"\p{N}", "0-9²³¹¼½¾").replace(r"\s", " ")).findall

    def lowered(self, text: str) -> str | None:
        """The text in lower case, or None if it isn't a plain one."""
        if not text.isascii():
            try:
                text.encode("latin-1")
            except UnicodeEncodeError:
                return None
        text = text.lower()
        return None if any(t in text for t in self._added) else text


class WordVocabulary:
    """A vocabulary with its merges, ready to encode."""

    def __init__(self, content: str):
        spec = json.loads(content)
        model, mark = spec["model"], spec["model"]["end_of_word_suffix"]
        self._added = {t["content"]: t["id"].to_bytes(4, "little") for t in spec["added_tokens"]}
        self._plain = PlainText(spec)
        self._letters = byte_letters()
        own = Tokenizer.from_str(content)
        self._normal, self._words = own.normalizer.normalize_str, own.pre_tokenizer.pre_tokenize_str

        marked = lambda t: t[:-len(mark)] + _END if t.endswith(mark) else t
        self._packed = {marked(t): i.to_bytes(4, "little") for t, i in model["vocab"].items()}
        self._rank, self._made_of = {}, {}
        for rank, pair in enumerate(model["merges"]):
            left, right = map(marked, pair.split(" ") if isinstance(pair, str) else pair)
            self._rank[left, right] = rank
            self._made_of[left + right] = left, right, rank
        self._automaton = ahocorasick.Automaton()
        for token in self._packed:
            self._automaton.add_word(token, token)
        self._automaton.make_automaton()
        self._compatible = lru_cache(1 << 17)(self._stay_apart)
        self._edge = lru_cache(None)(self._edge)
        self._known = Remembered(self._encode_run, REMEMBERED)

    def _edge(self, token: str, side: int) -> list[tuple[str, float]]:
        """Parts of a token that touch one of its sides, each with the rank of the merge that ends it."""
        parts, until = [], math.inf
        while True:
            parts.append((token, until))
            if token not in self._made_of:
                return parts
            *halves, until = self._made_of[token]
            token = halves[side]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether no merge joins the two tokens across their border.

        Such a merge needs a part on each side at the time of its rank. Of equal
        merges the leftmost comes first.
        """
        rights, rank_of = self._edge(right, 0), self._rank.get
        for a, a_until in self._edge(left, 1):
            for b, b_until in rights:
                rank = rank_of((a, b))
                if rank is not None and rank < a_until and rank <= b_until:
                    return False
        return True

    def encode_word(self, word: str) -> bytes:
        """Packed ids of one word given in byte letters."""
        marked, compatible = word + _END, self._compatible
        last: list[str | None] = [None] * len(marked) + [""]  # the empty prefix, found at index -1
        for end, token in self._automaton.iter(marked):
            if last[end] is None:
                known = last[end - len(token)]
                if known == "" or known is not None and compatible(known, token):
                    last[end] = token
        tokens, end = [], len(marked) - 1
        while end >= 0:
            tokens.append(last[end])
            end -= len(last[end])
        return b"".join([self._packed[t] for t in reversed(tokens)])

    def _encode_run(self, run: str) -> bytes:
        """Packed ids of a text without white space."""
        if self._plain.lowered(run) != run:
            return b"".join([self._added.get(part) or b"".join([self.encode_word(w) for w, _ in self._words(self._normal(part))])
                             for part in self._plain.split_added(run)])
        words = [run] if run.isalpha() else self._plain.words(run)
        if words == [run]:
            return self.encode_word(run if run.isascii() and run.isprintable() else "".join([self._letters[b] for b in run.encode()]))
        return b"".join([self._known[w] for w in words])

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text as little-endian unsigned 32-bit integers."""
        lowered = self._plain.lowered(text or "")
        return b"".join(map(self._known.__getitem__, runs(text if lowered is None else lowered)))


class TokenTexts:
    """The text of each id of a vocabulary."""

    def __init__(self, content: str):
        spec = json.loads(content)
        self.texts = {i: t for t, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}

    def decode(self, ids: bytes | None) -> str:
        """The tokens of packed ids, parted by spaces, as the vocabulary's format has no decoder."""
        return " ".join(map(self.texts.__getitem__, np.frombuffer(ids or b"", "<u4").tolist()))


@lru_cache(4)
def _built(kind: type, content: str) -> WordVocabulary | TokenTexts:
    """The vocabulary of a file's content, built once in each process."""
    return kind(content)


def _mapped(docs: DataFrame, vocabulary_file: str, source: str, made: str, kind: str, user: type, method: str) -> DataFrame:
    with open(vocabulary_file, encoding="utf-8") as f:  # a few MB, sent to each executor once
        content = docs.sparkSession.sparkContext.broadcast(f.read())

    @F.pandas_udf(kind)
    def convert(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        change = getattr(_built(user, content.value), method)
        for batch in batches:
            for start in range(0, len(batch), SLICE):  # what is made leaves the process before more is made
                yield batch.iloc[start:start + SLICE].map(change)

    return docs.withColumn(made, convert(F.col(source)))


def encoded(docs: DataFrame, vocabulary_file: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``docs`` with the ids of each whole text in a binary column, replacing one of that name.

    The ids are packed as little-endian unsigned 32-bit integers. Null and blank
    texts have none. Special tokens written in a text get their own ids.
    """
    return _mapped(docs.withColumn(text, F.coalesce(F.col(text), F.lit(""))), vocabulary_file, text, ids, "binary", WordVocabulary, "encode")


def decoded(docs: DataFrame, vocabulary_file: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """``docs`` with the text of packed ids in a column; null and empty ids give an empty text."""
    return _mapped(docs.withColumn(ids, F.coalesce(F.col(ids), F.lit(b""))), vocabulary_file, ids, text, "string", TokenTexts, "decode")
