"""Licence notices in documents, by conditional compression.

A text compresses better if the compressor already knows something like it.
Each paragraph that mentions licensing is searched for every template, over
line ends and comment marks. A place counts if its wording fits: it may leave
out or add only a few words, and none of those that tell one licence from
another, such as a version. Its lines are compressed with the template as a raw
dictionary; of templates that fit the same words, the one that saves the most
bytes is reported.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from difflib import SequenceMatcher

import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Common notices by SPDX identifier.
TEMPLATES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
            "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
            "permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at"),
    ("MIT", "Licensed under the MIT License."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
                     "that the following conditions are met:"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted."),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to "
             "alter it and redistribute it freely, subject to the following restrictions:"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"),
    *((f"{name}-{version if '.' in version else version + '.0'}{later}", f"This program is free software: you can redistribute it and/or "
       f"modify it under the terms of {terms.format(title=f'the GNU {title}General Public License', version=version)}")
      for name, title, versions in (("GPL", "", "2 3"), ("LGPL", "Lesser ", "2.1 3"), ("AGPL", "Affero ", "3"))
      for version in versions.split()
      for later, terms in (("-or-later", "{title} as published by the Free Software Foundation, either version {version} of the License, "
                                         "or (at your option) any later version."),
                           ("", "{title} version {version} as published by the Free Software Foundation."),
                           ("", "version {version} of {title} as published by the Free Software Foundation."))),
)
CLUES = ("licen", "permission", "redistribution", "domain")  # each template has one
MAX_CHANGED = 0.25         # share of a template's words that may differ
TELLING = re.compile(r"\d|^(mit|apache|gnu|lesser|affero|later|mozilla|eclipse|boost|bsd|cc0?|by|sa|nc|nd)$")  # words that must not differ
_WORD = re.compile(r"[a-z]+|\d+(?:\.\d+)*", re.IGNORECASE | re.ASCII)
_PARAGRAPH = re.compile(r"(?:[^\n]*[^\W_][^\n]*(?:\n|$))+")  # lines with letters or digits
_IDENTIFIERS = re.compile(r"SPDX-License-Identifier:[ \t]*([^\n]*)", re.IGNORECASE)
_JOINTS = re.compile(r"[ \t()]+|\b(?:AND|OR)\b|\bWITH[ \t(]+[\w.+-]+")  # what stands between identifiers, exceptions too
_EXPRESSION = re.compile(r"\(*[ \t]*[\w.+-]+[ \t)]*(?:(?:AND|OR|WITH)[ \t(]+[\w.+-]+[ \t)]*)*")


def _primed(text: str) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(3, dict_data=zstandard.ZstdCompressionDict(text.lower().encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT))


class LicenceScanner:
    """Compressors primed with the templates, and the templates' words."""

    def __init__(self, templates: tuple[tuple[str, str], ...] = TEMPLATES):
        self._plain, self._identifier = zstandard.ZstdCompressor(3), _primed("SPDX-License-Identifier: ")
        self._templates = [(name, _WORD.findall(text.lower()), _primed(text)) for name, text in templates]

    def _saved(self, block: str, primed: zstandard.ZstdCompressor) -> int:
        data = block.lower().encode("utf-8", "replace")
        return len(self._plain.compress(data)) - len(primed.compress(data))

    @staticmethod
    def _fit(words: list[str], template: list[str]) -> tuple[int, int, int] | None:
        """First and last word (exclusive) that follow a template, and the number of changed words, if these are few and tell nothing."""
        steps = SequenceMatcher(None, template, words, autojunk=False).get_opcodes()
        equal = [k for k, s in enumerate(steps) if s[0] == "equal"]
        changes, changed = 0, []
        for k, (kind, a, b, c, d) in enumerate(steps):
            if kind != "equal":
                inside = words[c:d] if equal[0] < k < equal[-1] else []  # other text may stand before and after
                changes += max(b - a, len(inside))
                changed += [*template[a:b], *inside]
        if changes > MAX_CHANGED * len(template) or any(map(TELLING.search, changed)):
            return None
        return steps[equal[0]][3], steps[equal[-1]][4], changes

    def _places(self, words: list[str], template: list[str]) -> Iterator[tuple[int, int, int]]:
        """All places that follow a template: first and last word (exclusive), and the number of changed words."""
        present, size = set(words), len(template)
        most = int(MAX_CHANGED * size)
        missing = [w for w in template if w not in present]
        if len(missing) > most or any(map(TELLING.search, missing)):
            return
        matcher, todo = SequenceMatcher(None, template, words, autojunk=False), [(0, len(words))]
        while todo:
            low, high = todo.pop()
            run = matcher.find_longest_match(0, size, low, high)
            if run.size * (most + 1) < size - most:  # so few changes leave a longer run
                continue
            begin = max(low, run.b - run.a - most)
            fit = self._fit(words[begin:min(high, run.b - run.a + size + most)], template)
            first, last = (begin + fit[0], begin + fit[1]) if fit else (run.b, run.b + run.size)
            if fit:
                yield first, last, fit[2]
            todo += [(low, first), (last, high)]

    def scan(self, text: str | None) -> list[tuple[str, int, int, int, int]]:
        """Licence, start and end of its lines, bytes saved and words changed for each notice of a text."""
        lowered = (text or "").lower()
        if not any(clue in lowered for clue in CLUES):
            return []
        found = []
        for line in _IDENTIFIERS.finditer(text):
            start, end = text.rfind("\n", 0, line.start()) + 1, line.end()
            if expression := _EXPRESSION.match(line[1]):
                names = _JOINTS.sub(" ", expression[0]).split()
                found += [(line.start(), (name, start, end, self._saved(text[start:end], self._identifier), 0)) for name in names]
        for paragraph in _PARAGRAPH.finditer(text):
            if not any(clue in paragraph[0].lower() for clue in CLUES):
                continue
            places = list(_WORD.finditer(text, *paragraph.span()))
            words, fits = [w[0].lower() for w in places], []
            for k, (_, template, primed) in enumerate(self._templates):
                for first, last, changes in self._places(words, template):
                    start, end = text.rfind("\n", 0, places[first].start()) + 1, text.find("\n", places[last - 1].end())
                    end = len(text) if end < 0 else end
                    fits.append((-self._saved(text[start:end], primed), changes, k, first, last, start, end))
            taken: list[tuple[int, int]] = []
            for less, changes, k, first, last, start, end in sorted(fits):
                if less < 0 and all(last <= a or b <= first for a, b in taken):
                    taken.append((first, last))
                    licence = self._named(self._templates[k][0], text[end:].lower())
                    found.append((places[first].start(), (licence, start, end, -less, changes)))
        return [notice for _, notice in sorted(found, key=lambda f: f[0])]

    @staticmethod
    def _named(licence: str, after: str) -> str:
        """The BSD licences begin alike; that of two clauses goes on without the one on endorsement."""
        own = " ".join(_WORD.findall(after.partition("redistribution and use")[0])) if licence == "BSD-3-Clause" else ""
        return "BSD-2-Clause" if "redistributions in binary form" in own and "endorse or promote" not in own else licence


def licence_notices(docs: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES) -> DataFrame:
    """One row per notice found in the whole texts of ``docs``.

    Columns: ``doc_id``, ``licence``, ``start`` and ``end`` of its lines in code
    points, ``bytes_saved`` and ``words_changed``. Null and empty texts have no
    notice; repeated rows give repeated notices. Other columns are ignored.
    """
    def scanned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scanner = LicenceScanner(templates)
        for b in batches:
            rows = [(i, *hit) for i, text in zip(b["doc_id"], b["text"]) for hit in scanner.scan(text)]
            yield pd.DataFrame(rows, columns=["doc_id", "licence", "start", "end", "bytes_saved", "words_changed"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(
        scanned, "doc_id long, licence string, start int, end int, bytes_saved int, words_changed int")
