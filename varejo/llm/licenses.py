"""Licence notices in texts, recognised by how well a known notice helps to compress them.

Text around words that every notice uses is a candidate block, line breaks included.  A block
is compressed with each notice as a raw zstandard dictionary; the notice that saves most is the
likeliest.  The exact differences in wording then decide: a notice is confirmed when it stands
in the block word for word, or when nearly all of its words stand there close together and in
order, its names and version numbers without exception.  SPDX tags name their licences themselves.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varejo.llm.common import documents

_GNU = "GNU {}General Public License"
_HEADER = "under the terms of the {} as published by the Free Software Foundation; either version {} of the License"
_CREATIVE = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
BSD_OPENING = r"redistribution\W+and\W+use"
_LICENSE, _CC, _COMMONS = r"licen[sc]e", r"\bcc0?\b", r"\bcreative\W+commons\b"
# Public licence notices: SPDX identifier, a pattern that every use of the notice matches, and its
# wording (short references, opening sentences and file headers).
NOTICES = [
    ("Apache-2.0", _LICENSE, "Licensed under the Apache License, Version 2.0"),
    ("MIT", _LICENSE, "Released under the MIT License"),
    ("MIT", r"hereby\W+granted", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    (
        "BSD-2-Clause", BSD_OPENING,
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
    ),
    *(
        (f"{short}-{version}", _LICENSE, wording)
        for short, kind, version in [
            ("GPL", "", "2.0"), ("GPL", "", "3.0"), ("LGPL", "Lesser ", "2.1"), ("LGPL", "Lesser ", "3.0"),
            ("AGPL", "Affero ", "3.0"),
        ]
        for name, number in [(_GNU.format(kind), version.removesuffix(".0"))]
        for wording in (f"Licensed under the {name}, version {number}", _HEADER.format(name, number))
    ),
    ("MPL-2.0", _LICENSE, "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    *((f"CC-{kind}-4.0", _CC, f"CC {kind} 4.0") for kind in _CREATIVE),
    *((f"CC-{kind}-4.0", _CC, f"Licensed under CC {kind} 4.0") for kind in _CREATIVE),
    *((f"CC-{kind}-4.0", _COMMONS, f"Creative Commons {name} 4.0 International License") for kind, name in _CREATIVE.items()),
    ("CC0-1.0", _CC, "Released under CC0 1.0 Universal"),
    ("LicenseRef-All-Rights-Reserved", r"rights\W+reserved", "All rights reserved"),
]
# The clause that BSD-3-Clause has and BSD-2-Clause lacks, and the most characters from the opening to its end.
ENDORSEMENT = "may be used to endorse or promote products derived from this software without specific prior written permission"
BSD_LENGTH = 3000
SPDX_TAG = re.compile(r"SPDX-License-Identifier:[ \t]*([^\r\n]*)", re.IGNORECASE)
SPDX_TERM = re.compile(r"\s*\(*\s*([A-Za-z0-9][\w.:+-]*)(?:\s+WITH\s+[\w.-]+)?[\s)]*(AND\b|OR\b)?")
MARKS = re.compile("|".join(dict.fromkeys(mark for _, mark, _ in NOTICES)), re.IGNORECASE)
AROUND = 200  # characters of a block on either side of a mark
SAVING = 0.2  # least share of a block's compressed size that a likely notice saves
WORDING = 0.8  # least share of a notice's words found in order
QUALIFIERS = {"lesser", "library", "affero"}  # words that, put into a notice, make it another licence's


def _primed(notice: str) -> zstandard.ZstdCompressor:
    raw = zstandard.ZstdCompressionDict(notice.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(level=3, dict_data=raw)


@lru_cache(maxsize=1)
def _compressors() -> tuple[zstandard.ZstdCompressor, list[zstandard.ZstdCompressor]]:
    return zstandard.ZstdCompressor(level=3), [_primed(notice) for *_, notice in NOTICES]


def blocks(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of the candidate blocks in order; marks close to each other share one."""
    end = -1
    start = 0
    for mark in MARKS.finditer(text):
        low = max(0, mark.start() - AROUND)
        high = _REST.match(text, min(len(text), mark.end() + AROUND)).end()
        if low > end:
            if end >= 0:
                yield start, end
            start = low
        end = max(end, high)
    if end >= 0:
        yield start, end


_REST = re.compile(r"\S{0,50}")  # the rest of a word, so that no version number is cut
_WORD = re.compile(r"[\w.-]*\w")


def _words(text: str) -> list[str]:
    return _WORD.findall(text)


def differences(notice: str, block: str) -> tuple[float, list[str]]:
    """Share of the notice's words that the block has in order, and the words that differ.

    Only words near the longest run that both share are compared.
    """
    wanted, found = _words(notice), [w.lower() for w in _words(block)]
    lower = [w.lower() for w in wanted]
    run = SequenceMatcher(None, lower, found, autojunk=False).find_longest_match()
    first, slack = run.b - run.a, len(wanted) // 2
    near = found[max(0, first - slack) : first + len(wanted) + slack]
    match = SequenceMatcher(None, lower, near, autojunk=False)
    missing, added = [], []
    for tag, i, j, k, m in match.get_opcodes():
        if tag != "equal":
            missing += wanted[i:j]
            added += [w.title() for w in near[k:m] if w in QUALIFIERS and 0 < i < len(wanted)]
    return 1 - len(missing) / len(wanted), missing + added


def _distinctive(word: str) -> bool:
    """Names and version numbers, which tell one licence from another."""
    return any(c.isdigit() or c.isupper() for c in word) and word not in ("Licensed", "Released", "License", "This")


def _phrase(text: str) -> str:
    return f" {' '.join(_words(text)).lower()} "


_PHRASES = [_phrase(notice) for *_, notice in NOTICES]


def _bsd_licences(text: str, start: int, end: int) -> set[str]:
    """Which BSD licences open in a block: the endorsement clause may follow far below the opening."""
    opening = re.compile(BSD_OPENING, re.IGNORECASE)
    found = set()
    for match in opening.finditer(text, start, end):
        after = opening.search(text, match.end(), match.end() + BSD_LENGTH)
        rest = text[match.end() : after.start() if after else match.end() + BSD_LENGTH]
        found.add("BSD-3-Clause" if differences(ENDORSEMENT, rest)[0] >= WORDING else "BSD-2-Clause")
    return found


def _tagged(block: str) -> Iterator[str]:
    """Licences that SPDX tags name; "only" and "or later" variants count as their version."""
    for tag in SPDX_TAG.finditer(block):
        at = 0
        while term := SPDX_TERM.match(tag[1], at):
            yield re.sub(r"(-only|-or-later|\+)$", "", term[1].rstrip(".:-"))
            at = term.end()
            if not term[2]:
                break


def notices_in(text: str | None) -> list[tuple[str, float, list[str], str]]:
    """``(licence, saving, differing words, block)`` of every confirmed notice in the text."""
    found = []
    text = text or ""
    for start, end in blocks(text):
        block = text[start:end]
        plain, primed = _compressors()
        data = block.encode("utf-8", "replace")
        size = len(plain.compress(data))
        phrase = _phrase(block)
        ranked = sorted(((1 - len(c.compress(data)) / size, -i) for i, c in enumerate(primed)), reverse=True)
        confirmed: set[str] = set()
        for saving, i in ranked:
            licence, _, notice = NOTICES[-i]
            if licence in confirmed:
                continue
            missing: list[str] = []
            if _PHRASES[-i] not in phrase:
                if saving < min(SAVING, 10 / size):
                    continue
                share, missing = differences(notice, block)
                if share < WORDING or any(map(_distinctive, missing)):
                    continue
            confirmed.add(licence)
            named = licence == "BSD-2-Clause" and _bsd_licences(text, start, end) or {licence}
            found += [(name, round(saving, 4), missing, block) for name in sorted(named)]
        for licence in dict.fromkeys(_tagged(block)):
            if licence not in confirmed:
                saving = 1 - len(_primed(f"SPDX-License-Identifier: {licence}").compress(data)) / size
                found.append((licence, round(saving, 4), [], block))
    return found


def license_notices(docs: DataFrame) -> DataFrame:
    """One row per document and licence: ``doc_id, license, saving, differing_words, block``.

    ``saving`` is the share of the block's compressed size that the notice saves.  Texts that
    are NULL or hold no notice have no row; a notice repeated in a text counts once, with its
    first block; repeated rows give repeated results.
    """

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                first: dict[str, tuple] = {}
                for licence, *rest in notices_in(text):
                    first.setdefault(licence, (doc_id, licence, *rest))
                rows += first.values()
            columns = list(zip(*rows)) or [()] * 5
            kinds = [pa.int64(), pa.string(), pa.float64(), pa.list_(pa.string()), pa.string()]
            names = ["doc_id", "license", "saving", "differing_words", "block"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    schema = "doc_id long, license string, saving double, differing_words array<string>, block string"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scanned, schema)


def documents_license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices of all documents."""
    return license_notices(documents(spark, tables_dir))
